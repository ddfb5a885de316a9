"""Mix sources to target weights by fitting word budgets exactly.

Documents are counted by exact size per source. A source's target is met by whole copies of
all its documents plus a remainder; the remainder takes an even share of every range of sizes and
then closes the rest of the budget, about one document's words, with a bounded knapsack over the size
counts. Only then are documents picked, by a seeded hash within their size.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skein.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
KNAPSACK_WORDS = 1 << 16  # the part of a budget that the knapsack closes
GROUP_DOCUMENTS = 10_000  # documents ranked together


def words(text: str = "text") -> F.Column:
    """Number of words in a text; a null text has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Target words of every source, from rows ``(source, source_size)``, one per source.

    Sources weigh ``weights`` in turn, by code point with null last, and share all words. A target
    stops at ``most`` times its source's size; what is over is shared again by weight. This is one
    water level: every target is ``level * weight`` or its limit. The level follows from sorting
    sources by limit over weight. One row per source is ordered in one task, never documents.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    levels = sizes.withColumn("weight", weight).withColumn("limit", most * F.col("source_size").cast("double")) \
        .withColumn("left", F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) \
        .withColumn("level", F.col("left") / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    # The right level is the first at which a source stays within its limit; later ones are no higher.
    stays = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))
    return levels.withColumn("level", F.max(stays).over(everything)) \
        .select("source", "source_size", F.least("limit", F.col("level") * F.col("weight")).alias("target"))


def _even_share(there: np.ndarray, share: float, start: float) -> np.ndarray:
    """``share`` of the documents of every range of sizes; ``start``, from 0 to 1, moves where the fractions round up."""
    steps = np.floor(np.concatenate([[0], np.cumsum(there)]) * share + start).astype(np.int64)
    return np.minimum(np.diff(steps), there)


def _close(sizes: np.ndarray, free: np.ndarray, budget: int, rng: np.random.Generator) -> np.ndarray:
    """How many documents of each size to add so that their words come nearest to ``budget`` without passing it.

    Largest sizes first down to ``KNAPSACK_WORDS``, then a bounded knapsack: one bit per reachable sum. Sizes are
    offered in random order, first one document of each, then the others in powers of two, until the budget is met.
    """
    taken = np.zeros(len(sizes), np.int64)
    for i in np.argsort(-sizes):
        if budget <= KNAPSACK_WORDS:
            break
        taken[i] = min(free[i], (budget - KNAPSACK_WORDS) // sizes[i])
        budget -= int(taken[i] * sizes[i])
    left, order = np.minimum(free - taken, budget // sizes), rng.permutation(len(sizes))

    def offers():
        yield from ((i, 1) for i in order if left[i])
        for i in order:
            others, part = int(left[i]) - 1, 1
            while others > 0:
                part = min(part, others)
                yield i, part
                others, part = others - part, part * 2

    mask, reach, steps = (1 << (budget + 1)) - 1, 1, []
    for i, part in offers():
        if reach >> budget & 1:
            break
        steps.append((i, part, reach))
        reach |= reach << part * int(sizes[i]) & mask
    at = reach.bit_length() - 1
    for i, part, before in reversed(steps):
        if not before >> at & 1:
            taken[i] += part
            at -= part * int(sizes[i])
    return taken


def _remainder(sizes: np.ndarray, there: np.ndarray, budget: int, rng: np.random.Generator) -> np.ndarray:
    """How many documents of each size, smallest first, make up ``budget`` words, with an even share of every range of sizes.

    Where no documents close the budget exactly, more and more of the even share are given back, as long as that helps.
    """
    even = _even_share(there, min(1.0, budget / int((sizes * there).sum())), rng.random())
    best, gap, back = even, None, 0
    while gap is None or gap and back < 2 * even.sum():
        kept = _even_share(even, max(0.0, 1 - back / max(1, even.sum())), rng.random())
        while (over := int((kept * sizes).sum()) - budget) > 0:
            there_now = np.flatnonzero(kept)
            enough = there_now[sizes[there_now] >= over]
            kept[enough[0] if len(enough) else there_now[-1]] -= 1
        extra = kept + _close(sizes, there - kept, budget - int((kept * sizes).sum()), rng)
        left = budget - int((extra * sizes).sum())
        if gap is None or left < gap:
            best, gap = extra, left
        back = max(1, 2 * back)
    return best


def _plan_source(counts: pd.DataFrame, seed: int) -> pd.DataFrame:
    """Per size of one source: whole copies of every document, and how many documents get one more."""
    counts = counts.sort_values("size").reset_index(drop=True)
    sizes, there = counts["size"].to_numpy(np.int64), counts["n"].to_numpy(np.int64)
    total, target = int((sizes * there).sum()), float(counts["target"].iloc[0])
    whole = min(MOST_COPIES, int(target // total)) if total else 1
    extra = np.zeros(len(sizes), np.int64)
    budget = round(target - whole * total) if total and whole < MOST_COPIES else 0
    if budget > 0:
        some = sizes > 0
        rng = np.random.default_rng([abs(seed), zlib.crc32(str(counts["source"].iloc[0]).encode())])
        extra[some] = _remainder(sizes[some], there[some], budget, rng)
    return counts.assign(whole=whole, extra=extra)


def mix_sources(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", seed: int = 11,
                weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Decide how often the mix takes every document: ``key, size, source_size, target, copies, taken``.

    ``taken`` is size times copies (0 to 3). Null texts and texts without words have size 0 and are
    taken once. Rows that are alike in key, source and size are told apart by their order in a group
    only, so any of them may be the one taken. Reruns agree.
    """
    sized, _ = materialize(docs.select(F.col(key).alias("key"), F.col(source).alias("source"), words(text).alias("size")), "document-sizes")
    counts = sized.groupBy("source", "size").agg(F.count("*").alias("n"))
    totals = source_targets(counts.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")), weights)
    counts = counts.alias("c").join(totals.alias("t"), F.col("c.source").eqNullSafe(F.col("t.source"))) \
        .select("c.source", "size", "n", "source_size", "target")
    plan = counts.groupBy("source").applyInPandas(
        lambda group: _plan_source(group, seed), "source string, size long, n long, source_size long, target double, whole int, extra long")

    # Large size classes are ranked in groups, so that copies of one document never meet in one task:
    # documents fall into groups by hash, and whole groups are taken until one has to be cut.
    unit = F.pmod(F.xxhash64(F.lit(seed), F.col("key")), F.lit(1 << 40)) / F.lit(float(1 << 40))
    group = F.floor(unit * F.ceil(F.col("n") / GROUP_DOCUMENTS)).cast("int")
    p = plan.alias("p")
    placed = sized.alias("d").join(p, F.col("d.source").eqNullSafe(F.col("p.source")) & (F.col("d.size") == F.col("p.size"))) \
        .select("key", "d.source", "d.size", "n", "source_size", "target", "whole", "extra", group.alias("group"))
    cut = placed.where("extra > 0 and extra < n").groupBy("source", "size", "group").agg(F.count("*").alias("members"), F.first("extra").alias("extra"))
    so_far = Window.partitionBy("source", "size").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    cut = cut.select(F.col("source").alias("s"), F.col("size").alias("z"), F.col("group").alias("g"),
                     (F.col("extra") - F.coalesce(F.sum("members").over(so_far), F.lit(0))).alias("room"))
    in_group = Window.partitionBy("source", "size", "group").orderBy(F.xxhash64(F.lit(seed + 1), F.col("key")), "key")
    chosen = placed.join(cut, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z")) & (F.col("group") == F.col("g")), "left") \
        .withColumn("rank", F.row_number().over(in_group))
    more = (F.col("extra") >= F.col("n")) & (F.col("extra") > 0) | F.coalesce(F.col("rank") <= F.col("room"), F.lit(False))
    copies = F.when(F.col("size") == 0, 1).otherwise(F.col("whole") + more.cast("int"))
    return chosen.select(F.col("key").alias(key), "size", "source_size", "target", copies.alias("copies"),
                         (F.col("size") * copies).alias("taken"))
