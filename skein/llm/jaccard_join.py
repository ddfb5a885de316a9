"""Link documents whose sets of word n-grams have a high Jaccard similarity.

The n-grams of a set are ordered rarest first. Two similar sets share an n-gram in their first
quarter (for a similarity of 0.75), so only these prefixes meet in a join. Candidates must then
pass a length filter, a positional filter (what can still match after the shared n-gram) and a
suffix filter (n-grams that a bitmap of the other set rules out) before the sets themselves are compared.

Large groups of near copies are not paired among themselves. First every set meets only one hub
per shared n-gram; after linked sets are merged into components, only pairs that could still join
two different components are looked at, the most alike pair of two components first. No link between
components is lost by this.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skein.llm import text_arrays as ta
from skein.llm.components import connected_components, smallest_members
from skein.operators.sizing import broadcast_if_small
from skein.session import materialize, remove_own

WORDS = 5
PERCENT = 75
SKETCH_BITS = 20
WINDOW = 1 << 22  # n-grams looked at together when common ones are counted
COMMON = 8  # repeats within a window from which an n-gram counts as common
PARTS = 4  # parts in which n-grams are shuffled
EARLY = 8  # groups that a set carries along, to see where it first meets another


def _ngrams(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hashed word n-grams of each block of texts: first row, hashes, and where each text's begin.

    A text with fewer words has one n-gram, its whole sequence; a text without words has none.
    """
    for first, end, data, offsets in ta.blocks(texts):
        words, firsts = ta.word_hashes(data, offsets)
        hashes, text = ta.grams(words, firsts, tuple(range(1, size)))
        for count in range(1, size):
            short = np.flatnonzero(np.diff(firsts) == count)
            if len(short):
                of_short, _ = ta.grams(words[(firsts[short][:, None] + np.arange(count)).ravel()],
                                       np.arange(len(short) + 1) * count, tuple(range(1, count)))
                hashes, text = np.concatenate([hashes, of_short]), np.concatenate([text, short])
        order = np.argsort(text, kind="stable")
        yield first, hashes[order], np.searchsorted(text[order], np.arange(end - first + 1))


def common_ngrams(docs: DataFrame, text: str, size: int) -> np.ndarray:
    """How often common n-grams occur, in a table of fixed size indexed by the top bits of their hash.

    It only decides the order within sets, so collisions cost speed and never results.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, held, size_held = np.zeros(1 << SKETCH_BITS, np.int64), [], 0

        def add() -> None:
            hashes, times = np.unique(np.concatenate(held), return_counts=True)
            often = times >= COMMON
            np.add.at(table, (hashes[often] >> np.uint64(64 - SKETCH_BITS)).astype(np.int64), times[often])

        for batch in batches:
            for _, hashes, _ in _ngrams(batch.column(0), size):
                held.append(hashes)
                size_held += len(hashes)
                if size_held >= WINDOW:
                    add()
                    held, size_held = [], 0
        if held:
            add()
        seen = np.flatnonzero(table)
        yield pa.record_batch([pa.array(seen, pa.int32()), pa.array(table[seen])], ["bucket", "n"])

    counts = docs.select(text).mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    table = np.zeros(1 << SKETCH_BITS, np.float32)
    table[counts["bucket"]] = counts["n"]
    return table


def _lists(rows: list[np.ndarray]) -> pa.Array:
    """One list of 64-bit integers per row."""
    values = np.concatenate([np.zeros(0, np.int64), *(row.view(np.int64) for row in rows)])
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, rows)]), pa.int32()), pa.array(values))


def _set_id(ngrams: np.ndarray) -> int:
    """One number for a set of distinct hashes, whatever their order."""
    with np.errstate(over="ignore"):
        return int(ta.mix(ta.mix(ngrams).sum(keepdims=True) + np.uint64(len(ngrams))).view(np.int64)[0])


def _bitmap(ngrams: np.ndarray) -> np.ndarray:
    """Which hash slots a set fills, as 64-bit words: a power of two with at least two slots for each n-gram.

    A bitmap folds into one of half the size by joining its halves.
    """
    slots = max(64, 1 << int(2 * len(ngrams) - 1).bit_length()) if len(ngrams) else 0
    filled = np.zeros(slots, np.uint8)
    filled[(ngrams & np.uint64(max(slots, 1) - 1)).astype(np.int64)] = 1
    return np.packbits(filled, bitorder="little").view(np.int64)


def _signatures(docs: DataFrame, key: str, text: str, size: int, percent: int) -> tuple[DataFrame, str]:
    """Per document: ``key, n, set_id, rare, bitmap, prefix``; equal sets have equal ids.

    ``rare`` counts the n-grams that are not common, which puts the least changed of many near copies first.

    Of equal sets that one worker meets in a row of batches, only the first keeps its prefix.
    """
    common = docs.sparkSession.sparkContext.broadcast(common_ngrams(docs, text, size))

    @F.arrow_udf("struct<n:int,set_id:bigint,rare:int,bitmap:array<bigint>,prefix:array<bigint>>")
    def sign(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        seen: set[int] = set()
        for column in columns:
            sizes, ids, rare, bitmaps, prefixes = [], [], [], [], []
            for _, hashes, begins in _ngrams(column, size):
                for i in range(len(begins) - 1):
                    own = np.unique(hashes[begins[i]:begins[i + 1]])
                    n = len(own)
                    set_id = _set_id(own)
                    sizes.append(n)
                    ids.append(set_id)
                    bitmaps.append(_bitmap(own))
                    often = common.value[(own >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)]
                    rare.append(int((often == 0).sum()))
                    if n == 0 or set_id in seen:
                        prefixes.append(own[:0])
                        continue
                    seen.add(set_id)
                    order = np.argsort(often, kind="stable")
                    prefixes.append(own[order[:n - -(-percent * n // 100) + 1]])
            yield pa.StructArray.from_arrays([
                pa.array(sizes, pa.int32()), pa.array(ids, pa.int64()), pa.array(rare, pa.int32()),
                _lists(bitmaps), _lists(prefixes),
            ], ["n", "set_id", "rare", "bitmap", "prefix"])

    return materialize(docs.select(F.col(key).alias("key"), sign(F.col(text)).alias("s")).select("key", "s.*"), "ngram-signatures")


def _can_match(n: Column, place: Column, m: Column, other: Column, percent: int) -> Column:
    """Length and positional filters for sets of ``n`` and ``m`` n-grams that share one at these places."""
    lengths = 100 * F.least(n, m) >= percent * F.greatest(n, m)
    return lengths & ((100 + percent) * F.least(n - place, m - other) >= percent * (n + m))


def _fold(bitmap: Column, words: Column) -> Column:
    """A bitmap in ``words`` words, joining its halves if it has twice as many."""
    halves = F.zip_with(F.slice(bitmap, F.lit(1), words), F.slice(bitmap, words + 1, words), lambda x, y: x.bitwiseOR(y))
    return F.when(F.size(bitmap) > words, halves).otherwise(bitmap)


def _candidates(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Of pairs ``(a, b)`` of set ids, those that may be similar enough: ``a, b, doc_a, doc_b, n_a, n_b, most``.

    A slot that only one set fills holds an n-gram that the other lacks; ``most`` is how many the sets can still share.
    """
    side = lambda name: sets.select(F.col("set_id").alias(name), *(F.col(x).alias(f"{x}_{name}") for x in ("doc", "n", "bitmap")))
    words = F.least(F.size("bitmap_a"), F.size("bitmap_b"))
    only = lambda x, y: F.aggregate(F.zip_with(_fold(x, words), _fold(y, words), lambda p, q: F.bit_count(p.bitwiseAND(F.bitwise_not(q)))),
                                    F.lit(0), lambda total, count: total + count)
    a, b = F.col("bitmap_a"), F.col("bitmap_b")
    found = pairs.distinct().join(side("a"), "a").join(side("b"), "b") \
        .withColumn("most", F.least(F.col("n_a") - only(a, b), F.col("n_b") - only(b, a))) \
        .where((100 + percent) * F.col("most") >= percent * (F.col("n_a") + F.col("n_b"))).drop("bitmap_a", "bitmap_b")
    return materialize(found, "ngram-candidates")[0]


def _full_sets(candidates: DataFrame, docs: DataFrame, key: str, text: str, size: int) -> tuple[DataFrame, str]:
    """All n-grams of the sets that candidates name: ``set_id, ngrams``, and the folder that holds them."""
    needed = candidates.select(F.explode(F.array("doc_a", "doc_b")).alias("doc")).distinct()

    @F.arrow_udf("struct<set_id:bigint,ngrams:array<bigint>>")
    def full_set(column: pa.Array) -> pa.Array:
        own = [np.unique(hashes[begins[i]:begins[i + 1]]) for _, hashes, begins in _ngrams(column, size) for i in range(len(begins) - 1)]
        return pa.StructArray.from_arrays([pa.array([_set_id(x) for x in own], pa.int64()), _lists(own)], ["set_id", "ngrams"])

    texts = docs.select(F.col(key).alias("doc"), F.col(text).alias("text")).join(broadcast_if_small(needed), "doc", "left_semi")
    return materialize(texts.select(full_set("text").alias("s")).select("s.*"), "ngram-sets")


def _verify(candidates: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """The candidates whose sets are similar enough: ``a, b``."""
    shared = F.size(F.array_intersect("ngrams_a", "ngrams_b"))
    links = candidates.select("a", "b", "n_a", "n_b") \
        .join(full.select(F.col("set_id").alias("a"), F.col("ngrams").alias("ngrams_a")), "a") \
        .join(full.select(F.col("set_id").alias("b"), F.col("ngrams").alias("ngrams_b")), "b") \
        .where((100 + percent) * shared >= percent * (F.col("n_a") + F.col("n_b"))).select("a", "b")
    return materialize(links, "ngram-links")[0]


def _between(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """The pairs that still lie in two components, with the labels of these: ``low, high``."""
    label = lambda of: labels.select(F.col("node").alias(of), F.col("label").alias(f"label_{of}"))
    x, y = F.coalesce("label_a", "a"), F.coalesce("label_b", "b")
    return pairs.join(label("a"), "a", "left").join(label("b"), "b", "left").where(x != y) \
        .withColumns({"low": F.least(x, y), "high": F.greatest(x, y)}).drop("label_a", "label_b")


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """The component of every document under links of at least ``percent`` similarity: ``key, n_shingles, component_id``.

    Words are parted by ASCII white space, with A-Z in lower case. ``component_id`` is the smallest key that can be
    reached by links. Null texts and texts without words have an empty set and link with nothing; with fewer words
    than ``size`` the whole sequence is the only n-gram. Keys should be unique; rows that repeat one are kept, and
    one of their texts stands for it. Sets are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    signed, folder = _signatures(docs, key, text, size, percent)
    members, _ = materialize(signed.select("key", "n", F.when(F.col("n") > 0, F.col("set_id")).alias("set_id")), "ngram-members")
    sets, _ = materialize(signed.where("n > 0").groupBy("set_id").agg(F.min("key").alias("doc"), F.first("n").alias("n"), F.first("bitmap").alias("bitmap")), "ngram-set-list")

    # Each n-gram of a prefix sees one hub: of the sets that share it, the one with the fewest changes of its own.
    prefixes = signed.select("set_id", "n", "rare", F.posexplode("prefix").alias("place", "ngram"))
    sharing = Window.partitionBy("ngram").orderBy("rare", "set_id").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    halves = F.sum(F.col("set_id").bitwiseAND(0xFFFFFFFF)).over(sharing), F.sum(F.shiftrightunsigned("set_id", 32)).over(sharing)
    shared = lambda some: some.withColumns({c: F.first(o).over(sharing) for c, o in (("hub", "set_id"), ("hub_n", "n"), ("hub_place", "place"))} | {"group": F.xxhash64(*halves)}) \
        .where("hub != set_id")
    # A passage gives many n-grams that the same group of sets shares. The first of them, in the order that all sets have in common, stands for all.
    first_place = lambda found: found.groupBy("group", "set_id", "n", "hub", "hub_n").agg(F.min("place").alias("place"), F.min("hub_place").alias("hub_place"))
    # The n-grams are worked through in parts, one after the other, since shuffling all at once takes more disk than the texts.
    parts = [materialize(first_place(shared(prefixes.where(F.pmod("ngram", F.lit(PARTS)) == part))), "ngram-meetings")[1] for part in range(PARTS)]
    met, _ = materialize(first_place(spark.read.parquet(*parts)), "ngram-meetings")
    for done in (folder, *parts):
        remove_own(spark, done)
    c = F.col
    ordered = lambda a, b: (F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
    to_hub = met.where(_can_match(c("n"), c("place"), c("hub_n"), c("hub_place"), percent)).select(*ordered("set_id", "hub"))
    candidates = _candidates(to_hub, sets, percent)
    full, folder = _full_sets(candidates, docs, key, text, size)
    links = _verify(candidates, full, percent)
    remove_own(spark, folder)

    labels = connected_components(links)
    label = lambda of, name: labels.select(c("node").alias(of), c("label").alias(name))
    met = met.join(label("set_id", "own"), "set_id", "left").join(label("hub", "hubs"), "hub", "left") \
        .withColumns({"own": F.coalesce("own", "set_id"), "hubs": F.coalesce("hubs", "hub")})
    # Sets outside their hub's component are compared with whatever else is in the group. The hub is done.
    # Two sets meet in the first group they share. If that is among the first groups of both, the later ones are passed over.
    own = Window.partitionBy("set_id").orderBy("place", "group")
    early = F.when(F.row_number().over(own) <= EARLY, F.struct("place", "group"))
    met = met.withColumn("outside", c("own") != c("hubs")).withColumn("early", early) \
        .withColumn("early", F.array_sort(F.collect_list("early").over(Window.partitionBy("set_id")))["group"]) \
        .select("group", "set_id", "n", "place", "own", "outside", "early")
    x, y = met.where("outside").alias("x"), met.alias("y")
    first = F.get(F.array_intersect("x.early", "y.early"), 0)
    across = x.join(y, (c("x.group") == c("y.group")) & (c("x.own") != c("y.own")) & (~c("y.outside") | (c("x.set_id") < c("y.set_id")))
                    & _can_match(c("x.n"), c("x.place"), c("y.n"), c("y.place"), percent)
                    & (F.coalesce(first, "x.group") == c("x.group"))).select(*ordered("x.set_id", "y.set_id"))
    candidates = _candidates(across, sets, percent)
    if not candidates.isEmpty():
        full, folder = _full_sets(candidates, docs, key, text, size)
        # One link joins two components, so the most alike pair of each two goes first; the others follow if it fails.
        alike = F.struct(c("most") / (c("n_a") + c("n_b")), "a", "b")
        best, _ = materialize(_between(candidates, labels).groupBy("low", "high").agg(F.max_by(F.struct(candidates.columns), alike).alias("pair"))
                              .select("pair.*"), "ngram-best-pairs")
        links = links.unionByName(_verify(best, full, percent))
        labels = connected_components(links)
        rest = _verify(_between(candidates.join(best, ["a", "b"], "left_anti"), labels), full, percent)
        remove_own(spark, folder)
        if not rest.isEmpty():
            labels = connected_components(links.unionByName(rest))

    return smallest_members(members, "set_id", labels=labels) \
        .select(c("key").alias(key), c("n").cast("long").alias("n_shingles"), F.coalesce("smallest", "key").alias("component_id"))
