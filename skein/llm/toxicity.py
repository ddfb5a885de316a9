"""Toxicity scores: logistic regression over hashed word n-grams and skip-grams, trained by FTRL-proximal.

Each training task works through a bounded shard of labelled texts with its own rate for
every coordinate; the shards' weights are averaged. The L1 term leaves few weights other
than zero, so the model that is broadcast stays small.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.llm import text_arrays as ta
from skein.llm.sampling import bounded_sample

BUCKET_BITS = 20
STEM_BYTES = 4  # words also count by their first bytes, so that unseen endings are recognised
GRAMS = ((), (1,), (2,))  # words, pairs, pairs that skip a word
MAX_TRAINING_TEXTS = 40_000
SHARD_TEXTS = 10_000
EPOCHS = 4
ALPHA, BETA, L1, L2 = 0.7, 1.0, 8.0, 0.5  # the strong L1 term keeps only evidence that many texts share
PUNCTUATION = np.isin(np.arange(256), [ord(c) for c in ".,;:!?\"'()[]*"])


def features(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Distinct buckets of every text, block by block: first row, end row, buckets, their texts.

    Punctuation parts words as white space does, and ASCII letters count in lower case.
    """
    for first, end, data, offsets in ta.blocks(texts):
        data = np.where(PUNCTUATION[data], np.uint8(0x20), ta.LOWER[data])
        starts, ends, firsts = ta.word_spans(data, offsets)
        words = ta.hash_spans(data, starts, ends)
        stems = ta.hash_spans(data, starts, np.minimum(ends, starts + STEM_BYTES)) ^ np.uint64(1)
        found = [ta.grams(words, firsts, steps) for steps in GRAMS] + [ta.grams(stems, firsts, ())]
        buckets, text = ta.distinct_per_text(np.concatenate([h for h, _ in found]),
                                             np.concatenate([t for _, t in found]), BUCKET_BITS)
        yield first, end, buckets, text


@dataclass
class ToxicityModel:
    """Buckets with a weight other than zero, their weights, and the intercept."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, texts: pa.Array) -> np.ndarray:
        table = np.zeros(1 << BUCKET_BITS)
        table[self.buckets] = self.weights
        out = np.zeros(len(texts))
        for first, end, buckets, text in features(texts):
            out[first:end] = np.bincount(text, table[buckets], end - first)
        return 1 / (1 + np.exp(-np.clip(out + self.intercept, -35, 35)))


def _train(rows: list[np.ndarray], labels: np.ndarray) -> tuple[np.ndarray, float]:
    """FTRL-proximal over one shard; the last coordinate is the intercept, which has no L1 term."""
    z, n = np.zeros((1 << BUCKET_BITS) + 1), np.zeros((1 << BUCKET_BITS) + 1)
    l1 = np.full(len(z), L1)
    l1[-1] = 0

    def weights(at: np.ndarray | slice) -> np.ndarray:
        return -np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1[at], 0) / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    order = np.random.default_rng(3)
    for _ in range(EPOCHS):
        for i in order.permutation(len(rows)):
            at = rows[i]
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[i]
            grown = n[at] + gradient ** 2
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / ALPHA * w
            n[at] = grown
    final = weights(slice(None))
    return final[:-1], float(final[-1])


def fit(labelled: DataFrame, text: str = "text", label: str = "toxic", key: str = "doc_id",
        max_texts: int = MAX_TRAINING_TEXTS) -> ToxicityModel:
    """Learn from rows with a 0/1 label; at most about ``max_texts``, picked by a hash of ``key``.

    Null labels are ignored, null texts count as empty. Without labelled rows every text scores 0.5.
    """
    rows, size = bounded_sample(labelled.select(F.col(key).alias("key"), F.col(text).alias("text"),
                                                F.col(label).cast("double").alias("label"))
                                .where("label is not null"), "key", max_texts)
    shards = max(1, -(-size // SHARD_TEXTS))

    @F.arrow_udf("array<int>")
    def buckets_of(texts: pa.Array) -> pa.Array:
        parts, sizes = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
        for first, end, buckets, owner in features(texts):
            parts.append(buckets)
            sizes.append(np.bincount(owner, minlength=end - first))
        return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)), pa.int32()),
                                        pa.array(np.concatenate(parts), pa.int32()))

    def train(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("key")
        ends = np.array([1 << BUCKET_BITS])
        weights, intercept = _train([np.concatenate([b, ends]) for b in shard["buckets"]], shard["label"].to_numpy())
        kept = np.flatnonzero(weights)
        return pd.DataFrame({"bucket": np.append(kept, -1), "weight": np.append(weights[kept], intercept)})

    sharded = rows.select(F.pmod(F.xxhash64("key", F.lit(1)), F.lit(shards)).alias("shard"), F.col("key").cast("string").alias("key"),
                          buckets_of("text").alias("buckets"), "label")
    found = sharded.groupBy("shard").applyInPandas(train, "bucket int, weight double") \
        .groupBy("bucket").agg((F.sum("weight") / shards).alias("weight")).toArrow().to_pandas()
    own = found["bucket"] >= 0
    return ToxicityModel(found.loc[own, "bucket"].to_numpy(int), found.loc[own, "weight"].to_numpy(float),
                         float(found.loc[~own, "weight"].sum()))


def predict(docs: DataFrame, model: ToxicityModel, text: str = "text", into: str = "score") -> DataFrame:
    """Add the probability (0 to 1) that a whole text is toxic, replacing a column of that name.

    A null text counts as empty, and an empty text scores by the intercept alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(texts))

    return docs.withColumn(into, score(F.col(text)))
