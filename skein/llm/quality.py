"""Quality scores: a Gaussian kernel over document statistics, approximated by random Fourier features.

Every text is reduced to a short vector of statistics. Ridge regression on the random
features is fitted from normal equations that tasks sum over their rows; isotonic
regression then turns the raw scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.llm import text_arrays as ta
from skein.llm.sampling import bounded_sample

MAX_TRAINING_ROWS = 100_000
FEATURES = 384
BANDWIDTH = 4.0
RIDGE = 1e-3
FIT_TASKS = 8
CALIBRATION_BINS = 1000

# Byte classes counted per text.
OTHER, LOWER, UPPER, DIGIT, SPACE, LINE, STOP, QUOTE, SYMBOL, WIDE = range(10)
CLASS = np.full(256, OTHER, np.uint8)
CLASS[ord("a"):ord("z") + 1] = LOWER
CLASS[ord("A"):ord("Z") + 1] = UPPER
CLASS[ord("0"):ord("9") + 1] = DIGIT
CLASS[ta.WHITE] = SPACE
CLASS[ord("\n")] = LINE
CLASS[[ord(c) for c in ".,;:?"]] = STOP
CLASS[[ord(c) for c in "'\"()-"]] = QUOTE
CLASS[[ord(c) for c in "!#$%&*+/<=>@[\\]^_`{|}~"]] = SYMBOL
CLASS[0x80:] = WIDE
STATISTICS = 19


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics per text: shares of byte classes, word lengths, repetition and line shape."""
    out = np.zeros((len(texts), STATISTICS), np.float32)
    for first, end, data, offsets in ta.blocks(texts):
        n = end - first
        size = np.maximum(np.diff(offsets), 1)
        text = np.repeat(np.arange(n), np.diff(offsets))
        classes = np.bincount(text * 10 + CLASS[data], minlength=n * 10).reshape(n, 10)
        starts, ends, firsts = ta.word_spans(data, offsets)
        lower = ta.LOWER[data]
        words = ta.hash_spans(lower, starts, ends)
        count = np.maximum(np.diff(firsts), 1)
        owner = np.repeat(np.arange(n), np.diff(firsts))
        lengths = ends - starts
        per_text = lambda values: np.bincount(owner, values, n) / count
        pairs, pair_text = ta.grams(words, firsts, (1,))
        spread = lambda hashes, of: np.bincount(ta.distinct_per_text(hashes, of, 40)[1], minlength=n)
        mean = per_text(lengths)
        lines = classes[:, LINE] + 1
        ending = CLASS[data[ends - 1]] if len(ends) else np.zeros(0, np.uint8)
        repeated = np.zeros(len(words))
        repeated[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
        out[first:end] = np.column_stack([
            classes / size[:, None],
            np.minimum(mean, 40) / 10,
            np.minimum(np.sqrt(np.maximum(per_text(lengths.astype(float) ** 2) - mean ** 2, 0)), 40) / 10,
            spread(words, owner) / count,
            spread(pairs, pair_text) / count,
            per_text(repeated),
            per_text(ending == SYMBOL),
            per_text((CLASS[data[starts]] == UPPER) & (CLASS[data[np.minimum(starts + 1, ends - 1)]] == UPPER)),
            np.log1p(count) / 5,
            np.log1p(count / lines) / 5,
        ])
    return out


@dataclass
class QualityModel:
    """Scaling of the statistics, random frequencies and phases, ridge weights, and calibration steps."""

    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray  # raw scores, ascending
    values: np.ndarray  # probability at each step

    def features(self, stats: np.ndarray) -> np.ndarray:
        scaled = np.clip((stats - self.mean) / self.scale, -8, 8)
        waves = np.cos(scaled @ self.frequencies + self.phases) * np.sqrt(2 / len(self.phases))
        return np.column_stack([waves, np.ones(len(stats))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.raw(stats), self.steps, self.values), 0, 1)


def isotonic(means: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to ``means`` in weighted squares (pool adjacent violators)."""
    pools: list[list[float]] = []  # mean, weight, members
    for mean, size in zip(means, sizes, strict=True):
        pools.append([float(mean), float(size), 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            mean_2, size_2, n_2 = pools.pop()
            mean_1, size_1, n_1 = pools.pop()
            pools.append([(mean_1 * size_1 + mean_2 * size_2) / (size_1 + size_2), size_1 + size_2, n_1 + n_2])
    return np.concatenate([np.full(n, mean) for mean, _, n in pools]) if pools else np.zeros(0)


def with_statistics(docs: DataFrame, text: str = "text", into: str = "stats") -> DataFrame:
    """Add the statistics of every whole text as an array column; a null text counts as empty."""

    @F.arrow_udf("array<float>")
    def measure(texts: pa.Array) -> pa.Array:
        stats = statistics(texts)
        return pa.ListArray.from_arrays(np.arange(0, stats.size + 1, STATISTICS, dtype=np.int32), pa.array(stats.ravel()))

    return docs.withColumn(into, measure(F.col(text)))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), STATISTICS)


def fit(labelled: DataFrame, stats: str = "stats", label: str = "quality", key: str = "doc_id",
        max_rows: int = MAX_TRAINING_ROWS, seed: int = 5) -> QualityModel:
    """Learn from rows with statistics and a 0/1 label; at most about ``max_rows``, picked by a hash of ``key``.

    Without labelled rows every text scores 0.5; with one class only, that class.
    """
    rows, _ = bounded_sample(labelled.select(F.col(key).alias("key"), F.col(stats).alias("stats"),
                                             F.col(label).cast("double").alias("label"))
                             .where("stats is not null and label is not null"), "key", max_rows)
    columns = [F.col("stats")[i].cast("double") for i in range(STATISTICS)]
    moments = rows.agg(*[F.avg(c) for c in columns], *[F.stddev_pop(c) for c in columns]).first()
    filled = np.array([0.0 if v is None else v for v in moments])
    rng = np.random.default_rng(seed)
    model = QualityModel(filled[:STATISTICS], np.maximum(filled[STATISTICS:], 1e-3),
                         rng.normal(size=(STATISTICS, FEATURES)) / BANDWIDTH, rng.uniform(0, 2 * np.pi, FEATURES),
                         np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.5))

    def normal_equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per task: the summed products of features with each other and with the label."""
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            for at in range(0, len(batch), 4096):
                part = batch.slice(at, 4096)
                x = model.features(_matrix(part.column(0)))
                total += x.T @ np.column_stack([x, part.column(1).to_numpy()])
        yield pa.record_batch([pa.array([total.tobytes()])], ["total"])

    # The sample is bounded and so is the number of tasks: a few matrices of fixed size reach the driver.
    spread = rows.select("stats", "label").coalesce(FIT_TASKS)
    total = sum((np.frombuffer(r.total).reshape(FEATURES + 1, FEATURES + 2)
                 for r in spread.mapInArrow(normal_equations, "total binary").collect()),
                np.zeros((FEATURES + 1, FEATURES + 2)))
    size = total[-1, -2]
    if not size:
        return model
    model.weights = np.linalg.solve(total[:, :-1] + RIDGE * size / FEATURES * np.eye(FEATURES + 1), total[:, -1])

    @F.arrow_udf("double")
    def raw(column: pa.Array) -> pa.Array:
        return pa.array(model.raw(_matrix(column)))

    # Rounded raw scores are the calibration bins: their number depends on the range of scores, not on the rows.
    bins = spread.withColumn("bin", F.round(F.greatest(F.lit(-2.0), F.least(F.lit(3.0), raw("stats"))) * CALIBRATION_BINS)) \
        .groupBy("bin").agg(F.avg("label").alias("mean"), F.count("*").alias("n")).orderBy("bin").toArrow().to_pandas()
    model.steps = bins["bin"].to_numpy() / CALIBRATION_BINS
    model.values = isotonic(bins["mean"].to_numpy(), bins["n"].to_numpy())
    return model


def predict(docs: DataFrame, model: QualityModel, stats: str = "stats", into: str = "score") -> DataFrame:
    """Add the probability (0 to 1) that a text is good, replacing a column of that name."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(_matrix(column)))

    return docs.withColumn(into, score(F.col(stats)))
