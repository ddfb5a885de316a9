"""Language identification: multinomial naive Bayes over hashed character n-grams.

Counting runs in Spark tasks over a bounded sample of labelled texts; the matrix of
log-probabilities (languages x buckets) has a fixed size per language and is broadcast.
Scoring gathers the matrix columns of every n-gram of a whole text.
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

BUCKET_BITS = 15
ORDERS = ((), (1,), (1, 2))  # single characters, pairs, triples
MAX_TRAINING_TEXTS = 50_000
SMOOTHING = 0.5
# The posterior counts at most this many n-grams, so that a long text is not certain by its length alone.
EVIDENCE = 200
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """Languages in ascending order and the log-probability of each bucket in each language."""

    languages: list[str]
    log_probs: np.ndarray  # buckets x languages

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Most likely language (its number) and its tempered posterior for every text."""
        best, sure = np.zeros(len(texts), np.int64), np.zeros(len(texts))
        for first, end, data, offsets in ta.blocks(texts):
            total, size = np.zeros((end - first, len(self.languages))), np.zeros(end - first)
            for buckets, text in _buckets(data, offsets):
                if len(text):
                    begins = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]]))
                    total[text[begins]] += np.add.reduceat(self.log_probs[buckets], begins, axis=0)
                    size += np.bincount(text, minlength=end - first)
            size = np.maximum(size, 1)[:, None]
            logit = total / size * np.minimum(size, EVIDENCE)
            odds = np.exp(logit - logit.max(axis=1, keepdims=True))
            best[first:end] = odds.argmax(axis=1)
            sure[first:end] = odds.max(axis=1) / odds.sum(axis=1)
        return best, sure


def _buckets(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    codes, firsts = ta.characters(data, offsets)
    for steps in ORDERS:
        hashes, text = ta.grams(codes, firsts, steps)
        yield (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), text


def fit(labelled: DataFrame, text: str = "text", label: str = "lang", key: str = "doc_id",
        max_texts: int = MAX_TRAINING_TEXTS) -> LanguageModel:
    """Learn from rows with a label; at most about ``max_texts`` of them, picked by a hash of ``key``.

    Rows with a null label or text are ignored. Without any row the model knows no language.
    """
    rows = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(label).alias("label")) \
        .where("text is not null and label is not null")
    rows, _ = bounded_sample(rows, "key", max_texts)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables: dict[str, np.ndarray] = {}
        for batch in batches:
            names = np.array(batch.column(1).to_pylist(), object)
            for name in set(names):
                table = tables.setdefault(name, np.zeros(1 << BUCKET_BITS, np.int64))
                texts = batch.column(0).filter(pa.array(names == name))
                for _, _, data, offsets in ta.blocks(texts):
                    for buckets, _ in _buckets(data, offsets):
                        table += np.bincount(buckets, minlength=len(table))
        for name, table in tables.items():
            seen = np.flatnonzero(table)
            yield pa.record_batch([pa.array([name] * len(seen), pa.string()), pa.array(seen, pa.int32()),
                                   pa.array(table[seen], pa.int64())], ["label", "bucket", "n"])

    counts = rows.select("text", "label").mapInArrow(count, "label string, bucket int, n long") \
        .groupBy("label", "bucket").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    languages = sorted(counts["label"].unique())
    table = np.full((1 << BUCKET_BITS, len(languages)), SMOOTHING)
    table[counts["bucket"].to_numpy(int), [languages.index(x) for x in counts["label"]]] += counts["n"].to_numpy(float)
    return LanguageModel(languages, np.log(table / table.sum(axis=0)))


def predict(docs: DataFrame, model: LanguageModel, text: str = "text", into: str = "lang_pred",
            score: str = "score") -> DataFrame:
    """Add the predicted language and its probability (0 to 1) to every row, replacing columns of those names.

    Null texts, texts without letters and all texts under an empty model are ``und`` with score 0.
    """
    if not model.languages:
        return docs.withColumns({into: F.lit(UNDETERMINED), score: F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang:string,score:double>")
    def classify(texts: pa.Array) -> pa.Array:
        best, sure = shared.value.score(texts)
        names = pa.array(shared.value.languages).take(pa.array(best))
        return pa.StructArray.from_arrays([names, pa.array(sure)], ["lang", "score"])

    found = F.when(F.col(text).rlike(r"\p{L}"), classify(F.col(text)))
    return docs.withColumn("_found_language", found).withColumns({
        into: F.coalesce(F.col("_found_language.lang"), F.lit(UNDETERMINED)),
        score: F.coalesce(F.col("_found_language.score"), F.lit(0.0)),
    }).drop("_found_language")
