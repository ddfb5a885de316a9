"""The training-data operations as jobs over a folder of tables: functions of ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm import exact_topk, hard_negatives, infilling, jaccard_join, language_id, mixing, nn_descent, packing, quality, sharding, simhash, toxicity, warc
from skein.llm.sampling import bounded_sample
from skein.session import materialize
from skein.sources.tables import table

QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.5


def fold(key: str, folds: int) -> Column:
    """A row's fold, from the CRC-32 of its key as text: which rows a classifier must not learn from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled documents outside fold 2 of 4."""
    docs = table(spark, data_dir, "documents").withColumn("held_out", fold("doc_id", 4) == 2)
    model = language_id.fit(docs.where("not held_out"))
    return language_id.predict(docs, model).select("doc_id", "held_out", "lang_pred", "score")


def with_labels(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """Texts with their labels, for fitting; at most about ``most`` labels are used, so they can be broadcast."""
    return docs.join(F.broadcast(bounded_sample(labels, "doc_id", most)[0]), "doc_id")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is good text, learned from the labels outside fold 2 of 4."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    measured, _ = materialize(quality.with_statistics(docs).drop("text"), "quality-statistics")
    labels = table(spark, data_dir, "labels").select("doc_id", "quality").where(fold("doc_id", 4) != 2)
    known, _ = materialize(with_labels(measured, labels, quality.MAX_TRAINING_ROWS), "quality-labels")
    model = quality.fit(known)
    return quality.predict(measured, model).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from the labels outside fold 0 of 5."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    labels = table(spark, data_dir, "labels").select("doc_id", "toxic").where(fold("doc_id", 5) != 0)
    model = toxicity.fit(with_labels(docs, labels, toxicity.MAX_TRAINING_TEXTS))
    return toxicity.predict(docs, model).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every document, tokenized and packed into sequences of 4096 tokens.

    ``tokenizer`` is a vocabulary file; by default ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    return tokenize_and_pack(table(spark, data_dir, "documents"), tokenizer)


def tokenize_and_pack(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Cut tokenized documents into pieces, store these, and pack them."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    cut, _ = materialize(packing.pieces(docs, tokenizer), "token-pieces")
    return packing.pack(cut)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix takes whose sources weigh 5, 2, 1 in turn."""
    return mixing.mix_sources(table(spark, data_dir, "documents")).drop("copies")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read these back, and list what each record holds."""
    pages = table(spark, data_dir, "pages")
    archives = warc.write_archives(warc.payload_chunks(pages, "page_id", "html", "url"))
    found = warc.payload_index(warc.read_archives(archives))
    return found.select(F.col("record").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                        F.col("refers_to").cast("long").alias("refers_to"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, with shards of at most 64 MB of text."""
    return sharding.assign_shards(table(spark, data_dir, "documents"))


def best_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest integer scores of every fiftieth vector against all others."""
    return exact_topk.exact_top_k(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies of every document: five-word shingles, similarity 0.75 or more."""
    return jaccard_join.similar_documents(table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty nearest neighbours found for every twentieth vector."""
    return nn_descent.nearest(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of every document under SimHash fingerprints of three-word shingles, at most two bits apart."""
    return simhash.near_copies(table(spark, data_dir, "documents"))


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is rearranged for fill-in-the-middle training, with digests of the output and of the text restored from it."""
    found = infilling.digests(infilling.fill_in_middle(table(spark, data_dir, "documents")))
    return found.select(F.col("key").alias("doc_id"), "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256")


def mined_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector. Every seventh vector counts under the next of the ten labels, as a wrongly labelled one would."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = table(spark, data_dir, "embeddings").withColumn("label", label)
    return hard_negatives.hard_negatives(vectors, F.col("vec_id") % 100 == 0)
