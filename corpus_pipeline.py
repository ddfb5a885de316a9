"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and works on all documents that the stage before it
kept. ``run`` stores every stage's result as Parquet, so a lost executor repeats part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm import jaccard_join, jobs, language_id, mixing, quality
from skein.session import materialize
from skein.sources.tables import table

LEAST_QUALITY = 0.5
LEAST_LANGUAGE_SCORE = 0.5


def drop_poor_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that the quality classifier finds at least as likely good as bad."""
    labels = table(spark, data_dir, "labels").select("doc_id", "quality")
    known = jobs.with_labels(docs.select("doc_id", "text"), labels, quality.MAX_TRAINING_ROWS)
    known, _ = materialize(quality.with_statistics(known).drop("text"), "quality-statistics")
    scored = quality.predict(quality.with_statistics(docs, into="_stats"), quality.fit(known), "_stats", "_quality")
    return scored.where(F.col("_quality") >= LEAST_QUALITY).select(docs.columns)


def drop_unknown_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose language is recognised; all of them where no document has a language label to learn from."""
    model = language_id.fit(docs)
    if not model.languages:
        return docs
    found = language_id.predict(docs, model, into="_language", score="_sure")
    return found.where((F.col("_language") != language_id.UNDETERMINED) & (F.col("_sure") >= LEAST_LANGUAGE_SCORE)).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, that with the smallest id."""
    groups, _ = materialize(jaccard_join.similar_documents(docs), "near-copies")
    first = groups.where("doc_id = component_id").select("doc_id")
    if not first.groupBy("doc_id").count().where("count > 1").isEmpty():
        docs = docs.dropDuplicates(["doc_id"])
    return docs.join(first, "doc_id", "left_semi").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source has its share of the words."""
    copies = mixing.mix_sources(docs).where("copies > 0").select("doc_id", F.col("copies").alias("_copies"))
    return docs.join(copies, "doc_id").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into sequences of 4096 tokens."""
    return jobs.tokenize_and_pack(docs)


STAGES = [
    ("quality", drop_poor_text),
    ("language", drop_unknown_language),
    ("near copies", drop_near_copies),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs, _ = materialize(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
