"""Named Parquet tables in a folder, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TOPIC_RECORDS = "topic_records"
OFFSET_COMMITS = "offset_commits"
SPAN_RECORDS = "span_records"
OTLP_BATCHES = "otlp_batches"
SENSOR_READINGS = "sensor_readings"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; Spark prunes columns and pushes filters into the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


# Files per micro-batch when a stream works through a table: bounds each batch, and
# with ``availableNow`` the backlog is processed as a series of such batches.
FILES_PER_TRIGGER = 1000


def stream_table(spark: SparkSession, folder: str, name: str, schema: StructType | str | None = None,
                 files_per_trigger: int | None = FILES_PER_TRIGGER) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` as a stream: files already there, then files added later.

    The path is given as a one-character glob, which the file stream source
    accepts for a folder of part files and for a single-file table alike. The
    schema defaults to the table's own.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")
