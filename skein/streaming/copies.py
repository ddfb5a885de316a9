"""Pass every record of a stream once, with one bit of state for each.

A log may hold copies of a record, and a copy may arrive at any time after the first. Remembering
each record under its own key would fill the state store with the whole log's identities; a bitmap
per block of offsets takes an eighth of a byte per record of a dense log.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import BinaryType, DataType, StringType, StructField, StructType, TimestampType

from skein.sources.topics import RECORD_ID

BLOCK = 1 << 15  # offsets that share a state entry


def _packed(name: str, kind: DataType) -> Column:
    """A column in a form that pandas carries unchanged: binary or text."""
    if isinstance(kind, (BinaryType, StringType)):
        return F.col(name)
    if isinstance(kind, TimestampType):
        return F.unix_micros(name).cast("string").alias(name)
    return F.to_json(F.struct(name)).alias(name)


def _unpacked(field: StructField) -> Column:
    name, kind = field.name, field.dataType
    if isinstance(kind, (BinaryType, StringType)):
        return F.col(name)
    if isinstance(kind, TimestampType):
        return F.timestamp_micros(F.col(name).cast("bigint")).alias(name)
    return F.from_json(name, StructType([field]))[name].alias(name)


def _keep_new(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The rows of one block of offsets that no earlier row, of this or any earlier micro-batch, has repeated."""
    seen = np.frombuffer(state.get[0], np.uint8).copy() if state.exists else np.zeros(BLOCK // 8, np.uint8)
    for frame in frames:
        place = frame["offset"].to_numpy() & (BLOCK - 1)
        new = ((seen[place >> 3] >> (place & 7)) & 1 == 0) & ~frame["offset"].duplicated().to_numpy()
        np.bitwise_or.at(seen, place[new] >> 3, (1 << (place[new] & 7)).astype(np.uint8))
        yield frame.loc[new].drop(columns="_block")
    state.update((seen.tobytes(),))


def first_copies(stream: DataFrame) -> DataFrame:
    """One row per record (``topic, partition, offset``, never null), however late its copies arrive; no watermark.

    Other columns keep their values and types. A table that is no stream needs no state and gives the same rows.
    """
    if not stream.isStreaming:
        return stream.dropDuplicates(RECORD_ID)
    carried = [f for f in stream.schema if f.name not in RECORD_ID]
    packed = stream.select(*RECORD_ID, *(_packed(f.name, f.dataType) for f in carried))
    blocks = packed.withColumn("_block", F.shiftright("offset", BLOCK.bit_length() - 1)).groupBy("topic", "partition", "_block")
    once = blocks.applyInPandasWithState(_keep_new, packed.schema, "seen binary", "append", GroupStateTimeout.NoTimeout)
    return once.select(*RECORD_ID, *(_unpacked(f) for f in carried))
