"""Group texts whose SimHash fingerprints differ in at most two bits.

A fingerprint is cut into 16 segments of 4 bits, and the number of set bits in each segment makes it a point in a
grid of 16 dimensions. Changing one bit moves the point by one step along one axis, so the Manhattan distance of two
points never exceeds the number of bits in which their fingerprints differ. Fingerprints within two bits therefore
meet in the cell of one of them or half-way between: each goes to its own cell and those one step away, and pairs
that meet are verified on all 64 bits.

Cells that very many fingerprints share, as in a large group of near copies, are not paired up. Their fingerprints
go on to the finest grid, where a segment is one bit: what meets in a cell of that grid is at most one bit from it,
so no more than 65 fingerprints do, and all of them are linked.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skein.llm.components import smallest_members
from skein.session import materialize

WORDS = 3
BITS = 64
SEED = 42
SEGMENT = 4
CROWD = 64  # fingerprints in a cell from which they go on to the finest grid
SLICE = 1 << 20  # bytes of a text worked on at once
WHITE = re.compile(rb"[\x20\x09-\x0D]")


def _shingles(text: bytes, size: int) -> Iterator[list[bytes]]:
    """Word shingles of a text, repeats included, slice by slice; a text with fewer words is one shingle."""
    words, at, found = [], 0, False
    while at < len(text):
        gap = WHITE.search(text, at + SLICE)
        end = gap.start() if gap else len(text)
        words += text[at:end].lower().split()  # bytes: lower-cases and splits ASCII only
        at = end
        if len(words) >= size:
            yield [b" ".join(group) for group in zip(*(words[i:] for i in range(size)))]
            words, found = words[len(words) - size + 1:], True
    if words and not found:
        yield [b" ".join(words)]


def fingerprint(text: bytes, size: int = WORDS) -> int:
    """A signed 64-bit number: a bit is set if it is in the hashes of more than half the shingles; 0 without words."""
    ones, total = np.zeros(BITS, np.int64), 0
    for shingles in _shingles(text, size):
        hashes = np.array([xxhash.xxh64_intdigest(shingle, SEED) for shingle in shingles], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
        total += len(hashes)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def with_fingerprint(docs: DataFrame, text: str = "text", size: int = WORDS, into: str = "print") -> DataFrame:
    """Add the fingerprint of each whole text; null counts as empty."""

    @F.arrow_udf("bigint")
    def prints(column: pa.Array) -> pa.Array:
        return pa.array([fingerprint(bytes(value.as_buffer()), size) for value in column.fill_null("")], pa.int64())

    return docs.withColumn(into, prints(F.col(text)))


def grid_cells(print_: Column) -> Column:
    """A fingerprint's cell, with 4 bits for the set bits of each segment, and all cells one step away."""
    one = F.lit(1).cast("bigint")
    counts = {low: F.bit_count(F.shiftrightunsigned(print_, low).bitwiseAND(0xF)) for low in range(0, BITS, SEGMENT)}
    own = reduce(Column.__add__, (F.shiftleft(n.cast("bigint"), low) for low, n in counts.items()))
    up = [F.when(n < SEGMENT, own + F.shiftleft(one, low)) for low, n in counts.items()]
    down = [F.when(n > 0, own - F.shiftleft(one, low)) for low, n in counts.items()]
    return F.array_compact(F.array(own, *up, *down))


def links(prints: DataFrame) -> DataFrame:
    """Links that connect all distinct fingerprints (``print``) within two bits of each other: ``a, b``.

    Not every such pair is returned, but its two fingerprints are always connected.
    """
    met = prints.select("print", F.explode(grid_cells(F.col("print"))).alias("cell"))
    cell = Window.partitionBy("cell").orderBy("print")
    later = F.collect_list("print").over(cell.rowsBetween(1, CROWD - 1))
    met = met.withColumns({"later": later, "crowded": F.count("*").over(Window.partitionBy("cell")) > CROWD})
    close = F.filter("later", lambda other: F.bit_count(other.bitwiseXOR(F.col("print"))) <= 2)
    met = met.select("print", "crowded", F.when(~F.col("crowded"), close).alias("close")).where("crowded or size(close) > 0")
    met, _ = materialize(met, "fingerprint-meetings")

    one_bit = [F.col("print").bitwiseXOR(F.shiftleft(F.lit(1).cast("bigint"), i)) for i in range(BITS)]
    finest = met.where("crowded").select("print").distinct().select("print", F.explode(F.array("print", *one_bit)).alias("cell"))
    starred = finest.select("print", F.min("print").over(Window.partitionBy("cell")).alias("b")).where("print != b")
    return met.where("not crowded").select(F.col("print").alias("a"), F.explode("close").alias("b")) \
        .unionByName(starred.withColumnRenamed("print", "a"))


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = WORDS) -> DataFrame:
    """The group of every document under fingerprints at most two bits apart: ``key, fingerprint, component_id``.

    ``fingerprint`` is 16 hex digits; ``component_id`` is the smallest key that can be reached. Shingles are ``size``
    words parted by ASCII white space, with A-Z in lower case; with fewer words the whole sequence is the only one.
    Null texts and texts without words have fingerprint zero and are linked like all others. Every row gives a row,
    repeated keys and null keys included; a null key stays null unless its group has another.
    """
    signed, _ = materialize(with_fingerprint(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), size=size).drop("text"), "fingerprints")
    prints, _ = materialize(signed.select("print").distinct(), "distinct-fingerprints")
    return smallest_members(signed, "print", links(prints)).select(
        F.col("key").alias(key), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
        F.coalesce("smallest", "key").alias("component_id"))
