"""Shards of bounded size by extendible hashing.

Rows are addressed by hash bits. A directory maps bit prefixes to shards: a shard holds the
shortest prefix whose rows fit the byte limit, so only what is too large splits on another bit.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.session import materialize

SHARD_BYTES = 64 << 20
ADDRESS_BITS = 62  # of each of the two address words
SPARE_BITS = 5  # how much finer than the average shard the counts are


def assign_shards(rows: DataFrame, key: str = "doc_id", text: str = "text", limit: int = SHARD_BYTES) -> DataFrame:
    """The shard of every row: ``key, bytes, shard, depth, shard_bytes``.

    ``bytes`` is the text's UTF-8 length (null: 0). ``shard`` is the bit prefix as text, ``depth`` its length;
    a table that fits one shard has the empty prefix. Rows that repeat a key stay together until they are too
    large, then split on bits that differ between rows. Only a row that is itself larger than ``limit`` has a
    shard above it, of its own.
    """
    # The second address word tells rows of one key apart. It depends on a row's place in the scan, so the
    # addresses are stored once and stay the same if a task is repeated.
    bits = lambda word: F.lpad(F.bin(F.shiftrightunsigned(word, 64 - ADDRESS_BITS)), ADDRESS_BITS, "0")
    stored, _ = materialize(rows.select(
        F.col(key).alias("key"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("bytes"),
        F.xxhash64(F.col(key)).alias("word"), F.xxhash64(F.col(key), F.monotonically_increasing_id()).alias("word_2")), "shard-addresses")
    addressed = stored.select("key", "bytes", F.concat(bits(F.col("word")), bits(F.col("word_2"))).alias("address"))
    total = stored.agg(F.sum("bytes")).first()[0] or 0

    # Each pass counts bytes under prefixes of one more range of bits, and settles every prefix that fits.
    # The first range reaches below the average shard, so further passes see only rows of crowded prefixes.
    directory, crowded, above = None, addressed, 0
    depth = max(1, math.ceil(math.log2(max(1, total / limit))) + SPARE_BITS)
    while True:
        depth = min(depth, 2 * ADDRESS_BITS)
        fine = crowded.groupBy(F.substring("address", 1, depth).alias("fine")).agg(F.sum("bytes").alias("bytes"), F.count("*").alias("n"))
        fine, _ = materialize(fine, "shard-counts")
        levels = fine.select("fine", "bytes", "n", F.explode(F.sequence(F.lit(above), F.lit(depth))).alias("depth")) \
            .withColumn("shard", F.substring("fine", F.lit(1), F.col("depth")))
        sizes = levels.groupBy("shard", "depth").agg(F.sum("bytes").alias("shard_bytes"), F.sum("n").alias("n"))
        fits = (F.col("shard_bytes") <= limit) | (F.col("n") == 1) | (F.col("depth") == 2 * ADDRESS_BITS)
        settled = levels.select("fine", "shard", "depth").join(sizes.where(fits), ["shard", "depth"]) \
            .groupBy("fine").agg(F.min(F.struct("depth", "shard", "shard_bytes")).alias("found"))
        settled, _ = materialize(settled.select("fine", "found.*", F.lit(depth).alias("bits")), "shard-directory")
        directory = settled if directory is None else directory.unionByName(settled)
        left = fine.join(settled, "fine", "left_anti")
        if left.isEmpty():
            break
        crowded = crowded.withColumn("fine", F.substring("address", 1, depth)).join(left.select("fine"), "fine", "left_semi").drop("fine")
        above, depth = depth, depth + 2 * SPARE_BITS
    used = [r.bits for r in directory.select("bits").distinct().collect()]
    found = None
    for depth in used:
        part = addressed.withColumn("fine", F.substring("address", 1, depth)) \
            .join(directory.where(F.col("bits") == depth), "fine")
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = addressed.select("*", F.lit("").alias("shard"), F.lit(0).alias("depth"), F.lit(0).cast("long").alias("shard_bytes"))
    return found.select(F.col("key").alias(key), "bytes", "shard", "depth", "shard_bytes")
