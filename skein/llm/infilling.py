"""Rearrange texts for fill-in-the-middle training, on seekable compressed frames.

A text is stored as independent zstandard frames, each with the number of characters before it. A cut can then be
placed by opening the one or two frames that it falls into; all others are moved as they are. Frames written one
after the other are again a valid compressed stream, so an output text is simply its frames in their new order, and
a text of any length is read back frame by frame.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.session import materialize

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: The parts of an output text in order, by form.
ORDER = {"plain": ("text",), "psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}
MARKERS = {"text": b"", "prefix": PREFIX.encode(), "suffix": SUFFIX.encode(), "middle": MIDDLE.encode()}
FRAME_BYTES = 1 << 17
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20
SEED = 1



def _characters(data: bytes | memoryview) -> int:
    """Characters of UTF-8 bytes: those that do not continue another."""
    return int(np.count_nonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80))


def _cut_frames(text: memoryview, size: int) -> Iterator[memoryview]:
    """A text's bytes in pieces of at most ``size``, never inside a character; an empty text is one empty piece."""
    at = 0
    while True:
        end = min(at + size, len(text))
        while end < len(text) and (text[end] & 0xC0) == 0x80:
            end -= 1
        yield text[at:end]
        at = end
        if at >= len(text):
            return


def to_frames(docs: DataFrame, text: str = "text", frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """Whole texts as compressed frames: the other columns, then ``row, n, frame, start, chars, data``.

    ``row`` numbers the texts, ``n`` counts the characters of a text, ``start`` those before a frame and ``chars``
    those in it. Null counts as empty; an empty text has one empty frame. Store the result before using it, since
    ``row`` differs between runs.
    """

    @F.arrow_udf("array<struct<frame:int,start:bigint,chars:bigint,data:binary>>")
    def frames(column: pa.Array) -> pa.Array:
        pack, begins, found = zstandard.ZstdCompressor(level=3).compress, [0], ([], [], [], [])
        for value in column.fill_null(""):
            start = 0
            for i, piece in enumerate(_cut_frames(memoryview(value.as_buffer()), frame_bytes)):
                chars = _characters(piece)
                for values, x in zip(found, (i, start, chars, pack(piece)), strict=True):
                    values.append(x)
                start += chars
            begins.append(len(found[0]))
        kinds = pa.int32(), pa.int64(), pa.int64(), pa.binary()
        rows = pa.StructArray.from_arrays([pa.array(x, kind) for x, kind in zip(found, kinds, strict=True)], ["frame", "start", "chars", "data"])
        return pa.ListArray.from_arrays(pa.array(begins, pa.int32()), rows)

    numbered = docs.withColumns({"row": F.monotonically_increasing_id(), "n": F.char_length(F.coalesce(text, F.lit(""))).cast("long")})
    return numbered.withColumn("frames", frames(F.col(text))).drop(text).selectExpr("*", "inline(frames)").drop("frames")


def _chance(key: Column, number: int, seed: int) -> Column:
    """The ``number``-th (from 1) unsigned 32-bit number drawn for a key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * number - 7, 8), 16, 10).cast("long")


def choose_cuts(rows: DataFrame, key: str, seed: int = SEED, plain: int = PLAIN_PERCENT, suffix_first: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """Add each text's ``form`` and the characters of its prefix and middle, from its key and length alone.

    Of texts that have no ``marked`` column set and are not empty, ``plain`` percent stay as they are; of the others
    ``suffix_first`` percent begin with the suffix. The numbers are null for plain texts.
    """
    x, y, whole, first = (_chance(F.col(key), i, seed) for i in (1, 2, 3, 4))
    x, y = x % (F.col("n") + 1), y % (F.col("n") + 1)
    form = F.when((F.col("n") == 0) | F.col("marked") | (whole % 100 >= 100 - plain), "plain").when(first % 100 < suffix_first, "spm").otherwise("psm")
    cut = rows.withColumn("form", form)
    return cut.withColumns({"prefix_chars": F.when(F.col("form") != "plain", F.least(x, y)),
                            "middle_chars": F.when(F.col("form") != "plain", F.abs(x - y))})


def _after(text: bytes, chars: int) -> int:
    """Where the bytes of the first ``chars`` characters end."""
    leads = np.flatnonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)
    return int(leads[chars]) if chars < len(leads) else len(text)


def rearrange(frames: DataFrame) -> DataFrame:
    """The output texts, as frames: ``place`` orders those of a ``row``, ``data`` holds one or more zstandard frames.

    Only frames that a cut falls into are opened. A part begins with its marker, also if the part is empty.
    """

    @F.arrow_udf("array<struct<place:int,data:binary>>")
    def parts(start: pa.Array, chars: pa.Array, n: pa.Array, form: pa.Array, prefix: pa.Array, middle: pa.Array, data: pa.Array) -> pa.Array:
        pack, unpack = zstandard.ZstdCompressor(level=3).compress, zstandard.ZstdDecompressor().decompress
        begins, places, out = [0], [], []
        for begin, size, total, kind, a, b, frame in zip(*(x.to_pylist() for x in (start, chars, n, form, prefix, middle, data)), strict=True):
            spans = {"text": (0, total)} if kind == "plain" else {"prefix": (0, a), "middle": (a, a + b), "suffix": (a + b, total)}
            text, last = None, begin + size == total
            for order, name in enumerate(ORDER[kind]):
                low, high = spans[name]
                # A part's marker goes with the frame in which the part begins; the end of a text counts as its last frame.
                head = pack(MARKERS[name]) if MARKERS[name] and (begin <= low < begin + size or (last and low == total)) else b""
                low, high = max(low, begin), min(high, begin + size)
                if (low, high) == (begin, begin + size):
                    body = frame
                elif low < high:
                    text = unpack(frame) if text is None else text
                    body = pack(text[_after(text, low - begin):_after(text, high - begin)])
                else:
                    body = b""
                if head or body:
                    places.append(order)
                    out.append(head + body)
            begins.append(len(out))
        rows = pa.StructArray.from_arrays([pa.array(places, pa.int32()), pa.array(out, pa.binary())], ["place", "data"])
        return pa.ListArray.from_arrays(pa.array(begins, pa.int32()), rows)

    found = frames.withColumn("parts", parts("start", "chars", "n", "form", "prefix_chars", "middle_chars", "data")) \
        .withColumn("single", F.col("chars") == F.col("n")).drop("data", "start", "chars")
    return found.selectExpr("*", "inline(parts)").drop("parts") \
        .withColumn("place", F.col("place").cast("long") * (1 << 32) + F.col("frame")).drop("frame")


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = SEED) -> DataFrame:
    """Cut every whole text into prefix, middle and suffix and write the middle last.

    A row of the result is a piece of an output text: ``key, n, form, prefix_chars, middle_chars, row, single, place,
    data``. ``row`` tells texts apart, whatever their keys; ``single`` is true where the text was stored as one frame.
    Texts that hold a marker themselves stay plain, so every output can be turned back. A null key counts as empty text.
    ``to_text`` gives plain text, ``digests`` reads texts of any length in bounded memory.
    """
    marked = reduce(Column.__or__, (F.contains(F.col("text"), F.lit(marker)) for marker in (PREFIX, SUFFIX, MIDDLE)))
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).withColumn("marked", F.coalesce(marked, F.lit(False)))
    stored, _ = materialize(to_frames(rows), "text-frames")
    return rearrange(choose_cuts(stored, "key", seed)).drop("marked")


def read_frames(data: bytes) -> Iterator[bytes]:
    """What one or more zstandard frames hold, a bounded piece at a time."""
    with zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True) as reader:
        while piece := reader.read(FRAME_BYTES):
            yield piece


def to_text(output: DataFrame) -> DataFrame:
    """Output texts as strings: one row per text with ``key, form, output``. Each text must fit into memory."""

    @F.arrow_udf("string")
    def unpack(column: pa.Array) -> pa.Array:
        return pa.array([b"".join(read_frames(data)).decode() for data in column.to_pylist()], pa.string())

    whole = output.groupBy("row").agg(F.first("key").alias("key"), F.first("form").alias("form"),
                                      F.array_sort(F.collect_list(F.struct("place", "data")))["data"].alias("data"))
    return whole.select("key", "form", unpack(F.aggregate("data", F.lit(b""), lambda all_, x: F.concat(all_, x))).alias("output"))


class _Text:
    """Digests of one output text and of the text restored from it, fed piece by piece in the output's order."""

    def __init__(self) -> None:
        self.output, self.restored, self.part, self.suffix = hashlib.sha256(), hashlib.sha256(), b"", []

    def add(self, data: bytes, form: str) -> None:
        pieces = read_frames(data)
        first = next(pieces, b"")
        marker = first[:3] if form != "plain" and first[:3] in MARKERS.values() else b""
        self.part = marker or self.part
        if self.part == MARKERS["suffix"]:
            self.suffix.append((data, len(marker)))  # still compressed; it comes after the middle
        self.output.update(first)
        if self.part != MARKERS["suffix"]:
            self.restored.update(first[len(marker):])
        for piece in pieces:
            self.output.update(piece)
            if self.part != MARKERS["suffix"]:
                self.restored.update(piece)

    def digests(self) -> dict[str, str]:
        for data, skip in self.suffix:
            for piece in read_frames(data):
                self.restored.update(piece[skip:])
                skip = 0
        return {"output_sha256": self.output.hexdigest(), "restored_sha256": self.restored.hexdigest()}


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per text, whose pieces follow each other."""
    text, facts, schema, done = None, None, None, []
    for batch in batches:
        known = batch.drop_columns(["data"])
        schema = pa.schema([*known.schema, ("output_sha256", pa.string()), ("restored_sha256", pa.string())])
        for row, data in zip(known.to_pylist(), batch.column("data"), strict=True):
            if text is None or row["row"] != facts["row"]:
                if text:
                    done.append(facts | text.digests())
                text, facts = _Text(), row
            text.add(data.as_py(), row["form"])
        yield pa.RecordBatch.from_pylist(done, schema)
        done = []
    if text:
        yield pa.RecordBatch.from_pylist([facts | text.digests()], schema)


def digests(output: DataFrame) -> DataFrame:
    """SHA-256 of every output text and of the text restored from it: one row per text, with its other columns.

    The pieces of texts stored as one frame already follow each other; only those of longer texts are shuffled. Texts
    are read in order, and memory holds no more than one compressed suffix.
    """
    needed = output.drop("place")
    longer = output.where("not single").repartition("row").sortWithinPartitions("row", "place").drop("place")
    schema = ", ".join(f"`{name}` {kind}" for name, kind in needed.drop("data").dtypes) + ", output_sha256 string, restored_sha256 string"
    return needed.where("single").mapInArrow(_digest, schema).unionByName(longer.mapInArrow(_digest, schema))
