"""Pack documents into fixed-length token sequences by bin completion.

Documents become pieces of at most one sequence. Pieces are packed in large groups, by their
length counts: the largest piece opens a sequence, the undominated fillings of the room beside
it are tried fullest first, and the search is cut when its waste can no longer beat the
incumbent, which best-fit packing supplies.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEQUENCE_TOKENS = 4096
END_ID = 1
GROUP_PIECES = 50_000
CACHED_WORDS = 1_500_000  # per worker, about 250 MB
SEARCH_STEPS = 60_000  # steps of the search per group; after them the incumbent stands
TRIES = 4  # fillings tried beside one opening piece


#: A word that ends in an ASCII or Latin-1 letter or a digit, and ASCII punctuation: tokens never span that border.
PUNCTUATED = re.compile(rb"(.*(?:[0-9A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf]))([!-/:-@\[-`{-~]+)\Z", re.DOTALL)


def _folded(text: bytes) -> bytes:
    """A text in ASCII lower case, as the vocabulary has it, so that fewer distinct words are encoded.

    Texts with markup of special tokens or with combining marks stay as they are: there, case can change the ids.
    """
    return text if b"<|" in text or b"\xcc" in text or b"\xcd" in text else text.lower()


class WordTokenizer:
    """Token ids of texts, word by word: no token of this vocabulary spans white space, so each word is encoded once."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers, the end id last."""
        split = [_folded(text).split() for text in texts]
        words = set().union(*split)
        if len(self.known) > CACHED_WORDS:
            self.known = {}  # frequent words are soon back
        new = words.difference(self.known)
        # "house," is "house" and ","; most words with punctuation need no encoding of their own.
        parted = {w: found.groups() for w in new if b"<|" not in w and (found := PUNCTUATED.match(w))}
        whole = list(new.difference(parted).union(*parted.values()).difference(self.known))
        encoded = self.tokenizer.encode_batch_fast([w.decode() for w in whole], add_special_tokens=False)
        self.known.update(zip(whole, (np.array(e.ids, "<u4").tobytes() for e in encoded), strict=True))
        self.known.update({w: self.known[word] + self.known[marks] for w, (word, marks) in parted.items()})
        end = np.array([END_ID], "<u4").tobytes()
        return [b"".join(map(self.known.__getitem__, words)) + end for words in split]


_tokenizers: dict[str, WordTokenizer] = {}


def pieces(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenize whole texts and cut them into pieces: ``key, piece, start, length, ids_crc32``.

    ``tokenizer`` is the path of a vocabulary file that every worker can read. A null text counts as
    empty and has the end id alone. Only documents longer than a sequence have more than one piece.
    """

    @F.arrow_udf("array<struct<start:bigint,length:bigint,ids_crc32:bigint>>")
    def cut(column: pa.Array) -> pa.Array:
        encoder = _tokenizers.setdefault(tokenizer, None) or WordTokenizer(tokenizer)
        _tokenizers[tokenizer] = encoder
        ends, start, length, crc = [0], [], [], []
        column = column.cast(pa.large_binary())
        for at in range(0, len(column), 128):
            for ids in encoder.encode([t or b"" for t in column.slice(at, 128).to_pylist()]):
                for first in range(0, len(ids) // 4, SEQUENCE_TOKENS):
                    part = ids[4 * first:4 * (first + SEQUENCE_TOKENS)]
                    start.append(first)
                    length.append(len(part) // 4)
                    crc.append(zlib.crc32(part))
                ends.append(len(start))
        rows = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (start, length, crc)], ["start", "length", "ids_crc32"])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows)

    return docs.select(F.col(key), F.posexplode(cut(F.col(text))).alias("piece", "cut")) \
        .select(key, "piece", "cut.start", "cut.length", "cut.ids_crc32")


def _largest_fit(counts: np.ndarray, room: int) -> int:
    """The largest length that is there and fits, or 0."""
    there = np.flatnonzero(counts[:room + 1])
    return int(there[-1]) if len(there) else 0


def fillings(counts: np.ndarray, room: int, limit: int = TRIES) -> list[tuple[int, ...]]:
    """Undominated sets of lengths that fit beside an opening piece, fullest first.

    Every set starts from one of the largest lengths that fit, is completed by one more or by a pair that
    fills the rest exactly where there is one, and else by largest fits. A set whose pieces could all be
    replaced by the pieces of another in the same room is dominated: it is no fuller, and is left out.
    """
    there = np.flatnonzero(counts[:room + 1])
    if not len(there):
        return [()]
    found: dict[int, tuple[int, ...]] = {}
    for first in there[::-1][:64].tolist():
        chosen, left = [first], room - first
        counts[first] -= 1
        while left and (top := _largest_fit(counts, left)):
            pair = None
            if top < left:
                low = np.flatnonzero(counts[:left])
                high = left - low
                fits = low[(counts[high] > 0) & ((low != high) | (counts[low] > 1))]
                pair = (int(fits[-1]), left - int(fits[-1])) if len(fits) else None
            for length in pair or (top,):
                chosen.append(length)
                counts[length] -= 1
                left -= length
        for length in chosen:
            counts[length] += 1
        found.setdefault(left, tuple(chosen))
        if left == 0 or len(found) >= limit:
            break
    return [found[left] for left in sorted(found)]


def best_fit(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit decreasing on length counts: sequences as (lengths, how many alike)."""
    rooms = np.zeros(capacity + 1, np.int64)
    open_bins: dict[int, list[list[int]]] = {}
    for length in np.flatnonzero(counts)[::-1].tolist():
        for _ in range(int(counts[length])):
            fits = np.flatnonzero(rooms[length:])
            room = length + int(fits[0]) if len(fits) else capacity
            if len(fits):
                rooms[room] -= 1
                content = open_bins[room].pop()
            else:
                content = []
            content.append(length)
            rooms[room - length] += 1
            open_bins.setdefault(room - length, []).append(content)
    return [(tuple(content), 1) for contents in open_bins.values() for content in contents]


def complete_bins(counts: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> list[tuple[tuple[int, ...], int]]:
    """Pack ``counts[length]`` pieces of every length into few sequences: (lengths, how many alike).

    Best-fit packing is the incumbent until the search has a result as good. Depth-first over the fillings
    around the largest piece left; a filling is used as often as the counts allow at once. A branch ends when its
    waste rules out a better result; the search ends at the lower bound or after ``SEARCH_STEPS``.
    """
    total = int((counts * np.arange(len(counts))).sum())
    least = -(-total // capacity)
    incumbent = best_fit(counts, capacity)
    allowed = len(incumbent)
    counts = counts.copy()
    used = waste = 0
    # One frame per opening piece: its length, the fillings left to try, and what is in use (lengths, times).
    frames: list[list] = []
    for _ in range(SEARCH_STEPS):
        largest = _largest_fit(counts, capacity)
        if largest:
            counts[largest] -= 1
            frames.append([largest, iter(fillings(counts, capacity - largest)), None])
            counts[largest] += 1
        else:
            # Nothing is left, and every step kept the waste low enough.
            incumbent, allowed = [frame[2] for frame in frames], used - 1
            if used <= least:
                break
        placed = False
        while frames and not placed:
            largest, options, applied = frames[-1]
            if applied:
                lengths, times = applied
                np.add.at(counts, list(lengths), times)
                used, waste = used - times, waste - times * (capacity - sum(lengths))
                frames[-1][2] = None
            filling = next(options, None)
            if filling is None:
                frames.pop()
                continue
            lengths = (largest, *filling)
            kinds, need = np.unique(lengths, return_counts=True)
            times = int((counts[kinds] // need).min())
            lost = times * (capacity - sum(lengths))
            if waste + lost <= allowed * capacity - total:
                np.subtract.at(counts, list(lengths), times)
                used, waste = used + times, waste + lost
                frames[-1][2] = (lengths, times)
                placed = True
        if not placed:
            break
    return incumbent


def pack(cut: DataFrame, key: str = "doc_id", capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every piece a place: adds ``sequence_id`` and ``offset``, gapless from 0 in each sequence.

    ``cut`` is what ``pieces`` returns, stored so that it is not tokenized twice. Pieces meet in groups of
    about ``GROUP_PIECES`` by hash; each group can lose part of one sequence. Repeated rows are packed as often
    as they occur.
    """
    groups = max(1, -(-cut.count() // GROUP_PIECES))

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "key", "piece"], ignore_index=True)
        lengths = group["length"].to_numpy()
        counts = np.bincount(lengths, minlength=capacity + 1)
        packed = complete_bins(counts, capacity)
        following = np.searchsorted(lengths, np.arange(capacity + 2))  # next row of each length
        sequence, offset, number = np.zeros(len(group), np.int64), np.zeros(len(group), np.int64), 0
        for contents, times in packed:
            at = 0
            for length in contents:
                rows = slice(following[length], following[length] + times)
                sequence[rows] = np.arange(number, number + times)
                offset[rows] = at
                following[length] += times
                at += length
            number += times
        return group.assign(sequence_id=sequence + (int(group["group"].iloc[0]) << 32), offset=offset).drop(columns="group")

    kind = cut.schema[key].dataType.simpleString()
    grouped = cut.select(F.pmod(F.xxhash64(key, "piece"), F.lit(groups)).alias("group"), F.col(key).alias("key"), "piece", "start", "length", "ids_crc32")
    return grouped.groupBy("group").applyInPandas(
        place, f"key {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long") \
        .withColumnRenamed("key", key)
