"""Words, characters and hashed n-grams of whole Arrow text columns, computed with numpy.

Texts stay UTF-8 bytes. A word is a run of bytes other than ASCII white space
(``[^\\x20\\x09-\\x0D]+``), so no character is ever cut. Every function works on
a block of whole texts: ``data`` holds their bytes, ``offsets`` where each begins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20  # texts worked on at once; a longer text is a block of its own

WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return values ^ (values >> np.uint64(31))


def _keys(count: int, seed: int) -> np.ndarray:
    """``count`` odd pseudo-random 64-bit multipliers, the same on every machine."""
    return mix(np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 40)) | np.uint64(1)


BYTE_KEYS = _keys(256, 1)
GRAM_KEYS = _keys(16, 2)


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into blocks of whole texts: first row, end row, bytes, offsets. Null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, where, content = column.buffers()
    offsets = np.frombuffer(where, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(content, np.uint8) if content else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of each text's first word (one entry more than texts)."""
    inside = ~WHITE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1] | edge[1:-1]
    last[:-1] &= ~inside[1:] | edge[1:-1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte ranges that follow each other without overlap; equal bytes give equal hashes."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    begins = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(begins, lengths)
    with np.errstate(over="ignore"):
        values = BYTE_KEYS[data[place + np.repeat(starts, lengths)]] * _keys(int(lengths.max()), 3)[place]
        return mix(np.add.reduceat(values, begins))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, ASCII letters in lower case, and the number of each text's first word."""
    data = LOWER[data]
    starts, ends, firsts = word_spans(data, offsets)
    return hash_spans(data, starts, ends), firsts


def grams(items: np.ndarray, firsts: np.ndarray, steps: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of item groups ``(i, i + steps[0], i + steps[1], ...)`` inside one text, and each one's text.

    ``steps=(1, 2, 3, 4)`` gives 5-grams, ``steps=(2,)`` pairs that skip one item, ``()`` single items.
    """
    text = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    reach = steps[-1] if steps else 0
    if len(items) <= reach:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    size = len(items) - reach
    with np.errstate(over="ignore"):
        total = items[:size] * GRAM_KEYS[0]
        for k, step in enumerate(steps, 1):
            total = total + items[step:step + size] * GRAM_KEYS[k]
    whole = text[:size] == text[reach:]
    return mix(total[whole] + np.uint64(len(steps) + 16 * reach)), text[:size][whole]


def distinct_per_text(hashes: np.ndarray, text: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``bits``-bit buckets of each text: buckets (ascending within a text) and their texts."""
    keys = (text.astype(np.uint64) << np.uint64(bits)) | (hashes >> np.uint64(64 - bits))
    keys = np.sort(keys)
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    return (keys & np.uint64((1 << bits) - 1)).astype(np.int64), (keys >> np.uint64(bits)).astype(np.int64)


def characters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every character as a number (its UTF-8 bytes), ASCII in lower case, white space as one kind, and
    the number of each text's first character."""
    data = np.where(WHITE[data], np.uint8(0x20), LOWER[data])
    lead = np.flatnonzero((data & 0xC0) != 0x80)
    size = np.diff(np.append(lead, len(data)))
    codes = data[lead].astype(np.uint64)
    for k in (1, 2, 3):
        longer = np.flatnonzero(size > k)
        codes[longer] |= data[lead[longer] + k].astype(np.uint64) << np.uint64(8 * k)
    return codes, np.searchsorted(lead, offsets)
