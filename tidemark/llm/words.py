"""Words and word shingles of Arrow text columns, hashed in bulk.

A word is a run of characters other than the ASCII blanks (space, tab, line feed,
vertical tab, form feed, carriage return). Every byte of a column is read once by numpy;
the hash of a word comes from running sums of a polynomial over its bytes, so no Python
string is made per word. Texts are worked through in blocks, so a very long one costs
memory for its words only.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BLOCK = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)

BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True
#: ASCII characters that are neither letters nor digits.
PUNCTUATION = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])


class Words(NamedTuple):
    """Words of a column: 64-bit hashes, byte spans, and the first word of every row
    (one entry more than rows)."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scramble 64-bit values; a one-to-one mapping for each salt."""
    x = x ^ np.uint64(salt)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _byte_codes(fold_case: bool) -> np.ndarray:
    codes = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    up = np.full(size, _BASE, np.uint64)
    down = np.full(size, pow(_BASE, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def text_buffers(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offset of every row; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw is not None and offsets[-1] > offsets[0] else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, to bound what their words take."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


def _block_end(data: np.ndarray, offsets: np.ndarray, low: int, blank: np.ndarray) -> int:
    """End of the block from ``low``: no word crosses it."""
    high = low + _BLOCK
    while high < len(data):
        row = int(offsets[np.searchsorted(offsets, high, "right") - 1])
        if row > low:
            return row
        blanks = np.flatnonzero(blank[data[low:high]])
        if len(blanks):
            return low + int(blanks[-1]) + 1
        high += high - low
    return len(data)


def text_words(column: pa.Array | pa.ChunkedArray, fold_case: bool = False, blank: np.ndarray = BLANK) -> Words:
    """Words of all rows of a text column. ``fold_case`` hashes A-Z as a-z; ``blank``
    flags the bytes that part words."""
    data, offsets = text_buffers(column)
    codes, parts, low = _byte_codes(fold_case), [], 0
    while low < len(data):
        high = _block_end(data, offsets, low, blank)
        block = data[low:high]
        inside = ~blank[block]
        rows = offsets[np.searchsorted(offsets, low, "right"):np.searchsorted(offsets, high)] - low
        begin, stop = inside.copy(), inside.copy()
        begin[1:] &= ~inside[:-1]
        begin[rows] = inside[rows]
        stop[:-1] &= ~inside[1:]
        stop[rows - 1] = inside[rows - 1]
        starts, ends = np.flatnonzero(begin), np.flatnonzero(stop) + 1
        up, down = _powers(max(_BLOCK, 1 << (len(block) - 1).bit_length()))
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(codes[block] * up[:len(block)], out=sums[1:])
        parts.append((mix((sums[ends] - sums[starts]) * down[starts]), starts + low, ends + low))
        low = high
    if not parts:
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(offsets), np.int64))
    hashes, starts, ends = (np.concatenate(x) for x in zip(*parts))
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words, by its first word. Runs double in length, and
    grow by one word where the binary digits of ``size`` ask for it."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    total, done = hashes, 1
    for digit in f"{size:b}"[1:]:
        total = total[:-done] * np.uint64(pow(int(_STEP), done, 2**64)) + total[done:]
        done *= 2
        if digit == "1":
            total = total[:-1] * _STEP + hashes[done:]
            done += 1
    return mix(total, size)


def shingle_sets(words: Words, size: int):
    """For each row its sorted distinct shingles of ``size`` words. A row with fewer
    words has all of them as its one shingle; a row without words has none."""
    grams = ngrams(words.hashes, size)
    for low, high in zip(words.first[:-1], words.first[1:]):
        if high - low >= size:
            found = np.sort(grams[low:high - size + 1])
            yield found[np.concatenate(([True], found[1:] != found[:-1]))]
        elif high > low:
            yield ngrams(words.hashes[low:high], int(high - low))
        else:
            yield grams[:0]
