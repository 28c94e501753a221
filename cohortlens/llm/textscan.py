"""Vectorised scanning of UTF-8 text held in Arrow buffers: words, word hashes and word n-grams.

A batch of texts is one byte array with offsets. Whole batches are scanned with numpy, so the cost
of a word is some tens of nanoseconds, and nothing is cut or sampled. Bytes of 128 and more only
occur inside multi-byte characters; a table over single bytes therefore decides word membership
exactly for classes that treat all non-ASCII characters alike.

Words and n-grams are named by 64-bit hashes. Two different words of one comparison share a hash
with a probability of about 5e-20 a pair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text scanned at a time; a longer single text is scanned in one piece.
SLICE_BYTES = 4 << 20
LONG_LANES = 64

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Lower-case letters, digits and every non-ASCII character.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

#: Everything but the space and the control characters from tab to carriage return.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[32, 9, 10, 11, 12, 13]] = False

_LANE_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], dtype=np.uint64)
_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers in which every input bit moves every output bit."""
    out = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[1]
    out = (out ^ (out >> np.uint64(27))) * _MULTIPLIERS[2]
    return out ^ (out >> np.uint64(31))


@dataclass
class Texts:
    """Texts one after the other in `data`; text i takes the bytes from offsets[i] to offsets[i + 1]."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words of a batch of texts: byte ranges, hashes, and the range of words that each text has."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def texts_of(column: pa.Array | pa.ChunkedArray) -> Texts:
    """The bytes of a string column; null is the empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64, count=column.offset + len(column) + 1)[column.offset :] if len(column) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return Texts(raw[ends[0] : ends[-1]], ends - ends[0])


def slices(column: pa.Array | pa.ChunkedArray, most_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """Consecutive runs of whole texts of about `most_bytes`, as (first row, row after the last, texts)."""
    texts = texts_of(column)
    at = 0
    while at < len(texts):
        end = int(np.searchsorted(texts.offsets, texts.offsets[at] + most_bytes, side="right")) - 1
        end = min(max(end, at + 1), len(texts))
        low, high = texts.offsets[at], texts.offsets[end]
        yield at, end, Texts(texts.data[low:high], texts.offsets[at : end + 1] - low)
        at = end


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range, read eight bytes at a time."""
    padded = np.zeros(len(data) + 8, dtype=np.uint8)
    padded[: len(data)] = data
    lanes = np.ndarray(shape=(len(data) + 1,), dtype="<u8", buffer=padded, strides=(1,))
    length = ends - starts
    out = length.astype(np.uint64) * _MULTIPLIERS[0]
    at, rows = 0, slice(None)
    while True:
        begin, left = starts[rows], length[rows] - 8 * at
        if not len(begin):
            return out
        if at == LONG_LANES:
            for row in rows:
                whole = hashlib.blake2b(data[starts[row] : ends[row]].tobytes(), digest_size=8)
                out[row] = np.frombuffer(whole.digest(), dtype=np.uint64)[0]
            return out
        lane = lanes[begin + 8 * at] & _LANE_MASKS[np.minimum(left, 8)]
        out[rows] = mix((out[rows] + _MULTIPLIERS[0]) ^ lane)
        more = np.flatnonzero(left > 8)
        rows = more if at == 0 else rows[more]
        at += 1


def scan(texts: Texts, member: np.ndarray, lower: bool = True) -> Words:
    """Every maximal run of `member` bytes inside one text, with A-Z lower-cased first if `lower`."""
    data = LOWER[texts.data] if lower else texts.data
    inside = member[data]
    edge = np.diff(inside.astype(np.int8), prepend=np.int8(0), append=np.int8(0))
    begins, stops = edge == 1, edge == -1
    borders = texts.offsets[1:-1]
    borders = borders[(borders > 0) & (borders < len(data))]
    cut = borders[inside[borders - 1] & inside[borders]] if len(borders) else borders
    begins[cut] = stops[cut] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    return Words(starts, ends, hash_ranges(data, starts, ends), np.searchsorted(starts, texts.offsets))


def ngrams(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` consecutive words of one text, and the index of each run's first word."""
    total = len(words.hashes) - size + 1
    if total <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    out = words.hashes[:total].copy()
    for step in range(1, size):
        out = mix(out * _MULTIPLIERS[0] + words.hashes[step : step + total])
    whole = np.ones(total, dtype=bool)
    for back in range(1, size):
        ends = words.first[1:] - back
        whole[ends[(ends >= words.first[:-1]) & (ends >= 0) & (ends < total)]] = False
    at = np.flatnonzero(whole)
    return out[at], at
