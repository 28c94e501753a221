"""A wavelet matrix over token ids: one compressed file that answers access, rank and select.

The ids are stored as one bit-plane per binary digit, highest digit first. After each plane the ids
are reordered stably, those with a 0 first, so every question about an id becomes a walk through the
planes with one rank or select on each. Counts of ones before every 512th bit make a rank constant
time.
"""

from __future__ import annotations

import struct

import numpy as np
import zstandard

MAGIC = b"WVMX"
BLOCK_BYTES = 64
_HEADER = struct.Struct("<4sBxxxQ")


class WaveletMatrix:
    """Ids of `length` positions in `bits` planes."""

    def __init__(self, planes: list[np.ndarray], length: int):
        self.planes, self.length, self.bits = planes, length, len(planes)
        self._before, self.zeros = [], []
        for plane in planes:
            padded = np.zeros(-(-(len(plane) + 1) // BLOCK_BYTES) * BLOCK_BYTES, np.uint8)
            padded[: len(plane)] = plane
            ones = np.bitwise_count(padded.view(np.uint64)).reshape(-1, BLOCK_BYTES // 8).sum(axis=1, dtype=np.int64)
            self._before.append(np.concatenate([[0], np.cumsum(ones)]))
            self.zeros.append(length - int(self._before[-1][-1]))

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        bits = max(1, int(ids.max()).bit_length()) if len(ids) else 1
        planes = []
        for digit in range(bits - 1, -1, -1):
            ones = (ids >> ids.dtype.type(digit)).astype(np.uint8) & 1
            planes.append(np.packbits(ones, bitorder="little"))
            if digit:
                ones = ones.view(bool)
                ids = np.concatenate([ids[~ones], ids[ones]])
        return cls(planes, len(ids))

    def to_bytes(self) -> bytes:
        packed = [zstandard.ZstdCompressor(level=1).compress(x.tobytes()) for x in self.planes]
        return _HEADER.pack(MAGIC, self.bits, self.length) + b"".join(struct.pack("<Q", len(x)) + x for x in packed)

    @classmethod
    def from_bytes(cls, raw: bytes | memoryview) -> WaveletMatrix:
        magic, bits, length = _HEADER.unpack_from(raw)
        if magic != MAGIC:
            raise ValueError("not a wavelet matrix")
        at, planes = _HEADER.size, []
        for _ in range(bits):
            (size,) = struct.unpack_from("<Q", raw, at)
            plain = zstandard.ZstdDecompressor().decompress(raw[at + 8 : at + 8 + size], max_output_size=length // 8 + 1)
            planes.append(np.frombuffer(plain, np.uint8))
            at += 8 + size
        return cls(planes, length)

    def _ones_before(self, plane: int, position: int) -> int:
        block, byte = position // (8 * BLOCK_BYTES), position // 8
        part = self.planes[plane][block * BLOCK_BYTES : byte]
        rest = int(self.planes[plane][byte]) & ((1 << position % 8) - 1) if position % 8 else 0
        return int(self._before[plane][block]) + int(np.bitwise_count(part).sum()) + rest.bit_count()

    def _find(self, plane: int, bit: int, rank: int) -> int:
        """The position of the occurrence number `rank`, from 0, of `bit`."""
        before = self._before[plane]
        if not bit:
            before = np.arange(len(before)) * 8 * BLOCK_BYTES - before
        block = int(np.searchsorted(before, rank, side="right")) - 1
        part = np.unpackbits(self.planes[plane][block * BLOCK_BYTES : (block + 1) * BLOCK_BYTES], bitorder="little")
        return block * 8 * BLOCK_BYTES + int(np.flatnonzero(part == bit)[rank - int(before[block])])

    def access(self, position: int) -> int:
        """The id at a position."""
        if not 0 <= position < self.length:
            raise IndexError(position)
        out = 0
        for plane in range(self.bits):
            bit = self.planes[plane][position // 8] >> (position % 8) & 1
            ones = self._ones_before(plane, position)
            position = self.zeros[plane] + ones if bit else position - ones
            out = 2 * out + int(bit)
        return out

    def _span(self, token: int, begin: int, end: int) -> tuple[int, int]:
        for plane in range(self.bits):
            low, high = self._ones_before(plane, begin), self._ones_before(plane, end)
            if token >> (self.bits - 1 - plane) & 1:
                begin, end = self.zeros[plane] + low, self.zeros[plane] + high
            else:
                begin, end = begin - low, end - high
        return begin, end

    def count(self, token: int, begin: int = 0, end: int | None = None) -> int:
        """How often an id occurs from `begin` up to `end`."""
        if token >> self.bits:
            return 0
        low, high = self._span(token, begin, self.length if end is None else end)
        return high - low

    def select(self, token: int, rank: int) -> int:
        """The position of the occurrence number `rank`, from 0, of an id."""
        if not 0 <= rank < self.count(token):
            raise IndexError(rank)
        position = self._span(token, 0, 0)[0] + rank
        for plane in range(self.bits - 1, -1, -1):
            bit = token >> (self.bits - 1 - plane) & 1
            position = self._find(plane, bit, position - self.zeros[plane] if bit else position)
        return position

    def decode(self) -> np.ndarray:
        """All ids in order."""
        out = np.zeros(self.length, np.uint16 if self.bits <= 16 else np.uint32)
        for plane in range(self.bits - 1, -1, -1):
            ones = np.unpackbits(self.planes[plane], count=self.length, bitorder="little").view(bool)
            above = np.empty_like(out)
            above[~ones] = out[: self.zeros[plane]]
            above[ones] = out[self.zeros[plane] :] | out.dtype.type(1 << (self.bits - 1 - plane))
            out = above
        return out
