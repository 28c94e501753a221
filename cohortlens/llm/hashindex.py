"""A vectorised map from 64-bit hashes to row numbers."""

from __future__ import annotations

import numpy as np


class HashIndex:
    """Open addressing over numpy arrays; whole arrays of keys are looked up or added at once.

    Keys must already be well mixed. Rows are numbered 0, 1, ... in the order of addition.
    """

    def __init__(self, keys: np.ndarray | None = None, bits: int = 12):
        self._reset(bits)
        if keys is not None:
            self.add(keys)

    def _reset(self, bits: int) -> None:
        self._keys = np.zeros(1 << bits, dtype=np.uint64)
        self._rows = np.full(1 << bits, -1, dtype=np.int32)
        self._mask = np.uint64((1 << bits) - 1)
        self._count = 0

    def __len__(self) -> int:
        return self._count

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The row of each key, -1 where it is absent."""
        slot = (hashes & self._mask).astype(np.int64)
        out = self._rows[slot]
        left = np.flatnonzero((out >= 0) & (self._keys[slot] != hashes))
        slot = slot[left]
        while len(left):
            slot = (slot + 1) & int(self._mask)
            found = self._rows[slot]
            out[left] = found
            other = (found >= 0) & (self._keys[slot] != hashes[left])
            left, slot = left[other], slot[other]
        return out

    def add(self, hashes: np.ndarray) -> None:
        """Add keys that are absent and differ from one another."""
        if 2 * (self._count + len(hashes)) > len(self._rows):
            old = self._keys[self._rows >= 0][np.argsort(self._rows[self._rows >= 0])]
            self._reset(int(np.ceil(np.log2(4 * (len(old) + len(hashes))))))
            self._place(old)
        self._place(hashes)

    def _place(self, hashes: np.ndarray) -> None:
        rows = np.arange(self._count, self._count + len(hashes), dtype=np.int32)
        slot = (hashes & self._mask).astype(np.int64)
        left = np.arange(len(hashes))
        while len(left):
            free = self._rows[slot] < 0
            self._rows[slot[free]] = rows[left[free]]
            done = self._rows[slot] == rows[left]
            self._keys[slot[done]] = hashes[left[done]]
            left, slot = left[~done], (slot[~done] + 1) & int(self._mask)
        self._count += len(hashes)
