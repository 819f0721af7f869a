"""Minimal perfect hashing: distinct digests numbered without gaps.

Keys are tried on one bit row after the other. A key that lands alone on a bit gets the number
of bits set before it; the others go on to the next row. The digests themselves are kept at
their slots, so looking up a digest that isn't there is noticed.
"""

from __future__ import annotations

import numpy as np

#: Bits in a row for each key left.
ROOM = 2


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """Places on the row of ``level`` of 128-bit ``keys`` (two columns of unsigned 64-bit numbers)."""
    mixed = (keys[:, 0] ^ (keys[:, 1] + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64))) * np.uint64(0xBF58476D1CE4E5B9)
    return ((mixed ^ (mixed >> np.uint64(31))) % np.uint64(size)).astype(np.int64)


class SlotTable:
    def __init__(self, keys: np.ndarray) -> None:
        """``keys``: distinct digests, one a row."""
        self.rows: list[tuple[np.ndarray, np.ndarray]] = []
        left, taken = keys, 0
        while len(left):
            size = ROOM * len(left)
            place = _places(left, len(self.rows), size)
            alone = np.bincount(place, minlength=size) == 1
            if not alone.any() and len(self.rows) > 200:
                raise ValueError("keys are not distinct")
            self.rows.append((alone, taken + np.cumsum(alone) - 1))
            taken += int(alone.sum())
            left = left[~alone[place]]
        self.keys = np.zeros_like(keys)
        self.keys[self._find(keys)] = keys

    def _find(self, keys: np.ndarray) -> np.ndarray:
        slots, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (alone, numbers) in enumerate(self.rows):
            place = _places(keys[left], level, len(alone))
            hit = alone[place]
            slots[left[hit]] = numbers[place[hit]]
            left = left[~hit]
        return slots

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key; -1 for those not in the table."""
        slots = self._find(keys)
        known = slots >= 0
        known[known] = (self.keys[slots[known]] == keys[known]).all(1)
        return np.where(known, slots, -1)
