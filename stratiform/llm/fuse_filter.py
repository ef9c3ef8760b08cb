"""Binary fuse filter: a static, compact set of 64-bit keys with rare false positives.

Built once for a set that no longer changes, at about 1.13 fingerprints of 16 bits a key; a key
of the set is always found, another one in about 1 of 65,536 cases.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from stratiform.llm.texts import mix


@dataclass
class FuseFilter:
    seed: int
    segment: int
    segments: int
    prints: np.ndarray

    @staticmethod
    def build(keys: np.ndarray) -> FuseFilter:
        """The filter of `keys` (uint64, repeats allowed)."""
        keys = np.unique(keys)
        count = max(len(keys), 2)
        segment = 1 << min(18, max(2, int(np.floor(np.log(count) / np.log(3.33) + 2.25))))
        factor = max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(count))
        segments = max(1, -(-int(count * factor) // segment) - 2)
        for seed in range(1, 200):
            made = FuseFilter(seed, segment, segments, np.zeros((segments + 2) * segment, np.uint16))
            if made._fill(keys):
                return made
            segments += 1 + segments // 50
        raise RuntimeError("no filter found for these keys")

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """For each key whether it may be in the set."""
        slots, prints = self._slots(keys)
        return np.bitwise_xor.reduce(self.prints[slots], axis=0) == prints

    def _slots(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Three slots in neighbouring segments and the fingerprint of each key."""
        code = mix(keys + np.uint64(self.seed) * np.uint64(0x9E3779B97F4A7C15))
        first = ((code >> np.uint64(32)) * np.uint64(self.segments * self.segment) >> np.uint64(32)).astype(np.int64)
        at, low = first // self.segment, self.segment - 1
        inner = [(code >> np.uint64(k)).astype(np.int64) & low for k in (0, 13)]
        slots = np.stack([first, (at + 1) * self.segment + inner[0], (at + 2) * self.segment + inner[1]])
        return slots, (mix(code) & np.uint64(0xFFFF)).astype(np.uint16)

    def _fill(self, keys: np.ndarray) -> bool:
        """Set the fingerprints: repeatedly peel keys that are alone in a slot, then assign backwards."""
        slots, prints = self._slots(keys)
        count = np.bincount(slots.ravel(), minlength=len(self.prints))
        owners = np.zeros(len(self.prints), np.int64)
        ids = np.arange(len(keys))
        for row in slots:
            np.bitwise_xor.at(owners, row, ids)
        left, order, frontier = len(keys), [], np.flatnonzero(count == 1)
        while len(frontier):
            peeled, first = np.unique(owners[frontier], return_index=True)
            order.append((peeled, frontier[first]))
            left -= len(peeled)
            touched = slots[:, peeled]
            np.subtract.at(count, touched.ravel(), 1)
            np.bitwise_xor.at(owners, touched.ravel(), np.tile(peeled, 3))
            frontier = np.unique(touched)
            frontier = frontier[count[frontier] == 1]
        if left:
            return False
        for peeled, own in reversed(order):
            self.prints[own] = 0
            self.prints[own] = np.bitwise_xor.reduce(self.prints[slots[:, peeled]], axis=0) ^ prints[peeled]
        return True
