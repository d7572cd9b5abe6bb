"""Minimal perfect hashing of byte strings using hash and displace (Belazzougui, Botelho and Dietzfelbinger, 2009).

The n keys are hashed into n buckets. Each bucket stores a *pilot*: the first seed that maps all its keys to free
slots. Buckets are placed largest first, and a single-key bucket stores the index of a remaining free slot directly.
The keys therefore fill exactly n slots. Lookups are vectorized and take one probe and one comparison per string.
"""

from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stocktake.llm.arrays import GOLDEN_RATIO_64, hash_strings, mix64


class PerfectHash(NamedTuple):
    """The ``keys`` in slot order and one pilot per bucket: a seed or, if negative, a slot's bitwise complement."""

    keys: pa.BinaryArray
    pilots: np.ndarray

    @classmethod
    def build(cls, keys: pa.BinaryArray) -> "PerfectHash":
        """Assign each key a unique slot. There must be at least one key, and all keys must be distinct."""
        hashes, n_slots = hash_strings(keys), len(keys)
        if not n_slots or len(np.unique(hashes)) < n_slots:
            raise ValueError("There must be keys, and they must be distinct")
        buckets = (hashes % n_slots).view(np.int64)
        bucket_order = np.argsort(buckets)
        bucket_sizes = np.bincount(buckets)[buckets[bucket_order]]
        pilots = np.zeros(n_slots, np.int32)
        slot_to_key = np.full(n_slots, -1)
        for size in range(bucket_sizes.max(), 1, -1):
            pending = bucket_order[bucket_sizes == size].reshape(-1, size)
            for seed in count():
                if not len(pending):
                    break
                slots = _compute_slots(
                    hashes[pending], np.full(pending.shape, seed), n_slots
                )
                occupancy = np.bincount(slots.ravel(), minlength=n_slots) + (
                    slot_to_key >= 0
                )
                collision_free = (occupancy[slots] == 1).all(axis=1)
                (
                    slot_to_key[slots[collision_free]],
                    pilots[buckets[pending[collision_free, 0]]],
                ) = (pending[collision_free], seed)
                pending = pending[~collision_free]
        singleton_keys = bucket_order[bucket_sizes == 1]
        free_slots = np.flatnonzero(slot_to_key < 0)
        slot_to_key[free_slots], pilots[buckets[singleton_keys]] = (
            singleton_keys,
            ~free_slots,
        )
        return cls(keys.take(slot_to_key), pilots)

    def find(self, strings: pa.BinaryArray) -> np.ndarray:
        """Return the slot of each string, or -1 if it is not a key."""
        hashes = hash_strings(strings)
        n_slots = len(self.keys)
        pilots = self.pilots[hashes % n_slots]
        slots = np.where(pilots < 0, ~pilots, _compute_slots(hashes, pilots, n_slots))
        return np.where(
            pc.equal(self.keys.take(slots), strings).to_numpy(zero_copy_only=False),
            slots,
            -1,
        )


def _compute_slots(hashes: np.ndarray, seeds: np.ndarray, n_slots: int) -> np.ndarray:
    return (mix64(hashes + seeds.astype(np.uint64) * GOLDEN_RATIO_64) % n_slots).view(
        np.int64
    )
