"""A size-bounded cache of token ids for short strings, with vectorized lookups."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stocktake.llm.arrays import hash_strings

ID_LIST_TYPE = pa.list_(pa.int32())


class TokenIdCache:
    """A least-frequently-used (LFU) cache that calls ``encode`` only for cache misses.

    When the cached strings and ids exceed ``max_bytes``, entries are evicted until the rest fit in two thirds of
    that limit. A lookup is a binary search of the sorted hashes followed by a string comparison.
    """

    def __init__(
        self,
        encode: Callable[[pa.BinaryArray], pa.ListArray],
        max_bytes: int = 32 * 1024**2,
    ):
        self._encode, self._max_bytes = encode, max_bytes
        self._strings = pa.array([], pa.binary())
        self._ids = pa.array([], ID_LIST_TYPE)
        self._uses = np.zeros(0, np.int32)
        self._hashes = np.zeros(0, np.uint64)
        self._entries = np.zeros(0, np.int32)

    def __call__(self, strings: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids of each string. The strings must be distinct."""
        hashes = hash_strings(strings)
        hash_order = np.argsort(hashes)
        entries = np.full(len(strings), -1, np.int32)
        if len(self._hashes):
            entries[hash_order] = self._entries.take(
                self._hashes.searchsorted(hashes[hash_order]), mode="clip"
            )
            entries[
                pc.not_equal(self._strings.take(entries), strings).to_numpy(
                    zero_copy_only=False
                )
            ] = -1
        misses = hash_order[entries[hash_order] < 0]
        entries[misses] = len(self._strings) + np.arange(len(misses))
        self._learn(strings.take(misses), hashes[misses], entries[misses])
        self._uses[entries] += 1
        ids = self._ids.take(entries)
        if self.n_bytes > self._max_bytes:
            self._forget_least_used()
        return ids

    @property
    def n_bytes(self) -> int:
        """The size in bytes of the cached strings and token ids."""
        return self._strings.nbytes + self._ids.nbytes

    def _learn(
        self, strings: pa.BinaryArray, hashes: np.ndarray, entries: np.ndarray
    ) -> None:
        self._ids = pa.concat_arrays([self._ids, self._encode(strings)])
        self._strings, self._uses = pa.concat_arrays([self._strings, strings]), np.pad(
            self._uses, (0, len(strings))
        )
        positions = self._hashes.searchsorted(hashes)
        self._hashes, self._entries = np.insert(
            self._hashes, positions, hashes
        ), np.insert(self._entries, positions, entries)

    def _forget_least_used(self) -> None:
        entry_sizes = (
            pc.binary_length(self._strings).to_numpy()
            + 4 * self._ids.value_lengths().to_numpy()
            + 8
        )
        usage_order = np.argsort(-self._uses)
        keep_mask = np.zeros(len(entry_sizes), bool)
        keep_mask[usage_order] = (
            np.cumsum(entry_sizes[usage_order]) <= self._max_bytes * 2 // 3
        )
        self._strings, self._ids, self._uses = (
            self._strings.filter(keep_mask),
            self._ids.filter(keep_mask),
            self._uses[keep_mask],
        )
        hash_keep_mask = keep_mask[self._entries]
        new_indices = np.cumsum(keep_mask, dtype=np.int32) - 1
        self._hashes, self._entries = (
            self._hashes[hash_keep_mask],
            new_indices[self._entries[hash_keep_mask]],
        )
