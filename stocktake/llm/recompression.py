"""Recompression of symbol sequences, and the word-window fingerprints derived from it.

Recompression (Jeż, 2016) rewrites a text in steps. Even steps replace each run of one symbol with a new symbol, and
odd steps replace each pair of a left and a right symbol. A new symbol is identified by a hash of its parts, and that
hash determines whether it is left or right at each step, so all tasks rewrite consistently without a shared dictionary.
Context only affects a passage at its boundaries: identical passages have identical *interior* symbols at every level.

Wherever a hash is treated as proof that words are equal, it is paired with a *checksum* of them, for 96 bits in total.
"""

from itertools import count
from typing import NamedTuple

import numpy as np

from stocktake.llm.arrays import (
    GOLDEN_RATIO_64,
    run_start_mask,
    mix64,
    counts_to_offsets,
    run_offsets,
    hash_slices,
)

# Storage format of a symbol between rounds.
SYMBOL_DTYPE = np.dtype([("name", "<u8"), ("checksum", "<i4"), ("n_words", "<i4")])


class Level(NamedTuple):
    """One recompression level: concatenated symbol sequences that start at ``offsets``.

    ``names`` holds the symbol hashes. ``edges`` and ``sums`` hold the cumulative word count and checksum before each
    symbol, followed by the totals.
    """

    names: np.ndarray
    edges: np.ndarray
    sums: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_words(cls, word_hashes: np.ndarray, offsets: np.ndarray) -> "Level":
        """Build the base level, whose symbols are the word hashes."""
        return cls(
            word_hashes,
            np.arange(len(word_hashes) + 1),
            prefix_checksums(word_hashes),
            offsets,
        )

    @classmethod
    def of_symbols(cls, symbols: np.ndarray, offsets: np.ndarray) -> "Level":
        """Rebuild a level from the records returned by :meth:`symbols`."""
        checksums = prefix_checksums(symbols["checksum"])
        return cls(
            symbols["name"].copy(),
            counts_to_offsets(symbols["n_words"]),
            checksums,
            offsets,
        )

    def symbols(self) -> np.ndarray:
        """Return all symbols as ``SYMBOL_DTYPE`` records."""
        symbols = np.empty(len(self.names), SYMBOL_DTYPE)
        symbols["name"], symbols["checksum"], symbols["n_words"] = (
            self.names,
            np.diff(self.sums),
            np.diff(self.edges),
        )
        return symbols

    def rewritten(self, step: int) -> tuple["Level", np.ndarray]:
        """Apply one recompression step, returning the next level and the indices of its newly merged symbols."""
        is_start, _ = _find_group_starts(self.names, step)
        is_start[self.offsets[:-1]] = True
        group_offsets = run_offsets(is_start)
        hashes = _hash_symbol_groups(self.names, group_offsets)
        offsets = group_offsets.searchsorted(self.offsets)
        return Level(
            hashes, self.edges[group_offsets], self.sums[group_offsets], offsets
        ), np.flatnonzero(np.diff(group_offsets) > 1)


def prefix_checksums(values: np.ndarray) -> np.ndarray:
    """Return the 32-bit exclusive prefix sums of ``values``, followed by the total."""
    sums = np.zeros(len(values) + 1, np.int32)
    np.cumsum(values.astype(np.int32), dtype=np.int32, out=sums[1:])
    return sums


def fingerprint_interiors(
    symbols: np.ndarray, window_starts: np.ndarray, width: int
) -> np.ndarray:
    """Recompress ``symbols`` and hash each window's last interior that still spans at least half of ``width``."""
    fingerprints = np.empty(len(window_starts), np.uint64)
    active = np.arange(len(window_starts))
    low = window_starts
    high = window_starts + width
    word_offsets = np.arange(len(symbols) + 1)
    for step in count():
        if not len(active):
            return fingerprints
        group_offsets, new_low, new_high = _narrow_to_interiors(
            symbols, step, low, high
        )
        word_offsets = word_offsets[group_offsets]
        is_wide_enough = word_offsets[new_high] - word_offsets[new_low] >= max(
            width // 2, 1
        )
        finished = np.flatnonzero(~is_wide_enough)
        remaining = np.flatnonzero(is_wide_enough)
        fingerprints[active[finished]] = hash_slices(
            symbols, low[finished], high[finished]
        )
        active = active[remaining]
        low = new_low[remaining]
        high = new_high[remaining]
        symbols = _hash_symbol_groups(symbols, group_offsets)


def fingerprint_windows(
    symbols: np.ndarray, window_starts: np.ndarray, width: int
) -> np.ndarray:
    """Recompress ``symbols`` and fingerprint each window by the symbols trimmed from its interior until it is empty.

    The trimmed symbols tile the window, increase in level towards its center, and are independent of the surrounding
    context. Two windows therefore have the same symbols at the same offsets if and only if they have the same words.
    """
    fingerprints = np.zeros(len(window_starts), np.uint64)
    active = np.arange(len(window_starts))
    low = window_starts
    high = window_starts + width
    word_offsets = np.arange(len(symbols) + 1)
    weights = mix64(np.arange(1, width + 1, dtype=np.uint64) * GOLDEN_RATIO_64) | 1
    for step in count():
        if not len(active):
            return mix64(fingerprints)
        group_offsets, new_low, new_high = _narrow_to_interiors(
            symbols, step, low, high
        )
        suffix_start = group_offsets[new_high]
        for positions, is_trimmed in (
            (low, group_offsets[new_low] > low),
            (suffix_start, (suffix_start < high) & (new_high >= new_low)),
        ):
            window_indices = active[is_trimmed]
            symbol_indices = positions[is_trimmed]
            fingerprints[window_indices] += (
                symbols[symbol_indices]
                * weights[word_offsets[symbol_indices] - window_starts[window_indices]]
            )
        remaining = np.flatnonzero(new_low < new_high)
        active = active[remaining]
        low = new_low[remaining]
        high = new_high[remaining]
        symbols = _hash_symbol_groups(symbols, group_offsets)
        word_offsets = word_offsets[group_offsets]


def _find_group_starts(
    symbols: np.ndarray, step: int
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return a mask of the symbols that start a run or pair, and a mask of the right symbols (None on even steps)."""
    if step % 2 == 0:
        return run_start_mask(symbols), None
    is_right = (symbols * np.uint64(pow(GOLDEN_RATIO_64, step, 2**64))).view(
        np.int64
    ) < 0
    is_start = np.ones(len(symbols), bool)
    is_start[1:] = is_right[1:] <= is_right[:-1]
    return is_start, is_right


def _narrow_to_interiors(
    symbols: np.ndarray, step: int, low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the step's group offsets and, for each symbol range, the range of groups that forms its interior."""
    is_start, is_right = _find_group_starts(symbols, step)
    # Boundary runs may extend past the range. A right symbol may pair with its predecessor, a left with its successor.
    trim_first, trim_last = (
        (1, 1) if is_right is None else (is_right[low], ~is_right[high - 1])
    )
    group_numbers = np.cumsum(is_start)
    return (
        run_offsets(is_start),
        group_numbers[low] - 1 + trim_first,
        group_numbers[high - 1] - trim_last,
    )


def _hash_symbol_groups(symbols: np.ndarray, group_offsets: np.ndarray) -> np.ndarray:
    """Return one symbol per run or pair, derived from the group's first symbol, last symbol and size."""
    hashes = symbols[group_offsets[:-1]]
    sizes = np.diff(group_offsets)
    merged = np.flatnonzero(sizes > 1)
    hashes[merged] = mix64(
        mix64(hashes[merged] + sizes[merged].astype(np.uint64)) * GOLDEN_RATIO_64
        + symbols[group_offsets[merged + 1] - 1]
    )
    return hashes
