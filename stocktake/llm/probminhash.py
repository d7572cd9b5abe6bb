"""Weighted word shingles, ProbMinHash signatures and probability Jaccard similarity.

The sketch follows Ertl, "ProbMinHash" (2020); the similarity measure follows Moulton and Jiang (2018).
"""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from stocktake.llm.arrays import (
    GOLDEN_RATIO_64,
    NON_WHITESPACE_TABLE,
    TextBuffer,
    run_start_mask,
    expand_ranges,
    mix64,
    run_offsets,
    hash_slices,
)

_SHINGLE_BITS = 48
_MAX_MATRIX_CELLS = 2**19


class ShingleBag(NamedTuple):
    """The distinct shingles of one text in ascending order, and their weights."""

    shingles: np.ndarray
    weights: np.ndarray


class ShingleBagBatch:
    """The weighted shingles of a batch of at most 65,536 binary texts.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with at least one word but fewer than
    ``shingle_words`` produces a single shingle. A shingle that occurs n times has weight 1 + ln n, so repetition
    counts but no repeated phrase dominates. Without repeats, the similarity equals the standard Jaccard index.
    """

    def __init__(self, column: pa.Array, shingle_words: int):
        texts = TextBuffer(column, lower=True)
        word_starts, word_ends, word_offsets = texts.words(NON_WHITESPACE_TABLE)
        n_words = np.diff(word_offsets)
        n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
        shingle_starts = expand_ranges(word_offsets[:-1], n_shingles)
        shingle_ends = shingle_starts + np.repeat(
            np.minimum(n_words, shingle_words), n_shingles
        )
        hashes = hash_slices(
            texts.hashes(word_starts, word_ends), shingle_starts, shingle_ends
        )
        row_indices = np.repeat(np.arange(len(column), dtype=np.uint64), n_shingles)
        keys = np.sort(row_indices << _SHINGLE_BITS | hashes >> (64 - _SHINGLE_BITS))
        run_boundaries = run_offsets(run_start_mask(keys))
        keys = keys[run_boundaries[:-1]]
        self.owners = (keys >> _SHINGLE_BITS).astype(np.int64)
        self.shingles = keys & (2**_SHINGLE_BITS - 1)
        self.weights = 1 + np.log(np.diff(run_boundaries))
        self.offsets = np.searchsorted(self.owners, np.arange(len(column) + 1))

    def each(self) -> list[ShingleBag]:
        """Return one bag per text."""
        return [
            ShingleBag(self.shingles[start:end], self.weights[start:end])
            for start, end in pairwise(self.offsets)
        ]

    def signatures(self, n_registers: int) -> np.ndarray:
        """Return each text's signature: the hash of the earliest-arriving shingle in each of ``n_registers`` registers.

        Each shingle seeds a Poisson process with its weight as the rate, and each arrival is assigned to a random
        register. Sampling stops for a shingle once its arrival time exceeds the maximum over its text's registers,
        since it can no longer update any of them.
        """
        # A register packs the arrival time above the shingle hash, so the smallest value is the earliest arrival.
        registers = np.full((len(self.offsets) - 1, n_registers), 2**64 - 1, np.uint64)
        seeds = mix64(self.shingles)
        row_indices = self.owners
        rates = self.weights
        last_times, n_drawn = np.zeros(len(seeds)), 0
        while len(seeds):
            n_steps = max(1, min(n_drawn // 2, _MAX_MATRIX_CELLS // len(seeds)))
            draws = mix64(
                seeds
                + np.arange(n_drawn + 1, n_drawn + n_steps + 1, dtype=np.uint64)[
                    :, None
                ]
                * GOLDEN_RATIO_64
            )
            wait_times = np.log(((draws >> 32).view(np.int64) + 0.5) / 2**32) / -rates
            wait_times[0] += last_times
            arrival_times = np.cumsum(wait_times, axis=0) if n_steps > 1 else wait_times
            arrivals = (
                arrival_times.astype(np.float32).view(np.uint32).astype(np.uint64) << 32
                | seeds >> 32
            )
            register_indices = ((draws & (2**32 - 1)) * n_registers >> 32).view(
                np.int64
            ) + row_indices * n_registers
            np.minimum.at(registers.ravel(), register_indices.ravel(), arrivals.ravel())
            active = np.flatnonzero(arrivals[-1] < registers.max(axis=1)[row_indices])
            seeds = seeds[active]
            row_indices = row_indices[active]
            rates = rates[active]
            last_times = arrival_times[-1][active]
            n_drawn += n_steps
        return registers & (2**32 - 1)


def probability_jaccard(left: ShingleBag, right: ShingleBag) -> float:
    """Compute the exact similarity: the sum over common shingles i of 1 / sum over all j of max(x_j / x_i, y_j / y_i)."""
    positions = np.minimum(
        right.shingles.searchsorted(left.shingles), len(right.shingles) - 1
    )
    is_common = right.shingles[positions] == left.shingles
    x = left.weights[is_common]
    y = right.weights[positions[is_common]]
    order = (x / y).argsort()
    x, y = x[order], y[order]
    # When sorted by x / y, the maximum is the y term up to and including each shingle, and the x term after it.
    x_suffix_sums = left.weights.sum() - x.cumsum()
    y_prefix_sums = right.weights.sum() - y.sum() + y.cumsum()
    return float((1 / (x_suffix_sums / x + y_prefix_sums / y)).sum())


def similarity_upper_bounds(bags: Sequence[ShingleBag]) -> np.ndarray:
    """Return upper bounds on the pairwise similarities of non-empty bags. The bounds are tight if no shingle repeats.

    If the common shingles make up fractions a and b of the two bags' total weights, the bound is 1 / (1/a + 1/b - 1).
    """
    shingles = np.concatenate([bag.shingles for bag in bags])
    order = shingles.argsort()
    is_run_start = run_start_mask(shingles[order])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    order = order[is_shared]
    columns = is_run_start[is_shared].cumsum() - 1
    rows = np.repeat(np.arange(len(bags)), [len(bag.shingles) for bag in bags])[order]
    weights = np.concatenate([bag.weights / bag.weights.sum() for bag in bags])[order]
    overlap = np.zeros((len(bags), len(bags)))
    block_width = max(1, _MAX_MATRIX_CELLS // len(bags))
    for start, end in pairwise(run_offsets(run_start_mask(columns // block_width))):
        block = np.zeros((len(bags), columns[end - 1] % block_width + 1))
        block[rows[start:end], columns[start:end] % block_width] = weights[start:end]
        overlap += block @ np.sign(block).T
    overlap_product = overlap * overlap.T
    return overlap_product / np.maximum(overlap + overlap.T - overlap_product, 1e-300)
