"""Executor-side helpers shared by the operators: text buffers, hashing and ragged array indexing."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_LONG_SLICE_THRESHOLD = 64

# Lookup tables that flag which byte values are word characters.
NON_WHITESPACE_TABLE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC_TABLE = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))


class TextBuffer:
    """A non-null binary text column stored as one contiguous buffer, with a newline after each text."""

    def __init__(self, column: pa.Array | pa.ChunkedArray, lower: bool = False):
        lengths = pc.binary_length(column).to_numpy().astype(np.int64)
        self.ends = np.cumsum(lengths + 1) - 1
        self.starts = self.ends - lengths
        # Pad the buffer so that an 8-byte read from any text position stays in bounds.
        joined = b"\n".join([*column.to_numpy(zero_copy_only=False), b"\n" * 8])
        self.buffer = joined.lower() if lower else joined

    def words(
        self, word_byte_table: bytes
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start and end positions of all words, and each text's offsets into those arrays."""
        is_word_byte = np.frombuffer(
            b"\0" + self.buffer.translate(word_byte_table), bool
        )
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return (
            starts,
            ends,
            np.append(np.searchsorted(starts, self.starts), len(starts)),
        )

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each buffer position."""
        return np.searchsorted(self.ends, positions)

    def integers(self, width: int) -> np.ndarray:
        """Return a sliding-window view that reads the ``width`` bytes at each position as one unsigned integer."""
        return np.ndarray(
            len(self.buffer) - width + 1, f"<u{width}", self.buffer, strides=(1,)
        )

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a platform-independent 64-bit hash of each slice."""
        uint64_view = self.integers(8)
        lengths = ends - starts
        hashes = mix64(
            (uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.astype(np.uint64) * GOLDEN_RATIO_64
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_SLICE_THRESHOLD, 8):
            remaining = lengths[pending] - offset
            hashes[pending] = mix64(
                hashes[pending]
                ^ (
                    uint64_view[starts[pending] + offset]
                    & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
                )
            )
            pending = pending[remaining > 8]
        hashes[pending] = [
            xxhash.xxh3_64_intdigest(self.buffer[starts[i] : ends[i]]) for i in pending
        ]
        return hashes

    def fixed_hashes(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return a 64-bit hash of the ``width`` bytes at each start. Only hashes of the same width are comparable."""
        uint64_view = self.integers(8)
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(0, width, 8):
            hashes = mix64(
                hashes
                ^ uint64_view[offset:][starts] & _LOW_BYTE_MASKS[min(width - offset, 8)]
            )
        return hashes

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> pa.BinaryArray:
        """Return the bytes of each slice."""
        bounds = np.column_stack([starts, ends]).tolist()
        return pa.array([self.buffer[start:end] for start, end in bounds], pa.binary())

    def ordered_slices(self, starts: np.ndarray, ends: np.ndarray) -> pa.BinaryArray:
        """Like :meth:`slices`, but faster for large numbers of slices, which must be sorted and non-overlapping."""
        offsets = np.append(np.column_stack([starts, ends]), len(self.buffer))
        return pack_binary(np.frombuffer(self.buffer, np.uint8), offsets).take(
            np.arange(0, 2 * len(starts), 2)
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_strings(strings: pa.BinaryArray) -> np.ndarray:
    """Return a 64-bit hash of each string. The input must not contain nulls."""
    text_buffer = TextBuffer(strings)
    return text_buffer.hashes(text_buffer.starts, text_buffer.ends)


def flatten_strings(strings: pa.BinaryArray) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and the offsets of the strings. The input must not contain nulls."""
    (joined,) = pc.binary_join(
        lists(strings, np.array([0, len(strings)])), pa.scalar(b"")
    )
    return joined.as_py(), counts_to_offsets(pc.binary_length(strings).to_numpy())


def hash_slices(
    symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a position-independent polynomial hash of each non-empty slice of an array of hashes."""
    powers = np.cumprod(np.full(len(symbols), GOLDEN_RATIO_64, np.uint64))
    prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * powers, out=prefix_sums[1:])
    inverse_powers = np.cumprod(
        np.full(len(symbols), pow(GOLDEN_RATIO_64, -1, 2**64), np.uint64)
    )
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])


def window_ranks(symbols: np.ndarray, width: int) -> np.ndarray:
    """Return the exact dense rank of the ``width``-element window at each position. The end of the array sorts first."""
    ranks = _dense_ranks(symbols.astype(np.int64) - symbols.min(initial=0))
    prefix_length = 1
    while prefix_length < width and (n_distinct := ranks.max(initial=0)) < len(ranks):
        step = min(prefix_length, width - prefix_length)
        pair_keys = ranks * (n_distinct + 1)
        pair_keys[:-step] += ranks[step:]
        ranks = _dense_ranks(pair_keys)
        prefix_length = prefix_length + step
    return ranks


def _dense_ranks(values: np.ndarray) -> np.ndarray:
    """Return 1-based dense ranks of non-negative values. Sorting values packed with their indices is faster than argsort."""
    index_bits = len(values).bit_length()
    if int(values.max(initial=0)).bit_length() + index_bits > 63:
        return np.unique(values, return_inverse=True)[1] + 1
    sorted_keys = np.sort(values << index_bits | np.arange(len(values)))
    ranks = np.empty(len(values), np.int64)
    ranks[sorted_keys & (2**index_bits - 1)] = np.cumsum(
        run_start_mask(sorted_keys >> index_bits)
    )
    return ranks


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the total size."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def expand_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count into one array."""
    offsets = counts_to_offsets(counts)
    values = np.repeat(starts - offsets[:-1], counts)
    values += np.arange(offsets[-1])
    return values


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first element in each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def run_offsets(is_run_start: np.ndarray) -> np.ndarray:
    """Convert a run-start mask to start offsets, followed by the end of the last run."""
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] > ends[:-1]
    return starts[is_span_start], ends[np.roll(is_span_start, -1)]


def group_minima(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the minimum value of each element's group. Group ids must be small non-negative integers."""
    min_by_group = np.full(
        group_ids.max(initial=0) + 1, np.iinfo(values.dtype).max, values.dtype
    )
    np.minimum.at(min_by_group, group_ids, values)
    return min_by_group[group_ids]


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array in which each element holds the raw bytes of the values between consecutive offsets."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def unpack_binary(column: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Unpack a column created by :func:`pack_binary` into a flat array."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array in which each list holds the values between consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 2 * 1024**2
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``max_bytes`` of ``text``, counting each row as at least 256 bytes."""
    for batch in batches:
        row_sizes = np.maximum(pc.binary_length(batch["text"]).to_numpy(), 256)
        for start, end in pairwise(
            run_offsets(run_start_mask(counts_to_offsets(row_sizes)[:-1] // max_bytes))
        ):
            yield batch[start:end]
