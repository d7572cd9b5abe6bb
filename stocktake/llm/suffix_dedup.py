"""Remove long byte strings that also occur in earlier documents, using suffix arrays."""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stocktake.cluster.shared import shared_folder
from stocktake.llm.arrays import (
    GOLDEN_RATIO_64,
    TextBuffer,
    run_start_mask,
    group_minima,
    lists,
    merge_spans,
    counts_to_offsets,
)
from stocktake.llm.bundles import PartitionLayout, report_spans
from stocktake.llm.induced_sort import sort_suffixes
from stocktake.llm.repeats import judged_spans
from stocktake.llm.spill import PriorityQueue, SpillSpace

# Spill threshold for each queue or tape. The tuples of a 2 MB shard already exceed it.
QUEUE_BYTES = 32 * 1024**2

_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"

# Anchors are selected in chunks small enough for their offsets to fit in the low half of a 32-bit hash.
_CHUNK_SIZE = 2**16


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 50,
    queue_bytes: int = QUEUE_BYTES,
    layout: PartitionLayout = PartitionLayout(),
) -> DataFrame:
    """Remove every window of ``min_bytes`` bytes from ``docs`` (doc_id, text) that occurs under a smaller ``doc_id``.

    Texts are treated as UTF-8 and matched against the original input, and matches never cross documents. Candidate
    duplicates are partitioned into shards as described in :mod:`stocktake.llm.repeats`. Each shard's suffixes are
    sorted in external memory: a few queues of ``queue_bytes`` and 28 bytes per piece stay in memory, and the rest
    spills to the shared folder, which Arrow must be able to open. Adjacent suffixes with a common prefix of
    ``min_bytes`` bytes are occurrences of the same string.

    Returns one row per input row (none for an empty table) with ``doc_id``; ``n_bytes``; ``spans``, the maximal
    removed runs as half-open (start, end) byte offsets; and ``kept``, the remaining bytes, which may begin or end in
    the middle of a character.

    A null text is treated as empty. Even for a very long text, a single task selects the anchors, using about 20 times
    the text's size in memory; its pieces are then sorted by many tasks. Rows with the same id are not deduplicated
    against each other, rows with a null id are excluded from matching, and other columns are ignored.
    """
    if not 6 <= min_bytes <= _CHUNK_SIZE // 2:
        raise ValueError(f"min_bytes must be from 6 to {_CHUNK_SIZE // 2}")
    detector = partial(
        _detect_repeats, min_bytes, shared_folder(docs.sparkSession), queue_bytes
    )
    return report_spans(
        docs,
        partial(judged_spans, partial(_ByteWindows, min_bytes), detector),
        _build_result_table,
        _RESULT_SCHEMA,
        layout,
    )


class _ByteWindows:
    """Sliding windows of ``width`` bytes, identified by start offset and anchored on their minimum-hash n-gram."""

    def __init__(self, width: int, texts: TextBuffer):
        self._width, self._texts = width, texts
        self._gram = width // 6 * 4

    def anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        texts = self._texts
        step = _CHUNK_SIZE - self._width
        minimizers = np.zeros(len(texts.buffer), np.uint32)
        for start in range(0, len(texts.buffer) - self._width, step):
            chunk_minimizers = self._least_grams(
                texts.integers(4)[start : start + step + self._width - 4]
            )
            minimizers[start : start + len(chunk_minimizers)] = chunk_minimizers + start
        window_limits = np.maximum(texts.ends - self._width + 1, texts.starts)
        is_run_start = run_start_mask(minimizers)
        is_run_start[texts.starts] = is_run_start[window_limits] = True
        boundaries = np.flatnonzero(is_run_start)
        in_bounds = (
            np.searchsorted(
                np.column_stack([texts.starts, window_limits]).ravel(),
                boundaries[:-1],
                "right",
            )
            % 2
            == 1
        )
        first = boundaries[:-1][in_bounds]
        last = boundaries[1:][in_bounds] - 1
        anchor_starts = minimizers[first].astype(np.int64)
        return texts.fixed_hashes(anchor_starts, self._gram), first, last

    def contents(self, windows: np.ndarray) -> np.ndarray:
        return self._texts.fixed_hashes(windows, self._width)

    def bounds(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return first, last + self._width

    def _least_grams(self, four_grams: np.ndarray) -> np.ndarray:
        """Return the offset of each window's leftmost minimizer, given the four bytes at each offset of a chunk."""
        multiplier = np.uint32(GOLDEN_RATIO_64 >> 32)
        four_grams = four_grams * multiplier
        four_grams ^= four_grams >> 15
        n_grams = len(four_grams) - self._gram + 4
        hashes = np.zeros(n_grams, np.uint32)
        for shift in range(0, self._gram, 4):
            hashes += four_grams[shift : shift + n_grams]
            hashes *= multiplier
        minima = hashes & np.uint32(0xFFFF0000) | np.arange(n_grams, dtype=np.uint32)
        n_covered = 1
        grams_per_window = self._width - self._gram + 1
        while n_covered < grams_per_window:
            shift = min(n_covered, grams_per_window - n_covered)
            minima = np.minimum(minima[:-shift], minima[shift:])
            n_covered = n_covered + shift
        return minima & (_CHUNK_SIZE - 1)


def _detect_repeats(
    width: int, folder: str, queue_bytes: int, pieces: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    piece_metadata = []

    def iter_text_chunks() -> Iterator[np.ndarray]:
        for batch in pieces:
            piece_metadata.append(batch.select(["bundle", "start", "end", "doc_id"]))
            yield np.frombuffer(b"".join(batch["text"].to_pylist()), np.uint8)

    with SpillSpace(folder, queue_bytes) as spill_space:
        suffixes = sort_suffixes(iter_text_chunks(), width, spill_space)
        if not piece_metadata:
            return
        bundles, starts, ends, doc_ids = [
            column.to_numpy() for column in pa.concat_batches(piece_metadata).columns
        ]
        offsets = counts_to_offsets(ends - starts)
        duplicate_queue = PriorityQueue(spill_space, max(4, queue_bytes // 256))
        for positions, groups in _iter_prefix_groups(suffixes, width):
            sorted_keys = np.sort(positions << 32 | groups)
            positions, groups = sorted_keys >> 32, sorted_keys & (2**32 - 1)
            piece_idx = offsets.searchsorted(positions, "right") - 1
            in_bounds = positions + width <= offsets[piece_idx + 1]
            window_doc_ids = doc_ids[piece_idx[in_bounds]]
            duplicate_queue.push(
                pa.record_batch(
                    {
                        "key": positions[in_bounds][
                            window_doc_ids
                            > group_minima(groups[in_bounds], window_doc_ids)
                        ]
                    }
                )
            )
        for block in duplicate_queue.drain():
            positions = block["key"].to_numpy()
            run_starts, run_ends = merge_spans(positions, positions + 1)
            piece_idx = offsets.searchsorted(run_starts, "right") - 1
            shift = starts[piece_idx] - offsets[piece_idx]
            spans = {
                "bundle": bundles[piece_idx],
                "start": run_starts + shift,
                "end": run_ends + width - 1 + shift,
            }
            yield pa.record_batch(spans)


def _iter_prefix_groups(
    suffixes: Iterable[tuple[np.ndarray, np.ndarray]], width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group sorted suffixes by ``width``-byte prefix and yield (positions, group ids) in blocks of complete groups."""
    carryover = np.empty(0, np.int64)
    for positions, lcp in suffixes:
        groups = np.concatenate(
            [np.zeros(len(carryover), np.int64), np.cumsum(lcp < width)]
        )
        positions = np.concatenate([carryover, positions])
        n_complete = groups.searchsorted(groups[-1])
        repeated_idx = np.flatnonzero((np.bincount(groups) > 1)[groups[:n_complete]])
        yield positions[repeated_idx], groups[repeated_idx]
        carryover = positions[n_complete:]
    yield carryover, np.zeros(len(carryover), np.int64)


def _build_result_table(
    doc_ids: pa.ChunkedArray, texts: TextBuffer, starts: np.ndarray, ends: np.ndarray
) -> pa.Table:
    doc_starts = texts.starts[texts.text_at(starts)]
    spans = pa.StructArray.from_arrays(
        [pa.array(starts - doc_starts), pa.array(ends - doc_starts)], ["start", "end"]
    )
    offsets = np.append(np.searchsorted(starts, texts.starts), len(starts))
    # A text with n removed spans has n + 1 gaps to keep.
    gap_bounds = np.sort(
        np.concatenate([texts.starts, starts, ends, texts.ends])
    ).reshape(-1, 2)
    gaps = [texts.buffer[start:end] for start, end in gap_bounds.tolist()]
    gap_offsets = (offsets + np.arange(len(offsets))).tolist()
    kept_bytes = pa.array(
        [b"".join(gaps[start:end]) for start, end in pairwise(gap_offsets)], pa.binary()
    )
    n_bytes = texts.ends - texts.starts
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_bytes": n_bytes,
            "spans": lists(spans, offsets),
            "kept": kept_bytes,
        }
    )
