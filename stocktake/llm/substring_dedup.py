"""Remove long word sequences that also occur in earlier documents, using iterative recompression.

1. Recompress all texts to a low level and count the interior symbols of every window. Only *segments* of windows whose
   interior also occurs in another document can contain duplicates, so everything else is filtered out.
2. Each *round* is a Spark job that recompresses all segments by several more levels, saves them, and aggregates their
   *long* symbols, which span at least one window. A long symbol that occurs in an earlier document is a duplicate over
   its entire length. A segment drops out once it is a single symbol, or when none of its long symbols are shared.
3. Fingerprint the windows outside those duplicates, such as the ones at their boundaries, by the symbols that tile
   them. A final aggregation of these fingerprints extends the duplicates to their exact boundaries and finds those too
   short to share a long symbol.

Texts are never compared directly; see :mod:`stocktake.llm.recompression` for what a fingerprint match guarantees.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, inline, size, struct, when

from stocktake.cluster.skew import join_lookup
from stocktake.llm.arrays import (
    NON_WHITESPACE_TABLE,
    TextBuffer,
    split_batches_by_size,
    run_start_mask,
    flatten_strings,
    expand_ranges,
    group_minima,
    lists,
    merge_spans,
    counts_to_offsets,
    pack_binary,
    run_offsets,
    unpack_binary,
)
from stocktake.llm.bundles import (
    SPAN_SCHEMA,
    BundledCorpus,
    PartitionLayout,
    report_spans,
)
from stocktake.llm.corpus import saved
from stocktake.llm.recompression import (
    SYMBOL_DTYPE,
    Level,
    fingerprint_interiors,
    prefix_checksums,
    fingerprint_windows,
)
from stocktake.llm.repeats import find_shared_segments

# Use small bundles because recompression keeps about twenty arrays in memory, each with one entry per word.
WORD_LAYOUT = PartitionLayout(bundle_bytes=2 * 1024**2, bundles_per_shard=6)

# Steps in the first round, which reduce the symbol count to a sixth. The number of steps doubles with each round.
_FIRST_ROUND_STEPS = 12

_RESULT_SCHEMA = "doc_id bigint, n_words bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"
_STRETCH = ["bundle", "first"]
_IDENTITY = ["name", "checksum"]
_ROUND_SCHEMA = (
    "bundle int, first bigint, doc_id bigint, text binary, "
    "long_symbols array<struct<name: bigint, checksum: int, start: bigint, end: bigint>>"
)
_POSTING_SCHEMA = (
    "bucket int, bundle int, names binary, checksums binary, doc_ids binary"
)
_DUPLICATE_FLAGS_SCHEMA = "bundle int, bucket int, are_later binary"


def remove_repeated_words(
    docs: DataFrame, min_words: int = 13, layout: PartitionLayout = WORD_LAYOUT
) -> DataFrame:
    """Remove every window of ``min_words`` words from ``docs`` (doc_id, text) that occurs under a smaller ``doc_id``.

    Words are split on ASCII whitespace and are not normalized. All windows are matched against the original input.

    Returns one row per input row (none for an empty table) with ``doc_id``; ``n_words``; ``spans``, the maximal
    removed runs as half-open (start, end) word offsets; and ``kept``, the remaining words joined by single spaces.

    A null text has no words. Even a very long text is recompressed by a single task, using about 200 bytes per word.
    Rows with the same id are not deduplicated against each other, rows with a null id are excluded from matching, and
    other columns are ignored.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    result_df = report_spans(
        docs,
        partial(_find_repeated_spans, min_words),
        _build_dedup_result,
        _RESULT_SCHEMA,
        layout,
    )
    return result_df.withColumn("kept", result_df["kept"].cast("string"))


def find_repeated_symbols(segments_df: DataFrame, width: int) -> Iterator[DataFrame]:
    """Yield, for each round, the word spans of the segments' long symbols that also occur in an earlier document."""
    steps = range(_FIRST_ROUND_STEPS)
    while True:
        level_df = saved(
            segments_df.mapInArrow(
                partial(_run_recompression_round, width, steps), _ROUND_SCHEMA
            ),
            "symbols",
        )
        symbols_df = level_df.select(*_STRETCH, "doc_id", inline("long_symbols"))
        id_ranges_df = symbols_df.groupBy(_IDENTITY).agg(
            F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
        )
        shared_symbols_df = join_lookup(
            symbols_df, id_ranges_df.filter("first_id < last_id"), _IDENTITY
        )
        repeats = collect_list(when(expr("doc_id > first_id"), struct("start", "end")))
        matches_df = saved(
            shared_symbols_df.groupBy(_STRETCH).agg(repeats.alias("repeats")),
            "shared-symbols",
        )
        yield matches_df.select("bundle", inline("repeats"))

        pending_df = level_df.filter("text is not null")
        if pending_df.isEmpty():
            return
        joined_df = pending_df.withColumn("long_symbols", size("long_symbols")).join(
            matches_df, _STRETCH, "left"
        )
        segments_df = joined_df.filter(
            "repeats is not null or long_symbols = 0"
        ).select(segments_df.columns)
        steps = range(steps.stop, steps.stop + 2 * len(steps))


class WordWindows:
    """Sliding windows of ``width`` words, identified by the index of their first word."""

    def __init__(self, width: int, texts: TextBuffer):
        self._width = width
        self.starts, self.ends, offsets = texts.words(NON_WHITESPACE_TABLE)
        self.counts = np.maximum(np.diff(offsets) - width + 1, 0)
        self.numbers = expand_ranges(offsets[:-1], self.counts)
        self._words = texts.hashes(self.starts, self.ends)

    def anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the fingerprint, first window and last window of each run of windows with the same interior."""
        fingerprints = fingerprint_interiors(self._words, self.numbers, self._width)
        is_run_start = run_start_mask(fingerprints) | run_start_mask(
            self.numbers - np.arange(len(fingerprints))
        )
        return (
            fingerprints[is_run_start],
            self.numbers[is_run_start],
            self.numbers[np.roll(is_run_start, -1)],
        )

    def contents(self, windows: np.ndarray) -> np.ndarray:
        """Return each window's fingerprint, computed from the symbols that tile it."""
        return fingerprint_windows(self._words, windows, self._width)

    def checksums(self, windows: np.ndarray) -> np.ndarray:
        """Return the checksum of each window's words."""
        prefix_sums = prefix_checksums(self._words)
        return prefix_sums[windows + self._width] - prefix_sums[windows]

    def bounds(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the buffer offsets where each ``first`` window starts and each ``last`` window ends."""
        return self.starts[first], self.ends[last + self._width - 1]


def _find_repeated_spans(width: int, bundles: BundledCorpus) -> DataFrame:
    """Return each bundle's word spans covering the windows that also occur in an earlier document."""
    segments_df = saved(
        find_shared_segments(partial(WordWindows, width), bundles), "stretches"
    )
    repeats_df = reduce(DataFrame.union, find_repeated_symbols(segments_df, width))
    n_buckets = bundles.n_buckets
    with_repeats = bundles.by("bundle", segments_df).cogroup(
        bundles.by("bundle", repeats_df)
    )
    postings_df = with_repeats.applyInArrow(
        lambda segments, spans: _UnresolvedWindows(width, segments, spans).postings(
            n_buckets
        ),
        _POSTING_SCHEMA,
    )
    flags_df = bundles.by("bucket", postings_df).applyInArrow(
        _flag_duplicate_postings, _DUPLICATE_FLAGS_SCHEMA
    )
    matches_df = repeats_df.unionByName(flags_df, allowMissingColumns=True)
    with_matches = bundles.by("bundle", segments_df.toDF(*segments_df.columns)).cogroup(
        bundles.by("bundle", matches_df)
    )
    spans_df = with_matches.applyInArrow(
        lambda segments, matches: _UnresolvedWindows(
            width, segments, matches
        ).repeated_spans(matches),
        SPAN_SCHEMA,
    )
    return saved(spans_df, "repeats")


def _run_recompression_round(
    width: int, steps: range, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run one round. ``text`` holds words initially, then packed symbols, and is null once a single symbol remains."""
    for batch in split_batches_by_size(batches):
        if steps.start:
            packed, starts = flatten_strings(batch["text"])
            level = Level.of_symbols(
                np.frombuffer(packed, SYMBOL_DTYPE), starts // SYMBOL_DTYPE.itemsize
            )
        else:
            texts = TextBuffer(batch["text"])
            starts, ends, offsets = texts.words(NON_WHITESPACE_TABLE)
            level = Level.of_words(texts.hashes(starts, ends), offsets)
        segment_offsets = level.edges[level.offsets]
        symbol_chunks = []
        for step in steps:
            level, new_idx = level.rewritten(step)
            long_idx = new_idx[level.edges[new_idx + 1] - level.edges[new_idx] >= width]
            checksums = level.sums[long_idx + 1] - level.sums[long_idx]
            symbol_chunks.append(
                (
                    level.names[long_idx].view(np.int64),
                    checksums,
                    level.edges[long_idx],
                    level.edges[long_idx + 1],
                )
            )

        fingerprints, checksums, starts, ends = map(
            np.concatenate, zip(*symbol_chunks, strict=True)
        )
        order = np.argsort(starts)
        offsets = starts[order].searchsorted(segment_offsets)
        shift = np.repeat(
            batch["first"].to_numpy() - segment_offsets[:-1], np.diff(offsets)
        )
        fields = [
            fingerprints[order],
            checksums[order],
            starts[order] + shift,
            ends[order] + shift,
        ]
        long_symbols = pa.StructArray.from_arrays(
            [pa.array(field) for field in fields], [*_IDENTITY, "start", "end"]
        )
        pending_idx = pa.array(np.arange(len(batch)), mask=np.diff(level.offsets) == 1)
        text = pack_binary(
            level.symbols().view(np.uint8), level.offsets * SYMBOL_DTYPE.itemsize
        ).take(pending_idx)
        recompressed = batch.select([*_STRETCH, "doc_id"]).append_column("text", text)
        yield recompressed.append_column("long_symbols", lists(long_symbols, offsets))


class _UnresolvedWindows:
    """The windows of a bundle's segments that are not contained in any of the ``repeats``, sorted by fingerprint."""

    def __init__(self, width: int, segments: pa.Table, repeats: pa.Table):
        self._width = width
        self._bundle = segments["bundle"][0].as_py()
        starts, ends = [
            repeats[name].drop_null().to_numpy() for name in ("start", "end")
        ]
        self._settled = merge_spans(starts, ends - width + 1)
        windows = WordWindows(width, TextBuffer(segments["text"]))
        window_ids = expand_ranges(segments["first"].to_numpy(), windows.counts)
        is_unresolved = (
            np.column_stack(self._settled).ravel().searchsorted(window_ids, "right") % 2
            == 0
        )
        fingerprints = windows.contents(windows.numbers[is_unresolved])
        checksums = windows.checksums(windows.numbers[is_unresolved])
        order, self._opens = _group_by_fingerprint(fingerprints, checksums)
        self._names = fingerprints[order]
        self._checksums = checksums[order]
        self._numbers = window_ids[is_unresolved][order]
        self._doc_ids = np.repeat(segments["doc_id"].to_numpy(), windows.counts)[
            is_unresolved
        ][order]
        self._groups = np.cumsum(self._opens) - 1
        self._first_ids = group_minima(self._groups, self._doc_ids)

    def postings(self, n_buckets: int) -> pa.Table:
        """Return each distinct fingerprint with its smallest ``doc_id`` in this bundle, packed by bucket."""
        buckets = ((self._names[self._opens] >> 32) * n_buckets >> 32).astype(np.int32)
        offsets = run_offsets(run_start_mask(buckets))
        columns = {
            "names": self._names,
            "checksums": self._checksums,
            "doc_ids": self._first_ids,
        }
        key_columns = {
            "bucket": buckets[offsets[:-1]],
            "bundle": np.full(len(offsets) - 1, self._bundle, np.int32),
        }
        return pa.table(
            key_columns
            | {
                name: pack_binary(values[self._opens], offsets)
                for name, values in columns.items()
            }
        )

    def repeated_spans(self, flags: pa.Table) -> pa.Table:
        """Merge the known repeats with the unresolved windows that occur in an earlier document of any bundle."""
        flags = flags.filter(flags["bucket"].is_valid()).sort_by("bucket")
        is_duplicate = unpack_binary(flags["are_later"], np.bool_)[self._groups] | (
            self._doc_ids > self._first_ids
        )
        (resolved_starts, resolved_ends), duplicates = (
            self._settled,
            self._numbers[is_duplicate],
        )
        starts, ends = merge_spans(
            np.append(resolved_starts, duplicates),
            np.append(resolved_ends - 1, duplicates) + self._width,
        )
        return pa.table(
            {
                "bundle": np.full(len(starts), self._bundle, np.int32),
                "start": starts,
                "end": ends,
            }
        )


def _flag_duplicate_postings(bucket: pa.Table) -> pa.Table:
    """Flag the postings in one bucket that also occur in an earlier document, preserving each bundle's order."""
    order, is_group_start = _group_by_fingerprint(
        unpack_binary(bucket["names"], np.uint64),
        unpack_binary(bucket["checksums"], np.int32),
    )
    doc_ids = unpack_binary(bucket["doc_ids"], np.int64)[order]
    is_duplicate = np.empty(len(order), np.uint8)
    is_duplicate[order] = doc_ids > group_minima(np.cumsum(is_group_start) - 1, doc_ids)
    offsets = counts_to_offsets(
        pc.binary_length(bucket["doc_ids"]).to_numpy() // doc_ids.itemsize
    )
    return bucket.select(["bundle", "bucket"]).append_column(
        "are_later", pack_binary(is_duplicate, offsets)
    )


def _group_by_fingerprint(
    fingerprints: np.ndarray, checksums: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order by (fingerprint, checksum) and a mask marking where each group starts in that order."""
    order = np.argsort(fingerprints)
    is_group_start = run_start_mask(fingerprints[order])
    if (run_start_mask(checksums[order]) > is_group_start).any():
        order = np.lexsort((checksums, fingerprints))
        is_group_start |= run_start_mask(checksums[order])
    return order, is_group_start


def _build_dedup_result(
    doc_ids: pa.ChunkedArray, texts: TextBuffer, first: np.ndarray, beyond: np.ndarray
) -> pa.Table:
    starts, ends, offsets = texts.words(NON_WHITESPACE_TABLE)
    keep_mask = np.ones(len(starts), bool)
    keep_mask[expand_ranges(first, beyond - first)] = False
    kept_words = lists(
        texts.ordered_slices(starts[keep_mask], ends[keep_mask]),
        counts_to_offsets(keep_mask)[offsets],
    )
    # Split any span that crosses a document boundary.
    boundaries = np.union1d(np.append(first, beyond), offsets)
    removed_idx = np.flatnonzero(~keep_mask[boundaries[:-1]])
    doc_starts = offsets[offsets.searchsorted(boundaries[removed_idx], "right") - 1]
    span_bounds = [
        pa.array(boundaries[removed_idx + side] - doc_starts) for side in (0, 1)
    ]
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_words": np.diff(offsets),
            "spans": lists(
                pa.StructArray.from_arrays(span_bounds, ["start", "end"]),
                boundaries[removed_idx].searchsorted(offsets),
            ),
            "kept": pc.binary_join(kept_words, pa.scalar(b" ")),
        }
    )
