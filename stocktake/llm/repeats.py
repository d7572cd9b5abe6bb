"""Co-locate identical text windows in shards of bounded size, and route the duplicate spans back to their bundles.

Every window has an *anchor*, a hash that depends only on the window's content, so identical windows have identical
anchors. :func:`judged_spans` runs all five steps below, and :func:`find_shared_segments` stops after the second:

1. Documents are partitioned into *bundles* of a few megabytes. This is the only shuffle of the full texts.
2. Anchors are counted across the corpus. A window whose anchor occurs in no other document is unique. Every other
   anchor is assigned a shard (``home``) by the text block where it first occurs, so a copied passage stays together.
3. A hot anchor (``_CROWDED``) would skew its shard, so its windows are recounted by a hash of their full content
   and assigned to shards using much smaller blocks.
4. Adjacent windows with the same shard are shuffled as one *piece*. Identical pieces are deduplicated, keeping the
   earliest document's, first within each bundle and then globally. A passage that occurs in a third of all
   documents therefore costs its shard no more than a rare one.
5. A detector (``judge``) compares the actual text of each shard's pieces, and duplicate spans return to their bundles.

Hashes are only used for routing. A collision adds work but never changes the result.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple, Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from stocktake.llm.arrays import (
    TextBuffer,
    run_start_mask,
    expand_ranges,
    group_minima,
    mix64,
    counts_to_offsets,
    pack_binary,
    run_offsets,
    unpack_binary,
)
from stocktake.llm.bundles import SPAN_SCHEMA, Bundle, BundledCorpus

_ALONE, _CROWDED, _FIRST_SHARD = range(3)
_ANCHOR_BLOCK_BYTES = 16 * 1024
_WINDOW_BLOCK_BYTES = 256
_WINDOWS_PER_PIECE = 1024

_POSTING_SCHEMA = "bucket int, bundle int, tags binary, blocks binary, counts binary"
_SHARD_ASSIGNMENT_SCHEMA = "bundle int, bucket int, by_content boolean, homes binary"
_PIECE_SCHEMA = (
    "bundle int, start bigint, end bigint, doc_id bigint, home int, text binary"
)
_SEGMENT_SCHEMA = "bundle int, first bigint, doc_id bigint, text binary"


class Windows(Protocol):
    """Sliding windows over a bundle's texts, indexed in order. Adjacent windows in a text have consecutive indices."""

    def anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Group all windows into runs that share an anchor, returning each run's hash, first window and last window."""

    def contents(self, windows: np.ndarray) -> np.ndarray:
        """Return a hash of the full content of each window."""

    def bounds(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the buffer offsets where each ``first`` window starts and each ``last`` window ends."""


# Takes a shard's pieces (bundle, start, doc_id, text). Returns spans (bundle, start, end) that cover exactly the
# windows that also occur in a piece with a smaller doc_id.
RepeatDetector = Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]]


def find_shared_segments(
    windows: Callable[[TextBuffer], Windows], bundles: BundledCorpus
) -> DataFrame:
    """Find the maximal runs of windows whose anchors also occur in other documents. Only these can be duplicates.

    Returns ``bundle``, ``first`` (the index of the run's first window in that bundle), ``doc_id`` and ``text``.
    """
    router = _Router.over(bundles, windows)
    return bundles.deliver(
        _assign_anchor_shards(router, bundles), router.cut_stretches, _SEGMENT_SCHEMA
    )


def judged_spans(
    windows: Callable[[TextBuffer], Windows],
    judge: RepeatDetector,
    bundles: BundledCorpus,
) -> DataFrame:
    """Return the spans of the bundle buffers that cover windows which also occur in earlier documents."""
    router = _Router.over(bundles, windows)
    anchor_assignments_df = _assign_anchor_shards(router, bundles)
    hot_postings_df = bundles.deliver(
        anchor_assignments_df, router.post_crowded_windows, _POSTING_SCHEMA
    )
    assignments_df = anchor_assignments_df.union(
        _assign_shards(router, bundles, hot_postings_df, by_content=True)
    )
    pieces_df = bundles.deliver(assignments_df, router.cut_pieces, _PIECE_SCHEMA)

    # A piece with null text is a known duplicate and only passes through, so it can go to any partition.
    salt = when(isnull("text"), F.hash("bundle", "start"))
    min_doc_id = F.min("doc_id").over(
        Window.partitionBy(salt.otherwise(F.hash("text")), "text")
    )
    deduped_df = pieces_df.withColumn(
        "text", when(col("doc_id") == min_doc_id, col("text"))
    )
    sharded_df = deduped_df.repartitionById(
        bundles.n_tasks, salt.otherwise(col("home"))
    )
    return sharded_df.mapInArrow(partial(_detect_shard_repeats, judge), SPAN_SCHEMA)


def _assign_anchor_shards(router: "_Router", bundles: BundledCorpus) -> DataFrame:
    return _assign_shards(
        router,
        bundles,
        bundles.each(router.post_anchors, _POSTING_SCHEMA),
        by_content=False,
    )


def _assign_shards(
    router: "_Router", bundles: BundledCorpus, postings_df: DataFrame, by_content: bool
) -> DataFrame:
    buckets = bundles.by("bucket", postings_df)
    return buckets.applyInArrow(
        lambda postings: router.assign_homes(postings, by_content),
        _SHARD_ASSIGNMENT_SCHEMA,
    )


class _Router(NamedTuple):
    """Routing steps that run on the executors. Hashes are counted by a key made of their bucket and a 32-bit tag."""

    windows: Callable[[TextBuffer], Windows]
    n_buckets: int
    n_shards: int
    crowd: int

    @classmethod
    def over(
        cls, bundles: BundledCorpus, windows: Callable[[TextBuffer], Windows]
    ) -> "_Router":
        return cls(windows, bundles.n_buckets, bundles.n_tasks, bundles.layout.crowd)

    def post_anchors(self, bundle: Bundle) -> pa.Table:
        windows, hashes, first, last = self._anchors(bundle)
        return self._postings(
            bundle, hashes, windows.bounds(first, last)[0], _ANCHOR_BLOCK_BYTES
        )

    def post_crowded_windows(self, bundle: Bundle, assignments: pa.Table) -> pa.Table:
        windows, hashes, first, last = self._anchors(bundle)
        is_hot = self._homes(assignments, False, hashes) == _CROWDED
        hot_windows = expand_ranges(first[is_hot], (last - first + 1)[is_hot])
        starts, _ = windows.bounds(hot_windows, hot_windows)
        return self._postings(
            bundle, windows.contents(hot_windows), starts, _WINDOW_BLOCK_BYTES
        )

    def assign_homes(self, postings: pa.Table, by_content: bool) -> pa.Table:
        """Return the shard assignments for one bucket's postings, preserving their order within each bundle."""
        postings = postings.sort_by("bundle")
        tags = unpack_binary(postings["tags"], np.uint32)
        blocks = unpack_binary(postings["blocks"], np.uint8)
        counts = unpack_binary(postings["counts"], np.uint8)
        offsets = counts_to_offsets(pc.binary_length(postings["counts"]).to_numpy())
        sort_keys = np.sort(
            tags.astype(np.uint64) << 32 | np.arange(len(tags), dtype=np.uint64)
        )
        order = (sort_keys & (2**32 - 1)).view(np.int64)
        tag_offsets = run_offsets(run_start_mask(sort_keys >> 32))
        totals = np.add.reduceat(counts[order], tag_offsets[:-1], dtype=np.int64)
        shared = np.flatnonzero(totals > 1)
        first_indices = order[tag_offsets[shared]]
        sizes = np.diff(tag_offsets)[shared]
        first_bundles = postings["bundle"].to_numpy()[
            offsets.searchsorted(first_indices, "right") - 1
        ]
        tag_shards = (
            mix64(first_bundles.astype(np.uint64) << 8 | blocks[first_indices])
            % self.n_shards
            + _FIRST_SHARD
        )
        if not by_content:
            tag_shards[totals[shared] > self.crowd] = _CROWDED
        shards = np.full(len(tags), _ALONE, self._home_type())
        shards[order[expand_ranges(tag_offsets[shared], sizes)]] = np.repeat(
            tag_shards, sizes
        )
        assignments = postings.select(["bundle", "bucket"]).append_column(
            "by_content", pa.repeat(by_content, len(postings))
        )
        return assignments.append_column("homes", pack_binary(shards, offsets))

    def cut_stretches(self, bundle: Bundle, assignments: pa.Table) -> pa.Table:
        windows, hashes, first, last = self._anchors(bundle)
        is_shared = self._homes(assignments, False, hashes) != _ALONE
        first, last = first[is_shared], last[is_shared]
        doc_indices = bundle.texts.text_at(windows.bounds(first, last)[0])
        is_start = run_start_mask(doc_indices) | (first != np.roll(last, 1) + 1)
        return pa.table(
            {
                "bundle": np.full(np.count_nonzero(is_start), bundle.number, np.int32),
                "first": first[is_start],
                "doc_id": bundle.doc_ids[doc_indices[is_start]],
                "text": bundle.texts.slices(
                    *windows.bounds(first[is_start], last[np.roll(is_start, -1)])
                ),
            }
        )

    def cut_pieces(self, bundle: Bundle, assignments: pa.Table) -> pa.Table:
        windows, hashes, first, last = self._anchors(bundle)
        shards = self._homes(assignments, False, hashes)
        # Expand runs with a hot anchor into individual windows, and drop runs with an unshared anchor.
        n_copies = np.where(shards == _CROWDED, last - first + 1, shards != _ALONE)
        first = expand_ranges(first, n_copies)
        last = np.repeat(last, n_copies)
        shards = np.repeat(shards, n_copies)
        is_hot = shards == _CROWDED
        last[is_hot], shards[is_hot] = first[is_hot], self._homes(
            assignments, True, windows.contents(first[is_hot])
        )
        first = first[shards != _ALONE]
        last = last[shards != _ALONE]
        shards = shards[shards != _ALONE]

        doc_indices = bundle.texts.text_at(windows.bounds(first, last)[0])
        is_start = (
            run_start_mask(shards)
            | run_start_mask(doc_indices)
            | (first != np.roll(last, 1) + 1)
        )
        is_start |= run_start_mask(
            (first - np.maximum.accumulate(first * is_start)) // _WINDOWS_PER_PIECE
        )
        starts, ends = windows.bounds(first[is_start], last[np.roll(is_start, -1)])
        doc_ids = bundle.doc_ids[doc_indices[is_start]]
        pieces = bundle.texts.slices(starts, ends)
        is_duplicate = doc_ids > group_minima(
            pieces.dictionary_encode().indices.to_numpy(), doc_ids
        )
        return pa.table(
            {
                "bundle": np.full(len(starts), bundle.number, np.int32),
                "start": starts,
                "end": ends,
                "doc_id": doc_ids,
                "home": shards[is_start],
                "text": pieces.take(
                    pa.array(np.arange(len(pieces)), mask=is_duplicate)
                ),
            }
        )

    def _anchors(
        self, bundle: Bundle
    ) -> tuple[Windows, np.ndarray, np.ndarray, np.ndarray]:
        windows = self.windows(bundle.texts)
        hashes, first, last = windows.anchors()
        end = bundle.texts.ends[: len(bundle.doc_ids)].max(initial=0)
        n_runs = np.searchsorted(windows.bounds(first, last)[0], end)
        return windows, hashes[:n_runs], first[:n_runs], last[:n_runs]

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 32) * self.n_buckets >> 32 << 32 | hashes & (2**32 - 1)

    def _postings(
        self, bundle: Bundle, hashes: np.ndarray, starts: np.ndarray, block_bytes: int
    ) -> pa.Table:
        """Build one posting per distinct key, packed by bucket. A key found in only one document has a count of 1."""
        keys = self._keys(hashes)
        blocks = (starts // block_bytes).astype(np.uint8)
        order = np.argsort(keys)
        keys = keys[order]
        doc_indices = bundle.texts.text_at(starts)[order]
        is_start = run_start_mask(keys)
        key_offsets = run_offsets(is_start)
        group_ids = np.cumsum(is_start) - 1
        counts = np.ones(len(key_offsets) - 1, np.uint8)
        multi_doc_groups = group_ids[run_start_mask(doc_indices) & ~is_start]
        counts[multi_doc_groups] = np.minimum(
            np.diff(key_offsets)[multi_doc_groups], 255
        )
        keys = keys[is_start]
        bucket_offsets = run_offsets(run_start_mask(keys >> 32))
        return pa.table(
            {
                "bucket": (keys[bucket_offsets[:-1]] >> 32).astype(np.int32),
                "bundle": np.full(len(bucket_offsets) - 1, bundle.number, np.int32),
                "tags": pack_binary(keys.astype(np.uint32), bucket_offsets),
                "blocks": pack_binary(
                    group_minima(group_ids, blocks[order])[is_start], bucket_offsets
                ),
                "counts": pack_binary(counts, bucket_offsets),
            }
        )

    def _homes(
        self, assignments: pa.Table, by_content: bool, hashes: np.ndarray
    ) -> np.ndarray:
        assignments = assignments.filter(
            assignments["by_content"].to_numpy() == by_content
        ).sort_by("bucket")
        shards = unpack_binary(assignments["homes"], self._home_type())
        keys = self._keys(hashes)
        sorted_keys = np.sort(keys)
        is_shared = shards != _ALONE
        indices = pd.Index(
            sorted_keys[run_start_mask(sorted_keys)][is_shared]
        ).get_indexer(keys)
        return np.append(shards[is_shared], _ALONE).astype(np.int32)[indices]

    def _home_type(self) -> np.dtype:
        return np.min_scalar_type(self.n_shards + _FIRST_SHARD)


def _detect_shard_repeats(
    judge: RepeatDetector, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    known_duplicate_spans = []

    def iter_candidate_pieces() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            duplicates = batch.filter(batch["text"].is_null())
            known_duplicate_spans.append(
                pa.record_batch(
                    {name: duplicates[name] for name in ("bundle", "start", "end")}
                )
            )
            if len(duplicates) < len(batch):
                yield batch.filter(batch["text"].is_valid())

    yield from judge(iter_candidate_pieces())
    yield from known_duplicate_spans
