"""Align the output of two tokenizers on the same texts and count token id co-occurrences.

A *shared boundary* is a byte offset at which both a token of tokenizer A and a token of tokenizer B end. The tokens
between two adjacent shared boundaries form a *group*, and every A token is *linked* to every B token in its group.
Groups show where two models' predictions can be compared, and link counts show which B id best matches each A id.
"""

import os
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    nullif,
    try_validate_utf8,
)

from stocktake.cluster.skew import join_lookup
from stocktake.llm.arrays import (
    split_batches_by_size,
    run_start_mask,
    flatten_strings,
    expand_ranges,
    lists,
    counts_to_offsets,
    pack_binary,
    run_offsets,
)
from stocktake.llm.corpus import standardize_documents, saved
from stocktake.llm.memo import TokenIdCache
from stocktake.llm.spelling import ByteMappedTokenizer, TokenizerFile, word_start_mask

# Broadcast the counts for up to this many id pairs (about 50 bytes each). Above that, use a shuffle join.
MAX_BROADCAST_PAIRS = 1_000_000

# For groups with more links than this, deduplicate the ids on each side before pairing them.
_MAX_ENUMERATED_LINKS = 256
_BATCH_TOKENS = 100_000

# Batch uncached words into lines of this size, since the overhead of a tokenizer call equals the cost of one word.
_WORDS_PER_LINE = 128

_PAIR_KEYS = ["a_id", "b_id"]
_PACKED_COLUMNS = ["n_a", "n_b", "tokens"]
_ALIGNED_SCHEMA = (
    "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, tokens binary"
)


def align_tokens(docs: DataFrame, a: TokenizerFile, b: TokenizerFile) -> DataFrame:
    """Encode each text in ``docs`` (doc_id, text), prefixed with a space, with both tokenizers and align the tokens.

    Returns a table saved in the shared folder with one row per input row (none for an empty table): a unique
    ``row_id``; ``doc_id``; the token counts ``n_a`` and ``n_b``; ``n_groups``; and ``tokens``, which can be decoded
    with :func:`groups_as_arrays` or :func:`groups_as_strings`. There are nearly as many tokens as bytes, so they are
    stored packed: each group's A ids followed by its B ids as ``-1 - id``, 32 bits each, compressed with Zstandard.

    A text has no tokens if it is null, empty or invalid UTF-8, or if either tokenizer's tokens don't round-trip to
    its bytes. Even a very long text is aligned by a single task. Document ids are passed through unchanged, including
    nulls and duplicates, and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast((tuple(a), tuple(b)))
    prefixed_text = concat(lit(" "), nullif(try_validate_utf8("text"), lit("")))
    texts_df = standardize_documents(docs).select(
        "doc_id", coalesce(prefixed_text, lit("")).cast("binary").alias("text")
    )
    aligned_df = texts_df.mapInArrow(partial(_align_batches, shared), _ALIGNED_SCHEMA)
    return saved(
        aligned_df.select(monotonically_increasing_id().alias("row_id"), "*"),
        "aligned-tokens",
    )


def groups_as_arrays(aligned_df: DataFrame) -> DataFrame:
    """Return the ``a_ids``, ``b_ids`` and their per-group sizes for each ``row_id`` from :func:`align_tokens`."""
    schema = "row_id bigint, a_ids array<int>, a_sizes array<bigint>, b_ids array<int>, b_sizes array<bigint>"
    return aligned_df.select("row_id", *_PACKED_COLUMNS).mapInArrow(
        _group_array_batches, schema
    )


def groups_as_strings(aligned_df: DataFrame) -> DataFrame:
    """Replace ``tokens`` in the output of :func:`align_tokens` with a ``groups`` string like ``a1,a2|b1;a3|b2,b3``."""
    schema = aligned_df.drop("tokens").withColumn("groups", lit("")).schema
    return aligned_df.mapInArrow(_group_string_batches, schema.toNullable())


def count_document_links(aligned_df: DataFrame) -> DataFrame:
    """Return ``n_links`` for each linked (``a_id``, ``b_id``) pair in each ``row_id`` from :func:`align_tokens`."""
    schema = "row_id bigint, a_id int, b_id int, n_links bigint"
    return aligned_df.select("row_id", *_PACKED_COLUMNS).mapInArrow(
        _link_count_batches, schema
    )


def count_token_pairs(aligned_df: DataFrame) -> DataFrame:
    """Return ``n_documents`` per linked (``a_id``, ``b_id``) pair, with ``is_best`` marking each A id's top pair.

    Every row counts as a document, including duplicates, and all pairs tied for the highest count are marked best.
    The number of pairs per A id is bounded by B's vocabulary size.
    """
    counts_df = (
        count_document_links(aligned_df)
        .groupBy(_PAIR_KEYS)
        .agg(F.count("*").alias("n_documents"))
    )
    return counts_df.withColumn(
        "is_best",
        col("n_documents") == F.max("n_documents").over(Window.partitionBy("a_id")),
    )


def score_links(aligned_df: DataFrame) -> DataFrame:
    """Score each ``row_id`` from :func:`align_tokens` that has tokens by how common its links are in the corpus.

    ``n_links`` is the row's total number of links, ``n_best`` is how many of them match a best pair from
    :func:`count_token_pairs`, and ``count_sum`` is the sum of the pairs' document counts over all its links.
    """
    counts_df = saved(count_token_pairs(aligned_df), "token-pairs")
    links_df = count_document_links(aligned_df)
    if counts_df.count() <= MAX_BROADCAST_PAIRS:
        joined_df = links_df.join(broadcast(counts_df), _PAIR_KEYS)
    else:
        joined_df = join_lookup(links_df, counts_df, _PAIR_KEYS)
    return joined_df.groupBy("row_id").agg(
        F.sum("n_links").alias("n_links"),
        expr("sum(if(is_best, n_links, 0)) as n_best"),
        expr("sum(n_links * n_documents) as count_sum"),
    )


def find_shared_boundaries(
    a_bounds: np.ndarray, b_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the offsets common to two ascending arrays that have the same first and last values.

    Each interval between two shared boundaries is split recursively at a shared boundary near its midpoint. An
    interval that contains none is a group. All intervals at the same recursion depth are split in one vectorized pass.
    """
    a_to_b = np.full(len(a_bounds), -1)
    a_to_b[[0, -1]] = 0, len(b_bounds) - 1
    low = np.array([0])
    high = np.array([len(a_bounds) - 1])
    while len(
        splittable := np.flatnonzero(
            (high - low > 1) & (a_to_b[high] - a_to_b[low] > 1)
        )
    ):
        low, high = low[splittable], high[splittable]
        a_idx, b_idx = _find_midpoint_boundaries(a_bounds, b_bounds, low, high)
        split_idx = np.flatnonzero(a_idx)
        mid = a_idx[split_idx]
        a_to_b[mid] = b_idx[split_idx]
        low = np.column_stack([low[split_idx], mid]).ravel()
        high = np.column_stack([mid, high[split_idx]]).ravel()
    shared_idx = np.flatnonzero(a_to_b >= 0)
    return shared_idx, a_to_b[shared_idx]


def _find_midpoint_boundaries(
    a_bounds: np.ndarray, b_bounds: np.ndarray, low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per interval, the A and B indices of the shared boundary nearest A's middle boundary, or 0 if none.

    A's boundaries are probed from the middle outward in growing batches and looked up in B's by binary search.
    """
    a_idx = np.zeros(len(low), np.int64)
    b_idx = np.zeros(len(low), np.int64)
    pending, n_probed = np.arange(len(low)), 0
    while len(pending):
        probes = np.arange(n_probed, n_probed + max(n_probed // 2, 1))
        deltas = (probes + 1) // 2 * np.where(probes % 2, 1, -1)
        a_candidates = np.clip(
            (low + high) // 2 + deltas[::-1, None], low + 1, high - 1
        ).ravel()
        offsets = a_bounds[a_candidates]
        b_candidates = b_bounds.searchsorted(offsets)
        # The probe nearest the midpoint comes last, so its match overwrites the others.
        hits = np.flatnonzero(b_bounds[b_candidates] == offsets)
        intervals = pending[hits % len(pending) if len(probes) > 1 else hits]
        a_idx[intervals], b_idx[intervals] = a_candidates[hits], b_candidates[hits]
        n_probed += len(probes)
        remaining = np.flatnonzero((a_idx[pending] == 0) & (high - low - 1 > n_probed))
        pending = pending[remaining]
        low = low[remaining]
        high = high[remaining]
    return a_idx, b_idx


class TokenAligner:
    """Encodes space-prefixed texts with both tokenizers and orders the tokens by group.

    If neither tokenizer merges across word boundaries, a word has the same groups in any context, so each distinct
    word is aligned once and cached. Otherwise each text is aligned as a whole.
    """

    def __init__(self, a: TokenizerFile, b: TokenizerFile):
        self._a = ByteMappedTokenizer(a)
        self._b = ByteMappedTokenizer(b)
        self._memo = TokenIdCache(self._align_words)

    def align(self, texts: pa.BinaryArray) -> Iterator[np.ndarray]:
        """Yield the aligned tokens of each text, or an empty array if either tokenizer fails to round-trip it."""
        data, starts = _concat_with_offsets(texts)
        if self._a.keeps_words_apart and self._b.keeps_words_apart:
            # Keep a text's trailing space with its last word, because SentencePiece can't handle a lone space.
            is_word_start = word_start_mask(data)
            align_fn = self._memo
            is_word_start[starts - 1] = False
        else:
            is_word_start = np.zeros(len(data) + 1, bool)
            align_fn = partial(self._align_in_lines, per_line=1)
        is_word_start[starts] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = pack_binary(data, word_offsets).dictionary_encode()
        aligned = align_fn(words.dictionary).take(words.indices)
        first_word_idx = word_offsets.searchsorted(starts)
        tokens = aligned.values.to_numpy()
        offsets = aligned.offsets.to_numpy()
        n_failures = np.diff(counts_to_offsets(np.diff(offsets) == 0)[first_word_idx])
        for (start, end), failed in zip(
            pairwise(offsets[first_word_idx]), n_failures, strict=True
        ):
            yield tokens[start : start if failed else end]

    def _align_words(self, words: pa.BinaryArray) -> pa.ListArray:
        """Align words in lines. One word that doesn't round-trip fails its line, so retry those words individually."""
        aligned = self._align_in_lines(words, _WORDS_PER_LINE)
        indices = np.arange(len(words))
        failed_idx = np.flatnonzero(aligned.value_lengths().to_numpy() == 0)
        indices[failed_idx] = len(words) + np.arange(len(failed_idx))
        return pa.concat_arrays(
            [aligned, self._align_in_lines(words.take(failed_idx), 1)]
        ).take(indices)

    def _align_in_lines(self, words: pa.BinaryArray, per_line: int) -> pa.ListArray:
        data, starts = _concat_with_offsets(words)
        line_offsets = run_offsets(
            (np.arange(len(words)) % per_line == 0)
            | ~word_start_mask(data)[starts[:-1]]
        )
        lines = pack_binary(data, starts[line_offsets])
        a_ids, b_ids = self._a.encode(lines), self._b.encode(lines)
        is_lossless = self._a.spells(a_ids, lines) & self._b.spells(b_ids, lines)
        a_ids, b_ids = [
            ids.filter(is_lossless).flatten().to_numpy() for ids in (a_ids, b_ids)
        ]

        # The end of a line is always a shared boundary, so the lines can be concatenated.
        a_bounds = counts_to_offsets(self._a.lengths[a_ids])
        b_bounds = counts_to_offsets(self._b.lengths[b_ids])
        a_idx, b_idx = find_shared_boundaries(a_bounds, b_bounds)
        tokens = np.empty(len(a_ids) + len(b_ids), np.int32)
        tokens[expand_ranges(a_idx[:-1] + b_idx[:-1], np.diff(a_idx))] = a_ids
        tokens[expand_ranges(a_idx[1:] + b_idx[:-1], np.diff(b_idx))] = ~b_ids
        starts = counts_to_offsets(
            np.diff(starts) * np.repeat(is_lossless, np.diff(line_offsets))
        )
        return lists(
            tokens, a_bounds.searchsorted(starts) + b_bounds.searchsorted(starts)
        )


def pack_tokens(tokens: np.ndarray) -> dict[str, int | bytes]:
    """Serialize one text's tokens into the columns stored by :func:`align_tokens`."""
    is_b = tokens < 0
    n_b = int(np.count_nonzero(is_b))
    n_groups = int(np.count_nonzero(is_b[1:] > is_b[:-1]))
    compressed = pa.compress(tokens.astype("<i4", copy=False), "zstd", asbytes=True)
    return {
        "n_a": len(tokens) - n_b,
        "n_b": n_b,
        "n_groups": n_groups,
        "tokens": compressed,
    }


def _concat_with_offsets(strings: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    data, starts = flatten_strings(strings)
    return np.frombuffer(data, np.uint8), starts


def _align_batches(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Each task has a single core. Workers reuse the broadcast across tasks, so the aligner is cached on it.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    for batch in split_batches_by_size(batches):
        if not hasattr(shared, "aligner"):
            shared.aligner = TokenAligner(
                *[TokenizerFile(*file) for file in shared.value]
            )
        aligned = pa.RecordBatch.from_pylist(
            [pack_tokens(tokens) for tokens in shared.aligner.align(batch["text"])]
        )
        yield aligned.add_column(0, "doc_id", batch["doc_id"])


def _unpack_token_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield size-limited batches without the ``tokens`` column, each with its decompressed tokens and row offsets."""
    for batch in batches:
        counts = batch["n_a"].to_numpy() + batch["n_b"].to_numpy()
        for start, end in pairwise(
            run_offsets(run_start_mask(counts_to_offsets(counts)[:-1] // _BATCH_TOKENS))
        ):
            packed_rows = zip(
                batch["tokens"][start:end].to_pylist(), counts[start:end], strict=True
            )
            tokens = np.frombuffer(
                b"".join(
                    pa.decompress(row, 4 * count, "zstd") for row, count in packed_rows
                ),
                "<i4",
            )
            yield batch[start:end].drop_columns(["tokens"]), tokens, counts_to_offsets(
                counts[start:end]
            )


def _group_array_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, tokens, offsets in _unpack_token_batches(batches):
        side_offsets = run_offsets(run_start_mask(tokens < 0))
        group_offsets = side_offsets.searchsorted(offsets) // 2
        yield pa.record_batch(
            {
                "row_id": batch["row_id"],
                "a_ids": lists(
                    tokens[tokens >= 0], counts_to_offsets(batch["n_a"].to_numpy())
                ),
                "a_sizes": lists(np.diff(side_offsets)[::2], group_offsets),
                "b_ids": lists(
                    ~tokens[tokens < 0], counts_to_offsets(batch["n_b"].to_numpy())
                ),
                "b_sizes": lists(np.diff(side_offsets)[1::2], group_offsets),
            }
        )


def _group_string_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    delimiters = (",", "|", ";", "")
    token_strings = pa.array([], pa.string())
    for batch, tokens, offsets in _unpack_token_batches(batches):
        is_b = (tokens < 0).view(np.int8)
        ids = np.maximum(tokens, ~tokens)
        delimiter_idx = (is_b != np.roll(is_b, -1)) * (is_b + 1)
        delimiter_idx[offsets[offsets > 0] - 1] = delimiters.index("")
        if (n_ids := ids.max(initial=0) + 1) * len(delimiters) > len(token_strings):
            token_strings = pa.array(
                [
                    f"{token_id}{end}"
                    for token_id in range(n_ids + n_ids // 4)
                    for end in delimiters
                ]
            )
        groups = pc.binary_join(
            lists(token_strings.take(ids * len(delimiters) + delimiter_idx), offsets),
            "",
        )
        yield batch.append_column("groups", groups)


def _link_count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, tokens, offsets in _unpack_token_batches(batches):
        if len(tokens):
            ids = np.maximum(tokens, ~tokens).astype(np.int64)
            id_bits = int(ids.max()).bit_length()
            row_keys = np.repeat(np.arange(len(batch)) << id_bits, np.diff(offsets))
            keys, n_links = _count_links(
                (row_keys | ids) << id_bits,
                ids,
                run_offsets(run_start_mask(tokens < 0)),
            )
            a_ids, b_ids = [
                (part & (2**id_bits - 1)).astype(np.int32)
                for part in (keys >> id_bits, keys)
            ]
            row_ids = batch["row_id"].take(keys >> 2 * id_bits)
            yield pa.record_batch(
                {"row_id": row_ids, "a_id": a_ids, "b_id": b_ids, "n_links": n_links}
            )


def _count_links(
    a_keys: np.ndarray, b_keys: np.ndarray, side_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct link keys (an A token's key plus a linked B token's key) and the count of each.

    ``side_offsets`` alternates between the start of each group's A tokens and the start of its B tokens.
    """
    a_starts = side_offsets[:-1:2]
    b_starts = side_offsets[1::2]
    a_sizes = np.diff(side_offsets)[::2]
    b_sizes = np.diff(side_offsets)[1::2]
    large_groups = np.flatnonzero(a_sizes * b_sizes > _MAX_ENUMERATED_LINKS)
    small_a_sizes = a_sizes.copy()
    small_a_sizes[large_groups] = 0
    fan_out = np.repeat(b_sizes, small_a_sizes)
    links = (
        np.repeat(a_keys[expand_ranges(a_starts, small_a_sizes)], fan_out)
        + b_keys[expand_ranges(np.repeat(b_starts, small_a_sizes), fan_out)]
    )
    links.sort()
    run_bounds = run_offsets(run_start_mask(links))
    keys = [links[run_bounds[:-1]]]
    counts = [np.diff(run_bounds)]
    if not len(large_groups):
        return keys[0], counts[0]
    for a_start, b_start, end in zip(
        a_starts[large_groups],
        b_starts[large_groups],
        side_offsets[2 * large_groups + 2],
        strict=True,
    ):
        a_distinct, a_counts = np.unique(a_keys[a_start:b_start], return_counts=True)
        b_distinct, b_counts = np.unique(b_keys[b_start:end], return_counts=True)
        keys.append(np.add.outer(a_distinct, b_distinct).ravel())
        counts.append(np.outer(a_counts, b_counts).ravel())
    keys = np.concatenate(keys)
    counts = np.concatenate(counts)
    order = np.argsort(keys)
    run_starts = np.flatnonzero(run_start_mask(keys[order]))
    return keys[order[run_starts]], np.add.reduceat(counts[order], run_starts)
