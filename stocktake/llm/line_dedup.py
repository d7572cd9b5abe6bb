"""Remove blocks of lines that a document shares with earlier documents, using patience diff."""

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterator, Sequence
from functools import reduce
from itertools import groupby, islice, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    isnull,
    least,
    length,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from stocktake.cluster.skew import ROWS_PER_SLICE, join_lookup, with_row_number
from stocktake.functions.basics import (
    bind_once,
    ceil_div,
    once,
    empty_array_if_null,
    trim_ascii,
)
from stocktake.llm.arrays import GOLDEN_RATIO_64, mix64, counts_to_offsets
from stocktake.llm.corpus import standardize_documents, saved

# Target total line count of a tile's guests (probe side). The host's line count is used instead if it is larger.
_TILE_LINES = 512
_BLOCKS_PER_BATCH = 10_000

# A line is rare if its document frequency is at most this multiple of the lowest one in the same document.
_RARITY_RATIO = 8

# Factor by which the number of candidate sources per unmatched line grows on each pass.
_CANDIDATE_GROWTH_FACTOR = 16

# Bucket ids (``shelf``) for all documents containing a line, those with its dominant context hash, and the rest.
# Rank bucket ids start at -1.
_ALL, _USUAL, _UNUSUAL = -4, -3, -2
_BUCKET_KEY = ["line", "shelf"]
_LINE_CONTEXT_SCHEMA = "source struct<doc_id: bigint, variant: bigint>, line bigint, frame bigint, rank bigint"

_BLOCK_FIELDS = {
    "first_line": pa.int32(),
    "n_lines": pa.int32(),
    "source_line": pa.int32(),
    "source_id": pa.int64(),
}
_BLOCK_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "variant": pa.int64(), **_BLOCK_FIELDS}
)


class _Outline(NamedTuple):
    """A document's shared lines in order, as hashes (``lines``) and line numbers (``numbers``)."""

    doc_id: int
    variant: int
    is_host: bool
    numbers: list[int]
    lines: list[int]

    def only(self, indices: list[int]) -> "_Outline":
        return self._replace(
            numbers=[self.numbers[i] for i in indices],
            lines=[self.lines[i] for i in indices],
        )


def dedup_lines(docs: DataFrame) -> DataFrame:
    """Align each document in ``docs`` (doc_id, text) with overlapping earlier documents and remove the aligned lines.

    Lines are split on line feeds and compared exactly; blank lines are never matched or removed. A document is
    earlier if its ``doc_id`` is smaller. A line is removed if it aligns with any earlier document. It is kept if it
    is out of order relative to all of them, or only repeats within its own document.

    Candidates are tried rarest line first: a document is compared with the first document containing each of its
    rare lines, since these best indicate real overlap. A frequent line adds candidates only while it is unmatched,
    starting with the first document that contains it. The documents containing a line are never collected in a
    single task. The cost of a pair depends on its shorter document, so a very long document can be in many pairs.

    Returns one row per input row (none for empty input): ``doc_id``; ``text``, the remaining text; ``n_removed``, the
    number of removed lines; ``blocks`` of (first_line, n_lines, source_line, source_id), with zero-based line numbers;
    and ``row``, the input row. The blocks give a source for every removed line, but not every possible source.

    Null text stays null. Rows with equal ids are not deduplicated against each other, and a row with a null id is
    neither modified nor used as a source. Alignment uses the input text, not the deduplicated text.
    """
    rows = standardize_documents(docs)
    shared_lines = saved(
        _find_shared_lines(rows.where("doc_id is not null")), "shared-lines"
    )
    blocks = reduce(DataFrame.union, _iter_aligned_blocks(shared_lines))
    blocks_per_doc = blocks.groupBy("doc").agg(
        sort_array(collect_set("block")).alias("blocks")
    )
    line_ranges = transform(
        "blocks",
        lambda block: sequence(block.first_line, block.first_line + block.n_lines - 1),
    )
    removed_lines = array_distinct(flatten(line_ranges))
    return (
        join_lookup(rows.select("doc", "row"), blocks_per_doc, ["doc"], "left")
        .select("*", once(empty_array_if_null(removed_lines)).alias("removed"))
        .select(
            "doc.doc_id",
            when(isnull("blocks"), col("row.text"))
            .otherwise(_remove_lines(col("row.text")))
            .alias("text"),
            size("removed").cast("bigint").alias("n_removed"),
            empty_array_if_null("blocks").alias("blocks"),
            "row",
        )
    )


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Return ``docs`` with text deduplicated by :func:`dedup_lines`, dropping documents that become blank.

    If there is an ``n_chars`` column, it is recomputed for modified text. Rows with no removed lines are unchanged,
    even if their text was already blank or null.
    """
    is_modified = col("n_removed") > 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_modified, n_chars).otherwise(col("row.n_chars"))
        )
    return (
        dedup_lines(docs)
        .where(~is_modified | (trim_ascii("text") != ""))
        .select(row.alias("row"))
        .select("row.*")
    )


def patience_diff(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[tuple[int, int]]:
    """Return the sorted (left, right) index pairs of the aligned items.

    Items that occur exactly once on each side are anchors. Their longest increasing subsequence is matched, and the
    gaps between them are aligned the same way. In a gap without unique items, occurrences are paired in order.
    """
    matches = []
    gaps = [(0, len(left), 0, len(right))]
    while gaps:
        a, a_end, b, b_end = gaps.pop()
        while a < a_end and b < b_end and left[a] == right[b]:
            matches.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and left[a_end - 1] == right[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            matches.append((a_end, b_end))
        if a == a_end or b == b_end:
            continue
        anchors = _longest_increasing_subsequence(
            [(a + i, b + j) for i, j in _anchors(left[a:a_end], right[b:b_end])]
        )
        if anchors:
            matches += anchors
            boundaries = [(a - 1, b - 1), *anchors, (a_end, b_end)]
            gaps += [
                (i + 1, next_i, j + 1, next_j)
                for (i, j), (next_i, next_j) in pairwise(boundaries)
            ]
    return sorted(matches)


def _anchors(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[tuple[int, int]]:
    left_counts = Counter(left)
    right_indices = defaultdict(list)
    for j in reversed(range(len(right))):
        right_indices[right[j]].append(j)
    unique_pairs = [
        (i, right_indices[item][0])
        for i, item in enumerate(left)
        if left_counts[item] == len(right_indices[item]) == 1
    ]
    return unique_pairs or [
        (i, right_indices[item].pop())
        for i, item in enumerate(left)
        if right_indices[item]
    ]


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence of pairs with increasing second elements, using patience sorting."""
    pile_tops, pile_indices = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        pile_indices.append(pile)
    subsequence = []
    for pair, pile in zip(reversed(pairs), reversed(pile_indices), strict=True):
        if pile == len(pile_tops) - len(subsequence) - 1:
            subsequence.append(pair)
    return subsequence[::-1]


def _find_shared_lines(rows: DataFrame) -> DataFrame:
    """Return every occurrence of lines that appear under more than one ``doc_id``. Only these lines can align."""
    lines = rows.select("doc", posexplode(split("text", "\n")).alias("number", "text"))
    lines = lines.where(trim_ascii("text") != "").select(
        "doc", "number", unhex(md5("text")).alias("digest")
    )
    postings = saved(
        lines.groupBy("doc", "digest").agg(collect_set("number").alias("numbers")),
        "lines",
    )
    line_stats = postings.groupBy("digest").agg(
        F.min("doc").alias("first"),
        F.max("doc.doc_id").alias("last_id"),
        count("*").alias("n_holders"),
    )
    return join_lookup(
        postings, line_stats.where("first.doc_id < last_id"), ["digest"]
    ).select(
        "doc",
        explode("numbers").alias("number"),
        xxhash64("digest").alias("line"),
        "first",
        "n_holders",
    )


def _iter_aligned_blocks(shared_lines: DataFrame) -> Iterator[DataFrame]:
    """Yield (doc, block) DataFrames that together cover every line that aligns with an earlier document."""
    in_earlier_doc = expr("first.doc_id < doc.doc_id")
    by_rarity = sort_array(
        collect_set(when(in_earlier_doc, struct("n_holders", "first")))
    )
    outlines = shared_lines.groupBy("doc").agg(
        sort_array(collect_list(struct("number", "line"))).alias("lines"),
        count("*").alias("count"),
        bind_once(by_rarity, _select_rare_line_sources).alias("rare_sources"),
    )
    outlines = saved(outlines, "outlines")
    rare_pairs = outlines.select("doc", explode("rare_sources").alias("source"))

    def align_pairs(pairs: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
        blocks = saved(_aligned_blocks(outlines, pairs), "line-blocks")
        return blocks, saved(
            lines.join(_explode_block_lines(blocks), ["doc", "number"], "left_anti"),
            "staying-lines",
        )

    blocks, unmatched = align_pairs(
        rare_pairs, shared_lines.where(in_earlier_doc).drop("n_holders")
    )
    yield blocks
    if not unmatched.isEmpty():
        blocks, unmatched = align_pairs(
            unmatched.selectExpr("doc", "first as source").subtract(rare_pairs),
            unmatched,
        )
        yield blocks
    if not unmatched.isEmpty():
        yield from _align_remaining_lines(outlines, unmatched.drop("first"))


def _select_rare_line_sources(by_rarity: Column) -> Column:
    """Return the first document containing each rare line, given an ascending array of (n_holders, first)."""
    max_doc_frequency = get(by_rarity, 0).n_holders * _RARITY_RATIO
    return F.filter(by_rarity, lambda line: line.n_holders <= max_doc_frequency)[
        "first"
    ]


def _align_remaining_lines(
    outlines: DataFrame, unmatched: DataFrame
) -> Iterator[DataFrame]:
    """Align ``unmatched`` lines with earlier documents, nearest first, until they match or run out of candidates.

    Documents with the same sequence of shared lines align identically, so only the first is used as a source.
    The others align with it in full and need no further candidates.
    """
    sequences = outlines.selectExpr("doc", "lines.line as sequence")
    representatives = saved(
        sequences.groupBy("sequence").agg(F.min("doc").alias("source")),
        "line-sequences",
    )
    duplicates = join_lookup(
        join_lookup(sequences, unmatched.select("doc").distinct(), ["doc"]),
        representatives,
        ["sequence"],
    )
    contexts = join_lookup(
        representatives.mapInArrow(_hash_line_contexts, _LINE_CONTEXT_SCHEMA),
        unmatched.select("line").distinct(),
        ["line"],
    )
    postings = saved(
        with_row_number(
            _assign_buckets(saved(contexts, "framed-lines")),
            _BUCKET_KEY,
            ["source"],
            "place",
        ),
        "line-holders",
    )
    unmatched = unmatched.withColumn("id", col("doc.doc_id"))
    unmatched = join_lookup(
        unmatched, _find_candidate_buckets(postings), ["line", "id"], "left"
    ).drop("id")

    max_candidates = _CANDIDATE_GROWTH_FACTOR
    pairs = (
        duplicates.where("source.doc_id < doc.doc_id")
        .select("doc", "source")
        .union(_find_candidate_pairs(unmatched, postings, max_candidates))
    )
    while True:
        matches_by_line = _explode_block_lines(
            _aligned_blocks(outlines, pairs)
        ).groupBy("doc", "number")
        nearest_matches = matches_by_line.agg(
            F.max(struct("block.source_id", "block"))["block"].alias("block")
        )
        attempted = saved(
            unmatched.join(nearest_matches, ["doc", "number"], "left"), "tried-lines"
        )
        yield attempted.where("block is not null").select("doc", "block")
        unmatched = attempted.withColumn("n_untried", col("n_untried") - max_candidates)
        unmatched = unmatched.where("block is null and n_untried > 0").drop("block")
        if unmatched.isEmpty():
            return
        max_candidates *= _CANDIDATE_GROWTH_FACTOR
        pairs = _find_candidate_pairs(unmatched, postings, max_candidates)


def _hash_line_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the distinct lines of each ``sequence`` with their context hash and rank.

    A line that occurs exactly once has a context hash (``frame``): the hash of the sequence without that line.
    Its ``rank`` is the number of preceding lines that also occur exactly once.
    """
    for batch in batches:
        lines = batch["sequence"].flatten().to_numpy()
        lengths = batch["sequence"].value_lengths().to_numpy()
        indices = np.arange(len(lines))
        row_indices = np.repeat(np.arange(len(batch)), lengths)
        offsets = counts_to_offsets(lengths)
        start = offsets[row_indices]
        end = offsets[row_indices + 1]
        positional_keys = (
            lines.view(np.uint64)
            + (indices - start).astype(np.uint64) * GOLDEN_RATIO_64
        )
        prefix_sums, shifted_sums = [
            np.append(np.uint64(0), mix64(keys)).cumsum()
            for keys in (positional_keys.copy(), positional_keys - GOLDEN_RATIO_64)
        ]
        context_hashes = (
            prefix_sums[indices]
            - prefix_sums[start]
            + shifted_sums[end]
            - shifted_sums[indices + 1]
        ).view(np.int64)
        occurrences = pd.DataFrame({"owner": row_indices, "line": lines})
        is_repeated = occurrences.duplicated(keep=False).to_numpy()
        n_unique_before = counts_to_offsets(~is_repeated)
        columns = [
            batch["source"].take(row_indices),
            lines,
            pa.array(context_hashes, mask=is_repeated),
            n_unique_before[indices] - n_unique_before[start],
        ]
        yield pa.record_batch(
            columns, names=["source", "line", "frame", "rank"]
        ).filter(~occurrences.duplicated().to_numpy())


def _assign_buckets(contexts: DataFrame) -> DataFrame:
    """Explode each (source, line) row into one row per bucket (``shelf``) that it belongs to.

    A line's dominant context is its most frequent ``frame``, provided it occurs in more documents than the first pass
    tries. Documents with that context are also added to the buckets for their rank and the two adjacent ranks.
    """
    context_counts = (
        contexts.where("frame is not null")
        .groupBy("line", "frame")
        .count()
        .where(col("count") > _CANDIDATE_GROWTH_FACTOR)
    )
    dominant_contexts = context_counts.groupBy("line").agg(
        F.max(struct("count", "frame"))["frame"].alias("usual")
    )
    buckets = expr(
        f"case when frame = usual then array({_ALL}, {_USUAL}, rank - 1, rank, rank + 1) "
        f"when usual is not null then array({_ALL}, {_UNUSUAL}) else array({_ALL}) end"
    )
    with_dominant = join_lookup(
        contexts, saved(dominant_contexts, "usual-frames"), ["line"], "left"
    )
    return with_dominant.select(
        "source", "line", "rank", explode(buckets).alias("shelf")
    )


def _find_candidate_buckets(postings: DataFrame) -> DataFrame:
    """Return the buckets to search for each ``line`` and document ``id``, with their counts of earlier documents.

    Two documents with the same context hash differ only in the line's position, like menu pages with a moving marker.
    If their ranks differ by two or more, the anchors between the two positions outnumber the line, so it can't align.
    """

    def count_earlier(bucket: int | Column) -> Column:
        return F.min(when(col("shelf") == bucket, col("place"))) - 1

    def bucket_struct(bucket: int | Column, n_untried: Column) -> Column:
        return struct(
            lit(bucket).cast("bigint").alias("shelf"), n_untried.alias("n_untried")
        )

    has_dominant_context = count_earlier(_USUAL).isNotNull() & (
        count_if(col("shelf") == _ALL) == 1
    )
    pruned_buckets = array(
        bucket_struct(_UNUSUAL, count_earlier(_ALL) - count_earlier(_USUAL)),
        bucket_struct(F.min("rank"), count_earlier(col("rank"))),
    )
    buckets = when(has_dominant_context, pruned_buckets).otherwise(
        array(bucket_struct(_ALL, count_earlier(_ALL)))
    )
    buckets_per_id = postings.groupBy("line", col("source.doc_id").alias("id")).agg(
        buckets.alias("shelves")
    )
    return buckets_per_id.select("line", "id", inline("shelves"))


def _find_candidate_pairs(
    unmatched: DataFrame, postings: DataFrame, max_candidates: int
) -> DataFrame:
    """Return (doc, source) pairs for the last ``max_candidates`` untried sources in each unmatched line's buckets."""
    ranges = (
        unmatched.where("n_untried > 0")
        .select("doc", *_BUCKET_KEY, "n_untried")
        .distinct()
    )
    starts = expr(
        f"sequence(greatest(n_untried - {max_candidates} + 1, 1), n_untried, {ROWS_PER_SLICE})"
    )
    # One line can have many candidates, so slice and repartition its range before exploding it to avoid skew.
    slices = ranges.withColumn("start", explode(starts))
    slices = slices.repartition(unmatched.sparkSession.sparkContext.defaultParallelism)
    positions = expr(f"sequence(start, least(start + {ROWS_PER_SLICE} - 1, n_untried))")
    return (
        slices.withColumn("place", explode(positions))
        .join(postings, [*_BUCKET_KEY, "place"])
        .select("doc", "source")
    )


def _explode_block_lines(blocks: DataFrame) -> DataFrame:
    """Explode each block into one row per line ``number``."""
    return blocks.selectExpr(
        "*",
        "explode(sequence(block.first_line, block.first_line + block.n_lines - 1)) as number",
    )


def _aligned_blocks(outlines: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the common blocks of all pairs.

    As in a hash join, the longer outline of a pair (the host) is the build side. The shorter one (the guest) is
    shuffled to it as the probe side.
    """
    tiled_outlines = join_lookup(
        _assign_tiles(pairs.distinct(), outlines.select("doc", "count")),
        outlines,
        ["doc"],
    )
    tiles = tiled_outlines.selectExpr(
        "tile", "doc.*", "doc = tile.host as is_host", "lines.number", "lines.line"
    )
    sorted_tiles = tiles.repartition("tile").sortWithinPartitions(
        "tile", desc("is_host")
    )
    blocks = sorted_tiles.drop("tile").mapInArrow(
        _align_tiles, from_arrow_schema(_BLOCK_SCHEMA)
    )
    return blocks.select(
        struct("doc_id", "variant").alias("doc"), struct(*_BLOCK_FIELDS).alias("block")
    )


def _assign_tiles(pairs: DataFrame, line_counts: DataFrame) -> DataFrame:
    """Return (tile, doc) rows, hashing each host's guests into bounded-size tiles and replicating the host to each."""
    sized_pairs = join_lookup(
        join_lookup(pairs, line_counts, ["doc"]),
        line_counts.toDF("source", "source_count"),
        ["source"],
    )
    sides = struct("count", "doc"), struct(
        col("source_count").alias("count"), col("source").alias("doc")
    )
    oriented_pairs = saved(
        sized_pairs.select(
            greatest(*sides).alias("host"), least(*sides).alias("guest")
        ),
        "line-pairs",
    )
    tile_capacity = greatest("host.count", lit(_TILE_LINES))
    build_side = oriented_pairs.groupBy("host").agg(
        ceil_div(F.sum("guest.count"), tile_capacity).alias("n_tiles")
    )
    probe_side = join_lookup(
        oriented_pairs, build_side.where("n_tiles > 1"), ["host"], "left"
    )
    probe_side = probe_side.selectExpr(
        "host", "pmod(xxhash64(guest), coalesce(n_tiles, 1)) as number", "guest.doc"
    )
    assignments = probe_side.union(
        build_side.selectExpr("host", "explode(sequence(0, n_tiles - 1))", "host.doc")
    )
    return assignments.select(
        struct(col("host.doc").alias("host"), "number").alias("tile"), "doc"
    )


def _align_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    blocks = (
        block
        for pair in _iter_outline_pairs(_iter_outlines(batches))
        for block in _find_common_blocks(*pair)
    )
    while chunk := list(islice(blocks, _BLOCKS_PER_BATCH)):
        yield pa.record_batch(list(zip(*chunk, strict=True)), _BLOCK_SCHEMA)


def _iter_outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[_Outline]:
    def iter_lists(column: pa.ListArray) -> Iterator[list[int]]:
        values = column.values.to_numpy()
        return (
            values[start:end].tolist()
            for start, end in pairwise(column.offsets.to_numpy().tolist())
        )

    for batch in batches:
        scalar_columns = [
            batch[name].to_numpy(zero_copy_only=False).tolist()
            for name in ("doc_id", "variant", "is_host")
        ]
        yield from map(
            _Outline,
            *scalar_columns,
            iter_lists(batch["number"]),
            iter_lists(batch["line"]),
        )


def _iter_outline_pairs(
    outlines: Iterator[_Outline],
) -> Iterator[tuple[_Outline, _Outline]]:
    """Pair each guest with the preceding host and yield (later, earlier), both filtered to their common lines."""
    host, line_positions = None, {}
    for outline in outlines:
        if outline.is_host:
            host, line_positions = outline, {}
            for i, line in enumerate(host.lines):
                line_positions.setdefault(line, []).append(i)
        else:
            guest_common = outline.only(
                [i for i, line in enumerate(outline.lines) if line in line_positions]
            )
            host_common = host.only(
                sorted(
                    i for line in set(guest_common.lines) for i in line_positions[line]
                )
            )
            yield (
                (guest_common, host_common)
                if guest_common.doc_id > host.doc_id
                else (host_common, guest_common)
            )


def _find_common_blocks(later: _Outline, source: _Outline) -> Iterator[tuple[int, ...]]:
    matches = [
        (later.numbers[i], source.numbers[j])
        for i, j in patience_diff(later.lines, source.lines)
    ]
    for _, run in groupby(
        enumerate(matches), lambda item: (item[1][0] - item[0], item[1][1] - item[0])
    ):
        (_, (first_line, source_line)), *rest = run
        yield later.doc_id, later.variant, first_line, len(
            rest
        ) + 1, source_line, source.doc_id


def _remove_lines(text: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = array_except(sequence(lit(0), size(lines) - 1), "removed")
        return array_join(
            transform(line_numbers, lambda line_number: get(lines, line_number)), "\n"
        )

    return bind_once(split(text, "\n"), join_remaining_lines)
