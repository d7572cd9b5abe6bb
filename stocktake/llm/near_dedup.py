"""Group near-duplicate documents using ProbMinHash LSH banding and exact verification."""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from stocktake.cluster.skew import join_lookup, split_by_bloom_filter
from stocktake.llm.arrays import split_batches_by_size, lists, mix64, counts_to_offsets
from stocktake.llm.components import (
    EDGE_SCHEMA,
    find_connected_components,
    with_component_roots,
)
from stocktake.llm.corpus import standardize_documents, saved
from stocktake.llm.probminhash import (
    ShingleBag,
    ShingleBagBatch,
    probability_jaccard,
    similarity_upper_bounds,
)

# Prevents floating-point rounding from rejecting a similarity that equals the threshold.
_TOLERANCE = 1e-9


class MinHashOptions(NamedTuple):
    """Similarity, LSH banding and partitioning options for near-duplicate detection.

    With the default bands, the false negative rate at similarity 0.8 is about three in a million. A verification
    block holds about ``block_texts`` texts or ``block_bytes`` bytes, whichever is reached first. In the first pass
    it is also limited to about ``ring_texts`` texts, so a large group of duplicates is spread evenly across tasks.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    band_size: int = 5
    block_texts: int = 256
    block_bytes: int = 2 * 1024**2
    ring_texts: int = 32


class _TileMember(NamedTuple):
    tile: int
    root: int
    bag: ShingleBag


def find_near_duplicate_classes(
    docs: DataFrame, options: MinHashOptions = MinHashOptions()
) -> DataFrame:
    """Group ``docs`` (doc_id, text) into classes, the connected components of the similarity graph.

    Two texts share an edge if their signatures match in a band and the exact probability Jaccard similarity of their
    weighted shingles is at least the threshold. Identical texts are deduplicated before the search.

    LSH buckets with the same smallest member form a candidate group, and large groups are split into blocks. The
    first pass verifies each block against the next, which connects a dense cluster of duplicates in linear time.
    The second pass verifies texts outside a group's largest class against all of the group's blocks, so bucket size
    is never capped. Tasks emit only edges that merge two classes, never all pairs.

    Returns one row per input row (none for empty input): ``doc_id``; ``class_id``, the smallest id in the class;
    ``class_size`` in rows; ``kept``, true for the first document in the class; and ``row``, the input row.

    A text that is null or has no words matches nothing and is kept. A very long text is sketched and verified
    in full, as its own block. Null ids sort last. Rows with the same id but different text are separate documents;
    rows with the same id and text are one document and get the same result.
    """
    rows = _with_content_digest(docs)
    return _assign_classes(rows, _find_duplicate_classes(rows, options))


def drop_near_duplicates(
    docs: DataFrame, options: MinHashOptions = MinHashOptions()
) -> DataFrame:
    """Return one unchanged row of ``docs`` per class from :func:`find_near_duplicate_classes`.

    Only one row is returned even if a class's first document is repeated. A Bloom filter identifies most texts
    that have no duplicates, so those rows are never shuffled.
    """
    rows = _with_content_digest(docs)
    classes = _find_duplicate_classes(rows, options)
    possible_duplicates, unique_rows = split_by_bloom_filter(rows, classes, "digest")
    representatives = _assign_classes(possible_duplicates, classes).filter("kept")
    dedup_window = Window.partitionBy("doc_id", xxhash64("row.text")).orderBy(
        col("row").cast("string")
    )
    deduplicated = (
        representatives.filter("class_size > 1")
        .withColumn("repeat", row_number().over(dedup_window))
        .filter("repeat = 1")
    )
    singletons = unique_rows.select("row").union(
        representatives.filter("class_size = 1").select("row")
    )
    return singletons.union(deduplicated.select("row")).select("row.*")


def _with_content_digest(docs: DataFrame) -> DataFrame:
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc")
    return standardize_documents(docs).withColumns(
        {"digest": unhex(sha2("text", 256)), "rank": sort_key}
    )


def _find_duplicate_classes(rows: DataFrame, options: MinHashOptions) -> DataFrame:
    """Return the ``first`` document and ``class_size`` for each text ``digest`` whose class has multiple rows."""
    sketches = saved(_sketch_distinct_texts(rows, options), "signatures")
    members = saved(_build_candidate_groups(sketches, options), "neighbourhoods")
    candidates = saved(
        sketches.join(members, "node", "left_semi").select("rank.doc", "node"),
        "candidates",
    )
    texts = (
        split_by_bloom_filter(rows, candidates, "doc")[0]
        .join(candidates, "doc")
        .select("node", col("text").cast("binary"))
    )
    texts = saved(texts.dropDuplicates(["node"]), "candidate-texts")

    components = find_connected_components(
        _verify_candidates(_build_adjacent_tiles(members), texts, options)
    )
    large_groups = members.filter("n_blocks > 3")
    if not large_groups.isEmpty():
        remaining_tiles = _build_remaining_tiles(
            saved(
                with_component_roots(large_groups, components), "large-neighbourhoods"
            )
        )
        components = find_connected_components(
            components.unionByName(_verify_candidates(remaining_tiles, texts, options))
        )

    with_roots = with_component_roots(
        sketches.select("digest", "node", "rank", "n_rows"), components
    )
    classes = with_roots.groupBy("root").agg(
        F.min("rank").alias("first"), F.sum("n_rows").alias("class_size")
    )
    class_per_text = join_lookup(
        with_roots.select("digest", "root"), classes.filter("class_size > 1"), ["root"]
    )
    return saved(class_per_text.drop("root"), "classes")


def _assign_classes(rows: DataFrame, classes: DataFrame) -> DataFrame:
    first_rank = coalesce("first", "rank")
    return join_lookup(rows, classes, ["digest"], "left").select(
        "doc_id",
        first_rank["doc"]["doc_id"].alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
        (first_rank == col("rank")).alias("kept"),
        "row",
    )


def _sketch_distinct_texts(rows: DataFrame, options: MinHashOptions) -> DataFrame:
    """Return the first document, row count, band keys and a ``node`` id for each distinct text that has words."""
    texts = rows.select(
        "rank",
        "digest",
        octet_length("text").alias("n_bytes"),
        col("text").cast("binary"),
    )
    schema = (
        texts.drop("text").withColumn("bands", lit(None).cast("array<bigint>")).schema
    )
    sketches = texts.mapInArrow(partial(_add_band_keys, options), schema).filter(
        "size(bands) > 0"
    )
    distinct_sketches = sketches.groupBy("digest").agg(
        F.min("rank").alias("rank"),
        count("*").alias("n_rows"),
        first("n_bytes").alias("n_bytes"),
        first("bands").alias("bands"),
    )
    return distinct_sketches.withColumn("node", monotonically_increasing_id())


def _add_band_keys(
    options: MinHashOptions, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, 1024**2):
        bags = ShingleBagBatch(batch["text"], options.shingle_words)
        has_words = np.diff(bags.offsets) > 0
        band_keys = np.arange(options.n_bands, dtype=np.uint64) << 32
        for signature_slice in np.hsplit(
            bags.signatures(options.n_bands * options.band_size)[has_words],
            options.band_size,
        ):
            band_keys = mix64(band_keys ^ signature_slice)
        bands = lists(
            band_keys.view(np.int64).ravel(),
            counts_to_offsets(has_words * options.n_bands),
        )
        yield batch.drop_columns(["text"]).append_column("bands", bands)


def _build_candidate_groups(sketches: DataFrame, options: MinHashOptions) -> DataFrame:
    """Assign each text to the ``leader`` (smallest node) of each shared bucket, with its ``load`` as a block fraction."""
    postings = sketches.select("node", explode("bands").alias("band"))
    buckets = postings.groupBy("band").agg(
        F.min("node").alias("leader"), count("*").alias("size")
    )
    members = (
        join_lookup(postings, buckets.filter("size > 1"), ["band"])
        .select("leader", "node")
        .distinct()
    )
    load = greatest(col("n_bytes") / options.block_bytes, lit(1 / options.block_texts))
    node_loads = sketches.select(
        "node", least(load, lit(1)).cast("decimal(8, 7)").alias("load")
    )
    members_with_load = saved(members.join(node_loads, "node"), "bucket-members")
    n_blocks = _count_blocks(greatest(F.sum("load"), count("*") / options.ring_texts))
    return join_lookup(
        members_with_load,
        members_with_load.groupBy("leader").agg(n_blocks.alias("n_blocks")),
        ["leader"],
    )


def _count_blocks(load: Column) -> Column:
    return ceil(load).cast("bigint")


def _build_adjacent_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that pair each block with the next. This covers all pairs in groups of up to three blocks."""
    block = pmod(xxhash64("node"), "n_blocks")
    tile_indices = when(
        col("n_blocks") > 2, array(block, (block + 1) % col("n_blocks"))
    ).otherwise(lit([0]))
    tiles = transform(tile_indices, lambda tile_index: xxhash64("leader", tile_index))
    return members.select("node", col("node").alias("root"), tiles.alias("tiles"))


def _build_remaining_tiles(members: DataFrame) -> DataFrame:
    """Build a tile for each pair of blocks where at least one is outside the candidate group's largest class."""
    class_loads = members.groupBy("leader", "root").agg(F.sum("load").alias("load"))
    block_counts = class_loads.groupBy("leader").agg(
        F.max(struct("load", "root"))["root"].alias("largest"),
        _count_blocks(F.max("load")).alias("n_inside"),
        _count_blocks(F.sum("load") - F.max("load")).alias("n_outside"),
    )
    block_assignments = join_lookup(
        members, block_counts.filter("n_outside > 0"), ["leader"]
    ).selectExpr(
        "*",
        "if(root = largest, n_outside + pmod(xxhash64(node), n_inside), pmod(xxhash64(node), n_outside)) as block",
        "if(root = largest, n_outside, n_outside + n_inside) as n_partners",
    )
    other_blocks = expr("array_remove(sequence(0, n_partners - 1), block)")
    tiles = transform(
        other_blocks,
        lambda other: xxhash64("leader", sort_array(array("block", other))),
    )
    return block_assignments.select("node", "root", tiles.alias("tiles"))


def _verify_candidates(
    tile_assignments: DataFrame, texts: DataFrame, options: MinHashOptions
) -> DataFrame:
    tiles = texts.join(tile_assignments, "node").select(
        explode("tiles").alias("tile"), "root", "text"
    )
    return (
        tiles.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(partial(_find_tile_edges, options), EDGE_SCHEMA)
    )


def _find_tile_edges(
    options: MinHashOptions, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_members() -> Iterator[_TileMember]:
        for batch in split_batches_by_size(batches):
            bags = ShingleBagBatch(batch["text"], options.shingle_words).each()
            yield from map(
                _TileMember, batch["tile"].to_pylist(), batch["root"].to_pylist(), bags
            )

    edges = []
    for _, tile in groupby(iter_members(), lambda member: member.tile):
        edges += _find_spanning_edges(list(tile), options.threshold - _TOLERANCE)
    yield pa.record_batch(
        list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "root"]
    )


def _find_spanning_edges(
    tile: list[_TileMember], threshold: float
) -> Iterator[tuple[int, int]]:
    """Yield the edges of a spanning forest over the members' classes that connects all similar pairs in a tile."""
    bags = [member.bag for member in tile]
    roots = np.array([member.root for member in tile])
    is_candidate = (
        similarity_upper_bounds(bags) >= threshold
        if len(tile) > 2
        else np.ones((len(tile), len(tile)), bool)
    )
    for i in range(1, len(tile)):
        for j in (is_candidate[i, :i] & (roots[:i] != roots[i])).nonzero()[0]:
            if (
                roots[j] != roots[i]
                and probability_jaccard(bags[i], bags[j]) >= threshold
            ):
                yield roots[i], roots[j]
                roots[roots == roots[i]] = roots[j]
