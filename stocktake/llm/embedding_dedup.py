"""Cluster near-duplicate embeddings by searching one HNSW graph per shard."""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    expr,
    first,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from stocktake.cluster.skew import join_lookup
from stocktake.llm.arrays import lists, counts_to_offsets
from stocktake.llm.components import (
    find_connected_components,
    find_roots,
    with_component_roots,
)
from stocktake.llm.corpus import saved, get_shuffle_partitions
from stocktake.llm.hnsw import Hnsw, paired_dot_products

_RECALL_SAMPLE_SIZE = 256
_MIN_BEAM_WIDTH = 10

# Upper bound on float32 rounding error, so the graph's similarity score is enough to reject a pair.
_ROUNDING_TOLERANCE = 1e-4
_MAX_MATRIX_CELLS = 2**21

_GRAPH_SCHEMA = (
    "space bigint, shard int, n_shards int, lot bigint, node bigint, n_rows bigint, vector array<double>,"
    " neighbours array<int>"
)
_GRAPH_SORT_KEYS = [("shard", "ascending"), ("lot", "ascending"), ("node", "ascending")]
_SEARCH_SCHEMA = "node bigint, root bigint, n_links bigint, recall double, beam int"


class GraphOptions(NamedTuple):
    """Options for building and searching the HNSW graphs.

    Each shard holds about ``shard_values`` vector elements, counting at least 64 per vector. The beam width starts at
    ``search_beam`` and doubles until recall against brute force reaches ``min_recall``. That target applies to a
    single search, and every edge is searched for from both endpoints.
    """

    shard_values: int = 2**21
    degree: int = 16
    build_beam: int = 48
    search_beam: int = 32
    min_recall: float = 0.98


def find_embedding_components(
    embeddings: DataFrame,
    threshold: float = 0.93,
    options: GraphOptions = GraphOptions(),
) -> DataFrame:
    """Cluster ``embeddings`` (vec_id, embedding, label), matching pairs with cosine similarity >= ``threshold``.

    Only vectors with the same label and dimension are compared. Vectors are deduplicated and partitioned into shards
    of bounded size, a graph is built per shard, and each vector is queried against every shard of its label. A vector
    whose beam is saturated with matches may have more, so it falls back to a brute-force scan of the shard.
    Candidates are verified in double precision, so there are no false positives. The members of each cluster are then
    compared pairwise in blocks, so a dense cluster is counted in full regardless of beam width, and the task emits
    only its spanning tree.

    Returns one row per input row: ``vec_id``; ``n_links``, the number of other rows it matches directly;
    ``component_id``, the smallest id in its component; ``kept``, whether that id is its own; and the lowest measured
    ``recall`` and widest ``beam`` across its searches.

    A row matches nothing if its label or vector is null, or if the vector is empty, all zeros, or contains a null or
    non-finite element. Rows with duplicate ids are treated as separate vectors. A row with a null id is matched
    normally but is kept only if every id in its component is null. Other columns are ignored, and empty input
    returns no rows.
    """
    if threshold > 1 or options.degree < 2:
        raise ValueError("threshold must be at most 1, and degree at least 2")
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = isnotnull("label") & is_finite & exists(vector, lambda value: value != 0)
    space = xxhash64("label", size(vector))
    rows = embeddings.select(
        col("vec_id").cast("bigint"),
        space.alias("space"),
        when(is_valid, _fingerprint(space, vector)).alias("fingerprint"),
        vector.alias("vector"),
    )
    agg_exprs = [
        first("vector").alias("vector"),
        count("*").alias("n_rows"),
        F.min("vec_id").alias("first"),
    ]
    distinct_vectors = (
        rows.filter("fingerprint is not null")
        .groupBy("space", "fingerprint")
        .agg(*agg_exprs)
    )
    distinct_vectors = saved(
        distinct_vectors.withColumn("node", monotonically_increasing_id()), "vectors"
    )
    edges = saved(
        _search_all_shards(
            _build_graphs(distinct_vectors, options), threshold, options
        ),
        "vector-links",
    )

    node_stats = edges.groupBy("node").agg(
        F.sum("n_links").alias("n_links"),
        F.min("recall").alias("recall"),
        F.max("beam").alias("beam"),
    )
    with_roots = with_component_roots(
        distinct_vectors.select("fingerprint", "node", "n_rows", "first"),
        find_connected_components(edges),
    )
    component_ids = with_roots.groupBy("root").agg(F.min("first").alias("component_id"))
    per_vector = join_lookup(with_roots, component_ids, ["root"]).join(
        node_stats, "node"
    )
    component_id = coalesce("component_id", "vec_id")
    return join_lookup(
        rows.select("vec_id", "fingerprint"), per_vector, ["fingerprint"], "left"
    ).select(
        "vec_id",
        zeroifnull(expr("n_links + n_rows - 1")).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
        "recall",
        "beam",
    )


def _fingerprint(space: Column, vector: Column) -> Column:
    """Compute a 128-bit hash of a vector, since 64 bits would produce a few collisions among ten billion vectors.

    The first half, ``lot``, also determines the vector's shard and its insertion order in the graph.
    """
    return struct(
        xxhash64(space, vector).alias("lot"), xxhash64(vector, space).alias("check")
    )


def _build_graphs(distinct_vectors: DataFrame, options: GraphOptions) -> DataFrame:
    n_shards = ceil(
        F.sum(greatest(size("vector"), lit(64))) / options.shard_values
    ).cast("int")
    with_shard_counts = join_lookup(
        distinct_vectors,
        distinct_vectors.groupBy("space").agg(n_shards.alias("n_shards")),
        ["space"],
    )
    shard = pmod("fingerprint.lot", "n_shards").cast("int").alias("shard")
    sharded = with_shard_counts.select(
        "space", shard, "n_shards", "fingerprint.lot", "node", "n_rows", "vector"
    )
    return _apply_per_group(
        sharded, ["space", "shard"], partial(_build_graph, options), _GRAPH_SCHEMA
    )


def _search_all_shards(
    graphs: DataFrame, threshold: float, options: GraphOptions
) -> DataFrame:
    """Search every pair of shards with the same label, including self-pairs. Each pair runs within one task."""
    shard_pairs = graphs.withColumn("other", explode(expr("sequence(0, n_shards - 1)")))
    shard_pairs = shard_pairs.withColumns(
        {"low": least("shard", "other"), "high": greatest("shard", "other")}
    )
    return _apply_per_group(
        shard_pairs,
        ["space", "low", "high"],
        partial(_search_shards, threshold, options),
        _SEARCH_SCHEMA,
    )


def _apply_per_group(
    rows: DataFrame, keys: list[str], func: partial, schema: str
) -> DataFrame:
    # Groups are CPU-heavy for their size, so use enough partitions that even small groups rarely share a task.
    spark = rows.sparkSession
    repartitioned = rows.repartition(
        max(get_shuffle_partitions(spark), 8 * spark.sparkContext.defaultParallelism),
        *keys
    )
    return repartitioned.groupBy(*keys).applyInArrow(lambda group: func(group), schema)


def _normalize_vectors(rows: pa.Table) -> np.ndarray:
    vectors = (
        rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    )
    # Scaling by a power of two is exact and prevents overflow when squaring.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _build_graph(options: GraphOptions, rows: pa.Table) -> pa.Table:
    """Build a shard's HNSW graph and append each node's adjacency lists, bottom layer first."""
    rows = rows.sort_by(_GRAPH_SORT_KEYS)
    layers = Hnsw.build(
        _normalize_vectors(rows), options.degree, options.build_beam
    ).layers
    adjacency = np.hstack(
        [
            np.pad(layer, ((0, len(rows) - len(layer)), (0, 0)), constant_values=-2)
            for layer in layers
        ]
    )
    return rows.append_column(
        "neighbours",
        lists(
            adjacency[adjacency > -2], counts_to_offsets((adjacency > -2).sum(axis=1))
        ),
    )


def _read_layers(neighbours: pa.ListArray, degree: int) -> list[np.ndarray]:
    values = neighbours.flatten().to_numpy()
    lengths = neighbours.value_lengths().to_numpy()
    starts = counts_to_offsets(lengths)[:-1]
    layer_bounds = [0, *range(2 * degree, lengths[0] + 1, degree)]
    return [
        values[starts[lengths >= end, None] + np.arange(start, end)]
        for start, end in pairwise(layer_bounds)
    ]


def _search_shards(threshold: float, options: GraphOptions, rows: pa.Table) -> pa.Table:
    """Search one shard against itself, or two shards against each other."""
    rows = rows.sort_by(_GRAPH_SORT_KEYS)
    vectors = _normalize_vectors(rows)
    shards = rows["shard"].to_numpy()
    shard_rows = [
        np.flatnonzero(shards == shard)
        for shard in sorted({rows["low"][0].as_py(), rows["high"][0].as_py()})
    ]
    roots = np.arange(len(rows))
    recalls = np.ones(len(rows))
    beams = np.zeros(len(rows), np.int32)
    for query_rows, index_rows in zip(shard_rows, reversed(shard_rows), strict=True):
        if not len(query_rows) or not len(index_rows):
            continue
        graph = Hnsw(
            vectors[index_rows],
            _read_layers(
                rows["neighbours"].take(index_rows).combine_chunks(), options.degree
            ),
        )
        beam, recalls[query_rows] = _tune_beam_width(
            graph, vectors[query_rows], threshold, options
        )
        beams[query_rows] = beam
        for query_indices, nodes in _iter_candidate_pairs(
            graph, vectors[query_rows], beam, threshold
        ):
            left = query_rows[query_indices]
            right = index_rows[nodes]
            unmerged = roots[left] != roots[right]
            left, right = left[unmerged], right[unmerged]
            is_match = paired_dot_products(vectors, left, vectors, right) >= threshold
            roots = find_roots(
                len(rows), roots[left[is_match]], roots[right[is_match]]
            )[roots]
    group_ids = shards if len(shard_rows) > 1 else np.arange(len(rows))
    n_links = _count_links(
        vectors, roots, group_ids, rows["n_rows"].to_numpy(), threshold
    )
    nodes = rows["node"].to_numpy()
    return pa.table(
        {
            "node": nodes,
            "root": nodes[roots],
            "n_links": n_links,
            "recall": recalls,
            "beam": beams,
        }
    )


def _iter_candidate_pairs(
    graph: Hnsw, queries: np.ndarray, beam: int, threshold: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield blocks of (query indices, nodes) for pairs that match in single precision.

    If even the last entry in a query's beam matches, the beam is saturated and the query falls back to brute force.
    """
    min_similarity = threshold - _ROUNDING_TOLERANCE
    block_size = _MAX_MATRIX_CELLS // len(graph.vectors) + 1
    for batch in np.array_split(
        np.arange(len(queries)), len(queries) * max(beam, 2048) // 2**20 + 1
    ):
        nodes, similarities = graph.search(queries[batch], beam)
        is_candidate = similarities >= min_similarity
        query_indices, beam_indices = np.nonzero(is_candidate & ~is_candidate[:, -1:])
        yield batch[query_indices], nodes[query_indices, beam_indices]
        saturated = batch[is_candidate[:, -1]]
        for start in range(0, len(saturated), block_size):
            block = saturated[start : start + block_size]
            query_indices, nodes = np.nonzero(
                queries[block].astype(np.float32) @ graph.vectors.T >= min_similarity
            )
            yield block[query_indices], nodes


def _tune_beam_width(
    graph: Hnsw, queries: np.ndarray, threshold: float, options: GraphOptions
) -> tuple[int, float]:
    """Return the first beam width at which sampled queries reach the target recall, along with the measured recall.

    Recall is measured against brute force. Matches may be too rare to appear in a sample, so synthetic queries right
    at the similarity threshold (the hardest case) are also evaluated, and the lower of the two recalls is used.
    """
    targets = graph.vectors[:: len(graph.vectors) // _RECALL_SAMPLE_SIZE + 1]
    orthogonal = np.random.default_rng(0).normal(size=targets.shape)
    orthogonal -= targets * (orthogonal * targets).sum(axis=1, keepdims=True)
    orthogonal /= np.maximum(
        np.linalg.norm(orthogonal, axis=1, keepdims=True), _ROUNDING_TOLERANCE
    )
    cosine = np.clip(threshold, -1, 1)
    samples = [
        queries[:: len(queries) // _RECALL_SAMPLE_SIZE + 1],
        cosine * targets + np.sqrt(1 - cosine**2) * orthogonal,
    ]

    def measure_recall(sample: np.ndarray, beam: int) -> float:
        n_expected = (
            sample.astype(np.float32) @ graph.vectors.T
            >= threshold - _ROUNDING_TOLERANCE
        ).sum(axis=1)
        n_found = sum(
            np.bincount(indices, minlength=len(sample))
            for indices, _ in _iter_candidate_pairs(graph, sample, beam, threshold)
        )
        return (
            np.minimum(n_found[n_expected > 0] / n_expected[n_expected > 0], 1).mean()
            if n_expected.any()
            else 1.0
        )

    beam = max(options.search_beam, _MIN_BEAM_WIDTH)
    while True:
        worst_recall = min(measure_recall(sample, beam) for sample in samples)
        if worst_recall >= options.min_recall or beam >= len(graph.vectors):
            return beam, worst_recall
        beam *= 2


def _count_links(
    vectors: np.ndarray,
    roots: np.ndarray,
    group_ids: np.ndarray,
    weights: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """For each vector, sum the weights of its matches that are in the same cluster but a different group."""
    members = np.flatnonzero(np.bincount(roots)[roots] > 1)
    members = members[np.argsort(roots[members], kind="stable")]
    clusters = roots[members]
    totals = np.zeros(len(vectors), np.int64)
    block_size = min(256, _MAX_MATRIX_CELLS // len(vectors) + 1)
    for start in range(0, len(members), block_size):
        rows = members[start : start + block_size]
        columns = members[start : np.searchsorted(clusters, roots[rows[-1]], "right")]
        is_match = np.triu(vectors[rows] @ vectors[columns].T >= threshold, 1)
        is_match &= (roots[rows, None] == roots[columns]) & (
            group_ids[rows, None] != group_ids[columns]
        )
        totals[rows] += is_match @ weights[columns]
        totals[columns] += weights[rows] @ is_match
    return totals
