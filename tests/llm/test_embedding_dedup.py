import numpy as np
import pytest
from pyspark.sql.functions import expr

from stocktake.llm import embedding_dedup
from stocktake.llm.components import find_roots
from stocktake.llm.embedding_dedup import (
    GraphOptions,
    _tune_beam_width,
    find_embedding_components,
)
from stocktake.llm.hnsw import Hnsw
from tests.llm.corpora import in_order


def embeddings(spark, rows):
    schema = "vec_id bigint, embedding array<double>, label int, node string, vector string, kept string"
    return spark.createDataFrame([(*row, "x", "y", "z") for row in rows], schema)


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_wider_beam_approaches_brute_force_recall():
    vectors, queries = np.split(
        l2_normalize(np.random.default_rng(1).normal(size=(3100, 32))), [3000]
    )
    graph = Hnsw.build(vectors, 16, 48)
    ground_truth = np.argsort(-queries @ vectors.T, axis=1)[:, :10]
    narrow_recall, wide_recall = [
        (graph.search(queries, beam)[0][:, :10, None] == ground_truth[:, None]).sum()
        / 1000
        for beam in (10, 96)
    ]
    assert [len(layer) for layer in graph.layers] == [3000, 187, 11]
    assert narrow_recall < wide_recall and wide_recall >= 0.97


@pytest.mark.parametrize(
    "options",
    [GraphOptions(), GraphOptions(shard_values=64 * 200, degree=3, search_beam=10)],
)
def test_edges_and_components_match_brute_force(spark, options):
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(500, 24))
    near_threshold = centroids[:200] + rng.normal(scale=0.38, size=(200, 24))
    dense_cluster = centroids[0] + rng.normal(scale=0.1, size=(300, 24))
    vectors = np.vstack([centroids, near_threshold, dense_cluster, centroids[[2] * 50]])
    labels = np.arange(len(vectors)) % 2
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    roots = find_roots(len(vectors), *np.nonzero(adjacency)).tolist()
    rows = list(
        zip(range(len(vectors)), vectors.tolist(), labels.tolist(), strict=True)
    )
    actual = sorted(
        find_embedding_components(embeddings(spark, rows), 0.93, options).collect()
    )
    assert [row[:4] for row in actual] == [
        (i, adjacency[i].sum() - 1, roots[i], roots[i] == i) for i in range(len(rows))
    ]
    assert min(row.recall for row in actual) >= options.min_recall
    assert options.search_beam > 10 or max(row.beam for row in actual) > 10


@pytest.mark.parametrize(
    "options", [GraphOptions(), GraphOptions(shard_values=64 * 100)]
)
def test_connects_clusters_larger_than_beam_width(spark, options):
    centroids = np.pad([[1, 0], [0.95, np.sqrt(1 - 0.95**2)]], ((0, 0), (0, 22)))
    vectors = np.repeat(centroids, 100, axis=0) + np.random.default_rng(3).normal(
        scale=0.004, size=(200, 24)
    )
    assert (l2_normalize(vectors) @ l2_normalize(vectors).T).min() > 0.93
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors.tolist())]
    actual = sorted(
        find_embedding_components(embeddings(spark, rows), 0.93, options).collect()
    )
    assert [row[:4] for row in actual] == [
        (vec_id, 199, 0, vec_id == 0) for vec_id in range(200)
    ]


def test_beam_tuning_detects_missing_edges_even_when_many_are_found():
    vectors = l2_normalize(
        1 + np.random.default_rng(4).normal(scale=1e-7, size=(40, 8))
    )
    disjoint_cycles = np.roll(
        np.arange(40, dtype=np.int32).reshape(2, 20), 1, axis=1
    ).reshape(40, 1)
    assert _tune_beam_width(
        Hnsw(vectors, [disjoint_cycles]), vectors, 0.93, GraphOptions()
    ) == (64, 1.0)


def test_collision_in_first_64_fingerprint_bits_does_not_merge_vectors(
    spark, monkeypatch
):
    original_fingerprint = embedding_dedup._fingerprint
    monkeypatch.setattr(
        embedding_dedup,
        "_fingerprint",
        lambda *args: original_fingerprint(*args).withField("lot", expr("7L")),
    )
    rows = [
        (1, [1.0, 0.0], 1),
        (2, [0.0, 1.0], 1),
        (3, [1.0, 0.1], 1),
        (4, [0.0, 1.0], 1),
    ]
    actual = sorted(
        row[:4] for row in find_embedding_components(embeddings(spark, rows)).collect()
    )
    assert actual == [
        (1, 1, 1, True),
        (2, 1, 2, True),
        (3, 1, 1, False),
        (4, 1, 2, False),
    ]


def test_similarity_threshold_is_inclusive(spark):
    axis = [1.0, 0.0, 0.0, 0.0]
    at_threshold = [1.0, 1.0, 1.0, 1.0]
    below_threshold = [1 - 1e-12, 1.0, 1.0, 1.0]
    rows = [(1, axis, 1), (2, at_threshold, 1), (3, axis, 2), (4, below_threshold, 2)]
    actual = sorted(
        row[:3]
        for row in find_embedding_components(embeddings(spark, rows), 0.5).collect()
    )
    assert actual == [(1, 1, 1), (2, 1, 1), (3, 0, 3), (4, 0, 4)]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    rows = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    rows += [
        (30, [1.0, 1.0], None),
        (31, [1.0, 1.0], None),
        (32, [1.0, 1.0], 2),
        (33, [1.0, 1.0, 0.0], 1),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (2, [1.0, 1.0], 1),
        (2, [1.0, 1.0], 1),
        (1, [1e200, 1e200], 1),
        (None, [2.0, 2.1], 1),
        (None, None, None),
    ]
    expected += [
        (2, 3, 1, False),
        (2, 3, 1, False),
        (1, 3, 1, True),
        (None, 3, 1, False),
        (None, 0, None, True),
    ]
    assert in_order(
        row[:4] for row in find_embedding_components(embeddings(spark, rows)).collect()
    ) == in_order(expected)


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_components(embeddings(spark, [])).collect() == []
