from math import inf, nan

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.mllib.linalg.distributed import BlockMatrix

from stocktake.llm import queries
from stocktake.llm.whitening import apply_whitening, identity_error, whiten

INVALID_VECTORS = [
    None,
    [],
    [1.0, 2.0],
    [nan] * 12,
    [1.0] * 11 + [-inf],
    [1.0] * 11 + [None],
]


def make_correlated_vectors(n_vectors, n_dimensions=12):
    rng = np.random.default_rng(1)
    return (
        rng.normal(size=(n_vectors, n_dimensions))
        @ rng.normal(size=(n_dimensions, n_dimensions))
        / 9
    ).tolist()


def table(vectors, ids=None):
    """Build an embeddings table with extra columns that collide with the operator's own column names."""
    columns = {"vec_id": pa.array(ids or range(len(vectors)), pa.int64())}
    columns["embedding"] = pa.array(vectors, pa.list_(pa.float64()))
    return pa.table(
        columns
        | {name: columns["vec_id"] for name in ("block", "whitened", "n", "count")}
    )


def collect_whitened_vectors(df):
    return np.array([row.whitened for row in df.orderBy("vec_id").collect()])


def test_query_matches_numpy_reference(spark, tmp_path):
    vectors = make_correlated_vectors(300) + make_correlated_vectors(1) * 150
    pq.write_table(table(vectors + INVALID_VECTORS), tmp_path / "embeddings.parquet")
    actual = (
        queries.whitened_embeddings(spark, str(tmp_path))
        .orderBy("vec_id", "component")
        .toPandas()
    )

    x = np.floor(np.array(vectors) * 1024).astype(np.int64) + 100_000
    _, singular_values, components = np.linalg.svd(
        x - x.mean(axis=0), full_matrices=False
    )
    expected = (
        (x - x.mean(axis=0)) @ components[:8].T / singular_values[:8] * np.sqrt(len(x))
    )
    whitened = actual.whitened.to_numpy().reshape(-1, 8)
    assert np.allclose(
        whitened * np.sign(whitened[0]), expected * np.sign(expected[0]), atol=1e-9
    )
    assert actual.component.tolist() == list(range(1, 9)) * len(x) and set(
        actual.n
    ) == {len(x)}
    assert (
        actual.deviation[::8].tolist()
        == ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    )
    assert np.allclose(
        actual.explained[:8], singular_values[:8] ** 2 / np.sum(singular_values**2)
    )
    assert actual.identity_error.nunique() == 1 and actual.identity_error[0] < 1e-10


def test_multi_block_whitening_is_correct_and_partitions_both_products_evenly(
    spark, monkeypatch
):
    products = []
    original_multiply = BlockMatrix.multiply
    monkeypatch.setattr(
        BlockMatrix,
        "multiply",
        lambda *args: products.append(original_multiply(*args)) or products[-1],
    )
    vectors_df = spark.createDataFrame(table(make_correlated_vectors(3000)))
    whitened_df, whitening = whiten(vectors_df, block_bytes=9000)
    assert np.allclose(
        collect_whitened_vectors(whitened_df),
        (np.array(make_correlated_vectors(3000)) - whitening.mean) @ whitening.matrix,
    )
    assert np.allclose(
        np.cov(collect_whitened_vectors(whitened_df).T, bias=True), np.eye(12)
    )
    assert [product.blocks.glom().map(len).collect() for product in products] == [
        [1] * 9,
        [4] * 9,
    ]


def test_applies_fitted_whitening_to_new_vectors(spark):
    vectors = make_correlated_vectors(400)
    _, whitening = whiten(spark.createDataFrame(table(vectors[:300])), n_components=3)
    whitened_df = apply_whitening(
        spark.createDataFrame(table(vectors[300:] + INVALID_VECTORS * 200)), whitening
    )
    expected = (
        np.array(vectors[300:]) - np.mean(vectors[:300], axis=0)
    ) @ whitening.matrix
    assert np.allclose(collect_whitened_vectors(whitened_df), expected)
    assert identity_error(whitened_df, 3) == pytest.approx(
        np.abs(np.cov(expected.T, bias=True) - np.eye(3)).max()
    )


def test_drops_zero_variance_components_and_keeps_null_and_duplicate_ids(spark):
    collinear_table = table(
        [[0.0, 0.0, 5.0], [2.0, 2.0, 5.0]] * 2, ids=[None, 7, 7, None]
    )
    whitened_df, whitening = whiten(spark.createDataFrame(collinear_table))
    assert whitening.explained.tolist() == pytest.approx([1.0])
    actual = sorted(
        (row.vec_id or 0, round(*row.whitened)) for row in whitened_df.collect()
    )
    assert actual == [(0, -1), (0, 1), (7, -1), (7, 1)]


@pytest.mark.parametrize(
    "vectors",
    [[], INVALID_VECTORS[:2], [[0.1, 0.7]] * 30],
    ids=["empty", "unusable", "all equal"],
)
def test_zero_variance_input_has_no_components(spark, tmp_path, vectors):
    whitened_df, whitening = whiten(spark.createDataFrame(table(vectors)))
    assert len(whitening.variances) == 0
    assert [row.whitened for row in whitened_df.collect()] == [
        [] for vector in vectors if vector
    ]
    pq.write_table(table(vectors), tmp_path / "embeddings.parquet")
    assert queries.whitened_embeddings(spark, str(tmp_path)).collect() == []
