"""PCA-whiten embeddings with MLlib block matrices, so that their components are uncorrelated with unit variance.

The centred vectors are the rows of a tall matrix X, partitioned into row blocks. The scatter matrix is X^T X. Its
eigenvectors, computed on the driver, form the whitening matrix W, and the result is X W.

MLlib partitions a matrix product over a square grid of tasks by the block rows and block columns of the result. With
a naive layout, the scatter matrix would be one block and so one task, and X W would use one column of that grid. To
increase parallelism, the row blocks are spread over several block columns (*lanes*), and zero blocks are not stored.
Assigning lanes differently in the two factors of X^T X gives each task its own partial scatter matrix, and W is
replicated into a block-diagonal matrix with one copy per lane.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import combinations_with_replacement
from math import ceil, sqrt
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    covar_pop,
    forall,
    greatest,
    lit,
    size,
    struct,
)

from stocktake.cluster.shared import materialize
from stocktake.functions.basics import ColumnOrName, is_true
from stocktake.llm.arrays import lists
from stocktake.llm.block_matrices import Block, build_block_matrix, block_matrix_to_df

BLOCK_BYTES = 2 * 1024**2
BLOCKS_PER_TASK = 4

_BLOCK_SCHEMA = "block int, vec_ids array<bigint>, totals array<double>, entries binary"
_RESULT_SCHEMA = "vec_id bigint, embedding array<double>, whitened array<double>"


class WhiteningModel(NamedTuple):
    """A whitening transform fitted to ``n_vectors`` vectors with per-dimension sums ``totals``.

    The columns of ``axes`` are unit eigenvectors of the population covariance matrix (divisor ``n_vectors``).
    ``variances`` are their eigenvalues in descending order, and ``total_variance`` is the trace of that matrix.
    """

    n_vectors: int
    totals: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def mean(self) -> np.ndarray:
        """The mean vector."""
        return self.totals / max(self.n_vectors, 1)

    @property
    def matrix(self) -> np.ndarray:
        """The whitening matrix, which right-multiplies centred row vectors."""
        return self.axes / np.sqrt(self.variances)

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance


class VectorBlocks:
    """The valid rows of ``vectors`` (vec_id, embedding), materialized in the shared folder as balanced, indexed blocks.

    A vector is valid if it has ``n_dimensions`` entries and all are finite. The default is the most frequent length,
    with ties going to the longest. Rows are partitioned round-robin, not by id or value, so duplicates cause no skew.
    """

    def __init__(
        self,
        vectors: DataFrame,
        n_dimensions: int | None = None,
        block_bytes: int = BLOCK_BYTES,
    ):
        self._spark = vectors.sparkSession
        rows = vectors.select(
            col("vec_id").cast("bigint"), col("embedding").cast("array<double>")
        )
        rows = rows.filter(is_finite("embedding"))
        length = size("embedding")
        length_counts = (
            rows.filter(length == n_dimensions if n_dimensions else length > 0)
            .groupBy(length.alias("n"))
            .count()
        )
        self.n_vectors, self.n_dimensions = length_counts.agg(
            F.max(struct("count", "n"))
        ).first()[0] or (0, 0)
        if self.n_vectors:
            self._n_lanes = ceil(
                sqrt(
                    self.n_vectors
                    * self.n_dimensions
                    * 8
                    / block_bytes
                    / BLOCKS_PER_TASK
                )
            )
            partitioned = rows.filter(length == self.n_dimensions).repartition(
                self._n_lanes**2
            )
            self._blocks = materialize(
                partitioned.mapInArrow(
                    partial(_pack_blocks, self.n_dimensions), _BLOCK_SCHEMA
                )
            )
            (self._height,) = self._blocks.agg(F.max(size("vec_ids"))).first()

    def fit(self, n_components: int | None = None) -> WhiteningModel:
        """Fit the top ``n_components`` principal components (default: all), excluding those with zero variance.

        Each eigenvector's sign is chosen so that its largest-magnitude entry is positive. Only aggregates (one vector
        and one square matrix) are collected to the driver.
        """
        if not self.n_vectors:
            return WhiteningModel(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
        totals = (
            self._blocks.select("totals")
            .rdd.map(lambda block: np.array(block.totals))
            .treeReduce(add)
        )
        covariance = self.scatter(totals / self.n_vectors) / self.n_vectors
        eigvals, eigvecs = np.linalg.eigh(covariance)
        # Floating-point error in the decomposition or the mean can produce eigenvalues up to this tolerance.
        precision = self.n_dimensions * np.finfo(np.float64).eps
        tolerance = eigvals[-1] * precision + np.sum(
            (16 * precision * totals / self.n_vectors) ** 2
        )
        top_indices = np.flatnonzero(eigvals > tolerance)[::-1][:n_components]
        axes = eigvecs[:, top_indices] * np.sign(
            eigvecs[np.abs(eigvecs[:, top_indices]).argmax(axis=0), top_indices]
        )
        return WhiteningModel(
            self.n_vectors,
            totals,
            axes,
            eigvals[top_indices],
            float(np.trace(covariance)),
        )

    def scatter(self, mean: np.ndarray) -> np.ndarray:
        """Compute the scatter matrix: the sum of the vectors' outer products after subtracting ``mean``."""
        n_lanes = self._n_lanes
        left = self._in_lanes(mean, lambda block_id: block_id % n_lanes)
        right = self._in_lanes(mean, lambda block_id: block_id // n_lanes % n_lanes)
        return (
            left.transpose()
            .multiply(right)
            .blocks.map(lambda block: block[1].toArray())
            .treeReduce(add)
        )

    def project(self, model: WhiteningModel) -> DataFrame:
        """Return each row's ``vec_id``, ``embedding`` and ``whitened`` vector, which has one entry per component."""
        if not self.n_vectors:
            return self._spark.createDataFrame([], _RESULT_SCHEMA)
        if len(model.totals) != self.n_dimensions:
            raise ValueError(
                f"The whitening is for {len(model.totals)} dimensions, not {self.n_dimensions}"
            )
        if len(model.variances):
            blocks = self._blocks.join(self._times(model), "block")
        else:
            blocks = self._blocks.withColumn("product", array().cast("array<double>"))
        unpack_blocks = partial(
            _blocks_to_rows, self._height, self.n_dimensions, len(model.variances)
        )
        return blocks.select("vec_ids", "entries", "product").mapInArrow(
            unpack_blocks, _RESULT_SCHEMA
        )

    def _times(self, model: WhiteningModel) -> DataFrame:
        n_lanes, (height, width), matrix = (
            self._n_lanes,
            model.matrix.shape,
            model.matrix,
        )
        lanes = self._spark.range(n_lanes, numPartitions=n_lanes)
        diagonal = build_block_matrix(
            lanes,
            lambda lane: (lane, lane, matrix),
            (height, width),
            (n_lanes, n_lanes),
        )
        product = self._in_lanes(
            model.mean, lambda block_id: block_id % n_lanes
        ).multiply(diagonal)
        return block_matrix_to_df(product).selectExpr(
            "block_row as block", "by_column as product"
        )

    def _in_lanes(
        self, mean: np.ndarray, assign_lane: Callable[[int], int]
    ) -> BlockMatrix:
        """Build the centred block matrix. Blocks are zero-padded to equal height, which doesn't affect products."""
        height = self._height
        width = self.n_dimensions
        n_blocks = self._n_lanes**2 * BLOCKS_PER_TASK

        def build_block(block_id: int, n_rows: int, entries: bytes) -> Block:
            centred = _decompress_block(entries, n_rows, width) - mean
            return (
                block_id,
                assign_lane(block_id),
                np.pad(centred, [(0, height - n_rows), (0, 0)]),
            )

        blocks = self._blocks.select(
            "block", size("vec_ids").alias("n_rows"), "entries"
        )
        return build_block_matrix(
            blocks, build_block, (height, width), (n_blocks, self._n_lanes)
        )


def whiten(
    vectors: DataFrame, n_components: int | None = None, block_bytes: int = BLOCK_BYTES
) -> tuple[DataFrame, WhiteningModel]:
    """Fit a whitening model to all of ``vectors`` (vec_id, embedding) and transform them.

    Returns the output of :meth:`VectorBlocks.project` and the model, which :func:`apply_whitening` can apply to other
    vectors. Vectors that are null, contain a null or non-finite entry, or differ from the most frequent length are
    dropped. Empty input yields no rows and no components. Duplicate rows all count, ids pass through unchanged even if
    null or duplicated, and other columns are ignored. Zero-variance directions can't be scaled and are omitted, so
    there may be fewer components than requested. Components with equal eigenvalues form an arbitrary orthonormal
    basis of their eigenspace.
    """
    blocks = VectorBlocks(vectors, block_bytes=block_bytes)
    model = blocks.fit(n_components)
    return blocks.project(model), model


def apply_whitening(
    vectors: DataFrame, model: WhiteningModel, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Whiten the ``vectors`` that are finite and match the input dimension of ``model``, dropping the rest."""
    return VectorBlocks(vectors, len(model.totals), block_bytes).project(model)


def identity_error(whitened: DataFrame, n_components: int) -> float:
    """Return the max absolute difference between the covariance of the first ``n_components`` and the identity."""
    entries = [col("whitened")[component] for component in range(n_components)]
    pairs = combinations_with_replacement(range(n_components), 2)
    errors = [
        F.abs(covar_pop(entries[i], entries[j]) - float(i == j)) for i, j in pairs
    ]
    return whitened.agg(greatest(lit(0.0), *errors)).first()[0] if errors else 0.0


def is_finite(vector: ColumnOrName) -> Column:
    """Check that a vector is non-null and has no null or non-finite entries."""
    return is_true(forall(vector, lambda entry: F.abs(entry) < float("inf")))


def _decompress_block(entries: bytes, n_rows: int, width: int) -> np.ndarray:
    return np.frombuffer(
        pa.decompress(entries, n_rows * width * 8, "zstd"), np.float64
    ).reshape(n_rows, width)


def _pack_blocks(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if not (buffered := list(batches)):
        return
    rows = pa.concat_batches(buffered)
    height = ceil(len(rows) / BLOCKS_PER_TASK)
    for block_id, start in enumerate(
        range(0, len(rows), height), TaskContext.get().partitionId() * BLOCKS_PER_TASK
    ):
        chunk = rows[start : start + height]
        entries = chunk["embedding"].flatten().to_numpy().reshape(-1, width)
        yield pa.record_batch(
            {
                "block": pa.array([block_id], pa.int32()),
                "vec_ids": lists(chunk["vec_id"], np.array([0, len(chunk)])),
                "totals": [np.asfortranarray(entries).sum(axis=0)],
                "entries": [pa.compress(entries.tobytes(), "zstd", asbytes=True)],
            }
        )


def _blocks_to_rows(
    height: int, width: int, n_components: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for vec_ids, entries, product in zip(*batch.columns, strict=True):
            offsets = np.arange(len(vec_ids) + 1)
            embeddings = lists(
                _decompress_block(entries.as_py(), len(vec_ids), width).ravel(),
                offsets * width,
            )
            whitened = lists(
                product.values.to_numpy().reshape(n_components, height).T.ravel(),
                offsets * n_components,
            )
            yield pa.record_batch(
                {
                    "vec_id": vec_ids.values,
                    "embedding": embeddings,
                    "whitened": whitened,
                }
            )
