"""Convert between DataFrames and MLlib block matrices one block at a time.

Building a ``BlockMatrix`` from an RDD converts every entry to a Python float and then boxes it, which costs far more
than the multiplication itself. That conversion only serves to populate a DataFrame of matrices, so this module builds
the DataFrame directly from Arrow buffers.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame
from pyspark.sql.functions import unwrap_udt
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructType

from stocktake.llm.arrays import lists

# (block row index, block column index, entries)
Block = tuple[int, int, np.ndarray]

_BLOCK_INDEX_SCHEMA = (
    StructType().add("block_row", LongType()).add("block_column", LongType())
)
_BLOCK_SCHEMA = (
    StructType().add("place", _BLOCK_INDEX_SCHEMA).add("matrix", MatrixUDT())
)

# MLlib's type tag for a dense matrix.
_DENSE_MATRIX_TYPE = 1


def build_block_matrix(
    df: DataFrame,
    make_block: Callable[..., Block],
    block_shape: tuple[int, int],
    grid_shape: tuple[int, int],
) -> BlockMatrix:
    """Build a block matrix by calling ``make_block`` with the column values of each row. Missing blocks are zero."""

    def to_block_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                yield _block_to_record_batch(
                    *make_block(*[value.as_py() for value in row])
                )

    shape = [
        size * n_blocks for size, n_blocks in zip(block_shape, grid_shape, strict=True)
    ]
    java_matrix = callMLlibFunc(
        "createBlockMatrix",
        df.mapInArrow(to_block_batches, _BLOCK_SCHEMA),
        *block_shape,
        *shape
    )
    return BlockMatrix(java_matrix, *block_shape)


def block_matrix_to_df(product: BlockMatrix) -> DataFrame:
    """Return ``block_row``, ``block_column`` and ``by_column`` (column-major entries) per block of a dense matrix product."""
    blocks_df = callMLlibFunc(
        "getMatrixBlocks", product._java_matrix_wrapper._java_model
    ).toDF("place", "matrix")
    return blocks_df.select("place.*", unwrap_udt("matrix")["values"]).toDF(
        *_BLOCK_INDEX_SCHEMA.names, "by_column"
    )


def _block_to_record_batch(
    block_row: int, block_column: int, entries: np.ndarray
) -> pa.RecordBatch:
    schema = to_arrow_schema(_BLOCK_SCHEMA)
    fields = list(schema.field("matrix").type)
    metadata = {
        "type": _DENSE_MATRIX_TYPE,
        "numRows": entries.shape[0],
        "numCols": entries.shape[1],
        "isTransposed": False,
    }
    columns = {
        field.name: pa.array([metadata.get(field.name)], field.type) for field in fields
    }
    columns["values"] = lists(
        entries.ravel(order="F"), np.array([0, entries.size])
    ).cast(columns["values"].type)
    matrix = pa.StructArray.from_arrays(list(columns.values()), fields=fields)
    return pa.record_batch(
        [pa.array([(block_row, block_column)], schema.field("place").type), matrix],
        schema,
    )
