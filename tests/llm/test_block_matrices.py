import numpy as np

from stocktake.llm.block_matrices import build_block_matrix, block_matrix_to_df


def test_multiply_preserves_block_indices_and_values(spark):
    tall = np.arange(24.0).reshape(8, 3)
    wide = np.arange(30.0).reshape(3, 10) ** 2
    left = build_block_matrix(
        spark.range(0, 4, 3, 1),
        lambda row: (row, 0, np.vsplit(tall, 4)[row]),
        (2, 3),
        (4, 1),
    )
    right = build_block_matrix(
        spark.range(0, 2, 1, 1),
        lambda col: (0, col, np.hsplit(wide, 2)[col]),
        (3, 5),
        (1, 2),
    )
    assert (left.numRows(), left.numCols()) == tall.shape
    assert np.array_equal(right.toLocalMatrix().toArray(), wide)

    expected = [
        (
            row,
            col,
            (tall @ wide)[2 * row : 2 * row + 2, 5 * col : 5 * col + 5]
            .ravel(order="F")
            .tolist(),
        )
        for row in (0, 3)
        for col in (0, 1)
    ]
    assert sorted(block_matrix_to_df(left.multiply(right)).collect()) == expected
