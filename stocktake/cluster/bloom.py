"""A Bloom filter as a column expression, for dropping non-matching rows at scan time, before any shuffle.

Spark only injects a runtime Bloom filter into a join if the other side is small and has a selective filter, which
is not true of a long list of names. This is a blocked Bloom filter: all bits for a key are in one 64-bit word, so a
lookup costs one hash and one array access.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    call_function,
    expr,
    get,
    shiftrightunsigned,
    xxhash64,
)

from stocktake.functions.basics import ColumnOrName

# Maximum filter size in 64-bit words (32 MB); must be a power of two. The false positive rate is 1 in 200 at 16 million
# keys and 1 in 30 at 32 million. More keys make the filter less selective, but it never grows or gives false negatives.
MAX_WORDS = 2**22

_BITS_PER_KEY = 4


def bloom_might_contain(keys_df: DataFrame, *cols: ColumnOrName) -> Column:
    """Return a predicate that is true where ``cols`` match a row of ``keys_df``, with few false positives.

    ``cols`` must have the same order and types as the columns of ``keys_df``. The filter is built eagerly by one
    aggregation, which collects at most ``MAX_WORDS`` words to the driver.
    """
    key_hash = xxhash64(*keys_df.columns)
    nonzero_words = (
        keys_df.groupBy(_word_index(key_hash, MAX_WORDS).alias("word"))
        .agg(bit_or(_bit_mask(key_hash)).alias("bits"))
        .toArrow()
    )
    # Words are indexed by the hash's low bits, so a sparse filter can be shrunk by OR-ing words modulo a smaller size.
    words = np.zeros(min(1 << len(nonzero_words).bit_length(), MAX_WORDS), np.int64)
    np.bitwise_or.at(
        words,
        nonzero_words["word"].to_numpy() % len(words),
        nonzero_words["bits"].to_numpy(),
    )
    bloom_filter = keys_df.sparkSession.createDataFrame(
        pa.table({"words": [words]})
    ).scalar()
    probe_hash = xxhash64(*cols)
    return (
        _bit_mask(probe_hash).bitwiseAND(
            bitwise_not(get(bloom_filter, _word_index(probe_hash, len(words))))
        )
        == 0
    )


def _word_index(key_hash: Column, n_words: int) -> Column:
    return key_hash.bitwiseAND(n_words - 1).cast("int")


def _bit_mask(key_hash: Column) -> Column:
    # Shift amounts are taken modulo 64, so each position uses a separate 6-bit slice of the hash's high bits.
    bit_positions = [
        shiftrightunsigned(key_hash, 58 - 6 * i).cast("int")
        for i in range(_BITS_PER_KEY)
    ]
    return reduce(
        lambda a, b: a.bitwiseOR(b),
        [
            call_function("shiftleft", expr("1L"), position)
            for position in bit_positions
        ],
    )
