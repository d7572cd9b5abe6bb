"""Skew-resistant joins and window operations that stay parallel when one key has most of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lag,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from stocktake.cluster.bloom import bloom_might_contain
from stocktake.cluster.shared import materialize
from stocktake.functions.basics import ColumnOrName, ceil_div, column, once

# Target rows per salt bucket (slice), and the maximum number of buckets per salted key.
ROWS_PER_SLICE = 1_000
MAX_SLICES = 65_536

# Maximum number of hot keys to salt, which bounds the broadcast size. All other keys are
# joined unsalted; each has less than 1 / MAX_SALTED_KEYS of the rows.
MAX_SALTED_KEYS = 10_000

_SHUFFLE_PARTITIONS_CONFIG_KEY = "spark.sql.shuffle.partitions"


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose ``key`` is not in ``keys_df``, without a shuffle. False positives remain, so a join must follow.

    If Spark estimates that ``df`` is small enough to broadcast, it is returned unchanged, as building the filter
    isn't worth the extra job.
    """
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if (
        int(str(estimated_bytes))
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    ):
        return df
    return split_by_bloom_filter(df, keys_df, key)[0]


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` might be in ``keys_df`` and rows whose key definitely isn't."""
    might_match = bloom_might_contain(
        keys_df.select(xxhash64(key).alias("_hash")), "_hash"
    )
    hashed_df = df.withColumn("_hash", once(xxhash64(key)))
    return hashed_df.filter(might_match).drop("_hash"), hashed_df.filter(
        ~might_match
    ).drop("_hash")


def spread(df: DataFrame) -> DataFrame:
    """Repartition evenly before a fan-out. Adaptive query execution (AQE) would otherwise coalesce the small input."""
    spark = df.sparkSession
    return df.repartition(
        max(
            spark.sparkContext.defaultParallelism,
            int(spark.conf.get(_SHUFFLE_PARTITIONS_CONFIG_KEY)),
        )
    )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may be heavily skewed, to ``lookup_df`` on ``keys``.

    A plain join shares its stage with any preceding or following aggregation on the same keys, so
    AQE can neither see the lookup's actual size nor split a hot key. Null-safe join keys give the
    join its own shuffles, so Spark broadcasts the lookup if its runtime size allows and otherwise
    splits skewed partitions. Null keys match each other.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = expr(
        " and ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def join_salted(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    key_counts_df: DataFrame,
    salt: str,
) -> DataFrame:
    """Perform a salted inner join, for keys that may have many rows on both sides.

    AQE detects skew from a join's input sizes and misses many-to-many fan-out. Hot keys in ``left_df``,
    identified by the per-key ``count`` in ``key_counts_df``, are therefore split into buckets by hashing
    the ``salt`` column, and the matching rows of ``right_df`` are replicated to each bucket.
    """
    hot_keys_df = (
        key_counts_df.filter(col("count") > ROWS_PER_SLICE)
        .orderBy(desc("count"), key)
        .limit(MAX_SALTED_KEYS)
    )
    target_slices = least(ceil_div("count", ROWS_PER_SLICE), lit(MAX_SLICES))
    slice_counts_df = broadcast(hot_keys_df.select(key, target_slices.alias("_slice")))
    n_slices = coalesce("_slice", lit(1))
    salted_df = left_df.join(slice_counts_df, key, "left").withColumn(
        "_slice", pmod(xxhash64(salt), n_slices)
    )
    replicated_df = right_df.join(slice_counts_df, key, "left").withColumn(
        "_slice", explode(sequence(lit(0), n_slices - 1))
    )
    # A small right side can still fan out widely, so repartition it even if ``left_df`` is small enough to broadcast.
    repartitioned_df = replicated_df.repartition(
        left_df.sparkSession.sparkContext.defaultParallelism
    )
    return salted_df.join(repartitioned_df, [key, "_slice"]).drop("_slice")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to ``order_by``, using partial aggregation before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        max_by(struct(*value_cols), struct(*order_by)).alias("latest")
    )
    return latest_df.select(*keys, "latest.*").select(df.columns)


def with_row_number(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the 1-based row number within each group, in ascending ``order_by`` order.

    A window would sort each group in a single task. Range partitioning lets a large group span many
    partitions instead, and the window only processes one count per group and partition.
    """
    sort_keys = {f"_order_{index}": column(key) for index, key in enumerate(order_by)}
    sorted_df = (
        df.withColumns(sort_keys)
        .repartitionByRange(*group_by, *sort_keys)
        .sortWithinPartitions(*group_by, *sort_keys)
    )
    # Range boundaries are sampled, so materialize to ensure both uses below see the same partitioning.
    indexed_df = materialize(
        sorted_df.drop(*sort_keys).withColumns(
            {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    partition_stats_df = indexed_df.groupBy(*group_by, "_range").agg(
        count("*").alias("_rows"), F.max("_place").alias("_last")
    )
    running_count = F.sum("_rows").over(Window.partitionBy(*group_by).orderBy("_range"))
    offsets_df = partition_stats_df.select(
        *group_by, "_range", (running_count - col("_last")).alias("_shift")
    )
    return join_lookup(indexed_df, offsets_df, [*group_by, "_range"]).select(
        *df.columns, expr("_place + _shift").alias(output_col)
    )


def with_previous_value(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: str,
    block_id: Column,
    value_col: str,
) -> DataFrame:
    """Add ``previous``, the ``value_col`` of the preceding row in the group. ``value_col`` must not be null.

    ``block_id`` must be non-decreasing in ``order_by``. Windows run within each block, then over one row per block.
    """
    block_keys = [*group_by, "_block"]
    block_window = Window.partitionBy(block_keys).orderBy(order_by)
    lagged_df = df.withColumn("_block", block_id).withColumn(
        "previous", lag(value_col).over(block_window)
    )
    # Wrapping the sort key in a struct makes max_by treat null as the lowest value instead of ignoring the row.
    last_values_df = lagged_df.groupBy(block_keys).agg(
        max_by(value_col, struct(order_by)).alias("_end")
    )
    previous_block_df = last_values_df.withColumn(
        "_end", lag("_end").over(Window.partitionBy(*group_by).orderBy("_block"))
    )
    return join_lookup(lagged_df, previous_block_df, block_keys).select(
        *df.columns, coalesce("previous", "_end").alias("previous")
    )


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: str,
    block_id: Column,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Replace each of ``sum_cols`` with its running total per group. See :func:`with_previous_value` for ``block_id``."""
    block_keys = [*group_by, "_block"]
    blocked_df = df.withColumn("_block", block_id)
    block_window = Window.partitionBy(block_keys).orderBy(order_by)
    preceding_blocks_window = (
        Window.partitionBy(*group_by)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partial_sums_df = blocked_df.withColumns(
        {name: F.sum(name).over(block_window) for name in sum_cols}
    )
    offsets_df = blocked_df.groupBy(block_keys).agg(
        *[
            F.sum(F.sum(name)).over(preceding_blocks_window).alias(f"_{name}")
            for name in sum_cols
        ]
    )
    running_totals = {name: col(name) + zeroifnull(f"_{name}") for name in sum_cols}
    return (
        join_lookup(partial_sums_df, offsets_df, block_keys)
        .withColumns(running_totals)
        .select(df.columns)
    )
