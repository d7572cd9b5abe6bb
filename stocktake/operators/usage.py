"""Storage usage metrics: totals, file types, size distributions and duplicate contents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    count,
    explode,
    hll_sketch_agg,
    lit,
    percentile_approx,
    sequence,
    struct,
    try_divide,
)

from stocktake.cluster.shared import materialize
from stocktake.cluster.skew import join_lookup, with_row_number
from stocktake.functions.basics import div
from stocktake.functions.paths import address
from stocktake.functions.sizes import format_size, size_or_zero
from stocktake.functions.suffixes import file_suffix
from stocktake.operators.inventory import filter_files, files

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A quantile's rank error is at most the file count divided by this value.
QUANTILE_ACCURACY = 2_000

# HyperLogLog sketches with 2**16 buckets have a standard error of about 0.4 percent.
SKETCH_BITS = 16


def summarize_bucket_sizes(inventory: DataFrame) -> DataFrame:
    """Return each bucket's file count and total and mean file size, in bytes and in human-readable form."""
    return (
        files(inventory, "size")
        .groupBy("remote", "bucket")
        .agg(
            count("*").alias("n_files"),
            F.sum(size_or_zero("size")).alias("total_bytes"),
        )
        .withColumn("mean_bytes", div("total_bytes", "n_files"))
        .withColumns(
            {
                "total_text": format_size("total_bytes"),
                "mean_text": format_size("mean_bytes"),
            }
        )
    )


def storage_by_suffix(inventory: DataFrame) -> DataFrame:
    """Return file counts and bytes per remote and file suffix, with each suffix's share of the remote's bytes."""
    by_suffix = materialize(
        files(inventory, "name", "size")
        .groupBy("remote", file_suffix("name").alias("suffix"))
        .agg(
            count("*").alias("n_files"),
            F.sum(size_or_zero("size")).alias("total_bytes"),
        )
    )
    by_remote = by_suffix.groupBy("remote").agg(
        F.sum("total_bytes").alias("remote_bytes")
    )
    return join_lookup(by_suffix, by_remote, ["remote"]).select(
        *by_suffix.columns,
        try_divide("total_bytes", "remote_bytes").alias("byte_share"),
    )


def size_quantiles(inventory: DataFrame) -> DataFrame:
    """Compute approximate file size quantiles per remote and MIME type, using sketches that merge across tasks."""
    approx_quantiles = percentile_approx(
        "size", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        filter_files(inventory)
        .filter("size >= 0")
        .groupBy("remote", "mime_type")
        .agg(
            count("*").alias("n_files"),
            F.max("size").alias("max_size"),
            *[
                approx_quantiles[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ],
        )
    )


def find_duplicate_contents(inventory: DataFrame) -> DataFrame:
    """Find duplicate file contents within each remote, matched by size and hash, and report the wasted bytes."""
    per_bucket = (
        files(inventory, "entry_id", "size", "hash")
        .filter("size > 0 and hash is not null")
        .groupBy("hash", "size", "remote", "bucket")
        .agg(
            count("*").alias("n_files"),
            F.min(struct("entry_id", address().alias("address"))).alias("first"),
        )
    )
    return (
        per_bucket.groupBy("hash", "size", "remote")
        .agg(
            F.sum("n_files").alias("n_files"),
            count("*").alias("n_buckets"),
            F.min("first").alias("first"),
        )
        .filter("n_files > 1")
        .selectExpr(
            "remote",
            "size",
            "hash",
            "n_files",
            "n_buckets",
            "size * (n_files - 1) as wasted_bytes",
            "first.address as first_address",
        )
    )


def estimate_distinct_contents(inventory: DataFrame) -> DataFrame:
    """Estimate the number of distinct file contents for each remote and for the union of each pair of remotes.

    The inventory is scanned once to build one HyperLogLog sketch per remote; only the sketches are merged.
    """
    content_key = concat_ws(":", "size", "hash")
    sketches = (
        filter_files(inventory)
        .filter("hash is not null")
        .groupBy("remote")
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg(content_key, SKETCH_BITS).alias("sketch"),
        )
    )
    numbered_sketches = with_row_number(
        sketches.withColumn("scope", lit("all")), ["scope"], ["remote"], "place"
    )
    right_sketches = numbered_sketches.select(
        struct("*").alias("b"), explode(sequence(lit(1), "place")).alias("place")
    )
    return numbered_sketches.join(right_sketches, "place").selectExpr(
        "remote as remote_a",
        "b.remote as remote_b",
        "if(remote = b.remote, n_rows, n_rows + b.n_rows) as n_rows",
        "hll_sketch_estimate(hll_union(sketch, b.sketch)) as approx_contents",
    )
