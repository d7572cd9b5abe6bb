"""Compute a digest for every folder in a tree, so that two trees can be compared top-down.

As in a Merkle tree, a folder's digest covers its entire subtree. It is not built level by level, though: file hashes
are XORed per folder, and those results are combined again for each ancestor. This takes two aggregations at any depth.
Both use partial aggregation before the shuffle, so they tolerate skew in the number of files per folder.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat,
    contains,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
    xxhash64,
)

from stocktake.cluster.skew import join_lookup
from stocktake.functions import paths
from stocktake.functions.basics import ColumnOrName, longs_to_hex

FOLDER = ["bucket", "dir_path"]

_DIGEST_HALVES = ("high", "low")


def compute_folder_digests(files: DataFrame) -> DataFrame:
    """Return digests and file counts per ancestor folder (``bucket``, ``dir_path``) of ``files``; paths must be unique.

    Barring a 128-bit hash collision, two folders have the same ``digest`` exactly when their files match in relative
    path, size, hash and readability. ``digest``, ``n_files`` and ``n_unreadable`` cover the whole subtree, while
    ``own_digest`` and ``n_own_unreadable`` cover only the files directly in the folder.
    """
    name = paths.path_basename("path")
    unreadable = isnotnull("read_error")
    # The prefix is the path up to and including its last slash, which distinguishes "/a" from "a".
    prefix = when(
        contains("path", lit("/")), concat(paths.parent_of("path"), lit("/"))
    ).otherwise("")
    prefix_digests = files.groupBy("bucket", prefix.alias("lead")).agg(
        *[
            bit_xor(hash_col).alias(half)
            for half, hash_col in _hash_columns(
                name, "size", "hash", isnull("hash"), unreadable
            )
        ],
        count("*").alias("n_files"),
        count_if(unreadable).alias("n_unreadable"),
    )
    parents = prefix_digests.withColumn("parent", paths.parent_of("lead"))
    ancestors = parents.withColumn("dir_path", explode(paths.lineage_of("parent")))
    hash_cols = [
        hash_col
        for _, hash_col in _hash_columns(
            paths.relative_to("lead", "dir_path"), *_DIGEST_HALVES
        )
    ]
    is_direct_parent = col("dir_path") == col("parent")
    return ancestors.groupBy(FOLDER).agg(
        longs_to_hex(*[bit_xor(hash_col) for hash_col in hash_cols]).alias("digest"),
        longs_to_hex(
            *[bit_xor(when(is_direct_parent, hash_col)) for hash_col in hash_cols]
        ).alias("own_digest"),
        F.sum("n_files").alias("n_files"),
        F.sum("n_unreadable").alias("n_unreadable"),
        F.sum(when(is_direct_parent, col("n_unreadable")).otherwise(0)).alias(
            "n_own_unreadable"
        ),
    )


def subtree_may_differ() -> Column:
    """Return whether the ``src`` and ``dst`` folders may differ at any depth, based on their digests."""
    return expr("not (src.digest <=> dst.digest) or src.n_unreadable > 0")


def direct_files_may_differ() -> Column:
    """Return whether the files directly in the ``src`` and ``dst`` folders may differ, based on their digests."""
    return expr("not (src.own_digest <=> dst.own_digest) or src.n_own_unreadable > 0")


def trace_differences(folder_pairs: DataFrame, differences: DataFrame) -> DataFrame:
    """Return the root folder pairs and those whose parent's subtree contains any ``differences`` (bucket, path)."""
    counts_by_parent = differences.groupBy(
        "bucket", paths.parent_of("path").alias("parent")
    ).count()
    ancestors = counts_by_parent.select(
        "bucket", explode(paths.lineage_of("parent")).alias("dir_path"), "count"
    )
    subtree_counts = ancestors.groupBy(FOLDER).agg(
        F.sum("count").alias("n_differences")
    )
    differing_parents = subtree_counts.selectExpr(
        "bucket", "dir_path as parent", "n_differences as n_around"
    )
    return (
        join_lookup(
            folder_pairs.withColumn("parent", paths.parent_of("dir_path")),
            differing_parents,
            ["bucket", "parent"],
            "left",
        )
        .filter("dir_path = '' or n_around > 0")
        .join(subtree_counts, FOLDER, "left")
        .selectExpr(
            *FOLDER,
            "zeroifnull(n_differences) as n_differences",
            "n_differences is null as synced",
            "src.digest as src_digest",
            "dst.digest as dst_digest",
        )
    )


def _hash_columns(*cols: ColumnOrName) -> list[tuple[str, Column]]:
    return [(half, xxhash64(lit(half), *cols)) for half in _DIGEST_HALVES]
