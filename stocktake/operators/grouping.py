"""Group file lists by common folder, so that each group can run as one transfer job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    equal_null,
    explode,
    expr,
    get,
    greatest,
    instr,
    isnull,
    left,
    length,
    lit,
    size,
    sort_array,
    split,
    struct,
    when,
    zip_with,
)

from stocktake.cluster.shared import materialize
from stocktake.cluster.skew import join_lookup, with_row_number
from stocktake.functions import paths
from stocktake.functions.basics import ceil_div, once

# A folder that directly contains no files is split into its subfolders only if it has at most this many subfolders.
MAX_SPLIT_DEPTH = 2


def add_group_prefixes(parents: DataFrame, scope_cols: Sequence[str]) -> DataFrame:
    """Add ``group_prefix`` to ``parents``, which has one row per ``scope_cols`` and ``parent`` folder.

    A file's group is its shallowest ancestor that directly contains a file or has too many subfolders
    to be split. Files with the same parent share a group, so only the parents need to be processed.
    """
    ancestors = parents.select("*", explode(paths.lineage_of("parent")).alias("folder"))
    is_parent = expr("folder = parent")
    # The folder's immediate child on the path to the parent ends at the next slash after the folder.
    child = when(
        ~is_parent,
        expr("left(parent, locate('/', concat(parent, '/'), length(folder) + 2) - 1)"),
    )
    unsplittable_folders = (
        ancestors.groupBy(*scope_cols, "folder")
        .agg(
            (bool_or(is_parent) | (count_distinct(child) > MAX_SPLIT_DEPTH)).alias(
                "undivided"
            )
        )
        .filter("undivided")
    )
    return (
        join_lookup(ancestors, unsplittable_folders, [*scope_cols, "folder"])
        .groupBy(parents.columns)
        .agg(left("parent", F.min(length("folder"))).alias("group_prefix"))
    )


def assign_groups(
    df: DataFrame, members: DataFrame, scope_cols: Sequence[str], path_col: str
) -> DataFrame:
    """Add ``group_prefix`` to ``df`` based on ``path_col``, using groups computed from ``members`` per scope."""
    parent = paths.parent_of(path_col)
    prefixes = add_group_prefixes(
        members.select(*scope_cols, parent.alias("parent")).distinct(), scope_cols
    )
    return join_lookup(
        df.withColumn("parent", parent), prefixes, [*scope_cols, "parent"]
    ).drop("parent")


def assign_address_groups(df: DataFrame, members: DataFrame) -> DataFrame:
    """Add ``group_root`` by applying :func:`assign_groups` to the full address in each request's ``line``.

    Each remote is treated as a separate tree rooted at ``remote:``.
    """
    address_parts = {
        "top": left("line", instr("line", ":")),
        "rest": paths.substring_after("line", ":"),
    }
    grouped = assign_groups(
        df.withColumns(address_parts),
        members.withColumns(address_parts),
        ["request_id", "top"],
        "rest",
    )
    return grouped.select(
        *df.columns, concat("top", "group_prefix").alias("group_root")
    )


def group_catalog(catalog: DataFrame) -> DataFrame:
    """Assign each catalog file to a group within its root and add the group's file count."""
    files = catalog.select("root", "path", paths.parent_of("path").alias("parent"))
    prefixes = materialize(
        add_group_prefixes(files.groupBy("root", "parent").count(), ["root"])
    )
    group_sizes = prefixes.groupBy("root", "group_prefix").agg(
        F.sum("count").alias("group_size")
    )
    groups = join_lookup(prefixes, group_sizes, ["root", "group_prefix"])
    return join_lookup(files, groups, ["root", "parent"]).select(
        "root",
        "path",
        "group_prefix",
        paths.relative_to("path", "group_prefix").alias("rel_path"),
        "group_size",
    )


def schedule_waves(names: DataFrame, requests: DataFrame) -> DataFrame:
    """Order each request's groups and batch them into waves of at most ``max_workers`` groups.

    Groups run in depth-first order, with sibling folders ordered by first occurrence.
    """
    agg_exprs = [F.sum("n_names").alias("n_names"), F.min("line_no").alias("line_no")]
    names_with_parent = names.withColumns(
        {"parent": paths.parent_of("name"), "n_names": lit(1)}
    )
    parents = names_with_parent.groupBy("request_id", "parent").agg(*agg_exprs)
    groups = (
        add_group_prefixes(materialize(parents), ["request_id"])
        .groupBy("request_id", "group_prefix")
        .agg(*agg_exprs)
    )
    ancestors = materialize(groups).withColumn(
        "folder", explode(paths.lineage_of("group_prefix"))
    )
    first_occurrences = ancestors.groupBy("request_id", "folder").agg(
        F.min("line_no").alias("first_mention")
    )
    # First-occurrence line numbers never decrease with depth, so sorting them restores root-to-leaf order.
    groups_with_sort_key = (
        join_lookup(ancestors, first_occurrences, ["request_id", "folder"])
        .groupBy("request_id", "group_prefix", "n_names")
        .agg(sort_array(collect_list("first_mention")).alias("route"))
    )
    wave = when(isnull("max_workers"), 1).otherwise(
        ceil_div("position", greatest("max_workers", lit(1)))
    )
    return (
        with_row_number(groups_with_sort_key, ["request_id"], ["route"], "position")
        .join(requests.select("request_id", "max_workers"), "request_id")
        .select(
            "request_id",
            "group_prefix",
            "n_names",
            col("position").cast("int"),
            wave.cast("int").alias("wave"),
        )
    )


def split_bucket_keys(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into ``bucket_root`` and ``object_key``; both are null if it is not an object path."""
    segments = col("segments")
    is_object_path = (size(segments) >= 2) & ~col("line").endswith("/")
    remote = coalesce(paths.extract_remote("line"), lit(""))
    return lines.withColumn(
        "segments", once(paths.normalized_segments(paths.substring_after("line", ":")))
    ).select(
        *lines.columns,
        when(is_object_path, concat_ws(":", remote, get(segments, 0))).alias(
            "bucket_root"
        ),
        when(is_object_path, paths.join_segments_after(segments, 1)).alias(
            "object_key"
        ),
    )


def collect_keys_per_bucket(
    keys_df: DataFrame, batch_size: int | None = None
) -> DataFrame:
    """Collect the object keys from :func:`split_bucket_keys` per request and bucket, in line order.

    If ``batch_size`` is set, each list is split into numbered batches suitable for bulk deletes, which
    bounds the row size regardless of the request size.
    """
    keys_df = keys_df.filter("bucket_root is not null").select(
        "request_id", "bucket_root", "line_no", "object_key"
    )
    group_cols = ["request_id", "bucket_root"]
    if batch_size is not None:
        keys_df = with_row_number(keys_df, group_cols, ["line_no"], "place").withColumn(
            "batch", ceil_div("place", batch_size)
        )
        group_cols = [*group_cols, "batch"]
    sorted_keys = sort_array(collect_list(struct("line_no", "object_key")))
    return keys_df.groupBy(group_cols).agg(
        count("*").alias("n_keys"), sorted_keys["object_key"].alias("object_keys")
    )


def strip_common_prefix(names: DataFrame) -> DataFrame:
    """Make each request's names relative to their longest common folder prefix.

    The common prefix of all folders equals the common prefix of the first and last in sort order.
    """
    folder_segments = paths.drop_last_element(split("name", "/"))
    segment_matches = zip_with(
        F.min(folder_segments), F.max(folder_segments), equal_null
    )
    common_depth = array_position(array_append(segment_matches, False), False) - 1
    depths = names.groupBy("request_id").agg(common_depth.cast("int").alias("shared"))
    return join_lookup(names, depths, ["request_id"]).select(
        "request_id",
        "line_no",
        expr("substring_index(name, '/', shared) as common_dir"),
        paths.join_segments_after(split("name", "/"), col("shared")).alias("rel_name"),
    )
