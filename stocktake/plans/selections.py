"""Plan requests that list their files explicitly. Each is evaluated independently against the input inventory."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from stocktake.cluster.shared import materialize
from stocktake.cluster.skew import join_lookup
from stocktake.functions import paths
from stocktake.functions.basics import (
    first_matching_label,
    is_true,
    empty_array_if_null,
)
from stocktake.operators import compare, grouping
from stocktake.operators.inventory import look_up_files
from stocktake.sources.file_lists import deduplicate_names, filter_lines_by_verb


def flag_rejected(df: DataFrame, lines: DataFrame, is_invalid: Column) -> DataFrame:
    """Add a ``rejected`` flag to ``df`` that is true if any of the request's ``lines`` matches ``is_invalid``."""
    rejected_requests = (
        lines.filter(is_invalid).selectExpr("request_id", "true as rejected").distinct()
    )
    return join_lookup(df, rejected_requests, ["request_id"], "left").withColumn(
        "rejected", is_true("rejected")
    )


def parse_copy_lists(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the names in each ``copy_files`` list. Names must be relative, so a list with a colon is ``rejected``."""
    names = deduplicate_names(filter_lines_by_verb(requests, lines, "copy_files"))
    return flag_rejected(names, lines, col("line").contains(":"))


def plan_selected_copies(
    requests: DataFrame, lines: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Assign a folder group and an action to every name in a ``copy_files`` list.

    A name not found in the source is marked ``missing``, which is not an error.
    """
    names = materialize(
        parse_copy_lists(requests, lines).join(
            _normalize_request_folders(requests), "request_id"
        )
    )
    pairs = look_up_files(
        names,
        inventory,
        compare.COMPARED_COLUMNS,
        src=_path_in_folder("src"),
        dst=_path_in_folder("dst"),
    )
    return grouping.assign_groups(pairs, names, ["request_id"], "name").select(
        "request_id",
        "name",
        expr("if(rejected, null, group_prefix) as group_prefix"),
        when(col("rejected"), "rejected")
        .otherwise(_file_action("copy", "update"))
        .alias("action"),
        expr("if(rejected, null, src.size) as size"),
    )


def copy_groups(plan: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the source and destination folder of each group from :func:`plan_selected_copies`."""
    groups = (
        plan.filter("action != 'rejected'")
        .groupBy("request_id", "group_prefix")
        .agg(count("*").alias("n_names"))
    )
    subpath = expr("if(group_prefix = '', '', concat('/', group_prefix))")
    return groups.join(_normalize_request_folders(requests), "request_id").select(
        *groups.columns,
        *[concat(side, subpath).alias(f"{side}_folder") for side in ("src", "dst")],
    )


def copy_outcomes(plan: DataFrame, requests: DataFrame) -> DataFrame:
    """Count each ``copy_files`` request's names by action and add an ``ok`` flag. An empty list is ok."""
    actions = ("copy", "update", "skip", "missing", "error", "rejected")
    counts = plan.groupBy("request_id").agg(
        *[count_if(col("action") == action).alias(f"n_{action}") for action in actions]
    )
    request_ids = requests.filter("verb = 'copy_files'").select("request_id")
    return (
        request_ids.join(counts, "request_id", "left")
        .fillna(0)
        .withColumn("ok", expr("n_error + n_rejected = 0"))
    )


def plan_single_transfers(requests: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return the action for each ``copy_to`` and ``move_to`` request, and whether it removes its source."""
    file_name_pattern = r"/[^/]+\z"
    transfers = requests.filter("verb in ('copy_to', 'move_to')").select(
        "request_id",
        "verb",
        col("src").alias("origin"),
        col("dst").alias("target"),
        is_true(
            col("src").rlike(file_name_pattern) & col("dst").rlike(file_name_pattern)
        ).alias("valid"),
    )
    is_valid = col("valid")
    return (
        look_up_files(
            transfers, inventory, compare.COMPARED_COLUMNS, src="origin", dst="target"
        )
        .withColumn(
            "action",
            when(is_valid, _file_action("create", "replace")).otherwise("invalid"),
        )
        .select(
            "request_id",
            "action",
            when(is_valid, paths.parent_of("target")).alias("dst_parent"),
            when(is_valid, paths.path_basename("target")).alias("dst_name"),
            when(is_valid, col("src.size")).alias("size"),
            expr(
                "verb = 'move_to' and action in ('create', 'replace', 'skip') and origin != target as removes_source"
            ),
        )
    )


def look_up_file_sizes(
    requests: DataFrame, lines: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Return one row per ``size_files`` request and listed file that exists, with its size."""
    names = materialize(
        deduplicate_names(filter_lines_by_verb(requests, lines, "size_files")).join(
            _normalize_request_folders(requests), "request_id"
        )
    )
    matched_files = look_up_files(
        names, inventory, ["size"], file=_path_in_folder("src")
    ).filter("file is not null")
    return matched_files.select(
        "request_id", "name", "file.size", "n_mentions", "file.n_listings"
    )


def sum_file_sizes(file_sizes: DataFrame, requests: DataFrame) -> DataFrame:
    """Aggregate :func:`look_up_file_sizes` into total and per-file sizes per request, including empty requests."""
    totals = file_sizes.groupBy("request_id").agg(
        count("*").alias("n_files"),
        F.sum("size").alias("total_size"),
        count_if(col("size") == 0).alias("n_zero"),
        sort_array(collect_list(struct("name", "size"))).alias("file_sizes"),
    )
    request_ids = requests.filter("verb = 'size_files'").select("request_id")
    return (
        request_ids.join(totals, "request_id", "left")
        .fillna(0)
        .withColumn("file_sizes", empty_array_if_null("file_sizes"))
    )


def _normalize_request_folders(requests: DataFrame) -> DataFrame:
    return requests.select(
        "request_id",
        *[paths.strip_trailing_slashes(side).alias(side) for side in ("src", "dst")],
    )


def _path_in_folder(folder_column: str) -> Column:
    return concat(folder_column, lit("/"), "name")


def _file_action(if_absent: str, if_different: str) -> Column:
    return first_matching_label(
        {
            "missing": isnull("src"),
            "error": compare.is_unreadable(),
            if_absent: isnull("dst"),
            if_different: compare.listings_differ(),
        },
        "skip",
    )
