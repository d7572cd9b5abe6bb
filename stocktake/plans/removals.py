"""Plan what deletes, purges and retention remove from an inventory. Unknown paths are never an error."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, concat, explode, lit, when

from stocktake.cluster.shared import materialize
from stocktake.cluster.skew import join_lookup
from stocktake.functions import paths
from stocktake.functions.basics import is_true
from stocktake.functions.times import timestamp_literal, parse_zoned_time
from stocktake.operators import grouping, tree
from stocktake.operators.inventory import (
    LOCATION,
    files,
    look_up_files,
    count_by_parent,
    join_descendant_parents,
)
from stocktake.plans.selections import flag_rejected
from stocktake.sources.file_lists import filter_lines_by_verb


def parse_delete_lists(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the distinct lines of each ``delete_files`` list. A list that contains a folder is ``rejected``."""
    delete_lines = (
        filter_lines_by_verb(requests, lines, "delete_files")
        .select("request_id", "line")
        .distinct()
    )
    return flag_rejected(delete_lines, lines, col("line").endswith("/"))


def plan_deletes(
    requests: DataFrame, lines: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Assign a folder group and an action to every address in a ``delete_files`` list."""
    delete_lines = materialize(parse_delete_lists(requests, lines))
    return grouping.assign_address_groups(
        look_up_files(delete_lines, inventory, ["size"], file="line"), delete_lines
    ).selectExpr(
        "request_id",
        "line",
        "if(rejected, null, group_root) as group_root",
        "case when rejected then 'rejected' when file is null then 'missing' else 'delete' end as action",
        "if(rejected, null, file.size) as size",
    )


def mark_deleted(inventory: DataFrame, plan: DataFrame) -> DataFrame:
    """Add a ``deleted`` flag to the inventory that is true for every file row whose address the plan deletes."""
    deleted_addresses = (
        plan.filter("action = 'delete'")
        .selectExpr("line as address", "true as deleted")
        .distinct()
    )
    joined = join_lookup(
        inventory.withColumn("address", paths.address()),
        deleted_addresses,
        ["address"],
        "left",
    )
    return joined.select(
        *inventory.columns, (is_true("deleted") & ~col("is_dir")).alias("deleted")
    )


def find_emptied_directories(
    marked_inventory: DataFrame, plan: DataFrame, requests: DataFrame
) -> DataFrame:
    """Find directories left without files below the group roots of requests that set ``rmdirs``.

    ``marked_inventory`` is the output of :func:`mark_deleted`. The group root itself is kept.
    """
    group_roots = (
        plan.filter("action != 'rejected'")
        .join(requests.filter("rmdirs"), "request_id", "left_semi")
        .groupBy("group_root")
        .agg(F.min("request_id").alias("request_id"))
    )
    parent = paths.parent_of(paths.address(path="dir_path"))
    ancestors = array_append(paths.path_prefixes(parent), concat("remote", lit(":")))
    empty_dirs = tree.directories_without(marked_inventory, ~col("deleted")).withColumn(
        "group_root", explode(ancestors)
    )
    return (
        join_lookup(empty_dirs, group_roots, ["group_root"])
        .groupBy(*tree.TREE, "dir_path")
        .agg(F.min("request_id").alias("request_id"))
    )


def plan_purges(requests: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return every inventory row at or below a ``purge`` request's folder, with the lowest matching request ID."""
    folders = (
        _select_purge_requests(requests)
        .groupBy("folder")
        .agg(F.min("request_id").alias("request_id"))
    )
    descendant_parents = join_descendant_parents(folders, count_by_parent(inventory))
    parents = descendant_parents.groupBy("parent").agg(
        F.min("request_id").alias("from_above")
    )
    entries = inventory.select(
        "entry_id", paths.address().alias("folder"), "is_dir", "size"
    )
    entries = join_lookup(
        entries.withColumn("parent", paths.parent_of("folder")),
        parents,
        ["parent"],
        "left",
    )
    return (
        join_lookup(entries, folders, ["folder"], "left")
        .selectExpr(
            "entry_id",
            "least(request_id, from_above) as request_id",
            "folder as address",
            "is_dir",
            "size",
        )
        .filter("request_id is not null")
    )


def idle_purges(requests: DataFrame, purged: DataFrame) -> DataFrame:
    """Return the ``purge`` requests that match no row from :func:`plan_purges`."""
    parents = purged.select(paths.parent_of("address").alias("parent")).distinct()
    ancestors = parents.select(explode(paths.path_prefixes("parent")).alias("folder"))
    matched_paths = ancestors.union(purged.select("address")).distinct()
    return join_lookup(
        _select_purge_requests(requests), matched_paths, ["folder"], "left_anti"
    )


def exclude_purged(inventory: DataFrame, purged: DataFrame) -> DataFrame:
    """Return the inventory without the rows from :func:`plan_purges`."""
    with_address = inventory.withColumn("address", paths.address())
    return with_address.join(purged, ["entry_id", "address"], "left_anti").select(
        inventory.columns
    )


def plan_retention(
    inventory: DataFrame,
    as_of: datetime,
    max_age_days: float,
    max_age_days_by_remote: Mapping[str, float] | None = None,
) -> DataFrame:
    """Return the expired files (``kind`` is ``file``) and the directories left without files (``dir``).

    ``max_age_days_by_remote`` overrides the limit per remote. A file without a valid timestamp never expires.
    """
    cutoff = timestamp_literal(as_of, -timedelta(days=max_age_days))
    for remote, days in (max_age_days_by_remote or {}).items():
        cutoff = when(
            col("remote") == remote, timestamp_literal(as_of, -timedelta(days=days))
        ).otherwise(cutoff)
    flagged_inventory = inventory.withColumn(
        "expired", is_true(parse_zoned_time("mod_time") < cutoff)
    )
    flagged_files = materialize(
        files(flagged_inventory, "size", "expired").withColumn("is_dir", lit(False))
    )
    entries = flagged_files.unionByName(
        inventory.filter("is_dir").select(*LOCATION, "is_dir"), allowMissingColumns=True
    )
    empty_dirs = tree.directories_without(entries, ~col("expired")).selectExpr(
        *tree.TREE, "dir_path as path", "'dir' as kind"
    )
    expired_files = flagged_files.filter("expired").selectExpr(
        *LOCATION, "'file' as kind", "size"
    )
    return expired_files.unionByName(empty_dirs, allowMissingColumns=True)


def exclude_removed(inventory: DataFrame, removed: DataFrame) -> DataFrame:
    """Return the inventory without the rows that match ``removed`` on location and ``kind``."""
    removed_keys = removed.selectExpr(*LOCATION, "kind = 'dir' as is_dir")
    return inventory.join(removed_keys, removed_keys.columns, "left_anti").select(
        inventory.columns
    )


def _select_purge_requests(requests: DataFrame) -> DataFrame:
    return requests.filter("verb = 'purge'").select(
        "request_id", paths.strip_trailing_slashes("src").alias("folder")
    )
