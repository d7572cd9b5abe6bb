"""Queries over the directory trees of the inventory."""

from pyspark.sql import DataFrame, SparkSession

from stocktake.operators import tree
from stocktake.queries import BACKUP_REMOTE, LIVE_REMOTE
from stocktake.queries import sql_fragments as sql
from stocktake.sources.tables import load
from stocktake.storage.store import Store
from stocktake.workflows import listings


def walk_breadth_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each bucket's directories in breadth-first order."""
    return tree.breadth_first(load(spark, data_dir, "inventory"))


BREADTH_FIRST_ORDER_SQL = f"""
WITH {sql.DIRS_CTE}
SELECT *, row_number() OVER (PARTITION BY remote, bucket ORDER BY depth, string_split(dir_path, '/')) AS position
FROM dirs
"""


def walk_depth_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each bucket's directories in depth-first pre-order, with the last position in each subtree."""
    return tree.depth_first(load(spark, data_dir, "inventory"))


DEPTH_FIRST_ORDER_SQL = f"""
WITH {sql.DIRS_CTE}, walk AS (
    SELECT *, row_number() OVER (PARTITION BY remote, bucket ORDER BY string_split(dir_path, '/')) AS position
    FROM dirs)
SELECT remote, bucket, a.dir_path, a.depth, a.position, max(b.position) AS last_position
FROM walk a JOIN walk b USING (remote, bucket)
WHERE a.depth = 0 OR starts_with(b.dir_path || '/', a.dir_path || '/') GROUP BY ALL
"""


def directory_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each directory's non-recursive file count, total bytes and immediate subdirectories."""
    return listings.list_directories(
        load(spark, data_dir, "inventory"), Store.scratch(spark)
    )


DIRECTORY_CONTENTS_SQL = f"""
WITH {sql.DIRS_CTE}, {sql.FILES_CTE},
own AS (
    SELECT remote, bucket, dir_path, count(*) AS n, sum(greatest(size, 0)) AS bytes
    FROM (SELECT *, {sql.parent("path")} AS dir_path FROM files) GROUP BY ALL),
children AS (
    SELECT remote, bucket, parent AS dir_path, list_sort(list(name)) AS names
    FROM (SELECT remote, bucket, {sql.parent("dir_path")} AS parent, string_split(dir_path, '/')[-1] AS name
        FROM dirs WHERE depth > 0)
    GROUP BY ALL)
SELECT remote, bucket, dir_path, coalesce(n, 0) AS n_files, coalesce(bytes, 0)::BIGINT AS file_bytes,
    coalesce(names, []) AS subdirs
FROM dirs LEFT JOIN own USING (remote, bucket, dir_path) LEFT JOIN children USING (remote, bucket, dir_path)
"""


def subtree_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recursive file count and total bytes of every directory with files in its subtree."""
    return tree.subtree_totals(load(spark, data_dir, "inventory"))


SUBTREE_TOTALS_SQL = f"""
WITH {sql.FILES_CTE}
SELECT remote, bucket, dir_path, count(*) AS n_files, sum(greatest(size, 0))::BIGINT AS total_bytes,
    count(*) FILTER (size < 0) AS n_unsized
FROM (SELECT *, unnest(list_distinct([''] || {sql.path_prefixes("path")})) AS dir_path FROM files) GROUP BY ALL
"""


def empty_directories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find directories with no files in their subtree, which a copy may create and a move may remove."""
    return tree.empty_directories(load(spark, data_dir, "inventory"))


EMPTY_DIRECTORIES_SQL = f"""
WITH {sql.DIRS_CTE}, {sql.FILES_CTE}, bare AS (
    SELECT *, {sql.parent("dir_path")} AS parent FROM dirs d WHERE depth > 0 AND NOT EXISTS (
        FROM files f WHERE f.remote = d.remote AND f.bucket = d.bucket AND starts_with(path, dir_path || '/')))
SELECT remote, bucket, dir_path, depth,
    NOT EXISTS (FROM bare p WHERE p.remote = d.remote AND p.bucket = d.bucket AND p.dir_path = d.parent) AS topmost
FROM bare d
"""


def scan_missing_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find directories on the live remote that are missing from the backup."""
    return tree.missing_folders(
        load(spark, data_dir, "inventory"), LIVE_REMOTE, BACKUP_REMOTE
    )


MISSING_FOLDERS_SQL = f"""
WITH {sql.DIRS_CTE}, backup AS (FROM dirs WHERE remote = 'vault'),
live AS (SELECT *, {sql.parent("dir_path")} AS parent FROM dirs WHERE remote = 'work' AND depth > 0)
SELECT bucket, dir_path, depth,
    depth = 1 OR EXISTS (FROM backup b WHERE b.bucket = live.bucket AND b.dir_path = parent) AS topmost
FROM live ANTI JOIN backup USING (bucket, dir_path)
"""
