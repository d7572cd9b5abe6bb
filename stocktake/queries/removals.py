"""Queries that delete entries from the inventory."""

from pyspark.sql import DataFrame, SparkSession

from stocktake.queries import AS_OF
from stocktake.queries import sql_fragments as sql
from stocktake.sources.tables import load, load_tables
from stocktake.storage.store import Store
from stocktake.workflows import removals

_DELETE_LINES_CTE = sql.build_grouped_cte("""
    SELECT DISTINCT request_id AS scope, left(line, instr(line, ':')) AS top, line AS path, rmdirs,
        bool_or(line LIKE '%/') OVER (PARTITION BY request_id) AS rejected
    FROM requests JOIN request_lines USING (request_id) WHERE verb = 'delete_files'""")


def delete_selected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the files listed in each request, grouped by common directory, and return the action for each address."""
    tables = load_tables(spark, data_dir, "requests", "request_lines", "inventory")
    return removals.delete_files(*tables, Store.scratch(spark))


DELETE_PLAN_SQL = f"""
WITH {sql.FILES_CTE}, {_DELETE_LINES_CTE}
SELECT scope AS request_id, g.path AS line, if(rejected, NULL, group_prefix) AS group_root,
    CASE WHEN rejected THEN 'rejected' WHEN address IS NULL THEN 'missing' ELSE 'delete' END AS action,
    if(rejected, NULL, size) AS size
FROM grouped g LEFT JOIN files ON address = g.path
"""


def delete_then_remove_dirs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the listed files, then remove and return the empty directories under each group's root."""
    tables = load_tables(spark, data_dir, "requests", "request_lines", "inventory")
    return removals.delete_files_and_directories(*tables, Store.scratch(spark))


EMPTIED_DIRECTORIES_SQL = f"""
WITH {sql.FILES_CTE}, {sql.DIRS_CTE}, {_DELETE_LINES_CTE}, accepted AS (FROM grouped WHERE NOT rejected),
kept AS (FROM files WHERE address NOT IN (SELECT path FROM accepted)),
bare AS (
    FROM dirs d WHERE depth > 0 AND NOT EXISTS (
        FROM kept f WHERE f.remote = d.remote AND f.bucket = d.bucket AND starts_with(path, dir_path || '/'))),
roots AS (SELECT DISTINCT scope, group_prefix FROM accepted WHERE rmdirs)
SELECT remote, bucket, dir_path, min(scope) AS request_id
FROM bare JOIN roots
    ON group_prefix = remote || ':' OR starts_with(remote || ':' || bucket || '/' || dir_path, group_prefix || '/')
GROUP BY ALL
"""


def purge_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively delete each requested directory and return the deleted entries."""
    return removals.purge(
        *load_tables(spark, data_dir, "requests", "inventory"), Store.scratch(spark)
    )


PURGED_ENTRIES_SQL = f"""
SELECT entry_id, min(request_id) AS request_id, address, is_dir, size
FROM (SELECT *, {sql.ADDRESS_EXPR} AS address FROM inventory)
JOIN (FROM requests WHERE verb = 'purge') ON starts_with(address || '/', rtrim(src, '/') || '/')
GROUP BY ALL
"""


def prune_old_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prune files older than 365 days (one day on the ``scratch`` remote) and any directories left without files."""
    inventory = load(spark, data_dir, "inventory")
    return removals.prune(
        inventory,
        Store.scratch(spark),
        AS_OF,
        max_age_days=365,
        by_remote={"scratch": 1},
    )


RETENTION_PLAN_SQL = f"""
WITH {sql.FILES_CTE}, {sql.DIRS_CTE}, aged AS (
    SELECT *, (epoch_us({sql.AS_OF}) - epoch_us({sql.parse_zoned_timestamp("mod_time")})
        > if(remote = 'scratch', 1, 365) * 86400000000) IS TRUE AS expired
    FROM files)
SELECT remote, bucket, path, 'file' AS kind, size FROM aged WHERE expired
UNION ALL SELECT remote, bucket, dir_path, 'dir', NULL FROM dirs d WHERE depth > 0 AND NOT EXISTS (
    FROM aged f WHERE NOT expired AND f.remote = d.remote AND f.bucket = d.bucket
        AND starts_with(path, dir_path || '/'))
"""
