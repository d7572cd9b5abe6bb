"""Queries that compare the live store with its backup, or compare the directories specified in requests."""

from pyspark.sql import DataFrame, SparkSession

from stocktake.operators import compare, compare_requests
from stocktake.queries import BACKUP_REMOTE, LIVE_REMOTE
from stocktake.queries import sql_fragments as sql
from stocktake.sources.tables import load, load_tables
from stocktake.storage.store import Store
from stocktake.workflows import comparisons
from stocktake.workflows.stored_sides import SideStore

_SRC_DST_PATH_COLUMNS = "'work:' || bucket || '/' || path AS src_path, 'vault:' || bucket || '/' || path AS dst_path"


def diff_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every path as equal, missing on one side, different or unreadable."""
    return comparisons.report_differences(
        load(spark, data_dir, "inventory"),
        LIVE_REMOTE,
        BACKUP_REMOTE,
        Store.scratch(spark),
    )


DIFFERENCE_REPORT_SQL = f"""
WITH {sql.FILE_PAIRS_CTE} SELECT bucket, path, marker, marker || ' ' || path AS line, {_SRC_DST_PATH_COLUMNS} FROM pairs
"""


def reconcile_missing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue copy tasks for files missing from the backup and return the queue."""
    return comparisons.queue_missing_files(
        load(spark, data_dir, "inventory"),
        LIVE_REMOTE,
        BACKUP_REMOTE,
        Store.scratch(spark),
    )


COPY_ORDERS_SQL = f"""
WITH {sql.FILE_PAIRS_CTE} SELECT bucket, path, {_SRC_DST_PATH_COLUMNS}, s_size AS size FROM pairs WHERE d_size IS NULL
"""


def bucket_sync_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bucket's two-way, one-way and size-only sync status, with file counts per comparison result."""
    return compare.summarize_sync_status(
        load(spark, data_dir, "inventory"), LIVE_REMOTE, BACKUP_REMOTE
    )


SYNC_STATUS_SQL = f"""
WITH {sql.FILE_PAIRS_CTE}
SELECT bucket, count(*) FILTER (marker = '!') AS n_error, count(*) FILTER (marker = '+') AS n_missing_on_dst,
    count(*) FILTER (marker = '-') AS n_missing_on_src,
    count(*) FILTER (marker = '*' AND s_size <> d_size) AS n_size_differs,
    count(*) FILTER (marker = '*' AND s_size = d_size) AS n_hash_differs, count(*) FILTER (marker = '=') AS n_equal,
    n_equal = count(*) AS synced, n_equal = count(s_size) AS synced_one_way,
    n_equal + n_hash_differs = count(*) AS synced_by_size,
    if(synced, 'OK', (count(*) - n_equal) || ' differences found') AS status
FROM pairs GROUP BY bucket
"""


def locate_changed_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save per-directory digests for both remotes and use them to find the changed directories in each bucket."""
    side_store = SideStore(Store.scratch(spark))
    side_store.save(load(spark, data_dir, "inventory"), LIVE_REMOTE, BACKUP_REMOTE)
    return side_store.changed_folders(LIVE_REMOTE, BACKUP_REMOTE)


CHANGED_FOLDERS_SQL = f"""
WITH {sql.FILE_PAIRS_CTE}, folders AS (
    SELECT bucket, dir_path, count(*) FILTER (marker <> '=') AS n_differences
    FROM (SELECT *, unnest(list_distinct({sql.path_prefixes("path")} || [''])) AS dir_path FROM pairs) GROUP BY ALL)
SELECT f.*, f.n_differences = 0 AS synced
FROM folders f JOIN folders above ON above.bucket = f.bucket AND above.dir_path = {sql.parent("f.dir_path")}
WHERE f.dir_path = '' OR above.n_differences > 0
"""


def detect_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that exist in the backup under a different path, so they can be renamed instead of transferred."""
    return compare.find_renames(
        load(spark, data_dir, "inventory"), LIVE_REMOTE, BACKUP_REMOTE
    )


RENAMES_SQL = f"""
WITH {sql.FILE_PAIRS_CTE}, lone AS (
    SELECT *, row_number() OVER (PARTITION BY bucket, size, hash, marker ORDER BY path) AS place
    FROM (SELECT *, coalesce(s_size, d_size) AS size, coalesce(s_hash, d_hash) AS hash FROM pairs) WHERE size > 0)
SELECT bucket, n.path AS new_path, o.path AS old_path, size, hash
FROM lone n JOIN lone o USING (bucket, size, hash, place) WHERE n.marker = '+' AND o.marker = '-'
"""


def check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of each check request, with arrays of missing, different and unreadable paths."""
    return comparisons.run_checks(
        *load_tables(spark, data_dir, "requests", "inventory", "remotes"),
        Store.scratch(spark),
    )


CHECK_REPORTS_SQL = f"""
WITH {sql.build_request_pairs_cte("verb = 'check'")}, lists AS (
    SELECT request_id, count(*) FILTER (marker = '=') AS n_matched, count(*) - n_matched AS n_faults,
        list(rel_path ORDER BY rel_path) FILTER (marker = '-') AS only_dst,
        list(rel_path ORDER BY rel_path) FILTER (marker = '+') AS only_src,
        list(rel_path ORDER BY rel_path) FILTER (marker = '*') AS unequal,
        list(rel_path ORDER BY rel_path) FILTER (marker = '!') AS unreadable
    FROM marked WHERE s_size IS NOT NULL OR one_way IS NOT TRUE GROUP BY request_id)
SELECT request_id, coalesce(n_faults, 0) = 0 AS success, if(success, 'OK', n_faults || ' differences found') AS status,
    (SELECT hash_type FROM remotes s JOIN remotes d USING (hash_type)
        WHERE starts_with(src, s.remote || ':') AND starts_with(dst, d.remote || ':')) AS hash_type,
    coalesce(n_matched, 0) AS matched, coalesce(only_dst, []) AS missing_on_src,
    coalesce(only_src, []) AS missing_on_dst,
    coalesce(unequal, []) AS differ, coalesce(unreadable, []) AS errors
FROM asked LEFT JOIN lists USING (request_id)
"""


def check_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per mismatched path in each check request, for results too large to collect into arrays."""
    requests, inventory = load_tables(spark, data_dir, "requests", "inventory")
    return compare_requests.check_findings(
        requests, compare_requests.run_distinct_checks(requests, inventory)
    )


CHECK_FINDINGS_SQL = f"""
WITH {sql.build_request_pairs_cte("verb = 'check'")}
SELECT request_id, rel_path, marker FROM marked WHERE marker <> '=' AND (s_size IS NOT NULL OR one_way IS NOT TRUE)
"""


def diff_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the paths matching each diff request's directories, size limits, mode and report type."""
    return comparisons.run_diffs(
        *load_tables(spark, data_dir, "requests", "inventory"), Store.scratch(spark)
    )


_WITHIN_LIMITS = f"""(coalesce(min_size, '') = '' OR size >= {sql.parse_size_bytes("min_size")})
    AND (coalesce(max_size, '') = '' OR size <= {sql.parse_size_bytes("max_size")})"""

REQUESTED_DIFFERENCES_SQL = f"""
WITH {sql.build_request_pairs_cte("verb = 'diff'", _WITHIN_LIMITS)}
SELECT request_id, rel_path, marker FROM marked
WHERE marker = CASE diff_option WHEN 'missing-on-dst' THEN '+' WHEN 'missing-on-src' THEN '-' WHEN 'differ' THEN '*'
    WHEN 'match' THEN '=' WHEN 'error' THEN '!' ELSE marker END
"""


def parse_size_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each request's size limits into byte counts and flag invalid values."""
    return compare_requests.parse_size_limits(load(spark, data_dir, "requests"))


SIZE_OPTIONS_SQL = f"""
SELECT request_id, option_name, size_text, n_bytes IS NOT NULL AS valid, n_bytes FROM (
    SELECT *, try_cast({sql.parse_size_bytes("size_text")} AS BIGINT) AS n_bytes FROM (
        SELECT request_id, unnest(['min_size', 'max_size']) AS option_name, unnest([min_size, max_size]) AS size_text
        FROM requests))
WHERE size_text IS NOT NULL
"""
