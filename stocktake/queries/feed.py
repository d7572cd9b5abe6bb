"""Queries over the raw listing feed."""

from pyspark.sql import DataFrame, SparkSession

from stocktake.operators import scans
from stocktake.queries import BACKUP_REMOTE, LIVE_REMOTE
from stocktake.queries import sql_fragments as sql
from stocktake.sources.tables import load, load_stream
from stocktake.storage.store import Store
from stocktake.streaming.listings import CopyQueue, ScanMonitor
from stocktake.workflows import listings


def parse_listing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each listing line into typed fields, or report why it was quarantined."""
    parsed = listings.validate_lines(
        load(spark, data_dir, "listing_feed"), Store.scratch(spark)
    )
    return parsed.drop("root", "line", "rejected")


PARSED_LINES_SQL = f"""
WITH {sql.PARSED_LINES_CTE}, judged AS (
    SELECT *, ['Path', 'Name', 'Size', 'MimeType', 'ModTime'] AS keys,
        [path IS NULL, name IS NULL, size IS NULL, mime_type IS NULL, mod_time IS NULL] AS unusable
    FROM parsed),
faults AS (
    SELECT *, [k FOR k IN keys IF coalesce(json_type(doc, '$.' || k), 'NULL') = 'NULL'][1] AS absent,
        json_type(doc) = 'OBJECT' AS is_object
    FROM judged)
SELECT scan_id, seq,
    CASE WHEN f.valid THEN 'ok' WHEN is_object IS NOT TRUE THEN 'bad_json'
        WHEN absent IS NOT NULL THEN 'missing_key' ELSE 'bad_type' END AS status,
    CASE WHEN is_object THEN coalesce(absent, keys[list_position(unusable, true)]) END AS bad_key,
    l.path, l.name, l.size, l.mime_type, l.mod_time
FROM faults f LEFT JOIN lines l USING (scan_id, seq) WHERE f.line IS NOT NULL
"""


def list_files_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a formatted report of the full path, size and modification time of every file in the feed."""
    return listings.report_files(
        load(spark, data_dir, "listing_feed"), Store.scratch(spark)
    )


FILE_REPORT_SQL = f"""
WITH {sql.PARSED_LINES_CTE}
SELECT scan_id, seq, parent, root || if(parent = '.', '', '/' || parent) || '/' || name AS full_path, size,
    full_path || '  ' || size || ' ' || mod_time AS report_line
FROM (SELECT *, {sql.parent("path", ".")} AS parent FROM lines)
"""


def page_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each scan's files into pages of 1000 for consumers that process one page at a time."""
    return scans.paginate(load(spark, data_dir, "listing_feed"))


LISTING_PAGES_SQL = f"""
WITH {sql.PARSED_LINES_CTE}
SELECT scan_id, page_number, count(*)::INT AS n_files, min(seq) AS first_seq, max(seq) AS last_seq,
    arg_min(path, seq) AS first_path
FROM (SELECT *, (row_number() OVER (PARTITION BY scan_id ORDER BY seq) + 999) // 1000 AS page_number FROM lines)
GROUP BY ALL
"""


def scan_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files added, removed or modified between successive complete scans of each root."""
    return scans.diff_successive_scans(load(spark, data_dir, "listing_feed"))


CHANGES_BETWEEN_SCANS_SQL = f"""
WITH {sql.PARSED_LINES_CTE}, {sql.COMPLETE_SCANS_CTE},
steps AS (
    SELECT *, lag(scan_id) OVER (PARTITION BY root ORDER BY scan_id) AS previous_scan_id FROM complete
    QUALIFY previous_scan_id IS NOT NULL),
listed AS (
    SELECT root, scan_id AS listed_in, path, size, mime_type, mod_time FROM lines
    QUALIFY seq = max(seq) OVER (PARTITION BY root, scan_id, path))
SELECT root, scan_id, path, previous_scan_id,
    CASE WHEN o.size IS NULL THEN 'added' WHEN n.size IS NULL THEN 'removed' ELSE 'modified' END AS change_type,
    o.size AS old_size, n.size AS new_size
FROM (FROM steps JOIN listed USING (root) WHERE listed_in = previous_scan_id) o
FULL JOIN (FROM steps JOIN listed USING (root)
    WHERE listed_in = scan_id) n USING (root, scan_id, previous_scan_id, path)
WHERE (o.size = n.size AND o.mime_type = n.mime_type AND o.mod_time = n.mod_time) IS NOT TRUE
"""


def stream_scan_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return each scan's state, file count, total bytes and rejected line count."""
    return ScanMonitor(Store.scratch(spark)).run(
        load_stream(spark, data_dir, "listing_feed")
    )


SCAN_STATES_SQL = f"""
WITH {sql.PARSED_LINES_CTE}, closings AS (
    SELECT root, scan_id, seq AS last_seq, nullif(error, '') AS failure FROM parsed WHERE done
    QUALIFY seq = min(seq) OVER (PARTITION BY root, scan_id))
SELECT root, scan_id,
    CASE WHEN last_seq IS NULL THEN 'open' WHEN failure IS NULL THEN 'complete' ELSE 'failed' END AS state,
    failure AS error, count(*) FILTER (valid) AS n_files, sum(if(valid, greatest(size, 0), 0))::BIGINT AS total_bytes,
    count(line) FILTER (NOT valid) AS n_rejected
FROM parsed LEFT JOIN closings USING (root, scan_id) WHERE last_seq IS NULL OR seq <= last_seq
GROUP BY root, scan_id, last_seq, failure
"""


def stream_missing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the live store's feed and return the queue of files that are missing from the backup or differ in size."""
    queue = CopyQueue(
        Store.scratch(spark),
        load(spark, data_dir, "inventory"),
        LIVE_REMOTE,
        BACKUP_REMOTE,
    )
    return queue.run(load_stream(spark, data_dir, "listing_feed"))


LIVE_COPY_QUEUE_SQL = f"""
WITH {sql.LATEST_LINES_CTE}, {sql.FILES_CTE}
SELECT substr(root, 6) AS bucket, w.path, if(f.size IS NULL, 'missing', 'size_differs') AS reason, scan_id, w.size
FROM winners w LEFT JOIN files f ON remote = 'vault' AND f.bucket = substr(root, 6) AND f.path = w.path
WHERE starts_with(root, 'work:') AND f.size IS DISTINCT FROM w.size
"""
