"""Queries over the stored contents of small files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stocktake.cluster.skew import join_lookup
from stocktake.operators import contents
from stocktake.queries import BACKUP_REMOTE, LIVE_REMOTE
from stocktake.queries import sql_fragments as sql
from stocktake.sources.tables import load, load_tables
from stocktake.storage.store import Store
from stocktake.transfer.folders import RunFolder
from stocktake.transfer.multipart import MultipartCopy, require_verified
from stocktake.workflows.comparisons import check_sides
from stocktake.workflows.content_checks import Reports, check_stored_contents


def read_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each object body as UTF-8 and flag those that are unreadable or not valid UTF-8."""
    return contents.decode_texts(load(spark, data_dir, "object_bodies"))


DECODED_TEXTS_SQL = """
SELECT body_id, CASE WHEN content IS NULL THEN 'unreadable' WHEN body_text IS NULL THEN 'not_utf8'
    ELSE 'ok' END AS status,
    body_text, length(body_text) AS n_chars, octet_length(content) AS n_bytes
FROM (SELECT *, try(decode(content)) AS body_text FROM object_bodies)
"""


def read_byte_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the requested byte ranges to the ``slices`` table and return each slice's length and SHA-256 digest."""
    slices = contents.extract_byte_slices(
        *load_tables(spark, data_dir, "requests", "object_bodies")
    )
    saved_slices = Store.scratch(spark).save("slices", slices)
    return saved_slices.selectExpr(
        "request_id",
        "status",
        "bigint(length(slice)) as n_bytes",
        "sha2(slice, 256) as sha256",
    )


BYTE_SLICES_SQL = f"""
WITH objects AS (
    SELECT {sql.ADDRESS_EXPR} AS src, body_id, content FROM object_bodies
    QUALIFY body_id = min(body_id) OVER (PARTITION BY src)),
served AS (
    SELECT request_id,
        CASE WHEN (byte_offset >= 0 AND byte_count >= 0) IS NOT TRUE THEN 'invalid' WHEN body_id IS NULL
            THEN 'not_found'
            WHEN content IS NULL THEN 'unreadable' ELSE 'ok' END AS status,
        least(byte_offset, octet_length(content)) AS skipped,
        CASE WHEN status = 'ok'
            THEN content[skipped + 1:skipped + least(byte_count, octet_length(content))] END AS bytes
    FROM requests LEFT JOIN objects USING (src) WHERE verb = 'copy_bytes')
SELECT request_id, status, octet_length(bytes) AS n_bytes, sha256(bytes) AS sha256 FROM served
"""


def diff_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the live store with its backup byte by byte to detect corruption that listing metadata misses."""
    return contents.diff_contents(
        *load_tables(spark, data_dir, "object_bodies", "inventory"),
        LIVE_REMOTE,
        BACKUP_REMOTE,
    )


CONTENT_DIFFERENCES_SQL = f"""
WITH {sql.FILE_PAIRS_CTE}, compared AS (
    SELECT bucket, path,
        CASE WHEN (s.body_id IS NOT NULL AND s.content IS NULL) OR (d.body_id IS NOT NULL AND d.content IS NULL)
            THEN '!'
            WHEN d.body_id IS NULL THEN '+' WHEN s.body_id IS NULL THEN '-' WHEN s.content <> d.content THEN '*'
            ELSE '=' END AS marker
    FROM (FROM object_bodies WHERE remote = 'work') s
    FULL JOIN (FROM object_bodies WHERE remote = 'vault') d USING (bucket, path))
SELECT bucket, path, c.marker,
    (c.marker = '*' AND s_size = d_size AND coalesce(s_hash = d_hash, true)) IS TRUE AS hidden
FROM compared c LEFT JOIN pairs USING (bucket, path)
"""


def check_contents(
    spark: SparkSession, data_dir: str, src: str = LIVE_REMOTE, dst: str = BACKUP_REMOTE
) -> DataFrame:
    """Compare two remotes byte by byte, write a combined report and return each bucket's status and counts."""
    return check_sides(
        contents.compare_contents(load(spark, data_dir, "object_bodies"), src, dst),
        Store.scratch(spark),
    )


CONTENT_VERDICTS_SQL = f"""
SELECT bucket, bool_and(marker = '=') AS success,
    if(success, 'OK', count(*) FILTER (marker <> '=') || ' differences found') AS status,
    count(*) FILTER (marker = '=') AS n_match, count(*) FILTER (marker = '-') AS n_missing_on_src,
    count(*) FILTER (marker = '+') AS n_missing_on_dst, count(*) FILTER (marker = '*') AS n_differ,
    count(*) FILTER (marker = '!') AS n_errors
FROM ({CONTENT_DIFFERENCES_SQL}) GROUP BY bucket
"""


def check_folder_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each request's directories byte by byte and return one report line per path with the request status."""
    store = Store.scratch(spark)
    tables = load_tables(spark, data_dir, "requests", "object_bodies")
    check_results = check_stored_contents(
        *tables, store, Reports(combined=True, match=True)
    )
    report_lines = join_lookup(
        store.load("content_reports").filter("report = 'combined'"),
        check_results,
        ["request_id"],
    )
    empty_checks = check_results.filter("n_match + n_differences = 0").selectExpr(
        "*", "'' as rel_path", "'none' as kind"
    )
    full_report = report_lines.unionByName(empty_checks, allowMissingColumns=True)
    return full_report.select(
        "request_id", "rel_path", "kind", "line", "success", "status"
    )


_SIDE_CONTENTS = """SELECT request_id, substr(address, length(rtrim({0}, '/')) + 2) AS rel_path, body_id, content
        FROM checks JOIN objects ON starts_with(address, rtrim({0}, '/') || '/')"""

CONTENT_REPORTS_SQL = f"""
WITH checks AS (FROM requests WHERE verb = 'check'),
objects AS (
    SELECT {sql.ADDRESS_EXPR} AS address, body_id, content FROM object_bodies
    QUALIFY body_id = min(body_id) OVER (PARTITION BY address)),
compared AS (
    SELECT request_id, rel_path,
        CASE WHEN (s.body_id IS NOT NULL AND s.content IS NULL) OR (d.body_id IS NOT NULL AND d.content IS NULL)
            THEN ['error', '!']
            WHEN d.body_id IS NULL THEN ['missing_on_dst', '+'] WHEN s.body_id IS NULL THEN ['missing_on_src', '-']
            WHEN s.content <> d.content THEN ['differ', '*'] ELSE ['match', '='] END AS finding
    FROM ({_SIDE_CONTENTS.format("src")}) s FULL JOIN ({_SIDE_CONTENTS.format("dst")}) d USING (request_id, rel_path)
    JOIN checks USING (request_id) WHERE s.body_id IS NOT NULL OR one_way IS NOT TRUE)
SELECT request_id, coalesce(rel_path, '') AS rel_path, coalesce(finding[1], 'none') AS kind,
    finding[2] || ' ' || rel_path AS line, n = 0 AS success, if(n = 0, 'OK', n || ' differences found') AS status
FROM (SELECT *, count(*) FILTER (finding[1] <> 'match') OVER (PARTITION BY request_id) AS n
    FROM checks LEFT JOIN compared USING (request_id))
"""


def copy_contents_in_parts(
    spark: SparkSession, data_dir: str, part_bytes: int = 1024
) -> DataFrame:
    """Run a multipart copy of each object body, then read back the merged objects and return their metadata."""
    run_folder = RunFolder(spark, "multipart")
    multipart_copy = MultipartCopy(
        f"{run_folder.location}/staging",
        f"{run_folder.location}/merged",
        part_bytes,
        remove=run_folder.remove,
    )
    bodies = load(spark, data_dir, "object_bodies").select(
        col("body_id").cast("string").alias("key"), "content"
    )
    return require_verified(
        multipart_copy.copy_contents(bodies, Store.scratch(spark))
    ).selectExpr(
        "bigint(key) as body_id",
        "size(names) as n_parts",
        "element_at(names, -1) as last_part_name",
        "size",
        "sha256",
    )


MERGED_OBJECTS_SQL = """
SELECT body_id, ((size + step - 1) // step)::INT AS n_parts,
    printf('part.%05d_%d-%d', n_parts, (n_parts - 1) * step, size) AS last_part_name, size, sha256(content) AS sha256
FROM (SELECT *, octet_length(content) AS size, greatest(1024, (size + 9999) // 10000) AS step FROM object_bodies)
WHERE size > 0
"""
