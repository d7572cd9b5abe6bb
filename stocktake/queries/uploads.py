"""Queries that resume, audit and complete multipart uploads."""

from pyspark.sql import DataFrame, SparkSession

from stocktake.plans import direct_uploads, staged_uploads
from stocktake.queries import AS_OF
from stocktake.queries import sql_fragments as sql
from stocktake.sources.tables import load, load_tables, load_stream
from stocktake.storage.store import Store
from stocktake.streaming.completions import UploadCompletionMonitor
from stocktake.streaming.uploads import FinishedPartsTracker
from stocktake.workflows import uploads

_LAYOUTS_CTE = """layouts AS (
    SELECT *, greatest(chunk_size, (size + 9999) // 10000) AS step, ((size + step - 1) // step)::INT AS total_parts
    FROM uploads WHERE size > 0 AND chunk_size > 0),
expected AS (
    SELECT *, (range_start // step + 1)::INT AS part_number, least(range_start + step, size) AS range_end
    FROM (SELECT * EXCLUDE (state_json), unnest(range(0, size, step)) AS range_start FROM layouts))"""

_PART_NAME_PATTERN = r"'^part\.(\d{1,18})_(\d{1,18})-(\d{1,18})$'"

_STAGED_PARTS_CTE = f"""found AS (
    SELECT upload_id, try_cast(regexp_extract(name, {_PART_NAME_PATTERN}, 1) AS BIGINT) AS part_number,
        arg_max(name, (written_at, name)) AS latest_name, min(written_at) AS finished_at
    FROM staged_chunks WHERE part_number IS NOT NULL GROUP BY ALL)"""

_SAVED_PARTS_CTE = f"""states AS (SELECT *, CASE WHEN json_valid(state_json) THEN state_json END AS state FROM uploads),
pieces AS (
    SELECT upload_id, place,
        coalesce({sql.json_integer("piece", "PartNumber")}, {sql.json_integer("piece", "part_number")}) AS part_number,
        replace(coalesce(nullif({sql.json_text("piece", "ETag")}, ''), {sql.json_text("piece", "etag")}), '"',
            '') AS etag
    FROM (SELECT upload_id, unnest(saved) AS piece, generate_subscripts(saved, 1) AS place FROM (
        SELECT upload_id, CASE upload_mode WHEN 'staged' THEN json_extract(state, '$.finished[*]')
            WHEN 'direct' THEN json_extract(state, '$.finished_parts[*]') END AS saved FROM states)))"""

_DIRECT_UPLOADS_CTE = f"""{_SAVED_PARTS_CTE}, direct AS (
    SELECT *, {sql.json_integer("state", "upload_info.file_size")} AS saved_size,
        {sql.json_integer("state", "upload_info.chunk_size")} AS saved_chunk,
        coalesce((SELECT list(DISTINCT part_number) FROM pieces p WHERE p.upload_id = s.upload_id), []) AS numbers
    FROM states s WHERE upload_mode = 'direct')"""


def upload_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each upload's remote, bucket and object key, and choose its transfer method."""
    return direct_uploads.assign_routes(
        *load_tables(spark, data_dir, "uploads", "remotes")
    )


UPLOAD_ROUTES_SQL = f"""
WITH split AS (
    SELECT *, [s FOR s IN [{sql.TRIMMED_LINE}
        FOR line IN string_split(substr(dst, instr(dst, ':') + 1), '/')] IF s <> ''] AS parts
    FROM uploads),
places AS (
    SELECT upload_id, split_part(dst, ':', 1) AS remote, parts[1] AS bucket,
        array_to_string(parts[2:], '/') AS object_key
    FROM split WHERE contains(dst, ':') AND len(parts) >= 2)
SELECT upload_id, remote, bucket, object_key, (backend IN ('s3', 'b2')) IS TRUE AS is_s3,
    if(is_s3 AND size < 1073741824, 's3_direct', 'generic') AS route, is_s3 AND size >= 5242880 AS multipart
FROM uploads LEFT JOIN places USING (upload_id) LEFT JOIN remotes USING (remote)
"""


def upload_info_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each staged upload's part layout and record the metadata needed to resume it."""
    layouts_df = uploads.record_layouts(
        load(spark, data_dir, "uploads"), Store.scratch(spark)
    )
    return layouts_df.select(
        "upload_id", "status", "part_bytes", "last_part", "info_path", "layout_hash"
    )


LAYOUT_RECORDS_SQL = f"""
WITH {_LAYOUTS_CTE}, records AS (
    SELECT upload_id, least(step, size) AS part_bytes, total_parts AS last_part, dst || '-parts/info.json' AS info_path,
        md5(src || src_modtime || size || part_bytes) AS layout_hash
    FROM layouts WHERE part_bytes >= 5242880)
SELECT upload_id, CASE WHEN size <= 0 THEN 'no_parts' WHEN chunk_size <= 0 THEN 'bad_chunk_size'
    WHEN part_bytes IS NULL THEN 'part_too_small' ELSE 'ok' END AS status, part_bytes, last_part, info_path, layout_hash
FROM uploads LEFT JOIN records USING (upload_id) WHERE upload_mode = 'staged'
"""


def staged_upload_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parts of each staged upload that have not been staged yet."""
    return uploads.resume_staged(
        *load_tables(spark, data_dir, "uploads", "staged_chunks"), Store.scratch(spark)
    )


PARTS_TO_STAGE_SQL = f"""
WITH {_LAYOUTS_CTE}, {_STAGED_PARTS_CTE}
SELECT upload_id, part_number, range_start, range_end,
    'bytes=' || range_start || '-' || (range_end - 1) AS range_header,
    printf('%s-parts/part.%05d_%d-%d', dst, part_number, range_start, range_end) AS part_path
FROM expected ANTI JOIN found USING (upload_id, part_number)
WHERE upload_mode = 'staged' AND least(step, size) >= 5242880
"""


def staged_upload_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged upload's finished and remaining part ranges, and whether it has exactly the expected parts."""
    return staged_uploads.summarize_staging_status(
        *load_tables(spark, data_dir, "uploads", "staged_chunks")
    )


STAGING_STATUS_SQL = f"""
WITH {_LAYOUTS_CTE}, {_STAGED_PARTS_CTE}, numbers AS (
    SELECT upload_id, part_number, step IS NOT NULL AS is_expected, latest_name IS NOT NULL AS is_found,
        part_number - row_number() OVER (PARTITION BY upload_id, is_found ORDER BY part_number) AS island
    FROM expected FULL JOIN found USING (upload_id, part_number)),
runs AS (
    SELECT upload_id, is_found, count(*) FILTER (is_expected) AS n_expected, count(*) - n_expected AS n_other,
        min(part_number) AS low, low || if(count(*) > 1, '-' || max(part_number), '') AS run
    FROM numbers GROUP BY upload_id, is_found, island)
SELECT upload_id, total_parts, sum(if(is_found, n_expected, 0))::BIGINT AS n_finished,
    sum(n_other)::BIGINT AS n_surplus,
    coalesce(list(run ORDER BY low) FILTER (is_found), []) AS finished_runs,
    coalesce(list(run ORDER BY low) FILTER (NOT is_found), []) AS remaining_runs,
    bool_and(is_found AND n_other = 0) AS complete
FROM layouts JOIN runs USING (upload_id) WHERE upload_mode = 'staged' GROUP BY upload_id, total_parts
"""


def part_name_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each staged part's name and size against its upload's layout before merging."""
    return staged_uploads.audit_part_names(
        *load_tables(spark, data_dir, "uploads", "staged_chunks")
    )


PART_AUDIT_SQL = f"""
WITH {_LAYOUTS_CTE}, {sql.STAGING_OBJECTS_CTE}, named AS (
    SELECT upload_id, name, try_cast(regexp_extract(name, {_PART_NAME_PATTERN}, 1) AS BIGINT) AS part_number,
        try_cast(regexp_extract(name, {_PART_NAME_PATTERN}, 2) AS BIGINT) AS range_start,
        try_cast(regexp_extract(name, {_PART_NAME_PATTERN}, 3) AS BIGINT) AS range_end, size AS stored_size
    FROM objects WHERE starts_with(name, 'part.'))
SELECT n.*, CASE WHEN n.part_number IS NULL THEN 'malformed' WHEN step IS NULL THEN 'surplus'
    WHEN n.range_start <> e.range_start OR n.range_end <> e.range_end THEN 'wrong_range'
    WHEN stored_size <> n.range_end - n.range_start THEN 'wrong_size' ELSE 'ok' END AS verdict
FROM named n LEFT JOIN expected e USING (upload_id, part_number)
"""


def staged_upload_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parts left to merge for each fully staged upload, resuming from its saved state if valid."""
    return uploads.plan_staged_merges(
        *load_tables(spark, data_dir, "uploads", "staged_chunks"), Store.scratch(spark)
    )


PARTS_TO_MERGE_SQL = f"""
WITH {_LAYOUTS_CTE}, {_STAGED_PARTS_CTE}, {_SAVED_PARTS_CTE},
ready AS (
    FROM expected LEFT JOIN found USING (upload_id, part_number) WHERE upload_mode = 'staged'
    QUALIFY count(latest_name) OVER (PARTITION BY upload_id) = total_parts),
planned AS (
    SELECT upload_id, place, {sql.json_integer("entry", "part_number")} AS part_number,
        {sql.json_text("entry", "s3_key")} AS key
    FROM (SELECT upload_id, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place
        FROM (SELECT upload_id, json_extract(state, '$.all[*]') AS entries FROM states))),
usable AS (
    SELECT upload_id, json_extract_string(state, '$.dst_key') AS dst_key FROM states SEMI JOIN ready USING (upload_id)
    WHERE list_count(json_extract_string(state,
        ['merge_path', 'bucket', 'dst_key', 'upload_id', 'finished', 'all'])) = 6
        AND upload_id NOT IN (SELECT upload_id FROM planned WHERE part_number IS NULL OR key IS NULL))
SELECT upload_id, part_number::INT AS part_number, arg_min(key, place) AS s3_key, dst_key, true AS resumed
FROM usable JOIN planned USING (upload_id) ANTI JOIN pieces USING (upload_id, part_number) GROUP BY ALL
UNION ALL
SELECT upload_id, part_number::INT, substr(dst, instr(dst, '/') + 1) || '-parts/' || latest_name,
    substr(dst, instr(dst, '/') + 1), false
FROM ready ANTI JOIN usable USING (upload_id)
"""


def merge_verify_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge the staging objects of uploads whose merged file matches the source size, and return each outcome."""
    return uploads.clean_up_merged(
        *load_tables(spark, data_dir, "uploads", "staged_chunks", "inventory"),
        Store.scratch(spark),
    )


MERGE_CHECKS_SQL = f"""
WITH {sql.FILES_CTE}, {sql.STAGING_OBJECTS_CTE}
SELECT u.upload_id,
    CASE WHEN f.size IS NULL THEN 'dst_missing' WHEN f.size <> u.size THEN 'size_mismatch' ELSE 'purged' END AS outcome,
    f.size AS dst_size, count(o.name) AS purged_objects, coalesce(sum(o.size), 0)::BIGINT AS freed_bytes
FROM uploads u LEFT JOIN files f ON address = dst LEFT JOIN objects o ON o.upload_id = u.upload_id AND f.size = u.size
WHERE upload_mode = 'staged' GROUP BY ALL
"""


def abandoned_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stalled uploads that have staging objects taking up space but no destination file."""
    return staged_uploads.find_abandoned_uploads(
        *load_tables(spark, data_dir, "uploads", "staged_chunks", "inventory"), AS_OF
    )


ABANDONED_UPLOADS_SQL = f"""
WITH {sql.FILES_CTE}, {sql.STAGING_OBJECTS_CTE}
SELECT upload_id, dst, count(*) AS n_objects, sum(o.size)::BIGINT AS staged_bytes, max(written_at) AS last_written_at,
    ((epoch_us({sql.AS_OF}) - epoch_us(last_written_at)) // 86400000000)::INT AS idle_days
FROM uploads JOIN objects o USING (upload_id) WHERE dst NOT IN (SELECT address FROM files)
GROUP BY upload_id, dst HAVING last_written_at < {sql.AS_OF} - INTERVAL 24 HOURS
"""


def stream_finished_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staging log and emit each finished part once, with a running count per upload."""
    return FinishedPartsTracker(Store.scratch(spark)).run(
        load_stream(spark, data_dir, "staged_chunks")
    )


FINISHED_PARTS_SQL = f"""
WITH {_STAGED_PARTS_CTE}
SELECT upload_id, part_number, finished_at,
    row_number() OVER (PARTITION BY upload_id ORDER BY finished_at, part_number) AS n_done
FROM found
"""


def stream_upload_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staging log and emit each upload once all its parts are written, flagging surplus parts."""
    monitor = UploadCompletionMonitor(
        Store.scratch(spark), load(spark, data_dir, "uploads")
    )
    return monitor.run(load_stream(spark, data_dir, "staged_chunks"))


COMPLETED_UPLOADS_SQL = f"""
WITH {_LAYOUTS_CTE}, {_STAGED_PARTS_CTE}, parts AS (
    SELECT upload_id, total_parts, part_number, finished_at, part_number BETWEEN 1 AND total_parts AS is_expected
    FROM layouts JOIN found USING (upload_id) WHERE upload_mode = 'staged')
SELECT upload_id, total_parts, max(finished_at) FILTER (is_expected) AS completed_at,
    (arg_max(part_number, (finished_at, part_number)) FILTER (is_expected))::INT AS closing_part,
    count(*) FILTER (NOT is_expected) AS n_surplus, n_surplus = 0 AS ready
FROM parts GROUP BY upload_id, total_parts HAVING count(*) FILTER (is_expected) = total_parts
"""


def direct_upload_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan each direct upload's next run: whether it resumes, which parts it sends and its outcome."""
    plan_df = uploads.resume_direct(
        load(spark, data_dir, "uploads"), Store.scratch(spark)
    )
    return plan_df.select(
        "upload_id",
        "outcome",
        "total_parts",
        "fingerprint",
        "restarted",
        "finished_before",
        "next_parts",
    )


NEXT_RUNS_SQL = f"""
WITH {_DIRECT_UPLOADS_CTE}, counted AS (
    SELECT *, (size + chunk_size - 1) // chunk_size AS total_parts,
        (saved_size = size AND saved_chunk = chunk_size) IS TRUE AS holds
    FROM direct WHERE least(size, chunk_size) >= 5242880),
unfinished AS (
    SELECT *, [n::INT FOR n IN range(1, total_parts + 1) IF NOT (holds AND list_contains(numbers, n))] AS open
    FROM counted),
runs AS (
    SELECT upload_id, total_parts, sha256(concat(size, chunk_size, total_parts)) AS fingerprint,
        state_json IS NOT NULL AND NOT holds AS restarted, total_parts - len(open) AS finished_before,
        open[:greatest(coalesce(max_chunks, total_parts), 0)] AS next_parts
    FROM unfinished)
SELECT upload_id,
    CASE WHEN size < 5242880 THEN 'UPLOADED_FRESH' WHEN chunk_size < 5242880 THEN 'REJECTED'
        WHEN finished_before = total_parts THEN 'ALREADY_DONE'
        WHEN finished_before + len(next_parts) < total_parts THEN 'SUSPENDED'
        WHEN finished_before = 0 THEN 'UPLOADED_FRESH' ELSE 'UPLOADED_RESUME' END AS outcome,
    total_parts, fingerprint, restarted, finished_before, next_parts
FROM direct LEFT JOIN runs USING (upload_id)
"""


def direct_upload_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each direct upload's progress from its saved state."""
    return direct_uploads.progress(load(spark, data_dir, "uploads"))


UPLOAD_PROGRESS_SQL = f"""
WITH {_DIRECT_UPLOADS_CTE}, counted AS (
    SELECT *, len([n FOR n IN numbers IF n BETWEEN 1 AND total_parts]) AS n_finished FROM (
        SELECT *, (saved_size + saved_chunk - 1) // saved_chunk AS total_parts FROM direct
        WHERE saved_size > 0 AND saved_chunk > 0))
SELECT upload_id, total_parts, n_finished, n_finished = total_parts AS is_done,
    if(is_done, saved_size, n_finished * saved_chunk) AS finished_bytes, saved_size - finished_bytes AS remaining_bytes,
    printf('%.2f%%', round_even(10000 * n_finished / total_parts, 0) / 100) AS completed
FROM counted
"""


def completion_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each upload's saved parts as the normalized, ordered manifest needed to complete a multipart upload."""
    return uploads.write_completion_manifests(
        load(spark, data_dir, "uploads"), Store.scratch(spark)
    )


COMPLETION_MANIFEST_SQL = f"""
WITH {_SAVED_PARTS_CTE}
SELECT upload_id, (row_number() OVER (PARTITION BY upload_id ORDER BY part_number, place))::INT AS position,
    part_number::INT AS part_number, etag
FROM pieces WHERE part_number IS NOT NULL AND etag IS NOT NULL
"""
