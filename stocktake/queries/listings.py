"""Queries that list, sort and look up inventory entries."""

from pyspark.sql import DataFrame, SparkSession

from stocktake.functions.basics import once
from stocktake.functions.paths import parse_address
from stocktake.functions.times import parse_time, time_status
from stocktake.operators import listing
from stocktake.queries import sql_fragments as sql
from stocktake.sources import wire
from stocktake.sources.file_lists import filter_lines_by_verb
from stocktake.sources.tables import load, load_tables
from stocktake.storage.store import Store
from stocktake.workflows import listings


def list_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries matching each ``ls`` request's directory, depth, type and glob, in the requested order."""
    return listing.run_listing_requests(
        *load_tables(spark, data_dir, "requests", "inventory")
    )


LISTED_ENTRIES_SQL = rf"""
WITH {sql.ENTRIES_CTE}, below AS (
    SELECT *, substr(address, length(rtrim(src, '/')) + 2) AS rel_path, len(string_split(rel_path, '/'))::INT AS depth
    FROM (FROM requests WHERE verb = 'ls') JOIN entries ON starts_with(address, rtrim(src, '/') || '/'))
SELECT request_id, entry_id, rel_path, depth, is_dir,
    row_number() OVER (PARTITION BY request_id ORDER BY if(list_order = 'reverse', -entry_id, entry_id)) AS position
FROM below
WHERE (max_depth < 0 OR depth = 1 OR depth <= max_depth)
    AND CASE listing_option WHEN 'files-only' THEN NOT is_dir WHEN 'dirs-only' THEN is_dir ELSE true END
    AND (path_glob IS NULL
        OR bucket || '/' || path GLOB regexp_replace(replace(path_glob, '\', '\\'), '\[([^\]]*)$', '[[]\1'))
"""


def stat_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each address in a ``stat`` request as a file, a directory or missing."""
    requests, lines, inventory = load_tables(
        spark, data_dir, "requests", "request_lines", "inventory"
    )
    return listing.stat(filter_lines_by_verb(requests, lines, "stat"), inventory)


PATH_KINDS_SQL = f"""
WITH {sql.FILES_CTE}, {sql.DIRS_CTE}, looked_up AS (
    SELECT *, CASE WHEN address IS NOT NULL THEN 'file'
        WHEN rtrim(line, '/') IN (SELECT remote || ':' || bucket || if(depth = 0, '', '/' || dir_path) FROM dirs)
        THEN 'dir' ELSE 'missing' END AS kind
    FROM requests JOIN request_lines USING (request_id) LEFT JOIN files ON address = rtrim(line, '/')
    WHERE verb = 'stat')
SELECT request_id, line_no, kind <> 'missing' AS found, kind, size, mime_type, mod_time FROM looked_up
"""


def list_remotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every remote in the config or inventory, with its S3 compatibility and its bucket and entry counts."""
    return listing.summarize_remotes(
        *load_tables(spark, data_dir, "remotes", "inventory")
    )


REMOTE_OVERVIEW_SQL = """
SELECT remote, remote || ':' AS top, backend IS NOT NULL AS configured, backend,
    coalesce(backend IN ('s3', 'b2'), false) AS is_s3, count(DISTINCT bucket) AS n_buckets, count(entry_id) AS n_entries
FROM remotes FULL JOIN inventory USING (remote) GROUP BY ALL
"""


def dedupe_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicates from the inventory, keeping all entries with conflicting metadata."""
    return listings.deduplicate_inventory(
        load(spark, data_dir, "inventory"), Store.scratch(spark)
    )


DISTINCT_ENTRIES_SQL = f"""
WITH {sql.ENTRIES_CTE}
SELECT entry_id, remote, bucket, path, name, size, mime_type, mod_time, is_dir, hash, n_copies FROM entries
"""


def listing_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find paths listed more than once, distinguishing exact duplicates from conflicts."""
    return listing.find_duplicate_paths(load(spark, data_dir, "inventory"))


REPEATED_PATHS_SQL = """
SELECT remote, bucket, path,
    CASE WHEN count(DISTINCT is_dir) = 2 THEN 'file_and_dir'
        WHEN count(DISTINCT (name, size, mime_type, mod_time)) > 1 THEN 'conflict' ELSE 'repeat' END AS kind,
    count(*) AS n_entries, count(DISTINCT (name, size, mime_type, mod_time, is_dir)) AS n_versions,
    min(size) AS min_size, max(size) AS max_size, min(entry_id) AS first_entry_id
FROM inventory GROUP BY remote, bucket, path HAVING count(*) > 1
"""


def shuffle_listing(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """Assign each bucket's entries a reproducible random order to spread workers across its directories."""
    return listing.assign_random_order(load(spark, data_dir, "inventory"), seed)


def export_listing_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every entry as a JSON line and return each line with its deserialized fields."""
    exported = listings.export_listing(
        load(spark, data_dir, "inventory"), Store.scratch(spark)
    )
    return exported.select(
        "entry_id", "wire", once(wire.deserialize_entry("wire")).alias("entry")
    ).select("entry_id", "wire", "entry.*")


def parse_mod_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each entry's ``mod_time`` as a timestamp, flagging empty, invalid, placeholder and timezone-naive values."""
    inventory = load(spark, data_dir, "inventory")
    return inventory.select(
        "entry_id",
        time_status("mod_time").alias("status"),
        parse_time("mod_time").alias("mod_ts"),
    )


MOD_TIMES_SQL = f"""
WITH read AS (
    SELECT *, regexp_full_match(mod_time, '{sql.ISO_TIME_PATTERN}') AS zoneless, mod_time || if(zoneless, 'Z', '') AS zoned
    FROM inventory)
SELECT entry_id,
    CASE WHEN mod_time = '' THEN 'empty'
        WHEN NOT regexp_full_match(zoned, '{sql.ISO_TIME_PATTERN}{sql.TIMEZONE_PATTERN}') OR try_cast(left(zoned, 10) AS DATE) IS NULL
            OR zoned LIKE '0000%' THEN 'invalid'
        WHEN mod_time LIKE '0001%' THEN 'zero_time' WHEN zoneless THEN 'no_zone' ELSE 'ok' END AS status,
    {sql.parse_zoned_timestamp("zoned")} AS mod_ts
FROM read
"""


def parse_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each request line into its location type, remote, parent directories and name."""
    return (
        load(spark, data_dir, "request_lines")
        .withColumns(parse_address("line"))
        .drop("line")
    )


ADDRESS_PARTS_SQL = r"""
WITH split AS (
    SELECT *,
        CASE WHEN regexp_matches(line, '^[A-Za-z]:') THEN 'drive' WHEN line LIKE ':%:%' THEN 'inline'
            WHEN instr(line, ':') > 1 THEN 'remote' ELSE 'local' END AS kind,
        CASE kind WHEN 'local' THEN '' WHEN 'inline' THEN ':' || split_part(line, ':', 2)
            ELSE split_part(line, ':', 1) END AS remote,
        if(kind = 'local', line, substr(line, length(remote) + 2)) AS rest
    FROM request_lines),
segmented AS (
    SELECT *, [s FOR s IN string_split(if(kind = 'drive', replace(rest, '\', '/'), rest), '/') IF s NOT IN ('',
        '.')] AS parts
    FROM split)
SELECT request_id, line_no, kind, remote, array_pop_back(parts) AS parents, parts[-1] AS name FROM segmented
"""
