"""Queries for requests that select individual files by name."""

from pyspark.sql import DataFrame, SparkSession

from stocktake.operators import grouping
from stocktake.plans import selections as plans
from stocktake.queries import sql_fragments as sql
from stocktake.sources.file_lists import filter_lines_by_verb, trim_names
from stocktake.sources.tables import load_tables
from stocktake.storage.store import Store
from stocktake.workflows import copy_lists, selections

_COPY_NAMES_CTE = sql.build_grouped_cte(
    f"""
    SELECT *, bool_or(contains(path, ':')) OVER (PARTITION BY scope) AS rejected FROM (
        SELECT request_id AS scope, '' AS top, {sql.TRIMMED_LINE} AS path, src, dst, max_workers,
            min(line_no) AS line_no
        FROM requests JOIN request_lines USING (request_id) WHERE verb = 'copy_files' AND path <> '' GROUP BY ALL)"""
)


def copy_selected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the folder group and planned action for every file listed in a copy request."""
    tables = load_tables(spark, data_dir, "requests", "request_lines", "inventory")
    return selections.copy_selected(*tables, Store.scratch(spark))


SELECTED_COPIES_SQL = f"""
WITH {sql.FILES_CTE}, {_COPY_NAMES_CTE}
SELECT scope AS request_id, g.path AS name, if(rejected, NULL, group_prefix) AS group_prefix,
    CASE WHEN rejected THEN 'rejected' WHEN s.size IS NULL THEN 'missing'
        ELSE MAP {{'!': 'error', '+': 'copy', '*': 'update', '=': 'skip'}}[{sql.marker()}] END AS action,
    if(rejected, NULL, s.size) AS size
FROM grouped g LEFT JOIN files s ON s.address = rtrim(src, '/') || '/' || g.path
LEFT JOIN files d ON d.address = rtrim(dst, '/') || '/' || g.path
"""


def copy_group_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a text file list for each folder group of the copy requests, then read the lines back."""
    store = Store.scratch(spark)
    selections.copy_selected(
        *load_tables(spark, data_dir, "requests", "request_lines", "inventory"), store
    )
    lines_df = copy_lists.read_copy_lists(selections.write_group_lists(store))
    return lines_df.selectExpr("request_id", "group_prefix", "rel_name as line")


GROUP_LISTS_SQL = f"""
WITH {_COPY_NAMES_CTE}
SELECT scope AS request_id, group_prefix, if(group_prefix = '', path, substr(path, length(group_prefix) + 2)) AS line
FROM grouped WHERE NOT rejected AND line <> '' AND NOT contains(line, chr(10)) AND NOT contains(line, chr(13))
"""


def write_copy_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each copy request as one file list per folder group, then read the lines back."""
    requests_df, lines_df = load_tables(spark, data_dir, "requests", "request_lines")
    return copy_lists.read_copy_lists(
        copy_lists.export_copy_lists(requests_df, lines_df, Store.scratch(spark))
    ).select(
        "request_id",
        "group_prefix",
        "rel_name",
        "src_folder",
        "dst_folder",
        "list_file",
        "list_bytes",
    )


EXPORTED_COPY_NAMES_SQL = rf"""
WITH {_COPY_NAMES_CTE}, named AS (
    SELECT *, if(group_prefix = '', path, substr(path, length(group_prefix) + 2)) AS rel_name,
        if(group_prefix = '', '', '/' || group_prefix) AS below
    FROM grouped WHERE NOT rejected AND src IS NOT NULL AND dst IS NOT NULL
    QUALIFY NOT bool_or(regexp_matches(path, '[\r\n]|/$')) OVER (PARTITION BY scope))
SELECT scope AS request_id, group_prefix, rel_name, rtrim(src, '/') || below AS src_folder,
    rtrim(dst, '/') || below AS dst_folder,
    (sum(strlen(rel_name) + 1) OVER (PARTITION BY scope, group_prefix) - 1)::BIGINT AS list_bytes
FROM named
"""


def partition_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule each copy request's folder groups into waves of at most ``max_workers`` groups."""
    requests_df, lines_df = load_tables(spark, data_dir, "requests", "request_lines")
    return grouping.schedule_waves(
        plans.parse_copy_lists(requests_df, lines_df).filter("not rejected"),
        requests_df,
    )


GROUP_WAVES_SQL = f"""
WITH {_COPY_NAMES_CTE},
mentions AS (SELECT scope, folder, min(line_no) AS first_line FROM steps JOIN members USING (scope, path) GROUP BY ALL),
sizes AS (SELECT scope, group_prefix, max_workers, count(*) AS n_names FROM grouped WHERE NOT rejected GROUP BY ALL),
routes AS (
    SELECT sizes.*, list(first_line ORDER BY length(folder)) AS route FROM sizes JOIN mentions USING (scope)
    WHERE folder = '' OR starts_with(group_prefix || '/', folder || '/') GROUP BY ALL)
SELECT scope AS request_id, group_prefix, n_names,
    (row_number() OVER (PARTITION BY scope ORDER BY route))::INT AS position,
    if(max_workers IS NULL, 1, ceil(position / greatest(max_workers, 1)))::INT AS wave
FROM routes
"""


def size_selected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total and per-file sizes of the files listed in each size request."""
    tables = load_tables(spark, data_dir, "requests", "request_lines", "inventory")
    return selections.size_selected(*tables, Store.scratch(spark))


SELECTED_SIZES_SQL = f"""
WITH {sql.FILES_CTE}, names AS (
    SELECT DISTINCT request_id, src, nullif({sql.TRIMMED_LINE}, '') AS wanted
    FROM requests LEFT JOIN request_lines USING (request_id) WHERE verb = 'size_files')
SELECT request_id, count(size) AS n_files, coalesce(sum(size), 0)::BIGINT AS total_size,
    count(*) FILTER (size = 0) AS n_zero,
    coalesce(list({{'name': wanted, 'size': size}} ORDER BY wanted) FILTER (size IS NOT NULL), []) AS file_sizes
FROM names LEFT JOIN files ON address = rtrim(src, '/') || '/' || wanted GROUP BY request_id
"""


def transfer_single_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the action for each single-file copy or move to an explicit destination path."""
    plan_df = plans.plan_single_transfers(
        *load_tables(spark, data_dir, "requests", "inventory")
    )
    return Store.scratch(spark).save("single_transfers", plan_df)


SINGLE_TRANSFERS_SQL = f"""
WITH {sql.FILES_CTE}, asked AS (
    SELECT *, (src LIKE '%/%' AND src NOT LIKE '%/' AND dst LIKE '%/%' AND dst NOT LIKE '%/') IS TRUE AS valid
    FROM requests WHERE verb IN ('copy_to', 'move_to'))
SELECT request_id,
    CASE WHEN NOT valid THEN 'invalid' WHEN s.size IS NULL THEN 'missing'
        ELSE MAP {{'!': 'error', '+': 'create', '*': 'replace', '=': 'skip'}}[{sql.marker()}] END AS action,
    if(valid, {sql.parent("dst")}, NULL) AS dst_parent, if(valid, string_split(dst, '/')[-1], NULL) AS dst_name,
    if(valid, s.size, NULL) AS size,
    verb = 'move_to' AND action IN ('create', 'replace', 'skip') AND src <> dst AS removes_source
FROM asked LEFT JOIN files s ON s.address = src LEFT JOIN files d ON d.address = dst
"""


def common_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the paths in each copy or size request, relative to their longest common directory prefix."""
    lines_df = filter_lines_by_verb(
        *load_tables(spark, data_dir, "requests", "request_lines"),
        "copy_files",
        "size_files",
    )
    return grouping.strip_common_prefix(trim_names(lines_df))


COMMON_PREFIXES_SQL = f"""
WITH names AS (
    SELECT request_id, line_no, {sql.TRIMMED_LINE} AS name, count(*) OVER (PARTITION BY request_id) AS n_names
    FROM requests JOIN request_lines USING (request_id) WHERE verb IN ('copy_files', 'size_files') AND name <> ''),
shared AS (
    SELECT request_id, folder FROM (SELECT *, unnest({sql.path_prefixes("name")}) AS folder FROM names)
    GROUP BY request_id, folder, n_names HAVING count(*) = n_names)
SELECT request_id, line_no, coalesce(longest, '') AS common_dir,
    coalesce(substr(name, length(longest) + 2), name) AS rel_name
FROM names LEFT JOIN (SELECT request_id, max(folder) AS longest FROM shared GROUP BY ALL) USING (request_id)
"""


def group_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each delete request's object keys by remote and bucket."""
    return selections.group_for_bulk_delete(
        *load_tables(spark, data_dir, "requests", "request_lines"), Store.scratch(spark)
    )


_DELETE_KEYS_CTE = """split AS (
    SELECT *, [s FOR s IN string_split(substr(line, instr(line, ':') + 1), '/') IF s NOT IN ('', '.')] AS parts
    FROM requests JOIN request_lines USING (request_id) WHERE verb = 'delete_files' AND line NOT LIKE '%/'),
keyed AS (
    SELECT request_id, line_no, regexp_extract(line, '^([^:]*):', 1) || ':' || parts[1] AS bucket_root,
        array_to_string(parts[2:], '/') AS object_key
    FROM split WHERE len(parts) >= 2)"""

KEYS_PER_BUCKET_SQL = f"""
WITH {_DELETE_KEYS_CTE}
SELECT request_id, bucket_root, count(*) AS n_keys, list(object_key ORDER BY line_no) AS object_keys FROM keyed
GROUP BY ALL
"""


def bulk_delete_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch each delete request's object keys by bucket, up to the bulk delete limit of 1000 keys per batch."""
    requests_df, lines_df = load_tables(spark, data_dir, "requests", "request_lines")
    return selections.group_for_bulk_delete(
        requests_df, lines_df, Store.scratch(spark), batch_size=1000
    )


BULK_DELETE_BATCHES_SQL = f"""
WITH {_DELETE_KEYS_CTE}
SELECT request_id, bucket_root, batch, count(*) AS n_keys, list(object_key ORDER BY line_no) AS object_keys
FROM (SELECT *, (row_number() OVER (PARTITION BY request_id, bucket_root ORDER BY line_no) + 999) // 1000 AS batch
    FROM keyed)
GROUP BY ALL
"""
