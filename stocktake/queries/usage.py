"""Queries that report storage usage."""

from pyspark.sql import DataFrame, SparkSession

from stocktake.operators import usage
from stocktake.queries import sql_fragments as sql
from stocktake.sources.tables import load


def _format_size_sql(size: str) -> str:
    exponent = f"len([p FOR p IN range(1, 7) IF {size} >= 1::BIGINT << (10 * p)])"
    return f"""[printf(if({size} % (1::BIGINT << (10 * n)) = 0, '%.0f', '%.1f'), {size} / pow(1024, n))
        || nullif('BKMGTP'[n + 1], '') FOR n IN [{exponent}]][1]"""


def bucket_size_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bucket's file count and its total and mean file size, in bytes and human-readable form."""
    return usage.summarize_bucket_sizes(load(spark, data_dir, "inventory"))


BUCKET_SIZES_SQL = f"""
WITH {sql.FILES_CTE}, totals AS (
    SELECT remote, bucket, count(*) AS n_files, sum(greatest(size, 0))::BIGINT AS total_bytes,
        total_bytes // n_files AS mean_bytes
    FROM files GROUP BY remote, bucket),
drafts AS (SELECT *, {_format_size_sql("total_bytes")} AS total, {_format_size_sql("mean_bytes")} AS mean FROM totals),
shown AS (
    SELECT *, ({sql.parse_size_bytes("total")})::BIGINT AS total_shown, ({sql.parse_size_bytes("mean")})::BIGINT AS mean_shown
    FROM drafts)
SELECT remote, bucket, n_files, total_bytes, mean_bytes,
    {_format_size_sql("total_shown")} AS total_text, {_format_size_sql("mean_shown")} AS mean_text
FROM shown
"""


def storage_by_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each remote's storage usage by file extension."""
    return usage.storage_by_suffix(load(spark, data_dir, "inventory"))


STORAGE_BY_SUFFIX_SQL = f"""
WITH {sql.FILES_CTE}
SELECT *, total_bytes / nullif(sum(total_bytes) OVER (PARTITION BY remote), 0) AS byte_share FROM (
    SELECT remote, suffix, count(*) AS n_files, sum(greatest(size, 0))::BIGINT AS total_bytes
    FROM (SELECT *, {sql.suffix("name")} AS suffix FROM files) GROUP BY ALL)
"""


def duplicate_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate files on each remote by size and hash, and report the wasted bytes."""
    return usage.find_duplicate_contents(load(spark, data_dir, "inventory"))


DUPLICATE_CONTENTS_SQL = f"""
WITH {sql.FILES_CTE}
SELECT remote, size, hash, count(*) AS n_files, count(DISTINCT bucket) AS n_buckets,
    size * (count(*) - 1) AS wasted_bytes,
    arg_min(address, entry_id) AS first_address
FROM files WHERE size > 0 AND hash IS NOT NULL GROUP BY remote, size, hash HAVING count(*) > 1
"""


def size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate file size quantiles per remote and media type, for choosing chunk sizes."""
    return usage.size_quantiles(load(spark, data_dir, "inventory"))


def distinct_contents_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of file contents for each remote and for the union of each pair of remotes."""
    return usage.estimate_distinct_contents(load(spark, data_dir, "inventory"))
