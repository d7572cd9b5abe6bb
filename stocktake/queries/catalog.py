"""Queries that load, read and audit the file catalog."""

from pyspark.sql import DataFrame, SparkSession

from stocktake.functions.suffixes import file_suffix
from stocktake.operators import grouping, scans
from stocktake.queries import sql_fragments as sql
from stocktake.sources.tables import load, load_tables, load_stream
from stocktake.storage.catalog import FileCatalog, RootRegistry
from stocktake.storage.database import FILE_COLUMNS, CatalogDatabase, create_scratch_url
from stocktake.storage.store import Store
from stocktake.streaming.listings import CatalogLoader

# Spark redacts config keys containing "secret" from its logs.
DATABASE_URL_SETTING = "spark.stocktake.database.secretUrl"


def save_listing_to_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the listing feed into the stored catalog and return its rows; ``known_id`` is set on pre-existing rows."""
    loader = CatalogLoader(
        Store.scratch(spark), initial=load(spark, data_dir, "catalog_files")
    )
    catalog = loader.run(load_stream(spark, data_dir, "listing_feed"))
    return catalog.selectExpr(
        "root", "path", "file_id as known_id", "name", "size", "mime_type", "mod_time"
    )


LOADED_CATALOG_SQL = f"""
WITH {sql.LATEST_LINES_CTE}
SELECT root, path, file_id AS known_id, coalesce(c.name, w.name) AS name, coalesce(w.size, c.size) AS size,
    coalesce(w.mime_type, c.mime_type) AS mime_type, coalesce(w.mod_time, c.mod_time) AS mod_time
FROM catalog_files c FULL JOIN winners w USING (root, path)
"""


def save_top_levels_to_catalog(
    spark: SparkSession, data_dir: str, max_depth: int = 2
) -> DataFrame:
    """Load the listing feed into a new catalog down to ``max_depth`` per root, for a quick overview of a deep tree."""
    loader = CatalogLoader(Store.scratch(spark), max_depth=max_depth)
    return loader.run(load_stream(spark, data_dir, "listing_feed")).select(
        *FILE_COLUMNS
    )


TOP_LEVELS_SQL = f"""
WITH {sql.LATEST_LINES_CTE}
SELECT root, path, name, size, mime_type, mod_time FROM winners WHERE len(string_split(path, '/')) <= 2
"""


def save_catalog_to_database(
    spark: SparkSession, data_dir: str, url: str | None = None
) -> DataFrame:
    """Upsert the catalog into a SQL database twice, simulating a job rerun, and return the stored rows.

    Connects to ``url``, falling back to the session config and then to a new database from :func:`create_scratch_url`.
    """
    database = CatalogDatabase(
        spark,
        url or spark.conf.get(DATABASE_URL_SETTING, None) or create_scratch_url(spark),
    )
    for _ in range(2):
        database.upsert(load(spark, data_dir, "catalog_files"))
    return database.files().select(*FILE_COLUMNS)


CATALOG_ROWS_SQL = (
    "SELECT root, path, name, size, mime_type, mod_time FROM catalog_files"
)


def catalog_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the catalog by root and read it back as file items with parent folder and full path."""
    catalog = FileCatalog(Store.scratch(spark))
    catalog.adopt(load(spark, data_dir, "catalog_files"))
    return catalog.items()


FILE_ITEMS_SQL = f"""
SELECT file_id, root, parent, name, root || if(parent = '.', '', '/' || parent) || '/' || name AS full_path,
    size, mime_type, mod_time
FROM (SELECT *, {sql.parent("path", ".")} AS parent FROM catalog_files)
"""


def catalog_upsert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each file in the listing feed as an insert, an update or unchanged, without modifying the catalog."""
    return scans.classify_upserts(
        *load_tables(spark, data_dir, "listing_feed", "catalog_files")
    )


UPSERT_CHANGES_SQL = f"""
WITH {sql.LATEST_LINES_CTE}
SELECT root, path,
    CASE WHEN file_id IS NULL THEN 'insert'
        WHEN c.size = w.size AND c.mime_type = w.mime_type AND c.mod_time = w.mod_time THEN 'unchanged'
        ELSE 'update' END AS action,
    file_id, c.size AS old_size, w.size AS new_size
FROM winners w LEFT JOIN catalog_files c USING (root, path)
"""


def stale_catalog_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalog rows missing from the latest complete scan. They remain because loading never deletes rows."""
    return scans.find_stale_rows(
        *load_tables(spark, data_dir, "catalog_files", "listing_feed")
    )


STALE_ROWS_SQL = f"""
WITH {sql.PARSED_LINES_CTE}, {sql.COMPLETE_SCANS_CTE}, latest AS (SELECT root, max(scan_id) AS scan_id FROM complete GROUP BY root)
SELECT file_id, root, path, scan_id,
    NOT EXISTS (FROM parsed p
        WHERE p.root = c.root AND p.scan_id = c.scan_id AND line IS NOT NULL AND NOT valid) AS certain
FROM (FROM catalog_files JOIN latest USING (root)) c ANTI JOIN lines USING (root, scan_id, path)
"""


def repository_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the catalog's roots and then the feed's, and flag new roots and table name collisions."""
    catalog, feed = load_tables(spark, data_dir, "catalog_files", "listing_feed")
    registry = RootRegistry(Store.scratch(spark))
    registry.register(catalog)
    registry.register(feed)
    return scans.describe_registered_roots(catalog, registry.read())


ROOT_REGISTRY_SQL = """
SELECT *, count(*) OVER (PARTITION BY table_name) > 1 AS name_clash FROM (
    SELECT root, 'files_' || lower(regexp_replace(root, '[: /]', '_', 'g')) AS table_name,
        count(file_id) = 0 AS is_new, count(file_id) AS n_files
    FROM (SELECT root, file_id FROM catalog_files UNION ALL SELECT root, NULL FROM listing_feed) GROUP BY root)
"""


def file_suffixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective file extension of each file in the catalog."""
    return load(spark, data_dir, "catalog_files").select(
        "file_id", "name", file_suffix("name").alias("suffix")
    )


FILE_SUFFIXES_SQL = (
    f"SELECT file_id, name, {sql.suffix('name')} AS suffix FROM catalog_files"
)


def group_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each root's files into a few groups by common folder prefix, one transfer job per group."""
    return grouping.group_catalog(load(spark, data_dir, "catalog_files"))


FILE_GROUPS_SQL = f"""
WITH {sql.build_grouped_cte("SELECT root AS scope, '' AS top, path FROM catalog_files")}
SELECT scope AS root, path, group_prefix,
    if(group_prefix = '', path, substr(path, length(group_prefix) + 2)) AS rel_path,
    count(*) OVER (PARTITION BY scope, group_prefix) AS group_size
FROM grouped
"""
