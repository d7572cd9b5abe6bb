"""File catalog backed by a SQL database."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from stocktake.cluster.shared import resolve_local_path, unique_checkpoint_dir
from stocktake.cluster.skew import latest_per_key
from stocktake.functions.paths import table_name
from stocktake.functions.suffixes import file_suffix
from stocktake.storage import sqlite
from stocktake.storage.jdbc import JdbcTables, create_embedded_url

FILES_TABLE = "catalog_files"
ROOTS_TABLE = "catalog_roots"
FILE_COLUMNS = ("root", "path", "name", "size", "mime_type", "mod_time")

_FILES_SCHEMA = "root string, path string, name string, size bigint, mime_type string, mod_time string, suffix string"
_ROOTS_SCHEMA = "root string, table_name string"


class CatalogDatabase:
    """File and root tables in a database that must be reachable from every executor.

    ``url`` is a JDBC URL, or ``sqlite:///`` followed by a file path. It may contain a password and is
    never logged. JDBC writes use ``slices`` parallel partitions; SQLite uses a single writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        slices: int | None = None,
    ):
        if url.startswith(sqlite.URL_PREFIX):
            self._tables = sqlite.SqliteTables(
                spark, url.removeprefix(sqlite.URL_PREFIX)
            )
        else:
            self._tables = JdbcTables(spark, url, properties, slices)

    def upsert(self, files: DataFrame) -> None:
        """Upsert files and their roots, creating the tables if they don't exist.

        Rows are deduplicated by root and path, keeping the greatest ``mod_time`` string, then the greatest ``size``.
        """
        roots = (
            files.select("root").distinct().withColumn("table_name", table_name("root"))
        )
        self._tables.upsert(ROOTS_TABLE, roots, ["root"])
        keys = ["root", "path"]
        latest_df = latest_per_key(
            files.select(*FILE_COLUMNS), keys, ["mod_time", "size", "name", "mime_type"]
        )
        self._tables.upsert(
            FILES_TABLE, latest_df.withColumn("suffix", file_suffix("name")), keys
        )

    def files(self) -> DataFrame:
        """Read the files table."""
        return self._tables.read(FILES_TABLE, _FILES_SCHEMA)

    def roots(self) -> DataFrame:
        """Read the roots table."""
        return self._tables.read(ROOTS_TABLE, _ROOTS_SCHEMA)


def create_scratch_url(spark: SparkSession) -> str:
    """Return the URL of a new SQLite database in the shared directory, which all tasks can access without a server.

    SQLite needs a mounted path. Without one, fall back to an embedded database, which only works in local mode.
    """
    local_dir = resolve_local_path(spark, unique_checkpoint_dir(spark, "database"))
    return (
        f"{sqlite.URL_PREFIX}{local_dir}/catalog.db"
        if local_dir
        else create_embedded_url(spark)
    )
