"""Read and upsert database tables over JDBC, using only standard SQL."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import pairwise
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, md5, sha2, struct, to_json
from pyspark.sql.types import StructType

from stocktake.storage.store import run_concurrently

# Column type for long strings in databases that have no TEXT type.
_TEXT_TYPES = {"derby": "VARCHAR(32672)"}

# Transactions rolled back with this SQLSTATE class (e.g. on deadlock) are attempted up to _MAX_ATTEMPTS times.
_ROLLBACK_SQLSTATE_CLASS = "40"
_MAX_ATTEMPTS = 5


class JdbcTables:
    """Reads and writes tables in ``slices`` parallel partitions, by default one per core up to 64.

    The primary key is a hash of the key columns, so strings compare exactly regardless of how the database
    collation handles case or trailing spaces, and long paths fit in the index.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        slices: int | None = None,
    ):
        self._slices = _build_partition_predicates(
            slices or min(spark.sparkContext.defaultParallelism, 64)
        )
        self._spark = spark
        self._url = url
        self._properties = dict(properties or {})
        self._text_type = _TEXT_TYPES.get(
            url.removeprefix("jdbc:").partition(":")[0], "TEXT"
        )

    def read(self, table: str, schema: str) -> DataFrame:
        """Read the columns in ``schema``, with one partition per key range."""
        properties = {"fetchsize": "10000", **self._properties}
        rows = self._spark.read.jdbc(
            self._url, table, predicates=self._slices, properties=properties
        )
        return rows.select(
            [col(name).alias(name) for name in StructType.fromDDL(schema).names]
        )

    def upsert(self, table: str, rows: DataFrame, keys: Sequence[str]) -> None:
        """Write only new and changed rows to a per-run staging table, then merge them into ``table``.

        A retried task only duplicates rows in the staging table. Partitions are merged concurrently, each in
        an idempotent transaction, so neither executor loss nor an interrupted run duplicates rows in the target.
        """
        column_defs = ", ".join(
            f"{name} {self._text_type if dtype == 'string' else dtype}"
            for name, dtype in rows.dtypes
        )
        schema_ddl = (
            f"row_key VARCHAR(64) NOT NULL, row_digest VARCHAR(32), {column_defs}"
        )
        keyed_df = rows.select(
            sha2(to_json(struct(*keys)), 256).alias("row_key"),
            md5(to_json(struct("*"))).alias("row_digest"),
            "*",
        )
        staging = f"{table}_{uuid.uuid4().hex[:12]}"
        with self._connect() as connection:
            if not _table_exists(connection, table):
                _transact(
                    connection,
                    f"CREATE TABLE {table} ({schema_ddl}, PRIMARY KEY (row_key))",
                )
            _transact(connection, f"CREATE TABLE {staging} ({schema_ddl})")
            try:
                existing_df = self.read(table, "row_key string, row_digest string")
                changed_df = keyed_df.join(
                    existing_df, existing_df.columns, "left_anti"
                ).repartition(len(self._slices), "row_key")
                options = {"batchsize": "10000", **self._properties}
                changed_df.write.jdbc(
                    self._url, staging, mode="append", properties=options
                )
                _transact(
                    connection, f"CREATE INDEX {staging}_keys ON {staging} (row_key)"
                )
                run_concurrently(
                    self._spark,
                    *[
                        partial(self._move, staging, table, predicate)
                        for predicate in self._slices
                    ],
                )
            finally:
                _transact(connection, f"DROP TABLE {staging}")

    def _move(self, staging: str, table: str, predicate: str) -> None:
        from_clause = f"FROM {staging} WHERE {predicate}"
        delete_sql = f"DELETE FROM {table} WHERE {predicate} AND row_key IN (SELECT row_key {from_clause})"
        with self._connect() as connection:
            for retries_left in reversed(range(_MAX_ATTEMPTS)):
                try:
                    return _transact(
                        connection,
                        delete_sql,
                        f"INSERT INTO {table} SELECT DISTINCT * {from_clause}",
                    )
                except Py4JJavaError as error:
                    if not retries_left or not (
                        error.java_exception.getSQLState() or ""
                    ).startswith(_ROLLBACK_SQLSTATE_CLASS):
                        raise

    @contextmanager
    def _connect(self) -> Iterator[Any]:
        jvm = self._spark._jvm
        properties = jvm.java.util.Properties()
        properties.update(self._properties)
        try:
            connection = jvm.java.sql.DriverManager.getConnection(self._url, properties)
        except Py4JJavaError as error:
            reason = str(error.java_exception).replace(self._url, "<url>")
            raise ConnectionError(
                f"Could not connect to the database: {reason}"
            ) from None
        try:
            connection.setAutoCommit(False)
            yield connection
        finally:
            connection.rollback()
            connection.close()


def create_embedded_url(spark: SparkSession) -> str:
    """Return the URL of a new in-memory Derby database. Derby ships with Spark, but this only works in local mode."""
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            "The executors of a cluster can't reach an embedded database; give the URL of a server."
        )
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return f"jdbc:derby:memory:catalog_{uuid.uuid4().hex};create=true"


def _build_partition_predicates(n_partitions: int) -> list[str]:
    """Build range predicates on the indexed ``row_key``. Keys are hex digests, so the partitions are evenly sized."""
    bounds = [f"{i * 16**8 // n_partitions:08x}" for i in range(n_partitions)]
    return [
        f"row_key >= '{low}' AND row_key < '{high}'"
        for low, high in pairwise([*bounds, "g"])
    ]


def _table_exists(connection: Any, table: str) -> bool:
    metadata = connection.getMetaData()
    stored_name = table.upper() if metadata.storesUpperCaseIdentifiers() else table
    result_set = metadata.getTables(
        connection.getCatalog(), connection.getSchema(), stored_name, None
    )
    try:
        return result_set.next()
    finally:
        result_set.close()


def _transact(connection: Any, *statements: str) -> None:
    jdbc_statement = connection.createStatement()
    try:
        for sql in statements:
            jdbc_statement.executeUpdate(sql)
        connection.commit()
    except Exception:
        connection.rollback()
        raise
    finally:
        jdbc_statement.close()
