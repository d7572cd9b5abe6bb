"""Tables in a SQLite file that is mounted on all executors.

SQLite allows only one writer at a time, so this suits catalogs that are distributed as a file. Use a
database server for large catalogs; see :mod:`stocktake.storage.jdbc`.
"""

import sqlite3
from collections.abc import Iterator, Sequence
from contextlib import closing
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

URL_PREFIX = "sqlite:///"

MAX_WRITERS = 4
ROWS_PER_READ = 50_000
LOCK_TIMEOUT_SECONDS = 3_600


class SqliteTables:
    """Reads and writes SQLite tables from Spark tasks, one bounded batch per transaction."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = Path(path).absolute()

    def upsert(self, table: str, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``df`` on ``keys``. Writing the same batch again is idempotent."""
        path, key_list = self._path, ", ".join(keys)
        column_defs = ", ".join(
            f"{name} {'TEXT' if dtype == 'string' else dtype}"
            for name, dtype in df.dtypes
        )
        value_columns = [name for name in df.columns if name not in keys]
        existing = ", ".join(value_columns)
        incoming = ", ".join(f"excluded.{name}" for name in value_columns)
        upsert_sql = f"""INSERT INTO {table} VALUES ({", ".join("?" for _ in df.columns)})
            ON CONFLICT ({key_list}) DO UPDATE SET ({existing}) = ({incoming}) WHERE ({existing}) IS NOT ({incoming})"""
        # A key containing a null never triggers ON CONFLICT, so its existing row must be deleted first.
        delete_sql = (
            f"DELETE FROM {table} WHERE {' AND '.join(f'{name} IS ?' for name in keys)}"
        )

        def write_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with _connect(path) as connection:
                for batch in batches:
                    values = batch.to_pydict()
                    records = zip(*values.values(), strict=True)
                    null_keys = [
                        key
                        for key in zip(*(values[name] for name in keys), strict=True)
                        if None in key
                    ]
                    with connection:
                        connection.executemany(delete_sql, null_keys)
                        connection.executemany(upsert_sql, records)
                    yield pa.record_batch({"n_rows": [batch.num_rows]})

        path.parent.mkdir(parents=True, exist_ok=True)
        with _connect(path) as connection:
            connection.execute(
                f"CREATE TABLE IF NOT EXISTS {table} ({column_defs}, PRIMARY KEY ({key_list}))"
            )
        sorted_df = df.repartition(MAX_WRITERS, *keys).sortWithinPartitions(*keys)
        sorted_df.mapInArrow(write_batches, "n_rows bigint").write.format("noop").mode(
            "append"
        ).save()

    def read(self, table: str, schema: str) -> DataFrame:
        """Read the columns in ``schema``, partitioning the read by rowid range."""
        path = self._path
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        select_sql = f"SELECT {', '.join(arrow_schema.names)} FROM {table} WHERE rowid >= ? AND rowid < ?"

        def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            with _connect(path) as connection:
                for start in (
                    start for batch in batches for start in batch["id"].to_pylist()
                ):
                    records = connection.execute(
                        select_sql, (start, start + ROWS_PER_READ)
                    ).fetchall()
                    yield pa.RecordBatch.from_struct_array(
                        pa.array(records, pa.struct(arrow_schema))
                    )

        with _connect(path) as connection:
            (max_rowid,) = connection.execute(
                f"SELECT coalesce(max(rowid), 0) FROM {table}"
            ).fetchone()
        return self._spark.range(1, max_rowid + 1, ROWS_PER_READ).mapInArrow(
            read_ranges, schema
        )


def _connect(path: Path) -> closing[sqlite3.Connection]:
    return closing(sqlite3.connect(path, timeout=LOCK_TIMEOUT_SECONDS))
