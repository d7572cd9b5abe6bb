"""Read and write bucketed, sorted Parquet directories that can be joined without a shuffle.

Spark only reads bucketing metadata from its catalog. Each directory is registered as an external table just long
enough to write or open it, so sessions don't depend on each other's catalogs and no tables are left behind.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class BucketSpec(NamedTuple):
    """Bucketing layout: rows are hash-partitioned by ``keys`` into ``number`` files, each sorted by those keys."""

    number: int
    keys: Sequence[str]

    def write(self, rows: DataFrame, folder: str) -> None:
        """Write ``rows`` to a new directory as bucketed Parquet."""
        writer = (
            rows.repartition(self.number, *self.keys)
            .write.bucketBy(self.number, *self.keys)
            .sortBy(*self.keys)
        )
        with _temp_table_name(rows.sparkSession) as table_name:
            writer.saveAsTable(table_name, format="parquet", path=folder)

    def read(self, spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
        """Read a directory created by :meth:`write` as a bucketed table."""
        key_columns = ", ".join(self.keys)
        escaped_path = folder.replace("\\", "\\\\").replace("'", "\\'")
        layout_ddl = f"clustered by ({key_columns}) sorted by ({key_columns}) into {self.number} buckets location '{escaped_path}'"
        with _temp_table_name(spark) as table_name:
            spark.sql(
                f"create table {table_name} ({schema.toNullable().toDDL()}) using parquet {layout_ddl}"
            )
            return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"stocktake_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"drop table if exists {table_name}")
