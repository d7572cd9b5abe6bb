"""Batch and streaming readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession

from stocktake.schemas import TABLE_SCHEMAS
from stocktake.storage.store import escape_glob

BATCH_BYTES_PER_CORE = 128 * 1024**2


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table under ``data_dir``, which may be a Parquet file or directory."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Read the Parquet data at ``path`` using the declared schema of ``table``."""
    df = spark.read.schema(TABLE_SCHEMAS[table]).parquet(escape_glob(str(path)))
    return repartition_small_scan(df) if table == "listing_feed" else df


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan that has at most half as many partitions as cores; return larger scans unchanged.

    Listing lines compress so well that a few megabytes of input can take seconds to parse.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if df.rdd.getNumPartitions() * 2 <= n_cores else df


def stream_table(
    spark: SparkSession, table: str, path: str, *, max_files: int | None = None
) -> DataFrame:
    """Streaming version of :func:`read_table`, with bounded micro-batches.

    Each micro-batch is limited to ``max_files`` files if given, and otherwise to about one task's
    worth of bytes per core in the cluster.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    if max_files is None:
        reader = reader.option(
            "maxBytesPerTrigger",
            BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
        )
    else:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # The file stream source only accepts a single file if its path is a glob pattern.
    parent_dir, separator, name = escape_glob(str(path).rstrip("/")).rpartition("/")
    return reader.parquet(parent_dir + separator + "{" + name.replace(",", r"\,") + "}")


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Load a table from ``data_dir``."""
    return read_table(spark, table, table_path(data_dir, table))


def load_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Load multiple tables from ``data_dir``, in the order given."""
    return [load(spark, data_dir, table) for table in tables]


def load_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Load a table from ``data_dir`` as a streaming DataFrame."""
    return stream_table(spark, table, table_path(data_dir, table))
