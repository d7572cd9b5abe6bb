"""The checkpoint directory shared by all cluster nodes, and checkpointing to truncate lineage."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors can reach."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="stocktake-"))
    return configured_dir or sc.getCheckpointDir()


def unique_checkpoint_dir(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{shared_folder(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def resolve_local_path(spark: SparkSession, location: str) -> str | None:
    """Return a location's local path, or None if it isn't local. No scheme means Spark's default filesystem."""
    hadoop_fs = spark._jvm.org.apache.hadoop.fs
    uri = hadoop_fs.Path(location).toUri()
    scheme = (
        uri.getScheme()
        or hadoop_fs.FileSystem.getDefaultUri(
            spark._jsc.hadoopConfiguration()
        ).getScheme()
    )
    return uri.getPath() if scheme == "file" else None


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage, so losing an executor can't change its contents."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()
