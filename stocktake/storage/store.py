"""A directory of named, versioned tables with atomic writes."""

import json
import logging
import re
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stocktake.cluster.shared import unique_checkpoint_dir
from stocktake.storage.buckets import BucketSpec

logger = logging.getLogger(__name__)

_VERSION_PATTERN = re.compile(r"v(\d+)(?:\.(whole|added|from(\d+)))?")


class Store:
    """Named tables under one directory, on any file system that Spark can write to.

    Each write goes to a new directory ``<table>/v<n>`` and is committed by a small marker file next
    to it. An interrupted write therefore leaves either the old table or the new one, a job can read the
    table it is replacing, and no files are overwritten or deleted. Each table supports one writer at a time.
    A write can include a ``note``: any small JSON value, committed atomically with its rows.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession, label: str = "run") -> "Store":
        """Create an empty store in the cluster's shared directory."""
        return cls(spark, unique_checkpoint_dir(spark, label))

    def path(self, name: str) -> str:
        """Return the path of ``name`` within the store."""
        return f"{self.folder}/{name}"

    def save(
        self,
        name: str,
        df: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        buckets: BucketSpec | None = None,
        note: object = None,
    ) -> DataFrame:
        """Replace the table's contents with ``df`` and return them as written. Bucketed tables use plain Parquet."""
        return self._write(name, df, "whole", partition_by, file_format, note, buckets)

    def append(
        self,
        name: str,
        df: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        note: object = None,
    ) -> DataFrame:
        """Append ``df`` to a Parquet table and return only the appended rows, as written."""
        return self._write(name, df, "added", partition_by, "parquet", note)

    def replace_newest(
        self,
        name: str,
        n_versions: int,
        df: DataFrame,
        *,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Replace the newest ``n_versions`` of a Parquet table with ``df``, preserving the note."""
        first_version = _VERSION_PATTERN.fullmatch(
            self._current_markers(name)[-n_versions]
        )[1]
        self._write(
            name, df, f"from{first_version}", partition_by, "parquet", self.note(name)
        )

    def save_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Save independent tables concurrently."""
        saved = run_concurrently(
            self.spark, *[partial(self.save, name, df) for name, df in tables.items()]
        )
        return dict(zip(tables, saved, strict=True))

    def load(
        self, name: str, default: DataFrame | None = None, *, newest: int | None = None
    ) -> DataFrame:
        """Load the current table, or only its ``newest`` versions. Fall back to ``default`` if it doesn't exist."""
        markers = self._current_markers(name)[-newest if newest else 0 :]
        if not markers:
            if default is None:
                raise FileNotFoundError(f"{self.folder} has no table {name!r}")
            return default
        metadata = json.loads(self._read_text(f"{name}/{markers[-1]}"))
        return reduce(
            DataFrame.union,
            [
                self._read(self._data_folder(name, marker), metadata)
                for marker in markers
            ],
        )

    def note(self, name: str) -> Any:
        """Return the note committed with the table's latest write, if any."""
        markers = self._current_markers(name)
        return (
            json.loads(self._read_text(f"{name}/{markers[-1]}")).get("note")
            if markers
            else None
        )

    def versions(self, name: str) -> list[str]:
        """List the directories of the table's current versions, oldest first; empty if it doesn't exist."""
        return [
            self._data_folder(name, marker) for marker in self._current_markers(name)
        ]

    def sizes(self, name: str) -> list[int]:
        """Return the size in bytes of each directory in :meth:`versions`."""
        folders = [
            self._resolve(f"{name}/{marker.partition('.')[0]}")
            for marker in self._current_markers(name)
        ]
        return [
            file_system.getContentSummary(folder).getLength()
            for file_system, folder in folders
        ]

    def superseded(self, name: str) -> list[str]:
        """List the directories of replaced and abandoned versions, which can be deleted once they have no readers."""
        current = {
            int(_VERSION_PATTERN.fullmatch(marker)[1])
            for marker in self._current_markers(name)
        }
        inactive = {
            int(entry[1]) for entry in self._entries(name) if not entry[2]
        } - current
        return [
            self.path(f"{name}/v{version:06d}")
            for version in sorted(inactive)
            if version < max(current, default=0)
        ]

    def _write(
        self,
        name: str,
        df: DataFrame,
        commit_type: str,
        partition_by: Sequence[str],
        file_format: str,
        note: object,
        buckets: BucketSpec | None = None,
    ) -> DataFrame:
        # Uncommitted directories from interrupted writes keep their version numbers and are never read.
        version_dir = f"{name}/v{max((int(entry[1]) for entry in self._entries(name)), default=0) + 1:06d}"
        if buckets:
            buckets.write(df, self._qualified(self.path(version_dir)))
        else:
            df.write.save(
                self.path(version_dir),
                format=file_format,
                partitionBy=list(partition_by) or None,
            )
        metadata = {
            "format": file_format,
            "schema": df.schema.jsonValue(),
            "buckets": buckets,
            "note": note,
        }
        self._publish_text(f"{version_dir}.{commit_type}", json.dumps(metadata))
        logger.info("Wrote %s", self.path(version_dir))
        return self._read(self.path(version_dir), metadata)

    def _read(self, folder: str, metadata: dict) -> DataFrame:
        schema = StructType.fromJson(metadata["schema"])
        if metadata.get("buckets"):
            return BucketSpec(*metadata["buckets"]).read(
                self.spark, self._qualified(folder), schema
            )
        return self.spark.read.load(
            escape_glob(folder), format=metadata["format"], schema=schema
        ).select(schema.names)

    def _current_markers(self, name: str) -> list[str]:
        current = []
        for entry in sorted(
            (entry for entry in self._entries(name) if entry[2]),
            key=lambda entry: int(entry[1]),
        ):
            if entry[2] != "added":
                current = [
                    older for older in current if int(older[1]) < int(entry[3] or 0)
                ]
            current.append(entry)
        return [entry[0] for entry in current]

    def _data_folder(self, name: str, marker: str) -> str:
        return self.path(f"{name}/{marker.partition('.')[0]}")

    def _entries(self, name: str) -> list[re.Match]:
        file_system, folder = self._resolve(name)
        if not file_system.exists(folder):
            return []
        # Fetch all names in one JVM call so that tables with thousands of versions still open quickly.
        children = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            file_system.listStatus(folder)
        )
        listing = self._java("scala.Predef").genericWrapArray(children).mkString("\n")
        return [
            entry
            for path in listing.split("\n")
            if (entry := _VERSION_PATTERN.fullmatch(path.rpartition("/")[2]))
        ]

    def _read_text(self, name: str) -> str:
        file_system, path = self._resolve(name)
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _publish_text(self, name: str, text: str) -> None:
        file_system, path = self._resolve(name)
        temp_path = path.suffix(".draft")
        stream = file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not file_system.rename(temp_path, path):
            raise OSError(f"Could not publish {self.path(name)}")

    def _resolve(self, name: str) -> tuple[Any, Any]:
        path = self._java("org.apache.hadoop.fs.Path")(self.path(name))
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _qualified(self, location: str) -> str:
        """Return the fully qualified path; Spark's catalog would resolve a relative one against the warehouse."""
        return (
            self._resolve("")[0]
            .makeQualified(self._java("org.apache.hadoop.fs.Path")(location))
            .toString()
        )

    def _java(self, class_name: str) -> Any:
        return getattr(self.spark._jvm, class_name)


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that small ones don't leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
