"""Streaming source that recursively lists a live directory tree on the executors.

The traversal runs in waves, one per micro-batch, and the stream offset is the wave count. Each task lists the paths
in its input split up to an entry limit, then writes the unvisited paths to one Parquet file in the *frontier*
directory. The row groups of those files become the splits of the next wave. The driver reads only the Parquet
footers. All traversal state is stored in that directory, so a restarted stream resumes where it stopped.
"""

from collections.abc import Iterator, Sequence
from itertools import batched

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from stocktake.transfer.folders import Files, canonical
from stocktake.transfer.scan import ENTRIES_PER_DESCENT, LISTING, descend

# A task's output splits grow from the minimum to the maximum size, so even a small frontier is listed in parallel.
_SMALLEST_SHARE, _LARGEST_SHARE = 32, 4096

_FRONTIER_SCHEMA = pa.schema({"path": pa.string()})

# (frontier file, row group index), or None for the root of the tree.
ListingSplit = tuple[str, int] | None


class ListingError(OSError):
    """Raised when the folder or one of its subdirectories cannot be listed."""


def stream_folder(
    spark: SparkSession,
    folder: str,
    frontier: str,
    max_depth: int = -1,
    entries_per_descent: int = ENTRIES_PER_DESCENT,
) -> DataFrame:
    """Stream the rows that :func:`~stocktake.transfer.scan.scan_folders` returns for a single folder.

    ``frontier`` must be accessible from every node and, like a checkpoint location, be unique to one query. A directory
    that can't be listed fails the stream and is retried on restart. A subdirectory deleted after it was discovered is
    reported without failing the stream. No more batches are produced once the traversal is complete.
    """
    spark.dataSource.register(FolderListingSource)
    options = {
        "frontier": canonical(frontier),
        "max_depth": max_depth,
        "entries_per_descent": entries_per_descent,
    }
    return (
        spark.readStream.format(FolderListingSource.name())
        .options(folder=canonical(folder), **options)
        .load()
    )


class FolderListingSource(DataSource):
    """Python data source used by :func:`stream_folder`."""

    @classmethod
    def name(cls) -> str:
        return "folder_listing"

    def schema(self) -> StructType:
        return from_arrow_schema(LISTING)

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        limits = [
            int(self.options[name]) for name in ("max_depth", "entries_per_descent")
        ]
        return DirectoryWalker(
            self.options["folder"], self.options["frontier"], *limits
        )


class DirectoryWalker(DataSourceStreamReader):
    """Stream reader that plans each wave on the driver and lists its splits on the executors."""

    def __init__(
        self, folder: str, frontier: str, max_depth: int, entries_per_descent: int
    ):
        self._folder = folder
        self._frontier = frontier
        self._max_depth = max_depth
        self._budget = entries_per_descent
        self._n_waves = 1

    def initialOffset(self) -> dict:
        return {"waves": 0}

    def latestOffset(self) -> dict:
        # Advance once every task in the previous wave has written its frontier file and unvisited paths remain.
        while len(self._handed_to(wave := self._n_waves)) == len(
            self._shares(wave - 1)
        ) and self._shares(wave):
            self._n_waves += 1
        return {"waves": self._n_waves}

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        waves = range(start["waves"], end["waves"])
        return [
            InputPartition((wave, *indexed_split))
            for wave in waves
            for indexed_split in enumerate(self._shares(wave))
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        for entries in batched(self._list(*partition.value), 10_000):
            yield pa.RecordBatch.from_pylist(list(entries), LISTING)

    def _list(self, wave: int, task_index: int, split: ListingSplit) -> Iterator[dict]:
        files, pending_paths, n_written = Files(), [], 0
        with (
            files.writing(
                f"{self._frontier}/{wave + 1}/{task_index:09d}.parquet"
            ) as sink,
            pq.ParquetWriter(sink, _FRONTIER_SCHEMA) as frontier_writer,
        ):
            for path in self._paths(files, split):
                for entry in descend(
                    files, self._budget, self._max_depth, self._folder, path
                ):
                    if entry["kind"] == "unlistable" or (
                        entry["kind"] == "vanished" and not entry["path"]
                    ):
                        raise ListingError(
                            f"Can't list {self._folder}/{entry['path']}: {entry['error']}"
                        )
                    if entry["kind"] != "pending":
                        yield entry
                        continue
                    pending_paths.append(entry["path"])
                    if len(pending_paths) >= min(
                        _SMALLEST_SHARE + n_written // 8, _LARGEST_SHARE
                    ):
                        frontier_writer.write_table(
                            pa.table([pending_paths], schema=_FRONTIER_SCHEMA)
                        )
                        pending_paths, n_written = [], n_written + len(pending_paths)
            if pending_paths:
                frontier_writer.write_table(
                    pa.table([pending_paths], schema=_FRONTIER_SCHEMA)
                )

    def _handed_to(self, wave: int) -> list[str]:
        files = Files()
        folder = f"{self._frontier}/{wave}"
        names = (
            [name for name, _ in files.children(folder)]
            if files.is_folder(folder)
            else []
        )
        return sorted(f"{folder}/{name}" for name in names if name.endswith(".parquet"))

    def _shares(self, wave: int) -> list[ListingSplit]:
        splits, files = [] if wave else [None], Files()
        for location in self._handed_to(wave):
            file_system, path = files.resolve(location)
            splits += [
                (location, i)
                for i in range(
                    pq.read_metadata(path, filesystem=file_system).num_row_groups
                )
            ]
        return splits

    def _paths(self, files: Files, split: ListingSplit) -> list[str]:
        if split is None:
            return [""]
        file_system, path = files.resolve(split[0])
        with pq.ParquetFile(path, filesystem=file_system) as frontier_file:
            return frontier_file.read_row_group(split[1], use_threads=False)[
                "path"
            ].to_pylist()
