"""File access from Spark tasks on any file system supported by Arrow: local mounts, HDFS, S3, GCS."""

import hashlib
import os
import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, suppress

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, greatest, least, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stocktake.cluster.shared import unique_checkpoint_dir

CHUNK_BYTES = 8 * 1024**2

# Suffix for temp files that are still being written.
PARTIAL_SUFFIX = ".stocktake-partial"
TEMP_FILE_PATTERN = re.compile(r"[0-9a-f]{32}" + re.escape(PARTIAL_SUFFIX))

# Target bytes of file I/O per task, and the estimated cost in bytes of opening a file.
BYTES_PER_TASK = 1024**3
FILE_OPEN_COST_BYTES = 256 * 1024

# Callback that deletes the file at a location. The folder's owner supplies it; jobs have no default.
Remover = Callable[[str], None]

_LOCATION_PATTERN = re.compile(
    r"(?:([a-z][a-z0-9]+):(?=/)(?://([^/]*))?)?(.*)", re.DOTALL
)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class MismatchError(OSError):
    """Raised when the data being written does not match the expected content."""


class Files:
    """Read and write files by location, caching one connection per file system."""

    def __init__(self) -> None:
        self._connected: dict[str, tuple[fs.FileSystem, str]] = {}
        self._local = fs.LocalFileSystem()

    def resolve(self, location: str) -> tuple[fs.FileSystem, str]:
        """Resolve a location to its file system and path. Locations are not percent-encoded."""
        scheme, authority, path = _LOCATION_PATTERN.fullmatch(location).groups()
        if scheme in (None, "file"):
            return self._local, os.path.abspath(path)
        root_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority or ''}/"
        if root_uri not in self._connected:
            self._connected[root_uri] = fs.FileSystem.from_uri(root_uri)
        file_system, base_path = self._connected[root_uri]
        return file_system, base_path.rstrip("/") + path

    def is_mounted(self, location: str) -> bool:
        """Return whether the location is on a locally mounted file system."""
        return self.resolve(location)[0] is self._local

    def children(self, folder: str) -> Iterator[tuple[str, fs.FileInfo | None]]:
        """Yield the name of each direct child of a folder, with its :meth:`info` if the listing includes it.

        On a mounted file system, names are listed lazily and the info is None.
        """
        file_system, path = self.resolve(folder)
        if file_system is not self._local:
            yield from (
                (info.base_name, info)
                for info in file_system.get_file_info(fs.FileSelector(path))
            )
            return
        with os.scandir(os.fsencode(path)) as children:
            yield from ((child.name.decode(), None) for child in children)

    def info(self, location: str) -> fs.FileInfo:
        """Return a location's metadata, with type ``NotFound`` if missing or ``Unknown`` if neither file nor folder."""
        file_system, path = self.resolve(location)
        try:
            return file_system.get_file_info(path)
        except OSError:
            if file_system is not self._local:
                raise
            return fs.FileInfo(path, fs.FileType.Unknown)

    def list(self, folder: str) -> Iterator[fs.FileInfo]:
        """Yield the :meth:`info` of each direct child of a folder."""
        return (
            info or self.info(f"{folder}/{name}")
            for name, info in self.children(folder)
        )

    def is_folder(self, location: str) -> bool:
        """Return whether the location is a folder, excluding symlinks to folders."""
        file_system, path = self.resolve(location)
        return file_system.get_file_info(
            path
        ).type == fs.FileType.Directory and not self.is_link(location)

    def make_folder(self, folder: str) -> None:
        """Create a folder and its parents if they don't exist."""
        file_system, path = self.resolve(folder)
        file_system.create_dir(path)

    def is_link(self, location: str) -> bool:
        """Return whether the location is a symlink. Only mounted file systems support symlinks."""
        file_system, path = self.resolve(location)
        return file_system is self._local and os.path.islink(path)

    def size(self, location: str) -> int | None:
        """Return the file size in bytes, or None if there is no file at the location."""
        file_system, path = self.resolve(location)
        info = file_system.get_file_info(path)
        return info.size if info.is_file else None

    def read(
        self, location: str, start: int = 0, end: int | None = None
    ) -> Iterator[bytes]:
        """Yield a file's bytes from ``start`` to ``end`` or EOF, in chunks of at most ``CHUNK_BYTES``."""
        file_system, path = self.resolve(location)
        with file_system.open_input_file(path) as source:
            end = source.size() if end is None else min(end, source.size())
            for offset in range(start, end, CHUNK_BYTES):
                yield source.read_at(min(CHUNK_BYTES, end - offset), offset)

    def digest(self, location: str) -> tuple[int, str] | None:
        """Read a file and return its size and SHA-256 checksum, or None if it doesn't exist."""
        size, hasher = 0, hashlib.sha256()
        try:
            for chunk in self.read(location):
                size += len(chunk)
                hasher.update(chunk)
        except (FileNotFoundError, NotADirectoryError):
            return None
        return size, hasher.hexdigest()

    def write(
        self,
        location: str,
        chunks: Iterable[bytes],
        size: int | None = None,
        sha256: str | None = None,
    ) -> None:
        """Write to a temp file and rename it once it is complete and matches ``size`` and ``sha256``, if given."""
        written, hasher = 0, hashlib.sha256()
        with self.writing(location) as target:
            for chunk in chunks:
                written += target.write(chunk)
                if sha256:
                    hasher.update(chunk)
            if size not in (None, written) or sha256 not in (None, hasher.hexdigest()):
                raise MismatchError(
                    f"The {written} bytes for {location} are not those expected"
                )

    @contextmanager
    def writing(self, location: str) -> Iterator[pa.NativeFile]:
        """Open an output stream to a temp file that is renamed to ``location`` if the ``with`` block succeeds."""
        file_system, path = self.resolve(location)
        temp_path = posixpath.join(
            posixpath.dirname(path), uuid.uuid4().hex + PARTIAL_SUFFIX
        )
        file_system.create_dir(posixpath.dirname(path))
        try:
            with file_system.open_output_stream(temp_path, compression=None) as target:
                yield target
            file_system.move(temp_path, path)
        except BaseException:
            with suppress(OSError):
                file_system.delete_file(temp_path)
            raise

    def write_at(self, location: str, offset: int, data: bytes) -> None:
        """Write at an offset in a mounted file, creating it if needed. Other ranges may be written concurrently."""
        self.make_folder(posixpath.dirname(location))
        with open(
            os.open(self.resolve(location)[1], os.O_WRONLY | os.O_CREAT, 0o666), "wb"
        ) as target:
            target.seek(offset)
            target.write(data)


class RunFolder:
    """A new, empty scratch folder under the shared directory, in which a run may delete its own files."""

    def __init__(self, spark: SparkSession, label: str):
        self.location = unique_checkpoint_dir(spark, label)
        self._files = Files()

    def remove(self, location: str) -> None:
        """Delete a file in this folder. Raises ``PermissionError`` for any location outside it."""
        relative_path = location.removeprefix(f"{self.location}/")
        if relative_path == location or ".." in relative_path.split("/"):
            raise PermissionError(f"{location} was not made by this run")
        file_system, path = self._files.resolve(location)
        file_system.delete_file(path)


def canonical(location: str) -> str:
    """Normalize a location so that executors and overlap checks resolve it to the same path."""
    scheme, _, path = _LOCATION_PATTERN.fullmatch(str(location)).groups()
    return os.path.realpath(path) if scheme in (None, "file") else location


def estimate_num_tasks(rows: DataFrame, size: str) -> int:
    """Estimate the task count from the byte counts in column ``size``, with at least one task per core.

    Limiting the bytes per task keeps retries cheap and leaves few files queued behind a very large one.
    """
    cost = greatest(col(size), lit(0)).cast("double") + FILE_OPEN_COST_BYTES
    (num_tasks,) = rows.agg(
        least(count("*"), ceil(F.sum(cost) / BYTES_PER_TASK))
    ).first()
    return max(num_tasks, rows.sparkSession.sparkContext.defaultParallelism)


def for_each_row(
    rows: DataFrame,
    action: Callable[..., tuple],
    arguments: Sequence[str],
    returns: str,
    workers: int | None = None,
) -> DataFrame:
    """Call ``action(files, *arguments)`` on each row and append the results as columns with DDL schema ``returns``.

    Rows are repartitioned evenly across ``workers`` tasks, one per core by default; see :func:`estimate_num_tasks`.
    Binary columns can be used as inputs but are dropped from the output. Spark may rerun a task, so ``action``
    must be idempotent. It also runs every time the result is evaluated, so save or materialize the result.
    """
    repartitioned_df = rows.repartition(
        workers or rows.sparkSession.sparkContext.defaultParallelism
    )
    return for_each_row_without_shuffle(repartitioned_df, action, arguments, returns)


def for_each_row_without_shuffle(
    rows: DataFrame,
    action: Callable[..., tuple],
    arguments: Sequence[str],
    returns: str,
) -> DataFrame:
    """Like :func:`for_each_row`, but skip the shuffle for rows that are already partitioned."""
    result_schema = StructType.fromDDL(returns)
    result_types = to_arrow_schema(result_schema).types
    passthrough_cols = [name for name, dtype in rows.dtypes if dtype != "binary"]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = Files()
        for batch in batches:
            inputs = zip(*[batch[name].to_pylist() for name in arguments], strict=True)
            results = [action(files, *values) for values in inputs]
            columns = [
                pa.array([result[index] for result in results], dtype)
                for index, dtype in enumerate(result_types)
            ]
            yield pa.record_batch(
                batch.select(passthrough_cols).columns + columns,
                names=passthrough_cols + result_schema.names,
            )

    return rows.mapInArrow(
        process_batches,
        StructType(
            [rows.schema[name] for name in passthrough_cols] + result_schema.fields
        ),
    )
