"""Parallel file writes, where each task writes a chunk at a precomputed offset."""

import hashlib
import posixpath
import uuid
from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktake.transfer.folders import (
    PARTIAL_SUFFIX,
    Files,
    MismatchError,
    for_each_row,
)


class FileAssembler:
    """Assemble a run's output files from chunks, using a temp path next to each target until it is complete.

    On a mounted file system, tasks write directly into a temp file, so each task handles only its own chunks. Other
    file systems don't support offset writes, so the temp path is a folder of chunks that a single task streams into
    the target. Every step is idempotent.
    """

    def __init__(self) -> None:
        self._run = uuid.uuid4().hex

    def put(
        self, files: Files, location: str, size: int, offset: int, chunk: bytes
    ) -> None:
        """Write one chunk of a file whose final length is ``size`` bytes. Runs inside a task."""
        if len(chunk) == size:
            files.write(location, [chunk])
        elif files.is_mounted(location):
            files.write_at(self._draft(location), offset, chunk)
        else:
            files.write(f"{self._draft(location)}/{offset:020d}", [chunk])

    def finish(self, chunks_df: DataFrame) -> None:
        """Commit the fully written files in ``chunks_df`` (location, size, n_bytes written) and discard the rest."""
        totals_df = chunks_df.groupBy("location", "size").agg(
            F.sum("n_bytes").alias("put"), F.max("n_bytes").alias("most")
        )
        finalized_df = for_each_row(
            totals_df.filter("most < size"),
            self.close,
            ["location", "size", "put"],
            "whole boolean",
        )
        finalized_df.write.format("noop").mode("append").save()

    def close(
        self, files: Files, location: str, size: int, bytes_written: int
    ) -> tuple[bool]:
        """Finalize a multi-chunk file and return whether it is complete. Runs inside a task."""
        temp_location = self._draft(location)
        file_system, temp_path = files.resolve(temp_location)
        is_chunk_folder = files.is_folder(temp_location)
        if bytes_written == size:
            if is_chunk_folder:
                names = sorted(
                    name for name, _ in files.children(temp_location) if name.isdigit()
                )
                files.write(
                    location,
                    (
                        chunk
                        for name in names
                        for chunk in files.read(f"{temp_location}/{name}")
                    ),
                    size,
                )
            elif files.size(temp_location) == size:
                file_system.move(temp_path, files.resolve(location)[1])
            elif files.size(location) != size:
                raise MismatchError(f"The pieces of {location} are gone")
        with suppress(FileNotFoundError):
            (file_system.delete_dir if is_chunk_folder else file_system.delete_file)(
                temp_path
            )
        return (bytes_written == size,)

    def _draft(self, location: str) -> str:
        name = hashlib.md5(
            f"{self._run}{location}".encode(), usedforsecurity=False
        ).hexdigest()
        return posixpath.join(posixpath.dirname(location), name + PARTIAL_SUFFIX)
