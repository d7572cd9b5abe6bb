"""Read and write individually named text files of any size and number on the executors.

Spark's text writer chooses its own file names and can only write a group to one file by using a single task.
"""

from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    explode,
    expr,
    least,
    lit,
    octet_length,
    sequence,
    sort_array,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stocktake.cluster.shared import materialize
from stocktake.cluster.skew import join_lookup
from stocktake.functions.basics import ColumnOrName, ceil_div, column
from stocktake.storage.store import Store
from stocktake.transfer.assembly import FileAssembler
from stocktake.transfer.folders import (
    CHUNK_BYTES,
    FILE_OPEN_COST_BYTES,
    Files,
    for_each_row,
    estimate_num_tasks,
)

# Maximum number of lines in each array that the reader returns to Spark.
_LINES_PER_ROW = 10_000


def write_lines(
    lines: DataFrame,
    piece_bytes: int = CHUNK_BYTES,
    location: ColumnOrName = "location",
) -> DataFrame:
    """Write each ``line`` to the file identified by the remaining columns, from which ``location`` is derived.

    Files are UTF-8 with unordered, newline-separated lines and no trailing newline. Lines must be non-empty and
    distinct within a file; they are hash-partitioned into chunks of about ``piece_bytes``.
    Returns each file's key columns with its ``location``, ``size`` and ``n_lines``.
    """
    assembler = FileAssembler()
    line_bytes = octet_length("line") + 1
    file_keys = lines.drop("line").columns
    location_column = {"location": column(location)}

    def write_chunk(
        files: Files, location: str, size: int, offset: int, text: bytes
    ) -> tuple[int]:
        chunk = (text + b"\n")[: size - offset]
        assembler.put(files, location, size, offset, chunk)
        return (len(chunk),)

    sizes = lines.groupBy(file_keys).agg(
        (F.sum(line_bytes) - 1).alias("size"), count("*").alias("n_lines")
    )
    sizes = materialize(sizes)
    is_large = col("size") > piece_bytes
    # Only multi-chunk files need a layout. Unlike checkpoints, saved tables have size statistics, so the joins can
    # broadcast these small tables instead of shuffling the lines.
    scratch = Store.scratch(lines.sparkSession, "text")
    large_files = scratch.save(
        "large",
        sizes.where(is_large).select(
            *file_keys, ceil_div("size", piece_bytes).alias("n_pieces")
        ),
    )
    chunked_lines = join_lookup(lines, large_files, file_keys, "left").withColumn(
        "piece", expr("pmod(xxhash64(line), coalesce(n_pieces, 1))")
    )
    file_window = Window.partitionBy(file_keys)
    layout_columns = {
        "offset": F.sum("length").over(file_window.orderBy("piece")) - col("length"),
        "size": F.sum("length").over(file_window) - 1,
    }
    chunk_lengths = (
        chunked_lines.where("n_pieces is not null")
        .groupBy(*file_keys, "piece")
        .agg(F.sum(line_bytes).alias("length"))
    )
    layout = scratch.save("layout", chunk_lengths.withColumns(layout_columns))

    text = (
        array_join(sort_array(collect_list("line")), "\n").cast("binary").alias("text")
    )
    chunks = join_lookup(
        chunked_lines.groupBy(*file_keys, "piece").agg(text),
        layout,
        [*file_keys, "piece"],
        "left",
    )
    chunks = chunks.withColumns(location_column).selectExpr(
        "location",
        "coalesce(size, length(text)) as size",
        "coalesce(offset, 0) as offset",
        "text",
    )
    n_tasks = estimate_num_tasks(
        layout.select("length").union(sizes.where(~is_large).select("size")), "length"
    )
    assembler.finish(
        for_each_row(
            chunks, write_chunk, chunks.columns, "n_bytes bigint", n_tasks
        ).where("n_bytes < size")
    )
    return sizes.withColumns(location_column)


def read_lines(
    files: DataFrame,
    range_bytes: int = 4 * CHUNK_BYTES,
    labels: DataFrame | None = None,
) -> DataFrame:
    """Read each untrimmed ``line`` of ``files`` (location, size), with its file's ``location`` and actual ``size``.

    A line belongs to the byte range in which it starts, so a large file is split across many tasks. ``labels`` are
    joined on ``location`` before the files are read, to avoid shuffling the lines.
    """
    start = explode(sequence(lit(0), col("size") - 1, lit(range_bytes))).alias("start")
    ranges = files.where("size > 0").select(
        "location", start, least("size", lit(range_bytes)).alias("length")
    )
    n_tasks = estimate_num_tasks(ranges, "length")
    if labels is not None:
        ranges = join_lookup(ranges, labels, ["location"])
    passthrough_schema = ranges.drop("start", "length").schema
    schema = StructType(
        passthrough_schema.fields
        + StructType.fromDDL("size bigint, lines array<string>").fields
    )
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, buffered_rows, n_bytes = Files(), [], 0
        for row in (row for batch in batches for row in batch.to_pylist()):
            location = row["location"]
            start = row["start"]
            cost = row["length"] + FILE_OPEN_COST_BYTES
            # Pack small files into one batch, capped at the size of one full range.
            if buffered_rows and n_bytes + cost > range_bytes:
                yield pa.RecordBatch.from_pylist(buffered_rows, arrow_schema)
                buffered_rows, n_bytes = [], 0
            lines, size = _read_lines_in_range(
                fs, location, start, start + range_bytes
            ), fs.size(location)
            buffered_rows += [
                row | {"size": size, "lines": line_batch}
                for line_batch in batched(lines, _LINES_PER_ROW)
            ]
            n_bytes += cost
        if buffered_rows:
            yield pa.RecordBatch.from_pylist(buffered_rows, arrow_schema)

    line_batches = ranges.repartition(n_tasks).mapInArrow(read_partition, schema)
    return line_batches.select(
        *passthrough_schema.names, "size", explode("lines").alias("line")
    )


def _read_lines_in_range(
    files: Files, location: str, start: int, end: int
) -> list[bytes]:
    # Each newline at an offset in [start - 1, end - 1) starts a line that belongs to this range.
    data = (b"" if start else b"\n") + b"".join(
        files.read(location, max(start - 1, 0), end - 1)
    )
    lines = data.split(b"\n")[1:]
    for chunk in (
        files.read(location, end - 1) if lines and len(data) == end - start else ()
    ):
        remainder, newline, _ = chunk.partition(b"\n")
        lines[-1] += remainder
        if newline:
            break
    return lines
