"""Extract byte ranges from files of any size, reading only the requested spans."""

from collections.abc import Iterator
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
)

from stocktake.cluster.shared import materialize
from stocktake.cluster.skew import join_lookup
from stocktake.functions.basics import div, first_matching_label, is_true
from stocktake.plans.ranges import with_merged_spans
from stocktake.storage.store import Store
from stocktake.transfer.assembly import FileAssembler
from stocktake.transfer.folders import (
    CHUNK_BYTES,
    Files,
    canonical,
    for_each_row,
    estimate_num_tasks,
)

READ_BYTES = 2 * CHUNK_BYTES

_COPY_RESULT_SCHEMA = pa.schema(
    {
        "request_id": pa.int64(),
        "location": pa.string(),
        "size": pa.int64(),
        "n_bytes": pa.int64(),
    }
)


def copy_ranges(
    ranges_df: DataFrame, out_folder: str, store: Store, read_bytes: int = READ_BYTES
) -> DataFrame:
    """Copy each range (request_id, location, byte_offset, byte_count) to a file named after its unique request id.

    Ranges are clamped to the end of the source file, and an empty range produces an empty file. Overlapping or
    adjacent ranges of a file are merged into a span from ``span_start`` to ``span_end``. Spans are read in blocks
    of up to ``read_bytes``, and a task reads each block once for all the ranges it extracts from it. This spreads
    very large ranges and heavily requested spans across many tasks.

    Returns the saved ``range_results`` table. ``status`` is ``invalid`` (null or negative offset or count),
    ``not_found``, ``unreadable`` or ``ok``. Only ``ok`` requests have an ``out_file``, which is read back to compute
    ``n_bytes`` and ``sha256``. Requests succeed or fail independently.
    """
    out_file = concat(
        lit(f"{canonical(out_folder).removesuffix('/')}/"),
        col("request_id").cast("string"),
    )
    validated_df = materialize(_slices(ranges_df))
    accepted_df = (
        validated_df.filter("status = 'ok'")
        .drop("status")
        .withColumn("out_file", out_file)
    )
    slices = store.save("range_slices", with_merged_spans(accepted_df, ["location"]))

    assembler = FileAssembler()
    chunks_df = _pieces(slices, read_bytes)
    sort_cols = ["location", "read_start", "request_id"]
    partitioned_df = chunks_df.repartitionByRange(
        estimate_num_tasks(chunks_df, "length"), *sort_cols
    ).sortWithinPartitions(*sort_cols)
    schema = "request_id bigint, location string, size bigint, n_bytes bigint"
    copied_df = materialize(
        partitioned_df.mapInArrow(partial(_copy_chunks, assembler), schema)
    )
    assembler.finish(copied_df.fillna({"n_bytes": 0}))

    complete_df = slices.join(
        copied_df.filter("n_bytes is null"), "request_id", "left_anti"
    )
    digest_schema = "n_bytes bigint, sha256 string"
    num_tasks = estimate_num_tasks(slices.selectExpr("end - start as size"), "size")
    digests_df = for_each_row(
        complete_df, Files.digest, ["out_file"], digest_schema, num_tasks
    )
    results_df = validated_df.select("request_id", "status").join(
        digests_df, "request_id", "left"
    )
    status = expr(
        "if(status = 'ok' and out_file is null, 'unreadable', status) as status"
    )
    return store.save(
        "range_results",
        results_df.select(
            "request_id",
            status,
            "n_bytes",
            "sha256",
            "span_start",
            "span_end",
            "out_file",
        ),
    )


def _slices(ranges_df: DataFrame) -> DataFrame:
    """Return each request's preliminary ``status``, with its ``start`` and ``end`` clamped to the file size."""
    is_valid = is_true(expr("byte_offset >= 0 and byte_count >= 0"))
    sources_df = (
        ranges_df.filter(is_valid & isnotnull("location")).select("location").distinct()
    )
    sizes_df = for_each_row(
        sources_df, _try_get_size, ["location"], "size bigint, refused boolean"
    )
    status = first_matching_label(
        {
            "invalid": ~is_valid,
            "unreadable": is_true("refused"),
            "not_found": isnull("size"),
        },
        "ok",
    )
    return (
        join_lookup(ranges_df, sizes_df, ["location"], "left")
        .withColumns({"status": status, "start": least("byte_offset", "size")})
        .withColumn(
            "end",
            expr("if(status = 'ok', start + least(byte_count, size - start), null)"),
        )
        .select("request_id", "location", "status", "start", "end")
    )


def _pieces(slices: DataFrame, read_bytes: int) -> DataFrame:
    """Split slices into chunks at multiples of ``read_bytes``, each with the bounds of the span block to read."""
    last_byte = greatest("start", col("end") - 1)
    blocks_df = slices.withColumn(
        "cell", explode(sequence(div("start", read_bytes), div(last_byte, read_bytes)))
    )
    block_start = col("cell") * read_bytes
    block_end = (col("cell") + 1) * read_bytes
    read_start = greatest(coalesce("span_start", "start"), block_start)
    chunk_start = greatest("start", block_start)
    return blocks_df.select(
        "request_id",
        "location",
        "out_file",
        read_start.alias("read_start"),
        least(coalesce("span_end", "end"), block_end).alias("read_end"),
        (chunk_start - read_start).alias("skipped"),
        (least("end", block_end) - chunk_start).alias("length"),
        (chunk_start - col("start")).alias("offset"),
        expr("end - start as size"),
    )


def _try_get_size(files: Files, location: str) -> tuple[int | None, bool]:
    try:
        return files.size(location), False
    except OSError:
        return None, True


def _copy_chunks(
    assembly: FileAssembler, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    files = Files()

    @lru_cache(maxsize=1)
    def read_block(location: str, start: int, end: int) -> bytes | None:
        try:
            data = b"".join(files.read(location, start, end)) if start < end else b""
        except OSError:
            return None
        return data if len(data) == end - start else None

    def copy_chunk(row: dict) -> dict:
        data = read_block(row["location"], row["read_start"], row["read_end"])
        if data is not None:
            chunk = data[row["skipped"] : row["skipped"] + row["length"]]
            assembly.put(files, row["out_file"], row["size"], row["offset"], chunk)
        return row | {
            "location": row["out_file"],
            "n_bytes": None if data is None else row["length"],
        }

    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            [copy_chunk(row) for row in batch.to_pylist()], _COPY_RESULT_SCHEMA
        )
