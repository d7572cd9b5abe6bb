"""Write pages to WARC archives, and read archives in parallel by byte range with verified record boundaries."""

import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from string import punctuation
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    md5,
    octet_length,
    regexp_replace,
    sequence,
    sha2,
    struct,
    to_json,
    unhex,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from stocktake.cluster.skew import join_lookup
from stocktake.llm.corpus import saved
from stocktake.llm.warc_format import (
    IDENTICAL_PAYLOAD_PROFILE,
    ArchiveRange,
    CorruptArchiveError,
    Record,
    payload_digest,
    serialize,
)
from stocktake.transfer.folders import Files

_RANGES_PER_TASK = 16
_BATCH_BYTES = 4 * 1024**2

_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "page_id": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "refers_to_record": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


class WriteOptions(NamedTuple):
    """Payloads under ``min_revisit_bytes`` are never deduplicated. Archives roll over at ``archive_bytes``."""

    min_revisit_bytes: int = 0
    archive_bytes: int = 1024**3
    compress: bool = True


def write_archives(
    pages: DataFrame, folder: str, options: WriteOptions = WriteOptions()
) -> DataFrame:
    """Write one record per row of ``pages`` (page_id, url, html), and return each archive's ``path`` and ``size``.

    The payload is the UTF-8 encoded html. Identical payloads are deduplicated: the page with the smallest id becomes
    a response record and the others become revisit records that refer to it. Archives get unique names and appear
    only once complete. Task retries are idempotent, writing the same bytes to the same paths.

    Null html is treated as empty, and a null url or id is omitted from the record. Null ids sort last. Rows tied for
    the smallest id are all responses, and rows equal in all three columns share a record id. Whitespace, control and
    non-ASCII characters in a url are percent-encoded. Other columns are ignored. A very long page is still one record,
    and empty input writes no archives. Tasks write through Arrow, which must be able to open the folder.
    """
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    rows = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        payload.alias("payload"),
    )
    rows = rows.withColumn("content", unhex(sha2("payload", 256))).withColumn(
        "record_id", _record_id()
    )
    sort_key = struct(isnull("page_id"), "page_id", "record_id", "url")
    canonical_pages = (
        rows.where(octet_length("payload") >= options.min_revisit_bytes)
        .groupBy("content")
        .agg(F.min(sort_key).alias("first"), count("*").alias("n"))
    )
    is_revisit = isnotnull("first") & ~col("page_id").eqNullSafe(col("first.page_id"))
    records = join_lookup(
        rows, canonical_pages.where("n > 1"), ["content"], "left"
    ).select(
        "page_id",
        "url",
        "payload",
        "record_id",
        when(is_revisit, col("first.record_id")).alias("first_record"),
        when(is_revisit, col("first.url")).alias("first_url"),
    )
    stem = f"{folder.rstrip('/')}/pages-{uuid.uuid4().hex}"
    date = f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write = partial(_write_partition, stem, date, options)
    archives = records.sortWithinPartitions("page_id", "record_id").mapInArrow(
        write, "path string, size bigint"
    )
    return saved(archives, "archives")


def read_archives(archives: DataFrame, range_bytes: int = 4 * 1024**2) -> DataFrame:
    """Read all records from ``archives`` (path, size), which may be uncompressed or have one gzip member per record.

    Files are split into byte ranges that are read in parallel. A task can't distinguish a real record from one
    embedded in a payload, so a first pass emits every candidate with its successor's offset. Pointer jumping from the
    start of each file then finds the first real record in each range, and only that record chain is read.

    Returns ``path``, ``offset``, ``record_type``, ``record_id``, ``page_id``, ``url``, ``date``,
    ``refers_to_record``, ``payload_digest`` and ``payload``. The digest is computed from the payload, except for
    revisits, which have no payload and keep their declared digest. Empty files yield no records, files listed twice
    are read once, and a broken record chain fails the job with an error that reports the offset.
    """
    files = (
        archives.select("path", col("size").cast("bigint"))
        .where("path is not null and size > 0")
        .distinct()
    )
    ranges = files.withColumn(
        "offset", explode(sequence(lit(0), col("size") - 1, lit(range_bytes)))
    )
    n_ranges, last_offset = ranges.agg(count("*"), zeroifnull(F.max("offset"))).first()
    n_tasks = max(
        n_ranges // _RANGES_PER_TASK,
        min(n_ranges, archives.sparkSession.sparkContext.defaultParallelism),
        1,
    )

    def repartition_ranges(df: DataFrame) -> DataFrame:
        return df.select("path", "size", "offset").repartition(
            n_tasks, "path", "offset"
        )

    scan = partial(_scan_ranges, range_bytes)
    schema = "path string, size bigint, offset bigint, successor bigint, exit bigint"
    candidates = saved(
        repartition_ranges(ranges).mapInArrow(scan, schema), "record-candidates"
    )
    entries = _find_range_entry_offsets(
        files, candidates, (last_offset // range_bytes).bit_length()
    )
    records = repartition_ranges(entries).mapInArrow(
        partial(_read_ranges, range_bytes), from_arrow_schema(_RECORD_SCHEMA)
    )
    return records.withColumn("page_id", col("page_id").try_cast("bigint"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Replace ``payload`` with ``payload_bytes``, and add ``refers_to``, the id of the page a revisit duplicates.

    A revisit takes the payload size of its response. Both columns are null if that response is not in ``records``.
    """
    metadata = records.withColumn(
        "n_bytes", octet_length("payload").cast("bigint")
    ).drop("payload")
    metadata = saved(metadata, "records")
    responses = metadata.where("record_type = 'response'").groupBy(
        col("record_id").alias("target")
    )
    responses = responses.agg(
        F.min("page_id").alias("refers_to"), F.max("n_bytes").alias("payload_bytes")
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = metadata.where(is_revisit).withColumn("target", col("refers_to_record"))
    resolved = join_lookup(
        revisits, responses.where("target is not null"), ["target"], "left"
    )
    non_revisits = metadata.where(~is_revisit).withColumnRenamed(
        "n_bytes", "payload_bytes"
    )
    return non_revisits.unionByName(
        resolved.drop("target", "n_bytes"), allowMissingColumns=True
    )


def _record_id() -> Column:
    """Build a deterministic, name-based UUID, so revisits can reference their response and retries are idempotent."""
    hex_digest = md5(to_json(struct("page_id", "url", "content")))
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from zip(
                *[column.to_pylist() for column in batch.slice(start, 256).columns],
                strict=True,
            )


def _write_partition(
    stem: str, date: str, options: WriteOptions, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    files = Files()
    partition_id = TaskContext.get().partitionId()
    records = (
        serialize(*_build_page_record(date, *row), options.compress)
        for row in _rows(batches)
    )

    def iter_archive_records(first_record: bytes) -> Iterator[bytes]:
        size = 0
        for record in chain([first_record], records):
            yield record
            if (size := size + len(record)) >= options.archive_bytes:
                return

    for archive_index, first_record in enumerate(records):
        path = f"{stem}-{partition_id:05d}-{archive_index:05d}.warc{'.gz' if options.compress else ''}"
        files.write(path, iter_archive_records(first_record))
        yield pa.record_batch({"path": [path], "size": [files.size(path)]})


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    record_id: str,
    canonical_record_id: str | None,
    canonical_url: str | None,
) -> tuple[dict, bytes]:
    fields = {
        "WARC-Type": "revisit" if canonical_record_id else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": url and quote(url, safe=punctuation),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http;msgtype=response",
    }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if not canonical_record_id:
        return fields, http_header + payload
    revisit_fields = {
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": canonical_record_id,
        "WARC-Refers-To-Target-URI": canonical_url
        and quote(canonical_url, safe=punctuation),
        "WARC-Refers-To-Date": date,
    }
    return fields | revisit_fields, http_header


def _open_ranges(
    range_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[str, int, int, int, ArchiveRange]]:
    """Yield each row's path, size and offset, the end of its byte range, and a reader from the offset to that end."""
    files = Files()
    for path, size, offset in _rows(batches):
        end = min(size, (offset // range_bytes + 1) * range_bytes)
        file_system, fs_path = files.resolve(path)
        with file_system.open_input_file(fs_path) as source:
            yield path, size, offset, end, ArchiveRange(source, offset, end)


def _scan_ranges(
    range_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each range's candidate records. ``exit`` is where a chain leaves the range, or null if it breaks first."""
    for path, size, _, end, archive in _open_ranges(range_bytes, batches):
        offsets, successors = (
            np.array(list(archive.candidates()), np.int64).reshape(-1, 2).T
        )
        if len(offsets):
            jumps = np.minimum(offsets.searchsorted(successors), len(offsets) - 1)
            jumps = np.where(
                offsets[jumps] == successors, jumps, np.arange(len(offsets))
            )
            for _ in range(len(offsets).bit_length()):
                jumps = jumps[jumps]
            exits = pa.array(successors[jumps], mask=successors[jumps] < end)
            columns = [
                pa.repeat(path, len(offsets)),
                np.full(len(offsets), size),
                offsets,
                successors,
                exits,
            ]
            yield pa.record_batch(
                columns, ["path", "size", "offset", "successor", "exit"]
            )


def _find_range_entry_offsets(
    files: DataFrame, candidates: DataFrame, n_iterations: int
) -> DataFrame:
    """Find where each file's record chain enters each range by pointer jumping. Each iteration doubles the hops."""
    exits = (
        candidates.where("exit < size")
        .selectExpr("path", "size", "exit as offset")
        .distinct()
    )
    entries = exits.union(files.withColumn("offset", lit(0))).join(
        candidates, ["path", "size", "offset"], "left"
    )
    entries = entries.selectExpr(
        "path", "size", "offset", "exit as jump", "offset = 0 as reached"
    )
    for _ in range(n_iterations):
        entries = saved(entries, "range-entries")
        jump_targets = entries.where("reached").selectExpr(
            "path", "jump as offset", "true as landed"
        )
        next_jumps = entries.selectExpr("path", "offset as jump", "jump as onward")
        joined = entries.join(jump_targets, ["path", "offset"], "left").join(
            next_jumps, ["path", "jump"], "left"
        )
        entries = joined.selectExpr(
            "path",
            "size",
            "offset",
            "onward as jump",
            "reached or landed is true as reached",
        )
    return entries.where("reached")


def _read_ranges(
    range_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for path, _, offset, end, archive in _open_ranges(range_bytes, batches):
        rows, n_bytes = [], 0
        while offset < end:
            try:
                record, next_offset = archive.record(offset)
            except CorruptArchiveError as error:
                raise CorruptArchiveError(
                    f"{path} is broken at byte {offset}: {error}"
                ) from error
            rows.append((path, offset, *_record_to_row(record)))
            offset = next_offset
            n_bytes = n_bytes + len(record.block)
            if n_bytes >= _BATCH_BYTES or offset >= end:
                yield pa.record_batch(list(zip(*rows, strict=True)), _RECORD_SCHEMA)
                rows, n_bytes = [], 0


def _record_to_row(record: Record) -> tuple:
    field_names = (
        "type",
        "record-id",
        "page-id",
        "target-uri",
        "date",
        "refers-to",
        "payload-digest",
    )
    *metadata, declared_digest = [
        record.fields.get(f"warc-{name}") for name in field_names
    ]
    if metadata[0] == "revisit":
        return (
            *metadata,
            declared_digest and declared_digest.removeprefix("sha1:"),
            None,
        )
    payload = record.payload()
    return *metadata, payload_digest(payload), payload
