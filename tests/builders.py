"""Builders and helpers for small test tables. All data is synthetic."""

import io
import json
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from functools import cache
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stocktake.schemas import TABLE_SCHEMAS
from stocktake.storage.store import Store

MIB = 1024**2
START = datetime(2025, 6, 1, tzinfo=UTC)
MOD_TIME = "2025-06-01T00:00:00Z"

_FILE = {"size": 1, "mime_type": "text/plain", "mod_time": MOD_TIME}

# Maps each table to its auto-increment column and the default values for omitted columns.
_DEFAULTS = {
    "remotes": (None, {"backend": "s3"}),
    "inventory": ("entry_id", {**_FILE, "is_dir": False}),
    "listing_feed": (
        "seq",
        {"scan_id": 1, "root": "work:b", "listed_at": START, "done": False},
    ),
    "catalog_files": ("file_id", {**_FILE, "root": "work:b", "name": "old"}),
    "dir_pages": (
        "page_id",
        {"root": "work:b", "body_format": "json", "fetched_at": START},
    ),
    "object_bodies": ("body_id", {"remote": "work", "bucket": "b"}),
    "requests": ("request_id", {"submitted_at": START}),
    "request_lines": ("line_no", {"request_id": 1}),
    "uploads": (
        "upload_id",
        {
            "upload_mode": "staged",
            "src": "work:b/big",
            "dst": "vault:b/big",
            "size": 12 * MIB,
            "src_modtime": MOD_TIME,
            "chunk_size": 5 * MIB,
            "started_at": START,
        },
    ),
    "staged_chunks": (None, {"upload_id": 1, "size": 5 * MIB, "written_at": START}),
    "job_results": (
        "result_id",
        {
            "request_id": 1,
            "execute_id": "p",
            "job_id": 1,
            "operation": "copy",
            "ok": True,
            "cancelled": False,
            "started_at": START,
            "ended_at": START,
            "duration": 1.0,
        },
    ),
    "job_polls": (
        "poll_id",
        {
            "execute_id": "p",
            "job_id": 1,
            "request_id": 1,
            "polled_at": START,
            "cancel_requested": False,
            "reply_execute_id": "p",
            "finished": False,
            "success": False,
            "error": "",
            "start_time": MOD_TIME,
            "end_time": MOD_TIME,
            "duration": 1.0,
        },
    ),
}


def at(seconds):
    return START + timedelta(seconds=seconds)


@cache
def _arrow_schema(name):
    return to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))


def make_arrow_table(name, rows):
    id_column, defaults = _DEFAULTS[name]
    records = [
        {id_column: row_number, **defaults, **row}
        for row_number, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(records, _arrow_schema(name))


def table(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_tables(data_dir, **tables):
    """Write every table to ``data_dir`` as Parquet. Tables that are not given are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def texts(spark, values, name="value"):
    """Create a single-column DataFrame that preserves the input order."""
    return spark.createDataFrame(pa.table({name: list(values)}))


def entry(address, **overrides):
    """Build an inventory row from a ``remote:bucket/path`` address. A trailing slash marks a directory."""
    remote, rest = address.split(":", 1)
    bucket, path = rest.removesuffix("/").split("/", 1)
    location = {
        "remote": remote,
        "bucket": bucket,
        "path": path,
        "name": path.rpartition("/")[2],
    }
    return {**location, "is_dir": address.endswith("/"), **overrides}


def inventory(spark, *entries):
    return table(
        spark,
        "inventory",
        [entry(item) if isinstance(item, str) else item for item in entries],
    )


def addresses(df):
    """Return the sorted addresses of an inventory DataFrame, in the format that :func:`entry` accepts."""
    return sorted(
        f"{row.remote}:{row.bucket}/{row.path}{'/' * row.is_dir}"
        for row in df.collect()
    )


def make_wire_entry(path, **overrides):
    base_fields = {"Path": path, "Name": path.rpartition("/")[2], "Size": 1}
    return {
        **base_fields,
        "MimeType": "text/plain",
        "ModTime": MOD_TIME,
        "IsDir": False,
        **overrides,
    }


def line(path, **overrides):
    return json.dumps(make_wire_entry(path, **overrides), separators=(",", ":"))


def rows(df, *columns):
    """Collect the DataFrame as sorted tuples, with timestamps in UTC."""
    records = df.select(*(columns or df.columns)).toArrow().to_pylist()
    return sorted(
        (tuple(row.values()) for row in records),
        key=lambda row: [(value is None, value) for value in row],
    )


def values(df, column):
    return [value for (value,) in rows(df, column)]


def get_physical_plan(df):
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def count_scanned_rows(df):
    """Execute the DataFrame and count the rows decoded by its Parquet scans. Requires AQE to be disabled."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "parquet" in leaf.nodeName()
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


@contextmanager
def stopped_before(table_name):
    """Simulate a job crash just before the write to ``table_name`` commits, and assert that the block raises."""
    original_publish = Store._publish_text

    def publish_or_fail(store, name, text):
        if name.startswith(f"{table_name}/"):
            raise InterruptedError("stopped for the test")
        original_publish(store, name, text)

    with mock.patch.object(Store, "_publish_text", publish_or_fail), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield
