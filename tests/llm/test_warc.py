import base64
import gzip
import hashlib
import random
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from stocktake.llm.warc import (
    WriteOptions,
    read_archives,
    resolve_revisits,
    write_archives,
)
from stocktake.llm.warc_format import serialize
from tests.llm.corpora import in_order, make_random_text

# Synthetic WARC record to embed in the payloads of other records.
EMBEDDED_RECORD = serialize(
    {"WARC-Type": "response", "WARC-Page-ID": 666}, b"not a page", compress=False
)


def pages(spark, rows):
    schema = "page_id bigint, url string, html string, payload string, first string"
    return spark.createDataFrame([(*row, "x", "y") for row in rows], schema)


def listed(spark, *paths):
    return spark.createDataFrame(
        [(str(path), path.stat().st_size) for path in paths], "path string, size bigint"
    )


@pytest.mark.parametrize(
    "options", [WriteOptions(), WriteOptions(5, 20_000, compress=False)]
)
def test_round_trip_preserves_pages(spark, tmp_path, options):
    rng = random.Random(1)
    rows = [
        (i, f"https://a.test/{i}", make_random_text(rng, 300) if i % 3 else "<p>")
        for i in range(60)
    ]
    rows += [
        (70, None, None),
        (71, "https://a.test/a b\r\nWARC-Type: x", ""),
        (None, "", "<p>"),
        rows[1],
        rows[3],
    ]
    rows += [
        (72, "u", EMBEDDED_RECORD.decode() * 200),
        (73, "u", make_random_text(rng, 30_000)),
        (74, "u", rows[1][2]),
    ]
    rows.append((None, None, "own"))
    archives_df = write_archives(pages(spark, rows), str(tmp_path), options)
    records_df = read_archives(archives_df, range_bytes=30_000)

    expected_records, expected_payloads = [], []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        first_page_id = min(
            (
                row[0]
                for row in rows
                if (row[2] or "") == (html or "") and row[0] is not None
            ),
            default=None,
        )
        is_revisit = (
            first_page_id != page_id and len(payload) >= options.min_revisit_bytes
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected_records.append(
            (
                page_id,
                len(payload),
                digest,
                *(("revisit", first_page_id) if is_revisit else ("response", None)),
            )
        )
        expected_payloads.append((page_id, None if is_revisit else payload))
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert in_order(resolve_revisits(records_df).select(columns).collect()) == in_order(
        expected_records
    )
    assert in_order(records_df.select("page_id", "payload").collect()) == in_order(
        expected_payloads
    )
    archive_bytes = Path(archives_df.first().path).read_bytes()
    assert (
        gzip.decompress(archive_bytes) if options.compress else archive_bytes
    ).startswith(b"WARC/1.1\r\nWARC-Type: re")


@pytest.mark.parametrize(
    "pack",
    [bytes, lambda record: gzip.compress(record, compresslevel=0)],
    ids=["plain", "gzip"],
)
def test_ignores_records_embedded_in_payloads(spark, tmp_path, pack):
    blocks = [pack(EMBEDDED_RECORD) * count for count in (0, 9, 1, 0, 30, 2)]
    path = tmp_path / "nested.warc"
    path.write_bytes(
        b"".join(
            pack(serialize({"WARC-Type": "resource"}, block, compress=False))
            for block in blocks
        )
    )
    records = (
        read_archives(listed(spark, path, path), range_bytes=333)
        .orderBy("offset")
        .collect()
    )
    assert [(record.record_type, record.payload) for record in records] == [
        ("resource", block) for block in blocks
    ]


def test_truncated_archive_raises_with_byte_offset(spark, tmp_path):
    record = gzip.compress(EMBEDDED_RECORD)
    path = tmp_path / "cut.warc.gz"
    path.write_bytes(record + record[:-9])
    with pytest.raises(PythonException, match=f"broken at byte {len(record)}"):
        read_archives(listed(spark, path)).collect()


def test_empty_input_produces_no_archives_or_records(spark, tmp_path):
    assert (
        resolve_revisits(
            read_archives(write_archives(pages(spark, []), str(tmp_path)))
        ).collect()
        == []
    )
