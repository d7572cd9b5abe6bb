"""Tests for byte-level comparison of stored objects and filesystem folders, and for byte-range copies."""

import hashlib
import random
from pathlib import Path

from stocktake.plans.ranges import with_merged_spans
from stocktake.transfer import byte_ranges
from stocktake.transfer.byte_ranges import copy_ranges
from stocktake.transfer.folders import Files
from stocktake.workflows.content_checks import (
    Reports,
    check_filesystem_folders,
    check_stored_contents,
)
from tests.builders import MIB, rows, table
from tests.test_real_files import read_tree, write_tree

RANGES_SCHEMA = (
    "request_id bigint, location string, byte_offset bigint, byte_count bigint"
)


def test_stored_content_check_produces_verdict_per_request_and_default_reports(
    spark, store
):
    contents_by_name = {
        "same": (b"", b""),
        "other": (b"ab", b"ba"),
        "bad": (b"x", None),
    }
    bodies = [
        {"remote": remote, "path": f"d/{name}", "content": content}
        for name, contents in contents_by_name.items()
        for remote, content in zip(("work", "vault"), contents, strict=True)
    ]
    bodies += [
        {"path": "d/same", "content": b"listed again"},
        {"remote": "vault", "path": "d/extra", "content": b""},
    ]
    base_request = {"verb": "check", "src": "work:b/d/", "dst": "vault:b/d"}
    requests_df = table(
        spark,
        "requests",
        [
            base_request,
            base_request | {"one_way": True, "size_only": True},
            {"verb": "check"},
        ],
    )
    verdicts_df = check_stored_contents(
        requests_df, table(spark, "object_bodies", bodies), store
    )
    assert rows(verdicts_df, "request_id", "success", "status", "n_match") == [
        (1, False, "3 differences found", 1),
        (2, False, "2 differences found", 1),
        (3, True, "OK", 0),
    ]
    report_rows = rows(
        store.load("content_reports").filter("request_id = 1"), "report", "line"
    )
    assert report_rows == [
        ("differ", "* other"),
        ("error", "! bad"),
        ("missing_on_src", "- extra"),
    ]


def test_folder_check_compares_byte_ranges_without_modifying_files(tmp_path, store):
    common_files = {"same": b"0123456789", "d/empty": b""}
    src_files = common_files | {
        "swapped": b"aaaabbbb",
        "last byte": b"aaaab",
        "longer": b"ab",
        "new": b"",
    }
    dst_files = common_files | {
        "swapped": b"bbbbaaaa",
        "last byte": b"aaaac",
        "longer": b"a",
        "old": b"",
        "link": b"",
    }
    src = write_tree(tmp_path / "src", src_files)
    dst = write_tree(tmp_path / "dst", dst_files)
    (src / "link").symlink_to(tmp_path / "nowhere")
    verdict_df = check_filesystem_folders(
        src, dst, store, Reports(True, *[False] * 5), range_bytes=4
    )
    assert rows(verdict_df, "success", "status") == [(False, "6 differences found")]
    expected_lines = [
        "! link",
        "* last byte",
        "* longer",
        "* swapped",
        "+ new",
        "- old",
        "= d/empty",
        "= same",
    ]
    assert rows(store.load("content_reports"), "line", "report") == [
        (line, "combined") for line in expected_lines
    ]
    assert (read_tree(src), read_tree(dst)) == (src_files, dst_files)


def test_merges_overlapping_and_adjacent_ranges_across_blocks(spark):
    ranges = [
        ("f", 0, 5),
        ("f", 5, 3 * MIB),
        ("f", MIB, MIB + 1),
        ("f", 3 * MIB + 1, 3 * MIB + 2),
        ("f", 5, 5),
    ]
    ranges += [("g", 2, 9), ("g", 2, 9)]
    merged_df = with_merged_spans(
        spark.createDataFrame(ranges, "file string, start bigint, end bigint"), ["file"]
    )
    expected_spans = [
        *[(0, 3 * MIB)] * 3,
        (3 * MIB + 1, 3 * MIB + 2),
        (None, None),
        (2, 9),
        (2, 9),
    ]
    assert rows(merged_df) == sorted(
        (*byte_range, *span)
        for byte_range, span in zip(ranges, expected_spans, strict=True)
    )


def test_copy_ranges_truncates_at_eof_and_isolates_invalid_requests(
    spark, tmp_path, store
):
    source = f"{write_tree(tmp_path / 'in', {'f': b'0123456789'})}/f"
    requests = [
        (1, source, 1, 2),
        (2, source, 3, 2**63 - 1),
        (3, source, 2**63 - 1, 5),
        (4, source, 4, 0),
    ]
    requests += [
        (5, source, -1, 1),
        (6, source, 0, None),
        (7, f"{tmp_path}/in", 0, 1),
        (8, None, 0, 1),
    ]
    results_df = copy_ranges(
        spark.createDataFrame(requests, RANGES_SCHEMA),
        tmp_path / "out",
        store,
        read_bytes=4,
    )
    assert read_tree(tmp_path / "out") == {
        "1": b"12",
        "2": b"3456789",
        "3": b"",
        "4": b"",
    }
    assert rows(
        results_df, "request_id", "status", "n_bytes", "span_start", "span_end"
    ) == [
        *[
            (1, "ok", 2, 1, 10),
            (2, "ok", 7, 1, 10),
            (3, "ok", 0, None, None),
            (4, "ok", 0, None, None),
        ],
        *[
            (request_id, "invalid" if request_id < 7 else "not_found", None, None, None)
            for request_id in range(5, 9)
        ],
    ]
    for out_file, sha256 in rows(
        results_df.filter("status = 'ok'"), "out_file", "sha256"
    ):
        assert hashlib.sha256(Path(out_file).read_bytes()).hexdigest() == sha256


def test_bytes_read_scale_with_requested_ranges_not_file_size(
    spark, tmp_path, store, monkeypatch
):
    source = f"{tmp_path}/sparse"
    size = 50 * 1024 * MIB
    Files().write_at(source, size - 3, b"end")
    bytes_read = spark.sparkContext.accumulator(0)

    class ByteCountingFiles(Files):
        def read(self, location, start=0, end=None):
            for chunk in Files.read(self, location, start, end):
                bytes_read.add(len(chunk))
                yield chunk

    monkeypatch.setattr(byte_ranges, "Files", ByteCountingFiles)
    requests = [(i, source, 9 * 1024 * MIB + i, 1000) for i in range(200)] + [
        (200, source, size - 5, 99)
    ]
    copy_ranges(spark.createDataFrame(requests, RANGES_SCHEMA), tmp_path / "out", store)
    assert (tmp_path / "out/200").read_bytes() == b"\0\0end"
    assert (
        1199 + 5 <= bytes_read.value <= 1199 * spark.sparkContext.defaultParallelism + 5
    )
