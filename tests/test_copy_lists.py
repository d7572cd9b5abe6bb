"""Tests for text files written in parallel by many tasks and the copy lists exported to transfer workers."""

from collections import Counter
from pathlib import Path
from unittest import mock

import pytest

from stocktake.transfer.assembly import FileAssembler
from stocktake.transfer.folders import Files, for_each_row
from stocktake.transfer.text_files import read_lines, write_lines
from stocktake.workflows.copy_lists import (
    export_copy_lists,
    read_copy_lists,
    write_lists,
)
from tests.builders import get_physical_plan, rows, table, values
from tests.test_pruning import count_shuffled_rows


class NoOffsetWriteFiles(Files):
    """Local filesystem that simulates an object store, which does not support writes at an offset."""

    def is_mounted(self, location):
        return False


@pytest.mark.parametrize(
    "files", [Files(), NoOffsetWriteFiles()], ids=["mounted", "object store"]
)
def test_assembler_accepts_out_of_order_chunks_and_is_idempotent(tmp_path, files):
    assembler = FileAssembler()
    complete_path = f"{tmp_path}/whole"
    incomplete_path = f"{tmp_path}/broken"
    for offset, chunk in [(9, b"jk"), (0, b"abcd"), (4, b"efghi"), (0, b"abcd")]:
        assembler.put(files, complete_path, 11, offset, chunk)
    assembler.put(files, incomplete_path, 11, 9, b"jk")
    assert not Path(complete_path).exists()
    for _ in range(2):
        assert (
            assembler.close(files, complete_path, 11, 11),
            assembler.close(files, incomplete_path, 11, 2),
        ) == ((True,), (False,))
    assert {path.name: path.read_bytes() for path in tmp_path.iterdir()} == {
        "whole": b"abcdefghijk"
    }


def test_chunked_write_produces_single_file_readable_by_byte_range(
    spark, tmp_path, settings
):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"})
    names = [f"d/ é{number} " for number in range(5000)] + ["long" * 2000, "﻿marked"]
    lines = [(f"{tmp_path}/large.txt", name) for name in names] + [
        (f"{tmp_path}/small.txt", "x")
    ]
    sizes_df = write_lines(
        spark.createDataFrame(lines, "location string, line string"), piece_bytes=2000
    )
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "large.txt",
        "small.txt",
    ]
    assert sorted((tmp_path / "large.txt").read_bytes().decode().split("\n")) == sorted(
        names
    )
    assert values(sizes_df, "size") == [1, len("\n".join(names).encode())]
    assert rows(read_lines(sizes_df, range_bytes=101), "location", "line") == sorted(
        lines
    )


def test_exports_one_list_per_group_and_rejects_invalid_requests_with_reason(
    spark, store
):
    lines_by_request = {
        1: [" a/x ", "a/d/y", "a/x", "", "b/c/z"],
        2: ["top"],
        3: ["ok", "work:b/f"],
        4: ["a\rb"],
        5: ["d/"],
    }
    lines_by_request |= {6: [" "], 7: ["f"]}
    requests = [
        {"verb": "copy_files", "src": "work:b//", "dst": dst}
        for dst in ["vault:b"] * 6 + [None]
    ]
    lines = [
        {"request_id": request_id, "line": line}
        for request_id, raw_lines in lines_by_request.items()
        for line in raw_lines
    ]
    index_df = export_copy_lists(
        table(spark, "requests", requests), table(spark, "request_lines", lines), store
    )
    index_rows = rows(
        index_df, "request_id", "src_folder", "dst_folder", "list_bytes", "list_file"
    )
    assert [
        (*row, sorted(Path(file).read_text().split("\n"))) for *row, file in index_rows
    ] == [
        (1, "work:b/a", "vault:b/a", 5, ["d/y", "x"]),
        (1, "work:b/b/c", "vault:b/b/c", 1, ["z"]),
        (2, "work:b", "vault:b", 3, ["top"]),
    ]
    assert len(list(Path(index_rows[0][-1]).parent.iterdir())) == 3
    assert rows(store.load("rejected_copy_requests"), "request_id", "reason") == [
        (3, "a name is not relative"),
        (4, "a name has a line break"),
        (5, "a name is that of a folder"),
        (7, "no destination"),
    ]


def make_large_name_list(spark):
    return spark.range(12_000).selectExpr(
        "least(id, 1) as request_id", "'d' as group_prefix", "string(id) as rel_name"
    )


def test_write_lists_assigns_names_to_chunks_without_shuffle_join(spark, store):
    # Spark overestimates the size of join output, and the grouped names come from a join.
    names_df = make_large_name_list(spark).join(
        make_large_name_list(spark).select("rel_name"), "rel_name"
    )
    with mock.patch(
        "stocktake.transfer.text_files.for_each_row", wraps=for_each_row
    ) as for_each_row_spy:
        index_df = write_lists(names_df, store, piece_bytes=5000)
    assert "SortMergeJoin" not in get_physical_plan(for_each_row_spy.call_args.args[0])
    index_rows = rows(index_df, "n_names", "list_bytes", "list_file")
    assert [
        (n_names, size, Path(file).stat().st_size) for n_names, size, file in index_rows
    ] == [
        (1, 1, 1),
        (11_999, 60_887, 60_887),
    ]


def test_read_copy_lists_does_not_shuffle_names(spark, store, settings):
    index_df = store.save("index", write_lists(make_large_name_list(spark), store))
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    names_df = read_copy_lists(index_df)
    actual_rows = sorted(
        (row.request_id, row.group_prefix, row.rel_name) for row in names_df.collect()
    )
    assert actual_rows == rows(make_large_name_list(spark))
    assert count_shuffled_rows(names_df._jdf.queryExecution().executedPlan()) < 10


def test_null_request_ids_match_and_duplicate_requests_share_one_list(
    spark, store, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    request_rows = [
        (request_id, "copy_files", "w:b", "v:b") for request_id in (1, 1, None)
    ] + [(2, "size_files", "w:b", None)]
    requests_df = spark.createDataFrame(
        request_rows, "request_id bigint, verb string, src string, dst string"
    )
    line_rows = [
        (1, 1, "d/f"),
        (1, 1, "d/f"),
        (1, 2, None),
        (None, 1, "g"),
        (2, 1, "h"),
        (3, 1, "i"),
    ]
    lines_df = spark.createDataFrame(
        line_rows, "request_id bigint, line_no int, line string"
    )
    index_df = export_copy_lists(requests_df, lines_df, store)
    assert Counter(rows(index_df, "request_id", "list_bytes", "n_names")) == {
        (1, 1, 1): 2,
        (None, 1, 1): 1,
    }
    name_rows = rows(read_copy_lists(index_df), "request_id", "src_folder", "rel_name")
    assert Counter(name_rows) == {(1, "w:b/d", "f"): 4, (None, "w:b", "g"): 1}


def test_read_copy_lists_is_empty_without_request_lines(spark, store):
    requests_df = table(
        spark, "requests", [{"verb": "copy_files", "src": "w:b", "dst": "v:b"}]
    )
    assert read_copy_lists(
        export_copy_lists(requests_df, table(spark, "request_lines", []), store)
    ).isEmpty()
