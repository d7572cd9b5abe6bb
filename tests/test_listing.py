import json
import logging

import numpy as np
import pytest

from stocktake.operators import grouping, listing
from stocktake.plans import ranges
from stocktake.workflows import listings
from tests.builders import (
    entry,
    inventory,
    line,
    rows,
    table,
    texts,
    values,
    make_wire_entry,
)


@pytest.fixture
def files(spark):
    return inventory(
        spark,
        "w:b/a.txt",
        "w:b/sub/",
        "w:b/sub/b.txt",
        "w:b/sub/deep/c.md",
        "w:b/sub-old/d.txt",
        "v:b/sub/x",
    )


@pytest.mark.parametrize(
    ("src", "options", "expected"),
    [
        ("w:b/", {}, ["a.txt", "sub"]),
        (
            "w:b",
            {"max_depth": 2, "listing_option": "files-only"},
            ["a.txt", "sub-old/d.txt", "sub/b.txt"],
        ),
        ("w:b/sub", {"max_depth": -1, "glob": "b/*.md"}, ["sub/deep/c.md"]),
        ("w:", {"max_depth": 2, "listing_option": "dirs-only"}, ["sub"]),
    ],
)
def test_ls_applies_listing_options(files, src, options, expected):
    assert values(listing.ls(files, src, **options), "path") == expected


def test_ls_returns_entries_in_requested_order(files):
    def list_ids(order):
        return [
            row.entry_id
            for row in listing.ls(
                files, "w:b", max_depth=-1, order=order, seed=1
            ).collect()
        ]

    assert (
        list_ids("normal")
        == list_ids("reverse")[::-1]
        == sorted(list_ids("random"))
        == [1, 2, 3, 4, 5]
    )
    assert list_ids("random") == list_ids("random") != list_ids("normal")


def test_random_order_is_a_deterministic_permutation_per_bucket(spark):
    df = inventory(
        spark,
        *[f"w:big/{number}" for number in range(1500)],
        "w:small/a",
        "w:small/a",
        "w:small/a/",
    )
    order = rows(
        listing.assign_random_order(df, seed=7), "bucket", "position", "entry_id"
    )

    assert [row[:2] for row in order] == [("big", pos) for pos in range(1, 1501)] + [
        ("small", 1),
        ("small", 2),
    ]
    assert sorted(row[2] for row in order) == [*range(1, 1502), 1503]
    assert abs(np.corrcoef([row[1:] for row in order[:1500]], rowvar=False)[0, 1]) < 0.1
    assert (
        rows(
            listing.assign_random_order(df.repartition(5), seed=7),
            "bucket",
            "position",
            "entry_id",
        )
        == order
    )
    assert (
        rows(listing.assign_random_order(df, seed=8), "bucket", "position", "entry_id")
        != order
    )


@pytest.mark.parametrize(
    "groups",
    [
        {"B/x/f": "B/x", "B/y/f": "B/y"},
        {"B/x/f": "B", "B/y/f": "B", "B/z/w/f": "B"},
        {"a/b/f": "a/b", "a/b/a/b/f": "a/b"},
        {"f": "", "a/f": ""},
        {"/a/f": "/a", "b//f": "b/"},
    ],
)
def test_files_are_grouped_by_first_unsplittable_prefix(spark, groups):
    df = texts(spark, groups, "name").selectExpr("1 as request_id", "name")
    assert (
        dict(
            rows(
                grouping.assign_groups(df, df, ["request_id"], "name"),
                "name",
                "group_prefix",
            )
        )
        == groups
    )


def test_part_count_limit_applies_to_uploads_but_not_download_ranges(spark):
    df = inventory(spark, entry("w:b/f", size=140_001), entry("w:b/empty", size=0))
    agg_exprs = (
        "count(*)",
        "count(distinct range_start)",
        "sum(range_end - range_start)",
    )
    assert tuple(
        ranges.plan_upload_parts(df, "w", 1).selectExpr(*agg_exprs).first()
    ) == (9334, 9334, 140_001)
    assert tuple(
        ranges.plan_download_ranges(df, "w", 2).selectExpr(*agg_exprs).first()
    ) == (70_001, 70_001, 140_001)
    with pytest.raises(ValueError, match="at least one byte"):
        ranges.plan_upload_parts(df, "w", 0)


def test_report_files_writes_report_and_preserves_raw_invalid_lines(
    spark, store, caplog
):
    feed = table(
        spark,
        "listing_feed",
        [{"line": line("d/f", Size=7)}, {"line": " {cut"}, {"seq": 2, "line": " {cut"}],
    )
    with caplog.at_level(logging.INFO, "stocktake"):
        listings.report_files(feed, store)
    assert values(spark.read.text(store.versions("file_report")), "value") == [
        "work:b/d/f  7 2025-06-01T00:00:00Z"
    ]
    assert rows(store.load("parsed_lines").filter("rejected"), "line", "status") == [
        (" {cut", "bad_json")
    ]
    assert "Set 1 invalid" in caplog.text


def test_deduplicate_inventory_logs_duplicate_count(spark, store, caplog):
    with caplog.at_level(logging.INFO, "stocktake"):
        listings.deduplicate_inventory(
            inventory(spark, "w:b/a", "w:b/a", "w:b/a", entry("w:b/a", size=2)), store
        )
    assert "Dropped 2 repeated" in caplog.text


@pytest.fixture
def pages(spark):
    def make_page(dir_path, *names, **overrides):
        return {
            "dir_path": dir_path,
            "body": json.dumps(
                [make_wire_entry(name, IsDir=name != "f") for name in names]
            ),
            **overrides,
        }

    nested_pages = [
        make_page("/".join("d" * depth), "f", "d") for depth in range(1, 40)
    ]
    return table(
        spark,
        "dir_pages",
        [
            make_page("", "f", "d", "d/d/d", "x"),
            *nested_pages,
            make_page("x", "y", error="denied"),
            make_page("x/y", "f"),
        ],
    )


def test_walk_uses_shortest_path_and_records_skipped_directories(pages, store):
    levels = dict(rows(listings.walk_files(pages, store), "path", "level"))
    assert levels == {
        "d/" * depth + "f": depth if depth < 3 else depth - 2 for depth in range(40)
    }
    assert rows(store.load("skipped_directories"), "dir_path", "problem") == [
        ("/".join("d" * 40), "unfetched"),
        ("x", "fetch_failed"),
    ]


def test_strict_walk_fails_only_on_directories_within_max_depth(pages, store):
    listings.walk_files(pages, store, max_depth=0, strict=True)
    assert values(store.load("walked_paths"), "line") == ["work:b/f"]
    with pytest.raises(listings.UnlistableDirectoryError, match="work:b/x .denied"):
        listings.walk_files(pages, store, max_depth=1, strict=True)
