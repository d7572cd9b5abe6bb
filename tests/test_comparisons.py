import pytest

from stocktake.operators import compare, compare_requests, contents
from stocktake.workflows import comparisons
from tests.builders import (
    entry,
    inventory,
    get_physical_plan,
    rows,
    stopped_before,
    table,
    values,
)

EXPECTED_MARKERS = {
    "same": "=",
    " new ": "+",
    "old": "-",
    "resized": "*",
    "altered": "*",
    "locked": "!",
}


@pytest.fixture
def sides(spark):
    return inventory(
        spark,
        *[
            "w:b/d/same",
            "v:b/d/same",
            "w:b/d/ new ",
            "v:b/d/old",
            "w:b/d/resized",
            "w:b/d/locked",
        ],
        entry("v:b/d/resized", size=9),
        entry("w:b/d/altered", hash="x"),
        entry("v:b/d/altered", hash="y"),
        entry("v:b/d/locked", read_error="denied"),
    )


def get_diff_markers(inventory_df, src="w:b/d", dst="v:b/d/", **options):
    return dict(rows(compare.diff(inventory_df, src, dst, **options), "path", "marker"))


def test_diff_respects_comparison_options(sides):
    assert get_diff_markers(sides) == EXPECTED_MARKERS
    assert get_diff_markers(sides, "v:b/d", "w:b/d") == EXPECTED_MARKERS | {
        " new ": "-",
        "old": "+",
    }
    assert get_diff_markers(sides, size_only=True) == EXPECTED_MARKERS | {
        "altered": "="
    }
    assert get_diff_markers(sides, one_way=True).keys() == EXPECTED_MARKERS.keys() - {
        "old"
    }
    assert get_diff_markers(sides, min_size=9) == {"resized": "-"}


def test_source_can_be_compared_with_itself_or_its_subfolder(sides):
    assert compare.is_synced(sides, "w", "w:")
    assert not compare.is_synced(sides, "w:b", "w:b/d")
    with pytest.raises(ValueError, match="both be folders"):
        compare.diff(sides, "w", "v:b")


def test_text_report_round_trips(spark, sides, store, tmp_path):
    comparisons.report_differences(sides, "w:b/d", "v:b/d", store, as_text=True)
    (report_dir,) = store.versions("diff_lines")
    assert (
        dict(rows(comparisons.read_report(spark, report_dir), "path", "marker"))
        == EXPECTED_MARKERS
    )
    assert values(comparisons.read_report(spark, f"{report_dir}/marker=-"), "path") == [
        "old"
    ]

    (tmp_path / "report.txt").write_text("= a\n\n? b\n+c\n")
    assert rows(comparisons.read_report(spark, str(tmp_path / "report.txt"))) == [
        ("=", "a")
    ]


def test_queue_missing_files_skips_already_queued_files(spark, sides, store):
    comparisons.queue_missing_files(sides, "w", "v", store)
    comparisons.queue_missing_files(
        sides.union(inventory(spark, "w:b/later")), "w", "v", store
    )
    assert values(store.load("copy_queue"), "dst_path") == ["v:b/d/ new ", "v:b/later"]


def test_reports_diff_request_with_invalid_size(spark, sides, store):
    requests_df = table(
        spark,
        "requests",
        [{"verb": "diff", "src": "w:b", "min_size": size} for size in ("1b", "1", "")],
    )
    assert set(
        values(comparisons.run_diffs(requests_df, sides, store), "request_id")
    ) == {1, 3}
    assert rows(store.load("invalid_diff_requests")) == [(2, "1", None)]


def test_diff_uses_first_of_many_duplicate_entries(spark):
    inventory_df = inventory(
        spark, "v:b/f", *[entry("w:b/f", size=size) for size in range(1, 3000)]
    )
    requests_df = table(
        spark,
        "requests",
        [
            {"verb": "diff", "src": "w:b", "dst": "v:b", "min_size": size}
            for size in ("0", "2B")
        ],
    )
    assert rows(compare_requests.run_diff_requests(requests_df, inventory_df)) == [
        (1, "f", "=")
    ]
    assert rows(
        compare_requests.run_diff_requests(requests_df, inventory_df.filter("size < 4"))
    ) == [(1, "f", "=")]


def test_check_saves_verdicts_and_findings_before_reports(spark, sides, store):
    requests_df = table(
        spark, "requests", [{"verb": "check", "src": "w:b", "dst": "v:b"}]
    )
    remotes_df = table(spark, "remotes", [])
    with stopped_before("check_reports"):
        comparisons.run_checks(requests_df, sides, remotes_df, store)
    assert rows(store.load("check_verdicts"), "status", "matched") == [
        ("5 differences found", 1)
    ]
    assert (
        compare_requests.check_findings(
            requests_df, store.load("check_tallies")
        ).count()
        == 5
    )
    verdicts_df = compare_requests.check_verdicts(
        requests_df,
        compare_requests.run_distinct_checks(requests_df, sides),
        remotes_df,
    )
    assert "collect_" not in get_physical_plan(verdicts_df)


def test_content_check_of_two_folders_includes_matches(spark, store):
    content_by_path = {
        "x/same": b"1",
        "y/same": b"1",
        "x/flipped": b"ab",
        "y/flipped": b"ba",
        "y/extra": b"",
    }
    bodies_df = table(
        spark,
        "object_bodies",
        [
            {"path": path, "content": content}
            for path, content in content_by_path.items()
        ],
    )
    summary_df = comparisons.check_sides(
        contents.compare_contents(bodies_df, "work:b/x", "work:b/y", one_way=True),
        store,
    )
    assert rows(summary_df) == [("", False, "1 differences found", 1, 0, 0, 1, 0)]
    assert values(store.load("checked_paths"), "line") == ["* flipped", "= same"]
