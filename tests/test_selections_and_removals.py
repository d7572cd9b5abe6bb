import pytest

from stocktake.workflows import removals, selections
from tests.builders import (
    addresses,
    at,
    entry,
    inventory,
    rows,
    stopped_before,
    table,
    values,
)


def lists(spark, *file_lists):
    lines = [
        {"request_id": request_id, "line": line}
        for request_id, names in enumerate(file_lists, start=1)
        for line in names
    ]
    return table(spark, "request_lines", lines)


@pytest.fixture
def listed(spark):
    return inventory(
        spark,
        "w:b/d/",
        "w:b/d/f",
        "w:b/d/f",
        "w:b/d/sub/",
        entry("w:b/d/sub/g", size=0),
        "w:b/d2/h",
    )


def test_copy_selected_splits_files_into_groups(spark, listed, store):
    requests = table(
        spark, "requests", [{"verb": "copy_files", "src": "w:b/", "dst": "v:c"}] * 3
    )
    selections.copy_selected(
        requests,
        lists(spark, [" d/f", "d/sub/g", "e/unknown"], ["d/f", "w:b/d/f"]),
        listed,
        store,
    )

    assert rows(store.load("copy_groups")) == [
        (1, "d", 2, "w:b/d", "v:c/d"),
        (1, "e", 1, "w:b/e", "v:c/e"),
    ]
    assert values(store.load("copy_group_names"), "rel_name") == [
        "f",
        "sub/g",
        "unknown",
    ]
    assert rows(store.load("rejected_copy_lists")) == [(2, "d/f"), (2, "w:b/d/f")]
    outcomes = rows(
        store.load("copy_outcomes"), "request_id", "n_copy", "n_missing", "ok"
    )
    assert outcomes == [(1, 2, 1, True), (2, 0, 0, False), (3, 0, 0, True)]


def test_size_selected_warns_about_empty_and_duplicate_files(spark, listed, store):
    requests = table(spark, "requests", [{"verb": "size_files", "src": "w:b"}])
    selections.size_selected(
        requests, lists(spark, ["d/f", "d/sub/g", "d2/h", "d2/h "]), listed, store
    )
    assert rows(store.load("size_warnings")) == [
        (1, "d/f", "listed_twice"),
        (1, "d/sub/g", "empty"),
        (1, "d2/h", "named_twice"),
    ]


def test_bulk_delete_batches_object_keys_and_records_skipped_lines(spark, store):
    requests = table(spark, "requests", [{"verb": "delete_files"}])
    lines = lists(spark, ["w:b/3", "w:b", "w:b/./2", "w:b/d/", "w:b/1"])
    batches = selections.group_for_bulk_delete(requests, lines, store, batch_size=2)
    assert rows(batches, "batch", "object_keys") == [(1, ["3", "2"]), (2, ["1"])]
    assert values(store.load("lines_set_aside"), "line") == ["w:b", "w:b/d/"]


def test_deletes_files_before_directories_and_preserves_root(spark, listed, store):
    requests = table(spark, "requests", [{"verb": "delete_files", "rmdirs": True}] * 2)
    lines = lists(
        spark, ["w:b/d/f", "w:b/d/sub/g", "w:b/d/unknown"], ["w:b/d2/h", "w:b/d2/"]
    )
    with stopped_before("inventory"):
        removals.delete_files_and_directories(requests, lines, listed, store)
    assert store.versions("removed_directories") == []

    removals.delete_files_and_directories(requests, lines, listed, store)
    assert addresses(store.load("inventory")) == ["w:b/d/", "w:b/d2/h"]
    assert values(store.load("delete_group_names"), "rel_name") == [
        "f",
        "sub/g",
        "unknown",
    ]
    assert values(store.load("rejected_delete_lists"), "request_id") == [2, 2]

    removals.delete_files(requests, lines, store.load("inventory"), store)
    assert addresses(store.load("inventory")) == ["w:b/d/", "w:b/d2/h"]


def test_purge_deletes_folders_recursively_and_reports_noop_requests(
    spark, listed, store
):
    requests = table(
        spark,
        "requests",
        [
            {"verb": "purge", "src": src}
            for src in ("w:b/d/", "w:b/d/sub", "w:b/*", None)
        ],
    )
    assert values(removals.purge(requests, listed, store), "request_id") == [1] * 5
    assert values(store.load("idle_purges"), "request_id") == [3, 4]
    assert removals.purge(requests, store.load("inventory"), store).isEmpty()
    assert addresses(store.load("inventory")) == ["w:b/d2/h"]


def test_prune_applies_per_remote_retention(spark, listed, store):
    retained_df = inventory(spark, "v:b/d/f", entry("w:b/undated/f", mod_time=""))
    removals.prune(
        listed.union(retained_df),
        store,
        at(86_401),
        max_age_days=30,
        by_remote={"w": 1},
    )
    assert addresses(store.load("inventory")) == ["v:b/d/f", "w:b/undated/f"]
