"""Tests for streaming paginated listings of live folders and scanning them into the catalog."""

import os

import pytest

from stocktake.sources.live_folder import DirectoryWalker
from stocktake.storage.catalog import FileCatalog
from stocktake.streaming.folders import ListingPaginator
from stocktake.transfer.catalog import catalog_folder
from tests.builders import rows, stopped_before, table, values
from tests.test_real_files import write_tree

TREE = {
    f"{folder}{number}": b"x" * number
    for folder in ("", "a/", "a/deep/", "b/")
    for number in range(4)
}


@pytest.fixture
def tree(tmp_path):
    return write_tree(tmp_path / "tree", TREE)


def test_pagination_fills_pages_and_is_exactly_once_across_restarts(tree, store):
    write_tree(tree, {"b/_SUCCESS": b""})
    paginator = ListingPaginator(store, tree, page_size=3)
    original_store_batch = paginator._store_batch

    def store_batch_then_fail(entries_df, batch_id):
        original_store_batch(entries_df, batch_id)
        raise InterruptedError("stopped for the test")

    paginator._store_batch = store_batch_then_fail
    with pytest.raises(Exception, match="stopped for the test"):
        paginator.run(paginator.stream(entries_per_descent=7))
    assert 0 < paginator.result().count() < len(TREE)

    paginator = ListingPaginator(store, tree, page_size=3)
    with stopped_before("listing_pages"):
        paginator.run()
    pages_df = paginator.run()
    assert rows(pages_df, "path", "size") == sorted(
        (path, len(content)) for path, content in TREE.items()
    )
    assert rows(pages_df.groupBy("page_number").count()) == [
        (1, 3),
        (2, 3),
        (3, 3),
        (4, 3),
        (5, 3),
        (6, 1),
    ]
    assert rows(paginator.skipped_entries.read(), "path", "kind") == [
        ("b/_SUCCESS", "ignored")
    ]
    with pytest.raises(ValueError, match="another listing"):
        ListingPaginator(store, tree, page_size=4)


def test_listing_error_fails_stream_and_preserves_earlier_pages(tree, store):
    # A deliberately non-UTF-8 name makes its parent directory unlistable for any user.
    invalid_path = os.fsencode(tree / "a/deep") + b"/\xff"
    os.mkdir(invalid_path)
    paginator = ListingPaginator(store, tree)
    with pytest.raises(Exception, match="Can't list .*a/deep"):
        paginator.run(paginator.stream(entries_per_descent=7))
    assert {"0", "1", "2", "3"} <= set(values(paginator.result(), "path")) < TREE.keys()
    os.rmdir(invalid_path)
    assert values(paginator.run(), "path") == sorted(TREE)


def test_empty_folder_has_no_pages(tmp_path, store):
    (tmp_path / "empty").mkdir()
    assert ListingPaginator(store, tmp_path / "empty").run().isEmpty()


def test_large_directory_is_partitioned_and_offset_advances_only_after_all_tasks(
    tmp_path,
):
    contents = {f"wide/{number}": b"" for number in range(200)} | {
        "wide/x/y/too deep": b""
    }
    folder, entries, partition_counts = write_tree(tmp_path / "tree", contents), [], []

    def make_walker():
        return DirectoryWalker(
            str(folder), str(tmp_path / "frontier"), max_depth=3, entries_per_descent=10
        )

    start = make_walker().initialOffset()
    while (end := make_walker().latestOffset()) != start:
        partitions = make_walker().partitions(start, end)
        for partition in partitions:
            assert make_walker().latestOffset() == end
            entries += [
                entry
                for batch in make_walker().read(partition)
                for entry in batch.to_pylist()
            ]
        start = end
        partition_counts.append(len(partitions))
    assert (
        sorted(entry["path"] for entry in entries if entry["kind"] == "file")
        == sorted(contents)[:-1]
    )
    assert partition_counts[:2] == [1, 5]


def test_scans_upsert_into_catalog_and_never_delete(spark, tmp_path, store):
    folder = write_tree(
        tmp_path / "tree", {"known.txt": b"abc", "d/new.png": b"", "_SUCCESS": b""}
    )
    existing_rows = [
        {"path": "known.txt", "size": None},
        {"path": "gone"},
        {"root": "other:b", "path": "d/new.png"},
    ]
    FileCatalog(store).adopt(table(spark, "catalog_files", existing_rows))

    shallow_changes_df = catalog_folder(folder, store, root="work:b", max_depth=0)
    assert rows(shallow_changes_df) == [("work:b", "known.txt", 1, "update", None, 3)]
    assert rows(store.load("skipped_entries"), "path", "kind") == [
        ("_SUCCESS", "ignored")
    ]
    (folder / "known.txt").write_bytes(b"ab")
    assert rows(catalog_folder(folder, store, root="work:b").drop("root")) == [
        ("d/new.png", 2, "insert", None, 0),
        ("known.txt", 1, "update", 3, 2),
    ]
    with stopped_before("catalog_changes"):
        catalog_folder(folder, store, root="work:b")
    assert rows(
        FileCatalog(store).read(), "root", "path", "file_id", "size", "mime_type"
    ) == [
        ("other:b", "d/new.png", 3, 1, "text/plain"),
        ("work:b", "d/new.png", None, 0, "image/png"),
        ("work:b", "gone", 2, 1, "text/plain"),
        ("work:b", "known.txt", 1, 2, "text/plain"),
    ]
