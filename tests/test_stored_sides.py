"""Tests for comparison sides stored as bucketed tables with folder digests for repeated diffs."""

from collections import defaultdict

import pytest
from pyspark.sql.functions import concat

from stocktake.operators import compare
from stocktake.operators.digests import compute_folder_digests
from stocktake.operators.inventory import files
from stocktake.sources.tables import load
from stocktake.storage.store import Store
from stocktake.workflows import stored_sides
from stocktake.workflows.stored_sides import SideStore
from tests.builders import entry, inventory, get_physical_plan, rows, stopped_before

TREE = ["b/top", "b/a/f", "b/a/x/f", "b/a/y/deep/f", "b/z/sub/f", "c/d/f"]


def both(spark, **overrides):
    """Build an inventory with the same tree on both remotes, applying ``overrides`` to the backup's ``b/a/x/f``."""
    backup = [
        entry(f"vault:{path}", **(overrides if path == "b/a/x/f" else {}))
        for path in TREE
    ]
    return inventory(spark, *[f"work:{path}" for path in TREE], *backup)


def test_stored_diff_avoids_shuffle_and_matches_direct_diff(
    spark, odd_dir, tmp_path, monkeypatch
):
    inventory_df = load(spark, odd_dir, "inventory")
    folder = tmp_path / "it's a store"
    SideStore(Store(spark, folder), n_buckets=3).save(inventory_df, "work", "vault")
    assert spark.catalog.listTables() == []

    side_store = SideStore(Store(spark.newSession(), folder))
    diff_df = side_store.diff("work", "vault")
    assert "Exchange" not in get_physical_plan(diff_df)
    assert rows(diff_df) == rows(compare.diff(inventory_df, "work", "vault"))
    monkeypatch.setattr(stored_sides, "NAMED_KEYS", 1)
    mismatches = rows(diff_df.filter("marker != '='"), "bucket", "path")
    assert rows(side_store.differences("work", "vault"), "bucket", "path") == mismatches


def test_folder_digests_match_iff_descendant_files_match(spark, odd_dir):
    similar_trees_df = inventory(
        spark,
        *[f"x:{path}" for path in ("1/f", "2//f", "3/d/f", "3/e//f", "4/d/f", "4/e/f")],
    )
    inventory_df = (
        load(spark, odd_dir, "inventory")
        .union(similar_trees_df)
        .withColumn("bucket", concat("remote", "bucket"))
    )
    files_df = files(
        inventory_df, "size", "hash", "read_error", keys=["bucket", "path"]
    )
    files_by_folder = defaultdict(set)
    for file in files_df.collect():
        for split_index in [
            -1,
            *(index for index, char in enumerate(file.path) if char == "/" and index),
        ]:
            signature = (
                file.path[split_index + 1 :],
                file.size,
                file.hash,
                file.read_error is None,
            )
            files_by_folder[file.bucket, file.path[: max(split_index, 0)]].add(
                signature
            )
    digests = {
        (row.bucket, row.dir_path): row.digest
        for row in compute_folder_digests(files_df).collect()
    }
    assert digests.keys() == files_by_folder.keys()
    pairs = {
        (digests[folder], frozenset(signatures))
        for folder, signatures in files_by_folder.items()
    }
    assert (
        len(pairs)
        == len(set(digests.values()))
        == len({signatures for _, signatures in pairs})
        < len(digests)
    )


def test_diff_descends_only_into_ancestors_of_changed_file(spark, store):
    side_store = SideStore(store, n_buckets=2)
    side_store.save(both(spark, size=2), "work", "vault")
    assert rows(
        side_store.changed_folders("work", "vault"),
        "bucket",
        "dir_path",
        "n_differences",
    ) == [
        *[
            ("b", "", 1),
            ("b", "a", 1),
            ("b", "a/x", 1),
            ("b", "a/y", 0),
            ("b", "z", 0),
            ("c", "", 0),
        ]
    ]
    assert (
        get_physical_plan(side_store.differences("work", "vault")).count(
            "EqualTo(dir_path,a/x)"
        )
        == 2
    )
    assert not side_store.is_synced("work", "vault")
    assert rows(side_store.transfer("sync", "work", "vault"), "path", "action") == [
        ("a/x/f", "update")
    ]
    assert side_store.is_synced("work", "vault")


@pytest.mark.parametrize(
    ("changed", "synced"), [({"hash": "only here"}, True), ({"read_error": ""}, False)]
)
def test_digest_mismatch_falls_back_to_file_comparison(spark, store, changed, synced):
    side_store = SideStore(store, n_buckets=1)
    side_store.save(both(spark, **changed), "work:b/a", "vault:b/a")
    assert side_store.is_synced("work:b/a", "vault:b/a") == synced


def test_interrupted_save_ignores_stale_digests_and_preserves_other_side(spark, store):
    side_store = SideStore(store, n_buckets=1)
    side_store.save(both(spark), "work", "vault")
    versions_before = store.versions("sides/work/files") + store.versions(
        "sides/work/folders"
    )
    with stopped_before("sides/vault/folders"):
        side_store.save(inventory(spark), "vault")
    assert not side_store.is_synced("work", "vault")
    assert (
        store.versions("sides/work/files") + store.versions("sides/work/folders")
        == versions_before
    )
