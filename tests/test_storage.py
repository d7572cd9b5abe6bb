from pathlib import Path
from unittest import mock

import pytest

from stocktake.cluster.shared import shared_folder
from stocktake.storage.catalog import FileCatalog, RootRegistry
from stocktake.storage.ledger import (
    UpsertTable,
    MergeOnReadTable,
    count_versions_to_compact,
)
from stocktake.storage.store import Store
from tests.builders import (
    get_physical_plan,
    rows,
    count_scanned_rows,
    stopped_before,
    table,
    texts,
    values,
)


def test_scratch_store_uses_configured_checkpoint_dir(spark):
    assert Store.scratch(spark).folder.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session)


def test_interrupted_write_preserves_previous_version(spark, store):
    store.save("numbers", spark.range(2))
    with stopped_before("numbers"):
        store.save("numbers", spark.range(5))
    assert values(store.load("numbers"), "id") == [0, 1]

    store.save("numbers", store.load("numbers").selectExpr("id + 10 as id"))
    store.append("numbers", spark.range(1))
    assert values(store.load("numbers"), "id") == [0, 10, 11]


def test_save_never_deletes_existing_files(spark, tmp_path):
    store = Store(spark, tmp_path / "odd [name] {a,b}")
    first_version = store.save("numbers", spark.range(2))
    unrelated_file = Path(store.path("numbers/note.txt"))
    unrelated_file.write_text("mine")
    assert (
        store.save(
            "numbers",
            spark.range(0).selectExpr("id", "'' as part"),
            partition_by=["part"],
        ).collect()
        == []
    )
    assert values(first_version, "id") == [0, 1]
    assert unrelated_file.read_text() == "mine"


def test_merge_on_read_table_auto_compacts_without_changing_rows(spark, store):
    seen_table = MergeOnReadTable(store, "seen", compact_after=2)
    for start in range(4):
        seen_table.add(spark.range(start, start + 2))
        assert len(store.versions("seen")) <= 2
    assert values(seen_table.read(), "id") == [0, 1, 2, 3, 4]


def test_small_batches_do_not_rewrite_or_scan_large_base_version(
    spark, store, settings
):
    settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "1"}
    )
    upsert_table = UpsertTable(store, "states", ["id"])
    n_base_rows = 100_000
    upsert_table.upsert(
        spark.range(n_base_rows).selectExpr("id", "xxhash64(id) as state"), 0
    )
    (base_version,), scanned_row_counts = store.versions("states"), []
    for batch_id in range(1, 51):
        batch_df = spark.range(
            n_base_rows + batch_id, n_base_rows + batch_id + 2, numPartitions=1
        )
        upsert_table.upsert(
            batch_df.selectExpr("id", f"{batch_id}L as state"), batch_id, note=batch_id
        )
        if batch_id % 10 == 0:
            scanned_row_counts.append(
                count_scanned_rows(upsert_table.read_matching(batch_df))
            )
    assert store.versions("states")[0] == base_version
    # Only the files of the last two batches are scanned, or the file they were compacted into.
    assert 0 < min(scanned_row_counts) <= max(scanned_row_counts) <= 52
    assert (upsert_table.read().count(), upsert_table.note()) == (n_base_rows + 51, 50)
    assert len(store.superseded("states")) > 40
    assert not set(store.superseded("states")) & set(store.versions("states"))


def test_base_version_is_compacted_once_deltas_reach_comparable_size():
    assert count_versions_to_compact([100, 20, 1, 1, 1]) == 3
    assert count_versions_to_compact([100, 60, 30, 10]) == 4
    assert count_versions_to_compact([100, 10, 1]) == 2


def test_catalog_persists_shard_count(spark, store):
    roots = [f"work:b{number}" for number in range(9)]
    FileCatalog(store, shards=3).adopt(
        table(spark, "catalog_files", [{"root": root, "path": "f"} for root in roots])
    )
    assert len(list(Path(store.versions("catalog")[0]).glob("shard=*"))) == 3
    assert [FileCatalog(store).read(root).count() for root in roots[:3]] == [1, 1, 1]
    with pytest.raises(ValueError, match="3 shards"):
        FileCatalog(store, shards=4)


def test_replayed_batch_does_not_overwrite_later_batch(spark, store):
    upsert_table = UpsertTable(store, "states", ["id"])
    for batch_id, n_rows in [(0, 3), (1, 2), (0, 3)]:
        upsert_table.upsert(
            spark.range(n_rows).selectExpr("id", f"{batch_id} as state"), batch_id
        )
    assert rows(upsert_table.read()) == [(0, 1), (1, 1), (2, 0)]
    assert rows(upsert_table.read_matching(spark.range(1, 9))) == [(1, 1), (2, 0)]


def test_catalog_reads_single_root_with_partition_pruning(spark, store):
    catalog = FileCatalog(store)
    catalog.adopt(
        table(
            spark,
            "catalog_files",
            [{"root": root, "path": "a", "name": "a.csv"} for root in ("x:b", "X:b")],
        )
    )
    updates_df = table(
        spark,
        "catalog_files",
        [{"root": "x:b", "path": path, "name": "n.tar.gz", "size": 9} for path in "ab"],
    )
    catalog.upsert(updates_df.selectExpr("*", "1L as scan_id", "file_id as seq"))

    root_df = catalog.read("x:b")
    assert rows(root_df, "path", "file_id", "suffix", "size") == [
        ("a", 1, "csv", 9),
        ("b", None, "tar", 9),
    ]
    assert "PartitionFilters: [isnotnull(shard" in get_physical_plan(root_df)
    assert values(
        catalog.known(texts(spark, "bc", "path").selectExpr("'x:b' as root", "path")),
        "path",
    ) == ["b"]


def test_root_registration_is_idempotent(spark, store):
    registry = RootRegistry(store)
    registry.register(texts(spark, ["a:b", "a:b"], "root"))
    assert rows(registry.register(texts(spark, ["a:b", "A b"], "root"))) == [
        ("A b", "files_a_b")
    ]
    assert values(store.load("roots"), "root") == ["A b", "a:b"]
