"""Tests for the catalog database on SQLite and, for JDBC, on Derby embedded in the Spark process."""

import threading
from unittest import mock

import pytest

from stocktake.cluster import shared
from stocktake.queries.catalog import CATALOG_ROWS_SQL, save_catalog_to_database
from stocktake.storage import jdbc
from stocktake.storage.database import CatalogDatabase
from tests.builders import rows, table, values, write_tables
from tests.sql_check import assert_matches_sql


@pytest.fixture
def derby_url(spark):
    return jdbc.create_embedded_url(spark)


@pytest.mark.parametrize("engine", ["sqlite", "derby"])
def test_upsert_inserts_new_paths_and_updates_existing_paths(
    spark, derby_url, tmp_path, engine
):
    database = CatalogDatabase(
        spark, f"sqlite:///{tmp_path}/catalog.db" if engine == "sqlite" else derby_url
    )
    similar_paths = ["a", "A", "a ", "007", "7", "x" * 5000]
    database.upsert(
        table(
            spark,
            "catalog_files",
            [{"path": path, "size": None, "mod_time": ""} for path in similar_paths],
        )
    )
    updates_df = table(
        spark,
        "catalog_files",
        [{"path": "a", "size": 2**62}] * 2 + [{"root": "Work:b", "path": "a"}],
    )
    database.upsert(updates_df)
    database.upsert(updates_df)

    expected = [
        ("Work:b", "a", 1),
        *[
            ("work:b", path, 2**62 if path == "a" else None)
            for path in sorted(similar_paths)
        ],
    ]
    assert rows(database.files(), "root", "path", "size") == expected
    assert rows(database.roots()) == [
        ("Work:b", "files_work_b"),
        ("work:b", "files_work_b"),
    ]


def test_rerun_completes_interrupted_upsert(spark, derby_url):
    paths = [f"f{number:02d}" for number in range(64)]
    files_df = table(spark, "catalog_files", [{"path": path} for path in paths])
    database = CatalogDatabase(spark, derby_url, slices=4)
    original_transact = jdbc._transact
    barrier = threading.Barrier(4)

    def transact_or_fail(connection, *statements):
        if statements[0].startswith("DELETE FROM catalog_files"):
            # The barrier only releases if all slices are upserted concurrently.
            barrier.wait(timeout=60)
            if ">= '8" in statements[0]:
                raise InterruptedError
        original_transact(connection, *statements)

    with mock.patch.object(jdbc, "_transact", transact_or_fail), pytest.raises(
        InterruptedError
    ):
        database.upsert(files_df)
    assert 0 < database.files().count() < len(paths)

    database.upsert(files_df)
    assert values(database.files(), "path") == paths


def test_connection_error_does_not_leak_url(spark):
    # The password is a dummy test value.
    database = CatalogDatabase(
        spark, "jdbc:unknown://db.invalid/files?password=made-up"
    )
    with pytest.raises(ConnectionError) as exc_info:
        database.upsert(table(spark, "catalog_files", [{"path": "a"}]))
    assert "made-up" not in str(exc_info.value)
    assert exc_info.value.__suppress_context__


def test_sqlite_upsert_does_not_duplicate_rows_with_null_keys(spark, tmp_path):
    database = CatalogDatabase(spark, f"sqlite:///{tmp_path}/catalog.db")
    keys = [("work:b", ""), ("work:b", None), (None, "a"), (None, None)]
    for size in (1, 2):
        files = [{"root": root, "path": path, "size": size} for root, path in keys]
        database.upsert(table(spark, "catalog_files", files))

    assert rows(database.files(), "root", "path", "size") == [(*key, 2) for key in keys]
    assert values(database.roots(), "root") == ["work:b", None]


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_cluster_without_url_creates_new_database_in_shared_folder(
    spark, tmp_path, monkeypatch, scheme
):
    folder = tmp_path / "shared %20 #1"
    monkeypatch.setattr(shared, "shared_folder", lambda _: f"{scheme}{folder}")
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")

    for paths in (["A", "a", "a "], ["b"], []):
        data_dir = write_tables(
            tmp_path, catalog_files=[{"path": path} for path in paths]
        )
        assert values(save_catalog_to_database(spark, data_dir), "path") == paths
    assert len(list(folder.glob("*/catalog.db"))) == 3


@pytest.mark.parametrize(
    ("default_file_system", "folder"),
    [("file:///", "s3a://bucket/shared"), ("hdfs://names.invalid", "/shared")],
)
def test_cluster_requires_url_when_shared_folder_is_not_mounted(
    spark, tmp_path, monkeypatch, default_file_system, folder
):
    monkeypatch.setattr(shared, "shared_folder", lambda _: folder)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    hadoop_conf = spark._jsc.hadoopConfiguration()
    original_default_fs = hadoop_conf.get("fs.defaultFS")
    hadoop_conf.set("fs.defaultFS", default_file_system)
    try:
        with pytest.raises(ValueError, match="give the URL of a server"):
            save_catalog_to_database(spark, write_tables(tmp_path))
    finally:
        hadoop_conf.set("fs.defaultFS", original_default_fs)


def test_local_session_does_not_require_url_regardless_of_shared_folder(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(shared, "shared_folder", lambda _: "s3a://bucket/shared")
    data_dir = write_tables(tmp_path, catalog_files=[{"path": "a"}])
    assert values(save_catalog_to_database(spark, data_dir), "path") == ["a"]


@pytest.mark.parametrize("tables", ["odd_rows", "sample_tables"])
def test_saves_catalog_to_database_at_given_url(
    spark, derby_url, odd_dir, data_root, tables
):
    data_dir = odd_dir if tables == "odd_rows" else str(data_root / "sf0.01")
    saved_df = save_catalog_to_database(spark, data_dir, derby_url)
    assert_matches_sql(saved_df, CATALOG_ROWS_SQL, data_dir)
    assert CatalogDatabase(spark, derby_url).files().count() == saved_df.count() > 0
