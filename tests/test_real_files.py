"""Tests for scans and transfers of real files, confined to each test's temporary directory."""

import hashlib
import os
import re
from pathlib import Path
from unittest import mock

import pytest

from stocktake.transfer.folders import (
    BYTES_PER_TASK,
    Files,
    MismatchError,
    RunFolder,
    estimate_num_tasks,
)
from stocktake.transfer.multipart import MultipartCopy, require_verified
from tests.builders import get_physical_plan, rows, table, texts, values

SOURCE_FILES = {
    "same": b"1",
    "altered": b"ab",
    "d/100% new é.gz": b"not gzip",
    "_hidden/.empty": b"",
}
DESTINATION_FILES = {"same": b"1", "altered": b"ba", "extra": b"x"}


def write_tree(folder, contents):
    for path, content in contents.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)
    return folder


def read_tree(folder):
    return {
        path.relative_to(folder).as_posix(): path.read_bytes()
        for path in folder.rglob("*")
        if path.is_file()
    }


@pytest.fixture
def src(tmp_path):
    return write_tree(tmp_path / "src", SOURCE_FILES)


@pytest.fixture
def dst(tmp_path):
    return write_tree(tmp_path / "dst", DESTINATION_FILES)


def test_task_count_scales_with_total_bytes(spark):
    assert (
        estimate_num_tasks(
            spark.range(4000).selectExpr(f"{BYTES_PER_TASK // 4}L as size"), "size"
        )
        == 1001
    )
    assert (
        estimate_num_tasks(spark.range(0).selectExpr("id as size"), "size")
        == spark.sparkContext.defaultParallelism
    )


def test_interrupted_write_preserves_existing_file(dst):
    def failing_chunks():
        yield b"half"
        raise InterruptedError

    with pytest.raises(InterruptedError):
        Files().write(str(dst / "same"), failing_chunks())
    assert read_tree(dst) == DESTINATION_FILES


def test_run_folder_removes_only_its_own_files(spark, dst):
    run_folder = RunFolder(spark, "test")
    Files().write(f"{run_folder.location}/own", [b""])
    run_folder.remove(f"{run_folder.location}/own")
    assert not Path(run_folder.location, "own").exists()
    for external_path in (
        str(dst / "same"),
        f"{run_folder.location}/../other",
        f"{run_folder.location}-2/f",
    ):
        with pytest.raises(PermissionError):
            run_folder.remove(external_path)


def test_resumed_multipart_copy_stages_only_missing_parts(spark, store, tmp_path):
    content = bytes(range(50))
    bodies_df = table(
        spark,
        "object_bodies",
        [{"content": value} for value in (content, b"x", b"", None)],
    )
    bodies_df = bodies_df.selectExpr("string(body_id) as key", "content")
    staging = tmp_path / "staging"
    target = tmp_path / "target"

    first_run = MultipartCopy(
        str(staging), str(target), part_bytes=8, max_parts=3
    ).copy_contents(bodies_df, store)
    assert rows(first_run, "key", "status") == [("1", "suspended"), ("2", "verified")]
    assert rows(store.load("skipped_sources")) == [("3", "empty"), ("4", "unreadable")]
    assert read_tree(target) == {"2": b"x"}
    staged_inodes = {path: path.stat().st_ino for path in staging.rglob("part.*")}

    second_run = MultipartCopy(str(staging), str(target), part_bytes=8).copy_contents(
        bodies_df, store
    )
    assert rows(second_run, "key", "status", "sha256")[0] == (
        "1",
        "verified",
        hashlib.sha256(content).hexdigest(),
    )
    assert len(staged_inodes) == 4
    assert {path: path.stat().st_ino for path in staged_inodes} == staged_inodes

    next(staging.glob("1-parts/*/part.00002_*")).write_bytes(b"damaged!")
    third_run = MultipartCopy(
        str(staging), str(target), part_bytes=8, remove=os.remove
    ).copy_contents(bodies_df, store)
    assert rows(third_run, "key", "status") == [("1", "verified"), ("2", "verified")]
    assert read_tree(target) == {"1": content, "2": b"x"}
    assert read_tree(staging) == {}


def test_content_mismatch_keeps_staged_parts_and_skips_commit(spark, store, tmp_path):
    bodies_df = table(
        spark, "object_bodies", [{"content": bytes(range(20))}]
    ).selectExpr("'f' as key", "content")
    staging = tmp_path / "staging"
    target = tmp_path / "target"
    MultipartCopy(str(staging), str(target), part_bytes=8, max_parts=1).copy_contents(
        bodies_df, store
    )
    next(staging.rglob("part.*")).write_bytes(b"damaged!")

    report_df = MultipartCopy(
        str(staging), str(target), part_bytes=8, remove=os.remove
    ).copy_contents(bodies_df, store)
    with pytest.raises(MismatchError, match="f is mismatch"):
        require_verified(report_df)
    assert (len(read_tree(staging)), read_tree(target)) == (3, {})


def test_retry_after_mismatch_restages_all_parts(spark, store, tmp_path):
    bodies_df = table(
        spark, "object_bodies", [{"content": bytes(range(20))}]
    ).selectExpr("'f' as key", "content")
    staging = tmp_path / "staging"
    target = tmp_path / "target"
    MultipartCopy(str(staging), str(target), part_bytes=8, max_parts=2).copy_contents(
        bodies_df, store
    )
    # Simulate corruption without changing the part's size.
    next(staging.rglob("part.00002_*")).write_bytes(b"damaged!")

    copier = MultipartCopy(str(staging), str(target), part_bytes=8, max_parts=1)
    assert [
        copier.copy_contents(bodies_df, store).first().status for _ in range(2)
    ] == ["mismatch", "verified"]
    assert read_tree(target) == {"f": bytes(range(20))}


def test_truncated_part_is_restaged(spark, store, tmp_path):
    bodies_df = table(
        spark, "object_bodies", [{"content": bytes(range(20))}]
    ).selectExpr("'f' as key", "content")
    staging = tmp_path / "staging"
    target = tmp_path / "target"
    MultipartCopy(str(staging), str(target), part_bytes=8, max_parts=1).copy_contents(
        bodies_df, store
    )
    next(staging.rglob("part.*")).write_bytes(b"cut")

    require_verified(
        MultipartCopy(str(staging), str(target), part_bytes=8).copy_contents(
            bodies_df, store
        )
    )
    assert read_tree(target) == {"f": bytes(range(20))}


def test_contents_are_shuffled_once_with_partition_count_based_on_size(
    spark, store, tmp_path, settings
):
    settings({"spark.sql.files.maxPartitionBytes": "1000"})
    bodies_df = spark.range(40).selectExpr(
        "string(id) as key", "binary(lpad(id, 1000, '-')) as content"
    )
    copier = MultipartCopy(
        str(tmp_path / "staging"), str(tmp_path / "target"), part_bytes=300
    )
    with mock.patch.object(store, "save", wraps=store.save) as save_spy:
        require_verified(copier.copy_contents(bodies_df, store))
    (plan,) = [
        get_physical_plan(call.args[1])
        for call in save_spy.call_args_list
        if call.args[0] == "copied_objects"
    ]
    partition_counts = re.findall(r"hashpartitioning\(key#\d+, (\d+)\)", plan)
    assert (
        len(partition_counts) == plan.count(") Exchange") == 2
        and min(map(int, partition_counts)) >= 40
    )
    assert read_tree(tmp_path / "target") == {
        str(key): str(key).rjust(1000, "-").encode() for key in range(40)
    }


def test_duplicate_key_is_suspended_and_skipped_sources_keep_their_columns(
    spark, store, tmp_path
):
    records = [
        ("twice", b"abc", 1),
        ("twice", b"abc", 2),
        ("once", b"abc", 3),
        (None, None, 4),
        (None, b"", 5),
    ]
    bodies_df = spark.createDataFrame(records, "key string, content binary, number int")
    copier = MultipartCopy(
        str(tmp_path / "staging"), str(tmp_path / "target"), part_bytes=2
    )
    statuses = rows(copier.copy_contents(bodies_df, store), "key", "status")
    assert statuses == [
        ("once", "verified"),
        ("twice", "suspended"),
        ("twice", "suspended"),
    ]
    assert rows(store.load("skipped_sources")) == [
        (None, 4, "unreadable"),
        (None, 5, "empty"),
    ]
    assert read_tree(tmp_path / "target") == {"once": b"abc"}
    require_verified(copier.copy_contents(bodies_df, store))
    assert copier.copy_contents(bodies_df.limit(0), store).isEmpty()
