"""Tests for multipart copies of real files, confined to each test's temporary directory."""

import os
import random
from dataclasses import replace

import pytest

from stocktake.transfer import part_merge
from stocktake.transfer.folders import Files
from stocktake.transfer.multipart import MultipartCopy
from tests.builders import rows
from tests.test_real_files import read_tree, write_tree

CONTENT = random.Random(2).randbytes(250)
PARTS = {
    "part.00001_0-100": CONTENT[:100],
    "part.00002_100-200": CONTENT[100:200],
    "part.00003_200-250": CONTENT[200:],
}


def listed(spark, folder, contents):
    write_tree(folder, contents)
    files = [
        (name, str(folder / name), len(content), None)
        for name, content in contents.items()
    ]
    return spark.createDataFrame(
        files, "key string, location string, size bigint, mod_ts timestamp"
    ).coalesce(1)


def get_inodes(folder):
    return {
        path.name: path.stat().st_ino for path in folder.rglob("*") if path.is_file()
    }


def test_only_corrupt_part_is_reported_and_restaged(spark, store, tmp_path):
    sources_df = listed(spark, tmp_path / "src", {"f": CONTENT})
    staging = tmp_path / "staging"
    target = write_tree(tmp_path / "target", {"f": b"old"})
    copier = MultipartCopy(str(staging), str(target), part_bytes=100)
    assert (
        replace(copier, max_parts=2).copy_files(sources_df, store).first().status
        == "suspended"
    )
    # Simulate corruption without changing the part's size.
    next(staging.rglob("part.00002_*")).write_bytes(bytes(100))

    assert rows(copier.copy_files(sources_df, store), "status", "damaged") == [
        ("mismatch", ["part.00002_100-200"])
    ]
    assert read_tree(target) == {"f": b"old"}

    old_inodes = get_inodes(staging)
    assert rows(copier.copy_files(sources_df, store), "status", "size", "damaged") == [
        ("verified", 250, [])
    ]
    assert [
        name for name, inode in get_inodes(staging).items() if inode != old_inodes[name]
    ] == ["part.00002_100-200"]
    assert read_tree(target) == {"f": CONTENT}


def test_only_targets_with_different_content_are_written(spark, store, tmp_path):
    sources = {
        "same": CONTENT,
        "longer": CONTENT,
        "last byte": CONTENT,
        "d/new\né": CONTENT[:200],
        "empty": b"",
    }
    existing = {
        "same": CONTENT,
        "longer": CONTENT + b"!",
        "last byte": CONTENT[:-1] + b"?",
        "empty": b"x",
    }
    staging = tmp_path / "staging"
    target = write_tree(tmp_path / "target", existing)
    old_inodes = get_inodes(target)
    copier = MultipartCopy(str(staging), str(target), part_bytes=100, remove=os.remove)
    report_df = copier.copy_files(listed(spark, tmp_path / "src", sources), store)
    assert rows(report_df, "key", "status", "size") == sorted(
        (key, "verified", len(data)) for key, data in sources.items()
    )
    assert (read_tree(target), read_tree(staging)) == (sources, {})
    assert get_inodes(target)["same"] == old_inodes["same"]


def test_merge_is_not_committed_when_part_is_missing_or_oversized_or_source_grew(
    spark, tmp_path
):
    first, second, third = PARTS
    staged = {
        "grown": PARTS,
        "long": PARTS | {first: bytes(150)},
        "lost": {first: PARTS[first]},
    }
    write_tree(
        tmp_path / "src", {"grown": CONTENT + b"!", "long": CONTENT, "lost": CONTENT}
    )
    objects = [
        (
            str(write_tree(tmp_path / key, parts)),
            list(PARTS),
            f"{tmp_path}/src/{key}",
            250,
            f"{tmp_path}/dst/{key}",
        )
        for key, parts in staged.items()
    ]
    schema = "folder string, names array<string>, location string, source_size bigint, target string"
    merged = rows(
        part_merge.merge_parts(spark.createDataFrame(objects, schema).coalesce(1))
    )
    assert [row[1:] for row in merged] == [
        (None, []),
        (None, [first]),
        (None, [second, third]),
    ]
    assert read_tree(tmp_path / "dst") == {}


@pytest.mark.parametrize("mounted", [True, False])
def test_merge_tasks_are_idempotent_and_order_independent(
    tmp_path, monkeypatch, mounted
):
    monkeypatch.setattr(Files, "is_mounted", lambda self, location: mounted)
    folder = str(write_tree(tmp_path / "staged", PARTS | {"source": CONTENT}))
    source = f"{folder}/source"
    temp_file = f"{tmp_path}/dst/draft"
    target = f"{tmp_path}/dst/f"
    for name, start in [*zip(reversed(PARTS), (200, 100, 0), strict=True)] * 2:
        assert part_merge._place(
            Files(), folder, name, source, temp_file, start, start + len(PARTS[name])
        ) == (True,)
    for _ in range(2):
        assert part_merge._commit_merged_file(
            Files(), folder, list(PARTS), [], source, 250, temp_file, target
        ) == (250,)
    assert read_tree(tmp_path / "dst") == {"f": CONTENT}
