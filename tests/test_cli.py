import hashlib
import os
import shlex

import pytest

from stocktake import cli
from stocktake.sources.tables import table_path
from stocktake.storage.catalog import FileCatalog
from stocktake.storage.database import CatalogDatabase
from tests.builders import rows

COMMANDS = {
    "ls --inventory work:b --max-depth 2 --glob '*.txt'": "entries",
    "list-files --feed": "file_report",
    "walk --pages --max-depth 3": "walked_paths",
    "export --inventory": "listing",
    "diff --inventory work vault --min-size 1K --one-way": "diff_lines",
    "missing-folders --inventory work vault --max-depth 2": "missing_folders",
    "reconcile --inventory work vault": "copy_queue",
    "check --requests --inventory --remotes": "check_reports",
    "check-sides --inventory work:b vault:b --one-way": "checked_paths",
    "copy --inventory work vault --create-empty-dirs": "inventories/vault",
    "sync --inventory work:b/a vault:c": "inventories/vault%3Ac",
    "move --inventory work vault --delete-empty-dirs": "inventories/work",
    "archive --inventory work vault": "archive_report",
    "copy-files --requests --inventory --lines --write-lists": "group_lists",
    "delete-files --requests --lines --inventory": "inventory",
    "purge --requests --inventory": "purged",
    "prune --inventory --as-of 2025-07-01T00:00Z --max-age-days 365 --limit scratch 1": "removal_plan",
    "resume-uploads --uploads --chunks": "parts_to_stage",
    "finish-uploads --uploads --chunks": "parts_to_merge",
    "clean-uploads --uploads --chunks --inventory": "merge_checks",
    "fold-results --results --requests --lines": "operation_results",
    "check-contents --requests --bodies --combined --no-differ": "content_reports",
    "hand-over --requests --lines": "copy_lists",
    "replay-progress --polls --seconds 30": "progress_timeline",
    "watch-uploads --chunks --uploads": "upload_completions",
    "watch-scans --feed": "scan_states",
    "watch-missing --feed --inventory work vault": "live_copy_queue",
    "watch-parts --chunks": "finished_parts",
    "watch-jobs states --polls --max-files 1": "job_states",
}


@pytest.fixture
def run(odd_dir, store):
    """Return a CLI runner that inserts the matching edge-case table path after each table option."""

    def run_command(command_line):
        arguments = []
        for token in shlex.split(command_line):
            table_name = token.startswith("--") and cli.TABLE_NAMES_BY_OPTION.get(
                token[2:]
            )
            arguments += (
                [token, table_path(odd_dir, table_name)] if table_name else [token]
            )
        assert cli.main([*arguments, "--store", store.folder]) == 0

    return run_command


@pytest.mark.parametrize("command", COMMANDS, ids=lambda command: command.split()[0])
def test_command_populates_output_table(run, store, command):
    run(command)
    assert not store.load(COMMANDS[command]).isEmpty()


def test_loads_feed_into_database_via_catalog(spark, run, store, tmp_path, monkeypatch):
    url = f"sqlite:///{tmp_path}/catalog.db"
    monkeypatch.setenv(cli.DATABASE_URL_VARIABLE, url)
    run("save-to-catalog --feed --catalog")
    run("save-to-database")
    assert len(store.versions("catalog")) == 1
    assert (
        CatalogDatabase(spark, url).files().count()
        == FileCatalog(store).read().count()
        > 0
    )


def test_copy_scan_and_show_on_local_folders(run, tmp_path, capsys):
    (tmp_path / "src").mkdir()
    (tmp_path / "src" / "large.bin").write_bytes(bytes(range(256)) * 10)
    (tmp_path / "src" / "empty").touch()
    run(f"transfer copy {tmp_path}/src {tmp_path}/mid")
    run(
        f"copy-large {tmp_path}/mid {tmp_path}/dst --staging {tmp_path}/staging --part-size 1K"
    )
    run(f"scan {tmp_path}/dst")
    run("show scanned_files")
    assert (tmp_path / "dst" / "large.bin").read_bytes() == bytes(range(256)) * 10
    assert "empty" in capsys.readouterr().out


def test_inventory_reconcile_and_deliver_on_filesystem_remotes(run, store, tmp_path):
    (tmp_path / "live/b/empty").mkdir(parents=True)
    (tmp_path / "live/b/new.txt").write_bytes(b"abc")
    os.utime(tmp_path / "live/b/new.txt", (0, 86400.5))
    remote_args = f"--remote live {tmp_path}/live --remote backup {tmp_path}/backup"
    run(f"inventory {remote_args} --hashes")
    digest = hashlib.md5(b"abc").hexdigest()
    assert rows(store.load("inventory")) == [
        (1, "live", "b", "empty", "empty", -1, "inode/directory", "", True, None, None),
        (
            2,
            "live",
            "b",
            "new.txt",
            "new.txt",
            3,
            "text/plain",
            "1970-01-02T00:00:00.5Z",
            False,
            digest,
            None,
        ),
    ]
    assert rows(store.load("skipped_entries"), "folder", "kind") == [
        (f"{tmp_path}/backup/", "vanished")
    ]

    cli.main(
        [
            "reconcile",
            "live",
            "backup",
            "--inventory",
            *store.versions("inventory"),
            "--store",
            store.folder,
        ]
    )
    run(f"deliver {remote_args}")
    run(f"deliver {remote_args}")
    assert (tmp_path / "backup/b/new.txt").read_bytes() == b"abc"
    assert store.load("order_log").count() == 1


def test_catalog_stream_check_and_copy_bytes_on_local_folders(run, store, tmp_path):
    (tmp_path / "work/b").mkdir(parents=True)
    (tmp_path / "work/b/f").write_bytes(b"abc")
    run(f"scan-to-catalog {tmp_path}/work/b --root work:b")
    run(f"stream-folder {tmp_path}/work --page-size 5")
    run(f"check-folders {tmp_path}/work {tmp_path}/work --match")
    run(f"copy-bytes --requests --remote work {tmp_path}/work --out {tmp_path}/out")
    assert rows(FileCatalog(store).read(), "root", "path") == [("work:b", "f")]
    assert rows(store.load("listing_pages"), "path", "page_number") == [("b/f", 1)]
    assert rows(store.load("content_reports"), "line") == [("= b/f",)]
    assert rows(store.load("range_results").select("status").distinct()) == [
        ("invalid",),
        ("not_found",),
    ]


def test_changed_folders_compares_output_of_store_sides(run, store):
    run("store-sides --inventory work vault --buckets 2")
    run("changed-folders work vault")
    assert not store.load("changed_folders").isEmpty()


def test_move_fails_when_source_files_remain(run, tmp_path):
    (tmp_path / "src").mkdir()
    (tmp_path / "src" / "f").touch()
    with pytest.raises(SystemExit, match="1 files are left to delete"):
        run(f"transfer move {tmp_path}/src {tmp_path}/dst")


def test_invalid_size_exits_with_error_message(run):
    with pytest.raises(SystemExit, match="no size"):
        run("diff --inventory work vault --max-size 12")
