"""Compare batched execution of the folder request queue with a sequential reference implementation."""

import random

from stocktake.plans.queues import flag_ready_requests, build_request_queue
from stocktake.workflows.queues import apply_requests
from tests.builders import at, entry, inventory, rows, stopped_before, table, values

LINEAGE_COLUMNS = ("address", "origin_id", "size", "hash", "written_by")


def queue(spark, *requests):
    records = [
        dict(zip(("verb", "src", "dst"), command.split(), strict=False))
        for command in requests
    ]
    return table(spark, "requests", records)


def apply_requests_sequentially(inventory_df, requests_df):
    state = {}
    for file in sorted(inventory_df.filter("not is_dir").collect()):
        state.setdefault(f"{file.remote}:{file.bucket}/{file.path}", (file, None))
    for request in requests_df.orderBy("submitted_at", "request_id").collect():
        src, dst = [
            folder and folder.rstrip("/") + "/" for folder in (request.src, request.dst)
        ]
        if request.verb == "purge" and src:
            state = {
                address: file
                for address, file in state.items()
                if not f"{address}/".startswith(src)
            }
        rejected = not src or not dst or src.startswith(dst) or dst.startswith(src)
        if rejected or request.verb not in ("copy", "sync", "move"):
            continue
        for path in {
            address[len(root) :]
            for address in state
            for root in (src, dst)
            if address.startswith(root)
        }:
            src_file, dst_file = [
                state.get(root + path, (None,))[0] for root in (src, dst)
            ]
            if any(
                file and file.read_error is not None for file in (src_file, dst_file)
            ):
                continue
            if src_file and (
                not dst_file
                or src_file.size != dst_file.size
                or len({src_file.hash, dst_file.hash} - {None}) == 2
            ):
                state[dst + path] = (src_file, request.request_id)
            if request.verb == ("move" if src_file else "sync"):
                del state[(src if src_file else dst) + path]
    return sorted(
        (address, file.entry_id, file.size, file.hash, writer)
        for address, (file, writer) in state.items()
    )


def test_overlapping_requests_match_sequential_execution(spark, store):
    rng, entries, requests = random.Random(1), [], []
    for bucket in range(150):
        folders = [
            f"{remote}:{bucket}{path}"
            for remote in "wv"
            for path in ("", "/a", "/a/a", "/a-b", "/a/f")
        ]
        for _ in range(12):
            overrides = {
                "size": rng.choice([1, 1, 2]),
                "hash": rng.choice(["x", "y", None]),
            }
            overrides["read_error"] = rng.choice([None] * 9 + [""])
            entries.append(
                entry(f"{rng.choice(folders)}/{rng.choice('fg')}", **overrides)
            )
        for _ in range(4):
            locations = {
                side: rng.choice([*folders, f"{folders[1]}//", None])
                for side in ("src", "dst")
            }
            verb = rng.choice(
                ["copy", "copy", "sync", "sync", "move", "move", "purge", "diff"]
            )
            requests.append(
                {"verb": verb, "submitted_at": at(rng.randrange(3)), **locations}
            )
    inventory_df = inventory(spark, *entries)
    requests_df = table(spark, "requests", requests)
    assert rows(
        apply_requests(inventory_df, requests_df, store), *LINEAGE_COLUMNS
    ) == apply_requests_sequentially(inventory_df, requests_df)


def test_only_conflicting_requests_are_blocked(spark):
    commands = [
        "copy w:b v:b",
        "sync w:b/d c:b",
        "purge w:b/d/e",
        "purge w:b-2",
        "copy v:b/d x:b",
        "move y:b y:c",
    ]
    commands += ["copy z:b y:c/d", "copy z:b x:b-2"]
    assert values(
        flag_ready_requests(build_request_queue(queue(spark, *commands))).filter(
            "ready"
        ),
        "request_id",
    ) == [1, 2, 4, 6, 8]


def test_rerun_is_idempotent_and_applies_new_requests(spark, store):
    inventory_df = inventory(
        spark, "w:a/f", entry("w:b/f", size=2), entry("w:b/bad", read_error="denied")
    )
    commands = ["move w:b w:c", "move w:a w:b", "sync w:a w:a/inside", "copy w:a"]
    with stopped_before("resulting_inventory"):
        apply_requests(inventory_df, queue(spark, *commands), store)
    commands.append("copy w:c w:d")
    expected = [("w:b/bad", 3, None), ("w:b/f", 1, 2), ("w:c/f", 2, 1), ("w:d/f", 2, 5)]
    for _ in range(2):
        result_df = apply_requests(inventory_df, queue(spark, *commands), store)
        assert rows(result_df, "address", "origin_id", "written_by") == expected
    assert rows(
        store.load("request_results"),
        "request_id",
        "n_written",
        "n_removed",
        "n_unreadable",
        "rejection",
    ) == [
        (1, 1, 1, 1, None),
        (2, 1, 1, 1, None),
        (3, 0, 0, 0, "the folders overlap"),
        (4, 0, 0, 0, "no destination"),
        (5, 1, 0, 0, None),
    ]
