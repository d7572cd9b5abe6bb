import json

from stocktake.workflows import uploads as workflows
from tests.builders import MIB, entry, inventory, rows, stopped_before, table, values


def staged(spark, *parts):
    return table(
        spark,
        "staged_chunks",
        [
            {"upload_id": upload_id, "name": f"part.{part_number}_0-1"}
            for upload_id, part_number in parts
        ],
    )


def read_json_lines(store, name):
    return [
        json.loads(text)
        for text in values(store.spark.read.text(store.versions(name)), "value")
    ]


def test_resume_staged_returns_nothing_once_pending_parts_are_staged(spark, store):
    uploads = table(
        spark, "uploads", [{}, {"size": 5 * MIB}, {"size": 0}, {"chunk_size": MIB}]
    )
    chunks = staged(spark, (1, 2), (2, 1))
    pending_parts = workflows.resume_staged(uploads, chunks, store)
    assert rows(pending_parts, "upload_id", "range_header") == [
        (1, "bytes=0-5242879"),
        (1, "bytes=10485760-12582911"),
    ]
    assert rows(store.load("rejected_uploads"), "upload_id", "reason") == [
        (3, "no_parts"),
        (4, "part_too_small"),
    ]
    assert [
        (record["upload_id"], record["last_part"])
        for record in read_json_lines(store, "layout_records")
    ] == [(1, 3)]

    new_chunks = pending_parts.selectExpr(
        "upload_id", "substring_index(part_path, '/', -1) as name"
    )
    assert workflows.resume_staged(
        uploads, chunks.unionByName(new_chunks, allowMissingColumns=True), store
    ).isEmpty()


def test_restarted_merge_skips_already_merged_parts(spark, store):
    uploads = table(spark, "uploads", [{"state_json": '{"cut for the test'}, {}])
    chunks = staged(spark, (1, 1), (1, 2), (1, 3), (2, 1))
    assert rows(
        workflows.plan_staged_merges(uploads, chunks, store), "part_number", "resumed"
    ) == [(n, False) for n in (1, 2, 3)]
    assert rows(store.load("merge_warnings"), "upload_id", "warning") == [
        (1, "unusable_state"),
        (2, "not_fully_staged"),
    ]

    workflows.record_merged_parts(
        store.load("parts_to_merge")
        .filter("part_number != 2")
        .selectExpr("*", "'x' as etag"),
        store,
    )
    assert rows(workflows.plan_staged_merges(uploads, chunks, store)) == [
        (1, 2, "big-parts/part.2_0-1", "big", True)
    ]


def test_staging_objects_are_purged_only_after_verification(spark, store):
    uploads = table(
        spark,
        "uploads",
        [{"dst": f"v:b/{name}"} for name in ("whole", "short", "absent")],
    )
    inputs = (
        uploads,
        staged(spark, (1, 1), (2, 1), (3, 1)),
        inventory(spark, entry("v:b/whole", size=12 * MIB), "v:b/short"),
    )
    with stopped_before("merge_checks"):
        workflows.clean_up_merged(*inputs, store)
    assert store.versions("staging_objects") == []

    workflows.clean_up_merged(*inputs, store)
    assert values(store.load("staging_objects"), "upload_id") == [2, 3]
    assert rows(store.load("failed_merges"), "upload_id", "outcome") == [
        (2, "size_mismatch"),
        (3, "dst_missing"),
    ]


def test_stale_direct_upload_is_aborted_and_restarted_with_resumable_state(
    spark, store
):
    stale_state = {
        "upload_info": {"upload_id": "old", "file_size": 1, "chunk_size": 5 * MIB},
        "finished_parts": [{"PartNumber": 1}],
    }
    uploads = table(
        spark,
        "uploads",
        [
            {
                "upload_mode": "direct",
                "max_chunks": 2,
                "state_json": json.dumps(stale_state),
            }
        ],
    )
    assert rows(workflows.resume_direct(uploads, store), "outcome", "restarted") == [
        ("SUSPENDED", True)
    ]
    assert values(store.load("uploads_to_abort"), "outdated_upload") == ["old"]
    assert rows(store.load("parts_to_send")) == [
        (1, 1, 0, 5 * MIB),
        (1, 2, 5 * MIB, 10 * MIB),
    ]

    for outcome, next_parts in [("UPLOADED_RESUME", [3]), ("ALREADY_DONE", [])]:
        workflows.record_sent_parts(
            uploads, store.load("parts_to_send").selectExpr("*", "'x' as etag"), store
        )
        plan = workflows.resume_direct(uploads, store)
        assert rows(plan, "outcome", "restarted", "next_parts") == [
            (outcome, False, next_parts)
        ]
    assert values(store.load("uploads_to_abort"), "outdated_upload") == ["old"]


def test_completion_manifest_is_json_sorted_by_part_number(spark, store):
    parts = [
        {"part_number": 2, "etag": '"b"'},
        None,
        {"PartNumber": "3", "ETag": "c"},
        7,
        {"PartNumber": 1, "ETag": "a"},
    ]
    workflows.write_completion_manifests(
        table(spark, "uploads", [{"state_json": json.dumps({"finished": parts})}]),
        store,
    )
    expected = [{"PartNumber": 1, "ETag": "a"}, {"PartNumber": 2, "ETag": "b"}]
    assert read_json_lines(store, "completion_lists") == [
        {"upload_id": 1, "Parts": expected}
    ]
