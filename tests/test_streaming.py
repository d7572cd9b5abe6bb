"""Tests that streaming jobs produce the same tables regardless of batching, ordering, duplicates or restarts."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from stocktake.operators.progress import WINDOW_DURATION, job_snapshots
from stocktake.queries import catalog, feed, polls, uploads
from stocktake.sources.tables import load, stream_table, table_path
from stocktake.streaming.completions import (
    UploadCompletionMonitor,
    decode_runs,
    encode_runs,
)
from stocktake.streaming.jobs import (
    JobMonitor,
    LostJobAlarms,
    ProgressTracker,
    TransitionLog,
)
from stocktake.streaming.listings import (
    CatalogLoader,
    CopyQueue,
    ScanFailedError,
    ScanMonitor,
)
from stocktake.streaming.uploads import FinishedPartsTracker
from tests.builders import (
    make_arrow_table,
    at,
    inventory,
    line,
    rows,
    count_scanned_rows,
    stopped_before,
    table,
    values,
)
from tests.sql_check import assert_matches_sql


class Inbox:
    """A file stream source directory that receives a log table's Parquet files."""

    def __init__(self, spark, folder, table):
        self.spark = spark
        self.folder = folder / "inbox"
        self.table = table
        self.folder.mkdir()

    def deliver(self, records):
        records = (
            make_arrow_table(self.table, records)
            if isinstance(records, list)
            else records
        )
        pq.write_table(
            records, self.folder / f"{len(list(self.folder.iterdir()))}.parquet"
        )
        return self.stream()

    def stream(self):
        return stream_table(self.spark, self.table, self.folder, max_files=1)


JOBS = {
    "catalog": (
        "listing_feed",
        lambda store, read: CatalogLoader(store, read("catalog_files")),
        catalog.LOADED_CATALOG_SQL,
    ),
    "live_copy_queue": (
        "listing_feed",
        lambda store, read: CopyQueue(store, read("inventory"), "work", "vault"),
        feed.LIVE_COPY_QUEUE_SQL,
    ),
    "scan_states": (
        "listing_feed",
        lambda store, read: ScanMonitor(store),
        feed.SCAN_STATES_SQL,
    ),
    "finished_parts": (
        "staged_chunks",
        lambda store, read: FinishedPartsTracker(store),
        uploads.FINISHED_PARTS_SQL,
    ),
    "job_states": (
        "job_polls",
        lambda store, read: JobMonitor(store),
        polls.JOB_STATES_SQL,
    ),
    "job_transitions": (
        "job_polls",
        lambda store, read: TransitionLog(store),
        polls.JOB_TRANSITIONS_SQL,
    ),
    "upload_completions": (
        "staged_chunks",
        lambda store, read: UploadCompletionMonitor(store, read("uploads")),
        uploads.COMPLETED_UPLOADS_SQL,
    ),
    "job_alarms": (
        "job_polls",
        lambda store, read: LostJobAlarms(store),
        polls.JOB_ALARMS_SQL,
    ),
    "request_progress": (
        "job_polls",
        lambda store, read: ProgressTracker(store),
        polls.REQUEST_PROGRESS_SQL,
    ),
}


@pytest.mark.parametrize("kept_table", JOBS)
def test_job_recovers_full_result_after_mid_batch_interruption(
    spark, odd_dir, store, tmp_path, kept_table
):
    source_table, make_job, expected_sql = JOBS[kept_table]
    events = pq.read_table(table_path(odd_dir, source_table))
    (time_column,) = [name for name in events.column_names if name.endswith("_at")]
    events, split_index = events.sort_by(time_column), len(events) * 3 // 4
    shuffled_indices = random.Random(5).sample(range(split_index), split_index)
    inbox = Inbox(spark, tmp_path, source_table)

    def run_batches(*batches):
        for row_indices in batches:
            inbox.deliver(events.take(row_indices))
        return make_job(store, lambda name: load(spark, odd_dir, name)).run(
            inbox.stream()
        )

    # The first three batches overlap in event time; the last builds on their state with later events only.
    run_batches(shuffled_indices[0::3])
    with stopped_before(kept_table):
        run_batches(shuffled_indices[1::3])
    result = run_batches(
        shuffled_indices[2::3] + shuffled_indices[:60],
        list(range(split_index, len(events))),
    )
    if kept_table == "catalog":
        result = result.selectExpr(
            "root",
            "path",
            "file_id as known_id",
            "name",
            "size",
            "mime_type",
            "mod_time",
        )
    assert_matches_sql(result, expected_sql, odd_dir)


def test_stream_without_files_returns_empty_table(spark, store, tmp_path):
    assert (
        LostJobAlarms(store).run(Inbox(spark, tmp_path, "job_polls").stream()).isEmpty()
    )


def test_alarm_is_triggered_by_other_jobs_polls_and_retracted_by_late_poll(
    spark, store, tmp_path
):
    inbox = Inbox(spark, tmp_path, "job_polls")
    detector = LostJobAlarms(store)
    assert detector.run(
        inbox.deliver([{}, {"job_id": 2, "polled_at": at(60)}])
    ).isEmpty()
    assert rows(
        detector.run(inbox.deliver([{"poll_id": 3, "job_id": 2, "polled_at": at(61)}]))
    ) == [("p", 1, at(0), at(60), False)]
    assert detector.run(
        inbox.deliver([{"poll_id": 4, "polled_at": at(30), "finished": True}])
    ).isEmpty()


def test_result_is_readable_while_running_and_watermark_bounds_state(
    spark, store, tmp_path
):
    inbox = Inbox(spark, tmp_path, "job_polls")
    detector = LostJobAlarms(store)
    stream = inbox.deliver(
        [{"polled_at": at(60 * minute)} for minute in (*range(30), 90)]
    )
    (query,) = detector.start(
        stream.withWatermark("polled_at", "10 minutes"), interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert rows(detector.result(), "last_seen_at", "heard_again") == [
            (at(60 * 29), True)
        ]
        assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 1
        assert (
            "rocksdbPutCount"
            in query.lastProgress["stateOperators"][0]["customMetrics"]
        )
    finally:
        query.stop()


def test_bad_polls_are_logged_and_do_not_finalize_job_state(spark, store, tmp_path):
    events = [
        {"finished": None, "error": "timeout"},
        {"finished": True, "end_time": "soon"},
        {"job_id": 2, "finished": True},
    ]
    monitor = JobMonitor(store)
    assert rows(
        monitor.run(Inbox(spark, tmp_path, "job_polls").deliver(events)),
        "job_id",
        "state",
    ) == [(1, "running"), (2, "failed")]
    assert rows(monitor.bad_polls.read(), "poll_id", "outcome") == [
        (1, "transient"),
        (2, "malformed"),
    ]


def test_callback_error_does_not_stop_progress_tracking(spark, store, tmp_path, caplog):
    received_updates = []

    def on_progress(updates_df):
        received_updates.append(rows(updates_df, "window_start", "bytes"))
        raise ValueError("the display is gone")

    inbox = Inbox(spark, tmp_path, "job_polls")
    tracker = ProgressTracker(store, on_progress)
    tracker.run(inbox.deliver([{"stats": {"bytes": 5}}]))
    tracker.run(
        inbox.deliver(
            [{"poll_id": 2, "job_id": 2, "polled_at": at(1.2), "stats": {"bytes": 7}}]
        )
    )
    assert received_updates == [[(at(0), 5)], [(at(1), 12)]]
    assert "the display is gone" in caplog.text


def test_new_batch_does_not_scan_request_history(spark, store, tmp_path, settings):
    history = [
        {"polled_at": at(second), "stats": {"bytes": second}} for second in range(5000)
    ]
    tracker = ProgressTracker(store)
    tracker.run(Inbox(spark, tmp_path, "job_polls").deliver(history))
    settings({"spark.sql.adaptive.enabled": "false"})
    batch_df = table(
        spark,
        "job_polls",
        [{"job_id": 2, "polled_at": at(6000), "stats": {"bytes": 1}}],
    )
    snapshots_df = tracker.snapshots_from(job_snapshots(batch_df, WINDOW_DURATION))
    assert rows(snapshots_df, "job_id", "window_start", "amounts.bytes") == [
        (1, None, 4999),
        (2, at(6000), 1),
    ]
    assert count_scanned_rows(snapshots_df) == 1


def test_catalog_loader_reports_rejected_lines_failed_scans_and_new_roots(
    spark, store, tmp_path
):
    events = [
        {"line": line("a.sql.gz")},
        {"line": "{cut"},
        {"done": True, "error": "broke"},
        {"scan_id": 2, "root": "v:b", "done": True},
    ]
    loader = CatalogLoader(store)
    assert rows(
        loader.run(Inbox(spark, tmp_path, "listing_feed").deliver(events)),
        "path",
        "suffix",
    ) == [("a.sql.gz", "sql")]
    assert values(loader.rejected_lines.read(), "line") == ["{cut"]
    assert values(loader.registry.read(), "root") == ["v:b", "work:b"]
    with pytest.raises(ScanFailedError, match="Scan 1 of work:b failed: broke"):
        loader.raise_for_failed_scans()


def test_matching_listing_dequeues_file_and_older_scan_does_not_requeue_it(
    spark, store, tmp_path
):
    inbox = Inbox(spark, tmp_path, "listing_feed")
    queue = CopyQueue(store, inventory(spark, "vault:b/f"), "work", "vault")
    assert values(
        queue.run(inbox.deliver([{"line": line("f", Size=2)}, {"line": ""}])), "reason"
    ) == ["size_differs"]
    inbox.deliver([{"scan_id": 3, "line": line("f")}])
    assert queue.run(
        inbox.deliver([{"scan_id": 2, "line": line("f", Size=2)}])
    ).isEmpty()
    assert values(queue.rejected_lines.read(), "line") == [""]


def test_late_poll_corrects_stored_transitions(spark, store, tmp_path):
    def make_poll(poll_id, **overrides):
        return {"poll_id": poll_id, "polled_at": at(poll_id * 1.5), **overrides}

    def process_polls(*events):
        return rows(
            transition_log.run(inbox.deliver(list(events))),
            "poll_id",
            "from_state",
            "to_state",
            "seconds_before",
        )

    inbox = Inbox(spark, tmp_path, "job_polls")
    transition_log = TransitionLog(store)
    final_poll = make_poll(
        9, cancel_requested=True, finished=True, error="context canceled"
    )
    assert process_polls(
        make_poll(2), make_poll(5, cancel_requested=True), make_poll(6), final_poll
    ) == [
        (2, None, "running", None),
        (5, "running", "cancellation_requested", 4.5),
        (9, "cancellation_requested", "cancelled", 6.0),
    ]
    assert process_polls(
        make_poll(1, finished=None, error="timeout"),
        make_poll(3, finished=None, error="job not found"),
    ) == [
        (1, None, "running", None),
        (3, "running", "lost", 3.0),
    ]
    assert rows(transition_log.undecided_polls.read(), "poll_id", "outcome") == [
        (1, "transient")
    ]


def test_upload_completion_is_emitted_on_last_part_and_corrected_by_late_rows(
    spark, store, tmp_path
):
    def process_parts(*parts):
        events = [
            {"name": f"part.{part_number}_0-1", "written_at": at(seconds)}
            for part_number, seconds in parts
        ]
        return rows(monitor.run(inbox.deliver(events) if events else inbox.stream()))

    inbox = Inbox(spark, tmp_path, "staged_chunks")
    monitor = UploadCompletionMonitor(store, table(spark, "uploads", [{}]))
    assert process_parts() == []
    assert process_parts((1, 20.000001), (3, 20.000001), (3, 50)) == []
    assert process_parts((2, 30)) == [(1, 3, at(30), 2, 0, True)]
    assert process_parts((2, -86_400), (0, 1), (10**17, 1), (0, 2)) == [
        (1, 3, at(20.000001), 3, 2, False)
    ]


def test_part_numbers_round_trip_through_run_encoding():
    part_numbers = np.array([*range(1, 9001), 9500, 10**17])
    assert encode_runs(part_numbers).tolist() == [
        1,
        9001,
        9500,
        9501,
        10**17,
        10**17 + 1,
    ]
    assert decode_runs(encode_runs(part_numbers)).tolist() == part_numbers.tolist()
