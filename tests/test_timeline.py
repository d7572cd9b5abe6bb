"""Tests for the gap-filled timeline of a request's progress."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from stocktake.operators.timeline import progress_timeline
from tests.builders import at, rows, table


def poll(seconds, n_bytes, **overrides):
    return {"polled_at": at(seconds), "stats": {"bytes": n_bytes}, **overrides}


def test_each_tick_sums_latest_snapshots_and_last_tick_is_marked_final(spark):
    polls = [
        *[poll(0.1, 1), poll(0.2, 2), poll(0.6, 3, poll_id=3), poll(0.6, 3, poll_id=3)],
        *[
            poll(0.7, 10, job_id=2, finished=True),
            poll(0.7, 99, job_id=2),
            poll(9, 99, job_id=2),
        ],
        *[
            poll(2.2, None, finished=True),
            poll(5, 99, reply_execute_id="other"),
            {"polled_at": at(-7)},
        ],
        *[poll(3, -4, request_id=2), {"request_id": 3}],
    ]
    timeline = progress_timeline(table(spark, "job_polls", polls))
    assert rows(
        timeline,
        "request_id",
        "tick",
        "tick_at",
        "n_jobs",
        "n_finished",
        "bytes",
        "is_final",
    ) == [
        (1, 0, at(0.1), 1, 0, 1, False),
        (1, 1, at(0.6), 1, 0, 3, False),
        (1, 2, at(1.1), 2, 1, 13, False),
        (1, 3, at(1.6), 2, 1, 13, False),
        (1, 4, at(2.1), 2, 1, 13, False),
        (1, 5, at(2.6), 2, 2, 10, True),
        (2, 0, at(3), 1, 0, -4, True),
    ]


def test_week_long_gap_is_forward_filled_across_partitions(spark):
    week_seconds = 7 * 86_400
    timeline = progress_timeline(
        table(spark, "job_polls", [poll(0, 5), poll(week_seconds, 8)])
    )
    partition_stats = (
        timeline.groupBy(spark_partition_id())
        .agg(count("*"), F.sum("tick"), F.sum("bytes"))
        .collect()
    )
    _, counts, tick_sums, byte_sums = zip(*partition_stats, strict=True)
    assert (sum(counts), sum(tick_sums), sum(byte_sums)) == (
        2 * week_seconds + 1,
        week_seconds * (2 * week_seconds + 1),
        10 * week_seconds + 8,
    )
    assert max(counts) < sum(counts) / 6


def test_empty_input_has_no_ticks_and_interval_must_be_positive(spark):
    assert progress_timeline(
        table(spark, "job_polls", []), timedelta(minutes=1)
    ).isEmpty()
    with pytest.raises(ValueError, match="positive"):
        progress_timeline(table(spark, "job_polls", []), timedelta())
