"""Request-level progress over time, aggregated from the snapshots in job status polls."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    expr,
    floor,
    isnotnull,
    lit,
    max_by,
    struct,
    unix_seconds,
    window,
    zeroifnull,
)

from stocktake.cluster.skew import with_running_totals, with_previous_value
from stocktake.functions.basics import is_true
from stocktake.operators.polls import JOB_KEYS, is_reply_from_polled_process

WINDOW_DURATION = "500 milliseconds"
COUNTERS = ("bytes", "total_bytes", "transfers", "errors")
METRICS = ("n_jobs", "n_finished", *COUNTERS)


def request_progress(polls: DataFrame, interval: str = WINDOW_DURATION) -> DataFrame:
    """Sum the latest job snapshots per request, for each window that has a snapshot. ``polls`` is a batch table."""
    return sum_deltas(with_previous_metrics(job_snapshots(polls, interval)))


def extract_snapshot_metrics(polls: DataFrame) -> DataFrame:
    """Keep polls with stats from the job's own process and add its contribution to the request as ``amounts``."""
    metrics = struct(
        lit(1).alias("n_jobs"),
        is_true("finished").cast("int").alias("n_finished"),
        *[zeroifnull(f"stats.{name}").alias(name) for name in COUNTERS],
    )
    return polls.filter(is_reply_from_polled_process() & isnotnull("stats")).withColumn(
        "amounts", metrics
    )


def job_snapshots(polls: DataFrame, interval: str) -> DataFrame:
    """Return the latest snapshot per job and window. ``polls`` may be a batch or streaming DataFrame."""
    return (
        extract_snapshot_metrics(polls)
        .groupBy("request_id", *JOB_KEYS, window("polled_at", interval))
        .agg(max_by("amounts", struct("polled_at", "poll_id")).alias("amounts"))
        .selectExpr("request_id", *JOB_KEYS, "window.start as window_start", "amounts")
    )


def with_previous_metrics(snapshots: DataFrame) -> DataFrame:
    """Add the job's preceding ``amounts`` to each snapshot as ``previous``. A null ``window_start`` sorts first."""
    return with_previous_value(
        snapshots, ["request_id", *JOB_KEYS], "window_start", _hour_bucket(), "amounts"
    )


def sum_deltas(snapshots_with_previous: DataFrame) -> DataFrame:
    """Compute running totals from snapshot deltas, so a job with no updates needs no rows in later windows."""
    deltas = snapshots_with_previous.groupBy("request_id", "window_start").agg(
        *[
            expr(f"sum(amounts.{name} - coalesce(previous.{name}, 0)) as {name}")
            for name in METRICS
        ]
    )
    return with_running_totals(
        deltas, ["request_id"], "window_start", _hour_bucket(), METRICS
    ).filter("window_start is not null")


def _hour_bucket() -> Column:
    """Return the hour bucket that spreads a long job's lag and a long request's running totals across tasks."""
    return floor(unix_seconds("window_start") / 3600)
