"""Resample a stored poll log into request progress at fixed-interval ticks, forward-filling stalls.

Only ticks with changes are shuffled and aggregated. The gaps between them are filled last, in blocks
distributed across the cluster, so a week-long stall does not end up in a single array or task.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lead,
    least,
    lit,
    max_by,
    sequence,
    timestamp_micros,
)

from stocktake.cluster.shared import materialize
from stocktake.cluster.skew import (
    join_lookup,
    with_running_totals,
    spread,
    with_previous_value,
)
from stocktake.functions.basics import div
from stocktake.operators.polls import JOB_KEYS
from stocktake.operators.progress import METRICS, extract_snapshot_metrics

TICK_INTERVAL = timedelta(milliseconds=500)
TICKS_PER_BLOCK = 4096

_JOB = ["request_id", *JOB_KEYS]


def progress_timeline(
    polls: DataFrame, interval: timedelta = TICK_INTERVAL
) -> DataFrame:
    """For each request and tick, sum its jobs' latest snapshots as of ``tick_at``.

    Tick 0 is at the request's first snapshot; ``is_final`` marks the first tick at or after its last snapshot.
    Snapshots after a job's first finished snapshot are ignored. Finished jobs and jobs that stop reporting are
    forward-filled, duplicate polls count once, and a request without snapshots produces no rows.
    """
    interval_micros = interval // timedelta(microseconds=1)
    if interval_micros <= 0:
        raise ValueError(f"The interval must be positive, not {interval}")
    block = div("tick", TICKS_PER_BLOCK)
    deltas = materialize(
        _compute_tick_deltas(extract_snapshot_metrics(polls), interval_micros)
    )
    block_end = least((block + 1) * TICKS_PER_BLOCK, col("last_tick") + 1)
    fill_end = coalesce(
        lead("tick").over(Window.partitionBy("request_id", block).orderBy("tick")),
        block_end,
    )
    running_totals = with_running_totals(
        deltas.withColumn("holds_until", fill_end),
        ["request_id"],
        "tick",
        block,
        METRICS,
    )
    ticks = spread(running_totals).withColumn(
        "tick", explode(sequence("tick", col("holds_until") - 1))
    )
    return ticks.select(
        "request_id",
        "tick",
        timestamp_micros(col("origin") + col("tick") * interval_micros).alias(
            "tick_at"
        ),
        *METRICS,
        expr("tick = last_tick as is_final"),
    )


def _compute_tick_deltas(snapshots: DataFrame, interval_micros: int) -> DataFrame:
    """Compute metric deltas per request and tick. Each block's first tick gets a row even if nothing changed."""
    timestamped = snapshots.selectExpr(
        *_JOB, "struct(unix_micros(polled_at) as micros, poll_id) as moment", "amounts"
    )
    job_cutoff = expr(
        "coalesce(min(if(amounts.n_finished = 1, moment, null)), max(moment)) as last_moment"
    )
    job_bounds = materialize(
        timestamped.groupBy(_JOB).agg(
            F.min("moment.micros").alias("origin"), job_cutoff
        )
    )
    request_bounds = job_bounds.groupBy("request_id").agg(
        F.min("origin").alias("origin"),
        div(
            F.max("last_moment.micros") - F.min("origin") + (interval_micros - 1),
            interval_micros,
        ).alias("last_tick"),
    )
    latest_per_tick = (
        join_lookup(
            timestamped,
            join_lookup(job_bounds.drop("origin"), request_bounds, ["request_id"]),
            _JOB,
        )
        .filter("moment <= last_moment")
        .groupBy(
            *_JOB,
            "origin",
            "last_tick",
            div(
                expr("moment.micros - origin") + (interval_micros - 1), interval_micros
            ).alias("tick"),
        )
        .agg(max_by("amounts", "moment").alias("amounts"))
    )
    with_previous = with_previous_value(
        latest_per_tick, _JOB, "tick", div("tick", TICKS_PER_BLOCK), "amounts"
    )
    block_starts = request_bounds.withColumn(
        "tick", explode(sequence(lit(0), "last_tick", lit(TICKS_PER_BLOCK)))
    )
    delta_template = "sum(zeroifnull(amounts.{0}) - zeroifnull(previous.{0})) as {0}"
    return (
        with_previous.unionByName(block_starts, allowMissingColumns=True)
        .groupBy(block_starts.columns)
        .agg(*[expr(delta_template.format(name)) for name in METRICS])
    )
