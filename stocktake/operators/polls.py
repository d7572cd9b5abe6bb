"""Status polls of running jobs. A job is identified by its process (``execute_id``) and ``job_id``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    flatten,
    isnull,
    lit,
    max_by,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from stocktake.functions.basics import (
    first_matching_label,
    is_true,
    once,
    empty_array_if_null,
    map_label,
)
from stocktake.functions.times import parse_zoned_time
from stocktake.schemas import COUNTERS, GAUGES

JOB_KEYS = ["execute_id", "job_id"]

# Poll errors after which a job's result can no longer be retrieved, mapped to their outcome labels.
TERMINAL_ERRORS = {"job not found": "not_found", "runtime closed": "runtime_closed"}

_TRANSFER_METRICS = ("bytes", "size", "speed", "eta_seconds")


def is_reply_from_polled_process() -> Column:
    """Return whether the reply came from the polled process; null if the reply has no process ID."""
    return expr("reply_execute_id = execute_id")


def classify_polls(polls: DataFrame) -> DataFrame:
    """Add each poll's ``outcome``, plus ``started_at`` and ``ended_at`` where a valid reply confirms them.

    A failed poll is classified as ``not_found``, ``runtime_closed`` or ``transient``. A reply is
    classified as ``identity_mismatch``, ``malformed``, ``running``, ``succeeded`` or ``failed``.
    """
    times = struct(
        parse_zoned_time("start_time").alias("start"),
        parse_zoned_time("end_time").alias("end"),
    )
    is_well_formed = expr(
        """reply_execute_id is not null and success is not null and error is not null and duration >= 0
        and times.start is not null and (not finished or times.end is not null)"""
    )
    reply_outcome = first_matching_label(
        {
            "identity_mismatch": ~is_reply_from_polled_process(),
            "malformed": ~is_true(is_well_formed),
            "running": ~col("finished"),
            "succeeded": col("success"),
        },
        "failed",
    )
    error_outcome = coalesce(map_label("error", TERMINAL_ERRORS), lit("transient"))
    return (
        polls.select("*", once(times).alias("times"))
        .withColumn(
            "outcome", when(isnull("finished"), error_outcome).otherwise(reply_outcome)
        )
        .selectExpr(
            *polls.columns,
            "outcome",
            "if(outcome in ('running', 'succeeded', 'failed'), times.start, null) as started_at",
            "if(outcome in ('succeeded', 'failed'), times.end, null) as ended_at",
        )
    )


def distinct_poll_outcomes(polls: DataFrame) -> DataFrame:
    """Classify each poll independently and deduplicate polls that were logged more than once."""
    return (
        classify_polls(polls)
        .select("poll_id", *JOB_KEYS, "outcome", "started_at", "ended_at")
        .distinct()
    )


def out_of_range_metrics() -> Column:
    """Return the poll's out-of-range metrics as ``array<struct<field_name, position, bad_value>>``."""

    def find_transfer_violations(transfer: Column, index: Column) -> Column:
        checks = {name: transfer[name] < 0 for name in _TRANSFER_METRICS}
        checks["percentage"] = ~transfer["percentage"].between(0, 100)
        return array(
            *[
                _violation_struct(
                    is_invalid, f"transferring.{name}", index + 1, transfer[name]
                )
                for name, is_invalid in checks.items()
            ]
        )

    metrics = {
        name: col(name) for name in (f"stats.{field}" for field in COUNTERS + GAUGES)
    }
    stats_violations = array(
        *[
            _violation_struct(value < 0, name, lit(0), value)
            for name, value in metrics.items()
        ]
    )
    return array_compact(
        concat(
            stats_violations,
            empty_array_if_null(
                flatten(transform("transferring", find_transfer_violations))
            ),
        )
    )


def active_transfers(polls: DataFrame) -> DataFrame:
    """Return the in-flight files from the latest progress snapshot of each job that never reported finishing."""
    snapshot = struct(
        "polled_at",
        "transferring",
        size(empty_array_if_null("checking")).alias("n_checking"),
    )
    return (
        polls.filter(is_reply_from_polled_process())
        .groupBy(JOB_KEYS)
        .agg(
            count_if("finished").alias("n_ends"),
            max_by(snapshot, expr("if(stats is null, null, poll_id)")).alias("latest"),
        )
        .filter("n_ends = 0")
        .select(
            *JOB_KEYS,
            "latest.polled_at",
            "latest.n_checking",
            posexplode("latest.transferring").alias("index", "file"),
        )
        .selectExpr(
            *JOB_KEYS,
            "index + 1 as position",
            "polled_at",
            "file.name",
            "file.bytes",
            "file.size",
            "file.percentage",
            "n_checking",
        )
    )


def _violation_struct(
    is_invalid: Column, field_name: str, position: Column, value: Column
) -> Column:
    return when(
        is_invalid,
        struct(
            lit(field_name).alias("field_name"),
            position.alias("position"),
            value.cast("double").alias("bad_value"),
        ),
    )
