"""Queries over the status polls of running jobs."""

from pyspark.sql import DataFrame, SparkSession

from stocktake.operators import polls, progress, timeline
from stocktake.queries import sql_fragments as sql
from stocktake.schemas import COUNTERS, GAUGES
from stocktake.sources.tables import load, load_stream
from stocktake.storage.store import Store
from stocktake.streaming.jobs import (
    JobMonitor,
    LostJobAlarms,
    ProgressTracker,
    TransitionLog,
)
from stocktake.workflows.results import validate_progress

_CLASSIFIED_POLLS_CTE = f"""judged AS (
    SELECT *, CASE WHEN finished IS NULL THEN
            CASE error WHEN 'job not found' THEN 'not_found' WHEN 'runtime closed' THEN 'runtime_closed'
                ELSE 'transient' END
        WHEN reply_execute_id <> execute_id THEN 'identity_mismatch'
        WHEN reply_execute_id IS NULL OR success IS NULL OR error IS NULL OR duration IS NULL OR duration < 0
            OR began IS NULL OR (finished AND ended IS NULL) THEN 'malformed'
        WHEN NOT finished THEN 'running' WHEN success THEN 'succeeded' ELSE 'failed' END AS outcome
    FROM (SELECT DISTINCT ON (poll_id) *, {sql.parse_zoned_timestamp("start_time")} AS began, {sql.parse_zoned_timestamp("end_time")} AS ended
        FROM job_polls))"""

_STATS_SELECTS = [
    f"SELECT poll_id, 'stats.{name}', 0, stats.{name}::DOUBLE FROM job_polls"
    for name in COUNTERS + GAUGES
]


def poll_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each distinct poll independently as a job status or a type of poll failure."""
    return polls.distinct_poll_outcomes(load(spark, data_dir, "job_polls"))


POLL_OUTCOMES_SQL = f"""
WITH {_CLASSIFIED_POLLS_CTE}
SELECT poll_id, execute_id, job_id, outcome, CASE WHEN outcome IN ('running', 'succeeded', 'failed')
    THEN began END AS started_at,
    CASE WHEN outcome IN ('succeeded', 'failed') THEN ended END AS ended_at
FROM judged
"""


def monitor_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the polls and record each job's terminal state once: succeeded, failed, cancelled or lost."""
    return JobMonitor(Store.scratch(spark)).run(
        load_stream(spark, data_dir, "job_polls")
    )


JOB_STATES_SQL = f"""
WITH {_CLASSIFIED_POLLS_CTE}, settled AS (
    FROM judged WHERE outcome NOT IN ('transient', 'malformed', 'running')
    QUALIFY poll_id = min(poll_id) OVER (PARTITION BY execute_id, job_id))
SELECT execute_id, job_id,
    CASE WHEN outcome IS NULL THEN if(cancelling, 'cancellation_requested', 'running')
        WHEN outcome = 'failed' AND cancel_requested AND contains(error, 'context canceled') THEN 'cancelled'
        WHEN outcome IN ('succeeded', 'failed') THEN outcome ELSE 'lost' END AS state,
    CASE outcome WHEN 'identity_mismatch' THEN 'identity mismatch' WHEN 'succeeded' THEN NULL
        ELSE nullif(error, '') END AS detail,
    poll_id AS settled_poll_id, if(state = 'lost', polled_at, ended) AS ended_at
FROM (SELECT execute_id, job_id, bool_or(cancel_requested) AS cancelling FROM job_polls GROUP BY ALL)
LEFT JOIN settled USING (execute_id, job_id)
"""


def stream_job_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the polls and return each job's state transitions, with the time spent in the previous state."""
    return TransitionLog(Store.scratch(spark)).run(
        load_stream(spark, data_dir, "job_polls")
    )


JOB_TRANSITIONS_SQL = f"""
WITH {_CLASSIFIED_POLLS_CTE}, states AS (
    SELECT *, CASE WHEN outcome IN ('transient', 'malformed', 'running')
            THEN if(bool_or(cancel_requested) OVER job, 'cancellation_requested', 'running')
        WHEN outcome = 'failed' AND cancel_requested AND contains(error, 'context canceled') THEN 'cancelled'
        WHEN outcome IN ('succeeded', 'failed') THEN outcome ELSE 'lost' END AS state
    FROM judged WINDOW job AS (PARTITION BY execute_id, job_id ORDER BY poll_id)
    QUALIFY count(*) FILTER (outcome NOT IN ('transient', 'malformed', 'running'))
        OVER (job ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0)
SELECT execute_id, job_id, poll_id, lag(state) OVER in_order AS from_state, state AS to_state, polled_at AS changed_at,
    (epoch_us(polled_at) - epoch_us(lag(polled_at) OVER in_order)) / 1e6 AS seconds_before
FROM (FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY execute_id, job_id ORDER BY poll_id))
WINDOW in_order AS (PARTITION BY execute_id, job_id ORDER BY poll_id)
"""


def stream_lost_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the polls and return an alert for each unfinished job with no poll for more than 60 seconds."""
    return LostJobAlarms(Store.scratch(spark)).run(
        load_stream(spark, data_dir, "job_polls")
    )


JOB_ALARMS_SQL = """
WITH ordered AS (
    SELECT *, lead(polled_at) OVER job AS next_at, max(polled_at) OVER () AS latest,
        bool_or((finished OR reply_execute_id <> execute_id
            OR (finished IS NULL AND error IN ('job not found', 'runtime closed'))) IS TRUE) OVER job AS closed
    FROM (SELECT DISTINCT ON (poll_id) * FROM job_polls)
    WINDOW job AS (PARTITION BY execute_id, job_id ORDER BY polled_at, poll_id))
SELECT execute_id, job_id, polled_at AS last_seen_at, polled_at + INTERVAL 60 SECONDS AS expired_at,
    next_at IS NOT NULL AS heard_again
FROM ordered WHERE NOT closed AND coalesce(next_at, latest) > expired_at
QUALIFY row_number() OVER (PARTITION BY execute_id, job_id ORDER BY polled_at) = 1
"""


def stream_request_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the polls and return each request's progress per 500 ms window, summed across its jobs."""
    return ProgressTracker(Store.scratch(spark)).run(
        load_stream(spark, data_dir, "job_polls")
    )


REQUEST_PROGRESS_SQL = """
WITH snapshots AS (
    SELECT request_id, execute_id, job_id, poll_id, polled_at, finished, stats, epoch_us(polled_at) // 500000 AS tick
    FROM job_polls WHERE stats IS NOT NULL AND reply_execute_id = execute_id),
latest AS (
    SELECT request_id, w.tick, arg_max({'finished': finished, 'stats': stats}, (polled_at, poll_id)) AS job
    FROM (SELECT DISTINCT request_id, tick FROM snapshots) w JOIN snapshots s USING (request_id) WHERE s.tick <= w.tick
    GROUP BY request_id, w.tick, execute_id, job_id)
SELECT request_id, make_timestamptz(tick * 500000) AS window_start, count(*) AS n_jobs,
    count(*) FILTER (job.finished) AS n_finished, coalesce(sum(job.stats.bytes), 0)::BIGINT AS bytes,
    coalesce(sum(job.stats.total_bytes), 0)::BIGINT AS total_bytes,
    coalesce(sum(job.stats.transfers), 0)::BIGINT AS transfers,
    coalesce(sum(job.stats.errors), 0)::BIGINT AS errors
FROM latest GROUP BY request_id, tick
"""


def progress_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each request's progress per 500 ms window in batch mode from a complete poll log."""
    return progress.request_progress(load(spark, data_dir, "job_polls"))


def replay_request_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each request's progress at 500 ms intervals up to its final snapshot, forward-filling gaps."""
    return timeline.progress_timeline(load(spark, data_dir, "job_polls"))


PROGRESS_TIMELINE_SQL = """
WITH snapshots AS (
    FROM (SELECT DISTINCT ON (poll_id) * FROM job_polls) WHERE stats IS NOT NULL AND reply_execute_id = execute_id
    QUALIFY count(*) FILTER (finished) OVER (PARTITION BY request_id, execute_id, job_id ORDER BY polled_at, poll_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0),
clocks AS (
    SELECT request_id, epoch_us(min(polled_at)) AS origin,
        (epoch_us(max(polled_at)) - origin + 499999) // 500000 AS last_tick
    FROM snapshots GROUP BY request_id),
latest AS (
    SELECT request_id, tick, tick_at, last_tick,
        arg_max({'finished': finished, 'stats': stats}, (polled_at, poll_id)) AS job
    FROM (SELECT *, make_timestamptz(origin + tick * 500000) AS tick_at
        FROM (SELECT *, unnest(range(last_tick + 1)) AS tick FROM clocks))
    JOIN snapshots USING (request_id) WHERE polled_at <= tick_at
    GROUP BY request_id, tick, tick_at, last_tick, execute_id, job_id)
SELECT request_id, tick, tick_at, count(*) AS n_jobs, count(*) FILTER (job.finished) AS n_finished,
    coalesce(sum(job.stats.bytes), 0)::BIGINT AS bytes, coalesce(sum(job.stats.total_bytes), 0)::BIGINT AS total_bytes,
    coalesce(sum(job.stats.transfers), 0)::BIGINT AS transfers, coalesce(sum(job.stats.errors), 0)::BIGINT AS errors,
    tick = last_tick AS is_final
FROM latest GROUP BY request_id, tick, tick_at, last_tick
"""


def active_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the in-flight file transfers from each unfinished job's latest progress snapshot."""
    return polls.active_transfers(load(spark, data_dir, "job_polls"))


ACTIVE_TRANSFERS_SQL = """
WITH latest AS (
    FROM (SELECT DISTINCT ON (poll_id) * FROM job_polls) WHERE reply_execute_id = execute_id
    WINDOW job AS (PARTITION BY execute_id, job_id)
    QUALIFY bool_and(finished IS NOT TRUE) OVER job AND poll_id = max(poll_id) FILTER (stats IS NOT NULL) OVER job)
SELECT execute_id, job_id, position, polled_at, t.name, t.bytes, t.size, t.percentage,
    coalesce(len(checking), 0)::INT AS n_checking
FROM (SELECT *, unnest(transferring) AS t, generate_subscripts(transferring, 1)::INT AS position FROM latest)
"""


def validate_progress_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine polls with out-of-range progress metrics and return one row per invalid value."""
    return validate_progress(load(spark, data_dir, "job_polls"), Store.scratch(spark))


OUT_OF_RANGE_METRICS_SQL = f"""
WITH in_flight AS (SELECT poll_id, unnest(transferring) AS t, generate_subscripts(transferring, 1) AS place
    FROM job_polls),
figures(poll_id, field_name, position, bad_value) AS (
    {" UNION ".join(_STATS_SELECTS)}
    UNION SELECT poll_id, 'transferring.' || unnest(['bytes', 'size', 'speed', 'eta_seconds', 'percentage']),
        place::INT,
        unnest([t.bytes, t.size, t.speed, t.eta_seconds, t.percentage]) FROM in_flight)
FROM figures WHERE bad_value < 0 OR (field_name = 'transferring.percentage' AND bad_value > 100)
"""
