"""Queries over the results of finished jobs."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stocktake.functions.redaction import SENSITIVE_KEYS
from stocktake.functions.times import timestamp_literal
from stocktake.models import durations, failure_risk
from stocktake.models import error_families as families
from stocktake.operators import results
from stocktake.schemas import COUNTERS, GAUGES
from stocktake.sources.tables import load, load_tables
from stocktake.storage.store import Store
from stocktake.workflows import results as workflows

TRAINED_UNTIL = datetime(2025, 6, 19, tzinfo=UTC)

_ERROR_MESSAGE_EXPR = "coalesce(source, 'None') || ' -> ' || coalesce(destination, 'None') || ': ' || coalesce(error, 'None')"


def fold_partition_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate partition job results into one result per operation."""
    tables = load_tables(spark, data_dir, "job_results", "requests", "request_lines")
    return workflows.aggregate_operation_results(*tables, Store.scratch(spark))


OPERATION_RESULTS_SQL = f"""
SELECT request_id, bool_and(r.ok) AS ok, coalesce(bool_and(r.cancelled) FILTER (NOT r.ok), false) AS cancelled,
    string_agg({_ERROR_MESSAGE_EXPR}, '; ' ORDER BY result_id) FILTER (NOT r.ok) AS error,
    list(job_id ORDER BY result_id) AS job_ids,
    coalesce(sum(len(attempts)), 0)::BIGINT AS n_attempts, min(r.started_at) AS started_at, max(r.ended_at) AS ended_at,
    (epoch_us(max(r.ended_at)) - epoch_us(min(r.started_at))) / 1e6 AS duration
FROM job_results r GROUP BY request_id
UNION ALL SELECT request_id, true, false, NULL, [], 0, NULL, NULL, 0
FROM requests ANTI JOIN request_lines USING (request_id) ANTI JOIN job_results USING (request_id)
WHERE verb IN ('copy_files', 'delete_files')
"""


def failed_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one warning per failed partition job, with its operation's failed and total partition counts."""
    return results.report_failed_partitions(load(spark, data_dir, "job_results"))


PARTITION_WARNINGS_SQL = f"""
SELECT result_id, request_id, execute_id, job_id, cancelled, {_ERROR_MESSAGE_EXPR} AS message,
    count(*) FILTER (NOT ok) OVER (PARTITION BY request_id) AS n_failed,
    count(*) OVER (PARTITION BY request_id) AS n_partitions
FROM job_results QUALIFY NOT ok
"""


def request_transfer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the job transfer counters into one stats snapshot per request."""
    return results.sum_transfer_counters(load(spark, data_dir, "job_results"))


TRANSFER_TOTALS_SQL = f"""
SELECT request_id, count(*) AS n_jobs,
    {", ".join(f"coalesce(sum(stats.{name}), 0)::BIGINT AS {name}" for name in COUNTERS)},
    bool_or(stats.fatal_error IS TRUE) AS fatal_error, bool_or(stats.retry_error IS TRUE) AS retry_error,
    0::DOUBLE AS speed, NULL::DOUBLE AS eta_seconds, 0::DOUBLE AS elapsed_seconds
FROM job_results WHERE stats IS NOT NULL GROUP BY request_id
"""


def retry_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each job's attempts into one row per attempt, with its outcome."""
    return results.attempts(load(spark, data_dir, "job_results"))


ATTEMPTS_SQL = """
SELECT result_id, position, a.number AS attempt_number,
    CASE WHEN a.ok THEN 'ok' WHEN a.fatal_error THEN 'fatal' WHEN a.retry_error THEN 'retryable'
        ELSE 'failed' END AS outcome,
    a.duration, nullif(a.error, '') AS error, position = len(attempts) AS is_last
FROM (SELECT result_id, attempts, unnest(attempts) AS a, generate_subscripts(attempts, 1)::INT AS position
    FROM job_results)
UNION ALL SELECT result_id, 0, NULL, 'none', NULL, NULL, NULL FROM job_results WHERE coalesce(len(attempts), 0) = 0
"""


def validate_job_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split job results into valid and quarantined records, and return one row per rule violation."""
    return workflows.validate_results(
        load(spark, data_dir, "job_results"), Store.scratch(spark)
    )


RULE_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT result_id, '{rule}' AS rule, request_id FROM job_results WHERE {condition}"
    for rule, condition in {
        "negative_duration": "duration < 0",
        "end_before_start": "ended_at < started_at",
        "ok_with_error": "ok AND error IS NOT NULL",
        "unexplained_failure": "NOT (ok OR cancelled) AND error IS NULL",
        "cancelled_but_ok": "ok AND cancelled",
        "negative_stat": " OR ".join(f"stats.{name} < 0" for name in COUNTERS + GAUGES),
        "attempt_number": "len([a FOR a IN attempts IF a.number < 1]) > 0",
        "attempt_duration": "len([a FOR a IN attempts IF a.duration < 0]) > 0",
        "attempt_end_before_start": "len([a FOR a IN attempts IF a.ended_at < a.started_at]) > 0",
    }.items()
)


def redact_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact tokens from job error messages and truncate them to 500 characters so they can be shared."""
    return results.sanitize_errors(load(spark, data_dir, "job_results"))


REDACTED_ERRORS_SQL = rf"""
SELECT result_id, if(length(text) > 500, left(text, 486) || '...<truncated>', text) AS safe_error,
    safe_error <> error AS changed, length(text) > 500 AS truncated
FROM (SELECT *, regexp_replace(
    regexp_replace(error, '("(?:{"|".join(SENSITIVE_KEYS)})"\s*:\s*)"(?:[^"\\]|\\.)*"', '\1"<redacted>"', 'gis'),
    '\b((?:{"|".join(SENSITIVE_KEYS)})=)[^&\s]*', '\1<redacted>', 'gi') AS text
    FROM job_results WHERE error IS NOT NULL)
"""


def daily_operation_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize job counts, failures, retries, bytes and durations by day and operation."""
    return results.summarize_daily_health(load(spark, data_dir, "job_results"))


DAILY_HEALTH_SQL = """
SELECT make_timestamp(epoch_us(started_at))::DATE AS run_date, operation, count(*) AS n_jobs,
    count(*) FILTER (ok) AS n_ok,
    count(*) FILTER (NOT ok AND cancelled) AS n_cancelled, count(*) FILTER (NOT ok AND NOT cancelled) AS n_failed,
    count(*) FILTER (len(attempts) > 1) AS n_retried, sum(greatest(stats.bytes, 0))::BIGINT AS bytes_moved,
    avg(seconds) AS mean_seconds, max(seconds) AS max_seconds
FROM (SELECT *, CASE WHEN isfinite(duration) AND duration >= 0 THEN duration END AS seconds FROM job_results)
GROUP BY ALL
"""


def job_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each successful job's duration from its operation type, byte count and file count."""
    return _predict_durations(spark, data_dir).select(
        "result_id", "operation", "duration", "expected_seconds"
    )


_DURATION_FIT_CTE = """runs AS (
    SELECT result_id, operation, duration, stats.bytes AS bytes, stats.transfers AS files FROM job_results
    WHERE ok AND isfinite(duration) AND duration >= 0 AND stats.bytes >= 0 AND stats.transfers >= 0),
centered AS (
    SELECT *, bytes - avg(bytes) OVER kind AS x, files - avg(files) OVER kind AS z,
        duration - avg(duration) OVER kind AS y
    FROM runs WINDOW kind AS (PARTITION BY operation)),
orthogonal AS (
    SELECT *, z - coalesce(x * sum(x * z) OVER kind / nullif(sum(x * x) OVER kind, 0), 0) AS w
    FROM centered WINDOW kind AS (PARTITION BY operation)),
fitted AS (
    SELECT result_id, operation, duration,
        duration - y + coalesce(x * sum(x * y) OVER kind / nullif(sum(x * x) OVER kind, 0), 0)
        + if(sum(w * w) OVER kind > 1e-12 * sum(z * z) OVER kind, w * sum(w * y) OVER kind / sum(w * w) OVER kind, 0)
        AS expected_seconds
    FROM orthogonal WINDOW kind AS (PARTITION BY operation))"""

EXPECTED_DURATIONS_SQL = f"WITH {_DURATION_FIT_CTE} FROM fitted"


def slow_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jobs that exceeded their predicted duration by more than max(1 second, 3 * their operation's RMSE)."""
    return durations.find_slow_runs(_predict_durations(spark, data_dir))


SLOW_JOBS_SQL = f"""
WITH {_DURATION_FIT_CTE}
SELECT *, duration - expected_seconds AS excess_seconds FROM fitted
QUALIFY excess_seconds > greatest(1, 3 * sqrt(avg(excess_seconds * excess_seconds) OVER (PARTITION BY operation)))
"""


def job_failure_risk(
    spark: SparkSession, data_dir: str, trained_until: datetime = TRAINED_UNTIL
) -> DataFrame:
    """Train and save a failure risk model on jobs started before ``trained_until``, then score the later jobs."""
    labeled_df = failure_risk.label_jobs(load(spark, data_dir, "job_results"))
    is_before_cutoff = col("started_at") < timestamp_literal(trained_until)
    model_path = Store.scratch(spark).path("failure_model")
    failure_risk.train(labeled_df.filter(is_before_cutoff), model_path)
    return failure_risk.score(labeled_df.filter(~is_before_cutoff), model_path).select(
        "result_id", "failed", "risk"
    )


def error_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the error messages of failed jobs into families by root cause, for triage."""
    return families.summarize(load(spark, data_dir, "job_results"))


def _predict_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    runs_df = durations.filter_timed_runs(load(spark, data_dir, "job_results"))
    return durations.predict(
        runs_df,
        Store.scratch(spark).save("duration_coefficients", durations.fit(runs_df)),
    )
