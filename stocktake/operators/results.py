"""Results of finished jobs. A partitioned request has one job and one result per partition."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    array_size,
    avg,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    isnull,
    least,
    length,
    lit,
    posexplode_outer,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from stocktake.cluster.skew import join_lookup
from stocktake.functions.basics import (
    all_matching_labels,
    first_matching_label,
    is_true,
    null_if_empty,
    empty_array_if_null,
)
from stocktake.functions.redaction import MAX_REDACTED_TEXT_LENGTH, cap_length, redact
from stocktake.functions.sizes import size_or_zero
from stocktake.functions.times import MICROS_PER_SECOND, micros_between, utc_date
from stocktake.schemas import COUNTERS, GAUGES

PARTITIONED_VERBS = ("copy_files", "delete_files")


def failure_message() -> Column:
    """Format a result as ``source -> destination: error``, rendering nulls as ``None``."""
    source, destination, error = (
        coalesce(name, lit("None")) for name in ("source", "destination", "error")
    )
    return concat(source, lit(" -> "), destination, lit(": "), error)


def has_usable_duration() -> Column:
    """Return whether the result's duration is finite and non-negative."""
    return expr("duration >= 0 and duration < double('infinity')")


def operation_outcomes(
    results: DataFrame, requests: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return one outcome per request: ok if no partition failed, cancelled if every failure was a cancellation.

    A partitioned request with an empty file list has no jobs and succeeds. Row size is independent of request size.
    """
    all_ok = bool_and("ok")
    aggregated = results.groupBy("request_id").agg(
        all_ok.alias("ok"),
        (~all_ok & bool_and(expr("ok or cancelled"))).alias("cancelled"),
        F.sum(size(empty_array_if_null("attempts.number"))).alias("n_attempts"),
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        (
            micros_between(F.min("started_at"), F.max("ended_at")) / MICROS_PER_SECOND
        ).alias("duration"),
    )
    non_empty_request_ids = (
        lines.select("request_id").union(results.select("request_id")).distinct()
    )
    empty_request_outcomes = (
        requests.filter(col("verb").isin(*PARTITIONED_VERBS))
        .join(non_empty_request_ids, "request_id", "left_anti")
        .selectExpr(
            "request_id",
            "true as ok",
            "false as cancelled",
            "0 as n_attempts",
            "0d as duration",
        )
    )
    return aggregated.unionByName(empty_request_outcomes, allowMissingColumns=True)


def fold_results(outcomes: DataFrame, results: DataFrame) -> DataFrame:
    """Add each request's ``job_ids`` and concatenated failure messages (``error``) to :func:`operation_outcomes`."""
    failure = when(~col("ok"), struct("result_id", failure_message().alias("message")))
    request_details = results.groupBy("request_id").agg(
        null_if_empty(
            array_join(sort_array(collect_list(failure))["message"], "; ")
        ).alias("error"),
        sort_array(collect_list(struct("result_id", "job_id")))["job_id"].alias(
            "job_ids"
        ),
    )
    joined = outcomes.join(request_details, "request_id", "left").withColumn(
        "job_ids", empty_array_if_null("job_ids")
    )
    return joined.select(
        *outcomes.columns[:3], "error", "job_ids", *outcomes.columns[3:]
    )


def report_failed_partitions(results: DataFrame) -> DataFrame:
    """Return one warning per failed job, with its request's failed and total partition counts."""
    partition_counts = results.groupBy("request_id").agg(
        count_if(~col("ok")).alias("n_failed"), count("*").alias("n_partitions")
    )
    warnings = results.filter("not ok").select(
        "result_id",
        "request_id",
        "execute_id",
        "job_id",
        "cancelled",
        failure_message().alias("message"),
    )
    return join_lookup(
        warnings, partition_counts.filter("n_failed > 0"), ["request_id"]
    )


def sum_transfer_counters(results: DataFrame) -> DataFrame:
    """Sum the job counters for each request. Timings are not summed because jobs run concurrently."""
    return (
        results.filter("stats is not null")
        .groupBy("request_id")
        .agg(
            count("*").alias("n_jobs"),
            *[zeroifnull(F.sum(f"stats.{name}")).alias(name) for name in COUNTERS],
            *[
                is_true(bool_or(f"stats.{name}")).alias(name)
                for name in ("fatal_error", "retry_error")
            ],
        )
        .selectExpr(
            "*", "0d as speed", "double(null) as eta_seconds", "0d as elapsed_seconds"
        )
    )


def attempts(results: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode results into one row per attempt with its outcome; a result with no attempts gets position 0."""
    exploded = results.select(
        *passthrough_cols,
        "result_id",
        array_size("attempts").alias("n"),
        posexplode_outer("attempts").alias("index", "attempt"),
    )
    outcome = first_matching_label(
        {
            "none": isnull("index"),
            "ok": col("attempt.ok"),
            "fatal": col("attempt.fatal_error"),
            "retryable": col("attempt.retry_error"),
        },
        "failed",
    )
    return exploded.select(
        *passthrough_cols,
        "result_id",
        expr("coalesce(index + 1, 0) as position"),
        col("attempt.number").alias("attempt_number"),
        outcome.alias("outcome"),
        "attempt.duration",
        null_if_empty("attempt.error").alias("error"),
        expr("index + 1 = n as is_last"),
    )


def violated_rules() -> Column:
    """Return the names of the validation rules a result violates. A check that evaluates to null passes."""
    return all_matching_labels(
        {
            "negative_duration": expr("duration < 0"),
            "end_before_start": expr("ended_at < started_at"),
            "ok_with_error": expr("ok and error is not null"),
            "unexplained_failure": expr("not ok and not cancelled and error is null"),
            "cancelled_but_ok": expr("cancelled and ok"),
            "negative_stat": least(*[f"stats.{name}" for name in COUNTERS + GAUGES])
            < 0,
            "attempt_number": array_min("attempts.number") < 1,
            "attempt_duration": array_min("attempts.duration") < 0,
            "attempt_end_before_start": expr(
                "exists(attempts, attempt -> attempt.ended_at < attempt.started_at)"
            ),
        }
    )


def sanitize_errors(results: DataFrame) -> DataFrame:
    """Redact secrets from each error message and cap its length, flagging whether it was changed or truncated."""
    redacted = results.filter("error is not null").withColumn(
        "redacted", redact("error")
    )
    safe_error = cap_length("redacted")
    return redacted.select(
        "result_id",
        safe_error.alias("safe_error"),
        (safe_error != col("error")).alias("changed"),
        (length("redacted") > MAX_REDACTED_TEXT_LENGTH).alias("truncated"),
    )


def summarize_daily_health(results: DataFrame) -> DataFrame:
    """Aggregate job counts, outcomes, retries, bytes and durations by UTC date and operation."""
    valid_duration = when(has_usable_duration(), col("duration"))
    return results.groupBy(utc_date("started_at").alias("run_date"), "operation").agg(
        count("*").alias("n_jobs"),
        count_if("ok").alias("n_ok"),
        count_if(expr("not ok and cancelled")).alias("n_cancelled"),
        count_if(expr("not ok and not cancelled")).alias("n_failed"),
        count_if(array_size("attempts.number") > 1).alias("n_retried"),
        F.sum(size_or_zero("stats.bytes")).alias("bytes_moved"),
        avg(valid_duration).alias("mean_seconds"),
        F.max(valid_duration).alias("max_seconds"),
    )
