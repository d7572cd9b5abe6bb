"""Jobs that aggregate and validate the results and status polls of transfer jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, inline

from stocktake.functions.basics import once
from stocktake.operators import polls as poll_operators
from stocktake.operators import results as result_operators
from stocktake.storage.store import Store


class OperationFailedError(RuntimeError):
    """Raised when at least one operation has a failed partition."""


def aggregate_operation_results(
    results: DataFrame,
    requests: DataFrame,
    lines: DataFrame,
    store: Store,
    *,
    strict: bool = False,
) -> DataFrame:
    """Save ``operation_outcomes``, ``operation_attempts`` and ``partition_warnings``, whose row size is bounded.

    Only then save and return ``operation_results``, which collects all of a request's jobs into one row.
    If ``strict``, raise a single error for any failed operations, after everything has been saved.
    """
    outcomes = store.save_all(
        operation_outcomes=result_operators.operation_outcomes(
            results, requests, lines
        ),
        operation_attempts=result_operators.attempts(results, "request_id").filter(
            "position > 0"
        ),
        partition_warnings=result_operators.report_failed_partitions(results),
    )["operation_outcomes"]
    aggregated = store.save(
        "operation_results", result_operators.fold_results(outcomes, results)
    )
    if strict and (n_failed := aggregated.filter("not ok").count()):
        raise OperationFailedError(
            f"{n_failed} operations failed; see {store.path('partition_warnings')}"
        )
    return aggregated


def validate_results(results: DataFrame, store: Store) -> DataFrame:
    """Split results into ``clean_results`` and ``rejected_results``, and return one row per rule violation."""
    validated = results.select(
        "*", once(result_operators.violated_rules()).alias("rules")
    )
    rejected = store.save_all(
        clean_results=validated.filter("size(rules) = 0").drop("rules"),
        rejected_results=validated.filter("size(rules) > 0"),
    )["rejected_results"]
    return rejected.select("result_id", explode("rules").alias("rule"), "request_id")


def validate_progress(polls: DataFrame, store: Store) -> DataFrame:
    """Save polls with out-of-range metrics as ``rejected_polls``, and return one row per violation."""
    validated = polls.select(
        "*", once(poll_operators.out_of_range_metrics()).alias("violations")
    )
    rejected = store.save(
        "rejected_polls",
        validated.filter("size(violations) > 0").dropDuplicates(["poll_id"]),
    )
    return rejected.select("poll_id", inline("violations"))
