import pytest

from stocktake.workflows import results as workflows
from tests.builders import rows, table, values


def test_strict_aggregation_raises_after_saving_all_outputs(spark, store):
    failed = {
        "ok": False,
        "source": "w:b",
        "error": "boom",
        "attempts": [{"number": 1, "fatal_error": True}],
    }
    results = table(spark, "job_results", [failed, {}, {**failed, "request_id": 2}])
    with pytest.raises(workflows.OperationFailedError, match="2 operations"):
        workflows.aggregate_operation_results(
            results,
            table(spark, "requests", []),
            table(spark, "request_lines", []),
            store,
            strict=True,
        )
    assert values(store.load("operation_results"), "error") == ["w:b -> None: boom"] * 2
    assert rows(store.load("partition_warnings"), "n_failed", "n_partitions") == [
        (1, 1),
        (1, 2),
    ]
    assert rows(store.load("operation_attempts"), "request_id", "outcome") == [
        (1, "fatal"),
        (2, "fatal"),
    ]


def test_results_are_split_into_clean_and_quarantined(spark, store):
    workflows.validate_results(
        table(spark, "job_results", [{}, {"error": "", "cancelled": True}]), store
    )
    assert values(store.load("clean_results"), "result_id") == [1]
    assert rows(store.load("rejected_results"), "result_id", "rules") == [
        (2, ["ok_with_error", "cancelled_but_ok"])
    ]


def test_poll_with_out_of_range_values_is_quarantined_once(spark, store):
    bad_poll = {
        "poll_id": 9,
        "stats": {"bytes": -1},
        "transferring": [None, {"percentage": 101}],
    }
    violations = workflows.validate_progress(
        table(spark, "job_polls", [{}, bad_poll, bad_poll]), store
    )
    assert rows(violations) == [
        (9, "stats.bytes", 0, -1.0),
        (9, "transferring.percentage", 2, 101.0),
    ]
    assert values(store.load("rejected_polls"), "poll_id") == [9]
