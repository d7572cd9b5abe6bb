"""Validate sketches and models against exact counts, a reference solver and held-out data."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import combinations_with_replacement

import numpy as np
import pytest

from stocktake.models import durations, error_families, failure_risk
from stocktake.operators import usage
from stocktake.queries.results import job_failure_risk
from stocktake.sources.tables import load
from tests.builders import at, entry, inventory, rows, table, values, write_tables


@pytest.fixture
def listed(spark, data_root):
    edge_cases = [
        entry("odd:b/f", size=size, hash=digest)
        for size, digest in [(1, "11"), (11, "1"), (-1, "1"), (0, None)]
    ]
    return load(spark, data_root / "sf0.1", "inventory").union(
        inventory(spark, *edge_cases, "only-dirs:b/d/")
    )


def test_size_quantiles_are_within_rank_tolerance(listed):
    sizes = defaultdict(list)
    for remote, mime_type, size in rows(
        listed.where("not is_dir and size >= 0"), "remote", "mime_type", "size"
    ):
        sizes[remote, mime_type].append(size)
    estimates = usage.size_quantiles(listed).collect()
    assert len(estimates) == len(sizes)
    for row in estimates:
        group = sizes[row.remote, row.mime_type]
        assert (row.n_files, row.max_size) == (len(group), group[-1])
        for name, quantile in usage.QUANTILES.items():
            min_rank = bisect_left(group, row[name]) + 1
            max_rank = bisect_right(group, row[name])
            assert max(min_rank, math.floor((quantile - 0.002) * len(group))) <= min(
                max_rank, math.ceil((quantile + 0.002) * len(group))
            )


def test_distinct_content_estimates_are_close_to_exact_counts(listed):
    contents = defaultdict(list)
    for remote, *content in rows(
        listed.where("not is_dir and hash is not null"), "remote", "size", "hash"
    ):
        contents[remote].append(tuple(content))
    estimates = rows(usage.estimate_distinct_contents(listed))
    assert [row[:2] for row in estimates] == list(
        combinations_with_replacement(sorted(contents), 2)
    )
    for remote_a, remote_b, n_rows, estimate in estimates:
        combined = [
            content for remote in {remote_a, remote_b} for content in contents[remote]
        ]
        assert n_rows == len(combined)
        assert estimate == pytest.approx(len(set(combined)), rel=0.02)


def test_duration_model_matches_least_squares_including_degenerate_features(spark):
    rng = random.Random(3)
    features = {
        "plain": [(rng.randrange(10**12), rng.randrange(100)) for _ in range(40)],
        "constant bytes": [(10**9 + 7, rng.randrange(100)) for _ in range(40)],
        "constant files": [(rng.randrange(10**9), 3) for _ in range(40)],
        "proportional": [(n_files * 1_000_003, n_files) for n_files in range(40)],
        "two rows": [(5, 1), (9, 7)],
        "one row": [(5, 1)],
    }
    results = [
        {
            "operation": operation,
            "duration": rng.random() * 100,
            "stats": {"bytes": n_bytes, "transfers": n_files},
        }
        for operation, pairs in features.items()
        for n_bytes, n_files in pairs
    ]
    runs_df = durations.filter_timed_runs(
        table(spark, "job_results", results).repartition(7)
    )
    for _, group in (
        durations.predict(runs_df, durations.fit(runs_df))
        .toPandas()
        .groupby("operation")
    ):
        design_matrix = np.column_stack(
            [np.ones(len(group)), group["bytes"] / group["bytes"].max(), group["files"]]
        )
        expected = (
            design_matrix
            @ np.linalg.lstsq(design_matrix, group["duration"], rcond=1e-10)[0]
        )
        assert group["expected_seconds"].to_numpy() == pytest.approx(expected, rel=1e-7)


def test_failure_risk_auc_and_calibration_on_held_out_jobs(spark, data_root):
    scored = job_failure_risk(spark, str(data_root / "sf0.1")).toPandas()
    failed_risks, ok_risks = (
        scored.risk[scored.failed == outcome].to_numpy() for outcome in (True, False)
    )
    assert len(scored) >= 2000
    assert (np.sign(failed_risks[:, None] - ok_risks[None, :]).mean() + 1) / 2 > 0.78
    assert scored.risk.mean() == pytest.approx(scored.failed.mean(), abs=0.02)


def test_failure_risk_is_deterministic_and_has_no_label_leakage(
    spark, tmp_path_factory
):
    history = [
        {"operation": operation, "ok": operation == "copy"}
        for operation in ("copy", "move") * 30
    ]

    def score_holdout(ok):
        holdout = [
            job | {"ok": ok, "started_at": at(25 * 86_400)} for job in history * 2
        ]
        data_dir = write_tables(
            tmp_path_factory.mktemp("jobs"), job_results=history + holdout
        )
        return rows(job_failure_risk(spark, data_dir), "result_id", "risk")

    all_ok_risks = score_holdout(True)
    assert all_ok_risks == score_holdout(False)
    assert all_ok_risks[0][1] == all_ok_risks[2][1] < all_ok_risks[1][1]


def test_model_trained_on_empty_data_scores_edge_case_jobs(spark, tmp_path):
    edge_cases = [
        {},
        {"ok": False},
        {
            "operation": "new",
            "source": "x",
            "stats": {"total_bytes": -5, "total_transfers": 2**63 - 1},
        },
    ]
    jobs_df = failure_risk.label_jobs(table(spark, "job_results", edge_cases))
    failure_risk.train(jobs_df.limit(0), str(tmp_path / "model"))
    assert (
        values(failure_risk.score(jobs_df, str(tmp_path / "model")), "risk")
        == [0.5] * 3
    )


def test_errors_with_same_cause_are_grouped_into_one_family(spark):
    # The error messages and tokens are synthetic test data.
    rng = random.Random(4)
    words = ["amber", "birch", "cedar", "données", "elm", "fir", "📦"]
    templates = [
        "open Lab Share:b/my {word}: permission denied",
        "open Lab Share:b/my {word}/in side/{word}.txt: no such file",
        "rename /tmp/{word}/{number} failed",
        "status 503: request {token}",
        "status 404: request {token}",
        'refused: {{"error":"{word} {word}","access_token":"made-up-{token}"}}',
        "see https://{word}.invalid/?code=made-up-{token} after {number}s",
        "host {word} is unreachable",
        "gateway said: {prose}",
        "access denied",
        "permission denied",
        "",
    ]
    results = []
    for template_id, template in enumerate(templates):
        for word in words:
            params = {
                "number": rng.randrange(999),
                "token": f"{rng.getrandbits(32):08x}",
                "word": word,
            }
            error = template.format(
                prose=" ".join(rng.choices(words, k=rng.randrange(20, 3000))), **params
            )
            results.append(
                {
                    "request_id": template_id,
                    "ok": False,
                    "source": f"Lab Share:b/my {word}",
                    "error": error or None,
                }
            )
    families = error_families.summarize(
        table(spark, "job_results", [*results, {"error": "only a warning"}])
    ).collect()
    assert [(row.n_jobs, row.n_requests) for row in families] == [
        (len(words), 1)
    ] * len(templates)
    assert "made-up" not in str(families)


def test_distinct_causes_are_not_merged_regardless_of_count_or_message_length(spark):
    suffix = "and so the upload of this file could not be finished in the time that was set aside for it"
    errors = [f"upload failed with status {code}" for code in range(400, 410)] + [
        "HTTP/1.1 502",
        "HTTP/1.1 503",
    ]
    errors += [
        'bad reply: {"code":401}',
        'bad reply: {"code":403}',
        "host unreachable",
        "host unknown",
    ]
    causes = ("the quota ran out", "the credentials expired")
    errors += [
        f"{prefix}{cause} {suffix}"
        for prefix in ("", "copy: ", "gateway said: ")
        for cause in causes
    ]
    results_df = table(
        spark, "job_results", [{"ok": False, "error": error} for error in errors]
    )
    assert values(error_families.summarize(results_df), "n_jobs") == [1] * len(errors)


def test_server_responses_are_grouped_by_cause_ignoring_variable_tokens(spark):
    responses = [
        "no space left on device",
        "bad signature",
        "too many requests",
        "file not found",
        "teapot",
    ]
    errors = [
        f"server said: {text} (request {{0}}, /tmp/{{1}})"
        for text in [*responses, "operation not permitted"]
    ]
    errors += [f"server returned {status} after {{0}}s" for status in (403, 404, 503)]
    errors += [
        "account suspended",
        "account deleted",
        "account {1}-{0} suspended",
        "user {1} does not exist",
    ]
    results = [
        {"ok": False, "error": error.format(*params)}
        for error in errors
        for params in [(7, "a"), (81, "b")]
    ]
    assert values(
        error_families.summarize(table(spark, "job_results", results)), "n_jobs"
    ) == [2] * len(errors)
