"""Verify that lookups and listings prune irrelevant rows before joins and shuffles."""

from fnmatch import fnmatchcase

import pytest
from pyspark.sql.functions import col, lit

from stocktake.cluster import bloom
from stocktake.cluster.bloom import bloom_might_contain
from stocktake.functions.paths import address
from stocktake.operators.inventory import prune_to_folder_roots, look_up_files
from stocktake.operators.listing import (
    run_listing_requests,
    ls,
    parent_may_match_prefix,
)
from stocktake.queries import comparisons, contents, listings, removals, selections
from stocktake.sources.tables import load
from tests.builders import inventory, get_physical_plan, rows, table, texts, values
from tests.sql_check import assert_matches_sql


def count_shuffled_rows(plan):
    """Return the total shuffle records written by an executed, non-adaptive plan."""
    n_written = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if plan.nodeName() == "Exchange"
        else 0
    )
    return n_written + sum(
        count_shuffled_rows(plan.children().apply(index))
        for index in range(plan.children().size())
    )


@pytest.mark.parametrize(
    ("max_words", "most_strangers"),
    [(bloom.MAX_WORDS, 100), (2**10, 50_000), (1, 180_000)],
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, monkeypatch, max_words, most_strangers
):
    monkeypatch.setattr(bloom, "MAX_WORDS", max_words)
    filtered_df = spark.range(200_000).filter(
        bloom_might_contain(spark.range(0, 200_000, 10), "id")
    )
    n_true_positives, n_false_positives = filtered_df.selectExpr(
        "count_if(id % 10 = 0)", "count_if(id % 10 > 0)"
    ).first()
    assert n_true_positives == 20_000 and n_false_positives <= most_strangers


def test_empty_bloom_filter_matches_nothing(spark):
    assert spark.range(1000).filter(bloom_might_contain(spark.range(0), "id")).isEmpty()


def test_lookup_shuffle_size_is_bounded_by_requested_files_without_broadcast_joins(
    spark, data_root, settings
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    inventory_df = load(spark, data_root / "sf0.1", "inventory")
    names = values(
        inventory_df.filter("not is_dir and entry_id % 500 = 0").select(
            address().alias("name")
        ),
        "name",
    )
    result_df = look_up_files(
        texts(spark, [*names, "work:b/absent"]), inventory_df, ["size"], file="value"
    )
    assert sorted(row.value for row in result_df.collect() if row.file) == names
    assert (
        count_shuffled_rows(result_df._jdf.queryExecution().executedPlan())
        < 6 * len(names)
        < inventory_df.count() / 50
    )


def test_roots_without_requested_folders_are_pruned_at_scan(spark, odd_dir, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    pruned_df = prune_to_folder_roots(
        texts(spark, ["work:b/a", "vault:c", None], "folder"),
        load(spark, odd_dir, "inventory"),
    )
    assert set(rows(pruned_df, "remote", "bucket")) == {("work", "b"), ("vault", "c")}


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (listings.stat_paths, listings.PATH_KINDS_SQL),
        (listings.list_requests, listings.LISTED_ENTRIES_SQL),
        (selections.copy_selected_files, selections.SELECTED_COPIES_SQL),
        (removals.delete_selected_files, removals.DELETE_PLAN_SQL),
        (comparisons.check_report, comparisons.CHECK_REPORTS_SQL),
        (contents.check_folder_contents, contents.CONTENT_REPORTS_SQL),
        (contents.read_byte_ranges, contents.BYTE_SLICES_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_pruned_queries_match_reference_sql(spark, odd_dir, settings, query, statement):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert_matches_sql(query(spark, odd_dir), statement, odd_dir)


@pytest.mark.parametrize(
    ("glob", "pushed"),
    [
        ("b/a/f*", ["EqualTo(bucket,b)", "StringStartsWith(path,a/f)"]),
        ("b?a/*", ["StringStartsWith(bucket,b)"]),
    ],
)
def test_glob_literal_prefix_is_pushed_down_to_scan(spark, odd_dir, glob, pushed):
    inventory_df = load(spark, odd_dir, "inventory")
    matched_df = ls(inventory_df, "work", max_depth=-1, glob=glob)
    (filters,) = [
        line
        for line in get_physical_plan(matched_df).splitlines()
        if line.startswith("PushedFilters")
    ]
    assert all(predicate in filters for predicate in pushed)
    all_rows = rows(ls(inventory_df, "work", max_depth=-1), "bucket", "path")
    assert rows(matched_df, "bucket", "path") == [
        row for row in all_rows if fnmatchcase("/".join(row), glob)
    ]


def test_prefix_prunes_parent_directories_before_join(spark):
    parents_df = texts(
        spark,
        [
            "w:b",
            "w:b/runs",
            "w:b/runs/4",
            "w:b/runs/42/x",
            "w:b/runs/5",
            "w:b/runs-old",
            "w:c/runs",
        ],
    )
    pruned_df = parents_df.filter(
        parent_may_match_prefix(col("value"), lit("b/runs/4"))
    )
    assert values(pruned_df, "value") == ["w:b/runs", "w:b/runs/4", "w:b/runs/42/x"]

    paths = ["b/f", "b/runs/4.txt", "b/runs/4/f", "b/runs/42/x/f", "b/runs/5/f", "b/[x"]
    globs = ["b/runs/4*", "b/runs/4/f", "b*", "b", "b/*f", "c/*", "b/[x", "*", ""]
    requests = [
        {"verb": "ls", "src": "w:b", "max_depth": -1, "path_glob": glob}
        for glob in globs
    ]
    result_df = run_listing_requests(
        table(spark, "requests", requests),
        inventory(spark, *[f"w:{path}" for path in paths]),
    )
    expected = [
        (request_id, path[2:])
        for request_id, glob in enumerate(globs, 1)
        for path in paths
        if fnmatchcase(path, glob)
    ]
    assert rows(result_df, "request_id", "rel_path") == sorted(expected)
