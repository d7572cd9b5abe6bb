"""Tests for handling data skew, where one hot key accounts for a large share of all rows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lag, spark_partition_id

from stocktake.cluster.skew import (
    join_lookup,
    join_salted,
    latest_per_key,
    with_row_number,
    with_running_totals,
    with_previous_value,
)
from stocktake.operators import compare, contents, listing
from stocktake.operators.inventory import look_up_files
from stocktake.sources.tables import load, load_tables
from tests.builders import get_physical_plan, rows, values


@pytest.fixture
def skewed(spark):
    key_expr = "case when id % 2 = 0 then 'hot' when id % 7 > 0 then string(id % 500) end as key"
    return spark.range(40_000, numPartitions=8).selectExpr(
        "id", key_expr, "md5(string(id)) as text"
    )


def test_with_row_number_matches_window_function(skewed):
    expected = skewed.withColumn(
        "place", F.row_number().over(Window.partitionBy("key").orderBy("text"))
    )
    assert rows(with_row_number(skewed, ["key"], ["text"], "place")) == rows(expected)


def test_with_row_number_distributes_hot_key_across_partitions(skewed, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered = with_row_number(skewed, ["key"], ["text"], "place").withColumn(
        "task", spark_partition_id()
    )
    hot_rows = rows(numbered.filter("key = 'hot'"), "text", "place", "task")
    assert [row_number for _, row_number, _ in hot_rows] == list(range(1, 20_001))
    assert len({partition_id for *_, partition_id in hot_rows}) >= 3


def test_join_lookup_uses_skew_join_even_between_aggregations(skewed, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        }
    )
    joined = join_lookup(skewed, skewed.groupBy("key").count(), ["key"]).distinct()
    assert len(joined.collect()) == 40_000
    assert "skew=true" in get_physical_plan(joined)


def test_salted_join_distributes_many_to_many_key_without_losing_rows(
    spark, skewed, settings
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    right_df = spark.range(12).selectExpr(
        "if(id < 5, 'hot', string(id)) as key", "id as partner"
    )
    joined = join_salted(
        skewed, right_df, "key", skewed.groupBy("key").count(), salt="id"
    )
    assert rows(joined, "id", "partner") == rows(
        skewed.join(right_df, "key"), "id", "partner"
    )
    assert (
        max(values(joined.groupBy(spark_partition_id()).count(), "count")) < 100_000 / 3
    )


def test_blockwise_lag_and_running_totals_match_window_functions(skewed):
    amounts_df = skewed.selectExpr("nullif(id, 0) as id", "key", "id % 5 - 2 as amount")
    block = floor(col("id") / 3000)
    window = Window.partitionBy("key").orderBy("id")
    lagged = with_previous_value(amounts_df, ["key"], "id", block, "amount")
    assert rows(lagged) == rows(
        amounts_df.withColumn("previous", lag("amount").over(window))
    )
    totals = with_running_totals(amounts_df, ["key"], "id", block, ["amount"])
    assert rows(totals) == rows(
        amounts_df.withColumn("amount", F.sum("amount").over(window))
    )


def test_latest_per_key_keeps_all_columns_of_latest_row(skewed):
    latest = latest_per_key(skewed, ["key"], ["id"])
    assert rows(latest) == rows(
        skewed.join(
            skewed.groupBy("key").agg(F.max("id").alias("id")), "id", "left_semi"
        )
    )


def test_diff_uses_one_pruned_scan_and_one_shuffle(spark, data_root):
    plan = get_physical_plan(
        compare.diff(load(spark, data_root / "sf0.001", "inventory"), "work", "vault")
    )
    assert plan.count(") Exchange") == plan.count(") Scan parquet") == 1
    assert "EqualTo(remote,work)" in plan
    assert "mod_time" not in plan


def test_ls_pushes_folder_filter_down_to_scan(spark, data_root):
    plan = get_physical_plan(
        listing.ls(load(spark, data_root / "sf0.001", "inventory"), "work:intake/inbox")
    )
    assert "EqualTo(bucket,intake)" in plan
    assert "StringStartsWith(path,inbox/)" in plan


def get_physical_plan_lines(df):
    """Return the physical plan as a list of lines, with each operator before its children."""
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


def test_look_up_files_applies_semi_join_before_deduplicating(
    spark, data_root, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    requests, inventory = load_tables(
        spark, data_root / "sf0.001", "requests", "inventory"
    )
    plan = get_physical_plan_lines(
        look_up_files(requests, inventory, ["size"], file="src")
    )
    (semi_join_index,) = [
        index for index, operator in enumerate(plan) if "LeftSemi" in operator
    ]
    assert (
        max(index for index, operator in enumerate(plan) if "min_by" in operator)
        < semi_join_index
    )


def get_content_shuffle_row_counts(plan):
    """Yield the number of rows written by each shuffle of ``content`` in an executed, non-adaptive plan."""
    if plan.nodeName() == "Exchange" and "content" in plan.schema().fieldNames():
        yield plan.metrics().apply("shuffleRecordsWritten").value()
    for index in range(plan.children().size()):
        yield from get_content_shuffle_row_counts(plan.children().apply(index))


def test_unrequested_contents_are_not_shuffled(spark, data_root, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    requests, bodies = load_tables(
        spark, data_root / "sf0.01", "requests", "object_bodies"
    )
    slices = contents.extract_byte_slices(requests, bodies)
    matched_ids = [
        row.request_id for row in slices.collect() if row.status in ("ok", "unreadable")
    ]
    n_requested = (
        requests.filter(col("request_id").isin(matched_ids))
        .select("src")
        .distinct()
        .count()
    )
    assert set(
        get_content_shuffle_row_counts(slices._jdf.queryExecution().executedPlan())
    ) == {n_requested}
    assert 0 < n_requested < bodies.count() / 2
