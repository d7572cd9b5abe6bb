"""Byte-level comparisons of two folders, which detect corruption that sizes and listed hashes miss.

A check modifies neither side and does not fail on differences or unreadable files. It saves one verdict per request
as ``content_verdicts``, and the enabled reports as ``content_reports``, partitioned by ``report``.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat_ws, count_if, explode, expr, lit

from stocktake.cluster.shared import materialize
from stocktake.functions.basics import map_label
from stocktake.operators import compare, contents
from stocktake.storage.store import Store
from stocktake.transfer.verify import RANGE_BYTES, mark_folders

# Maps each marker to its result kind, which is also the name of its report.
KIND_BY_MARKER = {
    compare.EQUAL: "match",
    compare.MISSING_ON_SRC: "missing_on_src",
    compare.MISSING_ON_DST: "missing_on_dst",
    compare.DIFFERENT: "differ",
    compare.UNREADABLE: "error",
}


class Reports(NamedTuple):
    """Which reports a check writes. ``combined`` and ``match`` can list every file, so they are off by default."""

    combined: bool = False
    match: bool = False
    missing_on_src: bool = True
    missing_on_dst: bool = True
    differ: bool = True
    error: bool = True


def check_stored_contents(
    requests: DataFrame, bodies: DataFrame, store: Store, reports: Reports = Reports()
) -> DataFrame:
    """Run the ``check`` requests against a table of file contents and return their verdicts."""
    checks = requests.filter("verb = 'check'").select(
        "request_id", "src", "dst", "one_way"
    )
    return _save_check_results(
        checks, contents.compare_requested_contents(checks, bodies), store, reports
    )


def check_filesystem_folders(
    src: str,
    dst: str,
    store: Store,
    reports: Reports = Reports(),
    *,
    one_way: bool = False,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Compare two filesystem folders and return the verdict with ``request_id`` 0; see :func:`mark_folders`."""
    marked_paths = mark_folders(
        store.spark, src, dst, one_way=one_way, range_bytes=range_bytes
    )
    check = store.spark.range(1, numPartitions=1).toDF("request_id")
    return _save_check_results(
        check, marked_paths.withColumn("request_id", expr("0L")), store, reports
    )


def _save_check_results(
    checks: DataFrame, marked_paths: DataFrame, store: Store, reports: Reports
) -> DataFrame:
    results = materialize(marked_paths).withColumn(
        "kind", map_label("marker", KIND_BY_MARKER)
    )
    entries = results.select(
        "request_id",
        "rel_path",
        "kind",
        concat_ws(" ", "marker", "rel_path").alias("line"),
        explode(array(lit("combined"), "kind")).alias("report"),
    )
    enabled_reports = [name for name, enabled in reports._asdict().items() if enabled]
    store.save(
        "content_reports",
        entries.filter(col("report").isin(enabled_reports)),
        partition_by=["report"],
    )

    counts = results.groupBy("request_id").agg(
        count_if(col("marker") != compare.EQUAL).alias("n_differences"),
        *[
            count_if(col("kind") == kind).alias(f"n_{kind}")
            for kind in KIND_BY_MARKER.values()
        ],
    )
    verdict_columns = {
        "success": col("n_differences") == 0,
        "status": compare.verdict("n_differences"),
    }
    check_counts = (
        checks.select("request_id").join(counts, "request_id", "left").fillna(0)
    )
    return store.save("content_verdicts", check_counts.withColumns(verdict_columns))
