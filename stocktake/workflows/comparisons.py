"""Jobs that compare two sides and save the results. They modify neither side and never fail on a difference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, col, concat_ws, count_if

from stocktake.operators import compare, compare_requests
from stocktake.storage.ledger import InsertOnlyTable
from stocktake.storage.store import Store, escape_glob


def report_differences(
    inventory: DataFrame,
    src: str,
    dst: str,
    store: Store,
    *,
    as_text: bool = False,
    **options,
) -> DataFrame:
    """Save the result of :func:`~stocktake.operators.compare.diff` as ``diff``, partitioned by marker.

    With ``as_text``, also write the report lines to ``diff_lines``, which :func:`read_report` can read.
    """
    report = store.save(
        "diff", compare.diff(inventory, src, dst, **options), partition_by=["marker"]
    )
    if as_text:
        store.save(
            "diff_lines",
            report.select("line", "marker"),
            partition_by=["marker"],
            file_format="text",
        )
    return report


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Parse text reports into ``marker`` and ``path``, skipping empty lines and unknown markers."""
    lines = spark.read.text(escape_glob(path), recursiveFileLookup=True)
    return compare.parse_report_lines(lines.withColumnRenamed("value", "line"))


def queue_missing_files(
    inventory: DataFrame, src: str, dst: str, store: Store
) -> DataFrame:
    """Add each file missing from ``dst`` to ``copy_queue`` unless it is already queued, and return the queue."""
    queue = InsertOnlyTable(store, "copy_queue", ["src_path", "dst_path"])
    queue.insert(compare.find_missing_files(inventory, src, dst))
    return queue.read()


def judge_checks(
    requests: DataFrame, inventory: DataFrame, remotes: DataFrame, store: Store
) -> DataFrame:
    """Save each check's failing paths as ``check_tallies``, then save and return ``check_verdicts``.

    Row size is bounded in both tables, so this scales to checks of any size.
    """
    tallies = store.save(
        "check_tallies", compare_requests.run_distinct_checks(requests, inventory)
    )
    return store.save(
        "check_verdicts", compare_requests.check_verdicts(requests, tallies, remotes)
    )


def run_checks(
    requests: DataFrame, inventory: DataFrame, remotes: DataFrame, store: Store
) -> DataFrame:
    """Like :func:`judge_checks`, but also collect each request's paths into arrays in ``check_reports``.

    The verdicts are saved even if an array turns out to be too large.
    """
    tallies = store.save(
        "check_tallies", compare_requests.run_distinct_checks(requests, inventory)
    )
    verdicts = compare_requests.check_verdicts(requests, tallies, remotes)
    reports = compare_requests.check_reports(verdicts, tallies)
    return store.save_all(check_verdicts=verdicts, check_reports=reports)[
        "check_reports"
    ]


def check_sides(marked_paths: DataFrame, store: Store) -> DataFrame:
    """Save a full check of two sides from per-path markers, which may come from comparing listings or contents.

    ``checked_paths`` is the combined report, including matches, partitioned by marker. The returned
    ``check_summary`` has a verdict and counts per bucket, or a single row when comparing two folders.
    """
    lines = marked_paths.select(
        "bucket", "path", concat_ws(" ", "marker", "path").alias("line"), "marker"
    )
    marker = col("marker")
    markers_by_name = {"match": compare.EQUAL, **compare_requests.CHECK_LISTS}
    summary = (
        store.save("checked_paths", lines, partition_by=["marker"])
        .groupBy("bucket")
        .agg(
            bool_and(marker == compare.EQUAL).alias("success"),
            compare.verdict(count_if(marker != compare.EQUAL)).alias("status"),
            *[
                count_if(marker == value).alias(f"n_{name}")
                for name, value in markers_by_name.items()
            ],
        )
    )
    return store.save("check_summary", summary)


def run_diffs(requests: DataFrame, inventory: DataFrame, store: Store) -> DataFrame:
    """Run the diff requests. Those with an invalid size limit are reported in ``invalid_diff_requests``."""
    store.save(
        "invalid_diff_requests", compare_requests.invalid_diff_requests(requests)
    )
    return compare_requests.run_diff_requests(requests, inventory)
