"""Process the scans in the listing feed and reconcile them with the file catalog."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    equal_null,
    expr,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
)

from stocktake.cluster.shared import materialize
from stocktake.cluster.skew import join_lookup, latest_per_key, with_row_number
from stocktake.functions import paths
from stocktake.functions.basics import ceil_div, first_matching_label, null_if_empty
from stocktake.sources.wire import FILE_COLUMNS, parse_lines, parse_valid_lines

PAGE_SIZE = 1_000

SCAN_KEYS = ["root", "scan_id"]
FILE_KEYS = ["root", "path"]
LISTING_ORDER = ["scan_id", "seq"]

# Columns that a later listing of an existing file may update.
MUTABLE_COLUMNS = ["size", "mime_type", "mod_time"]


def file_report(parsed_lines: DataFrame) -> DataFrame:
    """Format each successfully parsed line as a report line with full path, size and modification time."""
    full_path = paths.item_full_path("root", "parent", "name")
    return (
        parsed_lines.filter("status = 'ok'")
        .withColumn("parent", paths.item_parent("path"))
        .select(
            *LISTING_ORDER,
            "parent",
            full_path.alias("full_path"),
            "size",
            concat_ws(" ", full_path, lit(""), "size", "mod_time").alias("report_line"),
        )
    )


def paginate(feed: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Split each scan's files into pages and return each page's file count, ``seq`` range and first path."""
    listings = parse_valid_lines(feed).select(*LISTING_ORDER, "path").distinct()
    return (
        with_row_number(listings, ["scan_id"], ["seq"], "place")
        .groupBy("scan_id", ceil_div("place", page_size).alias("page_number"))
        .agg(
            count("*").cast("int").alias("n_files"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            min_by("path", "seq").alias("first_path"),
        )
    )


def find_complete_scans(feed: DataFrame) -> DataFrame:
    """Return ``root`` and ``scan_id`` for scans with at least one ``done`` row and no error on any ``done`` row."""
    finished_scans = (
        feed.filter("done")
        .groupBy(SCAN_KEYS)
        .agg(count(null_if_empty("error")).alias("n_errors"))
    )
    return finished_scans.filter("n_errors = 0").select(SCAN_KEYS)


def failed_scans(feed: DataFrame) -> DataFrame:
    """Return the ``done`` rows that have an error."""
    return feed.filter("done and error != ''").select(*SCAN_KEYS, "seq", "error")


def diff_successive_scans(feed: DataFrame) -> DataFrame:
    """Return the files ``added``, ``removed`` or ``modified`` between consecutive complete scans of a root.

    Each line is emitted for both comparisons its scan belongs to, so lines are shuffled only once.
    """
    scan_window = Window.partitionBy("root").orderBy("scan_id")
    scans = find_complete_scans(feed).withColumns(
        {
            "earlier": lag("scan_id").over(scan_window),
            "later": lead("scan_id").over(scan_window),
        }
    )
    lines_to_compare = join_lookup(
        feed, scans.filter("earlier is not null or later is not null"), SCAN_KEYS
    )
    version = struct(*MUTABLE_COLUMNS)
    change_type = first_matching_label(
        {
            "added": isnull("old"),
            "removed": isnull("new"),
            "modified": expr("old != new"),
        }
    )
    return (
        parse_valid_lines(lines_to_compare)
        .selectExpr(
            *FILE_KEYS,
            *MUTABLE_COLUMNS,
            "seq",
            "stack(2, true, earlier, scan_id, false, scan_id, later) as (is_new, previous_scan_id, next_scan_id)",
        )
        .filter("previous_scan_id is not null and next_scan_id is not null")
        .groupBy(col("next_scan_id").alias("scan_id"), "previous_scan_id", *FILE_KEYS)
        .agg(
            max_by(version, expr("if(is_new, null, seq)")).alias("old"),
            max_by(version, expr("if(is_new, seq, null)")).alias("new"),
        )
        .withColumn("change_type", change_type)
        .filter("change_type is not null")
        .selectExpr(
            *SCAN_KEYS,
            "path",
            "previous_scan_id",
            "change_type",
            "old.size as old_size",
            "new.size as new_size",
        )
    )


def classify_upserts(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Classify each file in the feed against the catalog as ``insert``, ``update`` or ``unchanged``."""
    latest_listings = latest_per_key(
        parse_valid_lines(feed).select("root", *LISTING_ORDER, *FILE_COLUMNS),
        FILE_KEYS,
        LISTING_ORDER,
    )
    existing_files = catalog.groupBy(FILE_KEYS).agg(
        F.min("file_id").alias("file_id"),
        min_by(struct(*MUTABLE_COLUMNS), "file_id").alias("old"),
    )
    action = first_matching_label(
        {
            "insert": isnull("file_id"),
            "unchanged": equal_null("old", struct(*MUTABLE_COLUMNS)),
        },
        "update",
    )
    return latest_listings.join(existing_files, FILE_KEYS, "left").select(
        *FILE_KEYS,
        action.alias("action"),
        "file_id",
        col("old.size").alias("old_size"),
        col("size").alias("new_size"),
    )


def find_stale_rows(catalog: DataFrame, feed: DataFrame) -> DataFrame:
    """Find catalog rows that are missing from their root's latest complete scan.

    ``certain`` is true only if the scan has no rejected lines, since one of them could refer to the file.
    """
    latest_scans = (
        find_complete_scans(feed).groupBy("root").agg(F.max("scan_id").alias("scan_id"))
    )
    # Rejected lines have a null path.
    scanned_paths = materialize(
        parse_lines(join_lookup(feed, latest_scans, SCAN_KEYS))
        .select(FILE_KEYS)
        .distinct()
    )
    roots_with_rejects = scanned_paths.filter("path is null").selectExpr(
        "root", "false as certain"
    )
    unmatched_rows = catalog.join(scanned_paths, FILE_KEYS, "left_anti")
    return join_lookup(
        unmatched_rows, latest_scans.join(roots_with_rejects, "root", "left"), ["root"]
    ).selectExpr("file_id", *FILE_KEYS, "scan_id", "certain is null as certain")


def describe_registered_roots(
    catalog: DataFrame, registered_roots: DataFrame
) -> DataFrame:
    """Return each registered root's catalog file count, flagging new roots and table name collisions."""
    file_counts = catalog.groupBy("root").agg(count("*").alias("n_files"))
    roots_per_table = registered_roots.groupBy("table_name").agg(
        count("*").alias("n_roots")
    )
    return join_lookup(
        registered_roots.join(file_counts, "root", "left"),
        roots_per_table,
        ["table_name"],
    ).selectExpr(
        "root",
        "table_name",
        "n_files is null as is_new",
        "coalesce(n_files, 0) as n_files",
        "n_roots > 1 as name_clash",
    )
