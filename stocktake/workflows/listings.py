"""Jobs that turn raw listings into clean tables and reports, quarantining invalid input."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count_if, expr, zeroifnull

from stocktake.cluster.shared import materialize
from stocktake.operators import crawl, listing, scans, tree
from stocktake.sources import pages as page_source
from stocktake.sources import wire
from stocktake.storage.store import Store

logger = logging.getLogger(__name__)


class UnlistableDirectoryError(RuntimeError):
    """Raised when a strict walk reaches a directory that could not be listed."""


def validate_lines(feed: DataFrame, store: Store) -> DataFrame:
    """Parse each listing line once and save the result as ``parsed_lines``.

    The ``rejected=true`` partition is the quarantine, and the only one that keeps the raw line. A single
    pass therefore writes both valid and rejected lines, and also counts the rejected ones.
    """
    observation = Observation()
    parsed = (
        wire.parse_lines(feed.select("scan_id", "seq", "root", "line"))
        .withColumns(
            {
                "line": expr("if(status = 'ok', null, line)"),
                "rejected": expr("status != 'ok'"),
            }
        )
        .distinct()
        .observe(observation, count_if("rejected").alias("n_rejected"))
    )
    saved = store.save("parsed_lines", parsed, partition_by=["rejected"])
    logger.info(
        "Set %d invalid listing lines aside in %s",
        observation.get["n_rejected"],
        store.path("parsed_lines"),
    )
    return saved


def report_files(feed: DataFrame, store: Store) -> DataFrame:
    """Write a report line for every file in the feed to ``file_report``, in text format."""
    report = scans.file_report(validate_lines(feed, store).filter("not rejected"))
    store.save("file_report", report.select("report_line"), file_format="text")
    return report


def unpack_pages(pages: DataFrame, store: Store) -> DataFrame:
    """Return the entries of all fetched JSON pages. Malformed pages and their bodies go to ``rejected_pages``."""
    parsed = page_source.parse_json_pages(pages.filter("error is null"))
    parsed = materialize(
        parsed.withColumn("body", expr("if(problem is null, null, body)"))
    )
    store.save(
        "rejected_pages", parsed.filter("problem is not null").drop("entries", "error")
    )
    return page_source.explode_json_entries(parsed)


def walk_files(
    pages: DataFrame, store: Store, *, max_depth: int = -1, strict: bool = False
) -> DataFrame:
    """Save every file reachable from each root as ``walked_files``, and its path as text in ``walked_paths``.

    Directories that can't be listed are recorded in ``skipped_directories``; if ``strict``, any of
    them fails the job.
    """
    walk = crawl.walk_json_pages(pages, max_depth)
    skipped = store.save(
        "skipped_directories", walk.filter("problem is not null").drop("files")
    )
    if strict and (first_skipped := skipped.orderBy("root", "dir_path").first()):
        raise UnlistableDirectoryError(
            f"Could not list {first_skipped.root}/{first_skipped.dir_path} ({first_skipped.error or first_skipped.problem}); "
            f"all such directories are in {store.path('skipped_directories')}"
        )
    files = store.save("walked_files", crawl.walked_files(walk))
    store.save(
        "walked_paths",
        files.select(concat_ws("/", "root", "path").alias("line")),
        file_format="text",
    )
    return files


def list_directories(inventory: DataFrame, store: Store) -> DataFrame:
    """Return one listing row per directory, and save the same data in bounded rows as ``directory_members``."""
    return tree.directory_listings(
        store.save("directory_members", tree.directory_members(inventory))
    )


def export_listing(inventory: DataFrame, store: Store) -> DataFrame:
    """Write the inventory to ``listing`` as JSON lines, partitioned by remote, and return it with a ``wire`` column."""
    exported = inventory.withColumn("wire", wire.serialize_entry())
    store.save(
        "listing",
        exported.select("wire", "remote"),
        partition_by=["remote"],
        file_format="text",
    )
    return exported


def deduplicate_inventory(inventory: DataFrame, store: Store) -> DataFrame:
    """Save the inventory without exact duplicates as ``distinct_entries``, and log how many were dropped."""
    observation = Observation()
    deduplicated = listing.deduplicate(inventory).observe(
        observation, zeroifnull(F.sum(col("n_copies") - 1)).alias("n_dropped")
    )
    saved = store.save("distinct_entries", deduplicated)
    logger.info("Dropped %d repeated entries", observation.get["n_dropped"])
    return saved
