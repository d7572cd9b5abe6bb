"""Command-line interface: one subcommand per job, each taking the locations of its inputs and of a store."""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, concat, lit, split, when

from stocktake.functions.paths import substring_after, extract_remote
from stocktake.functions.sizes import parse_size
from stocktake.operators import compare, contents, listing, timeline, tree
from stocktake.session import build_session
from stocktake.sources.file_lists import read_text_lists
from stocktake.sources.tables import read_table, stream_table
from stocktake.storage.catalog import FileCatalog
from stocktake.storage.database import CatalogDatabase
from stocktake.storage.store import Store
from stocktake.streaming.base import StreamJob
from stocktake.streaming.completions import UploadCompletionMonitor
from stocktake.streaming.folders import PAGE_SIZE, ListingPaginator
from stocktake.streaming.jobs import (
    JobMonitor,
    LostJobAlarms,
    ProgressTracker,
    TransitionLog,
)
from stocktake.streaming.listings import CatalogLoader, CopyQueue, ScanMonitor
from stocktake.streaming.uploads import FinishedPartsTracker
from stocktake.transfer.byte_ranges import copy_ranges
from stocktake.transfer.catalog import catalog_folder
from stocktake.transfer.folders import canonical
from stocktake.transfer.multipart import MultipartCopy, require_verified
from stocktake.transfer.scan import scan_folder, take_inventory
from stocktake.transfer.trees import TransferOptions, run_orders, transfer_folder
from stocktake.workflows import (
    comparisons,
    listings,
    removals,
    results,
    selections,
    uploads,
)
from stocktake.workflows.content_checks import (
    Reports,
    check_filesystem_folders,
    check_stored_contents,
)
from stocktake.workflows.copy_lists import export_copy_lists
from stocktake.workflows.queues import apply_requests
from stocktake.workflows.stored_sides import SideStore
from stocktake.workflows.trees import TreeTransfer

DATABASE_URL_VARIABLE = "STOCKTAKE_DATABASE_URL"

# Maps each input option to the name of the table whose location it specifies.
TABLE_NAMES_BY_OPTION = {
    "inventory": "inventory",
    "feed": "listing_feed",
    "catalog": "catalog_files",
    "pages": "dir_pages",
    "bodies": "object_bodies",
    "remotes": "remotes",
    "requests": "requests",
    "lines": "request_lines",
    "uploads": "uploads",
    "chunks": "staged_chunks",
    "results": "job_results",
    "polls": "job_polls",
}

Option = tuple[str, dict[str, Any]]


class Run:
    """A command's parsed arguments, with access to the input tables and store they refer to."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark = spark
        self.args = args
        self.store = Store(spark, args.store)

    def table(self, option: str) -> DataFrame:
        """Read the input table at the location given by ``option``."""
        return read_table(
            self.spark, TABLE_NAMES_BY_OPTION[option], getattr(self.args, option)
        )

    def tables(self, *options: str) -> list[DataFrame]:
        """Read the input table for each of ``options``."""
        return [self.table(option) for option in options]

    def located_remotes(self) -> DataFrame:
        """Return the names and canonical locations of the remotes passed with ``--remote``."""
        remotes = [
            (name, f"{canonical(location).removesuffix('/')}/")
            for name, location in self.args.remote
        ]
        return self.spark.createDataFrame(remotes, "remote string, location string")

    def follow(self, job: StreamJob, option: str) -> DataFrame:
        """Run a streaming job on the input table at the location given by ``option``."""
        stream_df = stream_table(
            self.spark,
            TABLE_NAMES_BY_OPTION[option],
            getattr(self.args, option),
            max_files=self.args.max_files,
        )
        return job.run(stream_df, self.args.interval)

    def reports(self) -> Reports:
        """Return which check reports are enabled."""
        return Reports(*[getattr(self.args, name) for name in Reports._fields])

    def size(self, option: str) -> int | None:
        """Parse a human-readable size option, such as ``1.5G``, into bytes."""
        size_str = getattr(self.args, option)
        n_bytes = (
            size_str
            and self.spark.range(1).select(parse_size(lit(size_str))).first()[0]
        )
        if size_str and n_bytes is None:
            raise SystemExit(f"{size_str!r} is no size; write it like 1.5G")
        return n_bytes


_COMMANDS: list[tuple[Callable[[Run], object], list[Option]]] = []


def _command(*options: str | Option) -> Callable:
    """Register a function as a subcommand. An option given as a plain string is a required input table."""

    def register(handler: Callable[[Run], object]) -> Callable[[Run], object]:
        _COMMANDS.append(
            (
                handler,
                [
                    _input_table_option(option) if isinstance(option, str) else option
                    for option in options
                ],
            )
        )
        return handler

    return register


def _input_table_option(name: str, *, required: bool = True) -> Option:
    return _option(
        f"--{name}",
        f"Parquet data with the schema of {TABLE_NAMES_BY_OPTION[name]}",
        required=required,
        metavar="PATH",
    )


def _option(name: str, help_text: str, **kwargs: Any) -> Option:
    return name, {"help": help_text, **kwargs}


def _flag(name: str, help_text: str) -> Option:
    return _option(name, help_text, action="store_true")


_SRC_DST_REMOTE_OPTIONS = [
    _option(side, "a remote, or remote:bucket/folder") for side in ("src", "dst")
]
_SRC_DST_FOLDER_OPTIONS = [
    _option(side, "a folder that all executors can reach", type=canonical)
    for side in ("src", "dst")
]
_REMOTE_OPTION = _option(
    "--remote",
    "a remote and the folder that holds its buckets",
    nargs=2,
    metavar=("NAME", "LOCATION"),
    action="append",
    required=True,
)
_MAX_DEPTH_OPTION = _option(
    "--max-depth", "levels to go down; negative for all", type=int, default=-1
)
_SIZE_ONLY_OPTION = _flag("--size-only", "take files of equal size for equal")
_ONE_WAY_OPTION = _flag("--one-way", "leave out what only the destination has")
_EMPTY_DIRS_OPTION = _flag(
    "--create-empty-dirs", "also create the source's empty directories"
)
_FOLDER_OPTION = _option("folder", "a folder that all executors can reach")
_REPORT_OPTIONS = [
    _option(
        f"--{name.replace('_', '-')}",
        "write this report",
        action=argparse.BooleanOptionalAction,
        default=enabled,
    )
    for name, enabled in Reports()._asdict().items()
]
_STREAMING_OPTIONS = [
    _option(
        "--interval",
        "keep running and look for new files this often, such as '30 seconds'",
    ),
    _option("--max-files", "files per batch", type=int),
]


@_command(
    "inventory",
    _SRC_DST_REMOTE_OPTIONS[0],
    _option("--max-depth", "levels to go down; negative for all", type=int, default=1),
    _option(
        "--kind",
        "which entries to list",
        choices=("all", "files-only", "dirs-only"),
        default="all",
    ),
    _option("--glob", "a pattern for bucket/path"),
)
def ls(run: Run) -> None:
    """List the entries under a folder."""
    args = run.args
    entries_df = listing.ls(
        run.table("inventory"),
        args.src,
        max_depth=args.max_depth,
        listing_option=args.kind,
        glob=args.glob,
    )
    run.store.save("entries", entries_df)


@_command("feed")
def list_files(run: Run) -> None:
    """Write a text report of every file in a listing feed."""
    listings.report_files(run.table("feed"), run.store)


@_command(
    "pages",
    _MAX_DEPTH_OPTION,
    _flag("--strict", "fail on a directory that can't be listed"),
)
def walk(run: Run) -> None:
    """List files by traversing directory index pages."""
    listings.walk_files(
        run.table("pages"),
        run.store,
        max_depth=run.args.max_depth,
        strict=run.args.strict,
    )


@_command("inventory")
def export(run: Run) -> None:
    """Export an inventory as JSON Lines."""
    listings.export_listing(run.table("inventory"), run.store)


@_command(_FOLDER_OPTION, _MAX_DEPTH_OPTION)
def scan(run: Run) -> None:
    """Recursively list the files in a filesystem folder."""
    scan_folder(run.args.folder, run.store, max_depth=run.args.max_depth)


@_command(
    _FOLDER_OPTION,
    _MAX_DEPTH_OPTION,
    _option("--root", "its name in the catalog; by default its location"),
)
def scan_to_catalog(run: Run) -> None:
    """Recursively scan a filesystem folder into the store's file catalog."""
    catalog_folder(
        run.args.folder, run.store, root=run.args.root, max_depth=run.args.max_depth
    )


@_command(
    _FOLDER_OPTION,
    _MAX_DEPTH_OPTION,
    _option("--page-size", "files per page", type=int, default=PAGE_SIZE),
)
def stream_folder(run: Run) -> None:
    """Stream a paginated, recursive listing of a filesystem folder, resuming any interrupted run."""
    ListingPaginator(
        run.store, run.args.folder, run.args.page_size, run.args.max_depth
    ).run()


@_command(
    _REMOTE_OPTION, _flag("--hashes", "read every file for its MD5"), _MAX_DEPTH_OPTION
)
def inventory(run: Run) -> None:
    """Scan remotes to build the inventory that other commands take as input."""
    take_inventory(
        run.located_remotes(),
        run.store,
        with_hashes=run.args.hashes,
        max_depth=run.args.max_depth,
    )


@_command(
    "inventory",
    *_SRC_DST_REMOTE_OPTIONS,
    _SIZE_ONLY_OPTION,
    _ONE_WAY_OPTION,
    _option("--min-size", "such as 10M"),
    _option("--max-size", "such as 1.5G"),
)
def diff(run: Run) -> None:
    """Report the differences between source and destination."""
    args = run.args
    size_limits = {name: run.size(name) for name in ("min_size", "max_size")}
    options = {"size_only": args.size_only, "one_way": args.one_way, **size_limits}
    comparisons.report_differences(
        run.table("inventory"), args.src, args.dst, run.store, as_text=True, **options
    )


@_command("inventory", *_SRC_DST_REMOTE_OPTIONS, _MAX_DEPTH_OPTION)
def missing_folders(run: Run) -> None:
    """Find the directories missing from the destination."""
    args = run.args
    run.store.save(
        "missing_folders",
        tree.missing_folders(
            run.table("inventory"), args.src, args.dst, args.max_depth
        ),
    )


@_command("inventory", *_SRC_DST_REMOTE_OPTIONS)
def reconcile(run: Run) -> None:
    """Enqueue a copy order for each file missing from the destination."""
    comparisons.queue_missing_files(
        run.table("inventory"), run.args.src, run.args.dst, run.store
    )


@_command(_REMOTE_OPTION)
def deliver(run: Run) -> None:
    """Copy the files listed in the store's copy queue."""
    order_log_df = run_orders(
        run.store.load("copy_queue"), run.located_remotes(), run.store
    )
    if n_failed := order_log_df.filter("outcome != 'done'").count():
        raise SystemExit(f"{n_failed} orders failed; see {run.store.path('order_log')}")


@_command(
    "requests",
    "inventory",
    "remotes",
    _flag("--rows-only", "save verdicts and findings, but no lists"),
)
def check(run: Run) -> None:
    """Process a batch of check requests."""
    check_fn = (
        comparisons.judge_checks if run.args.rows_only else comparisons.run_checks
    )
    check_fn(*run.tables("requests", "inventory", "remotes"), run.store)


@_command(
    _input_table_option("inventory", required=False),
    _input_table_option("bodies", required=False),
    *_SRC_DST_REMOTE_OPTIONS,
    _SIZE_ONLY_OPTION,
    _ONE_WAY_OPTION,
)
def check_sides(run: Run) -> None:
    """Run a full comparison of source and destination, by listing or by content."""
    args = run.args
    if bool(args.inventory) == bool(args.bodies):
        raise SystemExit("Give either --inventory or --bodies")
    if args.bodies:
        diff_df = contents.compare_contents(
            run.table("bodies"), args.src, args.dst, one_way=args.one_way
        )
    else:
        options = {"size_only": args.size_only, "one_way": args.one_way}
        diff_df = compare.diff(run.table("inventory"), args.src, args.dst, **options)
    comparisons.check_sides(diff_df, run.store).show(truncate=False)


@_command("requests", "bodies", *_REPORT_OPTIONS)
def check_contents(run: Run) -> None:
    """Process a batch of check requests by comparing stored contents byte for byte."""
    check_stored_contents(*run.tables("requests", "bodies"), run.store, run.reports())


@_command(*_SRC_DST_FOLDER_OPTIONS, _ONE_WAY_OPTION, *_REPORT_OPTIONS)
def check_folders(run: Run) -> None:
    """Compare two filesystem folders byte for byte."""
    args = run.args
    check_filesystem_folders(
        args.src, args.dst, run.store, run.reports(), one_way=args.one_way
    ).show(truncate=False)


@_command(
    "inventory",
    _option("sides", "remotes, or folders as remote:bucket/folder", nargs="+"),
    _option(
        "--buckets",
        "files per stored table; the same for sides that are to be compared",
        type=int,
    ),
)
def store_sides(run: Run) -> None:
    """Save each side's files and folder digests, so sides can be compared without a shuffle."""
    SideStore(run.store, run.args.buckets).save(run.table("inventory"), *run.args.sides)


@_command(*_SRC_DST_REMOTE_OPTIONS)
def changed_folders(run: Run) -> None:
    """Find the folders that differ between two stored sides."""
    run.store.save(
        "changed_folders",
        SideStore(run.store).changed_folders(run.args.src, run.args.dst),
    )


@_command("inventory", "requests")
def apply_queue(run: Run) -> None:
    """Apply copy, sync, move and purge requests to an inventory, in order and exactly once."""
    apply_requests(*run.tables("inventory", "requests"), run.store)


def _build_tree_transfer(run: Run) -> TreeTransfer:
    return TreeTransfer(run.table("inventory"), run.args.src, run.args.dst, run.store)


@_command("inventory", *_SRC_DST_REMOTE_OPTIONS, _EMPTY_DIRS_OPTION)
def copy(run: Run) -> None:
    """Plan a copy and apply it to the destination's inventory."""
    _build_tree_transfer(run).copy(create_empty_dirs=run.args.create_empty_dirs)


@_command("inventory", *_SRC_DST_REMOTE_OPTIONS, _EMPTY_DIRS_OPTION)
def sync(run: Run) -> None:
    """Plan a sync and apply it to the destination's inventory."""
    _build_tree_transfer(run).sync(create_empty_dirs=run.args.create_empty_dirs)


@_command(
    "inventory",
    *_SRC_DST_REMOTE_OPTIONS,
    _EMPTY_DIRS_OPTION,
    _flag("--delete-empty-dirs", "remove the source's emptied directories"),
)
def move(run: Run) -> None:
    """Plan a move and apply it to both inventories."""
    _build_tree_transfer(run).move(
        create_empty_dirs=run.args.create_empty_dirs,
        delete_empty_dirs=run.args.delete_empty_dirs,
    )


@_command("inventory", *_SRC_DST_REMOTE_OPTIONS)
def archive(run: Run) -> None:
    """Apply a copy to the inventories, and purge the source only after verifying it."""
    _build_tree_transfer(run).archive()


@_command(
    "requests",
    "inventory",
    _input_table_option("lines", required=False),
    _option("--lists", "a folder of text files <request_id>.txt"),
    _flag("--write-lists", "also write each group's names as text files"),
)
def copy_files(run: Run) -> None:
    """Build a copy plan for the listed files."""
    if bool(run.args.lines) == bool(run.args.lists):
        raise SystemExit("Give either --lines or --lists")
    lines_df = (
        run.table("lines")
        if run.args.lines
        else read_text_lists(run.spark, run.args.lists)
    )
    selections.copy_selected(
        run.table("requests"), lines_df, run.table("inventory"), run.store
    )
    if run.args.write_lists:
        selections.write_group_lists(run.store)


@_command("requests", "lines")
def hand_over(run: Run) -> None:
    """Export one file list per folder group in the copy requests, plus an index for transfer workers."""
    export_copy_lists(*run.tables("requests", "lines"), run.store)


@_command(
    "requests",
    _REMOTE_OPTION,
    _option("--out", "the folder for the slices", required=True),
)
def copy_bytes(run: Run) -> None:
    """Copy each requested byte range from its source file to a separate output file."""
    requests_df = (
        run.table("requests")
        .filter("verb = 'copy_bytes'")
        .withColumn("remote", extract_remote("src"))
    )
    path = substring_after("src", ":")
    location = when(~array_contains(split(path, "/"), ".."), concat("location", path))
    resolved_df = requests_df.join(run.located_remotes(), "remote", "left").withColumn(
        "location", location
    )
    copy_ranges(resolved_df, run.args.out, run.store)


@_command("requests", "lines", "inventory")
def delete_files(run: Run) -> None:
    """Remove the listed files from an inventory and, if requested, any directories left empty."""
    removals.delete_files_and_directories(
        *run.tables("requests", "lines", "inventory"), run.store
    )


@_command("requests", "inventory")
def purge(run: Run) -> None:
    """Remove entire folders from an inventory."""
    removals.purge(*run.tables("requests", "inventory"), run.store)


@_command(
    "inventory",
    _option(
        "--as-of",
        "the moment that ages count from, with a zone",
        type=datetime.fromisoformat,
        required=True,
    ),
    _option("--max-age-days", "the age limit", type=float, required=True),
    _option(
        "--limit",
        "another limit for one remote",
        nargs=2,
        metavar=("REMOTE", "DAYS"),
        action="append",
        default=[],
    ),
)
def prune(run: Run) -> None:
    """Remove expired files, and any directories left empty, from an inventory."""
    max_age_by_remote = {remote: float(days) for remote, days in run.args.limit}
    removals.prune(
        run.table("inventory"),
        run.store,
        run.args.as_of,
        run.args.max_age_days,
        max_age_by_remote,
    )


@_command(
    _option("verb", "what to do", choices=("copy", "sync", "move")),
    *_SRC_DST_FOLDER_OPTIONS,
    _SIZE_ONLY_OPTION,
    _option("--workers", "files in flight", type=int),
    _option("--attempts", "tries per file", type=int, default=3),
    _option("--cancel-file", "stop once a file exists here", type=canonical),
)
def transfer(run: Run) -> None:
    """Transfer files between two filesystem folders. Required deletions are only logged, and fail the command."""
    args = run.args
    options = TransferOptions(
        args.workers,
        args.attempts,
        size_only=args.size_only,
        cancel_file=args.cancel_file,
    )
    result = transfer_folder(args.src, args.dst, args.verb, run.store, options).first()
    print(result.asDict())
    if not result.ok:
        raise SystemExit(result.error or "cancelled")


@_command(
    *_SRC_DST_FOLDER_OPTIONS,
    _option("--staging", "the folder for parts", type=canonical, required=True),
    _option("--part-size", "such as 96M", default="96M"),
)
def copy_large(run: Run) -> None:
    """Run a multipart copy of a folder's files, resuming from any parts already staged."""
    args = run.args
    source_files_df = scan_folder(args.src, run.store, ignore=None).withColumns(
        {"key": col("path"), "location": concat(lit(f"{args.src}/"), "path")}
    )
    require_verified(
        MultipartCopy(args.staging, args.dst, run.size("part_size")).copy_files(
            source_files_df, run.store
        )
    )


@_command("uploads", "chunks")
def resume_uploads(run: Run) -> None:
    """List the pending parts of staged and direct uploads."""
    uploads.resume_staged(*run.tables("uploads", "chunks"), run.store)
    uploads.resume_direct(run.table("uploads"), run.store)


@_command("uploads", "chunks")
def finish_uploads(run: Run) -> None:
    """List the parts of fully staged uploads that still need to be merged."""
    uploads.plan_staged_merges(*run.tables("uploads", "chunks"), run.store)


@_command("uploads", "chunks", "inventory")
def clean_uploads(run: Run) -> None:
    """Verify merged files and remove the records of their staging objects."""
    uploads.clean_up_merged(*run.tables("uploads", "chunks", "inventory"), run.store)


@_command(
    "results", "requests", "lines", _flag("--strict", "fail if any operation failed")
)
def fold_results(run: Run) -> None:
    """Aggregate partition results into one result per operation."""
    results.aggregate_operation_results(
        *run.tables("results", "requests", "lines"), run.store, strict=run.args.strict
    )


@_command(
    "feed",
    _input_table_option("catalog", required=False),
    *_STREAMING_OPTIONS,
    _MAX_DEPTH_OPTION,
    _option("--shards", "folders of a new catalog", type=int),
    _flag("--strict", "fail if a scan ended in an error"),
)
def save_to_catalog(run: Run) -> None:
    """Load a listing feed into the store's file catalog."""
    initial_catalog_df = run.table("catalog") if run.args.catalog else None
    loader = CatalogLoader(
        run.store, initial_catalog_df, run.args.max_depth, run.args.shards
    )
    run.follow(loader, "feed")
    loader.catalog.compact()
    if run.args.strict:
        loader.raise_for_failed_scans()


@_command(
    _input_table_option("catalog", required=False),
    _option("--url", f"jdbc:... or sqlite:///...; by default ${DATABASE_URL_VARIABLE}"),
)
def save_to_database(run: Run) -> None:
    """Upsert a file catalog (the store's by default) into a SQL database."""
    url = run.args.url or os.environ.get(DATABASE_URL_VARIABLE)
    if not url:
        raise SystemExit(f"Give --url or set {DATABASE_URL_VARIABLE}")
    CatalogDatabase(run.spark, url).upsert(
        run.table("catalog") if run.args.catalog else FileCatalog(run.store).read()
    )


@_command("feed", *_STREAMING_OPTIONS)
def watch_scans(run: Run) -> None:
    """Track the state of each listing scan."""
    run.follow(ScanMonitor(run.store), "feed")


@_command(
    "feed",
    "inventory",
    _option("src", "a remote"),
    _option("dst", "a remote"),
    *_STREAMING_OPTIONS,
)
def watch_missing(run: Run) -> None:
    """Maintain a queue of listed files that are missing from the destination."""
    run.follow(
        CopyQueue(run.store, run.table("inventory"), run.args.src, run.args.dst), "feed"
    )


@_command("chunks", *_STREAMING_OPTIONS)
def watch_parts(run: Run) -> None:
    """Maintain the log of finished upload parts."""
    run.follow(FinishedPartsTracker(run.store), "chunks")


@_command("chunks", "uploads", *_STREAMING_OPTIONS)
def watch_uploads(run: Run) -> None:
    """Emit a completion event for each staged upload once all its parts are written."""
    run.follow(UploadCompletionMonitor(run.store, run.table("uploads")), "chunks")


_POLL_JOBS = {
    "states": JobMonitor,
    "transitions": TransitionLog,
    "alarms": LostJobAlarms,
    "progress": ProgressTracker,
}


@_command(
    _option("table", "what to keep", choices=tuple(_POLL_JOBS)),
    "polls",
    *_STREAMING_OPTIONS,
)
def watch_jobs(run: Run) -> None:
    """Track job states, state transitions, lost-job alarms or request progress from status polls."""
    run.follow(_POLL_JOBS[run.args.table](run.store), "polls")


@_command(
    "polls", _option("--seconds", "the time between two ticks", type=float, default=0.5)
)
def replay_progress(run: Run) -> None:
    """Replay a log of status polls to compute each request's progress at fixed intervals."""
    timeline_df = timeline.progress_timeline(
        run.table("polls"), timedelta(seconds=run.args.seconds)
    )
    run.store.save("progress_timeline", timeline_df)


@_command(
    _option("table", "its name in the store"),
    _option("--rows", "how many", type=int, default=20),
)
def show(run: Run) -> None:
    """Print the first rows of a stored table. Tables written by streaming jobs may include superseded rows."""
    run.store.load(run.args.table).show(run.args.rows, truncate=False)


@_command(_option("table", "its name in the store"))
def superseded(run: Run) -> None:
    """Print a table's superseded folders so they can be cleaned up."""
    for folder in run.store.superseded(run.args.table):
        print(folder)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all registered subcommands."""
    parser = argparse.ArgumentParser(
        prog="stocktake", description="Inventories of object stores, on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in _COMMANDS:
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(function=handler)
        subparser.add_argument(
            "--store",
            required=True,
            metavar="FOLDER",
            help="the folder that keeps the job's tables",
        )
        for name, kwargs in options:
            subparser.add_argument(name, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("stocktake").setLevel(logging.INFO)
    args.function(Run(build_session(), args))
    return 0
