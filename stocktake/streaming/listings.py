"""Streaming jobs that consume the listing feed."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    isnotnull,
    isnull,
    lit,
    shiftright,
    struct,
    substr,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from stocktake.cluster.skew import join_lookup, latest_per_key
from stocktake.functions import paths
from stocktake.functions.basics import first_matching_label, null_if_empty
from stocktake.functions.sizes import size_or_zero
from stocktake.operators import scans
from stocktake.operators.inventory import files
from stocktake.operators.scans import LISTING_ORDER, SCAN_KEYS
from stocktake.sources import wire
from stocktake.sources.tables import repartition_small_scan
from stocktake.storage.catalog import FileCatalog, RootRegistry
from stocktake.storage.ledger import UpsertTable, MergeOnReadTable
from stocktake.storage.store import Store, run_concurrently
from stocktake.streaming.base import StreamFlow, StreamJob


class ScanFailedError(RuntimeError):
    """Raised when a strict load encounters a failed scan."""


class CatalogLoader(StreamJob):
    """Load the listing feed into the file catalog, seeding a new catalog from ``initial``.

    Invalid lines are written to ``rejected_lines``, failed scans to ``failed_scans`` and new roots
    to the registry. Files listed by a failed scan are still loaded. Files more than ``max_depth``
    levels below their root are skipped; a negative value disables the limit.
    """

    def __init__(
        self,
        store: Store,
        initial: DataFrame | None = None,
        max_depth: int = -1,
        shards: int | None = None,
    ):
        super().__init__(store)
        self.catalog = FileCatalog(store, shards=shards)
        self.registry = RootRegistry(store)
        self.rejected_lines = MergeOnReadTable(store, "rejected_lines")
        self.failed_scans = MergeOnReadTable(store, "failed_scans")
        self._initial = initial
        self._max_depth = max_depth

    def start(
        self, stream: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        if self._initial is not None and not self.catalog.exists():
            self.registry.register(self._initial)
            self.catalog.adopt(self._initial)
        return super().start(stream, interval)

    def flows(self, stream: DataFrame) -> list[StreamFlow]:
        return [StreamFlow("catalog", stream, self._load)]

    def result(self) -> DataFrame:
        return self.catalog.read()

    def raise_for_failed_scans(self) -> None:
        """Raise if any scan has failed so far. Intended for callers that require complete listings."""
        if self.failed_scans.exists() and (
            scan := self.failed_scans.read().orderBy("scan_id").first()
        ):
            raise ScanFailedError(
                f"Scan {scan.scan_id} of {scan.root} failed: {scan.error}"
            )

    def _load(self, feed: DataFrame, batch_id: int) -> None:
        within_depth = (
            lit(True)
            if self._max_depth < 0
            else paths.path_depth("path") <= max(self._max_depth, 1)
        )
        with _split_valid_and_rejected(feed) as (valid_df, rejected_df):
            run_concurrently(
                self.store.spark,
                lambda: self.catalog.upsert(valid_df.filter(within_depth)),
                lambda: self.rejected_lines.add(rejected_df),
                lambda: self.failed_scans.add(scans.failed_scans(feed)),
                lambda: self.registry.register(feed),
            )


class CopyQueue(StreamJob):
    """Maintain a queue of files listed on remote ``src`` that are missing from ``inventory`` on remote ``dst``.

    A file stays queued while its latest listing is missing from the destination or differs in size.
    Matching listings are also stored, because they must supersede older, late-arriving listings.
    """

    _FILE = ["bucket", "path"]

    def __init__(self, store: Store, inventory: DataFrame, src: str, dst: str):
        super().__init__(store)
        self.rejected_lines = MergeOnReadTable(store, "unchecked_lines")
        self._verdicts = MergeOnReadTable(store, "live_copy_queue", self._latest)
        self._lead = f"{src}:"
        self._backup = files(
            inventory.filter(col("remote") == dst), "size", keys=self._FILE
        ).selectExpr(*self._FILE, "size as backup_size")

    def run(self, stream: DataFrame, interval: str | None = None) -> DataFrame:
        # Cache the backup inventory partitioned by path so it is shuffled once, not in every micro-batch.
        self._backup.persist()
        try:
            return super().run(stream, interval)
        finally:
            self._backup.unpersist()

    def flows(self, stream: DataFrame) -> list[StreamFlow]:
        return [
            StreamFlow(
                "live_copy_queue",
                stream.filter(col("root").startswith(self._lead)),
                self._check,
            )
        ]

    def result(self) -> DataFrame:
        return self._verdicts.read().filter("reason is not null").drop("seq")

    def _latest(self, listings: DataFrame) -> DataFrame:
        return latest_per_key(listings, self._FILE, LISTING_ORDER)

    def _check(self, feed: DataFrame, batch_id: int) -> None:
        bucket = substr("root", lit(len(self._lead) + 1)).alias("bucket")
        reason = first_matching_label(
            {
                "missing": isnull("backup_size"),
                "size_differs": expr("size != backup_size"),
            }
        )
        with _split_valid_and_rejected(feed) as (valid_df, rejected_df):
            comparison_df = (
                self._latest(valid_df.select(bucket, "path", *LISTING_ORDER, "size"))
                .join(self._backup, self._FILE, "left")
                .select(*self._FILE, reason.alias("reason"), *LISTING_ORDER, "size")
            )
            run_concurrently(
                self.store.spark,
                lambda: self._verdicts.add(comparison_df, merged=True),
                lambda: self.rejected_lines.add(rejected_df),
            )


class ScanMonitor(StreamJob):
    """Maintain ``scan_states``: the status and running file, byte and rejected-line counts of each scan.

    Rows after a scan's first closing row are excluded, and the closing row may arrive out of order, so
    simple counters are not enough. The streaming state stores file sizes per block of 1024 sequence numbers,
    which also distributes very large scans across the cluster. Scan totals are aggregated from the blocks.
    """

    _BLOCK_BITS = 10

    def __init__(self, store: Store):
        super().__init__(store)
        self._blocks = UpsertTable(store, "scan_blocks", [*SCAN_KEYS, "block"])
        self._states = UpsertTable(store, "scan_states", SCAN_KEYS)

    def flows(self, stream: DataFrame) -> list[StreamFlow]:
        parsed_df = wire.parse_lines(
            stream.withColumn("has_line", isnotnull("line")).fillna({"line": ""})
        )
        # The bytes field is null for invalid lines.
        line_struct = struct(
            "seq", when(col("status") == "ok", size_or_zero("size")).alias("bytes")
        )
        blocks_df = (
            parsed_df.groupBy(*SCAN_KEYS, self._block_of("seq").alias("block"))
            .agg(
                collect_set(when(col("has_line"), line_struct)).alias("lines"),
                F.min(
                    when(
                        col("done"),
                        struct("seq", null_if_empty("error").alias("error")),
                    )
                ).alias("closing"),
            )
            .withColumn(
                "sizes",
                expr(
                    "filter(lines, line -> closing is null or line.seq <= closing.seq).bytes"
                ),
            )
            .selectExpr(
                *SCAN_KEYS,
                "block",
                "closing",
                "size(array_compact(sizes)) as n_files",
                "aggregate(array_compact(sizes), 0L, (total, bytes) -> total + bytes) as total_bytes",
                "size(sizes) - size(array_compact(sizes)) as n_rejected",
            )
        )
        return [StreamFlow("scan_states", blocks_df, self._update)]

    def result(self) -> DataFrame:
        return self._states.read()

    def _block_of(self, seq_col: str) -> Column:
        return shiftright(seq_col, self._BLOCK_BITS)

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        blocks_df = self._blocks.read_matching(
            self._blocks.upsert(batch_df, batch_id).select(SCAN_KEYS)
        )
        scan_ends_df = blocks_df.groupBy(SCAN_KEYS).agg(F.min("closing").alias("end"))
        state = first_matching_label(
            {"open": isnull("end"), "failed": isnotnull("end.error")}, "complete"
        )
        states_df = (
            join_lookup(blocks_df, scan_ends_df, SCAN_KEYS)
            .filter(isnull("end") | (col("block") <= self._block_of("end.seq")))
            .groupBy(*SCAN_KEYS, state.alias("state"), col("end.error").alias("error"))
            .agg(
                *[
                    F.sum(name).alias(name)
                    for name in ("n_files", "total_bytes", "n_rejected")
                ]
            )
        )
        self._states.upsert(states_df, batch_id)


@contextmanager
def _split_valid_and_rejected(feed: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the valid and rejected lines of a micro-batch, caching it so it is parsed only once."""
    parsed_df = wire.parse_lines(
        repartition_small_scan(feed.select("root", *LISTING_ORDER, "line"))
    )
    parsed_df = parsed_df.withColumn(
        "line", expr("if(status = 'ok', null, line)")
    ).persist()
    try:
        yield parsed_df.filter("status = 'ok'"), parsed_df.filter(
            "status != 'ok'"
        ).drop(*wire.FILE_COLUMNS)
    finally:
        parsed_df.unpersist()
