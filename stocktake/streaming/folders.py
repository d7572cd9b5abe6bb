"""Streaming job that paginates the listing of a live folder."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stocktake.cluster.shared import materialize
from stocktake.cluster.skew import with_row_number
from stocktake.functions.basics import ceil_div
from stocktake.sources.live_folder import stream_folder
from stocktake.storage.ledger import MergeOnReadTable
from stocktake.storage.store import Store
from stocktake.streaming.base import StreamFlow, StreamJob
from stocktake.transfer.folders import canonical
from stocktake.transfer.scan import ENTRIES_PER_DESCENT, WRITER_MARKERS, mark_ignored

PAGE_SIZE = 1000


class ListingPaginator(StreamJob):
    """Maintain ``listing_pages``: the files under a folder in pages of exactly ``page_size``, numbered from 1.

    Each batch is written on arrival and first fills the previous batch's partial page. Its id and the running file
    count are committed atomically with its rows, so a replayed batch is skipped. Names that match ``ignore``,
    symlinks to directories and similar entries go to ``skipped_entries``. A store can hold only one listing.
    """

    _PAGES = "listing_pages"

    def __init__(
        self,
        store: Store,
        folder: str,
        page_size: int = PAGE_SIZE,
        max_depth: int = -1,
        ignore: str | None = WRITER_MARKERS,
    ):
        super().__init__(store)
        self.skipped_entries = MergeOnReadTable(store, "skipped_entries")
        self._asked = {
            "folder": canonical(folder),
            "page_size": page_size,
            "max_depth": max_depth,
            "ignore": ignore,
        }
        if page_size < 1:
            raise ValueError(
                f"A page must have room for a file, unlike one of {page_size}"
            )
        if (stored_options := self._position()["asked"]) != self._asked:
            raise ValueError(f"{store.folder} holds another listing: {stored_options}")

    def stream(self, entries_per_descent: int = ENTRIES_PER_DESCENT) -> DataFrame:
        """Return the folder listing as a stream whose traversal state is stored next to this job's checkpoint."""
        folder = self._asked["folder"]
        frontier_path = self.store.path("checkpoints/frontier")
        return stream_folder(
            self.store.spark,
            folder,
            frontier_path,
            self._asked["max_depth"],
            entries_per_descent,
        )

    def run(
        self, stream: DataFrame | None = None, interval: str | None = None
    ) -> DataFrame:
        """Process the listing to completion, with batches at least ``interval`` apart. Listing errors are raised."""
        # Each batch discovers the input of the next, so a trigger cannot determine the available data up front.
        (query,) = self.start(
            self.stream() if stream is None else stream, interval or "0 seconds"
        )
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        return self.result()

    def flows(self, stream: DataFrame) -> list[StreamFlow]:
        return [
            StreamFlow(
                self._PAGES,
                mark_ignored(stream, self._asked["ignore"]),
                self._store_batch,
            )
        ]

    def result(self) -> DataFrame:
        return self.store.load(self._PAGES)

    def _position(self) -> dict:
        return self.store.note(self._PAGES) or {
            "asked": self._asked,
            "batch_id": -1,
            "n_files": 0,
        }

    def _store_batch(self, entries: DataFrame, batch_id: int) -> None:
        position = self._position()
        if batch_id <= position["batch_id"]:
            return
        # A live folder can change between scans, so materialize the batch to scan it only once.
        entries = materialize(entries.filter("kind != 'dir'"))
        counts = dict(entries.groupBy(col("kind") == "file").count().collect())
        if counts.get(False):
            self.skipped_entries.add(
                entries.filter("kind != 'file'").select(
                    "folder", "path", "kind", "error"
                )
            )
        numbered_df = with_row_number(
            entries.filter("kind = 'file'").select("path", "size", "mod_ts"),
            [],
            ["path"],
            "place",
        )
        page_number = ceil_div(
            col("place") + position["n_files"], self._asked["page_size"]
        )
        new_position = position | {
            "batch_id": batch_id,
            "n_files": position["n_files"] + counts.get(True, 0),
        }
        self.store.append(
            self._PAGES,
            numbered_df.withColumn("page_number", page_number).drop("place"),
            note=new_position,
        )
