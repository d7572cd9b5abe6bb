"""Streaming job that consumes the staging log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktake.cluster.skew import with_row_number
from stocktake.plans.staged_uploads import parse_logged_parts
from stocktake.storage.ledger import UpsertTable
from stocktake.storage.store import Store
from stocktake.streaming.base import StreamFlow, StreamJob


class FinishedPartsTracker(StreamJob):
    """Maintain ``finished_parts``: one row per upload part, with its earliest write time.

    The running count ``n_done`` is computed at read time, because a late-arriving row shifts all later counts.
    """

    _PART = ["upload_id", "part_number"]

    def __init__(self, store: Store):
        super().__init__(store)
        self._parts = UpsertTable(store, "finished_parts", self._PART)

    def flows(self, stream: DataFrame) -> list[StreamFlow]:
        parts_df = (
            parse_logged_parts(stream)
            .groupBy(self._PART)
            .agg(F.min("written_at").alias("finished_at"))
        )
        return [StreamFlow("finished_parts", parts_df, self._parts.upsert)]

    def result(self) -> DataFrame:
        return with_row_number(
            self._parts.read(), ["upload_id"], ["finished_at", "part_number"], "n_done"
        )
