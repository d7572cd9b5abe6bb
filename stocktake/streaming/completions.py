"""Streaming job that records a staged upload as complete once all of its parts are written."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright, timestamp_micros, unix_micros, when
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from stocktake.plans.staged_uploads import parse_logged_parts, with_layout
from stocktake.storage.ledger import UpsertTable
from stocktake.storage.store import Store
from stocktake.streaming.base import StreamFlow, StreamJob

# An upload's expected part numbers (at most 10,000) form one block. Surplus ones are grouped into blocks of 2 ** 14.
_EXPECTED, _SURPLUS_BITS = -1, 14

_BLOCK_KEYS = ["upload_id", "total_parts", "block"]
_BLOCK_SCHEMA = "upload_id bigint, total_parts int, block bigint"


class UploadCompletionMonitor(StreamJob):
    """Maintain ``upload_completions``: one row per staged upload, added in the batch that contains its last part.

    A part's finish time is its earliest write. ``completed_at`` is the latest finish time and ``closing_part`` is the
    corresponding part, with ties going to the highest number. ``n_surplus`` counts the distinct part numbers outside
    the upload's layout; an upload is ``ready`` to merge if there are none. There is no watermark, so a late row
    corrects its upload's completion record.
    """

    def __init__(self, store: Store, uploads: DataFrame):
        super().__init__(store)
        layouts = with_layout(uploads.where("upload_mode = 'staged'")).where(
            "total_parts > 0"
        )
        self._layouts = layouts.select("upload_id", "total_parts")
        self._blocks = UpsertTable(store, "upload_blocks", ["upload_id", "block"])
        self._completions = UpsertTable(store, "upload_completions", ["upload_id"])

    def flows(self, stream: DataFrame) -> list[StreamFlow]:
        is_expected = col("part_number").between(1, col("total_parts"))
        block_events = (
            parse_logged_parts(stream)
            .select(
                "upload_id", "part_number", unix_micros("written_at").alias("micros")
            )
            .mapInArrow(
                _deduplicate_part_writes,
                "upload_id bigint, part_number bigint, micros bigint",
            )
            .join(self._layouts, "upload_id")
            .withColumn(
                "block",
                when(is_expected, _EXPECTED).otherwise(
                    shiftright("part_number", _SURPLUS_BITS)
                ),
            )
            .groupBy(_BLOCK_KEYS)
            .transformWithStateInPandas(
                FinishedPartsProcessor(),
                f"{_BLOCK_SCHEMA}, n_parts bigint, micros bigint, last_part bigint",
                "Update",
                "None",
            )
        )
        return [StreamFlow("upload_completions", block_events, self._update)]

    def result(self) -> DataFrame:
        return self._completions.read()

    def _update(self, block_events: DataFrame, batch_id: int) -> None:
        blocks = self._blocks.read_matching(
            self._blocks.upsert(block_events, batch_id).select("upload_id")
        )
        completions = blocks.groupBy("upload_id", "total_parts").agg(
            timestamp_micros(F.max("micros")).alias("completed_at"),
            F.max("last_part").cast("int").alias("closing_part"),
            F.sum(when(col("block") != _EXPECTED, col("n_parts")).otherwise(0)).alias(
                "n_surplus"
            ),
        )
        completed_df = completions.where("completed_at is not null").withColumn(
            "ready", col("n_surplus") == 0
        )
        self._completions.upsert(completed_df, batch_id)


class FinishedPartsProcessor(StatefulProcessor):
    """Tracks a block's finished part numbers as run-length encoded state and emits an event only on change.

    The expected block emits when it completes, and again if a late row changes its completion. Any part may then
    become the last one, so it also stores each part's finish time. A surplus block emits whenever its count grows.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._state = handle.getValueState("finished", "runs binary, micros binary")

    def handleInputRows(
        self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: object
    ) -> Iterator[pd.DataFrame]:
        upload_id, total_parts, block = key
        runs, times = [
            np.frombuffer(field, np.int64) for field in self._state.get() or (b"", b"")
        ]
        part_numbers = decode_runs(runs)
        if block != _EXPECTED:
            times = np.zeros_like(part_numbers)
        previous_event = _build_block_event(part_numbers, times, total_parts, block)
        for pdf in rows:
            part_numbers = np.append(part_numbers, pdf["part_number"])
            times = np.append(times, pdf["micros"])
            time_order = np.argsort(times)
            part_numbers, first_indices = np.unique(
                part_numbers[time_order], return_index=True
            )
            times = times[time_order[first_indices]]
        self._state.update(
            (
                encode_runs(part_numbers).tobytes(),
                times.tobytes() if block == _EXPECTED else b"",
            )
        )
        if (
            event := _build_block_event(part_numbers, times, total_parts, block)
        ) != previous_event:
            yield pd.DataFrame(
                [
                    {
                        "upload_id": upload_id,
                        "total_parts": total_parts,
                        "block": block,
                        **event,
                    }
                ]
            )


def encode_runs(numbers: np.ndarray) -> np.ndarray:
    """Encode distinct integers as the alternating start (inclusive) and end (exclusive) of each consecutive run."""
    return np.setxor1d(numbers, numbers + 1, assume_unique=True)


def decode_runs(runs: np.ndarray) -> np.ndarray:
    """Decode the output of :func:`encode_runs` into sorted integers."""
    lengths = runs[1::2] - runs[::2]
    return np.repeat(runs[1::2] - np.cumsum(lengths), lengths) + np.arange(
        lengths.sum()
    )


def _build_block_event(
    part_numbers: np.ndarray, times: np.ndarray, total_parts: int, block: int
) -> dict | None:
    if block != _EXPECTED:
        return {"n_parts": len(part_numbers), "micros": None, "last_part": None}
    if len(part_numbers) < total_parts:
        return None
    return {
        "n_parts": len(part_numbers),
        "micros": times.max(),
        "last_part": part_numbers[times == times.max()][-1],
    }


def _deduplicate_part_writes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep each part's earliest write per Arrow batch, so that repeated writes don't skew the shuffle."""
    for batch in batches:
        grouped = pa.table(batch).group_by(
            ["upload_id", "part_number"], use_threads=False
        )
        first_writes = grouped.aggregate([("micros", "min")]).rename_columns(
            {"micros_min": "micros"}
        )
        yield from first_writes.select(batch.column_names).to_batches()
