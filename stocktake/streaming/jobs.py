"""Streaming jobs that process the status polls of running transfers."""

import logging
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    expr,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
    when,
    window,
)

from stocktake.cluster.shared import materialize
from stocktake.cluster.skew import latest_per_key
from stocktake.functions.basics import (
    ColumnOrName,
    first_matching_label,
    is_true,
    null_if_empty,
)
from stocktake.functions.times import MICROS_PER_SECOND, micros_between
from stocktake.operators import polls, progress
from stocktake.operators.polls import TERMINAL_ERRORS, JOB_KEYS
from stocktake.storage.ledger import UpsertTable, MergeOnReadTable
from stocktake.storage.store import Store, run_concurrently
from stocktake.streaming.base import StreamFlow, StreamJob

logger = logging.getLogger(__name__)

# Error text reported by a job that stopped because it was cancelled.
CANCELLED_ERROR_TEXT = "context canceled"

# How long a process retains a finished job; after a longer polling gap, its outcome may be lost.
JOB_EXPIRY = timedelta(seconds=60)


class JobMonitor(StreamJob):
    """Maintain ``job_states``. A job's earliest terminal poll determines its final state, even if it arrives late.

    Transient failures and malformed polls are never terminal and are logged to ``bad_polls``.
    """

    def __init__(self, store: Store):
        super().__init__(store)
        self.bad_polls = MergeOnReadTable(store, "bad_polls")
        self._states = UpsertTable(store, "job_states", JOB_KEYS)

    def flows(self, stream: DataFrame) -> list[StreamFlow]:
        classified_df = polls.classify_polls(stream)
        return [
            StreamFlow("job_states", job_states(classified_df), self._states.upsert),
            _build_invalid_polls_flow(classified_df, self.bad_polls),
        ]

    def result(self) -> DataFrame:
        return self._states.read()


class TransitionLog(StreamJob):
    """Maintain ``job_transitions``: each job's state transitions, with the time spent in the previous state.

    A job's history is upserted as a whole, so a late poll can move, add or retract a transition. There is no
    watermark. Transient failures and malformed polls are logged to ``undecided_polls``.
    """

    def __init__(self, store: Store):
        super().__init__(store)
        self.undecided_polls = MergeOnReadTable(store, "undecided_polls")
        self._histories = UpsertTable(store, "job_transitions", JOB_KEYS)

    def flows(self, stream: DataFrame) -> list[StreamFlow]:
        classified_df = polls.classify_polls(stream)
        history_flow = StreamFlow(
            "job_transitions",
            build_job_histories(classified_df),
            self._histories.upsert,
        )
        return [
            history_flow,
            _build_invalid_polls_flow(classified_df, self.undecided_polls),
        ]

    def result(self) -> DataFrame:
        return self._histories.read().select(*JOB_KEYS, inline("transitions"))


def build_job_histories(classified_df: DataFrame) -> DataFrame:
    """Build each job's ``transitions`` from a batch or streaming DataFrame of classified polls.

    A job's state only moves forward: from running to cancellation requested, and from either to a terminal state.
    Only the first poll of each of these three stages is needed, which allows partial aggregation before the
    shuffle. A stage is included only if its first poll precedes those of the later stages.
    """
    stages = {
        "running": lit("running"),
        "cancelling": when(col("cancel_requested"), "cancellation_requested"),
        "settled": _terminal_state(),
    }
    first_polls = [
        F.min(
            when(isnotnull(state), struct("poll_id", "polled_at", state.alias("state")))
        ).alias(stage)
        for stage, state in stages.items()
    ]
    entered_stages_expr = """array_compact(array(
        if(least(cancelling.poll_id, settled.poll_id) <= running.poll_id, null, running),
        if(settled.poll_id <= cancelling.poll_id, null, cancelling),
        settled)) as entered"""

    def build_transition(current: Column, index: Column) -> Column:
        previous = get("entered", index - 1)
        return struct(
            current["poll_id"].alias("poll_id"),
            previous["state"].alias("from_state"),
            current["state"].alias("to_state"),
            current["polled_at"].alias("changed_at"),
            (
                micros_between(previous["polled_at"], current["polled_at"])
                / MICROS_PER_SECOND
            ).alias("seconds_before"),
        )

    jobs = (
        classified_df.groupBy(JOB_KEYS)
        .agg(*first_polls)
        .selectExpr(*JOB_KEYS, entered_stages_expr)
    )
    return jobs.select(
        *JOB_KEYS, transform("entered", build_transition).alias("transitions")
    )


def job_states(classified_df: DataFrame) -> DataFrame:
    """Compute each job's state from a batch or streaming DataFrame of classified polls."""
    outcome = col("outcome")
    state = _terminal_state()
    error = when(outcome != "succeeded", null_if_empty("error"))
    detail = when(outcome == "identity_mismatch", "identity mismatch").otherwise(error)
    terminal_status = struct(
        state.alias("state"),
        detail.alias("detail"),
        col("poll_id").alias("settled_poll_id"),
        coalesce("ended_at", "polled_at").alias("ended_at"),
    )
    return (
        classified_df.groupBy(JOB_KEYS)
        .agg(
            min_by(terminal_status, when(isnotnull(state), col("poll_id"))).alias(
                "settled"
            ),
            bool_or("cancel_requested").alias("cancelling"),
        )
        .selectExpr(
            *JOB_KEYS,
            "coalesce(settled.state, if(cancelling, 'cancellation_requested', 'running')) as state",
            "settled.detail",
            "settled.settled_poll_id",
            "settled.ended_at",
        )
    )


class LostJobAlarms(StreamJob):
    """Maintain ``job_alarms``: jobs with a polling gap longer than ``expiry`` before any terminal poll.

    Gaps are measured in event time, never wall-clock time. Polls are aggregated into tumbling windows of length
    ``expiry``, since no such gap fits inside one window. Each batch re-evaluates only the jobs it has polls for
    and those whose deadline has just passed. A late poll can therefore also retract an alarm.
    """

    def __init__(self, store: Store, expiry: timedelta = JOB_EXPIRY):
        super().__init__(store)
        self._expiry = expiry // timedelta(microseconds=1)
        self._windows = UpsertTable(store, "poll_windows", [*JOB_KEYS, "window_start"])
        self._alarms = UpsertTable(store, "job_alarms", JOB_KEYS)

    def flows(self, stream: DataFrame) -> list[StreamFlow]:
        is_terminal = (
            col("finished")
            | ~polls.is_reply_from_polled_process()
            | (isnull("finished") & col("error").isin(*TERMINAL_ERRORS))
        )
        windows = (
            stream.groupBy(
                *JOB_KEYS, window("polled_at", f"{self._expiry} microseconds")
            )
            .agg(
                F.min("polled_at").alias("first_at"),
                F.max("polled_at").alias("last_at"),
                bool_or(is_true(is_terminal)).alias("closes"),
            )
            .selectExpr(
                *JOB_KEYS,
                "window.start as window_start",
                "first_at",
                "last_at",
                "closes",
            )
            .withColumn("deadline", unix_micros("last_at") + self._expiry)
        )
        return [StreamFlow("job_alarms", windows, self._update)]

    def result(self) -> DataFrame:
        return self._alarms.read().filter("last_seen_at is not null")

    def _update(self, changes: DataFrame, batch_id: int) -> None:
        changes = self._windows.upsert(changes, batch_id)
        # The event time up to which the alarms have been evaluated is committed with them as the note.
        previous_time, (batch_max_time,) = (
            self._alarms.note(),
            changes.agg(unix_micros(F.max("last_at"))).first(),
        )
        current_time = max({previous_time, batch_max_time} - {None}, default=None)
        expired_df = self._windows.history().filter(
            col("deadline").between(lit(previous_time), lit(current_time))
        )
        windows = self._windows.read_matching(
            changes.select(JOB_KEYS).union(expired_df.select(JOB_KEYS))
        )
        self._alarms.upsert(
            self._first_silences(windows, current_time), batch_id, note=current_time
        )

    def _first_silences(
        self, windows: DataFrame, current_time: int | None
    ) -> DataFrame:
        """Return each job's first polling gap longer than the expiry, with null timestamps if it has none.

        A poll that follows a window's last poll within the expiry must fall in the next window. Shifting each
        window's first poll time back by one window is therefore enough, and avoids sorting a job's windows.
        """
        shifted_df = windows.select(
            *JOB_KEYS,
            self._later("window_start", -1).alias("window_start"),
            col("first_at").alias("next_at"),
        )
        starts_gap = ~is_true(col("next_at") <= self._later("last_at"))
        jobs = (
            windows.unionByName(shifted_df, allowMissingColumns=True)
            .groupBy(*JOB_KEYS, "window_start")
            .agg(
                *[F.max(name).alias(name) for name in ("last_at", "next_at", "closes")]
            )
            .groupBy(JOB_KEYS)
            .agg(
                F.min(when(starts_gap, col("last_at"))).alias("quiet_from"),
                F.min(when(col("closes"), col("window_start"))).alias("closed_from"),
                F.max("last_at").alias("last_at"),
            )
        )
        polled_after_gap = expr("last_at > quiet_from")
        is_overdue = unix_micros(self._later("quiet_from")) < lit(current_time)
        ended_before_gap = is_true(expr("closed_from <= quiet_from"))
        last_seen_at = when(
            ~ended_before_gap & (polled_after_gap | is_overdue), col("quiet_from")
        )
        return jobs.select(
            *JOB_KEYS,
            last_seen_at.alias("last_seen_at"),
            self._later(last_seen_at).alias("expired_at"),
            polled_after_gap.alias("heard_again"),
        )

    def _later(self, timestamp: ColumnOrName, n_periods: int = 1) -> Column:
        return timestamp_micros(unix_micros(timestamp) + n_periods * self._expiry)


class ProgressTracker(StreamJob):
    """Maintain ``request_progress``: the sum of the latest job snapshots per request and interval.

    ``on_progress`` receives the rows updated by each batch; its exceptions are logged and don't stop the stream.
    A request's progress is recomputed only from its earliest changed window onward, without reading older data:
    each stored snapshot includes its job's previous one, and each job's latest snapshot is stored separately.
    """

    _JOB = ["request_id", *JOB_KEYS]

    def __init__(
        self,
        store: Store,
        on_progress: Callable[[DataFrame], object] | None = None,
        interval: str = progress.WINDOW_DURATION,
    ):
        super().__init__(store)
        self._on_progress = on_progress
        self._interval = interval
        # Data skipping works on numeric columns, but not on timestamps in Spark's default Parquet encoding.
        self._snapshots = UpsertTable(store, "job_snapshots", [*self._JOB, "micros"])
        self._latest = UpsertTable(store, "latest_snapshots", self._JOB)
        self._progress = UpsertTable(
            store, "request_progress", ["request_id", "window_start"]
        )

    def flows(self, stream: DataFrame) -> list[StreamFlow]:
        return [
            StreamFlow(
                "request_progress",
                progress.job_snapshots(stream, self._interval),
                self._update,
            )
        ]

    def result(self) -> DataFrame:
        return self._progress.read()

    def snapshots_from(self, changes: DataFrame) -> DataFrame:
        """Return each request's snapshots from its earliest changed window onward, plus per-job baselines.

        A baseline is the job's last snapshot before that window and has a null ``window_start``. The result is
        the same whether or not ``changes`` has already been stored, so a batch can safely be replayed.
        """
        if not self._latest.exists():
            return changes
        cutoffs = changes.groupBy("request_id").agg(
            F.min("window_start").alias("since")
        )
        (earliest_micros,) = cutoffs.agg(unix_micros(F.min("since"))).first()
        is_recent = f"window_start >= since and micros >= {earliest_micros or 0}"
        recent = self._snapshots.read_matching(cutoffs).filter(is_recent)
        # A job's baseline is the predecessor of its first recent snapshot, or its latest snapshot if none is recent.
        predecessors = recent.selectExpr(
            *self._JOB, "struct(0 as rank, window_start) as turn", "previous as amounts"
        )
        latest = self._latest.read_matching(cutoffs).selectExpr(
            *self._JOB, "struct(1 as rank, window_start)", "amounts"
        )
        baselines = (
            predecessors.union(latest)
            .groupBy(self._JOB)
            .agg(min_by("amounts", "turn").alias("amounts"))
        )
        unchanged = recent.join(
            changes, [*self._JOB, "window_start"], "left_anti"
        ).select(changes.columns)
        return changes.union(unchanged).unionByName(
            baselines.filter("amounts is not null"), allowMissingColumns=True
        )

    def _update(self, changes: DataFrame, batch_id: int) -> None:
        snapshots = materialize(
            progress.with_previous_metrics(self.snapshots_from(materialize(changes)))
        )

        def upsert_snapshots() -> None:
            windowed_df = snapshots.filter("window_start is not null").withColumn(
                "micros", unix_micros("window_start")
            )
            stored_df = self._snapshots.upsert(windowed_df, batch_id).drop(
                "previous", "micros"
            )
            self._latest.upsert(
                latest_per_key(stored_df, self._JOB, ["window_start"]), batch_id
            )

        _, updated_df = run_concurrently(
            self.store.spark,
            upsert_snapshots,
            lambda: self._progress.upsert(progress.sum_deltas(snapshots), batch_id),
        )
        if self._on_progress:
            try:
                self._on_progress(updated_df)
            except Exception:
                logger.exception("The progress callback failed on batch %d", batch_id)


def _terminal_state() -> Column:
    """Return the terminal job state implied by a classified poll, or null if the poll is not terminal."""
    outcome = col("outcome")
    return first_matching_label(
        {
            "lost": outcome.isin("identity_mismatch", *TERMINAL_ERRORS.values()),
            "succeeded": outcome == "succeeded",
            "cancelled": (outcome == "failed")
            & col("cancel_requested")
            & col("error").contains(CANCELLED_ERROR_TEXT),
            "failed": outcome == "failed",
        }
    )


def _build_invalid_polls_flow(
    classified_df: DataFrame, log_table: MergeOnReadTable
) -> StreamFlow:
    invalid_df = classified_df.filter("outcome in ('transient', 'malformed')").select(
        "poll_id", *JOB_KEYS, "polled_at", "outcome", "error"
    )
    return StreamFlow(
        log_table.name, invalid_df, lambda batch_df, batch_id: log_table.add(batch_df)
    )
