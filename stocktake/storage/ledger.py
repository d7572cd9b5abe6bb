"""Merge-on-read tables whose write cost scales with the size of the change, not of the table."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnull, lit, struct

from stocktake.cluster.skew import join_lookup, latest_per_key
from stocktake.storage.store import Store

COMPACTION_THRESHOLD = 16


class MergeOnReadTable:
    """A table that appends changes as new versions and merges them at read time.

    ``merge`` must return the same rows however its input is split, ordered or duplicated, so that
    replaying a change after a restart is idempotent. Once there are ``compact_after`` versions, the
    newest are compacted, back to the oldest one that is no larger than all later versions combined.
    A large base version is thus rewritten only when the changes reach its size, and each row is
    rewritten a logarithmic number of times.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        merge: Callable[[DataFrame], DataFrame] = DataFrame.distinct,
        *,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        compact_after: int = COMPACTION_THRESHOLD,
    ):
        self.store = store
        self.name = name
        self._merge = merge
        self._partition_by = partition_by
        self._order = [*partition_by, *sort_by]
        self._compact_after = max(compact_after, 2)

    def exists(self) -> bool:
        """Return whether the table has at least one version."""
        return bool(self.store.versions(self.name))

    def add(
        self, changes: DataFrame, *, merged: bool = False, note: object = None
    ) -> DataFrame:
        """Append the changes and return them as written. Set ``merged`` if they are already merged."""
        if len(self.store.versions(self.name)) >= self._compact_after:
            self._merge_newest(count_versions_to_compact(self.store.sizes(self.name)))
        changes = changes if merged else self._merge(changes)
        if self._partition_by:
            # Rebalancing coalesces small partitions into few files and splits large ones across many tasks.
            changes = changes.hint("rebalance", *self._partition_by)
        if self._order:
            changes = changes.sortWithinPartitions(*self._order)
        return self.store.append(
            self.name, changes, partition_by=self._partition_by, note=note
        )

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return the merged table. ``key_filter`` is applied first, so only the selected keys are merged."""
        df = key_filter(self.store.load(self.name))
        return self._merge(df) if len(self.store.versions(self.name)) > 1 else df

    def compact(self) -> None:
        """Compact the table into a single version if it has more than one."""
        if (n_versions := len(self.store.versions(self.name))) > 1:
            self._merge_newest(n_versions)

    def _merge_newest(self, n_versions: int) -> None:
        """Compact the newest ``n_versions`` into one version whose files cover non-overlapping ranges."""
        df = self._merge(self.store.load(self.name, newest=n_versions))
        if self._order:
            df = df.repartitionByRange(*self._order).sortWithinPartitions(*self._order)
        self.store.replace_newest(
            self.name, n_versions, df, partition_by=self._partition_by
        )


def count_versions_to_compact(sizes: Sequence[int]) -> int:
    """Return how many of the newest versions to compact (at least two), given all version sizes, oldest first."""
    candidate_counts = (
        len(sizes) - index
        for index, size in enumerate(sizes[:-1])
        if size <= sum(sizes[index + 1 :])
    )
    return next(candidate_counts, 2)


class UpsertTable:
    """A merge-on-read table, sorted by key, that keeps the row with the highest batch id for each key."""

    def __init__(self, store: Store, name: str, keys: Sequence[str]):
        self._ledger = MergeOnReadTable(
            store, name, lambda df: latest_per_key(df, keys, ["batch_id"]), sort_by=keys
        )
        self._keys = keys

    def upsert(self, df: DataFrame, batch_id: int, note: object = None) -> DataFrame:
        """Upsert a batch with unique keys, commit ``note`` with it, and return the batch as written."""
        batch_df = df.withColumn("batch_id", lit(batch_id).cast("bigint"))
        return self._ledger.add(batch_df, merged=True, note=note).drop("batch_id")

    def exists(self) -> bool:
        """Return whether any batch has been written."""
        return self._ledger.exists()

    def note(self) -> object:
        """Return the note committed with the latest batch."""
        return self._ledger.store.note(self._ledger.name)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._ledger.read().drop("batch_id")

    def read_matching(self, lookup_df: DataFrame) -> DataFrame:
        """Join the latest rows to the distinct rows of ``lookup_df`` on the key columns it contains.

        The min/max bounds of the lookup keys are pushed down to the scan. Ids are assigned in increasing
        order, so a batch of recent ids skips the files and pages of all older ones.
        """
        join_keys = [key for key in self._keys if key in lookup_df.columns]
        in_bounds = _within_key_bounds(lookup_df, join_keys)
        matched_df = self._ledger.read(
            lambda df: join_lookup(
                df.filter(in_bounds), lookup_df.distinct(), join_keys
            )
        )
        return matched_df.drop("batch_id")

    def history(self) -> DataFrame:
        """Return the latest rows and any superseded rows not yet removed by compaction, with their ``batch_id``."""
        return self._ledger.store.load(self._ledger.name)


class InsertOnlyTable:
    """An append-only table that ignores rows whose key already exists."""

    def __init__(self, store: Store, name: str, keys: Sequence[str]):
        self._ledger = MergeOnReadTable(store, name, lambda df: df)
        self._keys = list(keys)

    def insert(self, df: DataFrame) -> DataFrame:
        """Insert and return the rows whose key is not in the table yet. Keys must be unique within ``df``."""
        if self._ledger.exists():
            df = df.join(self.read(), self._keys, "left_anti").select(df.columns)
        return self._ledger.add(df)

    def read(self) -> DataFrame:
        """Return all rows."""
        return self._ledger.read()


def _within_key_bounds(df: DataFrame, keys: Sequence[str]) -> Column:
    """Build a predicate that each key is within its min/max in ``df``, or is null if ``df`` has nulls for it."""
    bounds = df.agg(
        *[struct(F.min(key), F.max(key), bool_or(isnull(key))) for key in keys]
    ).first()
    predicate = lit(True)
    for key, (low, high, has_null) in zip(keys, bounds, strict=True):
        predicate &= col(key).between(lit(low), lit(high)) | (
            isnull(key) & lit(bool(has_null))
        )
    return predicate
