"""Persist the sides of a comparison once so that they can be compared many times.

A side's files and folder digests are stored in tables bucketed by path. Any two sides with the same ``n_buckets`` can
then be joined without a shuffle, and the digests show up front which storage buckets and folders can be skipped.
"""

from functools import partial, reduce
from operator import and_
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct

from stocktake.cluster.bloom import bloom_might_contain
from stocktake.functions import paths
from stocktake.operators import compare, digests
from stocktake.operators.digests import FOLDER
from stocktake.operators.inventory import Side, files
from stocktake.plans import trees
from stocktake.storage.buckets import BucketSpec
from stocktake.storage.store import Store, run_concurrently

# Maximum number of buckets or folders to push down as an IN filter, which lets the scan skip other row groups.
NAMED_KEYS = 100

_FILE = ["bucket", "path"]


class SideStore:
    """The sides saved in a store, each identified by a string such as ``work`` or ``work:bucket/folder``.

    ``n_buckets`` defaults to the session's number of shuffle partitions; aim for a few million files per bucket.
    """

    def __init__(self, store: Store, n_buckets: int | None = None):
        self.store = store
        self._n_buckets = n_buckets or int(
            store.spark.conf.get("spark.sql.shuffle.partitions")
        )

    def save(self, inventory: DataFrame, *sides: str) -> None:
        """Save or overwrite one or more sides of an inventory, leaving other sides unchanged."""

        def save_side(side: str) -> None:
            entries = Side.parse(side).rows(trees.with_origin(inventory))
            self._save_files(files(entries, *trees.DESCRIPTION, keys=_FILE), side)

        run_concurrently(
            self.store.spark, *[partial(save_side, side) for side in set(sides)]
        )

    def files(self, side: str) -> DataFrame:
        """Load the side's deduplicated files."""
        return self.store.load(_side_table_name(side, "files"))

    def folders(self, side: str) -> DataFrame:
        """Load the side's folder digests, recomputing them if an interrupted run left them stale.

        See :func:`~stocktake.operators.digests.compute_folder_digests`.
        """
        table_name = _side_table_name(side, "folders")
        source_versions = [
            folder.rpartition("/")[2]
            for folder in self.store.versions(_side_table_name(side, "files"))
        ]
        if self.store.note(table_name) == source_versions:
            return self.store.load(table_name)
        bucket_spec = BucketSpec(self._n_buckets, FOLDER)
        return self.store.save(
            table_name,
            digests.compute_folder_digests(self.files(side)),
            buckets=bucket_spec,
            note=source_versions,
        )

    def diff(self, src: str, dst: str, **options) -> DataFrame:
        """Return the same result as :func:`~stocktake.operators.compare.diff` with these options, without a shuffle."""
        Side.pair(src, dst)
        return compare.report(
            _join_sides(self.files(src), self.files(dst), _FILE), src, dst, **options
        )

    def differences(self, src: str, dst: str) -> DataFrame:
        """Return the ``src`` and ``dst`` file pairs that are not equal, using the digests to prune the search.

        Compares bucket roots first, then the folders of buckets that may differ, then the files of folders that may
        differ. A digest mismatch is not conclusive: a hash listed on only one side also changes the digest.
        """
        return self._differences(src, dst, self._folder_pairs(src, dst))

    def is_synced(self, src: str, dst: str) -> bool:
        """Return whether both sides have the same files, all readable. Comparing bucket roots usually suffices."""
        candidate_roots = self._tops(src, dst).filter(digests.subtree_may_differ())
        (definitely_differs,) = candidate_roots.agg(
            expr("bool_or(not (src.n_files <=> dst.n_files) or src.n_unreadable > 0)")
        ).first()
        return definitely_differs is None or (
            not definitely_differs and self.differences(src, dst).isEmpty()
        )

    def changed_folders(self, src: str, dst: str) -> DataFrame:
        """Return each bucket root, and each folder whose parent's subtree contains a difference.

        Each row has the ``n_differences`` under its folder, a ``synced`` flag, and the digests of both sides.
        """
        folder_pairs = self._folder_pairs(src, dst)
        return digests.trace_differences(
            folder_pairs, self._differences(src, dst, folder_pairs)
        )

    def transfer(self, verb: str, src: str, dst: str) -> DataFrame:
        """Plan a ``copy`` or ``sync`` from the differences alone, and save the resulting state of the destination.

        Returns the saved ``changes_plan``, which is :func:`~stocktake.plans.trees.plan_tree` without the skipped files.
        """
        if verb not in ("copy", "sync"):
            raise ValueError(f"verb must be copy or sync, not {verb!r}")
        plan = self.store.save(
            "changes_plan", trees.plan_pairs(self.differences(src, dst), src, dst, verb)
        )
        unchanged_files = self.files(dst).join(plan, _FILE, "left_anti")
        self._save_files(
            unchanged_files.unionByName(
                plan.filter("entry_id is not null"), allowMissingColumns=True
            ),
            dst,
        )
        return plan

    def _save_files(self, rows: DataFrame, side: str) -> None:
        file_metadata = rows.select(
            *_FILE, paths.parent_of("path").alias("dir_path"), *trees.DESCRIPTION
        )
        self.store.save(
            _side_table_name(side, "files"),
            file_metadata,
            buckets=BucketSpec(self._n_buckets, _FILE),
        )
        self.folders(side)

    def _tops(self, src: str, dst: str) -> DataFrame:
        Side.pair(src, dst)
        return _join_sides(
            *[self.folders(side).filter("dir_path = ''") for side in (src, dst)], FOLDER
        )

    def _folder_pairs(self, src: str, dst: str) -> DataFrame:
        """Join both sides' digests for all bucket roots, and for all folders of at least the buckets that may differ."""
        bucket_filter = _build_pruning_filter(
            self._tops(src, dst).filter(digests.subtree_may_differ()).select("bucket")
        )
        return _join_sides(
            *[
                self.folders(side).filter(bucket_filter | (col("dir_path") == ""))
                for side in (src, dst)
            ],
            FOLDER,
        )

    def _differences(self, src: str, dst: str, folder_pairs: DataFrame) -> DataFrame:
        folder_filter = _build_pruning_filter(
            folder_pairs.filter(digests.direct_files_may_differ()).select(FOLDER)
        )
        file_pairs = _join_sides(
            *[
                self.files(side).filter(folder_filter).drop("dir_path")
                for side in (src, dst)
            ],
            _FILE,
        )
        return file_pairs.filter(compare.marker() != compare.EQUAL)


def _side_table_name(side: str, kind: str) -> str:
    return f"sides/{quote(str(Side.parse(side)).removesuffix(':'), safe='')}/{kind}"


def _join_sides(src: DataFrame, dst: DataFrame, keys: list[str]) -> DataFrame:
    value_struct = struct(*[name for name in src.columns if name not in keys])
    return src.select(*keys, value_struct.alias("src")).join(
        dst.select(*keys, value_struct.alias("dst")), keys, "full"
    )


def _build_pruning_filter(candidate_keys: DataFrame) -> Column:
    """Build a predicate that keeps all rows matching ``candidate_keys`` without a join; it may have false positives."""
    key_rows = candidate_keys.take(NAMED_KEYS + 1)
    if len(key_rows) > NAMED_KEYS:
        return bloom_might_contain(candidate_keys, *candidate_keys.columns)
    return reduce(
        and_,
        [
            col(name).isin([row[name] for row in key_rows])
            for name in candidate_keys.columns
        ],
    )
