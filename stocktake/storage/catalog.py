"""The persistent file catalog and its root registry."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
)

from stocktake.functions import paths
from stocktake.functions.basics import ColumnOrName
from stocktake.functions.suffixes import file_suffix
from stocktake.storage.ledger import InsertOnlyTable, MergeOnReadTable
from stocktake.storage.store import Store

DEFAULT_SHARDS = 16

_LISTING_COLUMNS = ("name", "suffix", "size", "mime_type", "mod_time", "scan_id", "seq")
_COLUMNS = ("shard", "root", "path", "file_id", *_LISTING_COLUMNS)


class FileCatalog:
    """File table keyed by root and path. Loads upsert rows and never delete them.

    Rows are hash-partitioned by root into ``shards`` partitions and sorted within each. Reading one root
    therefore prunes the other partitions and row groups, without needing a directory for each of many small
    roots. The shard count is fixed by the first load; use about one shard per few gigabytes. Each row records
    the ``scan_id`` and ``seq`` of its source line, so late or duplicate lines can't overwrite newer data.
    """

    def __init__(self, store: Store, name: str = "catalog", shards: int | None = None):
        stored_shards = (
            (store.note(name) or DEFAULT_SHARDS) if store.versions(name) else None
        )
        if stored_shards and shards not in (None, stored_shards):
            raise ValueError(
                f"{store.path(name)} was written with {stored_shards} shards, not {shards}"
            )
        self._shards = stored_shards or shards or DEFAULT_SHARDS
        self._ledger = MergeOnReadTable(
            store,
            name,
            _merge_listings,
            partition_by=["shard"],
            sort_by=["root", "path"],
        )

    def exists(self) -> bool:
        """Return whether the catalog has been written to."""
        return self._ledger.exists()

    def adopt(self, files: DataFrame) -> None:
        """Import an existing catalog as is. Its rows have a ``file_id``, and any listing takes precedence over them."""
        null_bigint = lit(None).cast("bigint")
        self._add(
            files.withColumns({"scan_id": null_bigint, "seq": null_bigint}), merged=True
        )

    def upsert(self, listed_files: DataFrame) -> None:
        """Upsert files versioned by ``scan_id`` and ``seq``. Files imported by :meth:`adopt` keep their ID and name."""
        self._add(
            listed_files.withColumn("file_id", lit(None).cast("bigint")), merged=False
        )

    def last_scan_id(self) -> int:
        """Return the highest ``scan_id`` loaded so far, with a minimum of 0."""
        if not self.exists():
            return 0
        unmerged_df = self._ledger.store.load(self._ledger.name)
        return unmerged_df.agg(greatest(F.max("scan_id"), lit(0))).first()[0]

    def compact(self) -> None:
        """Compact all loads into a single version that can be read without merging."""
        self._ledger.compact()

    def read(self, root: str | None = None) -> DataFrame:
        """Read the catalog, optionally filtered to one root."""
        if root is None:
            return self._ledger.read().drop("shard")
        root_filter = (col("shard") == self._shard(lit(root))) & (col("root") == root)
        return self._ledger.read(lambda rows: rows.filter(root_filter)).drop("shard")

    def items(self, root: str | None = None) -> DataFrame:
        """Read the catalog as file items, with ``parent`` and ``full_path`` columns."""
        return (
            self.read(root)
            .withColumn("parent", paths.item_parent("path"))
            .withColumn("full_path", paths.item_full_path("root", "parent", "name"))
            .select(
                "file_id",
                "root",
                "parent",
                "name",
                "full_path",
                "size",
                "mime_type",
                "mod_time",
            )
        )

    def known(self, files: DataFrame) -> DataFrame:
        """Return the rows of ``files`` whose root and path are already in the catalog."""
        return files.join(self.read(), ["root", "path"], "left_semi")

    def _shard(self, root: ColumnOrName) -> Column:
        return pmod(F.hash(root), lit(self._shards))

    def _add(self, rows: DataFrame, merged: bool) -> None:
        sharded_df = rows.withColumns(
            {"shard": self._shard("root"), "suffix": file_suffix("name")}
        ).select(*_COLUMNS)
        self._ledger.add(sharded_df, merged=merged, note=self._shards)


class RootRegistry:
    """Registry of the distinct catalog roots and their table names."""

    def __init__(self, store: Store, name: str = "roots"):
        self._roots = InsertOnlyTable(store, name, ["root"])

    def register(self, rows: DataFrame) -> DataFrame:
        """Insert and return the roots in ``rows`` that are not yet registered."""
        return self._roots.insert(
            rows.select("root")
            .distinct()
            .withColumn("table_name", paths.table_name("root"))
        )

    def read(self) -> DataFrame:
        """Return all registered roots."""
        return self._roots.read()


def _merge_listings(rows: DataFrame) -> DataFrame:
    merged = rows.groupBy("shard", "root", "path").agg(
        min_by(struct("file_id", "name", "suffix"), "file_id").alias("adopted"),
        max_by(struct(*_LISTING_COLUMNS), expr("struct(scan_id, seq, ~file_id)")).alias(
            "latest"
        ),
    )
    preserved_columns = {
        name: coalesce(f"adopted.{name}", name) for name in ("name", "suffix")
    }
    return (
        merged.select("*", "adopted.file_id", "latest.*")
        .withColumns(preserved_columns)
        .select(*_COLUMNS)
    )
