"""Inventory queries: file listings, lookups by address, and recursive folder joins."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    min_by,
    struct,
    substr,
    substring_index,
)

from stocktake.cluster.skew import join_lookup, join_salted, bloom_prefilter
from stocktake.functions import paths
from stocktake.functions.basics import ColumnOrName, column

LOCATION = ("remote", "bucket", "path")


@dataclass(frozen=True)
class Side:
    """The source or destination of a comparison or transfer: an entire remote or a single folder.

    Two sides are joined on ``bucket`` and ``path``. Entire remotes are matched by bucket;
    for folders, ``bucket`` is empty and ``path`` is relative to the folder.
    """

    remote: str
    bucket: str = ""
    folder: str = ""

    @classmethod
    def parse(cls, text: str) -> "Side":
        """Parse ``remote``, ``remote:``, ``remote:bucket`` or ``remote:bucket/folder``."""
        remote, _, bucket_path = text.partition(":")
        bucket, _, folder = bucket_path.strip("/").partition("/")
        return cls(remote, bucket, folder)

    @classmethod
    def pair(cls, src: str, dst: str) -> tuple["Side", "Side"]:
        """Parse a source and a destination, requiring both to be remotes or both to be folders."""
        source = cls.parse(src)
        destination = cls.parse(dst)
        if bool(source.bucket) != bool(destination.bucket):
            raise ValueError(
                f"{src!r} and {dst!r} must both be whole remotes or both be folders"
            )
        return source, destination

    def __str__(self) -> str:
        return f"{self.remote}:{self.bucket}/{self.folder}".rstrip("/")

    def overlaps(self, other: "Side") -> bool:
        """Return whether two sides of the same kind are equal or one contains the other."""
        return f"{self}/".startswith(f"{other}/") or f"{other}/".startswith(f"{self}/")

    @property
    def lead(self) -> str:
        """The prefix shared by all paths on this side."""
        return f"{self.folder}/" if self.folder else ""

    def holds(self) -> Column:
        """Return a predicate for this side's inventory rows that can be pushed down to the Parquet scan."""
        predicate = col("remote") == self.remote
        if self.bucket:
            predicate &= col("bucket") == self.bucket
        if self.folder:
            predicate &= col("path").startswith(self.lead)
        return predicate

    def relative(self) -> dict[str, Column]:
        """Return the ``bucket`` and ``path`` join keys of an inventory row, relative to this side."""
        if not self.bucket:
            return {"bucket": col("bucket"), "path": col("path")}
        return {"bucket": lit(""), "path": substr("path", lit(len(self.lead) + 1))}

    def absolute(self) -> dict[str, Column]:
        """Resolve the relative join keys to an absolute ``remote``, ``bucket`` and ``path`` on this side."""
        if not self.bucket:
            return {
                "remote": lit(self.remote),
                "bucket": col("bucket"),
                "path": col("path"),
            }
        return {
            "remote": lit(self.remote),
            "bucket": lit(self.bucket),
            "path": concat(lit(self.lead), "path"),
        }

    def address(self) -> Column:
        """Resolve the relative join keys to a full address on this side."""
        return paths.address(**self.absolute())

    def rows(self, inventory: DataFrame) -> DataFrame:
        """Filter the inventory to this side and replace ``bucket`` and ``path`` with the relative join keys."""
        return inventory.filter(self.holds()).withColumns(self.relative())


def filter_files(inventory: DataFrame) -> DataFrame:
    """Return all file rows, including duplicates."""
    return inventory.filter("not is_dir")


def files(
    inventory: DataFrame, *detail_cols: str, keys: Sequence[ColumnOrName] = LOCATION
) -> DataFrame:
    """Deduplicate files by ``keys``, keeping ``detail_cols`` from the first listing and adding ``n_listings``."""
    grouped_files = filter_files(inventory).groupBy(*keys)
    first_values = [
        min_by(col_name, "entry_id").alias(col_name) for col_name in detail_cols
    ]
    return grouped_files.agg(*first_values, count("*").alias("n_listings"))


def look_up_files(
    df: DataFrame,
    inventory: DataFrame,
    detail_cols: Sequence[str],
    **addresses: ColumnOrName,
) -> DataFrame:
    """For each keyword argument, set the column of that name to the file at that address, or null if not found.

    Each file is a struct of ``detail_cols`` and ``n_listings``. The inventory is filtered to the requested
    addresses before deduplication, with one filter shared by all lookups. A Bloom filter drops most rows at
    scan time, which avoids shuffling the full inventory when the address list is too large to broadcast.
    """
    lookup_keys = df.select(explode(array(*addresses.values())).alias("address"))
    candidates = bloom_prefilter(
        filter_files(inventory).withColumn("address", paths.address()),
        lookup_keys,
        "address",
    )
    listings = candidates.join(lookup_keys.distinct(), "address", "left_semi")
    matched_files = files(listings, *detail_cols, keys=["address"])
    for name, address in addresses.items():
        lookup = matched_files.select(
            col("address").alias("_address"),
            struct(*detail_cols, "n_listings").alias(name),
        )
        keyed_df = df.withColumn("_address", column(address)).drop(name)
        df = join_lookup(keyed_df, lookup, ["_address"], "left").drop("_address")
    return df


def prune_to_folder_roots(folders: DataFrame, inventory: DataFrame) -> DataFrame:
    """Bloom-filter the inventory to roots containing a ``folder``, so most other entries are never shuffled."""
    with_root = inventory.withColumn(
        "_root", substring_index(concat_ws(":", "remote", "bucket"), "/", 1)
    )
    return bloom_prefilter(
        with_root,
        folders.select(substring_index("folder", "/", 1).alias("_root")),
        "_root",
    ).drop("_root")


def with_parent_and_leaf(inventory: DataFrame) -> DataFrame:
    """Split each entry's address at the last slash into ``parent`` and ``leaf`` columns."""
    return inventory.withColumns(
        {
            "parent": paths.parent_of(paths.address()),
            "leaf": paths.path_basename("path"),
        }
    )


def count_by_parent(inventory: DataFrame) -> DataFrame:
    """Return the ``count`` of direct children for each ``parent`` address."""
    return with_parent_and_leaf(inventory).groupBy("parent").count()


def join_descendant_parents(folders: DataFrame, parents: DataFrame) -> DataFrame:
    """Join each row of ``folders`` to every distinct ``parent`` address at or below its ``folder``.

    A starts-with condition provides no join key to shuffle on. Exploding the parents into their prefixes
    makes this an equi-join, and the entries can then be reached with one more equi-join on ``parent``.
    """
    parent_prefixes = parents.select(
        "parent", explode(paths.path_prefixes("parent")).alias("folder")
    )
    return join_lookup(parent_prefixes, folders, ["folder"])


def join_descendant_entries(
    folders: DataFrame,
    entries: DataFrame,
    parent_counts: DataFrame,
    parent_filter: Column | None = None,
) -> DataFrame:
    """Join each row of ``folders`` to every entry below its ``folder``, adding ``rel_path`` and ``depth``.

    ``entries`` must have ``entry_id``, ``parent`` and ``leaf``; ``parent_counts`` comes from :func:`count_by_parent`.
    ``parent_filter``, a predicate on parent and depth, is applied first so excluded parents' entries are never joined.
    """
    rel_prefix = expr("substr(concat(parent, '/'), length(folder) + 2)")
    parents = join_descendant_parents(folders, parent_counts).withColumns(
        {"lead": rel_prefix, "depth": paths.count_slashes(rel_prefix) + 1}
    )
    joined = join_salted(
        entries,
        parents if parent_filter is None else parents.filter(parent_filter),
        "parent",
        parent_counts,
        "entry_id",
    )
    return joined.withColumn("rel_path", concat("lead", "leaf")).drop("lead")
