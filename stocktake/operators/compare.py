"""Compare two sets of files. Modification times are ignored."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    concat_ws,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    substring,
    when,
)

from stocktake.cluster.skew import with_row_number
from stocktake.functions.basics import (
    ColumnOrName,
    column,
    first_matching_label,
    is_true,
)
from stocktake.operators.inventory import Side, filter_files

# Markers used in diff reports.
EQUAL = "="
MISSING_ON_SRC = "-"
MISSING_ON_DST = "+"
DIFFERENT = "*"
UNREADABLE = "!"
MARKERS = (EQUAL, MISSING_ON_SRC, MISSING_ON_DST, DIFFERENT, UNREADABLE)

COMPARED_COLUMNS = ("size", "hash", "read_error")


def pair_by_key(
    df: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    first_by: str = "entry_id",
) -> DataFrame:
    """Return one row per key with ``src`` and ``dst`` structs, each null if that side has no row.

    The ``is_src`` column of ``df`` identifies each row's side. A single aggregation picks each side's first
    row and pairs the sides, whereas deduplicating and then using a full outer join would take three steps.
    """
    ranks = {
        "src": expr(f"if(is_src, {first_by}, null)"),
        "dst": expr(f"if(is_src, null, {first_by})"),
    }
    return df.groupBy(*keys).agg(
        *[min_by(struct(*fields), rank).alias(side) for side, rank in ranks.items()]
    )


def select_both_sides(inventory: DataFrame, src: str, dst: str) -> DataFrame:
    """Return the rows of both sides with an ``is_src`` flag and side-relative ``bucket`` and ``path`` join keys."""
    source, destination = Side.pair(src, dst)
    if source.overlaps(destination):
        src_rows = source.rows(inventory).withColumn("is_src", lit(True))
        return src_rows.union(
            destination.rows(inventory).withColumn("is_src", lit(False))
        )
    is_src = source.holds()
    dst_keys = destination.relative()
    keys = {
        name: when(is_src, src_key).otherwise(dst_keys[name])
        for name, src_key in source.relative().items()
    }
    return inventory.filter(is_src | destination.holds()).withColumns(
        {"is_src": is_src, **keys}
    )


def pair_files(
    inventory: DataFrame, src: str, dst: str, fields: Sequence[str] = COMPARED_COLUMNS
) -> DataFrame:
    """Return one row per ``bucket`` and ``path`` that is a file on either side; see :func:`pair_by_key`."""
    return pair_by_key(
        select_both_sides(filter_files(inventory), src, dst), ["bucket", "path"], fields
    )


def listings_differ(size_only: Column | bool = False) -> Column:
    """Return whether ``src`` and ``dst`` differ in size or, if both have one, in hash."""
    return expr("src.size != dst.size") | (
        ~is_true(lit(size_only)) & is_true(expr("src.hash != dst.hash"))
    )


def is_unreadable() -> Column:
    """Return whether ``src`` or ``dst`` has a read error."""
    return isnotnull(coalesce("src.read_error", "dst.read_error"))


def diff_marker(unreadable: Column, different: Column) -> Column:
    """Return the diff marker for a ``src``/``dst`` pair, given the ``unreadable`` and ``different`` conditions."""
    return first_matching_label(
        {
            UNREADABLE: unreadable,
            MISSING_ON_DST: isnull("dst"),
            MISSING_ON_SRC: isnull("src"),
            DIFFERENT: different,
        },
        EQUAL,
    )


def marker(size_only: Column | bool = False) -> Column:
    """Return the diff marker for a pair of files based on their listing metadata."""
    return diff_marker(is_unreadable(), listings_differ(size_only))


def verdict(diff_count: ColumnOrName) -> Column:
    """Return ``OK``, or a message with the number of differences found."""
    return when(column(diff_count) == 0, "OK").otherwise(
        concat_ws(" ", diff_count, lit("differences found"))
    )


def diff(inventory: DataFrame, src: str, dst: str, **options) -> DataFrame:
    """Compare two sides of an inventory; see :func:`report` for the result and the options."""
    return report(pair_files(inventory, src, dst), src, dst, **options)


def report(
    pairs: DataFrame,
    src: str,
    dst: str,
    *,
    size_only: bool = False,
    one_way: bool = False,
    min_size: Column | int | None = None,
    max_size: Column | int | None = None,
) -> DataFrame:
    """Return the diff marker, report line, and source and destination addresses of every file on either side.

    ``one_way`` excludes files that exist only in the destination. The size limits are inclusive and apply to
    each side independently.
    """
    if min_size is not None or max_size is not None:
        pairs = apply_size_limits(pairs, lit(min_size), lit(max_size))
    if one_way:
        pairs = pairs.filter("src is not null")
    return pairs.withColumn("marker", marker(size_only)).select(
        "bucket",
        "path",
        "marker",
        concat_ws(" ", "marker", "path").alias("line"),
        Side.parse(src).address().alias("src_path"),
        Side.parse(dst).address().alias("dst_path"),
    )


def apply_size_limits(
    pairs: DataFrame, min_size: Column, max_size: Column
) -> DataFrame:
    """Treat files outside the inclusive size limits as missing, independently per side. A null limit is unbounded."""
    filtered_sides = {
        side: when(
            ~is_true(~col(f"{side}.size").between(min_size, max_size)), col(side)
        )
        for side in ("src", "dst")
    }
    return pairs.withColumns(filtered_sides).filter(
        "src is not null or dst is not null"
    )


def is_synced(
    inventory: DataFrame,
    src: str,
    dst: str,
    *,
    size_only: bool = False,
    one_way: bool = False,
) -> bool:
    """Return whether the two sides contain the same files."""
    return (
        diff(inventory, src, dst, size_only=size_only, one_way=one_way)
        .filter(col("marker") != EQUAL)
        .isEmpty()
    )


def parse_report_lines(lines: DataFrame) -> DataFrame:
    """Parse each report ``line`` into ``marker`` and ``path``, dropping empty lines and unknown markers."""
    has_known_marker = substring("line", 1, 2).isin(
        [f"{known_marker} " for known_marker in MARKERS]
    )
    return lines.filter(has_known_marker).selectExpr(
        "left(line, 1) as marker", "substr(line, 3) as path"
    )


def find_missing_files(inventory: DataFrame, src: str, dst: str) -> DataFrame:
    """Return source files missing from the destination. Only existence is checked, so hashes are not read."""
    return (
        pair_files(inventory, src, dst, ["size"])
        .filter("dst is null")
        .select(
            "bucket",
            "path",
            Side.parse(src).address().alias("src_path"),
            Side.parse(dst).address().alias("dst_path"),
            "src.size",
        )
    )


def summarize_sync_status(inventory: DataFrame, src: str, dst: str) -> DataFrame:
    """Return per-bucket path counts by diff category and whether the sides are in sync fully, one way, or by size."""
    marked = pair_files(inventory, src, dst).withColumns(
        {"marker": marker(), "by_size": marker(size_only=True)}
    )
    full_marker = col("marker")
    size_marker = col("by_size")
    count_conditions = {
        "n_error": full_marker == UNREADABLE,
        "n_missing_on_dst": full_marker == MISSING_ON_DST,
        "n_missing_on_src": full_marker == MISSING_ON_SRC,
        "n_size_differs": size_marker == DIFFERENT,
        "n_hash_differs": full_marker != size_marker,
        "n_equal": full_marker == EQUAL,
    }
    return marked.groupBy("bucket").agg(
        *[
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ],
        bool_and(full_marker == EQUAL).alias("synced"),
        bool_and((full_marker == EQUAL) | isnull("src")).alias("synced_one_way"),
        bool_and(size_marker == EQUAL).alias("synced_by_size"),
        verdict(count_if(full_marker != EQUAL)).alias("status"),
    )


def find_renames(inventory: DataFrame, src: str, dst: str) -> DataFrame:
    """Detect renames by matching source-only files to destination-only files with the same size and hash.

    Files with identical content are matched one-to-one in path order, so duplicates never produce more pairs
    than there are files.
    """
    unmatched = (
        pair_files(inventory, src, dst)
        .filter("src is null or dst is null")
        .selectExpr(
            "bucket", "path", "dst is null as is_new", "coalesce(src, dst) as file"
        )
        .filter("file.size > 0 and file.hash is not null and file.read_error is null")
        .select("bucket", "path", "is_new", "file.size", "file.hash")
    )
    return (
        with_row_number(
            unmatched, ["bucket", "size", "hash", "is_new"], ["path"], "place"
        )
        .groupBy("bucket", "size", "hash", "place")
        .agg(
            expr("max(if(is_new, path, null)) as new_path"),
            expr("max(if(is_new, null, path)) as old_path"),
        )
        .filter("new_path is not null and old_path is not null")
        .select("bucket", "new_path", "old_path", "size", "hash")
    )
