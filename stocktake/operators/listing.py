"""List, sort and look up inventory entries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    contains,
    count,
    count_distinct,
    desc,
    endswith,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    min_by,
    startswith,
    struct,
    substring_index,
    when,
    xxhash64,
    zeroifnull,
)

from stocktake.cluster.shared import materialize
from stocktake.cluster.skew import join_lookup, with_row_number
from stocktake.functions import paths
from stocktake.functions.basics import first_matching_label, is_true
from stocktake.functions.globs import glob_to_regex, literal_prefix, matches
from stocktake.operators.inventory import (
    LOCATION,
    Side,
    with_parent_and_leaf,
    join_descendant_entries,
    prune_to_folder_roots,
    look_up_files,
    count_by_parent,
)

# S3-compatible backends.
S3_BACKENDS = ("s3", "b2")

# Columns that distinguish two listings of the same path. Hashes and read errors are ignored.
METADATA_COLUMNS = ("name", "size", "mime_type", "mod_time", "is_dir")


def deduplicate(inventory: DataFrame) -> DataFrame:
    """Keep the first entry in each group of exact duplicates, with the group size as ``n_copies``.

    Entries with the same path but conflicting metadata are all kept.
    """
    deduplicated = inventory.groupBy(*LOCATION, *METADATA_COLUMNS).agg(
        F.min("entry_id").alias("entry_id"),
        min_by("hash", "entry_id").alias("hash"),
        count("*").alias("n_copies"),
    )
    return deduplicated.select(
        "entry_id", *LOCATION, *METADATA_COLUMNS, "hash", "n_copies"
    )


def find_duplicate_paths(inventory: DataFrame) -> DataFrame:
    """Find paths listed more than once and classify each as ``repeat``, ``conflict`` or ``file_and_dir``."""
    duplicate_paths = (
        inventory.groupBy(*LOCATION).count().filter("count > 1").drop("count")
    )
    n_versions = count_distinct(struct(*METADATA_COLUMNS))
    kind = first_matching_label(
        {
            "file_and_dir": F.min("is_dir") != F.max("is_dir"),
            "conflict": n_versions > 1,
        },
        "repeat",
    )
    return (
        join_lookup(inventory, duplicate_paths, LOCATION)
        .groupBy(*LOCATION)
        .agg(
            kind.alias("kind"),
            count("*").alias("n_entries"),
            n_versions.alias("n_versions"),
            F.min("size").alias("min_size"),
            F.max("size").alias("max_size"),
            F.min("entry_id").alias("first_entry_id"),
        )
    )


def assign_random_order(inventory: DataFrame, seed: int) -> DataFrame:
    """Number each bucket's distinct entries in a pseudorandom order that is deterministic for a given ``seed``."""
    entries = deduplicate(inventory).select("entry_id", *LOCATION)
    return with_row_number(
        entries, ["remote", "bucket"], _random_order(seed), "position"
    )


def ls(
    inventory: DataFrame,
    src: str,
    *,
    max_depth: int | None = None,
    listing_option: str = "all",
    glob: str | None = None,
    order: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """List the distinct entries below one folder, with the same options as :func:`run_listing_requests`.

    ``order`` is ``normal``, ``reverse`` or ``random`` (using ``seed``); if omitted, the result is unsorted. The
    folder and the glob's literal prefix are constants here, so predicate pushdown skips non-matching row groups.
    """
    side = Side.parse(src)
    depth = paths.count_slashes(side.relative()["path"]) + (1 if side.bucket else 2)
    glob_col = lit(glob).cast("string")
    predicate = _starts_with(literal_prefix(glob_col))
    predicate &= _matches_listing_filters(
        lit(listing_option), glob_to_regex(glob_col), concat_ws("/", "bucket", "path")
    )
    entries = deduplicate(
        inventory.filter(
            side.holds() & _within_depth(depth, lit(max_depth)) & predicate
        )
    )
    sort_keys = {
        "normal": ["entry_id"],
        "reverse": [desc("entry_id")],
        "random": _random_order(seed),
    }
    return entries if order is None else entries.orderBy(sort_keys[order])


def run_listing_requests(requests: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return one row per ``ls`` request and matching entry, numbered in the requested order.

    A null or 0 ``max_depth`` lists direct children only; a negative value means no limit. ``path_glob`` must
    match the entire ``bucket/path``; its literal prefix is used to prune parents before entries are joined.
    """
    ls_requests = requests.filter("verb = 'ls'").select(
        "request_id",
        paths.strip_trailing_slashes("src").alias("folder"),
        "max_depth",
        "listing_option",
        expr("list_order <=> 'reverse' as descending"),
        glob_to_regex("path_glob").alias("pattern"),
        literal_prefix("path_glob").alias("prefix"),
    )
    inventory = prune_to_folder_roots(ls_requests, inventory)
    grouped_entries = with_parent_and_leaf(inventory).groupBy(
        "remote", "parent", "leaf", *METADATA_COLUMNS
    )
    entries = grouped_entries.agg(F.min("entry_id").alias("entry_id"))
    parent_counts = materialize(count_by_parent(inventory))
    bucket_path = expr("concat(substr(parent, length(remote) + 2), '/', leaf)")
    parent_filter = _within_depth(
        col("depth"), col("max_depth")
    ) & parent_may_match_prefix(col("parent"), col("prefix"))
    matched_entries = (
        join_descendant_entries(ls_requests, entries, parent_counts, parent_filter)
        .filter(
            _matches_listing_filters(col("listing_option"), col("pattern"), bucket_path)
        )
        .select("request_id", "entry_id", "rel_path", "depth", "is_dir", "descending")
    )
    sort_key = expr("if(descending, ~entry_id, entry_id)")
    # with_row_number reads its input twice, so materialize it to avoid recomputing the join and glob match.
    return with_row_number(
        materialize(matched_entries), ["request_id"], [sort_key], "position"
    ).drop("descending")


def parent_may_match_prefix(parent: Column, prefix: Column) -> Column:
    """Return whether the ``bucket/path`` of a direct child of the ``parent`` address can start with ``prefix``.

    Remote names may contain colons, so any colon in the address could be the remote separator.
    """
    parent_has_prefix = contains(concat(parent, lit("/")), concat(lit(":"), prefix))
    return parent_has_prefix | endswith(
        parent, concat(lit(":"), paths.parent_of(prefix))
    )


def stat(lines: DataFrame, inventory: DataFrame) -> DataFrame:
    """Classify the address in each ``line`` as a file, a directory or missing.

    Empty directories, buckets and implicit directories all count as existing.
    """
    targets = lines.withColumn("target", paths.strip_trailing_slashes("line"))
    nearest_dir = when(col("is_dir"), paths.address()).otherwise(
        paths.parent_of(paths.address())
    )
    directories = (
        inventory.select(nearest_dir.alias("folder"))
        .distinct()
        .select(
            explode(paths.path_prefixes("folder")).alias("target"),
            lit(True).alias("is_dir"),
        )
        .distinct()
    )
    with_metadata = look_up_files(
        targets, inventory, ["size", "mime_type", "mod_time"], file="target"
    )
    kind = first_matching_label(
        {"file": isnotnull("file"), "dir": col("is_dir")}, "missing"
    )
    return join_lookup(with_metadata, directories, ["target"], "left").select(
        *[name for name in lines.columns if name != "line"],
        (kind != "missing").alias("found"),
        kind.alias("kind"),
        "file.size",
        "file.mime_type",
        "file.mod_time",
    )


def is_s3_compatible() -> Column:
    """Return whether the row's ``backend`` is S3-compatible; false if the backend is unknown."""
    return is_true(col("backend").isin(*S3_BACKENDS))


def summarize_remotes(remotes: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return every configured or inventoried remote as a top-level folder with its bucket and entry counts."""
    remote_counts = inventory.groupBy("remote").agg(
        count_distinct("bucket").alias("n_buckets"), count("*").alias("n_entries")
    )
    return (
        remotes.withColumn("configured", lit(True))
        .join(remote_counts, "remote", "full")
        .select(
            "remote",
            concat("remote", lit(":")).alias("top"),
            is_true("configured").alias("configured"),
            "backend",
            is_s3_compatible().alias("is_s3"),
            zeroifnull("n_buckets").alias("n_buckets"),
            zeroifnull("n_entries").alias("n_entries"),
        )
    )


def _random_order(seed: int) -> list[Column]:
    return [xxhash64(lit(seed), "entry_id"), col("entry_id")]


def _starts_with(prefix: Column) -> Column:
    """Return whether ``bucket/path`` starts with a constant prefix, using predicates that push down to Parquet."""
    bucket_matches = col("bucket") == substring_index(prefix, "/", 1)
    path_matches = startswith("path", paths.substring_after(prefix, "/"))
    return (
        when(prefix == "", True)
        .when(prefix.contains("/"), bucket_matches & path_matches)
        .otherwise(startswith("bucket", prefix))
    )


def _within_depth(depth: Column, max_depth: Column) -> Column:
    return is_true(max_depth < 0) | (depth <= greatest(max_depth, lit(1)))


def _matches_listing_filters(
    listing_option: Column, pattern: Column, bucket_path: Column
) -> Column:
    is_excluded = listing_option.eqNullSafe(
        expr("if(is_dir, 'files-only', 'dirs-only')")
    )
    return ~is_excluded & (isnull(pattern) | matches(bucket_path, pattern))
