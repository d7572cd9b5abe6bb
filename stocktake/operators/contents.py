"""Decode, slice and compare stored file contents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    isnull,
    least,
    length,
    sha2,
    substring,
    try_validate_utf8,
)

from stocktake.cluster.shared import materialize
from stocktake.cluster.skew import join_lookup, join_salted, bloom_prefilter
from stocktake.functions.basics import first_matching_label, is_true
from stocktake.functions.paths import address, strip_trailing_slashes
from stocktake.operators import compare
from stocktake.operators.inventory import (
    with_parent_and_leaf,
    join_descendant_entries,
    count_by_parent,
    join_descendant_parents,
)


def decode_texts(bodies: DataFrame) -> DataFrame:
    """Decode each body as UTF-8, reporting failures in ``status``. Invalid bytes are never replaced or repaired."""
    status = first_matching_label(
        {"unreadable": isnull("content"), "not_utf8": isnull("body_text")}, "ok"
    )
    return bodies.withColumn(
        "body_text", try_validate_utf8(col("content").cast("string"))
    ).select(
        "body_id",
        status.alias("status"),
        "body_text",
        length("body_text").cast("bigint").alias("n_chars"),
        length("content").cast("bigint").alias("n_bytes"),
    )


def extract_byte_slices(requests: DataFrame, bodies: DataFrame) -> DataFrame:
    """Return the ``status`` and ``slice`` of each ``copy_bytes`` request, truncating ranges at the end of the content.

    Requests are first resolved to a ``body_id`` by address, so only the final join handles contents, and only
    the requested ones. That join is salted to spread the reads of a hot body across many tasks.
    """
    body_ids = bodies.groupBy(address().alias("src")).agg(
        F.min("body_id").alias("body_id")
    )
    reads = requests.filter("verb = 'copy_bytes'").select(
        "request_id", "src", "byte_offset", "byte_count"
    )
    rejection_reason = first_matching_label(
        {
            "invalid": ~is_true(expr("byte_offset >= 0 and byte_count >= 0")),
            "not_found": isnull("body_id"),
        }
    )
    resolved = materialize(
        join_lookup(reads, body_ids, ["src"], "left").withColumn(
            "status", rejection_reason
        )
    )
    accepted = resolved.filter("status is null")
    contents = bloom_prefilter(bodies.select("body_id", "content"), accepted, "body_id")
    start, count = (
        least(name, length("content")).cast("int")
        for name in ("byte_offset", "byte_count")
    )
    slices = join_salted(
        accepted, contents, "body_id", accepted.groupBy("body_id").count(), "request_id"
    ).select(
        "request_id",
        expr("if(content is null, 'unreadable', 'ok') as status"),
        substring("content", start + 1, count).alias("slice"),
    )
    rejected = resolved.filter("status is not null").select("request_id", "status")
    return slices.unionByName(rejected, allowMissingColumns=True)


def compare_contents(
    bodies: DataFrame, src: str, dst: str, *, one_way: bool = False
) -> DataFrame:
    """Compare two sides by content and return each path's ``marker``; ``one_way`` excludes paths only in ``dst``.

    Contents are hashed map-side, so only digests are shuffled.
    """
    digests = compare.select_both_sides(bodies, src, dst).withColumn(
        "digest", sha2("content", 256)
    )
    pairs = compare.pair_by_key(
        digests, ["bucket", "path"], ["digest"], first_by="body_id"
    )
    return (pairs.filter("src is not null") if one_way else pairs).select(
        "bucket", "path", _marker_by_digest()
    )


def compare_requested_contents(checks: DataFrame, bodies: DataFrame) -> DataFrame:
    """Like :func:`compare_contents`, per ``request_id`` and ``rel_path`` of ``checks`` (request_id, src, dst, one_way).

    Each body is hashed once regardless of how many checks cover it. A Bloom filter skips nearly all uncovered bodies.
    """
    folders = checks.selectExpr(
        "request_id", "one_way", "stack(2, true, src, false, dst) as (is_src, folder)"
    )
    folders = folders.withColumn("folder", strip_trailing_slashes("folder"))
    parent_counts = materialize(count_by_parent(bodies))
    candidates = bloom_prefilter(
        with_parent_and_leaf(bodies),
        join_descendant_parents(folders.select("folder").distinct(), parent_counts),
        "parent",
    )
    digests = candidates.selectExpr(
        "body_id as entry_id", "parent", "leaf", "unhex(sha2(content, 256)) as digest"
    )
    pairs = compare.pair_by_key(
        join_descendant_entries(folders, digests, parent_counts),
        ["request_id", "one_way", "rel_path"],
        ["digest"],
    )
    return pairs.filter(isnotnull("src") | ~is_true("one_way")).select(
        "request_id", "rel_path", _marker_by_digest()
    )


def diff_contents(
    bodies: DataFrame, inventory: DataFrame, src: str, dst: str
) -> DataFrame:
    """Compare two sides by content, flagging a difference as ``hidden`` if the listing metadata matches."""
    content_diff = compare_contents(bodies, src, dst)
    listing_diff = compare.pair_files(inventory, src, dst, ["size", "hash"]).select(
        "bucket", "path", (~compare.listings_differ()).alias("listed_equal")
    )
    is_hidden = (col("marker") == compare.DIFFERENT) & is_true("listed_equal")
    return content_diff.join(listing_diff, ["bucket", "path"], "left").select(
        "bucket", "path", "marker", is_hidden.alias("hidden")
    )


def _marker_by_digest() -> Column:
    unreadable = expr(
        "(src is not null and src.digest is null) or (dst is not null and dst.digest is null)"
    )
    return compare.diff_marker(unreadable, expr("src.digest != dst.digest")).alias(
        "marker"
    )
