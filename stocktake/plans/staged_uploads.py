"""Plan staged uploads, which write their parts next to the destination and merge them afterwards.

An upload has at most 10,000 parts, so arrays of its expected parts fit in a single row. All other
staging log data is aggregated before it is joined to the upload.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_except,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    md5,
    min_by,
    nullif,
    posexplode,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)

from stocktake.functions import parts
from stocktake.functions.basics import (
    div,
    first_matching_label,
    is_true,
    once,
    empty_array_if_null,
)
from stocktake.functions.paths import substring_after
from stocktake.functions.times import MICROS_PER_DAY, timestamp_literal, micros_between
from stocktake.operators.inventory import look_up_files
from stocktake.sources import upload_states

STALL_TIMEOUT = timedelta(hours=24)


def with_layout(uploads: DataFrame) -> DataFrame:
    """Add the part size (``step``) and ``total_parts``, which is 0 if the file or chunk size is not positive."""
    part_bytes = when(
        expr("size > 0 and chunk_size > 0"), parts.part_bytes("size", "chunk_size")
    )
    return uploads.withColumn("step", part_bytes).withColumn(
        "total_parts", parts.count_parts("size", "step").cast("int")
    )


def validate_layouts(uploads: DataFrame) -> DataFrame:
    """Return the staged uploads with their layout and validation ``status``, plus resume metadata for valid ones."""
    first_part_bytes = least("step", "size")
    status = first_matching_label(
        {
            "no_parts": col("size") <= 0,
            "bad_chunk_size": col("chunk_size") <= 0,
            "part_too_small": first_part_bytes < parts.MIN_PART_BYTES,
        },
        "ok",
    )
    resume_columns = {
        "part_bytes": first_part_bytes,
        "last_part": col("total_parts"),
        "info_path": parts.staging_path("dst", lit("info.json")),
        "layout_hash": md5(
            concat_ws("", "src", "src_modtime", "size", first_part_bytes)
        ),
    }
    is_valid = col("status") == "ok"
    validated = with_layout(_filter_staged_uploads(uploads)).withColumn(
        "status", status
    )
    return validated.withColumns(
        {name: when(is_valid, value) for name, value in resume_columns.items()}
    )


def layout_records(layouts: DataFrame) -> DataFrame:
    """Return the record to save for each valid upload from :func:`validate_layouts`."""
    return layouts.filter("status = 'ok'").select(
        "upload_id",
        "info_path",
        "src",
        "src_modtime",
        "size",
        "part_bytes",
        "last_part",
        "layout_hash",
    )


def parse_logged_parts(chunks: DataFrame, *, any_length: bool = False) -> DataFrame:
    """Return the staging log rows that have a valid part name, with the parsed ``part_number``."""
    part_number = parts.parse_part_name("name", any_length=any_length)["part_number"]
    return chunks.withColumn("part_number", once(part_number)).filter(
        "part_number is not null"
    )


def staging_objects(chunks: DataFrame) -> DataFrame:
    """Deduplicate the staging log by upload and object name, keeping the size and time of the latest write."""
    latest_write = F.max(struct("written_at", "size"))
    return chunks.groupBy("upload_id", "name").agg(
        latest_write["size"].alias("stored_size"),
        latest_write["written_at"].alias("written_at"),
    )


def find_remaining_parts(layouts: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return the parts of valid uploads that are not staged yet, with their byte range and staging path."""
    finished_parts = (
        _filter_in_range_parts(chunks)
        .groupBy("upload_id")
        .agg(collect_set("part_number").alias("finished"))
    )
    remaining_parts = array_except(
        parts.one_based_sequence("total_parts"), empty_array_if_null("finished")
    )
    return (
        layouts.filter("status = 'ok'")
        .join(finished_parts, "upload_id", "left")
        .withColumn("part_number", explode(remaining_parts))
        .withColumns(parts.byte_range("part_number", "size", "step"))
        .select(
            "upload_id",
            "part_number",
            "range_start",
            "range_end",
            parts.range_header().alias("range_header"),
            parts.staging_path("dst", parts.part_name("part_number")).alias(
                "part_path"
            ),
        )
    )


def summarize_staging_status(uploads: DataFrame, chunks: DataFrame) -> DataFrame:
    """Summarize each upload's finished and remaining parts as ranges, and whether it has exactly the expected parts.

    Part n is treated as the interval [n, n + 1). Endpoints shared by adjacent intervals cancel out, so only
    the range boundaries (``edges``) are collected per upload, rather than every part number.
    """
    boundaries = (
        parse_logged_parts(chunks)
        .selectExpr(
            "upload_id",
            "stack(2, part_number, true, part_number + 1, false) as (edge, opens)",
        )
        .groupBy("upload_id", "edge")
        .agg((F.min("opens") == F.max("opens")).alias("stays"))
        .filter("stays")
        .groupBy("upload_id")
        .agg(sort_array(collect_list("edge")).alias("edges"))
    )
    lower_bound = lit(1)
    upper_bound = col("total_parts") + 1
    with_boundaries = (
        with_layout(_filter_staged_uploads(uploads))
        .filter("total_parts > 0")
        .join(boundaries, "upload_id", "left")
    )
    with_boundaries = with_boundaries.withColumn(
        "edges", empty_array_if_null("edges")
    ).withColumn(
        "expected_edges",
        transform(
            "edges",
            lambda boundary: least(greatest(boundary, lower_bound), upper_bound),
        ),
    )
    return with_boundaries.select(
        "upload_id",
        "total_parts",
        _total_interval_length("expected_edges").alias("n_finished"),
        (
            _total_interval_length("edges") - _total_interval_length("expected_edges")
        ).alias("n_surplus"),
        _format_ranges(col("edges")).alias("finished_runs"),
        _format_ranges(
            concat(array(lower_bound), "expected_edges", array(upper_bound))
        ).alias("remaining_runs"),
    ).withColumn("complete", expr("n_finished = total_parts and n_surplus = 0"))


def audit_part_names(uploads: DataFrame, chunks: DataFrame) -> DataFrame:
    """Validate every staging object whose name starts with ``part.`` against its upload's layout."""
    part_objects = staging_objects(
        chunks.filter(col("name").startswith("part."))
    ).withColumns(parts.parse_part_name("name"))
    expected_start, expected_end = parts.byte_range(
        "part_number", "size", "step"
    ).values()
    status = first_matching_label(
        {
            "malformed": isnull("part_number"),
            "surplus": ~is_true(expr("part_number between 1 and total_parts")),
            "wrong_range": (col("range_start") != expected_start)
            | (col("range_end") != expected_end),
            "wrong_size": expr("stored_size != range_end - range_start"),
        },
        "ok",
    )
    return part_objects.join(with_layout(uploads), "upload_id", "left").select(
        "upload_id",
        "name",
        "part_number",
        "range_start",
        "range_end",
        "stored_size",
        status.alias("verdict"),
    )


def merge_states(uploads: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return each upload's starting merge state: the saved state if it is usable, otherwise a new one.

    ``all`` lists the parts to merge and ``finished`` those already merged. A merge may only start once
    the upload is ``fully_staged``.
    """
    staged_parts = (
        _filter_in_range_parts(chunks)
        .groupBy("upload_id", "part_number")
        .agg(F.max(struct("written_at", "name"))["name"].alias("name"))
        .groupBy("upload_id")
        .agg(sort_array(collect_list(struct("part_number", "name"))).alias("staged"))
    )
    layouts = with_layout(_filter_staged_uploads(uploads)).filter("total_parts > 0")
    with_state = upload_states.with_parsed_state(
        layouts, upload_states.MERGE_STATE_SCHEMA
    ).join(staged_parts, "upload_id", "left")
    with_state = with_state.withColumns(
        {
            "staged": empty_array_if_null(
                F.filter(
                    "staged", lambda part: part["part_number"] <= col("total_parts")
                )
            ),
            "saved": transform("state.all", upload_states.planned_part),
        }
    ).withColumn("resumed", _is_usable_merge_state())
    dst_key = substring_after("dst", "/")
    new_state = struct(
        parts.staging_path("dst", lit("merge.json")).alias("merge_path"),
        substring_index(substring_after("dst", ":"), "/", 1).alias("bucket"),
        dst_key.alias("dst_key"),
        concat(lit("merge-"), "upload_id").alias("upload_id"),
        array().cast("array<variant>").alias("finished"),
        transform(
            "staged",
            lambda part: part.withField(
                "s3_key", parts.staging_path(dst_key, part["name"])
            ).dropFields("name"),
        ).alias("all"),
    )
    return with_state.select(
        "upload_id",
        "total_parts",
        size("staged").alias("n_staged"),
        expr("size(staged) = total_parts as fully_staged"),
        "resumed",
        expr("state_json is not null and not resumed as discarded_state"),
        when(col("resumed"), col("state").withField("all", col("saved")))
        .otherwise(new_state)
        .alias("state"),
    )


def parts_to_merge(states: DataFrame) -> DataFrame:
    """Return the unmerged parts of each fully staged upload from :func:`merge_states`."""
    merged_part_numbers = transform("state.finished", upload_states.piece_number)
    fully_staged = states.filter("fully_staged").select(
        "upload_id",
        "resumed",
        "state.dst_key",
        "state.all",
        once(merged_part_numbers).alias("merged"),
    )
    return (
        fully_staged.select("*", posexplode("all").alias("place", "part"))
        .filter(
            ~is_true(array_contains("merged", col("part.part_number").cast("bigint")))
        )
        .groupBy("upload_id", "part.part_number", "dst_key", "resumed")
        .agg(min_by("part.s3_key", "place").alias("s3_key"))
        .select("upload_id", "part_number", "s3_key", "dst_key", "resumed")
    )


def verify_merges(
    uploads: DataFrame, chunks: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Allow an upload's staging objects to be purged only if the destination file exists and matches the source size."""
    with_dst_file = look_up_files(
        _filter_staged_uploads(uploads).select("upload_id", "dst", "size"),
        inventory,
        ["size"],
        merged="dst",
    )
    outcome = first_matching_label(
        {"dst_missing": isnull("merged"), "size_mismatch": expr("merged.size != size")},
        "purged",
    )
    return (
        with_dst_file.withColumn("outcome", outcome)
        .join(_staging_totals(chunks), "upload_id", "left")
        .selectExpr(
            "upload_id",
            "outcome",
            "merged.size as dst_size",
            "if(outcome = 'purged', coalesce(n_objects, 0), 0) as purged_objects",
            "if(outcome = 'purged', coalesce(staged_bytes, 0), 0) as freed_bytes",
        )
    )


def find_abandoned_uploads(
    uploads: DataFrame,
    chunks: DataFrame,
    inventory: DataFrame,
    as_of: datetime,
    stall_timeout: timedelta = STALL_TIMEOUT,
) -> DataFrame:
    """Find uploads with no destination file whose last staging write is older than ``stall_timeout``."""
    stalled = _staging_totals(chunks).filter(
        col("last_written_at") < timestamp_literal(as_of, -stall_timeout)
    )
    unfinished = look_up_files(
        uploads.select("upload_id", "dst"), inventory, [], file="dst"
    ).filter("file is null")
    idle_days = div(
        micros_between("last_written_at", timestamp_literal(as_of)), MICROS_PER_DAY
    ).cast("int")
    return (
        unfinished.drop("file")
        .join(stalled, "upload_id")
        .withColumn("idle_days", idle_days)
    )


def _filter_staged_uploads(uploads: DataFrame) -> DataFrame:
    return uploads.filter("upload_mode = 'staged'")


def _filter_in_range_parts(chunks: DataFrame) -> DataFrame:
    in_range = parse_logged_parts(chunks, any_length=True).filter(
        col("part_number").between(1, parts.MAX_PARTS)
    )
    return in_range.withColumn("part_number", col("part_number").cast("int"))


def _staging_totals(chunks: DataFrame) -> DataFrame:
    return (
        staging_objects(chunks)
        .groupBy("upload_id")
        .agg(
            count("*").alias("n_objects"),
            F.sum("stored_size").alias("staged_bytes"),
            F.max("written_at").alias("last_written_at"),
        )
    )


def _is_usable_merge_state() -> Column:
    required_keys = ("merge_path", "bucket", "dst_key", "upload_id", "finished")
    has_required_keys = expr(
        " and ".join(f"state.{key} is not null" for key in required_keys)
    )
    return has_required_keys & is_true(
        expr(
            "forall(saved, part -> part.part_number is not null and part.s3_key is not null)"
        )
    )


def _total_interval_length(boundaries: str) -> Column:
    """Sum the lengths of half-open intervals given as an array of alternating start and end boundaries."""
    return aggregate(
        boundaries, lit(0).cast("bigint"), lambda acc, boundary: boundary - acc
    )


def _format_ranges(boundaries: Column) -> Column:
    intervals = zip_with(
        boundaries,
        F.slice(boundaries, 2, size(boundaries)),
        lambda start, end: struct(start.alias("low"), (end - 1).alias("high")),
    )
    ranges = F.filter(
        intervals,
        lambda interval, index: (index % 2 == 0)
        & (interval["low"] <= interval["high"]),
    )
    return transform(
        ranges,
        lambda interval: concat_ws(
            "-", interval["low"], nullif(interval["high"], interval["low"])
        ),
    )
