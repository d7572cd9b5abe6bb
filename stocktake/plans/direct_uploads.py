"""Plan direct multipart uploads, which send their parts straight to the destination."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    concat_ws,
    explode,
    expr,
    format_string,
    isnotnull,
    least,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from stocktake.functions import parts
from stocktake.functions.basics import ceil_div, div, is_true, div_round_half_even, once
from stocktake.functions.paths import parse_object_address
from stocktake.functions.strict_json import variant_as_bigint
from stocktake.operators.listing import is_s3_compatible
from stocktake.sources import upload_states

# Files under this size are uploaded to S3-compatible stores through the S3 API instead of a generic transfer.
DIRECT_UPLOAD_LIMIT_BYTES = 1024 * parts.MIB


def assign_routes(uploads: DataFrame, remotes: DataFrame) -> DataFrame:
    """Parse each upload's destination into remote, bucket and key, and choose its transfer route."""
    parsed = uploads.select(
        "upload_id", "size", once(parse_object_address("dst")).alias("place")
    )
    is_s3 = is_s3_compatible()
    return (
        parsed.select("upload_id", "size", "place.*")
        .join(remotes, "remote", "left")
        .select(
            "upload_id",
            "remote",
            "bucket",
            "object_key",
            is_s3.alias("is_s3"),
            when(is_s3 & (col("size") < DIRECT_UPLOAD_LIMIT_BYTES), "s3_direct")
            .otherwise("generic")
            .alias("route"),
            (is_s3 & (col("size") >= parts.MIN_PART_BYTES)).alias("multipart"),
        )
    )


def plan_next_runs(uploads: DataFrame) -> DataFrame:
    """Return the parts that each direct upload sends in its next run, and the outcome of that run.

    A saved state is valid only if the file size and chunk size are unchanged; otherwise the upload
    is ``restarted`` and ``outdated_upload`` holds the ID of the remote upload to abort. A file too small
    for multipart upload is sent whole, and a chunk size below the store's minimum is rejected.
    """
    is_state_valid = is_true(
        (col("saved_size") == col("size"))
        & (col("saved_chunk_size") == col("chunk_size"))
    )
    is_multipart = least("size", "chunk_size") >= parts.MIN_PART_BYTES
    finished_parts = upload_states.get_finished_part_numbers(
        when(is_state_valid, col("state.finished_parts")), "total_parts"
    )
    with_counts = (
        _with_saved_sizes(uploads)
        .withColumn("total_parts", when(is_multipart, ceil_div("size", "chunk_size")))
        .withColumn("finished", finished_parts)
        .withColumn("n_left", expr("total_parts - size(finished)"))
        .withColumn("n_next", expr("greatest(least(n_left, max_chunks), 0)"))
    )
    outcome = (
        when(col("size") < parts.MIN_PART_BYTES, "UPLOADED_FRESH")
        .when(~is_multipart, "REJECTED")
        .when(col("n_left") == 0, "ALREADY_DONE")
        .when(expr("n_next < n_left"), "SUSPENDED")
        .when(size("finished") == 0, "UPLOADED_FRESH")
        .otherwise("UPLOADED_RESUME")
    )
    # The lowest n_next unfinished part numbers are all within 1..(n_next + size(finished)).
    unfinished_parts = array_except(
        parts.one_based_sequence(expr("n_next + size(finished)")), "finished"
    )
    multipart_columns = {
        "fingerprint": sha2(concat_ws("", "size", "chunk_size", "total_parts"), 256),
        "restarted": isnotnull("state_json") & ~is_state_valid,
        "finished_before": size("finished").cast("bigint"),
        "next_parts": F.slice(unfinished_parts, 1, col("n_next").cast("int")).cast(
            "array<int>"
        ),
        "needs_state": ~is_state_valid,
        "outdated_upload": when(~is_state_valid, col("state.upload_info.upload_id")),
    }
    return with_counts.select(
        "upload_id",
        outcome.alias("outcome"),
        "total_parts",
        *[
            when(is_multipart, value).alias(name)
            for name, value in multipart_columns.items()
        ],
        "dst",
        "size",
        "chunk_size",
    )


def next_part_ranges(plan: DataFrame) -> DataFrame:
    """Return one row per part planned by :func:`plan_next_runs`, with its byte range."""
    exploded = plan.select(
        "upload_id", "size", "chunk_size", explode("next_parts").alias("part_number")
    )
    return exploded.withColumns(
        parts.byte_range("part_number", "size", "chunk_size")
    ).drop("size", "chunk_size")


def build_initial_states(plan: DataFrame) -> DataFrame:
    """Build the initial ``state_json`` for each new or restarted upload from :func:`plan_next_runs`."""
    upload_info = struct(col("size").alias("file_size"), "chunk_size")
    state = struct(
        upload_info.alias("upload_info"),
        array().cast("array<string>").alias("finished_parts"),
    )
    return plan.filter("needs_state").select(
        "upload_id", to_json(state).alias("state_json")
    )


def progress(uploads: DataFrame) -> DataFrame:
    """Compute each direct upload's progress, using only the sizes and parts in its saved state."""
    n_finished = size(
        upload_states.get_finished_part_numbers("state.finished_parts", "total_parts")
    ).cast("bigint")
    basis_points = div_round_half_even(col("n_finished") * 10_000, col("total_parts"))
    return (
        _with_saved_sizes(uploads)
        .filter("saved_size > 0 and saved_chunk_size > 0")
        .withColumn("total_parts", ceil_div("saved_size", "saved_chunk_size"))
        .withColumn("n_finished", n_finished)
        .withColumn(
            "finished_bytes",
            expr(
                "if(n_finished = total_parts, saved_size, n_finished * saved_chunk_size)"
            ),
        )
        .select(
            "upload_id",
            "total_parts",
            "n_finished",
            expr("n_finished = total_parts as is_done"),
            "finished_bytes",
            expr("saved_size - finished_bytes as remaining_bytes"),
            format_string(
                "%d.%02d%%", div(basis_points, 100), basis_points % 100
            ).alias("completed"),
        )
    )


def completion_lists(uploads: DataFrame) -> DataFrame:
    """Return the valid parts (``pieces``) that complete each staged or direct upload, sorted by part number."""
    saved_parts = expr(
        "case upload_mode when 'staged' then state.finished when 'direct' then state.finished_parts end"
    )
    valid_parts = F.filter(
        transform(saved_parts, _saved_part_struct),
        lambda piece: isnotnull(piece["part_number"]) & isnotnull(piece["etag"]),
    )
    parsed = upload_states.with_parsed_state(
        uploads, upload_states.FINISHED_PARTS_SCHEMA
    )
    return parsed.select(
        "upload_id", once(sort_array(valid_parts)).alias("pieces")
    ).filter("size(pieces) > 0")


def _saved_part_struct(piece: Column, index: Column) -> Column:
    return struct(
        upload_states.piece_number(piece).try_cast("int").alias("part_number"),
        index.alias("saved_at"),
        upload_states.extract_part_etag(piece).alias("etag"),
    )


def _with_saved_sizes(uploads: DataFrame) -> DataFrame:
    parsed = upload_states.with_parsed_state(
        uploads.filter("upload_mode = 'direct'"), upload_states.DIRECT_STATE_SCHEMA
    )
    return parsed.withColumns(
        {
            "saved_size": variant_as_bigint(col("state.upload_info.file_size")),
            "saved_chunk_size": variant_as_bigint(col("state.upload_info.chunk_size")),
        }
    )
