"""Parse and update the JSON state used to resume multipart uploads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    concat,
    lit,
    replace,
    struct,
    to_json,
    to_variant_object,
    transform,
    try_variant_get,
    when,
)

from stocktake.functions.basics import (
    ColumnOrName,
    column,
    is_true,
    once,
    empty_array_if_null,
)
from stocktake.functions.strict_json import (
    variant_as_bigint,
    variant_as_string,
    is_present,
    parse_strict_json,
)

# Array elements are variants so that one malformed element doesn't invalidate the rest.
MERGE_STATE_SCHEMA = """struct<
    merge_path string, bucket string, dst_key string, upload_id string,
    finished array<variant>, all array<variant>>"""
DIRECT_STATE_SCHEMA = """struct<
    upload_info struct<upload_id string, file_size variant, chunk_size variant>,
    finished_parts array<variant>>"""
RAW_DIRECT_STATE_SCHEMA = "struct<upload_info variant, finished_parts array<variant>>"
FINISHED_PARTS_SCHEMA = "struct<finished array<variant>, finished_parts array<variant>>"


def with_parsed_state(uploads: DataFrame, schema: str) -> DataFrame:
    """Add a ``state`` column, which is null if ``state_json`` is missing or not a single valid JSON object."""
    return uploads.select(
        "*", once(parse_strict_json("state_json", schema)).alias("state")
    )


def piece_number(piece: Column) -> Column:
    """Extract a finished part's ``PartNumber`` or ``part_number``; null for end markers and malformed parts."""
    preferred = _get_variant_field(piece, "PartNumber")
    return variant_as_bigint(
        when(is_present(preferred), preferred).otherwise(
            _get_variant_field(piece, "part_number")
        )
    )


def extract_part_etag(piece: Column) -> Column:
    """Extract a finished part's ``ETag`` or ``etag``, removing the quotes that object stores add."""
    preferred = _get_variant_field(piece, "ETag")
    has_preferred = is_present(preferred) & ~is_true(variant_as_string(preferred) == "")
    return replace(
        variant_as_string(
            when(has_preferred, preferred).otherwise(_get_variant_field(piece, "etag"))
        ),
        lit('"'),
    )


def get_finished_part_numbers(parts: ColumnOrName, total_parts: ColumnOrName) -> Column:
    """Return the distinct part numbers between 1 and ``total_parts``, or an empty array if ``parts`` is null."""
    part_numbers = F.filter(
        transform(parts, piece_number),
        lambda number: number.between(1, column(total_parts)),
    )
    return empty_array_if_null(array_distinct(part_numbers))


def planned_part(entry: Column) -> Column:
    """Convert an element of a merge state's ``all`` array to ``struct<part_number, s3_key>``."""
    return struct(
        variant_as_bigint(_get_variant_field(entry, "part_number"))
        .try_cast("int")
        .alias("part_number"),
        variant_as_string(_get_variant_field(entry, "s3_key")).alias("s3_key"),
    )


def build_completed_part(part_number: ColumnOrName, etag: ColumnOrName) -> Column:
    """Build the ``struct<PartNumber, ETag>`` required to complete a multipart upload."""
    return struct(column(part_number).alias("PartNumber"), column(etag).alias("ETag"))


def append_finished_parts(
    states: DataFrame, parts: DataFrame, schema: str, field_name: str
) -> DataFrame:
    """Append ``parts`` to the state's ``field_name`` array and return the new ``state_json`` of each affected upload."""
    new_parts = (
        parts.groupBy("upload_id", "part_number")
        .agg(F.max("etag").alias("etag"))
        .groupBy("upload_id")
        .agg(
            collect_list(
                to_variant_object(build_completed_part("part_number", "etag"))
            ).alias("added")
        )
    )
    updated_state = col("state").withField(
        field_name, concat(empty_array_if_null(f"state.{field_name}"), "added")
    )
    joined_df = with_parsed_state(states, schema).join(new_parts, "upload_id")
    return joined_df.select("upload_id", to_json(updated_state).alias("state_json"))


def _get_variant_field(value: Column, key: str) -> Column:
    return try_variant_get(value, f"$.{key}", "variant")
