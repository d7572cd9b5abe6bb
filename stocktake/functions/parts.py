"""Byte ranges and part names for multipart transfers. Part numbers are 1-based; range ends are exclusive."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    concat_ws,
    greatest,
    least,
    length,
    lit,
    lpad,
    regexp_extract,
    sequence,
    when,
)

from stocktake.functions.basics import ColumnOrName, ceil_div, column

MIB = 1024**2

# S3 multipart upload limits.
MAX_PARTS = 10_000
MIN_PART_BYTES = 5 * MIB


def part_bytes(size: ColumnOrName, target_part_size: ColumnOrName | int) -> Column:
    """Return the target part size, increased if needed so that ``size`` fits in ``MAX_PARTS`` parts."""
    return greatest(column(target_part_size), ceil_div(size, MAX_PARTS))


def count_parts(size: ColumnOrName, part_size: ColumnOrName | int) -> Column:
    """Return the number of ``part_size``-byte ranges needed to cover ``size``, or 0 unless both are positive."""
    return when(
        (column(size) > 0) & (column(part_size) > 0), ceil_div(size, part_size)
    ).otherwise(0)


def one_based_sequence(stop: ColumnOrName) -> Column:
    """Return an array from 1 to ``stop`` inclusive, or an empty array if ``stop`` is less than 1."""
    return when(column(stop) >= 1, sequence(lit(1), stop)).otherwise(array())


def byte_range(
    part_number: ColumnOrName, size: ColumnOrName, part_size: ColumnOrName | int
) -> dict[str, Column]:
    """Return the ``range_start`` and ``range_end`` columns for a part."""
    start = (column(part_number) - 1) * column(part_size)
    return {
        "range_start": start,
        "range_end": start + least(column(part_size), column(size) - start),
    }


def range_header(
    start: ColumnOrName = "range_start", end: ColumnOrName = "range_end"
) -> Column:
    """Build the HTTP Range header value for a byte range."""
    return concat(lit("bytes="), concat_ws("-", start, column(end) - 1))


def part_name(
    part_number: ColumnOrName,
    start: ColumnOrName = "range_start",
    end: ColumnOrName = "range_end",
) -> Column:
    """The name of a staged part, such as ``part.00007_600-700``."""
    digits = column(part_number).cast("string")
    padded = lpad(digits, greatest(length(digits), lit(5)), "0")
    return concat(lit("part."), padded, lit("_"), concat_ws("-", start, end))


def parse_part_name(
    name: ColumnOrName, *, any_length: bool = False
) -> dict[str, Column]:
    """Parse a part name into ``part_number``, ``range_start`` and ``range_end`` columns, null if it doesn't match.

    Unless ``any_length`` is set, each number is limited to 18 digits so that all three fit in a bigint.
    """
    number_pattern = "([0-9]+)" if any_length else "([0-9]{1,18})"
    pattern = rf"\Apart\.{number_pattern}_{number_pattern}-{number_pattern}\z"
    return {
        field: regexp_extract(name, pattern, group).try_cast("bigint")
        for group, field in enumerate(
            ("part_number", "range_start", "range_end"), start=1
        )
    }


def staging_path(dst: ColumnOrName, name: ColumnOrName) -> Column:
    """Return the path of the staging object ``name`` for an upload to ``dst``."""
    return concat(dst, lit("-parts/"), name)
