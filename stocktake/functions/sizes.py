"""Parse and format human-readable byte sizes, such as ``1.5G``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    greatest,
    instr,
    isnotnull,
    length,
    lit,
    regexp_extract,
    substr,
    when,
)

from stocktake.functions.basics import (
    MAX_BIGINT,
    ColumnOrName,
    bind_once,
    column,
    div,
    div_round_half_even,
)

# Unit suffixes for 1024**0 through 1024**5.
UNITS = "BKMGTP"

_SIZE_PATTERN = rf"\A([0-9]+(?:\.[0-9]+)?)([{UNITS}{UNITS.lower()}])[A-Za-z]*\z"


def size_or_zero(size: ColumnOrName) -> Column:
    """Replace unknown (negative or null) sizes with 0 for use in totals."""
    return greatest(size, lit(0))


def parse_size(text: ColumnOrName, *, saturate: bool = False) -> Column:
    """Parse a size string, truncating to whole bytes. Return null if the string is invalid.

    A valid string is ``0`` or a number followed by letters, the first of which determines the unit. A value that
    overflows a bigint is invalid unless ``saturate`` is set, which clamps it to ``MAX_BIGINT`` (useful for limits).
    """
    number = regexp_extract(text, _SIZE_PATTERN, 1).try_cast("double")
    unit_index = (
        instr(lit(UNITS + UNITS.lower()), regexp_extract(text, _SIZE_PATTERN, 2)) - 1
    )
    n_bytes = number * F.pow(1024.0, unit_index % len(UNITS))
    parsed = when(column(text) == "0", 0).when(
        n_bytes < 2.0**63, n_bytes.cast("bigint")
    )
    return parsed.when(isnotnull(n_bytes), MAX_BIGINT) if saturate else parsed


def format_size(size: ColumnOrName) -> Column:
    """Format a byte count as a human-readable string, or null if it is negative or overflows the largest unit.

    The value is rounded before the final formatting, so 1048575 becomes ``1M`` rather than ``1024.0K``.
    """
    rounded_size = bind_once(
        bind_once(column(size), _format_short_size), lambda text: parse_size(text)
    )
    return bind_once(rounded_size, _format_short_size)


def _format_short_size(size: Column) -> Column:
    exponent = div(length(F.bin(size)) - 1, 10).cast("int")
    unit_bytes = F.pow(1024.0, exponent).cast("bigint")
    quotient = div(size, unit_bytes)
    remainder = size % unit_bytes
    tenths = quotient * 10 + div_round_half_even(remainder * 10, unit_bytes)
    number = when(remainder == 0, quotient.cast("string")).otherwise(
        concat_ws(".", div(tenths, 10), tenths % 10)
    )
    unit_suffix = substr(lit(UNITS), exponent + 1, lit(1))
    return when(size.between(0, 1024 ** len(UNITS) - 1), concat(number, unit_suffix))
