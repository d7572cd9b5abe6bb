"""Parse and format the ISO 8601 timestamps in storage listings. Results are independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    isnull,
    lit,
    pmod,
    regexp_extract,
    substring,
    timestamp_add,
    timestamp_micros,
    translate,
    unix_micros,
    when,
)

from stocktake.functions.basics import ColumnOrName, column, div, first_matching_label

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

_DATETIME_PATTERN = (
    r"(?!0000)\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,9})?"
)
_ZONE_OFFSET_PATTERN = r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)"


def time_status(text: ColumnOrName) -> Column:
    """Classify a timestamp string as ``empty``, ``invalid``, ``zero_time`` (year 1, meaning unset), ``no_zone`` or ``ok``."""
    text = column(text)
    return first_matching_label(
        {
            "empty": text == "",
            "invalid": isnull(_parse_wall_clock_time(text, f"{_ZONE_OFFSET_PATTERN}?")),
            "zero_time": text.startswith("0001"),
            "ok": text.endswith("Z") | substring(text, -6, 1).isin("+", "-"),
        },
        "no_zone",
    )


def parse_time(text: ColumnOrName) -> Column:
    """Parse a timestamp, truncating to microseconds and defaulting to UTC. Return null if it is invalid or unset."""
    return _parse_timestamp(column(text), f"{_ZONE_OFFSET_PATTERN}?")


def parse_zoned_time(text: ColumnOrName) -> Column:
    """Like :func:`parse_time`, but return null if the time zone is missing. Use for timestamps that drive decisions."""
    return _parse_timestamp(column(text), _ZONE_OFFSET_PATTERN)


def format_time(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as an ISO 8601 string in UTC, as in storage listings."""
    utc_ntz = timestamp_add(
        "microsecond", unix_micros(timestamp), expr("timestamp_ntz '1970-01-01'")
    )
    return concat(translate(utc_ntz.cast("string"), " ", "T"), lit("Z"))


def timestamp_literal(dt: datetime, offset: timedelta = timedelta()) -> Column:
    """Return a timestamp literal for ``dt`` plus ``offset`` of elapsed time. ``dt`` must be timezone-aware."""
    if dt.tzinfo is None:
        raise ValueError(f"{dt} has no time zone")
    return lit(dt.astimezone(UTC) + offset)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    micros = unix_micros(timestamp)
    return date_from_unix_date(
        div(micros - pmod(micros, lit(MICROS_PER_DAY)), MICROS_PER_DAY).cast("int")
    )


def _parse_timestamp(text: Column, zone_pattern: str) -> Column:
    sign = substring(text, -6, 1)
    minutes = substring(text, -5, 2).try_cast("bigint") * 60 + substring(
        text, -2, 2
    ).try_cast("bigint")
    offset_minutes = when(sign == "+", minutes).when(sign == "-", -minutes).otherwise(0)
    micros = unix_micros(
        _parse_wall_clock_time(text, zone_pattern)
    ) - offset_minutes * (60 * MICROS_PER_SECOND)
    return when(~text.startswith("0001"), timestamp_micros(micros))


def _parse_wall_clock_time(text: Column, zone_pattern: str) -> Column:
    return concat(
        regexp_extract(text, rf"\A({_DATETIME_PATTERN}){zone_pattern}\z", 1), lit("Z")
    ).try_cast("timestamp")
