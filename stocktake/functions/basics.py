"""Basic helpers shared by the other column expressions."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    btrim,
    call_function,
    coalesce,
    col,
    concat,
    create_map,
    explode,
    get,
    lit,
    lower,
    lpad,
    nullif,
    transform,
    try_element_at,
    when,
)

ColumnOrName = Column | str

MAX_BIGINT = 2**63 - 1
ASCII_WHITESPACE = " \t\n\v\f\r"
UNICODE_WHITESPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())


def column(value: ColumnOrName | int) -> Column:
    """Convert a column, column name or integer literal to a Column."""
    return col(value) if isinstance(value, str) else lit(value)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often ``func`` references it."""
    return get(transform(array(value), func), 0)


def once(value: Column) -> Column:
    """Wrap an expensive expression in a projection so that downstream filters reuse it instead of recomputing it."""
    return explode(array(value))


def div(dividend: ColumnOrName, divisor: ColumnOrName | int) -> Column:
    """Perform integer division, exact over the full 64-bit range."""
    return call_function("div", column(dividend), column(divisor))


def ceil_div(dividend: ColumnOrName, divisor: ColumnOrName | int) -> Column:
    """Divide positive integers, rounding up without overflow."""
    return div(column(dividend) - 1, divisor) + 1


def div_round_half_even(dividend: Column, divisor: Column) -> Column:
    """Divide non-negative integers, rounding to the nearest integer with ties to even."""
    quotient = div(dividend, divisor)
    twice_remainder = dividend % divisor * 2
    return quotient + (twice_remainder + quotient % 2 > divisor).cast("bigint")


def is_true(flag: ColumnOrName) -> Column:
    """Return the boolean column, treating null as false."""
    return coalesce(flag, lit(False))


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def empty_array_if_null(items: ColumnOrName) -> Column:
    """Replace null with an empty array."""
    return coalesce(items, array())


def longs_to_hex(*values: Column) -> Column:
    """Concatenate 64-bit integers into a lowercase hex string, with 16 digits per value."""
    return lower(concat(*[lpad(F.hex(value), 16, "0") for value in values]))


def trim_ascii(text: ColumnOrName) -> Column:
    """Strip leading and trailing ASCII whitespace."""
    return btrim(text, lit(ASCII_WHITESPACE))


def trim_unicode(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(UNICODE_WHITESPACE))


def first_matching_label(
    rules: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first rule whose condition is true, or ``otherwise`` if there is none."""
    (label, condition), *remaining_rules = rules.items()
    case_expr = when(condition, label)
    for label, condition in remaining_rules:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def all_matching_labels(rules: Mapping[str, Column]) -> Column:
    """Return an array of the labels of all rules whose condition is true."""
    return array_compact(
        array(*[when(condition, label) for label, condition in rules.items()])
    )


def map_label(label: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Look up ``label`` in ``mapping``, returning null if it is missing."""
    return try_element_at(
        create_map(*[lit(text) for pair in mapping.items() for text in pair]), label
    )
