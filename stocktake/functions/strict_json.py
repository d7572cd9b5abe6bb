"""Strict JSON parsing that rejects malformed input that ``from_json`` alone would accept.

``from_json`` ignores trailing content after the first value, tolerates syntax errors in the fields
it converts, and coerces numbers to strings. This module requires exactly one well-formed value, and
fields declared as ``variant`` keep their JSON type so that it can be validated.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    is_variant_null,
    isnotnull,
    lit,
    schema_of_variant,
    size,
    when,
)

from stocktake.functions.basics import ColumnOrName, bind_once, is_true

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_strict_json(text: ColumnOrName, schema: str) -> Column:
    """Parse the text with ``schema``. Return null unless it is exactly one complete JSON value matching the schema."""
    # Validate the syntax by wrapping the text in a field outside the schema: the parser is strict about fields it skips.
    wrapped_json = concat(lit('{"skipped":'), text, lit(',"reached":true}'))
    is_well_formed = from_json(wrapped_json, "reached boolean", _STRICT_JSON_OPTIONS)[
        "reached"
    ]
    # Detect trailing content: the array has exactly two elements only if nothing but whitespace follows the first value.
    parsed_array = from_json(
        concat(lit("["), text, lit(",null]")), f"array<{schema}>", _STRICT_JSON_OPTIONS
    )
    return when(
        is_well_formed,
        bind_once(parsed_array, lambda values: when(size(values) == 2, get(values, 0))),
    )


def is_present(value: Column) -> Column:
    """Check that a variant field exists and is not JSON null."""
    return isnotnull(value) & ~is_true(is_variant_null(value))


def variant_as_type(value: Column, sql_type: str) -> Column:
    """Cast the variant to ``sql_type`` (``string``, ``bigint`` or ``boolean``), or return null if its JSON type differs."""
    return when(schema_of_variant(value) == sql_type.upper(), value.try_cast(sql_type))


def variant_as_string(value: Column) -> Column:
    """Return the variant as a string if it is a JSON string, otherwise null."""
    return variant_as_type(value, "string")


def variant_as_bigint(value: Column) -> Column:
    """Return the variant as a bigint if it is a JSON integer that fits in 64 bits, otherwise null."""
    return variant_as_type(value, "bigint")
