"""The listing wire format: one JSON object per entry, either newline-delimited or in an array.

Validating the JSON type of every value is slow, so it is only done for inputs that need it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    isnotnull,
    isnull,
    lit,
    size,
    split,
    struct,
    to_json,
    transform,
    when,
)

from stocktake.functions.basics import (
    ColumnOrName,
    bind_once,
    column,
    first_matching_label,
    once,
)
from stocktake.functions.strict_json import (
    variant_as_type,
    is_present,
    parse_strict_json,
)

# Maps each JSON key to its (column name, data type), in wire order.
FILE_FIELDS = {
    "Path": ("path", "string"),
    "Name": ("name", "string"),
    "Size": ("size", "bigint"),
    "MimeType": ("mime_type", "string"),
    "ModTime": ("mod_time", "string"),
}
ENTRY_FIELDS = {**FILE_FIELDS, "IsDir": ("is_dir", "boolean")}

FILE_COLUMNS = [name for name, _ in FILE_FIELDS.values()]
ENTRY_COLUMNS = [name for name, _ in ENTRY_FIELDS.values()]

# Fast path: nearly all lines are compact JSON in wire order, with no escapes and only simple extra
# fields. These lines are known to be valid, and splitting on quotes puts their values at fixed indexes.
_ESCAPED_CHARS = "".join(rf"\x{code:02x}" for code in (*range(0x20), *b'"\\'))
_STRING_PATTERN = f'"[^{_ESCAPED_CHARS}]*+"'
_VALUE_PATTERNS = {"string": _STRING_PATTERN, "bigint": r"-?(?:0|[1-9]\d{0,17})"}
_REQUIRED_FIELDS_PATTERN = ",".join(
    f'"{key}":{_VALUE_PATTERNS[dtype]}' for key, (_, dtype) in FILE_FIELDS.items()
)
_EXTRA_FIELD_PATTERN = rf',(?!"(?:{"|".join(FILE_FIELDS)})"){_STRING_PATTERN}:(?:{_STRING_PATTERN}|true|false|\{{(?:{_STRING_PATTERN}:{_STRING_PATTERN})?\}})'
_FAST_PATH_PATTERN = (
    rf"\A\{{{_REQUIRED_FIELDS_PATTERN}(?:{_EXTRA_FIELD_PATTERN})*+\}}\z"
)
_FAST_PATH_EXPRS = {
    "path": "get(pieces, 3)",
    "name": "get(pieces, 7)",
    "size": "try_cast(btrim(get(pieces, 10), ':,') as bigint)",
    "mime_type": "get(pieces, 13)",
    "mod_time": "get(pieces, 17)",
}


def serialize_entry() -> Column:
    """Serialize the current inventory row as one line of JSON."""
    return to_json(
        struct(*[col(name).alias(key) for key, (name, _) in ENTRY_FIELDS.items()])
    )


def deserialize_entry(line: ColumnOrName) -> Column:
    """Parse a line from :func:`serialize_entry` into a struct of inventory columns, without validation."""
    return from_json(line, _wire_schema(ENTRY_FIELDS)).cast(_row_schema(ENTRY_FIELDS))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-null ``line``, adding ``status``, ``bad_key`` and the file columns.

    ``status`` is ``bad_json``, ``missing_key``, ``bad_type`` or ``ok``, and ``bad_key`` is the first key
    that failed validation. The file columns are null unless the status is ``ok``. Extra keys are ignored.
    """
    validation_result = bind_once(
        parse_strict_json("line", _wire_schema(FILE_FIELDS, "variant")), _validate_entry
    )
    return (
        lines.filter("line is not null")
        .withColumn(
            "verdict",
            once(when(~col("line").rlike(_FAST_PATH_PATTERN), validation_result)),
        )
        .withColumn("pieces", split("line", '"'))
        .selectExpr(
            *lines.columns,
            "coalesce(verdict.status, 'ok') as status",
            "verdict.bad_key",
            *[
                f"if(verdict is null, {fast_expr}, verdict.file.{name}) as {name}"
                for name, fast_expr in _FAST_PATH_EXPRS.items()
            ],
        )
    )


def parse_valid_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line`` into the file columns and drop invalid rows."""
    return parse_lines(lines).filter("status = 'ok'").drop("status", "bad_key")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files with one entry per line and parse them with :func:`parse_lines`."""
    return parse_lines(spark.read.text(path).withColumnRenamed("value", "line"))


def parse_entries(body: ColumnOrName) -> Column:
    """Parse a JSON array or a single JSON object into an array of entries; null if the body is neither.

    Values that are missing or of the wrong type are null; see :func:`is_complete`.
    """
    body = column(body)
    is_array = body.rlike(r"\A\s*\[")
    json_array = when(is_array, body).otherwise(concat(lit("["), body, lit("]")))
    unchecked_entries = parse_strict_json(
        json_array, f"array<{_wire_schema(ENTRY_FIELDS)}>"
    ).cast(f"array<{_row_schema(ENTRY_FIELDS)}>")
    raw = parse_strict_json(
        json_array, f"array<{_wire_schema(ENTRY_FIELDS, 'variant')}>"
    )
    checked_entries = transform(raw, lambda entry: _cast_fields(entry, ENTRY_FIELDS))
    entries = when(_may_be_coerced(body), checked_entries).otherwise(unchecked_entries)
    return bind_once(
        entries, lambda parsed: when(is_array | (size(parsed) == 1), parsed)
    )


def is_complete(entry: Column) -> Column:
    """Check that an entry from :func:`parse_entries` has no null fields."""
    return isnull(_first_null_key(entry, ENTRY_FIELDS))


def _may_be_coerced(json_text: Column) -> Column:
    """Check for non-string values that would be coerced to strings, or Unicode escapes that could hide their keys."""
    string_keys = "|".join(
        key for key, (_, dtype) in FILE_FIELDS.items() if dtype == "string"
    )
    return json_text.rlike(rf'"(?:{string_keys})"\s*+:\s*+[^"]') | json_text.rlike(
        r"\\u00[4-7]"
    )


def _validate_entry(raw: Column) -> Column:
    missing_key = first_matching_label(
        {key: ~is_present(raw[key]) for key in FILE_FIELDS}
    )

    def build_result(parsed_file: Column) -> Column:
        bad_type_key = _first_null_key(parsed_file, FILE_FIELDS)
        error_conditions = {
            "bad_json": isnull(raw),
            "missing_key": isnotnull(missing_key),
            "bad_type": isnotnull(bad_type_key),
        }
        return struct(
            first_matching_label(error_conditions, "ok").alias("status"),
            when(isnotnull(raw), coalesce(missing_key, bad_type_key)).alias("bad_key"),
            when(isnull(bad_type_key), parsed_file).alias("file"),
        )

    return bind_once(_cast_fields(raw, FILE_FIELDS), build_result)


def _wire_schema(fields: dict, type_override: str | None = None) -> str:
    return f"struct<{', '.join(f'{key} {type_override or dtype}' for key, (_, dtype) in fields.items())}>"


def _row_schema(fields: dict) -> str:
    return f"struct<{', '.join(f'{name} {dtype}' for name, dtype in fields.values())}>"


def _cast_fields(raw: Column, fields: dict) -> Column:
    return struct(
        *[
            variant_as_type(raw[key], dtype).alias(name)
            for key, (name, dtype) in fields.items()
        ]
    )


def _first_null_key(entry: Column, fields: dict) -> Column:
    return first_matching_label(
        {key: isnull(entry[name]) for key, (name, _) in fields.items()}
    )
