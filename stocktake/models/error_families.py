"""Group error messages that share a root cause into families.

A message's family is the message with its variable parts masked. Masking is rule-based and covers secrets, locations,
IDs, numbers, host names and similar identifiers, and lists of names. All other words are preserved, including those in
an embedded response. Message frequency is not used, so families remain stable as new errors arrive.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    min_by,
    regexp_replace,
    replace,
    trim,
    when,
)

from stocktake.functions.basics import null_if_empty
from stocktake.functions.redaction import cap_length, redact

NO_ERROR_TEXT = "<no error text>"

# Prefixes that mark a number as a status code. After a response prefix, it must also be in the HTTP status range.
_STATUS_CODE_PREFIX = (
    r'(?:status|http|http/\d|http/\d\.\d|code|errno|error)"?[ :=]{1,3}|http/|http/\d\.'
)
_RESPONSE_PREFIX = r"(?:returned|responded|replied|answered|said|says|got)(?: with)?:? "

# A token after "host", "user", etc. is a name if it precedes a word like "is", is quoted, or looks like an identifier.
_NAME_PATTERN = r"""[^ :,;]++(?= (?:is|was|has|does|did|cannot|not)\b)|(?=['"]|[^ :,;]*?(?:\d|\w[._@-]\w))[^ :,;]++"""

# This many consecutive words without punctuation or a stop word ("of", "the") indicate a list of names, not a sentence.
_MAX_LISTED_NAMES = 16
_BARE_WORD = r"(?!(?:[a-z]{1,2}|and|for|not|the)(?!\S))[^\s\p{Punct}]++(?!\S)"

# Applied in this order.
_MASKING_RULES = (
    (r"\s+", " "),
    (r"\b[a-z][a-z0-9+.-]*+://\S++", "<url>"),
    (r'(" ?: ?)"(?![a-z]++(?:_[a-z]++)++")[^"\\]*+(?:\\.[^"\\]*+)*+"', '$1"<text>"'),
    (r"<path>/.*?(?=: |\z)", "<path>"),
    (r'(?i)(?<![^ "=])(?!http/\d)[^ "=/]*+/[^ "]*?(?=[:,;]?(?:[ "]|\z))', "<path>"),
    (
        rf"(?i)(?<!\S){_BARE_WORD}(?: {_BARE_WORD}){{{_MAX_LISTED_NAMES - 1},}}+",
        "<names>",
    ),
    (
        rf"(?i)\b(host|user|account|bucket|node|tenant) (?!(?:is|was|has|does|did) )(?:{_NAME_PATTERN})",
        "$1 <name>",
    ),
    (r"\b\p{XDigit}{8,}(?:-\p{XDigit}{4,})*\b", "<n>"),
    (
        rf"(?i)(?<!{_STATUS_CODE_PREFIX})(?!(?<={_RESPONSE_PREFIX})[1-5]\d\d\b(?! bytes))\b\d[\w.]*+",
        "<n>",
    ),
)


def family() -> Column:
    """Return the row's error message with variable parts masked. Status codes identify the cause and are preserved."""
    message = redact("error")
    # Replace the job's own source and destination literally, which also handles paths that contain spaces.
    for location_col in ("destination", "source"):
        location = when(col(location_col).rlike("[:/]"), col(location_col)).otherwise(
            ""
        )
        message = replace(message, location, lit("<path>"))
    for pattern, replacement in _MASKING_RULES:
        message = regexp_replace(message, pattern, replacement)
    return coalesce(null_if_empty(trim(message)), lit(NO_ERROR_TEXT))


def assign_families(results: DataFrame) -> DataFrame:
    """Return each failed result with its ``family`` and a redacted error message that is safe to share."""
    error_columns = {"safe_error": cap_length(redact("error")), "family": family()}
    failures = results.filter("not ok").withColumns(error_columns)
    return failures.select(
        "result_id", "request_id", "cancelled", "started_at", *error_columns
    )


def summarize(results: DataFrame) -> DataFrame:
    """Return one row per family with job and request counts, first and last seen times, and the first example."""
    return (
        assign_families(results)
        .groupBy("family")
        .agg(
            count("*").alias("n_jobs"),
            count_if("cancelled").alias("n_cancelled"),
            count_distinct("request_id").alias("n_requests"),
            F.min("started_at").alias("first_seen_at"),
            F.max("started_at").alias("last_seen_at"),
            F.min("result_id").alias("example_result_id"),
            min_by("safe_error", "result_id").alias("example"),
        )
    )
