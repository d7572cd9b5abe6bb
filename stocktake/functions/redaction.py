"""Redact secrets that providers echo back in error messages."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, length, lit, regexp_replace, substring, when

from stocktake.functions.basics import UNICODE_WHITESPACE, ColumnOrName, column

# OAuth 2.0 and OpenID Connect parameters whose values must not be shared.
SENSITIVE_KEYS = (
    "error_description",
    "error_uri",
    "state",
    "code",
    "access_token",
    "refresh_token",
    "client_secret",
    "id_token",
)

# Placeholders inserted into redacted text, and the maximum text length in code points.
REDACTED = "<redacted>"
TRUNCATED = "...<truncated>"
MAX_REDACTED_TEXT_LENGTH = 500

_SENSITIVE_KEY_PATTERN = f"(?i:{'|'.join(SENSITIVE_KEYS)})"
_JSON_SECRET_PATTERN = rf'(?s)("{_SENSITIVE_KEY_PATTERN}"[{UNICODE_WHITESPACE}]*+:[{UNICODE_WHITESPACE}]*+")[^"\\]*+(?:\\.[^"\\]*+)*+"'
_QUERY_SECRET_PATTERN = (
    rf"(?<![\p{{L}}\p{{N}}_])({_SENSITIVE_KEY_PATTERN}=)[^&{UNICODE_WHITESPACE}]*+"
)


def redact(text: ColumnOrName) -> Column:
    """Redact sensitive values that appear as JSON strings or query parameters."""
    return regexp_replace(
        regexp_replace(text, _JSON_SECRET_PATTERN, f'$1{REDACTED}"'),
        _QUERY_SECRET_PATTERN,
        f"$1{REDACTED}",
    )


def cap_length(text: ColumnOrName, limit: int = MAX_REDACTED_TEXT_LENGTH) -> Column:
    """Truncate the text to at most ``limit`` code points, including the truncation marker."""
    truncated = concat(substring(text, 1, limit - len(TRUNCATED)), lit(TRUNCATED))
    return when(length(text) > limit, truncated).otherwise(column(text))
