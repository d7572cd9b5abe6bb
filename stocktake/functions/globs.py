"""Shell-style glob matching, where the pattern may differ from row to row.

``*`` matches any characters, including slashes; ``?`` matches one code point; ``[set]`` and ``[!set]`` match one code
point in or not in a set, which may contain ranges. All else is literal, including backslashes and an unclosed ``[``.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    substring,
    transform,
    when,
)

from stocktake.functions.basics import ColumnOrName

_GLOB_TOKEN_PATTERN = r"(?s)\[!?+\]?+[^\]]*+\]|."
_CHAR_CLASS_MEMBER_PATTERN = r"(?s).-.|."


def glob_to_regex(glob: ColumnOrName) -> Column:
    """Convert a glob to a regular expression for :func:`matches`. Convert patterns before joining them to paths.

    Each segment between ``*`` wildcards is an atomic group, which prevents catastrophic backtracking.
    """
    tokens = regexp_extract_all(glob, lit(_GLOB_TOKEN_PATTERN), 0)
    return concat(
        lit(r"(?s)\A(?>"),
        array_join(transform(tokens, _token_to_regex), ""),
        lit(r"\z)"),
    )


def matches(text: ColumnOrName, regex: ColumnOrName) -> Column:
    """Return whether ``text`` matches ``regex``. Unlike ``rlike``, this recompiles only when the pattern changes."""
    return regexp_instr(text, regex) > 0


def literal_prefix(glob: ColumnOrName) -> Column:
    """Return the prefix all matches share: the glob up to its first wildcard, or an empty string for a null glob."""
    return coalesce(regexp_extract(glob, r"\A[^*?\[]*", 0), lit(""))


def _token_to_regex(token: Column) -> Column:
    return (
        when(token == "*", ")(?>.*?")
        .when(token == "?", ".")
        .when(length(token) > 1, _char_class_to_regex(token))
        .otherwise(_escape_regex_char(token))
    )


def _char_class_to_regex(token: Column) -> Column:
    members = regexp_extract_all(
        regexp_extract(token, r"(?s)\[!?(.*)\]", 1), lit(_CHAR_CLASS_MEMBER_PATTERN), 0
    )
    ranges = array_join(transform(members, _char_range_to_regex), "")
    char_class = when(ranges == "", "(?!)").otherwise(
        concat(lit("["), ranges, lit("]"))
    )
    return when(
        token.startswith("[!"), concat(lit("(?!"), char_class, lit(")."))
    ).otherwise(char_class)


def _char_range_to_regex(member: Column) -> Column:
    low = substring(member, 1, 1)
    high = substring(member, -1, 1)
    return when(
        low <= high, concat_ws("-", _escape_regex_char(low), _escape_regex_char(high))
    )


def _escape_regex_char(char: Column) -> Column:
    return regexp_replace(char, r"\p{Punct}", r"\\$0")
