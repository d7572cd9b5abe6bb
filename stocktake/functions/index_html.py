"""Extract entry names from HTML directory index pages.

An entry is a link inside a span of class ``name`` inside a table row of class ``file``, at any depth.
The tag and attribute patterns use possessive quantifiers to avoid backtracking on large pages.
"""

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf, regexp_replace
from pyspark.sql.types import ArrayType, StringType

from stocktake.functions.basics import ColumnOrName

_ATTRIBUTE_VALUE_PATTERN = r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_ATTRIBUTES_PATTERN = rf"(?:[^>=]++|=\s*+{_ATTRIBUTE_VALUE_PATTERN})*+"
_HIDDEN_CONTENT_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<(script|style)[\s>].*?(?:</\1\s*>|\z)"
)

_ANY_TAG_PATTERN = re.compile(rf"</?[A-Za-z]{_ATTRIBUTES_PATTERN}>", re.ASCII)
_TRACKED_TAG_PATTERN = re.compile(
    rf"<(/?)(table|tr|span|a)(?=[\s/>])({_ATTRIBUTES_PATTERN})>",
    re.ASCII | re.IGNORECASE,
)
_ATTRIBUTE_PATTERN = re.compile(
    rf"([^\s=/]++)(?:\s*+=\s*+({_ATTRIBUTE_VALUE_PATTERN}))?+", re.ASCII
)

# An end tag cannot close elements outside the nearest open element of a higher rank.
_TAG_NESTING_RANKS = {"span": 0, "tr": 1, "table": 2}


class _Element(NamedTuple):
    tag: str
    in_file_row: bool
    in_name: bool


def entry_names(page: ColumnOrName) -> Column:
    """Return a page's entry names in document order: the text of each link, HTML-unescaped and trimmed."""
    return pandas_udf(_extract_entry_names, ArrayType(StringType()))(
        regexp_replace(page, _HIDDEN_CONTENT_PATTERN, "")
    )


def _extract_entry_names(pages: pd.Series) -> pd.Series:
    def parse_page(page: str) -> list[str]:
        return [
            name
            for link in _iter_entry_links(page)
            if (name := html.unescape(_ANY_TAG_PATTERN.sub("", link)).strip())
        ]

    return pages.map(parse_page, na_action="ignore")


def _iter_entry_links(page: str) -> Iterator[str]:
    """Yield the inner HTML of each entry's link, using a stack of open elements to track nesting."""
    open_elements = [_Element("", False, False)]
    link_start = None
    for tag_match in _TRACKED_TAG_PATTERN.finditer(page):
        is_end_tag = tag_match[1]
        tag = tag_match[2].lower()
        attributes = tag_match[3]
        if tag == "a":
            if is_end_tag and link_start is not None:
                yield page[link_start : tag_match.start()]
            link_start = None if is_end_tag else tag_match.end()
        else:
            # A new row implicitly closes the previous row in the same table.
            if is_end_tag or tag == "tr":
                _close_element(open_elements, tag)
            if not is_end_tag:
                parent = open_elements[-1]
                in_file_row = parent.in_file_row or (
                    tag == "tr" and _has_class(attributes, "file")
                )
                in_name = parent.in_name or (
                    tag == "span" and in_file_row and _has_class(attributes, "name")
                )
                open_elements.append(_Element(tag, in_file_row, in_name))
        if not open_elements[-1].in_name:
            link_start = None


def _close_element(open_elements: list[_Element], tag: str) -> None:
    for depth in range(len(open_elements) - 1, 0, -1):
        if _TAG_NESTING_RANKS[open_elements[depth].tag] >= _TAG_NESTING_RANKS[tag]:
            if open_elements[depth].tag == tag:
                del open_elements[depth:]
            return


def _has_class(attributes: str, class_name: str) -> bool:
    classes = next(
        (
            value
            for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
            if name.lower() == "class"
        ),
        "",
    )
    return class_name in classes.strip("\"'").split()
