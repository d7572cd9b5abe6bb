"""Extract the file extension that identifies a file's underlying type."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    contains,
    flatten,
    length,
    lit,
    regexp_extract,
    size,
    split,
    transform,
    try_element_at,
    when,
)

from stocktake.functions.basics import ColumnOrName, bind_once, trim_unicode

MAX_SUFFIX_LENGTH = 10


def file_suffix(name: ColumnOrName) -> Column:
    """Return the last dot-separated segment that looks like an extension, skipping a trailing ``gz``.

    Segments that are empty, contain a space or are too long are ignored. ``dump.sql.gz`` returns ``sql``,
    ``dump.gz`` returns ``gz`` and a name without a dot returns ``""``.
    """
    pieces = F.filter(split(name, r"\."), lambda piece: ~piece.contains(" "))
    candidates = F.filter(
        flatten(transform(pieces, _expand_dashed_parts)),
        lambda piece: length(piece).between(1, MAX_SUFFIX_LENGTH),
    )
    after_last_dot = regexp_extract(name, r"(?s).\.([^.]*)\z", 1)
    return when(
        contains(name, lit(".")),
        coalesce(bind_once(candidates, _select_suffix), after_last_dot),
    ).otherwise("")


def _expand_dashed_parts(piece: Column) -> Column:
    parts = transform(split(piece, "--"), trim_unicode)
    return when(piece.contains("--"), concat(parts, array(piece))).otherwise(
        array(piece)
    )


def _select_suffix(candidates: Column) -> Column:
    last_candidate = try_element_at(candidates, lit(-1))
    is_compressed = (size(candidates) > 2) & (last_candidate == "gz")
    return when(is_compressed, try_element_at(candidates, lit(-2))).otherwise(
        last_candidate
    )
