"""Column functions for paths and addresses. Text is never case-folded, trimmed or normalized unless documented.

The root folder is represented by ``""``.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    array_union,
    call_function,
    concat,
    concat_ws,
    contains,
    get,
    greatest,
    instr,
    isnotnull,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    startswith,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    try_element_at,
    when,
)

from stocktake.functions.basics import (
    ColumnOrName,
    bind_once,
    column,
    first_matching_label,
    trim_ascii,
)


def address(
    remote: ColumnOrName = "remote",
    bucket: ColumnOrName = "bucket",
    path: ColumnOrName = "path",
) -> Column:
    """Build an address of the form ``remote:bucket/path``."""
    return concat(remote, lit(":"), bucket, lit("/"), path)


def strip_trailing_slashes(path: ColumnOrName) -> Column:
    """Remove trailing slashes, giving the form used for folder lookups."""
    return regexp_replace(path, r"/++\z", "")


def path_basename(path: ColumnOrName) -> Column:
    """Return the text after the last slash."""
    return substring_index(path, "/", -1)


def parent_of(path: ColumnOrName) -> Column:
    """Return the text before the last slash, or ``""`` if there is no slash."""
    # Slicing bytes avoids counting code points. It is safe because a slash is never part of a multibyte character.
    parent_length = octet_length(path) - octet_length(path_basename(path)) - 1
    return substring(column(path).cast("binary"), 1, parent_length).cast("string")


def substring_after(text: ColumnOrName, separator: str) -> Column:
    """Return the text after the first ``separator`` character, or the whole text if there is none."""
    return substr(text, instr(text, separator) + 1)


def extract_remote(text: ColumnOrName) -> Column:
    """Return the text before the first colon, or null if there is no colon."""
    return when(contains(text, lit(":")), substring_index(text, ":", 1))


def count_slashes(path: ColumnOrName) -> Column:
    """Count the slashes in the path."""
    return octet_length(path) - octet_length(replace(path, lit("/")))


def path_depth(folder: ColumnOrName) -> Column:
    """Return the number of path segments, which is 0 for the root folder."""
    return when(column(folder) == "", 0).otherwise(count_slashes(folder) + 1)


def path_segments(folder: ColumnOrName) -> Column:
    """Split a folder into segments (none for the root). Sorting by the result gives depth-first order."""
    return when(column(folder) == "", array()).otherwise(split(folder, "/"))


def path_prefixes(path: ColumnOrName) -> Column:
    """Return every prefix that ends before a slash, followed by the full path."""
    depths = sequence(lit(1), count_slashes(path) + 1)
    return transform(
        depths, lambda n: call_function("substring_index", column(path), lit("/"), n)
    )


def lineage_of(folder: ColumnOrName) -> Column:
    """Return the distinct folders from the root down to and including ``folder``."""
    return array_union(array(lit("")), path_prefixes(folder))


def join_path(folder: ColumnOrName, path: ColumnOrName) -> Column:
    """Join ``folder`` and ``path`` with a slash. The root folder adds no prefix."""
    return when(column(folder) == "", column(path)).otherwise(
        concat(folder, lit("/"), path)
    )


def relative_to(path: ColumnOrName, folder: ColumnOrName) -> Column:
    """Return ``path`` relative to ``folder``, or null if it is not under that folder."""
    prefix = join_path(folder, lit(""))
    return when(startswith(path, prefix), substr(path, length(prefix) + 1))


def item_parent(path: ColumnOrName) -> Column:
    """Return the parent folder in the format used by file reports, where a top-level file has the parent ``.``."""
    return when(contains(path, lit("/")), parent_of(path)).otherwise(".")


def item_full_path(
    root: ColumnOrName, parent: ColumnOrName, name: ColumnOrName
) -> Column:
    """Join root, parent and name with slashes, omitting a parent of ``.``."""
    return concat_ws("/", root, nullif(parent, lit(".")), name)


def normalized_segments(path: ColumnOrName) -> Column:
    """Split a path into segments, dropping empty and ``.`` segments."""
    return array_remove(array_remove(split(path, "/"), ""), ".")


def drop_last_element(items: ColumnOrName) -> Column:
    """Return the array without its last element."""
    return F.slice(items, 1, greatest(size(items) - 1, lit(0)))


def join_segments_after(segments: ColumnOrName, offset: Column | int) -> Column:
    """Skip the first ``offset`` segments and join the rest with slashes."""
    return array_join(F.slice(segments, offset + 1, size(segments)), "/")


def parse_address(text: ColumnOrName) -> dict[str, Column]:
    """Parse a location in any supported format into ``kind``, ``remote``, ``parents`` and ``name`` columns.

    The kinds are ``drive`` (``C:\\data``), ``inline`` (``:sftp,host=a:data``), ``remote``
    (``work:data``) and ``local``. Only drive paths treat a backslash as a separator.
    """
    remote_pattern = r"\A(:[^:]*+|[^:]++):"
    remote = regexp_extract(text, remote_pattern, 1)
    is_drive = remote.rlike(r"\A[A-Za-z]\z")
    path = substr(text, when(remote == "", 1).otherwise(length(remote) + 2))
    segments = normalized_segments(
        replace(path, when(is_drive, "\\").otherwise(""), lit("/"))
    )
    return {
        "kind": first_matching_label(
            {
                "drive": is_drive,
                "inline": remote.startswith(":"),
                "remote": remote != "",
            },
            "local",
        ),
        "remote": remote,
        "parents": drop_last_element(segments),
        "name": try_element_at(segments, lit(-1)),
    }


def parse_object_address(text: ColumnOrName) -> Column:
    """Parse ``remote:bucket/key`` into ``struct<remote, bucket, object_key>``, or null if it is malformed.

    Segments are trimmed and empty segments are dropped.
    """
    remote = extract_remote(text)
    return bind_once(
        array_remove(transform(split(substring_after(text, ":"), "/"), trim_ascii), ""),
        lambda segments: when(
            isnotnull(remote) & (size(segments) >= 2),
            struct(
                remote.alias("remote"),
                get(segments, 0).alias("bucket"),
                join_segments_after(segments, 1).alias("object_key"),
            ),
        ),
    )


def table_name(root: ColumnOrName) -> Column:
    """Return the table name under which a root's files are registered. Names of different roots may collide."""
    name = concat(
        lit("files_"), translate(root, f": /{ascii_uppercase}", f"___{ascii_lowercase}")
    )
    # Skip lower() for ASCII-only names: loading the Unicode case tables takes seconds per JVM.
    return when(length(root) == octet_length(root), name).otherwise(lower(name))
