"""Export copy requests for transfer workers, which take a source folder, a destination and a list of file names."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    isnull,
    lit,
    md5,
    min_by,
)

from stocktake.cluster.shared import materialize
from stocktake.cluster.skew import join_lookup, bloom_prefilter
from stocktake.functions.basics import first_matching_label
from stocktake.functions.paths import relative_to, strip_trailing_slashes
from stocktake.operators.grouping import assign_groups
from stocktake.sources.file_lists import deduplicate_names, filter_lines_by_verb
from stocktake.storage.store import Store
from stocktake.transfer.folders import CHUNK_BYTES, canonical
from stocktake.transfer.text_files import read_lines, write_lines

_GROUP_KEYS = ["request_id", "group_prefix"]


def export_copy_lists(
    requests: DataFrame, lines: DataFrame, store: Store, piece_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Write one file list per folder group of the ``copy_files`` requests, and return an index of the lists.

    The index, ``copy_lists``, is saved last, so workers that read it never see a partially written list. Invalid
    requests go to ``rejected_copy_requests`` with a ``reason``. A request without file names produces no list.
    """
    copy_requests = requests.filter("verb = 'copy_files'").select(
        "request_id", "verb", "src", "dst"
    )
    copy_requests = Store.scratch(store.spark, "copies").save("asked", copy_requests)
    copy_lines = filter_lines_by_verb(
        copy_requests, bloom_prefilter(lines, copy_requests, "request_id"), "copy_files"
    )
    names = materialize(deduplicate_names(copy_lines).select("request_id", "name"))
    rejected = store.save(
        "rejected_copy_requests", _find_rejected_requests(copy_requests, names)
    )
    accepted = join_lookup(
        names, rejected.select("request_id"), ["request_id"], "left_anti"
    )
    grouped = assign_groups(accepted, accepted, ["request_id"], "name")
    lists = write_lists(
        grouped.withColumn("rel_name", relative_to("name", "group_prefix")),
        store,
        piece_bytes,
    )
    folder_columns = [
        _group_folder_path(side).alias(f"{side}_folder") for side in ("src", "dst")
    ]
    index = join_lookup(lists, copy_requests, ["request_id"]).select(
        *_GROUP_KEYS, *folder_columns, "list_file", "list_bytes", "n_names"
    )
    return store.save("copy_lists", index)


def write_lists(
    names: DataFrame, store: Store, piece_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Write the ``rel_name`` values to one text file per ``request_id`` and ``group_prefix``, regardless of size.

    The files go to a new folder in the store. Returns each group's ``list_file``, ``list_bytes`` and ``n_names``.
    """
    folder = canonical(store.path(f"lists/{uuid.uuid4().hex}"))
    location = concat(
        lit(f"{folder}/"),
        concat_ws("-", "request_id", md5("group_prefix")),
        lit(".txt"),
    )
    lines = materialize(names.select(*_GROUP_KEYS, col("rel_name").alias("line")))
    written_files = write_lines(lines, piece_bytes, location)
    return written_files.selectExpr(
        *_GROUP_KEYS,
        "location as list_file",
        "size as list_bytes",
        "n_lines as n_names",
    )


def read_copy_lists(index: DataFrame) -> DataFrame:
    """Expand each index row to one row per ``rel_name`` in its ``list_file``; ``list_bytes`` is the actual size."""
    files = index.withColumnsRenamed({"list_file": "location", "list_bytes": "size"})
    lines = read_lines(files, labels=files.drop("size"))
    label_columns = files.drop("location", "size").columns
    return lines.selectExpr(
        "location as list_file",
        "size as list_bytes",
        "line as rel_name",
        *label_columns,
    )


def _find_rejected_requests(copy_requests: DataFrame, names: DataFrame) -> DataFrame:
    name = col("name")
    error_conditions = {
        "a name is not relative": name.contains(":"),
        "a name has a line break": name.rlike(r"[\r\n]"),
        "a name is that of a folder": name.endswith("/"),
    }
    invalid_names = names.withColumn(
        "flaw", first_matching_label(error_conditions)
    ).filter("flaw is not null")
    first_errors = invalid_names.groupBy("request_id").agg(
        F.min("name").alias("name"), min_by("flaw", "name").alias("flaw")
    )
    reason = coalesce(
        first_matching_label(
            {"no source": isnull("src"), "no destination": isnull("dst")}
        ),
        "flaw",
    )
    validated = copy_requests.join(first_errors, "request_id", "left").select(
        "request_id", reason.alias("reason"), "name"
    )
    return validated.filter("reason is not null")


def _group_folder_path(side: str) -> Column:
    return concat(
        strip_trailing_slashes(side),
        expr("if(group_prefix = '', '', concat('/', group_prefix))"),
    )
