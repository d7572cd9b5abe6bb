"""Merge the staged parts of large files in parallel, verifying each part against its source."""

import uuid
from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, explode, lit, sort_array

from stocktake.cluster.shared import materialize
from stocktake.functions.basics import empty_array_if_null
from stocktake.functions.parts import parse_part_name
from stocktake.transfer.folders import Files, for_each_row, estimate_num_tasks
from stocktake.transfer.large_files import discard_drafts, draft_beside, publish_draft


def merge_parts(objects_df: DataFrame) -> DataFrame:
    """Merge the parts listed in ``names`` from each ``folder`` into ``target``, a copy of the file at ``location``.

    On a mounted file system, each task writes its parts to a temp file at their offsets, reads them back and compares
    them with the source. Other file systems don't support offset writes, so the parts are compared in parallel and a
    single task streams them into the target. In both cases, the target is replaced only if every part matches and
    the source still has ``source_size`` bytes.

    ``folder`` must be unique in the input. Returns one row per ``folder`` with the target's ``size`` after the merge
    (null if nothing was committed) and ``damaged``, the sorted names of corrupt or missing parts.
    """
    objects_df = objects_df.select(
        "folder", "names", "location", "source_size", "target"
    )
    objects_df = objects_df.withColumn(
        "draft", draft_beside("target", lit(uuid.uuid4().hex), "folder")
    )
    parts_df = (
        objects_df.withColumn("name", explode("names"))
        .drop("names")
        .withColumns(parse_part_name("name"))
    )
    num_tasks = estimate_num_tasks(
        parts_df.selectExpr("range_end - range_start as length"), "length"
    )
    input_cols = ["folder", "name", "location", "draft", "range_start", "range_end"]
    checked_parts_df = for_each_row(
        parts_df, _place, input_cols, "intact boolean", num_tasks
    )
    # collect_list is bounded because an object has at most MAX_PARTS parts.
    damaged_df = (
        checked_parts_df.filter("not intact")
        .groupBy("folder")
        .agg(sort_array(collect_list("name")).alias("damaged"))
    )
    validated_df = objects_df.join(
        materialize(damaged_df), "folder", "left"
    ).withColumn("damaged", empty_array_if_null("damaged"))

    input_cols = [
        "folder",
        "names",
        "damaged",
        "location",
        "source_size",
        "draft",
        "target",
    ]
    merged_df = materialize(
        for_each_row(
            validated_df,
            _commit_merged_file,
            input_cols,
            "size bigint",
            estimate_num_tasks(objects_df, "source_size"),
        )
    )
    discard_drafts(merged_df.filter("size is null"))
    return merged_df.select("folder", "size", "damaged")


def _place(
    files: Files, folder: str, name: str, source: str, draft: str, start: int, end: int
) -> tuple[bool]:
    part_location = f"{folder}/{name}"
    # An oversized part would overwrite the next part's range in the temp file.
    if files.size(part_location) != end - start:
        return (False,)
    chunks = files.read(part_location)
    if files.is_mounted(draft):
        offset = start
        for chunk in chunks:
            files.write_at(draft, offset, chunk)
            offset += len(chunk)
        chunks = files.read(draft, start, end)
    return (
        all(
            actual == expected
            for actual, expected in zip_longest(chunks, files.read(source, start, end))
        ),
    )


def _commit_merged_file(
    files: Files,
    folder: str,
    names: list[str],
    damaged: list[str],
    source: str,
    size: int,
    draft: str,
    target: str,
) -> tuple[int | None]:
    if damaged or files.size(source) != size:
        return (None,)
    if names and files.is_mounted(target):
        publish_draft(files, draft, target, size)
    else:
        files.write(
            target,
            (chunk for name in names for chunk in files.read(f"{folder}/{name}")),
            size,
        )
    return (files.size(target),)
