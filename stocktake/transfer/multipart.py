"""Resumable multipart copy of large objects via a staging folder, so an interruption loses at most one part."""

from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    concat,
    concat_ws,
    count,
    element_at,
    explode,
    expr,
    inline,
    isnull,
    length,
    lit,
    row_number,
    sha2,
    struct,
    substring_index,
    transform,
    when,
    zeroifnull,
)

from stocktake.cluster.shared import materialize
from stocktake.functions import parts
from stocktake.functions.basics import (
    bind_once,
    first_matching_label,
    once,
    empty_array_if_null,
)
from stocktake.plans.ranges import UPLOAD_PART_BYTES
from stocktake.storage.store import Store
from stocktake.transfer.folders import (
    BYTES_PER_TASK,
    Files,
    MismatchError,
    Remover,
    for_each_row,
    for_each_row_without_shuffle,
    estimate_num_tasks,
)
from stocktake.transfer.large_files import compare_in_ranges
from stocktake.transfer.part_merge import merge_parts

_REPORT_TABLE = "copied_objects"


@dataclass(frozen=True)
class MultipartCopy:
    """Copy objects to ``<target>/<key>``, staging their parts in ``<staging>/<key>-parts/``.

    Each run stages only the parts that are missing or have the wrong size, up to ``max_parts`` per object if
    set. An object is merged once all its parts are staged, and is committed only if the merge passes validation.
    If the staging folder's owner supplies a ``remove`` callback, it deletes the parts after the merged object has
    been read back. Parts are namespaced by a fingerprint of their source, so stale parts from a source that has
    since changed are never merged.

    Both copy methods save and return the ``copied_objects`` table, where ``status`` is ``verified``,
    ``suspended`` or ``mismatch``. A mismatch lists its corrupt parts in ``damaged``, and the next run with the
    same store restages them regardless of ``max_parts``.
    """

    staging: str
    target: str
    part_bytes: int = UPLOAD_PART_BYTES
    max_parts: int | None = None
    remove: Remover | None = None

    def copy_contents(self, contents_df: DataFrame, store: Store) -> DataFrame:
        """Copy each row's ``content`` to its ``key``, skipping targets that are already up to date.

        Since the content fits in a row, a single task stages, merges and verifies it by ``sha256``. On a checksum
        mismatch, all its parts are marked as damaged. A duplicate key is suspended by the run that stages it. Empty
        and unreadable sources are reported in ``skipped_sources``.
        """
        metadata_cols = {
            "source_size": length("content").cast("bigint"),
            "source_sha256": sha2("content", 256),
            "reason": first_matching_label(
                {"unreadable": isnull("content"), "empty": length("content") == 0}
            ),
        }
        metadata_df = materialize(
            contents_df.withColumns(metadata_cols).drop("content")
        )
        store.save(
            "skipped_sources",
            metadata_df.filter("reason is not null").drop(
                "source_size", "source_sha256"
            ),
        )
        sources_df = metadata_df.filter("reason is null").selectExpr(
            "key",
            "source_size",
            "source_sha256",
            "source_sha256 as fingerprint",
            "false as arrived",
        )
        return self._finish(
            self._merge_contents(
                _with_contents(self._lay_out(sources_df, store), contents_df)
            ),
            store,
        )

    def copy_files(self, sources_df: DataFrame, store: Store) -> DataFrame:
        """Copy each source file (``location``, ``size``, ``mod_ts``) to its ``key`` using range reads.

        Each step for a file is parallelized across tasks: checking whether the target is up to date, staging the
        parts, and merging them with :func:`merge_parts`. Data is compared range by range rather than by checksum,
        so ``sha256`` is null and only the parts that actually differ are marked as damaged.
        """

        def stage_part(
            files: Files, folder: str, name: str, location: str, start: int, end: int
        ) -> tuple:
            files.write(
                f"{folder}/{name}", files.read(location, start, end), end - start
            )
            return (True,)

        sources_df = sources_df.selectExpr(
            "key",
            "location",
            "size as source_size",
            "string(null) as source_sha256",
            "md5(concat_ws(' ', location, unix_micros(mod_ts), size)) as fingerprint",
        ).withColumn("target", concat(lit(f"{self.target}/"), "key"))
        objects_df = self._lay_out(
            _flag_already_copied(sources_df, self.part_bytes), store
        )
        parts_df = objects_df.select("key", "folder", "location", inline("to_stage"))
        input_cols = ["folder", "name", "location", "range_start", "range_end"]
        num_tasks = estimate_num_tasks(
            parts_df.selectExpr("range_end - range_start as size"), "size"
        )
        staged_parts_df = for_each_row(
            parts_df, stage_part, input_cols, "staged boolean", num_tasks
        )
        return self._finish(_merge_files(objects_df, staged_parts_df), store)

    def _lay_out(self, sources_df: DataFrame, store: Store) -> DataFrame:
        """Split each source into parts and list the ones this run must write in ``to_stage``."""

        def list_staged_parts(files: Files, folder: str, damaged: list[str]) -> tuple:
            try:
                sizes = {child.base_name: child.size for child in files.list(folder)}
            except FileNotFoundError:
                sizes = {}
            return ([f"{name} {sizes[name]}" for name in sizes.keys() - damaged],)

        def build_part_struct(part_number: Column) -> Column:
            bounds = parts.byte_range(part_number, "source_size", "step")
            bound_cols = [bound.alias(name) for name, bound in bounds.items()]
            return struct(
                parts.part_name(part_number, *bounds.values()).alias("name"),
                *bound_cols,
            )

        def lookup_part(entry: Column) -> Column:
            name = substring_index(entry, " ", 1)
            return element_at(
                "layout", parts.parse_part_name(name)["part_number"].cast("int")
            )

        def plan_run(missing: Column) -> Column:
            allowed = F.slice(
                missing,
                1,
                parts.MAX_PARTS if self.max_parts is None else self.max_parts,
            )
            to_stage = when(F.size("damaged") > 0, missing).otherwise(allowed)
            return struct(
                F.size(missing).alias("n_missing"), to_stage.alias("to_stage")
            )

        objects_df = sources_df.withColumns(
            {
                "folder": parts.staging_path(
                    concat(lit(f"{self.staging}/"), "key"), "fingerprint"
                ),
                "step": parts.part_bytes("source_size", self.part_bytes),
            }
        )
        objects_df = _flag_corrupt_parts(objects_df, store)
        layout = transform(
            parts.one_based_sequence(parts.count_parts("source_size", "step")),
            build_part_struct,
        )
        expected = expr(
            "transform(layout, part -> concat_ws(' ', part.name, part.range_end - part.range_start))"
        )
        missing = (
            when(col("arrived"), array())
            .when(F.size("present") == 0, col("layout"))
            .otherwise(transform(array_except(expected, "present"), lookup_part))
        )
        return materialize(
            for_each_row(
                objects_df,
                list_staged_parts,
                ["folder", "damaged"],
                "present array<string>",
            )
            .withColumn("layout", once(layout))
            .withColumn("run", bind_once(missing, plan_run))
            .select(
                *objects_df.drop("damaged").columns,
                col("layout.name").alias("names"),
                "run.*",
            )
        )

    def _merge_contents(self, objects_df: DataFrame) -> DataFrame:
        """Stage each ``content`` whose target is not up to date, and merge the objects flagged as ``due``."""

        def copy_object(
            files: Files,
            key: str,
            content: bytes,
            size: int,
            sha256: str,
            folder: str,
            part_names: list[str],
            to_stage: list[dict],
            should_merge: bool,
        ) -> tuple:
            target = f"{self.target}/{key}"
            if files.digest(target) == (size, sha256):
                return True, size, sha256, []
            for part in to_stage:
                files.write(
                    f"{folder}/{part['name']}",
                    [content[part["range_start"] : part["range_end"]]],
                )
            if not should_merge:
                return False, None, None, []
            try:
                files.write(
                    target,
                    (
                        chunk
                        for name in part_names
                        for chunk in files.read(f"{folder}/{name}")
                    ),
                    size,
                    sha256,
                )
            except MismatchError:
                return True, None, None, part_names
            return True, *(files.digest(target) or (None, None)), []

        input_cols = [
            "key",
            "content",
            "source_size",
            "source_sha256",
            "folder",
            "names",
            "to_stage",
            "due",
        ]
        result_schema = (
            "complete boolean, size bigint, sha256 string, damaged array<string>"
        )
        return for_each_row_without_shuffle(
            objects_df.select(input_cols), copy_object, input_cols, result_schema
        )

    def _finish(self, merged_df: DataFrame, store: Store) -> DataFrame:
        """Verify ``complete`` objects by target ``size`` and ``sha256``, and purge the parts of those that pass."""

        def purge_part(files: Files, location: str) -> tuple:
            with suppress(FileNotFoundError):
                self.remove(location)
            return (True,)

        matches_source = expr("size = source_size and sha256 <=> source_sha256")
        status = first_matching_label(
            {"suspended": ~col("complete"), "verified": matches_source}, "mismatch"
        ).alias("status")
        damaged = empty_array_if_null("damaged").alias("damaged")
        report_df = store.save(
            _REPORT_TABLE,
            merged_df.select(
                "key", status, "size", "sha256", "folder", "names", damaged
            ),
        )
        if self.remove:
            purgeable_df = report_df.filter("status = 'verified'").select(
                "folder", explode("names").alias("name")
            )
            purgeable_df = purgeable_df.select(
                concat_ws("/", "folder", "name").alias("location")
            )
            store.save(
                "purged_parts",
                for_each_row(purgeable_df, purge_part, ["location"], "purged boolean"),
            )
        return report_df


def _with_contents(objects_df: DataFrame, contents_df: DataFrame) -> DataFrame:
    """Add each object's ``content`` and a ``due`` flag indicating whether this run should merge it.

    The contents are shuffled only once, for the join, so that shuffle also sets the partitioning for the copy tasks.
    """
    # The join holds contents in memory, so scale the sizes to target one input split per task, not BYTES_PER_TASK.
    split_bytes = (
        objects_df.sparkSession._jsparkSession.sessionState()
        .conf()
        .filesMaxPartitionBytes()
    )
    num_tasks = estimate_num_tasks(
        objects_df.withColumn(
            "weight", col("source_size") * (BYTES_PER_TASK / split_bytes)
        ),
        "weight",
    )
    key_window = Window.partitionBy("key").orderBy(length("content").desc())
    n_sources = count("*").over(
        key_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    deduplicated_df = (
        contents_df.repartition(num_tasks, "key")
        .select(
            "key",
            "content",
            n_sources.alias("n_sources"),
            row_number().over(key_window).alias("rank"),
        )
        .filter("rank = 1")
    )
    should_merge = expr(
        "n_missing = 0 or (n_missing = size(to_stage) and n_sources = 1)"
    )
    return (
        objects_df.repartition(num_tasks, "key")
        .join(deduplicated_df, "key")
        .withColumn("due", should_merge)
    )


def _merge_files(objects_df: DataFrame, staged_parts_df: DataFrame) -> DataFrame:
    """Merge the objects whose missing parts are all in ``staged_parts_df``, and flag them as ``complete``."""
    is_complete = zeroifnull("count") == col("n_missing")
    progress_df = materialize(
        objects_df.drop("to_stage").join(
            staged_parts_df.groupBy("key").count(), "key", "left"
        )
    )
    merged_df = progress_df.join(
        merge_parts(progress_df.filter(is_complete & ~col("arrived"))), "folder", "left"
    )
    return merged_df.withColumns(
        {
            "complete": is_complete,
            "size": expr("if(arrived, source_size, size)"),
            "sha256": expr("string(null)"),
        }
    )


def _flag_already_copied(sources_df: DataFrame, range_bytes: int) -> DataFrame:
    """Add ``arrived``: whether ``target`` is identical to the file at ``location``. Only same-size targets are read."""
    pairs_df = sources_df.selectExpr("location as source", "target", "source_size")
    sizes_df = for_each_row(
        pairs_df, lambda files, target: (files.size(target),), ["target"], "size bigint"
    )
    comparison_df = compare_in_ranges(
        materialize(sizes_df.filter("size = source_size")), range_bytes
    )
    identical_df = comparison_df.filter(
        "not differs and read_error is null"
    ).selectExpr("target", "true as arrived")
    return sources_df.join(identical_df, "target", "left").fillna({"arrived": False})


def _flag_corrupt_parts(objects_df: DataFrame, store: Store) -> DataFrame:
    """Add ``damaged``: the parts in each object's ``folder`` that the previous run reported as corrupt."""
    previous_report_df = store.load(
        _REPORT_TABLE, objects_df.selectExpr("folder", "array('') as damaged").limit(0)
    )
    failed_df = (
        previous_report_df.filter("size(damaged) > 0")
        .select("folder", "damaged")
        .distinct()
    )
    return objects_df.join(failed_df, "folder", "left").withColumn(
        "damaged", empty_array_if_null("damaged")
    )


def require_verified(report_df: DataFrame) -> DataFrame:
    """Return the copy report unchanged, or raise ``MismatchError`` if any object is not verified."""
    if (
        unverified := report_df.filter("status != 'verified'")
        .select("key", "status")
        .first()
    ):
        raise MismatchError(
            f"The copy is unfinished: {unverified.key} is {unverified.status}"
        )
    return report_df
