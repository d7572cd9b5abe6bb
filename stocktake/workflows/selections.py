"""Jobs for requests that list individual files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode

from stocktake.functions.basics import all_matching_labels
from stocktake.functions.paths import relative_to
from stocktake.operators import grouping
from stocktake.plans import selections
from stocktake.sources.file_lists import filter_lines_by_verb
from stocktake.storage.store import Store
from stocktake.workflows.copy_lists import write_lists


def copy_selected(
    requests: DataFrame, lines: DataFrame, inventory: DataFrame, store: Store
) -> DataFrame:
    """Plan the ``copy_files`` requests into ``copy_plan`` and split the work by folder group.

    Also saves ``copy_groups`` with each group's source and destination folders, ``copy_group_names``,
    ``rejected_copy_lists``, and ``copy_outcomes`` with each request's counts.
    """
    plan = store.save(
        "copy_plan", selections.plan_selected_copies(requests, lines, inventory)
    )
    accepted = plan.filter("action != 'rejected'")
    store.save_all(
        rejected_copy_lists=plan.filter("action = 'rejected'").select(
            "request_id", "name"
        ),
        copy_group_names=accepted.select(
            "request_id",
            "group_prefix",
            relative_to("name", "group_prefix").alias("rel_name"),
            "action",
        ),
        copy_groups=selections.copy_groups(plan, requests),
        copy_outcomes=selections.copy_outcomes(plan, requests),
    )
    return plan


def write_group_lists(store: Store) -> DataFrame:
    """Write the names saved by :func:`copy_selected` to one text file per group, and return the ``group_lists`` index.

    The lists are meant for tools that take a list of files. Names that are empty or contain a line break
    can't be represented in this format and go to ``unlisted_names``.
    """
    names = store.load("copy_group_names")
    is_valid_name = col("rel_name").rlike(r"\A[^\r\n]++\z")
    store.save("unlisted_names", names.filter(~is_valid_name))
    return store.save("group_lists", write_lists(names.filter(is_valid_name), store))


def size_selected(
    requests: DataFrame, lines: DataFrame, inventory: DataFrame, store: Store
) -> DataFrame:
    """Look up and sum the file sizes for the ``size_files`` requests.

    ``file_sizes`` has one row per file. ``size_warnings`` lists the files that are empty, or that
    are duplicated in the inventory or in the request.
    """
    file_sizes = store.save(
        "file_sizes", selections.look_up_file_sizes(requests, lines, inventory)
    )
    warnings = all_matching_labels(
        {
            "empty": col("size") == 0,
            "listed_twice": col("n_listings") > 1,
            "named_twice": col("n_mentions") > 1,
        }
    )
    store.save(
        "size_warnings",
        file_sizes.select("request_id", "name", explode(warnings).alias("warning")),
    )
    return selections.sum_file_sizes(file_sizes, requests)


def group_for_bulk_delete(
    requests: DataFrame, lines: DataFrame, store: Store, batch_size: int | None = None
) -> DataFrame:
    """Group each delete list's keys by bucket.

    ``delete_keys`` has the same data with one row per key. Lines that identify no object go to ``lines_set_aside``.
    """
    bucket_keys = grouping.split_bucket_keys(
        filter_lines_by_verb(requests, lines, "delete_files")
    )
    saved = store.save_all(
        delete_keys=bucket_keys.filter("bucket_root is not null").drop("line"),
        lines_set_aside=bucket_keys.filter("bucket_root is null").select(lines.columns),
    )
    return grouping.collect_keys_per_bucket(saved["delete_keys"], batch_size)
