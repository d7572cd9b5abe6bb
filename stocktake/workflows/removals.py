"""Jobs that remove entries from an inventory.

Each job saves its plan, then the remaining entries as ``inventory``. The input is not modified, and the
jobs are idempotent: rerunning one on the same input or on its own output leaves the same entries.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from stocktake.functions.paths import substring_after, relative_to
from stocktake.plans import removals
from stocktake.storage.store import Store


def delete_files(
    requests: DataFrame, lines: DataFrame, inventory: DataFrame, store: Store
) -> DataFrame:
    """Apply the ``delete_files`` requests and return the saved ``delete_plan``.

    Also saves ``delete_group_names``, relative to each group's root, and ``rejected_delete_lists``.
    """
    plan = store.save("delete_plan", removals.plan_deletes(requests, lines, inventory))
    rel_name = relative_to(
        substring_after("line", ":"), substring_after("group_root", ":")
    )
    store.save_all(
        inventory=removals.mark_deleted(inventory, plan)
        .filter("not deleted")
        .drop("deleted"),
        rejected_delete_lists=plan.filter("action = 'rejected'").select(
            "request_id", "line"
        ),
        delete_group_names=plan.filter("action != 'rejected'").select(
            "request_id", "group_root", rel_name.alias("rel_name")
        ),
    )
    return plan


def delete_files_and_directories(
    requests: DataFrame, lines: DataFrame, inventory: DataFrame, store: Store
) -> DataFrame:
    """Run :func:`delete_files`, then remove the directories it emptied and save them as ``removed_directories``."""
    plan = delete_files(requests, lines, inventory, store)
    emptied_dirs = removals.find_emptied_directories(
        removals.mark_deleted(inventory, plan), plan, requests
    )
    emptied_dirs = store.save("removed_directories", emptied_dirs)
    removed_entries = emptied_dirs.selectExpr(
        "remote", "bucket", "dir_path as path", "'dir' as kind"
    )
    store.save(
        "inventory", removals.exclude_removed(store.load("inventory"), removed_entries)
    )
    return emptied_dirs


def purge(requests: DataFrame, inventory: DataFrame, store: Store) -> DataFrame:
    """Apply the ``purge`` requests. Removed entries go to ``purged``, requests with no match to ``idle_purges``."""
    purged = store.save("purged", removals.plan_purges(requests, inventory))
    store.save_all(
        inventory=removals.exclude_purged(inventory, purged),
        idle_purges=removals.idle_purges(requests, purged),
    )
    return purged


def prune(
    inventory: DataFrame,
    store: Store,
    as_of: datetime,
    max_age_days: float,
    by_remote: Mapping[str, float] | None = None,
) -> DataFrame:
    """Apply retention and return the saved ``removal_plan``; see :func:`~stocktake.plans.removals.plan_retention`."""
    plan = store.save(
        "removal_plan",
        removals.plan_retention(inventory, as_of, max_age_days, by_remote),
    )
    store.save("inventory", removals.exclude_removed(inventory, plan))
    return plan
