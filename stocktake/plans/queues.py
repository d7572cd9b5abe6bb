"""Plan a queue of copy, sync, move and purge requests, where each request sees the effects of earlier ones.

Two requests conflict if a folder of one is at or below a folder of the other, and at least one of them writes to
its folder. Requests that conflict with no earlier request give the same result in any order, so they are planned
together in one batch, called a *wave*. The number of waves equals the length of the longest chain of conflicts.

File state rows have an ``address`` and a ``file`` struct. Change rows do too, with a null ``file`` marking a delete.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from stocktake.cluster.skew import join_lookup
from stocktake.functions import paths
from stocktake.functions.basics import first_matching_label
from stocktake.operators import compare
from stocktake.operators.inventory import files
from stocktake.plans.trees import TREE_VERBS, WRITES, action_for

_DETAIL_COLUMNS = ("size", "mime_type", "mod_time", "hash", "read_error")

# As in hierarchical locking, a request takes a read or write lock on its own folders and an intent lock (*_below) on
# their ancestors. This maps each access mode to the modes that block it if an earlier request has them on that folder.
_CONFLICTING_ACCESS_MODES = {
    "write": ("write", "read", "write_below", "read_below"),
    "read": ("write", "write_below"),
    "write_below": ("write", "read"),
    "read_below": ("write",),
}


def build_request_queue(requests: DataFrame) -> DataFrame:
    """Return the folder requests with their queue ordering key (``turn``) and, if invalid, a ``rejection`` reason."""
    queued = requests.filter(col("verb").isin("purge", *TREE_VERBS)).select(
        "request_id",
        "verb",
        struct("submitted_at", "request_id").alias("turn"),
        *[paths.strip_trailing_slashes(side).alias(side) for side in ("src", "dst")],
    )
    rejection_reason = first_matching_label(
        {
            "no source": isnull("src"),
            "no destination": isnull("dst"),
            "the folders overlap": expr(
                "startswith(src || '/', dst || '/') or startswith(dst || '/', src || '/')"
            ),
        }
    )
    return queued.withColumn(
        "rejection", when(col("verb") != "purge", rejection_reason)
    )


def initial_file_state(inventory: DataFrame) -> DataFrame:
    """Return the deduplicated inventory files, each with its own ID as ``origin_id`` and a null ``written_by``."""
    unique_files = files(
        inventory, "entry_id", *_DETAIL_COLUMNS, keys=[paths.address().alias("address")]
    )
    origin_id = col("entry_id").alias("origin_id")
    written_by = lit(None).cast("bigint").alias("written_by")
    return unique_files.select(
        "address", struct(origin_id, *_DETAIL_COLUMNS, written_by).alias("file")
    )


def explode_request_folders(requests: DataFrame) -> DataFrame:
    """Return one row per request and referenced ``folder``, with an ``is_src`` flag."""
    stack_expr = (
        "stack(2, true, src, false, if(verb = 'purge', null, dst)) as (is_src, folder)"
    )
    return requests.selectExpr("*", stack_expr).filter("folder is not null")


def flag_ready_requests(pending_requests: DataFrame) -> DataFrame:
    """Add a ``ready`` flag that is true if no earlier pending request conflicts with the request.

    Avoids pairwise comparison by aggregating the earliest conflicting ``turn`` per folder and access mode.
    """
    access_mode = expr("if(is_src and verb in ('copy', 'sync'), 'read', 'write')")
    locks = (
        explode_request_folders(pending_requests)
        .withColumn("claimed", explode(paths.path_prefixes("folder")))
        .select(
            "turn",
            "claimed",
            concat(access_mode, expr("if(claimed = folder, '', '_below')")).alias(
                "claim"
            ),
        )
    )
    lock_mode, turn = col("claim"), col("turn")
    conflict_aggs = [
        F.min(when(lock_mode.isin(*conflicts), turn)).alias(mode)
        for mode, conflicts in _CONFLICTING_ACCESS_MODES.items()
    ]
    earliest_conflict = coalesce(
        *[when(lock_mode == mode, col(mode)) for mode in _CONFLICTING_ACCESS_MODES]
    )
    blocked = join_lookup(
        locks, locks.groupBy("claimed").agg(*conflict_aggs), ["claimed"]
    ).filter(earliest_conflict < turn)
    blocked_requests = blocked.selectExpr(
        "turn.request_id", "false as ready"
    ).distinct()
    return pending_requests.join(blocked_requests, "request_id", "left").fillna(
        {"ready": True}
    )


def join_files_to_folders(
    file_state: DataFrame, folders: DataFrame, folder_filter: Column
) -> DataFrame:
    """Join each file to every row of ``folders`` whose ``folder`` is the file's address or one of its ancestors.

    ``folder_filter`` is a predicate on ``folder`` that must accept all of ``folders`` and may have false positives.
    It avoids shuffling a file once for each of its path prefixes.
    """
    file_prefixes = file_state.withColumn(
        "folder", explode(paths.path_prefixes("address"))
    ).filter(folder_filter)
    return join_lookup(file_prefixes, folders, ["folder"])


def plan_wave(
    wave: DataFrame, file_state: DataFrame, folder_filter: Column
) -> DataFrame:
    """Return the changes that a wave makes to ``file_state``, each with its ``request_id`` and ``effect``.

    The effect is ``written``, ``removed`` or ``unreadable``. The last leaves the path unchanged on both sides.
    """
    matched_files = join_files_to_folders(
        file_state,
        explode_request_folders(wave).selectExpr("*", "src as source", "dst as target"),
        folder_filter,
    )
    matched_files = matched_files.filter(
        "verb = 'purge' or folder != address"
    ).selectExpr(
        "request_id",
        "verb",
        "source",
        "target",
        "substr(address, length(folder) + 1) as rest",
        "is_src",
        "file.*",
    )
    key_columns = matched_files.columns[:5]
    detail_columns = matched_files.columns[6:]
    pairs = compare.pair_by_key(
        matched_files, key_columns, detail_columns, first_by="origin_id"
    )

    def build_change(
        effect: str, folder_expr: str, file: Column | None = None
    ) -> Column:
        address = concat(expr(folder_expr), "rest")
        return struct(
            lit(effect).alias("effect"),
            address.alias("address"),
            lit(file).alias("file"),
        )

    verb, action = col("verb"), col("action")
    copied_file = col("src").withField("written_by", col("request_id"))
    changes = array(
        when(action.isin(*WRITES), build_change("written", "target", copied_file)),
        when(action == "delete", build_change("removed", "target")),
        when(
            action == "error",
            build_change("unreadable", "if(src.read_error is null, target, source)"),
        ),
        when(
            verb.isin("move", "purge") & isnotnull("src") & (action != "error"),
            build_change("removed", "source"),
        ),
    )
    planned_action = when(verb == "purge", "purge").otherwise(
        action_for(compare.marker(), "verb")
    )
    return pairs.withColumn("action", planned_action).select(
        "request_id", inline(array_compact(changes))
    )


def apply_changes(file_state: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the upserts and deletes in ``changes`` to ``file_state``. Changes must be unique by address."""
    return file_state.join(changes, "address", "left_anti").union(
        changes.filter("file is not null").select(file_state.columns)
    )
