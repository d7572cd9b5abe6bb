"""Job that applies a queue of folder requests to an inventory."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, struct

from stocktake.cluster.bloom import bloom_might_contain
from stocktake.cluster.skew import latest_per_key
from stocktake.plans import queues
from stocktake.storage.store import Store, run_concurrently

_JOURNAL_TABLE = "request_journal"
_RESULT_TABLE = "resulting_inventory"
_EFFECTS = ("written", "removed", "unreadable")


def apply_requests(
    inventory: DataFrame, requests: DataFrame, store: Store
) -> DataFrame:
    """Apply copy, sync, move and purge ``requests`` in ``submitted_at`` and id order, each to the previous result.

    Returns the saved ``resulting_inventory``: each file's ``address``, its metadata, the ``origin_id`` of its original
    entry, and the last request to write it (``written_by``). ``request_results`` has each request's counts or its
    ``rejection``, and ``request_journal`` has each file that it wrote, removed or skipped as unreadable.

    A wave of requests is committed once it is in the journal, and committed requests are never reapplied. Rerunning
    with the same store therefore resumes an interrupted run, or applies new requests to the last result instead of
    ``inventory``. The waves only process files under a requested folder.
    """
    queue = queues.build_request_queue(requests)
    pending = queue.filter("rejection is null")
    current_files = _load_current_files(inventory, store)
    if store.versions(_JOURNAL_TABLE):
        pending = pending.join(
            store.load(_JOURNAL_TABLE).filter("effect = 'applied'"),
            "request_id",
            "left_anti",
        )
    _process_pending_requests(pending, current_files, store)

    effect_counts = [
        count_if(col("effect") == effect).alias(f"n_{effect}") for effect in _EFFECTS
    ]
    request_results = queue.drop("turn").join(
        store.load(_JOURNAL_TABLE).groupBy("request_id").agg(*effect_counts),
        "request_id",
        "left",
    )
    final_files = _load_current_files(inventory, store).select("address", "file.*")
    result, _ = run_concurrently(
        store.spark,
        lambda: store.save(_RESULT_TABLE, final_files, note=store.note(_JOURNAL_TABLE)),
        lambda: store.save("request_results", request_results.fillna(0)),
    )
    return result


def _load_current_files(inventory: DataFrame, store: Store) -> DataFrame:
    """Load the last saved result, or the inventory if there is none, and replay any newer waves from the journal."""
    n_saved_waves = store.note(_RESULT_TABLE) or 0
    if n_saved_waves:
        result = store.load(_RESULT_TABLE)
        snapshot = result.select(
            "address", struct(*result.drop("address").columns).alias("file")
        )
    else:
        snapshot = queues.initial_file_state(inventory)
    if not (n_new_waves := (store.note(_JOURNAL_TABLE) or 0) - n_saved_waves):
        return snapshot
    changes = _select_file_changes(store.load(_JOURNAL_TABLE, newest=n_new_waves))
    return queues.apply_changes(
        snapshot, latest_per_key(changes, ["address"], ["wave"])
    )


def _process_pending_requests(
    pending: DataFrame, current_files: DataFrame, store: Store
) -> None:
    """Append one or more waves to the journal, selecting the next wave while the current one is being planned."""
    # Unlike checkpoints, saved tables provide size statistics for the next wave's joins.
    scratch = Store.scratch(store.spark, "queue")

    def flag_next_wave(requests: DataFrame) -> DataFrame:
        return scratch.save("waiting", queues.flag_ready_requests(requests))

    def apply_wave(wave: DataFrame, files_before: DataFrame) -> DataFrame:
        wave_number = (store.note(_JOURNAL_TABLE) or 0) + 1
        commit_markers = wave.selectExpr("request_id", "'applied' as effect")
        entries = queues.plan_wave(wave, files_before, folder_filter).unionByName(
            commit_markers, allowMissingColumns=True
        )
        entries = store.append(
            _JOURNAL_TABLE,
            entries.withColumn("wave", lit(wave_number)),
            note=wave_number,
        )
        return scratch.save(
            "files", queues.apply_changes(files_before, _select_file_changes(entries))
        )

    pending = flag_next_wave(pending)
    folders = queues.explode_request_folders(pending).select("folder").distinct()
    folder_filter = bloom_might_contain(folders, "folder")
    current_files = scratch.save(
        "files",
        queues.join_files_to_folders(current_files, folders, folder_filter)
        .drop("folder")
        .distinct(),
    )
    while True:
        wave, remaining = pending.filter("ready"), pending.filter("not ready").drop(
            "ready"
        )
        current_files, pending = run_concurrently(
            store.spark,
            partial(apply_wave, wave, current_files),
            partial(flag_next_wave, remaining),
        )
        if pending.isEmpty():
            return


def _select_file_changes(entries: DataFrame) -> DataFrame:
    return entries.filter("effect in ('written', 'removed')").select(
        "address", "file", "wave"
    )
