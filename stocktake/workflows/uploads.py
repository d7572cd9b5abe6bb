"""Jobs that resume and complete multipart uploads."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, posexplode, to_json, transform

from stocktake.cluster.skew import join_lookup
from stocktake.plans import direct_uploads, staged_uploads
from stocktake.sources import upload_states
from stocktake.storage.ledger import MergeOnReadTable
from stocktake.storage.store import Store, run_concurrently


def record_layouts(uploads: DataFrame, store: Store) -> DataFrame:
    """Validate each staged upload's layout and save the valid ones as JSON in ``layout_records``."""
    layouts = staged_uploads.validate_layouts(uploads)
    store.save(
        "layout_records", staged_uploads.layout_records(layouts), file_format="json"
    )
    return layouts


def resume_staged(uploads: DataFrame, chunks: DataFrame, store: Store) -> DataFrame:
    """Save the remaining parts as ``parts_to_stage``, their uploads' ``layout_records``, and ``rejected_uploads``."""
    layouts = staged_uploads.validate_layouts(uploads)
    remaining_parts = store.save(
        "parts_to_stage", staged_uploads.find_remaining_parts(layouts, chunks)
    )
    records = staged_uploads.layout_records(layouts).join(
        remaining_parts.select("upload_id").distinct(), "upload_id", "left_semi"
    )
    rejected = layouts.filter("status != 'ok'").selectExpr(
        *uploads.columns, "status as reason"
    )
    run_concurrently(
        store.spark,
        lambda: store.save("layout_records", records, file_format="json"),
        lambda: store.save("rejected_uploads", rejected),
    )
    return remaining_parts


def plan_staged_merges(
    uploads: DataFrame, chunks: DataFrame, store: Store
) -> DataFrame:
    """Save the pending parts as ``parts_to_merge``, and the state of every merge in ``merge_states``.

    ``merge_warnings`` lists the uploads that are ``not_fully_staged`` or have an ``unusable_state``.
    States in the store override those in ``uploads``, so a later run resumes from the progress saved
    by :func:`record_merged_parts`.
    """
    uploads = _with_saved_states(uploads, store, "merge_states")
    states = store.save("merge_plan", staged_uploads.merge_states(uploads, chunks))
    warnings = states.filter("not fully_staged or discarded_state").selectExpr(
        "upload_id",
        "if(fully_staged, 'unusable_state', 'not_fully_staged') as warning",
        "n_staged",
        "total_parts",
    )
    started_merges = states.filter("fully_staged").select(
        "upload_id", to_json("state").alias("state_json")
    )
    return store.save_all(
        parts_to_merge=staged_uploads.parts_to_merge(states),
        merge_warnings=warnings,
        merge_states=_upsert_states(started_merges, store, "merge_states"),
    )["parts_to_merge"]


def record_merged_parts(parts: DataFrame, store: Store) -> None:
    """Record the ``upload_id``, ``part_number`` and ``etag`` of merged parts so that later runs skip them."""
    states = upload_states.append_finished_parts(
        store.load("merge_states"), parts, upload_states.MERGE_STATE_SCHEMA, "finished"
    )
    store.save("merge_states", _upsert_states(states, store, "merge_states"))


def clean_up_merged(
    uploads: DataFrame, chunks: DataFrame, inventory: DataFrame, store: Store
) -> DataFrame:
    """Verify each merged file, save the results as ``merge_checks``, and drop the staging objects of those that pass.

    The remaining objects are saved as ``staging_objects``; missing and mismatched files go to ``failed_merges``.
    """
    checks = store.save(
        "merge_checks", staged_uploads.verify_merges(uploads, chunks, inventory)
    )
    remaining_chunks = join_lookup(
        chunks, checks.filter("outcome = 'purged'"), ["upload_id"], "left_anti"
    )
    store.save_all(
        staging_objects=staged_uploads.staging_objects(remaining_chunks),
        failed_merges=checks.filter("outcome != 'purged'"),
    )
    return checks


def resume_direct(uploads: DataFrame, store: Store) -> DataFrame:
    """Plan each direct upload's next run into ``upload_runs``, and save the pending parts as ``parts_to_send``.

    Restarted uploads get a new state in ``upload_states``; the uploads they replace go to ``uploads_to_abort``.
    A later run resumes from those states and from the progress saved by :func:`record_sent_parts`.
    """
    uploads = _with_saved_states(uploads, store, "upload_states")
    plan = store.save("upload_runs", direct_uploads.plan_next_runs(uploads))
    # Record the outdated uploads first, because the new states overwrite theirs.
    outdated_uploads = plan.filter("restarted").select(
        "upload_id", "dst", "outdated_upload"
    )
    MergeOnReadTable(store, "uploads_to_abort").add(outdated_uploads, merged=True)
    store.save_all(
        parts_to_send=direct_uploads.next_part_ranges(plan),
        upload_states=_upsert_states(
            direct_uploads.build_initial_states(plan), store, "upload_states"
        ),
    )
    return plan


def record_sent_parts(uploads: DataFrame, parts: DataFrame, store: Store) -> None:
    """Record the ``upload_id``, ``part_number`` and ``etag`` of sent parts so that later runs skip them."""
    current_uploads = _with_saved_states(uploads, store, "upload_states")
    states = upload_states.append_finished_parts(
        current_uploads, parts, upload_states.RAW_DIRECT_STATE_SCHEMA, "finished_parts"
    )
    store.save("upload_states", _upsert_states(states, store, "upload_states"))


def write_completion_manifests(uploads: DataFrame, store: Store) -> DataFrame:
    """Save each upload's ordered parts as JSON in ``completion_lists``, and return one row per part."""
    parts = transform(
        "pieces",
        lambda part: upload_states.build_completed_part(
            part["part_number"], part["etag"]
        ),
    )
    manifests = direct_uploads.completion_lists(uploads).select(
        "upload_id", parts.alias("Parts")
    )
    return (
        store.save("completion_lists", manifests, file_format="json")
        .select("upload_id", posexplode("Parts").alias("index", "piece"))
        .selectExpr(
            "upload_id",
            "index + 1 as position",
            "piece.PartNumber as part_number",
            "piece.ETag as etag",
        )
    )


def _with_saved_states(uploads: DataFrame, store: Store, table: str) -> DataFrame:
    if not store.versions(table):
        return uploads
    saved_states = store.load(table).withColumnRenamed("state_json", "saved_json")
    return uploads.join(saved_states, "upload_id", "left").withColumn(
        "state_json", coalesce("saved_json", "state_json")
    )


def _upsert_states(states: DataFrame, store: Store, table: str) -> DataFrame:
    if not store.versions(table):
        return states
    return store.load(table).join(states, "upload_id", "left_anti").union(states)
