"""Scan folders and load the results directly into the file catalog."""

import mimetypes

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    lower,
    regexp_extract,
    str_to_map,
    try_element_at,
)

from stocktake.cluster.skew import join_lookup
from stocktake.functions import paths
from stocktake.functions.times import format_time
from stocktake.storage.catalog import FileCatalog, RootRegistry
from stocktake.storage.store import Store, run_concurrently
from stocktake.transfer.folders import canonical
from stocktake.transfer.scan import (
    WRITER_MARKERS,
    log_skipped,
    mark_ignored,
    scan_folders,
)


def catalog_folder(
    folder: str, store: Store, *, root: str | None = None, max_depth: int = -1
) -> DataFrame:
    """Load the files in a folder tree into the store's catalog under ``root``, which defaults to the folder's location.

    Set ``max_depth`` for a quick first pass over a deep tree; see :func:`scan_roots` and :func:`upsert_scan`.
    """
    location = canonical(folder)
    roots_df = store.spark.range(1, numPartitions=1).select(
        lit(root or location), lit(location)
    )
    return upsert_scan(
        scan_roots(roots_df.toDF("root", "folder"), store, max_depth), store
    )


def scan_roots(
    roots_df: DataFrame,
    store: Store,
    max_depth: int = -1,
    ignore: str | None = WRITER_MARKERS,
) -> DataFrame:
    """Return the ``path``, ``size`` and ``mod_ts`` of every file under each ``root``'s ``folder``.

    Directories beyond ``max_depth`` are not listed; 0 is treated as 1, and a negative value disables the limit.
    Skipped entries, including names that match ``ignore``, are logged to ``skipped_entries`` with a reason.
    """
    listing_df = mark_ignored(scan_folders(roots_df, max_depth=max_depth), ignore)
    log_skipped(listing_df, store)
    return join_lookup(listing_df.filter("kind = 'file'"), roots_df, ["folder"]).select(
        "root", "path", "size", "mod_ts"
    )


def upsert_scan(scanned_df: DataFrame, store: Store) -> DataFrame:
    """Upsert the files returned by :func:`scan_roots` into the store's catalog, leaving other rows unchanged.

    Returns the saved ``catalog_changes`` table with each file's ``depth``, ``action``, ``old_size`` and the ``size``
    read back after the upsert. Rerunning a scan, e.g. after an interruption, updates the rows it already inserted.
    """
    catalog = FileCatalog(store)
    keys = ["root", "path"]
    existing_df = catalog.read() if catalog.exists() else scanned_df.limit(0)
    updates_df = scanned_df.withColumns(
        {
            "name": paths.path_basename("path"),
            "mime_type": _guess_mime_type(paths.path_basename("path")),
            "mod_time": coalesce(format_time("mod_ts"), lit("")),
            "scan_id": lit(catalog.last_scan_id() + 1).cast("bigint"),
            "seq": expr("0L"),
        }
    )
    run_concurrently(
        store.spark,
        lambda: catalog.upsert(updates_df),
        lambda: RootRegistry(store).register(scanned_df),
    )
    changes_df = (
        scanned_df.select(keys)
        .join(
            existing_df.selectExpr(*keys, "true as known", "size as old_size"),
            keys,
            "left",
        )
        .join(catalog.read().select(*keys, "size"), keys)
        .withColumn("depth", paths.count_slashes("path") + 1)
        .selectExpr(
            *keys,
            "depth",
            "if(known, 'update', 'insert') as action",
            "old_size",
            "size",
        )
    )
    return store.save("catalog_changes", changes_df)


def _guess_mime_type(file_name: Column) -> Column:
    """Guess the MIME type from the file extension, using Python's built-in table for the same result on every host."""
    mime_mapping = ",".join(
        f"{suffix}:{media_type}"
        for suffix, media_type in mimetypes.MimeTypes().types_map[True].items()
    )
    extension = lower(regexp_extract(file_name, r"(?s).(\.\w+)\z", 1))
    return coalesce(
        try_element_at(str_to_map(lit(mime_mapping)), extension),
        lit("application/octet-stream"),
    )
