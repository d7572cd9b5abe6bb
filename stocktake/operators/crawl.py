"""Traverse directory pages from the top of each root, to any depth in a fixed number of stages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_except,
    array_min,
    array_size,
    col,
    collect_list,
    collect_set,
    create_map,
    explode,
    expr,
    inline,
    isnull,
    length,
    map_concat,
    sort_array,
    struct,
    transform,
    try_element_at,
)

from stocktake.cluster.shared import materialize
from stocktake.cluster.skew import join_lookup
from stocktake.functions import paths
from stocktake.functions.basics import first_matching_label
from stocktake.sources import pages as page_source

DIRECTORY_KEYS = ["root", "dir_path"]


def find_reachable_dirs(pages: DataFrame) -> DataFrame:
    """Return the directories reachable from the root via links, with the minimum hop count as ``level``.

    ``pages`` has ``root``, ``dir_path`` and the page's link targets in ``leads_to``. Links only point to
    descendants, so every route to a directory passes through its ancestors alone. Each directory collects
    the inbound links along its path, at most one list per level, and computes the shortest route within its row.
    Folders along the same path are identified by their path length.
    """
    inbound_links = (
        pages.select(
            "root",
            length("dir_path").alias("origin"),
            explode("leads_to").alias("folder"),
        )
        .filter("length(folder) > origin")
        .groupBy("root", "folder")
        .agg(collect_set("origin").alias("origins"))
    )
    dir_prefixes = inbound_links.select(
        "root", col("folder").alias("dir_path")
    ).withColumn("folder", explode(paths.path_prefixes("dir_path")))
    sorted_links = sort_array(
        collect_list(struct(length("folder").alias("folder"), "origins"))
    )
    levels = aggregate(
        sorted_links, expr("cast(map(0, 0) as map<int, int>)"), _add_folder_level
    )
    reachable_subdirs = (
        join_lookup(dir_prefixes, inbound_links, ["root", "folder"])
        .groupBy(DIRECTORY_KEYS)
        .agg(try_element_at(levels, length("dir_path")).alias("level"))
        .filter("level is not null")
    )
    return (
        pages.selectExpr("root", "'' as dir_path", "0 as level")
        .distinct()
        .union(reachable_subdirs)
    )


def walk_json_pages(pages: DataFrame, max_depth: int = -1) -> DataFrame:
    """Return each directory reachable within ``max_depth`` hops (unlimited if negative).

    Each row has ``level`` and either the directory's ``files`` or the ``problem`` that caused it to be
    skipped. Directories reachable only through a skipped directory are omitted.
    """
    subdirectories = F.filter("entries", lambda entry: entry["is_dir"])
    files = transform(
        F.filter("entries", lambda entry: ~entry["is_dir"]),
        lambda entry: entry.withField(
            "path", page_source.child_path(entry["path"])
        ).dropFields("is_dir"),
    )
    listings = materialize(
        page_source.parse_json_pages(
            page_source.get_latest_pages(pages, "json")
        ).select(
            *DIRECTORY_KEYS,
            "page_id",
            "problem",
            "error",
            files.alias("files"),
            transform(
                subdirectories, lambda entry: page_source.child_path(entry["path"])
            ).alias("leads_to"),
        )
    )
    reachable_dirs = find_reachable_dirs(listings)
    if max_depth >= 0:
        reachable_dirs = reachable_dirs.filter(col("level") <= max_depth)
    return (
        materialize(reachable_dirs)
        .join(listings, DIRECTORY_KEYS, "left")
        .selectExpr(
            *DIRECTORY_KEYS,
            "level",
            "if(page_id is null, 'unfetched', problem) as problem",
            "error",
            "files",
        )
    )


def walked_files(walked_dirs: DataFrame) -> DataFrame:
    """Explode the output of :func:`walk_json_pages` into one row per distinct file."""
    return walked_dirs.select("root", inline("files"), "level").distinct()


def crawl_html_pages(pages: DataFrame) -> DataFrame:
    """Return each directory reachable via index pages as ``listed`` (with a file count), ``failed`` or ``unfetched``."""
    subdirectories = F.filter("names", lambda name: name.endswith("/"))
    listings = materialize(
        page_source.parse_html_pages(
            page_source.get_latest_pages(pages, "html")
        ).select(
            *DIRECTORY_KEYS,
            "page_id",
            array_size(array_except("names", subdirectories))
            .cast("bigint")
            .alias("n_files"),
            transform(subdirectories, page_source.child_path).alias("leads_to"),
        )
    )
    status = first_matching_label(
        {"unfetched": isnull("page_id"), "failed": isnull("n_files")}, "listed"
    )
    reachable_dirs = find_reachable_dirs(listings).join(
        listings, DIRECTORY_KEYS, "left"
    )
    return reachable_dirs.select(
        *DIRECTORY_KEYS, "level", status.alias("status"), "n_files"
    )


def _add_folder_level(levels: Column, step: Column) -> Column:
    level = (
        array_min(
            transform(step["origins"], lambda origin: try_element_at(levels, origin))
        )
        + 1
    )
    return map_concat(levels, create_map(step["folder"], level))
