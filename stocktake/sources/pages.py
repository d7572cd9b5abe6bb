"""Parse single-directory listing responses, in JSON or HTML index format."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    forall,
    isnotnull,
    isnull,
    posexplode,
    regexp_replace,
    when,
)

from stocktake.cluster.skew import latest_per_key
from stocktake.functions import index_html
from stocktake.functions.basics import ColumnOrName, first_matching_label, once
from stocktake.functions.paths import join_path
from stocktake.sources import wire


def get_latest_pages(pages: DataFrame, body_format: str) -> DataFrame:
    """Return the latest page in the given format for each directory."""
    filtered_df = pages.filter(col("body_format") == body_format)
    return latest_per_key(filtered_df, ["body_format", "root", "dir_path"], ["page_id"])


def child_path(name: ColumnOrName) -> Column:
    """Append ``name`` to the page's ``dir_path`` and strip one trailing slash."""
    return regexp_replace(join_path("dir_path", name), r"/\z", "")


def parse_json_pages(pages: DataFrame) -> DataFrame:
    """Parse JSON pages into ``entries``, or set ``problem`` to the reason a page is invalid.

    One incomplete entry invalidates the whole page, since a partial listing would be mistaken for a complete one.
    """
    parsed_df = pages.filter("body_format = 'json'").select(
        "*", once(wire.parse_entries("body")).alias("entries")
    )
    failure_reason = first_matching_label(
        {
            "fetch_failed": isnotnull("error"),
            "no_body": isnull("body"),
            "bad_json": isnull("entries"),
            "bad_entry": ~forall("entries", wire.is_complete),
        }
    )
    return parsed_df.select("*", once(failure_reason).alias("problem")).withColumn(
        "entries", when(isnull("problem"), col("entries"))
    )


def explode_json_entries(parsed_df: DataFrame) -> DataFrame:
    """Explode the valid pages from :func:`parse_json_pages` into one row per entry."""
    entries = parsed_df.select(
        "page_id", "root", "dir_path", posexplode("entries").alias("index", "entry")
    )
    return entries.select(
        "page_id",
        (col("index") + 1).alias("position"),
        "root",
        child_path("entry.path").alias("path"),
        *[f"entry.{name}" for name in wire.ENTRY_COLUMNS if name != "path"],
    )


def parse_html_pages(pages: DataFrame) -> DataFrame:
    """Parse HTML pages into an array of entry ``names``, which is null if the fetch failed."""
    body = when(isnull("error"), col("body"))
    return pages.filter("body_format = 'html'").select(
        "*", once(index_html.entry_names(body)).alias("names")
    )


def explode_html_entries(pages: DataFrame) -> DataFrame:
    """Explode HTML pages into one row per entry name. A trailing slash marks a directory."""
    names = parse_html_pages(pages).select(
        "page_id", posexplode("names").alias("index", "name")
    )
    return names.selectExpr(
        "page_id", "index + 1 as position", "name", "endswith(name, '/') as is_dir"
    )
