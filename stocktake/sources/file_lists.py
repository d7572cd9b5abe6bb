"""Read the file lists submitted with requests, from the ``request_lines`` table or from text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    regexp_extract,
)

from stocktake.cluster.skew import join_lookup, with_row_number
from stocktake.functions.basics import trim_ascii


def filter_lines_by_verb(
    requests: DataFrame, lines: DataFrame, *verbs: str
) -> DataFrame:
    """Return the raw lines of requests whose verb is in ``verbs``."""
    request_ids = requests.filter(col("verb").isin(*verbs)).select("request_id")
    return join_lookup(lines, request_ids, ["request_id"], "left_semi")


def trim_names(lines: DataFrame) -> DataFrame:
    """Return ``request_id``, ``line_no`` and the trimmed ``name`` for each non-blank line."""
    return lines.select(
        "request_id", "line_no", trim_ascii("line").alias("name")
    ).filter("name != ''")


def deduplicate_names(lines: DataFrame) -> DataFrame:
    """Deduplicate names per request, keeping the first ``line_no`` and counting occurrences in ``n_mentions``."""
    return (
        trim_names(lines)
        .groupBy("request_id", "name")
        .agg(F.min("line_no").alias("line_no"), count("*").alias("n_mentions"))
    )


def read_text_lists(spark: SparkSession, path: str) -> DataFrame:
    """Read ``<request_id>.txt`` files, one name per line, into the ``request_lines`` schema."""
    lines = spark.read.text(path, pathGlobFilter="*.txt").select(
        regexp_extract("_metadata.file_name", r"\A(-?[0-9]+)\.txt\z", 1)
        .try_cast("bigint")
        .alias("request_id"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("place"),
        col("value").alias("line"),
    )
    numbered_df = with_row_number(
        lines.filter("request_id is not null"),
        ["request_id"],
        ["block", "place"],
        "line_no",
    )
    return numbered_df.selectExpr(
        "request_id", "cast(line_no as int) as line_no", "line"
    )
