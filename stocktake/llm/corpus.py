"""DataFrame helpers shared by the operators: document keys, word splitting and checkpointing."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from stocktake.cluster.shared import unique_checkpoint_dir
from stocktake.functions.basics import ColumnOrName

# Matches runs of non-alphanumeric ASCII characters.
WORD_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def standardize_documents(docs: DataFrame) -> DataFrame:
    """Project documents onto a fixed schema so that input columns cannot collide with an operator's columns.

    Null ``text`` becomes an empty string, and ``row`` holds the full input row. ``doc`` is a non-null key that
    distinguishes rows with the same ``doc_id`` but different text; rows equal in both count as one document.
    """
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    text = coalesce(col("text").cast("string"), lit("")).alias("text")
    doc_key = struct(doc_id, xxhash64(text).alias("variant"))
    return docs.select(doc_id, text, doc_key.alias("doc"), struct("*").alias("row"))


def split_words(text: ColumnOrName) -> Column:
    """Split text into runs of ASCII letters, digits and non-ASCII characters, preserving case."""
    return array_remove(split(text, WORD_SEPARATOR_PATTERN), "")


def fold_case(word: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = length(word) == octet_length(word)
    return when(is_ascii, lower(word)).otherwise(
        translate(word, ascii_uppercase, ascii_lowercase)
    )


def saved(df: DataFrame, label: str) -> DataFrame:
    """Checkpoint a DataFrame to Parquet in shared storage, so it is computed once and survives executor loss."""
    spark = df.sparkSession
    checkpoint_dir = unique_checkpoint_dir(spark, label)
    df.write.parquet(checkpoint_dir)
    return spark.read.schema(df.schema).parquet(checkpoint_dir)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
