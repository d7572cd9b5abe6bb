"""Turn raw documents into token IDs for training: filter, deduplicate, decontaminate and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is a data directory as described in
:mod:`stocktake.llm.queries`. Every stage except the last preserves its input columns, whatever their names. Empty
input produces empty output. Rows with null or empty text pass through every stage and produce no tokens.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from stocktake.llm.bpe import encode_documents
from stocktake.llm.corpus import saved
from stocktake.llm.decontamination import drop_contaminated
from stocktake.llm.line_dedup import drop_repeated_lines
from stocktake.llm.near_dedup import drop_near_duplicates
from stocktake.llm.queries import load, load_vocabulary, toxicity_model
from stocktake.llm.toxicity import drop_toxic


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``. Only the text is used."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that align with those of a document with a smaller ID, and drop documents left blank.

    Documents with a null ID are unchanged.
    """
    return drop_repeated_lines(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each cluster of near-duplicates. Null IDs sort last."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with the benchmark in ``sf_dir``. Only the text is used."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, the token ``ids``, their ``decoded`` text and ``n_tokens`` for each input row."""
    return encode_documents(docs, load_vocabulary(), decode=True).withColumn(
        "n_tokens", size("ids").cast("bigint")
    )


STAGES = [
    ("toxicity", filter_toxicity),
    ("line_dedup", deduplicate_lines),
    ("minhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each stage's output is written to shared storage and read back."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
