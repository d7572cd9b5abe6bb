"""Queries that run the operators on a data directory. Each takes ``(spark, data_dir)`` and processes the full table.

The directory contains the Parquet tables ``documents`` (doc_id, text), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text), ``embeddings`` (vec_id, embedding, label) and ``pages`` (page_id, url, html). When an operator
returns text or token ids, the query returns their SHA-256 digest, which is enough to compare two runs. Each
constant ending in ``_SQL`` is a brute-force DuckDB reference implementation of the query above it.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    expr,
    floor,
    get,
    lit,
    octet_length,
    posexplode,
    sha2,
    size,
    sort_array,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    zeroifnull,
    zip_with,
)

from stocktake.cluster.shared import unique_checkpoint_dir
from stocktake.functions.basics import map_label
from stocktake.llm.bpe import Vocabulary, encode_documents
from stocktake.llm.byte_bpe import RankTable, encode_bytes
from stocktake.llm.corpus import saved
from stocktake.llm.decontamination import find_contamination
from stocktake.llm.embedding_dedup import find_embedding_components
from stocktake.llm.license_templates import LICENSE_NAMES
from stocktake.llm.licenses import scan_licenses
from stocktake.llm.line_dedup import dedup_lines
from stocktake.llm.near_dedup import find_near_duplicate_classes
from stocktake.llm.spelling import TokenizerFile
from stocktake.llm.substring_dedup import remove_repeated_words
from stocktake.llm.suffix_dedup import remove_repeated_bytes
from stocktake.llm.token_alignment import align_tokens, score_links, groups_as_strings
from stocktake.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    score_toxicity,
    train_toxicity,
)
from stocktake.llm.warc import read_archives, resolve_revisits, write_archives
from stocktake.llm.whitening import identity_error, is_finite, whiten
from stocktake.sources.tables import repartition_small_scan, table_path
from stocktake.storage.store import escape_glob

TOKENIZER_FILE = "word_bpe_49k.json"
RANK_FILE = "byte_bpe_50k.tiktoken"
ALIGNMENT_TOKENIZER_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the data directory without enforcing a schema."""
    return spark.read.parquet(escape_glob(table_path(data_dir, table)))


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a tokenizer file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def load_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the word-level BPE vocabulary."""
    return Vocabulary.load(tokenizer_path(TOKENIZER_FILE, tokenizer_dir))


def is_held_out() -> Column:
    """Return a predicate for the third of the documents that is held out from training for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labels that are not held out."""
    return train_toxicity(
        load(spark, data_dir, "documents"),
        load(spark, data_dir, "labels").filter(~is_held_out()),
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links to same-label vectors with cosine similarity >= 0.93, and its connected component."""
    return find_embedding_components(
        load(spark, data_dir, "embeddings"), threshold=0.93
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licenses. The base columns report explicit mentions of the MIT, Apache or GNU license."""
    scanned_df = scan_licenses(load(spark, data_dir, "documents"))
    mentions_df = scanned_df.withColumn(
        "names", F.filter("phrases", lambda hit: hit.phrase.isin(*LICENSE_NAMES))
    )
    return mentions_df.select(
        "doc_id",
        "n_words",
        size("names").cast("bigint").alias("n_base"),
        array_min("names.start").alias("first_word"),
        array_max("names.start").alias("last_word"),
        _join_sorted_distinct(
            transform("names.phrase", lambda name: map_label(name, LICENSE_NAMES))
        ).alias("base_labels"),
        _join_sorted_distinct(col("licenses.label")).alias("labels"),
        "score",
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in earlier documents, and summarize the result per document."""
    return remove_repeated_bytes(
        load(spark, data_dir, "documents"), min_bytes=50
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


SUFFIX_DEDUP_SQL = """
WITH docs AS MATERIALIZED (SELECT row_number() OVER () AS doc, doc_id, encode(text) AS bytes FROM documents),
places AS (SELECT *, unnest(range(1, octet_length(bytes) + 1)) AS place FROM docs),
stretches AS (SELECT doc, doc_id, place, bytes[place:place + 49] AS stretch FROM places),
judged AS (
    SELECT doc, place, hex(stretch[1:1]) AS byte,
        (octet_length(stretch) = 50 AND doc_id > min(doc_id) OVER (PARTITION BY stretch)) IS TRUE AS repeats
    FROM stretches),
covered AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc ORDER BY place ROWS 49 PRECEDING) AS cut FROM judged),
runs AS (SELECT *, cut AND NOT lag(cut, 1, false) OVER (PARTITION BY doc ORDER BY place) AS opens FROM covered)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (cut) AS n_removed, count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT cut), ''))) AS kept_sha256
FROM docs LEFT JOIN runs USING (doc) GROUP BY doc, doc_id
"""


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives in the shared directory, then read back each page's record."""
    archives = write_archives(
        load(spark, data_dir, "pages"), unique_checkpoint_dir(spark, "warc")
    )
    records_df = resolve_revisits(read_archives(archives))
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS digest FROM pages),
records AS (
    SELECT *, nullif(min(page_id) OVER (PARTITION BY payload), page_id) AS refers_to,
        [('0x' || substr(digest, 5 * (i // 4) + 1, 5))::INTEGER >> (15 - 5 * (i % 4)) FOR i IN range(32)] AS digits
    FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string([substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', digit % 32 + 1, 1) FOR digit IN digits], '')
        AS payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM records
"""


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines that align with earlier documents, and report the source of each block."""
    return dedup_lines(load(spark, data_dir, "documents")).drop("row")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, and whether its label was held out."""
    scored_df = score_toxicity(
        load(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "spans",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove word 13-grams that occur in earlier documents, and summarize the result per document."""
    return remove_repeated_words(
        load(spark, data_dir, "documents"), min_words=13
    ).select(
        "doc_id",
        "n_words",
        expr(
            "aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"
        ).alias("n_removed"),
        sha2("kept", 256).alias("kept_sha256"),
    )


SUBSTRING_DEDUP_SQL = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents),
places AS (SELECT doc, doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs),
stretches AS (
    SELECT *, list(word) OVER (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS stretch
    FROM places),
judged AS (
    SELECT doc, place, word, (len(stretch) = 13 AND doc_id > min(doc_id) OVER (PARTITION BY stretch)) IS TRUE AS repeats
    FROM stretches),
covered AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc ORDER BY place ROWS 12 PRECEDING) AS cut FROM judged)
SELECT doc_id, count(place) AS n_words, count(*) FILTER (cut) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT cut), '')) AS kept_sha256
FROM docs LEFT JOIN covered USING (doc) GROUP BY doc, doc_id
"""


def minhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate class, using five-word shingles and a similarity threshold of 0.8."""
    return find_near_duplicate_classes(load(spark, data_dir, "documents")).drop("row")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning the token count and digests of the ids and decoded text."""
    return encode_documents(
        load(spark, data_dir, "documents"), load_vocabulary(), decode=True
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by benchmark 10-grams, and report the matching items."""
    hits_df = find_contamination(
        load(spark, data_dir, "documents"),
        load(spark, data_dir, "benchmark"),
        window=10,
    )
    return hits_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(_join_sorted_distinct(col("item_ids").cast("array<string>")), 256).alias(
            "items_sha256"
        ),
        (col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_HITS_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, is_item, doc_id, item_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id, text FROM documents
        UNION ALL BY NAME SELECT true AS is_item, item_id::VARCHAR AS item_id, text FROM benchmark)),
places AS (SELECT doc, is_item, item_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
stretches AS (
    SELECT *, list(word) OVER (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS stretch
    FROM places),
phrases AS (
    SELECT DISTINCT item_id, word, stretch AS phrase FROM stretches WHERE is_item AND (place = 0 OR len(stretch) = 10)),
beginnings AS (
    SELECT doc, place, stretch[1:width] AS phrase
    FROM stretches JOIN (SELECT DISTINCT word, len(phrase) AS width FROM phrases) USING (word) WHERE NOT is_item),
hits AS (
    SELECT doc, item_id, unnest(range(place, place + len(phrase))) AS hit FROM beginnings JOIN phrases USING (phrase))
SELECT doc_id, coalesce(any_value(len(words)), 0) AS n_words, count(DISTINCT hit) AS n_hit,
    count(DISTINCT hits.item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT hits.item_id, ',' ORDER BY hits.item_id), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc) WHERE NOT is_item GROUP BY doc, doc_id
"""


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document through byte-level BPE, returning the token count and digests of the ids and bytes."""
    docs_df = repartition_small_scan(load(spark, data_dir, "documents"))
    return encode_bytes(
        docs_df, RankTable.load(tokenizer_path(RANK_FILE)), decode=True
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each vector to steps of 1/1024 and return its first eight whitened components.

    Each quantized value x is offset by 100,000 to expose a covariance computed without centering. ``deviation`` is the
    exact sum of (n x - S)^2 over all dimensions, for n vectors with per-dimension sums S, or null on bigint overflow.
    """
    finite_df = load(spark, data_dir, "embeddings").filter(is_finite("embedding"))
    quantized = transform(
        "embedding", lambda x: floor(x.cast("double") * 1024).cast("double") + 100_000
    )
    whitened_df, whitening = whiten(
        finite_df.select("vec_id", quantized.alias("embedding")), n_components=8
    )
    n = lit(whitening.n_vectors).cast("bigint")
    totals = lit(whitening.totals.tolist()).try_cast("array<bigint>")
    diffs = zip_with(
        "embedding",
        totals,
        lambda x, s: try_subtract(try_multiply(x.try_cast("bigint"), n), s),
    )
    deviation = aggregate(
        diffs, expr("0L"), lambda acc, diff: try_add(acc, try_multiply(diff, diff))
    )
    whitened_df = saved(
        whitened_df.select("vec_id", deviation.alias("deviation"), "whitened"),
        "whitened",
    )
    return whitened_df.select(
        "vec_id", "deviation", posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (col("place") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        "whitened",
        get(lit(whitening.explained.tolist()).cast("array<double>"), "place").alias(
            "explained"
        ),
        lit(identity_error(whitened_df, len(whitening.variances))).alias(
            "identity_error"
        ),
    )


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level tokens with its SentencePiece tokens, and score the links by frequency."""
    tokenizers = [
        TokenizerFile.load(tokenizer_path(name)) for name in ALIGNMENT_TOKENIZER_FILES
    ]
    aligned_df = align_tokens(
        repartition_small_scan(load(spark, data_dir, "documents")), *tokenizers
    )
    base_cols = ["doc_id", "n_a", "n_b", "n_groups"]
    digest_expr = "if(n_groups = 0, '', sha2(groups, 256)) as groups_sha256"
    digests_df = groups_as_strings(aligned_df).selectExpr(
        "row_id", *base_cols, digest_expr
    )
    score_cols = [
        zeroifnull(name).alias(name) for name in ("n_links", "n_best", "count_sum")
    ]
    return digests_df.join(score_links(aligned_df), "row_id", "left").select(
        *base_cols, *score_cols, "groups_sha256"
    )


def _join_sorted_distinct(items: Column) -> Column:
    return array_join(sort_array(array_distinct(items)), ",")
