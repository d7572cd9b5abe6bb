"""Detect licences in documents using a positional inverted index of the templates' rare words.

Uses only built-in DataFrame functions, so no Python runs on the executors.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    explode_outer,
    expr,
    from_json,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    length,
    lit,
    log1p,
    max_by,
    posexplode,
    posexplode_outer,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from stocktake.cluster.skew import join_lookup
from stocktake.functions.basics import bind_once, empty_array_if_null
from stocktake.llm.corpus import fold_case, standardize_documents, saved, split_words
from stocktake.llm.license_templates import TEMPLATES, LicenseTemplate

# Each template is indexed by the rarer half of its words, up to this limit.
RARE_WORDS_PER_TEMPLATE = 12

# Limit on the total size of the serialized templates, because the index is broadcast.
MAX_TEMPLATE_CHARS = 32 * 1024**2

_TEMPLATE_SCHEMA = "array<struct<label: string, text: string, key_phrases: array<string>, relevance: double>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.6,
    max_drift: int = 8,
) -> DataFrame:
    """Match every document in ``docs`` (doc_id, text) against the licence ``templates``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Each indexed word
    in a document votes for the position where its template would start, weighted by its inverse document
    frequency (IDF) across the templates. A template matches where the votes within ``max_drift`` words cover at
    least ``min_coverage`` of its weight and all its key phrases appear verbatim. Texts are never shuffled.

    Returns one row per input row: ``doc_id``; ``n_words``; ``phrases`` of (start, phrase), every key phrase
    occurrence with its 0-based word position; ``licenses`` of (label, score, start), the best match per label;
    and ``score``, the highest match score or 0.

    A null or empty text has no words. Rows with a null or duplicate ``doc_id`` are scanned normally, ties go to
    the earliest position, and other columns are ignored. Very long texts are not split, so a document's words
    and votes are held in a single row. Empty input returns no rows.
    """
    catalog = _build_template_catalog(docs.sparkSession, templates)
    doc_votes = saved(
        _collect_template_votes(docs, _build_inverted_index(catalog)), "license-votes"
    )
    # Skip documents with no key phrase, since they cannot match any template.
    votes = doc_votes.filter("exists(votes, vote -> vote.phrase is not null)").select(
        "doc", inline("votes")
    )
    licenses = _match_templates(votes, catalog, min_coverage, max_drift)
    phrase_matches = transform(
        F.filter("votes", lambda vote: vote.phrase.isNotNull()),
        lambda vote: struct(
            (vote.start + vote.offset).cast("bigint").alias("start"),
            vote.phrase.alias("phrase"),
        ),
    )
    doc_results = doc_votes.join(licenses, "doc", "left").select(
        "doc",
        "n_words",
        _sorted_distinct(phrase_matches).alias("phrases"),
        empty_array_if_null("licenses").alias("licenses"),
        coalesce(array_max("licenses.score"), lit(0.0)).alias("score"),
    )
    return join_lookup(
        standardize_documents(docs).select("doc_id", "doc"), doc_results, ["doc"]
    ).drop("doc")


def _sorted_distinct(items: Column) -> Column:
    """Sort and deduplicate an array, avoiding the all-pairs comparison that ``array_distinct`` does on structs."""

    def drop_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items, lambda item, i: ~item.eqNullSafe(get(sorted_items, i - 1))
        )

    return bind_once(sort_array(items), drop_adjacent_duplicates)


def _split_lowercase_words(text: Column) -> Column:
    return transform(split_words(text), fold_case)


def _build_template_catalog(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    templates_json = json.dumps([template._asdict() for template in templates])
    if len(templates_json) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"The templates take more than {MAX_TEMPLATE_CHARS} characters; scan for them in turns"
        )
    rows = spark.range(1, numPartitions=1).select(
        posexplode(from_json(lit(templates_json), _TEMPLATE_SCHEMA))
    )
    return rows.select(
        col("pos").alias("template"),
        "col.label",
        "col.relevance",
        _split_lowercase_words(col("col.text")).alias("words"),
        array_distinct(transform("col.key_phrases", _split_lowercase_words)).alias(
            "key_phrases"
        ),
    )


def _build_inverted_index(catalog: DataFrame) -> DataFrame:
    """Map rare words to postings: their weighted template positions and the key phrases they are the rarest word of."""
    words = catalog.withColumn("n_templates", lit(catalog.count())).select(
        "*", posexplode("words").alias("place", "word")
    )
    template_frequency = size(collect_set("template").over(Window.partitionBy("word")))
    words = words.withColumn("idf", log1p(col("n_templates") / template_frequency))

    def rank_by_rarity(*keys: str) -> Column:
        return row_number().over(
            Window.partitionBy(*keys).orderBy(desc("idf"), -length("word"), "place")
        )

    rare_words = words.withColumn("rarity", rank_by_rarity("template"))
    rare_words = rare_words.filter(
        col("rarity") <= least(ceil(size("words") / 2), lit(RARE_WORDS_PER_TEMPLATE))
    )
    weight = col("idf") / F.sum("idf").over(Window.partitionBy("template"))
    word_postings = rare_words.select(
        "word",
        "template",
        "place",
        col("place").alias("offset"),
        weight.alias("weight"),
    )
    phrase_postings = (
        words.withColumn("phrase", explode("key_phrases"))
        .withColumn(
            "offset",
            explode(expr("sequence(greatest(place - size(phrase) + 1, 0), place)")),
        )
        .filter("slice(words, offset + 1, size(phrase)) = phrase")
        .withColumn("rarity", rank_by_rarity("template", "phrase"))
        .filter("rarity = 1")
        .select(
            "word", "template", "place", "offset", lit(0.0).alias("weight"), "phrase"
        )
    )
    postings = word_postings.unionByName(phrase_postings, allowMissingColumns=True)
    return postings.groupBy("word").agg(
        collect_list(struct(*postings.columns[1:])).alias("postings")
    )


def _collect_template_votes(docs: DataFrame, index: DataFrame) -> DataFrame:
    """Return one row per document with its words' votes. A vote includes its key phrase only on an exact match."""
    tokenized = standardize_documents(docs).select(
        "doc", split_words("text").alias("words")
    )
    words = tokenized.select("*", posexplode_outer("words").alias("position", "word"))
    hits = (
        words.withColumn("word", fold_case("word"))
        .join(broadcast(index), "word", "left")
        .filter("postings is not null or coalesce(position, 0) = 0")
        .select("doc", "words", "position", explode_outer("postings").alias("posting"))
        .withColumn("start", expr("position - posting.place"))
    )
    # Avoiding lambdas keeps this in one whole-stage codegen loop, where the words array is shared, not copied per vote.
    phrase_start = expr("start + posting.offset")
    doc_phrase = fold_case(
        array_join(F.slice("words", phrase_start + 1, size("posting.phrase")), " ")
    )
    key_phrase = array_join("posting.phrase", " ")
    matched_phrase = when(phrase_start >= 0, when(key_phrase == doc_phrase, key_phrase))
    vote = struct(
        "posting.template",
        "start",
        "posting.offset",
        "posting.weight",
        matched_phrase.alias("phrase"),
    )
    n_words = size("words").cast("bigint")
    votes = hits.select(
        "doc", n_words.alias("n_words"), when(isnotnull("posting"), vote).alias("vote")
    )
    return votes.groupBy("doc", "n_words").agg(collect_set("vote").alias("votes"))


def _match_templates(
    votes: DataFrame, catalog: DataFrame, min_coverage: float, max_drift: int
) -> DataFrame:
    start_window = Window.partitionBy("doc", "template").orderBy("start")
    drift_window = start_window.rangeBetween(-max_drift, max_drift)
    weights = sort_array(collect_set(struct("offset", "weight")).over(drift_window))[
        "weight"
    ]
    candidates = votes.select(
        "doc",
        "template",
        "start",
        weights.alias("weights"),
        F.round(F.sum("weight").over(start_window.rangeBetween(0, 0)), 6).alias(
            "support"
        ),
        size(collect_set("phrase").over(drift_window)).alias("n_phrases"),
    )
    coverage = F.round(
        aggregate("weights", lit(0.0), lambda total, weight: total + weight), 6
    )
    matches = (
        candidates.join(broadcast(catalog), "template")
        .filter((coverage >= min_coverage) & (col("n_phrases") == size("key_phrases")))
        .withColumns(
            {
                "score": coverage * col("relevance"),
                "start": greatest("start", lit(0)).cast("bigint"),
            }
        )
    )
    best_match = max_by(
        struct("label", "score", "start"), struct("score", "support", -col("start"))
    )
    best_per_label = matches.groupBy("doc", "label").agg(best_match.alias("best"))
    return best_per_label.groupBy("doc").agg(
        sort_array(collect_list("best")).alias("licenses")
    )
