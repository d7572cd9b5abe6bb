"""Find benchmark passages in training documents using a positional inverted index.

This module uses only built-in DataFrame functions, so no Python runs on the executors. Candidate and match rows hold
only a few words, and a phrase is joined to its items once per document, however often it occurs. This avoids a join
explosion when a prompt shared by thousands of items repeats throughout a long document.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    broadcast,
    col,
    collect_list,
    collect_set,
    element_at,
    exists,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from stocktake.cluster.skew import join_lookup, join_salted
from stocktake.functions.basics import bind_once, div, once, empty_array_if_null
from stocktake.llm.corpus import fold_case, standardize_documents, saved, split_words

# Row limit for broadcasting narrow tables (a few numbers per row). Larger tables use a shuffle join.
MAX_BROADCAST_ROWS = 2_000_000

# Number of words between the starts of the document excerpts used to verify candidates.
_EXCERPT_STRIDE = 32


class PositionalIndex:
    """The ``(term, holder, position)`` postings of every word in a corpus, checkpointed for reuse across searches.

    Each input partition becomes one segment sorted by term, so building needs no shuffle and frequent words are
    spread across all segments. ``term`` is a word hash and ``holder`` a document hash; a collision can only add
    a false-positive candidate.
    """

    def __init__(self, docs: DataFrame):
        words = _held(docs).select(
            "holder", posexplode(split_words("text")).alias("position", "word")
        )
        postings = words.select(
            F.hash(fold_case("word")).alias("term"), "holder", "position"
        )
        self.postings = saved(postings.sortWithinPartitions("term"), "postings")

    def candidates(self, phrases: DataFrame, slop: int, n_lists: int) -> DataFrame:
        """Return each ``holder``, ``phrase`` and ``start`` at which the phrase's ``n_lists`` rarest terms align.

        Phrases with the same rarest terms at the same relative offsets share one posting list intersection.
        """
        probes = saved(self._probes(phrases, n_lists), "probes")
        postings = saved(
            self._lists_of(probes.select(explode("probe.term").alias("term"))),
            "rare-postings",
        )
        can_broadcast = probes.count() <= MAX_BROADCAST_ROWS

        def hash_prefix(depth: int) -> Column:
            return xxhash64(F.slice("probe", 1, depth))

        def join_on_path(rows: DataFrame, lookup: DataFrame) -> DataFrame:
            if can_broadcast:
                return rows.join(broadcast(lookup), "path")
            return join_salted(
                rows, lookup, "path", rows.groupBy("path").count(), "holder"
            )

        hits = postings.select(
            "holder", "position", xxhash64(array(struct("term", lit(0)))).alias("path")
        )
        for depth in range(1, n_lists):
            transitions = probes.select(
                hash_prefix(depth), hash_prefix(depth + 1), col("probe")[depth]
            ).toDF("path", "onward", "next")
            next_position = _explode_positions_around(
                expr("position + next.gap"), 2 * slop
            ).alias("place")
            expected = join_on_path(hits, transitions.distinct()).select(
                "holder", "position", "onward", "next.term", next_position
            )
            matched = expected.join(
                postings.withColumnRenamed("position", "place"),
                ["holder", "place", "term"],
                "left_semi",
            )
            hits = matched.selectExpr("holder", "position", "onward as path").distinct()
        phrase_hits = join_on_path(
            hits, probes.select(hash_prefix(n_lists).alias("path"), "phrase", "offset")
        )
        return phrase_hits.select(
            "holder",
            "phrase",
            _explode_positions_around(expr("position - offset"), slop).alias("start"),
        ).distinct()

    def _lists_of(self, terms: DataFrame) -> DataFrame:
        return _filter_by_keys(self.postings, terms, "term", "left_semi")

    def _probes(self, phrases: DataFrame, n_lists: int) -> DataFrame:
        """Return the ``offset`` of each phrase's rarest term and a ``probe`` of (term, gap) pairs, rarest first.

        Gaps are relative to the rarest term. Phrases with fewer than ``n_lists`` terms are padded with the probe's
        last term, and phrases containing a term absent from the corpus are dropped.
        """
        term_hashes = transform("words", lambda word: F.hash(word))
        terms = phrases.select(
            "phrase", posexplode(term_hashes).alias("offset", "term")
        )
        term_counts = join_lookup(
            terms, self._lists_of(terms).groupBy("term").count(), ["term"], "left"
        )
        sorted_terms = sort_array(collect_list(struct("count", "offset", "term")))
        rarest = col("terms")[0]
        probe_terms = [
            element_at("terms", least(size("terms"), lit(rank + 1)))
            for rank in range(n_lists)
        ]
        probe = [
            struct(
                entry.term.alias("term"), (entry.offset - rarest.offset).alias("gap")
            )
            for entry in probe_terms
        ]
        ranked = (
            term_counts.groupBy("phrase")
            .agg(sorted_terms.alias("terms"))
            .filter(rarest["count"].isNotNull())
        )
        return ranked.select(
            "phrase", rarest.offset.alias("offset"), array(*probe).alias("probe")
        )


def extract_benchmark_phrases(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each ``item_id`` with its distinct n-grams (``words``) of size ``window``; shorter items stay whole."""
    if window < 1:
        raise ValueError("window must be positive")
    items = benchmark.select(
        "item_id", once(transform(split_words("text"), fold_case)).alias("words")
    )
    window_start = explode(
        sequence(lit(1), greatest(size("words") - window + 1, lit(1)))
    )
    windows = items.filter("size(words) > 0").select("*", window_start.alias("first"))
    return windows.select(
        "item_id", F.slice("words", "first", window).alias("words")
    ).distinct()


def find_matches(
    docs: DataFrame,
    phrases: DataFrame,
    slop: int = 0,
    n_lists: int = 2,
    index: PositionalIndex | None = None,
) -> DataFrame:
    """Find all occurrences in ``docs`` (doc_id, text) of the phrases from :func:`extract_benchmark_phrases`.

    The posting lists of each phrase's ``n_lists`` rarest terms are intersected, and the candidates are verified word
    by word, so ``n_lists`` affects the cost but never the result. Verification reads only documents that have a
    candidate. Pass an existing ``index`` of ``docs`` to reuse it.

    Returns a checkpointed DataFrame of ``doc`` (doc_id, variant), ``start``, ``words`` and ``exact``. A phrase also
    matches, inexactly, at a start where each of its words is within ``slop`` of its expected position.
    """
    if slop < 0 or n_lists < 1:
        raise ValueError("n_lists must be positive, and slop must not be negative")
    distinct_phrases = phrases.select("words").distinct()
    phrases_with_ids = saved(
        distinct_phrases.withColumn("phrase", monotonically_increasing_id()), "phrases"
    )
    (max_phrase_length,) = phrases_with_ids.agg(
        zeroifnull(F.max(size("words")))
    ).first()
    excerpt_start = (
        div(greatest(col("start") - slop, lit(0)), _EXCERPT_STRIDE).cast("int")
        * _EXCERPT_STRIDE
    )
    candidates = (index or PositionalIndex(docs)).candidates(
        phrases_with_ids, slop, n_lists
    )
    candidates = saved(candidates.withColumn("origin", excerpt_start), "candidates")
    excerpts = _extract_excerpts(
        docs, candidates, _EXCERPT_STRIDE + max_phrase_length + 2 * slop
    )
    with_excerpts = join_lookup(
        join_lookup(candidates, phrases_with_ids, ["phrase"]),
        excerpts,
        ["holder", "origin"],
    )
    matches = with_excerpts.filter(_words_match_within_slop(slop)).select(
        "doc", "start", "words", _words_match_within_slop(0).alias("exact")
    )
    return saved(matches, "matches")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    slop: int = 0,
    n_lists: int = 2,
    index: PositionalIndex | None = None,
) -> DataFrame:
    """Search ``docs`` (doc_id, text) for every n-gram in ``benchmark`` (item_id, text) using :func:`find_matches`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased. Returns one row
    per input row (none for empty input):

    - ``doc_id``, ``n_words``, and ``row`` with all input columns;
    - ``matches``, the sorted, distinct (start, n_words, exact) structs;
    - ``n_hit``, the number of words covered by exact matches, and ``item_ids``, the items of those matches.

    Null or empty text has no words in either input, and an empty benchmark matches nothing. Long texts are searched
    in full; output row size grows with the sum of the word and item counts, never their product. Ids do not affect
    matching: rows with a null or duplicate ``doc_id`` are searched normally, and an item with a null id counts toward
    ``n_hit`` but is omitted from ``item_ids``.
    """
    phrases = saved(extract_benchmark_phrases(benchmark, window), "item-phrases")
    matches = find_matches(docs, phrases, slop, n_lists, index)
    spans = matches.select(
        "doc", struct("start", size("words").alias("n_words"), "exact").alias("place")
    )
    exact_matches = matches.filter("exact").select("doc", "words").distinct()
    items = join_salted(
        exact_matches, phrases, "words", exact_matches.groupBy("words").count(), "doc"
    ).select("doc", "item_id")
    per_doc = spans.unionByName(items, allowMissingColumns=True).groupBy("doc")
    summaries = per_doc.agg(
        *[
            sort_array(collect_set(name)).alias(f"{name}s")
            for name in ("place", "item_id")
        ]
    )

    # Most documents have no match, so handle them separately to avoid shuffling their text.
    rows = standardize_documents(docs).select(
        "doc", size(split_words("text")).cast("bigint").alias("n_words"), "row"
    )
    matched_docs = join_lookup(
        _filter_by_keys(rows, matches, "doc", "left_semi"), summaries, ["doc"]
    )
    return matched_docs.unionByName(
        _filter_by_keys(rows, matches, "doc", "left_anti"), allowMissingColumns=True
    ).select(
        "doc.doc_id",
        "n_words",
        empty_array_if_null("places").alias("matches"),
        _count_covered_words(
            F.filter(empty_array_if_null("places"), lambda span: span.exact)
        ).alias("n_hit"),
        empty_array_if_null("item_ids").alias("item_ids"),
        "row",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, in which :func:`find_contamination` would find no match."""
    matches = find_matches(docs, extract_benchmark_phrases(benchmark, window))
    return _filter_by_keys(
        standardize_documents(docs), matches, "doc", "left_anti"
    ).select("row.*")


def _held(docs: DataFrame) -> DataFrame:
    return standardize_documents(docs).select(
        "doc", xxhash64("doc").alias("holder"), "text"
    )


def _filter_by_keys(
    rows: DataFrame, lookup: DataFrame, key: str, how: str
) -> DataFrame:
    """Semi- or anti-join ``rows`` to the distinct keys of ``lookup``, broadcasting if possible to avoid a shuffle."""
    keys = lookup.select(key).distinct()
    if keys.count() <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(keys), key, how)
    return join_lookup(rows, keys, [key], how)


def _explode_positions_around(center: Column, radius: int) -> Column:
    return explode(sequence(center - radius, center + radius)) if radius else center


def _extract_excerpts(
    docs: DataFrame, candidates: DataFrame, n_words: int
) -> DataFrame:
    """Extract an ``excerpt`` of ``n_words`` words for each distinct (``holder``, ``origin``) in the candidates."""

    def slice_excerpts(words: Column) -> Column:
        def build_excerpt(start: Column) -> Column:
            lowercased = transform(F.slice(words, start + 1, n_words), fold_case)
            return struct(start.alias("origin"), lowercased.alias("excerpt"))

        return transform("origins", build_excerpt)

    excerpt_starts = candidates.groupBy("holder").agg(
        collect_set("origin").alias("origins")
    )
    candidate_docs = join_lookup(
        _filter_by_keys(_held(docs), candidates, "holder", "left_semi"),
        excerpt_starts,
        ["holder"],
    )
    return candidate_docs.select(
        "doc", "holder", inline(bind_once(split_words("text"), slice_excerpts))
    ).distinct()


def _words_match_within_slop(slop: int) -> Column:
    """Check that each of a candidate's ``words`` occurs in ``excerpt`` within ``slop`` of its expected position."""

    def is_within_slop(word: Column, offset: Column) -> Column:
        position = col("start") - col("origin") + offset
        return exists(
            sequence(position - slop, position + slop),
            lambda i: get("excerpt", i).eqNullSafe(word),
        )

    return array_min(transform("words", is_within_slop))


def _count_covered_words(spans: Column) -> Column:
    """Count the words in the union of ``spans``, which must be sorted by start position."""

    def make_state(total: Column, end: Column) -> Column:
        return struct(total.cast("bigint").alias("total"), end.alias("end"))

    def merge_span(acc: Column, span: Column) -> Column:
        end = greatest(acc.end, span.start + span.n_words)
        return make_state(acc.total + end - greatest(acc.end, span.start), end)

    return aggregate(spans, make_state(lit(0), lit(0)), merge_span).total
