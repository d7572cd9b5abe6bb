import random
import re

import pytest

from stocktake.llm import decontamination
from stocktake.llm.decontamination import (
    extract_benchmark_phrases,
    drop_contaminated,
    find_contamination,
    find_matches,
)
from tests.llm.corpora import (
    replace_random_words,
    frame,
    in_order,
    make_random_text,
    find_python_operators,
)


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(rows, items):
    ngram_index = {}
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + 10]), set()).add(item_id)
    for doc_id, text in rows:
        words = tokenize_words(text)
        hit_positions = set()
        matched_item_ids = set()
        for size in {len(ngram) for ngram in ngram_index}:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    hit_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids
        yield doc_id, len(words), len(hit_positions), sorted(matched_item_ids - {None})


def benchmark(spark, items):
    return spark.createDataFrame(
        [(*item, "x") for item in items], "item_id bigint, text string, words string"
    )


@pytest.mark.parametrize(("n_lists", "max_broadcast"), [(1, 10**6), (2, 10**6), (3, 0)])
def test_hits_match_brute_force(
    spark, monkeypatch, written_plans, n_lists, max_broadcast
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_ROWS", max_broadcast)
    rng = random.Random(1)
    texts = [make_random_text(rng, 25, vocabulary=6) for _ in range(6)]
    items = [
        *enumerate(texts),
        (10, texts[0]),
        (11, "Two Words"),
        (12, "É1"),
        (13, None),
        (14, "?!"),
        (15, "la " * 12),
    ]
    items += [(None, "nameless item"), (11, "Two Words")]
    rows = [
        (
            n,
            f"{make_random_text(rng, 9, 6)} {replace_random_words(rng, rng.choice(texts), n % 4)}, {make_random_text(rng, 9, 6)}",
        )
        for n in range(40)
    ]
    rows += [
        (50, None),
        (51, ""),
        (None, "TWO-words"),
        (52, "É1"),
        (53, "a NAMELESS item"),
        (54, "la " * 300),
    ]
    rows += [
        (55, f"{make_random_text(rng, 30_000)} {texts[1]}"),
        (56, "two"),
        (56, "words"),
        rows[0],
        (57, texts[2].upper()),
    ]
    result_df = find_contamination(
        frame(spark, rows), benchmark(spark, items), n_lists=n_lists
    )
    hits = result_df.select("doc_id", "n_words", "n_hit", "item_ids").collect()
    assert in_order(hits) == in_order(brute_force_contamination(rows, items))
    assert not find_python_operators(
        [*written_plans, result_df._jdf.queryExecution().executedPlan().toString()]
    )


def test_slop_matches_shifted_words(spark):
    rows = [
        (1, "so red green blue pink"),
        (2, "red green and blue pink"),
        (3, "red green and then so on blue pink"),
    ]
    results = find_contamination(
        frame(spark, rows), benchmark(spark, [(7, "red green blue pink")]), slop=1
    ).collect()
    matches = {
        row.doc_id: (row.n_hit, [(match.start, match.exact) for match in row.matches])
        for row in results
    }
    assert matches == {
        1: (4, [(0, False), (1, True), (2, False)]),
        2: (0, [(0, False), (1, False)]),
        3: (0, []),
    }


def brute_force_proximity_matches(rows, phrases, slop):
    def matches_at(words, phrase, start, max_distance):
        positioned_words = enumerate(phrase, start)
        return all(
            word in words[max(pos - max_distance, 0) : max(pos + max_distance + 1, 0)]
            for pos, word in positioned_words
        )

    for doc_id, text in rows:
        words = text.split()
        for phrase in phrases:
            for start in range(-slop, len(words) + slop):
                if matches_at(words, phrase, start, slop):
                    yield doc_id, start, list(phrase), matches_at(
                        words, phrase, start, 0
                    )


@pytest.mark.parametrize(("slop", "n_lists"), [(1, 3), (2, 2)])
def test_proximity_matches_equal_brute_force(spark, slop, n_lists):
    rng = random.Random(slop)
    rows = [
        (doc_id, " ".join(rng.choices("abcdefg", k=rng.randrange(100))))
        for doc_id in range(15)
    ]
    phrases = {tuple(rng.choices("abcdefgh", k=rng.randrange(1, 7))) for _ in range(25)}
    benchmark_df = benchmark(
        spark, [(item_id, " ".join(phrase)) for item_id, phrase in enumerate(phrases)]
    )
    matches_df = find_matches(
        frame(spark, rows), extract_benchmark_phrases(benchmark_df, 10), slop, n_lists
    )
    matches = matches_df.select("doc.doc_id", "start", "words", "exact").collect()
    assert in_order(matches) == in_order(
        brute_force_proximity_matches(rows, phrases, slop)
    )


def test_handles_long_document_repeating_prompt_shared_by_many_items(spark):
    prompt = "read the following question and choose the single best answer"
    benchmark_df = benchmark(
        spark, [(item_id, f"{prompt} q{item_id} now") for item_id in range(5000)]
    )
    result_df = find_contamination(
        frame(spark, [(1, f"{prompt} " * 5000), (2, "clean")]), benchmark_df
    )
    assert in_order(
        result_df.selectExpr("doc_id", "n_hit", "size(item_ids)").collect()
    ) == [(1, 50_000, 5000), (2, 0, 0)]


def test_handles_empty_inputs(spark):
    docs_df = frame(spark, [(1, "some words"), (None, None)])
    assert in_order(
        drop_contaminated(docs_df, benchmark(spark, [])).collect()
    ) == in_order(docs_df.collect())
    assert (
        drop_contaminated(
            frame(spark, []), benchmark(spark, [(1, "some words")])
        ).collect()
        == []
    )
    assert find_contamination(frame(spark, []), benchmark(spark, [])).collect() == []
