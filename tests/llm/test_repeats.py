import random
from collections import defaultdict
from itertools import groupby

import numpy as np
import pytest

from stocktake.llm.arrays import mix64
from stocktake.llm.bundles import PartitionLayout
from stocktake.llm.recompression import fingerprint_interiors, fingerprint_windows
from stocktake.llm.substring_dedup import remove_repeated_words, find_repeated_symbols
from stocktake.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import (
    frame,
    in_order,
    make_overlapping_documents,
    make_random_text,
)

LAYOUTS = [PartitionLayout(), PartitionLayout(bundle_bytes=20_000, crowd=5)]


def brute_force_dedup(rows, tokenize, width):
    """Yield the document ID, token count, removed spans and retained tokens for each row."""

    def extract_windows(text):
        tokens = tokenize((text or "").encode())
        return tokens, [
            tuple(tokens[start : start + width])
            for start in range(len(tokens) - width + 1)
        ]

    first_doc_by_window = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for window in extract_windows(text)[1]:
            first_doc_by_window.setdefault(window, doc_id)
    for doc_id, text in rows:
        tokens, windows = extract_windows(text)
        removed = [False] * len(tokens)
        for start, window in enumerate(windows):
            if doc_id is not None and first_doc_by_window[window] < doc_id:
                removed[start : start + width] = [True] * width
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(tokens)), removed.__getitem__)
            if is_removed
        ]
        retained = [
            token
            for token, is_removed in zip(tokens, removed, strict=True)
            if not is_removed
        ]
        yield doc_id, len(tokens), [(run[0], run[-1] + 1) for run in runs], retained


def results(rows):
    return in_order(
        (doc_id, size, list(map(tuple, spans)), retained)
        for doc_id, size, spans, retained in rows.collect()
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_repeated_bytes_match_brute_force(spark, layout):
    rows = make_overlapping_documents(1)
    expected = [
        (*row, bytes(retained)) for *row, retained in brute_force_dedup(rows, bytes, 50)
    ]
    assert results(
        remove_repeated_bytes(frame(spark, rows), 50, 2**20, layout)
    ) == in_order(expected)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_repeated_words_match_brute_force(spark, layout):
    rows = make_overlapping_documents(2)
    expected = [
        (*row, b" ".join(retained).decode())
        for *row, retained in brute_force_dedup(rows, bytes.split, 13)
    ]
    assert results(remove_repeated_words(frame(spark, rows), 13, layout)) == in_order(
        expected
    )


def test_matches_require_min_length_and_do_not_cross_documents(spark):
    rows = [
        (1, "abcdefgh"),
        (2, "ijklmnop"),
        (3, "xbcdefgy"),
        (4, "efghijkl"),
        (5, "ijklm"),
    ]
    # Use a join result as input, since that is common in practice.
    docs_df = frame(spark, rows).join(spark.range(9).toDF("doc_id"), "doc_id")
    actual = remove_repeated_bytes(docs_df, 6).select("doc_id", "kept").collect()
    assert in_order(actual) == [
        (1, b"abcdefgh"),
        (2, b"ijklmnop"),
        (3, b"xy"),
        (4, b"efghijkl"),
        (5, b"ijklm"),
    ]


def get_final_plan(rows):
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_single_word_windows(spark):
    deduped_df = remove_repeated_words(
        frame(spark, [(1, "a b"), (2, "c b a d"), (3, "d")]), 1
    )
    assert results(deduped_df) == [
        (1, 2, [], "a b"),
        (2, 4, [(1, 3)], "c d"),
        (3, 1, [(0, 1)], ""),
    ]
    assert (
        get_final_plan(deduped_df).count("Scan ExistingRDD"),
        get_final_plan(deduped_df).count("Scan parquet"),
    ) == (1, 1)


def test_byte_dedup_reuses_a_single_shuffle_of_the_input(spark):
    deduped_df = remove_repeated_bytes(
        frame(spark, [(1, "abcdefg"), (2, "xbcdefg")]), 6
    )
    assert results(deduped_df) == [(1, 7, [], b"abcdefg"), (2, 7, [(1, 7)], b"x")]
    assert get_final_plan(deduped_df).count("Scan ") == 1


def test_later_rounds_match_longer_spans_with_higher_level_symbols(spark):
    rng = random.Random(3)
    passage = make_random_text(rng, 20_000)
    texts = [
        f"{make_random_text(rng, 7)} {passage}",
        f"{make_random_text(rng, 100)} {passage} {make_random_text(rng, 50)}",
        make_random_text(rng, 500),
    ]
    rows = [(i, 0, i, text.encode()) for i, text in enumerate(texts)]
    segments_df = spark.createDataFrame(
        rows, "bundle int, first bigint, doc_id bigint, text binary"
    )
    spans_by_round = [
        spans_df.collect() for spans_df in find_repeated_symbols(segments_df, 13)
    ]
    assert all(
        span.bundle == 1 and 100 <= span.start < span.end <= 20_100
        for spans in spans_by_round
        for span in spans
    )
    max_lengths = [
        max(span.end - span.start for span in spans) for spans in spans_by_round[:3]
    ]
    assert max_lengths[0] < 100 < max_lengths[1] < 3000 < max_lengths[2]


@pytest.mark.parametrize("operator", [remove_repeated_bytes, remove_repeated_words])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(frame(spark, [])).collect() == []


def test_equal_windows_have_equal_interior_fingerprints_in_any_context():
    words = random.Random(4).choices(range(2), k=60_000)
    fingerprints = fingerprint_interiors(
        mix64(np.array(words, np.uint64) + 1), np.arange(len(words) - 12), 13
    )
    fingerprints_by_window = defaultdict(set)
    for start, fingerprint in enumerate(fingerprints.tolist()):
        fingerprints_by_window[tuple(words[start : start + 13])].add(fingerprint)
    assert len(fingerprints_by_window) < len(fingerprints) / 5
    assert all(len(distinct) == 1 for distinct in fingerprints_by_window.values())


@pytest.mark.parametrize(("n_words", "width"), [(2, 13), (3, 8), (40, 2), (5, 1)])
def test_window_fingerprints_are_equal_iff_words_are_equal(n_words, width):
    words = random.Random(5).choices(range(n_words), k=40_000)
    starts = np.arange(len(words) - width + 1)
    fingerprints = fingerprint_windows(
        mix64(np.array(words, np.uint64) + 1), starts, width
    ).tolist()
    windows = [tuple(words[start : start + width]) for start in starts]
    assert (
        len(set(fingerprints))
        == len(set(windows))
        == len(set(zip(fingerprints, windows, strict=True)))
        < len(words) / 4
    )
