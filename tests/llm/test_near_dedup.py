import random
from collections import Counter
from itertools import combinations
from math import log

import pyarrow as pa
import pytest

from stocktake.llm.near_dedup import (
    MinHashOptions,
    drop_near_duplicates,
    find_near_duplicate_classes,
)
from stocktake.llm.probminhash import (
    ShingleBagBatch,
    probability_jaccard,
    similarity_upper_bounds,
)
from tests.llm.corpora import replace_random_words, frame, in_order, make_random_text


def weights(text):
    words = (text or "").encode().lower().split()
    counts = Counter(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    )
    return {shingle: 1 + log(count) for shingle, count in counts.items()}


def similarity(x, y):
    pairs = Counter(
        (x.get(shingle, 0), y.get(shingle, 0)) for shingle in x.keys() | y.keys()
    )
    return sum(
        n / sum(m * max(u / a, v / b) for (u, v), m in pairs.items())
        for (a, b), n in pairs.items()
        if a and b
    )


def test_signatures_estimate_exact_weighted_similarity():
    rng = random.Random(1)
    base = make_random_text(rng, 60)
    phrase = make_random_text(rng, 7)
    texts = [
        base,
        replace_random_words(rng, base, 2),
        f"{base} {f'{phrase} ' * 90}",
        f"{phrase} {base}",
        "two words",
        "Two words",
    ]
    batch = ShingleBagBatch(pa.array([text.encode() for text in texts]), 5)
    signatures = batch.signatures(4000)
    bags = batch.each()
    for i, j in combinations(range(len(texts)), 2):
        expected = similarity(weights(texts[i]), weights(texts[j]))
        assert probability_jaccard(bags[i], bags[j]) == pytest.approx(expected)
        assert similarity_upper_bounds(bags)[i, j] >= expected - 1e-12
        assert (signatures[i] == signatures[j]).mean() == pytest.approx(
            expected, abs=0.03
        )


@pytest.mark.parametrize("options", [MinHashOptions(), MinHashOptions(block_texts=4)])
def test_classes_match_brute_force(spark, options):
    rng = random.Random(2)
    texts = [make_random_text(rng, 120) for _ in range(10)]
    for _ in range(70):
        texts.append(
            replace_random_words(
                rng,
                rng.choice([texts[0], texts[0], *texts[-3:], texts[1]]),
                rng.randrange(5),
            )
        )
    rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts, strict=True))
    bags, classes = {doc_id: weights(text) for doc_id, text in rows}, {
        doc_id: {doc_id} for doc_id, _ in rows
    }
    for a, b in combinations(bags, 2):
        if similarity(bags[a], bags[b]) >= 0.8:
            classes |= dict.fromkeys(merged := classes[a] | classes[b], merged)
    expected = [
        (doc_id, min(group), len(group), doc_id == min(group))
        for doc_id, group in classes.items()
    ]
    assert in_order(
        find_near_duplicate_classes(frame(spark, rows), options).drop("row").collect()
    ) == in_order(expected)


def test_keeps_one_row_per_class(spark):
    long_text = make_random_text(random.Random(3), 60_000)
    expected = [
        (1, "a b c d e f g h"),
        (3, None),
        (4, ""),
        (5, ""),
        (6, "tiny"),
        (6, "other"),
        (None, "x"),
    ]
    expected.append((8, long_text))
    duplicates = [
        (2, "a b c d e f g h i"),
        (7, " TINY\n"),
        (6, "tiny"),
        (None, "tiny"),
        (None, "x"),
        (9, long_text[500:]),
    ]
    deduped_df = drop_near_duplicates(frame(spark, expected + duplicates))
    assert in_order(deduped_df.collect()) == in_order(frame(spark, expected).collect())


def test_merges_duplicates_across_blocks_and_keeps_documents_below_threshold(spark):
    rng = random.Random(4)
    original = make_random_text(rng, 200)
    duplicates = [(i, f"{original} copy{i}") for i in range(400)]
    below_threshold = [
        (i, f"{original} {make_random_text(rng, 60)}") for i in range(400, 420)
    ]
    actual = (
        drop_near_duplicates(frame(spark, duplicates + below_threshold))
        .select("doc_id")
        .collect()
    )
    assert sorted(row.doc_id for row in actual) == [0, *range(400, 420)]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(frame(spark, [])).collect() == []
