import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from stocktake.llm.crf import WordFeatures, forward_backward
from stocktake.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.llm.corpora import frame, in_order, make_random_text

# Synthetic toxic vocabulary: two fixed words and one stem with many suffixes.
TOXIC_WORDS = ["grobnik", "zarg", *[f"vulp{suffix}" for suffix in range(100, 400)]]


def make_labels_df(spark, labels):
    return spark.createDataFrame(
        [(*label, "x") for label in labels], "doc_id bigint, toxic int, text string"
    )


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    rows = []
    for doc_id in range(900):
        words = make_random_text(rng, rng.randrange(20, 200), 300).split()
        for _ in range(rng.randrange(1, 4) if doc_id % 5 == 0 else 0):
            words.insert(
                rng.randrange(len(words)),
                rng.choice([*TOXIC_WORDS[:2], rng.choice(TOXIC_WORDS)]),
            )
        rows.append((doc_id, " ".join(words)))
    return rows


@pytest.fixture(scope="module")
def model(spark, corpus):
    # The benign words "innocent bystanders" appear only in near-duplicates of a single toxic document.
    near_duplicates = [
        (1000 + i, f"zarg innocent bystanders {i} grobnik") for i in range(4)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(600)] + [
        (doc_id, 1) for doc_id, _ in near_duplicates
    ]
    edge_case_labels = [(None, 1), (1, None), (2, 0), (5000, 1), (2000, 0)]
    docs_df = frame(
        spark, [*corpus, *near_duplicates, corpus[0], (2000, None), (None, "zarg")]
    )
    return train_toxicity(docs_df, make_labels_df(spark, labels + edge_case_labels))


def test_marginals_match_brute_force():
    scores = np.random.default_rng(1).normal(scale=2, size=12)
    doc_indices = np.array([0] * 7 + [2] + [3] * 4)
    tag_sequences = np.array(list(product([0, 1], repeat=12)))
    pairs = (
        tag_sequences
        * np.roll(tag_sequences, 1, axis=1)
        * (doc_indices == np.roll(doc_indices, 1))
    )
    weights = np.exp(tag_sequences @ scores + 1.3 * pairs.sum(axis=1))
    unary_marginals, pairwise_marginals = forward_backward(scores, doc_indices, 1.3)
    assert unary_marginals == pytest.approx(weights @ tag_sequences / weights.sum())
    assert pairwise_marginals == pytest.approx(weights @ pairs / weights.sum())


def brute_force_toxicity(words, model):
    """Return a text's toxicity score and likely toxic words by enumerating every tag sequence."""
    tagger = model.tagger
    weight_by_feature = dict(zip(tagger.features.tolist(), tagger.weights, strict=True))
    features = [
        WordFeatures(pa.array([word.lower().encode()])).features[0].tolist()
        for word in words
    ]
    scores = [
        tagger.bias
        + sum(weight_by_feature.get(feature, 0) for feature in word_features)
        for word_features in features
    ]
    tag_sequences = np.array(list(product([0, 1], repeat=len(words))))
    weights = np.exp(
        tag_sequences @ scores
        + tagger.cohesion * (tag_sequences[:, 1:] * tag_sequences[:, :-1]).sum(axis=1)
    )
    marginals = weights @ tag_sequences / weights.sum()
    max_marginal = marginals.max()
    calibration_features = [
        1,
        max_marginal,
        np.log1p(marginals @ marginals),
        max_marginal * np.log1p(len(words) / 1000),
    ]
    toxic_words = [
        word for word, marginal in zip(words, marginals, strict=True) if marginal > 0.5
    ]
    return 1 / (1 + np.exp(-model.calibration @ calibration_features)), toxic_words


def test_scores_and_spans_match_brute_force(spark, model):
    rng = random.Random(4)
    vocabulary = [
        "Zarg",
        "grobnik",
        "vulp7",
        "vulture",
        "é語",
        *[f"w{i}" for i in range(20)],
    ]
    texts = [
        " ".join(rng.choices(vocabulary, k=rng.randrange(1, 11))) for _ in range(200)
    ]
    actual = sorted(
        score_toxicity(frame(spark, list(enumerate(texts))), model).collect()
    )
    for text, row in zip(texts, actual, strict=True):
        expected_score, expected_words = brute_force_toxicity(text.split(), model)
        assert row.score == pytest.approx(expected_score, abs=1e-9)
        assert [
            word for span in row.spans for word in text[span.start : span.end].split()
        ] == expected_words
    assert 20 < sum(row.score >= 0.7 for row in actual) < 180


def test_accuracy_on_held_out_documents(spark, corpus, model):
    scores = score_toxicity(frame(spark, corpus[600:]), model).collect()
    assert (
        np.mean([(row.score >= 0.7) == (row.doc_id % 5 == 0) for row in scores]) >= 0.98
    )


def test_spans_use_character_offsets_throughout_long_text(spark, model):
    text = f"é語 Grobnik, {make_random_text(random.Random(2), 60_000, 300)} vulp2xy!"
    (row,) = score_toxicity(frame(spark, [(1, text)]), model).collect()
    assert [text[span.start : span.end] for span in row.spans] == ["Grobnik", "vulp2xy"]


def test_drop_toxic_preserves_clean_and_edge_case_rows(spark, model):
    clean_rows = [
        (1, None),
        (2, ""),
        (None, "bystanders"),
        (3, "w3"),
        (3, "w3"),
        (4, make_random_text(random.Random(3), 60_000, 300)),
    ]
    filtered_df = drop_toxic(
        frame(spark, [*clean_rows, (3, "w1 zarg w2"), (None, "grobnik")]), model
    )
    assert in_order(filtered_df.collect()) == in_order(
        frame(spark, clean_rows).collect()
    )


def test_training_and_scoring_handle_empty_input(spark):
    untrained_model = train_toxicity(frame(spark, []), make_labels_df(spark, []))
    assert score_toxicity(frame(spark, []), untrained_model).collect() == []
    assert (
        score_toxicity(frame(spark, [(1, "zarg")]), untrained_model).first().score
        < 0.01
    )
