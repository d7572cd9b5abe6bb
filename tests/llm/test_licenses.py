import random
import re
from collections import Counter
from math import ceil, log1p

import pytest

from stocktake.llm.license_templates import LICENSE_NAMES, NOTICE_TEMPLATES, TEMPLATES
from stocktake.llm.licenses import RARE_WORDS_PER_TEMPLATE, scan_licenses
from tests.llm.corpora import frame, in_order, find_python_operators

# License notices modified for testing, mapped to their expected labels.
CASES = {
    "Nothing to see here.": [],
    "(c) someone -- mit_LICENSE": ["mit"],
    "Kommen Sie mit, license plate in hand": ["mit"],
    "mit einer license": [],
    "MİT LICENSE": [],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "// SPDX-License-Identifier: MPL-2.0": ["mpl"],
    "Redistribution and use of this library in source and binary forms, with or without any modification, "
    "are permitted provided that the following conditions are met": ["bsd"],
    "Redistribution and use in source and binary forms, with or without modification, "
    "are not permitted provided that the following conditions are met": [],
    "source and binary forms " + "far " * 50 + "are permitted provided": [],
    "word " * 50_000 + "the Apache License and the MIT License": ["apache", "mit"],
}


def test_labels_require_aligned_words_and_all_key_phrases(spark, written_plans):
    texts = [
        *CASES,
        *[f"Some preface. {notice.text} And more." for notice in NOTICE_TEMPLATES],
    ]
    result_df = scan_licenses(frame(spark, list(enumerate(texts))))
    rows = sorted(result_df.collect())
    assert [
        [match.label for match in row.licenses] for row in rows[: len(CASES)]
    ] == list(CASES.values())
    assert [row.score for row in rows[:2]] == [0, 0.5]
    for notice, row in zip(NOTICE_TEMPLATES, rows[len(CASES) :], strict=True):
        assert (notice.label, pytest.approx(1), 2) in map(tuple, row.licenses)
    assert not find_python_operators(
        [*written_plans, result_df._jdf.queryExecution().executedPlan().toString()]
    )


def test_finds_all_license_name_occurrences(spark):
    rng = random.Random(1)
    fragments = [
        "mit",
        "MIT",
        "license",
        "License.",
        "apache",
        "general public",
        "public",
        "é",
        "\n",
    ]
    rows = [(i, " ".join(rng.choices(fragments, k=i))) for i in range(60)]
    rows += [
        (70, None),
        (None, "mit license"),
        (71, "mit license"),
        (71, "mit license"),
        (71, "an apache license"),
    ]
    expected = []
    for doc_id, text in rows:
        words = re.findall(r"\w+", (text or "").lower())
        occurrences = [
            (pos, name)
            for pos in range(len(words))
            for name in LICENSE_NAMES
            if " ".join(words[pos:]).startswith(name)
        ]
        expected.append(
            (
                doc_id,
                len(words),
                occurrences,
                sorted({LICENSE_NAMES[name] for _, name in occurrences}),
            )
        )
    actual = [
        (
            doc_id,
            n_words,
            [(pos, name) for pos, name in phrases if name in LICENSE_NAMES],
            [match.label for match in matches],
        )
        for doc_id, n_words, phrases, matches, _ in scan_licenses(
            frame(spark, rows)
        ).collect()
    ]
    assert in_order(actual) == in_order(expected)


def plain_words(text):
    return re.findall("[a-z0-9]+", text.lower())


def find_phrase_positions(phrase, words):
    return [
        pos for pos in range(len(words)) if words[pos : pos + len(phrase)] == phrase
    ]


def brute_force_template_score(template, words, doc_freq, min_coverage=0.6, slop=8):
    """Return the template's best score over all alignments anchored on a rare word or a key phrase."""
    template_words = plain_words(template.text)
    positions_by_rarity = sorted(
        range(len(template_words)),
        key=lambda pos: (doc_freq[template_words[pos]], -len(template_words[pos]), pos),
    )
    rare_positions = positions_by_rarity[
        : min(ceil(len(template_words) / 2), RARE_WORDS_PER_TEMPLATE)
    ]
    idf_weights = {
        pos: log1p(len(TEMPLATES) / doc_freq[template_words[pos]])
        for pos in rare_positions
    }
    phrases, anchors = [], list(rare_positions)
    for phrase in map(plain_words, template.key_phrases):
        offsets = {
            pos: phrase_start
            for phrase_start in find_phrase_positions(phrase, template_words)
            for pos in range(phrase_start, phrase_start + len(phrase))
        }
        anchors.append(min(offsets, key=positions_by_rarity.index))
        phrases.append((phrase, offsets[anchors[-1]]))

    def occurs_near(phrase, expected_pos):
        return any(
            abs(pos - expected_pos) <= slop
            for pos in find_phrase_positions(phrase, words)
        )

    coverages = [
        sum(
            weight
            for pos, weight in idf_weights.items()
            if occurs_near([template_words[pos]], start + pos)
        )
        / sum(idf_weights.values())
        for start in {
            doc_pos - pos
            for pos in anchors
            for doc_pos in find_phrase_positions([template_words[pos]], words)
        }
        if all(occurs_near(phrase, start + offset) for phrase, offset in phrases)
    ]
    best_coverage = round(max(coverages, default=0), 6)
    return best_coverage * template.relevance if best_coverage >= min_coverage else 0


def test_labels_and_scores_match_brute_force(spark):
    # Generate noisy notices by randomly dropping words and inserting filler words.
    rng, texts = random.Random(2), []
    for _ in range(300):
        words = plain_words(
            f"{rng.choice(TEMPLATES).text} {rng.choice(NOTICE_TEMPLATES).text}"
        )
        gaps = rng.choices([0, 1, 5, 12], [60, 3, 2, 1], k=len(words))
        padded_words = [
            "and " * gap + word for gap, word in zip(gaps, words, strict=True)
        ]
        texts.append(" ".join(word for word in padded_words if rng.random() > 0.07))
    doc_freq = Counter(
        word for template in TEMPLATES for word in set(plain_words(template.text))
    )
    actual = sorted(scan_licenses(frame(spark, list(enumerate(texts)))).collect())
    for text, row in zip(texts, actual, strict=True):
        scores = sorted(
            (
                brute_force_template_score(template, text.split(), doc_freq),
                template.label,
            )
            for template in TEMPLATES
        )
        expected = {label: score for score, label in scores if score}
        assert {match.label: match.score for match in row.licenses} == pytest.approx(
            expected, abs=2e-6
        )
    assert any(0.6 < row.score < 0.99 for row in actual) and any(
        row.score == 0 for row in actual
    )


def test_handles_long_document_with_license_name_on_every_line(spark):
    (row,) = scan_licenses(
        frame(spark, [(1, "package: MIT License\n" * 40_000)])
    ).collect()
    assert list(map(tuple, row.phrases)) == [
        (start, "mit license") for start in range(1, 120_000, 3)
    ]
    assert [(match.label, match.start) for match in row.licenses] == [("mit", 1)]


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(frame(spark, [])).collect() == []
