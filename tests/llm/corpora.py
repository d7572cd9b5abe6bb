"""Builders and helpers for small test corpora. All text is synthetic."""

import random

# Column names that collide with those the operators use internally.
COLLIDING_COLUMN_NAMES = [
    "row",
    "doc",
    "score",
    "spans",
    "node",
    "root",
    "bundle",
    "kept",
    "words",
    "ids",
    "blocks",
    "a.b",
]


def frame(spark, rows, clashing=True):
    """Create a documents DataFrame from (doc_id, text) pairs, with extra columns that must not affect results."""
    extra_columns = COLLIDING_COLUMN_NAMES if clashing else []
    schema = ", ".join(
        [
            "doc_id bigint",
            "text string",
            *[f"`{name}` string" for name in extra_columns],
        ]
    )
    return spark.createDataFrame([(*row, *extra_columns) for row in rows], schema)


def make_random_text(rng, n_words, vocabulary=5000):
    """Generate a text of random words, some with non-ASCII characters."""
    return " ".join(
        f"{rng.choice(['w', 'Wo', 'é', '語'])}{rng.randrange(vocabulary)}"
        for _ in range(n_words)
    )


def replace_random_words(rng, text, n_edits):
    """Return the text with ``n_edits`` random word replacements applied."""
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_overlapping_documents(seed):
    """Generate (doc_id, text) rows for deduplication tests.

    Includes exact and near duplicates, a passage shared by a third of the rows, repetitive runs,
    a very long text, and edge cases such as nulls and duplicate IDs.
    """
    rng = random.Random(seed)
    passage = make_random_text(rng, 30)
    originals = [make_random_text(rng, 80) for _ in range(8)]
    long_text = make_random_text(rng, 40_000)
    texts = (
        originals
        + originals[:3]
        + [replace_random_words(rng, rng.choice(originals), 3) for _ in range(25)]
    )
    texts += [
        f"{make_random_text(rng, rng.randrange(20))} {passage}\n{make_random_text(rng, rng.randrange(20))}"
        for _ in range(30)
    ]
    texts += [
        passage.replace(" ", " \t\n"),
        long_text,
        f"{long_text[5000:30_000]} and more",
    ]
    texts += [
        "a" * 300,
        "b" + "a" * 70,
        "na " * 40,
        "na " * 13 + "hey",
        "ab cd " * 30,
        "cd ab " * 9,
        "short",
        "short",
    ]
    rng.shuffle(texts)
    rows = [(3 * i - 20, text) for i, text in enumerate(texts)]
    edge_case_text = make_random_text(rng, 40)
    edge_case_rows = [
        (900, None),
        (901, ""),
        (902, " \n"),
        (None, originals[0]),
        (None, None),
        (None, edge_case_text),
    ]
    return (
        rows
        + edge_case_rows
        + [(903, edge_case_text)] * 7
        + [(903, f"{edge_case_text} again"), (904, f"{edge_case_text} again"), rows[0]]
    )


def in_order(rows):
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)


def find_python_operators(plans):
    """Return the operator keywords in the plan strings that indicate Python running on executors."""
    return [
        name
        for name in ("Python", "Pandas", "InArrow")
        if any(name in plan for plan in plans)
    ]
