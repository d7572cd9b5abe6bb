import random
from itertools import pairwise

from pyspark.sql.functions import lit

from stocktake.llm import line_dedup
from stocktake.llm.line_dedup import dedup_lines, drop_repeated_lines, patience_diff
from tests.llm.corpora import frame, in_order


def test_unique_items_anchor_the_alignment():
    assert patience_diff("xaybzc", "abc") == [(1, 0), (3, 1), (5, 2)]
    assert patience_diff("cab", "abc") == [(1, 0), (2, 1)]
    assert patience_diff("---u", "u---") == [(3, 0)]
    assert patience_diff("xaay", "zaaaw") == [(1, 1), (2, 2)]


def test_alignments_are_maximal_common_subsequences():
    rng = random.Random(1)
    for _ in range(300):
        left, right = [
            rng.choices(range(rng.randrange(1, 12)), k=rng.randrange(15))
            for _ in range(2)
        ]
        matches = patience_diff(left, right)
        assert all(left[i] == right[j] for i, j in matches)
        for (i, j), (next_i, next_j) in pairwise(
            [(-1, -1), *matches, (len(left), len(right))]
        ):
            assert i < next_i and j < next_j
            assert not set(left[i + 1 : next_i]) & set(right[j + 1 : next_j])


def test_removes_aligned_blocks_from_later_document(spark):
    long_text = "\n".join(f"line {i}" for i in range(20_000))
    cases = [
        (1, "a\nb\nc\nd\n\nown\nown", "a\nb\nc\nd\n\nown\nown"),
        (2, "new\nb\nc\n\nother\nd", "new\n\nother"),
        (3, "p\nq\nr", "p\nq\nr"),
        (4, "r\np\nq", "r"),
        (5, "r\np\nq", ""),
        (6, None, None),
        (7, "", ""),
        (None, "a\nnameless", "a\nnameless"),
        (8, "nameless\ntie", "nameless\ntie"),
        (8, "tie\na", "tie"),
        (8, "tie\na", "tie"),
        (9, long_text, long_text),
        (10, f"top\n{long_text}\nend", "top\nend"),
    ]
    rows = dedup_lines(frame(spark, [case[:2] for case in cases])).collect()
    assert in_order((row.doc_id, row.row.text, row.text) for row in rows) == in_order(
        cases
    )
    (second_doc,) = [row for row in rows if row.doc_id == 2]
    assert (second_doc.n_removed, list(map(tuple, second_doc.blocks))) == (
        3,
        [(1, 2, 1, 1), (5, 1, 3, 1)],
    )


def test_keeps_frequent_line_only_in_first_document(spark):
    rows = [(i, f"body {i}\nfooter") for i in range(300)] + [
        (300, "footer\n"),
        (301, " "),
        (302, None),
    ]
    docs_df = frame(spark, rows).withColumn("n_chars", lit(-1))
    deduped_df = drop_repeated_lines(docs_df)
    expected = [(0, "body 0\nfooter", -1), (301, " ", -1), (302, None, -1)]
    expected += [(i, f"body {i}", len(f"body {i}")) for i in range(1, 300)]
    assert deduped_df.dtypes == docs_df.dtypes
    assert in_order(
        deduped_df.select("doc_id", "text", "n_chars").collect()
    ) == in_order(expected)


def test_long_document_can_match_a_different_document_per_line(spark):
    n_lines = 10_000
    quoted, collected = [
        [f"{prefix} {i}" for i in range(n_lines)] for prefix in ("quoted", "collected")
    ]
    rows = [
        (-1, "\n".join(quoted)),
        *enumerate(quoted + collected),
        (2 * n_lines, "\n".join(["own", *collected])),
    ]
    text_by_id = dict(
        dedup_lines(frame(spark, rows, clashing=False))
        .select("doc_id", "text")
        .collect()
    )
    assert [text_by_id[doc_id] for doc_id, _ in rows] == [
        "\n".join(quoted),
        *[""] * n_lines,
        *collected,
        "own",
    ]


def test_deduplicates_all_matches_when_source_spans_multiple_tiles(spark):
    rows = [(0, "head\nmenu\nfoot")] + [
        (i, f"head\nbody {i}\nfoot") for i in range(1, 2000)
    ]
    deduped_df = dedup_lines(
        frame(spark, [*rows, (2000, "menu")], clashing=False)
    ).filter("doc_id between 1 and 1999")
    assert in_order(
        deduped_df.select("text", "blocks.source_line").collect()
    ) == in_order((f"body {i}", [0, 2]) for i in range(1, 2000))


def test_removes_frequent_lines_that_do_not_align_with_first_document(spark):
    rows = [(0, "foot\nhead")] + [
        (i, f"head\nbody {i}\nfoot\nfoot") for i in range(1, 150)
    ]
    text_by_id = dict(
        dedup_lines(frame(spark, rows)).select("doc_id", "text").collect()
    )
    assert [text_by_id[i] for i in range(2, 150)] == [
        f"body {i}" for i in range(2, 150)
    ]


def reference_patience_diff(left, right, left_offset=0, right_offset=0):
    """Compute a patience diff recursively, finding the longest increasing anchor subsequence by quadratic search."""
    if not left or not right:
        return []
    if left[0] == right[0]:
        return [
            (left_offset, right_offset),
            *reference_patience_diff(
                left[1:], right[1:], left_offset + 1, right_offset + 1
            ),
        ]
    if left[-1] == right[-1]:
        return [
            *reference_patience_diff(left[:-1], right[:-1], left_offset, right_offset),
            (left_offset + len(left) - 1, right_offset + len(right) - 1),
        ]
    occurrence_pairs = [
        (i, j)
        for i, item in enumerate(left)
        for j, other in enumerate(right)
        if item == other and left[:i].count(item) == right[:j].count(item)
    ]
    anchors = [
        (i, j)
        for i, j in occurrence_pairs
        if left.count(left[i]) == right.count(left[i]) == 1
    ] or occurrence_pairs
    chains = []
    for i, j in anchors:
        chains.insert(
            0,
            [
                *max(
                    (chain for chain in chains if chain[-1][1] < j), key=len, default=[]
                ),
                (i, j),
            ],
        )
    longest = max(chains, key=len, default=[])
    matches = [(left_offset + i, right_offset + j) for i, j in longest]
    for (i, j), (next_i, next_j) in pairwise(
        [(-1, -1), *longest, (len(left), len(right))] if longest else []
    ):
        matches += reference_patience_diff(
            left[i + 1 : next_i],
            right[j + 1 : next_j],
            left_offset + i + 1,
            right_offset + j + 1,
        )
    return sorted(matches)


def test_patience_diff_matches_recursive_reference():
    rng = random.Random(3)
    for _ in range(2000):
        left, right = [
            rng.choices(range(rng.randrange(1, 16)), k=rng.randrange(20))
            for _ in range(2)
        ]
        assert patience_diff(left, right) == reference_patience_diff(left, right)


def test_selects_source_by_rare_lines_then_by_remaining_frequent_lines(spark):
    rows = [(i, f"head\nbody {i}") for i in range(40)]
    rows += [(i, f"body {i}\nfoot") for i in range(40, 80)]
    rows += [
        (80, "head\nrare\nfoot"),
        (81, "head\nrare\nfoot"),
        (82, "other"),
        (83, "other\nfoot"),
    ]
    sources = dict(
        dedup_lines(frame(spark, rows)).select("doc_id", "blocks.source_id").collect()
    )
    assert (sources[80], sources[81], sources[83]) == ([0, 40], [80], [82, 40])


def brute_force_line_dedup(rows, doc_id, text):
    lines, removed = text.split("\n"), set()
    for source in (
        other_text.split("\n") for other_id, other_text in rows if other_id < doc_id
    ):
        shared_positions = [pos for pos, line in enumerate(lines) if line in source]
        matches = reference_patience_diff(
            [lines[pos] for pos in shared_positions],
            [line for line in source if line in lines],
        )
        removed.update(shared_positions[i] for i, _ in matches)
    return "\n".join(line for pos, line in enumerate(lines) if pos not in removed)


def test_dedup_matches_all_pairs_alignment(spark):
    # Only document 20 has the same line order as document 320, and all documents between them are distinct.
    rows = [
        (i, ("a\nb" if i in (20, 320) else "b\na") + f"\ntag {i}") for i in range(321)
    ]
    rows.append((321, "\n".join(f"tag {i}" for i in range(321))))
    rng = random.Random(2)
    rows += [
        (
            rng.randrange(400, 550),
            "\n".join(rng.choices("stuvwxyz", k=rng.randrange(1, 12))),
        )
        for _ in range(250)
    ]
    actual = dedup_lines(frame(spark, rows)).collect()
    assert [row.text for row in actual if row.doc_id == 320] == ["tag 320"]
    assert in_order((row.doc_id, row.row.text, row.text) for row in actual) == in_order(
        (*row, brute_force_line_dedup(rows, *row)) for row in rows
    )


def insert_marker(menu, position, marker="you are here"):
    return "\n".join([*menu[:position], marker, *menu[position:]])


def test_varying_marker_position_aligns_one_pair_per_later_document(spark, monkeypatch):
    pair_counts = []
    original_aligned_blocks = line_dedup._aligned_blocks

    def spy_aligned_blocks(outlines, pairs):
        pair_counts.append(pairs.distinct().count())
        return original_aligned_blocks(outlines, pairs)

    monkeypatch.setattr(line_dedup, "_aligned_blocks", spy_aligned_blocks)
    menu = [f"entry {i}" for i in range(300)]
    rows = [(i, insert_marker(menu, 2 * i)) for i in range(150)]
    text_by_id = dict(
        dedup_lines(frame(spark, rows)).select("doc_id", "text").collect()
    )
    assert text_by_id == dict.fromkeys(range(1, 150), "you are here") | dict(rows[:1])
    assert sum(pair_counts) == 149


def test_varying_marker_position_matches_all_pairs_alignment(spark):
    rng, rows = random.Random(4), []
    for site in range(4):
        menu = [
            f"{site} rule" if rng.random() < site / 5 else f"{site} entry {i}"
            for i in range(60)
        ]
        menus = [menu] * 35 + [
            menu[:-1],
            menu[3:],
            rng.sample(menu, 30),
            [*menu, f"{site} here"],
        ]
        rows += [
            (
                rng.randrange(150),
                insert_marker(variant, rng.randrange(61), f"{site} here"),
            )
            for variant in menus
        ]
    actual = dedup_lines(frame(spark, rows)).collect()
    assert in_order((row.doc_id, row.row.text, row.text) for row in actual) == in_order(
        (*row, brute_force_line_dedup(rows, *row)) for row in rows
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(frame(spark, [])).collect() == []
