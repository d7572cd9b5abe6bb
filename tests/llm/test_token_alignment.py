import hashlib
import json
import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stocktake.llm import queries, token_alignment
from stocktake.llm.byte_bpe import RankTable
from stocktake.llm.spelling import TokenizerFile
from stocktake.llm.token_alignment import (
    align_tokens,
    count_document_links,
    groups_as_arrays,
    pack_tokens,
    count_token_pairs,
    find_shared_boundaries,
    groups_as_strings,
)
from tests.llm.corpora import frame, in_order, make_random_text
from tests.llm.test_bpe import TEXTS


@pytest.fixture(scope="module")
def files(tokenizer_dir):
    return [
        TokenizerFile.load(tokenizer_dir / name)
        for name in queries.ALIGNMENT_TOKENIZER_FILES
    ]


def make_reference_aligner(tokenizer_dir, a_path=None):
    """Return a function that computes alignment groups by encoding the full text with both tokenizer libraries."""
    tokenizer_a = Tokenizer.from_file(
        str(a_path or tokenizer_dir / queries.ALIGNMENT_TOKENIZER_FILES[0])
    )
    tokenizer_a.encode_special_tokens = True
    tokenizer_b = SentencePieceProcessor(
        model_file=str(tokenizer_dir / queries.ALIGNMENT_TOKENIZER_FILES[1])
    )
    a_bytes_by_id = {
        rank: token
        for token, rank in RankTable.load(
            tokenizer_dir / queries.RANK_FILE
        ).ranks.items()
    }

    def get_b_bytes(token_id):
        piece = tokenizer_b.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def align_text(text):
        ids = [
            tokenizer_a.encode(f" {text}", add_special_tokens=False).ids,
            tokenizer_b.encode(text or ""),
        ]
        token_bytes = [
            list(map(a_bytes_by_id.get, ids[0])),
            list(map(get_b_bytes, ids[1])),
        ]
        if not text or any(
            b"".join(tokens) != f" {text}".encode() for tokens in token_bytes
        ):
            return []
        end_offsets = [list(accumulate(map(len, tokens))) for tokens in token_bytes]
        boundaries = sorted(set(end_offsets[0]) & set(end_offsets[1]))
        groups = [([], []) for _ in boundaries]
        for side in (0, 1):
            for token_id, group_index in zip(
                ids[side], np.searchsorted(boundaries, end_offsets[side]), strict=True
            ):
                groups[group_index][side].append(token_id)
        return groups

    return align_text


def format_groups(groups):
    return ";".join(
        "|".join(",".join(map(str, side)) for side in group) for group in groups
    )


def brute_force_alignment(rows, align_text):
    aligned = []
    doc_counts = Counter()
    max_doc_counts = defaultdict(int)
    for doc_id, text in rows:
        groups, links = align_text(text), Counter()
        for a_ids, b_ids in groups:
            links.update(
                {
                    (a, b): m * n
                    for a, m in Counter(a_ids).items()
                    for b, n in Counter(b_ids).items()
                }
            )
        aligned.append((doc_id, groups, links))
        doc_counts.update(links.keys())
    for (a, _), count in doc_counts.items():
        max_doc_counts[a] = max(max_doc_counts[a], count)
    for doc_id, groups, links in aligned:
        yield (
            doc_id,
            *[sum(len(group[side]) for group in groups) for side in (0, 1)],
            len(groups),
            links.total(),
            sum(
                n
                for pair, n in links.items()
                if doc_counts[pair] == max_doc_counts[pair[0]]
            ),
            sum(n * doc_counts[pair] for pair, n in links.items()),
            (
                hashlib.sha256(format_groups(groups).encode()).hexdigest()
                if groups
                else ""
            ),
        )


def make_edge_case_rows():
    """Build synthetic rows covering whitespace, byte fallback, long runs, nulls and duplicates."""
    rng = random.Random(3)
    alphabets = [
        "ab ",
        " \n\ta",
        " é\xa0\x85 語à",
        "!.'s1 ",
        [chr(code) for code in range(0x250)],
    ]
    texts = TEXTS + [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randrange(40)))
        for _ in range(1500)
    ]
    texts += [
        " ",
        "a ",
        "a  ",
        "the ▁mark",
        "<s> and </s> <unk> <0x41>",
        "=" * 30_001,
        make_random_text(rng, 30_000),
    ]
    return [
        *enumerate(texts),
        (None, "no id"),
        (-1, None),
        (-2, "twice"),
        (-2, "twice"),
    ]


@pytest.mark.parametrize("density", [0.0, 0.02, 0.5, 1.0])
def test_shared_boundaries_match_offset_intersection(density):
    rng = np.random.default_rng(1)
    for size in (0, 1, 2, 3, 10, 5000):
        a, b = [
            np.unique([0, *np.flatnonzero(rng.random(size) < density), size])
            for _ in range(2)
        ]
        a_indices, b_indices = find_shared_boundaries(a, b)
        assert (
            a[a_indices].tolist()
            == b[b_indices].tolist()
            == np.intersect1d(a, b).tolist()
        )


def test_long_interval_without_shared_boundary_is_one_group():
    even = np.arange(0, 10**6 + 1, 2)
    odd = np.array([0, *range(1, 10**6, 2), 10**6])
    assert [indices.tolist() for indices in find_shared_boundaries(even, odd)] == [
        [0, len(even) - 1],
        [0, len(odd) - 1],
    ]


@pytest.mark.parametrize("max_broadcast", [10**6, 0])
def test_query_matches_brute_force(
    spark, tokenizer_dir, tmp_path, monkeypatch, max_broadcast
):
    monkeypatch.setattr(token_alignment, "MAX_BROADCAST_PAIRS", max_broadcast)
    rows = make_edge_case_rows()
    pq.write_table(frame(spark, rows).toArrow(), tmp_path / "documents.parquet")
    actual = queries.tokenizer_alignment(spark, str(tmp_path)).collect()
    assert in_order(actual) == in_order(
        brute_force_alignment(rows, make_reference_aligner(tokenizer_dir))
    )


def test_encodes_full_text_when_tokens_can_cross_word_boundaries(
    spark, tokenizer_dir, files, tmp_path
):
    config = json.loads(files[0].content)
    config["pre_tokenizer"]["use_regex"] = False
    (tmp_path / "unsplit.json").write_text(json.dumps(config))
    rows = make_edge_case_rows()[-200:]
    align_text = make_reference_aligner(tokenizer_dir, tmp_path / "unsplit.json")
    aligned_df = align_tokens(
        frame(spark, rows).coalesce(1),
        TokenizerFile.load(tmp_path / "unsplit.json"),
        files[1],
    )
    actual = dict(groups_as_strings(aligned_df).select("doc_id", "groups").collect())
    assert actual == {doc_id: format_groups(align_text(text)) for doc_id, text in rows}


def test_counts_links_in_large_group_without_materializing_them(spark):
    tokens = [7] * 200_000 + [8] + [~5] * 300_000 + [7, ~5, ~6]
    packed_rows = [
        pack_tokens(np.array(row, np.int32)) for row in (tokens, [7, ~6], [])
    ]
    aligned_df = spark.createDataFrame(
        [row | {"row_id": row_id} for row_id, row in enumerate(packed_rows, start=1)]
    )
    assert in_order(groups_as_arrays(aligned_df).drop("a_ids").collect()) == [
        (1, [200_001, 1], [5] * 300_001 + [6], [300_000, 2]),
        (2, [1], [6], [1]),
        (3, [], [], []),
    ]
    expected_links = [
        (1, 7, 5, 60_000_000_001),
        (1, 7, 6, 1),
        (1, 8, 5, 300_000),
        (2, 7, 6, 1),
    ]
    assert in_order(count_document_links(aligned_df).collect()) == expected_links
    assert in_order(count_token_pairs(aligned_df).collect()) == [
        (7, 5, 1, False),
        (7, 6, 2, True),
        (8, 5, 1, True),
    ]


def test_handles_empty_input_and_invalid_utf8(spark, files):
    assert groups_as_strings(align_tokens(frame(spark, []), *files)).collect() == []
    invalid_utf8_df = spark.range(1).selectExpr(
        "id as doc_id", "cast(unhex('61ff') as string) as text"
    )
    assert in_order(
        groups_as_strings(align_tokens(invalid_utf8_df, *files))
        .drop("row_id")
        .collect()
    ) == [(0, 0, 0, 0, "")]


def test_rejects_non_byte_level_tokenizer(tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        TokenizerFile.load(tokenizer_dir / queries.TOKENIZER_FILE)
