import json
import random

import pytest
from tokenizers import Tokenizer

from stocktake.llm.bpe import BpeEncoder, Vocabulary, decode_documents, encode_documents
from tests.llm.corpora import frame, in_order, make_random_text

# Synthetic texts that cover tokenizer edge cases.
TEXTS = [
    "",
    " \t\n",
    "It's 2024, and they'LL say: don't!!!  (really?)\r\n",
    "İstanbul ΟΔΟΣ Straße ǅ ﬁn ½ ² e\u0301 Å",
    "a\x1cb\x85c\xa0d\u2028e\u200bf\x00g\ufeff",
    "語語語 한국어 🙂👍🏽 ٣٤",
    "one<|endoftext|>two <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endof",
    "a" * 20_001,
    "ab" * 999 + "=" * 77,
    "".join(map(chr, range(0x20, 0x300))),
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request, tokenizer_dir):
    return tokenizer_dir / request.param


def test_token_ids_match_tokenizers_library(path):
    rng = random.Random(1)
    alphabets = [
        "ab",
        "aeinst",
        "lo ",
        "!.'s1 \n",
        [chr(code) for code in range(0x300) if not 0x1C <= code <= 0x1F],
    ]
    texts = TEXTS + [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randrange(60)))
        for _ in range(3000)
    ]
    expected = [
        encoding.ids
        for encoding in Tokenizer.from_file(str(path)).encode_batch(
            texts, add_special_tokens=False
        )
    ]
    assert BpeEncoder(Vocabulary.load(path)).encode(texts).to_pylist() == expected


def test_document_round_trip_matches_tokenizers_library(spark, path):
    rows = [
        *enumerate(TEXTS),
        (None, "no id"),
        (50, None),
        (50, "twice"),
        (50, "twice"),
    ]
    rows.append((51, make_random_text(random.Random(2), 30_000)))
    reference_tokenizer = Tokenizer.from_file(str(path))
    expected = []
    for doc_id, text in rows:
        ids = reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        expected.append(
            (doc_id, ids, reference_tokenizer.decode(ids, skip_special_tokens=False))
        )
    encoded_df = encode_documents(
        frame(spark, rows).coalesce(2), Vocabulary.load(path), decode=True
    )
    assert in_order(encoded_df.collect()) == in_order(expected)


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark, tokenizer_dir):
    vocabulary = Vocabulary.load(tokenizer_dir / "byte_bpe_50k.json")
    hello_ids, emoji_ids = (
        BpeEncoder(vocabulary).encode(["Hello, wörld", "🙂"]).to_pylist()
    )
    rows = [
        (1, hello_ids),
        (2, None),
        (3, [None, -5, 10**6, *hello_ids]),
        (4, emoji_ids[:1]),
    ]
    decoded_df = decode_documents(
        spark.createDataFrame(rows, "doc_id int, ids array<bigint>"), vocabulary
    )
    assert in_order(decoded_df.collect()) == [
        (1, "Hello, wörld"),
        (2, ""),
        (3, "Hello, wörld"),
        (4, "\ufffd"),
    ]
    assert (
        decode_documents(
            encode_documents(frame(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )


def test_rejects_unsupported_tokenizer_config(tokenizer_dir, tmp_path):
    config = json.loads((tokenizer_dir / "word_bpe_49k.json").read_text())
    (tmp_path / "other.json").write_text(
        json.dumps(config | {"pre_tokenizer": {"type": "Whitespace"}})
    )
    with pytest.raises(ValueError, match="not supported"):
        Vocabulary.load(tmp_path / "other.json")
