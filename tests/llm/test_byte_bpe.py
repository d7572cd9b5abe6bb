import hashlib
import random

import pyarrow as pa
import pytest
import tiktoken

from stocktake.llm import byte_bpe, queries
from stocktake.llm.byte_bpe import (
    RankCodec,
    RankTable,
    decode_bytes,
    encode_bytes,
    merge_bytes,
)
from stocktake.llm.memo import ID_LIST_TYPE, TokenIdCache
from stocktake.llm.perfect_hash import PerfectHash
from tests.llm.corpora import frame, in_order, make_random_text
from tests.llm.test_bpe import TEXTS


@pytest.fixture(scope="module")
def table(tokenizer_dir):
    return RankTable.load(tokenizer_dir / queries.RANK_FILE)


def make_tiktoken_encoding(rank_table):
    return tiktoken.Encoding(
        "test",
        pat_str=rank_table.pattern,
        mergeable_ranks=rank_table.ranks,
        special_tokens={},
    )


@pytest.mark.parametrize("n_keys", [1, 2, 3, 17, 5000])
def test_perfect_hash_is_minimal_and_detects_unknown_keys(n_keys):
    keys = pa.array([b"k" * (i % 90) + str(i).encode() for i in range(n_keys)])
    hash_table = PerfectHash.build(keys)
    assert sorted(hash_table.find(keys)) == list(range(n_keys))
    assert hash_table.keys.take(hash_table.find(keys)) == keys
    assert set(hash_table.find(pa.array([b"", b"stranger", b"0\0"]))) == {-1}


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(pa.array([b"a", b"a"]))


def test_cache_respects_size_limit_and_retains_frequent_entries():
    cache_misses = []

    def encode(strings):
        cache_misses.extend(strings.to_pylist())
        return pa.array([list(string) for string in strings.to_pylist()], ID_LIST_TYPE)

    cache = TokenIdCache(encode, max_bytes=2000)
    for batch_index in range(50):
        strings = [b"often", *[f"{batch_index}-{i}".encode() for i in range(20)]]
        assert cache(pa.array(strings)).to_pylist() == [
            list(string) for string in strings
        ]
        assert cache.n_bytes <= 2000
    assert cache_misses.count(b"often") == 1


def test_merges_lowest_rank_first_and_breaks_ties_leftmost():
    ranks = {b"a": 0, b"b": 1, b"c": 2, b"bc": 3, b"ab": 4, b"aa": 5}
    assert merge_bytes(b"abc", ranks.get) == [0, 3]
    assert merge_bytes(b"aaa", ranks.get) == [5, 0]


def test_merges_only_out_of_vocabulary_pre_tokens(table, monkeypatch):
    merged = []
    monkeypatch.setattr(
        byte_bpe,
        "merge_bytes",
        lambda piece, ranks: merged.append(piece) or merge_bytes(piece, ranks),
    )
    RankCodec(table).encode(["the zqxj and the zqxj"])
    assert merged == [b" zqxj"]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken(tokenizer_dir, name):
    rng = random.Random(1)
    rank_table = RankTable.load(tokenizer_dir / name)
    characters = [chr(code) for code in range(0x32000) if not 0xD800 <= code < 0xE000]
    alphabets = ["ab", "aeinst", "lo ", "!.'s1 \n", characters[:0x300], characters]
    texts = TEXTS + [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randrange(60)))
        for _ in range(3000)
    ]
    texts.append("'s".join(characters))
    assert RankCodec(rank_table).encode(texts).to_pylist() == make_tiktoken_encoding(
        rank_table
    ).encode_ordinary_batch(texts)


def test_document_encoding_matches_tiktoken_and_round_trips(spark, table):
    rows = [
        *enumerate(TEXTS),
        (None, "no id"),
        (50, None),
        (50, "twice"),
        (50, "twice"),
    ]
    rows += [(51, make_random_text(random.Random(2), 30_000)), (52, "xy" * 100_000)]
    encoding = make_tiktoken_encoding(table)
    expected = [
        (doc_id, encoding.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert in_order(
        encode_bytes(frame(spark, rows).coalesce(2), table, decode=True).collect()
    ) == in_order(expected)


def test_decode_skips_unknown_ids_and_preserves_invalid_utf8(spark, table):
    hello_ids, emoji_ids = RankCodec(table).encode(["Hello, wörld", "🙂"]).to_pylist()
    rows = [
        (1, hello_ids),
        (2, None),
        (3, [None, -5, 10**12, *hello_ids]),
        (4, emoji_ids[:1]),
    ]
    decoded = dict(
        decode_bytes(
            spark.createDataFrame(rows, "doc_id int, ids array<bigint>"), table
        ).collect()
    )
    assert decoded == {
        1: "Hello, wörld".encode(),
        2: b"",
        3: "Hello, wörld".encode(),
        4: b"\xf0\x9f",
    }


def test_handles_empty_input_and_null_text(spark, table):
    assert decode_bytes(encode_bytes(frame(spark, []), table), table).collect() == []
    assert in_order(
        encode_bytes(frame(spark, [(1, None)]), table, decode=True).collect()
    ) == [(1, [], b"")]


def test_rejects_rank_file_with_missing_byte_tokens(tmp_path):
    (tmp_path / "short.tiktoken").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="every single byte"):
        RankTable.load(tmp_path / "short.tiktoken")


def test_round_trip_query_hashes_match_tiktoken_on_sample_data(spark, data_root, table):
    data_dir = str(data_root / "sf0.001")
    encoding = make_tiktoken_encoding(table)
    expected = []
    for doc_id, text in (
        queries.load(spark, data_dir, "documents").select("doc_id", "text").collect()
    ):
        ids = encoding.encode_ordinary(text or "")
        hash_inputs = (" ".join(map(str, ids)).encode(), encoding.decode_bytes(ids))
        expected.append(
            (
                doc_id,
                len(ids),
                *[hashlib.sha256(data).hexdigest() for data in hash_inputs],
            )
        )
    assert in_order(queries.byte_bpe_round_trip(spark, data_dir).collect()) == in_order(
        expected
    )
