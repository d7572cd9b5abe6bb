import os
import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from stocktake.llm import induced_sort
from stocktake.llm.arrays import window_ranks
from stocktake.llm.induced_sort import sort_suffixes
from stocktake.llm.spill import PriorityQueue, SpillSpace
from stocktake.llm.suffix_dedup import QUEUE_BYTES


def fibonacci_word(length):
    previous, word = b"b", b"a"
    while len(word) < length:
        previous, word = word, word + previous
    return word


def assert_sorted(text, depth, spill_space):
    blocks = np.array_split(np.frombuffer(text, np.uint8), 3)
    pairs = [
        pair
        for block in sort_suffixes(blocks, depth, spill_space)
        for pair in zip(*block, strict=True)
    ]
    prefixes = [text[position : position + depth] for position, _ in pairs]
    assert sorted(position for position, _ in pairs) == list(range(len(text)))
    assert prefixes == sorted(prefixes, reverse=True)
    assert [lcp for _, lcp in pairs] == [
        len(os.path.commonprefix(pair)) for pair in pairwise([b"", *prefixes])
    ]


@pytest.mark.parametrize("memory_bytes", [2048, 2**24])
@pytest.mark.parametrize(
    "text",
    [
        b"",
        b"a",
        b"mississippi",
        b"a" * 70,
        b"ab" * 60,
        bytes(range(256)),
        b"\0\xff\0\0\xff" * 20,
        fibonacci_word(900),
    ],
    ids=len,
)
def test_suffix_order_and_lcp_match_naive_sort(tmp_path, text, memory_bytes):
    with SpillSpace(str(tmp_path), memory_bytes) as spill_space:
        assert_sorted(text, 50, spill_space)


def test_sorts_random_texts_at_varying_depths(tmp_path):
    rng = random.Random(1)
    for _ in range(25):
        text = bytes(rng.choices(range(rng.choice([2, 3, 200])), k=rng.randrange(150)))
        with SpillSpace(str(tmp_path), rng.choice([8192, 2**20])) as spill_space:
            assert_sorted(
                text * rng.choice([1, 2]), rng.choice([1, 2, 7, 400]), spill_space
            )


def test_sorts_long_runs_of_bytes_and_substrings_across_blocks(tmp_path):
    rng = random.Random(4)
    for _ in range(12):
        text = b"".join(
            rng.choice([b"a", b"b", b"c", b"ab", b"acb"]) * rng.randrange(1, 80)
            for _ in range(12)
        )
        with SpillSpace(str(tmp_path), rng.choice([8192, 32_768])) as spill_space:
            assert_sorted(text, 3000, spill_space)


def test_spills_when_over_memory_limit_and_cleans_up_files(tmp_path):
    segment = bytes(random.Random(2).choices(b"abc ", k=9_000))
    with SpillSpace(str(tmp_path), 65_536) as spill_space:
        assert_sorted(segment + b"x" + segment, 50, spill_space)
    assert spill_space.n_files > 20
    assert not list(tmp_path.iterdir())


def test_small_shard_recurses_and_spills_with_default_memory_limit(
    tmp_path, monkeypatch
):
    depths = []
    monkeypatch.setattr(
        induced_sort,
        "window_ranks",
        lambda *args: depths.append(args[1]) or window_ranks(*args),
    )
    segment = np.random.default_rng(5).integers(97, 105, 1_000_000, dtype=np.uint8)
    text = np.concatenate([segment, segment[:700_000]])
    with SpillSpace(str(tmp_path), QUEUE_BYTES) as spill_space:
        positions, lcp = map(
            np.concatenate, zip(*sort_suffixes([text], 50, spill_space), strict=True)
        )
    rank_diffs = np.diff(window_ranks(text, 50)[positions])
    assert (rank_diffs <= 0).all() and np.array_equal(rank_diffs == 0, lcp[1:] == 50)
    # The sort depth roughly halves at each recursion level: 50, 26, 14, 8, 5.
    assert depths == [5] and spill_space.n_files


def test_priority_queue_preserves_order_across_pushes_pops_and_spill_merges(tmp_path):
    keys = np.random.default_rng(3).permutation(6000)
    with SpillSpace(str(tmp_path), 256) as spill_space:
        queue, pending_keys = PriorityQueue(spill_space, 16), set()
        for block in np.array_split(keys, 150):
            queue.push(pa.record_batch({"key": block}))
            pending_keys |= set(block.tolist())
            assert queue.peek()["key"][0].as_py() == min(pending_keys)
            queue.drop(1)
            pending_keys.remove(min(pending_keys))
        assert [
            key for block in queue.drain() for key in block["key"].to_pylist()
        ] == sorted(pending_keys)
