"""Byte-level byte-pair encoding (BPE) with a rank table: a two-tier encoder and a decoder.

A regex splits each text into pre-tokens. The first tier looks them up in a minimal perfect hash of the vocabulary.
The second tier converts each miss into a linked list of bytes and merges adjacent pairs using a min-heap ordered by
rank, so even a million-byte pre-token is encoded in O(n log n) time.
"""

import base64
from collections.abc import Callable, Iterator
from functools import partial
from heapq import heapify, heappop, heappush
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from stocktake.llm.arrays import split_batches_by_size, lists, counts_to_offsets
from stocktake.llm.corpus import standardize_documents
from stocktake.llm.memo import ID_LIST_TYPE, TokenIdCache
from stocktake.llm.perfect_hash import PerfectHash
from stocktake.llm.pretokenizer import BYTE_LEVEL_PATTERN, Pretokenizer


class RankTable(NamedTuple):
    """A byte-level vocabulary: each token's rank, which is also its id, and the pre-tokenization regex."""

    ranks: dict[bytes, int]
    pattern: str = BYTE_LEVEL_PATTERN

    @classmethod
    def load(cls, path: str | Path, pattern: str = BYTE_LEVEL_PATTERN) -> "RankTable":
        """Load a tiktoken rank file, which has one base64-encoded token and its rank per line."""
        entries = [
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        ]
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        if len(set(ranks.values())) < len(entries) or any(
            bytes([byte]) not in ranks for byte in range(256)
        ):
            raise ValueError(
                f"{path} must have every single byte, and no token or rank twice"
            )
        return cls(ranks, pattern)


class RankCodec:
    """Encodes text to token ids and decodes token ids to bytes using a rank table."""

    def __init__(self, table: RankTable):
        self._whole_tokens = PerfectHash.build(pa.array(list(table.ranks), pa.binary()))
        slot_ids = np.array(
            [table.ranks[token] for token in self._whole_tokens.keys.to_pylist()],
            np.int32,
        )
        self._slot_ids = lists(slot_ids, np.arange(len(slot_ids) + 1))
        self._merged = TokenIdCache(
            lambda pieces: pa.array(
                [merge_bytes(piece, table.ranks.get) for piece in pieces.to_pylist()],
                ID_LIST_TYPE,
            )
        )
        self._pretokenizer = _pretokenizer(table.pattern)
        # The last entry is an empty sentinel that unknown ids decode to.
        tokens_by_rank = {rank: token for token, rank in table.ranks.items()}
        self._spellings = pa.array(
            [tokens_by_rank.get(rank, b"") for rank in range(max(tokens_by_rank) + 2)],
            pa.binary(),
        )

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        pretokens = [next(self._pretokenizer.split(text))[0] for text in texts]
        dict_encoded = pa.array(
            list(chain.from_iterable(pretokens)), pa.binary()
        ).dictionary_encode()
        slots = self._whole_tokens.find(dict_encoded.dictionary)
        misses = np.flatnonzero(slots < 0)
        slots[misses] = len(self._slot_ids) + np.arange(len(misses))
        id_lookup = pa.concat_arrays(
            [self._slot_ids, self._merged(dict_encoded.dictionary.take(misses))]
        )
        ids = id_lookup.take(slots[dict_encoded.indices.to_numpy()])
        return lists(
            ids.values,
            ids.offsets.to_numpy()[
                counts_to_offsets([len(pieces) for pieces in pretokens])
            ],
        )

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._spellings) - 1
        tokens = self._spellings.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        offsets = counts_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        return pc.binary_join(lists(tokens, offsets), pa.scalar(b""))


def merge_bytes(piece: bytes, get_rank: Callable[[bytes], int | None]) -> list[int]:
    """Apply BPE merges to a pre-token, lowest rank and then leftmost first, and return its token ids.

    Segments are identified by their start offset and form a doubly linked list via ``prev_start`` and ``next_start``.
    The heap holds the spans of mergeable pairs. A stale span, which no longer covers exactly two segments, is
    skipped when popped.
    """
    size = len(piece)
    prev_start = list(range(-1, size))
    next_start = list(range(1, size + 2))
    heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(piece[i : i + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = next_start[start]
        if middle < 0 or next_start[middle] != end:
            continue
        next_start[start], next_start[middle], prev_start[end] = end, -1, start
        if start and (rank := get_rank(piece[prev_start[start] : end])) is not None:
            heappush(heap, (rank, prev_start[start], end))
        if (
            end < size
            and (rank := get_rank(piece[start : next_start[end]])) is not None
        ):
            heappush(heap, (rank, start, next_start[end]))
    ids, start = [], 0
    while start < size:
        ids.append(get_rank(piece[start : next_start[start]]))
        start = next_start[start]
    return ids


def encode_bytes(docs: DataFrame, table: RankTable, decode: bool = False) -> DataFrame:
    """Encode the full text of every row in ``docs`` (doc_id, text) without a shuffle.

    Returns one row per input row (none for empty input) with ``doc_id``, ``ids`` and, if ``decode`` is set, the
    bytes ``decoded`` from those ids. The ids match tiktoken's ordinary encoding, which treats special tokens as
    plain text. Rank ties are broken by merging the leftmost pair first.

    Null text is treated as empty and yields no ids, and invalid UTF-8 is replaced with U+FFFD. Each text is encoded
    by a single task, regardless of length. Document ids pass through unchanged, including nulls and duplicates.
    Other columns are ignored.
    """
    texts = standardize_documents(docs).select(
        "doc_id", make_valid_utf8("text").alias("text")
    )
    schema = "doc_id bigint, ids array<int>" + (", decoded binary" if decode else "")
    return texts.mapInArrow(
        partial(_encode_batches, _broadcast_rank_table(docs, table), decode), schema
    )


def decode_bytes(encoded: DataFrame, table: RankTable) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and the ``decoded`` bytes, which may end mid-character.

    Null and unknown ids are skipped, a null list is treated as empty, and other columns are ignored.
    """
    rows = encoded.select(
        col("doc_id").cast("bigint"), col("ids").cast("array<bigint>")
    )
    return rows.mapInArrow(
        partial(_decode_batches, _broadcast_rank_table(encoded, table)),
        "doc_id bigint, decoded binary",
    )


def _pretokenizer(pattern: str) -> Pretokenizer:
    steps = [
        {
            "type": "Split",
            "pattern": {"Regex": pattern},
            "behavior": "Removed",
            "invert": True,
        },
        {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
    ]
    return Pretokenizer(
        {
            "added_tokens": [],
            "normalizer": None,
            "pre_tokenizer": {"pretokenizers": steps},
        }
    )


def _broadcast_rank_table(rows: DataFrame, table: RankTable) -> Broadcast:
    return rows.sparkSession.sparkContext.broadcast(tuple(table))


def _get_cached_codec(shared: Broadcast) -> RankCodec:
    """Return the codec, stored on the broadcast variable so a worker reuses it and its token cache across tasks."""
    if not hasattr(shared, "codec"):
        shared.codec = RankCodec(RankTable(*shared.value))
    return shared.codec


def _encode_batches(
    shared: Broadcast, decode: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches):
        columns = {
            "doc_id": batch["doc_id"],
            "ids": _get_cached_codec(shared).encode(batch["text"].to_pylist()),
        }
        yield pa.record_batch(
            columns
            | (
                {"decoded": _get_cached_codec(shared).decode(columns["ids"])}
                if decode
                else {}
            )
        )


def _decode_batches(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "decoded": _get_cached_codec(shared).decode(batch["ids"]),
            }
        )
