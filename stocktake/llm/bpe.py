"""Byte-pair encoding (BPE) by dynamic programming over prefixes, and the corresponding decoding.

A token sequence is the encoding of its text if and only if every adjacent pair is compatible, meaning that the pair
encodes to itself. Each prefix therefore has a unique last token: of the tokens that end at that position, the one
that is compatible with the last token of the preceding prefix. Merges are never applied explicitly.
"""

import json
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from stocktake.llm.arrays import split_batches_by_size, lists, counts_to_offsets
from stocktake.llm.corpus import standardize_documents
from stocktake.llm.memo import ID_LIST_TYPE, TokenIdCache
from stocktake.llm.pretokenizer import Pretokenizer

# Maximum size of each encoder's LRU cache of token pair compatibility checks.
MAX_CACHED_PAIRS = 250_000

# In pretokenized text, a special token is stored as this byte (never valid in UTF-8) followed by its id.
_SPECIAL_TOKEN_MARKER = b"\xff"

# Tokens are indexed in creation order: 256 bytes, 256 end-of-word bytes, then one token per merge.
_N_SYMBOLS = 512

# Byte-level vocabularies map these bytes to themselves and all others to characters starting at U+0100.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class Vocabulary(NamedTuple):
    """The lookup tables of a byte-level BPE tokenizer."""

    parts: list[tuple[int, int] | None]
    symbols: list[str]
    ids: list[int]
    marks_word_ends: bool
    spellings: list[bytes | None]
    separator: bytes
    text_rules: dict

    @classmethod
    def load(cls, path: str | Path) -> "Vocabulary":
        """Load a ``tokenizers`` library JSON file, rejecting unsupported features that would change the token ids."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config.pop("model")
        decoder_type = (config["decoder"] or {}).get("type")
        unsupported_options = [
            name
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
            if model.get(name)
        ]
        if (
            model.get("type", "BPE") != "BPE"
            or unsupported_options
            or decoder_type not in (None, "ByteLevel")
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        Pretokenizer(config)
        remapped_bytes = [byte for byte in range(256) if byte not in _VISIBLE_BYTES]
        alphabet = [
            chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte)
            for byte in range(256)
        ]
        suffix = model.get("end_of_word_suffix") or ""
        tokens = alphabet + [char + suffix for char in alphabet]
        token_to_index = {
            token: index for index, token in reversed(list(enumerate(tokens)))
        }
        parts = [None] * _N_SYMBOLS
        symbols = [chr(symbol) for symbol in range(_N_SYMBOLS)]
        for merge in model["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if (
                left + right in token_to_index
                or left not in token_to_index
                or right not in token_to_index
            ):
                raise ValueError(
                    f"{path}: each token must come from one merge of earlier tokens, unlike {merge}"
                )
            token_to_index[left + right] = len(tokens)
            tokens.append(left + right)
            parts.append((token_to_index[left], token_to_index[right]))
            symbols.append(
                symbols[token_to_index[left]] + symbols[token_to_index[right]]
            )

        char_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
        id_to_bytes = {
            token_id: (
                token.translate(char_to_byte).encode("latin-1")
                if decoder_type
                else token.encode()
            )
            for token, token_id in model["vocab"].items()
        }
        id_to_bytes |= {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        token_bytes = [
            id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 1)
        ]
        ids = [model["vocab"][token] for token in tokens]
        return cls(
            parts,
            symbols,
            ids,
            bool(suffix),
            token_bytes,
            b"" if decoder_type else b" ",
            config,
        )

    def decoder(self) -> Callable[[pa.ListArray], pa.BinaryArray]:
        """Return a function that decodes id lists to bytes. Tokens are joined by spaces if the tokenizer has no decoder."""
        token_bytes = pa.array(self.spellings, pa.binary())
        is_known_id = np.append(
            token_bytes.is_valid().to_numpy(zero_copy_only=False), False
        )

        def decode(id_lists: pa.ListArray) -> pa.BinaryArray:
            ids = id_lists.flatten().fill_null(-1).to_numpy()
            offsets = counts_to_offsets(
                id_lists.value_lengths().fill_null(0).to_numpy()
            )
            known_mask = is_known_id[np.clip(ids, -1, len(token_bytes))]
            if not known_mask.all():
                ids = ids[known_mask]
                offsets = counts_to_offsets(known_mask)[offsets]
            return pc.binary_join(
                lists(token_bytes.take(ids), offsets), pa.scalar(self.separator)
            )

        return decode


class BpeEncoder:
    """Encodes texts to token ids for one vocabulary. Each distinct piece is encoded once and cached if it recurs."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._pretokenizer = Pretokenizer(vocabulary.text_rules)
        self._merges = {
            pair: token for token, pair in enumerate(vocabulary.parts) if pair
        }
        self._compatible = lru_cache(MAX_CACHED_PAIRS)(
            partial(self._stay_apart, len(vocabulary.parts))
        )
        self._memo = TokenIdCache(
            lambda pieces: pa.array(
                map(self._encode_piece, pieces.to_pylist()), ID_LIST_TYPE
            )
        )
        self._automaton = ahocorasick.Automaton()
        # Skip unreachable tokens: a token whose own text encodes differently never appears in any encoding.
        is_reachable = []
        for token, (pair, symbols) in enumerate(
            zip(vocabulary.parts, vocabulary.symbols, strict=True)
        ):
            is_reachable.append(
                not pair
                or is_reachable[pair[0]]
                and is_reachable[pair[1]]
                and self._stay_apart(token, *pair)
            )
            if is_reachable[token]:
                self._automaton.add_word(symbols, (token, len(symbols)))
        self._automaton.make_automaton()

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Return the token ids of each text, without adding special tokens."""
        pieces_per_text = [self._pieces(text) for text in texts]
        dict_encoded = pa.array(
            list(chain.from_iterable(pieces_per_text)), pa.binary()
        ).dictionary_encode()
        ids = self._memo(dict_encoded.dictionary).take(dict_encoded.indices)
        return lists(
            ids.values,
            ids.offsets.to_numpy()[
                counts_to_offsets([len(pieces) for pieces in pieces_per_text])
            ],
        )

    def _pieces(self, text: str) -> list[str | bytes]:
        all_pieces = []
        for pieces, special_ids in self._pretokenizer.split(text):
            all_pieces += pieces + [
                _SPECIAL_TOKEN_MARKER + b"%d" % special_id for special_id in special_ids
            ]
        return all_pieces

    def _encode_piece(self, piece: bytes) -> list[int]:
        if piece.startswith(_SPECIAL_TOKEN_MARKER):
            return [int(piece[1:])]
        is_compatible = self._compatible
        token_ids = self._vocabulary.ids
        symbols = piece.decode("latin-1")
        if self._vocabulary.marks_word_ends:
            symbols = symbols[:-1] + chr(piece[-1] + 256)
        # The automaton yields matches in order of end position, longest token first.
        last_tokens = [None] * len(symbols)
        backpointers = [None] * len(symbols)
        for end, (token, length) in self._automaton.iter(symbols):
            if last_tokens[end] is None and (
                end < length or is_compatible(last_tokens[end - length], token)
            ):
                last_tokens[end], backpointers[end] = token, end - length
        ids, end = [], len(symbols) - 1
        while end >= 0:
            ids.append(token_ids[last_tokens[end]])
            end = backpointers[end]
        return ids[::-1]

    def _stay_apart(self, rank_limit: int, left: int, right: int) -> bool:
        """Check that no merge ranked before ``rank_limit`` crosses the boundary between two tokens.

        Undoes the merges that built both tokens, latest first. At each step, the two tokens at the boundary
        must not have a merge that would have been applied earlier. Ties go to the leftmost merge.
        """
        merges = self._merges
        parts = self._vocabulary.parts
        while merges.get((left, right), rank_limit) >= rank_limit:
            if left < _N_SYMBOLS and right < _N_SYMBOLS:
                return True
            if left > right:
                rank_limit, left = left, parts[left][1]
            else:
                rank_limit, right = right + 1, parts[right][0]
        return False


def encode_documents(
    docs_df: DataFrame, vocabulary: Vocabulary, decode: bool = False
) -> DataFrame:
    """Tokenize the full text of every row in ``docs_df`` (doc_id, text) without a shuffle.

    Returns one row per input row with ``doc_id``, ``ids`` and, if ``decode`` is set, the text ``decoded`` from those
    ids. Token ids match the ``tokenizers`` library with no added special tokens, truncation or padding; special tokens
    that appear in the text are mapped to their ids. Null text is treated as empty. Document ids are passed through
    unchanged, including nulls and duplicates, and other columns are ignored. Very long texts are encoded in full, and
    an empty input produces no rows.
    """
    encode_fn = partial(
        _encode_batches, _broadcast_vocabulary(docs_df, vocabulary), decode
    )
    texts_df = standardize_documents(docs_df).select(
        "doc_id", make_valid_utf8("text").alias("text")
    )
    if not decode:
        return texts_df.mapInArrow(encode_fn, "doc_id bigint, ids array<int>")
    return _cast_decoded_to_string(
        texts_df.mapInArrow(encode_fn, "doc_id bigint, ids array<int>, decoded binary")
    )


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode the ``ids`` of each row, including special tokens, and return ``doc_id`` and ``decoded``.

    Null and unknown ids are skipped, a null list is treated as empty, and invalid UTF-8 is replaced with U+FFFD.
    """
    ids_df = encoded_df.select(
        col("doc_id").cast("bigint"), col("ids").cast("array<int>")
    )
    decode_fn = partial(_decode_batches, _broadcast_vocabulary(encoded_df, vocabulary))
    return _cast_decoded_to_string(
        ids_df.mapInArrow(decode_fn, "doc_id bigint, decoded binary")
    )


def _broadcast_vocabulary(df: DataFrame, vocabulary: Vocabulary) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(tuple(vocabulary))


def _cast_decoded_to_string(df: DataFrame) -> DataFrame:
    return df.withColumn("decoded", make_valid_utf8(col("decoded").cast("string")))


def _get_cached_codec(
    shared: Broadcast,
) -> tuple[BpeEncoder, Callable[[pa.ListArray], pa.BinaryArray]]:
    """Return the encoder and decoder, cached on the broadcast variable because workers reuse it across tasks."""
    if not hasattr(shared, "codec"):
        vocabulary = Vocabulary(*shared.value)
        shared.codec = BpeEncoder(vocabulary), vocabulary.decoder()
    return shared.codec


def _encode_batches(
    shared: Broadcast, decode: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, 1024**2):
        encoder, decoder = _get_cached_codec(shared)
        ids = encoder.encode(batch["text"].to_pylist())
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": ids}
            | ({"decoded": decoder(ids)} if decode else {})
        )


def _decode_batches(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    decoder = Vocabulary(*shared.value).decoder()
    for batch in batches:
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "decoded": decoder(batch["ids"])}
        )
