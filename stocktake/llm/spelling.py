"""A common interface over ``tokenizers`` and SentencePiece: encode space-prefixed texts and map token ids to bytes."""

import json
import re
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from stocktake.llm.arrays import lists

# SentencePiece represents a space with this character.
SPACE_MARKER = "▁"


class TokenizerFile(NamedTuple):
    """The raw content of a byte-level ``tokenizers`` JSON file or a SentencePiece model."""

    content: bytes
    is_json: bool

    @classmethod
    def load(cls, path: str | Path) -> "TokenizerFile":
        """Read a file, inferring its format from the suffix. Validate it now to fail on the driver, not in a task."""
        file = cls(Path(path).read_bytes(), Path(path).suffix == ".json")
        ByteMappedTokenizer(file)
        return file


class ByteMappedTokenizer:
    """A tokenizer that maps every token id to its bytes. It adds no special tokens and encodes them as plain text.

    ``keeps_words_apart`` is true if no token can span a boundary in :func:`word_start_mask`, so a word's ids are
    independent of the adjacent words.
    """

    def __init__(self, file: TokenizerFile):
        self._model = (
            _ByteLevelModel(file.content)
            if file.is_json
            else _SentencePieceModel(file.content)
        )
        self.keeps_words_apart = self._model.keeps_words_apart
        self.lengths = pc.binary_length(self._model.spellings).to_numpy()

    def encode(self, texts: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids of each text."""
        return pa.array(
            [self._model.encode(text.decode()) for text in texts.to_pylist()],
            pa.list_(pa.int32()),
        )

    def spells(self, ids: pa.ListArray, texts: pa.BinaryArray) -> np.ndarray:
        """Check whether the concatenated token bytes of each id list equal the corresponding text."""
        tokens = lists(self._model.spellings.take(ids.values), ids.offsets.to_numpy())
        return pc.equal(pc.binary_join(tokens, pa.scalar(b"")), texts).to_numpy(
            zero_copy_only=False
        )


def word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask over the UTF-8 byte offsets, including the end, that marks spaces not preceded by whitespace.

    Only spaces after a visible ASCII character or a two-byte character at or above U+00C0 are marked.
    """
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[2:-1] = (data[2:] == 0x20) & (
        (data[1:-1].view(np.int8) > 0x20) | (data[:-2] >= 0xC3)
    )
    return is_word_start


class _ByteLevelModel:
    def __init__(self, content: bytes):
        config = json.loads(content)
        pre_tokenizer = config["pre_tokenizer"] or {}
        if (config["decoder"] or {}).get("type") != "ByteLevel":
            raise ValueError("A JSON tokenizer must be byte-level")
        self._library = Tokenizer.from_buffer(content)
        self._library.encode_special_tokens = True
        self._library.no_truncation()
        self._library.no_padding()
        self.keeps_words_apart = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not config["normalizer"]
            and all(token["special"] for token in config["added_tokens"])
        )
        # Printable bytes map to themselves. The rest map, in order, to the characters starting at U+0100.
        unprintable_bytes = sorted(
            set(range(256)) - set(map(ord, ByteLevel.alphabet()))
        )
        codepoint_to_byte = dict(enumerate(unprintable_bytes, start=256))
        added_tokens = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        id_to_bytes = added_tokens | {
            token_id: token.translate(codepoint_to_byte).encode("latin-1")
            for token, token_id in self._library.get_vocab().items()
            if token_id not in added_tokens
        }
        self.spellings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)]
        )

    def encode(self, text: str) -> list[int]:
        return self._library.encode_batch_fast([text], add_special_tokens=False)[0].ids


class _SentencePieceModel:
    def __init__(self, content: bytes):
        self._library = processor = SentencePieceProcessor(model_proto=content)
        token_bytes = [
            (
                bytes.fromhex(piece[3:5])
                if processor.is_byte(token_id)
                else piece.replace(SPACE_MARKER, " ").encode()
            )
            for token_id, piece in enumerate(
                processor.id_to_piece(list(range(len(processor))))
            )
        ]
        if not processor.normalize("a").startswith(SPACE_MARKER):
            raise ValueError("A SentencePiece model must put a space before each text")
        self.keeps_words_apart = not any(
            re.search(rb"[^ ] ", token) for token in token_bytes
        )
        self.spellings = pa.array(token_bytes)

    def encode(self, text: str) -> list[int]:
        return self._library.encode(text[1:])
