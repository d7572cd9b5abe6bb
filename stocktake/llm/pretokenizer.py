"""Pre-tokenize text into the pieces that a byte-level BPE tokenizer encodes independently."""

import json
import re
import unicodedata
from collections.abc import Iterator

from tokenizers import Regex, Tokenizer, pre_tokenizers

# The default split pattern of the ByteLevel pre-tokenizer.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# The fast path covers Latin script, on which all Unicode versions agree. It excludes the control characters that
# only Python treats as whitespace, and the two uppercase letters whose lowercase forms are outside the range.
_NON_LATIN_PATTERN = re.compile(r"[\x1c-\x1f\u023a\u023e\u0300-\U0010ffff]")
_LATIN_CHARS = _NON_LATIN_PATTERN.sub("", "".join(map(chr, range(0x300))))


class Pretokenizer:
    """Applies the special tokens, normalizer and split pattern from a tokenizer's JSON ``config``.

    Character categories and composition depend on the Unicode tables that a tokenizer was built with, so text
    outside the Latin fast path is normalized and split by the tokenizers library. The vocabulary is never passed to it.
    """

    def __init__(self, config: dict):
        special_tokens = config["added_tokens"]
        unsupported_flags = ["single_word", "lstrip", "rstrip"] + (
            ["normalized"] if config["normalizer"] else []
        )
        if any(token[flag] for token in special_tokens for flag in unsupported_flags):
            raise ValueError("Added tokens must be matched exactly as they are written")
        self._special_ids = {token["content"]: token["id"] for token in special_tokens}
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._specials = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        stub_tokenizer = Tokenizer.from_str(
            json.dumps({"normalizer": config["normalizer"], "model": empty_model})
        )
        self._normalizer = stub_tokenizer.normalizer
        pattern = _get_split_pattern(config["pre_tokenizer"] or {})
        self._splitter = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        self._latin_pieces = re.compile(_expand_latin_categories(pattern))
        self._latin_steps = _latin_steps(config["normalizer"])

    def split(self, text: str) -> Iterator[tuple[list[str], list[int]]]:
        """Yield (pieces, [token id]) for the text before each special token, then (pieces, []) for the remainder."""
        start = 0
        for special_match in self._specials.finditer(text):
            yield self._pieces(text[start : special_match.start()]), [
                self._special_ids[special_match[0]]
            ]
            start = special_match.end()
        yield self._pieces(text[start:]), []

    def _pieces(self, text: str) -> list[str]:
        if self._latin_steps is not None and not _NON_LATIN_PATTERN.search(text):
            for step in self._latin_steps:
                text = step(text)
            return self._latin_pieces.findall(text)
        normalized = (
            self._normalizer.normalize_str(text)
            if self._normalizer is not None
            else text
        )
        return [piece for piece, _ in self._splitter.pre_tokenize_str(normalized)]


def _get_split_pattern(pre_tokenizer: dict) -> str:
    match pre_tokenizer.get("pretokenizers", [pre_tokenizer]):
        case [{"type": "ByteLevel", "add_prefix_space": False} as step] if step.get(
            "use_regex", True
        ):
            return BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(f"This pre-tokenizer is not supported: {pre_tokenizer}")


def _expand_latin_categories(pattern: str) -> str:
    """Replace each Unicode category in the pattern with the Latin characters that belong to it."""

    def expand_category(category: re.Match) -> str:
        chars = "".join(
            re.escape(char)
            for char in _LATIN_CHARS
            if unicodedata.category(char).startswith(category[1])
        )
        prefix = pattern[: category.start()]
        return chars if prefix.rfind("[") > prefix.rfind("]") else f"[{chars}]"

    return re.sub(r"\\p\{(\w+)\}", expand_category, pattern)


def _latin_steps(normalizer: dict | None) -> list | None:
    """Return Python equivalents of the normalizer's steps for Latin text, or None if any step is unsupported.

    NFC is skipped because this text is always already composed.
    """
    steps = []
    for step in normalizer.get("normalizers", [normalizer]) if normalizer else []:
        if step["type"] == "Lowercase":
            steps.append(str.lower)
        elif step == {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            steps.append(lambda text: re.sub(r"[^\S ]\s*| \s+", " ", text))
        elif step["type"] != "NFC":
            return None
    return steps
