"""A tokenizer's JSON file, read once and sent to the tasks that use it."""

import json
import os
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

from tokenizers import Tokenizer

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Pre-tokenization patterns for the two public families of byte-level vocabularies: one keeps each
# word's leading space, and the other drops whitespace and uses end-of-word markers.
SPACED_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
BARE_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Under both patterns, a word ends where one of these follows a letter or digit.
SPLIT_PUNCTUATION = '"&(),+./:;='

_LOWERCASE = {"type": "Lowercase"}
_NFC = {"type": "NFC"}
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_KEEP_BARE_WORDS = {
    "type": "Split",
    "pattern": {"Regex": BARE_WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}


@dataclass(frozen=True)
class PreTokenizerRule:
    """How a tokenizer splits text into words before applying BPE merges within each word."""

    pattern: str
    lowercase: bool


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a ``tokenizers`` JSON file."""

    source: str

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> "Vocabulary":
        """Read a tokenizer file from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
        return cls(
            Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR], name).read_text(
                encoding="utf-8"
            )
        )

    def settings(self) -> dict:
        return json.loads(self.source)

    def tokenizer(self) -> Tokenizer:
        """Build a ``Tokenizer`` with truncation and padding disabled."""
        tokenizer = Tokenizer.from_str(self.source)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def word_rule(self) -> PreTokenizerRule | None:
        """Return the rule for a known tokenizer family, or None if texts can't be split safely."""
        settings = self.settings()
        normalizers = _get_component_steps(settings["normalizer"], "normalizers")
        *splits, last = _get_component_steps(
            settings["pre_tokenizer"], "pretokenizers"
        ) or [{"type": None}]
        if last["type"] != "ByteLevel" or last["add_prefix_space"]:
            return None
        if not all(map(_is_plain_added_token, settings["added_tokens"])):
            return None
        if last.get("use_regex", True) and not splits:
            pattern, safe_normalizers = SPACED_WORD_PATTERN, (_LOWERCASE, _NFC)
        elif not last.get("use_regex", True) and splits == [_KEEP_BARE_WORDS]:
            pattern, safe_normalizers = BARE_WORD_PATTERN, (
                _LOWERCASE,
                _NFC,
                _COLLAPSE_WHITESPACE,
            )
        else:
            return None
        is_supported = all(step in safe_normalizers for step in normalizers)
        return (
            PreTokenizerRule(pattern, _LOWERCASE in normalizers)
            if is_supported
            else None
        )


def _get_component_steps(component: dict | None, steps_key: str) -> list[dict]:
    return [] if component is None else component.get(steps_key, [component])


def _is_plain_added_token(token: dict) -> bool:
    """Return whether an added token is matched verbatim and contains no split points."""
    options = (
        token[name] for name in ("single_word", "lstrip", "rstrip", "normalized")
    )
    content = token["content"]
    splits = (
        prev.isalnum() and char in SPLIT_PUNCTUATION for prev, char in pairwise(content)
    )
    return (
        not any(options)
        and not any(splits)
        and all("!" <= char <= "~" for char in content)
    )
