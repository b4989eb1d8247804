"""Load a SentencePiece model and split long texts into chunks at safe boundaries."""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import regex
from sentencepiece import SentencePieceProcessor

from spendwatch.llm.vocabulary import TOKENIZER_DIR_ENV_VAR

STRETCH_CHARS = 2048

# SentencePiece's whitespace marker.
_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
_SPANS_WORDS = regex.compile(f"[^{_SPACE}]{_SPACE}| ")
_BETWEEN_WORDS = regex.compile(r"(?<=[\p{L}\p{N}]) (?=[\p{L}\p{N}])")


@dataclass(frozen=True)
class PieceVocabulary:
    """A serialized SentencePiece model, as stored in a ``.model`` file."""

    source: bytes

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> "PieceVocabulary":
        """Load a model file from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
        return cls(
            Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR], name).read_bytes()
        )

    def processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.source)

    def may_cut(self) -> bool:
        """Return whether chunking is safe: the model prepends a space and no token spans words."""
        processor = self.processor()
        tokens = map(processor.id_to_piece, range(len(processor)))
        adds_prefix_space = processor.normalize("a b") == f"{_SPACE}a{_SPACE}b"
        return adds_prefix_space and not any(map(_SPANS_WORDS.search, tokens))


def split_into_chunks(text: str) -> Iterator[str]:
    """Yield chunks of about ``STRETCH_CHARS`` characters, split at spaces between words.

    The separating space is dropped because the model prepends one to each chunk.
    """
    start = 0
    while separator := _BETWEEN_WORDS.search(text, start + STRETCH_CHARS):
        yield text[start : separator.start()]
        start = separator.end()
    yield text[start:]
