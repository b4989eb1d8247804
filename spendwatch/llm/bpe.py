"""Byte-level BPE encoding and decoding that matches the output of the ``tokenizers`` library.

Token ids are stored in a binary column as little-endian unsigned 32-bit integers. Spark can slice,
concatenate and hash them directly, and training code can read them with ``numpy.frombuffer``.
"""

from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from spendwatch.llm import ragged
from spendwatch.llm.batches import BatchFunction, annotate, batch_udf, struct_array
from spendwatch.llm.fragments import (
    CACHE_LOOKUP_BYTES,
    FragmentCache,
    split_into_fragments,
)
from spendwatch.llm.merges import MergeTable
from spendwatch.llm.vocabulary import Vocabulary

ID_TYPE = np.dtype("<u4")
ID_BYTES = ID_TYPE.itemsize


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Tokenize the text, adding ``token_ids`` and ``n_tokens``. Requires no shuffle.

    Special tokens are not inserted, but any that appear literally in the text are encoded as such.
    Null and empty texts produce no tokens. All rows, including duplicates, and all other columns
    are preserved; existing columns with the output names are replaced. Raises ``ValueError`` unless
    the vocabulary is byte-level BPE with a supported pre-tokenization rule.
    """
    output_ddl = "token_ids binary, n_tokens bigint"
    return annotate(
        docs, text_col, Encoder(vocabulary).start, output_ddl, CACHE_LOOKUP_BYTES
    )


def decode_tokens(
    df: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids, including special tokens, adding or replacing the ``decoded`` column.

    Null decodes to an empty string, and out-of-vocabulary ids are skipped. As in ``tokenizers``,
    a vocabulary without a decoder yields the raw token strings joined by spaces.
    """
    decoder = Decoder(vocabulary)
    decode_udf = batch_udf(df.sparkSession, lambda: decoder, "string")
    return df.withColumn("decoded", decode_udf(coalesce(ids_col, lit(b""))))


def _build_byte_alphabet() -> dict[str, int]:
    """Map each token character to its byte. Characters for unprintable bytes start at U+0100."""
    unprintable = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    printable = {chr(byte): byte for byte in range(256) if byte not in unprintable}
    return printable | {
        chr(0x100 + index): byte for index, byte in enumerate(unprintable)
    }


_CHAR_TO_BYTE = _build_byte_alphabet()
_TO_LATIN_1 = str.maketrans(_CHAR_TO_BYTE)


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_TO_LATIN_1).encode("latin-1")


class Encoder:
    """Pre-tokenizes texts into words and applies BPE merges to all uncached words in one batch."""

    def __init__(self, vocabulary: Vocabulary):
        settings = vocabulary.settings()
        model = settings["model"]
        self._vocabulary = vocabulary
        self._rule = vocabulary.word_rule()
        options = map(
            model.get, ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        if self._rule is None or model["type"] != "BPE" or any(options):
            raise ValueError(
                "Only plain byte-level BPE with a known word pattern is supported."
            )

        token_to_id = model["vocab"]
        word_suffix = model["end_of_word_suffix"] or ""
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._merges = MergeTable.of(token_to_id, pairs)
        alphabet = sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)
        self._inner_symbol = np.array([token_to_id[char] for char in alphabet])
        self._last_symbol = np.array(
            [token_to_id[char + word_suffix] for char in alphabet]
        )
        self._added = {
            token["content"]: token["id"] for token in settings["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_patterns = [regex.escape(content) for content in longest_first]

    def start(self) -> BatchFunction:
        """Return a batch function, with its own cache, that maps texts to token ids and counts."""
        encode_fragments = FragmentCache(self._encode_fragments, pa.binary())

        def encode(texts: pa.Array) -> pa.Array:
            fragments, offsets = split_into_fragments(texts)
            ids = ragged.concat_segments(encode_fragments(fragments), offsets)
            n_tokens = np.diff(ragged.to_flat_bytes(ids)[1]) // ID_BYTES
            return struct_array(token_ids=ids, n_tokens=n_tokens)

        return encode

    def _encode_fragments(self, fragments: pa.Array) -> pa.Array:
        words, word_offsets, added_ids = self._split(fragments.cast(pa.string()))
        data, offsets = ragged.to_flat_bytes(words)
        symbols = self._inner_symbol[data]
        symbols[offsets[1:] - 1] = self._last_symbol[data[offsets[1:] - 1]]
        symbols[offsets[list(added_ids)]] = list(added_ids.values())
        tokens, offsets = self._merges.apply(symbols, offsets)
        return ragged.to_binary_array(tokens.astype(ID_TYPE), offsets[word_offsets])

    def _split(
        self, fragments: pa.Array
    ) -> tuple[pa.Array, np.ndarray, dict[int, int]]:
        """Return the words, their offsets per fragment, and added-token ids keyed by word index.

        Characters below the combining marks (U+0300) are already normalized and stable across
        Unicode versions. Fragments with other characters fall back to ``tokenizers``, whose Unicode
        tables differ from Python's.
        """
        strings = fragments.to_numpy(zero_copy_only=False).tolist()
        find_words = regex.compile(self._rule.pattern).findall
        splits = list(
            map(
                find_words, map(str.lower, strings) if self._rule.lowercase else strings
            )
        )
        fallback_regex = "|".join([r"[^\x{0}-\x{2FF}]", *self._added_patterns])
        fallback_indices = pc.indices_nonzero(
            pc.match_substring_regex(fragments, fallback_regex)
        ).to_pylist()
        for index in fallback_indices:
            splits[index] = self._library_words(strings[index])

        offsets = ragged.lengths_to_bounds(
            np.fromiter(map(len, splits), np.int64, len(splits))
        )
        words = list(chain.from_iterable(splits))
        added_ids = {}
        for index in fallback_indices:
            for pos in range(offsets[index], offsets[index + 1]):
                if isinstance(words[pos], int):
                    added_ids[pos], words[pos] = words[pos], b"?"
        return pa.array(words, pa.binary()), offsets, added_ids

    def _library_words(self, fragment: str) -> list[bytes | int]:
        """Pre-tokenize with ``tokenizers``, returning bytes for words and ids for added tokens."""
        added_token_regex, normalizer, pre_tokenizer = self._library_steps
        words: list[bytes | int] = []
        for part in added_token_regex.split(fragment):
            if part in self._added:
                words.append(self._added[part])
            else:
                normalized = (
                    normalizer.normalize_str(part) if normalizer is not None else part
                )
                words += [
                    _token_to_bytes(word)
                    for word, _ in pre_tokenizer.pre_tokenize_str(normalized)
                ]
        return words

    @cached_property
    def _library_steps(self):
        tokenizer = self._vocabulary.tokenizer()
        added_token_regex = regex.compile(
            f"({'|'.join(self._added_patterns) or '(?!)'})"
        )
        return added_token_regex, tokenizer.normalizer, tokenizer.pre_tokenizer


class Decoder:
    """Looks up the bytes for every token id in a batch and concatenates them per row."""

    def __init__(self, vocabulary: Vocabulary):
        settings = vocabulary.settings()
        self._spelt = settings["decoder"] is None
        if not self._spelt and settings["decoder"]["type"] != "ByteLevel":
            raise ValueError("Only the byte-level decoder, or none, is supported.")
        id_to_token = {
            token_id: token for token, token_id in settings["model"]["vocab"].items()
        }
        id_to_token |= {
            token["id"]: token["content"] for token in settings["added_tokens"]
        }
        # The extra entry is a sentinel for all out-of-range ids.
        tokens = [
            id_to_token.get(token_id, "") for token_id in range(max(id_to_token) + 2)
        ]
        self._known = np.array([token != "" for token in tokens])
        self._bytes = pa.array(map(self._token_bytes, tokens), pa.binary())

    def _token_bytes(self, token: str) -> bytes:
        is_literal = self._spelt or not set(token) <= _CHAR_TO_BYTE.keys()
        return token.encode() if is_literal else _token_to_bytes(token)

    def __call__(self, batch: pa.Array) -> pa.Array:
        data, byte_offsets = ragged.to_flat_bytes(batch)
        if (byte_offsets % ID_BYTES).any():
            raise ValueError(f"Token ids take {ID_BYTES} bytes each.")
        ids = data.view(ID_TYPE)
        offsets = byte_offsets // ID_BYTES
        in_vocab = self._known.take(ids, mode="clip")
        offsets = offsets - np.searchsorted(np.flatnonzero(~in_vocab), offsets)
        tokens = pa.LargeListArray.from_arrays(offsets, self._bytes.take(ids[in_vocab]))
        if self._spelt:
            return pc.binary_join(tokens, b" ").view(pa.string())
        joined = pc.binary_join(tokens, b"").to_pylist()
        return pa.array([raw.decode(errors="replace") for raw in joined], pa.string())
