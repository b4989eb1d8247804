"""Split texts at guaranteed token boundaries and tokenize each distinct fragment once.

For tokenizers with a ``PreTokenizerRule``, concatenating the fragments' tokens gives the tokens of
the full text. Long texts are never encoded whole, and common words are encoded once per task.
"""

import numpy as np
import pyarrow as pa

from spendwatch.llm import ragged
from spendwatch.llm.batches import MAX_BATCH_BYTES, BatchFunction, split_by_bytes
from spendwatch.llm.vocabulary import SPLIT_PUNCTUATION

# Every lookup rehashes the cached fragments, so texts are processed in large batches.
CACHE_LOOKUP_BYTES = 4 << 20
REMEMBERED_BYTES = 4 << 20
# Longer than any natural-language word.
LONG_RUN_BYTES = 1024

# Non-ASCII whitespace. U+180E was whitespace in older versions of Unicode.
_MULTIBYTE_SPACES = (
    "".join(filter(str.isspace, map(chr, range(0x80, 0x3001)))) + "\u180e"
)
# Inclusive ranges for hiragana, katakana, common Han characters and hangul syllables, followed by
# their clause-ending punctuation. Each character takes three bytes in UTF-8.
_CJK_LETTER_RANGES = ("\u3041\u3096", "\u30a1\u30fa", "\u4e00\u9fa5", "\uac00\ud7a3")
_CJK_PUNCTUATION = "、。！，？"
_IS_ASCII_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])
_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])
_IS_SPLIT_PUNCTUATION = np.isin(np.arange(256), list(SPLIT_PUNCTUATION.encode()))


def split_into_fragments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all fragments as a binary array, and the offsets that group them by text.

    A fragment starts where ASCII whitespace follows non-whitespace and, for scripts written
    without spaces, where clause-ending punctuation follows a letter. A long run with neither, such
    as minified code or base64, is also split where a ``SPLIT_PUNCTUATION`` character follows an
    ASCII letter or digit.
    """
    data, bounds = ragged.to_flat_bytes(texts)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[_find_whitespace_splits(data)] = True
    is_split[_find_cjk_punctuation_splits(data)] = True
    is_split[bounds] = True
    splits = np.flatnonzero(is_split)
    if len(long_runs := np.flatnonzero(np.diff(splits) > LONG_RUN_BYTES)):
        for start, end in zip(splits[long_runs], splits[long_runs + 1]):
            run = data[start:end]
            is_split[start + 1 : end] = (
                _IS_ALPHANUMERIC[run[:-1]] & _IS_SPLIT_PUNCTUATION[run[1:]]
            )
        splits = np.flatnonzero(is_split)
    return ragged.to_binary_array(data, splits), np.searchsorted(splits, bounds)


def _find_whitespace_splits(data: np.ndarray) -> np.ndarray:
    offsets = 1 + np.flatnonzero((data[1:] <= 0x20) & (data[:-1] > 0x20))
    offsets = offsets[_IS_ASCII_SPACE[data[offsets]]]
    after_multibyte = np.flatnonzero(data[offsets - 1] >= 0x80)
    prev = _read_uint24(data, offsets[after_multibyte] - 3)
    spaces = _to_utf8_ints(_MULTIBYTE_SPACES)
    return np.delete(
        offsets, after_multibyte[np.isin(prev, spaces) | np.isin(prev & 0xFFFF, spaces)]
    )


def _find_cjk_punctuation_splits(data: np.ndarray) -> np.ndarray:
    offsets = np.flatnonzero(data >= 0xE0)
    offsets = offsets[
        np.isin(_read_uint24(data, offsets), _to_utf8_ints(_CJK_PUNCTUATION))
    ]
    prev = _read_uint24(data, offsets - 3)
    ranges = map(_to_utf8_ints, _CJK_LETTER_RANGES)
    return offsets[
        np.any([(first <= prev) & (prev <= last) for first, last in ranges], axis=0)
    ]


def _read_uint24(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Read the three bytes at each offset as a big-endian integer."""
    high, middle, low = (
        data.take(offsets + n, mode="clip").astype(np.int32) for n in range(3)
    )
    return high << 16 | middle << 8 | low


def _to_utf8_ints(characters: str) -> list[int]:
    return [int.from_bytes(character.encode()) for character in characters]


class FragmentCache:
    """Memoize a batch function, calling it only on cache misses, in batches of equal byte size."""

    def __init__(self, batch_fn: BatchFunction, result_type: pa.DataType):
        self._function = batch_fn
        self._fragments = pa.array([], pa.binary())
        self._results = pa.array([], result_type)

    def __call__(self, fragments: pa.Array) -> pa.Array:
        n_cached = len(self._fragments)
        encoded = pa.concat_arrays([self._fragments, fragments]).dictionary_encode()
        uncached_batches = split_by_bytes(
            encoded.dictionary[n_cached:], MAX_BATCH_BYTES
        )
        results = pa.concat_arrays(
            [self._results, *map(self._function, uncached_batches)]
        )
        # The dictionary is ordered by first occurrence, so common fragments are at the front.
        _, bounds = ragged.to_flat_bytes(encoded.dictionary)
        byte_limit = (
            REMEMBERED_BYTES
            if bounds[-1] <= REMEMBERED_BYTES
            else REMEMBERED_BYTES // 2
        )
        n_retained = np.searchsorted(bounds, byte_limit, side="right") - 1
        self._fragments, self._results = (
            encoded.dictionary[:n_retained],
            results[:n_retained],
        )
        return results.take(encoded.indices[n_cached:])
