"""Language identification using a byte-level recurrent neural network."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_position,
    col,
    greatest,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from spendwatch.llm import gru, ragged
from spendwatch.llm.batches import annotate, struct_array
from spendwatch.llm.expressions import text_or_empty

UNDETERMINED = "und"
WINDOW_BYTES = 64
WINDOWS_PER_BATCH = 1024
MAX_LANGUAGES = 1000

_LETTER = r"\p{L}"
_ASCII_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language labels and the trained network (None if there was no training data)."""

    languages: tuple[str, ...]
    network: gru.Network | None

    def predict(self, texts: pa.Array) -> pa.Array:
        probs = np.zeros((len(texts), 1 + len(self.languages)))
        if self.languages:
            has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
                zero_copy_only=False
            )
            probs[has_letter, 1:] = self._pooled(texts)[has_letter]
        labels = pa.array([UNDETERMINED, *self.languages])
        return struct_array(
            lang_pred=labels.take(probs.argmax(axis=1)), score=probs.max(axis=1)
        )

    def _pooled(self, texts: pa.Array) -> np.ndarray:
        """Return the mean per-byte probability of each language for each text."""
        windows, mask, text_ids = _build_byte_windows(texts)
        totals = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(text_ids), WINDOWS_PER_BATCH):
            batch = slice(start, start + WINDOWS_PER_BATCH)
            byte_probs = self.network.probabilities(windows[:, batch]) * mask[:, batch]
            np.add.at(totals, text_ids[batch], byte_probs.sum(axis=1).T)
        return totals / np.maximum(totals.sum(axis=1, keepdims=True), 1e-9)


def train_language_model(
    labelled_df: DataFrame,
    text: str = "text",
    label: str = "lang",
    *,
    max_rows: int = 4000,
    excerpt_chars: int = 400,
    hidden_size: int = 8,
    steps: int = 160,
) -> LanguageModel:
    """Train on a sample of at most ``max_rows`` excerpts of ``excerpt_chars`` characters.

    The sample is roughly balanced across languages, and excerpts can come from anywhere in a text.
    Sampling uses a hash of the text, so it is independent of row order and partitioning. Duplicates
    count once. Rows with a null label or no letters are skipped. The defaults suit a handful of
    languages; for dozens, increase ``max_rows``, ``hidden_size`` and ``steps``.
    """
    valid_df = labelled_df.select(
        col(label).cast("string").alias("label"),
        text_or_empty(text).alias("text"),
        pmod(xxhash64(text), lit(1 << 52)).alias("draw"),
    ).where(col("label").isNotNull() & col("text").rlike(_LETTER))
    stats_df = valid_df.groupBy("label").agg(
        approx_count_distinct("draw"), F.min("draw")
    )
    language_stats = sorted(stats_df.limit(MAX_LANGUAGES + 1).collect())
    if len(language_stats) > MAX_LANGUAGES:
        raise ValueError(
            f"The column {label} has more than {MAX_LANGUAGES} different values."
        )
    if not language_stats:
        return LanguageModel((), None)

    # Estimate each text's rank within its language when ordered by hash.
    languages, counts, min_hashes = map(list, zip(*language_stats))
    lang_idx = array_position(lit(languages), col("label")) - 1
    rank = (col("draw") - lit(min_hashes)[lang_idx]) / (1 << 52) * lit(counts)[lang_idx]
    max_start = greatest(length("text") - excerpt_chars, lit(0))
    start = (col("draw") % (max_start + 1) + 1).cast("int")
    sample = (
        valid_df.where(rank < max_rows / len(languages))
        .select(
            rank.alias("place"),
            lang_idx.alias("number"),
            substring("text", start, excerpt_chars).alias("excerpt"),
        )
        .distinct()
        .orderBy("place", "number", "excerpt")
        .limit(max(max_rows, len(languages)))
        .collect()
    )
    windows, mask, text_ids = _build_byte_windows(
        pa.array([row.excerpt for row in sample])
    )
    labels = np.array([row.number for row in sample])[text_ids]
    return LanguageModel(
        tuple(languages), gru.train(windows, mask, labels, hidden_size, steps)
    )


def identify_languages(
    docs_df: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its ``score``, the mean probability over all bytes of the text.

    Prediction reads the full text in windows, uses no other column and requires no shuffle. Texts
    that are null or contain no letters get ``und`` and a score of 0, as do all texts if the model
    is untrained. Ties resolve to the language that sorts first. All rows, including duplicates,
    and all other columns are preserved; existing columns with the output names are overwritten.
    """
    return annotate(
        docs_df, text, lambda: model.predict, "lang_pred string, score double", 1 << 20
    )


def _build_byte_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ASCII-lowercased bytes ``[step, window]``, a non-padding mask and window text ids."""
    data, bounds = ragged.to_flat_bytes(texts)
    window_counts = -(-np.diff(bounds) // WINDOW_BYTES)
    text_ids = ragged.segment_ids(ragged.lengths_to_bounds(window_counts))
    remaining = np.diff(bounds)[text_ids] - WINDOW_BYTES * ragged.concat_ranges(
        0, window_counts
    )
    mask = np.arange(WINDOW_BYTES) < remaining[:, None]
    windows = np.full(mask.shape, ord(" "), np.uint8)
    windows[mask] = _ASCII_LOWERCASE_TABLE[data]
    return np.ascontiguousarray(windows.T), np.ascontiguousarray(mask.T), text_ids
