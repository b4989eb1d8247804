"""Score document quality with two heuristic rules and a classifier trained on labelled examples."""

from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, octet_length, pmod, xxhash64

from spendwatch.llm import ragged
from spendwatch.llm.batches import (
    MAX_BATCH_BYTES,
    annotate,
    split_by_bytes,
    struct_array,
)
from spendwatch.llm.expressions import text_or_empty
from spendwatch.llm.logistic import Classifier, get_example, extract_hashed_ngrams
from spendwatch.llm.words import GOLDEN_GAMMA, Words
from spendwatch.sources.scratch import scratch_scope, stage

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
SYMBOLS = b"#*$%&|<>"

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_COLUMNS = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, kept boolean, quality_score double"
)


def train_quality_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    *,
    max_rows: int = 4000,
    max_bytes: int = 32 << 20,
    n_updates: int = 8000,
) -> Classifier:
    """Train on a sample of at most ``max_rows`` full texts, totalling at most ``max_bytes``.

    ``labels_df`` marks high-quality documents with 1 or true. Sampling uses a hash of the key. Null
    labels and labels with no matching document are skipped. Documents that fail the heuristic
    rules are also skipped, since they are rejected regardless of the classifier's score.
    """
    valid_df = labels_df.select(
        col(key).alias("key"), col(label).cast("boolean").alias("good")
    ).dropna()
    sample_hash = pmod(xxhash64("key"), lit(1 << 52)) / (1 << 52)
    # Pre-filter so that each task doesn't have to send its own top ``max_rows`` rows.
    candidates_df = valid_df.where(
        sample_hash * valid_df.count() < 2 * max_rows
    ).distinct()
    sampled_df = candidates_df.orderBy(sample_hash, "good").limit(max_rows)
    texts_df = docs_df.select(col(key).alias("key"), text_or_empty(text).alias("text"))
    n_bytes = octet_length("text")
    with scratch_scope():
        matched_df = texts_df.join(broadcast(sampled_df), "key").where(
            n_bytes <= max_bytes
        )
        sorted_df = stage(matched_df).orderBy(sample_hash, "good", "text")
        totals = accumulate(
            row[0] for row in sorted_df.limit(max_rows).select(n_bytes).collect()
        )
        sample = sorted_df.limit(sum(total <= max_bytes for total in totals)).toArrow()

    examples, train_mask = [], []
    for batch in split_by_bytes(sample["text"].combine_chunks(), MAX_BATCH_BYTES):
        words = Words.of(batch)
        passes_rules = ~_compute_rule_counts(batch, words)["base_failed"]
        features = extract_hashed_ngrams(batch, words)
        examples += [get_example(features, row) for row in np.flatnonzero(passes_rules)]
        train_mask += passes_rules.tolist()
    labels = np.array(sample["good"].to_pylist(), bool)
    return Classifier.fit(examples, labels[np.array(train_mask, bool)], n_updates)


def score_quality(
    docs_df: DataFrame, model: Classifier, threshold: float = 0.5, text: str = "text"
) -> DataFrame:
    """Add the heuristic counts, ``base_failed``, ``kept`` and ``quality_score``.

    ``word_chars`` counts code points in words, ``n_symbols`` characters in ``SYMBOLS``,
    ``n_dup_lines`` non-blank lines that duplicate an earlier line, and ``n_repeat_words`` words
    covered by a repeated trigram. A text fails the rules if it has fewer than 50 words or more than
    half of them are repeated. ``kept`` is true if it passes and its score, the calibrated
    probability of being high quality, is at least ``threshold``. No shuffle is required.

    Null and empty texts have zero counts and fail the rules. All rows, including duplicates, and
    all other columns are preserved; existing columns with the output names are overwritten.
    """
    return annotate(
        docs_df, text, lambda: partial(_score_batch, model, threshold), _COLUMNS
    )


def _score_batch(model: Classifier, threshold: float, texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    counts = _compute_rule_counts(texts, words)
    scores = model.probabilities(extract_hashed_ngrams(texts, words))
    keep_mask = ~counts["base_failed"] & (scores >= threshold)
    return struct_array(**counts, kept=keep_mask, quality_score=scores)


def _compute_rule_counts(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    data, bounds = ragged.to_flat_bytes(texts)
    n_words = np.diff(words.bounds)
    n_repeated = _count_repeated_words(words)
    n_spaces = np.diff(bounds) - ragged.segment_sums(words.lengths, words.bounds)
    raw = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return {
        "n_words": n_words,
        "word_chars": pc.utf8_length(texts).to_numpy() - n_spaces,
        "n_symbols": np.diff(
            np.searchsorted(np.flatnonzero(_IS_SYMBOL.take(data)), bounds)
        ),
        "n_dup_lines": np.fromiter(
            map(_count_duplicate_lines, raw), np.int64, len(raw)
        ),
        "n_repeat_words": n_repeated,
        "base_failed": (n_words < MIN_WORDS)
        | (100 * n_repeated > MAX_REPEAT_PERCENT * n_words),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    windows = words.windows(REPEAT_WINDOW)
    keys = (
        windows.hashes
        + ragged.segment_ids(windows.bounds).astype(np.uint64) * GOLDEN_GAMMA
    )
    order = np.argsort(keys)
    duplicates = np.flatnonzero(~ragged.run_start_mask(keys[order]))
    starts = windows.firsts[order[np.concatenate([duplicates - 1, duplicates])]]
    is_repeated = np.zeros(len(words.hashes), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[starts + offset] = True
    return ragged.segment_sums(is_repeated, words.bounds)
