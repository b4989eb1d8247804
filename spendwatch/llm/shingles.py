"""Reduce each distinct text to its shingle count and the shingles it shares with other texts.

Most shingles occur in only one text, so they add to its set size but to no intersection. Shingles
are 64-bit hashes. Each *block* of texts shuffles one packed row to each hash *range* and receives
one back, so a shingle costs ten bytes and the text itself is never shuffled.

Each shared shingle is returned as a *token*, an integer id that sorts rarer shingles first.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched, count, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, explode, lit, pmod, xxhash64

from spendwatch.llm import ragged
from spendwatch.llm.batches import (
    MAX_BATCH_BYTES,
    batch_udf,
    split_by_bytes,
    configure_arrow_batch_size,
)
from spendwatch.llm.words import Words, mix64

MAX_RANGES = 1 << 24
MAX_HOT_SHINGLES = 1 << 20

_BLOCK_BYTES = 16 << 20
_BLOCK_TEXTS = 1 << 14
# A slot identifies a text within its block. The block's text index (``roster``) is sorted by slot.
_SLOT = np.dtype("<u2")
_TEXT_INDEX_DTYPE = np.dtype([("slot", _SLOT), ("fingerprint", "S16"), ("size", "<i8")])
# A shingle is hot if its document frequency exceeds range_bytes / _BYTES_PER_HOT_TEXT, which is
# detected by it occurring in at least _HOT_SAMPLE_THRESHOLD sampled texts.
_BYTES_PER_HOT_TEXT = 32
_HOT_SAMPLE_THRESHOLD = 8
_HOT_RARITY = 127


def find_shared_shingles(
    texts: DataFrame, width: int, n_texts: int, n_bytes: int, range_bytes: int
) -> DataFrame:
    """Return the ``fingerprint``, ``size`` and sorted ``tokens`` of each text that has words.

    Each task counts the shingles of about ``range_bytes`` of text. ``texts`` must be materialized
    so that a retried task builds the same blocks. Duplicates in different tasks each produce a row.
    """
    configure_arrow_batch_size(texts.sparkSession)
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    n_ranges = min(max(parallelism, n_bytes // range_bytes), MAX_RANGES)
    hot_threshold = max(range_bytes // _BYTES_PER_HOT_TEXT, _HOT_SAMPLE_THRESHOLD)
    hot = (
        _find_hot_shingles(texts, width, hot_threshold)
        if n_texts > hot_threshold
        else np.zeros(0, np.uint64)
    )
    postings = texts.select("fingerprint", "text").mapInArrow(
        partial(_build_postings, width=width, n_ranges=n_ranges, hot=hot),
        "range bigint, block bigint, roster binary, slots binary, hashes binary",
    )
    shared_postings = postings.groupBy("range").applyInArrow(
        lambda group: _find_shared_in_range(group, hot),
        "block bigint, roster binary, slots binary, tokens binary",
    )
    return shared_postings.groupBy("block").applyInArrow(
        _assemble_block_tokens, "fingerprint binary, size bigint, tokens array<bigint>"
    )


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingles and their bounds, after lowercasing A-Z."""
    hashes, sizes = [], []
    for batch in split_by_bytes(texts, MAX_BATCH_BYTES):
        data, bounds = ragged.to_flat_bytes(batch)
        lowercased = ragged.to_binary_array(
            np.frombuffer(data.tobytes().lower(), np.uint8), bounds
        )
        windows = Words.of(lowercased).windows(width, whole_if_short=True)
        for start, end in pairwise(windows.bounds.tolist()):
            windows.hashes[start:end].sort()
        is_new = ragged.run_start_mask(windows.hashes) | ragged.run_start_mask(
            ragged.segment_ids(windows.bounds)
        )
        hashes.append(windows.hashes[is_new])
        sizes.append(ragged.segment_sums(is_new, windows.bounds))
    return np.concatenate(hashes), ragged.lengths_to_bounds(np.concatenate(sizes))


def _find_hot_shingles(texts: DataFrame, width: int, hot_threshold: int) -> np.ndarray:
    """Return the sorted shingles that would skew their hash range, estimated from a sample.

    These are used only for load balancing.
    """

    def shingle_batch(batch: pa.Array) -> pa.Array:
        hashes, bounds = build_shingle_sets(batch, width)
        return pa.ListArray.from_arrays(bounds.astype(np.int32), hashes.view(np.int64))

    sample = texts.where(
        pmod(xxhash64("text"), lit(hot_threshold)) < _HOT_SAMPLE_THRESHOLD
    )
    shingles = batch_udf(texts.sparkSession, lambda: shingle_batch, "array<bigint>")(
        col("text")
    )
    hot_shingles = (
        sample.select("text")
        .distinct()
        .select(explode(shingles).alias("shingle"))
        .groupBy("shingle")
        .count()
        .where(col("count") >= _HOT_SAMPLE_THRESHOLD)
        .orderBy(desc("count"), "shingle")
        .limit(MAX_HOT_SHINGLES)
        .toArrow()
    )
    return np.sort(hot_shingles["shingle"].to_numpy().view(np.uint64))


def _build_postings(
    batches: Iterator[pa.RecordBatch], width: int, n_ranges: int, hot: np.ndarray
) -> Iterator[pa.RecordBatch]:
    seen: set[bytes] = set()
    block_ids = count(TaskContext.get().partitionId() << 32)
    for batch in batches:
        fingerprints = batch["fingerprint"].to_pylist()
        unseen = {fp: row for row, fp in enumerate(fingerprints) if fp not in seen}
        seen.update(unseen)
        for pending in batched(sorted(unseen), _BLOCK_TEXTS):
            rows = [unseen[fp] for fp in pending]
            for texts in split_by_bytes(batch["text"].take(rows), _BLOCK_BYTES):
                hashes, bounds = build_shingle_sets(texts, width)
                text_index = _build_text_index(pending[: len(texts)], np.diff(bounds))
                yield _pack_postings(next(block_ids), text_index, hashes, n_ranges, hot)
                pending = pending[len(texts) :]


def _build_text_index(fingerprints: Sequence[bytes], sizes: np.ndarray) -> np.ndarray:
    """Assign slots to sorted fingerprints by linear probing from their leading 15 bits."""
    text_index = np.zeros(len(sizes), _TEXT_INDEX_DTYPE)
    positions = np.arange(len(sizes))
    preferred_slots = np.frombuffer(b"".join(fingerprints), ">u2")[::8] >> 1
    text_index["slot"] = np.maximum.accumulate(preferred_slots - positions) + positions
    text_index["fingerprint"], text_index["size"] = fingerprints, sizes
    return text_index


def _pack_postings(
    block_id: int,
    text_index: np.ndarray,
    hashes: np.ndarray,
    n_ranges: int,
    hot: np.ndarray,
) -> pa.RecordBatch:
    """Pack shingles and their text slots into a row per range. The first row has the text index."""
    slots = np.repeat(text_index["slot"], text_index["size"])
    partition_keys = hashes
    if len(hot):
        # Hot shingles are known to be shared and can go to any range, so salt them by text.
        salts = mix64(mix64(slots) + np.uint64(block_id))
        partition_keys = np.where(_find_sorted_indices(hot, hashes) < 0, hashes, salts)
    ranges = ((partition_keys >> 32) * np.uint64(n_ranges) >> 32).astype(
        np.min_scalar_type(n_ranges)
    )
    order = np.argsort(ranges, kind="stable")
    bounds = np.append(np.flatnonzero(ragged.run_start_mask(ranges[order])), len(order))
    return pa.record_batch(
        {
            "range": ranges[order[bounds[:-1]]].astype(np.int64),
            "block": np.full(len(bounds) - 1, block_id),
            "roster": ragged.to_binary_array(
                text_index, np.sign(bounds) * len(text_index)
            ),
            "slots": ragged.to_binary_array(slots[order], bounds),
            "hashes": ragged.to_binary_array(hashes[order], bounds),
        }
    )


def _find_shared_in_range(postings: pa.Table, hot: np.ndarray) -> pa.Table:
    """For each postings row, return the tokens of its shingles that occur more than once."""
    (hashes, bounds), (slots, _) = _unpack_column(
        postings, "hashes", "<u8"
    ), _unpack_column(postings, "slots", _SLOT)
    order = np.argsort(hashes)
    starts = np.flatnonzero(ragged.run_start_mask(hashes[order]))
    counts = np.diff(starts, append=len(order))
    starts = starts[counts > 1]
    counts = counts[counts > 1]
    positions = order[ragged.concat_ranges(starts, counts)]
    shingle_ids = ragged.segment_ids(ragged.lengths_to_bounds(counts))
    # Duplicate texts usually have the same slot, so they don't inflate the document frequency.
    doc_freqs = np.bincount(
        np.unique_counts(shingle_ids << 16 | slots[positions]).values >> 16
    )
    log_freqs = (3 * np.log2(doc_freqs)).astype(np.int64)
    tokens = np.zeros(len(hashes), np.int64)
    tokens[positions] = (
        log_freqs[shingle_ids] << 56
        | postings["range"][0].as_py() << 32
        | shingle_ids + 1
    )
    if len(hot):
        hot_indices = _find_sorted_indices(hot, hashes)
        tokens = np.where(hot_indices < 0, tokens, _HOT_RARITY << 56 | hot_indices)

    shared_indices = np.flatnonzero(tokens)
    bounds = np.searchsorted(shared_indices, bounds)
    return (
        postings.select(["block", "roster"])
        .append_column("slots", ragged.to_binary_array(slots[shared_indices], bounds))
        .append_column("tokens", ragged.to_binary_array(tokens[shared_indices], bounds))
    )


def _assemble_block_tokens(shared_postings: pa.Table) -> pa.Table:
    text_index, slots, tokens = (
        _unpack_column(shared_postings, name, dtype)[0]
        for name, dtype in (
            ("roster", _TEXT_INDEX_DTYPE),
            ("slots", _SLOT),
            ("tokens", "<i8"),
        )
    )
    order = np.argsort(tokens)
    order = order[np.argsort(slots[order], kind="stable")]
    bounds = np.append(np.searchsorted(slots[order], text_index["slot"]), len(order))
    return pa.table(
        {
            "fingerprint": ragged.to_binary_array(
                text_index["fingerprint"], np.arange(len(bounds))
            ),
            "size": text_index["size"].copy(),
            "tokens": pa.ListArray.from_arrays(bounds.astype(np.int32), tokens[order]),
        }
    ).filter(text_index["size"] > 0)


def _unpack_column(table: pa.Table, name: str, dtype) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = ragged.to_flat_bytes(table[name].combine_chunks())
    return data.view(dtype), bounds // np.dtype(dtype).itemsize


def _find_sorted_indices(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in a sorted array, or -1 if it is absent."""
    indices = np.searchsorted(sorted_array, values)
    return np.where(sorted_array.take(indices, mode="clip") == values, indices, -1)
