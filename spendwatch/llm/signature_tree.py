"""Find all pairs of similar sets within one task, using a dual traversal of signature trees.

Each node stores the OR of its sets' token bitmaps and their minimum and maximum sizes. For a pair
of nodes, the overlap of any two sets below them is bounded by the nodes' common bits and by each
node's maximum size. The pair is pruned if that bound misses the threshold even at their minimum
sizes. Each token has its own bit, so the same test is exact at the leaves.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from spendwatch.llm import ragged
from spendwatch.llm.words import mix64

FAN_OUT = 4
_WORDS_PER_BATCH = 1 << 17


class _Level(NamedTuple):
    """One tree level. The children of node ``i`` start at ``i * FAN_OUT`` in the level below."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> "_Level":
        starts = np.arange(0, len(self.bitmaps), FAN_OUT)
        ufuncs = np.bitwise_or, np.minimum, np.maximum
        return _Level(
            *(ufunc.reduceat(values, starts) for ufunc, values in zip(ufuncs, self))
        )


def build_bitmaps(sets: pa.ListArray) -> np.ndarray:
    """Build a row of 64-bit words per set, with a bit for each value found in two or more sets."""
    values = sets.flatten().to_numpy()
    set_ids = ragged.segment_ids(sets.offsets.to_numpy())
    _, value_ids, counts = np.unique(values, return_inverse=True, return_counts=True)
    is_shared = counts > 1
    bits = (np.cumsum(is_shared) - 1)[value_ids[is_shared[value_ids]]]
    words_per_set = int(is_shared.sum()) // 64 + 1
    words = np.zeros(len(sets) * words_per_set, np.uint64)
    word_indices = set_ids[is_shared[value_ids]] * words_per_set + bits // 64
    np.add.at(words, word_indices, np.uint64(1) << (bits % 64).astype(np.uint64))
    return words.reshape(-1, words_per_set)


def find_similar_pairs(
    sets: pa.ListArray,
    sizes: np.ndarray,
    left: np.ndarray,
    right: np.ndarray | None,
    percent: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Find pairs of ``left`` and ``right`` rows with a Jaccard similarity of at least ``percent``.

    If ``right`` is None, ``left`` is self-joined. Sets must be non-empty. ``sizes`` also count the
    tokens that were omitted because they are unique to one set.
    """
    bitmaps = build_bitmaps(sets)
    # Similar sets usually have the same MinHash, so sorting by it makes them adjacent in the tree.
    min_hashes = np.minimum.reduceat(
        mix64(sets.values.to_numpy()), sets.offsets.to_numpy()[:-1]
    )
    sides = (left, left if right is None else right)
    leaves = [rows[np.lexsort((sizes[rows], min_hashes[rows]))] for rows in sides]
    levels = [[_Level(bitmaps[rows], sizes[rows], sizes[rows]) for rows in leaves]]
    while any(len(level.bitmaps) > 1 for level in levels[-1]):
        levels.append([level.parents() for level in levels[-1]])
    batch_size = max(1, _WORDS_PER_BATCH // (bitmaps.shape[1] * FAN_OUT**2))
    offsets = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)

    def descend(height: int, a: np.ndarray, b: np.ndarray):
        level_a, level_b = levels[height]
        is_valid = (a < len(level_a.bitmaps)) & (b < len(level_b.bitmaps))
        if right is None:
            is_valid &= a <= b if height else a < b
        a, b = a[is_valid], b[is_valid]
        n_common = np.bitwise_count(level_a.bitmaps[a] & level_b.bitmaps[b]).sum(
            axis=1, dtype=np.int64
        )
        overlap = np.minimum(
            n_common, np.minimum(level_a.largest[a], level_b.largest[b])
        )
        can_match = 100 * overlap >= percent * (
            level_a.smallest[a] + level_b.smallest[b] - overlap
        )
        a, b = a[can_match], b[can_match]
        if height == 0:
            yield leaves[0][a], leaves[1][b]
            return
        for start in range(0, len(a), batch_size):
            parents = (
                a[start : start + batch_size, None],
                b[start : start + batch_size, None],
            )
            children = (
                (nodes * FAN_OUT + offset).ravel()
                for nodes, offset in zip(parents, offsets)
            )
            yield from descend(height - 1, *children)

    return descend(len(levels) - 1, np.array([0]), np.array([0]))
