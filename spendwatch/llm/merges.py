"""Vectorized byte-pair encoding (BPE) merges, applied in rounds over a flat array of symbols."""

from dataclasses import dataclass

import numpy as np

from spendwatch.llm import ragged

_NO_MERGE = np.iinfo(np.int32).max


@dataclass(frozen=True)
class MergeTable:
    """BPE merge rules: sorted pair ``keys``, their ``ranks`` and the merged token for each rank."""

    keys: np.ndarray
    ranks: np.ndarray
    results: np.ndarray
    longest_token: int

    @classmethod
    def of(cls, vocab: dict[str, int], merges: list[list[str]]) -> "MergeTable":
        triples = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in merges
        ]
        left, right, merged_ids = np.array(triples, np.int64).reshape(-1, 3).T
        ranks = np.arange(len(merged_ids))
        creation_rank = np.full(max(vocab.values()) + 1, -1)
        np.maximum.at(creation_rank, merged_ids, ranks)
        if (np.maximum(creation_rank[left], creation_rank[right]) >= ranks).any():
            raise ValueError("A merge uses a token that a later merge makes.")
        # Append a maximal sentinel key so that binary search always returns a valid index.
        keys = np.append(left << 32 | right, np.iinfo(np.int64).max)
        order = np.argsort(keys)
        return cls(
            keys[order], order.astype(np.int32), merged_ids, max(map(len, vocab))
        )

    def apply(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge ``symbols`` within words delimited by ``bounds``; return tokens and new bounds."""
        tokens = symbols.astype(np.int64)
        in_output = np.ones(len(tokens), bool)
        ends_word = np.zeros(len(tokens), bool)
        ends_word[bounds[bounds > 0] - 1] = True

        # ``active`` indexes symbols of unfinished words; ``rank`` is the merge rank of each symbol
        # paired with the next.
        active = np.arange(len(tokens))
        rank = np.full(len(tokens), _NO_MERGE, np.int32)
        stale = np.ones(len(tokens), bool)
        while len(active):
            pairs = np.flatnonzero(stale & ~ends_word)
            rank[pairs] = self._rank(tokens[active[pairs]], tokens[active[pairs + 1]])
            starts_word = np.roll(ends_word, 1)
            word_offsets = np.flatnonzero(starts_word)
            unfinished = np.minimum.reduceat(rank, word_offsets) < _NO_MERGE
            is_active = np.repeat(unfinished, np.diff(word_offsets, append=len(rank)))

            to_merge = self._due(rank, starts_word)
            tokens[active[to_merge]] = self.results[rank[to_merge]]
            in_output[active[to_merge + 1]] = is_active[to_merge + 1] = False
            ends_word[to_merge] = ends_word[to_merge + 1]
            rank[to_merge] = _NO_MERGE
            stale[:] = False
            stale[to_merge] = stale[to_merge - 1] = True
            keep = np.flatnonzero(is_active)
            active = active[keep]
            rank = rank[keep]
            ends_word = ends_word[keep]
            stale = stale[keep]
        return tokens[in_output], ragged.lengths_to_bounds(in_output)[bounds]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        indices = np.searchsorted(self.keys, keys)
        return np.where(self.keys[indices] == keys, self.ranks[indices], _NO_MERGE)

    def _due(self, rank: np.ndarray, starts_word: np.ndarray) -> np.ndarray:
        """Return this round's pairs: the lowest-ranked in each word, or in part of a long word.

        Pairs can only compete for a symbol within the maximum token length of each other. Words
        are therefore split into blocks of that length, and a block merges unless an adjacent block
        has a lower rank. This makes the number of rounds nearly independent of word length.
        """
        starts_block = starts_word.copy()
        starts_block[:: self.longest_token] = True
        offsets = np.flatnonzero(starts_block)
        block_min = np.minimum.reduceat(rank, offsets)
        min_rank = np.minimum(block_min, _NO_MERGE - 1)
        mid_word = np.flatnonzero(~starts_word[offsets])
        min_rank[mid_word] = np.minimum(min_rank[mid_word], block_min[mid_word - 1])
        min_rank[mid_word - 1] = np.minimum(min_rank[mid_word - 1], block_min[mid_word])
        pairs = np.flatnonzero(
            rank == np.repeat(min_rank, np.diff(offsets, append=len(rank)))
        )

        # In a run of overlapping pairs such as "aaaa", merge every other pair, from the first.
        run_start = np.maximum.accumulate(
            np.where(np.diff(pairs, prepend=-2) > 1, pairs, 0)
        )
        return pairs[
            ((pairs - run_start) & 1 == 0) & (rank[run_start - 1] != rank[run_start])
        ]
