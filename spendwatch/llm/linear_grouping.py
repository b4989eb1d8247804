"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981) and best fit.

1. Sort the large items into groups of equal cardinality and round each up to its group's maximum,
   leaving only a few distinct sizes.
2. Solve a linear program for the number of bins that use each configuration of those sizes.
3. Fill the slots of each configuration with the actual items.
4. Pack the small items, and large items left over from fractional bins, by best-fit decreasing.
"""

from collections import defaultdict

import numpy as np

PIVOTS_PER_SIZE = 12
_TOLERANCE = 1e-6


def pack_lengths(
    lengths: np.ndarray, capacity: int, groups: int, large_share: float
) -> np.ndarray:
    """Return each item's bin id. Items are large if they exceed ``large_share * capacity``."""
    sizes = lengths.tolist()
    large = np.flatnonzero((lengths > large_share * capacity) & (lengths < capacity))
    pending_items = _SizeBuckets()
    for item in large.tolist():
        pending_items.put(sizes[item], item)

    bin_ids = np.full(len(sizes), -1)
    bins_by_space, n_bins = _SizeBuckets(), 0
    for slots, count in _solve_configuration_lp(
        *round_up_sizes(lengths[large], groups), capacity
    ):
        for _ in range(count):
            # Unused space in a slot carries over to the next slot.
            free_space = capacity - sum(slots)
            for slot_size in slots:
                free_space += slot_size
                if best_fit := pending_items.take_at_most(free_space):
                    free_space -= best_fit[0]
                    bin_ids[best_fit[1]] = n_bins
            bins_by_space.put(free_space, n_bins)
            n_bins += 1

    unassigned = np.flatnonzero(bin_ids < 0)
    for item in unassigned[np.argsort(-lengths[unassigned], kind="stable")].tolist():
        free_space, bin_id = bins_by_space.take_at_least(sizes[item]) or (
            capacity,
            n_bins,
        )
        n_bins = max(n_bins, bin_id + 1)
        bin_ids[item] = bin_id
        bins_by_space.put(free_space - sizes[item], bin_id)
    return bin_ids


def round_up_sizes(lengths: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray]:
    """Round lengths up within equal-count groups and return the distinct sizes and their counts."""
    longest_first = np.sort(lengths)[::-1]
    group_size = max(1, -(-len(lengths) // groups))
    group_starts = np.arange(len(lengths)) // group_size * group_size
    return np.unique(longest_first[group_starts], return_counts=True)


def _solve_configuration_lp(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[list[int], int]]:
    """Return each configuration's slot sizes, largest first, and its bin count, rounded down.

    Uses the simplex method with column generation (Gilmore and Gomory, 1961). Every basis is
    feasible, so stopping at the pivot limit may use extra bins but still meets the demand.
    """
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / (capacity // sizes))
    for _ in range(PIVOTS_PER_SIZE * len(sizes)):
        duals = inverse.sum(axis=0)
        entering = _find_best_configuration(sizes, duals, capacity)
        if duals @ entering <= 1 + _TOLERANCE:
            break
        direction = inverse @ entering
        candidates = np.flatnonzero(direction > _TOLERANCE)
        leaving = candidates[
            np.argmin((inverse @ demand)[candidates] / direction[candidates])
        ]
        pivot = inverse[leaving] / direction[leaving]
        inverse -= np.outer(direction, pivot)
        inverse[leaving], basis[leaving] = pivot, entering
    counts = np.floor(inverse @ demand + _TOLERANCE).astype(int).tolist()
    slots = (np.repeat(sizes, row)[::-1].tolist() for row in basis)
    return sorted(zip(slots, counts), reverse=True)


def _find_best_configuration(
    sizes: np.ndarray, duals: np.ndarray, capacity: int
) -> np.ndarray:
    """Return per-size counts for the highest-value bin, using a knapsack with binary splitting."""
    best_value, decisions = np.zeros(capacity + 1), []
    for size_idx in np.flatnonzero(duals > _TOLERANCE).tolist():
        copies = 1
        while (weight := copies * int(sizes[size_idx])) <= capacity:
            candidate_value = best_value[:-weight] + copies * duals[size_idx]
            decisions.append(
                (size_idx, copies, weight, candidate_value > best_value[weight:])
            )
            np.maximum(best_value[weight:], candidate_value, out=best_value[weight:])
            copies *= 2
    counts = np.zeros(len(sizes), int)
    free_space = capacity
    for size_idx, copies, weight, improved in reversed(decisions):
        if weight <= free_space and improved[free_space - weight]:
            counts[size_idx] += copies
            free_space -= weight
    return counts


class _SizeBuckets:
    """Values bucketed by small integer size, with a bitset for fast nearest-size lookups."""

    def __init__(self):
        self._values = defaultdict(list)
        self._used = 0

    def put(self, size: int, value: int) -> None:
        self._values[size].append(value)
        self._used |= 1 << size

    def take_at_most(self, size: int) -> tuple[int, int] | None:
        low_bits = self._used & ((2 << size) - 1)
        return self._take(low_bits.bit_length() - 1) if low_bits else None

    def take_at_least(self, size: int) -> tuple[int, int] | None:
        high_bits = self._used >> size
        return (
            self._take(size + (high_bits & -high_bits).bit_length() - 1)
            if high_bits
            else None
        )

    def _take(self, size: int) -> tuple[int, int]:
        bucket = self._values[size]
        if len(bucket) == 1:
            self._used ^= 1 << size
        return size, bucket.pop()
