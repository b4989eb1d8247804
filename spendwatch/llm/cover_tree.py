"""Find all close pairs of unit vectors within one task using a dual cover tree traversal.

A node's children cover its points with balls of half its radius, and it shares its centre with
its first child (Beygelzimer, Kakade and Langford, 2006). A pair of nodes is pruned if their centres
are farther apart than the search distance plus both covering radii (Curtin et al., 2013).

Single precision, which costs half as much, is used to build the trees and prune distant nodes.
Radii and the cosines of all remaining pairs use double precision, so no pairs are missed.
"""

from collections.abc import Iterator

import numpy as np

from spendwatch.llm import ragged

LEAF_POINTS = 8
# Added to every bound so that rounding errors cannot prune a valid pair.
DISTANCE_TOLERANCE = 1e-6
_ROWS_PER_BATCH = 128

# Parallel arrays of left point indices, right point indices and cosine similarities.
ClosePairs = tuple[np.ndarray, np.ndarray, np.ndarray]


def cosine_to_distance(cosine):
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def greedy_cover(unit_vectors: np.ndarray, radius: float) -> np.ndarray:
    """Assign each point to the first centre within ``radius``. Uncovered points become centres."""
    assignments = np.full(len(unit_vectors), -1)
    unassigned = np.arange(len(unit_vectors))
    while len(unassigned):
        in_radius = unit_vectors[:_ROWS_PER_BATCH] @ unit_vectors.T >= 1 - radius**2 / 2
        np.fill_diagonal(in_radius, True)
        covers_later = np.triu(in_radius[:, : len(in_radius)], 1)
        for row in np.flatnonzero(covers_later.any(axis=1)):
            if in_radius[row, row]:
                in_radius[covers_later[row]] = False
        covered = in_radius.any(axis=0)
        assignments[unassigned[covered]] = unassigned[
            in_radius[:, covered].argmax(axis=0)
        ]
        unassigned = unassigned[~covered]
        unit_vectors = unit_vectors[~covered]
    return assignments


class CoverTree:
    """A cover tree whose first nodes are the input points. ``top`` lists the top-level nodes."""

    def __init__(self, unit_vectors: np.ndarray, top_radius: float):
        self._unit = unit_vectors
        self._rough_unit = unit_vectors.astype(np.float32)
        self._inner: list[tuple[int, float, np.ndarray]] = []
        points = np.arange(len(unit_vectors))
        self.top = self._level(points, top_radius)
        centres, radii, children = zip(*self._inner) if self._inner else ((), (), ())
        self.centres = np.concatenate([unit_vectors, unit_vectors[list(centres)]])
        self.rough_centres = self.centres.astype(np.float32)
        self.radii = np.append(np.zeros(len(points)), radii)
        self._children = np.concatenate([points, *children])
        self._bounds = ragged.lengths_to_bounds(
            [1] * len(points) + [len(ids) for ids in children]
        )

    def children(self, nodes: np.ndarray) -> np.ndarray:
        """Return the children of all the given nodes. A leaf is its own child."""
        starts = self._bounds[nodes]
        return self._children[
            ragged.concat_ranges(starts, self._bounds[nodes + 1] - starts)
        ]

    def _level(self, points: np.ndarray, radius: float) -> np.ndarray:
        if len(points) <= LEAF_POINTS or radius < DISTANCE_TOLERANCE:
            return points
        assignments = greedy_cover(self._rough_unit[points], radius)
        sizes = np.bincount(assignments, minlength=len(points))
        balls = (points[assignments == centre] for centre in np.flatnonzero(sizes > 1))
        inner_nodes = [self._node(ball, radius) for ball in balls]
        return np.append(points[sizes == 1], np.array(inner_nodes, int))

    def _node(self, points: np.ndarray, radius: float) -> int:
        children = self._level(points, radius / 2)
        covering_radius = cosine_to_distance(
            (self._unit[points] @ self._unit[points[0]]).min()
        )
        self._inner.append((points[0], covering_radius + DISTANCE_TOLERANCE, children))
        return len(self._unit) + len(self._inner) - 1


def find_close_pairs(
    left: CoverTree, right: CoverTree, max_dist: float
) -> Iterator[ClosePairs]:
    """Yield all pairs of left and right points within ``max_dist``, up to ``DISTANCE_TOLERANCE``.

    Sibling nodes are compared with all their remaining candidates in one matrix multiplication.
    """
    max_dist += DISTANCE_TOLERANCE
    # Twice the maximum single-precision rounding error in the cosine of two unit vectors.
    error_bound = (left.centres.shape[1] + 2) * float(np.finfo(np.float32).eps)

    def traverse(siblings: np.ndarray, candidates: np.ndarray) -> Iterator[ClosePairs]:
        right_centres = right.rough_centres[candidates]
        max_radius = right.radii[candidates].max()
        for start in range(0, len(siblings), _ROWS_PER_BATCH):
            a = siblings[start : start + _ROWS_PER_BATCH]
            # The largest radius gives a cheap initial bound for the whole row.
            min_cosine = 1 - (max_dist + left.radii[a, None] + max_radius) ** 2 / 2
            may_match = left.rough_centres[a] @ right_centres.T >= np.float32(
                min_cosine - error_bound
            )
            if not (has_candidate := may_match.any(axis=1)).any():
                continue
            a = a[has_candidate]
            b = candidates[may_match.any(axis=0)]
            cosines = left.centres[a] @ right.centres[b].T
            pair_indices = np.flatnonzero(cosines >= min_cosine[has_candidate])
            rows, columns = np.divmod(pair_indices, len(b))
            a = a[rows]
            b = b[columns]
            cosines = cosines.take(pair_indices)
            left_radii = left.radii[a]
            right_radii = right.radii[b]
            in_range = (
                cosine_to_distance(cosines) <= max_dist + left_radii + right_radii
            )
            left_is_leaf = in_range & (left_radii == 0)
            if (is_match := left_is_leaf & (right_radii == 0)).any():
                yield a[is_match], b[is_match], cosines[is_match]
            if (expand := left_is_leaf & ~is_match).any():
                yield from traverse(
                    np.unique(a[expand]), right.children(np.unique(b[expand]))
                )
            a = a[in_range & ~left_is_leaf]
            b = b[in_range & ~left_is_leaf]
            for node in np.unique(a)[:, None]:
                yield from traverse(left.children(node), right.children(b[a == node]))

    return traverse(left.top, right.top)
