"""A cover tree over one shard of normalized vectors (Beygelzimer, Kakade, Langford, 2006).

Distances are Euclidean between unit vectors, so they are at most 2 and decrease as cosine
similarity increases. Each level covers the nodes of its parent level with balls of half the radius,
and a node shares its centre with its first child. Points are stored in depth-first order, so each
node is a contiguous range of points that starts with its centre.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from revtally.llm.arrays import concat_ranges, run_start_mask

# Maximum depth. Points not separated by the last level become leaves of the same node.
LEVELS = 8

# Bounds are relaxed by this tolerance so that rounding error never prunes a valid pair.
_TOLERANCE = 1e-9
_CELLS_PER_STEP = 1 << 20
# With much smaller batches, per-step overhead outweighs the computation.
_POINTS_PER_STEP = 128

Block = tuple[np.ndarray, np.ndarray, np.ndarray]


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def build_tree_layout(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the depth-first order of unit vectors and the first level at which each is a centre."""
    order, levels = [], []

    def build_subtree(members: np.ndarray, level: int, centre_level: int) -> None:
        if len(members) == 1 or level == LEVELS:
            order.extend(members)
            levels.extend([centre_level] + [LEVELS] * (len(members) - 1))
            return
        for ball in _greedy_ball_cover(points[members], 2 / 2**level):
            build_subtree(members[ball], level + 1, level if ball[0] else centre_level)

    build_subtree(np.arange(len(points)), 1, 0)
    return np.array(order), np.array(levels)


def _greedy_ball_cover(points: np.ndarray, radius: float) -> Iterator[np.ndarray]:
    """Repeatedly yield the indices of uncovered points within `radius` of the first uncovered one."""
    indices = np.arange(len(points))
    while len(indices):
        uncovered = np.ones(len(indices), bool)
        for centre, within_radius in enumerate(
            points[:_POINTS_PER_STEP] @ points.T >= 1 - radius**2 / 2
        ):
            if uncovered[centre]:
                (ball,) = (within_radius & uncovered).nonzero()
                uncovered[ball] = False
                yield indices[ball]
        points = points[uncovered]
        indices = indices[uncovered]


class CoverTree:
    """A cover tree over unit vectors ordered by `build_tree_layout`.

    A point may itself represent a ball, whose radius is given in `extents`.
    """

    def __init__(self, points: np.ndarray, levels: np.ndarray, extents: np.ndarray):
        self.points = points
        self.centres = [np.flatnonzero(levels <= level) for level in range(LEVELS + 1)]
        self.sizes = [np.diff(centres, append=len(points)) for centres in self.centres]
        self.children = [
            np.searchsorted(child_centres, np.append(parent_centres, len(points)))
            for parent_centres, child_centres in pairwise(self.centres)
        ]
        self.radii = []
        for level, (centres, sizes) in enumerate(zip(self.centres, self.sizes)):
            non_centre = levels > level
            max_distances = extents.copy()
            offsets = points[non_centre] - points[np.repeat(centres, sizes)[non_centre]]
            max_distances[non_centre] += np.linalg.norm(offsets, axis=1)
            self.radii.append(np.maximum.reduceat(max_distances, centres))

    def below(self, level: int, nodes: np.ndarray) -> np.ndarray:
        """Return the children of the given nodes at `level`."""
        child_offsets = self.children[level]
        return concat_ranges(
            child_offsets[nodes], child_offsets[nodes + 1] - child_offsets[nodes]
        )

    def balls(
        self, level: int, nodes: np.ndarray, margin: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the centres of the given nodes and their covering radii plus `margin`."""
        return (
            self.points[self.centres[level][nodes]],
            self.radii[level][nodes, None] + margin,
        )


def dual_traversal(
    left: CoverTree, right: CoverTree, max_distance: float
) -> Iterator[Block]:
    """Yield each cross-tree pair of points whose balls are within `max_distance`, exactly once.

    A node pair is pruned when its centres are further apart than `max_distance` plus both covering
    radii. Each block holds point indices in `left`, point indices in `right`, and a boolean matrix
    marking the pairs that are in range.
    """

    def visit(
        level: int, left_nodes: np.ndarray, right_nodes: np.ndarray
    ) -> Iterator[Block]:
        # Inner levels only prune, so float32 is enough given a margin for worst-case rounding error.
        dtype = np.float64 if level == LEVELS else np.float32
        right_coords = _augment_coordinates(
            *right.balls(level, right_nodes, max_distance / 2), dtype, swap=True
        ).T
        threshold = 1 - max(_TOLERANCE, 4 * len(right_coords) * np.finfo(dtype).eps)
        batch_size = max(_CELLS_PER_STEP // len(right_nodes), 1)
        for start in range(0, len(left_nodes), batch_size):
            batch = left_nodes[start : start + batch_size]
            in_range = (
                _augment_coordinates(*left.balls(level, batch, max_distance / 2), dtype)
                @ right_coords
                >= threshold
            )
            matched_rows = np.flatnonzero(in_range.any(axis=1))
            if level == LEVELS:
                column_mask = in_range.any(axis=0)
                yield batch[matched_rows], right_nodes[column_mask], in_range[
                    matched_rows
                ][:, column_mask]
                continue
            for group in _batch_nodes(
                matched_rows, left.sizes[level][batch[matched_rows]]
            ):
                yield from descend(
                    level, batch[group], right_nodes[in_range[group].any(axis=0)]
                )

    def descend(
        level: int, left_nodes: np.ndarray, right_nodes: np.ndarray
    ) -> Iterator[Block]:
        # Skip to the leaves if all nodes are singletons: intermediate levels cannot prune further.
        if (
            left.sizes[level][left_nodes].max()
            == right.sizes[level][right_nodes].max()
            == 1
        ):
            return visit(
                LEVELS,
                left.centres[level][left_nodes],
                right.centres[level][right_nodes],
            )
        return visit(
            level + 1, left.below(level, left_nodes), right.below(level, right_nodes)
        )

    return visit(0, np.array([0]), np.array([0]))


def _batch_nodes(nodes: np.ndarray, sizes: np.ndarray) -> Iterator[np.ndarray]:
    """Batch nodes for traversal: one batch of all singletons, then runs of small subtrees."""
    is_singleton = sizes == 1
    batch_starts = np.flatnonzero(
        run_start_mask(np.cumsum(sizes[~is_singleton]) // _POINTS_PER_STEP)
    )
    return filter(
        len, [nodes[is_singleton], *np.split(nodes[~is_singleton], batch_starts)]
    )


def _augment_coordinates(
    centres: np.ndarray, radii: np.ndarray, dtype: type, swap: bool = False
) -> np.ndarray:
    """Append three coordinates so that the ball intersection test becomes a single dot product.

    Balls with unit centres a, b and radii r, s intersect if a.b + rs + r^2/2 + s^2/2 >= 1.
    """
    half_squares = radii * radii / 2
    ones = np.ones_like(radii)
    extra_columns = [ones, half_squares] if swap else [half_squares, ones]
    return np.hstack([centres, radii, *extra_columns], dtype=dtype)
