"""Space-partitioning trees that map similar unit vectors to the same shuffle key.

A tree has two levels. The first clusters the data into a few hundred cells. The second splits
each cell with orthogonal hyperplanes through its median, using more planes for larger cells.
This keeps bucket sizes stable as the catalog grows, while the tree itself stays small enough
to send to every task.
"""

from typing import NamedTuple

import numpy as np

_CELL_SHIFT = 32
_TREE_SHIFT = 48
# Deduplicate centroids at this precision so floating-point noise cannot decide cell assignment.
_CENTRE_DECIMALS = 4
# Sum coordinates in fixed point so that centroids do not depend on row order.
_FIXED_POINT_SCALE = 1 << 24
# np.pad widths that prepend a zero column for the probe that crosses no hyperplane.
_OWN = ((0, 0), (1, 0))


class Tree(NamedTuple):
    """A partitioning tree with a centroid, pivot and depth (hyperplane count) for each cell."""

    tree_id: int
    centres: np.ndarray
    pivots: np.ndarray
    depths: np.ndarray
    planes: np.ndarray

    def place(self, points: np.ndarray) -> np.ndarray:
        """Return the bucket ID of each unit vector. Bucket IDs are unique across trees."""
        cells = _nearest_centroid(points, self.centres)
        planes = self.planes[: self.depths.max()]
        codes = ((points - self.pivots[cells]) @ planes.T > 0) @ (
            1 << np.arange(len(planes))
        )
        return self._bucket(cells, codes & ((1 << self.depths[cells]) - 1))

    def probe(self, points: np.ndarray, n_probes: int) -> np.ndarray:
        """Return up to ``n_probes`` nearest buckets per point, its own first. IDs may repeat."""
        if n_probes == 1:
            return self.place(points)[:, None]
        cell_costs = (self.centres**2).sum(axis=1) - 2 * points @ self.centres.T
        planes = self.planes[: self.depths.max()]
        bits = 1 << np.arange(len(planes))
        costs = []
        buckets = []
        for cells in np.argsort(cell_costs, axis=1)[:, :n_probes].T:
            margins = (points - self.pivots[cells]) @ planes.T
            used = np.arange(len(planes)) < self.depths[cells, None]
            codes = ((margins > 0) & used) @ bits
            buckets.append(
                self._bucket(cells[:, None], codes[:, None] ^ np.pad(bits * used, _OWN))
            )
            flip_costs = np.pad(np.where(used, margins**2, np.inf), _OWN)
            costs.append(np.take_along_axis(cell_costs, cells[:, None], 1) + flip_costs)
        nearest = np.argsort(np.hstack(costs), axis=1, kind="stable")[:, :n_probes]
        return np.take_along_axis(np.hstack(buckets), nearest, 1)

    def leads_to(
        self,
        points: np.ndarray,
        targets: np.ndarray,
        has_duplicate: np.ndarray,
        n_probes: int,
    ) -> np.ndarray:
        """Return whether each point probes the bucket of its corresponding target.

        If the target has a near-duplicate, matching its cell is enough: near-duplicates spread
        across all buckets of a cell, and any of them is an equally good result.
        """
        xor = self.probe(points, n_probes) ^ self.place(targets)[:, None]
        return (np.where(has_duplicate[:, None], xor >> _CELL_SHIFT, xor) == 0).any(
            axis=1
        )

    def reach(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find all buckets within each point's radius, as ``(point indices, bucket IDs)``."""
        cell_costs = (self.centres**2).sum(axis=1) - 2 * points @ self.centres.T
        nearest_cells = cell_costs.argmin(axis=1)
        centroid_dists = np.linalg.norm(self.centres[:, None] - self.centres, axis=2)[
            nearest_cells
        ]
        in_range = (
            cell_costs - cell_costs.min(axis=1, keepdims=True)
            <= 2 * centroid_dists * radii[:, None]
        )

        matched_rows, matched_buckets = [], []
        for cell, depth in enumerate(self.depths):
            rows = np.flatnonzero(in_range[:, cell])
            codes = np.zeros(len(rows), np.int64)
            budget = radii[rows] ** 2
            for bit, plane in enumerate(self.planes[:depth]):
                margins = ((points - self.pivots[cell]) @ plane)[rows]
                codes |= (margins > 0).astype(np.int64) << bit
                crosses_plane = margins**2 <= budget
                rows = np.concatenate([rows, rows[crosses_plane]])
                codes = np.concatenate([codes, codes[crosses_plane] ^ (1 << bit)])
                budget = np.concatenate([budget, (budget - margins**2)[crosses_plane]])
            matched_rows.append(rows)
            matched_buckets.append(self._bucket(cell, codes))
        return np.concatenate(matched_rows), np.concatenate(matched_buckets)

    def _bucket(self, cells: np.ndarray | int, codes: np.ndarray) -> np.ndarray:
        return (self.tree_id << _TREE_SHIFT) | (cells << _CELL_SHIFT) | codes


def init_centroids(
    sample: np.ndarray, n_cells: int, tree_id: int, seed: int
) -> np.ndarray:
    """Sample up to ``n_cells`` distinct initial centroids, independently for each tree."""
    candidates = _distinct_centroids(sample)
    rng = np.random.default_rng([seed, tree_id])
    return rng.choice(candidates, min(n_cells, len(candidates)), replace=False)


def compute_cell_totals(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return a ``[count, *coordinate_sums]`` row per centroid, additive across batches."""
    cells = _nearest_centroid(points, centroids)
    columns = np.rint(points.T * _FIXED_POINT_SCALE)
    totals = [
        np.bincount(cells, weights, len(centroids)) for weights in (None, *columns)
    ]
    return np.column_stack(totals).astype(np.int64)


def compute_centroids(totals: np.ndarray) -> np.ndarray:
    """Compute the centroid of each non-empty cell from :func:`compute_cell_totals` output."""
    totals = totals[totals[:, 0] > 0]
    return _distinct_centroids(totals[:, 1:] / totals[:, :1] / _FIXED_POINT_SCALE)


def build_tree(
    tree_id: int,
    centroids: np.ndarray,
    max_buckets: np.ndarray,
    sample: np.ndarray,
    seed: int,
) -> Tree:
    """Build a tree that splits each cell at its sample median into at most ``max_buckets``."""
    cells = _nearest_centroid(sample, centroids)
    pivots = centroids.copy()
    dim = sample.shape[1]
    for cell in np.unique(cells):
        pivots[cell] = _median(sample[cells == cell])
    axes = np.random.default_rng([seed, tree_id]).normal(
        size=(dim, min(dim, _CELL_SHIFT))
    )
    planes = np.linalg.qr(axes)[0].T
    depths = np.minimum(np.log2(np.maximum(max_buckets, 1)), len(planes)).astype(
        np.int64
    )
    return Tree(tree_id, centroids, pivots, depths, planes)


def assign_buckets(trees: list[Tree], points: np.ndarray) -> np.ndarray:
    """Return a matrix of bucket IDs with one row per point and one column per tree."""
    return np.column_stack([tree.place(points) for tree in trees])


def _median(points: np.ndarray) -> np.ndarray:
    return np.sort(points, axis=0)[len(points) // 2]


def _distinct_centroids(points: np.ndarray) -> np.ndarray:
    return np.unique(points.round(_CENTRE_DECIMALS), axis=0)


def _nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    blocks = np.split(points, range(512, len(points), 512))
    return np.concatenate(
        [(block @ centroids.T - half_sq_norms).argmax(axis=1) for block in blocks]
    )
