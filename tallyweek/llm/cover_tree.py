"""Cover trees over integer vectors, and dual-tree maximum inner product search.

See Curtin and Ram, "Dual-tree fast exact max-kernel search" (2014). If a query lies within ``a`` of
the point ``p`` and a vector within ``b`` of the point ``r``, their inner product is at most
``<p, r> + a|r| + b|p| + ab``. A node pair is pruned when this bound is below the lowest k-th best score
among the queries under the query node.
"""

from typing import NamedTuple

import numpy as np

from tallyweek.llm.arrays import lengths_to_offsets, concat_ranges

RADIUS_SHRINK_FACTOR = 1.3
SCORE_BATCH_SIZE = 1024
LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1


class CoverTree(NamedTuple):
    """Array-backed cover tree. Each node covers ``counts`` contiguous vectors, starting with its centre.

    Node 0 is the root. A node's ``child_counts`` children are stored contiguously from ``first_children``.
    """

    ids: np.ndarray
    vectors: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    first_children: np.ndarray
    child_counts: np.ndarray
    radii: np.ndarray


def build_tree(ids: np.ndarray, vectors: np.ndarray, leaf_size: int = 32) -> CoverTree:
    """Build a cover tree whose children cover their parent at its radius divided by ``RADIUS_SHRINK_FACTOR``.

    Sibling centres are separated by more than that distance.
    """
    points = vectors.astype(np.float64)
    order = np.arange(len(ids))
    node_ranges, node_metadata = [(0, len(ids))], []
    for start, count in node_ranges:
        members = order[start : start + count]
        centred = points[members] - points[members[0]]
        sq_norms = np.einsum("ij,ij->i", centred, centred)
        radius = float(np.sqrt(sq_norms.max()))
        first_child = len(node_ranges)
        if count > leaf_size and radius > 0:
            permutation, sizes = _farthest_point_cover(
                centred, sq_norms, radius / RADIUS_SHRINK_FACTOR
            )
            members[:] = members[permutation]
            node_ranges.extend(
                zip(
                    (start + lengths_to_offsets(sizes)[:-1]).tolist(),
                    sizes.tolist(),
                    strict=True,
                )
            )
        node_metadata.append((first_child, len(node_ranges) - first_child, radius))
    columns = [*zip(*node_ranges, strict=True), *zip(*node_metadata, strict=True)]
    return CoverTree(ids[order], vectors[order], *map(np.array, columns))


def _farthest_point_cover(
    points: np.ndarray, sq_norms: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Cover the points by farthest-first traversal. Return point indices grouped by centre, and cluster sizes."""
    min_sq_distances = sq_norms.copy()
    assignments = np.zeros(len(points), np.int64)
    is_non_centre = np.ones(len(points), bool)
    is_non_centre[0], num_centres = False, 1
    while min_sq_distances[farthest := min_sq_distances.argmax()] > radius**2:
        sq_distances = sq_norms + sq_norms[farthest] - 2 * (points @ points[farthest])
        sq_distances[farthest], is_non_centre[farthest] = 0, False
        is_closer = sq_distances < min_sq_distances
        min_sq_distances[is_closer], assignments[is_closer] = (
            sq_distances[is_closer],
            num_centres,
        )
        num_centres += 1
    return np.lexsort((is_non_centre, assignments)), np.bincount(assignments)


def score_upper_bounds(
    products: np.ndarray,
    query_norm: float,
    query_radius: float,
    norms: np.ndarray,
    radii: np.ndarray,
) -> np.ndarray:
    """Return an upper bound, per ball, on the score of any query within ``query_radius`` of a query centre.

    ``products`` holds the inner products of the query centre with the ball centres.
    """
    tolerance = 1e-9 * (query_norm + query_radius) * (norms + radii)
    return np.maximum(
        products
        + query_radius * norms
        + radii * (query_norm + query_radius)
        + tolerance,
        LOWEST,
    )


def find_candidate_balls(
    queries: CoverTree, floors: np.ndarray, centres: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """Traverse the query tree to find the balls in which some query may reach its minimum score in ``floors``."""
    num_dims = min(queries.vectors.shape[1], centres.shape[1])
    norms = np.linalg.norm(centres, axis=1)
    is_candidate = np.zeros(len(centres), bool)
    stack = [(0, np.arange(len(centres)))]
    while stack:
        query_node, balls = stack.pop()
        start, balls = queries.starts[query_node], balls[~is_candidate[balls]]
        query_centre = queries.vectors[start].astype(np.float64)
        products = centres[balls, :num_dims] @ query_centre[:num_dims]
        bounds = score_upper_bounds(
            products,
            np.linalg.norm(query_centre),
            queries.radii[query_node],
            norms[balls],
            radii[balls],
        )
        balls = balls[
            bounds >= float(floors[start : start + queries.counts[query_node]].min())
        ]
        if queries.child_counts[query_node] == 0:
            is_candidate[balls] = True
        elif len(balls):
            stack.extend(
                (queries.first_children[query_node] + i, balls)
                for i in range(queries.child_counts[query_node])
            )
    return np.flatnonzero(is_candidate)


class DualTreeSearch:
    """Find the top ``k`` vectors in ``data`` by inner product for each query, breaking ties by smaller id.

    ``floors`` are per-query lower bounds, already met by ``k`` results elsewhere; lower scores are pruned.
    """

    def __init__(
        self,
        queries: CoverTree,
        data: CoverTree,
        k: int,
        skip_own_id: bool,
        floors: np.ndarray | int = LOWEST,
    ):
        self.queries = queries
        self.data = data
        self.k = k
        self.skip_own_id = skip_own_id
        # The shorter vectors are implicitly zero-padded, so extra dimensions do not affect the score.
        self.width = min(queries.vectors.shape[1], data.vectors.shape[1])
        self.query_points = queries.vectors[:, : self.width].astype(np.float64)
        self.data_points = data.vectors[:, : self.width].astype(np.float64)
        self.query_norms, self.data_norms = (
            np.linalg.norm(x, axis=1) for x in (self.query_points, self.data_points)
        )
        self.fits_double = self.query_norms.max() * self.data_norms.max() < 2.0**52

        shape = len(queries.ids), k
        self.scores = np.full(shape, np.reshape(floors, (-1, 1)))
        self.ids = np.full(shape, HIGHEST)
        self.is_found = np.zeros(shape, bool)
        self.pairs_scored = 0

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the search and return the query id, vector id and score of every result."""
        stack = [(0, np.zeros(1, np.int64))]
        while stack:
            query_node, data_nodes = stack.pop()
            children = self.queries.first_children[query_node] + np.arange(
                self.queries.child_counts[query_node]
            )
            data_nodes, bounds = self._descend(
                query_node,
                data_nodes,
                self.queries.radii[query_node] if len(children) else 0.0,
            )
            if len(children) == 0:
                self._score_leaves(query_node, data_nodes, bounds)
            elif len(data_nodes):
                self._seed(query_node, data_nodes[bounds.argmax()])
                stack.extend((child, data_nodes) for child in children)
        return (
            self.queries.ids[self.is_found.nonzero()[0]],
            self.ids[self.is_found],
            self.scores[self.is_found],
        )

    def _descend(
        self, query_node: int, data_nodes: np.ndarray, max_radius: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Prune and expand the data nodes until no internal node's radius exceeds ``max_radius``."""
        query_centre = self.queries.starts[query_node]
        query_radius = self.queries.radii[query_node]
        while True:
            centres = self.data.starts[data_nodes]
            radii = self.data.radii[data_nodes]
            products = self.data_points[centres] @ self.query_points[query_centre]
            bounds = score_upper_bounds(
                products,
                self.query_norms[query_centre],
                query_radius,
                self.data_norms[centres],
                radii,
            )
            is_candidate = bounds >= self._worst(query_node)
            data_nodes = data_nodes[is_candidate]
            bounds = bounds[is_candidate]
            should_expand = (self.data.child_counts[data_nodes] > 0) & (
                radii[is_candidate] > max_radius
            )
            if not should_expand.any():
                return data_nodes, bounds
            children = concat_ranges(
                self.data.first_children[data_nodes[should_expand]],
                self.data.child_counts[data_nodes[should_expand]],
            )
            data_nodes = np.concatenate([data_nodes[~should_expand], children])

    def _seed(self, query_node: int, data_node: int) -> None:
        """Score a few likely matches so that the query node's children can prune before reaching a leaf."""
        start = self.data.starts[data_node]
        self._score(
            self._rows(query_node),
            np.arange(start, min(start + self.k + 1, len(self.data.ids))),
        )

    def _score_leaves(
        self, query_node: int, leaves: np.ndarray, bounds: np.ndarray
    ) -> None:
        """Score leaves in descending order of upper bound, in growing batches, pruning after each batch."""
        order = np.argsort(-bounds)
        leaves = leaves[order]
        bounds = bounds[order]
        batch_size = 4 * self.k
        while len(leaves):
            num_leaves = 1 + self.data.counts[leaves].cumsum().searchsorted(batch_size)
            self._score(
                self._rows(query_node),
                concat_ranges(
                    self.data.starts[leaves[:num_leaves]],
                    self.data.counts[leaves[:num_leaves]],
                ),
            )
            is_candidate = bounds[num_leaves:] >= self._worst(query_node)
            leaves = leaves[num_leaves:][is_candidate]
            bounds = bounds[num_leaves:][is_candidate]
            batch_size = min(4 * batch_size, SCORE_BATCH_SIZE)

    def _score(self, rows: np.ndarray, columns: np.ndarray) -> None:
        columns = columns[np.argsort(self.data.ids[columns])]
        for row in range(0, len(rows), SCORE_BATCH_SIZE):
            for column in range(0, len(columns), 2 * SCORE_BATCH_SIZE):
                self._keep_best(
                    rows[row : row + SCORE_BATCH_SIZE],
                    columns[column : column + 2 * SCORE_BATCH_SIZE],
                )

    def _keep_best(self, rows: np.ndarray, columns: np.ndarray) -> None:
        scores = self._products(rows, columns)
        ids = self.data.ids[columns]
        kth_score = self.scores[rows, -1:]
        kth_id = self.ids[rows, -1:]
        is_better = (scores > kth_score) | ((scores == kth_score) & (ids <= kth_id))
        if self.skip_own_id:
            is_better &= ids != self.queries.ids[rows, None]
        is_candidate = is_better.any(axis=0)
        if not is_candidate.any():
            return
        scores = scores[:, is_candidate]
        ids = ids[is_candidate]
        is_better = is_better[:, is_candidate]
        for existing_ids, is_found in zip(
            self.ids[rows].T, self.is_found[rows].T, strict=True
        ):
            is_better &= ~(is_found[:, None] & (ids == existing_ids[:, None]))

        scores = np.hstack([self.scores[rows], np.where(is_better, scores, LOWEST)])
        ids = np.hstack([self.ids[rows], np.where(is_better, ids, HIGHEST)])
        is_found = np.hstack([self.is_found[rows], is_better])
        top_k_indices = np.lexsort((~is_found, ids, ~scores))[:, : self.k]
        for target, merged in (
            (self.scores, scores),
            (self.ids, ids),
            (self.is_found, is_found),
        ):
            target[rows] = np.take_along_axis(merged, top_k_indices, axis=1)

    def _products(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        self.pairs_scored += len(rows) * len(columns)
        if self.fits_double:
            return (self.query_points[rows] @ self.data_points[columns].T).astype(
                np.int64
            )
        left = self.queries.vectors[rows, : self.width]
        right = self.data.vectors[columns, : self.width]
        magnitude_bounds = (
            np.abs(self.query_points[rows]) @ np.abs(self.data_points[columns]).T
        )
        products = left @ right.T
        for row, column in np.argwhere(magnitude_bounds >= 2.0**62):
            products[row, column] = min(
                max(left[row].astype(object) @ right[column].astype(object), LOWEST),
                HIGHEST,
            )
        return products

    def _rows(self, query_node: int) -> np.ndarray:
        return self.queries.starts[query_node] + np.arange(
            self.queries.counts[query_node]
        )

    def _worst(self, query_node: int) -> float:
        return float(self.scores[self._rows(query_node), -1].min())
