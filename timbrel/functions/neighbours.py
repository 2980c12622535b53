"""Nearest-neighbour search by angular distance within one block of queries and items."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from timbrel.functions.arrow import to_matrix
from timbrel.functions.vectors import DISTANCE_DECIMALS

_PAIRS_PER_STEP = 1 << 17


def directions(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalise a vector column. Vectors whose norm is 0 or overflows become zero rows."""
    matrix = to_matrix(vectors)
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]
    has_valid_norm = (norms > 0) & (norms < np.inf)
    return np.divide(matrix, norms, out=np.zeros_like(matrix), where=has_valid_norm)


def closest(queries: pa.Table, items: pa.Table, k: int) -> pa.Table:
    """Return up to ``k`` nearest items per query: ``query_id``, ``distance`` and item columns.

    Ties in rounded distance are broken by lowest ``id``. Items in a query's ``excluded`` list
    are never returned for that query.
    """
    items = items.sort_by("id")
    query_vectors = directions(queries["vector"])
    item_vectors = directions(items["vector"])
    excluded_rows, excluded_cols = _excluded_pairs(queries, items)

    batch_size = max(_PAIRS_PER_STEP // len(item_vectors), 16)
    query_rows, item_rows = [], []
    for start in range(0, len(query_vectors), batch_size):
        cosines = query_vectors[start : start + batch_size] @ item_vectors.T
        batch_exclusions = slice(
            *np.searchsorted(excluded_rows, [start, start + batch_size])
        )
        cosines[
            excluded_rows[batch_exclusions] - start, excluded_cols[batch_exclusions]
        ] = -np.inf
        indices, is_valid = _nearest_columns(cosines, k)
        query_rows.append(np.nonzero(is_valid)[0] + start)
        item_rows.append(indices[is_valid])
    query_rows = np.concatenate(query_rows)
    item_rows = np.concatenate(item_rows)

    # Recompute each selected pair's distance: rounding in a matrix product depends on position.
    distances = _angular_distance(
        np.einsum("ij,ij->i", query_vectors[query_rows], item_vectors[item_rows])
    )
    hits = items.take(item_rows).add_column(0, "distance", pa.array(distances))
    return hits.add_column(0, "query_id", queries["id"].take(query_rows))


def merge_top_k(hits: pa.Table, k: int) -> pa.Table:
    """Keep the top ``k`` rows per query from :func:`closest` results. Needs integer query IDs."""
    hits = hits.sort_by(
        [(name, "ascending") for name in ("query_id", "distance", "id")]
    )
    query_ids = hits["query_id"].to_numpy()
    return hits.filter(
        np.arange(len(query_ids)) - query_ids.searchsorted(query_ids) < k
    )


def greedy_walk(
    points: np.ndarray, start: int, length: int
) -> tuple[list[int], list[float]]:
    """Walk from ``start`` to the nearest unvisited row, for up to ``length`` steps.

    Returns the visited row indices, including ``start``, and the distance of each step.
    """
    rows, distances = [start], [0.0]
    for _ in range(min(length, len(points) - 1)):
        current = points[np.full(len(points), rows[-1])]
        candidate_distances = _angular_distance(np.einsum("ij,ij->i", current, points))
        candidate_distances[rows] = np.inf
        rows.append(int(candidate_distances.argmin()))
        distances.append(candidate_distances.min())
    return rows, distances


def _excluded_pairs(
    queries: pa.Table, items: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    if "excluded" not in queries.column_names:
        return np.empty(0, int), np.empty(0, int)
    excluded = queries["excluded"].combine_chunks()
    item_rows = pc.index_in(excluded.flatten(), items["id"].combine_chunks())
    query_rows = pc.list_parent_indices(excluded).filter(item_rows.is_valid())
    return query_rows.to_numpy(), item_rows.drop_null().to_numpy()


def _nearest_columns(cosines: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's top ``k`` column indices by cosine similarity, and a validity mask.

    Rounding distances for a whole row is expensive, so it is only done for ties at rank ``k``.
    """
    indices, scores = _top_k_per_row(cosines, k + 1)
    tied = (_angular_distance(scores[:, k - 1]) == _angular_distance(scores[:, k])) & (
        scores[:, k] > -np.inf
    )
    if tied.any():
        indices[tied] = _top_k_per_row(-_angular_distance(cosines[tied]), k + 1)[0]
    return indices[:, :k], scores[:, :k] > -np.inf


def _top_k_per_row(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return indices and values of each row's top ``k`` scores, breaking ties by lowest index."""
    rows = np.arange(len(scores))
    indices = np.empty((len(scores), k), int)
    values = np.empty((len(scores), k))
    for rank in range(k):
        indices[:, rank] = column = scores.argmax(axis=1)
        values[:, rank] = scores[rows, column]
        scores[rows, column] = -np.inf
    for rank in reversed(range(k)):
        scores[rows, indices[:, rank]] = values[:, rank]
    return indices, values


def _angular_distance(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0)).round(DISTANCE_DECIMALS)
