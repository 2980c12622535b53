"""Exact k-NN search over large blocks, with a cheap prefilter that prunes most candidates.

The prefilter computes cosine similarities in single precision, allowing for the worst-case error.
For each small group of queries, it selects the items that could be a neighbour of any of them.
``closest`` then ranks those candidates in double precision, so the results are identical to an
unfiltered search.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from timbrel.functions.neighbours import closest, directions
from timbrel.functions.vectors import DISTANCE_DECIMALS

_GROUP_ROWS = 128


def knn_within_block(block: pa.Table, k: int) -> pa.Table:
    """Return ``query_id``, ``distance`` and ``id`` from ``closest(block, block, k)``, by query."""
    vectors = directions(block["vector"]).astype(np.float32)
    top_k = min(k, len(block))
    masks = []
    for start in range(0, len(block), _GROUP_ROWS):
        cosines = vectors[start : start + _GROUP_ROWS] @ vectors.T
        thresholds = np.partition(cosines, -top_k)[:, -top_k] - 2 * _tolerance(vectors)
        masks.append((cosines >= thresholds[:, None]).any(axis=0))
    batches = _iter_search_batches(block, np.vstack(masks))
    return _concat_hits(
        (closest(block[rows], candidates, k) for rows, candidates in batches), block
    )


def knn_between_blocks(
    left: pa.Table,
    left_bounds: np.ndarray,
    right: pa.Table,
    right_bounds: np.ndarray,
    k: int,
) -> pa.Table:
    """Find each row's ``k`` nearest neighbours in the other block, within its distance bound.

    A single pass over the pairs prefilters both directions. Queries with a NaN bound get no hits.
    """
    left_vecs, right_vecs = (
        directions(side["vector"]).astype(np.float32) for side in (left, right)
    )
    left_thresholds, right_thresholds = (
        (1 - bounds**2 / 2 - _tolerance(left_vecs)).astype(np.float32)
        for bounds in (left_bounds, right_bounds)
    )
    right_starts = np.arange(0, len(right), _GROUP_ROWS)
    left_masks = []
    right_masks = []
    for start in range(0, len(left), _GROUP_ROWS):
        group = slice(start, start + _GROUP_ROWS)
        cosines = left_vecs[group] @ right_vecs.T
        left_masks.append((cosines >= left_thresholds[group, None]).any(axis=0))
        right_masks.append(
            np.logical_or.reduceat(cosines >= right_thresholds, right_starts, axis=1)
        )

    def iter_hits_within_bounds() -> Iterator[pa.Table]:
        for queries, bounds, batches in (
            (left, left_bounds, _iter_search_batches(right, np.vstack(left_masks))),
            (right, right_bounds, _iter_search_batches(left, np.vstack(right_masks).T)),
        ):
            for rows, candidates in batches:
                hits = closest(queries[rows], candidates, k)
                max_distances = np.repeat(bounds[rows], min(k, len(candidates)))
                yield hits.filter(pc.less_equal(hits["distance"], max_distances))

    return _concat_hits(iter_hits_within_bounds(), left)


def _iter_search_batches(
    items: pa.Table, masks: np.ndarray
) -> Iterator[tuple[slice, pa.Table]]:
    """Yield query slices with their candidates, given one candidate mask per query group."""
    # The prefilter cannot distinguish near duplicates. Merge adjacent groups that still have many
    # candidates into one search, so those candidates are sorted and normalised only once.
    is_dense = masks.sum(axis=1) > len(items) // 4
    starts = np.flatnonzero(np.append(True, ~(is_dense[1:] & is_dense[:-1])))
    for start, end in pairwise([*starts, len(masks)]):
        if (mask := masks[start:end].any(axis=0)).any():
            yield slice(start * _GROUP_ROWS, end * _GROUP_ROWS), items.filter(mask)


def _concat_hits(hit_tables: Iterator[pa.Table], block: pa.Table) -> pa.Table:
    """Concatenate the hits into one table, dropping their vectors."""
    id_type = block["id"].type
    schema = pa.schema({"query_id": id_type, "distance": pa.float64(), "id": id_type})
    tables = [hits.select(schema.names).cast(schema) for hits in hit_tables]
    return pa.concat_tables([schema.empty_table(), *tables])


def _tolerance(vectors: np.ndarray) -> float:
    """Return the maximum cosine error from the precision of ``vectors`` and distance rounding."""
    return (vectors.shape[1] + 2) * float(
        np.finfo(vectors.dtype).eps
    ) + 10.0**-DISTANCE_DECIMALS
