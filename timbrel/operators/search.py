"""Exact and approximate nearest-neighbour search by angular distance.

Input and output schemas match :mod:`timbrel.operators.matching`. If ``queries`` is omitted, each
item is queried against all other items. ``max_excluded`` must be at least the length of the
longest ``excluded`` list. Both inputs are read more than once, so checkpoint expensive ones.

The caller chooses the search method. Table size affects only the query plan, never the results.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, get, inline, lit, size
from pyspark.sql.types import LongType

from timbrel.functions import forest
from timbrel.functions.arrow import to_lists, to_ragged_lists
from timbrel.functions.forest import Tree, compute_cell_totals, assign_buckets
from timbrel.functions.neighbours import directions
from timbrel.functions.vectors import DISTANCE_DECIMALS
from timbrel.operators.matching import (
    ZERO_VECTOR_BUCKET,
    SAMPLE_SIZE,
    Points,
    match_buckets,
    scan_items,
    scan_queries,
)
from timbrel.session import checkpoint, collect_within_limit
from timbrel.sources.schemas import VECTOR_DIM

log = logging.getLogger(__name__)

NEIGHBOURS = 5
TREES = 20
SEED = 42
# Exact search broadcasts a side with at most this many vectors and scans the other unbucketed.
MAX_BROADCAST_VECTORS = 8192
MAX_BROADCAST_VALUES = 1 << 20
EXACT_BUCKET_SIZE = 4096
_BUCKET_SIZES = (48, 512)
_MAX_PROBES_PER_CHUNK = 1 << 22
_COST_SAMPLE_SIZE = 1024
_MAX_DISTANCE = 2.0


@dataclass(frozen=True)
class SearchSettings:
    """Configuration for approximate search.

    Each of the ``n_trees`` trees has at most ``max_cells`` cells, split into buckets of one to two
    times ``bucket_size`` distinct vectors. ``bucket_size`` defaults to the square root of the
    distinct count, clipped to [48, 512]. Cell centroids and counts are computed over all items; a
    sample of at most ``sample_size`` is used only for initial centroids and split thresholds.

    The search uses the fewest trees that reach ``target_recall`` on ``test_queries`` sampled
    queries, measured against exact results. If using every tree is not enough, it probes up to
    ``max_probes`` buckets per tree. This bounds the work per query on any dataset; a warning is
    logged if recall is still below the target.
    """

    n_trees: int = TREES
    max_cells: int = 256
    bucket_size: int | None = None
    sample_size: int = SAMPLE_SIZE
    test_queries: int = 256
    target_recall: float = 0.97
    max_probes: int = 16
    seed: int = SEED


class SearchBudget(NamedTuple):
    """Tree and probe counts for a search, with its recall and the fraction of items examined."""

    n_trees: int = 0
    probes: int = 1
    recall: float = 1.0
    examined_share: float = 0.0


def nearest_exact(
    items: DataFrame,
    queries: DataFrame | None = None,
    k: int = NEIGHBOURS,
    max_excluded: int = 1,
    with_vectors: bool = False,
    width: int = VECTOR_DIM,
) -> DataFrame:
    """Return the exact ``k`` nearest items for each query, breaking ties by lowest id.

    If either side is small, it is broadcast and the other is scanned once. Otherwise each query
    first searches its own bucket, uses the ``k``-th distance as an upper bound, and then searches
    only the buckets within that radius. Pass ``width`` for high-dimensional vectors to lower the
    broadcast row limit.
    """
    limit = min(MAX_BROADCAST_VECTORS, MAX_BROADCAST_VALUES // width)
    query_df = with_self_excluded(items) if queries is None else queries
    if (small_table := collect_within_limit(query_df, limit)) is not None:
        return scan_items(
            small_table, query_df.schema["id"].dataType, items, k, with_vectors
        )
    if (
        small_table := collect_within_limit(items.select("id", "vector"), limit)
    ) is not None:
        return scan_queries(query_df, small_table, items.schema, k, with_vectors)

    settings = SearchSettings(n_trees=1, bucket_size=EXACT_BUCKET_SIZE)
    query_points, item_points = _prepare_search_inputs(items, queries, settings)
    [tree] = fit_trees(item_points, settings)
    item_points = assign_item_buckets(item_points, [tree])
    bounds = match_buckets(
        assign_query_buckets(query_points, [tree]), item_points, k, max_excluded
    ).select(
        col("query_id").alias("id"), get("neighbours.distance", k - 1).alias("radius")
    )
    radius = coalesce("radius", lit(_MAX_DISTANCE)) + 10.0**-DISTANCE_DECIMALS
    bounded = checkpoint(
        query_points.rows.join(bounds, "id", "left").withColumn("radius", radius)
    )
    chunk_size = max(1, _MAX_PROBES_PER_CHUNK // int((1 << tree.depths).sum()))

    def find_buckets_within_radius(vectors: pa.Array, radii: pa.Array) -> pa.Array:
        bucket_lists = []
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(vectors), chunk_size)
        ):
            points = directions(vectors[chunk])
            nonzero_rows = np.flatnonzero(points.any(axis=1))
            rows, buckets = tree.reach(
                points[nonzero_rows], radii[chunk].to_numpy()[nonzero_rows]
            )
            bucket_lists.append(
                _group_buckets_by_row(len(points), nonzero_rows[rows], buckets)
            )
        return pa.concat_arrays(bucket_lists)

    bucketed_queries = Points.of(bounded, SEED).placed(
        find_buckets_within_radius, "vector", "radius"
    )
    return match_buckets(bucketed_queries, item_points, k, max_excluded, with_vectors)


def nearest_approx(
    items: DataFrame,
    queries: DataFrame | None = None,
    k: int = NEIGHBOURS,
    max_excluded: int = 1,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return ``k`` approximate neighbours per query, using tree buckets at any table size."""
    query_points, item_points = _prepare_search_inputs(items, queries, settings)
    if query_points.count == 0 or item_points.count == 0:
        return _empty_result(query_points, item_points.rows, k)
    trees = fit_trees(item_points, settings)
    budget = calibrate(trees, query_points, item_points, k, settings)
    trees = trees[: budget.n_trees]
    query_points = assign_query_buckets(query_points, trees, budget.probes)
    item_points = assign_item_buckets(item_points, trees)
    return search_buckets(query_points, item_points, k, max_excluded)


def fit_trees(items: Points, settings: SearchSettings) -> list[Tree]:
    """Fit trees to the distinct vectors in two passes: update centroids, then count cell sizes."""
    vectors = checkpoint(items.rows.select("vector").distinct())
    n_distinct = vectors.count()
    sample = directions(items.distinct_sample()["vector"])
    # Duplicate vectors inflate their buckets, so use smaller buckets when there are many.
    bucket_size = settings.bucket_size or np.clip(
        math.sqrt(n_distinct) * n_distinct / items.count, *_BUCKET_SIZES
    )
    n_cells = int(np.clip(n_distinct // bucket_size, 1, settings.max_cells))
    seed = settings.seed
    initial_centres = [
        forest.init_centroids(sample, n_cells, n, seed) for n in range(settings.n_trees)
    ]
    centres = [
        forest.compute_centroids(totals)
        for totals in _sum_cells(vectors, initial_centres)
    ]
    return [
        forest.build_tree(
            tree_id, centres[tree_id], totals[:, 0] / bucket_size, sample, seed
        )
        for tree_id, totals in enumerate(_sum_cells(vectors, centres))
    ]


def calibrate(
    trees: list[Tree], queries: Points, items: Points, k: int, settings: SearchSettings
) -> SearchBudget:
    """Return the smallest budget that reaches the target recall, or else the maximum allowed."""
    ground_truth = _sample_ground_truth(queries, items, k, settings.test_queries)
    if ground_truth is None:
        return SearchBudget(n_trees=1)
    query_vectors = np.unique(ground_truth[0], axis=0)
    item_vectors = directions(items.sample["vector"][:_COST_SAMPLE_SIZE])
    probes = 1
    while True:
        recalled = examined = False
        for n_trees, tree in enumerate(trees, 1):
            recalled |= tree.leads_to(*ground_truth, probes)
            examined |= (
                tree.probe(query_vectors, probes)[..., None] == tree.place(item_vectors)
            ).any(axis=1)
            budget = SearchBudget(
                n_trees, probes, float(recalled.mean()), float(examined.mean())
            )
            if budget.recall >= settings.target_recall:
                log.info("The search takes %s", budget)
                return budget
        if probes >= settings.max_probes:
            log.warning(
                "%s misses the target recall; allow more trees or probes", budget
            )
            return budget
        probes = min(2 * probes, settings.max_probes)


def search_buckets(
    queries: Points, items: Points, k: int, max_excluded: int = 1
) -> DataFrame:
    """Match bucketed ``queries`` to bucketed ``items`` and backfill incomplete neighbour lists."""
    if queries.count == 0 or items.count == 0:
        return _empty_result(queries, items.rows, k)
    matches = match_buckets(queries, items, k, max_excluded)
    return backfill_short_lists(matches, queries, items.rows, k, max_excluded)


def backfill_short_lists(
    matches: DataFrame, queries: Points, items: DataFrame, k: int, max_excluded: int
) -> DataFrame:
    """Complete ``matches`` using exact search for queries with fewer than ``k`` neighbours."""
    complete = checkpoint(matches.filter(size("neighbours") == k))
    if complete.count() == queries.count:
        return complete
    incomplete = queries.rows.join(
        complete.select(col("query_id").alias("id")), "id", "anti"
    )
    return complete.unionByName(
        nearest_exact(items, incomplete.drop("buckets"), k, max_excluded)
    )


def assign_item_buckets(items: Points, trees: list[Tree]) -> Points:
    """Assign each item to one bucket per tree."""

    def compute_buckets(vectors: pa.Array) -> pa.Array:
        return to_lists(assign_buckets(trees, directions(vectors)))

    return items.placed(compute_buckets, "vector")


def assign_query_buckets(queries: Points, trees: list[Tree], probes: int = 1) -> Points:
    """Assign each query the buckets to search, up to ``probes`` per tree."""

    def compute_buckets(vectors: pa.Array) -> pa.Array:
        points = directions(vectors)
        buckets = np.sort(np.hstack([tree.probe(points, probes) for tree in trees]))
        probe_mask = (np.diff(buckets, prepend=-1) > 0) & points.any(
            axis=1, keepdims=True
        )
        return _group_buckets_by_row(
            len(points), np.nonzero(probe_mask)[0], buckets[probe_mask]
        )

    return queries.placed(compute_buckets, "vector")


def _empty_result(queries: Points, items: DataFrame, k: int) -> DataFrame:
    """Return an empty DataFrame with the search result schema."""
    return scan_items(
        queries.sample.slice(0, 0), queries.rows.schema["id"].dataType, items, k
    )


def with_self_excluded(points: DataFrame) -> DataFrame:
    """Convert ``points`` to queries that exclude their own id from the results."""
    return points.select("id", "vector", array("id").alias("excluded"))


def explode_neighbours(
    neighbour_lists: DataFrame, item_column: str = "track_id"
) -> DataFrame:
    """Return one row per neighbour: the other columns, 1-based ``rank``, item id and distance."""
    other_columns = [
        column for column in neighbour_lists.columns if column != "neighbours"
    ]
    exploded = neighbour_lists.selectExpr(*other_columns, "posexplode(neighbours)")
    return exploded.selectExpr(
        *other_columns, "pos + 1 AS rank", f"col.id AS {item_column}", "col.distance"
    )


def _sum_cells(vectors: DataFrame, centres: list[np.ndarray]) -> list[np.ndarray]:
    """Compute each tree's per-cell totals over ``vectors``, with one partial aggregate per task."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape, np.int64)
        for batch in batches:
            points = directions(batch["vector"])
            totals += np.vstack(
                [compute_cell_totals(points, tree_centres) for tree_centres in centres]
            )
        indices = np.flatnonzero(totals)
        yield pa.record_batch({"place": indices, "total": totals.flat[indices]})

    end_offsets = np.cumsum([len(tree_centres) for tree_centres in centres])
    shape = (end_offsets[-1], 1 + centres[0].shape[1])
    summed = (
        vectors.mapInArrow(sum_partition, "place long, total long")
        .groupBy("place")
        .sum("total")
    )
    indices, values = (column.to_numpy() for column in summed.toArrow().columns)
    totals = np.zeros(shape, np.int64)
    totals.flat[indices] = values
    return np.split(totals, end_offsets[:-1])


def _sample_ground_truth(
    queries: Points, items: Points, k: int, count: int
) -> tuple[np.ndarray, ...] | None:
    """Return sampled queries, their exact neighbours, and flags for ties at the top-k cutoff."""
    sample = queries.distinct_sample()
    sample = sample.filter(directions(sample["vector"]).any(axis=1)).slice(0, count)
    sample = sample.drop_columns("id").append_column(
        "id", pa.array(np.arange(sample.num_rows))
    )
    neighbour_lists = scan_items(
        sample, LongType(), items.rows, k + 1, with_vectors=True
    )
    exploded = neighbour_lists.select(
        "query_id",
        get("neighbours", k).alias("next"),
        inline(F.slice("neighbours", 1, k)),
    )
    tie_expr = "distance <=> next.distance AND vector != next.vector AS has_twin"
    pairs = exploded.selectExpr("query_id", "vector", tie_expr).toArrow()
    if pairs.num_rows == 0:
        return None
    query_vectors = directions(sample["vector"].take(pairs["query_id"]))
    return query_vectors, directions(pairs["vector"]), pairs["has_twin"].to_numpy()


def _prepare_search_inputs(
    items: DataFrame, queries: DataFrame | None, settings: SearchSettings
) -> tuple[Points, Points]:
    def to_points(df: DataFrame) -> Points:
        return Points.of(df, settings.seed, sample_size=settings.sample_size)

    if queries is None:
        points = to_points(with_self_excluded(items))
        return points, points
    return to_points(queries), to_points(items.select("id", "vector"))


def _group_buckets_by_row(
    n_rows: int, rows: np.ndarray, buckets: np.ndarray
) -> pa.Array:
    """Group ``buckets`` by row; rows with none (zero vectors) get ``ZERO_VECTOR_BUCKET``."""
    zero_rows = np.flatnonzero(np.bincount(rows, minlength=n_rows) == 0)
    rows = np.concatenate([rows, zero_rows])
    buckets = np.concatenate([buckets, np.full(len(zero_rows), ZERO_VECTOR_BUCKET)])
    return to_ragged_lists(buckets[np.argsort(rows, kind="stable")], np.bincount(rows))
