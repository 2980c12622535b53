"""Validate each search strategy against brute force, with duplicates, zero vectors and skewed buckets."""

from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.brute_force import BruteForceIndex, to_neighbour_lists, l2_normalise
from tests.builders import clustered_vectors, points
from timbrel.functions import forest
from timbrel.operators import matching, recommend, search
from timbrel.operators.exhaustive import find_exact_neighbours
from timbrel.operators.search import (
    SearchSettings,
    nearest_approx,
    nearest_exact,
    explode_neighbours,
)


def awkward_catalog(count: int = 900) -> dict:
    """Build edge-case vectors: a third are duplicates, and some others are zero or collinear."""
    vectors = clustered_vectors(count)
    vectors |= {i: vectors[1] for i in range(1, count, 3)}
    vectors |= {i: np.zeros(22) for i in range(20, count, 30)}
    return vectors | {
        i: (vectors[0] * i).astype(np.float32) for i in range(3, count, 15)
    }


@pytest.fixture(params=["broadcast", "buckets"])
def strategy(request, monkeypatch, many_partitions):
    if request.param == "buckets":
        monkeypatch.setattr(search, "MAX_BROADCAST_VECTORS", 0)
        monkeypatch.setattr(search, "EXACT_BUCKET_SIZE", 16)
        monkeypatch.setattr(matching, "TILE_ROWS", 24)


def build_catalog(spark, vectors: dict, **options) -> matching.Points:
    return matching.Points.of(
        search.with_self_excluded(points(spark, vectors)), seed=1, **options
    )


def exact_neighbours(vectors: dict, k: int = 5) -> dict:
    index = BruteForceIndex(vectors)
    return {
        item_id: neighbours
        for item_id, v in vectors.items()
        if (neighbours := index.nearest(v, [item_id], k))
    }


def test_exact_search_breaks_ties_by_id(spark, strategy):
    vectors = awkward_catalog()
    assert to_neighbour_lists(
        explode_neighbours(nearest_exact(points(spark, vectors)))
    ) == exact_neighbours(vectors)


@pytest.mark.parametrize("method", [nearest_exact, nearest_approx])
def test_broadcast_threshold_does_not_affect_results(spark, monkeypatch, method):
    tracks_df = points(spark, awkward_catalog(600))
    results = []
    for threshold in (600, 599):
        monkeypatch.setattr(search, "MAX_BROADCAST_VECTORS", threshold)
        results.append(to_neighbour_lists(explode_neighbours(method(tracks_df))))
    assert results[0] == results[1]


def test_exact_search_with_many_queries_and_few_items(
    spark, monkeypatch, many_partitions
):
    monkeypatch.setattr(search, "MAX_BROADCAST_VECTORS", 60)
    items = awkward_catalog(60)
    queries = awkward_catalog(200)
    actual = to_neighbour_lists(
        explode_neighbours(nearest_exact(points(spark, items), points(spark, queries)))
    )
    assert actual == {
        query_id: BruteForceIndex(items).nearest(vector)
        for query_id, vector in queries.items()
    }


@pytest.mark.parametrize("width", [2, 22])
def test_radius_search_prunes_most_buckets_without_missing_neighbours(width):
    unit_vectors = l2_normalise(list(clustered_vectors(3000, width).values()))
    centroids = forest.init_centroids(unit_vectors[:500], 256, tree_id=0, seed=0)
    tree = forest.build_tree(
        0, centroids, np.full(len(centroids), 12), unit_vectors[:500], seed=0
    )
    distances = np.sqrt(np.maximum(2 - 2 * unit_vectors[:300] @ unit_vectors.T, 0))
    radii = np.sort(distances)[:, 5] + 1e-6
    buckets = tree.place(unit_vectors)
    probed_pairs = set(zip(*tree.reach(unit_vectors[:300], radii)))
    query_indices, neighbour_indices = np.nonzero(distances <= radii[:, None])
    assert set(zip(query_indices, buckets[neighbour_indices])) <= probed_pairs
    assert len(probed_pairs) < 300 * len(set(buckets)) / 10


def test_exact_search_skips_excluded_duplicates(spark, strategy):
    vectors = awkward_catalog(300)
    excluded_ids = list(range(1, 60, 3))
    queries_df = points(spark, {7: vectors[1], 8: np.zeros(22), 9: -vectors[1]})
    queries_df = queries_df.withColumn(
        "excluded", lit(excluded_ids).cast("array<bigint>")
    )
    neighbours_df = nearest_exact(
        points(spark, vectors), queries_df, max_excluded=len(excluded_ids)
    )
    index = BruteForceIndex(vectors)
    expected = {
        query.id: index.nearest(query.vector, excluded_ids)
        for query in queries_df.collect()
    }
    assert to_neighbour_lists(explode_neighbours(neighbours_df)) == expected


@pytest.mark.parametrize("method", [nearest_exact, nearest_approx])
@pytest.mark.parametrize("count", [0, 1, 4])
def test_small_catalog_returns_fewer_than_k_neighbours(spark, strategy, method, count):
    items = [("b", [1.0, 0]), ("é", [-1.0, 0]), ("a", [0.0, 0]), ("🎵", [0, 2.0])]
    vectors = dict(items[:count])
    actual = to_neighbour_lists(
        explode_neighbours(method(points(spark, vectors, "string")))
    )
    assert actual == (exact_neighbours(vectors) if vectors else {})


def test_overflowing_vector_does_not_affect_other_results(spark):
    vectors = clustered_vectors(9)
    actual = to_neighbour_lists(
        explode_neighbours(
            nearest_exact(points(spark, vectors | {9: [np.inf, 1e300] * 11}))
        )
    )
    assert {item_id: actual[item_id] for item_id in vectors} == exact_neighbours(
        vectors
    )


@pytest.mark.parametrize("block_rows", [4, 50, 16_384])
def test_compares_only_same_dimension_vectors_for_any_block_size(spark, block_rows):
    groups = [
        awkward_catalog(300),
        {i + 310: v for i, v in clustered_vectors(9, 3).items()},
    ]
    groups.append({i + 400: v for i, v in clustered_vectors(60, 70).items()})
    unusable_vectors = {500: [], 501: [1.0, None, 2.0], 502: [np.nan] * 3, 503: [1.0]}
    vectors_df = points(spark, groups[0] | groups[1] | groups[2] | unusable_vectors)
    actual = to_neighbour_lists(
        explode_neighbours(find_exact_neighbours(vectors_df, block_rows=block_rows))
    )
    assert actual == {
        key: neighbours
        for group in groups
        for key, neighbours in exact_neighbours(group).items()
    }


def test_job_count_does_not_scale_with_distinct_dimensions(spark):
    sc, job_counts = spark.sparkContext, []
    for n_distinct_dims in (1, 30):
        vectors = {
            i: np.sin(np.arange(2 + i % n_distinct_dims) + i) for i in range(300)
        }
        sc.setJobGroup(job_group := f"{n_distinct_dims} widths", "")
        assert len(find_exact_neighbours(points(spark, vectors)).collect()) == 300
        job_counts.append(len(sc.statusTracker().getJobIdsForGroup(job_group)))
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < job_counts[1] <= job_counts[0] + 3


@pytest.mark.parametrize("kind", ["awkward", "unclustered"])
def test_approximate_search_auto_calibrates_and_ignores_row_order(
    spark, monkeypatch, kind
):
    monkeypatch.setattr(matching, "TILE_ROWS", 100)
    settings = SearchSettings(bucket_size=8, max_cells=16)
    unclustered = dict(enumerate(np.random.default_rng(0).normal(size=(1500, 22))))
    vectors = awkward_catalog(1500) if kind == "awkward" else unclustered
    actual = to_neighbour_lists(
        explode_neighbours(nearest_approx(points(spark, vectors), settings=settings))
    )
    assert BruteForceIndex(vectors).recall(actual) >= 0.93
    shuffled_df = points(spark, dict(reversed(vectors.items()))).repartition(5)
    assert (
        to_neighbour_lists(
            explode_neighbours(nearest_approx(shuffled_df, settings=settings))
        )
        == actual
    )


def test_calibration_respects_limits_and_logs_missed_recall_target(spark, caplog):
    catalog = build_catalog(
        spark, dict(enumerate(np.random.default_rng(0).normal(size=(3000, 22))))
    )
    settings = SearchSettings(n_trees=2, bucket_size=20, max_probes=3)
    calibration = search.calibrate(
        search.fit_trees(catalog, settings), catalog, catalog, 5, settings
    )
    assert (calibration.n_trees, calibration.probes) == (
        2,
        3,
    ) and "misses the target" in caplog.text
    assert (
        0.01 < calibration.examined_share < 2 * 3 * 40 / 3000 < calibration.recall < 0.9
    )


def test_centroids_are_fitted_on_all_rows_regardless_of_sample_size(spark):
    vectors = clustered_vectors(2100)
    catalog = build_catalog(spark, vectors, sample_size=8)
    [tree] = search.fit_trees(
        catalog, SearchSettings(n_trees=1, max_cells=1, bucket_size=64)
    )
    np.testing.assert_allclose(
        tree.centres, [l2_normalise(list(vectors.values())).mean(axis=0)], atol=1e-4
    )
    assert tree.depths.tolist() == [5] and catalog.sample.num_rows < 30


def test_near_duplicates_do_not_skew_buckets(spark):
    vectors, rng = clustered_vectors(6000), np.random.default_rng(0)
    vectors |= {
        i: (vectors[0] * rng.uniform(1, 9)).astype("f4") for i in range(0, 6000, 3)
    }
    settings = SearchSettings(bucket_size=64, seed=1)
    catalog = build_catalog(spark, vectors)
    trees = search.fit_trees(catalog, settings)
    selected_trees = trees[
        : search.calibrate(trees, catalog, catalog, 5, settings).n_trees
    ]
    buckets = forest.assign_buckets(
        selected_trees, l2_normalise(list(vectors.values()))
    )
    assert np.unique(buckets, return_counts=True)[1].max() < 500
    neighbours_df = nearest_approx(points(spark, vectors), settings=settings)
    assert (
        BruteForceIndex(vectors).recall(
            to_neighbour_lists(explode_neighbours(neighbours_df))
        )
        >= 0.95
    )


def test_autoplay_queues_use_fewer_scans_than_steps(spark, monkeypatch):
    search_spy = Mock(wraps=nearest_exact)
    monkeypatch.setattr(recommend, "nearest_exact", search_spy)
    tracks_df = points(spark, clustered_vectors(2000))
    assert (
        recommend.build_autoplay_queues(tracks_df, tracks_df.filter("id < 50")).count()
        == 500
    )
    assert search_spy.call_count <= 4


@pytest.mark.parametrize("count", [1, 4, 40])
def test_autoplay_queues_do_not_repeat_tracks(spark, count):
    vectors = awkward_catalog(40)
    vectors = {i: vectors[i] for i in range(count)}
    index, expected = BruteForceIndex(vectors), []
    for start_id in vectors:
        visited = [start_id]
        while len(visited) <= 10 and (
            nearest := index.nearest(vectors[visited[-1]], visited, k=1)
        ):
            expected.append((start_id, len(visited), *nearest[0]))
            visited.append(nearest[0][0])
    tracks_df = points(spark, vectors)
    assert (
        sorted(
            map(tuple, recommend.build_autoplay_queues(tracks_df, tracks_df).collect())
        )
        == expected
    )
