"""Tests for index persistence, reuse and incremental updates."""

from pathlib import Path

import pytest

from tests.brute_force import BruteForceIndex, to_neighbour_lists
from tests.builders import timestamp_at, clustered_vectors, points, table
from timbrel.operators.search import with_self_excluded, explode_neighbours
from timbrel.plans import indexing
from timbrel.plans.indexing import TrackIndex, index_embeddings
from timbrel.sources.versioned import VersionedTable

VECTORS = clustered_vectors(400)


def list_paths_recursively(target: str) -> set[Path]:
    return set(Path(target).rglob("*"))


def first(count: int) -> dict:
    return {track_id: VECTORS[track_id] for track_id in range(count)}


def stop(*args, **facts):
    raise KeyboardInterrupt


def test_index_is_reused_until_vectors_or_options_change(spark, target):
    def get_build_status(vectors, **options):
        return TrackIndex(spark, target).load_or_build(
            points(spark, vectors), **options
        )

    assert get_build_status(VECTORS) == "built"
    saved_paths = list_paths_recursively(target)
    assert (
        get_build_status(dict(reversed(VECTORS.items()))) == "loaded"
        and list_paths_recursively(target) == saved_paths
    )
    swapped_vectors = VECTORS | {0: VECTORS[1], 1: VECTORS[0]}
    assert [
        get_build_status(swapped_vectors),
        get_build_status(swapped_vectors, seed=1),
        get_build_status({}),
        get_build_status({}),
    ] == ["built"] * 3 + ["loaded"]
    assert get_build_status({}, rebuild=True) == "built"


def test_partially_written_index_is_rebuilt(spark, target, monkeypatch):
    interrupted_index = TrackIndex(spark, target)
    monkeypatch.setattr(interrupted_index.table, "replace", stop)
    with pytest.raises(KeyboardInterrupt):
        interrupted_index.load_or_build(points(spark, VECTORS))
    assert TrackIndex(spark, target).load_or_build(points(spark, VECTORS)) == "built"


def test_saved_index_finds_neighbours_for_unseen_vectors(spark, target):
    TrackIndex(spark, target).load_or_build(points(spark, first(350)))
    unseen_vectors = {track_id: VECTORS[track_id] for track_id in range(350, 400)}
    neighbours = to_neighbour_lists(
        explode_neighbours(
            TrackIndex(spark, target).search(points(spark, unseen_vectors))
        )
    )
    assert BruteForceIndex(first(350)).recall(neighbours, unseen_vectors) >= 0.9


@pytest.mark.parametrize("n_old", [0, 1, 3, 100, 300])
def test_add_updates_existing_neighbours_and_is_idempotent(spark, target, n_old):
    index = TrackIndex(spark, target)
    index.load_or_build(points(spark, first(n_old)))
    index.write_neighbours()
    assert index.add(points(spark, VECTORS)) == 400 - n_old
    assert (
        BruteForceIndex(VECTORS).recall(
            to_neighbour_lists(explode_neighbours(index.neighbours.read()))
        )
        >= 0.95
    )

    saved_paths = list_paths_recursively(target)
    assert index.add(points(spark, VECTORS)) == 0
    assert (
        index.load_or_build(points(spark, VECTORS)) == "loaded"
        and list_paths_recursively(target) == saved_paths
    )


@pytest.mark.parametrize("step, left", [("append", 10), ("upsert", 0)])
def test_interrupted_add_completes_on_retry(spark, target, monkeypatch, step, left):
    index = TrackIndex(spark, target)
    index.load_or_build(points(spark, first(390)))
    index.write_neighbours()
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(VersionedTable, step, stop)
        index.add(points(spark, VECTORS))
    assert index.add(points(spark, VECTORS)) == left
    assert tuple(index.summary().first()) == (400, 20, 8000)
    assert (
        BruteForceIndex(VECTORS).recall(
            to_neighbour_lists(explode_neighbours(index.neighbours.read()))
        )
        >= 0.95
    )


@pytest.mark.parametrize("small_batch", [8, 9])
def test_search_matches_stored_neighbours_regardless_of_batch_size(
    spark, target, monkeypatch, small_batch
):
    monkeypatch.setattr(indexing, "MAX_LOOKUP_QUERIES", small_batch)
    tracks_df = points(spark, VECTORS | {400: [0.0] * 22})
    index = TrackIndex(spark, target)
    index.load_or_build(tracks_df)
    stored_neighbours = to_neighbour_lists(explode_neighbours(index.write_neighbours()))
    search_results = to_neighbour_lists(
        explode_neighbours(
            index.search(with_self_excluded(tracks_df.filter("id % 50 = 0")))
        )
    )
    assert search_results == {
        track_id: stored_neighbours[track_id] for track_id in range(0, 401, 50)
    }
    assert index.effort().recall >= 0.97 and 0 < index.effort().examined_share < 0.6


def test_add_recomputes_stale_neighbours_after_rebuild(spark, target):
    index = TrackIndex(spark, target)
    updated_vectors = {i: VECTORS[i] for i in range(100, 400)}
    index.load_or_build(points(spark, first(300)))
    index.write_neighbours()
    index.load_or_build(points(spark, updated_vectors).filter("id < 350"))
    assert index.add(points(spark, updated_vectors)) == 50
    assert (
        BruteForceIndex(updated_vectors).recall(
            to_neighbour_lists(explode_neighbours(index.neighbours.read()))
        )
        >= 0.95
    )


@pytest.mark.parametrize("n_left", [360, 4, 0])
def test_withdrawn_tracks_are_excluded_from_neighbours_and_search(
    spark, target, n_left
):
    index = TrackIndex(spark, target)
    withdrawn_df = spark.range(n_left, 500)
    index.load_or_build(points(spark, VECTORS))
    before = to_neighbour_lists(explode_neighbours(index.write_neighbours()))
    assert index.withdraw(withdrawn_df) == 400 - n_left
    after = to_neighbour_lists(explode_neighbours(index.neighbours.read()))
    assert BruteForceIndex(first(n_left)).recall(after) >= 0.95 if n_left else not after
    assert all(after[i] == before[i] for i in after if max(dict(before[i])) < n_left)
    search_results = explode_neighbours(
        index.search(points(spark, VECTORS).filter("id >= 390"))
    ).collect()
    assert len(search_results) == 10 * min(5, n_left) and all(
        r.track_id < n_left for r in search_results
    )

    saved_paths = list_paths_recursively(target)
    assert (
        index.withdraw(withdrawn_df) == 0
        and list_paths_recursively(target) == saved_paths
    )


def test_new_invalid_embeddings_are_quarantined_without_rebuilding_index(spark, target):
    valid_rows = [
        {"track_id": i, "embedded_at": timestamp_at(0), "embedding": [*VECTORS[i]]}
        for i in range(9)
    ]
    for n_invalid in (0, 8):
        invalid_rows = [
            {"track_id": 100 + i, "embedding": [1.0]} for i in range(n_invalid)
        ]
        embeddings_df = table(spark, "track_embeddings", valid_rows + invalid_rows)
        index = index_embeddings(embeddings_df, target)
        assert (
            VersionedTable(spark, target, "unusable_embeddings").read().count()
            == n_invalid
        )
    saved_paths = list_paths_recursively(target)
    index_embeddings(embeddings_df, target)
    assert (
        index.table.current().number == 1
        and list_paths_recursively(target) == saved_paths
    )
