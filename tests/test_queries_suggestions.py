"""Validate queries that may use approximate search against brute-force results."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.brute_force import BruteForceIndex, to_neighbour_lists, l2_normalise
from tests.compare import assert_same_rows, index_by_key, collect_rows
from timbrel.queries import (
    listening,
    listening_sql,
    similarity,
    store_sql,
    streams,
    streams_sql,
)
from timbrel.queries.shared_sql import TRACKS_CTE


@pytest.fixture(scope="module")
def truth(sql):
    return BruteForceIndex(
        {row["track_id"]: row["v"] for row in sql(f"WITH {TRACKS_CTE} FROM tracks")}
    )


@pytest.fixture(scope="module")
def exact(truth):
    return {
        track: truth.nearest(vector, [track]) for track, vector in truth.items.items()
    }


@pytest.fixture(scope="module")
def tags(sql):
    return index_by_key(
        sql("SELECT track_id, metadata.* FROM feature_docs"), "track_id"
    )


@pytest.fixture(scope="module")
def tastes(sql):
    return {row["user_id"]: row["taste"] for row in sql(listening_sql.LISTENER_TASTES)}


@pytest.fixture(scope="module")
def candidates(spark, data_dir, truth):
    entries = index_by_key(
        similarity.build_index(spark, data_dir), "tree_id", "track_id"
    )
    assert entries.keys() == {
        (tree, track) for tree in range(20) for track in truth.items
    }
    tracks_by_bucket = defaultdict(set)
    for (tree, track), row in entries.items():
        tracks_by_bucket[tree, row["bucket"]].add(track)

    def get_candidates(track, n_trees=20):
        buckets = (
            tracks_by_bucket[tree, entries[tree, track]["bucket"]]
            for tree in range(n_trees)
        )
        return set().union(*buckets) - {track}

    return get_candidates


def get_requested_vectors(sql, truth) -> dict:
    requested_ids = {row["track_id"] for row in sql("FROM similar_requests")}
    return {
        track: vector for track, vector in truth.items.items() if track in requested_ids
    }


def mean_directions(truth, group_by_track: dict) -> tuple[dict, Counter]:
    vectors_by_group = defaultdict(list)
    for track in group_by_track.keys() & truth.items.keys():
        vectors_by_group[group_by_track[track]].append(truth.items[track])
    means = {
        group: l2_normalise(vectors).mean(axis=0)
        for group, vectors in vectors_by_group.items()
    }
    return means, {group: len(vectors) for group, vectors in vectors_by_group.items()}


def test_approximate_neighbours_meet_recall_target(spark, data_dir, truth):
    assert (
        truth.recall(
            to_neighbour_lists(similarity.similar_tracks_approx(spark, data_dir))
        )
        >= 0.9
    )


def test_index_has_high_recall_with_small_candidate_sets(truth, exact, candidates):
    hit_counts, candidate_counts = [], []
    for track, vector in truth.items.items():
        candidate_ids = candidates(track)
        distances = truth.distances(vector)[
            [truth.place[candidate] for candidate in candidate_ids]
        ]
        hit_counts.append(min(5, np.sum(distances <= exact[track][-1][1])))
        candidate_counts.append(len(candidate_ids))
    assert np.mean(hit_counts) >= 4.5
    assert (
        np.mean(candidate_counts) <= len(candidate_counts) / 4
        or len(candidate_counts) < 4000
    )


def test_recall_report_matches_index_candidates(
    spark, data_dir, sql, truth, exact, candidates
):
    report = index_by_key(similarity.index_recall(spark, data_dir), "query_id")
    assert report.keys() == get_requested_vectors(sql, truth).keys()
    for track, row in report.items():
        neighbours = truth.nearest(
            truth.items[track], truth.items.keys() - candidates(track)
        )
        max_distance = exact[track][-1][1]
        assert row == {
            "query_id": track,
            "exact_ids": list(dict(exact[track])),
            "limit_distance": max_distance,
            "n_others": len(truth.items) - 1,
            "found_ids": list(dict(neighbours)),
            "hits": sum(distance <= max_distance for _, distance in neighbours),
            "examined": len(candidates(track)),
        }


def test_tradeoff_reports_recall_and_cost_per_tree_count(
    spark, data_dir, sql, truth, exact, candidates
):
    queries = get_requested_vectors(sql, truth)
    expected = []
    for n_trees in range(1, 21):
        candidate_sets = {track: candidates(track, n_trees) for track in queries}
        recall = np.mean(
            [
                neighbour in candidate_sets[track]
                for track in queries
                for neighbour, _ in exact[track]
            ]
        )
        mean_examined = np.mean(
            [len(candidate_ids) for candidate_ids in candidate_sets.values()]
        )
        expected.append(
            {"n_trees": n_trees, "recall": recall, "mean_examined": mean_examined}
        )
    assert_same_rows(
        similarity.index_tree_tradeoff(spark, data_dir), expected, "n_trees"
    )


def test_saved_index_lookups_meet_recall_target(spark, data_dir, sql, truth):
    neighbour_lists = to_neighbour_lists(
        similarity.recommend_with_saved_index(spark, data_dir)
    )
    assert truth.recall(neighbour_lists, get_requested_vectors(sql, truth)) >= 0.9


def test_refresh_meets_recall_target_for_existing_and_new_tracks(
    spark, data_dir, sql, truth
):
    rows = collect_rows(similarity.refresh_neighbours(spark, data_dir))
    is_recent = "embedded_at >= '2025-02-15 00:00:00+00'"
    track_rows = sql(f"WITH {TRACKS_CTE} SELECT *, {is_recent} AS new FROM tracks")
    for is_new in (False, True):
        queries = {
            row["track_id"]: row["v"] for row in track_rows if row["new"] == is_new
        }
        neighbour_lists = to_neighbour_lists(
            [row for row in rows if row["is_new"] == is_new]
        )
        assert truth.recall(neighbour_lists, queries) >= 0.9


def test_track_removal_updates_only_affected_neighbour_lists(
    spark, data_dir, sql, truth, exact
):
    active_ids = {row["track_id"] for row in sql(store_sql.LATEST_DOCUMENTS_SQL)}
    active_index = BruteForceIndex(
        {track: vector for track, vector in truth.items.items() if track in active_ids}
    )
    report = index_by_key(similarity.withdraw_tracks(spark, data_dir), "query_id")
    assert report.keys() == active_index.items.keys()
    old_hits, new_hits = [], []
    for track, row in report.items():
        assert row["n_lost"] == len(set(row["old_ids"]) - active_ids)
        assert row["n_lost"] or row["new_ids"] == row["old_ids"]
        old_dists, new_dists = (
            index.distances(truth.items[track], [track])
            for index in (truth, active_index)
        )
        neighbours = [
            (new_dists[active_index.place[neighbour]], neighbour)
            for neighbour in row["new_ids"]
        ]
        assert neighbours == sorted(set(neighbours)) and len(neighbours) == 5
        old_hits += [
            old_dists[truth.place[neighbour]] <= exact[track][-1][1]
            for neighbour in row["old_ids"]
        ]
        new_hits += [
            distance <= np.sort(new_dists)[4]
            for distance, _ in neighbours
            if row["n_lost"]
        ]
    assert np.mean(old_hits) >= 0.9 and np.mean(new_hits) >= 0.9


def test_similar_artists(spark, data_dir, truth, tags):
    unknown_artists = (None, "", "Unknown Artist")
    artists = {
        track: row["artist"]
        for track, row in tags.items()
        if row["artist"] not in unknown_artists
    }
    vectors, track_counts = mean_directions(truth, artists)
    rows = collect_rows(similarity.similar_artists(spark, data_dir))
    assert all(row["n_tracks"] == track_counts[row["artist"]] for row in rows)
    assert (
        BruteForceIndex(vectors).recall(
            to_neighbour_lists(rows, "artist", "similar_artist")
        )
        >= 0.9
    )


def test_suggested_albums(spark, data_dir, truth, tags, tastes):
    albums = {
        track: (row["artist"] or "Unknown Artist", row["album"])
        for track, row in tags.items()
        if row["album"]
    }
    neighbour_lists = to_neighbour_lists(
        listening.suggested_albums(spark, data_dir), "user_id", ("artist", "album")
    )
    assert (
        BruteForceIndex(mean_directions(truth, albums)[0]).recall(
            neighbour_lists, tastes
        )
        >= 0.9
    )


def test_genre_agreement_is_close_to_exact_search(spark, data_dir, exact, tags):
    genres = {track: row["genre"] for track, row in tags.items() if row["genre"]}
    agreement_rates = defaultdict(list)
    for track in genres.keys() & exact.keys():
        genre_matches = [
            genres.get(neighbour) == genres[track] for neighbour, _ in exact[track]
        ]
        agreement_rates[genres[track]].append(np.mean(genre_matches))
    report = index_by_key(
        similarity.neighbour_genre_agreement(spark, data_dir), "genre"
    )
    track_counts = {genre: len(rates) for genre, rates in agreement_rates.items()}
    assert {genre: row["n_tracks"] for genre, row in report.items()} == track_counts
    errors = [
        abs(row["agreement"] - np.mean(agreement_rates[genre]))
        for genre, row in report.items()
    ]
    assert (
        np.average(errors, weights=[row["n_tracks"] for row in report.values()]) <= 0.05
    )


def test_suggestion_reach_is_close_to_exact_search(spark, data_dir, sql, exact):
    report = index_by_key(listening.suggestion_reach(spark, data_dir), "track_id")
    play_count_rows = sql(
        "SELECT track_id, count(DISTINCT event_id) AS n FROM plays GROUP BY track_id"
    )
    play_counts = Counter({row["track_id"]: row["n"] for row in play_count_rows})
    list_counts = Counter(
        neighbour for neighbours in exact.values() for neighbour, _ in neighbours
    )
    assert {t: row["n_plays"] for t, row in report.items()} == {
        t: play_counts[t] for t in exact
    }
    assert sum(row["n_lists"] for row in report.values()) == list_counts.total()
    assert (
        sum(abs(r["n_lists"] - list_counts[t]) for t, r in report.items())
        <= 0.2 * list_counts.total()
    )


def test_follow_through_counts_transitions_to_suggested_tracks(
    spark, data_dir, sql, truth, exact
):
    transition_counts = defaultdict(Counter)
    for row in sql(listening_sql.TRANSITION_DISTANCES):
        transition_counts[row["from_id"]][row["to_id"]] = row["n_transitions"]
    report = index_by_key(
        listening.suggestion_follow_through(spark, data_dir), "track_id"
    )
    assert report.keys() == transition_counts.keys() & exact.keys()
    recall_hits = []
    for track, row in report.items():
        assert row["n_next"] == transition_counts[track].total()
        assert row["n_hits"] == sum(
            transition_counts[track][neighbour] for neighbour in row["suggested_ids"]
        )
        distances = truth.distances(truth.items[track], [track])
        recall_hits += [
            distances[truth.place[neighbour]] <= exact[track][-1][1]
            for neighbour in row["suggested_ids"]
        ]
    assert len(recall_hits) == 5 * len(report) and np.mean(recall_hits) >= 0.9


def test_holdout_evaluation_uses_only_earlier_plays(spark, data_dir, sql, truth):
    user_histories = sql(f"""WITH {listening_sql.COMPLETE_PLAYS_CTE}
        SELECT user_id, list(track_id ORDER BY ts DESC, event_id DESC)[1:21] AS latest
        FROM complete_plays GROUP BY user_id""")
    report = index_by_key(listening.history_holdout_hits(spark, data_dir), "user_id")
    recall_hits = []
    for user_row in user_histories:
        held_out_id, *history = user_row["latest"]
        if history_vectors := [
            truth.items[track] for track in history if track in truth.items
        ]:
            row = report.pop(user_row["user_id"])
            ranks = {track: rank for rank, track in enumerate(row["suggested_ids"], 1)}
            assert (row["held_out_id"], row["is_replay"]) == (
                held_out_id,
                held_out_id in history,
            )
            assert (
                row["hit_rank"] == ranks.get(held_out_id)
                and len(ranks.keys() - history) == 5
            )
            distances = truth.distances(
                l2_normalise(history_vectors).mean(axis=0), history
            )
            recall_hits += [
                distances[truth.place[track]] <= np.sort(distances)[4]
                for track in ranks
            ]
    assert not report and np.mean(recall_hits) >= 0.9


def test_personal_suggestions_exclude_recently_played_tracks(
    spark, data_dir, sql, truth, tastes
):
    history_by_user = defaultdict(list)
    for row in sql(streams_sql.LATEST_PLAYS_SQL):
        history_by_user[row["user_id"]].append(row["track_id"])
    neighbour_lists = to_neighbour_lists(
        streams.recommend_from_history(spark, data_dir), "user_id"
    )
    assert truth.recall(neighbour_lists, tastes, history_by_user) >= 0.9


@pytest.mark.parametrize(
    "query, plays",
    [
        (streams.recommend_on_play, "FROM plays"),
        (streams.serve_play_recommendations, streams_sql.CLEAN_PLAYS_SQL),
    ],
    ids=["plays", "messages"],
)
def test_plays_of_same_track_get_same_suggestions(
    spark, data_dir, sql, truth, tags, query, plays
):
    rows = collect_rows(query(spark, data_dir))
    track_by_event = {
        r["event_id"]: r["track_id"] for r in sql(plays) if r["track_id"] in truth.items
    }
    assert {row["event_id"]: row["played_id"] for row in rows} == track_by_event
    neighbour_lists = {}
    for event_id, neighbours in to_neighbour_lists(rows, "event_id").items():
        assert (
            neighbour_lists.setdefault(track_by_event[event_id], neighbours)
            == neighbours
        )
    assert (
        truth.recall(
            neighbour_lists, {track: truth.items[track] for track in neighbour_lists}
        )
        >= 0.9
    )
    for row in rows:
        assert "genre" not in row or row["genre"] == tags.get(row["track_id"], {}).get(
            "genre"
        )
