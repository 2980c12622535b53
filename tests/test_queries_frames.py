"""Tests for the PCA queries against a reference SVD implementation."""

from collections import defaultdict

import numpy as np
import pytest

from tests import brute_force
from tests.compare import assert_same_rows, index_by_key
from timbrel.queries import frames, frames_sql, models, models_sql, streams
from timbrel.queries.shared_sql import is_finite_list_sql


@pytest.fixture(scope="module")
def usable(sql):
    return sql(f"""SELECT DISTINCT * FROM track_frames
        WHERE {is_finite_list_sql("mfcc", 20)} AND isfinite(centroid) AND isfinite(zcr)
        ORDER BY track_id, frame_idx""")


@pytest.fixture(scope="module")
def components(usable):
    return brute_force.fit_corpus_pca(np.array([row["mfcc"] for row in usable]))


@pytest.fixture(scope="module")
def tracks(usable):
    frames_by_track = defaultdict(list)
    for row in usable:
        frames_by_track[row["track_id"]].append(row)
    return {
        track_id: {
            name: np.array([row[name] for row in rows])
            for name in ("mfcc", "centroid", "zcr")
        }
        for track_id, rows in frames_by_track.items()
    }


def documents(tracks: dict, k: int) -> dict:
    return {
        track_id: brute_force.build_feature_document(f, k)
        for track_id, f in tracks.items()
        if len(f["zcr"]) >= k
    }


def test_batch_and_streaming_explained_variance_match_reference(
    spark, data_dir, usable, components
):
    ratios, _, k = components
    cumulative_rows = [
        {"component": i, "cumulative": c} for i, c in enumerate(np.cumsum(ratios), 1)
    ]
    expected_batch = [
        row | {"ratio": ratio} for row, ratio in zip(cumulative_rows, ratios)
    ]
    assert_same_rows(
        frames.explained_variance(spark, data_dir), expected_batch, "component"
    )
    expected_stream = [
        row | {"kept": row["component"] <= k, "n_frames": len(usable)}
        for row in cumulative_rows
    ]
    assert_same_rows(
        streams.stream_variance_profile(spark, data_dir), expected_stream, "component"
    )


def test_selected_component_count_matches_reference(
    spark, data_dir, usable, components, tracks
):
    ratios, _, k = components
    expected = {"k": k, "kept_variance": ratios[:k].sum()}
    counts = {"n_frames": len(usable), "n_tracks": len(tracks)}
    assert_same_rows(
        frames.choose_components(spark, data_dir), [expected | counts], "k"
    )


def test_frames_are_projected_onto_corpus_components(
    spark, data_dir, usable, components
):
    _, axes, k = components
    scores = (
        brute_force.standardise(np.array([row["mfcc"] for row in usable])) @ axes[:, :k]
    )
    expected = [
        {
            "track_id": row["track_id"],
            "frame_idx": row["frame_idx"],
            "scores": frame_scores,
        }
        for row, frame_scores in zip(usable, scores)
    ]
    result = frames.reduce_corpus_frames(spark, data_dir)
    assert_same_rows(result, expected, "track_id", "frame_idx", tolerance=1e-7)


def test_mfcc_is_reduced_with_per_track_pca(spark, data_dir, components, tracks):
    k = components[2]
    expected = [
        {
            "track_id": track_id,
            "k": k,
            "n_frames": len(tracks[track_id]["zcr"]),
            "mfcc": document["mfcc"],
        }
        for track_id, document in documents(tracks, k).items()
    ]
    result = frames.reduce_track_mfcc(spark, data_dir)
    assert_same_rows(result, expected, "track_id", tolerance=1e-6)


def test_rebuilt_documents_include_latest_tags(
    spark, data_dir, sql, components, tracks
):
    tags = index_by_key(
        sql(f"SELECT * EXCLUDE n_frames FROM ({frames_sql.TAGGED_TRACKS})"), "track_id"
    )
    expected = [
        tags[track_id] | document
        for track_id, document in documents(tracks, components[2]).items()
    ]
    result = frames.build_feature_documents(spark, data_dir)
    assert_same_rows(result, expected, "track_id", tolerance=1e-6)


def test_recommendations_for_new_tracks_reach_target_recall(
    spark, data_dir, sql, tracks
):
    [model] = sql("FROM saved_models ORDER BY model_id DESC LIMIT 1")
    queries = {}
    for track_id, document in documents(tracks, 12).items():
        centroid_and_zcr = (
            document["spectral_centroid"][0][0],
            document["zero_crossing_rate"][0][0],
        )
        vector = np.array([*document["mfcc"].ravel()[:20], *centroid_and_zcr])
        queries[track_id] = brute_force.network_output(
            model, vector / model["input_scale"]
        )
    stored_embeddings = {
        row["track_id"]: row["embedding"] for row in sql(models_sql.LATEST_EMBEDDINGS)
    }
    neighbour_lists = brute_force.to_neighbour_lists(
        models.recommend_for_new_tracks(spark, data_dir)
    )
    assert (
        brute_force.BruteForceIndex(stored_embeddings).recall(neighbour_lists, queries)
        >= 0.9
    )
