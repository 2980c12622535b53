"""Tests for frame scaling and PCA on synthetic tracks, including long, silent and invalid ones."""

import numpy as np
import pytest

from tests import brute_force
from tests.builders import timestamp_at, frame_rows, table
from tests.compare import assert_same_rows, index_by_key
from timbrel.functions.moments import Moments
from timbrel.operators import frames, variance
from timbrel.operators.documents import get_latest_tags
from timbrel.operators.variance import NoVarianceError, VarianceProfile
from timbrel.plans.ingest import rebuild_documents, reduce_tracks
from timbrel.sources.versioned import VersionedTable

SILENCE = {"mfcc": [-1131.37] + [0.0] * 19, "centroid": 0.0, "zcr": 0.0}
TRACKS = {
    1: frame_rows(1, range(-9000, 200_000, 700)),
    2: frame_rows(2, range(3, 40)),
    3: [row | SILENCE for row in frame_rows(3, range(0, 30_000, 1000))],
    4: frame_rows(4, [0]),
}
INVALID_FEATURES = [
    {"mfcc": None},
    {"mfcc": [1.0] * 13},
    {"mfcc": [1.0] * 19 + [None]},
    {"mfcc": [1.0] * 19 + [np.nan]},
    {"mfcc": [-np.inf] * 20},
    {"centroid": np.inf},
    {"zcr": None},
]


@pytest.fixture
def delivered(spark, many_partitions):
    valid_rows = [row for rows in TRACKS.values() for row in rows]
    invalid_rows = [
        row | override
        for track_id in (2, 5)
        for row, override in zip(frame_rows(track_id, range(50, 99)), INVALID_FEATURES)
    ]
    return table(
        spark,
        "track_frames",
        valid_rows[::-1] + invalid_rows + valid_rows[::3] + valid_rows[:1] * 200,
    )


def track_feature_arrays(track_id: int) -> dict:
    return {name: np.array([row[name] for row in TRACKS[track_id]]) for name in SILENCE}


def expected_frame_rows(transform) -> list[dict]:
    return [
        {"track_id": track_id, "frame_idx": row["frame_idx"]}
        | {n: v[i] for n, v in values.items()}
        for track_id, rows in TRACKS.items()
        for values in [transform(track_feature_arrays(track_id))]
        for i, row in enumerate(rows)
    ]


def test_standardize_per_track_matches_reference(delivered):
    expected = expected_frame_rows(
        lambda features: {"z": brute_force.standardise(features["mfcc"])}
    )
    assert_same_rows(
        frames.standardize_per_track(delivered), expected, *frames.FRAME_KEY
    )


def test_minmax_per_track_matches_reference(delivered):
    def scale_features(features):
        document = brute_force.build_feature_document(features, 1)
        return {
            "centroid_scaled": document["spectral_centroid"][0],
            "zcr_scaled": document["zero_crossing_rate"][0],
        }

    assert_same_rows(
        frames.minmax_per_track(delivered),
        expected_frame_rows(scale_features),
        *frames.FRAME_KEY,
    )


def test_rebuild_produces_documents_and_records_rejections(spark, delivered, target):
    empty_tags_df = table(spark, "track_tags", [])
    rebuild_documents(delivered, empty_tags_df, target)
    docs_df = rebuild_documents(delivered, empty_tags_df, target)
    k = brute_force.fit_corpus_pca(
        np.vstack([track_feature_arrays(track_id)["mfcc"] for track_id in TRACKS])
    )[2]
    expected = [
        {
            "track_id": track_id,
            "k": k,
            "n_frames": len(TRACKS[track_id]),
            "metadata": None,
        }
        | brute_force.build_feature_document(track_feature_arrays(track_id), k)
        for track_id in (1, 2, 3)
    ]
    assert_same_rows(docs_df, expected, "track_id", tolerance=1e-7)
    rejected_tracks = index_by_key(
        VersionedTable(spark, target, "rejected_tracks").read(), "track_id", "n_frames"
    )
    assert rejected_tracks.keys() == {(4, 1), (5, 0)}
    assert VersionedTable(spark, target, "rejected_frames").read().count() == 2 * len(
        INVALID_FEATURES
    )


def test_reduce_tracks_handles_segment_boundaries_null_keys_and_duplicates(
    spark, many_partitions, target
):
    boundary = frames.SEGMENT_FRAMES
    starts = {1: 0, 2: boundary, 3: boundary - 15, 4: 0}
    valid_tracks = {
        track_id: frame_rows(track_id, range(start, start + 30))
        for track_id, start in starts.items()
    }
    rows = [
        row for track_rows in valid_tracks.values() for row in track_rows
    ] + frame_rows(5, [-1, 0])
    k = brute_force.fit_corpus_pca(np.array([row["mfcc"] for row in rows]))[2]
    rows += [valid_tracks[4][0] | {"frame_idx": boundary, "zcr": None}]
    rows += [
        valid_tracks[1][0] | {"frame_idx": None},
        valid_tracks[1][0] | {"track_id": None},
    ]
    rows += frame_rows(6, [None])
    reduced_df = reduce_tracks(table(spark, "track_frames", rows * 2), target)

    features_by_track = {
        t: {n: np.array([row[n] for row in valid_tracks[t]]) for n in SILENCE}
        for t in valid_tracks
    }
    expected = [
        {
            "track_id": track_id,
            "k": k,
            "n_frames": 30,
            "mfcc": brute_force.build_feature_document(features, k)["mfcc"],
        }
        for track_id, features in features_by_track.items()
    ]
    assert_same_rows(reduced_df, expected, "track_id", tolerance=1e-7)
    rejected_tracks = index_by_key(
        VersionedTable(spark, target, "rejected_tracks").read(), "track_id", "n_frames"
    )
    assert rejected_tracks.keys() == {(5, 2), (6, 0), (None, 0)}


def test_empty_input_returns_no_rows_and_fit_requires_variance(spark):
    empty_df = table(spark, "track_frames", [])
    assert variance.standardize_corpus(
        frames.get_usable_coefficients(empty_df)
    ).isEmpty()
    assert frames.standardize_per_track(empty_df).isEmpty()
    for df in (empty_df, table(spark, "track_frames", TRACKS[3])):
        with pytest.raises(NoVarianceError):
            VarianceProfile.fit(variance.compute_frame_moments(df))


def test_explained_variance_threshold_is_inclusive():
    uniform_profile = VarianceProfile.fit(
        Moments.of(np.vstack([np.eye(20), -np.eye(20)]))
    )
    assert [
        uniform_profile.width(threshold) for threshold in (0.05, 0.95, 0.951, 1)
    ] == [1, 19, 20, 20]


def test_merging_moments_is_numerically_stable_with_large_mean():
    values = 1e6 + np.random.default_rng(0).normal(size=(90, 20)) * 1e-4
    partial_moments = [Moments.of(chunk).pack() for chunk in np.split(values, [1, 50])]
    merged = Moments.merge(np.array(partial_moments))
    np.testing.assert_allclose(merged.deviation(), values.std(axis=0), rtol=1e-6)


def test_overflowing_coefficient_is_treated_as_constant():
    values = track_feature_arrays(2)["mfcc"]
    with np.errstate(all="ignore"):
        overflowing, constant = (
            Moments.of(values * [scale, *[1] * 19]) for scale in (1e200, 0)
        )
    np.testing.assert_allclose(
        overflowing.coefficient_scores(5), constant.coefficient_scores(5)
    )


def test_get_latest_tags_uses_only_latest_record(spark):
    old = {
        "track_id": 1,
        "read_at": timestamp_at(0),
        "titles": ["Old"],
        "albums": ["Old"],
    }
    new = {
        "track_id": 1,
        "read_at": timestamp_at(1),
        "titles": ["", "b"],
        "artists": [],
        "genres": [None],
    }
    [row] = get_latest_tags(table(spark, "track_tags", [new, old, new])).collect()
    assert tuple(row.metadata) == ("", None, None, None, None)
