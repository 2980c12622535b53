"""Query tests on five synthetic tracks, with hand-computed expected results."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import make_document
from tests.compare import index_by_key
from timbrel.queries import catalog, frames, models, similarity, store
from timbrel.session import arrow_schema
from timbrel.sources.schemas import SCHEMAS

# Cosine similarity to track 1 is 0.707107 for track 2, 0 for track 3 and 0.8 for track 4.
# Cosine similarity to track 3 is 0.6 for track 4 and 0 for the others.
ORTHOGONAL_DISTANCE = 1.414214
POINTS = {1: [1, 0, 0], 2: [1, 1, 0], 3: [0, 0, 1], 4: [4, 0, 3]}
FILE_NAMES = {1: "c.mp3", 2: "a.mp3", 3: "b.mp3", 4: "é.mp3", 5: "Z.mp3"}


def make_stored_document(track_id: int, mfcc: list, centroid: list, zcr: list) -> dict:
    metadata = {"title": f"T{track_id}", "artist": ""} if track_id != 3 else None
    features = {"mfcc": mfcc, "spectral_centroid": centroid, "zero_crossing_rate": zcr}
    return make_document(track_id, FILE_NAMES[track_id], metadata=metadata, **features)


def make_identity_model(model_id: int, scale: list[float]) -> dict:
    weights = {"w1": np.eye(128, 22).tolist(), "w2": np.eye(22, 128).tolist()}
    return weights | {
        "b1": [0] * 128,
        "b2": [0] * 22,
        "model_id": model_id,
        "input_scale": scale,
    }


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    vectors = {0: [1.0], 1: [1, 0, 0], 2: [1, 1, 0], 3: [np.nan] * 3, 9: [-2, 0, 0]}
    requests = [(1, 0), (1, 4), (3, 4), (5, 5), (77, -1), (None, None)]
    frame_rows = [
        (1, 0, 1),
        (1, 0, 1),
        (1, 1, 1),
        (2, 0, 1),
        (2, 1, 1),
        (2, 2, 6),
        (2, 3, np.inf),
    ]
    tables = {
        "feature_docs": [
            *(
                make_stored_document(i, [point, [0] * 17], [[0, 0.5]], [[0]])
                for i, point in POINTS.items()
            ),
            make_stored_document(
                5, [[1, 2], [], [None, 4]], [[0.25], None], [[], [0.5, 1]]
            ),
        ],
        "track_embeddings": [
            {"track_id": i, "embedding": vector + [0] * 19}
            for i, vector in vectors.items()
        ],
        "saved_models": [
            make_identity_model(1, [1] * 22),
            make_identity_model(2, [1, 0] + [1] * 20),
        ],
        "similar_requests": [
            {"request_id": request_id, "track_id": track_id, "list_pos": position}
            for request_id, (track_id, position) in enumerate(requests)
        ],
        "track_frames": [
            {
                "track_id": track_id,
                "frame_idx": i,
                "mfcc": [x] + [7] * 19,
                "centroid": 0,
                "zcr": 0,
            }
            for track_id, i, x in frame_rows
        ],
    }
    data_dir = tmp_path_factory.mktemp("examples")
    for name, records in tables.items():
        table = pa.Table.from_pylist(records, arrow_schema(SCHEMAS[name]))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_flatten_features(spark, folder):
    assert rows(store.flatten_features(spark, folder))[4] == (
        5,
        [1, 2, None, 4],
        None,
        [0.5, 1],
    )


def test_widen_features(spark, folder):
    wide_rows = rows(store.widen_features(spark, folder))
    assert wide_rows[3:] == [
        (4, 4, 0, 3, *[0] * 19),
        (5, 1, 2, None, 4, *[None] * 17, 0.5),
    ]


def test_standardize_corpus_with_mean_two_and_stddev_two(spark, folder):
    low = pytest.approx([-0.5] + [0] * 19)
    high = pytest.approx([2] + [0] * 19)
    expected = [(1, 0, low), (1, 1, low), (2, 0, low), (2, 1, low), (2, 2, high)]
    assert rows(frames.standardize_corpus(spark, folder)) == expected


def test_reconcile_embeddings(spark, folder):
    actual = index_by_key(store.reconcile_embeddings(spark, folder), "track_id")
    expected = {
        0: "orphan",
        1: "ok",
        2: "ok",
        3: "broken",
        4: "missing",
        5: "bad_document",
    }
    assert {i: row["status"] for i, row in actual.items()} == expected | {9: "orphan"}
    assert all(row["file_name"] == FILE_NAMES.get(i) for i, row in actual.items())


def test_resolve_positions_uses_code_point_order(spark, folder):
    expected = [(0, 0, 5, "Z.mp3"), (1, 4, 4, "é.mp3"), (2, 4, 4, "é.mp3")]
    assert rows(catalog.resolve_positions(spark, folder)) == expected


def test_lookup_tracks(spark, folder):
    assert rows(catalog.lookup_tracks(spark, folder)) == [
        (1, "c.mp3", "T1", "", None, None),
        (3, "b.mp3", None, None, None, None),
        (5, "Z.mp3", "T5", "", None, None),
    ]


def test_recommends_for_first_valid_track(spark, folder):
    assert rows(similarity.recommend_first_track(spark, folder)) == [
        (1, 1, 2, 0.765367, "T2", "", None, None),
        (1, 2, 9, 2.0, None, None, None, None),
    ]


def test_latest_model_ignores_second_feature(spark, folder):
    actual = [row[:5] for row in rows(models.recommend_with_saved_model(spark, folder))]
    assert actual[:3] == [
        (1, 1, 2, 0.0, "T2"),
        (1, 2, 4, 0.632456, "T4"),
        (1, 3, 3, ORTHOGONAL_DISTANCE, None),
    ]
    assert actual[3:] == [
        (3, 1, 4, 0.894427, "T4"),
        (3, 2, 1, ORTHOGONAL_DISTANCE, "T1"),
        (3, 3, 2, ORTHOGONAL_DISTANCE, "T2"),
    ]


def test_compare_model_lists(spark, folder):
    expected = [(1, 1, [4, 2, 3], [2, 4, 3], 3), (1, 3, [4, 1, 2], [4, 1, 2], 3)]
    assert rows(models.compare_model_lists(spark, folder)) == expected
