"""Test streaming jobs with synthetic out-of-order input and a simulated crash after every batch."""

import json
from functools import partial
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force
from tests.builders import (
    timestamp_at,
    audio_rows,
    clustered_vectors,
    make_document,
    frame_rows,
    white_noise,
    make_play_event,
    points,
    table,
    title_tag,
    wav,
)
from tests.compare import index_by_key
from timbrel.functions.network import random_weights
from timbrel.operators.embedding import Model
from timbrel.operators.search import nearest_exact, explode_neighbours
from timbrel.sources.corpus import stream_folder
from timbrel.sources.messages import from_topic_records, parse_messages
from timbrel.sources.tables import stream_files
from timbrel.sources.versioned import VersionedTable
from timbrel.streaming import features, history, plays, suggestions
from timbrel.streaming.runtime import append_to, start, await_queries

VECTORS = clustered_vectors(30)


@pytest.fixture
def deliver(spark, tmp_path, target):
    """Run a job once per input batch, forcing each restart to replay the previous micro-batch."""

    def run_batches(table_name: str, batches: list[list[dict]], job) -> None:
        input_dir = str(tmp_path / "inbox")
        for batch_id, rows in enumerate(batches):
            # Delete the commit log entry to simulate a crash between the sink's commit and Spark's.
            for commit_file in Path(target).glob(
                f"*/_checkpoint/commits/*{batch_id - 1}*"
            ):
                commit_file.unlink()
            table(spark, table_name, rows).write.mode("append").parquet(input_dir)
            await_queries(job(stream_files(spark, input_dir, table_name)))

    return run_batches


@pytest.fixture
def stored(spark, target):
    return lambda table_name: VersionedTable(spark, target, table_name).read()


def payload(**overrides) -> str:
    fields = {"event_id": 1, "ts": "2025-01-01T00:00:00Z", "user_id": 2, "track_id": 3}
    return json.dumps(fields | overrides)


def make_message(message_id: int, text: str | None) -> dict:
    return {"message_id": message_id, "received_at": timestamp_at(0), "payload": text}


def test_parse_messages_validates_payloads_strictly(spark):
    expected_reasons = {
        payload(user_id="guest", player={"track_id": "x"}): None,
        payload(ts="2025-01-01T05:30:00.000+05:30", event_id=-(2**63)): None,
        payload(ts="2024-12-31T16:00:00-0800", user_id=2.0): None,
        payload(ts="2025-01-01T01:00:00,0000001+01"): None,
        None: "not_json_object",
        "ping": "not_json_object",
        payload()[:-1]: "not_json_object",
        payload() + "}": "not_json_object",
        payload(event_id="1"): "bad_event_id",
        payload(event_id=2**63): "bad_event_id",
        payload(track_id=3.0): "bad_track_id",
        payload(track_id=None): "bad_track_id",
        payload(ts="2025-02-30T00:00:00Z"): "bad_ts",
        payload(ts="2025-01-01T25:00:00Z"): "bad_ts",
        payload(ts="2025-01-01T00:00:00"): "bad_ts",
        payload(ts="2025-01-01 00:00:00Z"): "bad_ts",
        payload(ts=1735689600): "bad_ts",
    }
    messages_df = table(
        spark,
        "play_messages",
        [make_message(*pair) for pair in enumerate(expected_reasons)],
    )
    parsed = index_by_key(parse_messages(messages_df), "payload")
    assert {text: row["reason"] for text, row in parsed.items()} == expected_reasons
    valid_rows = [
        parsed[text] for text, reason in expected_reasons.items() if reason is None
    ]
    assert [row["user_id"] for row in valid_rows] == [None, 2, None, 2]
    assert {row["ts"] for row in valid_rows} == {timestamp_at(0)}


def test_converts_topic_records_to_messages(spark):
    schema = "value binary, partition int, offset bigint, timestamp timestamp"
    records = [
        (b"a", 0, 5, timestamp_at(0)),
        (None, 1, 5, timestamp_at(0)),
        (b"c", 0, 2**40, timestamp_at(0)),
    ]
    messages = sorted(
        from_topic_records(spark.createDataFrame(records, schema)).collect()
    )
    assert [row.payload for row in messages] == ["a", None, "c"]


MESSAGES = [
    [
        make_message(5, payload()),
        make_message(6, "ping"),
        make_message(7, payload(event_id=2, track_id=4)),
    ],
    [
        make_message(8, payload(event_id=2, track_id=5)),
        make_message(1, payload(event_id=2, ts="never")),
    ],
    [
        make_message(2, payload(track_id=99)),
        make_message(9, payload(event_id=3, ts="2001-01-01T00:00:00Z")),
    ],
]


def test_deduplication_keeps_lowest_valid_message_id_regardless_of_arrival_order(
    deliver, target, stored
):
    deliver("play_messages", MESSAGES, lambda stream: plays.clean_plays(stream, target))
    actual = index_by_key(stored("plays"), "event_id", "message_id", "track_id")
    assert actual.keys() == {(1, 2, 99), (2, 7, 4), (3, 9, 3)}
    assert index_by_key(stored("quarantined_messages"), "message_id").keys() == {1, 6}


def test_play_correction_removes_stale_suggestions(spark, deliver, target):
    neighbours_df = nearest_exact(points(spark, VECTORS))
    tags_df = table(
        spark,
        "feature_docs",
        [make_document(i, metadata={"title": str(i)}) for i in VECTORS],
    )
    deliver(
        "play_messages",
        MESSAGES,
        lambda stream: suggestions.serve_messages(
            stream, neighbours_df, tags_df, target
        ),
    )
    served_df = suggestions.read_served_suggestions(spark, target)
    index = brute_force.BruteForceIndex(VECTORS)
    expected = {2: index.nearest(VECTORS[4], [4]), 3: index.nearest(VECTORS[3], [3])}
    assert brute_force.to_neighbour_lists(served_df, "event_id") == expected
    assert all(row.title == str(row.track_id) for row in served_df.collect())


PLAYS = [
    [
        make_play_event(1, 1, 5, 50),
        *[make_play_event(2, 1, 5, 60)] * 2,
        make_play_event(3, 2, 6, 9),
        make_play_event(4, None, 5, 0),
    ],
    [
        make_play_event(1, 1, 5, 50),
        make_play_event(5, 1, 7, 60),
        make_play_event(6, 1, 5, None),
        make_play_event(7, 1, None, 500),
    ],
    [
        make_play_event(70, 1, 8, 55),
        make_play_event(71, 2, 98, 20),
        make_play_event(72, 2, 98, 21),
        make_play_event(73, 2, 99, 22),
    ],
]


def test_plays_are_counted_exactly_once(deliver, target, stored):
    deliver("plays", PLAYS, lambda stream: plays.count_plays(stream, target))
    counts = index_by_key(stored("play_counts"), "user_id", "track_id")
    assert [row["n_plays"] for _, row in sorted(counts.items())] == [3, 1, 1, 1, 2, 1]
    assert (counts[1, 5]["first_ts"], counts[1, 5]["last_ts"]) == (
        timestamp_at(50),
        timestamp_at(60),
    )


def test_running_stream_publishes_each_batch(spark, tmp_path, target, stored):
    input_dir = str(tmp_path / "inbox")
    original_conf = spark.conf.getAll
    table(spark, "plays", []).write.parquet(input_dir)
    [query] = plays.count_plays(
        stream_files(spark, input_dir, "plays"), target, "50 milliseconds"
    )
    try:
        assert spark.conf.getAll == original_conf
        for rows, expected_total in zip(PLAYS, (3, 5, 9)):
            table(spark, "plays", rows).coalesce(1).write.mode("append").parquet(
                input_dir
            )
            # The first call may return based on a file listing taken just before the write.
            query.processAllAvailable()
            query.processAllAvailable()
            assert (
                sum(row.n_plays for row in stored("play_counts").collect())
                == expected_total
            )
        assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    finally:
        query.stop()


def test_query_failure_stops_other_queries(spark, target):
    def fail_batch(batch_df, batch_id):
        raise OSError("made-up failure")

    rate_stream = spark.readStream.load(format="rate")
    healthy_query = append_to(
        rate_stream, VersionedTable(spark, target, "healthy"), "1 hour"
    )
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        await_queries(
            [
                healthy_query,
                start(
                    rate_stream,
                    VersionedTable(spark, target, "broken"),
                    fail_batch,
                    "1 hour",
                ),
            ]
        )
    assert not healthy_query.isActive


def test_delivery_report_counts_rows_and_plays(deliver, target, stored):
    deliver("plays", PLAYS, lambda stream: plays.monitor_delivery(stream, target))
    rows_by_hour = index_by_key(stored("delivery_report"), "hour_start")
    report = {hour: list(row.values())[1:] for hour, row in rows_by_hour.items()}
    assert report == {
        timestamp_at(0): [9, 7, 0, 1, 2, 1],
        timestamp_at(3600): [4, 4, 4, 0, 0, 0],
    }


def test_suggestions_are_written_exactly_once_per_play(spark, deliver, target, stored):
    neighbours_df = nearest_exact(points(spark, VECTORS))
    deliver(
        "plays",
        PLAYS,
        lambda stream: suggestions.suggest_on_play(stream, neighbours_df, target),
    )
    actual = index_by_key(stored("play_suggestions"), "event_id", "rank")
    assert actual.keys() == {
        (e, rank) for e in (1, 2, 3, 4, 5, 6, 70) for rank in range(1, 6)
    }


def test_history_orders_late_plays_by_event_time(deliver, target, stored):
    deliver(
        "plays", PLAYS, lambda stream: history.keep_histories(stream, target, length=3)
    )
    events_by_user = dict(
        stored("histories").select("user_id", "plays.event_id").collect()
    )
    assert events_by_user == {1: [5, 2, 70], 2: [73, 72, 71]}


def test_stale_personal_suggestions_are_removed(spark, deliver, target, stored):
    tracks_df = points(spark, VECTORS)
    job = partial(
        history.keep_personal_suggestions, tracks=tracks_df, target=target, length=3
    )
    deliver("plays", PLAYS, job)
    taste_vector = brute_force.l2_normalise(
        [VECTORS[track] for track in (7, 5, 8)]
    ).mean(axis=0)
    expected = {
        1: brute_force.BruteForceIndex(VECTORS).nearest(taste_vector, [7, 5, 8])
    }
    assert (
        brute_force.to_neighbour_lists(
            explode_neighbours(stored("personal_suggestions")), "user_id"
        )
        == expected
    )


def test_variance_profile_counts_each_frame_once(deliver, target, stored):
    rows = frame_rows(1, range(60))
    batches = [[rows[0] | {"track_id": 2, "zcr": None}], rows[:1], rows[:40], rows[20:]]
    deliver(
        "track_frames", batches, lambda stream: features.track_variance(stream, target)
    )
    profile = sorted(stored("variance_profile").collect())
    expected_ratios = brute_force.fit_corpus_pca(
        np.array([row["mfcc"] for row in rows])
    )[0]
    np.testing.assert_allclose([row.ratio for row in profile], expected_ratios)
    assert {row.n_frames for row in profile} == {60}


def test_incoming_files_are_stored_exactly_once(spark, deliver, target, stored):
    first_batch = audio_rows(
        {
            "a.wav": wav(white_noise(1, 4), tag=title_tag("A")),
            "b.wav": b"junk",
            "c.txt": b"",
        }
    )
    batches = [first_batch, audio_rows({"d.wav": wav(white_noise(2, 3))})]
    deliver(
        "audio_files", batches, lambda stream: features.analyse_arrivals(stream, target)
    )
    files_df = features.read_analysed_files(spark, target).select(
        "file_name", "n_frames", "metadata.title"
    )
    assert sorted(map(tuple, files_df.collect())) == [
        ("a.wav", 4, "A"),
        ("d.wav", 3, None),
    ]
    assert [tuple(row) for row in stored("failed_files").collect()] == [
        ("b.wav", "not_wav")
    ]


def test_ingests_files_from_nested_directories(spark, tmp_path, target, stored):
    input_dir = tmp_path / "in box é"
    file_names = {"a 100%.wav", "000/ü.wav"}
    (input_dir / "000").mkdir(parents=True)
    for file_name in file_names:
        (input_dir / file_name).write_bytes(wav(white_noise(1, 2)))
        await_queries(
            features.analyse_arrivals(stream_folder(spark, str(input_dir)), target)
        )
    assert index_by_key(stored("file_tags"), "file_name").keys() == file_names


def test_newer_invalid_document_does_not_overwrite_valid_one(deliver, target, stored):
    def make_line(line_id: int, oid: str, **overrides) -> dict:
        fields = make_document(line_id, "a.mp3", **overrides) | {"_id": {"$oid": oid}}
        return {"line_id": line_id, "doc_json": json.dumps(fields, default=str)}

    batches = [
        [make_line(1, "b")],
        [make_line(2, "c"), make_line(3, "d", mfcc=[[1]])],
        [make_line(4, "a")],
    ]
    model = Model(1, np.ones(22), random_weights(22, 1))
    deliver(
        "feature_dump",
        batches,
        lambda stream: features.embed_arrivals(stream, model, target),
    )
    assert [row.oid for row in stored("file_embeddings").collect()] == ["c"]
    assert [row.reason for row in stored("quarantined_lines").collect()] == [
        "mfcc: too_few"
    ]
