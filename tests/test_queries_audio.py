"""Tests for the audio queries against brute-force reference implementations."""

import math
from collections import Counter

import numpy as np
import pytest

from tests import brute_force
from tests.compare import assert_same_rows, index_by_key, collect_rows
from timbrel.functions.id3 import read_metadata
from timbrel.functions.reencoding import Reencoder
from timbrel.queries import audio, models, streams
from timbrel.sources.schemas import TAG_FIELDS


@pytest.fixture(scope="module")
def files(sql):
    rows = sql("FROM audio_files WHERE regexp_matches(file_name, '[.](mp3|wav)$')")
    return {row["file_name"]: row for row in rows}


@pytest.fixture(scope="module")
def signals(files):
    decoded = {
        name: brute_force.read_wav(row["file_bytes"]) for name, row in files.items()
    }
    return {name: signal for name, signal in decoded.items() if signal}


@pytest.fixture(scope="module")
def features(signals):
    return {
        name: brute_force.frame_features(*signal[:2])
        for name, signal in signals.items()
    }


@pytest.fixture(scope="module")
def k(features):
    return brute_force.fit_corpus_pca(
        np.vstack([f["mfcc"] for f in features.values()])
    )[2]


@pytest.fixture(scope="module")
def documents(features, k):
    return {
        name: brute_force.build_feature_document(f, k)
        for name, f in features.items()
        if len(f["zcr"]) >= k
    }


@pytest.fixture(scope="module")
def tags(spark, data_dir):
    return index_by_key(audio.extract_tags(spark, data_dir), "file_name")


def test_signal_statistics_match_reference(spark, data_dir, signals):
    expected = [
        {
            "file_name": name,
            "sample_rate": rate,
            "channels": channels,
            "n_samples": len(samples),
            "min_sample": samples.min(),
            "max_sample": samples.max(),
            "rms": math.sqrt(np.mean(samples**2)),
        }
        for name, (samples, rate, channels) in signals.items()
    ]
    assert_same_rows(audio.decode_signals(spark, data_dir), expected, "file_name")


def test_extracted_tags_match_source_file(files, tags):
    assert tags.keys() == files.keys()
    frame_ids = dict(zip(TAG_FIELDS, (b"TIT2", b"TPE1", b"TALB", b"TCON", b"TLEN")))
    for name, row in tags.items():
        content = files[name]["file_bytes"]
        for field, frame_id in frame_ids.items():
            assert (row[field] is not None) == (row["has_tags"] and frame_id in content)
            if row[field]:
                encodings = ("latin-1", "utf-8", "utf-16-le", "utf-16-be")
                assert any(
                    row[field].encode(encoding, "replace") in content
                    for encoding in encodings
                )


@pytest.mark.parametrize(
    "query, feature",
    [
        (audio.mfcc_frames, "mfcc"),
        (audio.spectral_centroid_frames, "centroid"),
        (audio.zero_crossing_frames, "zcr"),
    ],
)
def test_frame_features_match_reference(spark, data_dir, features, query, feature):
    expected = [
        {"file_name": name, "frame_idx": i, feature: value}
        for name, file_features in features.items()
        for i, value in enumerate(file_features[feature])
    ]
    assert_same_rows(
        query(spark, data_dir), expected, "file_name", "frame_idx", tolerance=1e-6
    )


def test_ingest_builds_one_document_per_file_with_enough_frames(
    spark, data_dir, documents, tags, k
):
    expected = [
        document | tags[name] | {"k": k} for name, document in documents.items()
    ]
    result = audio.ingest_audio_corpus(spark, data_dir)
    assert_same_rows(result, expected, "file_name", tolerance=1e-5)


def test_mp3_ingest_builds_documents_with_matching_tags(spark, data_dir, sql):
    rows = sql(
        """FROM mp3_files LEFT JOIN mp3_signals USING (file_id) WHERE suffix(file_name, '.mp3')
        QUALIFY 1 = row_number() OVER (
            PARTITION BY file_name ORDER BY modified_at DESC, file_id DESC)"""
    )
    rows = [r for r in rows if r["sample_rate"] and r["samples"]]
    rows = [r for r in rows if np.isfinite(np.array(r["samples"], float)).all()]
    mp3_features = [
        brute_force.frame_features(np.array(r["samples"]), r["sample_rate"])
        for r in rows
    ]
    k = brute_force.fit_corpus_pca(np.vstack([f["mfcc"] for f in mp3_features]))[2]
    expected = [
        brute_force.build_feature_document(features, k)
        | {"file_name": row["file_name"], "k": k, "n_frames": len(features["zcr"])}
        | {"has_tags": tags is not None}
        | (tags or dict.fromkeys(TAG_FIELDS))
        for row, features in zip(rows, mp3_features)
        for tags in [read_metadata(row["file_bytes"])]
        if len(features["zcr"]) >= k
    ]
    result = audio.ingest_mp3_corpus(spark, data_dir)
    assert_same_rows(result, expected, "file_name", tolerance=1e-5)


def test_files_without_documents_are_reported_as_failures(
    spark, data_dir, files, signals, documents
):
    failures = index_by_key(audio.split_failures(spark, data_dir), "file_name")
    assert failures.keys() == files.keys() - documents.keys()
    for name, row in failures.items():
        assert (row["reason"] == "too_short") == (name in signals)
        assert row["size_bytes"] == files[name]["size_bytes"]


def test_resumed_ingest_matches_single_run(
    spark, data_dir, files, features, documents, k
):
    expected = [
        {
            "file_name": name,
            "decoded_in": 1 if files[name]["modified_at"].month == 1 else 2,
            "n_frames": len(features[name]["zcr"]),
            "k": k,
            "mfcc": document["mfcc"],
        }
        for name, document in documents.items()
    ]
    assert_same_rows(
        audio.resume_ingest(spark, data_dir), expected, "file_name", tolerance=1e-5
    )


def test_incremental_extraction_matches_plan(spark, data_dir, sql, features):
    cache = {row["file_name"]: row["mfcc"] for row in sql("FROM mfcc_cache")}
    expected = []
    for name, row in index_by_key(
        audio.plan_extraction(spark, data_dir), "file_name"
    ).items():
        from_cache = row["action"] == "reuse"
        frames = (
            np.transpose(cache[name])
            if from_cache
            else features.get(name, {}).get("mfcc", [])
        )
        expected += [
            {"file_name": name, "frame_idx": i, "from_cache": from_cache, "mfcc": frame}
            for i, frame in enumerate(frames)
        ]
    result = audio.extract_incremental(spark, data_dir)
    assert_same_rows(result, expected, "file_name", "frame_idx", tolerance=1e-4)


def test_compression_preserves_tags_and_duration(spark, data_dir, files, signals, tags):
    manifest = index_by_key(audio.compress_corpus(spark, data_dir), "file_name")
    assert manifest.keys() == files.keys()
    for name, row in manifest.items():
        assert row["ok"] == (name in signals) == (row["error"] is None)
        assert row["bytes_in"] == files[name]["size_bytes"]
        if row["ok"]:
            samples, rate, _ = signals[name]
            assert (
                row["bytes_out"]
                > row["samples_out"]
                == math.ceil(len(samples) * 8000 / rate)
            )
            assert all(row[field] == tags[name][field] for field in TAG_FIELDS)
        else:
            assert all(
                row[field] is None
                for field in ("bytes_out", "samples_out", *TAG_FIELDS)
            )


def test_folder_report_totals_match_reference(spark, data_dir, files, signals, tags):
    folder_totals = {}
    for name, row in files.items():
        samples, rate, _ = signals.get(name, ([], 1, 0))
        folder_totals.setdefault(
            name.split("/")[0] if "/" in name else "", Counter()
        ).update(
            n_files=1,
            total_bytes=row["size_bytes"],
            n_tagged=int(tags[name]["has_tags"]),
            n_decodable=int(name in signals),
            play_seconds=len(samples) / rate,
            bytes_at_64kbps=math.ceil(len(samples) * 8000 / rate),
        )
    expected = [
        {"folder": folder, **totals} for folder, totals in folder_totals.items()
    ]
    assert_same_rows(audio.corpus_folder_report(spark, data_dir), expected, "folder")


def test_stream_writes_each_frame_exactly_once(spark, data_dir, features, tags):
    expected = [
        {"file_name": name, "n_frames": len(file_features["zcr"])}
        | {
            f"mean_{feature}": values.mean(axis=0)
            for feature, values in file_features.items()
        }
        | {field: tags[name][field] for field in ("title", "artist")}
        for name, file_features in features.items()
    ]
    result = streams.stream_audio_frames(spark, data_dir)
    assert_same_rows(result, expected, "file_name", tolerance=1e-6)


def test_compression_feature_drift_matches_reference(
    spark, data_dir, files, features, documents, k
):
    compressed_files = {
        name: Reencoder().reencode(files[name]["file_bytes"])[0] for name in features
    }
    signals = {
        name: brute_force.read_wav(content)
        for name, content in compressed_files.items()
    }
    compressed_features = {
        name: brute_force.frame_features(*signal[:2])
        for name, signal in signals.items()
    }
    compressed_docs = {
        name: brute_force.build_feature_document(f, k)
        for name, f in compressed_features.items()
        if len(f["zcr"]) >= k
    }
    old_index, new_index = (
        brute_force.BruteForceIndex(_scaled_vectors(docs, documents))
        for docs in (documents, compressed_docs)
    )

    expected = []
    for name in documents:
        old = features[name]
        new = compressed_features[name]
        row = dict.fromkeys(["drift", "neighbours_after", "n_common"]) | {
            "file_name": name,
            "frames_before": len(old["zcr"]),
            "frames_after": len(new["zcr"]),
            "mfcc_shift": np.linalg.norm(
                old["mfcc"].mean(axis=0) - new["mfcc"].mean(axis=0)
            ),
            "centroid_shift": new["centroid"].mean() - old["centroid"].mean(),
            "keeps_document": name in compressed_docs,
            "neighbours_before": list(
                dict(old_index.nearest(old_index.items[name], [name]))
            ),
        }
        if name in compressed_docs:
            row["drift"] = new_index.distances(old_index.items[name])[
                new_index.place[name]
            ]
            row["neighbours_after"] = list(
                dict(new_index.nearest(new_index.items[name], [name]))
            )
            row["n_common"] = len(
                {*row["neighbours_before"]} & {*row["neighbours_after"]}
            )
        expected.append(row)
    report = audio.compression_feature_drift(spark, data_dir)
    assert_same_rows(report, expected, "file_name", tolerance=2e-6)


def test_audio_recommendations_are_neighbours_in_input_space(
    spark, data_dir, documents, tags
):
    rows = collect_rows(models.audio_to_recommendations(spark, data_dir))
    assert all(row["title"] == tags[row["file_name"]]["title"] for row in rows)
    neighbour_lists = brute_force.to_neighbour_lists(rows, "query_file", "file_name")
    assert neighbour_lists.keys() == documents.keys()
    exact_index = brute_force.BruteForceIndex(_scaled_vectors(documents, documents))
    in_top_10 = []
    for name, neighbours in neighbour_lists.items():
        distances = exact_index.distances(exact_index.items[name], [name])
        assert len(dict(neighbours)) == 5
        in_top_10 += [
            distances[exact_index.place[neighbour]] <= np.sort(distances)[9]
            for neighbour, _ in neighbours
        ]
    assert np.mean(in_top_10) >= 0.7 or len(documents) < 100


def _scaled_vectors(documents: dict, reference_docs: dict) -> dict:
    def to_vector(doc: dict) -> list[float]:
        return [
            *doc["mfcc"].flat[:20],
            doc["spectral_centroid"][0][0],
            doc["zero_crossing_rate"][0][0],
        ]

    stddevs = np.std(
        [to_vector(reference_doc) for reference_doc in reference_docs.values()],
        axis=0,
        ddof=1,
    )
    return {name: to_vector(document) / stddevs for name, document in documents.items()}
