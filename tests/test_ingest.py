"""Tests for the ingest, extraction and compression jobs on small synthetic corpora."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import length

from tests import brute_force
from tests.builders import (
    timestamp_at,
    audio_rows,
    make_audio_df,
    white_noise,
    table,
    title_tag,
    sine_wave,
    wav,
)
from tests.compare import assert_same_rows, index_by_key
from timbrel.functions.id3 import read_metadata
from timbrel.operators import audio, joins
from timbrel.operators.documents import track_ids
from timbrel.operators.variance import NoVarianceError
from timbrel.plans.compression import compress_corpus, read_compressed_files
from timbrel.plans.extraction import plan_extraction, refresh_cache
from timbrel.plans.ingest import ingest_audio, split_failures
from timbrel.sources.corpus import audio_files, read_folder
from timbrel.sources.versioned import VersionedTable

FILES = {
    "000/first.wav": wav(white_noise(1), tag=title_tag("First")),
    "000/untagged.wav": wav(white_noise(2)),
    "000/junk.wav": b"made-up junk",
    "001/disc 2/_hidden é.wav": wav(white_noise(3), 22050, 24, title_tag("Nested")),
    "001/.copy.wav": wav(white_noise(1), tag=title_tag("First")),
    "002/short.wav": wav(white_noise(4, 3)),
    "empty.mp3": b"",
    "002/ignored.WAV": wav(white_noise(5)),
}
REJECTED = {
    "000/junk.wav": "not_wav",
    "002/short.wav": "too_short",
    "empty.mp3": "empty",
}


@pytest.fixture
def tree(tmp_path) -> str:
    for name, content in FILES.items():
        path = tmp_path / "corpus 100%" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    return str(tmp_path / "corpus 100%")


def column_by_file_name(df, column: str) -> dict:
    return {
        file_name: row[column]
        for file_name, row in index_by_key(df, "file_name").items()
    }


def test_read_folder_includes_hidden_nested_and_empty_files(spark, tree):
    files = read_folder(spark, tree)
    assert column_by_file_name(files, "size_bytes") == {
        name: len(content) for name, content in FILES.items()
    }
    modified_at = column_by_file_name(files, "modified_at")["empty.mp3"].timestamp()
    assert modified_at == pytest.approx(
        Path(tree, "empty.mp3").stat().st_mtime, abs=1e-5
    )
    assert audio_files(files, folders=1).count() == 3


def test_ingest_preserves_per_file_tags_and_records_rejection_reasons(
    spark, tree, target
):
    documents = ingest_audio(spark, tree, target)
    assert column_by_file_name(
        documents.selectExpr("file_name", "metadata.title"), "title"
    ) == {
        "000/first.wav": "First",
        "000/untagged.wav": None,
        "001/disc 2/_hidden é.wav": "Nested",
        "001/.copy.wav": "First",
    }
    scores = column_by_file_name(documents, "mfcc")
    assert scores["000/first.wav"] == scores["001/.copy.wav"]
    k = VersionedTable(spark, target, "documents").facts()["k"]
    assert np.shape(scores["000/first.wav"]) == (20, k)
    assert (
        column_by_file_name(VersionedTable(spark, target, "rejected").read(), "reason")
        == REJECTED
    )


def test_dry_run_lists_every_file_once(spark, target):
    assert (
        column_by_file_name(
            split_failures(audio_files(make_audio_df(spark, FILES)), target), "reason"
        )
        == REJECTED
    )
    assert VersionedTable(spark, target, "accepted").read().count() == 4


@pytest.mark.parametrize("broadcast_keys", [0, 100])
def test_rerun_decodes_only_new_changed_and_failed_files(
    spark, target, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast_keys)
    unchanged_files = {"kept.wav": wav(white_noise(1)), "other.mp3": b"7"}
    initial_files = unchanged_files | {
        "changed.wav": wav(white_noise(2)),
        "deleted.wav": wav(white_noise(3)),
    }
    ingest_audio(spark, make_audio_df(spark, initial_files), target)

    def fake_decoder(content):
        return np.random.default_rng(int(content)).uniform(-1, 1, 20_000), 8000

    updated_rows = audio_rows(
        {"changed.wav": wav(white_noise(4)), "new.wav": wav(white_noise(5))}, modified=9
    )
    files = table(spark, "audio_files", audio_rows(unchanged_files) + updated_rows)
    resumed = ingest_audio(spark, files, target, decoder=fake_decoder)
    expected_runs = {"kept.wav": 1, "other.mp3": 2, "changed.wav": 2, "new.wav": 2}
    assert column_by_file_name(resumed, "decoded_in") == expected_runs
    assert VersionedTable(spark, target, "rejected").read().isEmpty()
    single_run = ingest_audio(spark, files, f"{target}-single", decoder=fake_decoder)
    assert_same_rows(
        *(df.drop("decoded_in", "inserted_at") for df in (resumed, single_run)),
        "file_name",
    )


def test_segmented_extraction_matches_whole_file_features(spark, target, monkeypatch):
    monkeypatch.setattr(audio, "SEGMENT_FRAMES", 16)
    content = wav(
        white_noise(1, 100) * np.linspace(0, 1, 99 * 512 + 1), tag=title_tag("Long")
    )
    documents = ingest_audio(
        spark, make_audio_df(spark, {"long.wav": content}), target, k=5
    )
    assert VersionedTable(spark, target, "frames").read().count() == 7
    features = brute_force.frame_features(*brute_force.read_wav(content)[:2])
    expected = brute_force.build_feature_document(features, 5)
    result = documents.select("metadata.title", *expected)
    assert_same_rows(result, [expected | {"title": "Long"}], "title", tolerance=1e-7)


@pytest.mark.parametrize(
    "files", [{}, {"a.wav": b"junk"}, {"silent.wav": wav(np.zeros(20_000))}]
)
def test_ingest_raises_when_corpus_has_no_variance(spark, target, files):
    with pytest.raises(NoVarianceError):
        ingest_audio(spark, make_audio_df(spark, files), target)


def test_track_ids_are_unique_on_hash_collision(spark):
    files = make_audio_df(spark, dict.fromkeys(["a.wav", "b.wav", "long.wav"], b""))
    ids = column_by_file_name(
        files.withColumn("id", track_ids(files, name_hash=length)), "id"
    )
    assert (ids["a.wav"], ids["long.wav"]) == (5, 8) and len(set(ids.values())) == 3


def test_decode_files_returns_all_samples_or_null(spark):
    signals = audio.decode_files(
        make_audio_df(spark, {"a.wav": wav([0.5, -0.25]), "b.wav": b""})
    )
    assert column_by_file_name(signals, "samples") == {
        "a.wav": [0.5, -0.25],
        "b.wav": None,
    }


def test_cache_entries_are_reused_only_if_fresh_and_valid(spark, target):
    wav_bytes = wav(white_noise(1, 3))
    valid_mfcc = [[1.0, 2.0]] * 20
    file_stats = {"size_bytes": len(wav_bytes), "modified_at": timestamp_at(0)}
    entries = {
        "reuse": file_stats | {"mfcc": valid_mfcc},
        "drop": file_stats | {"mfcc": valid_mfcc},
        "changed": file_stats | {"mfcc": valid_mfcc, "modified_at": timestamp_at(5)},
        "changed undated": {"mfcc": valid_mfcc},
        "retry failed": file_stats | {"mfcc": []},
        "retry null": file_stats,
        "retry hollow": file_stats | {"mfcc": [[]] * 20},
        "retry ragged": file_stats | {"mfcc": valid_mfcc[1:] + [[1.0]]},
        "retry gap": file_stats | {"mfcc": [None] + valid_mfcc[1:]},
        "retry nan": file_stats | {"mfcc": valid_mfcc[1:] + [[1.0, np.nan]]},
    }
    cache = table(
        spark, "mfcc_cache", [{"file_name": n} | row for n, row in entries.items()]
    )
    existing_files = {name: wav_bytes for name in entries if name != "drop"}
    files = make_audio_df(
        spark, existing_files | {"reuse": bytes(len(wav_bytes)), "new": b"junk"}
    )
    actions = column_by_file_name(plan_extraction(files, cache), "action")
    assert actions == {name: name.split()[0] for name in [*entries, "new"]}

    refreshed = refresh_cache(files, cache, target)
    assert column_by_file_name(refreshed, "from_cache") == {
        name: name == "reuse" for name in existing_files
    }
    assert column_by_file_name(refreshed, "mfcc")["reuse"] == valid_mfcc
    failed = VersionedTable(spark, target, "failed_files").read()
    assert column_by_file_name(failed, "reason") == {"new": "not_wav"}
    assert all(
        column_by_file_name(
            refresh_cache(files, refreshed, target), "from_cache"
        ).values()
    )


def test_compression_writes_new_directory_without_modifying_source(
    spark, tree, target, tmp_path
):
    Path(tree, "tone.wav").write_bytes(
        wav(sine_wave(440, 44100, 44100), 44100, tag=title_tag("Tøne 🎵"))
    )
    manifest = compress_corpus(spark, tree, target, tree=str(tmp_path / "small"))
    output_files = {
        str(p.relative_to(tmp_path / "small"))
        for p in (tmp_path / "small").rglob("*.wav")
    }
    assert output_files == {
        name for name, ok in column_by_file_name(manifest, "ok").items() if ok
    }
    assert all(
        Path(tree, name).read_bytes() == content for name, content in FILES.items()
    )

    content = (tmp_path / "small" / "tone.wav").read_bytes()
    samples, rate, _ = brute_force.read_wav(content)
    assert (rate, read_metadata(content)["title"]) == (8000, "Tøne 🎵")
    np.testing.assert_allclose(
        samples[50:-50], sine_wave(440, 8000, 8000)[50:-50], atol=0.01
    )
    with pytest.raises(FileExistsError):
        compress_corpus(spark, tree, target, tree=tree)


def test_encoder_failure_does_not_affect_other_files(spark, target):
    def fake_encoder(content, kbps):
        if content.endswith(b"bad"):
            raise RuntimeError("cannot encode")
        return b"stream at %d" % kbps

    files = make_audio_df(
        spark, {"a.mp3": title_tag("Ā") + b"sound", "b.mp3": b"bad", "c.mp3": b"bare"}
    )
    manifest = compress_corpus(spark, files, target, 48, fake_encoder)
    expected_errors = {
        "a.mp3": None,
        "b.mp3": "encoder_failed: cannot encode",
        "c.mp3": None,
    }
    assert (
        column_by_file_name(manifest, "error") == expected_errors
        and column_by_file_name(manifest, "title")["a.mp3"] == "Ā"
    )
    output_files = column_by_file_name(
        read_compressed_files(spark, target), "file_bytes"
    )
    assert (
        output_files["a.mp3"].startswith(b"ID3\x03")
        and output_files["c.mp3"] == b"stream at 48"
    )
    assert output_files["a.mp3"][-140:-125] == b"stream at 48TAG"
