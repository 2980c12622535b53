"""End-to-end CLI tests, from a synthetic audio directory to served suggestions."""

import json
import sys
from pathlib import Path

import pytest

from tests.builders import (
    timestamp_at,
    make_document,
    white_noise,
    make_play_event,
    table,
    title_tag,
    wav,
)
from timbrel.cli import main
from timbrel.functions.ffmpeg import decode_with_ffmpeg, encode_with_ffmpeg
from timbrel.plans.store import read_documents
from timbrel.sources.versioned import VersionedTable
from timbrel.streaming.suggestions import read_served_suggestions


def test_pipeline_from_audio_to_served_suggestions(spark, tmp_path, capsys):
    corpus_dir, compressed_dir, store_dir, model_dir, inbox_dir, site_dir = (
        str(tmp_path / name)
        for name in ("corpus", "small", "store", "model", "inbox", "site")
    )
    Path(corpus_dir, "000").mkdir(parents=True)
    for i in range(9):
        content = wav(white_noise(i % 8, 60), 16_000, tag=title_tag(f"Song {i}"))
        Path(corpus_dir, "000", f"{i}.wav").write_bytes(content)

    main(["compress", corpus_dir, store_dir, "--tree", compressed_dir])
    main(["ingest", compressed_dir, store_dir])
    main(["train", store_dir, model_dir])
    capsys.readouterr()
    for search_flags in ([], ["--exact"]):
        main(
            [
                "similar",
                store_dir,
                model_dir,
                "--position",
                "0",
                "-k",
                "1",
                *search_flags,
            ]
        )
        assert "0.0|Song 8" in capsys.readouterr().out

    main(["publish", store_dir, site_dir])
    [page] = [
        json.loads(file.read_text())
        for file in Path(site_dir).glob("catalog/v*/*.json")
    ]
    assert [track["label"] for track in page["tracks"]] == [
        f"Song {n}" for n in range(9)
    ]

    played_track_id = (
        read_documents(spark, store_dir)
        .filter("metadata.title = 'Song 8'")
        .first()
        .track_id
    )
    payload = json.dumps(
        {"event_id": 1, "ts": "2025-01-01T00:00:00Z", "track_id": played_track_id}
    )
    message = {"message_id": 1, "received_at": timestamp_at(0), "payload": payload}
    table(spark, "play_messages", [message]).write.parquet(inbox_dir)
    main(["serve", inbox_dir, store_dir, model_dir, site_dir])
    assert (
        read_served_suggestions(spark, site_dir).orderBy("rank").first().title
        == "Song 0"
    )

    VersionedTable(spark, store_dir, "documents").replace(
        read_documents(spark, store_dir).limit(7)
    )
    main(["withdraw", store_dir, model_dir])
    assert VersionedTable(spark, model_dir, "neighbours").read().count() == 7


def test_pipeline_from_export_to_personal_suggestions(spark, tmp_path):
    export_path, store_dir, model_dir, log_dir, site_dir = (
        str(tmp_path / name)
        for name in ("export.json", "store", "model", "log", "site")
    )
    documents = [make_document(n) | {"_id": {"$oid": f"{n:024x}"}} for n in range(8)]
    lines = [json.dumps(document, default=str) for document in documents]
    Path(export_path).write_text("\n".join([*lines, "made-up junk"]))
    table(
        spark, "plays", [make_play_event(1, 7, 0, 0), make_play_event(2, 7, 1, 5)]
    ).write.parquet(log_dir)

    main(["merge", export_path, store_dir])
    main(["train", store_dir, model_dir, "--keep", "9"])
    main(["follow", log_dir, model_dir, site_dir])
    assert (
        VersionedTable(spark, model_dir, "losses")
        .read()
        .filter("chosen")
        .first()
        .config_id
        == 9
    )
    [row] = VersionedTable(spark, site_dir, "personal_suggestions").read().collect()
    assert len({neighbour.id for neighbour in row.neighbours} & set(range(2, 8))) == 5


def test_queries_run_by_name(spark, data_dir, capsys):
    main(["query", "scan_audio", data_dir])
    assert "|suffix|" in capsys.readouterr().out


def test_ffmpeg_wrappers_use_pipes(tmp_path, monkeypatch):
    # Stub FFmpeg with a script that responds according to the requested output format.
    ffmpeg_stub = tmp_path / "ffmpeg"
    ffmpeg_stub.write_text(f"""#!{sys.executable}
import struct, sys
if sys.stdin.read() == "bad":
    sys.exit("invalid data")
sound = struct.pack(">4s5I8x4f", b".snd", 32, 2**32 - 1, 6, 44100, 2, 0.5, 0, 1, -1)
sys.stdout.buffer.write(sound if "au" in sys.argv else " ".join(sys.argv).encode())
""")
    ffmpeg_stub.chmod(0o755)
    monkeypatch.setenv("PATH", str(tmp_path))
    samples, rate = decode_with_ffmpeg(b"sound")
    assert (samples.tolist(), rate) == ([[0.5, 0], [1, -1]], 44100)
    assert b"-b:a 48k" in encode_with_ffmpeg(b"sound", 48)
    with pytest.raises(RuntimeError, match="invalid data"):
        encode_with_ffmpeg(b"bad", 64)
