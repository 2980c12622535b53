"""Small synthetic versions of all input tables, with invalid rows and skewed keys.

Hot keys account for about a third of the rows.
"""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests import builders
from tests.builders import (
    timestamp_at,
    clustered_vectors,
    make_document,
    frame_rows,
    white_noise,
    make_play_event,
    title_tag,
    wav,
)
from timbrel.functions.network import unpack_layers, random_weights
from timbrel.session import arrow_schema
from timbrel.sources.schemas import SCHEMAS

SECONDS_PER_DAY = 86_400
N_TRACKS = 450
LARGE_ID = 2**40


def write_all_tables(output_dir: Path) -> None:
    rng = np.random.default_rng(7)
    files, plays = _audio_files(rng), _plays(rng)
    tables = {
        "audio_files": files,
        "mp3_files": _mp3_files(),
        "mp3_signals": _mp3_signals(),
        "mfcc_cache": _cache_entries(files),
        "track_frames": _frames(),
        "track_tags": _reads(),
        "feature_docs": _documents(),
        "feature_dump": _export_lines(),
        "saved_models": _models(),
        "track_embeddings": _embeddings(),
        "similar_requests": _requests(),
        "plays": plays,
        "play_messages": _messages(plays),
        "embeddings": [row | {"vec_id": row["track_id"]} for row in _embeddings()],
    }
    for name, rows in tables.items():
        table = pa.Table.from_pylist(rows, arrow_schema(SCHEMAS[name]))
        pq.write_table(
            table.take(rng.permutation(len(rows))), output_dir / f"{name}.parquet"
        )


def _audio_files(rng) -> list[dict]:
    files = {}
    for i in range(105):
        coloured_noise = np.convolve(
            white_noise(i, 22 + i % 9), rng.uniform(-0.2, 0.2, 8), "same"
        )
        samples = coloured_noise * np.interp(
            range(len(coloured_noise)), range(0, 16_000, 2000), rng.random(8)
        )
        channels = np.column_stack([samples, samples[::-1]][: 1 + i % 2])
        rate = (8000, 22050, 48000)[i % 3]
        bits = (8, 16, 24, 32)[i % 4]
        tag = title_tag(f"Söng\n{i}") if i % 5 else None
        files[f"{i % 3 * 77:03d}/{i}.wav"] = wav(channels, rate, bits, tag)
    valid_wav = files["077/1.wav"]
    files |= dict.fromkeys(
        ["copy.wav", "155/.copy.wav", "0001/disc 2/_copy.mp3", "a.WAV"], valid_wav
    )
    files |= {
        "000/silent.wav": wav(np.zeros(12_000)),
        "000/one sample.wav": wav([0.5]),
        "000/cut.wav": valid_wav[:500],
        "000/cut tag.wav": valid_wav[:-4],
        "000/float.wav": builders.make_riff(builders.fmt_chunk(bits=32, encoding=3)),
        "000/stream.mp3": title_tag("Stream") + b"\xff\xfb\x90\xc0",
        "broken/empty.wav": b"",
    }
    rows = builders.audio_rows(files)
    return [
        row | {"modified_at": timestamp_at(i % 50 * SECONDS_PER_DAY)}
        for i, row in enumerate(rows)
    ]


def _mp3_files() -> list[dict]:
    mp3_header = b"\xff\xfb\x90\xc0"
    trailer = builders.id3v1_tag(b"Trailer", b"1999")
    contents = [
        title_tag("Blöck") + mp3_header,
        mp3_header + trailer,
        title_tag("Both") + trailer,
        mp3_header,
        b"",
    ]
    files = {f"000/{n}.mp3": contents[n % 5] for n in range(16)} | {
        "a.MP3": contents[0]
    }
    rows = builders.audio_rows(files) + builders.audio_rows(
        {"000/0.mp3": mp3_header}, modified=SECONDS_PER_DAY
    )
    return [row | {"file_id": file_id} for file_id, row in enumerate(rows)]


def _mp3_signals() -> list[dict]:
    rows = [
        {"file_id": n, "sample_rate": 44100, "samples": [*white_noise(n)]}
        for n in range(1, 20)
    ]
    overrides = [{"sample_rate": None}, {"sample_rate": 0}, {"file_id": LARGE_ID}]
    overrides += [
        {"samples": values} for values in (None, [], [0.5], [None] * 9, [np.inf])
    ]
    return [row | override for row, override in zip(rows, overrides + [{}] * len(rows))]


def _cache_entries(files: list[dict]) -> list[dict]:
    valid_mfcc = np.arange(60.0).reshape(20, 3).tolist()
    overrides = [
        {},
        {"mfcc": []},
        {"mfcc": None},
        {"mfcc": valid_mfcc[:13]},
        {"size_bytes": None},
    ]
    entries = [
        row | {"mfcc": valid_mfcc} | override
        for row, override in zip(files[::-1], overrides * 5)
    ]
    return [*entries, {"file_name": "deleted.wav", "mfcc": valid_mfcc}]


def _frames() -> list[dict]:
    rows = [
        row
        for track_id in range(1, 30)
        for row in frame_rows(track_id, range(2, 2 + 2 * track_id))
    ]
    rows += frame_rows(LARGE_ID, range(0, 40_000, 90)) + frame_rows(40, [0])
    rows += [
        row | {"mfcc": [-1131.37] + [0] * 19, "zcr": 0}
        for row in frame_rows(41, range(25))
    ]
    overrides = [
        {"mfcc": None},
        {"mfcc": [1] * 40},
        {"mfcc": [np.nan] * 20},
        {"centroid": np.inf},
    ]
    for track_id in (20, 42):
        rows += [
            row | override
            for row, override in zip(frame_rows(track_id, range(90, 99)), overrides)
        ]
    return rows + rows[::11] + rows[:1] * 400


def _reads() -> list[dict]:
    titles = [["First", "Second"], [], None, [""], [None]]
    rows = [
        {"track_id": max(n % 30 - 9, 0), "read_at": timestamp_at(n)}
        | {"titles": titles[n % 5], "artists": [f"A{n}"]}
        for n in range(70)
    ]
    return rows + rows[::4]


def _documents() -> list[dict]:
    rows = []
    for track_id, vector in clustered_vectors(N_TRACKS, seed=1).items():
        artists = [
            "Big",
            f"Ärtist {track_id % 19}",
            [None, "", "Unknown Artist", " "][track_id % 4],
        ]
        metadata = {
            "title": f'"Song" {track_id}',
            "artist": artists[track_id % 3],
            "album": [None, "", "Hits", "Live", "🎵"][track_id % 5],
            "genre": [None, "", "Pop", "pop", "Folk", "Dub", "Jazz"][track_id % 7],
            "length": ["185000", "3:25", None][track_id % 3],
        }
        features = {
            "mfcc": [vector[:12].tolist(), vector[12:20].tolist()],
            "spectral_centroid": [[vector[20], 1]],
            "zero_crossing_rate": [[vector[21]]],
            "metadata": metadata if track_id % 16 else None,
        }
        file_name = f"{track_id}.mp3" if track_id % 3 else "rerun.mp3"
        rows.append(
            make_document(
                track_id, file_name, track_id % 4 * SECONDS_PER_DAY, **features
            )
        )
    overrides = [{"mfcc": None}, {"mfcc": [[1]]}, {"spectral_centroid": [None]}]
    overrides.append({"mfcc": [[np.nan] * 20]})
    return rows + [
        make_document(LARGE_ID + i, **override) for i, override in enumerate(overrides)
    ]


def _export_lines() -> list[dict]:
    lines = ["", "paused", '{"file_name": "cut']
    for i, row in enumerate(_documents()[-40:-1]):
        oid = f"{i % 9:024x}"
        fields = row | {"_id": {"$oid": oid}, "metadata": row["metadata"] or "None"}
        lines.append(json.dumps(fields, default=str).replace("0.mp3", "0 new.mp3"))
    return [
        {"line_id": line_id, "doc_json": line}
        for line_id, line in enumerate(lines + lines[:9])
    ]


def _models() -> list[dict]:
    return [
        {"model_id": model_id, "input_scale": np.linspace(0.5, 2, 22)}
        | {
            name: weights.tolist()
            for name, weights in unpack_layers(random_weights(22, model_id), 22).items()
        }
        for model_id in (1, 5, LARGE_ID)
    ]


def _embeddings() -> list[dict]:
    vectors = {
        track_id: vector.tolist()
        for track_id, vector in clustered_vectors(N_TRACKS - 20).items()
    }
    vectors |= dict.fromkeys(range(4, 400, 3), vectors[4]) | dict.fromkeys(
        (3, 90, 93), [0.0] * 22
    )
    vectors |= {0: None, 6: [], 9: [1.0] * 20, 12: [np.inf] * 22, 15: [None] * 22}
    vectors[LARGE_ID + 9] = [2 * value for value in vectors[1]]
    return [
        {
            "track_id": track_id,
            "embedded_at": timestamp_at(track_id % 59 * SECONDS_PER_DAY),
            "embedding": vector,
        }
        for track_id, vector in vectors.items()
    ]


def _requests() -> list[dict]:
    requests = [
        {"track_id": track_id}
        for track_id in (*range(20), *[7] * 15, LARGE_ID, LARGE_ID + 9, -1, None)
    ]
    requests += [
        {"list_pos": position}
        for position in (0, 0, 33, N_TRACKS + 3, N_TRACKS + 4, -1, LARGE_ID)
    ]
    return [
        {"request_id": n, "requested_at": timestamp_at(n)} | request
        for n, request in enumerate(requests)
    ]


def _plays(rng) -> list[dict]:
    rows = []
    for event_id in range(1500):
        user_id, track_id = np.maximum(
            rng.integers([-25, -230], [50, 460]), [0, 2]
        ).tolist()
        row = make_play_event(
            event_id, user_id, track_id, 60 * event_id - int(rng.integers(-1, 4)) * 1800
        )
        null_overrides = {1: {"user_id": None}, 2: {"ts": None}, 3: {"track_id": None}}
        rows.append(row | null_overrides.get(event_id % 40, {}))
    zero_vector_play = make_play_event(1500, 98, 3, 0)
    unknown_track_play = make_play_event(1501, 99, -5, 0)
    return [*rows, *rows[::9], *rows[:1] * 700, zero_vector_play, unknown_track_play]


def _messages(plays: list[dict]) -> list[dict]:
    conflicting_plays = [row | {"track_id": 5} for row in plays[:30]]
    payloads = [
        json.dumps(row, default=lambda ts: ts.isoformat())
        for row in plays[:200] + conflicting_plays
    ]
    payloads += [
        None,
        "",
        "ping",
        payloads[0][:-1],
        payloads[0].replace("2025-01", "2025-13"),
    ]
    return [
        {"message_id": n, "received_at": timestamp_at(n), "payload": p}
        for n, p in enumerate(payloads)
    ]
