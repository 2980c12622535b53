"""Builders for small test inputs. All audio, tags, documents and play events are synthetic."""

import struct
from datetime import UTC, datetime, timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from timbrel.session import create_local_dataframe
from timbrel.sources.schemas import SCHEMAS

BASE_TIME = datetime(2025, 1, 1, tzinfo=UTC)


def timestamp_at(seconds: float | None) -> datetime | None:
    return None if seconds is None else BASE_TIME + timedelta(seconds=seconds)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return create_local_dataframe(spark, rows, SCHEMAS[name])


def riff_chunk(chunk_id: bytes, body: bytes) -> bytes:
    return chunk_id + struct.pack("<I", len(body)) + body + b"\0" * (len(body) % 2)


def make_riff(*chunks: bytes) -> bytes:
    return riff_chunk(b"RIFF", b"WAVE" + b"".join(chunks))


def fmt_chunk(
    rate: int = 8000, bits: int = 16, channels: int = 1, encoding: int = 1
) -> bytes:
    block_align = channels * bits // 8
    return riff_chunk(
        b"fmt ", struct.pack("<HHIIHH", encoding, channels, rate, 0, block_align, bits)
    )


def wav(samples, rate: int = 8000, bits: int = 16, tag: bytes | None = None) -> bytes:
    samples = np.reshape(samples, (len(samples), -1))
    pcm = np.rint(samples * 2 ** (bits - 1)).astype("<i8") + (128 if bits == 8 else 0)
    data = pcm.reshape(-1, 1).view(np.uint8)[:, : bits // 8].tobytes()
    tag_chunks = [] if tag is None else [riff_chunk(b"id3 ", tag)]
    return make_riff(
        fmt_chunk(rate, bits, samples.shape[1]), riff_chunk(b"data", data), *tag_chunks
    )


def to_syncsafe(size: int) -> bytes:
    return bytes([size >> 21, size >> 14 & 127, size >> 7 & 127, size & 127])


def id3_frame(frame_id: bytes, body: bytes, version: int = 3, flags: int = 0) -> bytes:
    size = to_syncsafe(len(body)) if version == 4 else len(body).to_bytes(4)
    return frame_id + size + bytes([0, flags]) + body


def id3v2_tag(body: bytes, version: int = 3, flags: int = 0) -> bytes:
    return b"ID3" + bytes([version, 0, flags]) + to_syncsafe(len(body)) + body


def title_tag(title: str) -> bytes:
    return id3v2_tag(id3_frame(b"TIT2", b"\x03" + title.encode(), 4), 4)


def id3v1_tag(
    title: bytes = b"", year: bytes = b"", comment: bytes = b"", genre: int = 255
) -> bytes:
    fields = title.ljust(90, b"\0") + year.ljust(4, b"\0") + comment.ljust(30, b"\0")
    return b"TAG" + fields + bytes([genre])


def sine_wave(frequency: float, rate: int, n_samples: int) -> np.ndarray:
    return 0.5 * np.sin(2 * np.pi * frequency * np.arange(n_samples) / rate)


def white_noise(seed: int, n_frames: int = 30) -> np.ndarray:
    return np.random.default_rng(seed).uniform(-0.5, 0.5, 512 * (n_frames - 1) + 1)


def audio_rows(files: dict[str, bytes], modified: float = 0) -> list[dict]:
    return [
        {
            "file_name": name,
            "modified_at": timestamp_at(modified),
            "size_bytes": len(raw),
            "file_bytes": raw,
        }
        for name, raw in files.items()
    ]


def make_audio_df(spark: SparkSession, files: dict[str, bytes]) -> DataFrame:
    return table(spark, "audio_files", audio_rows(files))


def frame_rows(track_id: int, frame_indices, seed: int = 0) -> list[dict]:
    values = np.random.default_rng([seed, track_id]).normal(
        size=(len(frame_indices), 22)
    )
    return [
        {
            "track_id": track_id,
            "frame_idx": i,
            "mfcc": [*v[:20]],
            "centroid": v[20],
            "zcr": v[21],
        }
        for i, v in zip(frame_indices, values)
    ]


def make_document(
    track_id: int, file_name: str | None = None, inserted: float = 0, **overrides
) -> dict:
    values = np.random.default_rng(abs(track_id)).normal(size=(22, 3))
    return {
        "track_id": track_id,
        "file_name": file_name or f"000/{track_id}.mp3",
        "inserted_at": timestamp_at(inserted),
        "mfcc": values[:20].tolist(),
        "spectral_centroid": values[20:21].tolist(),
        "zero_crossing_rate": values[21:].tolist(),
        "metadata": None,
    } | overrides


def make_play_event(
    event_id: int, user_id: int | None, track_id: int | None, ts: float | None
) -> dict:
    row = {"event_id": event_id, "user_id": user_id, "track_id": track_id}
    return row | {"ts": timestamp_at(ts), "received_at": timestamp_at(60 * event_id)}


def points(spark: SparkSession, vectors: dict, id_type: str = "bigint") -> DataFrame:
    rows = [
        {"id": point_id, "vector": list(vector)} for point_id, vector in vectors.items()
    ]
    return create_local_dataframe(spark, rows, f"id {id_type}, vector array<double>")


def clustered_vectors(
    count: int, dim: int = 22, seed: int = 0
) -> dict[int, np.ndarray]:
    rng = np.random.default_rng(seed)
    centres = 1 + rng.normal(size=(max(count // 30, 1), dim))
    return dict(
        enumerate(rng.choice(centres, count) + rng.normal(0, 0.3, (count, dim)))
    )
