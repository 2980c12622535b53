"""Operators that read and process audio files.

Each runs in a single pass, in the tasks that scan the files. Decoding and analysis happen in
the same Python stage, so samples are neither shuffled nor serialised to the JVM. A file that
cannot be processed produces a row with a ``reason`` instead of failing the job.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import suppress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, when
from pyspark.sql.types import StructType

from timbrel.functions.arrow import to_ragged_lists
from timbrel.functions.id3 import read_frames, read_metadata
from timbrel.functions.moments import Moments
from timbrel.functions.reencoding import BITRATE_KBPS, Reencoder
from timbrel.functions.retagging import migrate_tags, frame_text
from timbrel.functions.signals import (
    FRAME_FEATURES,
    Decoder,
    FrameAnalyser,
    Signal,
    to_mono_signal,
    decode,
)
from timbrel.functions.wav import UnreadableAudio, read_pcm
from timbrel.operators.frames import SEGMENT_FRAMES, unpack_segments
from timbrel.session import arrow_schema, ensure_min_partitions
from timbrel.sources.corpus import CONTENT_COLUMNS, contents, extract_top_folder
from timbrel.sources.schemas import METADATA_SCHEMA

_FILE_BYTES_PER_BATCH = 16 << 20
_SEGMENT_COLUMNS = {
    "mfcc": "array<array<double>>",
    "centroid": "array<double>",
    "zcr": "array<double>",
    "moments": "array<double>",
    "metadata": METADATA_SCHEMA,
}


def inspect_files(files: DataFrame) -> DataFrame:
    """Return each file's ``metadata``, plus its length or the ``reason`` it is unreadable.

    Only headers and tags are parsed, so this is far cheaper than decoding.
    """

    def inspect_file(content: bytes) -> Iterator[dict]:
        row = {"metadata": read_metadata(content)}
        try:
            pcm = read_pcm(content)
            yield row | {"sample_rate": pcm.sample_rate, "n_samples": pcm.n_samples}
        except UnreadableAudio as exc:
            yield row | {"reason": str(exc)}

    return _map_files(
        files,
        inspect_file,
        f"metadata {METADATA_SCHEMA}, sample_rate int, n_samples bigint",
    )


def decode_files(
    files: DataFrame, decoder: Decoder | None = None, with_samples: bool = True
) -> DataFrame:
    """Decode each file to mono at its native sample rate, with its length, min, max and RMS."""
    columns = (
        "sample_rate int, channels int, n_samples bigint, "
        "min_sample double, max_sample double, rms double"
    )

    def decode_with_stats(content: bytes) -> Iterator[dict]:
        signal = decode(content, decoder)
        yield signal._asdict() | {
            "n_samples": len(signal.samples),
            "min_sample": signal.samples.min(),
            "max_sample": signal.samples.max(),
            "rms": np.sqrt(signal.samples @ signal.samples / len(signal.samples)),
        }

    samples_ddl = ", samples array<double>" if with_samples else ""
    return _map_files(files, decode_with_stats, columns + samples_ddl)


def analyse_files(
    files: DataFrame,
    columns: Sequence[str] = tuple(_SEGMENT_COLUMNS),
    decoder: Decoder | None = None,
    analyser: FrameAnalyser | None = None,
) -> DataFrame:
    """Compute frame features, packed into segments (see :mod:`timbrel.operators.frames`).

    ``columns`` selects what is computed: the per-frame ``mfcc``, ``centroid`` and ``zcr``, the
    ``moments`` of each segment's MFCCs, and the file's ``metadata``, which is set on segment 0.
    """
    analyser = analyser or FrameAnalyser()

    def analyse_file(content: bytes) -> list[dict]:
        rows = _build_segments(decode(content, decoder), analyser, columns)
        if "metadata" in columns:
            rows[0]["metadata"] = read_metadata(content)
        return rows

    return _map_files(
        ensure_min_partitions(files), analyse_file, _segment_schema(columns)
    )


def analyse_before_and_after(
    files: DataFrame,
    columns: Sequence[str],
    reencoder: Reencoder,
    decoder: Decoder | None = None,
) -> DataFrame:
    """Return segments per ``version`` (before and after compression), decoding the source once."""
    analyser = FrameAnalyser()

    def analyse_versions(content: bytes) -> Iterator[dict]:
        signals = {"before": decode(content, decoder)}
        with suppress(UnreadableAudio):
            compressed = reencoder.reencode(content, signals["before"]).file_bytes
            signals["after"] = decode(compressed, decoder)
        for version, signal in signals.items():
            yield from (
                row | {"version": version}
                for row in _build_segments(signal, analyser, columns)
            )

    return _map_files(
        ensure_min_partitions(files),
        analyse_versions,
        f"version string, {_segment_schema(columns)}",
    )


def analyse_decoded(files: DataFrame, signals: DataFrame) -> DataFrame:
    """Compute the segments needed for feature documents from externally decoded signals.

    Both tables have ``file_id``, and ``signals`` has ``sample_rate`` and mono ``samples``. Each is
    reduced in its scan stage, so that only tags and frames are joined. A file without a signal
    gets the reason ``not_decoded``.
    """
    analyser = FrameAnalyser()
    columns = ["moments", "centroid", "zcr"]

    def read_signals(batch: pa.RecordBatch) -> Iterator[tuple]:
        return zip(batch["samples"], batch["sample_rate"].to_pylist())

    def analyse_signal(decoded: tuple[pa.ListScalar, int | None]) -> list[dict]:
        sample_list, sample_rate = decoded
        samples = (
            sample_list.values.to_numpy(zero_copy_only=False)
            if sample_list.is_valid
            else []
        )
        signal = to_mono_signal(np.asarray(samples, np.float64), sample_rate or 0)
        return _build_segments(signal, analyser, columns)

    input_columns = ("samples", "sample_rate")
    audio = ensure_min_partitions(signals.select("file_id", *input_columns))
    frames = _map_files(
        audio, analyse_signal, _segment_schema(columns), input_columns, read_signals
    )
    tags = inspect_files(files).drop("sample_rate", "n_samples", "reason")
    missing_reason = when(col("segment").isNull(), "not_decoded")
    first_segment_metadata = when(col("segment") == 0, col("metadata"))
    joined = tags.join(frames, "file_id", "left")
    return joined.withColumns(
        {
            "reason": coalesce("reason", missing_reason),
            "metadata": first_segment_metadata,
        }
    )


def _build_segments(
    signal: Signal, analyser: FrameAnalyser, columns: Sequence[str]
) -> list[dict]:
    series = analyser.analyse(
        signal, {"mfcc" if name == "moments" else name for name in columns}
    )
    n_frames = len(next(iter(series.values())))
    series["frame_idx"] = np.arange(n_frames, dtype=np.int32)
    rows = []
    for segment, start in enumerate(range(0, n_frames, SEGMENT_FRAMES)):
        row = {
            name: values[start : start + SEGMENT_FRAMES]
            for name, values in series.items()
        }
        if "moments" in columns:
            row["moments"] = Moments.of(row["mfcc"]).pack()
        rows.append(row | {"segment": segment})
    return rows


def _segment_schema(columns: Sequence[str]) -> str:
    columns_ddl = ", ".join(
        f"{column} {_SEGMENT_COLUMNS[column]}" for column in columns
    )
    return f"segment int, frame_idx array<int>, {columns_ddl}"


def extract_frame_features(
    files: DataFrame,
    features: Sequence[str] = FRAME_FEATURES,
    decoder: Decoder | None = None,
) -> DataFrame:
    """Return one row per frame of each readable file, with the selected features."""
    segments = analyse_files(select_file_columns(files), features, decoder)
    return unpack_segments(segments, ["file_name"], features)


def extract_mfcc_matrices(
    files: DataFrame, decoder: Decoder | None = None
) -> DataFrame:
    """Return each file's ``mfcc`` as a coefficients-by-frames matrix (the cache format)."""
    analyser = FrameAnalyser()

    def extract_matrix(content: bytes) -> Iterator[dict]:
        mfcc = analyser.analyse(decode(content, decoder), ["mfcc"])["mfcc"]
        yield {"mfcc": mfcc.T.astype(np.float32)}

    return _map_files(
        ensure_min_partitions(files), extract_matrix, "mfcc array<array<float>>"
    )


def reencode_files(files: DataFrame, reencoder: Reencoder) -> DataFrame:
    """Re-encode each file into ``file_bytes`` and read its ``metadata`` back from the output."""

    def reencode(content: bytes) -> Iterator[dict]:
        encoded = reencoder.reencode(content)
        yield encoded._asdict() | {"metadata": read_metadata(encoded.file_bytes)}

    columns = f"file_bytes binary, samples_out bigint, lost_tags array<string>, metadata {METADATA_SCHEMA}"
    return _map_files(ensure_min_partitions(files), reencode, columns)


def carried_tags(files: DataFrame) -> DataFrame:
    """Return each file's tags as migrated by compression: ``block``, ``trailer`` and ``lost``.

    ``frames`` lists the ID3 frames parsed from the block; ``seq`` counts from 1 per frame id.
    """

    def migrate_file_tags(content: bytes) -> Iterator[dict]:
        tags = migrate_tags(content)
        frame_counts = Counter()
        frames = []
        for frame_id, body in read_frames(tags.block) or []:
            frame_counts[frame_id] += 1
            frames.append(
                (frame_id.decode(), frame_counts[frame_id], *frame_text(frame_id, body))
            )
        yield tags._asdict() | {"frames": frames}

    frame_type = (
        "struct<frame_id: string, seq: int, description: string, value: string>"
    )
    columns = (
        f"block binary, trailer binary, lost array<string>, frames array<{frame_type}>"
    )
    return _map_files(files, migrate_file_tags, columns)


def build_folder_report(files: DataFrame, kbps: int = BITRATE_KBPS) -> DataFrame:
    """Aggregate file counts, bytes, duration and projected size at ``kbps`` per top-level folder."""
    target_rate = Reencoder(kbps).pcm_sample_rate
    samples_out = f"(n_samples * {target_rate} + sample_rate - 1) div sample_rate"
    seconds = col("n_samples") / col("sample_rate")
    return (
        inspect_files(select_file_columns(files, "size_bytes"))
        .groupBy(coalesce(extract_top_folder(), lit("")).alias("folder"))
        .agg(
            count("*").alias("n_files"),
            F.sum("size_bytes").alias("total_bytes"),
            count("metadata").alias("n_tagged"),
            count("n_samples").alias("n_decodable"),
            coalesce(F.sum(seconds), lit(0.0)).alias("play_seconds"),
            coalesce(F.sum(expr(samples_out)), lit(0)).alias(f"bytes_at_{kbps}kbps"),
        )
    )


def select_file_columns(files: DataFrame, *columns: str) -> DataFrame:
    """Select the file name, content and ``columns``; Spark cannot prune through a Python stage."""
    content_columns = [column for column in CONTENT_COLUMNS if column in files.columns]
    return files.select("file_name", *columns, *content_columns)


def _map_files(
    files: DataFrame,
    build_rows: Callable[..., Iterable[dict]],
    columns: str,
    input_columns: Sequence[str] = CONTENT_COLUMNS,
    read_contents: Callable[[pa.RecordBatch], Iterable] = contents,
) -> DataFrame:
    """Flat-map each file's content with ``build_rows``, recording failures in ``reason``.

    ``read_contents`` extracts the content (by default, the file's bytes) from ``input_columns``,
    which are dropped. All other columns are passed through.
    """
    passthrough_schema = files.drop(*input_columns).schema
    added_schema = StructType.fromDDL(f"{columns}, reason string")
    passthrough_names = passthrough_schema.names
    added_fields = arrow_schema(added_schema)

    def try_build_rows(content: bytes | None) -> list[dict]:
        try:
            return (
                [{"reason": "inaccessible"}]
                if content is None
                else list(build_rows(content))
            )
        except UnreadableAudio as exc:
            return [{"reason": str(exc)}]

    def build_batch(
        batch: pa.RecordBatch, source_indices: list[int], rows: list[dict]
    ) -> pa.RecordBatch:
        result = batch.select(passthrough_names).take(source_indices)
        for field in added_fields:
            values = _to_arrow_array([row.get(field.name) for row in rows], field.type)
            result = result.append_column(field, values)
        return result

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source_indices, rows, n_bytes = [], [], 0
            for row_idx, content in enumerate(read_contents(batch)):
                file_rows = try_build_rows(content)
                rows += file_rows
                source_indices += [row_idx] * len(file_rows)
                n_bytes += len(content or b"") + sum(
                    len(r.get("file_bytes", b"")) for r in file_rows
                )
                if n_bytes >= _FILE_BYTES_PER_BATCH or row_idx == batch.num_rows - 1:
                    yield build_batch(batch, source_indices, rows)
                    source_indices, rows, n_bytes = [], [], 0

    return files.mapInArrow(
        process_batches, StructType(passthrough_schema.fields + added_schema.fields)
    )


def _to_arrow_array(values: list, kind: pa.DataType) -> pa.Array:
    """Convert ``values`` to an Arrow array, including matrices, which Arrow cannot convert itself."""
    matrices = [
        value for value in values if isinstance(value, np.ndarray) and value.ndim > 1
    ]
    if not matrices:
        return pa.array(values, kind)
    heights, widths = zip(*(matrix.shape for matrix in matrices))
    rows = to_ragged_lists(
        np.concatenate(matrices, axis=None), np.repeat(widths, heights)
    )
    lengths = [0 if value is None else len(value) for value in values]
    return to_ragged_lists(rows, lengths).cast(kind)
