"""Streaming jobs that incrementally update frames, the variance profile and embeddings."""

from contextlib import suppress

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, concat, count, expr, lit
from pyspark.sql.streaming import StreamingQuery

from timbrel.functions.moments import Moments
from timbrel.functions.signals import FRAME_FEATURES, Decoder
from timbrel.operators.audio import analyse_files, select_file_columns
from timbrel.operators.embedding import Model
from timbrel.operators.frames import FRAME_KEY, is_usable_frame, unpack_segments
from timbrel.operators.model_input import assemble_vectors, with_validation_errors
from timbrel.operators.variance import (
    PROFILE_SCHEMA,
    NoVarianceError,
    VarianceProfile,
    compute_frame_moments,
)
from timbrel.session import create_local_dataframe
from timbrel.sources.corpus import audio_files
from timbrel.sources.exports import parse_export
from timbrel.sources.schemas import MFCC_DIM
from timbrel.sources.versioned import VersionedTable
from timbrel.streaming.runtime import (
    append_to,
    running_extreme_by_key,
    cached,
    deduplicate_stream,
    is_batch_committed,
    start,
    upsert_to,
)


def analyse_arrivals(
    files: DataFrame,
    target: str,
    decoder: Decoder | None = None,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Analyse incoming audio files and append the results to ``file_frames`` and ``file_tags``.

    Failures are appended to ``failed_files``.
    """
    tags_table, failures_table, frames_table = (
        VersionedTable(files.sparkSession, target, name)
        for name in ("file_tags", "failed_files", "file_frames")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(
            analyse_files(batch, [*FRAME_FEATURES, "metadata"], decoder)
        ) as segments:
            outputs = [
                (
                    tags_table,
                    segments.filter(col("segment") == 0).select(
                        "file_name", "metadata"
                    ),
                ),
                (failures_table, segments.select("file_name", "reason").dropna()),
                (
                    frames_table,
                    unpack_segments(segments, ["file_name"], FRAME_FEATURES),
                ),
            ]
            for table, df in outputs:
                if not is_batch_committed(table, batch_id):
                    table.append(df, batch_id=batch_id)

    return [
        start(
            select_file_columns(audio_files(files)), frames_table, write_batch, interval
        )
    ]


def read_analysed_files(spark: SparkSession, target: str) -> DataFrame:
    """Return per-file frame counts, feature means and tags from :func:`analyse_arrivals` output."""
    mfcc_means_sql = ", ".join(f"avg(mfcc[{i}])" for i in range(MFCC_DIM))
    frames = VersionedTable(spark, target, "file_frames").read()
    summary = frames.groupBy("file_name").agg(
        count("*").alias("n_frames"),
        expr(f"array({mfcc_means_sql})").alias("mean_mfcc"),
        avg("centroid").alias("mean_centroid"),
        avg("zcr").alias("mean_zcr"),
    )
    return summary.join(VersionedTable(spark, target, "file_tags").read(), "file_name")


def track_variance(
    frames: DataFrame, target: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Incrementally update ``variance_profile``, which stays empty while there is no variance.

    The running moments are committed atomically with the profile, so the two stay consistent
    and each micro-batch only needs to process its own frames.
    """
    spark = frames.sparkSession
    table = VersionedTable(spark, target, "variance_profile")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        partial_moments = [packed] if (packed := table.facts().get("moments")) else []
        if (batch_moments := compute_frame_moments(batch)) is not None:
            partial_moments.append(batch_moments.pack())
        merged_moments = (
            Moments.merge(np.array(partial_moments)) if partial_moments else None
        )
        profile = create_local_dataframe(spark, [], PROFILE_SCHEMA)
        with suppress(NoVarianceError):
            profile = VarianceProfile.fit(merged_moments).table(spark)
        packed = None if merged_moments is None else merged_moments.pack().tolist()
        table.replace(profile.coalesce(1), moments=packed, batch_id=batch_id)

    valid_frames = frames.filter(is_usable_frame()).select(*FRAME_KEY, "mfcc")
    return [
        start(
            deduplicate_stream(valid_frames, *FRAME_KEY), table, write_batch, interval
        )
    ]


def embed_arrivals(
    lines: DataFrame, model: Model, target: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Embed each file's latest valid export line and upsert the result into ``file_embeddings``.

    Invalid lines go to ``quarantined_lines`` and never replace a valid document.
    """
    spark = lines.sparkSession
    parsed = parse_export(lines.repartition("line_id"))
    valid = parsed.filter(col("reason").isNull())
    vectors = assemble_vectors(valid, "file_name", "oid", "line_id")
    latest = running_extreme_by_key(
        vectors, "file_name", F.max, "oid", "line_id", "vector"
    )

    reason = coalesce("reason", concat("fault.bad_column", lit(": "), "fault.reason"))
    validated = with_validation_errors(parsed).select(
        *lines.columns, reason.alias("reason")
    )
    rejected = validated.filter(col("reason").isNotNull())
    embeddings_table = VersionedTable(spark, target, "file_embeddings")
    return [
        upsert_to(model.embed(latest), embeddings_table, ["file_name"], interval),
        append_to(
            rejected, VersionedTable(spark, target, "quarantined_lines"), interval
        ),
    ]
