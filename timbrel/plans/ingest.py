"""Jobs that ingest audio files or stored frames into the feature store.

Audio ingestion writes three tables under its target directory:

``frames``
    Every file's frames and tags, with its size, its modification time and the run that
    decoded it. Later runs decode only the files missing from this table.
``rejected``
    The files that produced no document, with the rejection reason.
``documents``
    One document per track. New files can change ``k``, so each run overwrites the whole table.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, current_timestamp, desc, lit, when

from timbrel.functions.signals import Decoder
from timbrel.operators.audio import analyse_decoded, analyse_files, select_file_columns
from timbrel.operators.documents import (
    attach_metadata,
    build_documents,
    count_frames,
    summarise_segments,
    track_ids,
)
from timbrel.operators.frames import is_usable_frame, list_segments
from timbrel.operators.joins import filter_by_keys
from timbrel.operators.ordering import top_n_per_key
from timbrel.operators.variance import (
    NoVarianceError,
    VarianceProfile,
    merge_segment_moments,
)
from timbrel.session import checkpoint
from timbrel.sources.corpus import FILE_KEY_COLUMNS, audio_files, open_corpus
from timbrel.sources.schemas import FEATURE_COLUMNS
from timbrel.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


def ingest_audio(
    spark: SparkSession,
    source: DataFrame | str,
    target: str,
    folders: int | None = None,
    decoder: Decoder | None = None,
    k: int | None = None,
) -> DataFrame:
    """Ingest a table of files or a directory tree, and return the stored documents.

    ``folders`` limits the run to the first numbered folders. ``k`` sets the number of principal
    components, which defaults to the number that explains 95% of the corpus's variance.
    """
    files = audio_files(open_corpus(spark, source), folders=folders)
    return write_documents(save_frames(files, target, decoder), target, k)


def ingest_decoded(
    files: DataFrame, signals: DataFrame, target: str, k: int | None = None
) -> DataFrame:
    """Ingest files using externally decoded ``signals``, joined on ``file_id``.

    Files are deduplicated by name, keeping the most recently modified.
    """
    newest_first = [desc("modified_at"), desc("file_id")]
    listing = files.select("file_id", "file_name", "modified_at")
    latest_ids = top_n_per_key(listing, ["file_name"], newest_first).select("file_id")
    segments = analyse_decoded(files, signals).join(latest_ids, "file_id", "semi")
    return write_documents(
        checkpoint(segments.withColumn("decoded_in", lit(1))), target, k
    )


def save_frames(
    files: DataFrame, target: str, decoder: Decoder | None = None
) -> DataFrame:
    """Decode the files that have no saved frames; return segments and failures for all files."""
    table = VersionedTable(files.sparkSession, target, "frames")
    run_number = table.facts().get("run", 0) + 1
    key_columns = list(FILE_KEY_COLUMNS)
    input_keys = files.select(*key_columns)
    if run_number > 1:
        saved_keys = table.read().filter(col("segment") == 0).select(*key_columns)
        pending_names = checkpoint(
            input_keys.join(saved_keys, key_columns, "anti").select("file_name")
        )
        files = filter_by_keys(files, pending_names)
    decoded = analyse_files(files, decoder=decoder).withColumn(
        "decoded_in", lit(run_number)
    )
    table.append(decoded, run=run_number)
    segments = table.read().filter(
        col("reason").isNull() | (col("decoded_in") == run_number)
    )
    if run_number == 1:
        return segments
    return filter_by_keys(
        segments,
        checkpoint(saved_keys.join(input_keys, key_columns, "anti")),
        keep=False,
    )


def write_documents(
    segments: DataFrame, target: str, k: int | None = None
) -> DataFrame:
    """Overwrite ``documents`` and ``rejected`` from the result of :func:`save_frames`."""
    spark = segments.sparkSession
    decoded = segments.filter(col("reason").isNull())
    rejected = VersionedTable(spark, target, "rejected")
    if decoded.isEmpty():
        rejected.replace(_validate_files(segments, 1).drop("n_frames"))
        raise NoVarianceError(
            f"No audio file could be read; {rejected.path} lists the reasons."
        )
    k = k or choose_width(decoded)
    rejected.replace(
        _validate_files(segments, k).filter(col("reason").isNotNull()).drop("n_frames")
    )

    documents = build_documents(decoded, ["file_name", "decoded_in"], k).select(
        track_ids(decoded).alias("track_id"),
        "file_name",
        current_timestamp().alias("inserted_at"),
        *FEATURE_COLUMNS,
        "metadata",
        "k",
        "n_frames",
        "decoded_in",
    )
    return VersionedTable(spark, target, "documents").replace(documents, k=k)


def split_failures(
    files: DataFrame, target: str, decoder: Decoder | None = None
) -> DataFrame:
    """Dry-run ingestion: write the ``accepted`` and ``rejected`` tables and return the latter."""
    spark = files.sparkSession
    files_with_size = select_file_columns(files, "size_bytes")
    segments = checkpoint(
        analyse_files(files_with_size, ["moments"], decoder).drop("frame_idx")
    )
    moments = merge_segment_moments(segments)
    validated = _validate_files(
        segments, 1 if moments is None else VarianceProfile.fit(moments).width()
    )
    accepted = validated.filter(col("reason").isNull()).drop("reason")
    VersionedTable(spark, target, "accepted").replace(accepted)
    rejected = validated.filter(col("reason").isNotNull()).drop("n_frames")
    return VersionedTable(spark, target, "rejected").replace(rejected)


def reduce_tracks(
    frames: DataFrame, target: str, with_series: bool = False
) -> DataFrame:
    """Reduce each track's frames to a document; write too-short tracks to ``rejected_tracks``."""
    listing = checkpoint(list_segments(frames))
    segments = checkpoint(summarise_segments(frames, with_series, listing))
    k = choose_width(segments)
    empty_tracks = listing.select("track_id").join(segments, "track_id", "anti")
    short_tracks = count_frames(segments, "track_id").filter(col("n_frames") < k)
    rejected = short_tracks.unionByName(empty_tracks.withColumn("n_frames", lit(0)))
    table = VersionedTable(frames.sparkSession, target, "rejected_tracks")
    table.replace(rejected.withColumn("reason", lit("too_short")), k=k)
    return build_documents(segments, ["track_id"], k)


def rebuild_documents(
    frames: DataFrame, tag_reads: DataFrame, target: str
) -> DataFrame:
    """Rebuild ``documents`` from stored frames and tag reads, without reading any audio."""
    spark = frames.sparkSession
    unusable = frames.filter(~is_usable_frame()).withColumn(
        "reason", lit("unusable_frame")
    )
    VersionedTable(spark, target, "rejected_frames").replace(unusable)
    documents = attach_metadata(
        reduce_tracks(frames, target, with_series=True), tag_reads
    )
    return VersionedTable(spark, target, "documents").replace(documents)


def choose_width(segments: DataFrame) -> int:
    """Return the number of components ``k`` that explains 95% of the variance over all frames."""
    profile = VarianceProfile.fit(merge_segment_moments(segments))
    k = profile.width()
    log.info(
        "k = %d components keep %.2f%% of the variance",
        k,
        100 * profile.cumulative[k - 1],
    )
    return k


def _validate_files(segments: DataFrame, k: int) -> DataFrame:
    """Return one row per file with its rejection ``reason``, which is null for valid files."""
    files = count_frames(segments, "file_name", "reason", "size_bytes")
    too_short = when(col("n_frames") < k, "too_short")
    return files.withColumn("reason", coalesce("reason", too_short))
