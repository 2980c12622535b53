"""Queries over the audio corpus and its extraction cache."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit, to_timestamp

from timbrel.functions.tags import has_tags, tag_columns
from timbrel.operators import audio, frames
from timbrel.plans import compression, extraction, ingest
from timbrel.session import new_temp_path
from timbrel.sources.corpus import (
    audio_files,
    select_audio_metadata,
    extract_folder_number,
)
from timbrel.sources.schemas import FEATURE_COLUMNS
from timbrel.sources.tables import read_table


def scan_audio(spark: SparkSession, data_dir: str) -> DataFrame:
    """List audio files at any depth with folder, suffix, size and mtime, without reading content."""
    return select_audio_metadata(read_table(spark, data_dir, "audio_files"))


def select_shards(spark: SparkSession, data_dir: str, folders: int = 155) -> DataFrame:
    """Select the audio files in the first numbered folders, to process a subset of the corpus."""
    files = audio_files(read_table(spark, data_dir, "audio_files"), folders=folders)
    return files.select(
        "file_name", extract_folder_number().alias("shard"), "size_bytes"
    )


def decode_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sample rate, channels, length, amplitude range and level of each decodable file."""
    files = audio.select_file_columns(_read_corpus(spark, data_dir))
    signals = audio.decode_files(files, with_samples=False)
    return signals.filter(col("reason").isNull()).drop("reason")


def extract_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the five ID3 fields of every audio file, whether or not its audio can be decoded."""
    files = audio.inspect_files(
        audio.select_file_columns(_read_corpus(spark, data_dir))
    )
    return files.select("file_name", has_tags(), *tag_columns())


def corpus_folder_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report file, failure and tag counts, duration and size at 64 kbps for each folder."""
    return audio.build_folder_report(_read_corpus(spark, data_dir))


def mfcc_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 20 mel-frequency cepstral coefficients (MFCCs) for every frame of every file."""
    return audio.extract_frame_features(_read_corpus(spark, data_dir), ["mfcc"])


def spectral_centroid_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spectral centroid (magnitude-weighted mean frequency) of every frame."""
    return audio.extract_frame_features(_read_corpus(spark, data_dir), ["centroid"])


def zero_crossing_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the zero-crossing rate for every frame of every file."""
    return audio.extract_frame_features(_read_corpus(spark, data_dir), ["zcr"])


def compress_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-encode the corpus at 64 kbps; return the manifest with tags read from the new files."""
    files = read_table(spark, data_dir, "audio_files")
    manifest = compression.compress_corpus(
        spark, files, new_temp_path(spark, "compressed")
    )
    return manifest.drop("lost_tags")


def carry_over_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each MP3's ID3v2 tag and ID3v1 trailer into an ID3v2.3 tag, and return its frames."""
    files = read_table(spark, data_dir, "mp3_files")
    tags = compression.carry_over_tags(files, new_temp_path(spark, "tags"))
    return tags.select("file_id", inline("frames"))


def compression_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how 64 kbps encoding would change each track's model input and five neighbours."""
    return compression.compute_feature_drift(_read_corpus(spark, data_dir))


def split_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every audio file that ingestion would reject, with the reason."""
    return ingest.split_failures(
        _read_corpus(spark, data_dir), new_temp_path(spark, "verdicts")
    )


def ingest_audio_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the whole corpus into a new store, and read back its feature documents."""
    files = read_table(spark, data_dir, "audio_files")
    documents = ingest.ingest_audio(spark, files, new_temp_path(spark, "store"))
    return documents.select(
        "file_name", "k", *FEATURE_COLUMNS, has_tags(), *tag_columns()
    )


def ingest_mp3_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build documents for the MP3s from their embedded tags and externally decoded samples."""
    files = audio_files(read_table(spark, data_dir, "mp3_files"), ["mp3"])
    signals = read_table(spark, data_dir, "mp3_signals")
    documents = ingest.ingest_decoded(files, signals, new_temp_path(spark, "store"))
    return documents.select(
        "file_name", "k", "n_frames", *FEATURE_COLUMNS, has_tags(), *tag_columns()
    )


def resume_ingest(
    spark: SparkSession, data_dir: str, stopped_at: str = "2025-02-01T00:00:00Z"
) -> DataFrame:
    """Simulate an interruption after saving older files' frames, resume, and return the documents."""
    files = _read_corpus(spark, data_dir)
    target = new_temp_path(spark, "store")
    older_files = files.filter(col("modified_at") < to_timestamp(lit(stopped_at)))
    ingest.save_frames(older_files, target)
    documents = ingest.ingest_audio(spark, files, target)
    return documents.select("file_name", "decoded_in", "n_frames", "k", "mfcc")


def plan_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine which files need decoding and which cache entries are stale."""
    cache = read_table(spark, data_dir, "mfcc_cache")
    return extraction.plan_extraction(_read_corpus(spark, data_dir), cache)


def extract_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the MFCCs of all frames, decoding only new, changed and previously failed files."""
    cache = read_table(spark, data_dir, "mfcc_cache")
    target = new_temp_path(spark, "cache")
    refreshed = extraction.refresh_cache(_read_corpus(spark, data_dir), cache, target)
    exploded = frames.explode_frames(refreshed, keep=["file_name", "from_cache"])
    mfcc = col("mfcc").cast("array<double>")
    return exploded.select("file_name", "frame_idx", "from_cache", mfcc)


def stack_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the cached MFCC matrices into a single table with one row per frame."""
    return frames.explode_frames(read_table(spark, data_dir, "mfcc_cache"))


def _read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return audio_files(read_table(spark, data_dir, "audio_files"))
