"""Queries over stored frames. Frames are deduplicated and invalid ones are excluded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, lit

from timbrel.functions.tags import has_tags, tag_columns
from timbrel.operators import documents, frames, variance
from timbrel.plans import ingest
from timbrel.session import checkpoint, new_temp_path
from timbrel.sources.schemas import FEATURE_COLUMNS
from timbrel.sources.tables import read_table


def standardize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each frame's MFCCs to z-scores over the whole corpus."""
    usable_df = checkpoint(
        frames.get_usable_coefficients(_read_frames(spark, data_dir))
    )
    return variance.standardize_corpus(usable_df)


def explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the explained variance ratio of each principal component of the corpus."""
    return (
        _fit_variance_profile(spark, data_dir)
        .table(spark)
        .select("component", "ratio", "cumulative")
    )


def choose_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the smallest component count retaining 95% variance, with frame and track counts."""
    profile = _fit_variance_profile(spark, data_dir)
    k = profile.width()
    usable_df = _read_frames(spark, data_dir).filter(frames.is_usable_frame())
    return usable_df.agg(
        lit(k).alias("k"),
        lit(float(profile.cumulative[k - 1])).alias("kept_variance"),
        lit(int(profile.moments.count)).cast("bigint").alias("n_frames"),
        count_distinct("track_id").alias("n_tracks"),
    )


def reduce_corpus_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project frames onto the top corpus-wide PCA components, for cross-track comparison."""
    usable_df = checkpoint(
        frames.get_usable_coefficients(_read_frames(spark, data_dir))
    )
    profile = variance.VarianceProfile.fit(variance.compute_frame_moments(usable_df))
    scores = profile.project("mfcc", profile.width()).alias("scores")
    return usable_df.select(*frames.FRAME_KEY, scores)


def standardize_per_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each frame's MFCCs to z-scores within its track."""
    return frames.standardize_per_track(_read_frames(spark, data_dir))


def minmax_per_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale each frame's centroid and zero-crossing rate to [0, 1] within its track."""
    return frames.minmax_per_track(_read_frames(spark, data_dir))


def reduce_track_mfcc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce each track's MFCCs to a 20 x k matrix with per-track PCA, regardless of length."""
    return ingest.reduce_tracks(
        _read_frames(spark, data_dir), new_temp_path(spark, "reduced")
    )


def attach_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each analysed track's latest tags and frame count, including invalid frames."""
    n_frames = count_distinct("frame_idx").alias("n_frames")
    tracks = _read_frames(spark, data_dir).groupBy("track_id").agg(n_frames)
    tagged_df = documents.attach_metadata(
        tracks, read_table(spark, data_dir, "track_tags")
    )
    return tagged_df.select("track_id", "n_frames", has_tags(), *tag_columns())


def build_feature_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild feature documents from frames and tags into a new store and read them back."""
    tag_reads = read_table(spark, data_dir, "track_tags")
    output_path = new_temp_path(spark, "store")
    stored_df = ingest.rebuild_documents(
        _read_frames(spark, data_dir), tag_reads, output_path
    )
    return stored_df.select("track_id", *FEATURE_COLUMNS, has_tags(), *tag_columns())


def _read_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "track_frames")


def _fit_variance_profile(
    spark: SparkSession, data_dir: str
) -> variance.VarianceProfile:
    usable_df = frames.get_usable_coefficients(_read_frames(spark, data_dir))
    return variance.VarianceProfile.fit(variance.compute_frame_moments(usable_df))
