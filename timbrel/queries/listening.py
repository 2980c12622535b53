"""Batch queries that join the play log with track embeddings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from timbrel.operators import evaluation, listening, recommend
from timbrel.operators.search import nearest_approx
from timbrel.sources.tables import read_table


def listener_taste_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's taste vector: the mean normalized embedding of their last 20 plays."""
    return _compute_taste_vectors(spark, data_dir).select(
        col("id").alias("user_id"),
        col("count").cast("int").alias("n_plays"),
        col("vector").alias("taste"),
    )


def suggested_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five albums nearest to each user's taste vector."""
    documents = read_table(spark, data_dir, "feature_docs")
    return recommend.suggest_albums(
        _compute_taste_vectors(spark, data_dir),
        _read_tracks(spark, data_dir),
        documents,
    )


def play_transition_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and embedding distance for each pair of consecutively played tracks."""
    plays = _read_plays(spark, data_dir)
    transitions = listening.count_transitions(plays)
    hot_tracks = listening.find_hot_tracks(plays)
    return listening.with_distances(
        transitions, _read_tracks(spark, data_dir), hits=hot_tracks
    )


def suggestion_follow_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure, per track, how often the next play was one of its five recommendations."""
    tracks = _read_tracks(spark, data_dir)
    transitions = listening.count_transitions(_read_plays(spark, data_dir))
    return evaluation.compute_follow_through(
        tracks, nearest_approx(tracks), transitions
    )


def suggestion_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the recommendation lists that contain each track, alongside its play count."""
    tracks = _read_tracks(spark, data_dir)
    return evaluation.reach(
        tracks, nearest_approx(tracks), _read_plays(spark, data_dir)
    )


def history_holdout_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each user's held-out last play is recommended from the previous 20 plays."""
    return evaluation.compute_holdout_hits(
        _read_plays(spark, data_dir), _read_tracks(spark, data_dir)
    )


def _compute_taste_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    history = listening.get_recent_plays(_read_plays(spark, data_dir))
    return listening.compute_taste_vectors(history, _read_tracks(spark, data_dir))


def _read_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "plays")


def _read_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.get_usable_tracks(read_table(spark, data_dir, "track_embeddings"))
