"""Queries that run a streaming job over a whole table and return its final state."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode
from pyspark.sql.streaming import StreamingQuery

from timbrel.functions.tags import DISPLAY_FIELDS, tag_columns
from timbrel.operators.embedding import load_latest_model
from timbrel.operators.recommend import get_usable_tracks
from timbrel.operators.search import nearest_approx, explode_neighbours
from timbrel.plans.indexing import save_neighbours
from timbrel.session import new_temp_path
from timbrel.sources.tables import read_table, stream_table
from timbrel.sources.versioned import VersionedTable
from timbrel.streaming import features, history, plays, suggestions
from timbrel.streaming.runtime import await_queries


def read_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and deduplicate raw activity messages, keeping the first valid one per play."""
    output_path = _run_streaming_job(
        plays.clean_plays, stream_table(spark, data_dir, "play_messages")
    )
    df = VersionedTable(spark, output_path, "plays").read()
    return df.select("event_id", "ts", "user_id", "track_id", "message_id")


def accumulate_play_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the play count and first and last play timestamps per user and track."""
    output_path = _run_streaming_job(
        plays.count_plays, stream_table(spark, data_dir, "plays")
    )
    return VersionedTable(spark, output_path, "play_counts").read()


def play_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate, late, future-dated and incomplete plays per arrival hour."""
    output_path = _run_streaming_job(
        plays.monitor_delivery, stream_table(spark, data_dir, "plays")
    )
    return VersionedTable(spark, output_path, "delivery_report").read()


def recent_play_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's last 20 plays, with a 1-based ``recency`` rank."""
    output_path = _run_streaming_job(
        history.keep_histories, stream_table(spark, data_dir, "plays")
    )
    histories = VersionedTable(spark, output_path, "histories").read()
    exploded_df = histories.select("user_id", posexplode("plays"))
    return exploded_df.select("user_id", (col("pos") + 1).alias("recency"), "col.*")


def recommend_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five tracks per user similar to their last 20 plays, excluding those tracks."""
    stream = stream_table(spark, data_dir, "plays")
    output_path = _run_streaming_job(
        history.keep_personal_suggestions, stream, _read_usable_tracks(spark, data_dir)
    )
    return explode_neighbours(
        VersionedTable(spark, output_path, "personal_suggestions").read()
    )


def recommend_on_play(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each play with its track's precomputed neighbours."""
    stream = stream_table(spark, data_dir, "plays")
    output_path = _run_streaming_job(
        suggestions.suggest_on_play, stream, _materialize_neighbours(spark, data_dir)
    )
    df = VersionedTable(spark, output_path, "play_suggestions").read()
    return df.select("event_id", "rank", "played_id", "track_id", "distance")


def serve_play_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five similar tracks and their tags for each valid raw play message."""
    stream = stream_table(spark, data_dir, "play_messages")
    documents = read_table(spark, data_dir, "feature_docs")
    output_path = _run_streaming_job(
        suggestions.serve_messages,
        stream,
        _materialize_neighbours(spark, data_dir),
        documents,
    )
    return suggestions.read_served_suggestions(spark, output_path).select(
        "event_id",
        "rank",
        "user_id",
        "played_id",
        "track_id",
        "distance",
        *DISPLAY_FIELDS
    )


def stream_audio_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of audio files and summarize the stored frames and tags per file."""
    output_path = _run_streaming_job(
        features.analyse_arrivals, stream_table(spark, data_dir, "audio_files")
    )
    files = features.read_analysed_files(spark, output_path)
    return files.select("*", *tag_columns("title", "artist")).drop("metadata")


def stream_variance_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stream's final variance profile and the component count for 95% variance."""
    output_path = _run_streaming_job(
        features.track_variance, stream_table(spark, data_dir, "track_frames")
    )
    return VersionedTable(spark, output_path, "variance_profile").read().drop("ratio")


def stream_embed_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed a stream of exported documents and return the latest embedding per file."""
    model = load_latest_model(read_table(spark, data_dir, "saved_models"))
    output_path = _run_streaming_job(
        features.embed_arrivals, stream_table(spark, data_dir, "feature_dump"), model
    )
    df = VersionedTable(spark, output_path, "file_embeddings").read()
    return df.select("file_name", "oid", "embedding")


def _run_streaming_job(
    job: Callable[..., list[StreamingQuery]], stream: DataFrame, *job_args: object
) -> str:
    """Run ``job`` until it has processed all of ``stream``, and return its output path."""
    output_path = new_temp_path(stream.sparkSession, job.__name__)
    await_queries(job(stream, *job_args, output_path))
    return output_path


def _read_usable_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_usable_tracks(read_table(spark, data_dir, "track_embeddings"))


def _materialize_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    neighbours = nearest_approx(_read_usable_tracks(spark, data_dir))
    return save_neighbours(neighbours, new_temp_path(spark, "neighbours"))
