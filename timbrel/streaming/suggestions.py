"""Streaming queries that join each play event to its track's precomputed neighbour list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, inline, sort_array, struct
from pyspark.sql.streaming import StreamingQuery

from timbrel.functions.tags import DISPLAY_FIELDS
from timbrel.operators.joins import skew_join
from timbrel.operators.recommend import attach_tags
from timbrel.operators.search import explode_neighbours
from timbrel.sources.versioned import VersionedTable
from timbrel.streaming.plays import quarantine_messages, deduplicate_valid_plays
from timbrel.streaming.runtime import cached, deduplicate_stream, start


def suggest_on_play(
    plays: DataFrame, lists: DataFrame, target: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Append the stored neighbours of each play's track to ``play_suggestions``, once per play."""
    table = VersionedTable(plays.sparkSession, target, "play_suggestions")
    neighbours_by_track = lists.toDF("played_id", "neighbours")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            plays_with_neighbours = skew_join(batch, neighbours_by_track, "played_id")
            table.append(explode_neighbours(plays_with_neighbours), batch_id=batch_id)

    play_events = plays.select("event_id", col("track_id").alias("played_id")).dropna()
    return [
        start(deduplicate_stream(play_events, "event_id"), table, write_batch, interval)
    ]


def serve_messages(
    messages: DataFrame,
    lists: DataFrame,
    documents: DataFrame,
    target: str,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Write tagged suggestions for raw play messages; see :func:`read_served_suggestions`.

    Tags are joined to the neighbour lists once, before the stream starts. ``answers`` is upserted
    with one row per play, so a correction message replaces or clears all suggestions for that play.
    """
    spark = messages.sparkSession
    suggestion = struct("rank", "track_id", "distance", *DISPLAY_FIELDS)
    grouped_neighbours = attach_tags(explode_neighbours(lists), documents).groupBy(
        col("query_id").alias("played_id")
    )
    suggestions_by_track = VersionedTable(spark, target, "tagged_lists").replace(
        grouped_neighbours.agg(
            sort_array(collect_list(suggestion)).alias("suggestions")
        )
    )
    table = VersionedTable(spark, target, "answers")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            plays_with_suggestions = skew_join(
                batch, suggestions_by_track, "played_id", "left"
            )
            table.upsert(plays_with_suggestions, ["event_id"], batch_id=batch_id)

    plays = deduplicate_valid_plays(messages).selectExpr(
        "event_id", "user_id", "track_id AS played_id"
    )
    return [
        start(plays, table, write_batch, interval),
        quarantine_messages(messages, target, interval),
    ]


def read_served_suggestions(spark: SparkSession, target: str) -> DataFrame:
    """Read the suggestions written so far by :func:`serve_messages`, one row per play and suggestion."""
    answers = VersionedTable(spark, target, "answers").read()
    return answers.select("event_id", "user_id", "played_id", inline("suggestions"))
