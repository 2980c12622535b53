"""Listener analytics from the play log: recent plays, taste vectors and track transitions."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    dense_rank,
    desc,
    explode,
    lead,
    spark_partition_id,
    try_divide,
    when,
)

from timbrel.functions.vectors import angular_distance, dot, norm
from timbrel.operators.ordering import top_n_per_key
from timbrel.operators.recommend import compute_mean_directions
from timbrel.operators.search import NEIGHBOURS, nearest_approx
from timbrel.session import checkpoint
from timbrel.sources.schemas import VECTOR_DIM

HISTORY_LENGTH = 20
HOT_TRACK_SHARE = 0.001
PLAY_COLUMNS = ("user_id", "event_id", "ts", "track_id")
_PAIRS_AND_BOUNDARIES_SCHEMA = (
    "from_id bigint, to_id bigint, end bigint, user_id bigint, event_id bigint"
)


def filter_complete_plays(plays: DataFrame) -> DataFrame:
    """Select ``PLAY_COLUMNS`` and drop rows with nulls. Duplicate events are not removed."""
    return plays.select(*PLAY_COLUMNS).filter(
        " AND ".join(f"{c} IS NOT NULL" for c in PLAY_COLUMNS)
    )


def get_recent_plays(plays: DataFrame, length: int = HISTORY_LENGTH) -> DataFrame:
    """Return each user's latest plays, ranked from 1 in ``recency``.

    Duplicates share a dense rank, so each input partition is limited to ``length`` distinct plays
    per user before any shuffle. The remaining rows are deduplicated before the final ranking.
    """
    newest_first = [desc("ts"), desc("event_id")]
    split_window = Window.partitionBy("user_id", "split").orderBy(*newest_first)
    ranked = filter_complete_plays(plays).withColumn("split", spark_partition_id())
    ranked = ranked.withColumn("place", dense_rank().over(split_window))
    deduplicated = (
        ranked.filter(col("place") <= length).select(*PLAY_COLUMNS).distinct()
    )
    return top_n_per_key(
        deduplicated, ["user_id"], newest_first, length, rank="recency"
    )


def compute_taste_vectors(history: DataFrame, tracks: DataFrame) -> DataFrame:
    """Compute the ``count`` and mean direction of plays with an embedding, per user (``id``)."""
    # Pre-aggregate so that a hot track has one row per user, however often they replay it.
    play_counts = history.groupBy("user_id", col("track_id").alias("id")).count()
    return compute_mean_directions(play_counts.join(tracks, "id"), "user_id")


def suggest_from_histories(
    histories: DataFrame,
    tracks: DataFrame,
    k: int = NEIGHBOURS,
    length: int = HISTORY_LENGTH,
) -> DataFrame:
    """Return the nearest tracks for each ``user_id``, excluding those in their ``plays``.

    A user without a taste vector gets null ``neighbours``, which clears earlier suggestions.
    """
    played = histories.select("user_id", col("plays.track_id").alias("excluded"))
    tastes = compute_taste_vectors(
        played.select("user_id", explode("excluded").alias("track_id")), tracks
    )
    queries = tastes.join(played.withColumnRenamed("user_id", "id"), "id").drop("count")
    neighbours = nearest_approx(tracks, checkpoint(queries), k, max_excluded=length)
    return played.select("user_id").join(
        neighbours.toDF("user_id", "neighbours"), "user_id", "left"
    )


def count_transitions(plays: DataFrame) -> DataFrame:
    """Count how often any user played ``to_id`` immediately after ``from_id``.

    A per-user window would send all plays of a shared account to a single task. Instead, the log
    is range-partitioned evenly and sorted. Adjacent rows are paired within each partition, and
    each partition's first and last rows are paired across boundaries. Duplicate events sort next
    to each other and produce no pair, so deduplication needs no extra shuffle.
    """
    sort_columns = ("user_id", "ts", "event_id")
    # The input partition id breaks ties, so even duplicates of one event can span partitions.
    sorted_plays = (
        filter_complete_plays(plays)
        .withColumn("split", spark_partition_id())
        .repartitionByRange(*sort_columns, "split")
        .sortWithinPartitions(*sort_columns)
        .select("user_id", "event_id", "track_id", spark_partition_id().alias("range"))
    )
    paired = checkpoint(
        sorted_plays.mapInArrow(_pair_adjacent, _PAIRS_AND_BOUNDARIES_SCHEMA)
    )

    boundaries = paired.filter(col("end").isNotNull())
    # A user has at most two boundary rows per partition, so this window is small.
    boundary_window = Window.partitionBy("user_id").orderBy("end")
    boundary_pairs = boundaries.select(
        "from_id",
        lead("from_id").over(boundary_window).alias("to_id"),
        (lead("event_id").over(boundary_window) != col("event_id")).alias(
            "is_next_play"
        ),
        "end",
    ).filter(col("is_next_play") & (col("end") % 2 == 1))
    local_pairs = paired.filter(col("end").isNull())
    pairs = local_pairs.select("from_id", "to_id").union(
        boundary_pairs.select("from_id", "to_id")
    )
    return pairs.groupBy("from_id", "to_id").agg(count("*").alias("n_transitions"))


def find_hot_tracks(plays: DataFrame, share: float = HOT_TRACK_SHARE) -> list[int]:
    """Return up to ``1 / share`` track ids, including all with more than ``share`` of the plays."""
    return plays.select("track_id").dropna().freqItems(["track_id"], share).first()[0]


def with_distances(
    pairs: DataFrame,
    tracks: DataFrame,
    width: int = VECTOR_DIM,
    hits: Sequence[int] = (),
) -> DataFrame:
    """Add the ``distance`` from ``from_id`` to ``to_id``, or null if either has no embedding.

    The first join attaches one vector, which is then shuffled for the second join. Distance is
    symmetric, so the hot track (one in ``hits``) is joined first, or else the lower id. More pairs
    then share a vector, which compresses well in the shuffle, and a hot track's task does not
    receive the whole catalog. Adaptive query execution handles the remaining skew. ``hits`` only
    affects performance, not the result.
    """
    from_id, to_id = col("from_id"), col("to_id")
    from_is_hot, to_is_hot = (
        track_id.isin(list(hits)) for track_id in (from_id, to_id)
    )
    should_swap = when(from_is_hot == to_is_hot, to_id < from_id).otherwise(to_is_hot)
    tracks_with_norm = tracks.withColumn("length", norm("vector", width))
    joined = pairs
    for side, track_id, other_id in (
        ("carried", from_id, to_id),
        ("met", to_id, from_id),
    ):
        lookup = tracks_with_norm.toDF(f"{side}_id", f"{side}_vector", f"{side}_length")
        join_key = when(should_swap, other_id).otherwise(track_id)
        joined = joined.join(lookup, join_key == col(f"{side}_id"), "left")
    norm_product = col("carried_length") * col("met_length")
    distance = angular_distance(
        try_divide(dot("carried_vector", "met_vector", width), norm_product)
    )
    return joined.select(
        *pairs.columns, when(norm_product.isNotNull(), distance).alias("distance")
    )


def _pair_adjacent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the pairs in sorted partition ``r``, then its boundary rows ``2r`` and ``2r + 1``."""

    def build_batch(**columns: np.ndarray) -> pa.RecordBatch:
        nulls = pa.nulls(len(columns["from_id"]), pa.int64())
        names = ("from_id", "to_id", "end", "user_id", "event_id")
        return pa.record_batch({name: columns.get(name, nulls) for name in names})

    first_row = last_row = None
    for batch in batches:
        values = np.array([column.to_numpy() for column in batch.columns], np.int64)
        if first_row is None:
            first_row = last_row = values[:, :1]
        users, events, tracks, _ = np.hstack([last_row, values])
        is_transition = (users[1:] == users[:-1]) & (events[1:] != events[:-1])
        yield build_batch(
            from_id=tracks[:-1][is_transition], to_id=tracks[1:][is_transition]
        )
        last_row = values[:, -1:]
    if first_row is not None:
        users, events, tracks, partitions = np.hstack([first_row, last_row])
        yield build_batch(
            from_id=tracks, end=2 * partitions + [0, 1], user_id=users, event_id=events
        )
