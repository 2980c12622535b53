"""Recommendations from track embeddings: similar tracks, autoplay queues, artists and albums.

``tracks`` always refers to usable embeddings in the search input schema: ``id`` and ``vector``.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, inline, lit, struct, try_divide

from timbrel.functions.neighbours import directions, greedy_walk
from timbrel.functions.tags import (
    DISPLAY_FIELDS,
    UNKNOWN_ARTIST,
    display_artist,
    tag_columns,
)
from timbrel.functions.vectors import is_vector, norm
from timbrel.operators.catalog import lookup_tracks, assign_track_positions
from timbrel.operators.search import (
    NEIGHBOURS,
    with_self_excluded,
    nearest_approx,
    nearest_exact,
    explode_neighbours,
)
from timbrel.session import checkpoint, materialize
from timbrel.sources.schemas import VECTOR_DIM

QUEUE_LENGTH = 10


def get_usable_tracks(embeddings: DataFrame, width: int = VECTOR_DIM) -> DataFrame:
    """Return embeddings with exactly ``width`` finite values, as ``id`` and ``vector``."""
    return as_points(embeddings.filter(is_vector("embedding", width)))


def as_points(embeddings: DataFrame, key: str = "track_id") -> DataFrame:
    """Project already validated embeddings to ``id`` and ``vector``."""
    return embeddings.select(col(key).alias("id"), col("embedding").alias("vector"))


def requested(
    tracks: DataFrame, requests: DataFrame, key: str = "track_id"
) -> DataFrame:
    """Build one query for each distinct track in ``requests``."""
    ids = requests.select(col(key).alias("id")).distinct()
    return with_self_excluded(tracks.join(ids, "id", "semi"))


def attach_tags(
    suggestions: DataFrame,
    documents: DataFrame,
    fields: Sequence[str] = DISPLAY_FIELDS,
    key: str = "track_id",
) -> DataFrame:
    """Left-join each suggested track's tags; tracks without a document get nulls.

    A track that appears in many lists skews this join, which adaptive query execution handles.
    """
    tags = documents.select(key, *tag_columns(*fields))
    return suggestions.join(tags, key, "left").select(*suggestions.columns, *fields)


def attach_tags_to_batch(suggestions: DataFrame, documents: DataFrame) -> DataFrame:
    """Apply :func:`attach_tags` to a batch of results, filtering the scan to its tracks."""
    materialized = materialize(suggestions)
    return attach_tags(materialized, lookup_tracks(documents, materialized))


def recommend(
    tracks: DataFrame, queries: DataFrame, documents: DataFrame, k: int = NEIGHBOURS
) -> DataFrame:
    """Return the ranked exact neighbours of a batch of queries, with their tags."""
    return attach_tags_to_batch(
        explode_neighbours(nearest_exact(tracks, queries, k)), documents
    )


def answer_requests(
    requests: DataFrame,
    tracks: DataFrame,
    documents: DataFrame,
    k: int = NEIGHBOURS,
    search_fn: Callable[[DataFrame, int], DataFrame] | None = None,
) -> DataFrame:
    """Return suggestions for each request, by ``track_id`` or else by catalog position.

    Uses exact search unless ``search_fn`` supplies the search of a saved index. Catalog
    positions are computed only if a request needs them.
    """
    columns = ["request_id", col("track_id").alias("query_id")]
    by_id = requests.filter(col("track_id").isNotNull()).select(*columns)
    by_position = requests.filter("track_id IS NULL AND list_pos >= 0").drop("track_id")
    if not by_position.isEmpty():
        resolved = by_position.join(assign_track_positions(documents), "list_pos")
        by_id = by_id.unionByName(resolved.select(*columns))
    by_id = materialize(by_id)
    queries = requested(tracks, by_id, "query_id")
    neighbours = (
        search_fn(queries, k) if search_fn else nearest_exact(tracks, queries, k)
    )
    return by_id.join(
        attach_tags_to_batch(explode_neighbours(neighbours), documents), "query_id"
    ).select("request_id", "rank", "query_id", "track_id", "distance", *DISPLAY_FIELDS)


def build_autoplay_queues(
    tracks: DataFrame, seeds: DataFrame, length: int = QUEUE_LENGTH
) -> DataFrame:
    """Build a queue from each seed by moving to the nearest unvisited track ``length`` times.

    Each queue is a greedy walk over a small candidate pool. A step is verified once the pool holds
    the ``length`` nearest neighbours of its source track. Each iteration fetches the neighbours for
    all unverified steps of all queues in one scan, then repeats the walks. Verifying every step
    this way takes a few scans instead of one per step.
    """
    candidates = seeds.selectExpr("id AS start_id", "id", "vector", "false AS listed")
    walk_schema = candidates.withColumns(
        {"step": lit(0), "distance": lit(0.0)}
    ).schema.simpleString()

    def walk_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("id", "ascending"), ("listed", "descending")])
        ids, first_indices = np.unique(pool["id"].to_numpy(), return_index=True)
        pool, start_index = pool.take(first_indices), ids.searchsorted(
            pool["start_id"][0].as_py()
        )
        path, path_distances = greedy_walk(
            directions(pool["vector"]), start_index, length
        )
        steps = np.full(len(ids), -1, np.int32)
        distances = np.zeros(len(ids))
        steps[path], distances[path] = range(len(path)), path_distances
        return pool.append_column("step", [steps]).append_column(
            "distance", [distances]
        )

    while True:
        walks = checkpoint(
            candidates.groupBy("start_id").applyInArrow(walk_pool, walk_schema)
        )
        unverified = walks.filter(col("step").between(0, length - 1) & ~col("listed"))
        if unverified.isEmpty():
            steps = walks.filter("step > 0").withColumnRenamed("id", "track_id")
            return steps.select("start_id", "step", "track_id", "distance")
        queries = with_self_excluded(unverified.select("id", "vector").distinct())
        # Over-fetch neighbours to make the next iteration's walk more accurate.
        neighbours = nearest_exact(tracks, queries, 4 * length, with_vectors=True)
        expanded = unverified.join(neighbours.toDF("id", "neighbours"), "id")
        candidates = (
            expanded.select("start_id", inline("neighbours"))
            .selectExpr("start_id", "id", "vector", "false AS listed")
            .union(walks.selectExpr("start_id", "id", "vector", "listed"))
            .union(unverified.selectExpr("start_id", "id", "vector", "true"))
        )


def compute_mean_directions(
    points: DataFrame, group_key: str, width: int = VECTOR_DIM
) -> DataFrame:
    """Compute the ``count``-weighted mean of unit vectors per ``group_key`` (as ``id``)."""
    weight = coalesce(try_divide("count", norm("vector", width)), lit(0.0))
    means_sql = ", ".join(
        f"sum(vector[{i}] * factor) / sum(count)" for i in range(width)
    )
    return (
        points.select(
            col(group_key).alias("id"), "vector", "count", weight.alias("factor")
        )
        .groupBy("id")
        .agg(F.sum("count").alias("count"), expr(f"array({means_sql})").alias("vector"))
    )


def find_similar_artists(
    tracks: DataFrame, documents: DataFrame, k: int = NEIGHBOURS
) -> DataFrame:
    """Find the ``k`` most similar artists for each known artist, by mean track direction."""
    with_artist = documents.filter(display_artist() != UNKNOWN_ARTIST)
    artists = checkpoint(
        _compute_group_directions(tracks, with_artist, display_artist())
    )
    track_counts = artists.select(
        col("id").alias("artist"), col("count").alias("n_tracks")
    )
    neighbours = nearest_approx(artists, k=k).withColumnRenamed("query_id", "artist")
    return explode_neighbours(
        neighbours.join(track_counts, "artist"), "similar_artist"
    ).select("artist", "rank", "n_tracks", "similar_artist", "distance")


def suggest_albums(
    tastes: DataFrame, tracks: DataFrame, documents: DataFrame, k: int = NEIGHBOURS
) -> DataFrame:
    """Return the ``k`` nearest albums to each user's taste vector (``id``, ``vector``)."""
    album_key = struct(
        display_artist().alias("artist"), col("metadata.album").alias("album")
    )
    albums = _compute_group_directions(
        tracks, documents.filter(col("metadata.album") != ""), album_key
    )
    queries = checkpoint(tastes.select("id", "vector"))
    neighbours = nearest_approx(checkpoint(albums), queries, k, max_excluded=0)
    return explode_neighbours(neighbours, "release").select(
        col("query_id").alias("user_id"),
        "rank",
        "release.artist",
        "release.album",
        "distance",
    )


def _compute_group_directions(
    tracks: DataFrame, documents: DataFrame, group_key: Column
) -> DataFrame:
    members = documents.select(
        col("track_id").alias("id"), group_key.alias("member_of")
    )
    return compute_mean_directions(
        tracks.join(members, "id").withColumn("count", lit(1)), "member_of"
    )
