"""Exact and index-based nearest-neighbour queries over the current embeddings."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, to_timestamp

from timbrel.operators import evaluation, recommend
from timbrel.operators.exhaustive import find_exact_neighbours
from timbrel.operators.search import (
    TREES,
    with_self_excluded,
    nearest_approx,
    nearest_exact,
    explode_neighbours,
)
from timbrel.operators.store import find_outdated_tracks
from timbrel.plans.indexing import TrackIndex, index_embeddings, save_neighbours
from timbrel.session import checkpoint, new_temp_path
from timbrel.sources.tables import read_table

FIRST_INDEXED_AT = "2025-02-15T00:00:00Z"


def recommend_first_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of the track with the lowest id, with their tags."""
    tracks = _read_tracks(spark, data_dir)
    first_track = with_self_excluded(tracks.orderBy("id").limit(1))
    return recommend.recommend(tracks, first_track, _read_documents(spark, data_dir))


def similar_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact five nearest neighbours of each requested track."""
    tracks = _read_tracks(spark, data_dir)
    return explode_neighbours(
        nearest_exact(
            tracks, recommend.requested(tracks, _read_requests(spark, data_dir))
        )
    )


def recommend_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five tagged recommendations per request, resolved by id or catalog position."""
    requests = _read_requests(spark, data_dir)
    documents = _read_documents(spark, data_dir)
    return recommend.answer_requests(requests, _read_tracks(spark, data_dir), documents)


def autoplay_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue ten tracks per requested track, greedily picking the nearest unplayed one."""
    tracks = _read_tracks(spark, data_dir)
    seed_tracks = recommend.requested(tracks, _read_requests(spark, data_dir))
    return recommend.build_autoplay_queues(tracks, seed_tracks)


def exact_neighbour_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the exact top-five neighbour table for another descriptor, of any dimension."""
    vectors = recommend.as_points(read_table(spark, data_dir, "embeddings"), "vec_id")
    neighbours = find_exact_neighbours(vectors)
    return explode_neighbours(
        save_neighbours(neighbours, new_temp_path(spark, "neighbours"))
    )


def similar_tracks_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the top-five neighbour table for the whole catalog using approximate search."""
    neighbours = nearest_approx(_read_tracks(spark, data_dir))
    return explode_neighbours(
        save_neighbours(neighbours, new_temp_path(spark, "neighbours"))
    )


def similar_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five similar artists for each artist, based on their track embeddings."""
    return recommend.find_similar_artists(
        _read_tracks(spark, data_dir), _read_documents(spark, data_dir)
    )


def neighbour_genre_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure, per genre, how often recommendations match the query track's genre."""
    tracks = _read_tracks(spark, data_dir)
    return evaluation.compute_genre_agreement(
        tracks, nearest_approx(tracks), _read_documents(spark, data_dir)
    )


def build_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the index, then read back each track's bucket in each of the 20 trees."""
    embeddings = read_table(spark, data_dir, "track_embeddings")
    entries = index_embeddings(embeddings, new_temp_path(spark, "index")).entries()
    return entries.select("tree_id", col("id").alias("track_id"), "bucket")


def recommend_with_saved_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five tagged recommendations for each requested track from a saved index."""
    tracks = _read_tracks(spark, data_dir)
    neighbours = _create_index(tracks).search(
        recommend.requested(tracks, _read_requests(spark, data_dir))
    )
    return recommend.attach_tags_to_batch(
        explode_neighbours(neighbours), _read_documents(spark, data_dir)
    )


def load_or_build_index(
    spark: SparkSession, data_dir: str, first_indexed_at: str = FIRST_INDEXED_AT
) -> DataFrame:
    """Report whether an index is loaded or built across five calls varying input and parameters."""
    embeddings = read_table(spark, data_dir, "track_embeddings")
    older_tracks = recommend.get_usable_tracks(
        embeddings.filter(~_embedded_since(first_indexed_at))
    )
    reordered_tracks = older_tracks.sortWithinPartitions(desc("id"))
    tracks = _read_tracks(spark, data_dir)
    calls = [
        (older_tracks, TREES),
        (reordered_tracks, TREES),
        (tracks, TREES),
        *[(tracks, TREES // 2)] * 2,
    ]

    index_path = new_temp_path(spark, "index")
    reports = []
    for call_no, (input_tracks, n_trees) in enumerate(calls, 1):
        index = TrackIndex(spark, index_path)
        action = index.load_or_build(input_tracks, n_trees=n_trees)
        call_columns = lit(call_no).alias("call_no"), lit(action).alias("action")
        reports.append(index.summary().select(*call_columns, "*"))
    return reduce(DataFrame.unionByName, reports)


def refresh_neighbours(
    spark: SparkSession, data_dir: str, first_indexed_at: str = FIRST_INDEXED_AT
) -> DataFrame:
    """Add newer tracks to an index of the older ones and return the updated neighbour table."""
    embeddings = read_table(spark, data_dir, "track_embeddings")
    is_new = _embedded_since(first_indexed_at)
    index = _create_index(recommend.get_usable_tracks(embeddings.filter(~is_new)))
    index.write_neighbours()
    index.add(recommend.get_usable_tracks(embeddings.filter(is_new)))
    new_track_flags = embeddings.select(
        col("track_id").alias("query_id"), is_new.alias("is_new")
    )
    neighbours = explode_neighbours(
        index.neighbours.read().join(new_track_flags, "query_id")
    )
    return neighbours.select("query_id", "rank", "is_new", "track_id", "distance")


def withdraw_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove superseded and deleted tracks; compare remaining tracks' old and new neighbours."""
    tracks = _read_tracks(spark, data_dir)
    index = _create_index(tracks)
    old_neighbours = index.write_neighbours()
    outdated_tracks = checkpoint(
        find_outdated_tracks(tracks, _read_documents(spark, data_dir))
    )
    index.withdraw(outdated_tracks)
    return evaluation.compare_neighbour_lists(
        index.table.read(), old_neighbours, index.neighbours.read(), outdated_tracks
    )


def index_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare index and exact search results for each requested track, with the search cost."""
    index = _create_index(_read_tracks(spark, data_dir))
    return index.measure_recall(_read_requests(spark, data_dir))


def index_tree_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure recall and search cost for the requests with 1 to 20 trees, to tune the count."""
    entries = _create_index(_read_tracks(spark, data_dir)).table.read()
    return evaluation.evaluate_tree_counts(
        entries, _read_requests(spark, data_dir), TREES
    )


def _create_index(tracks: DataFrame) -> TrackIndex:
    index = TrackIndex(tracks.sparkSession, new_temp_path(tracks.sparkSession, "index"))
    index.load_or_build(tracks)
    return index


def _embedded_since(timestamp: str) -> Column:
    return col("embedded_at") >= to_timestamp(lit(timestamp))


def _read_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.get_usable_tracks(read_table(spark, data_dir, "track_embeddings"))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_docs")


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "similar_requests")
