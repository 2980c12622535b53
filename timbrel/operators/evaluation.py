"""Metrics that evaluate suggestions against tags, play history and other suggestions.

``neighbour_lists`` arguments are search results, with ``query_id`` and ``neighbours`` columns.
"""

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_position,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    nullifzero,
    posexplode_outer,
    size,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
    zip_with,
)

from timbrel.operators.catalog import lookup_tracks
from timbrel.operators.embedding import Model, iter_model_batches
from timbrel.operators.listening import (
    HISTORY_LENGTH,
    get_recent_plays,
    suggest_from_histories,
)
from timbrel.operators.matching import Points, match_buckets
from timbrel.operators.recommend import as_points
from timbrel.operators.search import (
    NEIGHBOURS,
    SEED,
    with_self_excluded,
    nearest_exact,
    explode_neighbours,
)
from timbrel.session import checkpoint, create_local_dataframe, materialize

_OLD_LISTS_SCHEMA = "query_id bigint, old_ids array<bigint>, model_id bigint"


def compute_genre_agreement(
    tracks: DataFrame, neighbour_lists: DataFrame, documents: DataFrame
) -> DataFrame:
    """Return each genre's track count and the fraction of their suggestions in the same genre."""
    genres = documents.select(col("track_id").alias("id"), "metadata.genre").filter(
        "genre != ''"
    )
    suggestions = _get_suggested_ids(tracks, neighbour_lists).join(genres, "id")
    # Aggregate before the second join so a frequently suggested track has only one row per genre.
    suggestion_counts = (
        suggestions.select(
            "genre", posexplode_outer("suggested_ids").alias("place", "id")
        )
        .groupBy("genre", "id")
        .agg(
            count("id").alias("n_entries"),
            count_if(coalesce("place", lit(0)) == 0).alias("n_lists"),
        )
    )
    n_same_genre = when(col("genre") == col("other"), col("n_entries"))
    agreement = coalesce(try_divide(F.sum(n_same_genre), F.sum("n_entries")), lit(0.0))
    return (
        suggestion_counts.join(genres.toDF("id", "other"), "id", "left")
        .groupBy("genre")
        .agg(F.sum("n_lists").alias("n_tracks"), agreement.alias("agreement"))
    )


def compute_follow_through(
    tracks: DataFrame, neighbour_lists: DataFrame, transitions: DataFrame
) -> DataFrame:
    """Count each track's outgoing play transitions, and how many led to a suggested track."""
    suggestions = _get_suggested_ids(tracks, neighbour_lists).toDF(
        "from_id", "suggested_ids"
    )
    # Join on both from_id and to_id to avoid skew from popular tracks with many successors.
    suggested_pairs = suggestions.select(
        "from_id", explode("suggested_ids").alias("to_id")
    )
    flagged = transitions.join(
        suggested_pairs.withColumn("hit", lit(1)), ["from_id", "to_id"], "left"
    )
    totals = flagged.groupBy("from_id").agg(
        F.sum("n_transitions").alias("n_next"),
        F.sum(col("n_transitions") * coalesce("hit", lit(0))).alias("n_hits"),
    )
    return totals.join(suggestions, "from_id").select(
        col("from_id").alias("track_id"), "n_next", "suggested_ids", "n_hits"
    )


def reach(tracks: DataFrame, neighbour_lists: DataFrame, plays: DataFrame) -> DataFrame:
    """Count each track's plays and the neighbour lists it appears in."""
    play_counts = plays.groupBy("track_id").agg(
        count_distinct("event_id").alias("n_plays")
    )
    suggestions = neighbour_lists.select(explode("neighbours.id").alias("track_id"))
    list_counts = suggestions.groupBy("track_id").agg(count("*").alias("n_lists"))
    track_ids = tracks.select(col("id").alias("track_id"))
    joined = track_ids.join(play_counts, "track_id", "left").join(
        list_counts, "track_id", "left"
    )
    return joined.fillna(0, ["n_plays", "n_lists"])


def compute_holdout_hits(
    plays: DataFrame,
    tracks: DataFrame,
    k: int = NEIGHBOURS,
    length: int = HISTORY_LENGTH,
) -> DataFrame:
    """Hold out each user's last play and check whether it is suggested from their earlier plays.

    ``hit_rank`` is its rank among the suggestions, or null. ``is_replay`` flags a held-out track
    that was already in the history, and so could not have been suggested.
    """
    is_last = col("recency") == 1
    recent_plays = get_recent_plays(plays, length + 1)
    holdout_split = recent_plays.groupBy("user_id").agg(
        F.max(when(is_last, col("track_id"))).alias("held_out_id"),
        collect_list(when(~is_last, struct("track_id"))).alias("plays"),
    )
    histories = checkpoint(holdout_split)
    neighbour_lists = suggest_from_histories(histories, tracks, k, length).dropna()
    hit_rank = array_position("neighbours.id", col("held_out_id")).cast("int")
    return histories.join(neighbour_lists, "user_id").select(
        "user_id",
        "held_out_id",
        array_contains("plays.track_id", col("held_out_id")).alias("is_replay"),
        col("neighbours.id").alias("suggested_ids"),
        nullifzero(hit_rank).alias("hit_rank"),
    )


def compare_models(
    vectors: DataFrame,
    saved_models: DataFrame,
    requests: DataFrame,
    k: int = NEIGHBOURS,
) -> DataFrame:
    """Compare each requested track's exact neighbours between each older model and the latest."""
    vectors = checkpoint(vectors)
    query_vectors = materialize(lookup_tracks(vectors, requests))

    def find_neighbour_ids(model: Model, output_column: str) -> DataFrame:
        queries = with_self_excluded(as_points(model.embed(query_vectors)))
        neighbour_lists = nearest_exact(as_points(model.embed(vectors)), queries, k)
        return _get_suggested_ids(queries, neighbour_lists).toDF(
            "query_id", output_column
        )

    models = chain.from_iterable(iter_model_batches(saved_models))
    latest_lists = find_neighbour_ids(next(models), "new_ids")
    old_lists = create_local_dataframe(vectors.sparkSession, [], _OLD_LISTS_SCHEMA)
    for model in models:
        model_lists = find_neighbour_ids(model, "old_ids").withColumn(
            "model_id", lit(model.model_id)
        )
        old_lists = old_lists.unionByName(model_lists)
    n_common = size(array_intersect("old_ids", "new_ids")).alias("n_common")
    joined = old_lists.join(latest_lists, "query_id")
    return joined.select("model_id", "query_id", "old_ids", "new_ids", n_common)


def compare_neighbour_lists(
    tracks: DataFrame, old_lists: DataFrame, new_lists: DataFrame, withdrawn: DataFrame
) -> DataFrame:
    """Return each track's ``old_ids``, ``new_ids`` and count of ``withdrawn`` old neighbours."""
    old_pairs = old_lists.select("query_id", explode("neighbours.id").alias("id"))
    withdrawn_counts = (
        old_pairs.join(withdrawn, "id", "semi").groupBy("query_id").count()
    )
    return (
        _get_suggested_ids(tracks, old_lists)
        .toDF("query_id", "old_ids")
        .join(new_lists, "query_id", "left")
        .join(withdrawn_counts, "query_id", "left")
        .select(
            "query_id",
            "old_ids",
            _neighbour_ids("neighbours").alias("new_ids"),
            zeroifnull("count").cast("int").alias("n_lost"),
        )
    )


def compute_index_recall(
    entries: Points, requests: DataFrame, k: int = NEIGHBOURS
) -> DataFrame:
    """Compare approximate and exact neighbours per requested track, and count candidates examined.

    ``entries`` are the indexed tracks, with their ``buckets``.
    """
    queries = Points.of(_get_requested_entries(entries.rows, requests), SEED)
    exact = nearest_exact(entries.rows, queries.rows.drop("buckets"), k)
    approximate = (
        match_buckets(queries, entries, k, max_excluded=1) if queries.count else exact
    )

    max_distance = try_element_at("exact.distance", lit(-1))
    hits = array_size(
        F.filter("found.distance", lambda distance: distance <= max_distance)
    )
    return (
        _find_candidates(queries.rows, entries.rows)
        .groupBy("query_id")
        .agg((F.sum("size") - 1).alias("examined"))
        .join(exact.toDF("query_id", "exact"), "query_id", "left")
        .join(approximate.toDF("query_id", "found"), "query_id", "left")
        .select(
            "query_id",
            _neighbour_ids("exact").alias("exact_ids"),
            max_distance.alias("limit_distance"),
            lit(entries.count - 1).cast("bigint").alias("n_others"),
            _neighbour_ids("found").alias("found_ids"),
            coalesce(hits, lit(0)).alias("hits"),
            "examined",
        )
    )


def overall_recall(per_query: DataFrame) -> DataFrame:
    """Aggregate :func:`compute_index_recall` into overall recall and fraction of pairs examined."""
    return per_query.agg(
        count("*").alias("n_queries"),
        try_divide(F.sum("hits"), F.sum(size("exact_ids"))).alias("recall"),
        try_divide(F.sum("examined"), F.sum("n_others")).alias("examined_share"),
    )


def evaluate_tree_counts(
    entries: DataFrame, requests: DataFrame, n_trees: int, k: int = NEIGHBOURS
) -> DataFrame:
    """Compute recall and mean candidates examined for each tree count from 1 to ``n_trees``."""
    queries = _get_requested_entries(entries, requests)
    exact = materialize(
        explode_neighbours(nearest_exact(entries, queries.drop("buckets"), k), "id")
    )
    query_buckets = queries.selectExpr("id AS query_id", "buckets AS own")
    pairs = exact.join(entries, "id").join(query_buckets, "query_id")
    bucket_matches = zip_with("own", "buckets", lambda left, right: left == right)
    true_pairs = pairs.select(
        (array_position(bucket_matches, True) - 1).alias("found_in")
    )
    candidates = _find_candidates(queries, entries).select("met_in", "size")

    n_queries = queries.count()
    metric_exprs = [
        f"""named_struct('n_trees', {n},
        'recall', try_divide(count_if(found_in BETWEEN 0 AND {n - 1}), count(found_in)),
        'mean_examined', try_divide(sum(size) FILTER (WHERE met_in < {n}), {n_queries}) - 1)"""
        for n in range(1, n_trees + 1)
    ]
    combined = true_pairs.unionByName(candidates, allowMissingColumns=True)
    return combined.selectExpr(f"array({', '.join(metric_exprs)}) AS outcomes").select(
        inline("outcomes")
    )


def _get_requested_entries(entries: DataFrame, requests: DataFrame) -> DataFrame:
    requested = entries.join(
        requests.select(col("track_id").alias("id")).distinct(), "id", "semi"
    )
    return materialize(requested.withColumn("excluded", array("id")))


def _find_candidates(queries: DataFrame, entries: DataFrame) -> DataFrame:
    """Find the tracks that share a bucket with each query, including the query itself.

    ``met_in`` is the first tree in which they share one. Tracks with the same bucket in every
    tree, such as duplicates, are collapsed into one row with their count in ``size``.
    """
    query_buckets = queries.selectExpr(
        "id AS query_id", "posexplode(buckets) AS (tree_id, bucket)"
    )
    members = entries.select("id", "buckets", explode("buckets").alias("bucket"))
    probed = members.join(
        materialize(query_buckets.select("bucket").distinct()), "bucket", "semi"
    )
    grouped = probed.groupBy("buckets", "bucket")
    candidates = query_buckets.join(
        grouped.agg(F.min("id").alias("first"), count("*").alias("size")), "bucket"
    )
    return candidates.groupBy("query_id", "first", "size").agg(
        F.min("tree_id").alias("met_in")
    )


def _get_suggested_ids(points: DataFrame, neighbour_lists: DataFrame) -> DataFrame:
    """Return each point's ``suggested_ids``, or an empty array if it has no suggestions."""
    joined = points.select("id").join(
        neighbour_lists.toDF("id", "neighbours"), "id", "left"
    )
    return joined.select("id", _neighbour_ids("neighbours").alias("suggested_ids"))


def _neighbour_ids(neighbours: str) -> Column:
    return coalesce(f"{neighbours}.id", array())
