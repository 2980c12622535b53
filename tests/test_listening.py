"""Tests for transitions and taste vectors on synthetic play logs with skew and duplicates."""

from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.builders import clustered_vectors, make_play_event, points, table
from timbrel.operators import joins, listening


@pytest.mark.parametrize("n_plays", [0, 1, 12, 900])
def test_transitions_are_counted_across_range_partitions(
    spark, many_partitions, n_plays
):
    rng = np.random.default_rng(0)
    plays = [
        make_play_event(
            event_id,
            max(0, rng.integers(-9, 9)),
            rng.integers(6),
            rng.integers(3).item(),
        )
        for event_id in range(n_plays)
    ]
    sorted_plays = sorted(
        plays, key=lambda row: (row["user_id"], row["ts"], row["event_id"])
    )
    expected = Counter(
        (a["track_id"], b["track_id"])
        for a, b in pairwise(sorted_plays)
        if a["user_id"] == b["user_id"]
    )
    incomplete = [
        make_play_event(-1, None, 1, 0),
        make_play_event(-2, 0, None, 1),
        make_play_event(-3, 0, 1, None),
    ]
    play_log = table(
        spark, "plays", plays + incomplete + plays[::7] + plays[:1] * 600
    ).repartition(9)
    actual = {
        (a, b): count for a, b, count in listening.count_transitions(play_log).collect()
    }
    assert actual == expected


def test_hot_tracks_are_bounded_and_include_all_frequent_tracks(spark):
    track_ids = [*range(100, 400), *[7] * 60, *[8] * 60, *[None] * 90]
    plays = table(
        spark,
        "plays",
        [make_play_event(i, 1, track_id, i) for i, track_id in enumerate(track_ids)],
    )
    hot_tracks = listening.find_hot_tracks(plays.repartition(5), share=0.1)
    assert (
        {7, 8} <= set(hot_tracks) and None not in hot_tracks and len(hot_tracks) <= 10
    )
    assert listening.find_hot_tracks(table(spark, "plays", [])) == []


def test_reversed_pairs_are_colocated_and_hot_tracks_do_not_skew_partitions(
    spark, many_partitions, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    pairs = spark.range(40).toDF("from_id").crossJoin(spark.range(40).toDF("to_id"))

    def get_partition_ids(**options) -> dict:
        distances = listening.with_distances(
            pairs, points(spark, clustered_vectors(40)), **options
        )
        rows = distances.select(
            "from_id", "to_id", spark_partition_id(), "distance"
        ).collect()
        return {(a, b): partition_id for a, b, partition_id, _ in rows}

    partitions = get_partition_ids()
    assert all(partitions[a, b] == partitions[b, a] for a, b in partitions)
    hot_key_partitions = get_partition_ids(hits=[39])
    assert all(
        hot_key_partitions[a, 39]
        == hot_key_partitions[39, a]
        == hot_key_partitions[a, a]
        for a in range(40)
    )


@pytest.mark.parametrize("options", [{}, {"hits": [2]}, {"hits": [1, 4, 9]}])
def test_distances_handle_null_unknown_and_duplicate_track_ids(spark, options):
    tracks = points(
        spark, {1: [2.0, 0], 2: [-1.0, 0], 3: [0.0, 0], 4: [1.0, 0], None: [1.0, 0]}
    )
    tracks = tracks.union(points(spark, {4: [-3.0, 0]}))
    signs = {1: [1], 2: [-1], 3: [0], 4: [1, -1]}
    distance_by_cosine = {1: 0.0, 0: 1.414214, -1: 2.0}
    id_pairs = list(product([1, 2, 3, 4, 9, None], repeat=2))
    expected = Counter(
        (a, b, None if None in (x, y) else distance_by_cosine[x * y])
        for a, b in id_pairs
        for x, y in product(signs.get(a, [None]), signs.get(b, [None]))
    )
    pairs = spark.createDataFrame(id_pairs, "from_id bigint, to_id bigint")
    result = listening.with_distances(pairs, tracks, width=2, **options)
    assert Counter(map(tuple, result.collect())) == expected


def test_taste_vectors_limit_recent_plays_before_joining_embeddings(spark):
    tracks = points(spark, {1: [3.0] + [0] * 21, 2: [0.0] * 22, 3: [0, 9.0] + [0] * 20})
    plays = [
        make_play_event(event_id, 1, track_id, event_id)
        for event_id, track_id in enumerate([3, 1, 1, 2, 99])
    ]
    recent_plays = listening.get_recent_plays(
        table(spark, "plays", plays * 2 + [make_play_event(9, 2, 99, 0)]), 4
    )
    [taste] = listening.compute_taste_vectors(recent_plays, tracks).collect()
    assert tuple(taste) == (1, 3, [2 / 3] + [0] * 21)


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("batch_keys", [0, 1000])
def test_skew_join_matches_regular_join(spark, monkeypatch, how, batch_keys):
    monkeypatch.setattr(joins, "MAX_BATCH_KEYS", batch_keys)
    facts = spark.range(300).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup = spark.range(100).selectExpr("id AS key", "-id AS value")
    result = joins.skew_join(facts, lookup, "key", how, hot_key_rows=10)
    assert Counter(result.collect()) == Counter(
        facts.join(lookup, "key", how).collect()
    )
