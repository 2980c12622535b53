"""Tests for index and autoencoder guarantees that apply only to catalogs of 4,000+ tracks."""

import numpy as np
import pytest

from tests.brute_force import BruteForceIndex
from tests.builders import clustered_vectors, points
from timbrel.functions.network import TrainingConfig
from timbrel.plans.indexing import TrackIndex
from timbrel.plans.training import train


@pytest.fixture(scope="module")
def vectors() -> dict:
    vectors = clustered_vectors(4000)
    return vectors | dict.fromkeys(range(0, 4000, 10), vectors[0])


def test_candidates_reach_target_recall_within_quarter_of_catalog(
    spark, target, vectors
):
    index = TrackIndex(spark, target)
    exact_index = BruteForceIndex(vectors)
    index.load_or_build(points(spark, vectors))
    buckets = np.array(
        [row.buckets for row in index.table.read().orderBy("id").collect()]
    )
    match_counts, candidate_counts = [], []
    for track_id, vector in vectors.items():
        candidate_mask = (buckets == buckets[track_id]).any(axis=1)
        distances = exact_index.distances(vector, [track_id])
        match_counts.append(
            min(5, np.sum(distances[candidate_mask] <= np.partition(distances, 4)[4]))
        )
        candidate_counts.append(candidate_mask.sum() - 1)
    assert (
        np.mean(match_counts) >= 4.5 and np.mean(candidate_counts) <= len(vectors) / 4
    )


@pytest.mark.parametrize("shard_rows", [8192, 1000])
def test_autoencoder_reaches_low_reconstruction_loss(
    spark, target, vectors, shard_rows
):
    tracks = points(spark, vectors).withColumnRenamed("id", "track_id")
    assert (
        train(tracks, target, [TrainingConfig()], shard_rows=shard_rows)
        .report.first()
        .loss
        < 0.1
    )
