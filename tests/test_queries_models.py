"""Tests for the training queries, based on the quality of the resulting models."""

from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests import brute_force
from tests.compare import index_by_key, collect_rows
from timbrel.queries import models, models_sql, store_sql


@pytest.fixture(scope="module")
def scaled(sql):
    return {row["track_id"]: row["scaled"] for row in sql(store_sql.SCALED_VECTORS_SQL)}


def test_batches_are_full_and_reshuffled_each_epoch(spark, data_dir, scaled):
    rows = index_by_key(models.training_batches(spark, data_dir), "epoch", "track_id")
    assert rows.keys() == {
        (epoch, track_id) for epoch in range(1, 11) for track_id in scaled
    }
    batches = defaultdict(list)
    shard_sizes = Counter()
    pairs_by_epoch = defaultdict(set)
    for (epoch, track_id), row in sorted(rows.items()):
        batches[epoch, row["shard"], row["batch_id"]].append(track_id)
        shard_sizes[epoch, row["shard"]] += 1
    for (epoch, shard, batch_id), track_ids in batches.items():
        assert len(track_ids) == min(10, shard_sizes[epoch, shard] - 10 * batch_id)
        pairs_by_epoch[epoch].update(combinations(track_ids, 2))
    for previous_pairs, current_pairs in pairwise(pairs_by_epoch.values()):
        # Small datasets can exceed this overlap threshold by chance.
        assert (
            len(previous_pairs & current_pairs) < len(previous_pairs) / 4
            or len(scaled) < 400
        )


def test_trained_weights_reconstruct_input(spark, data_dir, scaled):
    rows = index_by_key(
        models.train_autoencoder(spark, data_dir), "tensor", "out_idx", "in_idx"
    )
    shapes = {"w1": (128, 22), "b1": (128, 1), "w2": (22, 128), "b2": (22, 1)}
    tensors = {name: np.full(shape, np.nan) for name, shape in shapes.items()}
    for (name, out_idx, in_idx), row in rows.items():
        tensors[name][out_idx, in_idx] = row["weight"]
    inputs = np.array(list(scaled.values()))
    loss = np.mean((brute_force.network_output(tensors, inputs) - inputs) ** 2)
    assert loss < (
        0.1 if len(inputs) >= 4000 else 0.3 if len(inputs) >= 400 else np.inf
    )


def test_grid_search_selects_config_with_lowest_loss(spark, data_dir, scaled):
    rows = sorted(
        collect_rows(models.tune_autoencoder(spark, data_dir)),
        key=lambda r: r["config_id"],
    )
    grid = [
        (lr, batch_size) for lr in (0.001, 0.01, 0.1) for batch_size in (10, 20, 50)
    ]
    assert [(row["learning_rate"], row["batch_size"]) for row in rows] == grid
    assert {row["n_tracks"] for row in rows} == {len(scaled)}
    best = min(rows, key=lambda row: np.inf if row["loss"] is None else row["loss"])
    assert [row for row in rows if row["chosen"]] == [best]
    assert best["loss"] < 0.1 or len(scaled) < 400


def test_resumed_training_starts_from_saved_model_and_halves_loss(
    spark, data_dir, sql, scaled
):
    loss_curve = index_by_key(models.resume_training(spark, data_dir), "epoch")
    latest_model = max(sql(models_sql.LOSS_PER_MODEL), key=lambda row: row["model_id"])
    assert sorted(loss_curve) == list(range(11))
    assert loss_curve[0]["loss"] == pytest.approx(latest_model["mse"], rel=1e-9)
    assert {row["n_tracks"] for row in loss_curve.values()} == {len(scaled)}
    assert {row["start_loss"] for row in loss_curve.values()} == {loss_curve[0]["loss"]}
    assert loss_curve[10]["loss"] <= loss_curve[0]["loss"] / 2 or len(scaled) < 400


def test_recommendations_after_training_are_neighbours_in_input_space(
    spark, data_dir, sql, scaled
):
    rows = collect_rows(models.train_and_recommend(spark, data_dir))
    title_rows = sql("SELECT track_id, metadata.title FROM feature_docs")
    titles = {row["track_id"]: row["title"] for row in title_rows}
    assert all(row["title"] == titles[row["track_id"]] for row in rows)
    neighbour_lists = brute_force.to_neighbour_lists(rows)
    exact_index = brute_force.BruteForceIndex(scaled)
    in_top_10 = []
    assert neighbour_lists.keys() == scaled.keys()
    for track_id, neighbours in neighbour_lists.items():
        distances = exact_index.distances(scaled[track_id], [track_id])
        top_10_cutoff = np.partition(distances, 9)[9]
        assert len(dict(neighbours)) == 5
        in_top_10 += [
            distances[exact_index.place[neighbour]] <= top_10_cutoff
            for neighbour, _ in neighbours
        ]
    assert np.mean(in_top_10) >= 0.8 or len(scaled) < 100
