"""Tests for the Adam optimiser and sharded training."""

import numpy as np
import pytest
from pyspark.sql.functions import explode, lit, rand, sequence

from tests import brute_force
from tests.builders import clustered_vectors, points
from tests.compare import index_by_key, collect_rows
from timbrel.functions.network import (
    TrainingConfig,
    init_training_state,
    unpack_layers,
    random_weights,
    train_epoch,
    get_weights,
)
from timbrel.operators import training as sharding
from timbrel.operators.embedding import (
    Model,
    iter_model_batches,
    load_latest_model,
    compute_reconstruction_losses,
)
from timbrel.plans.training import continue_training, train
from timbrel.sources.versioned import VersionedTable

VECTORS = clustered_vectors(600)
MATRIX = np.array(list(VECTORS.values()))


@pytest.fixture
def vectors(spark):
    return points(spark, VECTORS).withColumnRenamed("id", "track_id")


def loss(weights, inputs) -> float:
    outputs = brute_force.network_output(
        unpack_layers(weights, inputs.shape[1]), inputs
    )
    return np.mean((outputs - inputs) ** 2)


def test_train_epoch_matches_adam_with_numerical_gradients():
    inputs, weights = MATRIX[:7, :3], random_weights(3, seed=1, hidden=4)
    trained_state = train_epoch(
        init_training_state(weights), inputs, TrainingConfig(0.01, 3)
    )
    m, v = np.zeros((2, len(weights)))
    for step, batch in enumerate(np.split(inputs, [3, 6]), 1):
        deltas = 1e-6 * np.eye(len(weights))
        diffs = [
            loss(weights + delta, batch) - loss(weights - delta, batch)
            for delta in deltas
        ]
        gradient = np.array(diffs) / 2e-6
        m = 0.9 * m + 0.1 * gradient
        v = 0.999 * v + 0.001 * gradient**2
        scale = np.sqrt(v / (1 - 0.999**step)) + 1e-8
        weights = weights - 0.01 * m / (1 - 0.9**step) / scale
    np.testing.assert_allclose(get_weights(trained_state), weights, atol=1e-5)


def test_training_matches_weighted_average_of_shard_states(
    vectors, target, monkeypatch
):
    monkeypatch.setattr(sharding, "MIX_FAN_IN", 2)
    model = train(vectors, target, [TrainingConfig()], epochs=2, shard_rows=130).model
    batches = sharding.assign_training_batches(
        vectors, epochs=2, shard_rows=130
    ).toPandas()
    state = init_training_state(random_weights(22, sharding.SEED))
    for _, epoch in batches.sort_values("batch_id").groupby("epoch"):
        shards = [
            model.inputs(MATRIX[shard.track_id]) for _, shard in epoch.groupby("shard")
        ]
        states = [train_epoch(state, inputs, TrainingConfig()) for inputs in shards]
        state = np.average(states, axis=0, weights=[len(inputs) for inputs in shards])
    assert (
        len(shards)
        == VersionedTable(vectors.sparkSession, target, "models").facts()["n_shards"]
    )
    assert len(shards) == 5
    np.testing.assert_allclose(model.weights, get_weights(state), atol=1e-4)


def test_tuning_ignores_row_order_and_saves_best_model(spark, vectors, target):
    model, report = train(vectors, target, shard_rows=200)
    rerun = train(
        vectors.orderBy(rand(1)).repartition(7), f"{target}-again", shard_rows=200
    )
    assert index_by_key(report, "config_id") == index_by_key(rerun.report, "config_id")
    saved = load_latest_model(VersionedTable(spark, target, "models").read())
    assert np.array_equal(saved.weights, rerun.model.weights)
    best_loss = report.where("chosen").first().loss
    assert (
        best_loss == pytest.approx(loss(saved.weights, MATRIX / saved.input_scale))
        and best_loss < 0.1
    )


def test_keep_overrides_best_config_and_diverged_config_has_null_loss(
    spark, vectors, target
):
    grid = [
        TrainingConfig(0.01, 20),
        TrainingConfig(1e30, 20),
        TrainingConfig(1e-5, 20),
    ]
    train(vectors, target, grid, epochs=1)
    report = index_by_key(
        train(vectors, target, grid, keep=3, epochs=1).report, "config_id"
    )
    assert report[3]["chosen"] and report[2]["loss"] is None
    assert index_by_key(
        VersionedTable(spark, target, "models").read(), "model_id"
    ).keys() == {1, 2}
    with pytest.raises(ValueError, match="no usable document"):
        train(vectors.limit(0), target)


def test_resume_matches_uninterrupted_run_without_repeating_epochs(
    spark, vectors, target
):
    model_df = Model(7, np.ones(22), random_weights(22, 1)).as_row(spark)
    options = {"epochs": 4, "shard_rows": 250}
    expected = continue_training(vectors, model_df, f"{target}-whole", **options)
    assert continue_training(vectors, model_df, target, stop_after=2, **options) is None
    assert collect_rows(
        continue_training(vectors, model_df, target, **options)
    ) == collect_rows(expected)
    assert VersionedTable(spark, target, "training_state").current().number == 4
    assert index_by_key(
        VersionedTable(spark, target, "models").read(), "model_id"
    ).keys() == {7, 8}


@pytest.mark.parametrize("changed", ["vectors", "weights"])
def test_changed_input_restarts_training_on_existing_target(
    spark, vectors, target, changed
):
    def make_model_df(seed: int):
        return Model(7, np.ones(22), random_weights(22, seed)).as_row(spark)

    continue_training(vectors, make_model_df(1), target, epochs=2)
    new_vectors = points(spark, clustered_vectors(600, seed=5)).withColumnRenamed(
        "id", "track_id"
    )
    args = (
        (new_vectors, make_model_df(1))
        if changed == "vectors"
        else (vectors, make_model_df(2))
    )
    reused, fresh = (
        continue_training(*args, path, epochs=2) for path in (target, f"{target}-2")
    )
    assert collect_rows(reused) == collect_rows(fresh)


def test_equal_vectors_get_equal_embeddings(spark, many_partitions):
    duplicates = points(spark, dict.fromkeys(range(101), MATRIX[0]))
    model = Model(1, np.arange(22.0), random_weights(22, 1))
    [row] = model.embed(duplicates).select("embedding").distinct().collect()
    inputs = np.concatenate([[0], MATRIX[0, 1:] / model.input_scale[1:]])
    expected = brute_force.network_output(unpack_layers(model.weights, 22), inputs)
    np.testing.assert_allclose(row.embedding, expected)


def test_models_are_fetched_in_bounded_batches_and_scored_on_empty_input(
    spark, vectors
):
    models = Model(0, np.ones(22), random_weights(22, 1)).as_row(spark)
    models = models.withColumn("model_id", explode(sequence(lit(1), lit(4))))
    assert [[m.model_id for m in batch] for batch in iter_model_batches(models, 2)] == [
        [4, 3],
        [2, 1],
    ]
    scores = sorted(
        map(tuple, compute_reconstruction_losses(vectors.limit(0), models).collect())
    )
    assert scores == [(model_id, 0, None) for model_id in (1, 2, 3, 4)]
