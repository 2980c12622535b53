"""Jobs that train, tune and resume training the embedding network, and save it to ``models``."""

import hashlib
import logging
from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from timbrel.functions.network import (
    TrainingConfig,
    init_training_state,
    random_weights,
    get_weights,
)
from timbrel.operators.embedding import Model, load_latest_model
from timbrel.operators.model_input import Scaling
from timbrel.operators.training import EPOCHS, SEED, SHARD_ROWS, Shards
from timbrel.session import checkpoint, compute_fingerprint, create_local_dataframe
from timbrel.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

# Hyperparameter grid: every combination of learning rate and batch size.
GRID = tuple(
    TrainingConfig(*pair) for pair in product((0.001, 0.01, 0.1), (10, 20, 50))
)
_TUNING_REPORT_SCHEMA = (
    "config_id int, learning_rate double, batch_size int, "
    "n_tracks bigint, loss double, chosen boolean"
)
_LOSS_CURVE_SCHEMA = "epoch int, n_tracks bigint, start_loss double, loss double"


class TrainingResult(NamedTuple):
    """The selected model, and a report of the loss for every config that was tried."""

    model: Model
    report: DataFrame


def scale_vectors(vectors: DataFrame, target: str) -> DataFrame:
    """Replace ``vector`` with ``scaled``, and save the standard deviations to ``scaling`` for reuse."""
    spark = vectors.sparkSession
    scaling = Scaling.fit(vectors)
    scaling_df = create_local_dataframe(
        spark, [vars(scaling)], "deviations array<double>, n_vectors bigint"
    )
    VersionedTable(spark, target, "scaling").replace(scaling_df)
    return vectors.withColumn("scaled", scaling.apply()).drop("vector")


def load_scaling(spark: SparkSession, target: str) -> Scaling:
    """Load the scaling saved by :func:`scale_vectors`, to apply to new documents."""
    row = VersionedTable(spark, target, "scaling").read().first()
    return Scaling(np.array(row.deviations), row.n_vectors)


def train(
    vectors: DataFrame,
    target: str,
    grid: Sequence[TrainingConfig] = GRID,
    keep: int | None = None,
    epochs: int = EPOCHS,
    seed: int = SEED,
    key: str = "track_id",
    shard_rows: int = SHARD_ROWS,
) -> TrainingResult:
    """Train a new network per config, append one to ``models`` and report all in ``losses``.

    The model with the lowest loss over all vectors is selected, unless ``keep`` specifies another
    by its 1-based position in ``grid``. ``vectors`` is read twice.
    """
    if keep is not None and not 1 <= keep <= len(grid):
        raise ValueError(f"keep must lie between 1 and {len(grid)}, not {keep}.")
    spark = vectors.sparkSession
    scaling = Scaling.fit(vectors)
    # Round to float32: a deviation's low bits depend on summation order, and training amplifies them.
    input_scale = scaling.deviations.astype(np.float32).astype(np.float64)
    shards = Shards.of(
        vectors, scaling.n_vectors, input_scale, epochs, seed, key, shard_rows
    )

    initial_state = init_training_state(random_weights(len(input_scale), seed))
    states = shards.train(
        np.tile(initial_state, (len(grid), 1)), grid, range(1, epochs + 1)
    )
    losses = np.nan_to_num(shards.losses(states), nan=np.inf, posinf=np.inf)
    chosen_id = keep or int(losses.argmin()) + 1
    if np.isinf(losses[chosen_id - 1]):
        raise ArithmeticError(f"Training with {grid[chosen_id - 1]} diverged.")

    rows = []
    for config_id, (config, loss) in enumerate(zip(grid, losses), 1):
        log.info("%s ends with a loss of %.6f", config, loss)
        outcome = {
            "loss": loss if np.isfinite(loss) else None,
            "chosen": config_id == chosen_id,
        }
        trial = {
            "config_id": config_id,
            "n_tracks": scaling.n_vectors,
        } | config._asdict()
        rows.append(trial | outcome)
    report = create_local_dataframe(spark, rows, _TUNING_REPORT_SCHEMA).coalesce(1)

    models = VersionedTable(spark, target, "models")
    model = Model(
        models.facts().get("newest", 0) + 1,
        input_scale,
        get_weights(states[chosen_id - 1]),
    )
    models.append(model.as_row(spark), newest=model.model_id, n_shards=shards.n_shards)
    return TrainingResult(
        model, VersionedTable(spark, target, "losses").replace(report)
    )


def continue_training(
    vectors: DataFrame,
    saved_models: DataFrame,
    target: str,
    setting: TrainingConfig = TrainingConfig(),
    epochs: int = EPOCHS,
    stop_after: int | None = None,
    seed: int = SEED,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame | None:
    """Continue training the latest saved model, and return its loss before and after each epoch.

    Weights and optimiser state are checkpointed to ``training_state`` after every epoch. A call
    with the same vectors, initial weights, config, shards and seed resumes from that checkpoint.
    If ``stop_after`` ends a call early, it returns ``None``. On completion, ``models`` holds the
    saved models and the new one.
    """
    spark = vectors.sparkSession
    base_model = load_latest_model(saved_models)
    vectors = checkpoint(vectors)
    n_tracks, fingerprint = compute_fingerprint(vectors, "track_id", "vector")
    shards = Shards.of(
        vectors, n_tracks, base_model.input_scale, epochs, seed, shard_rows=shard_rows
    )

    state_table = VersionedTable(spark, target, "training_state")
    job_key = setting._asdict() | {
        "model_id": base_model.model_id,
        "weights": hashlib.sha256(
            base_model.input_scale.tobytes() + base_model.weights.tobytes()
        ).hexdigest(),
        "vectors": [n_tracks, fingerprint],
        "n_shards": shards.n_shards,
        "seed": seed,
    }
    states, losses = init_training_state(base_model.weights)[None], []
    if state_table.facts().get("job") == job_key:
        states, losses = (
            np.array([state_table.read().first().state]),
            state_table.facts()["losses"],
        )

    # Each pass computes the loss of its starting state, so the losses lag by one epoch.
    last_epoch = epochs if stop_after is None else min(stop_after, epochs)
    for epoch in range(len(losses) + 1, last_epoch + 1):
        [loss], states = shards.run_pass(states, [setting], range(epoch, epoch + 1))
        losses.append(float(loss))
        state_df = create_local_dataframe(
            spark, [{"state": states[0]}], "state array<double>"
        )
        state_table.replace(state_df, job=job_key, losses=losses)
    if len(losses) < epochs:
        return None

    losses += shards.losses(states).tolist()
    model = Model(
        base_model.model_id + 1, base_model.input_scale, get_weights(states[0])
    )
    models = saved_models.unionByName(model.as_row(spark))
    table = VersionedTable(spark, target, "models")
    table.replace(models, newest=model.model_id, n_shards=shards.n_shards)
    rows = [
        {"epoch": epoch, "n_tracks": n_tracks, "start_loss": losses[0], "loss": loss}
        for epoch, loss in enumerate(losses)
    ]
    loss_curve = create_local_dataframe(spark, rows, _LOSS_CURVE_SCHEMA).coalesce(1)
    return VersionedTable(spark, target, "loss_curve").replace(loss_curve)


def write_embeddings(vectors: DataFrame, model: Model, target: str) -> DataFrame:
    """Write each vector's embedding, with its key and the model id, to ``embeddings``."""
    embeddings = model.embed(vectors).withColumn("embedded_at", current_timestamp())
    return VersionedTable(vectors.sparkSession, target, "embeddings").replace(
        embeddings
    )
