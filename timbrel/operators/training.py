"""Data-parallel training of the embedding network.

Mini-batches of ten rows are far too small to run as Spark jobs, so the vectors are partitioned
once into shards of about ``shard_rows``. In each epoch every shard runs Adam from the same state,
and the states are then averaged (iterative parameter mixing; McDonald, Hall and Mann 2010).
All configurations in a grid search share each pass, and only averaged states leave the cluster.

Shards, batches and summation order are determined by the ids and the seed alone, so the
result does not depend on how the input is ordered or partitioned.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    floor,
    lit,
    pmod,
    posexplode,
    row_number,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from timbrel.functions.arrow import to_lists, to_matrix
from timbrel.functions.network import TrainingConfig, train_epoch, get_weights
from timbrel.operators.embedding import Model
from timbrel.session import checkpoint

EPOCHS = 10
SEED = 42
SHARD_ROWS = 8192
MIX_FAN_IN = 8
_STATE_SCHEMA = (
    "setting int, shard int, n_rows bigint, loss double, state array<double>"
)


def assign_training_batches(
    vectors: DataFrame,
    batch_size: int = TrainingConfig().batch_size,
    epochs: int = EPOCHS,
    seed: int = SEED,
    key: str = "track_id",
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return the shard and mini-batch that :class:`Shards` uses for each track in each epoch."""
    n_shards = _shard_count(vectors.count(), shard_rows)
    sort_keys = _assign_shards(vectors.select(key), key, n_shards, epochs, seed).select(
        key, "shard", posexplode("draws").alias("before", "draw")
    )
    row_index = (
        row_number().over(Window.partitionBy("before", "shard").orderBy("draw", key))
        - 1
    )
    batch_id = floor(row_index / batch_size).alias("batch_id")
    return sort_keys.select((col("before") + 1).alias("epoch"), key, "shard", batch_id)


@dataclass(frozen=True)
class Shards:
    """All training vectors, checkpointed as one row per shard."""

    rows: DataFrame
    n_shards: int
    input_scale: np.ndarray

    @classmethod
    def of(
        cls,
        vectors: DataFrame,
        n_vectors: int,
        input_scale: np.ndarray,
        epochs: int = EPOCHS,
        seed: int = SEED,
        key: str = "track_id",
        shard_rows: int = SHARD_ROWS,
    ) -> "Shards":
        """Shard the ``n_vectors`` rows of ``vectors`` for up to ``epochs`` training epochs."""
        if n_vectors == 0:
            raise ValueError("There is no usable document to train on.")
        n_shards = _shard_count(n_vectors, shard_rows)
        members = sort_array(collect_list(struct(key, "vector", "draws")))
        packed = (
            _assign_shards(vectors.select(key, "vector"), key, n_shards, epochs, seed)
            .repartitionById(n_shards, "shard")
            .groupBy("shard")
            .agg(members.alias("members"))
            .select("shard", "members.vector", "members.draws")
        )
        return cls(checkpoint(packed), n_shards, input_scale)

    def train(
        self, states: np.ndarray, settings: Sequence[TrainingConfig], epochs: range
    ) -> np.ndarray:
        """Return ``states`` (one row per configuration) after training for 1-based ``epochs``."""
        # A single shard needs no averaging, so its epochs can run without a sync barrier.
        epoch_ranges = (
            [epochs] if self.n_shards == 1 else [range(e, e + 1) for e in epochs]
        )
        for epoch_range in epoch_ranges:
            states = self.run_pass(states, settings, epoch_range, measure=False)[1]
        return states

    def losses(self, states: np.ndarray) -> np.ndarray:
        """Compute each state's mean squared error over all vectors."""
        return self.run_pass(states, [TrainingConfig()] * len(states), range(0))[0]

    def run_pass(
        self,
        states: np.ndarray,
        settings: Sequence[TrainingConfig],
        epochs: range,
        measure: bool = True,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the initial losses and the averaged states after ``epochs`` in one Spark job."""
        input_scale = self.input_scale

        def train_shard(
            setting: int, vectors: np.ndarray, sort_keys: np.ndarray
        ) -> tuple:
            state = states[setting]
            model = Model(0, input_scale, get_weights(state))
            loss = model.squared_error(vectors).mean() if measure else np.nan
            for epoch in epochs:
                shuffled = vectors[np.argsort(sort_keys[:, epoch - 1], kind="stable")]
                state = train_epoch(state, model.inputs(shuffled), settings[setting])
            return loss, state

        def train_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in chain.from_iterable(
                batch.to_struct_array() for batch in batches
            ):
                vectors = to_matrix(row["vector"].values)
                sort_keys = to_matrix(row["draws"].values)
                for setting in row["settings"].as_py():
                    with np.errstate(all="ignore"):
                        loss, state = train_shard(setting, vectors, sort_keys)
                    yield _state_row(
                        setting, row["shard"].as_py(), len(vectors), loss, state
                    )

        averaged = _tree_average_states(
            self._share_out(len(states)).mapInArrow(train_partition, _STATE_SCHEMA),
            self.n_shards,
        )
        return averaged["loss"].to_numpy(), to_matrix(averaged["state"])

    def _share_out(self, n_settings: int) -> DataFrame:
        """Pair each shard with the ``settings`` to run, splitting them across any spare cores."""
        cores = self.rows.sparkSession.sparkContext.defaultParallelism
        n_groups = min(max(cores // self.n_shards, 1), n_settings)
        setting_groups = [
            group.tolist() for group in np.array_split(range(n_settings), n_groups)
        ]
        tasks = self.rows.withColumn("settings", explode(lit(setting_groups)))
        return tasks.repartition(n_groups * self.n_shards) if n_groups > 1 else tasks


def _shard_count(n_vectors: int, shard_rows: int) -> int:
    return max(math.ceil(n_vectors / shard_rows), 1)


def _assign_shards(
    vectors: DataFrame, key: str, n_shards: int, epochs: int, seed: int
) -> DataFrame:
    """Add ``shard`` and ``draws``, the per-epoch sort keys that reorder rows within a shard."""
    shard_hash, *epoch_hashes = (
        xxhash64(key, lit(seed), lit(epoch)) for epoch in range(epochs + 1)
    )
    return vectors.withColumns(
        {
            "shard": pmod(shard_hash, lit(n_shards)).cast("int"),
            "draws": array(*(shiftright(h, 32).cast("int") for h in epoch_hashes)),
        }
    )


def _tree_average_states(states: DataFrame, n_shards: int) -> pa.Table:
    """Average states by tree reduction with bounded fan-in; return one row per setting in order."""
    while n_shards > MIX_FAN_IN:
        parent = floor(col("shard") / MIX_FAN_IN)
        states = states.groupBy("setting", parent).applyInArrow(
            _average_states, _STATE_SCHEMA
        )
        n_shards = math.ceil(n_shards / MIX_FAN_IN)
    partials = states.toArrow()
    settings = partials["setting"].to_numpy()
    return pa.concat_tables(
        _average_states(partials.filter(settings == setting))
        for setting in np.unique(settings)
    )


def _average_states(siblings: pa.Table) -> pa.Table:
    """Average one setting's states, weighted by row count, and assign the parent's shard id."""
    siblings = siblings.sort_by("shard")
    n_rows = siblings["n_rows"].to_numpy()
    weights = n_rows / n_rows.sum()
    with np.errstate(all="ignore"):
        loss = (weights * siblings["loss"].to_numpy()).sum()
        state = (weights[:, None] * to_matrix(siblings["state"])).sum(axis=0)
    setting = siblings["setting"][0].as_py()
    shard = siblings["shard"][0].as_py()
    return pa.table(_state_row(setting, shard // MIX_FAN_IN, n_rows.sum(), loss, state))


def _state_row(
    setting: int, shard: int, n_rows: int, loss: float, state: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "setting": pa.array([setting], pa.int32()),
            "shard": pa.array([shard], pa.int32()),
            "n_rows": pa.array([n_rows], pa.int64()),
            "loss": pa.array([loss], pa.float64()),
            "state": to_lists(state[None]),
        }
    )
