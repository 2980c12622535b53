"""Load saved models and compute embeddings and reconstruction losses for input vectors."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    count,
    desc,
    get,
    inline,
    lit,
    struct,
)

from timbrel.functions.arrow import flatten_values, to_lists, to_matrix
from timbrel.functions.network import forward, unpack_layers
from timbrel.session import create_local_dataframe
from timbrel.sources.schemas import SCHEMAS

MODELS_PER_PASS = 64
_TENSORS = ("w1", "b1", "w2", "b2")


@dataclass(frozen=True)
class Model:
    """A network's weights and input scaling divisors, about 50 kB in total."""

    model_id: int
    input_scale: np.ndarray
    weights: np.ndarray

    def inputs(self, vectors: np.ndarray) -> np.ndarray:
        """Divide the vectors by ``input_scale``, returning 0 where the divisor is 0."""
        return vectors / np.where(self.input_scale, self.input_scale, np.inf)

    def squared_error(self, vectors: np.ndarray) -> np.ndarray:
        """Return the mean squared reconstruction error of each scaled vector."""
        inputs = self.inputs(vectors)
        return np.square(forward(self.weights, inputs) - inputs).mean(axis=1)

    def embedding(self, vector: Column | str = "vector") -> Column:
        """Return a column with the network's output for ``vector``, which must be valid input."""

        @arrow_udf("array<double>")
        def embed_batch(vectors: pa.Array) -> pa.Array:
            return to_lists(forward(self.weights, self.inputs(to_matrix(vectors))))

        return embed_batch(vector)

    def embed(self, vectors: DataFrame) -> DataFrame:
        """Replace the ``vector`` column with ``model_id`` and ``embedding``."""
        model_id = lit(self.model_id).cast("bigint")
        embedded = vectors.withColumns(
            {"model_id": model_id, "embedding": self.embedding()}
        )
        return embedded.drop("vector")

    def as_row(self, spark: SparkSession) -> DataFrame:
        """Return the model as a single-row DataFrame with the ``saved_models`` schema."""
        tensors = {name: values.tolist() for name, values in self._layers().items()}
        row = {"model_id": self.model_id, "input_scale": self.input_scale} | tensors
        return create_local_dataframe(spark, [row], SCHEMAS["saved_models"])

    def parameters(self, spark: SparkSession) -> DataFrame:
        """Return one row per weight, with its output and input indices; biases use ``in_idx`` 0."""
        rows = [
            {"tensor": name, "out_idx": out_idx, "in_idx": in_idx, "weight": weight}
            for name, values in self._layers().items()
            for (out_idx, in_idx), weight in np.ndenumerate(
                values.reshape(len(values), -1)
            )
        ]
        return create_local_dataframe(
            spark, rows, "tensor string, out_idx int, in_idx int, weight double"
        )

    def _layers(self) -> dict[str, np.ndarray]:
        return unpack_layers(self.weights, len(self.input_scale))


def load_latest_model(saved_models: DataFrame) -> Model:
    """Load the saved model with the highest id."""
    for [model] in iter_model_batches(saved_models, 1):
        return model
    raise ValueError("There is no saved model.")


def iter_model_batches(
    saved_models: DataFrame, batch_size: int = MODELS_PER_PASS
) -> Iterator[list[Model]]:
    """Yield all saved models, newest first, fetching at most ``batch_size`` at a time."""
    remaining = saved_models
    while True:
        table = remaining.orderBy(desc("model_id")).limit(batch_size).toArrow()
        models = [
            _read_model(table.slice(row_idx, 1)) for row_idx in range(table.num_rows)
        ]
        if models:
            yield models
        if len(models) < batch_size:
            return
        remaining = saved_models.filter(col("model_id") < models[-1].model_id)


def compute_reconstruction_losses(
    vectors: DataFrame, saved_models: DataFrame
) -> DataFrame:
    """Compute each saved model's MSE over all vectors, in one pass per batch of models."""
    schema = "model_id bigint, n_tracks bigint, mse double"
    result = create_local_dataframe(vectors.sparkSession, [], schema)
    for models in iter_model_batches(saved_models):
        losses = [
            struct(
                lit(model.model_id).cast("bigint"), count("*"), avg(get("errors", i))
            )
            for i, model in enumerate(models)
        ]
        errors = vectors.select(_squared_errors(models).alias("errors"))
        result = result.union(
            errors.agg(array(*losses).alias("all")).select(inline("all"))
        )
    return result


def _squared_errors(models: list[Model]) -> Column:
    @arrow_udf("array<double>")
    def compute_errors(vectors: pa.Array) -> pa.Array:
        matrix = to_matrix(vectors)
        return to_lists(
            np.column_stack([model.squared_error(matrix) for model in models])
        )

    return compute_errors("vector")


def _read_model(row: pa.Table) -> Model:
    weights = np.concatenate(
        [flatten_values(row[name]) for name in _TENSORS], dtype=np.float64
    )
    return Model(
        row["model_id"][0].as_py(), flatten_values(row["input_scale"]), weights
    )
