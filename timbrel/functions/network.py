"""The embedding network, ``w2 max(0, w1 x + b1) + b2``, and its per-shard training loop.

Weights are stored in one flat array. The training *state* (step count, weights and Adam's two
moment estimates) is also a flat array, so that states can be averaged across shards.
"""

import math
from typing import NamedTuple

import numpy as np

HIDDEN_UNITS = 128
# Adam's decay rates and numerical stability term (Kingma and Ba 2015).
_BETA1, _BETA2, _EPSILON = 0.9, 0.999, 1e-8


class TrainingConfig(NamedTuple):
    """Hyperparameters for training one network."""

    learning_rate: float = 0.001
    batch_size: int = 10


def unpack_layers(weights: np.ndarray, dim: int) -> dict[str, np.ndarray]:
    """Return views of ``w1``, ``b1``, ``w2`` and ``b2``. Matrices have one row per output unit."""
    hidden = (len(weights) - dim) // (2 * dim + 1)
    w1, b1, w2, b2 = np.split(weights, np.cumsum([hidden * dim, hidden, hidden * dim]))
    return {
        "w1": w1.reshape(hidden, dim),
        "b1": b1,
        "w2": w2.reshape(dim, hidden),
        "b2": b2,
    }


def random_weights(dim: int, seed: int, hidden: int = HIDDEN_UNITS) -> np.ndarray:
    """Initialise weights and biases uniformly within ``+/- 1 / sqrt(fan_in)``."""
    rng = np.random.default_rng(seed)
    hidden_params = rng.uniform(-1, 1, (dim + 1) * hidden) / math.sqrt(dim)
    output_params = rng.uniform(-1, 1, (hidden + 1) * dim) / math.sqrt(hidden)
    return np.concatenate([hidden_params, output_params])


def forward(weights: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """Run the forward pass, multiplying row by row so identical inputs give identical outputs."""
    w1, b1, w2, b2 = unpack_layers(weights, inputs.shape[1]).values()
    hidden = np.maximum(inputs[:, None, :] @ w1.T + b1, 0)
    return (hidden @ w2.T)[:, 0] + b2


def init_training_state(weights: np.ndarray) -> np.ndarray:
    """Return the initial training state for ``weights``, with step count and moments at zero."""
    return np.concatenate([[0], weights, np.zeros(2 * len(weights))])


def get_weights(state: np.ndarray) -> np.ndarray:
    """Extract a state's weights, rounded to the float32 precision used to train and save them."""
    return state[1:].reshape(3, -1)[0].astype(np.float32).astype(np.float64)


def train_epoch(
    state: np.ndarray, inputs: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Run one Adam step on the MSE loss of each batch of ``inputs`` and return the new state."""
    step = float(state[0])
    buffers = state[1:].astype(np.float32).reshape(3, -1)
    weights, first_moment, second_moment = buffers
    gradient = np.empty_like(weights)
    update = np.empty_like(weights)
    w1, b1, w2, b2 = unpack_layers(weights, inputs.shape[1]).values()
    d_w1, d_b1, d_w2, d_b2 = unpack_layers(gradient, inputs.shape[1]).values()
    inputs = inputs.astype(np.float32)

    for batch_idx, start in enumerate(range(0, len(inputs), config.batch_size)):
        batch = inputs[start : start + config.batch_size]
        hidden = np.maximum(batch @ w1.T + b1, 0)
        d_output = (hidden @ w2.T + b2 - batch) * (2 / batch.size)
        d_hidden = (d_output @ w2) * (hidden > 0)
        np.matmul(d_output.T, hidden, out=d_w2)
        np.matmul(d_hidden.T, batch, out=d_w1)
        d_output.sum(axis=0, out=d_b2)
        d_hidden.sum(axis=0, out=d_b1)

        step += 1
        first_moment += (1 - _BETA1) * (gradient - first_moment)
        second_moment += (1 - _BETA2) * (gradient * gradient - second_moment)
        bias_correction = math.sqrt(1 - _BETA2**step)
        np.divide(
            first_moment,
            np.sqrt(second_moment) + _EPSILON * bias_correction,
            out=update,
        )
        weights -= update * (
            config.learning_rate * bias_correction / (1 - _BETA1**step)
        )
        if batch_idx % 64 == 0:
            # Flush to zero: moments of inactive units decay into subnormals, which are very slow.
            buffers[np.abs(buffers) < 1e-25] = 0
    return np.concatenate([[step], buffers.ravel()])
