"""Mergeable second moments of MFCC frames, and PCA based on those moments.

Moments are serialised as one flat array: the count, the means, then the scatter matrix (centred
cross-products). Its size does not depend on the number of frames, and merging centred sums
(Chan, Golub and LeVeque 1979) is numerically stable for nearly constant coefficients.
"""

import math
from typing import NamedTuple

import numpy as np

MIN_DEVIATION = 1e-9
_TIE_TOLERANCE = 1e-10
_RELATIVE_NOISE_FLOOR = 1e-14


class Moments(NamedTuple):
    """Count, mean vector and scatter matrix of a set of frames."""

    count: float
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, frames: np.ndarray) -> "Moments":
        """Compute the moments of a matrix with one row per frame."""
        mean = frames[0] + (frames - frames[0]).mean(axis=0)
        centred = frames - mean
        return cls(len(frames), mean, centred.T @ centred)

    @classmethod
    def merge(cls, packed: np.ndarray) -> "Moments":
        """Merge partial aggregates, each given as one row of packed moments."""
        dim = math.isqrt(packed.shape[1])
        counts = packed[:, 0]
        means = packed[:, 1 : 1 + dim]
        scatters = packed[:, 1 + dim :]
        mean = means[0] + counts @ (means - means[0]) / counts.sum()
        deltas = means - mean
        scatter = scatters.sum(axis=0).reshape(dim, dim) + (deltas.T * counts) @ deltas
        return cls(counts.sum(), mean, scatter)

    def pack(self) -> np.ndarray:
        """Serialise the moments to a flat array."""
        return np.concatenate([[self.count], self.mean, self.scatter.ravel()])

    def deviation(self) -> np.ndarray:
        """Return population standard deviations, with values below ``MIN_DEVIATION`` set to 0."""
        stddev = np.sqrt(self.scatter.diagonal() / self.count)
        return np.where(stddev < MIN_DEVIATION, 0.0, stddev)

    def inverse_deviation(self) -> np.ndarray:
        """Return the scale factors that standardise centred frames; 0 for constant coefficients."""
        stddev = self.deviation()
        return np.divide(1.0, stddev, out=np.zeros_like(stddev), where=stddev > 0)

    def standardised_scatter(self) -> np.ndarray:
        """Return the scatter matrix of the standardised frames, zeroing overflowed entries."""
        factors = self.inverse_deviation()
        return np.where(np.isfinite(self.scatter), self.scatter, 0) * np.outer(
            factors, factors
        )

    def coefficient_scores(self, k: int) -> np.ndarray:
        """Compute one track's principal component scores, treating coefficients as samples.

        These are the first ``k`` columns of U S for the standardised coefficients-by-frames
        matrix with centred columns. Its Gram matrix is the double-centred scatter matrix, so the
        frames themselves are not needed.
        """
        gram = self.standardised_scatter()
        gram = gram - gram.mean(axis=0)
        variances, axes = principal_axes(gram - gram.mean(axis=1, keepdims=True))
        return axes[:, :k] * np.sqrt(variances[:k]) + 0.0


def principal_axes(symmetric_matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return eigenvalues in descending order and their unit eigenvectors.

    Signs are chosen so that each eigenvector's first largest-magnitude entry is positive.
    """
    eigvals, eigvecs = np.linalg.eigh(symmetric_matrix)
    eigvals, eigvecs = eigvals[::-1], eigvecs[:, ::-1]
    magnitudes = np.abs(eigvecs)
    max_indices = np.argmax(
        magnitudes >= magnitudes.max(axis=0) - _TIE_TOLERANCE, axis=0
    )
    signs = np.sign(eigvecs[max_indices, np.arange(len(eigvals))])
    return (
        np.where(eigvals > _RELATIVE_NOISE_FLOOR * abs(eigvals[0]), eigvals, 0.0),
        eigvecs * signs,
    )
