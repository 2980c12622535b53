"""Corpus-wide statistics of the MFCC frames: standardisation and principal components.

All statistics derive from one set of moments, computed in a single pass by tree aggregation.
The moments have a fixed size, so they can be broadcast to every task.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from timbrel.functions.arrow import to_lists, to_matrix
from timbrel.functions.moments import Moments, principal_axes
from timbrel.functions.vectors import rescale
from timbrel.session import create_local_dataframe

KEPT_VARIANCE = 0.95
PROFILE_SCHEMA = (
    "component int, ratio double, cumulative double, kept boolean, n_frames bigint"
)
_MAX_MERGE_TASKS = 256
_SUM_TOLERANCE = 1e-12


class NoVarianceError(ValueError):
    """Raised when PCA cannot be fitted because there are no frames or all are identical."""


@dataclass(frozen=True)
class VarianceProfile:
    """Principal components of the standardised frames, by descending explained variance."""

    moments: Moments
    ratios: np.ndarray
    axes: np.ndarray

    @classmethod
    def fit(cls, moments: Moments | None) -> "VarianceProfile":
        """Fit PCA from the corpus moments, or raise :class:`NoVarianceError`."""
        if moments is None:
            raise NoVarianceError(
                "There is no usable frame to fit principal components to."
            )
        if not moments.deviation().any():
            raise NoVarianceError(
                "No coefficient varies, so there are no principal components."
            )
        variances, axes = principal_axes(moments.standardised_scatter())
        return cls(moments, variances / variances.sum(), axes)

    @property
    def cumulative(self) -> np.ndarray:
        """The cumulative explained variance ratio at each component."""
        return np.minimum(np.cumsum(self.ratios), 1.0)

    def width(self, variance_ratio: float = KEPT_VARIANCE) -> int:
        """Return the fewest components that explain at least ``variance_ratio`` of the variance."""
        if not 0 < variance_ratio <= 1:
            raise ValueError(
                f"The share of variance must lie in (0, 1], not {variance_ratio}."
            )
        return (
            int(np.searchsorted(self.cumulative, variance_ratio - _SUM_TOLERANCE)) + 1
        )

    def table(
        self, spark: SparkSession, variance_ratio: float = KEPT_VARIANCE
    ) -> DataFrame:
        """Return one row per component; ``kept`` marks those needed to reach ``variance_ratio``."""
        rows = [
            {
                "component": component,
                "ratio": ratio,
                "cumulative": cumulative,
                "kept": component <= self.width(variance_ratio),
                "n_frames": int(self.moments.count),
            }
            for component, (ratio, cumulative) in enumerate(
                zip(self.ratios, self.cumulative), 1
            )
        ]
        return create_local_dataframe(spark, rows, PROFILE_SCHEMA)

    def project(self, mfcc_column: str, k: int) -> Column:
        """Project each frame onto the first ``k`` principal components."""
        mean = self.moments.mean
        weights = self.moments.inverse_deviation()[:, None] * self.axes[:, :k]

        @arrow_udf("array<double>")
        def scores(frames: pa.Array) -> pa.Array:
            return to_lists((to_matrix(frames) - mean) @ weights)

        return scores(mfcc_column)


def compute_frame_moments(frames: DataFrame) -> Moments | None:
    """Compute the moments of the ``mfcc`` column, or return None if there are no frames."""
    return _merge_all(frames.select("mfcc"), Moments.of)


def merge_segment_moments(segments: DataFrame) -> Moments | None:
    """Merge the per-segment ``moments``, or return None if there are none."""
    return _merge_all(segments.select("moments").dropna(), Moments.merge)


def standardize_corpus(frames: DataFrame) -> DataFrame:
    """Replace ``mfcc`` with its ``z``-scores, computed over all the given frames."""
    moments = compute_frame_moments(frames)
    if moments is None:
        return frames.withColumnRenamed("mfcc", "z")
    z_scores = rescale("mfcc", moments.deviation(), moments.mean)
    return frames.withColumn("z", z_scores).drop("mfcc")


def _merge_all(
    df: DataFrame, summarise: Callable[[np.ndarray], Moments]
) -> Moments | None:
    cores = df.sparkSession.sparkContext.defaultParallelism
    n_merge_tasks = min(cores // 32 + 1, _MAX_MERGE_TASKS)
    partials = _merge_partitions(df, summarise).repartition(n_merge_tasks)
    packed = [
        row.moments for row in _merge_partitions(partials, Moments.merge).collect()
    ]
    return Moments.merge(np.array(packed)) if packed else None


def _merge_partitions(
    df: DataFrame, summarise: Callable[[np.ndarray], Moments]
) -> DataFrame:
    def merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partials = [
            summarise(to_matrix(batch[0])).pack() for batch in batches if batch.num_rows
        ]
        if partials:
            total = Moments.merge(np.array(partials))
            yield pa.record_batch({"moments": to_lists(total.pack()[None])})

    return df.mapInArrow(merge_batches, "moments array<double>")
