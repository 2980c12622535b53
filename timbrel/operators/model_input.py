"""Build the network's 22-dimensional input vector from nested feature documents.

The vector holds the first 20 ``mfcc`` values and the first value of each series, after
flattening in row-major order.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    count,
    flatten,
    lit,
    posexplode,
    stddev_samp,
    struct,
    when,
)

from timbrel.functions.columns import with_pushdown_barrier
from timbrel.functions.vectors import is_vector, rescale
from timbrel.sources.schemas import FEATURE_COLUMNS, MFCC_DIM, VECTOR_DIM

_REQUIRED_WIDTHS = dict(zip(FEATURE_COLUMNS, (MFCC_DIM, 1, 1)))
_WIDE_COLUMNS = [*(f"mfcc_{i}" for i in range(MFCC_DIM)), "centroid", "zcr"]


@dataclass(frozen=True)
class Scaling:
    """Per-dimension sample standard deviations and the number of vectors used to fit them."""

    deviations: np.ndarray
    n_vectors: int

    @classmethod
    def fit(cls, vectors: DataFrame, width: int = VECTOR_DIM) -> "Scaling":
        """Fit on column ``vector``. A constant dimension gets a deviation of exactly 0."""
        stddev = when(F.min("col") < F.max("col"), stddev_samp("col")).otherwise(0.0)
        by_dimension = vectors.select(posexplode("vector")).groupBy("pos")
        stats = sorted(by_dimension.agg(stddev, count("*")).collect())
        if not stats:
            return cls(np.zeros(width), 0)
        return cls(np.array([row[1] for row in stats]), stats[0][2])

    def apply(self) -> Column:
        """Scale ``vector`` to unit variance without centring, preserving signs and zeros."""
        return rescale("vector", self.deviations)


def flatten_features(documents: DataFrame) -> DataFrame:
    """Flatten each nested feature into one array, or null if any inner array is null."""
    return documents.withColumns(
        {column: flatten(column) for column in FEATURE_COLUMNS}
    )


def widen_features(documents: DataFrame, key: str = "track_id") -> DataFrame:
    """Return the 22 input values as named columns, with nulls for missing values."""
    exprs = [
        f"get({column}, {i})"
        for column, width in _REQUIRED_WIDTHS.items()
        for i in range(width)
    ]
    return flatten_features(documents).selectExpr(key, *exprs).toDF(key, *_WIDE_COLUMNS)


def with_validation_errors(documents: DataFrame) -> DataFrame:
    """Add ``fault``: the first ``bad_column`` and its ``reason``, or null for a usable document."""
    required = struct(
        *(_required_values(column).alias(column) for column in FEATURE_COLUMNS)
    )
    errors = []
    for column, width in _REQUIRED_WIDTHS.items():
        values = col(f"needed.{column}")
        reason = (
            when(values.isNull(), "null_list")
            .when(array_size(values) < width, "too_few")
            .otherwise("not_finite")
        )
        error = struct(lit(column).alias("bad_column"), reason.alias("reason"))
        errors.append(when(~is_vector(values, width), error))
    with_required = documents.withColumn("needed", with_pushdown_barrier(required))
    return with_required.withColumn("fault", coalesce(*errors)).drop("needed")


def with_vectors(documents: DataFrame) -> DataFrame:
    """Add ``vector`` and a ``usable`` flag, true if all 22 values are present and finite."""
    vector = with_pushdown_barrier(concat(*map(_required_values, FEATURE_COLUMNS)))
    is_usable = is_vector("vector", VECTOR_DIM)
    return documents.withColumn("vector", vector).withColumn("usable", is_usable)


def assemble_vectors(documents: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` (``track_id`` by default) and ``vector`` for usable documents."""
    return (
        with_vectors(documents)
        .filter("usable")
        .select(*(columns or ["track_id"]), "vector")
    )


def _required_values(column: str) -> Column:
    return F.slice(flatten(column), 1, _REQUIRED_WIDTHS[column])
