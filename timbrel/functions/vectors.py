"""Column expressions over numeric arrays.

Sums are unrolled because Spark generates code for plain arithmetic but interprets the lambdas
passed to ``aggregate`` and ``zip_with``.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_size,
    coalesce,
    expr,
    greatest,
    lit,
    sqrt,
)

DISTANCE_DECIMALS = 6
_INFINITY = float("inf")


def is_finite(value: Column | str) -> Column:
    """Return whether a number is not null, NaN or infinite."""
    return coalesce(F.abs(value) < _INFINITY, lit(False))


def all_finite(values: Column | str) -> Column:
    """Return whether an array is non-empty and contains only finite values; never null."""
    # NaN sorts above infinity, and array_contains returns null if the array contains a null.
    negative_infinity = lit(-_INFINITY).cast("float")
    finite = (array_max(values) < _INFINITY) & ~array_contains(
        values, negative_infinity
    )
    return coalesce(finite, lit(False))


def is_vector(values: Column | str, dim: Column | int) -> Column:
    """Return whether an array has exactly ``dim`` values, all finite; never null."""
    return array_size(values).eqNullSafe(dim) & all_finite(values)


def dot(left: str, right: str, dim: int) -> Column:
    """Compute the dot product of two array columns in double precision."""
    return expr(" + ".join(f"double({left}[{i}]) * {right}[{i}]" for i in range(dim)))


def norm(values: str, dim: int) -> Column:
    """Compute the Euclidean (L2) norm of an array column."""
    return sqrt(dot(values, values, dim))


def angular_distance(cosine: Column) -> Column:
    """Compute ``sqrt(2 - 2 cos)``, in [0, 2]. A null cosine (zero vector) is treated as 0."""
    squared = 2 - 2 * coalesce(cosine, lit(0.0))
    return F.round(sqrt(greatest(squared, lit(0.0))), DISTANCE_DECIMALS)


def rescale(
    values: str, divisors: Iterable[float], centres: Iterable[float] | None = None
) -> Column:
    """Compute ``(values - centres) / divisors`` element-wise, using 0 where the divisor is 0."""
    divisors = [float(divisor) for divisor in divisors]
    centres = (
        [0.0] * len(divisors)
        if centres is None
        else [float(centre) for centre in centres]
    )
    terms = (
        (
            f"({values}[{i}] - double('{centre}')) / double('{divisor}')"
            if divisor
            else "0D"
        )
        for i, (centre, divisor) in enumerate(zip(centres, divisors, strict=True))
    )
    return expr(f"array({', '.join(terms)})")
