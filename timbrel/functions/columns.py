"""Helpers that control where Spark evaluates an expression in the query plan."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive ``select`` expression so downstream filters do not recompute it.

    Spark pushes a filter below a projection by inlining the expression into each predicate.
    It does not push the filter below a generator, even a single-element one.
    """
    return explode(array(expr))
