"""Helpers for comparing query results regardless of row order."""

import math

import numpy as np
from pyspark.sql import DataFrame


def collect_rows(result: DataFrame | list[dict]) -> list[dict]:
    return result.toArrow().to_pylist() if isinstance(result, DataFrame) else result


def index_by_key(result: DataFrame | list[dict], *keys: str) -> dict:
    """Index rows by the given key columns, asserting that the key is unique."""
    rows = collect_rows(result)
    indexed = {
        row[keys[0]] if len(keys) == 1 else tuple(row[k] for k in keys): row
        for row in rows
    }
    assert len(indexed) == len(rows), f"{keys} is not unique"
    return indexed


def assert_same_rows(actual, expected, *keys: str, tolerance: float = 1e-9) -> None:
    actual = index_by_key(actual, *keys)
    expected = index_by_key(expected, *keys)
    assert actual.keys() == expected.keys()
    for row_key, row in expected.items():
        assert _values_match(
            actual[row_key], row, tolerance
        ), f"{actual[row_key]} != {row}"


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(expected, np.ndarray):
        expected = expected.tolist()
    if isinstance(expected, dict) and isinstance(actual, dict):
        return actual.keys() == expected.keys() and all(
            _values_match(actual[key], expected[key], tolerance) for key in expected
        )
    if isinstance(expected, list) and isinstance(actual, list):
        return len(actual) == len(expected) and all(
            _values_match(a, e, tolerance) for a, e in zip(actual, expected)
        )
    if isinstance(expected, float) and isinstance(actual, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=1e-9, abs_tol=tolerance
        )
    return actual == expected
