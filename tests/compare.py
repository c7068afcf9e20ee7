"""Order-insensitive row comparison, with a tolerance for floating-point sums."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(_normalize_value(item) for item in value)
        if isinstance(value, (list, tuple))
        else value
    )


def _sort_key(value) -> str:
    if isinstance(value, tuple):
        return "|".join(
            _sort_key(item)
            for item in sorted(value, key=lambda item: isinstance(item, float))
        )
    return f"{value:.6g}" if isinstance(value, float) else repr(value)


def _values_equal(left, right) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def rows(result: DataFrame | Iterable) -> list[tuple]:
    """Return the rows as nested tuples in a deterministic order."""
    return sorted(
        map(
            _normalize_value,
            result.collect() if isinstance(result, DataFrame) else result,
        ),
        key=_sort_key,
    )


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    actual, expected = rows(actual), rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_equal(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"
