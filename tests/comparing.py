"""Helpers for comparing results as multisets of rows."""

from collections.abc import Iterable, Mapping, Sequence
from decimal import Decimal
from math import isclose

import pyarrow as pa
from pyspark.sql import DataFrame


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) of a small DataFrame as sorted tuples, nulls first."""
    return sorted(
        map(tuple, df.selectExpr(*(columns or "*")).collect()),
        key=_nulls_first_sort_key,
    )


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: Iterable[Mapping],
    rounded: Sequence[str] = (),
) -> None:
    """Assert that both inputs have the same rows in any order, comparing only the columns of ``actual``.

    Floating-point columns are compared with a tolerance because sums depend on summation order. The ``rounded``
    columns may differ by one cent, since such a sum can land on either side of a rounding tie.
    """
    table = actual if isinstance(actual, pa.Table) else actual.toArrow()
    tolerances = {
        field.name: 1e-7 for field in table.schema if pa.types.is_floating(field.type)
    }
    tolerances |= dict.fromkeys(rounded, 0.010001)
    columns = [name for name in table.column_names if name not in tolerances] + list(
        tolerances
    )
    actual_rows, expected_rows = (
        sorted(
            (tuple(row.get(name) for name in columns) for row in rows),
            key=_nulls_first_sort_key,
        )
        for rows in (table.to_pylist(), expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        mismatches = {
            name: pair
            for name, *pair in zip(columns, actual_row, expected_row)
            if not _values_match(*pair, tolerances.get(name))
        }
        assert (
            not mismatches
        ), f"found and expected {mismatches} in {actual_row}; {len(actual_rows)} and {len(expected_rows)} rows"
    assert len(actual_rows) == len(expected_rows)


def _nulls_first_sort_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def _values_match(actual: object, expected: object, tolerance: float | None) -> bool:
    if tolerance and isinstance(actual, float | Decimal) and expected is not None:
        return isclose(actual, expected, rel_tol=1e-9, abs_tol=tolerance)
    return actual == expected
