"""Comparison logic shared by all reconciliations."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame

from afterfill.functions.amounts import to_money
from afterfill.functions.sql import first_matching_label, literal
from afterfill.operators.relational.frames import union_by_name, aggregate_by

# Differences up to this many US dollars are not breaks.
TOLERANCE = Decimal(10)


def compare_sides(
    sides: Mapping[str, DataFrame], keys: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Return one row per key found on any side, with aggregates over the rows of all sides.

    The sides are unioned and grouped once instead of being aggregated separately and joined. This takes a single
    shuffle of partial sums, so a hot key costs one row per task. ``side_name`` identifies each row's side.
    """
    labelled_dfs = (
        df.selectExpr("*", f"{literal(name)} AS side_name")
        for name, df in sides.items()
    )
    return aggregate_by(union_by_name(labelled_dfs), keys, **aggregates)


def side_sum(side: str, value: str) -> str:
    """Return SQL for a side's total, treating nulls as 0. The total is null only if the side has no rows."""
    return f"sum(coalesce({value}, 0)) FILTER (WHERE side_name = {literal(side)})"


def side_money_sum(side: str, value: str) -> str:
    return to_money(side_sum(side, value))


def side_single_value(side: str, value: str) -> str:
    """Return SQL for a side's value if the side has exactly one row, otherwise null."""
    side_filter = f"side_name = {literal(side)}"
    return f"IF(count_if({side_filter}) = 1, max({value}) FILTER (WHERE {side_filter}), NULL)"


def difference(external_value: str, book_value: str) -> str:
    """Return SQL for the external value minus the book value, treating a missing side as 0."""
    return to_money(f"coalesce({external_value}, 0) - coalesce({book_value}, 0)")


def break_status(
    book_value: str, external_value: str, party: str, tolerance: Decimal
) -> str:
    """Return SQL for the status: ``BOOK_MISSING``, ``<party>_MISSING``, ``DIFF`` or ``MATCH``.

    ``DIFF`` means the absolute value of column ``diff`` is strictly greater than ``tolerance``.
    """
    return first_matching_label(
        {
            "BOOK_MISSING": f"{book_value} IS NULL",
            f"{party}_MISSING": f"{external_value} IS NULL",
            "DIFF": f"abs(diff) > {literal(tolerance)}",
            "MATCH": "true",
        }
    )
