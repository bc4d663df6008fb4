"""Track when each unwind break opened and when a later settlement cleared it."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame

from afterfill.functions.amounts import to_money
from afterfill.functions.sql import literal
from afterfill.operators.relational.compare import TOLERANCE
from afterfill.operators.relational.frames import with_columns, project

ITEM_KEY = ("fund", "prime", "ticker", "trade_date")


def track_breaks(differences: DataFrame, tolerance: Decimal = TOLERANCE) -> DataFrame:
    """Return one row per period in which an item's balance (the running sum of ``diff``) exceeds the tolerance.

    ``last_diff`` is the balance on ``cleared_on``, or the latest balance if the break is still open. An item has at
    most one row per day, so window partitions are bounded by the number of days.
    """
    item_partition = f"PARTITION BY {', '.join(ITEM_KEY)}"
    date_window = f"OVER ({item_partition} ORDER BY settle_date)"
    exceeds_tolerance = f"(abs({{}}) > {literal(tolerance)})".format
    balances = with_columns(
        differences,
        balance=f"sum(diff) {date_window}",
        latest=f"sum(diff) OVER ({item_partition})",
    )
    periods = project(
        balances.filter(
            f"{exceeds_tolerance('balance')} <> {exceeds_tolerance('balance - diff')}"
        ),
        *ITEM_KEY,
        opened_on="settle_date",
        cleared_on=f"lead(settle_date) {date_window}",
        opening_diff=to_money("balance"),
        last_diff=to_money(f"coalesce(lead(balance) {date_window}, latest)"),
    )
    return periods.filter(exceeds_tolerance("opening_diff"))


def with_age_days(breaks: DataFrame, run_date: date | None) -> DataFrame:
    """Add ``age_days``: calendar days from ``opened_on`` to ``cleared_on``, or to ``run_date`` for open breaks."""
    return with_columns(
        breaks,
        age_days=f"datediff(coalesce(cleared_on, {literal(run_date)}), opened_on)",
    )
