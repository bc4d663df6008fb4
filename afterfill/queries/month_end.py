"""Queries over book and administrator valuations, including month-end reconciliations."""

from pyspark.sql import DataFrame, SparkSession

from afterfill.jobs import month_end as jobs
from afterfill.operators.relational import ordering
from afterfill.operators.relational.frames import aggregate_by
from afterfill.operators.valuation import administrator, book
from afterfill.plans.month_end import MonthEndPlan
from afterfill.sources.inputs import Inputs
from afterfill.workspace import new_scratch_folder


def swap_unrealised_pnl(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the unrealised USD P&L of the book's swaps per security."""
    return book.swap_unrealised_pnl(Inputs(spark, folder).table("book_holdings"))


def physical_market_value(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the USD market value of the book's physical holdings per security."""
    return book.physical_market_value(Inputs(spark, folder).table("book_holdings"))


def swap_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the book's swap positions per prime broker, with opening price and mark-to-market."""
    return book.aggregate_swap_positions(Inputs(spark, folder).table("book_holdings"))


def cumulative_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each fund's concentration curve: the cumulative share of physical value, largest holdings first."""
    portfolio_keys = ["fund", "holding_date"]
    values_df = aggregate_by(
        physical_market_value(spark, folder),
        [*portfolio_keys, "ticker"],
        value_usd="sum(value_usd)",
    )
    return ordering.cumulative_share(
        values_df.filter("value_usd IS NOT NULL"), portfolio_keys, "value_usd", "ticker"
    )


def admin_valuations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the administrator's valuation lines mapped to book tickers."""
    return MonthEndPlan(Inputs(spark, folder)).valuations


def nav_swap_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the swap position table from each prime broker's sheet in the NAV packs."""
    return administrator.nav_swap_lines(
        MonthEndPlan(Inputs(spark, folder)).sheets("nav_pack")
    )


def admin_dividend_accruals(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the administrator's dividend accruals, with tickers and prime brokers."""
    plan = MonthEndPlan(Inputs(spark, folder))
    return administrator.extract_admin_dividend_accruals(
        plan.sheets("nav_pack"), plan.offers, plan.accounts
    )


def reconcile_swap_valuation(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the month-end reconciliation of unrealised swap P&L."""
    return jobs.reconcile_swap_valuation(
        Inputs(spark, folder), new_scratch_folder(spark, "month_end")
    )


def reconcile_physical_valuation(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the month-end reconciliation of physical market values."""
    return jobs.reconcile_physical_valuation(
        Inputs(spark, folder), new_scratch_folder(spark, "month_end")
    )


def reconcile_nav_swaps(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the three-way reconciliation of swap positions with the NAV pack."""
    return jobs.reconcile_nav_swaps(
        Inputs(spark, folder), new_scratch_folder(spark, "month_end")
    )


def reconcile_nav_accruals(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the reconciliation of accruals and physical positions with the administrator."""
    return jobs.reconcile_nav_accruals(
        Inputs(spark, folder), new_scratch_folder(spark, "month_end")
    )
