"""Queries over book and broker cash, including reconciliations."""

from pyspark.sql import DataFrame, SparkSession

from afterfill.functions.amounts import to_money
from afterfill.jobs import cash as jobs
from afterfill.jobs.register import update_break_register
from afterfill.operators import reference
from afterfill.operators.cash import book, breaks
from afterfill.operators.cash.brokers import (
    DIVIDEND_FILTERS,
    RESET_FILTERS,
    UNWIND_KINDS,
)
from afterfill.operators.cash.lookback import LOOKBACK_KINDS, RUN_KEY, lookback_dates
from afterfill.operators.relational.frames import (
    filter_accepted,
    full_outer_join,
    project,
    aggregate_by,
)
from afterfill.operators.relational.lookups import look_up, semi_join
from afterfill.plans.cash import CashPlan
from afterfill.scope import FULL_SCOPE, Scope
from afterfill.sources.archive import get_latest_reports, scan_archive
from afterfill.sources.inputs import LEDGER_KEYS, Inputs
from afterfill.streaming.cash_breaks import CashBreaksJob
from afterfill.workspace import new_scratch_folder


def _build_unwind_plan(spark: SparkSession, folder: str) -> CashPlan:
    return CashPlan(Inputs(spark, folder), kinds=UNWIND_KINDS)


def scan_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cash tickets for the archive's funds that settle within the archive's date range."""
    inputs = Inputs(spark, folder)
    archive_df = scan_archive(inputs.table("report_files"))
    start_date, end_date = archive_df.selectExpr(
        "min(report_date)", "max(report_date)"
    ).first()
    return semi_join(
        inputs.scan_ledger("cash_tickets", Scope(start=start_date, end=end_date)),
        archive_df,
        ["fund"],
    )


def book_cash_events(
    spark: SparkSession, folder: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return the book's swap unwinds and USD dividends. See ``rejected_cash_lines`` for those with no ticker or date."""
    return filter_accepted(CashPlan(Inputs(spark, folder), scope).checked_events).drop(
        "cash", "financing"
    )


def attach_fx(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each cash ticket to USD using the latest FX fixing on or before its trade date."""
    inputs = Inputs(spark, folder)
    tickets_df = reference.attach_fx(
        inputs.table("cash_tickets"), inputs.table("ref_data")
    )
    return project(
        tickets_df,
        "cash_id",
        "currency",
        "rate_date",
        "fx",
        cash_usd="try_divide(cash_local, fx)",
    )


def business_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Generate each fund's weekdays from its first trade date to its last settlement date."""
    tickets_df = Inputs(spark, folder).table("cash_tickets")
    date_ranges_df = aggregate_by(
        tickets_df, ["fund"], first_day="min(trade_date)", last_day="max(date_settle)"
    )
    return book.business_calendar(date_ranges_df, "first_day", "last_day")


def unsettled_accruals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute USD payables and receivables from closed but unsettled trades as of each holding date."""
    inputs = Inputs(spark, folder)
    dates_df = inputs.table("book_holdings").selectExpr("holding_date AS as_of")
    accruals_df = book.unsettled_accruals(inputs.table("cash_tickets"), dates_df)
    return accruals_df.select("fund", "as_of", "prime", "amount", "ticket_count")


def daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the book's lots, cash events and manual tickets per fund and day."""
    inputs = Inputs(spark, folder)
    keys = ["fund", "activity_date"]

    def aggregate_daily(table_name: str, **aggregations: str) -> DataFrame:
        column_mapping = {
            LEDGER_KEYS[table_name]["fund"]: "fund",
            LEDGER_KEYS[table_name]["day"]: "activity_date",
        }
        activity_df = (
            inputs.table(table_name)
            .withColumnsRenamed(column_mapping)
            .filter("fund IS NOT NULL AND activity_date IS NOT NULL")
        )
        return aggregate_by(activity_df, keys, **aggregations)

    usd_cash_expr = to_money(
        "coalesce(sum(cash_local) FILTER (WHERE currency = 'USD'), 0)"
    )
    daily_dfs = (
        aggregate_daily("book_holdings", lot_count="count(*)"),
        aggregate_daily("cash_tickets", cash_count="count(*)", usd_cash=usd_cash_expr),
        aggregate_daily("manual_tickets", ticket_count="count(*)"),
    )
    return full_outer_join(daily_dfs, keys)


def lookback_reports(spark: SparkSession, folder: str) -> DataFrame:
    """List the lookback reports for each day's unwind reconciliation. A null path indicates a missing report."""
    plan = CashPlan(Inputs(spark, folder))
    files_df = get_latest_reports(plan.archive, LOOKBACK_KINDS.values())
    joined_df = look_up(
        lookback_dates(plan.book_unwinds),
        files_df,
        "fund",
        "report_date",
        "kind",
        broker="prime",
    )
    return joined_df.select(*RUN_KEY, "report_date", "file_path", "in_window")


def broker_unwinds(spark: SparkSession, folder: str) -> DataFrame:
    """Return five brokers' unwind cash flows in a common schema. See ``rejected_cash_lines`` for invalid dates."""
    return _build_unwind_plan(spark, folder).broker_unwinds.drop("financing")


def rejected_cash_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return book events and broker unwind lines that cannot be reconciled because they lack a ticker or date."""
    return _build_unwind_plan(spark, folder).rejects


def broker_dividends(spark: SparkSession, folder: str) -> DataFrame:
    """Return five brokers' settled dividends in a common schema."""
    return CashPlan(
        Inputs(spark, folder), kinds=tuple(DIVIDEND_FILTERS)
    ).broker_dividends


def reset_financing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly swap interest that each broker charges at the reset."""
    return CashPlan(Inputs(spark, folder), kinds=tuple(RESET_FILTERS)).interest


def reconcile_unwinds(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile swap unwinds between the book and the brokers. See ``unmapped_securities`` for excluded lines."""
    return _build_unwind_plan(spark, folder).unwind_breaks


def reconcile_dividends(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile settled dividends between the book and the brokers. See ``unmapped_securities`` for excluded lines."""
    return (
        CashPlan(Inputs(spark, folder), kinds=tuple(DIVIDEND_FILTERS))
        .sharing("broker_dividends")
        .dividend_breaks
    )


def break_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum each day's unwind differences within tolerance, over tolerance and overall."""
    return breaks.break_totals(reconcile_unwinds(spark, folder))


def rank_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Rank open unwind breaks per fund, prime broker and day, largest first."""
    return breaks.rank_breaks(
        reconcile_unwinds(spark, folder).filter("status <> 'MATCH'")
    )


def break_size_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute percentiles of unwind difference size per prime broker, for calibrating the tolerance."""
    return breaks.break_size_percentiles(reconcile_unwinds(spark, folder))


def cash_break_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily cash reconciliation for every fund, prime broker and day, and return its reports."""
    return jobs.reconcile_cash(Inputs(spark, folder), new_scratch_folder(spark, "cash"))


def cash_break_register(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill and return the unwind break register, with each break's open date, cleared date and age."""
    return update_break_register(
        Inputs(spark, folder), new_scratch_folder(spark, "register")
    )


def cash_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Load and return cash balances by broker and currency."""
    return jobs.load_cash_balances(
        Inputs(spark, folder), new_scratch_folder(spark, "cash_balances")
    )


def broker_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Load and return cash and margin from GS's margin statements."""
    return jobs.load_margin(Inputs(spark, folder), new_scratch_folder(spark, "margin"))


def stream_cash_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all available reports from the archive and return the unwind breaks that remain open."""
    return CashBreaksJob(
        Inputs(spark, folder), new_scratch_folder(spark, "open_breaks")
    ).catch_up()
