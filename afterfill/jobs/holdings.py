"""Jobs that load, reconcile and enrich broker holdings."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from afterfill.functions.dates import shift_weekdays
from afterfill.operators.holdings import consolidated, spread_model
from afterfill.operators.relational.frames import (
    with_columns,
    rejected,
    union_by_name,
    aggregate_by,
)
from afterfill.plans.holdings import SWAP_KINDS, HoldingsPlan, SpreadPlan
from afterfill.scope import FULL_SCOPE, Scope
from afterfill.sinks.logs import run_log, write_log
from afterfill.sinks.tables import Table
from afterfill.sources.inputs import Inputs
from afterfill.sources.reports import get_file_errors
from afterfill.workspace import materialize


def holdings_table(spark: SparkSession, output: str) -> Table:
    return Table(
        spark, f"{output}/tables/holdings", "report_date", sort_by=("fund", "h_ref")
    )


def load_holdings(inputs: Inputs, output: str, scope: Scope = FULL_SCOPE) -> DataFrame:
    """Load the position reports in ``scope`` into the holdings table, and return the table.

    Each fund and date that has positions is fully overwritten. Its rows get sequential IDs continuing from
    the fund's maximum ``h_ref``.
    """
    scope.forbid("brokers", because="a fund's day is loaded whole")
    plan = HoldingsPlan(inputs, scope).sharing("checked_positions")
    table = holdings_table(inputs.spark, output)
    holdings = materialize(consolidated.holdings_rows(plan.holdings))
    last_refs_table = Table(inputs.spark, f"{output}/tables/holdings_last_refs")
    used_refs = _get_last_used_refs(table, last_refs_table) if table.exists else None
    holdings_with_ids = consolidated.assign_row_ids(holdings, used_refs).select(
        *consolidated.HOLDINGS_COLUMNS
    )
    with run_log(output, "holdings", rejects=plan.rejects):
        table.replace(holdings_with_ids, ["fund"], covering=holdings)
    if used_refs is not None:
        loaded_refs = table.read(scope.among(table.dates)).select("fund", "h_ref")
        last_refs_table.overwrite(
            aggregate_by(
                union_by_name([used_refs, loaded_refs]),
                ["fund"],
                h_ref="max(h_ref)",
                as_of=str(table.version),
            )
        )
    return table.read()


def _get_last_used_refs(table: Table, last_refs_table: Table) -> DataFrame:
    """Return each fund's ``h_ref`` high-water mark, or all refs if none was saved for the current table version."""
    is_up_to_date = (
        last_refs_table.exists
        and not last_refs_table.read().filter(f"as_of = {table.version}").isEmpty()
    )
    return (last_refs_table if is_up_to_date else table).read().select("fund", "h_ref")


def reload_holdings(inputs: Inputs, output: str, scope: Scope) -> DataFrame:
    """Run the daily holdings load, using the end of ``scope`` as the run date.

    Also reloads the previous weekday to pick up late-arriving or re-sent reports.
    """
    if scope.end is None:
        raise ValueError("the daily load needs a run date")
    return load_holdings(
        inputs, output, replace(scope, start=shift_weekdays(scope.end, -1))
    )


def load_spread_history(
    inputs: Inputs, output: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Create the table of daily weighted spreads for MS and BOAML, or overwrite its rows in ``scope``."""
    plan = SpreadPlan(inputs, scope)
    table = Table(
        inputs.spark, f"{output}/tables/spread_history", "rate_date", sort_by=("fund",)
    )
    in_scope = scope.covers(fund="fund", broker="src")
    partition_dates = scope.among(table.dates)
    out_of_scope_dfs = (
        [table.read(partition_dates).filter(f"NOT ({in_scope})")]
        if table.exists
        else []
    )
    with run_log(
        output, "spread_history", unreadable_files=get_file_errors(plan.history_lines)
    ):
        table.replace_dates(
            union_by_name([plan.history, *out_of_scope_dfs]), partition_dates
        )
    return table.read()


def reconcile_positions(
    inputs: Inputs, output: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Reconcile broker positions against the book, logging rows from either side that fail validation."""
    plan = HoldingsPlan(inputs, scope)
    position_cols = ("fund", "report_date", "prime", "bb_code", "quantity")
    holdings = materialize(
        plan.resolved.filter(consolidated.IS_BROKER_SOURCE).select(
            *position_cols, "src", "z_sedol"
        )
    )
    book = consolidated.book_positions(
        inputs.scan_ledger("book_holdings", scope), holdings, plan.master
    )
    book = materialize(
        with_columns(book.select(*position_cols, "z_sedol"), src="'BOOK'")
    )
    rejected_rows = rejected(
        consolidated.validate_positions(union_by_name([holdings, book]))
    )
    write_log(
        output,
        "positions",
        unresolved_rows=rejected_rows.select("src", *position_cols, "reject_reason"),
    )
    return consolidated.reconcile_positions(holdings, book)


def estimate_missing_spreads(
    inputs: Inputs, output: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Estimate each swap's spread on the latest report date from earlier reports, and log the estimation errors."""
    swap_cols = ("src_file", "line_no", "z_sedol", "prime", "side", "ref_spread")
    plan = HoldingsPlan(inputs, scope, SWAP_KINDS).sharing("positions")
    holdings = materialize(
        plan.holdings.select(*swap_cols, "src", "on_swap", "report_date")
    )
    estimates = materialize(
        spread_model.estimate_spreads(*spread_model.split_train_test_by_date(holdings))
    )
    write_log(
        output,
        "spread_estimates",
        errors=spread_model.compute_estimation_errors(estimates),
    )
    return estimates.select(*swap_cols, "estimated_spread")
