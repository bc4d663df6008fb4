"""Jobs that ingest the broker inbox and reconcile unwinds against the ingested data."""

from decimal import Decimal

from pyspark.sql import DataFrame

from afterfill.functions.amounts import MONEY_TYPE
from afterfill.operators.cash.brokers import UNWIND_KINDS
from afterfill.operators.relational.compare import TOLERANCE
from afterfill.plans.cash import CashPlan
from afterfill.scope import FULL_SCOPE, Scope
from afterfill.sinks.logs import run_log
from afterfill.sinks.tables import Table
from afterfill.sources.archive import scan_archive
from afterfill.sources.inbox import (
    classify_files,
    explode_inbox_cells,
    read_inbox_lines,
)
from afterfill.sources.inputs import Inputs
from afterfill.sources.reports import get_file_errors, cast_named_lines
from afterfill.workspace import materialize


def ingest_broker_reports(
    inputs: Inputs, output: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Classify inbox files by name, store the lines of the latest versions, and return their cells.

    Each fund, broker and date that has files in ``scope`` is fully overwritten. Malformed files and files that match
    no rule are logged. There is no fallback to an older version of a malformed file.
    """
    listing = scan_archive(inputs.table("broker_inbox"), scope)
    classified = classify_files(listing, inputs.table("inbox_rules"))
    lines = materialize(read_inbox_lines(classified))
    unrecognised = classified.filter("rule_id IS NULL").select("file_path")
    with run_log(
        output,
        "inbox",
        unrecognised_files=unrecognised,
        unreadable_files=get_file_errors(lines),
    ):
        _inbox_lines_table(inputs, output).replace(
            lines, ["fund", "broker"], covering=listing
        )
    return explode_inbox_cells(lines)


def reconcile_inbox_unwinds(
    inputs: Inputs,
    output: str,
    scope: Scope = FULL_SCOPE,
    tolerance: Decimal = TOLERANCE,
) -> DataFrame:
    """Reconcile the book's swap unwinds that settle in ``scope`` against the stored broker inbox lines."""
    plan = CashPlan(inputs, scope, tolerance=tolerance)
    table = _inbox_lines_table(inputs, output)
    stored_lines = table.read(
        [*plan.lookback.among(table.dates), *plan.earlier_trade_dates]
    )
    lines = cast_named_lines(
        scope.restrict(stored_lines, fund="fund", broker="broker"),
        UNWIND_KINDS,
        MONEY_TYPE,
    )
    return plan.given(report_lines=lines).unwind_breaks


def _inbox_lines_table(inputs: Inputs, output: str) -> Table:
    return Table(
        inputs.spark,
        f"{output}/tables/inbox_lines",
        "report_date",
        sort_by=("fund", "file_path"),
    )
