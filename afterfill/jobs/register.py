"""Incremental daily updates to the register of unwind breaks."""

from decimal import Decimal

from pyspark.sql import DataFrame

from afterfill.functions.sql import literal
from afterfill.operators.cash.brokers import UNWIND_KINDS
from afterfill.operators.cash.register import ITEM_KEY, with_age_days, track_breaks
from afterfill.operators.relational.asof import collect_distinct_dates
from afterfill.operators.relational.compare import TOLERANCE
from afterfill.operators.relational.frames import union_by_name
from afterfill.plans.cash import CashPlan
from afterfill.scope import FULL_SCOPE, Scope
from afterfill.sinks.files import write_files
from afterfill.sinks.formats import FileFormat
from afterfill.sinks.tables import Table
from afterfill.sources.inputs import Inputs
from afterfill.workspace import materialize

_SCOPE_COLUMNS = {"fund": "fund", "broker": "prime", "day": "settle_date"}
_DISPLAY_COLUMNS = (
    "opened_on",
    "age_days",
    "prime",
    "ticker",
    "trade_date",
    "opening_diff",
    "last_diff",
)


def update_break_register(
    inputs: Inputs,
    output: str,
    scope: Scope = FULL_SCOPE,
    tolerance: Decimal = TOLERANCE,
) -> DataFrame:
    """Merge the unwind reconciliation for the dates in ``scope`` into the break register, and return the register.

    Differences for these dates overwrite those of earlier runs, so reruns, out-of-order runs and a single backfill all
    produce the same register. Differences and breaks are partitioned by trade date, and only the affected partitions
    are read and rewritten. Writes one file per fund of its open breaks as of the latest processed date, oldest first.
    """
    date_index_table = Table(
        inputs.spark, f"{output}/tables/unwind_days", "settle_date"
    )
    diffs_table = Table(
        inputs.spark, f"{output}/tables/unwind_differences", "trade_date"
    )
    register_table = Table(
        inputs.spark,
        f"{output}/tables/break_register",
        "trade_date",
        sort_by=("cleared_on", "fund"),
    )
    new_diffs = materialize(
        CashPlan(inputs, scope, UNWIND_KINDS, tolerance).unwind_breaks.select(
            *ITEM_KEY, "settle_date", "diff"
        )
    )

    # Write the date index first and never delete from it, so a rerun covers every trade date a failed run may have changed.
    existing_index_dfs = (
        [date_index_table.read(scope.among(date_index_table.dates))]
        if date_index_table.exists
        else []
    )
    date_index_table.replace_dates(
        union_by_name(
            [new_diffs.select("settle_date", "trade_date"), *existing_index_dfs]
        ).distinct()
    )
    affected_dates = collect_distinct_dates(
        date_index_table.read(scope.among(date_index_table.dates)), "trade_date"
    )

    diff_dfs = [new_diffs.filter("diff <> 0")]
    if diffs_table.exists:
        diff_dfs.append(
            diffs_table.read(affected_dates).filter(
                f"NOT ({scope.covers(**_SCOPE_COLUMNS)})"
            )
        )
    diffs_table.replace_dates(union_by_name(diff_dfs), affected_dates)
    register_table.replace_dates(
        track_breaks(diffs_table.read(affected_dates), tolerance), affected_dates
    )

    run_date = max(filter(None, [scope.end, *date_index_table.dates]), default=None)
    breaks = with_age_days(register_table.read(), run_date)
    open_breaks_format = FileFormat(
        "open_breaks",
        path="cash/{fund}/{day}/break_register.csv",
        day=literal(run_date),
        order=("unix_date(opened_on)",),
        fields={column: column for column in _DISPLAY_COLUMNS},
    )
    write_files(
        breaks.filter("cleared_on IS NULL"),
        open_breaks_format,
        output,
        Scope(start=run_date, end=run_date),
    )
    return breaks
