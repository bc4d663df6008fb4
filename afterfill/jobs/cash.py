"""Daily cash jobs: the break report, balances and margin."""

from decimal import Decimal

from pyspark.sql import DataFrame

from afterfill.functions.amounts import MONEY_TYPE
from afterfill.functions.sql import array_literal
from afterfill.operators.cash import balances
from afterfill.operators.cash.lookback import RUN_KEY, get_expected_runs
from afterfill.operators.reference import flag_own_accounts
from afterfill.operators.relational.compare import TOLERANCE
from afterfill.operators.relational.frames import (
    filter_accepted,
    project,
    rejected,
    union_by_name,
)
from afterfill.plans.cash import CashPlan
from afterfill.scope import FULL_SCOPE, Scope
from afterfill.sinks.files import publish_files
from afterfill.sinks.formats import FileFormat
from afterfill.sinks.logs import run_log
from afterfill.sinks.tables import Table
from afterfill.sources.archive import FOLDER_KEY, get_active_files, scan_archive
from afterfill.sources.inputs import Inputs
from afterfill.sources.reports import filter_data_rows, get_file_errors, read_reports
from afterfill.sources.workbooks import read_workbook_sheets
from afterfill.workspace import materialize

_SECTIONS = ("UNWIND", "TOTAL", "INTEREST", "DIVIDEND", "NOTICE")


def _run_file_format(
    name: str,
    date_col: str,
    order_by: tuple[str, ...],
    columns: str,
    **derived_columns: str,
) -> FileFormat:
    path = "cash/{fund}/{day}/{prime}_" + name + ".csv"
    return FileFormat(
        name,
        path,
        date_col,
        order_by,
        fields={column: column for column in columns.split()} | derived_columns,
    )


BREAKS_FILE = _run_file_format(
    "breaks",
    "run_date",
    (f"array_position({array_literal(_SECTIONS)}, section)", "row_no"),
    "section label trade_date settle_date ticker broker_amount book_amount diff",
)
BALANCE_CHECK_FILE = _run_file_format(
    "breaks_for_balance",
    "run_date",
    ("row_no",),
    "trade_date settle_date ticker broker_amount book_amount diff label",
)
BOOK_DETAIL_FILE = _run_file_format(
    "book_detail",
    "settle_date",
    ("cash_id",),
    "cash_id ticker trade_date settle_date cash financing amount",
    payable="-amount",
)
BROKER_DETAIL_FILE = _run_file_format(
    "broker_detail",
    "settle_date",
    ("unix_date(report_date)", "line_no"),
    "src_file line_no security_id name ticker trade_date settle_date amount financing",
    total="amount + coalesce(financing, 0)",
)


def reconcile_cash(
    inputs: Inputs,
    output: str,
    scope: Scope = FULL_SCOPE,
    tolerance: Decimal = TOLERANCE,
    last_weekday: bool = False,
) -> DataFrame:
    """Reconcile unwinds and dividends for the run dates in ``scope``, and return the break report.

    For each fund, prime and run date, writes the report with missing broker file notices at the end, the
    supporting book and broker detail files, and a copy of the unwind breaks for the balance check. A run
    that received no files still produces a report containing only notices.
    """
    plan = CashPlan(inputs, scope, tolerance=tolerance, last_weekday=last_weekday)
    report = plan.sharing(
        "report_lines", "broker_unwinds", "broker_dividends", "unwind_breaks", "report"
    ).report
    notices = project(
        plan.notices,
        *RUN_KEY,
        section="'NOTICE'",
        row_no="unix_date(report_date)",
        label="concat(kind, ' of ', report_date, ': ', notice)",
    )
    files = (
        (BREAKS_FILE, union_by_name([report, notices])),
        (BALANCE_CHECK_FILE, report.filter("section = 'UNWIND'")),
        (BOOK_DETAIL_FILE, plan.book_unwinds),
        (BROKER_DETAIL_FILE, plan.broker_unwinds),
    )
    log_dfs = {
        "unmapped_securities": plan.unmapped,
        "rejected_lines": plan.rejects,
        "unreadable_files": get_file_errors(plan.report_lines),
    }
    with run_log(output, "cash", **log_dfs):
        records = materialize(
            union_by_name(file_format.render(df) for file_format, df in files)
        )
        publish_files(records, [file_format for file_format, _ in files], output, scope)
    return report


def load_cash_balances(
    inputs: Inputs, output: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Store and return cash balances by broker and currency, logging missing reports and unknown currencies."""
    archive = scan_archive(inputs.table("report_files"), scope)
    lines = materialize(
        read_reports(archive, balances.BALANCE_KINDS.values(), MONEY_TYPE)
    )
    files = lines.filter("line_no IS NULL").select(*FOLDER_KEY)
    table = Table(
        inputs.spark, f"{output}/tables/cash_balances", "report_date", sort_by=("fund",)
    )
    expected_runs = get_expected_runs(
        inputs.table("fund_accounts"), scope, balances.BALANCE_KINDS
    )
    log_dfs = {
        "missing_reports": balances.missing_balance_reports(
            archive, files, expected_runs
        ),
        "unknown_currencies": balances.unknown_gs_currencies(filter_data_rows(lines)),
        "unreadable_files": get_file_errors(lines),
    }
    with run_log(output, "cash_balances", **log_dfs):
        data_rows = flag_own_accounts(
            filter_data_rows(lines), inputs.table("fund_accounts")
        )
        table.replace(
            balances.cash_balances(data_rows, files), ["fund", "broker"], covering=files
        )
    return scope.restrict(table.read(), fund="fund", broker="broker", day="report_date")


def load_margin(inputs: Inputs, output: str, scope: Scope = FULL_SCOPE) -> DataFrame:
    """Load the margin statements in ``scope`` into the margin table, and return the table."""
    sheets = read_workbook_sheets(
        get_active_files(
            scan_archive(inputs.table("report_files"), scope), ["gs_margin"]
        )
    )
    statements = materialize(balances.broker_margin(sheets))
    table = Table(
        inputs.spark, f"{output}/tables/margin", "report_date", sort_by=("fund",)
    )
    with run_log(
        output,
        "margin",
        rejected_statements=rejected(statements).select("file_path", "reject_reason"),
    ):
        table.replace(filter_accepted(statements).drop("file_path"), ["fund"])
    return table.read()
