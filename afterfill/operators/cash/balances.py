"""Cash and margin balances held at the brokers."""

from pyspark.sql import DataFrame

from afterfill.functions.amounts import MONEY_TYPE, to_money, parse_amount
from afterfill.functions.sql import (
    array_literal,
    first_matching_label,
    literal,
    is_in,
    map_codes,
)
from afterfill.operators.relational.frames import (
    with_columns,
    project,
    union_by_name,
    aggregate_by,
)
from afterfill.operators.relational.lookups import anti_join
from afterfill.sources.archive import FOLDER_KEY

# The report kind that contains each broker's balances.
BALANCE_KINDS = {"GS": "gs_cash", "BOAML": "boaml_physical", "UBS": "ubs_balance"}
# These currencies always appear in the output, defaulting to 0 if not reported.
LISTED_CURRENCIES = ("USD", "HKD", "SGD", "IDR", "THB", "NOK")
# GS reports currency names rather than ISO codes.
GS_CURRENCIES = {
    "U S DOLLAR": "USD",
    "SINGAPORE DOLLAR": "SGD",
    "HONG KONG DOLLAR": "HKD",
}
# Column headers in the margin statement.
MARGIN_LABELS = {
    "cash": "BALANCE AVAILABLE AFTER INTRA TRANSFER",
    "margin": "END OF DAY BALANCE (AFTER DEDUCTIONS OF MARGIN UTILISED)",
}

_IS_GS = "kind = 'gs_cash'"


def cash_balances(report_rows: DataFrame, files: DataFrame) -> DataFrame:
    """Return the balance per folder and currency. ``report_rows`` needs ``is_own``; ``files`` lists the reports in use.

    For GS, the balance is the first line for the currency: settle-date cash for USD, trade-date cash otherwise. For
    the other brokers, the lines are summed.
    """
    gs_sheet = (
        "IF(currency = 'U S DOLLAR', 'Settle Date Summary', 'Trade Date Summary')"
    )
    is_included = (
        f"IF({_IS_GS}, sheet_name = {gs_sheet}, is_own OR kind = 'boaml_physical')"
    )
    reported_balances = project(
        report_rows.filter(is_included),
        *FOLDER_KEY,
        currency=f"IF({_IS_GS}, {map_codes('currency', GS_CURRENCIES)}, currency)",
        balance="coalesce(balance, 0)",
        gs_line=f"IF({_IS_GS}, line_no, NULL)",
    )
    default_currencies = project(
        files, *FOLDER_KEY, currency=f"explode({array_literal(LISTED_CURRENCIES)})"
    )
    return aggregate_by(
        union_by_name(
            [reported_balances.filter("currency IS NOT NULL"), default_currencies]
        ),
        [*FOLDER_KEY, "currency"],
        balance=to_money("coalesce(min_by(balance, gs_line), sum(balance), 0)"),
    )


def unknown_gs_currencies(report_rows: DataFrame) -> DataFrame:
    """Return the GS balance lines that are excluded because their currency name has no mapping."""
    unmapped = report_rows.filter(
        f"layout = 'gs_cash_summary' AND NOT {is_in('currency', GS_CURRENCIES)}"
    )
    return unmapped.select("file_path", "sheet_name", "line_no", "currency", "balance")


def missing_balance_reports(
    archive: DataFrame, files: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return the balance reports missing for the requested ``runs`` or for any day on which a fund has other reports."""
    brokers_expr = (
        f"collect_set(broker) FILTER (WHERE {is_in('broker', BALANCE_KINDS)})"
    )
    fund_days = (
        archive.select("fund", "report_date")
        .distinct()
        .join(aggregate_by(archive, ["fund"], brokers=brokers_expr), "fund")
    )
    expected_from_archive = project(
        fund_days, "fund", "report_date", broker="explode(brokers)"
    )
    expected = union_by_name(
        [
            expected_from_archive,
            project(runs, "fund", report_date="run_date", broker="prime"),
        ]
    ).distinct()
    return with_columns(
        anti_join(expected, files, FOLDER_KEY),
        kind=map_codes("broker", BALANCE_KINDS),
        notice="'missing'",
    )


def broker_margin(sheets: DataFrame) -> DataFrame:
    """Extract cash and margin from the TOTAL line of each statement's last non-empty sheet.

    ``sheets`` is the output of ``read_workbook_sheets``. A statement with neither value gets a ``reject_reason``.
    """
    total_row = "get(filter(records, line -> get(line, 0) = 'TOTAL'), 0)"
    amount_exprs = {}
    for name, label in MARGIN_LABELS.items():
        header_row = (
            f"get(filter(records, line -> array_contains(line, {literal(label)})), 0)"
        )
        amount_exprs[name] = (
            f"get(total, CAST(array_position({header_row}, {literal(label)}) AS int) - 1)"
        )
    non_empty_sheet_no = "IF(array_max(flatten(records)) IS NULL, NULL, sheet_no)"
    statements = aggregate_by(
        with_columns(
            with_columns(sheets, total=total_row, used_sheet=non_empty_sheet_no),
            **amount_exprs,
        ),
        ["file_path", "fund", "report_date"],
        **{
            name: parse_amount(f"max_by({name}, used_sheet)", MONEY_TYPE)
            for name in amount_exprs
        },
        problem="max(problem)",
    )
    missing_amounts_reason = first_matching_label(
        {"no cash or margin on a TOTAL line": "cash IS NULL AND margin IS NULL"}
    )
    return project(
        statements,
        "file_path",
        "fund",
        "report_date",
        broker="'GS'",
        currency="'INR'",
        cash="cash",
        margin="margin",
        reject_reason=f"coalesce(problem, {missing_amounts_reason})",
    )
