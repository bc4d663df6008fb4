"""Parse the administrator's month-end workbooks and resolve their identifiers to the book's tickers.

``sheets`` come from ``read_workbook_sheets``, one row per sheet. Table boundaries are computed within that row,
before its records are exploded, so extracting a table needs no shuffle.
"""

from pyspark.sql import DataFrame

from afterfill.functions.amounts import MONEY_TYPE, parse_amount
from afterfill.functions.identifiers import admin_id_to_ric
from afterfill.functions.sql import literal, is_in, map_codes
from afterfill.operators.relational.frames import with_columns, project, aggregate_by
from afterfill.operators.relational.lookups import look_up
from afterfill.operators.securities.lines import attach_tickers
from afterfill.sources.delimited import cell_by_name
from afterfill.sources.layouts import LAYOUTS, Layout
from afterfill.sources.layouts.month_end import ACCRUAL_SHEETS

# The NAV pack has one sheet of swap positions per prime broker, named with this prefix.
SWAP_SHEET_PREFIX = "EQD_"
# The administrator's asset types for swaps and for listed shares.
SWAP_PRODUCT, PHYSICAL_PRODUCT = "CFD", "EQYLST"


def admin_valuations(rows: DataFrame, ticker_candidates: DataFrame) -> DataFrame:
    """Resolve valuation lines to tickers: swaps by RIC, shares by ISIN or SEDOL. Manual overrides take precedence."""
    is_swap = f"product = {literal(SWAP_PRODUCT)}"
    share_id = "IF(length(security_id) = 7, left(security_id, 6), security_id)"
    normalised = with_columns(
        rows.filter(is_in("product", (SWAP_PRODUCT, PHYSICAL_PRODUCT))),
        security_id=f"IF({is_swap}, {admin_id_to_ric('security_id')}, {share_id})",
    )
    return attach_tickers(normalised, ticker_candidates, "security_id").selectExpr(
        "fund",
        "report_date AS valuation_date",
        "line_no",
        "product",
        "security_id",
        "name",
        f"coalesce(by_override, IF({is_swap}, by_ric, coalesce(by_isin, by_sedol))) AS ticker",
        "currency",
        "amount",
    )


def nav_swap_lines(sheets: DataFrame) -> DataFrame:
    """Extract the swap table embedded in each prime broker's sheet of the NAV pack.

    The table starts at the first identifier with exactly two dots and ends at the next blank cell in the first column.
    """
    swap_sheets = sheets.filter(
        f"kind = 'nav_pack' AND startswith(sheet_name, '{SWAP_SHEET_PREFIX}')"
    )
    start_row = "nullif(array_position(transform(records, line -> regexp_count(get(line, 0), '[.]') = 2), true), 0)"
    return project(
        extract_sheet_table(
            swap_sheets, LAYOUTS["nav_swaps"], start_row, stops="get(line, 0) IS NULL"
        ),
        "fund",
        "report_date AS valuation_date",
        f"substring(sheet_name, {len(SWAP_SHEET_PREFIX) + 1}) AS prime",
        "row_no",
        "security_id",
        "name",
        quantity=parse_amount("quantity", MONEY_TYPE),
        mtm=parse_amount("mtm", MONEY_TYPE),
        close_price=parse_amount("close_price"),
        adjustment=parse_amount("adjustment", MONEY_TYPE),
    )


def resolve_nav_swaps(lines: DataFrame, ticker_candidates: DataFrame) -> DataFrame:
    """Normalise the identifiers from ``nav_swap_lines`` and add the resolved ``ticker``."""
    with_tickers = attach_tickers(
        with_columns(lines, security_id=admin_id_to_ric("security_id")),
        ticker_candidates,
        "security_id",
        ("OVERRIDE", "RIC"),
    )
    return project(with_tickers, *lines.columns, ticker="coalesce(by_override, by_ric)")


def extract_admin_dividend_accruals(
    sheets: DataFrame, ticker_candidates: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Extract the NAV pack's accrued dividends, with the ticker and the prime broker that holds the cash account."""
    lines = _extract_accrual_lines(
        sheets, LAYOUTS["nav_dividends"], ticker_candidates, accounts
    )
    passthrough_columns = (
        "fund",
        "valuation_date",
        "row_no",
        "security_id",
        "ticker",
        "account",
        "prime",
    )
    return project(
        lines, *passthrough_columns, amount=parse_amount("amount", MONEY_TYPE)
    )


def admin_accruals(
    sheets: DataFrame, ticker_candidates: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Extract the accrual pack's lines, labelled by ``component``.

    ``amount`` is in ``currency``, except for physical holdings, where it is a share count.
    """
    return project(
        _extract_accrual_lines(
            sheets, LAYOUTS["nav_accruals"], ticker_candidates, accounts
        ),
        *(
            "fund",
            "valuation_date",
            "security_id",
            "ticker",
            "account",
            "prime",
            "currency",
        ),
        component=map_codes("sheet_name", ACCRUAL_SHEETS),
        amount=parse_amount("coalesce(amount, quantity)", MONEY_TYPE),
    )


def _extract_accrual_lines(
    sheets: DataFrame, layout: Layout, ticker_candidates: DataFrame, accounts: DataFrame
) -> DataFrame:
    start_row = str(layout.header_line + 1)
    lines = extract_sheet_table(
        _filter_sheets_by_layout(sheets, layout),
        layout,
        start_row,
        stops="contains(get(line, 0), 'Overall')",
    )
    lines = with_columns(
        lines,
        security_id=admin_id_to_ric("security_id"),
        sedol=f"left({admin_id_to_ric('security_id')}, 6)",
    )
    lines = attach_tickers(
        attach_tickers(lines, ticker_candidates, "security_id", ("RIC", "ISIN")),
        ticker_candidates,
        "sedol",
        ("SEDOL",),
    )
    with_prime = look_up(
        lines,
        aggregate_by(accounts, ["fund", "account"], prime="min(broker)"),
        "fund",
        "account",
    )
    return with_columns(
        with_prime,
        valuation_date="report_date",
        ticker="coalesce(by_ric, by_isin, by_sedol)",
    )


def extract_book_adjustments(sheets: DataFrame) -> DataFrame:
    """Extract the book's swap cash adjustments (ticker, amount) from a headerless sheet, one workbook per prime broker."""
    lines = project(
        _filter_sheets_by_layout(sheets, LAYOUTS["book_adjust"]),
        "fund",
        "report_date",
        "broker",
        cells="explode(records)",
    )
    return project(
        lines,
        "fund",
        valuation_date="report_date",
        prime="broker",
        ticker="get(cells, 0)",
        adjustment=parse_amount("get(cells, 1)", MONEY_TYPE),
    ).filter("ticker IS NOT NULL AND adjustment IS NOT NULL")


def extract_sheet_table(
    sheets: DataFrame, layout: Layout, start_row: str, stops: str
) -> DataFrame:
    """Extract the non-blank rows of a table embedded in each sheet, with ``row_no`` and the layout's fields as strings.

    ``start_row`` is a SQL expression for the 1-based number of the first data row; the header is the row above it.
    The table ends before the first ``line`` that matches the SQL predicate ``stops``, or at the end of the sheet.
    """
    sheet_key = ("fund", "report_date", "sheet_name")
    with_bounds = with_columns(
        with_columns(sheets, first_row=f"CAST({start_row} AS int)"),
        header="get(records, first_row - 2)",
        stop_row=f"array_position(transform(records, (line, i) -> i + 1 >= first_row AND {stops}), true)",
    )
    slice_length = "IF(stop_row > 0, CAST(stop_row AS int) - first_row, size(records))"
    lines = with_bounds.selectExpr(
        *sheet_key,
        "header",
        "first_row",
        f"posexplode(slice(records, first_row, {slice_length})) AS (offset, cells)",
    )
    return project(
        lines.filter("array_max(cells) IS NOT NULL"),
        *sheet_key,
        row_no="first_row + offset",
        **{
            field: cell_by_name(literal(header))
            for header, field in layout.columns.items()
        },
    )


def _filter_sheets_by_layout(sheets: DataFrame, layout: Layout) -> DataFrame:
    return sheets.filter(
        f"kind = {literal(layout.kind)} AND {is_in('sheet_name', layout.sheets)}"
    )
