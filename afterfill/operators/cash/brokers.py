"""Normalise broker cash activity (unwinds, dividends and reset interest) from five layouts to a common schema.

``rows`` are report rows with decimal amounts, tagged with ``is_own``. Each rule is keyed by report kind, so all
brokers are handled in one pass.
"""

from pyspark.sql import DataFrame

from afterfill.functions.amounts import to_money
from afterfill.functions.dates import (
    add_weekdays,
    is_month_end,
    is_weekday,
    previous_month_label,
)
from afterfill.functions.sql import case_by_key, first_matching_label, is_in
from afterfill.operators.cash.lookback import RUN_KEY, filter_to_lookback_window
from afterfill.operators.relational.frames import (
    filter_accepted,
    with_columns,
    flag_rejects,
    project,
    aggregate_by,
)
from afterfill.operators.relational.lookups import look_up
from afterfill.operators.securities.lines import attach_tickers
from afterfill.sources.archive import FOLDER_KEY

_NEXT_WEEKDAY = add_weekdays("report_date", 1)

UNWIND_FILTERS = {
    "gs_activity": "flag = 'Close'",
    "boaml_settle": "code = 'REQY'",
    # The misspelling matches the value in UBS's reports.
    "ubs_settle": "is_own AND cancel IS DISTINCT FROM 'Cncelled'",
    "jpm_settle": "level = 'Trade' AND event = 'Unwind'",
    "ms_settle": "is_own AND event = 'Unwind'",
}
DIVIDEND_FILTERS = {
    "gs_cash": "contains(event, 'DIVIDEND') AND currency = 'U S DOLLAR' AND settle_date = report_date",
    "boaml_settle": f"code = 'RDV' AND settle_date = {add_weekdays('report_date', 2)}",
    "ubs_cash": "is_own AND event = 'Dividend' AND code = 'Posting' AND cancel IS NULL",
    "jpm_settle": "level = 'Trade' AND event = 'Dividend' AND status = 'SETTLED'",
    "ms_settle": f"is_own AND event = 'Dividend' AND {is_weekday('settle_date')}",
}
RESET_FILTERS = {
    "gs_activity": f"event = 'Financing Payment' AND settle_date = report_date AND {is_weekday('report_date')}",
    "boaml_settle": "event = 'Reset' AND code = 'RFIN'",
    "jpm_settle": "level = 'Trade' AND event = 'Reset' AND status = 'UNSETTLED'",
    "ms_settle": "is_own AND event = 'Reset'",
}
UNWIND_KINDS = (*UNWIND_FILTERS, "ubs_activity")

# These reports identify a security by RIC or by a SEDOL embedded in free text; the others use the book's ticker.
_RIC_KINDS = ("gs_activity", "ubs_settle")
_SEDOL_IN_COMMENT = {
    "gs_cash": "IF(length(comment) >= 7, substring(comment, -7, 6), NULL)",
    "ubs_cash": "nullif(regexp_extract(comment, 'SEDOL ([A-Z0-9]{6})', 1), '')",
}


def unwind_lines(rows: DataFrame) -> DataFrame:
    """Extract the unwind lines from ``rows``, setting ``reject_reason`` where a date is missing or unparseable.

    UBS's settlement report has no trade date, so it is taken from the activity report in the same folder.
    """
    lines = rows.filter(
        f"kind = 'ubs_activity' OR {case_by_key('kind', UNWIND_FILTERS, 'false')}"
    )
    # A window, unlike a self-join, reads and parses the reports once. Each partition is bounded by one folder's files.
    activity_date = "min_by(trade_date, IF(kind = 'ubs_activity' AND ref IS NOT NULL, line_no, NULL))"
    trade_date = f"coalesce(trade_date, {activity_date} OVER (PARTITION BY {', '.join(FOLDER_KEY)}, ref))"
    unwinds = with_columns(lines, trade_date=trade_date).filter(
        "kind <> 'ubs_activity'"
    )
    reject_rules = {
        "no readable settle date": "settle_date IS NULL",
        "no readable trade date": "trade_date IS NULL",
    }
    return flag_rejects(unwinds, first_matching_label(reject_rules))


def broker_unwinds(
    lines: DataFrame, book_unwinds: DataFrame, ticker_lookup: DataFrame
) -> DataFrame:
    """Return the valid ``unwind_lines`` in their settle date's lookback window, with the book's ticker if known."""
    uses_ric = is_in("kind", _RIC_KINDS)
    return project(
        attach_tickers(
            filter_to_lookback_window(filter_accepted(lines), book_unwinds),
            ticker_lookup,
            "ric",
            ("RIC", "OVERRIDE"),
        ),
        "file_path AS src_file",
        "line_no",
        "fund",
        "broker AS prime",
        "report_date",
        "trade_date",
        "settle_date",
        security_id=f"IF({uses_ric}, ric, bb_code)",
        name="name",
        ticker=f"IF({uses_ric}, coalesce(by_ric, by_override), bb_code)",
        amount="amount",
        financing="financing",
    )


def broker_dividends(
    rows: DataFrame, ms_files: DataFrame, ticker_lookup: DataFrame
) -> DataFrame:
    """Return settled dividends with the ``run_date`` that reconciles them and the book's settle date (``book_date``).

    An MS dividend is included only if it is in the file that ``select_ms_settlement_files`` selected for the run.
    """
    has_valid_dates = f"settle_date IS NOT NULL AND {is_weekday('report_date')}"
    run_dates = {
        "boaml_settle": "settle_date",
        "ms_settle": add_weekdays("settle_date", 1),
    }
    lines = with_columns(
        rows.filter(
            f"{has_valid_dates} AND {case_by_key('kind', DIVIDEND_FILTERS, 'false')}"
        ),
        run_date=case_by_key("kind", run_dates, _NEXT_WEEKDAY),
        security_id=case_by_key("kind", _SEDOL_IN_COMMENT, "bb_code"),
    )
    lines = look_up(
        lines,
        project(ms_files, "file_path", "run_date", chosen="true"),
        "file_path",
        "run_date",
    )
    return project(
        attach_tickers(
            lines.filter("kind <> 'ms_settle' OR chosen"),
            ticker_lookup,
            "security_id",
            ("SEDOL",),
        ),
        "file_path AS src_file",
        "line_no",
        "run_date",
        "fund",
        "broker AS prime",
        "settle_date",
        book_date="IF(kind = 'ms_settle', value_date, settle_date)",
        security_id="security_id",
        ticker=f"IF({is_in('kind', _SEDOL_IN_COMMENT)}, by_sedol, bb_code)",
        amount="IF(kind = 'jpm_settle', net, amount)",
    )


def reset_financing(
    rows: DataFrame, book_unwinds: DataFrame, last_weekday: bool = False
) -> DataFrame:
    """Sum the swap interest charged for the previous month, per run.

    GS charges on the month's last calendar day, so a month that ends on a weekend has no GS charge unless
    ``last_weekday`` is set.
    """
    on_reset_day = (
        f"kind <> 'gs_activity' OR {is_month_end('report_date', last_weekday)}"
    )
    charges = rows.filter(case_by_key("kind", RESET_FILTERS, "false")).filter(
        on_reset_day
    )
    dated_charges = with_columns(
        charges,
        settle_date=f"IF(kind IN ('gs_activity', 'jpm_settle'), {_NEXT_WEEKDAY}, settle_date)",
    )
    amounts = project(
        filter_to_lookback_window(dated_charges, book_unwinds),
        "fund",
        prime="broker",
        run_date="settle_date",
        amount=case_by_key(
            "kind", {"jpm_settle": "net", "ms_settle": "financing"}, "amount"
        ),
    )
    totals = aggregate_by(
        amounts,
        RUN_KEY,
        month_label=previous_month_label("run_date"),
        amount=to_money("sum(amount)"),
    )
    return totals.filter("amount <> 0")
