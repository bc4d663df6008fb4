"""Reconcile book cash against broker cash and build the daily break report."""

from decimal import Decimal

from pyspark.sql import DataFrame

from afterfill.functions.amounts import to_money
from afterfill.functions.dates import add_weekdays
from afterfill.functions.sql import case_by_key, is_in
from afterfill.operators.cash.lookback import RUN_KEY
from afterfill.operators.relational.compare import (
    TOLERANCE,
    break_status,
    compare_sides,
    difference,
    side_money_sum,
)
from afterfill.operators.relational.frames import (
    with_columns,
    project,
    union_by_name,
    aggregate_by,
)
from afterfill.operators.relational.ordering import add_row_number

UNWIND_KEY = ("fund", "prime", "settle_date", "ticker", "trade_date")
DIVIDEND_KEY = (*RUN_KEY, "ticker", "settle_date")
REPORT_COLUMNS = (
    *RUN_KEY,
    "section",
    "row_no",
    "label",
    "ticker",
    "trade_date",
    "settle_date",
    "broker_amount",
    "book_amount",
    "diff",
)

# Lag in weekdays from a book dividend's settle date to its run date. For other primes, the reports give the run date.
DIVIDEND_RUN_LAGS = {"BOAML": 0, "GS": 1, "UBS": 1}


def reconcile_unwinds(
    book: DataFrame, broker: DataFrame, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Compare unwind cash per ticker and trade date. Broker rows without a ticker are excluded."""
    sides = {"book": book, "broker": broker.filter("ticker IS NOT NULL")}
    return _compare_cash(
        {name: df.select(*UNWIND_KEY, "amount") for name, df in sides.items()},
        UNWIND_KEY,
        tolerance,
    )


def reconcile_dividends(
    book: DataFrame, broker: DataFrame, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Compare settled dividends per run, ticker and settle date. ``broker`` is read twice."""
    run_date_exprs = {
        prime: add_weekdays("settle_date", lag)
        for prime, lag in DIVIDEND_RUN_LAGS.items()
    }
    reported_run_dates = project(
        broker.filter(f"NOT {is_in('prime', run_date_exprs)}"),
        "fund",
        "prime",
        "run_date",
        settle_date="book_date",
    ).distinct()
    book_with_run_date = with_columns(
        book.join(reported_run_dates, ["fund", "prime", "settle_date"], "left"),
        run_date=case_by_key("prime", run_date_exprs, "run_date"),
    )
    sides = {
        "book": book_with_run_date.filter("run_date IS NOT NULL").select(
            *DIVIDEND_KEY, "amount", "cash_id", "ex_date"
        ),
        "broker": broker.filter("ticker IS NOT NULL").select(*DIVIDEND_KEY, "amount"),
    }
    return _compare_cash(
        sides, DIVIDEND_KEY, tolerance, ex_date="min_by(ex_date, cash_id)"
    )


def break_totals(unwind_breaks: DataFrame) -> DataFrame:
    """Sum each day's differences within tolerance, over tolerance and overall, rounded half to even to cents."""
    conditions = {
        "within_total": "status = 'MATCH'",
        "over_total": "status = 'DIFF'",
        "overall_total": "true",
    }
    return aggregate_by(
        unwind_breaks,
        ["fund", "prime", "settle_date"],
        **{
            name: to_money(f"bround(sum(IF({condition}, diff, 0)), 2)")
            for name, condition in conditions.items()
        },
        break_count="count_if(status <> 'MATCH')",
    )


def break_size_percentiles(
    unwind_breaks: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Return per-prime size percentiles of non-zero two-sided differences, with rank error at most 1/``accuracy``."""
    nonzero_diffs = unwind_breaks.filter(
        "broker_amount IS NOT NULL AND book_amount IS NOT NULL AND diff <> 0"
    )
    diff_stats = aggregate_by(
        nonzero_diffs,
        ["prime"],
        diff_count="count(*)",
        max_diff="max(abs(diff))",
        marks=f"percentile_approx(abs(diff), array(0.5, 0.9, 0.99), {accuracy})",
    )
    return project(
        diff_stats,
        "prime",
        "diff_count",
        "max_diff",
        p50="marks[0]",
        p90="marks[1]",
        p99="marks[2]",
    )


def rank_breaks(unwind_breaks: DataFrame) -> DataFrame:
    """Add ``row_no``, ranking breaks by descending absolute difference within each fund, prime and settle date."""
    return add_row_number(
        unwind_breaks,
        ["fund", "prime", "settle_date"],
        "abs(diff) DESC, ticker, trade_date",
        "row_no",
    )


def build_break_report(
    unwind_breaks: DataFrame, interest: DataFrame, dividend_breaks: DataFrame
) -> DataFrame:
    """Build the four sections of each run's report: UNWIND, TOTAL, INTEREST and DIVIDEND."""
    totals = break_totals(unwind_breaks).selectExpr(
        "fund",
        "prime",
        "settle_date AS run_date",
        "stack(3, 1, 'WITHIN', within_total, 2, 'OVER', over_total, 3, 'ALL', overall_total) AS (row_no, label, diff)",
    )
    dividends = add_row_number(
        dividend_breaks, RUN_KEY, "ticker, settle_date", "row_no"
    )
    sections = {
        "UNWIND": with_columns(
            rank_breaks(unwind_breaks), run_date="settle_date", label="status"
        ),
        "TOTAL": totals,
        "INTEREST": project(
            interest, *RUN_KEY, row_no="1", label="month_label", diff="amount"
        ),
        "DIVIDEND": with_columns(dividends, label="status", trade_date="ex_date"),
    }
    return union_by_name(
        with_columns(df, section=f"'{name}'") for name, df in sections.items()
    ).select(*REPORT_COLUMNS)


def _compare_cash(
    sides: dict[str, DataFrame],
    keys: tuple[str, ...],
    tolerance: Decimal,
    **extra_aggs: str,
) -> DataFrame:
    totals = compare_sides(
        sides,
        keys,
        **extra_aggs,
        broker_amount=side_money_sum("broker", "amount"),
        book_amount=side_money_sum("book", "amount"),
    )
    return with_columns(
        with_columns(totals, diff=difference("broker_amount", "book_amount")),
        status=break_status("book_amount", "broker_amount", "BROKER", tolerance),
    )
