"""Determine the reports required by each daily cash reconciliation and detect missing ones."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from afterfill.functions.dates import add_weekdays, is_weekday
from afterfill.functions.sql import array_literal, case_by_key, is_in, map_codes
from afterfill.operators.cash.book import LOOKBACK_WEEKDAYS
from afterfill.operators.relational.frames import (
    with_columns,
    project,
    union_by_name,
    aggregate_by,
)
from afterfill.operators.relational.lookups import look_up
from afterfill.scope import Scope
from afterfill.sources.archive import FILE_METADATA_COLUMNS

RUN_KEY = ("fund", "prime", "run_date")
# These primes report an unwind on its trade date, so several days' reports are searched.
LOOKBACK_KINDS = {"GS": "gs_activity", "BOAML": "boaml_settle", "UBS": "ubs_settle"}
# These reports are read only for the weekday before the run.
PREVIOUS_DAY_KINDS = {
    "GS": "gs_cash",
    "UBS": "ubs_cash",
    "JPM": "jpm_settle",
    "MS": "ms_settle",
}


def filter_to_lookback_window(rows: DataFrame, unwinds: DataFrame) -> DataFrame:
    """Filter report rows to those in the lookback window of their ``settle_date``.

    For ``LOOKBACK_KINDS``, the window covers the previous ``LOOKBACK_WEEKDAYS`` weekdays plus the trade dates of
    the book's ``unwinds`` with that settle date. For other kinds it covers only the previous weekday.
    """
    join_keys = ("fund", "broker", "settle_date", "report_date")
    trade_dates = project(
        _filter_lookback_primes(unwinds),
        "fund",
        "settle_date",
        broker="prime",
        report_date="trade_date",
    )
    is_recent = (
        f"{is_weekday('report_date')} AND report_date < settle_date "
        f"AND report_date >= {add_weekdays('settle_date', -LOOKBACK_WEEKDAYS)}"
    )
    lookback_filters = dict.fromkeys(
        LOOKBACK_KINDS.values(), f"on_trade_date OR {is_recent}"
    )
    flagged = look_up(
        rows, aggregate_by(trade_dates, join_keys, on_trade_date="true"), *join_keys
    )
    is_previous_weekday = f"report_date = {add_weekdays('settle_date', -1)}"
    return flagged.filter(
        case_by_key("kind", lookback_filters, is_previous_weekday)
    ).drop("on_trade_date")


def lookback_dates(unwinds: DataFrame, runs: DataFrame | None = None) -> DataFrame:
    """Return each ``report_date`` and ``kind`` that a run must search; ``runs`` adds runs without book unwinds."""
    trade_dates = project(
        unwinds, "fund", "prime", "trade_date", run_date="settle_date"
    )
    trade_dates = _filter_lookback_primes(
        trade_dates if runs is None else union_by_name([trade_dates, runs])
    ).distinct()
    window_dates = (
        add_weekdays("run_date", -offset) for offset in range(1, LOOKBACK_WEEKDAYS + 1)
    )
    dates = trade_dates.selectExpr(
        *RUN_KEY,
        f"posexplode(array(trade_date, {', '.join(window_dates)})) AS (place, report_date)",
    )
    required_dates = aggregate_by(
        dates.filter("report_date IS NOT NULL"),
        [*RUN_KEY, "report_date"],
        in_window="max(place) > 0",
    )
    return with_columns(required_dates, kind=map_codes("prime", LOOKBACK_KINDS))


def get_expected_runs(
    accounts: DataFrame, scope: Scope, primes: Iterable[str]
) -> DataFrame:
    """Return the runs expected for a scope with start and end dates, regardless of which reports have arrived.

    There is one run per weekday for each fund and prime with an account. If the scope lists both funds and
    brokers, their combinations are used instead of ``accounts``.
    """
    if scope.funds and scope.brokers:
        scope_columns = {
            "fund": f"explode({array_literal(scope.funds)})",
            "broker": f"explode({array_literal(scope.brokers)})",
        }
        accounts = project(accounts.sparkSession.range(1), **scope_columns)
    scoped_accounts = scope.restrict(
        accounts.filter(is_in("broker", primes)), fund="fund", broker="broker"
    )
    run_dates = f"explode(CAST({array_literal(scope.days)} AS array<date>))"
    return with_columns(
        project(scoped_accounts, "fund", prime="broker").distinct(), run_date=run_dates
    ).filter(is_weekday("run_date"))


def report_notices(
    runs: DataFrame, unwinds: DataFrame, report_lines: DataFrame
) -> DataFrame:
    """Return a ``notice`` for each report required by ``runs`` that is missing, invalid or empty."""
    previous_day = with_columns(
        runs,
        report_date=add_weekdays("run_date", -1),
        kind=map_codes("prime", PREVIOUS_DAY_KINDS),
    )
    # UBS settlements take their trade date from the activity report of the same day.
    kinds = "explode(IF(kind = 'ubs_settle', array(kind, 'ubs_activity'), array(kind)))"
    required = project(
        union_by_name([lookback_dates(unwinds, runs), previous_day]),
        *RUN_KEY,
        "report_date",
        kind=kinds,
    )
    files = aggregate_by(
        report_lines,
        FILE_METADATA_COLUMNS,
        line_count="count(line_no)",
        problem="min(problem)",
    )
    joined = look_up(
        required.filter("kind IS NOT NULL"),
        files,
        "fund",
        "report_date",
        "kind",
        broker="prime",
    )
    notice = "IF(file_path IS NULL, 'missing', coalesce(problem, IF(line_count = 0, 'no lines', NULL)))"
    return project(
        joined, *RUN_KEY, "report_date", "kind", "file_path", notice=notice
    ).filter("notice IS NOT NULL")


def _filter_lookback_primes(df: DataFrame) -> DataFrame:
    return df.filter(is_in("prime", LOOKBACK_KINDS))
