"""Calculate trade settlement dates."""

from pyspark.sql import DataFrame

from afterfill.functions.dates import add_weekdays
from afterfill.functions.sql import case_by_key, is_in
from afterfill.operators.reference import filter_reference_data
from afterfill.operators.relational.frames import with_columns, project, aggregate_by
from afterfill.operators.relational.lookups import build_lookup, look_up
from afterfill.operators.trades.markets import SETTLEMENT_LAGS, DEFAULT_SETTLEMENT_LAG

# Only holidays after the trade date and fewer than this many weekdays ahead of it are considered.
HOLIDAY_HORIZON = 10

_BASE_SETTLEMENT_DATE = case_by_key(
    "market",
    {
        market: "NULL" if lag is None else add_weekdays("trade_date", lag)
        for market, lag in SETTLEMENT_LAGS.items()
    },
    add_weekdays("trade_date", DEFAULT_SETTLEMENT_LAG),
)


def attach_settlement_dates(trades: DataFrame, ref_data: DataFrame) -> DataFrame:
    """Add settlement dates (``trade_date`` plus the lag for ``market``) under two holiday conventions.

    ``counted_date`` advances one weekday for every holiday in the settlement period; ``rolled_date`` advances only
    when it lands on a holiday. Both are precomputed for every date a holiday can affect, so each trade needs only
    a lookup.
    """
    holidays = project(
        filter_reference_data(ref_data, "holiday"),
        market="IF(market = 'CN_A', 'CN', market)",
        holiday="ref_date",
        trade_date=f"explode(sequence(ref_date - {2 * HOLIDAY_HORIZON}, ref_date - 1))",
    ).filter(f"holiday < {add_weekdays('trade_date', HOLIDAY_HORIZON)}")
    adjusted_dates = project(
        aggregate_by(
            holidays,
            ["market", "trade_date"],
            holidays="sort_array(collect_set(holiday))",
        ),
        "market",
        "trade_date",
        counted_date=_adjust_for_holidays("holiday <= due"),
        rolled_date=_adjust_for_holidays("holiday = due"),
    )
    return with_columns(
        look_up(trades, adjusted_dates, "market", "trade_date"),
        counted_date=f"coalesce(counted_date, {_BASE_SETTLEMENT_DATE})",
        rolled_date=f"coalesce(rolled_date, {_BASE_SETTLEMENT_DATE})",
    )


def attach_confirmed_settle_date(trades: DataFrame, ref_data: DataFrame) -> DataFrame:
    """Add ``settle_date``: the date ``card_broker`` confirmed for the security, falling back to ``counted_date``."""
    join_keys = {"trade_date": "ref_date", "z_sedol": "sedol", "card_broker": "broker"}
    confirmed_dates = build_lookup(
        filter_reference_data(ref_data, "confirmed"),
        join_keys,
        "ref_id",
        settle_date="date_settle",
    )
    return with_columns(
        look_up(trades, confirmed_dates, *join_keys),
        settle_date="coalesce(settle_date, counted_date)",
    )


def markets_without_lag(trades: DataFrame) -> DataFrame:
    """Count trades, by day and market, that have no computed settlement date because the market's lag is undefined."""
    is_lag_undefined = is_in(
        "market", (market for market, lag in SETTLEMENT_LAGS.items() if lag is None)
    )
    return aggregate_by(
        trades.filter(is_lag_undefined),
        ["trade_date", "market"],
        trade_count="count(*)",
    )


def _adjust_for_holidays(condition: str) -> str:
    return f"aggregate(holidays, {_BASE_SETTLEMENT_DATE}, (due, holiday) -> IF({condition}, {add_weekdays('due', 1)}, due))"
