"""Select blotter snapshots. Each snapshot is a full dump of the order list and supersedes the previous one.

Selection runs on the distinct snapshot timestamps, so the blotter itself is only filtered, not shuffled.
"""

from collections.abc import Iterable
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from afterfill.functions.dates import timestamp_at, is_weekday, trading_date
from afterfill.functions.sql import array_literal, case_by_key, is_in, map_codes
from afterfill.operators.relational.frames import with_columns, project, aggregate_by
from afterfill.operators.relational.lookups import top_row_per_group
from afterfill.operators.trades.markets import CUT_OFFS, END_OF_DAY, EXCHANGE_MARKETS

ORDER_KEY = ("trade_date", "emsx_sequence")
SNAPSHOT_DATE = "CAST(snapshot_at AS date)"

# HyperLogLog sketches with 2^14 registers have a standard error of 0.8 percent.
_SKETCH_BITS = 14


def find_market_closes(snapshots: DataFrame) -> DataFrame:
    """For each weekday and ``cut_off``, return the latest ``snapshot_at`` from midnight to just before the cut-off.

    ``is_trading_day`` is false for a weekday whose only snapshots were taken the next morning.
    """
    candidate_dates = project(
        snapshots.select("snapshot_at").distinct(),
        "snapshot_at",
        trade_date=f"explode(array({SNAPSHOT_DATE}, {SNAPSHOT_DATE} - 1))",
    )
    cut_off_times = sorted(set(CUT_OFFS.values()))
    cut_off_at = case_by_key(
        "cut_off", {time: timestamp_at("trade_date", time) for time in cut_off_times}
    )
    return aggregate_by(
        with_columns(
            candidate_dates.filter(is_weekday("trade_date")),
            cut_off=f"explode({array_literal(cut_off_times)})",
        ),
        ["trade_date", "cut_off"],
        is_trading_day=f"bool_or({SNAPSHOT_DATE} = trade_date)",
        snapshot_at=f"max(snapshot_at) FILTER (WHERE snapshot_at < {cut_off_at})",
    ).filter("snapshot_at IS NOT NULL")


def get_closing_messages(snapshots: DataFrame, closes: DataFrame) -> DataFrame:
    """Return each market's order messages, including duplicates, from the snapshot ``find_market_closes`` selected."""
    market = map_codes("emsx_exchange", EXCHANGE_MARKETS)
    cut_off = map_codes(
        "emsx_exchange",
        {code: CUT_OFFS[name] for code, name in EXCHANGE_MARKETS.items()},
    )
    orders = with_columns(
        snapshots.filter("msg_sub_type = 'O'"), market=market, cut_off=cut_off
    )
    # Safe to broadcast: one close per weekday and cut-off is about a thousand rows a year, regardless of blotter size.
    closing_messages = orders.join(
        broadcast(closes.select("snapshot_at", "cut_off", "trade_date")),
        ["snapshot_at", "cut_off"],
    )
    return closing_messages.drop("cut_off")


def get_closing_orders(messages: DataFrame) -> DataFrame:
    """Deduplicate to one row per order and trade date, keeping the later close if the order changed market that day."""
    return top_row_per_group(messages, ORDER_KEY, "snapshot_at DESC")


def find_unknown_exchange_orders(snapshots: DataFrame) -> DataFrame:
    """Return one row per session for each order whose exchange maps to no market, and which therefore has no close."""
    unmapped_orders = snapshots.filter(
        f"msg_sub_type = 'O' AND {is_in('emsx_exchange', EXCHANGE_MARKETS)} IS NOT TRUE"
    )
    return aggregate_by(
        with_columns(unmapped_orders, trade_date=trading_date("snapshot_at")),
        ORDER_KEY,
        emsx_ticker="max_by(emsx_ticker, snapshot_at)",
        reject_reason="concat_ws(' ', 'unknown exchange', max_by(emsx_exchange, snapshot_at))",
    )


def get_end_of_day_snapshots(
    snapshots: DataFrame, today: date, archived_dates: Iterable[date] = ()
) -> DataFrame:
    """Return the last snapshot before ``END_OF_DAY`` for each past day not yet archived, adding ``snapshot_date``.

    The missing days are expressed as timestamp range predicates so that the scan can skip the rest of the blotter.
    """
    boundaries = sorted({today, *(day for day in archived_dates if day < today)})
    gap_filters = [f"snapshot_at < TIMESTAMP_NTZ '{boundaries[0]}'"] + [
        f"snapshot_at >= TIMESTAMP_NTZ '{prev_date + timedelta(1)}' AND snapshot_at < TIMESTAMP_NTZ '{next_date}'"
        for prev_date, next_date in pairwise(boundaries)
        if (next_date - prev_date).days > 1
    ]
    unarchived = with_columns(
        snapshots.filter(" OR ".join(gap_filters)), snapshot_date=SNAPSHOT_DATE
    )
    before_eod = unarchived.filter(
        f"snapshot_at < {timestamp_at('snapshot_date', END_OF_DAY)}"
    )
    # Safe to broadcast: one row per calendar day.
    latest_per_day = broadcast(
        aggregate_by(before_eod, ["snapshot_date"], snapshot_at="max(snapshot_at)")
    )
    return before_eod.join(
        latest_per_day, ["snapshot_date", "snapshot_at"], "left_semi"
    )


def aggregate_orders_by_trading_date(snapshots: DataFrame) -> DataFrame:
    """Return the first and last seen timestamps and the snapshot count for each order and trading date."""
    return aggregate_by(
        with_columns(snapshots, trading_date=trading_date("snapshot_at")),
        ["trading_date", "emsx_sequence"],
        first_seen="min(snapshot_at)",
        last_seen="max(snapshot_at)",
        snapshot_count="count(DISTINCT snapshot_at)",
    )


def estimate_distinct_counts(snapshots: DataFrame) -> DataFrame:
    """Estimate distinct orders and tickers per exchange and day, plus totals over all days (null ``snapshot_date``).

    The totals are computed by merging the daily HyperLogLog sketches, so the blotter is scanned only once.
    """
    orders = snapshots.filter("msg_sub_type = 'O' AND emsx_exchange IS NOT NULL")
    daily_sketches = aggregate_by(
        with_columns(orders, day=SNAPSHOT_DATE),
        ["emsx_exchange", "day"],
        row_count="count(*)",
        orders=f"hll_sketch_agg(emsx_sequence, {_SKETCH_BITS})",
        tickers=f"hll_sketch_agg(IF(emsx_ticker IS NULL, NULL, xxhash64(emsx_ticker)), {_SKETCH_BITS})",
    )
    return aggregate_by(
        with_columns(daily_sketches, snapshot_date="explode(array(day, NULL))"),
        ["emsx_exchange", "snapshot_date"],
        row_count="sum(row_count)",
        order_count="hll_sketch_estimate(hll_union_agg(orders))",
        ticker_count="hll_sketch_estimate(hll_union_agg(tickers))",
    )
