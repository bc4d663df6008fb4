"""Book-side cash data: events to reconcile, open accruals, and each fund's business calendar."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from afterfill.functions.amounts import to_money
from afterfill.functions.dates import (
    add_weekdays,
    is_month_end,
    is_weekday,
    previous_month_label,
)
from afterfill.functions.sql import first_matching_label, is_in
from afterfill.operators.relational.asof import explode_date_range
from afterfill.operators.relational.frames import with_columns, project, aggregate_by

# Prime brokers whose cash is reconciled daily.
CASH_PRIMES = ("GS", "BOAML", "UBS", "JPM", "MS")
# Number of weekdays of reports to search for an unwind before its settle date.
LOOKBACK_WEEKDAYS = 5

_IS_UNWIND = "(event_name = 'close trade' AND on_swap = 'SWAP')"
_IS_DIVIDEND = "(event_name = 'cash dividend' AND currency = 'USD')"


def book_cash_events(tickets: DataFrame) -> DataFrame:
    """Return swap unwinds (including financing) and USD dividends. A missing ticker or date sets ``reject_reason``."""
    reject_rules = {
        "no ticker": "bb_code IS NULL",
        "no settle date": "date_settle IS NULL",
        "no trade date": f"{_IS_UNWIND} AND trade_date IS NULL",
    }
    return project(
        tickets.filter(
            f"{is_in('prime', CASH_PRIMES)} AND ({_IS_UNWIND} OR {_IS_DIVIDEND})"
        ),
        "cash_id",
        "fund",
        "prime",
        event_kind=f"IF({_IS_UNWIND}, 'UNWIND', 'DIVIDEND')",
        ticker="bb_code",
        trade_date="trade_date",
        ex_date=f"IF({_IS_UNWIND}, NULL, date_trade_entry)",
        settle_date="date_settle",
        amount=to_money(
            f"coalesce(cash_local, 0) + IF({_IS_UNWIND}, coalesce(accrued_fin, 0), 0)"
        ),
        cash="cash_local",
        financing="accrued_fin",
        reject_reason=first_matching_label(reject_rules),
    )


def summarise_open_tickets(
    tickets: DataFrame,
    dates: DataFrame,
    keys: Sequence[str],
    opens_on: str,
    amount: str,
) -> DataFrame:
    """Sum and count the open, unsettled tickets per key for each date in the single-column ``dates``.

    Each ticket emits a positive delta on its open date and a negative one on its settle date. The running totals are
    forward-filled until the next delta, so the cost scales with the output size rather than tickets times dates.
    """
    date_col = dates.columns[0]
    intervals = project(
        tickets, *keys, "date_settle", opens_on=opens_on, amount=amount
    ).filter("opens_on < date_settle")
    deltas = aggregate_by(
        intervals.selectExpr(
            *keys, "amount", "stack(2, opens_on, 1, date_settle, -1) AS (since, sign)"
        ),
        [*keys, "since"],
        amount="sum(IF(sign > 0, amount, -amount))",
        ticket_count="sum(sign)",
        valued="sum(IF(amount IS NULL, 0, sign))",
    )
    window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY since)"
    running_totals = {
        name: f"sum({name}) {window}" for name in ("amount", "ticket_count", "valued")
    }
    periods = with_columns(
        deltas, **running_totals, until=f"lead(since) {window} - 1"
    ).filter("ticket_count > 0")
    daily_totals = explode_date_range(periods, dates, "since", "until")
    total_expr = to_money("IF(valued > 0, amount, NULL)")
    return project(
        daily_totals,
        *keys,
        date_col,
        "ticket_count",
        amount=total_expr,
        unvalued="ticket_count - valued",
    )


def unsettled_accruals(tickets: DataFrame, dates: DataFrame) -> DataFrame:
    """Return the USD payable or receivable from closed but unsettled trades, per fund and prime on each of ``dates``."""
    closed_trades = tickets.filter("event_name = 'close trade' AND currency = 'USD'")
    return summarise_open_tickets(
        closed_trades,
        dates,
        ["fund", "prime"],
        "trade_date",
        "accrued_fin + cash_local",
    )


def business_calendar(
    date_ranges: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    """Explode each inclusive date range into one row per weekday, with the offsets and flags used in reconciliation."""
    passthrough_cols = [
        name for name in date_ranges.columns if name not in (start_col, end_col)
    ]
    days = project(
        date_ranges.filter(f"{start_col} <= {end_col}"),
        *passthrough_cols,
        business_day=f"explode(sequence({start_col}, {end_col}))",
    )
    return project(
        days.filter(is_weekday("business_day")),
        "*",
        previous_day=add_weekdays("business_day", -1),
        next_day=add_weekdays("business_day", 1),
        lookback_start=add_weekdays("business_day", -LOOKBACK_WEEKDAYS),
        is_month_end=is_month_end("business_day"),
        month_label=previous_month_label("business_day"),
    )
