"""Streaming job that updates the intraday fills feed as blotter snapshots arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from afterfill.operators.relational.asof import collect_distinct_dates
from afterfill.operators.relational.frames import with_columns, project, aggregate_by
from afterfill.operators.trades.feed_files import INTRADAY_FILE
from afterfill.operators.trades.feeds import build_intraday_feed
from afterfill.operators.trades.snapshots import (
    get_closing_messages,
    get_closing_orders,
    find_market_closes,
)
from afterfill.plans.trades import TradePlan
from afterfill.sinks.files import write_files
from afterfill.sinks.tables import Table
from afterfill.sources.inputs import Inputs
from afterfill.streaming.base import StreamJob, union_with_stored
from afterfill.workspace import run_concurrently, materialize


class IntradayFillsJob(StreamJob):
    """Maintains the fills feed. A newer snapshot before a market's cut-off replaces its orders, even if it has none.

    The state is the latest eligible snapshot per trade date and cut-off, and that snapshot's orders. If ``files`` is
    true, each micro-batch also rewrites the per-account fills files for the affected dates.
    """

    source = "blotter_snapshots"

    def __init__(self, inputs: Inputs, output: str, files: bool = False):
        super().__init__(inputs, output)
        self.files = files

    @property
    def result(self) -> Table:
        return self._table("intraday_fills", "trade_date")

    def update(self, batch_df: DataFrame) -> None:
        close_table = self._table("market_closes", "trade_date")
        message_table = self._table("orders", "trade_date")
        closes_df = materialize(find_market_closes(batch_df))
        dates = collect_distinct_dates(closes_df, "trade_date")
        if close_table.exists:
            agg_exprs = {
                "is_trading_day": "bool_or(is_trading_day)",
                "snapshot_at": "max(snapshot_at)",
            }
            closes_df = materialize(
                aggregate_by(
                    union_with_stored(closes_df, close_table, dates),
                    ["trade_date", "cut_off"],
                    **agg_exprs
                )
            )
        messages_df = materialize(
            get_closing_messages(
                union_with_stored(batch_df, message_table, dates), closes_df
            )
        )

        def update_feed() -> None:
            trading_days_df = closes_df.filter("is_trading_day").select("trade_date")
            orders_df = get_closing_orders(
                messages_df.join(broadcast(trading_days_df), "trade_date", "left_semi")
            )
            plan = TradePlan(self.inputs).given(closing=orders_df)
            feed_df = build_intraday_feed(plan.trades, plan.accounts, ["filled"])
            self.result.replace_dates(feed_df.drop("feed_variant", "trs_id"), dates)
            if self.files:
                fills_df = with_columns(
                    self.result.read(dates), feed_variant="'filled'", trs_id="NULL"
                )
                variant_df = project(trading_days_df, feed_variant="'filled'")
                write_files(
                    fills_df,
                    INTRADAY_FILE,
                    self.output,
                    days=trading_days_df,
                    only=variant_df,
                )

        # Write order does not matter: each table can be derived from the batch and the others' old or new state.
        run_concurrently(
            self.inputs.spark,
            update_feed,
            lambda: close_table.replace_dates(closes_df),
            lambda: message_table.replace_dates(messages_df.distinct(), dates),
        )
