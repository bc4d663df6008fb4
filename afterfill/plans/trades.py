"""Build allocated trades and outbound feeds from blotter snapshots and manual tickets."""

from datetime import timedelta

from pyspark.sql import DataFrame

from afterfill.operators.reference import attach_broker, attach_fx
from afterfill.operators.relational.frames import (
    filter_accepted,
    rejected,
    union_by_name,
)
from afterfill.operators.relational.lookups import anti_join
from afterfill.operators.trades import allocation, feeds, snapshots
from afterfill.operators.trades.allocation import LEG_KEY, RemainderPolicy
from afterfill.operators.trades.orders import (
    TRADE_COLUMNS,
    convert_legs_to_trades,
    decode_orders,
    enrich_orders,
)
from afterfill.operators.trades.snapshots import ORDER_KEY
from afterfill.operators.trades.tickets import clean_manual_tickets
from afterfill.plans.base import Plan, step
from afterfill.scope import FULL_SCOPE, Scope
from afterfill.sources.inputs import Inputs


class TradePlan(Plan):
    """Trade allocation and feeds for the trade dates in ``scope``.

    Orders are split across funds and a broker's file covers all funds, so the scope's fund filter applies only to
    the per-fund feeds. ``remainder`` is the policy for allocating shares left over after rounding to whole lots.
    """

    def __init__(
        self,
        inputs: Inputs,
        scope: Scope = FULL_SCOPE,
        remainder: RemainderPolicy = RemainderPolicy.FIRST,
    ):
        super().__init__(inputs, scope)
        self.remainder = remainder

    @step
    def snapshots(self) -> DataFrame:
        """Candidate closing snapshots for the trade dates in scope, including those taken the next morning."""
        blotter_rows = self.inputs.table("blotter_snapshots")
        if self.scope.start:
            blotter_rows = blotter_rows.filter(
                f"snapshot_at >= TIMESTAMP_NTZ '{self.scope.start}'"
            )
        if self.scope.end:
            blotter_rows = blotter_rows.filter(
                f"snapshot_at < TIMESTAMP_NTZ '{self.scope.end + timedelta(2)}'"
            )
        return blotter_rows

    @step
    def closes(self) -> DataFrame:
        return self.scope.restrict(
            snapshots.find_market_closes(self.snapshots).filter("is_trading_day"),
            day="trade_date",
        )

    @step
    def closing(self) -> DataFrame:
        return snapshots.get_closing_orders(
            snapshots.get_closing_messages(self.snapshots, self.closes)
        )

    @step
    def decoded(self) -> DataFrame:
        return decode_orders(self.closing, self.ref_data)

    @step
    def enriched(self) -> DataFrame:
        """Enriched orders, including ``card_broker``, the prime broker's name in rate cards and confirmations."""
        with_broker = attach_broker(
            self.decoded, self.ref_data, "prime_alias", "prime", "card_broker"
        )
        return enrich_orders(with_broker, self.lines)

    @step
    def requested(self) -> DataFrame:
        return allocation.parse_allocations(
            self.enriched, self.inputs.table("blotter_allocs")
        )

    @step
    def scaled(self) -> DataFrame:
        return allocation.rescale_allocations(self.requested, self.remainder)

    @step
    def allocated(self) -> DataFrame:
        return allocation.allocate_fills(self.scaled)

    @step
    def checked_trades(self) -> DataFrame:
        """One row per leg of each active order. Orders that cannot be allocated have a ``reject_reason`` instead."""
        return convert_legs_to_trades(allocation.explode_legs(self.allocated))

    @step
    def trades(self) -> DataFrame:
        return filter_accepted(self.checked_trades)

    @step
    def trade_table(self) -> DataFrame:
        """Trades with FX rates attached, projected to the output table's schema."""
        return attach_fx(self.trades, self.ref_data).selectExpr(*TRADE_COLUMNS)

    @step
    def fills(self) -> DataFrame:
        return self.trades.filter("filled > 0")

    @step
    def fund_fills(self) -> DataFrame:
        return self.scope.restrict(self.fills, fund="fund")

    @step
    def tickets(self) -> DataFrame:
        return clean_manual_tickets(
            self.inputs.scan_ledger("manual_tickets", self.scope)
        )

    @step
    def fund_fills_feed(self) -> DataFrame:
        return feeds.fund_fills_feed(
            self.fund_fills, self.tickets, self.accounts, self.ref_data
        )

    @step
    def order_import_feed(self) -> DataFrame:
        return feeds.order_import_feed(self.fund_fills, self.accounts)

    @step
    def platform_feed(self) -> DataFrame:
        return feeds.platform_feed(
            self.fund_fills, self.tickets, self.accounts, self.lines, self.ref_data
        )

    @step
    def boaml_fills(self) -> DataFrame:
        return feeds.boaml_fills(self.fills, self.accounts)

    @step
    def boaml_feed(self) -> DataFrame:
        return feeds.boaml_feed(self.boaml_fills, self.ref_data)

    @step
    def gs_fills(self) -> DataFrame:
        return feeds.gs_fills(self.fills, self.accounts)

    @step
    def gs_feed(self) -> DataFrame:
        return feeds.gs_feed(self.gs_fills, self.ref_data)

    @step
    def rejected_orders(self) -> DataFrame:
        """One row per rejected order, with its ``reject_reason``."""
        unallocated = rejected(self.checked_trades).select(
            *ORDER_KEY, "ticker", "reject_reason"
        )
        unknown_exchange = self.scope.restrict(
            snapshots.find_unknown_exchange_orders(self.snapshots), day="trade_date"
        )
        return union_by_name(
            [unallocated, unknown_exchange.withColumnRenamed("emsx_ticker", "ticker")]
        )

    @step
    def unknown_fund_trades(self) -> DataFrame:
        unmatched_fills = anti_join(self.fills, self.accounts, ["fund"])
        return unmatched_fills.select(
            *LEG_KEY, "fund", "ticker", "basket", "filled", "price", "notes"
        )

    @step
    def boaml_trades_without_account(self) -> DataFrame:
        return rejected(self.boaml_fills).select(
            *LEG_KEY, "fund", "swap", "reject_reason"
        )

    @step
    def gs_trades_without_account(self) -> DataFrame:
        return rejected(self.gs_fills).select(*LEG_KEY, "fund", "swap", "reject_reason")
