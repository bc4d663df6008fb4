"""Queries over orders, allocated trades and outbound feeds. See ``rejected_orders`` for orders rejected at any step."""

from pyspark.sql import DataFrame, SparkSession

from afterfill.jobs import trades as jobs
from afterfill.operators.reference import attach_fx
from afterfill.operators.relational.frames import filter_accepted, project, aggregate_by
from afterfill.operators.relational.lookups import anti_join
from afterfill.operators.trades import (
    charges,
    order_numbers,
    settlement,
    snapshots,
    tickets,
)
from afterfill.operators.trades.allocation import LEG_KEY, explode_legs
from afterfill.operators.trades.snapshots import ORDER_KEY
from afterfill.plans.trades import TradePlan
from afterfill.sources.inputs import Inputs
from afterfill.streaming.intraday_fills import IntradayFillsJob
from afterfill.workspace import new_scratch_folder, materialize


def _build_plan(spark: SparkSession, folder: str) -> TradePlan:
    return TradePlan(Inputs(spark, folder))


def _deliver(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    return jobs.deliver_feed(
        Inputs(spark, folder), new_scratch_folder(spark, "feeds"), feed
    )


def assign_trading_date(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate snapshots by order and trading date. Overnight and weekend snapshots count as the previous weekday."""
    return snapshots.aggregate_orders_by_trading_date(
        _build_plan(spark, folder).snapshots
    )


def blotter_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate distinct counts of orders and tickers per exchange, by day and overall."""
    return snapshots.estimate_distinct_counts(_build_plan(spark, folder).snapshots)


def market_close_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return each market's orders as of the last snapshot before its cut-off."""
    columns = "market snapshot_at emsx_ticker emsx_status emsx_amount emsx_day_fill emsx_day_avg_price"
    return _build_plan(spark, folder).closing.select(*ORDER_KEY, *columns.split())


def decode_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the account, prime broker, executing broker, side and trader of each live order."""
    return _build_plan(spark, folder).decoded.select(
        *ORDER_KEY, "market", "account", "prime", "exec_broker", "side", "trader"
    )


def enrich_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each live order with identifiers, lot size, currency, FX rate and futures multiplier."""
    plan = _build_plan(spark, folder)
    columns = "ticker z_bb_code z_sedol name currency lot_size multiplier fx"
    return attach_fx(plan.enriched, plan.ref_data).select(*ORDER_KEY, *columns.split())


def explode_allocations(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each order into allocation legs with the number of shares each fund requested."""
    orders_df = _build_plan(spark, folder).requested
    return filter_accepted(explode_legs(orders_df)).select(
        *LEG_KEY, "is_split", "allocation", "fund", "requested"
    )


def rescale_allocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the legs of split orders, scaled to the order size in whole lots."""
    orders_df = _build_plan(spark, folder).scaled.filter("is_split")
    return filter_accepted(explode_legs(orders_df)).select(
        *LEG_KEY, "fund", "requested", "shares"
    )


def allocate_fills(spark: SparkSession, folder: str) -> DataFrame:
    """Return the legs of split orders with their allocated fill quantities."""
    orders_df = _build_plan(spark, folder).allocated.filter("is_split")
    return filter_accepted(explode_legs(orders_df)).select(
        *LEG_KEY, "fund", "shares", "filled"
    )


def allocated_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Return enriched trades per fund, the source table for every feed."""
    return _build_plan(spark, folder).trade_table


def rejected_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders that could not be mapped to a market or allocated, with the rejection reason."""
    return _build_plan(spark, folder).rejected_orders


def unknown_fund_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Return fills booked to an unknown fund, which would not appear in any fund's file."""
    return _build_plan(spark, folder).unknown_fund_trades


def unlisted_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Return tickers on live orders that match no tradable listing. Their trades lack currency and lot size."""
    plan = _build_plan(spark, folder)
    aggregations = {
        "order_count": "count(*)",
        "first_date": "min(trade_date)",
        "last_date": "max(trade_date)",
    }
    tickers_df = aggregate_by(
        plan.decoded.withColumnRenamed("emsx_ticker", "ticker"),
        ["ticker"],
        **aggregations,
    )
    return anti_join(
        tickers_df, plan.lines.selectExpr("bb_code_traded AS ticker"), ["ticker"]
    )


def settlement_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each live order's settlement date. See ``markets_without_lag`` for markets where this is not possible."""
    plan = _build_plan(spark, folder)
    computed_df = settlement.attach_settlement_dates(plan.enriched, plan.ref_data)
    confirmed_df = settlement.attach_confirmed_settle_date(computed_df, plan.ref_data)
    return confirmed_df.select(
        *ORDER_KEY, "market", "counted_date", "rolled_date", "settle_date"
    )


def markets_without_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Count orders per day in markets that have no agreed settlement lag."""
    return settlement.markets_without_lag(_build_plan(spark, folder).decoded)


def trade_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the commission, fees and net amount of each fill."""
    plan = _build_plan(spark, folder)
    charges_df = charges.trade_charges(plan.fills, plan.ref_data)
    return charges_df.select(
        *LEG_KEY, "card_broker", "principal", "commission", "fee", "net_amount"
    )


def assign_order_refs(spark: SparkSession, folder: str) -> DataFrame:
    """Assign an order number to every fill, using letters to disambiguate duplicate references within a day."""
    fills_df = materialize(
        _build_plan(spark, folder).fills.select(*LEG_KEY, "fund", "notes")
    )
    return order_numbers.assign_order_refs(fills_df).drop("notes")


def clean_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each manual ticket's free-text settlement date in both day-first and month-first formats."""
    parsed_df = tickets.clean_dates(
        Inputs(spark, folder).table("manual_tickets"), "settle_text", "settle_date"
    )
    return parsed_df.select("ticket_id", "settle_date", "settle_date_us", "rejected")


def clean_manual_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Clean manual tickets and conform them to the allocated trades schema."""
    return _build_plan(spark, folder).tickets


def feed_fund_fills(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return each fund's daily fills, including manual tickets."""
    return _deliver(spark, folder, "fund_fills").drop("short_notes")


def feed_order_import(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return each fund's daily order import file."""
    return _deliver(spark, folder, "order_import")


def feed_boaml(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the end-of-day file of physical trades for BOAML."""
    return _deliver(spark, folder, "boaml")


def delivered_boaml_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the BOAML files, read them back, and return each file's checksum, record count and trailer count."""
    output_dir = new_scratch_folder(spark, "feeds")
    delivered_df = jobs.deliver_feed(Inputs(spark, folder), output_dir, "boaml")
    lines_df = spark.read.text(
        [] if delivered_df.isEmpty() else f"{output_dir}/brokers/BOAML"
    )
    trailer_pattern = rf"^{jobs.DEFAULT_CLIENT_CODE}\|1\|([0-9]+)$"
    return aggregate_by(
        project(
            lines_df, "value", file_name="substring_index(input_file_name(), '/', -1)"
        ),
        ["file_name"],
        checksum="sum(crc32(value))",
        record_count="count(*) - 2",
        trailer_count=f"max(try_cast(regexp_extract(value, r'{trailer_pattern}', 1) AS bigint))",
    )


def feed_gs(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the end-of-day trade file for GS."""
    return _deliver(spark, folder, "gs").drop("order_date")


def feed_platform(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return each fund's trade file for the external platform."""
    return _deliver(spark, folder, "platform").drop("name", "exec_broker", "prime")


def feed_intraday(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return both variants of the intraday fills files."""
    return jobs.deliver_intraday_feed(
        Inputs(spark, folder), new_scratch_folder(spark, "feeds")
    ).drop("market")


def trade_capture_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run trade capture for every date and return the manifest of delivered feeds."""
    return jobs.capture_trades(
        Inputs(spark, folder), new_scratch_folder(spark, "trade_capture")
    )


def stream_intraday_fills(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all available blotter snapshots and return the stored intraday feed."""
    return IntradayFillsJob(
        Inputs(spark, folder), new_scratch_folder(spark, "intraday_fills")
    ).catch_up()
