"""Trade capture: allocate the day's orders, deliver the feeds and archive the blotter."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from afterfill.functions.sql import array_literal
from afterfill.operators.reference import attach_account
from afterfill.operators.relational.frames import (
    with_columns,
    union_by_name,
    aggregate_by,
)
from afterfill.operators.relational.lookups import semi_join
from afterfill.operators.trades import feed_files
from afterfill.operators.trades.allocation import RemainderPolicy
from afterfill.operators.trades.feeds import INTRADAY_VARIANTS, build_intraday_feed
from afterfill.operators.trades.settlement import markets_without_lag
from afterfill.operators.trades.snapshots import SNAPSHOT_DATE, get_end_of_day_snapshots
from afterfill.plans.trades import TradePlan
from afterfill.scope import FULL_SCOPE, Scope
from afterfill.sinks.files import publish_files, write_files
from afterfill.sinks.formats import FileFormat
from afterfill.sinks.loads import append_new_dates
from afterfill.sinks.logs import run_log, write_log
from afterfill.sinks.tables import Table
from afterfill.sources.inputs import Inputs
from afterfill.workspace import run_concurrently, materialize

# Placeholder for the sender code that BOAML assigns to each client.
DEFAULT_CLIENT_CODE = "CLNT"
# Fund feeds are delivered at market close; broker feeds follow once the trades have been validated.
CAPTURE_MODES = {
    "fund": ("fund_fills", "order_import", "platform"),
    "post_trade": ("boaml", "gs"),
}
FEED_NAMES = tuple(name for names in CAPTURE_MODES.values() for name in names)


@dataclass(frozen=True)
class Feed:
    """A feed's file format and the ``TradePlan`` step names for its rows, its excluded fills and their common source."""

    file_format: FileFormat
    rows: str
    left_out: str = "unknown_fund_trades"
    source: str = "fills"


def _build_feeds(client_code: str) -> dict[str, Feed]:
    return {
        "fund_fills": Feed(feed_files.FUND_FILLS_FILE, "fund_fills_feed"),
        "order_import": Feed(feed_files.ORDER_IMPORT_FILE, "order_import_feed"),
        "platform": Feed(feed_files.PLATFORM_FILE, "platform_feed"),
        "boaml": Feed(
            feed_files.build_boaml_file_format(client_code),
            "boaml_feed",
            "boaml_trades_without_account",
            "boaml_fills",
        ),
        "gs": Feed(
            feed_files.GS_FILE, "gs_feed", "gs_trades_without_account", "gs_fills"
        ),
    }


def _build_plan(inputs: Inputs, scope: Scope, remainder: RemainderPolicy) -> TradePlan:
    scope.forbid("brokers", because="a feed's files cover all brokers")
    return TradePlan(inputs, scope, remainder)


def deliver_feed(
    inputs: Inputs,
    output: str,
    feed: str,
    scope: Scope = FULL_SCOPE,
    client_code: str = DEFAULT_CLIENT_CODE,
    remainder: RemainderPolicy = RemainderPolicy.FIRST,
) -> DataFrame:
    """Write the files of one end-of-day feed and return its rows."""
    feed_config = _build_feeds(client_code)[feed]
    plan = _build_plan(inputs, scope, remainder).sharing(feed_config.source)
    with run_log(
        output,
        feed_config.file_format.name,
        **{feed_config.left_out: getattr(plan, feed_config.left_out)},
    ):
        feed_df = materialize(getattr(plan, feed_config.rows))
        write_files(
            feed_df,
            feed_config.file_format,
            output,
            scope,
            plan.closes.select("trade_date"),
        )
    return feed_df


def deliver_intraday_feed(
    inputs: Inputs,
    output: str,
    scope: Scope = FULL_SCOPE,
    variants: Sequence[str] = INTRADAY_VARIANTS,
    remainder: RemainderPolicy = RemainderPolicy.FIRST,
) -> DataFrame:
    """Write one intraday fills file per variant, account and trade date, and return the feed rows.

    Each file covers a whole account, so a run scoped to some funds also includes the funds that share their accounts.
    """
    plan = _build_plan(inputs, scope, remainder)
    funds = scope.restrict(plan.accounts, fund="fund").select("fund").distinct()
    accounts = attach_account(funds, plan.accounts, "'intraday'").select("account")
    feed = build_intraday_feed(plan.trades, plan.accounts, variants)
    scoped_feed = materialize(
        semi_join(feed, accounts, ["account"]).select(*feed.columns)
    )
    file_keys = with_columns(
        accounts, feed_variant=f"explode({array_literal(variants)})"
    )
    write_files(
        scoped_feed,
        feed_files.INTRADAY_FILE,
        output,
        scope,
        plan.closes.select("trade_date"),
        only=file_keys,
    )
    return scoped_feed


def archive_blotter(
    inputs: Inputs, output: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Append the end-of-day snapshots of completed days that are not yet archived, and return the archive.

    The end of ``scope``, or the latest snapshot date if it has none, is treated as the current, incomplete day.
    ``run_no`` identifies the run that archived each snapshot.
    """
    scope.forbid("funds", "brokers", because="a snapshot is archived whole")
    snapshots = inputs.table("blotter_snapshots")
    today = (
        scope.end
        or snapshots.selectExpr(f"max({SNAPSHOT_DATE})").first()[0]
        or date.min
    )
    archive = Table(inputs.spark, f"{output}/tables/blotter_archive", "snapshot_date")
    new_snapshots = get_end_of_day_snapshots(snapshots, today, archive.dates)
    append_new_dates(
        with_columns(new_snapshots, run_no=str(archive.version + 1)), archive
    )
    return archive.read()


def capture_trades(
    inputs: Inputs,
    output: str,
    scope: Scope = FULL_SCOPE,
    modes: Sequence[str] = tuple(CAPTURE_MODES),
    client_code: str = DEFAULT_CLIENT_CODE,
    remainder: RemainderPolicy = RemainderPolicy.FIRST,
) -> DataFrame:
    """Store the allocated trades for the dates in ``scope``, deliver the feeds for ``modes``, and archive the blotter.

    Returns a manifest with the record count and total quantity delivered per feed, trade date and fund.
    """
    spark = inputs.spark
    plan = _build_plan(inputs, scope, remainder).sharing("checked_trades")
    selected_names = {name for mode in modes for name in CAPTURE_MODES[mode]}
    feeds = [
        feed
        for name, feed in _build_feeds(client_code).items()
        if name in selected_names
    ]

    def deliver_feeds() -> DataFrame:
        def render(feed: Feed) -> DataFrame:
            return materialize(
                feed.file_format.render(
                    getattr(plan, feed.rows), "trade_date", "fund", "quantity"
                )
            )

        records = union_by_name(
            run_concurrently(spark, *(partial(render, feed) for feed in feeds))
        )
        publish_files(
            records,
            [feed.file_format for feed in feeds],
            output,
            scope,
            plan.closes.select("trade_date"),
        )
        return records

    def store_trades() -> None:
        table = Table(spark, f"{output}/tables/trades", "trade_date", sort_by=("fund",))
        table.replace_dates(plan.trade_table, scope.days)

    def log_exceptions() -> None:
        exceptions = {
            name: getattr(plan, name)
            for name in ("rejected_orders", *(feed.left_out for feed in feeds))
        }
        write_log(
            output,
            "trade_capture",
            **exceptions,
            markets_without_lag=markets_without_lag(plan.trades),
        )

    archive_task = partial(archive_blotter, inputs, output, Scope(end=scope.end))
    delivered, *_ = run_concurrently(
        spark, deliver_feeds, store_trades, log_exceptions, archive_task
    )
    return aggregate_by(
        delivered.withColumnRenamed("format_name", "feed"),
        ["feed", "trade_date", "fund"],
        record_count="count(*)",
        total_quantity="CAST(coalesce(sum(quantity), 0) AS decimal(20,4))",
    )
