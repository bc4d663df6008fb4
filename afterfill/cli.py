"""Command-line interface: ``python -m afterfill <job> --tables DIR --output DIR [options]``."""

import argparse
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from afterfill.jobs import cash, holdings, inbox, mail, month_end, register, trades
from afterfill.operators.mail.versions import INTAKE_MODES
from afterfill.operators.relational.frames import union_by_name
from afterfill.operators.trades.allocation import RemainderPolicy
from afterfill.operators.trades.feeds import INTRADAY_VARIANTS
from afterfill.scope import Scope
from afterfill.session import build_session
from afterfill.sources.exports import read_blotter_dumps, unpivot_fx
from afterfill.sources.folders import read_folder_tree
from afterfill.sources.inputs import Inputs
from afterfill.streaming.base import StreamJob
from afterfill.streaming.cash_breaks import CashBreaksJob
from afterfill.streaming.intraday_fills import IntradayFillsJob
from afterfill.streaming.report_intake import ReportIntakeJob

_CLIENT_CODE_OPTION = {"help": "the sender code that BOAML assigned"}
_TOLERANCE_OPTION = {"--tolerance": {"type": Decimal, "help": "in US dollars"}}
_LAST_WEEKDAY_OPTION = {
    "action": "store_true",
    "help": "look for GS's reset interest on a month's last weekday",
}
_REMAINDER_OPTION = {
    "--spread-remainder": {
        "action": "store_const",
        "dest": "remainder",
        "const": RemainderPolicy.SPREAD,
        "help": "hand out left-over shares a lot per fund, instead of all to one",
    }
}
_DATE_OPTION = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

# Maps each command to its job function and job-specific options. Each option sets the job parameter of the same name.
JOBS: dict[str, tuple[Callable[..., DataFrame], dict[str, dict]]] = {
    "load-holdings": (holdings.load_holdings, {}),
    "reload-holdings": (holdings.reload_holdings, {}),
    "spread-history": (holdings.load_spread_history, {}),
    "reconcile-positions": (holdings.reconcile_positions, {}),
    "estimate-spreads": (holdings.estimate_missing_spreads, {}),
    "reconcile-cash": (
        cash.reconcile_cash,
        {**_TOLERANCE_OPTION, "--last-weekday": _LAST_WEEKDAY_OPTION},
    ),
    "update-break-register": (register.update_break_register, _TOLERANCE_OPTION),
    "ingest-reports": (inbox.ingest_broker_reports, {}),
    "reconcile-inbox-unwinds": (inbox.reconcile_inbox_unwinds, _TOLERANCE_OPTION),
    "cash-balances": (cash.load_cash_balances, {}),
    "load-margin": (cash.load_margin, {}),
    "reconcile-swap-valuation": (month_end.reconcile_swap_valuation, {}),
    "reconcile-physical-valuation": (month_end.reconcile_physical_valuation, {}),
    "reconcile-nav-swaps": (month_end.reconcile_nav_swaps, {}),
    "reconcile-nav-accruals": (month_end.reconcile_nav_accruals, {}),
    "capture-trades": (
        trades.capture_trades,
        {
            "--modes": {"nargs": "+", "choices": trades.CAPTURE_MODES},
            "--client-code": _CLIENT_CODE_OPTION,
            **_REMAINDER_OPTION,
        },
    ),
    "deliver-feed": (
        trades.deliver_feed,
        {
            "--feed": {"required": True, "choices": trades.FEED_NAMES},
            "--client-code": _CLIENT_CODE_OPTION,
            **_REMAINDER_OPTION,
        },
    ),
    "intraday-feed": (
        trades.deliver_intraday_feed,
        {
            "--variants": {"nargs": "+", "choices": INTRADAY_VARIANTS},
            **_REMAINDER_OPTION,
        },
    ),
    "archive-blotter": (trades.archive_blotter, {}),
    "take-in-mail": (
        mail.take_in_mail,
        {"--modes": {"nargs": "+", "choices": INTAKE_MODES}},
    ),
}
STREAMS: dict[str, type[StreamJob]] = {
    "stream-intraday-fills": IntradayFillsJob,
    "stream-report-intake": ReportIntakeJob,
    "stream-cash-breaks": CashBreaksJob,
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="afterfill", description="Post-trade jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="job")

    def add_command(name: str, handler: object) -> argparse.ArgumentParser:
        summary = handler.__doc__.splitlines()[0].replace("``", "")
        command = subparsers.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        command.add_argument(
            "--tables",
            required=True,
            help="folder holding the input tables as <name>.parquet",
        )
        command.add_argument(
            "--output",
            required=True,
            help="folder for tables, delivered files and logs",
        )
        command.add_argument(
            "--result", help="new folder in which to save the job's result as Parquet"
        )
        return command

    for name, (job, options) in JOBS.items():
        command = add_command(name, job)
        command.add_argument(
            "--reports",
            help="read reports from this folder tree instead of the report_files table",
        )
        command.add_argument(
            "--oldest-report",
            help="leave earlier folders of that tree unlisted",
            **_DATE_OPTION
        )
        command.add_argument(
            "--inbox",
            help="read the broker inbox from this folder tree instead of its table",
        )
        command.add_argument(
            "--fx",
            help="a Parquet table of more rates: a row per date, a column per currency",
        )
        command.add_argument(
            "--blotter",
            help="read snapshots from this folder of CSV dumps instead of their table",
        )
        command.add_argument("--funds", nargs="+")
        command.add_argument("--brokers", nargs="+")
        command.add_argument(
            "--date", help="shorthand for equal --start and --end", **_DATE_OPTION
        )
        command.add_argument("--start", **_DATE_OPTION)
        command.add_argument("--end", **_DATE_OPTION)
        for flag, settings in options.items():
            command.add_argument(flag, **settings)
    for name, stream_cls in STREAMS.items():
        command = add_command(name, stream_cls)
        command.add_argument(
            "--every",
            help="keep running at this interval, such as '1 minute'; else catch up and stop",
        )
        if stream_cls is IntradayFillsJob:
            command.add_argument(
                "--files",
                action="store_true",
                help="also write the accounts' fills files",
            )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the parsed command and return its result."""
    options = {name: value for name, value in vars(args).items() if name != "result"}
    command = options.pop("command")
    output = options.pop("output")
    inputs = Inputs(spark, options.pop("tables"))
    if command in STREAMS:
        trigger_interval = options.pop("every", None)
        stream = STREAMS[command](inputs, output, **options)
        if trigger_interval:
            stream.start(processingTime=trigger_interval).awaitTermination()
        return stream.catch_up()

    scope_filters = {
        key: tuple(options.pop(key)) for key in ("funds", "brokers") if key in options
    }
    run_date = options.pop("date", None)
    scope = Scope(
        **scope_filters,
        start=options.pop("start", run_date),
        end=options.pop("end", run_date)
    )
    # Some jobs read reports from before the start date, with a lookback that depends on the data.
    lookback_scope = replace(scope, start=options.pop("oldest_report", None))
    if "reports" in options:
        inputs = inputs.replacing(
            report_files=read_folder_tree(spark, options.pop("reports"), lookback_scope)
        )
    if "inbox" in options:
        inputs = inputs.replacing(
            broker_inbox=read_folder_tree(spark, options.pop("inbox"), scope)
        )
    if "blotter" in options:
        inputs = inputs.replacing(
            blotter_snapshots=read_blotter_dumps(spark, options.pop("blotter"))
        )
    if "fx" in options:
        fx_rates = unpivot_fx(spark.read.parquet(options.pop("fx")))
        inputs = inputs.replacing(
            ref_data=union_by_name([inputs.table("ref_data"), fx_rates])
        )
    return JOBS[command][0](inputs, output, scope=scope, **options)


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    result = run(build_session(), args)
    if "result" in args:
        result.write.parquet(args.result)
    else:
        result.show()
