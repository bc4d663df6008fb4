"""Tests for the command-line interface and shared directory configuration."""

from types import SimpleNamespace

import pytest

from afterfill.cli import JOBS, STREAMS, build_parser, run
from afterfill.scope import Scope
from afterfill.sinks.tables import Table
from afterfill.sources.schemas import SCHEMAS
from afterfill.workspace import get_shared_folder
from tests.builders import accounts, append_parquet_file, day, listing, order, report
from tests.comparing import collect_sorted_rows


def test_job_reads_report_directory_with_fund_and_date_filters(spark, tmp_path):
    append_parquet_file(
        tmp_path / "tables", "fund_accounts", accounts("FND_A", "UBS report OURS")
    )
    for date, fund in (("10-30", "FND_A"), ("10-31", "FND_A"), ("10-31", "FND_B")):
        file = report(
            "ubs_balance",
            date,
            [{"account": "OURS", "currency": "USD", "balance": date[-2:]}],
            fund,
        )
        path = tmp_path / "reports" / file["file_path"]
        path.parent.mkdir(parents=True)
        path.write_bytes(file["file_bytes"])
    path_args = [
        arg
        for name in ("tables", "reports", "output")
        for arg in (f"--{name}", str(tmp_path / name))
    ]
    args = build_parser().parse_args(
        ["cash-balances", *path_args, "--funds", "FND_A", "--date", "2024-10-31"]
    )
    assert collect_sorted_rows(
        run(spark, args).filter("currency = 'USD'"), "fund", "balance"
    ) == [("FND_A", 31)]


def test_trade_capture_accepts_wide_format_fx_rates_and_spreads_remainder(
    spark, tmp_path
):
    split_order = order(1, custom_note1="A:1;B:1;C:1", amount=500, day_fill=500)
    tables = {
        "blotter_snapshots": [split_order],
        "traded_lines": [listing("AAA HK", currency="HKD", lot_size=100)],
    }
    for name in SCHEMAS:
        append_parquet_file(tmp_path / "tables", name, tables.get(name, ()))
    spark.sql("SELECT DATE '2024-10-21' AS date, 7.8D AS XRATE_USDHKD").write.parquet(
        str(tmp_path / "fx")
    )
    path_args = [
        arg
        for name in ("tables", "fx", "output")
        for arg in (f"--{name}", str(tmp_path / name))
    ]
    run(
        spark,
        build_parser().parse_args(
            [
                "capture-trades",
                *path_args,
                "--spread-remainder",
                "--modes",
                "post_trade",
            ]
        ),
    )
    trades = Table(spark, str(tmp_path / "output/tables/trades")).read()
    assert collect_sorted_rows(trades, "shares", "fx") == [
        (100, 7.8),
        (200, 7.8),
        (200, 7.8),
    ]


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in (*JOBS, *STREAMS))


def test_rejects_reversed_date_range():
    with pytest.raises(ValueError, match="after end"):
        Scope(start=day("02-01"), end=day("01-01"))


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
