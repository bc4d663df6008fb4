"""Tests that streaming results match the batch jobs regardless of arrival order, batching and restarts."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from afterfill.queries.mail import stream_report_intake
from afterfill.queries.sql import build_statement
from afterfill.sinks.tables import Table
from afterfill.sources.inputs import Inputs
from afterfill.sources.schemas import SCHEMAS
from afterfill.streaming.cash_breaks import CashBreaksJob
from afterfill.streaming.intraday_fills import IntradayFillsJob
from afterfill.streaming.report_intake import ReportIntakeJob
from tests.builders import (
    accounts,
    append_parquet_file,
    day,
    read_all_files,
    make_inputs,
    listing,
    make_mail_message,
    order,
    report,
)
from tests.comparing import assert_same_rows, collect_sorted_rows


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that appends batches to the source and runs a new job instance, simulating a restart."""

    def run_job(job_class, static_inputs, *batches, **options):
        for batch in batches:
            append_parquet_file(tmp_path / "in", job_class.source, batch)
        tables = {
            name: static_inputs.table(name)
            for name in SCHEMAS
            if name != job_class.source
        }
        return job_class(
            Inputs(spark, str(tmp_path / "in"), **tables),
            str(tmp_path / "out"),
            **options,
        ).catch_up(files_per_batch=1)

    return run_job


@pytest.fixture
def stop_before_publishing(monkeypatch):
    """Return a function that makes the next commit to the named table fail, simulating a job crash."""

    def inject_failure(table_name):
        original_publish = Table._publish

        def failing_publish(table, *args):
            if table.path.endswith(table_name):
                monkeypatch.undo()
                raise RuntimeError("stopped")
            original_publish(table, *args)

        monkeypatch.setattr(Table, "_publish", failing_publish)

    return inject_failure


def split_table_randomly(folder, table_name):
    arrow_table = pq.read_table(f"{folder}/{table_name}.parquet")
    indices = random.Random(5).sample(range(arrow_table.num_rows), arrow_table.num_rows)
    return arrow_table.take(indices[::2]), arrow_table.take(indices[1::2])


def test_streaming_fills_match_batch_feed(spark, folder, duck, feed):
    result_df = feed(
        IntradayFillsJob,
        Inputs(spark, folder),
        *split_table_randomly(folder, "blotter_snapshots"),
    )
    assert_same_rows(
        result_df,
        duck.sql(build_statement("current_intraday_fills"))
        .to_arrow_table()
        .to_pylist(),
    )


def test_newer_snapshot_clears_market_and_stale_snapshot_is_ignored(
    spark, feed, stop_before_publishing
):
    static_inputs = make_inputs(
        spark, fund_accounts=accounts("FND_A", "GS intraday 003")
    )
    initial_df = feed(
        IntradayFillsJob,
        static_inputs,
        [order(1, "10-21 15:00"), order(2, "10-21 15:00", exchange="JP")],
    )
    assert collect_sorted_rows(initial_df, "emsx_sequence") == [(1,), (2,)]
    stop_before_publishing("intraday_fills")
    with pytest.raises(StreamingQueryException):
        feed(
            IntradayFillsJob,
            static_inputs,
            [
                order(2, "10-21 17:00", exchange="JP", day_fill=1),
                order(3, "10-21 09:00"),
            ],
        )
    assert collect_sorted_rows(
        feed(IntradayFillsJob, static_inputs), "emsx_sequence", "quantity"
    ) == [(2, 100)]


def test_stream_keeps_fills_file_up_to_date(spark, feed, tmp_path):
    static_inputs = make_inputs(
        spark, fund_accounts=accounts("FND_A", "GS intraday 003")
    )
    for snapshot, expected_line_count in (
        (order(1, "10-21 15:00"), 2),
        (order(1, "10-21 16:00", status="CANCEL"), 1),
    ):
        feed(IntradayFillsJob, static_inputs, [snapshot], files=True)
        assert (
            read_all_files(tmp_path / "out/intraday")["003/filled_20241021.csv"].count(
                b"\n"
            )
            == expected_line_count
        )


def test_single_report_batch_reads_only_affected_partitions(spark, feed, monkeypatch):
    def make_settlement_report(trade_date, settle_date):
        line = {
            "level": "Trade",
            "event": "Unwind",
            "bb_code": "A",
            "amount": 50,
            "trade_date": f"2024-{trade_date}",
        }
        return report(
            "jpm_settle", trade_date, [{**line, "settle_date": f"2024-{settle_date}"}]
        )

    static_inputs = make_inputs(spark)
    dates_read = set()
    original_read = Table.read
    feed(
        CashBreaksJob,
        static_inputs,
        [
            make_settlement_report("07-01", "07-02"),
            make_settlement_report("08-01", "08-02"),
        ],
    )

    def spy_read(table, dates=None):
        dates_read.update(table.dates if dates is None else dates)
        return original_read(table, dates)

    monkeypatch.setattr(
        Table,
        "read",
        lambda table, *dates: (spy_read if "lines" in table.path else original_read)(
            table, *dates
        ),
    )
    assert (
        feed(
            CashBreaksJob, static_inputs, [make_settlement_report("10-01", "10-02")]
        ).count()
        == 3
    )
    assert dates_read == {day("10-01")}


def test_streaming_breaks_match_batch_reconciliation(spark, folder, brute_force, feed):
    result_df = feed(
        CashBreaksJob,
        Inputs(spark, folder),
        *split_table_randomly(folder, "report_files"),
    )
    assert_same_rows(result_df, brute_force.stream_cash_breaks)


def test_breaks_close_and_reopen_as_reports_arrive(spark, feed, stop_before_publishing):
    ticket = {
        "fund": "FND_A",
        "prime": "UBS",
        "event_name": "close trade",
        "on_swap": "SWAP",
        "bb_code": "A",
    }
    static_inputs = make_inputs(
        spark,
        cash_tickets=[
            {**ticket, "trade_date": "10-30", "date_settle": "11-01", "cash_local": 100}
        ],
        fund_accounts=accounts("FND_A", "UBS report OURS"),
        traded_lines=[listing("A", ric="A.R")],
    )
    cash_flow = {
        "account": "OURS",
        "settle_date": "11/01/2024",
        "ref": "T1",
        "ric": "A.R",
        "amount": 100,
    }
    expected_breaks = [("BROKER_MISSING",)]
    assert (
        collect_sorted_rows(
            feed(
                CashBreaksJob,
                static_inputs,
                [report("ubs_settle", "10-30", [cash_flow], version=2)],
            ),
            "status",
        )
        == expected_breaks
    )
    late_reports = [
        report("ubs_activity", "10-30", [{"ref": "T1", "trade_date": "10/30/2024"}]),
        report("ubs_settle", "10-30", [cash_flow] * 2),
    ]
    assert collect_sorted_rows(feed(CashBreaksJob, static_inputs, late_reports)) == []
    stop_before_publishing("settlement_lines")
    with pytest.raises(StreamingQueryException):
        feed(
            CashBreaksJob, static_inputs, [report("ubs_settle", "10-30", [], version=3)]
        )
    assert (
        collect_sorted_rows(feed(CashBreaksJob, static_inputs), "status")
        == expected_breaks
    )


def test_each_expected_recap_is_ingested_exactly_once(spark, folder, brute_force):
    columns = "folder report_name mail_date message_id attachment_no sha256"
    candidates = {
        row.key(columns)
        for row in brute_force.filter_attachments
        if row.rule_kind == "recap_rule"
    }
    ingested_rows = collect_sorted_rows(
        stream_report_intake(spark, folder), *columns.split()
    )
    assert set(ingested_rows) <= candidates
    assert [row[:2] for row in ingested_rows] == sorted({row[:2] for row in candidates})


def test_ingested_recap_is_never_overwritten(
    spark, feed, tmp_path, stop_before_publishing
):
    static_inputs = make_inputs(
        spark,
        ref_data=[
            {"ref_kind": "recap_rule", "title": "Recap", "broker": "GS", "dest": "all"}
        ],
    )
    # The messages below are synthetic.
    stop_before_publishing("landed_recaps")
    with pytest.raises(StreamingQueryException):
        feed(
            ReportIntakeJob,
            static_inputs,
            [make_mail_message("Recap 20241022", "10-22 09:00", {"a.csv": b"first"})],
        )
    late_messages = [
        make_mail_message("Recap 20241022", "10-22 08:00", {"a.csv": b"second"}),
        make_mail_message("Recap 20241001", "10-01 09:00", {"a.csv": b"late"}),
    ]
    assert feed(ReportIntakeJob, static_inputs, late_messages).count() == 2
    assert read_all_files(tmp_path / "out/recaps") == {
        "all/20241022/GS/Recap 20241022 - a.csv": b"first",
        "all/20241001/GS/Recap 20241001 - a.csv": b"late",
    }
