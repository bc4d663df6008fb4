"""Check that daily runs read only the data they need and parse each report once, without shuffling its bytes."""

import pytest

from afterfill.jobs.holdings import load_holdings, load_spread_history
from afterfill.operators.cash.brokers import UNWIND_KINDS
from afterfill.operators.relational import frames
from afterfill.operators.trades.snapshots import get_end_of_day_snapshots
from afterfill.plans.cash import CashPlan
from afterfill.plans.holdings import SpreadPlan
from afterfill.scope import Scope
from afterfill.sinks.tables import Table
from afterfill.sources.archive import scan_archive
from afterfill.sources.inputs import Inputs
from tests.builders import accounts, day, make_inputs, report
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.plans import get_query_plan, find_plan_nodes

FRIDAY_SCOPE = Scope(start=day("11-01"), end=day("11-01"))
BASE_LOT = {
    "account": "OURS",
    "sedol": "SEDOL17",
    "quantity": "5",
    "long_spread": "0.5",
    "short_spread": "0",
}


def test_fund_and_date_filters_are_pushed_down_as_path_range(spark, folder):
    scope = Scope(("FND_A", "FND_B"), None, FRIDAY_SCOPE.start, FRIDAY_SCOPE.end)
    [scan] = find_plan_nodes(
        get_query_plan(
            scan_archive(Inputs(spark, folder).table("report_files"), scope)
        ),
        "Scan parquet",
    )
    assert (
        "And(GreaterThanOrEqual(file_path,FND_B/20241101),LessThan(file_path,FND_B/202411010))"
        in scan
    )


def test_date_partitioned_archive_uses_partition_pruning(spark, tmp_path):
    inputs = make_inputs(
        spark,
        report_files=[report("jpm_rates", date, []) for date in ("10-31", "11-01")],
    )
    dated_df = scan_archive(inputs.table("report_files")).drop(
        "fund", "broker", "file_name", "kind"
    )
    dated_df.write.partitionBy("report_date").parquet(
        str(tmp_path / "report_files.parquet")
    )
    archive = scan_archive(
        Inputs(spark, str(tmp_path)).table("report_files"), FRIDAY_SCOPE
    )
    assert (
        "2024-11-01"
        in get_query_plan(archive).partition("PartitionFilters")[2].splitlines()[0]
    )
    assert archive.count() == 1


def test_daily_cash_run_pushes_date_filter_down_to_book_scan(spark, folder):
    [scan] = find_plan_nodes(
        get_query_plan(CashPlan(Inputs(spark, folder), FRIDAY_SCOPE).book_dividends),
        "Scan parquet",
    )
    assert (
        "And(GreaterThanOrEqual(date_settle,2024-10-25),LessThanOrEqual(date_settle,2024-11-01))"
        in scan
    )


def test_scans_only_dates_missing_from_blotter_archive(spark, folder):
    archived_days = Scope(start=day("10-01"), end=day("10-30")).days
    unarchived_df = get_end_of_day_snapshots(
        Inputs(spark, folder).table("blotter_snapshots"), day("11-01"), archived_days
    )
    scans = find_plan_nodes(get_query_plan(unarchived_df), "Scan parquet")
    assert scans and all(
        "GreaterThanOrEqual(snapshot_at,2024-10-31T00:00)" in scan for scan in scans
    )


def test_old_ticket_reads_only_reports_for_its_fund_and_trade_date(spark):
    ticket = {
        "fund": "FND_A",
        "prime": "GS",
        "event_name": "close trade",
        "on_swap": "SWAP",
        "bb_code": "A",
    }
    files = [
        report("gs_activity", date, [], fund)
        for date in ("01-05", "06-05", "10-31")
        for fund in ("FND_A", "FND_B")
    ]
    tickets = [{**ticket, "trade_date": "01-05", "date_settle": "11-01"}]
    lines = CashPlan(
        make_inputs(spark, report_files=files, cash_tickets=tickets), FRIDAY_SCOPE
    ).report_lines
    assert collect_sorted_rows(lines, "fund", "month(report_date)") == [
        ("FND_A", 1),
        ("FND_A", 10),
        ("FND_B", 10),
    ]


def test_fund_with_report_gap_reads_only_its_fallback_report(spark):
    files = [
        report(kind, "01-05", [BASE_LOT], fund)
        for kind in ("boaml_rates", "ubs_rates")
        for fund in ("FND_A", "FND_B")
    ]
    files += [
        report("boaml_rates", date, [BASE_LOT], "FND_B") for date in ("06-05", "11-01")
    ]
    lines = SpreadPlan(
        make_inputs(spark, report_files=[*files, report("boaml_rates", "11-01", [])]),
        FRIDAY_SCOPE,
    ).rate_lines
    assert set(
        collect_sorted_rows(lines.filter("month(report_date) < 11"), "file_path")
    ) == {(files[0]["file_path"],)}


def test_daily_spread_load_does_not_rewrite_other_partitions(spark, tmp_path):
    files = [report("boaml_extract", date, [BASE_LOT]) for date in ("10-31", "11-01")]
    inputs = make_inputs(
        spark, report_files=files, fund_accounts=accounts("FND_A", "BOAML report OURS")
    )
    before, after = (
        set(load_spread_history(inputs, str(tmp_path), scope).inputFiles())
        for scope in (Scope(), FRIDAY_SCOPE)
    )
    assert ["2024-10-31" in file for file in before & after] == [True] and len(
        after
    ) == 2


def test_daily_load_continues_id_sequence_without_reading_earlier_partitions(
    spark, tmp_path
):
    dates = ("10-30", "10-31", "11-01")
    files = [
        report("ubs_swap", date, [{**BASE_LOT, "name": "A LTD"}]) for date in dates
    ]
    inputs = make_inputs(
        spark, report_files=files, fund_accounts=accounts("FND_A", "UBS report OURS")
    )
    for date in dates[:2]:
        load_holdings(inputs, str(tmp_path), Scope(start=day(date), end=day(date)))
    for part_file in (tmp_path / "tables/holdings").rglob("part-*.parquet"):
        part_file.write_text("corrupted for the test, so that reading it fails")
    load_holdings(inputs, str(tmp_path), FRIDAY_SCOPE)
    assert collect_sorted_rows(
        Table(spark, str(tmp_path / "tables/holdings")).read(FRIDAY_SCOPE.days), "h_ref"
    ) == [(3,)]


@pytest.fixture
def large_input(monkeypatch):
    """Set the size threshold to zero so the sample tables are treated as large inputs."""
    monkeypatch.setattr(frames, "_MAX_SMALL_BYTES", 0)


def test_large_archive_is_parsed_once_without_shuffling_file_bytes(
    spark, folder, brute_force, large_input
):
    breaks = CashPlan(Inputs(spark, folder), kinds=UNWIND_KINDS).unwind_breaks
    plan = get_query_plan(breaks)
    exchanges = find_plan_nodes(plan, "Exchange") + find_plan_nodes(
        plan, "BroadcastExchange"
    )
    assert exchanges and not any("file_bytes" in exchange for exchange in exchanges)
    assert len(find_plan_nodes(plan, "MapInArrow")) == 1
    assert_same_rows(breaks, brute_force.reconcile_unwinds)
