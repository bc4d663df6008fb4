"""Tests for the trade pipeline, from a small blotter through to the delivered feeds."""

from dataclasses import replace

import pytest

from afterfill.jobs.trades import (
    archive_blotter,
    capture_trades,
    deliver_feed,
    deliver_intraday_feed,
)
from afterfill.operators.trades.charges import trade_charges
from afterfill.operators.trades.order_numbers import assign_order_refs
from afterfill.operators.trades.settlement import attach_settlement_dates
from afterfill.plans.trades import TradePlan
from afterfill.scope import Scope
from afterfill.sinks.tables import Table
from tests.builders import (
    accounts,
    day,
    read_all_files,
    make_inputs,
    listing,
    read_run_log,
    order,
    read_csv,
    table,
)
from tests.comparing import collect_sorted_rows

MONDAY_SCOPE = Scope(start=day("10-21"), end=day("10-21"))
RATE_CARD = {
    "ref_kind": "rate_card",
    "ref_date": "10-01",
    "account": "DEFAULT",
    "product": "stock",
    "market": "HK",
}
RATES = {"commission": 0.001, "fees_buy": 0.002, "fees_sell": 0.003}
NOTES = '#R1|buy, "slowly" 成交'
ORDERS = [
    order(1, notes=NOTES, custom_note1="A:100;B:100", amount=200, day_fill=200),
    order(2, broker="BOAML", side="SHRT", sedol="B0YBKJ7"),
    order(3, account="FND_TYPO", broker="MS"),
    order(4, custom_note1="A:1;B:x"),
    order(5, exchange="ZZ"),
    order(6, at="10-22 15:00", date=20241022),
]
DESK_TABLES = {
    "manual_tickets": [
        {
            "trade_date": "10-21",
            "entered_at": "10-21 09:00",
            "portfolio": "FND_A ",
            "bb_code": "HKD CURNCY",
            "quantity": 5.5,
        }
    ],
    "traded_lines": [listing("AAA HK", currency="HKD", lot_size=100)],
    "fund_accounts": accounts(
        "FND_A", "GS physical 001", "BOAML physical 002", "GS intraday 003"
    )
    + accounts("FND_B", "MS swap 9"),
    "ref_data": [
        *(
            {"ref_kind": "prime_alias", "match_text": prime, "broker": prime}
            for prime in ("GS", "BOAML")
        ),
        *({**RATE_CARD, **RATES, "broker": prime} for prime in ("GS", "BOAML")),
    ],
}


@pytest.fixture(scope="module")
def captured(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("captured")
    return output_dir, collect_sorted_rows(
        capture_trades(
            make_inputs(spark, blotter_snapshots=ORDERS, **DESK_TABLES),
            str(output_dir),
            MONDAY_SCOPE,
        )
    )


def test_selects_closing_snapshot_per_market(spark):
    snapshots = [
        *(order(1, "10-21 16:09:59", exchange="JP", day_fill=10) for _ in range(2)),
        order(2, "10-21 16:09:59"),
        order(1, "10-21 16:10:00", exchange="JP", day_fill=20),
        order(3, "10-21 16:10:00", status="CANCEL"),
        order(4, "10-21 16:10:00", exchange="NO", day_fill=30),
        order(5, "10-26 06:00:00", exchange="US"),
    ]
    closing_df = TradePlan(make_inputs(spark, blotter_snapshots=snapshots)).closing
    assert collect_sorted_rows(
        closing_df, "emsx_sequence", "market", "emsx_day_fill"
    ) == [(1, "JP", 10), (3, "HK", 100), (4, "NO", 30)]


def test_parses_custom_notes_with_fallbacks(spark):
    snapshots = [
        order(1, custom_note2="MS|UBS|COVR|desk1", custom_note3="SELL"),
        order(2, custom_note2="MS|", custom_note4="ignored"),
        order(3, custom_note2="MS", custom_note3="SHORT", custom_note4="CS"),
        order(4, broker="MLCO", custom_note3="sell", account=None, port_name="FND_P"),
    ]
    broker_codes = [
        {"ref_kind": "broker_code", "match_text": "MLCO", "broker": broker}
        for broker in ("BOAML", "OTHER")
    ]
    decoded_df = TradePlan(
        make_inputs(spark, blotter_snapshots=snapshots, ref_data=broker_codes)
    ).decoded
    assert collect_sorted_rows(
        decoded_df, "emsx_sequence", "account", "prime", "exec_broker", "side", "trader"
    ) == [
        (1, "FND_A", "MS", "UBS", "C", "desk1"),
        (2, "FND_A", "MS", "", None, None),
        (3, "FND_A", "MS", "CS", "H", None),
        (4, "FND_P", "MLCO", "BOAML", "B", None),
    ]


def test_enriches_rolled_future_from_underlying(spark):
    future = {
        "line_kind": "future",
        "bb_code_traded": "X=Z4 IS Equity",
        "z_bb_code": "X IN Equity",
        "multiplier": 250.0,
    }
    listings = [listing("X IN", z_sedol="S1", sec_name="X LTD", currency="INR"), future]
    orders = [order(1, ticker="X=Z4 IS Equity"), order(2, ticker=None)]
    enriched_df = TradePlan(
        make_inputs(spark, blotter_snapshots=orders, traded_lines=listings)
    ).enriched
    expected = [(None, None, None, None, 1), ("X IN Equity", "S1", None, "INR", 250)]
    assert (
        collect_sorted_rows(
            enriched_df, "z_bb_code", "z_sedol", "name", "currency", "multiplier"
        )
        == expected
    )


def test_counted_and_rolled_settlement_dates_adjust_for_holidays(spark):
    holidays_by_market = {
        "HK": ["10-14", "10-10", "10-10", "10-09"],
        "JP": ["10-11", "10-12"],
        "CN_A": ["10-10"],
    }
    holidays = [
        {"ref_kind": "holiday", "market": market, "ref_date": holiday}
        for market in holidays_by_market
        for holiday in holidays_by_market[market]
    ]
    trades_df = spark.createDataFrame(
        [(day("10-09"), market) for market in "CN HK JP NO PH".split()],
        ["trade_date", "market"],
    )
    result_df = attach_settlement_dates(trades_df, table(spark, "ref_data", holidays))
    expected = [
        ("CN", 9, 9),
        ("HK", 15, 11),
        ("JP", 15, 14),
        ("NO", None, None),
        ("PH", 14, 14),
    ]
    assert (
        collect_sorted_rows(
            result_df, "market", "day(counted_date)", "day(rolled_date)"
        )
        == expected
    )


def test_charges_depend_on_side_and_effective_rate_card(spark):
    rate_cards = [
        {**RATE_CARD, **RATES, "broker": "GS"},
        {**RATE_CARD, **RATES, "broker": "MS", "ref_date": "11-01"},
    ]
    dates_and_sides = [("10-21", "C"), ("10-21", "S"), ("10-21", None), ("11-01", "B")]
    trades_df = spark.createDataFrame(
        [
            (day(trade_date), side, "HK", "GS", 10_000.0)
            for trade_date, side in dates_and_sides
        ],
        "trade_date side market card_broker principal".split(),
    )
    charges = collect_sorted_rows(
        trade_charges(trades_df, table(spark, "ref_data", rate_cards)),
        "side",
        "commission",
        "net_amount",
    )
    assert charges == [
        (None, 10, None),
        ("B", None, None),
        ("C", 10, 10_030),
        ("S", 10, 9_960),
    ]


def test_duplicate_references_get_letter_suffixes_across_id_blocks(spark):
    fills_df = spark.range(30).selectExpr(
        "DATE '2024-10-21' AS trade_date",
        "id * 50000 AS emsx_sequence",
        "1 AS leg_no",
        "IF(id < 29, '#R|x', '#|x') AS notes",
    )
    order_numbers = [
        number
        for _, number in collect_sorted_rows(
            assign_order_refs(fills_df), "emsx_sequence", "order_number"
        )
    ]
    assert order_numbers[:3] + order_numbers[25:] == [
        "R",
        "Rb",
        "Rc",
        "Rz",
        "Raa",
        "Rab",
        "Rac",
        "1450000",
    ]


def test_suffixes_avoid_collisions_with_references_and_assigned_numbers(spark):
    references = ["R", "R", "Rb", "Rb", "Ra", "Ra", *["R"] * 25, "Ra", "S", "S"]
    fills_df = spark.createDataFrame(
        enumerate(references), "emsx_sequence bigint, notes string"
    )
    numbered_df = assign_order_refs(
        fills_df.selectExpr("*", "DATE '2024-10-21' AS trade_date", "1 AS leg_no")
    )
    order_numbers = [
        number
        for _, number in collect_sorted_rows(
            numbered_df, "emsx_sequence", "order_number"
        )
    ]
    assert (
        order_numbers[:7] + order_numbers[-6:]
        == "R Rc Rb Rbb Ra Rab Rd Rz Raa Rac Rad S Sb".split()
    )


def test_manifest_reports_totals_per_feed_and_fund(captured):
    assert [(feed.removeprefix("feed_"), *rest) for feed, _, *rest in captured[1]] == [
        ("boaml", "FND_A", 1, 100),
        ("fund_fills", "FND_A", 3, 205.5),
        ("fund_fills", "FND_B", 1, 100),
        ("gs", "FND_A", 1, 100),
        ("order_import", "FND_A", 2, 200),
        ("order_import", "FND_B", 1, 100),
        ("platform", "FND_A", 3, 205.5),
        ("platform", "FND_B", 1, 100),
    ]


def test_fund_files_match_recipient_formats(captured):
    fund_dir = captured[0] / "funds" / "FND_A"
    fills, order_imports, platform_trades = (
        read_csv(fund_dir / f"{name}_20241021.csv")
        for name in ("fills", "order_import", "platform_trades")
    )
    assert [
        list(map(len, rows)) for rows in (fills, order_imports, platform_trades)
    ] == [[21] * 4, [15] * 2, [18] * 4]
    ticket = dict(zip(fills[0], fills[-1]))
    assert (ticket["Ticker & Exc"], ticket["Full Net Amt"], ticket["allocation"]) == (
        "",
        "5.5",
        "FND_A:5",
    )
    assert (order_imports[0][6], order_imports[0][11]) == ("GSI", NOTES)
    assert [row[0] for row in platform_trades] == [
        "ClientOrderID",
        "1",
        "2",
        "20241021000",
    ]


def test_broker_files_have_expected_headers_and_trailers(captured):
    header, record, trailer = read_csv(next(captured[0].glob("brokers/BOAML/*")), "|")
    assert (header, trailer) == (
        ["TRADE", "1", "20241021000000", "CLNT"],
        ["CLNT", "1", "1"],
    )
    assert (len(record), record[0], record[5], record[16], record[-1]) == (
        39,
        "002",
        "SS",
        "20241023",
        "996",
    )
    header_line, data_line = (
        (captured[0] / "brokers/GS/tradefile.csv.20241021").read_text().splitlines()
    )
    assert header_line.startswith('"Order number",') and header_line.count(",") == 24
    assert data_line.startswith(
        '"R1","N","001","AAA HK Equity","GS","GS","B","HKD","20241021","20241023",100,1,10,"","",1,0.077,'
    )


def test_logs_records_excluded_from_feeds(captured):
    output_dir = captured[0]
    reject_reasons = {
        row["emsx_sequence"]: row["reject_reason"]
        for row in read_run_log(output_dir, "rejected_orders")
    }
    assert reject_reasons == {"4": "malformed allocation", "5": "unknown exchange ZZ"}
    assert [row["fund"] for row in read_run_log(output_dir, "unknown_fund_trades")] == [
        "FND_TYPO"
    ]
    assert [
        row["fund"] for row in read_run_log(output_dir, "gs_trades_without_account")
    ] == ["FND_B"]


def test_rerun_overwrites_only_dates_in_scope(spark, tmp_path):
    capture_trades(
        make_inputs(spark, blotter_snapshots=ORDERS, **DESK_TABLES),
        str(tmp_path),
        modes=["post_trade"],
    )
    tuesday_content = read_all_files(tmp_path / "brokers")["GS/tradefile.csv.20241022"]
    corrected_orders = [*ORDERS, order(1, "10-21 17:00", day_fill=40)]
    capture_trades(
        make_inputs(spark, blotter_snapshots=corrected_orders, **DESK_TABLES),
        str(tmp_path),
        MONDAY_SCOPE,
        modes=["post_trade"],
    )
    assert collect_sorted_rows(
        Table(spark, str(tmp_path / "tables/trades")).read(), "emsx_sequence", "filled"
    ) == [(1, 40), (6, 100)]
    assert [
        row[10] for row in read_csv(tmp_path / "brokers/GS/tradefile.csv.20241021")
    ] == ["Quantity", "40"]
    assert (
        read_all_files(tmp_path / "brokers")["GS/tradefile.csv.20241022"]
        == tuesday_content
    )
    emptied_paths = [row["path"] for row in read_run_log(tmp_path, "emptied_files")]
    assert emptied_paths == ["brokers/BOAML/CLNT_EQTradeFile_202410210000001.txt"]
    assert read_csv(tmp_path / emptied_paths[0], "|") == [
        ["TRADE", "1", "20241021000000", "CLNT"],
        ["CLNT", "1", "0"],
    ]
    assert not (tmp_path / "funds").exists()


def test_intraday_file_contains_only_same_day_orders(spark, tmp_path):
    orders = [order(1, day_fill=0, cfd_flag="Y", ts_ordnum=77), order(2, date=20241018)]
    deliver_intraday_feed(
        make_inputs(spark, blotter_snapshots=orders, **DESK_TABLES),
        str(tmp_path),
        MONDAY_SCOPE,
        ["ordered"],
    )
    assert list(read_all_files(tmp_path / "intraday")) == ["003/ordered_20241021.csv"]
    expected = "10/21/24,003,Internal,Buy,AAA HK Equity,Bloomberg Yellow,100,HKD,10,USD,77".split(
        ","
    )
    assert read_csv(tmp_path / "intraday/003/ordered_20241021.csv")[1:] == [expected]


def test_rerun_removes_cancelled_trade_from_files(spark, tmp_path):
    for orders in ([order(1)], [order(1), order(1, "10-21 17:00", status="CANCEL")]):
        deliver_feed(
            make_inputs(spark, blotter_snapshots=orders, **DESK_TABLES),
            str(tmp_path),
            "order_import",
        )
    assert read_all_files(tmp_path / "funds") == {
        "FND_A/order_import_20241021.csv": b""
    }


def test_run_scoped_to_one_fund_and_variant_preserves_other_intraday_rows_and_files(
    spark, tmp_path
):
    fund_accounts = [
        row
        for fund, account in ("A1", "B1", "C2")
        for row in accounts(f"FND_{fund}", f"ADMIN intraday {account}")
    ]
    orders = [
        order(sequence, account=f"FND_{fund}") for sequence, fund in enumerate("ABC")
    ]
    inputs = make_inputs(spark, blotter_snapshots=orders, fund_accounts=fund_accounts)
    deliver_intraday_feed(inputs, str(tmp_path), MONDAY_SCOPE)
    files_before = read_all_files(tmp_path / "intraday")
    deliver_intraday_feed(
        inputs, str(tmp_path), replace(MONDAY_SCOPE, funds=("FND_A",)), ["filled"]
    )
    assert (
        len(files_before) == 4 and read_all_files(tmp_path / "intraday") == files_before
    )
    assert read_run_log(tmp_path, "emptied_files") == []


def test_daily_snapshot_is_archived_once(spark, tmp_path):
    snapshots = [
        order(1, snapshot_at)
        for snapshot_at in (
            "10-21 09:00",
            "10-21 18:29:59",
            "10-21 18:30",
            "10-22 10:00",
        )
    ]
    archive_blotter(make_inputs(spark, blotter_snapshots=snapshots), str(tmp_path))
    updated_snapshots = [
        *snapshots,
        order(2, "10-21 18:29:59"),
        order(1, "10-23 10:00"),
    ]
    archive_df = archive_blotter(
        make_inputs(spark, blotter_snapshots=updated_snapshots), str(tmp_path)
    )
    assert collect_sorted_rows(archive_df, "string(snapshot_at)", "run_no") == [
        ("2024-10-21 18:29:59", 1),
        ("2024-10-22 10:00:00", 2),
    ]
