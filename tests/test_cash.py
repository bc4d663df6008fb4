"""Tests for the daily cash jobs, using small report archives."""

from decimal import Decimal

import pytest

from afterfill.jobs.cash import load_cash_balances, load_margin, reconcile_cash
from afterfill.operators.cash.balances import MARGIN_LABELS
from afterfill.operators.cash.breaks import break_totals
from afterfill.scope import Scope
from afterfill.sources.inputs import Inputs
from tests.builders import (
    accounts,
    day,
    make_inputs,
    listing,
    read_run_log,
    read_csv,
    report,
    make_file_row,
    make_xml_workbook,
)
from tests.comparing import assert_same_rows, collect_sorted_rows

FRIDAY_SCOPE = Scope(start=day("11-01"), end=day("11-01"))


def make_cash_ticket(ticker, amount, **overrides):
    defaults = {
        "fund": "FND_A",
        "prime": "GS",
        "event_name": "close trade",
        "on_swap": "SWAP",
        "currency": "USD",
    }
    return {
        **defaults,
        "trade_date": "10-30",
        "date_settle": "11-01",
        "bb_code": ticker,
        "cash_local": amount,
        **overrides,
    }


def make_unwind_row(ric, amount, trade_date="30 Oct 2024"):
    return {
        "flag": "Close",
        "ric": ric,
        "amount": amount,
        "trade_date": trade_date,
        "settle_date": "01 Nov 2024",
    }


@pytest.fixture(scope="module")
def reconciled(spark, tmp_path_factory):
    unwinds = [
        make_unwind_row("A.R", 110),
        make_unwind_row("B.R", "110.01"),
        make_unwind_row("C.R", 5),
        make_unwind_row("NEW.R", 1),
        make_unwind_row("A.R", 9, "tba"),
    ]
    dividend = {
        "event": "CASH DIVIDEND",
        "currency": "U S DOLLAR",
        "settle_date": "10/31/24",
        "amount": 7,
    }
    files = [
        report("gs_activity", "10-30", [make_unwind_row("A.R", 999)]),
        report("gs_activity", "10-30", unwinds, version=2),
        report("gs_activity", "10-01", [make_unwind_row("E.R", 50, "01 Oct 2024")]),
        report("gs_activity", "10-02", [make_unwind_row("E.R", 60, "02 Oct 2024")]),
        report(
            "gs_activity",
            "10-31",
            [
                {
                    "event": "Financing Payment",
                    "settle_date": "31 Oct 2024",
                    "amount": "(3)",
                }
            ],
        ),
        report("gs_cash", "10-31", [{**dividend, "comment": "A LTD SEDOLA7"}]),
        make_file_row("FND_A/20241029/GS/gs_activity.xls", ""),
    ]
    tickets = [
        make_cash_ticket("A", 101, accrued_fin=-1),
        *[make_cash_ticket("B", 50)] * 2,
        make_cash_ticket("D", 5),
        make_cash_ticket("E", 50, trade_date="10-01"),
        make_cash_ticket(None, 1),
        make_cash_ticket(
            "A",
            7,
            event_name="cash dividend",
            date_settle="10-31",
            date_trade_entry="10-15",
        ),
    ]
    listings = [
        listing(ticker, ric=f"{ticker}.R", sedol_traded=f"SEDOL{ticker}")
        for ticker in "ABCE"
    ]
    output_dir = tmp_path_factory.mktemp("cash")
    return output_dir, reconcile_cash(
        make_inputs(
            spark, report_files=files, cash_tickets=tickets, traded_lines=listings
        ),
        str(output_dir),
        FRIDAY_SCOPE,
    )


def test_break_file_lists_sections_in_order(reconciled):
    rows = read_csv(reconciled[0] / "cash/FND_A/20241101/GS_breaks.csv")
    assert [(row[0], row[1], row[4], row[-1]) for row in rows[1:]] == [
        ("UNWIND", "DIFF", "B", "10.01"),
        ("UNWIND", "MATCH", "A", "10"),
        ("UNWIND", "BOOK_MISSING", "C", "5"),
        ("UNWIND", "BROKER_MISSING", "D", "-5"),
        ("UNWIND", "MATCH", "E", "0"),
        ("TOTAL", "WITHIN", "", "10"),
        ("TOTAL", "OVER", "", "10.01"),
        ("TOTAL", "ALL", "", "20.01"),
        ("INTEREST", "Oct 24", "", "-3"),
        ("DIVIDEND", "MATCH", "A", "0"),
        ("NOTICE", "gs_activity of 2024-10-25: missing", "", ""),
        ("NOTICE", "gs_activity of 2024-10-28: missing", "", ""),
        ("NOTICE", "gs_activity of 2024-10-29: empty file", "", ""),
    ]
    assert reconciled[1].count() == 10


def test_detail_files_reconcile_to_break_total(reconciled):
    def sum_column(file_suffix, column):
        header, *rows = read_csv(
            reconciled[0] / f"cash/FND_A/20241101/GS_{file_suffix}.csv"
        )
        return sum(
            Decimal(row[header.index(column)])
            for row in rows
            if row[header.index("ticker")]
        )

    assert sum_column("broker_detail", "amount") - sum_column(
        "book_detail", "amount"
    ) == sum_column("breaks_for_balance", "diff")


def test_unmapped_and_undated_lines_are_logged(reconciled):
    assert [
        row["security_id"] for row in read_run_log(reconciled[0], "unmapped_securities")
    ] == ["NEW.R"]
    assert sorted(
        row["reason"] for row in read_run_log(reconciled[0], "rejected_lines")
    ) == ["no readable trade date", "no ticker"]


def test_single_day_run_matches_same_day_of_full_run(
    spark, folder, brute_force, tmp_path
):
    expected = [
        row for row in brute_force.cash_break_report if row.run_date == FRIDAY_SCOPE.end
    ]
    assert_same_rows(
        reconcile_cash(Inputs(spark, folder), str(tmp_path), FRIDAY_SCOPE), expected
    )


@pytest.mark.parametrize(
    "scope",
    [Scope(("FND_A",), ("JPM",), FRIDAY_SCOPE.start, FRIDAY_SCOPE.end), Scope()],
)
def test_day_without_files_writes_missing_report_notice(spark, tmp_path, scope):
    dividend = make_cash_ticket(
        "A", 5000, prime="JPM", event_name="cash dividend", date_settle="10-31"
    )
    reconcile_cash(
        make_inputs(spark, cash_tickets=[] if scope.funds else [dividend]),
        str(tmp_path),
        scope,
    )
    _, notice = read_csv(tmp_path / "cash/FND_A/20241101/JPM_breaks.csv")
    assert notice[:2] == ["NOTICE", "jpm_settle of 2024-10-31: missing"]


def test_balance_load_without_files_logs_missing_report(spark, tmp_path):
    inputs = make_inputs(
        spark, fund_accounts=accounts("FND_A", "UBS report OURS", "GS swap 1")
    )
    load_cash_balances(
        inputs,
        str(tmp_path),
        Scope(None, ("UBS",), FRIDAY_SCOPE.start, FRIDAY_SCOPE.end),
    )
    assert [
        (row["fund"], row["kind"]) for row in read_run_log(tmp_path, "missing_reports")
    ] == [("FND_A", "ubs_balance")]


def test_totals_round_half_to_even(spark):
    breaks = [
        ("F", "GS", day("11-01"), "MATCH", Decimal("0.125")),
        ("F", "GS", day("11-01"), "DIFF", Decimal("11.135")),
    ]
    totals = break_totals(
        spark.createDataFrame(breaks, "fund prime settle_date status diff".split())
    )
    assert collect_sorted_rows(
        totals, "double(within_total)", "double(over_total)", "break_count"
    ) == [(0.12, 11.14, 1)]


def test_balances_include_default_currencies_and_log_missing_data(spark, tmp_path):
    header = ["Currency", "Ending Balance"]
    summaries = {
        "Settle Date Summary": [
            header,
            ["U S DOLLAR", 1],
            ["U S DOLLAR", 2],
            ["HONG KONG DOLLAR", 3],
        ],
        "Trade Date Summary": [
            header,
            ["U S DOLLAR", 4],
            ["HONG KONG DOLLAR", 5],
            ["DOUBLOON", 6],
        ],
    }
    ubs_balances = [
        ("OURS", "JPY", 7),
        ("OURS", "JPY", 7),
        ("THEIRS", "USD", 8),
        ("OURS", "", 9),
    ]
    files = [
        make_file_row("FND_A/20241031/GS/gs_cash.xls", make_xml_workbook(summaries)),
        report(
            "ubs_balance",
            "10-31",
            [
                dict(zip(("account", "currency", "balance"), row))
                for row in ubs_balances
            ],
        ),
        make_file_row("FND_A/20241101/UBS/ubs_balance.csv", ""),
    ]
    inputs = make_inputs(
        spark, report_files=files, fund_accounts=accounts("FND_A", "UBS report OURS")
    )
    balances = collect_sorted_rows(
        load_cash_balances(inputs, str(tmp_path)), "broker", "currency", "balance"
    )
    assert [row for row in balances if row[2]] == [
        ("GS", "HKD", 5),
        ("GS", "USD", 1),
        ("UBS", "JPY", 14),
    ]
    assert len(balances) == 3 * 6 + 1
    assert [
        (row["report_date"], row["kind"])
        for row in read_run_log(tmp_path, "missing_reports")
    ] == [("2024-11-01", "gs_cash")]
    assert [
        row["currency"] for row in read_run_log(tmp_path, "unknown_currencies")
    ] == ["DOUBLOON"]


def test_margin_is_read_from_last_non_empty_sheet(spark, tmp_path):
    header = ["SEGMENT", MARGIN_LABELS["margin"], MARGIN_LABELS["cash"]]
    sheets = {
        "Old": [header, ["TOTAL", 1, 2]],
        "New": [header, ["TOTAL", "(1,000)", "tba"], ["TOTAL", 3, 4]],
        "Blank": [[""]],
    }
    files = [
        make_file_row("FND_A/20241031/GS/gs_margin.xls", make_xml_workbook(sheets)),
        make_file_row(
            "FND_A/20241101/GS/gs_margin.xls",
            make_xml_workbook({"Only": [header, ["PENDING", 1, 2]]}),
        ),
    ]
    assert collect_sorted_rows(
        load_margin(make_inputs(spark, report_files=files), str(tmp_path)),
        "cash",
        "margin",
    ) == [(None, -1000)]
    assert [
        row["file_path"] for row in read_run_log(tmp_path, "rejected_statements")
    ] == [files[1]["file_path"]]
