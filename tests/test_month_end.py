"""Tests for the month-end reconciliations, using one small fund."""

import pytest

from afterfill.jobs import month_end
from afterfill.sources.layouts import LAYOUTS
from tests.builders import (
    accounts,
    make_inputs,
    listing,
    read_run_log,
    read_csv,
    report,
    make_file_row,
    table,
    make_xml_workbook,
)
from tests.comparing import collect_sorted_rows

SWAP = {
    "fund": "FND_A",
    "holding_date": "10-31",
    "prime": "GS",
    "on_swap": "SWAP",
    "bb_code": "A",
    "quantity_adj": 100,
    "price_local_adj": 30.0,
    "fx_rate_adj": 30.0,
    "price_local_now": 66.0,
    "fx_rate_now": 33.0,
}
BASE_TICKET = {
    "fund": "FND_A",
    "prime": "GS",
    "bb_code": "A",
    "currency": "USD",
    "trade_date": "10-31",
    "date_settle": "11-01",
}
NAV_PACK = {
    "EQD_GS": [
        ["version 1.2"],
        list(LAYOUTS["nav_swaps"].columns),
        ["A.R.USDDEC30", "A LTD", 100, 90, 2, 4],
        ["LOST.R.USDDEC30", "LOST LTD", 1, 1, 1, 0],
        [],
        ["A.R.USDDEC30", "last month", 1, 1, 1, 1],
    ],
    "EQD_MS": [["nothing held"]],
    "Accrued Dividend Break Summary": [
        *[[]] * 13,
        list(LAYOUTS["nav_dividends"].columns),
        ["A.R.USDDEC30", "001", 25],
        [],
        ["SEDOLB7", "001", 30],
        ["Overall total"],
        ["A.R", "001", 999],
    ],
}


@pytest.fixture(scope="module")
def inputs(spark):
    valuations = [
        ("CFD", "A.R.USDDEC30", "110.004"),
        ("CFD", "B.R", "10.01"),
        ("CFD", "C.R", 1),
        ("CFD", "LOST.R", 1),
    ]
    valuations += [("EQYLST", "SEDOLA7", 250)]
    files = [
        report(
            "admin_valuation",
            "10-31",
            [
                dict(zip(("product", "security_id", "amount"), row))
                for row in valuations
            ],
        ),
        make_file_row(
            "FND_A/20241031/ADMIN/nav_pack.xlsx", make_xml_workbook(NAV_PACK)
        ),
        *(
            make_file_row(
                f"FND_A/{report_date}/GS/book_adjust.xls",
                make_xml_workbook({"summary": [["A", 7], ["checked"]]}),
            )
            for report_date in ("20240930", "20241031")
        ),
    ]
    lots = [
        SWAP,
        {**SWAP, "bb_code": "B", "fx_rate_now": 0.0},
        {**SWAP, "holding_date": "10-30"},
        {**SWAP, "on_swap": "PHYSICAL"},
        {**SWAP, "on_swap": "PHYSICAL", "bb_code": "_CASH_USD"},
    ]
    return make_inputs(
        spark,
        report_files=files,
        book_holdings=lots,
        fund_accounts=accounts("FND_A", "GS swap 001", "UBS swap 001"),
        traded_lines=[
            listing(ticker, ric=f"{ticker}.R", sedol_traded=f"SEDOL{ticker}")
            for ticker in "ABC"
        ],
    )


def test_swap_valuations_are_ranked_by_rounded_difference(inputs, tmp_path):
    month_end.reconcile_swap_valuation(inputs, str(tmp_path))
    header, *rows = read_csv(tmp_path / "month_end/FND_A/20241031/swap_valuation.csv")
    actual = [
        [
            row[header.index(column)]
            for column in ("ticker", "book_value", "diff", "status")
        ]
        for row in rows
    ]
    assert actual == [
        ["B", "0", "10.01", "DIFF"],
        ["A", "100", "10", "MATCH"],
        ["C", "", "", "BOOK_MISSING"],
    ]
    assert [
        row["security_id"] for row in read_run_log(tmp_path, "unmapped_securities")
    ] == ["LOST.R"]


def test_physical_valuations_exclude_cash(inputs, tmp_path):
    breaks_df = month_end.reconcile_physical_valuation(inputs, str(tmp_path))
    assert collect_sorted_rows(
        breaks_df, "ticker", "book_price", "book_value", "diff"
    ) == [("A", 66, 200, 50)]


def test_nav_difference_excludes_book_adjustment(inputs, tmp_path):
    breaks_df = month_end.reconcile_nav_swaps(inputs, str(tmp_path))
    actual = collect_sorted_rows(
        breaks_df,
        "ticker",
        "book_mtm",
        "admin_mtm",
        "book_adjustment",
        "admin_adjustment",
        "diff",
    )
    assert actual == [("A", 100, 90, 7, 4, 6), ("B", 0, 0, 0, 0, 0)]


def test_reconciles_every_accrual_pack_component(spark, inputs, tmp_path):
    cash_columns = ["Cash Account", "Currency", "Accrued Amount"]
    security_columns = ["Investment Id"]
    dividends = [
        [security_id, "001", "USD", amount]
        for security_id, amount in (("A.R.USDDEC30", 25), ("NEW1", 7), ("NEW2", "(7)"))
    ]
    sheets = {
        "Accrued Dividends": [
            security_columns + cash_columns,
            *dividends,
            ["Overall total"],
            ["A.R", "001", "USD", 999],
        ],
        "Swap Payables": [
            cash_columns,
            ["001", "USD", 30],
            ["001", "USD", 18],
            ["SUSPENSE", "USD", 5],
        ],
        "Swap Interest": [cash_columns, ["001", "HKD", 100]],
        "Cash Interest": [cash_columns, ["001", "USD", "tba"]],
        "Physical Positions": [
            [*security_columns, "Cash Account", "Quantity"],
            ["SEDOLA7", "001", 101],
        ],
    }
    accrual_pack = make_xml_workbook(
        {name: [*[[]] * 13, *rows] for name, rows in sheets.items()}
    )
    tickets = [
        {
            **BASE_TICKET,
            "event_name": "cash dividend",
            "date_trade_entry": "10-15",
            "cash_local": 20,
        },
        {
            **BASE_TICKET,
            "event_name": "close trade",
            "on_swap": "SWAP",
            "cash_local": 50,
            "accrued_fin": -2,
        },
        {**BASE_TICKET, "event_name": "reset", "currency": "HKD", "cash_local": 60},
        {**BASE_TICKET, "event_name": "interest", "cash_local": 40},
        {
            **BASE_TICKET,
            "event_name": "interest",
            "cash_local": 1,
            "trade_date": "10-30",
            "date_settle": "10-31",
        },
    ]
    table_overrides = {
        "accrual_packs": [
            make_file_row("FND_A/20241031/ADMIN/nav_accruals.xlsx", accrual_pack)
        ],
        "cash_tickets": tickets,
        "book_holdings": [{**SWAP, "on_swap": "PHYSICAL"}],
    }
    inputs = inputs.replacing(
        **{name: table(spark, name, rows) for name, rows in table_overrides.items()}
    )
    columns = (
        "component",
        "coalesce(ticker, unmapped_id, unmapped_account)",
        "book_amount",
        "admin_amount",
        "status",
    )
    assert collect_sorted_rows(
        month_end.reconcile_nav_accruals(inputs, str(tmp_path)),
        *columns,
        "unvalued_items",
    ) == [
        ("CASH_INTEREST", None, 40, 0, "DIFF", 1),
        ("DIVIDEND", "A", 20, 25, "MATCH", 0),
        ("DIVIDEND", "NEW1", None, 7, "BOOK_MISSING", 0),
        ("DIVIDEND", "NEW2", None, -7, "BOOK_MISSING", 0),
        ("PHYSICAL", "A", 100, 101, "DIFF", 0),
        ("SWAP_INTEREST", None, 60, 100, "DIFF", 0),
        ("SWAP_PAYABLE", None, 48, 48, "MATCH", 0),
        ("SWAP_PAYABLE", "SUSPENSE", None, 5, "BOOK_MISSING", 0),
    ]


def test_logs_missing_accrual_pack(inputs, tmp_path):
    assert month_end.reconcile_nav_accruals(inputs, str(tmp_path)).isEmpty()
    assert read_run_log(tmp_path, "missing_packs") == [
        {"fund": "FND_A", "valuation_date": "2024-10-31"}
    ]
