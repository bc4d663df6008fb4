"""Tests for positions, spreads and the holdings table, using small report archives."""

import pytest

from afterfill.jobs.holdings import (
    load_holdings,
    load_spread_history,
    reconcile_positions,
    reload_holdings,
)
from afterfill.operators.holdings.spread_model import (
    estimate_spreads,
    split_train_test_by_date,
)
from afterfill.scope import Scope
from tests.builders import (
    accounts,
    day,
    make_inputs,
    read_run_log,
    report,
    make_file_row,
)
from tests.comparing import collect_sorted_rows

ACCOUNTS = accounts(
    "FND_A",
    *(f"{broker} report OURS" for broker in ("CS", "BOAML", "UBS", "JPM", "MS", "MS")),
)
OURS = {"account": "OURS"}
MS_SHORT_POSITION = {
    **OURS,
    "code": "EQS",
    "flag": "S",
    "quantity": "10",
    "ric": "R",
    "cusip": "C",
    "net_notional_usd": "-50",
}
MS_LOT = {**OURS, "event": "O", "ric": "R", "basket": "Short", "quantity": "-10"}
BOAML_LOT = {"quantity": "5", "long_spread": "0.5", "short_spread": "0"}
REPORT_FILES = [
    report(
        "boaml_rates",
        "10-29",
        [
            {**BOAML_LOT, "sedol": "SEDOL17"},
            {**BOAML_LOT, "ric": "R", "long_spread": "0.7"},
        ],
    ),
    report("boaml_rates", "10-31", []),
    report(
        "boaml_swap",
        "10-31",
        [
            {
                **OURS,
                "name": "by sedol",
                "quantity": "1",
                "sedol": "SEDOL17",
                "ric": "R",
                "maturity": "11/07/2024",
            },
            {
                **OURS,
                "name": "by ric",
                "quantity": "1",
                "sedol": "OTHER1",
                "ric": "R",
                "maturity": "11/08/2024",
            },
            {
                **OURS,
                "name": "own spread",
                "quantity": "-1",
                "sedol": "SEDOL17",
                "spread": "0.9",
            },
            {**OURS, "name": "no spread", "quantity": "1", "spread": "tba"},
            {"account": "THEIRS", "name": "other client", "quantity": "1"},
            {**OURS, "name": "closed", "quantity": "-"},
        ],
    ),
    report(
        "boaml_futures",
        "10-31",
        [{**OURS, "bb_code": "X=Z4 IS EQUITY", "balance": "500"}],
    ),
    report(
        "ubs_rates",
        "10-31",
        [
            {
                **OURS,
                "sedol": "SEDOL17",
                "quantity": "(100)",
                "spread": "-0.4",
                "borrow": "1",
            },
            {"sedol": "SEDOL17", "quantity": "(300)", "spread": "-0.4", "borrow": "2"},
        ],
    ),
    report(
        "ubs_swap",
        "10-31",
        [{**OURS, "name": "weighted", "sedol": "SEDOL17", "quantity": "(400)"}],
    ),
    report(
        "jpm_rates",
        "10-31",
        [
            {"bb_code": "J", "flag": flag, "spread": spread}
            for flag, spread in ("S1", "S3", "B9")
        ],
    ),
    report(
        "jpm_swap",
        "10-31",
        [{**OURS, "name": "mean", "bb_code": "J", "quantity": "-1", "spread": "0"}],
    ),
    report("ms_positions", "11-01", [{**MS_SHORT_POSITION, "name": "no loan file"}]),
    report(
        "ms_positions",
        "10-31",
        [
            {**MS_SHORT_POSITION, "name": "on loan"},
            {**MS_SHORT_POSITION, "name": "not lent", "cusip": "D"},
        ],
    ),
    report(
        "ms_loan",
        "10-31",
        [
            {"account": "THEIRS", "cusip": "C", "rate": "-9"},
            {**OURS, "cusip": "C", "rate": "-4"},
        ],
    ),
    *(
        report(
            "ms_rates",
            month_day,
            [
                {**MS_LOT, "trade_date": f"2024-{month_day}", "spread": spread}
                for spread in (100, 100, 300)
            ],
        )
        for month_day in ("10-31", "11-01")
    ),
    report(
        "cs_physical",
        "10-31",
        [{**OURS, "name": "local code", "sedol": "7203", "curr_underlying": "JPY"}],
    ),
    make_file_row("FND_A/20241031/CICC/cicc_swap.xlsx", ""),
]
SECURITY_MASTER_ROWS = [
    {
        "sedol": "PRIM01",
        "sedol_hist_0": "PRIM01",
        "bb_code": "AAA HK Equity",
        "sedol_long": "SEDOL1",
    }
]


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("holdings")
    inputs = make_inputs(
        spark,
        report_files=REPORT_FILES,
        fund_accounts=ACCOUNTS,
        security_master=SECURITY_MASTER_ROWS,
    )
    holdings_df = load_holdings(inputs, str(output_dir), Scope(start=day("10-31")))
    return output_dir, {row.name: row for row in holdings_df.collect()}


def test_spreads_follow_broker_specific_fallback_order(loaded):
    assert {name: row.ref_spread for name, row in loaded[1].items()} == pytest.approx(
        {
            "by sedol": 0.005,
            "by ric": 0.007,
            "own spread": 0.009,
            "no spread": 0,
            "weighted": -0.0215,
            "mean": -0.02,
            "no loan file": -0.02,
            "on loan": -0.04,
            "not lent": None,
            "local code": None,
        }
    )


def test_positions_get_resolved_identifiers_expiry_flags_and_row_ids(loaded):
    rows = loaded[1]
    assert (
        rows["by sedol"].z_sedol,
        rows["by sedol"].z_bb_code,
        rows["by ric"].z_sedol,
    ) == ("PRIM01", "AAA HK", "OTHER1")
    assert (rows["local code"].bb_code, rows["local code"].sedol) == ("7203 JP", None)
    assert (rows["on loan"].quantity, rows["on loan"].net_price_usd) == (-10, -5)
    assert [name for name, row in rows.items() if row.is_expiring] == ["by sedol"]
    sorted_rows = sorted(rows.values(), key=lambda row: row.h_ref)
    assert [row.h_ref for row in sorted_rows] == list(range(1, 11))
    assert [row.src for row in sorted_rows] == [
        "CS",
        *["BOAML"] * 4,
        "UBS",
        "JPM",
        *["MS"] * 3,
    ]


def test_logs_rejected_files_and_rows(loaded):
    assert sorted(
        row["reject_reason"] for row in read_run_log(loaded[0], "rejects")
    ) == ["empty file", "future without a multiplier"]


def test_daily_reload_overwrites_two_days_and_continues_row_id_sequence(
    spark, tmp_path
):
    def make_swap_report(fund, month_day, row_count):
        return report("gs_swap", month_day, [{"bb_code": "AAA HK"}] * row_count, fund)

    initial_files = [
        make_swap_report("FND_A", "10-31", 2),
        make_swap_report("FND_A", "11-01", 2),
        make_swap_report("FND_B", "11-01", 1),
    ]
    load_holdings(make_inputs(spark, report_files=initial_files), str(tmp_path))
    updated_files = [
        make_swap_report("FND_A", "10-31", 5),
        make_swap_report("FND_A", "11-01", 1),
        make_swap_report("FND_A", "11-04", 1),
        make_swap_report("FND_C", "11-04", 1),
    ]
    stored_df = reload_holdings(
        make_inputs(spark, report_files=updated_files),
        str(tmp_path),
        Scope(end=day("11-04")),
    )
    expected = [
        ("A", 1, 31),
        ("A", 2, 31),
        ("A", 5, 1),
        ("A", 6, 4),
        ("B", 1, 1),
        ("C", 1, 4),
    ]
    assert (
        collect_sorted_rows(stored_df, "right(fund, 1)", "h_ref", "day(report_date)")
        == expected
    )


def test_spread_history_is_overwritten_only_within_scope(spark, tmp_path):
    def load_history(spread, scope):
        lots = [
            {**MS_LOT, "trade_date": f"2024-{month_day}", "spread": spread}
            for month_day in ("10-30", "10-31")
        ]
        files = [
            report("ms_rates", "10-31", lots),
            report("ms_rates", "10-30", [{**lots[0], "spread": 900}]),
        ]
        return load_spread_history(
            make_inputs(spark, report_files=files, fund_accounts=ACCOUNTS),
            str(tmp_path),
            scope,
        )

    load_history(-100, Scope())
    assert collect_sorted_rows(
        load_history(200, Scope(start=day("10-31"))), "day(rate_date)", "spread"
    ) == [(30, 0.01), (31, 0.02)]


def test_load_holdings_rejects_broker_filter(spark, tmp_path):
    with pytest.raises(ValueError, match="loaded whole"):
        load_holdings(make_inputs(spark), str(tmp_path), Scope(brokers=("GS",)))


def test_reconciliation_joins_positions_to_book_on_primary_listing(spark, tmp_path):
    positions = [
        {"bb_code": "LOCAL", "sedol": "SEDOL1", "quantity": quantity}
        for quantity in ("0.1", "0.2")
    ] + [{"bb_code": "NEW"}]
    lot = {
        "fund": "FND_A",
        "holding_date": "10-31",
        "prime": "GS",
        "bb_code": "AAA HK",
        "quantity_adj": 0.3,
    }
    lots = [lot, {**lot, "prime": "UBS"}, {**lot, "bb_code": "GONE"}]
    inputs = make_inputs(
        spark,
        report_files=[report("gs_swap", "10-31", positions)],
        security_master=SECURITY_MASTER_ROWS,
        book_holdings=lots,
    )
    assert collect_sorted_rows(
        reconcile_positions(inputs, str(tmp_path)), "prime", "z_sedol", "status"
    ) == [("GS", "PRIM01", "MATCH")]
    assert {
        (row["src"], row["bb_code"])
        for row in read_run_log(tmp_path, "unresolved_rows")
    } == {("GS", "NEW"), ("BOOK", "GONE")}


def test_spread_estimates_fall_back_to_coarser_groups_and_ignore_holdout_day(spark):
    train_rows = [("S1", "GS", "S", spread) for spread in (-0.01, -0.01, -0.5)] + [
        ("S2", "MS", "S", -0.03)
    ]
    holdout_rows = [
        ("S1", "GS", "S", 9.0),
        ("S2", "GS", "S", 9.0),
        (None, "MS", "S", None),
        ("S1", "GS", "L", 9.0),
    ]
    holdings_df = spark.createDataFrame(
        [
            (day(month_day), "GS", "SWAP", *row)
            for month_day, rows in (("10-30", train_rows), ("10-31", holdout_rows))
            for row in rows
        ],
        "report_date src on_swap z_sedol prime side ref_spread".split(),
    )
    estimates = collect_sorted_rows(
        estimate_spreads(*split_train_test_by_date(holdings_df)),
        "z_sedol",
        "side",
        "estimated_spread",
    )
    assert estimates == [
        (None, "S", -0.03),
        ("S1", "L", 0),
        ("S1", "S", -0.01),
        ("S2", "S", -0.03),
    ]


def test_out_of_range_quantity_is_logged_without_failing_reconciliation(
    spark, tmp_path
):
    positions = [
        {**OURS, "name": "A LTD", "sedol": "SEDOL17", "quantity": quantity}
        for quantity in ("1e30", "5")
    ]
    master_rows = [
        {"sedol": "SEDOL1", "sedol_hist_0": "SEDOL1", "bb_code": "A HK Equity"}
    ]
    files = [report("ubs_swap", "10-31", positions)]
    inputs = make_inputs(
        spark, report_files=files, fund_accounts=ACCOUNTS, security_master=master_rows
    )
    assert collect_sorted_rows(
        reconcile_positions(inputs, str(tmp_path)), "broker_quantity"
    ) == [(5,)]
    assert [
        row["reject_reason"] for row in read_run_log(tmp_path, "unresolved_rows")
    ] == ["quantity out of range"]
