"""Tests for incremental daily updates to the unwind break register."""

from afterfill.jobs.register import update_break_register
from afterfill.scope import Scope
from tests.builders import day, make_inputs, read_csv, report
from tests.comparing import collect_sorted_rows

COLUMNS = (
    "ticker",
    "day(opened_on)",
    "day(cleared_on)",
    "opening_diff",
    "last_diff",
    "age_days",
)
UNWIND = {
    "fund": "FND_A",
    "prime": "JPM",
    "event_name": "close trade",
    "on_swap": "SWAP",
    "trade_date": "10-21",
}
BROKER_SETTLEMENT = {
    "level": "Trade",
    "event": "Unwind",
    "trade_date": "2024-10-21",
    "settle_date": "2024-10-23",
}
REPORT_FILES = [
    report(
        "jpm_settle", "10-22", [{**BROKER_SETTLEMENT, "bb_code": "LATE", "amount": 50}]
    )
]
BOOK_ENTRIES = [
    ("LATE", 24, 50),
    ("LATE", 25, 30),
    ("CREEPING", 23, 6),
    ("CREEPING", 24, 6),
    ("CREEPING", 25, 1),
]


def make_book_inputs(spark, entries):
    tickets = [
        {
            **UNWIND,
            "bb_code": ticker,
            "date_settle": f"10-{settle_day}",
            "cash_local": amount,
        }
        for ticker, settle_day, amount in entries
    ]
    return make_inputs(spark, report_files=REPORT_FILES, cash_tickets=tickets)


def test_daily_runs_with_corrected_rerun_match_backfill(spark, tmp_path):
    expected = [
        ("CREEPING", 24, None, -12, -13, 1),
        ("LATE", 23, 24, 50, 0, 1),
        ("LATE", 25, None, -30, -30, 0),
    ]
    assert (
        collect_sorted_rows(
            update_break_register(
                make_book_inputs(spark, BOOK_ENTRIES), str(tmp_path / "backfill")
            ),
            *COLUMNS,
        )
        == expected
    )

    entries_with_typo = [*BOOK_ENTRIES, ("TYPO", 24, 99)]
    for run_day, entries in (
        (23, BOOK_ENTRIES),
        (24, entries_with_typo),
        (25, BOOK_ENTRIES),
        (24, BOOK_ENTRIES),
    ):
        scope = Scope(start=day(f"10-{run_day}"), end=day(f"10-{run_day}"))
        register_df = update_break_register(
            make_book_inputs(spark, entries), str(tmp_path), scope
        )
    assert collect_sorted_rows(register_df, *COLUMNS) == expected
    csv_rows = read_csv(tmp_path / "cash/FND_A/20241025/break_register.csv")
    assert [row[3] for row in csv_rows] == ["ticker", "CREEPING", "LATE"]
