"""Tests for ingesting broker files with arbitrary names. The messages and malformed files are synthetic."""

from afterfill.jobs.inbox import ingest_broker_reports, reconcile_inbox_unwinds
from afterfill.jobs.mail import take_in_mail
from afterfill.scope import Scope
from afterfill.sinks.tables import Table
from afterfill.sources.folders import read_folder_tree
from tests.builders import (
    day,
    make_inputs,
    read_run_log,
    make_mail_message,
    make_file_row,
    make_xml_workbook,
)
from tests.comparing import collect_sorted_rows

TEMPLATE_FIELDS = [
    "level",
    None,
    "event",
    "bb_code",
    "amount",
    "trade_date",
    "settle_date",
]
BASE_RULE = {
    "broker": "JPM",
    "kind": "jpm_settle",
    "header_line": 1,
    "data_line": 2,
    "fields": TEMPLATE_FIELDS,
}
INBOX_RULES = [
    {**BASE_RULE, "includes": ["Pay(ments)", None], "excludes": ["Prelim"]},
    {
        **BASE_RULE,
        "includes": ["Pay"],
        "excludes": ["Prelim"],
        "fields": ["bb_code", "amount"],
    },
]
REPORT_ROWS = [
    list("abcdefg"),
    ["Trade", "USD", "Unwind", "A", "1,000.5", "2024-10-29", "2024-10-31"],
]
TEXT = "\n".join(",".join(f'"{cell}"' for cell in row) for row in REPORT_ROWS)


def make_inbox_file(day_of_month, name, content, modified_at="11-01 08:00"):
    return make_file_row(f"FND_A/202410{day_of_month}/JPM/{name}", content, modified_at)


def test_cells_match_across_file_formats_and_malformed_latest_files_yield_none(
    spark, tmp_path
):
    errors_by_content = {
        "": "empty file",
        "Report not ready": "1 columns instead of 7",
        f'{TEXT}\n12" WAFER': "stray or unclosed quote",
        TEXT.encode("utf-16-le"): "not a UTF-8 text file",
        make_xml_workbook(
            {"Sheet": [["x", *row] for row in REPORT_ROWS]}
        ): "8 columns instead of 7",
    }
    files = [
        make_inbox_file(10, "Pay(ments).xls", TEXT),
        make_inbox_file(
            11,
            "Pay(ments).csv",
            make_xml_workbook({"First": REPORT_ROWS, "Second": [["other"]] * 3}),
        ),
        make_inbox_file(12, "Payments.csv", "Code,Sum\nB,1,surplus\nCode,Sum\nB,1"),
        make_inbox_file(12, "Prelim Payments.csv", TEXT, "11-02 08:00"),
        make_inbox_file(20, "older Pay(ments).csv", TEXT, "10-20 08:00"),
        *(
            make_inbox_file(day_of_month, "Pay(ments).csv", content)
            for day_of_month, content in enumerate(errors_by_content, 20)
        ),
    ]
    cells_df = ingest_broker_reports(
        make_inputs(spark, broker_inbox=files, inbox_rules=INBOX_RULES), str(tmp_path)
    )
    full_layout_cells = [
        (day_of_month, 2, field, cell)
        for day_of_month in (10, 11)
        for field, cell in zip(TEMPLATE_FIELDS, REPORT_ROWS[1])
        if field
    ]
    short_layout_cells = [
        (12, line_no, *cell)
        for line_no in (2, 4)
        for cell in (("bb_code", "B"), ("amount", "1"))
    ]
    assert collect_sorted_rows(
        cells_df, "day(report_date)", "line_no", "field_name", "cell"
    ) == sorted(full_layout_cells + short_layout_cells)
    assert sorted(
        row["problem"] for row in read_run_log(tmp_path, "unreadable_files")
    ) == sorted(errors_by_content.values())
    assert read_run_log(tmp_path, "unrecognised_files") == [
        {"file_path": files[3]["file_path"]}
    ]


def test_rerun_overwrites_only_loaded_dates(spark, tmp_path):
    for amount, scope in ((1, Scope()), (2, Scope(start=day("10-11")))):
        files = [
            make_inbox_file(day_of_month, "Payments.csv", f"Code,Sum\nB,{amount}")
            for day_of_month in (10, 11)
        ]
        ingest_broker_reports(
            make_inputs(spark, broker_inbox=files, inbox_rules=INBOX_RULES),
            str(tmp_path),
            scope,
        )
    stored_df = (
        Table(spark, str(tmp_path / "tables/inbox_lines"))
        .read()
        .filter("line_no IS NOT NULL")
    )
    assert collect_sorted_rows(stored_df, "day(report_date)", "cells[1]") == [
        (10, "1"),
        (11, "2"),
    ]


def test_emailed_report_is_landed_ingested_and_reconciled(spark, tmp_path):
    ticket = {
        "fund": "FND_A",
        "prime": "JPM",
        "event_name": "close trade",
        "on_swap": "SWAP",
        "bb_code": "A",
    }
    inputs = make_inputs(
        spark,
        mail_messages=[
            make_mail_message(
                "Your swaps",
                "10-31 07:00",
                {"Daily Pay(ments) 0042.csv": TEXT.encode()},
            )
        ],
        ref_data=[
            {
                "ref_kind": "report_rule",
                "title": "Your swaps",
                "broker": "JPM",
                "dest": "FND_A",
            }
        ],
        cash_tickets=[
            {
                **ticket,
                "trade_date": "10-29",
                "date_settle": "10-31",
                "cash_local": 1000,
            }
        ],
        inbox_rules=INBOX_RULES,
    )
    take_in_mail(inputs, str(tmp_path), modes=["report"])
    landed_df = read_folder_tree(spark, str(tmp_path / "mail/report"))
    ingest_broker_reports(inputs.replacing(broker_inbox=landed_df), str(tmp_path))
    breaks_df = reconcile_inbox_unwinds(
        inputs, str(tmp_path), Scope(start=day("10-31"), end=day("10-31"))
    )
    assert collect_sorted_rows(breaks_df, "ticker", "diff", "status") == [
        ("A", 0.5, "MATCH")
    ]
