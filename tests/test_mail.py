"""Tests for mailbox ingestion. The messages are synthetic."""

from afterfill.jobs.mail import take_in_mail
from afterfill.operators.mail.recaps import classify_recaps
from afterfill.plans.mail import MailPlan
from afterfill.scope import Scope
from afterfill.sources.mail import extract_attachments
from tests.builders import (
    day,
    read_all_files,
    make_inputs,
    read_run_log,
    make_mail_message,
    table,
)
from tests.comparing import collect_sorted_rows

MAIL_RULES = [
    {
        "ref_kind": "recap_rule",
        "title": "Recap",
        "market": "HK",
        "broker": "GS",
        "dest": "hk",
    },
    {
        "ref_kind": "report_rule",
        "title": "Rates",
        "keywords": "final",
        "broker": "MS",
        "dest": "rates",
    },
    {"ref_kind": "recap_rule", "title": "Recap", "broker": "GS"},
    {"ref_kind": "mail_skip", "title": "Recap", "keywords": "giveup"},
    {"ref_kind": "mail_undated", "title": "Standing"},
    {"ref_kind": "mail_strip_digits", "title": "Standing"},
    {"ref_kind": "mail_strip_date", "title": "Daily"},
]
SUBJECT = "Recap HK 20241021"


def test_filters_and_renames_attachments(spark):
    messages = [
        make_mail_message(
            "recap hk: 10/21/24",
            "10-21 09:00",
            {"a-1.csv": b"", "giveup.csv": b"", "b.PDF": b""},
        ),
        make_mail_message(
            "Daily Recap HK 21-Oct-2024",
            "10-21 09:00",
            {"c.csv": b"", "giveup.csv": b""},
        ),
        make_mail_message("Recap HK 20241018", "10-21 09:00", {"stale.csv": b""}),
        make_mail_message(
            "Recap JP 20241021", "10-21 09:00", {"other market.csv": b""}
        ),
        make_mail_message("Standing Recap HK", "10-21 09:00", {"d42.csv": b""}),
        make_mail_message("Rates", "10-21 09:00", {"e.csv": b""}, body="FINAL figures"),
        make_mail_message("Rates", "10-21 09:00", {"draft.csv": b""}),
    ]
    candidates_df = MailPlan(
        make_inputs(spark, mail_messages=messages, ref_data=MAIL_RULES)
    ).candidates
    assert collect_sorted_rows(candidates_df, "folder", "report_name") == [
        ("hk/20241021/GS", "Daily Recap HK - c.csv"),
        ("hk/20241021/GS", "Standing Recap HK - d.csv"),
        ("hk/20241021/GS", "recap hk 102124 - a1.csv"),
        ("hk/20241021/GS", "recap hk 102124 - giveup.csv"),
        ("rates/20241018/MS", "Rates - e.csv"),
    ]


def test_classifies_recap_by_first_commission(spark):
    header = b"SLE,Commission Charge\n"
    files = {
        "Preallocation.csv": header + b"\n,(1)\nFND_A,2\n",
        "Preallocation_2.csv": header + b"FND_A,tba\nFND_A,-1\n",
    }
    recaps_df = classify_recaps(
        extract_attachments(
            table(
                spark, "mail_messages", [make_mail_message("s", "10-21 09:00", files)]
            )
        )
    )
    assert collect_sorted_rows(
        recaps_df, "attachment_no", "line_no", "fund", "recap_type"
    ) == [
        (2, 3, "FND_DEFAULT", "recall"),
        (2, 4, "FND_A", "recall"),
        (3, 2, "FND_A", "market trade"),
        (3, 3, "FND_A", "market trade"),
    ]


def test_deduplication_of_resent_files_depends_on_intake_mode(spark, tmp_path):
    def run_intake(messages):
        inputs = make_inputs(spark, mail_messages=messages, ref_data=MAIL_RULES)
        landed_df = take_in_mail(
            inputs, str(tmp_path), modes=("auto", "manual", "report")
        )
        contents_by_path = read_all_files(tmp_path / "mail")
        return {
            (row.intake_mode, row.report_name.split(" - ")[1]): contents_by_path[
                f"{row.intake_mode}/{row.folder}/{row.report_name}"
            ]
            for row in landed_df.collect()
        }

    morning_messages = [
        make_mail_message(SUBJECT, "10-21 08:00", {"a.csv": b"08:00", "r_8.csv": b"8"}),
        make_mail_message(
            SUBJECT,
            "10-21 09:00",
            {"a.csv": b"09:00", "r_9.csv": b"9", None: b"nameless"},
        ),
        *(
            make_mail_message(
                "Rates", f"10-21 {time}", {"e.csv": time.encode()}, body="final"
            )
            for time in ("08:00", "09:00")
        ),
    ]
    unchanged = {("auto", "a.csv"): b"09:00", ("report", "e.csv"): b"08:00"}
    assert run_intake(morning_messages) == {
        **unchanged,
        ("manual", "a.csv"): b"09:00",
        ("manual", "r_9.csv"): b"9",
    }
    assert len(read_all_files(tmp_path / "mail")) == 4
    assert [
        row["reject_reason"] for row in read_run_log(tmp_path, "rejected_attachments")
    ] == ["no file name"]

    all_messages = [
        *morning_messages,
        make_mail_message(
            SUBJECT, "10-21 18:00", {"a.csv": b"18:00", "r_10.csv": b"10"}
        ),
    ]
    assert run_intake(all_messages) == {
        **unchanged,
        ("manual", "a.csv"): b"18:00",
        ("manual", "r_10.csv"): b"10",
    }
    assert [
        row["report_name"] for row in read_run_log(tmp_path, "superseded_files")
    ] == [f"{SUBJECT} - r_9.csv"]


def test_recall_and_market_trade_land_separately_with_recap_type_suffix(
    spark, tmp_path
):
    commissions = {
        "Preallocation_1.csv": -1,
        "Preallocation_2.csv": 1,
        "Preallocation_3.csv": 1,
    }
    recaps = {
        name: b"Commission Charge\n%d\n" % commission
        for name, commission in commissions.items()
    }
    inputs = make_inputs(
        spark,
        mail_messages=[make_mail_message(SUBJECT, "10-21 09:00", recaps)],
        ref_data=MAIL_RULES,
    )
    assert collect_sorted_rows(
        take_in_mail(inputs, str(tmp_path), modes=["manual"]),
        "report_name",
        "recap_type",
    ) == [
        (f"{SUBJECT} - Preallocation_1 - recall.csv", "recall"),
        (f"{SUBJECT} - Preallocation_3 - market trade.csv", "market trade"),
    ]


def test_daily_runs_land_same_report_as_backfill_and_return_actual_path(
    spark, tmp_path
):
    run_dates = ("10-19", "10-21")
    file_name = f"{'long' * 70}.csv"
    messages = [
        make_mail_message(
            "Rates", f"{month_day} 09:00", {file_name: month_day.encode()}, body="final"
        )
        for month_day in run_dates
    ]
    inputs = make_inputs(spark, mail_messages=messages, ref_data=MAIL_RULES)
    for month_day in run_dates:
        landed_df = take_in_mail(
            inputs,
            str(tmp_path),
            Scope(start=day(month_day), end=day(month_day)),
            ["report"],
        )
    assert read_all_files(tmp_path / "mail") == {
        row.path: b"10-19" for row in landed_df.collect()
    }
    assert landed_df.count() == 1
