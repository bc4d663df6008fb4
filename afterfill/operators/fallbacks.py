"""Select fallback files for dates whose report is empty or missing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from afterfill.functions.dates import add_weekdays, is_weekday
from afterfill.functions.sql import is_in
from afterfill.operators.relational.frames import (
    with_columns,
    project,
    union_by_name,
    aggregate_by,
)
from afterfill.sources.archive import get_latest_reports

# BOAML's two rate reports, in order of preference.
BOAML_RATE_KINDS = ("boaml_rates", "boaml_extract")


def select_boaml_rate_files(
    archive: DataFrame, report_lines: DataFrame, kinds: Sequence[str] = BOAML_RATE_KINDS
) -> DataFrame:
    """Select the rate file for each fund and ``run_date`` that has a report of one of ``kinds``.

    The file is empty on a reset day. In that case, fall back to the file of the same kind from the fund's
    previous archive date, if there is one.
    """
    lines = report_lines.filter(is_in("kind", kinds)).select(
        "fund", "report_date", "kind", "file_path", "line_no"
    )
    daily_files = aggregate_by(
        union_by_name([lines, archive.select("fund", "report_date")]),
        ["fund", "report_date"],
        **{kind: f"max(file_path) FILTER (WHERE kind = '{kind}')" for kind in kinds},
        **{
            f"{kind}_lines": f"count(line_no) FILTER (WHERE kind = '{kind}')"
            for kind in kinds
        },
    )
    when_clauses = []
    for kind in kinds:
        fallback_path = f"IF({kind}_lines = 0, lag({kind}) OVER (PARTITION BY fund ORDER BY report_date), NULL)"
        when_clauses.append(
            f"WHEN {kind} IS NOT NULL THEN struct('{kind}' AS kind, {kind} AS own, {fallback_path} AS stand_in)"
        )
    return project(
        with_columns(daily_files, chosen=f"CASE {' '.join(when_clauses)} END").filter(
            "chosen IS NOT NULL"
        ),
        "fund",
        run_date="report_date",
        broker="'BOAML'",
        kind="chosen.kind",
        file_path="coalesce(chosen.stand_in, chosen.own)",
        is_fallback="chosen.stand_in IS NOT NULL",
    )


def select_ms_settlement_files(archive: DataFrame) -> DataFrame:
    """Select the MS settlement file for each fund and weekday ``run_date``, falling back to the previous weekday."""
    files = get_latest_reports(archive, ["ms_settle"]).filter(is_weekday("report_date"))
    candidates = with_columns(
        files, run_date=f"explode(array(report_date, {add_weekdays('report_date', 1)}))"
    )
    return aggregate_by(
        candidates,
        ["fund", "run_date", "broker", "kind"],
        file_path="max_by(file_path, report_date)",
        is_fallback="max(report_date) <> run_date",
    )
