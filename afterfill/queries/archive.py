"""Queries over the report archive."""

from pyspark.sql import DataFrame, SparkSession

from afterfill.functions.amounts import parse_amount
from afterfill.functions.sql import is_in
from afterfill.jobs import inbox
from afterfill.operators.fallbacks import (
    BOAML_RATE_KINDS,
    select_boaml_rate_files,
    select_ms_settlement_files,
)
from afterfill.operators.reference import flag_own_accounts
from afterfill.operators.relational.frames import (
    with_columns,
    spread,
    union_by_name,
    aggregate_by,
)
from afterfill.plans.holdings import read_loan_rate_lines
from afterfill.sources.archive import FOLDER_KEY, get_latest_reports, scan_archive
from afterfill.sources.inbox import classify_files, read_inbox_lines
from afterfill.sources.inputs import Inputs
from afterfill.sources.layouts import (
    LAYOUTS,
    TABULAR_KINDS,
    ContainerFormat,
    get_layout_kinds,
    get_layouts_for_kinds,
)
from afterfill.sources.reports import (
    read_conformed_cells,
    read_conformed_lines,
    filter_data_rows,
    read_delimited_cells,
    get_file_errors,
    read_reports,
    read_explicit_cells,
)
from afterfill.sources.workbooks import read_workbook_cells, read_workbook_sheets
from afterfill.workspace import new_scratch_folder


def _load_archive(spark: SparkSession, folder: str) -> DataFrame:
    return scan_archive(Inputs(spark, folder).table("report_files"))


def scan_report_archive(spark: SparkSession, folder: str) -> DataFrame:
    """List every file in a dated folder, with its fund, date, broker and report kind."""
    return _load_archive(spark, folder).select(
        "file_path", *FOLDER_KEY, "file_name", "kind", "modified_at", "file_size"
    )


def latest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each report, deduplicating re-sent, draft and regional copies."""
    return get_latest_reports(_load_archive(spark, folder))


def read_delimited_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Read the named cells of all comma- and pipe-delimited reports. See ``unreadable_reports`` for rejected files."""
    cells_df = read_delimited_cells(_load_archive(spark, folder)).filter(
        "cell IS NOT NULL AND column_name IS NOT NULL"
    )
    return cells_df.select(
        "file_path", "line_no", "col_no", "kind", "column_name", "cell"
    )


def read_workbook_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Read the cells of all workbooks, regardless of file format. See ``unreadable_reports`` for rejected files."""
    cells_df = read_workbook_cells(_load_archive(spark, folder)).filter(
        "cell IS NOT NULL"
    )
    return cells_df.select(
        "file_path", "sheet_no", "row_no", "col_no", "sheet_name", "cell"
    )


def read_zipped_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Read stock-loan rates from MS's zipped reports. See ``unreadable_reports`` for rejected ZIP files."""
    rates_df = filter_data_rows(read_loan_rate_lines(_load_archive(spark, folder)))
    return rates_df.select(
        "file_path",
        "member_name",
        "line_no",
        "fund",
        "report_date",
        "account",
        "cusip",
        "rate",
    )


def conform_report_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cells of the current reports with standard field names and sparse values forward-filled."""
    return read_conformed_cells(_load_archive(spark, folder))


def carried_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Return the blank account, deal and position-type cells with their forward-filled values."""
    sparse_layouts = [layout for layout in LAYOUTS.values() if layout.carried]
    return (
        read_conformed_cells(
            _load_archive(spark, folder), get_layout_kinds(sparse_layouts)
        )
        .filter("carried")
        .drop("carried")
    )


def clean_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each reported quantity, amount and balance as a number, flagging unparseable values as ``rejected``."""
    cells_df = read_explicit_cells(
        _load_archive(spark, folder), ("quantity", "amount", "balance")
    )
    return with_columns(
        with_columns(cells_df, amount=parse_amount("cell")), rejected="amount IS NULL"
    )


def assign_funds(spark: SparkSession, folder: str) -> DataFrame:
    """List the accounts in each fund's reports and flag those that belong to the fund."""
    kinds = get_layout_kinds(
        layout
        for layout in get_layouts_for_kinds(TABULAR_KINDS)
        if "account" in layout.fields
    )
    group_keys = ("fund", "broker", "kind", "account")
    rows_df = filter_data_rows(read_reports(_load_archive(spark, folder), kinds))
    accounts_df = aggregate_by(
        rows_df,
        group_keys,
        line_count="count(*)",
        first_date="min(report_date)",
        last_date="max(report_date)",
    )
    flagged_df = flag_own_accounts(
        accounts_df, Inputs(spark, folder).table("fund_accounts")
    )
    return flagged_df.select(
        *group_keys, "is_own", "line_count", "first_date", "last_date"
    )


def fallback_report(spark: SparkSession, folder: str) -> DataFrame:
    """Select each day's source file for BOAML rates and MS settlements, flagging fallback files."""
    archive_df = _load_archive(spark, folder)
    return union_by_name(
        [
            select_boaml_rate_files(
                archive_df, read_reports(archive_df, BOAML_RATE_KINDS)
            ),
            select_ms_settlement_files(archive_df),
        ]
    )


def unreadable_reports(spark: SparkSession, folder: str) -> DataFrame:
    """List the reports that are empty, unreadable or have a header mismatch, with the reason.

    Covers every version in the archive, including superseded ones, and the current files in the broker inbox.
    """
    inputs = Inputs(spark, folder)
    archive_df = _load_archive(spark, folder)
    is_tabular = is_in("kind", TABULAR_KINDS)
    is_free_form = is_in(
        "kind",
        get_layout_kinds(layout for layout in LAYOUTS.values() if layout.free_form),
    )
    other_workbooks_df = archive_df.filter(
        f"NOT {is_tabular} AND ({is_free_form} OR {ContainerFormat.WORKBOOK.holds('file_path')})"
    )
    return get_file_errors(
        read_conformed_lines(
            spread(archive_df.filter(is_tabular), "file_path"),
            get_layouts_for_kinds(TABULAR_KINDS),
        ),
        read_workbook_sheets(spread(other_workbooks_df, "file_path")),
        read_loan_rate_lines(archive_df),
        read_inbox_lines(
            classify_files(
                scan_archive(inputs.table("broker_inbox")), inputs.table("inbox_rules")
            )
        ),
    ).distinct()


def ingest_broker_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the broker inbox and return the cells of its current files, mapped to their template field names."""
    return inbox.ingest_broker_reports(
        Inputs(spark, folder), new_scratch_folder(spark, "inbox")
    )
