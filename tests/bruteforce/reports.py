"""Brute-force report archive readers, using the csv module for delimited files and regexes for workbooks."""

import csv
import html
import io
import re
import zipfile
from datetime import datetime
from functools import cached_property

from afterfill.sources.layouts import LAYOUTS
from tests.bruteforce.basics import (
    Record,
    Tables,
    group_by_columns,
    group_rows,
    parse_float,
    add_weekdays,
)

NULL_MARKERS = {"", "nan", "NULL", "NO_ID", "@NA", "#N/A", "Inf", "-Inf"}
STRPTIME_DIRECTIVES = {"yyyy": "%Y", "yy": "%y", "MMM": "%b", "MM": "%m", "dd": "%d"}
LAYOUT_BY_KIND = {layout.kind: layout for layout in reversed(LAYOUTS.values())}


def clean_cell(cell):
    return None if cell is None or cell.strip(" ") in NULL_MARKERS else cell.strip(" ")


def parse_delimited_records(content, separator=","):
    records = csv.reader(
        io.StringIO(content.decode("utf-8-sig"), newline=""), delimiter=separator
    )
    return {
        line_no: [clean_cell(cell) for cell in record]
        for line_no, record in enumerate(records, 1)
    }


def split_header_and_data(records, header_line=1):
    header = records.get(header_line, [])
    return header, {
        line_no: cells
        for line_no, cells in records.items()
        if line_no > header_line and cells != header
    }


def parse_date_field(row, field):
    pattern = re.sub(
        "y+|M+|d+",
        lambda match: STRPTIME_DIRECTIVES[match[0]],
        LAYOUTS[row.layout].date_format,
    )
    try:
        return datetime.strptime(row.get(field) or "", pattern).date()
    except ValueError:
        return None


def _find_elements(tag, text):
    return re.findall(rf"<{tag}\b([^>]*?)(?:/>|>(.*?)</{tag}>)", text, re.S)


def _strip_markup(markup):
    return clean_cell(html.unescape(re.sub("<[^>]*>", "", markup)))


def _parse_markup_table(markup, row_tag, cell_tag):
    rows = enumerate(_find_elements(row_tag, markup), 1)
    return {
        row_no: [_strip_markup(cell) for _, cell in _find_elements(cell_tag, row)]
        for row_no, (_, row) in rows
    }


def _read_xlsx_sheets(workbook):
    shared_strings_xml = (
        workbook.read("xl/sharedStrings.xml").decode()
        if "xl/sharedStrings.xml" in workbook.namelist()
        else ""
    )
    shared_strings = [
        _strip_markup(item) for _, item in _find_elements("si", shared_strings_xml)
    ]
    for sheet_no, sheet_name in enumerate(
        re.findall('<sheet name="([^"]*)"', workbook.read("xl/workbook.xml").decode()),
        1,
    ):
        grid = {}
        for attributes, body in _find_elements(
            "c", workbook.read(f"xl/worksheets/sheet{sheet_no}.xml").decode()
        ):
            col_letter, row_no = re.search(r'r="([A-Z])(\d+)"', attributes).groups()
            cells = grid.setdefault(int(row_no), [])
            cells += [None] * (ord(col_letter) - ord("A") - len(cells))
            if 't="s"' in attributes:
                cells.append(shared_strings[int(_strip_markup(body))])
            else:
                cells.append(None if 't="e"' in attributes else _strip_markup(body))
        yield html.unescape(sheet_name), grid


def sheets(file):
    """Return a (sheet name, cells by row number) pair for each sheet in a workbook."""
    if not file.file_name.endswith((".xls", ".xlsx")):
        return []
    if zipfile.is_zipfile(io.BytesIO(file.file_bytes)):
        return list(_read_xlsx_sheets(zipfile.ZipFile(io.BytesIO(file.file_bytes))))
    text = file.file_bytes.decode(errors="replace")
    if "</Workbook>" in text:
        return [
            (attributes.split('"')[1], _parse_markup_table(body, "Row", "Cell"))
            for attributes, body in _find_elements("Worksheet", text)
        ]
    return [
        (None, _parse_markup_table(body, "TR", "TD"))
        for _, body in _find_elements("TABLE", text)
    ]


class Archive(Tables):
    @cached_property
    def scan_report_archive(self):
        return self.listing("report_files")

    def listing(self, table_name):
        files = []
        for file in self.table(table_name):
            try:
                fund, date_string, broker, file_name = file.file_path.split("/")
                report_date = datetime.strptime(
                    date_string if len(date_string) == 8 else "", "%Y%m%d"
                ).date()
            except ValueError:
                continue
            kind = file_name.split(".")[0]
            files.append(
                file.but(
                    fund=fund,
                    report_date=report_date,
                    broker=broker,
                    file_name=file_name,
                    kind=kind,
                )
            )
        return files

    @cached_property
    def latest_report(self):
        def version_sort_key(file):
            if file.kind == "ms_positions":
                return "Earlyrun" in file.file_name, file.file_name
            return file.modified_at, file.file_size, file.file_name

        known_files = [
            file for file in self.scan_report_archive if file.kind in LAYOUT_BY_KIND
        ]
        eligible_files = [
            file
            for file in known_files
            if not (file.kind in ("gs_activity", "gs_cash") and "AP" in file.file_name)
        ]
        groups = group_rows(eligible_files, "fund report_date broker kind").values()
        return [
            max(versions, key=version_sort_key).but(candidates=len(versions))
            for versions in groups
        ]

    def latest(self, kind):
        return {
            (file.fund, file.report_date): file
            for file in self.latest_report
            if file.kind == kind
        }

    def _text_table(self, file):
        layout = LAYOUT_BY_KIND[file.kind]
        header, lines = split_header_and_data(
            parse_delimited_records(file.file_bytes, layout.separator),
            layout.header_line,
        )
        return header, {
            line_no: cells
            for line_no, cells in lines.items()
            if (file.kind, line_no) != ("boaml_settle", 3)
        }

    @cached_property
    def read_delimited_reports(self):
        files = [
            f
            for f in self.scan_report_archive
            if f.kind in LAYOUT_BY_KIND and f.file_name.endswith((".csv", ".dat"))
        ]
        return [
            file.but(line_no=line_no, col_no=col_no, column_name=column_name, cell=cell)
            for file in files
            for header, lines in [self._text_table(file)]
            for line_no, cells in lines.items()
            for col_no, (column_name, cell) in enumerate(zip(header, cells), 1)
            if cell
        ]

    @cached_property
    def read_workbook_reports(self):
        return [
            file.but(
                sheet_no=sheet_no,
                sheet_name=sheet_name,
                row_no=row_no,
                col_no=col_no,
                cell=cell,
            )
            for file in self.scan_report_archive
            for sheet_no, (sheet_name, grid) in enumerate(sheets(file), 1)
            for row_no, cells in grid.items()
            for col_no, cell in enumerate(cells, 1)
            if cell
        ]

    @cached_property
    def read_zipped_reports(self):
        rows = []
        for file in self.scan_report_archive:
            if file.kind != "ms_loan" or not zipfile.is_zipfile(
                io.BytesIO(file.file_bytes)
            ):
                continue
            archive = zipfile.ZipFile(io.BytesIO(file.file_bytes))
            for member in sorted(
                name
                for name in archive.namelist()
                if "LOANRATES" in name and name.endswith(".txt")
            ):
                header, lines = split_header_and_data(
                    parse_delimited_records(archive.read(member))
                )
                for line_no, cells in lines.items():
                    line = dict(zip(header, cells))
                    values = {
                        "account": line.get("ACCOUNT NAME"),
                        "rate": parse_float(line.get("AV DEAL RATE(%)")),
                    }
                    if any(cells):
                        rows.append(
                            file.but(
                                member_name=member,
                                line_no=line_no,
                                cusip=line.get("CUSIP"),
                                **values,
                            )
                        )
        return rows

    def _tables_in(self, file):
        if file.file_name.endswith((".csv", ".dat")):
            header, lines = self._text_table(file)
            is_underlyer_layout = (
                file.kind == "gs_custody" and "Underlyer Bloomberg Code" in header
            )
            yield LAYOUTS[
                "gs_custody_underlyer" if is_underlyer_layout else file.kind
            ], "", header, lines
        for sheet_name, grid in sheets(file):
            for layout in LAYOUTS.values():
                if layout.kind == file.kind and sheet_name in layout.sheets:
                    yield layout, sheet_name, *split_header_and_data(
                        grid, layout.header_line
                    )

    @cached_property
    def report_rows(self):
        own_accounts = {
            row.key("fund broker account") for row in self.table("fund_accounts")
        }
        additive_files = [
            file
            for file in self.scan_report_archive
            if file.kind in LAYOUT_BY_KIND and LAYOUT_BY_KIND[file.kind].additive
        ]
        rows = []
        for file in additive_files + [
            file
            for file in self.latest_report
            if not LAYOUT_BY_KIND[file.kind].additive
        ]:
            if file.kind in ("gs_margin", "ms_loan", "nav_pack", "book_adjust"):
                continue
            for layout, sheet_name, header, lines in self._tables_in(file):
                forward_fill_values = {}
                for line_no, cells in lines.items():
                    source_values = {
                        layout.columns[column]: cell
                        for column, cell in zip(header, cells)
                        if cell and column in layout.columns
                    }
                    if source_values:
                        forward_fill_values.update(
                            {
                                field: source_values[field]
                                for field in layout.carried
                                if field in source_values
                            }
                        )
                        row = file.but(
                            layout=layout.name,
                            sheet_name=sheet_name,
                            line_no=line_no,
                            **(forward_fill_values | source_values),
                        )
                        rows.append(
                            row.but(
                                stated=source_values,
                                is_own=row.key("fund broker account") in own_accounts,
                            )
                        )
        return rows

    def rows(self, *kinds):
        return [row for row in self.report_rows if row.kind in kinds]

    @cached_property
    def conform_report_rows(self):
        return [
            Record(
                zip(
                    ("file_path", "sheet_name", "line_no", "kind"),
                    row.key("file_path sheet_name line_no kind"),
                )
            ).but(field_name=field, cell=row[field], carried=field not in row.stated)
            for row in self.report_rows
            for field in LAYOUTS[row.layout].fields
            if field in row
        ]

    @cached_property
    def carried_cells(self):
        return [cell for cell in self.conform_report_rows if cell.carried]

    @cached_property
    def clean_amounts(self):
        cells = [
            cell
            for cell in self.conform_report_rows
            if cell.field_name in ("quantity", "amount", "balance")
        ]
        return [
            cell.but(
                amount=parse_float(cell.cell), rejected=parse_float(cell.cell) is None
            )
            for cell in cells
        ]

    @cached_property
    def assign_funds(self):
        rows = [
            row for row in self.report_rows if "account" in LAYOUTS[row.layout].fields
        ]
        return [
            key.but(line_count=len(dates), first_date=min(dates), last_date=max(dates))
            for key, lines in group_by_columns(rows, "fund broker kind account is_own")
            for dates in [[line.report_date for line in lines]]
        ]

    def served_rate_files(self, kind):
        """Map each (fund, date) to its ``kind`` file; an empty file falls back to the previous date's file, if any."""
        non_empty_paths = {row.file_path for row in self.rows(kind)}
        latest_files = self.latest(kind)
        partitions = {file.key("fund report_date") for file in self.scan_report_archive}
        selected_files = {}
        for (fund, report_date), file in latest_files.items():
            previous_partition = max(
                (
                    partition
                    for partition in partitions
                    if partition[0] == fund and partition[1] < report_date
                ),
                default=None,
            )
            selected_files[fund, report_date] = (
                file
                if file.file_path in non_empty_paths
                else latest_files.get(previous_partition, file)
            )
        return selected_files

    @cached_property
    def fallback_report(self):
        selected_files = list(
            (
                self.served_rate_files("boaml_extract")
                | self.served_rate_files("boaml_rates")
            ).items()
        )
        settlement_files = {
            key: file
            for key, file in self.latest("ms_settle").items()
            if key[1].weekday() < 5
        }
        selected_files += (
            {
                (fund, add_weekdays(report_date, 1)): file
                for (fund, report_date), file in settlement_files.items()
            }
            | settlement_files
        ).items()
        return [
            file.but(run_date=run_date, is_fallback=file.report_date != run_date)
            for (_, run_date), file in selected_files
        ]
