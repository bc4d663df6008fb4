"""Read workbooks into DataFrames with one row per sheet or one row per cell."""

from pyspark.sql import DataFrame

from afterfill.functions.text import MISSING_TOKENS
from afterfill.operators.relational.frames import project, spread
from afterfill.sources.archive import (
    FILE_METADATA_COLUMNS,
    nullify_other_container_bytes,
)
from afterfill.sources.layouts import ContainerFormat
from afterfill.sources.sheet_formats import read_sheets
from afterfill.sources.unpack import explode_binary
from afterfill.sources.zipped import ZIP_ERRORS

_SHEET_SCHEMA = "sheet_no int, sheet_name string, all_names array<string>, records array<array<string>>, problem string"
_MISSING_TOKEN_MAP = dict.fromkeys(MISSING_TOKENS)


def _parse_workbook(content: bytes | None) -> list[dict]:
    if not content:
        return [{"problem": "not a workbook" if content is None else "empty file"}]
    try:
        sheets = read_sheets(content)
    except (*ZIP_ERRORS, SyntaxError, LookupError) as error:
        return [{"problem": f"unreadable workbook: {error}"}]
    names = [name for name, _ in sheets]
    parsed_sheets = [
        {
            "sheet_no": sheet_no,
            "sheet_name": name,
            "all_names": names,
            "records": [_clean_cells(row) for row in grid],
        }
        for sheet_no, (name, grid) in enumerate(sheets, 1)
    ]
    return parsed_sheets or [{"problem": "no sheets"}]


def _clean_cells(cells: list[str | None]) -> list[str | None]:
    trimmed = (cell and cell.strip(" ") for cell in cells)
    return [_MISSING_TOKEN_MAP.get(cell, cell) for cell in trimmed]


def parse_workbooks(files_df: DataFrame) -> DataFrame:
    """Return one row per sheet, with ``records`` holding its rows of trimmed cells, including blank rows.

    An unreadable file produces a single row with the error in ``problem`` instead.
    """
    return explode_binary(files_df, "file_bytes", _parse_workbook, _SHEET_SCHEMA)


def read_workbook_sheets(files_df: DataFrame) -> DataFrame:
    """Parse files like ``parse_workbooks``, but also require a workbook file extension."""
    return parse_workbooks(
        nullify_other_container_bytes(files_df, ContainerFormat.WORKBOOK)
    )


def read_workbook_cells(archive_df: DataFrame) -> DataFrame:
    """Return the non-null cells of all workbooks, including superseded versions, plus a row per file ``problem``."""
    files_df = archive_df.filter(ContainerFormat.WORKBOOK.holds("file_path")).select(
        *FILE_METADATA_COLUMNS, "file_bytes"
    )
    sheet_cols = (*FILE_METADATA_COLUMNS, "problem", "sheet_no", "sheet_name")
    rows_df = parse_workbooks(spread(files_df, "file_path")).selectExpr(
        *sheet_cols, "posexplode_outer(records) AS (line, cells)"
    )
    cells_df = rows_df.selectExpr(
        *sheet_cols, "line", "posexplode_outer(cells) AS (place, cell)"
    )
    indexed_df = project(
        cells_df, *sheet_cols, "cell", row_no="line + 1", col_no="place + 1"
    )
    return indexed_df.filter("cell IS NOT NULL OR problem IS NOT NULL")
