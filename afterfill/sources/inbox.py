"""Read broker inbox files, which arrive as text or workbooks with arbitrary file names and inconsistent headers.

The ``inbox_rules`` table classifies each file by substrings of its name and maps its columns to fields by position.
"""

from pyspark.sql import DataFrame

from afterfill.functions.sql import first_matching_label
from afterfill.operators.relational.frames import (
    with_columns,
    spread,
    union_by_name,
    aggregate_by,
)
from afterfill.operators.relational.lookups import broadcast_if_small
from afterfill.sources.archive import (
    FILE_METADATA_COLUMNS,
    FOLDER_KEY,
    drop_superseded_files,
)
from afterfill.sources.delimited import (
    explode_table_lines,
    explode_text_lines,
    parse_text_tables,
)
from afterfill.sources.workbooks import parse_workbooks

_IS_WORKBOOK = (
    "(startswith(file_bytes, binary('PK')) OR startswith(file_bytes, binary('<')))"
)
_RULE_COLUMNS = ("rule_id", "kind", "header_line", "data_line", "fields")


def classify_files(files: DataFrame, rules: DataFrame) -> DataFrame:
    """Assign each ``scan_archive`` file the first matching rule for its broker, or a null ``rule_id`` if none match.

    A rule matches if the file name contains all of its ``includes`` and none of its ``excludes``. Nulls in those
    arrays are ignored.
    """
    rules_by_broker = aggregate_by(
        rules,
        ["broker"],
        rules=f"collect_list(struct({', '.join(_RULE_COLUMNS)}, includes, excludes))",
    )
    match_args = "array_compact(coalesce(rule.{}, array())), piece -> contains(file_name, piece)".format
    matching_rules = f"filter(rules, rule -> forall({match_args('includes')}) AND NOT exists({match_args('excludes')}))"
    matched = with_columns(
        files.join(broadcast_if_small(rules_by_broker), "broker", "left"),
        rule=f"array_min({matching_rules})",
    )
    return with_columns(
        matched, **{name: f"rule.{name}" for name in _RULE_COLUMNS}
    ).drop("rules", "rule")


def read_inbox_lines(classified_files: DataFrame) -> DataFrame:
    """Read the latest file per folder and kind into lines of ``cells`` named by the rule's ``fields``.

    Ties go to the largest file. Each selected file also produces a status line with a null ``line_no``. An invalid
    file produces only the status line, with ``problem`` set, because an extra or missing column would shift values
    into the wrong fields.
    """
    matched_files = classified_files.filter("rule_id IS NOT NULL")
    files = drop_superseded_files(
        matched_files, "struct(modified_at, file_size, file_name)"
    )
    files = files.select(
        *FILE_METADATA_COLUMNS,
        "rule_id",
        "header_line",
        "data_line",
        "fields",
        "file_bytes",
    )
    files = with_columns(spread(files, "file_path"), header_line="int(header_line)")
    text_tables = parse_text_tables(
        files.filter(f"NOT {_IS_WORKBOOK}"), header_line="header_line"
    )
    first_sheets = parse_workbooks(files.filter(_IS_WORKBOOK)).filter(
        "sheet_no = 1 OR problem IS NOT NULL"
    )
    sheet_tables = with_columns(first_sheets, header="get(records, header_line - 1)")
    lines = union_by_name(
        [
            explode_text_lines(_validate_tables(text_tables)),
            explode_table_lines(_validate_tables(sheet_tables), "record", ()),
        ]
    )
    filtered_lines = lines.filter(
        "line_no IS NULL OR line_no >= data_line AND array_max(cells) IS NOT NULL"
    )
    return filtered_lines.select(
        *FILE_METADATA_COLUMNS, "rule_id", "line_no", "fields", "cells", "problem"
    )


def explode_inbox_cells(lines: DataFrame) -> DataFrame:
    """Explode the output of ``read_inbox_lines`` into one row per non-null cell that is mapped to a field."""
    cells = lines.selectExpr("*", "posexplode(cells) AS (place, cell)")
    named_cells = with_columns(
        cells, col_no="place + 1", field_name="get(fields, place)"
    )
    return named_cells.filter("cell IS NOT NULL AND field_name IS NOT NULL").select(
        "file_path",
        "line_no",
        "col_no",
        *FOLDER_KEY,
        "kind",
        "rule_id",
        "field_name",
        "cell",
    )


def _validate_tables(tables: DataFrame) -> DataFrame:
    column_count = (
        "array_max(transform(header, (name, i) -> IF(name IS NULL, NULL, i + 1)))"
    )
    mismatch_error = f"IF({column_count} <> size(fields), concat({column_count}, ' columns instead of ', size(fields)), NULL)"
    error_expr = f"coalesce(problem, {first_matching_label({'no header line': f'{column_count} IS NULL'})}, {mismatch_error})"
    return with_columns(
        with_columns(tables, problem=error_expr),
        records="IF(problem IS NULL, records, NULL)",
    )
