"""Parse delimited text into numbered records and cells inside the JVM.

Spark's CSV source does not expose line numbers, and row order matters in these reports: preamble lines precede the
header, and blank cells are forward-filled from the previous line.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from afterfill.functions.sql import (
    case_by_key,
    first_matching_label,
    evaluate_once,
    is_in,
    map_codes,
)
from afterfill.functions.text import null_if_missing
from afterfill.operators.relational.frames import with_columns, project
from afterfill.sources.layouts import Layout

# Possessive quantifiers keep matching linear in time and constant in stack depth for any record or quoted cell length.
_RECORD_PATTERN = r'(?!\z)(?:\A\x{FEFF})?+((?:[^"\r\n]++|"[^"]*+"?)*+)(?:\r\n|\r|\n|\z)'
_CELL_PATTERN = '[{0}]((?:[^"{0}]++|"[^"]*+"?)*+)'
# Every quote must be closed, and only one that starts a cell may span lines. Any other would merge separate records.
_VALID_QUOTING_PATTERN = r'\A\x{FEFF}?+(?:(?<![^,|\r\n\x{FEFF}]) *+(?:"[^"]*+")++|[^" ]++| |"[^"\r\n]*+")*+\z'


def _split_cells(record: str, separator: str) -> str:
    """Return SQL that splits a record into trimmed, unquoted cells, with missing-value tokens as null."""
    raw_cells = f"regexp_extract_all('{separator}' || {record}, r'{_CELL_PATTERN.format(separator)}', 1)"
    inner_text = (
        """substring(trim(p), 2, length(trim(p)) - IF(endswith(trim(p), '"'), 2, 1))"""
    )
    unquoted_cells = f"""transform({raw_cells}, p -> IF(startswith(trim(p), '"'), replace({inner_text}, '""', '"'), p))"""
    cells = rf"""IF(contains({record}, '"'), {unquoted_cells}, split({record}, r'\{separator}'))"""
    return f"transform({cells}, c -> {null_if_missing('trim(c)')})"


def _split_cells_by_layout(record: str, layouts: Sequence[Layout]) -> str:
    return case_by_key(
        "kind",
        {layout.kind: _split_cells(record, layout.separator) for layout in layouts},
        _split_cells(record, ","),
    )


def parse_text_tables(
    files_df: DataFrame,
    layouts: Sequence[Layout] = (),
    content: str = "file_bytes",
    header_line: str = "1",
) -> DataFrame:
    """Parse each file into one row with its ``header``, its ``records`` and any parse error (``problem``).

    Without ``layouts``, every file is treated as comma-separated with its header on ``header_line``.
    """
    text = f"CAST({content} AS string)"
    tables_df = with_columns(
        files_df,
        header_line=map_codes(
            "kind", {layout.kind: layout.header_line for layout in layouts}, header_line
        ),
        records=f"regexp_extract_all(try_validate_utf8({text}), r'{_RECORD_PATTERN}', 1)",
    )
    error_conditions = {
        "empty file": f"length({content}) = 0",
        "not a UTF-8 text file": f"records IS NULL OR contains(substring({content}, 1, 2), X'00')",
        "stray or unclosed quote": f"""contains({text}, '"') AND NOT {text} RLIKE r'{_VALID_QUOTING_PATTERN}'""",
        "no header line": "size(records) < header_line",
    }
    header = _split_cells_by_layout("get(records, header_line - 1)", layouts)
    return with_columns(
        tables_df, header=header, problem=first_matching_label(error_conditions)
    ).drop(content)


def explode_text_lines(
    tables_df: DataFrame, layouts: Sequence[Layout] = ()
) -> DataFrame:
    """Explode the output of ``parse_text_tables`` into lines, starting at the header. See ``explode_table_lines``."""
    return explode_table_lines(
        tables_df, _split_cells_by_layout("record", layouts), layouts
    )


def explode_table_lines(
    tables_df: DataFrame, cells_expr: str, layouts: Sequence[Layout]
) -> DataFrame:
    """Return one row per data record, with ``line_no`` and ``cells``, skipping repeated headers and separator lines.

    Each table also produces one status row with a null ``line_no``, the only row that carries its ``problem``. Empty
    and unreadable files are therefore accounted for in the same pass as the data.
    """
    passthrough_columns = [
        name
        for name in tables_df.columns
        if name not in ("records", "header_line", "problem")
    ]
    explode_expr = "posexplode_outer(slice(records, header_line, greatest(size(records), 0))) AS (place, record)"
    lines_df = project(
        tables_df.selectExpr(
            *passthrough_columns, "header_line", "problem", explode_expr
        ),
        *passthrough_columns,
        line_no="IF(place > 0, header_line + place, NULL)",
        problem="IF(place > 0, NULL, problem)",
        cells=evaluate_once(f"IF(place > 0, {cells_expr}, NULL)"),
    )
    is_skipped_line = case_by_key(
        "kind",
        {layout.kind: is_in("line_no", layout.skipped_lines) for layout in layouts},
        "false",
    )
    return lines_df.filter(
        f"line_no IS NULL OR NOT (cells <=> header OR {is_skipped_line})"
    )


def cell_by_name(name: str, header_expr: str = "header") -> str:
    """Return SQL for the cell at the position of ``name`` in the ``header_expr`` array, or null if it is absent."""
    return f"get(cells, CAST(array_position({header_expr}, {name}) AS int) - 1)"
