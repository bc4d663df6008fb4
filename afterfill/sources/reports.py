"""Read active report files into rows with canonical field names.

Any number of layouts are read in a single scan of the archive, and each file is parsed within its partition. Headers
are resolved once per file, before its lines are exploded.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from afterfill.functions.amounts import parse_amount
from afterfill.functions.sql import (
    array_literal,
    case_by_key,
    first_matching_label,
    literal,
    map_literal,
    evaluate_once,
    is_in,
    map_codes,
)
from afterfill.operators.relational.frames import (
    with_columns,
    project,
    spread,
    union_by_name,
)
from afterfill.operators.relational.ordering import forward_fill
from afterfill.sources.archive import (
    FILE_METADATA_COLUMNS,
    get_active_files,
    nullify_other_container_bytes,
)
from afterfill.sources.delimited import (
    cell_by_name,
    explode_table_lines,
    explode_text_lines,
    parse_text_tables,
)
from afterfill.sources.layouts import (
    DATE_FIELDS,
    LAYOUTS,
    NUMBER_FIELDS,
    TABULAR_KINDS,
    ContainerFormat,
    Layout,
    get_layout_kinds,
    get_layouts_for_kinds,
)
from afterfill.sources.workbooks import read_workbook_sheets

_LINE_COLUMNS = (*FILE_METADATA_COLUMNS, "layout", "sheet_name", "line_no", "problem")


def filter_data_rows(lines: DataFrame) -> DataFrame:
    """Drop the status lines and the ``problem`` column, leaving only data rows."""
    return lines.filter("line_no IS NOT NULL").drop("problem")


def get_file_errors(*reader_outputs: DataFrame) -> DataFrame:
    """Return the files that are empty or unreadable, or whose header does not match their layout."""
    return union_by_name(
        lines.filter("problem IS NOT NULL").select(*FILE_METADATA_COLUMNS, "problem")
        for lines in reader_outputs
    )


def read_reports(
    archive: DataFrame, kinds: Iterable[str], number_type: str = "double"
) -> DataFrame:
    """Read the active files into one column per field: numbers as ``number_type``, dates as dates, the rest as strings.

    Unparseable values become null. In addition to its data lines, each file produces at least one status line, which
    has a null ``line_no`` and reports any error in ``problem``.
    """
    layouts = get_layouts_for_kinds(kinds)
    lines = read_conformed_lines(
        get_active_files(archive, get_layout_kinds(layouts)),
        layouts,
        _get_layout_fields(layouts),
    )
    return _cast_fields(lines, layouts, number_type)


def cast_named_lines(
    lines: DataFrame, kinds: Iterable[str], number_type: str = "double"
) -> DataFrame:
    """Convert lines whose ``cells`` are already named by ``fields`` to the output schema of ``read_reports``."""
    layouts = get_layouts_for_kinds(kinds)
    indexed_lines = with_columns(
        lines.filter(is_in("kind", get_layout_kinds(layouts))),
        layout="kind",
        sheet_name="''",
        positions=_field_indexes(_get_layout_fields(layouts), "fields"),
    )
    return _cast_fields(
        _forward_fill_fields(indexed_lines, layouts), layouts, number_type
    )


def _cast_fields(
    lines: DataFrame, layouts: Sequence[Layout], number_type: str
) -> DataFrame:
    fields = _get_layout_fields(layouts)
    numeric_fields = [name for name in fields if name in NUMBER_FIELDS]
    other_fields = fields[len(numeric_fields) :]
    # Parse all numeric fields in one transform to keep the generated code small enough for the JVM to compile.
    numbers_expr = f"transform(slice(positions, 1, {len(numeric_fields)}), p -> {parse_amount('get(cells, p)', number_type)})"
    text_exprs = {
        name: f"get(cells, get(positions, {index}))"
        for index, name in enumerate(other_fields, len(numeric_fields))
    }
    text_exprs |= {
        name: f"coalesce({text_exprs[name]}, {name}_above)"
        for name in _get_forward_fill_fields(layouts)
    }
    return project(
        lines.selectExpr("*", f"{evaluate_once(numbers_expr)} AS numbers"),
        *_LINE_COLUMNS,
        *(["section"] if "section" in lines.columns else []),
        **{name: f"get(numbers, {index})" for index, name in enumerate(numeric_fields)},
        **{
            name: _parse_date(name, expr, layouts) if name in DATE_FIELDS else expr
            for name, expr in text_exprs.items()
        },
    )


def read_conformed_lines(
    files: DataFrame, layouts: Sequence[Layout], wanted: Sequence[str] = ()
) -> DataFrame:
    """Read the data and status lines of ``files``, keeping ``cells`` as an array.

    ``fields`` holds the field name of each cell, ``positions`` holds the index of each ``wanted`` field, and
    ``<field>_above`` holds the forward-filled value of a sparse field.
    """
    line_dfs = []
    for container, read_lines in (
        (ContainerFormat.TEXT, _read_text_lines),
        (ContainerFormat.WORKBOOK, _read_sheet_lines),
    ):
        container_layouts = [
            layout for layout in layouts if layout.container is container
        ]
        if container_layouts:
            lines = read_lines(
                files.filter(is_in("kind", get_layout_kinds(container_layouts))),
                container_layouts,
                wanted,
            )
            lines = lines.filter(
                "line_no IS NULL OR exists(listed, p -> get(cells, p) IS NOT NULL)"
            )
            line_dfs.append(
                _forward_fill_fields(
                    lines.selectExpr(*_LINE_COLUMNS, "fields", "positions", "cells"),
                    container_layouts,
                )
            )
    return union_by_name(line_dfs)


def read_conformed_cells(
    archive: DataFrame, kinds: Iterable[str] = TABULAR_KINDS
) -> DataFrame:
    """Return one row per data line and non-null field, with ``carried`` flagging forward-filled values."""
    layouts = get_layouts_for_kinds(kinds)
    lines = read_conformed_lines(
        get_active_files(archive, get_layout_kinds(layouts)), layouts
    )
    exploded = lines.selectExpr("*", "posexplode_outer(fields) AS (place, field_name)")
    fill_expr = case_by_key(
        "field_name",
        {name: f"{name}_above" for name in _get_forward_fill_fields(layouts)},
    )
    cells = project(
        exploded.filter("line_no IS NOT NULL AND field_name IS NOT NULL"),
        "file_path",
        "sheet_name",
        "line_no",
        "field_name",
        "kind",
        cell=f"coalesce(get(cells, place), {fill_expr})",
        carried="get(cells, place) IS NULL",
    )
    return cells.filter("cell IS NOT NULL")


def read_explicit_cells(archive: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return one row per data line and non-null field in ``fields``, excluding forward-filled values."""
    layouts = [
        layout
        for layout in get_layouts_for_kinds(TABULAR_KINDS)
        if set(fields) & set(layout.fields)
    ]
    lines = read_conformed_lines(
        get_active_files(archive, get_layout_kinds(layouts)), layouts, fields
    )
    exploded = lines.selectExpr("*", "posexplode_outer(positions) AS (index, place)")
    cells = project(
        exploded,
        "file_path",
        "sheet_name",
        "line_no",
        field_name=f"{array_literal(fields)}[index]",
        cell="get(cells, place)",
    )
    return cells.filter("cell IS NOT NULL")


def read_delimited_cells(archive: DataFrame) -> DataFrame:
    """Return the non-null data cells in named columns of all text reports, including superseded versions.

    A file that is unreadable, or whose header does not match its layout, also produces a row with ``problem`` set.
    """
    layouts = [
        layout
        for layout in LAYOUTS.values()
        if layout.container is ContainerFormat.TEXT
    ]
    files = archive.filter(
        f"{is_in('kind', get_layout_kinds(layouts))} AND {ContainerFormat.TEXT.holds('file_path')}"
    )
    lines = _read_text_lines(
        spread(files.select(*FILE_METADATA_COLUMNS, "file_bytes"), "file_path"),
        layouts,
        (),
    )
    line_columns = (*FILE_METADATA_COLUMNS, "problem", "line_no")
    cells = lines.selectExpr(
        *line_columns, "header", "posexplode_outer(cells) AS (place, cell)"
    )
    named_cells = project(
        cells,
        *line_columns,
        "cell",
        col_no="place + 1",
        column_name="get(header, place)",
    )
    return named_cells.filter(
        "cell IS NOT NULL AND column_name IS NOT NULL OR problem IS NOT NULL"
    )


def _get_layout_fields(layouts: Sequence[Layout]) -> list[str]:
    """Return the distinct fields of ``layouts``, numeric fields first."""
    fields = dict.fromkeys(field for layout in layouts for field in layout.fields)
    return sorted(fields, key=lambda field: field not in NUMBER_FIELDS)


def _field_indexes(wanted: Sequence[str], fields_column: str) -> str:
    return f"transform({array_literal(wanted)}, f -> CAST(array_position({fields_column}, string(f)) AS int) - 1)"


def _get_forward_fill_fields(layouts: Sequence[Layout]) -> list[str]:
    return list(dict.fromkeys(field for layout in layouts for field in layout.carried))


def _read_text_lines(
    files: DataFrame, layouts: Sequence[Layout], wanted: Sequence[str]
) -> DataFrame:
    tables = parse_text_tables(
        nullify_other_container_bytes(files, ContainerFormat.TEXT), layouts
    )
    variant_exprs = {
        layout.kind: f"IF(array_contains(header, {literal(layout.marker)}), {literal(layout.name)}, kind)"
        for layout in layouts
        if layout.marker
    }
    tables = with_columns(
        tables, layout=case_by_key("kind", variant_exprs, "kind"), sheet_name="''"
    )
    return explode_text_lines(_map_header_to_fields(tables, layouts, wanted), layouts)


def _read_sheet_lines(
    files: DataFrame, layouts: Sequence[Layout], wanted: Sequence[str]
) -> DataFrame:
    layout_conditions = {
        layout.name: f"kind = {literal(layout.kind)} AND {is_in('sheet_name', layout.sheets)}"
        for layout in layouts
    }
    sheets = with_columns(
        read_workbook_sheets(files), layout=first_matching_label(layout_conditions)
    )
    header_line = map_codes(
        "layout", {layout.name: layout.header_line for layout in layouts}, "1"
    )
    # Fall back to the first sheet if a workbook has none of the expected sheets, so every file gets a status line.
    is_fallback_sheet = f"sheet_no = 1 AND forall(all_names, sheet_name -> {first_matching_label(layout_conditions)} IS NULL)"
    tables = with_columns(
        sheets.filter(
            f"layout IS NOT NULL OR problem IS NOT NULL OR {is_fallback_sheet}"
        ),
        problem="coalesce(problem, IF(layout IS NULL, 'none of the expected sheets', NULL))",
        header_line=header_line,
        header=f"get(records, {header_line} - 1)",
        records="IF(layout IS NULL, NULL, records)",
    )
    return explode_table_lines(
        _map_header_to_fields(tables, layouts, wanted), "record", layouts
    )


def _map_header_to_fields(
    tables: DataFrame, layouts: Sequence[Layout], wanted: Sequence[str]
) -> DataFrame:
    """Map each table's header to its layout's fields. If several columns map to the same field, the first is used."""
    field_by_header = {
        f"{layout.name}|{header}": field
        for layout in layouts
        for header, field in layout.columns.items()
    }
    mapped_fields = f"transform(coalesce(header, array()), h -> {map_literal(field_by_header)}[layout || '|' || h])"
    expected_fields = f"split({map_literal({layout.name: ' '.join(layout.fields) for layout in layouts})}[layout], ' ')"
    return with_columns(
        with_columns(tables, found=mapped_fields),
        fields="transform(found, (f, i) -> IF(array_position(found, f) = i + 1, f, NULL))",
        listed="array_compact(transform(found, (f, i) -> IF(f IS NULL, NULL, i)))",
        positions=_field_indexes(wanted, "found"),
        problem=f"coalesce(problem, 'header lacks ' || nullif(array_join(array_except({expected_fields}, found), ', '), ''))",
    ).drop("found")


def _forward_fill_fields(lines: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Forward-fill each sparse field into ``<field>_above`` and the current section heading into ``section``."""
    fill_exprs = {
        f"{name}_above": case_by_key(
            "layout",
            {
                layout.name: _cell_by_field(name)
                for layout in layouts
                if name in layout.carried
            },
        )
        for name in _get_forward_fill_fields(layouts)
    }
    heading_conditions = {
        layout.name: is_in(_cell_by_field("label"), layout.sections)
        for layout in layouts
        if layout.sections
    }
    if heading_conditions:
        fill_exprs["section"] = (
            f"IF({case_by_key('layout', heading_conditions, 'false')}, {_cell_by_field('label')}, NULL)"
        )
    return (
        forward_fill(lines, ["file_path", "sheet_name"], "line_no", fill_exprs)
        if fill_exprs
        else lines
    )


def _cell_by_field(field: str) -> str:
    return cell_by_name(literal(field), "fields")


def _parse_date(field: str, text_expr: str, layouts: Sequence[Layout]) -> str:
    date_formats = {
        layout.name: layout.date_format for layout in layouts if field in layout.fields
    }
    return case_by_key(
        "layout",
        {
            name: f"try_to_date({text_expr}, '{pattern}')"
            for name, pattern in date_formats.items()
        },
    )
