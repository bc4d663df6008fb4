"""Readers for the report archive: files under ``fund/yyyyMMdd/broker/``, stored in a table or a folder tree."""

from collections.abc import Iterable, Sequence
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame

from afterfill.functions.sql import case_by_key, literal, is_in
from afterfill.operators.relational.frames import with_columns, spread, aggregate_by
from afterfill.operators.relational.lookups import broadcast_if_small
from afterfill.scope import FULL_SCOPE, Scope
from afterfill.sources.layouts import (
    ALL_KINDS,
    ContainerFormat,
    Layout,
    get_layout_kinds,
    get_layouts_for_kinds,
)

FOLDER_KEY = ("fund", "report_date", "broker")
FILE_METADATA_COLUMNS = ("file_path", *FOLDER_KEY, "kind")

_MAX_PATH_RANGES = 50


def scan_archive(files_df: DataFrame, scope: Scope = FULL_SCOPE) -> DataFrame:
    """Parse each file's fund, date, broker and kind from its path. Paths that do not match the pattern are ignored.

    Predicates on the derived columns cannot be pushed down to the scan. The scope is therefore also applied as path
    ranges, which let Parquet skip row groups, and to the table's ``report_date`` partition column if it has one.
    """
    if "report_date" in files_df.columns:
        files_df = scope.restrict(files_df, day="report_date")
    if scope.funds:
        files_df = files_df.filter(_path_range_filter(scope))
    parsed_df = _add_path_columns(
        files_df.filter(r"file_path RLIKE r'^[^/]*/[0-9]{8}/[^/]*/[^/]*\z'")
    )
    return scope.restrict(
        parsed_df.filter("report_date IS NOT NULL"),
        fund="fund",
        broker="broker",
        day="report_date",
    )


def scan_folders(
    files_df: DataFrame, folders_df: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Run ``scan_archive`` for ``dates`` and semi-join the result to ``folders_df`` on that DataFrame's columns."""
    date_filter = is_in("report_date", dates)
    archive_df = scan_archive(
        files_df.filter(date_filter) if "report_date" in files_df.columns else files_df
    ).filter(date_filter)
    return archive_df.join(
        broadcast_if_small(folders_df.distinct()), folders_df.columns, "left_semi"
    )


def get_latest_reports(
    archive_df: DataFrame, kinds: Iterable[str] = ALL_KINDS
) -> DataFrame:
    """Return the current report version and candidate count per folder and kind, without reading file contents."""
    layouts = get_layouts_for_kinds(kinds)
    return aggregate_by(
        _filter_candidate_files(archive_df, layouts),
        [*FOLDER_KEY, "kind"],
        file_path=f"max_by(file_path, {_version_priority(layouts)})",
        candidates="count(*)",
    )


def get_active_files(archive_df: DataFrame, kinds: Iterable[str]) -> DataFrame:
    """Return every file of the additive ``kinds`` and the current version of the others, with their contents."""
    layouts = get_layouts_for_kinds(kinds)
    files_df = _filter_candidate_files(archive_df, layouts)
    versioned_kinds = get_layout_kinds(
        layout for layout in layouts if not layout.additive
    )
    if versioned_kinds:
        files_df = drop_superseded_files(
            files_df, _version_priority(layouts), among=is_in("kind", versioned_kinds)
        )
    # Re-derive the path columns so a small input's shuffle is independent of column pruning and readers can reuse it.
    return _add_path_columns(
        spread(files_df.select("file_path", "file_bytes"), "file_path")
    ).select(*FILE_METADATA_COLUMNS, "file_bytes")


def drop_superseded_files(
    files_df: DataFrame, priority: str, among: str = "true"
) -> DataFrame:
    """Deduplicate files by folder and kind, keeping the one with the highest ``priority``.

    Ranking uses only metadata and just the few superseded paths are anti-joined, so file contents are not shuffled.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(FOLDER_KEY)}, kind ORDER BY {priority} DESC)"
    superseded_df = (
        with_columns(files_df.filter(among), place=rank_expr)
        .filter("place > 1")
        .select("file_path")
    )
    return files_df.join(broadcast_if_small(superseded_df), "file_path", "left_anti")


def nullify_other_container_bytes(
    files_df: DataFrame, container: ContainerFormat
) -> DataFrame:
    """Set ``file_bytes`` to null for files with another extension, so readers report them instead of parsing them."""
    return with_columns(
        files_df, file_bytes=f"IF({container.holds('file_path')}, file_bytes, NULL)"
    )


def _path_range_filter(scope: Scope) -> str:
    """Return a SQL predicate with one path range per fund, or per batch of adjacent funds if there are many."""
    start_day, end_day = (
        str(day).replace("-", "")
        for day in (scope.start or date.min, scope.end or date.max)
    )
    prefixes = sorted(f"{fund}/" for fund in scope.funds)
    return " OR ".join(
        f"file_path >= {literal(batch[0] + start_day)} AND file_path < {literal(f'{batch[-1]}{end_day}0')}"
        for batch in batched(prefixes, -(-len(prefixes) // _MAX_PATH_RANGES))
    )


def _add_path_columns(files_df: DataFrame) -> DataFrame:
    fund, day, broker, file_name = (
        f"split_part(file_path, '/', {level})" for level in (1, 2, 3, 4)
    )
    return with_columns(
        files_df,
        fund=fund,
        report_date=f"try_to_date({day}, 'yyyyMMdd')",
        broker=broker,
        file_name=file_name,
        kind=f"substring_index({file_name}, '.', 1)",
    )


def _filter_candidate_files(archive_df: DataFrame, layouts: list[Layout]) -> DataFrame:
    markers = {
        layout.kind: layout.excluded_mark for layout in layouts if layout.excluded_mark
    }
    is_regional_copy = case_by_key(
        "kind",
        {kind: _file_name_contains(marker) for kind, marker in markers.items()},
        "false",
    )
    return archive_df.filter(
        f"{is_in('kind', get_layout_kinds(layouts))} AND NOT {is_regional_copy}"
    )


def _version_priority(layouts: list[Layout]) -> str:
    """Return a SQL sort key that is highest for the newest, then largest, file, unless the layout ranks by name."""
    markers = {
        layout.kind: layout.preferred_mark
        for layout in layouts
        if layout.preferred_mark
    }
    is_preferred = case_by_key(
        "kind",
        {kind: _file_name_contains(marker) for kind, marker in markers.items()},
        "false",
    )
    rank_by_name = is_in("kind", markers)
    return f"struct({is_preferred}, IF({rank_by_name}, NULL, modified_at), IF({rank_by_name}, NULL, file_size), file_name)"


def _file_name_contains(marker: str) -> str:
    return f"contains(file_name, {literal(marker)})"
