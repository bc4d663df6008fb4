"""Read text reports from zip archives."""

import io
import zipfile
import zlib
from fnmatch import fnmatchcase
from functools import partial

from pyspark.sql import DataFrame

from afterfill.functions.sql import literal
from afterfill.operators.relational.frames import project
from afterfill.sources.archive import FILE_METADATA_COLUMNS
from afterfill.sources.delimited import (
    cell_by_name,
    explode_text_lines,
    parse_text_tables,
)
from afterfill.sources.layouts import Layout
from afterfill.sources.unpack import explode_binary

# Exceptions raised for truncated, corrupt or encrypted archives and for unsupported compression methods.
ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)


def _extract_members(pattern: str, content: bytes) -> list[dict]:
    if not content:
        return [{"archive_problem": "empty file"}]
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            names = [
                name
                for name in dict.fromkeys(archive.namelist())
                if fnmatchcase(name, pattern)
            ]
            members = [
                {"member_name": name, "member_bytes": archive.read(name)}
                for name in names
            ]
    except ZIP_ERRORS as error:
        return [{"archive_problem": f"unreadable archive: {error}"}]
    return members or [{"archive_problem": f"no member like {pattern}"}]


def read_zipped_lines(
    archive_df: DataFrame, layout: Layout, member_pattern: str
) -> DataFrame:
    """Return the layout's fields as strings for each non-blank data record in the matching members of its zip files.

    Each archive also produces at least one status row with a null ``line_no``, which reports any error in ``problem``.
    """
    files_df = archive_df.filter(f"kind = {literal(layout.kind)}").select(
        *FILE_METADATA_COLUMNS, "file_bytes"
    )
    schema = "member_name string, member_bytes binary, archive_problem string"
    members_df = explode_binary(
        files_df, "file_bytes", partial(_extract_members, member_pattern), schema
    )
    lines_df = explode_text_lines(
        parse_text_tables(members_df, [layout], content="member_bytes"), [layout]
    )
    return project(
        lines_df.filter("line_no IS NULL OR array_max(cells) IS NOT NULL"),
        *FILE_METADATA_COLUMNS,
        "member_name",
        "line_no",
        problem="coalesce(archive_problem, problem)",
        **{
            field: cell_by_name(literal(header))
            for header, field in layout.columns.items()
        },
    )
