"""Declarative definitions of delimited file formats, and serialization of rows to them."""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from string import Formatter

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    FractionalType,
    NullType,
    NumericType,
    StringType,
    StructField,
)

from afterfill.functions.amounts import format_plain_number
from afterfill.functions.dates import format_compact_date
from afterfill.functions.sql import literal, without_codegen
from afterfill.operators.relational.frames import project
from afterfill.scope import Scope

SORT_KEY_COLUMNS = ("place_1", "place_2", "place_3")

_MAX_NAME_BYTES = 255


def sanitize_path(path: str) -> str:
    """Return SQL that sanitizes a data-derived path, preventing path traversal and overlong file names."""
    truncated_name = (
        "concat_ws('~', left(name, 35), left(sha2(name, 256), 32), right(name, 20))"
    )
    segment_expr = f"""CASE
        WHEN octet_length(name) > {_MAX_NAME_BYTES} THEN {truncated_name}
        WHEN replace(name, '.') = '' THEN '%' || name
        ELSE name END"""
    return f"array_join(transform(split(replace({path}, chr(0), '%00'), '/'), name -> {segment_expr}), '/')"


@dataclass(frozen=True)
class FileFormat:
    """Specification of an outbound file format.

    Attributes:
        path: output path template, such as ``funds/{fund}/fills_{day}.csv``; placeholders are column names.
        day: the column holding the file's date, substituted for ``{day}`` as yyyyMMdd.
        order: up to three integer expressions used as sort keys within a file.
        fields: mapping of output column name to SQL expression.
        titles: whether to write a line of column names before the data.
        quote_text: whether to quote all non-numeric fields, instead of only those that need it.
        header, trailer: templates for the header and trailer records; ``{day}`` and ``{count}`` are substituted.
    """

    name: str
    path: str
    day: str
    order: tuple[str, ...]
    fields: Mapping[str, str]
    separator: str = ","
    titles: bool = True
    quote_text: bool = False
    header: str | None = None
    trailer: str | None = None

    @property
    def folder(self) -> str:
        """The top-level folder that contains all files of this format."""
        return self.path.split("/")[0]

    def opening(self, day: str) -> bytes:
        """Return the encoded header lines that precede a file's data records."""
        lines = [self.header.format(day=day)] if self.header else []
        if self.titles:
            lines.append(
                self.separator.join(
                    f'"{name}"' if self.quote_text else name for name in self.fields
                )
            )
        return "".join(f"{line}\n" for line in lines).encode()

    def closing(self, day: str, count: int) -> bytes:
        return (
            f"{self.trailer.format(day=day, count=count)}\n".encode()
            if self.trailer
            else b""
        )

    def render(self, df: DataFrame, *passthrough_columns: str) -> DataFrame:
        """Serialize each row to a text ``record`` with its path and sort keys.

        The results of different formats can be unioned.
        """
        field_exprs = {
            f"_field{index}": expression
            for index, expression in enumerate(self.fields.values())
        }
        sort_keys = self.order + ("0",) * (len(SORT_KEY_COLUMNS) - len(self.order))
        typed_df = project(
            df,
            *passthrough_columns,
            format_name=literal(self.name),
            path=self._path_of_row(),
            file_day=format_compact_date(self.day),
            **{
                name: f"CAST({key} AS bigint)"
                for name, key in zip(SORT_KEY_COLUMNS, sort_keys, strict=True)
            },
            **field_exprs,
        )
        text_exprs = (
            self._text(field) for field in typed_df.schema if field.name in field_exprs
        )
        record_expr = (
            f"concat_ws({literal(self.separator)}, {', '.join(text_exprs)}) || chr(10)"
        )
        return project(
            typed_df,
            *passthrough_columns,
            "format_name",
            "path",
            *SORT_KEY_COLUMNS,
            file_day=without_codegen("file_day"),
            record=record_expr,
        )

    def recognise(self, files_df: DataFrame, scope: Scope) -> DataFrame:
        """Filter a file listing to this format and ``scope``, and parse the path placeholders into columns."""
        parts = [(text, name) for text, name, *_ in Formatter().parse(self.path)]
        pattern = literal(
            "^"
            + "".join(
                re.escape(text) + ("([^/]*)" if name else "") for text, name in parts
            )
            + "$"
        )
        path_values = {
            name: f"replace(replace(regexp_extract(file_path, {pattern}, {group}), '%2F', '/'), '%25', '%')"
            for group, (_, name) in enumerate(parts, 1)
            if name
        }
        columns = {
            "path": "file_path",
            "format_name": literal(self.name),
            "file_day": path_values.pop("day"),
            **path_values,
        }
        in_scope_df = scope.restrict(
            files_df, fund=path_values.get("fund"), broker=path_values.get("prime")
        )
        return project(in_scope_df.filter(f"file_path RLIKE {pattern}"), **columns)

    def _path_of_row(self) -> str:
        """Return SQL for a row's output path. Slashes in values are escaped so they do not create subfolders."""
        parts = []
        for text, name, *_ in Formatter().parse(self.path):
            parts.append(literal(text))
            if name:
                value = format_compact_date(self.day) if name == "day" else name
                parts.append(f"replace(replace({value}, '%', '%25'), '/', '%2F')")
        return sanitize_path(f"concat_ws('', {', '.join(parts)})")

    def _text(self, field: StructField) -> str:
        empty_value = literal('""' if self.quote_text else "")
        if isinstance(field.dataType, NullType):
            return empty_value
        text = (
            format_plain_number(field.name)
            if isinstance(field.dataType, FractionalType)
            else f"string({field.name})"
        )
        quoted = f"""'"' || replace({text}, '"', '""') || '"'"""
        if self.quote_text and not isinstance(field.dataType, NumericType):
            text = quoted
        elif isinstance(field.dataType, StringType):
            text = (
                rf"""IF({text} RLIKE r'["\r\n\{self.separator}]', {quoted}, {text})"""
            )
        return f"coalesce({text}, {empty_value})"
