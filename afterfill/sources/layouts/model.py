"""Data model for report layouts."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from enum import Enum


class ContainerFormat(Enum):
    """A report's file format and its file extensions."""

    TEXT = (".csv", ".dat")
    WORKBOOK = (".xls", ".xlsx")
    ZIP = (".zip",)

    def holds(self, file_name_expr: str) -> str:
        """Return a SQL predicate that checks whether ``file_name_expr`` ends with one of this format's extensions."""
        return (
            "("
            + " OR ".join(
                f"endswith({file_name_expr}, '{extension}')" for extension in self.value
            )
            + ")"
        )


@dataclass(frozen=True)
class Layout:
    """Parsing configuration for one table in one kind of report. A file's kind is its name up to the first dot.

    Attributes:
        columns: mapping of source header to canonical field name; header aliases map to the same field.
        form: variant name that distinguishes multiple layouts of the same kind.
        marker: a header unique to this variant, used to detect it.
        sheets: the workbook sheets that contain the table.
        skipped_lines: line numbers to skip below the header, such as separator lines.
        carried: fields to forward-fill, because the report leaves repeated values blank.
        sections: values of the ``label`` field that mark a section heading.
        additive: whether files in the same folder are combined rather than treated as versions of one report.
        excluded_mark: file name substring that identifies regional copies, which are always ignored.
        preferred_mark: if set, versions are ranked by file name only, and names containing this substring rank first.
        free_form: whether the table must be located within its sheet, which requires a dedicated reader.
    """

    kind: str
    columns: Mapping[str, str] = field(default_factory=dict)
    form: str | None = None
    marker: str | None = None
    container: ContainerFormat = ContainerFormat.TEXT
    sheets: tuple[str, ...] = ()
    separator: str = ","
    header_line: int = 1
    skipped_lines: tuple[int, ...] = ()
    date_format: str = "yyyy-MM-dd"
    carried: tuple[str, ...] = ()
    sections: tuple[str, ...] = ()
    additive: bool = False
    excluded_mark: str | None = None
    preferred_mark: str | None = None
    free_form: bool = False

    @property
    def name(self) -> str:
        return self.form or self.kind

    @property
    def fields(self) -> tuple[str, ...]:
        return tuple(dict.fromkeys(self.columns.values()))
