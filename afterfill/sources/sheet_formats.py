"""Parsers that extract raw cell text from the three workbook formats that brokers send. Runs on executors."""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from functools import cache
from html.parser import HTMLParser
from xml.etree.ElementTree import Element, fromstring

Grid = list[list[str | None]]

_OFFICE_NS = "{urn:schemas-microsoft-com:office:spreadsheet}"
_SHEET_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_RELATIONSHIPS_NS = (
    "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
)
_BARE_AMPERSAND = re.compile(rb"&(?!(?:amp|lt|gt|quot|apos|#[0-9]+|#x[0-9A-Fa-f]+);)")


def read_sheets(content: bytes) -> list[tuple[str | None, Grid]]:
    """Return each sheet's name and cells. The format is detected from the content, as extensions are often wrong."""
    if content.startswith(b"PK"):
        return list(_parse_xlsx_sheets(content))
    root_match = re.search(rb"<(?:\w+:)?(Workbook)\b|(?i:<(?:html|table)\b)", content)
    if root_match is None:
        raise ValueError("unrecognised format")
    return list(
        _parse_xml_sheets(content) if root_match[1] else _parse_html_sheets(content)
    )


def _append_with_padding(
    items: list, position: str | int | None, item: object, fill_value: object
) -> None:
    """Append ``item``, first padding up to its 1-based ``position``, since sparse sheets omit empty rows and cells."""
    if position:
        items.extend([fill_value] * (int(position) - 1 - len(items)))
    items.append(item)


def _parse_xml_sheets(content: bytes) -> Iterator[tuple[str | None, Grid]]:
    for sheet in fromstring(_BARE_AMPERSAND.sub(b"&amp;", content.strip())).iter(
        f"{_OFFICE_NS}Worksheet"
    ):
        grid = []
        for row in sheet.iter(f"{_OFFICE_NS}Row"):
            cells = []
            for cell in row:
                data = cell.find(f"{_OFFICE_NS}Data")
                text = (
                    None
                    if data is None or data.get(f"{_OFFICE_NS}Type") == "Error"
                    else "".join(data.itertext())
                )
                _append_with_padding(cells, cell.get(f"{_OFFICE_NS}Index"), text, None)
                cells.extend([None] * int(cell.get(f"{_OFFICE_NS}MergeAcross", 0)))
            _append_with_padding(grid, row.get(f"{_OFFICE_NS}Index"), cells, [])
        yield sheet.get(f"{_OFFICE_NS}Name"), grid


def _parse_xlsx_sheets(content: bytes) -> Iterator[tuple[str | None, Grid]]:
    column_number = cache(
        lambda letters: sum(
            (ord(letter) - 64) * 26**n for n, letter in enumerate(letters[::-1])
        )
    )
    with zipfile.ZipFile(io.BytesIO(content)) as xlsx:
        targets = {
            rel.get("Id"): rel.get("Target")
            for rel in fromstring(xlsx.read("xl/_rels/workbook.xml.rels"))
        }
        shared_strings = []
        if "xl/sharedStrings.xml" in xlsx.namelist():
            shared_strings = [
                _extract_rich_text(item)
                for item in fromstring(xlsx.read("xl/sharedStrings.xml"))
            ]
        for sheet in fromstring(xlsx.read("xl/workbook.xml")).iter(f"{_SHEET_NS}sheet"):
            sheet_path = posixpath.join(
                "/xl", targets[sheet.get(f"{_RELATIONSHIPS_NS}id")]
            ).lstrip("/")
            grid = []
            for row in fromstring(xlsx.read(sheet_path)).iter(f"{_SHEET_NS}row"):
                cells = []
                for cell in row:
                    letters = cell.get("r", "").rstrip("0123456789")
                    _append_with_padding(
                        cells,
                        column_number(letters),
                        _extract_cell_text(cell, shared_strings),
                        None,
                    )
                _append_with_padding(grid, row.get("r"), cells, [])
            yield sheet.get("name"), grid


def _extract_rich_text(element: Element) -> str:
    return "".join([run.text or "" for run in element.iter(f"{_SHEET_NS}t")])


def _extract_cell_text(cell: Element, shared_strings: list[str]) -> str | None:
    cell_type = cell.get("t")
    if cell_type == "inlineStr":
        return _extract_rich_text(cell)
    value = cell.findtext(f"{_SHEET_NS}v")
    if not value or cell_type == "e":
        return None
    return shared_strings[int(value)] if cell_type == "s" else value


class _HtmlTableParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.grids: list[Grid] = []
        self.unclosed: list[Grid] = []
        self._in_cell = False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "table":
            self.grids.append([])
            self.unclosed.append(self.grids[-1])
            self._in_cell = False
        elif tag == "tr" and self.unclosed:
            self.unclosed[-1].append([])
            self._in_cell = False
        elif tag in ("td", "th") and self.unclosed and self.unclosed[-1]:
            self.unclosed[-1][-1].append("")
            self._in_cell = True

    def handle_endtag(self, tag: str) -> None:
        if tag in ("td", "th", "tr", "table"):
            self._in_cell = False
        if tag == "table" and self.unclosed:
            self.unclosed.pop()

    def handle_data(self, data: str) -> None:
        if self._in_cell:
            self.unclosed[-1][-1][-1] += data


def _parse_html_sheets(content: bytes) -> Iterator[tuple[str | None, Grid]]:
    parser = _HtmlTableParser()
    parser.feed(content.decode())
    parser.close()
    if parser.unclosed:
        raise ValueError("truncated HTML")
    return ((None, grid) for grid in parser.grids)
