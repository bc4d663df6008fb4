"""Builders for small test inputs. All funds, accounts, securities and messages are synthetic."""

import csv
import io
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from email.message import EmailMessage
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from afterfill.sources.inputs import Inputs
from afterfill.sources.layouts import LAYOUTS, ContainerFormat
from afterfill.sources.schemas import SCHEMAS

Sheets = Mapping[str, Sequence[Sequence[object]]]


def day(text: str) -> date:
    """Parse ``MM-dd`` as a date in 2024."""
    return date.fromisoformat(f"2024-{text}")


def _coerce_value(value: object, data_type: pa.DataType) -> object:
    if value is not None and pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_temporal(data_type):
        return (
            day(value)
            if pa.types.is_date(data_type)
            else datetime.fromisoformat(f"2024-{value}")
        )
    return value


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build the named input table. Omitted columns are null, except a leading integer ID, which auto-increments."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    has_integer_id = pa.types.is_integer(schema[0].type)
    rows_with_id = (
        {schema[0].name: row_number if has_integer_id else None, **row}
        for row_number, row in enumerate(rows, 1)
    )
    typed_rows = [
        {
            column: _coerce_value(value, schema.field(column).type)
            for column, value in row.items()
        }
        for row in rows_with_id
    ]
    return pa.Table.from_pylist(typed_rows, schema)


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def make_inputs(spark: SparkSession, **tables: Iterable[Mapping]) -> Inputs:
    """Build ``Inputs`` from the given tables. Omitted tables are empty."""
    return Inputs(
        spark, **{name: table(spark, name, tables.get(name, ())) for name in SCHEMAS}
    )


def append_parquet_file(
    folder: Path, name: str, rows: Iterable[Mapping] | pa.Table
) -> None:
    """Append a Parquet part file to a table, simulating new data arriving in a streaming source."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = rows if isinstance(rows, pa.Table) else make_arrow_table(name, rows)
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def accounts(fund: str, *entries: str) -> list[dict]:
    """Build ``fund_accounts`` rows from ``broker role account`` triples."""
    return [
        {
            "fund": fund,
            **dict(zip(("broker", "account_role", "account"), entry.split())),
        }
        for entry in entries
    ]


def order(sequence: int, at: str = "10-21 15:00", **overrides: object) -> dict:
    """Build an order message. Keyword arguments override columns, named without the ``emsx_`` prefix."""
    columns = {
        "sequence": sequence,
        "exchange": "HK",
        "ticker": "AAA HK Equity",
        "account": "FND_A",
        "side": "BUY",
        "broker": "GS",
        "cfd_flag": "N",
        "amount": 100,
        "day_fill": 100,
        "day_avg_price": 10.0,
        "date": 20241021,
        **overrides,
    }
    return {
        "snapshot_at": at,
        "msg_sub_type": "O",
        **{f"emsx_{name}": value for name, value in columns.items()},
    }


def listing(ticker: str, **columns: object) -> dict:
    return {"line_kind": "listing", "bb_code_traded": f"{ticker} Equity", **columns}


def make_file_row(
    path: str, content: bytes | str, modified_at: str = "11-01 08:00"
) -> dict:
    content = content.encode() if isinstance(content, str) else content
    return {
        "file_path": path,
        "modified_at": modified_at,
        "file_size": len(content),
        "file_bytes": content,
    }


def report(
    layout_name: str,
    report_date: str,
    records: Iterable[Mapping],
    fund: str = "FND_A",
    version: int = 1,
) -> dict:
    """Build a ``report_files`` row in the named layout from records keyed by field name."""
    layout = LAYOUTS[layout_name]
    headers = {field: header for header, field in layout.columns.items()}
    rows = (
        [["banner"]] * (layout.header_line - 1)
        + [list(headers.values())]
        + [["---"]] * len(layout.skipped_lines)
    )
    rows += [[record.get(field, "") for field in headers] for record in records]
    if layout.container is ContainerFormat.WORKBOOK:
        content = make_xml_workbook({layout.sheets[0]: rows})
    else:
        csv.writer(buffer := io.StringIO(), delimiter=layout.separator).writerows(rows)
        content = (
            make_zip_archive({"LOANRATES_1.txt": buffer.getvalue()})
            if layout.container is ContainerFormat.ZIP
            else buffer.getvalue()
        )
    folder = f"{fund}/{day(report_date):%Y%m%d}/{layout.kind.split('_')[0].upper()}"
    return make_file_row(
        f"{folder}/{layout.kind}.{version}{layout.container.value[0]}",
        content,
        f"11-20 08:{version:02d}",
    )


def make_zip_archive(members: Mapping[str, str | bytes]) -> bytes:
    with zipfile.ZipFile(buffer := io.BytesIO(), "w", zipfile.ZIP_DEFLATED) as archive:
        for name, member in members.items():
            archive.writestr(name, member)
    return buffer.getvalue()


def make_xml_workbook(sheets: Sheets | Mapping[str, str]) -> str:
    """Build an XML spreadsheet. Each sheet is either rows of cells or a raw XML string."""

    def render_row(cells: Sequence[object]) -> str:
        return (
            "<Row>"
            + "".join(
                f"<Cell><Data>{escape(str(cell))}</Data></Cell>" for cell in cells
            )
            + "</Row>"
        )

    namespace = "urn:schemas-microsoft-com:office:spreadsheet"
    tables = {
        name: rows if isinstance(rows, str) else "".join(map(render_row, rows))
        for name, rows in sheets.items()
    }
    body = "".join(
        f'<Worksheet ss:Name="{name}"><Table>{rows}</Table></Worksheet>'
        for name, rows in tables.items()
    )
    return f'<?xml version="1.0"?><Workbook xmlns="{namespace}" xmlns:ss="{namespace}">{body}</Workbook>'


def make_mail_message(
    subject: str,
    at: str,
    attachments: Mapping[str | None, bytes],
    body: str = "see attached",
) -> dict:
    """Build a ``mail_messages`` row with the given attachments."""
    message = EmailMessage()
    message["Subject"], message["Date"] = subject, "Mon, 21 Oct 2024 09:00:00 +0900"
    message.set_content(body)
    for name, content in attachments.items():
        message.add_attachment(
            content, maintype="application", subtype="octet-stream", filename=name
        )
    return {
        "received_at": at,
        "subject": subject,
        "body": body,
        "raw_message": message.as_bytes(),
    }


def read_csv(path: Path, separator: str = ",") -> list[list[str]]:
    with path.open(newline="", encoding="utf-8") as csv_file:
        return list(csv.reader(csv_file, delimiter=separator))


def read_run_log(output_dir: Path, name: str) -> list[dict]:
    """Read the rows of the log ``name`` from the latest run."""
    parts = map(
        read_csv,
        max(
            output_dir.glob(f"logs/*/*/{name}"), key=lambda path: path.parent.name
        ).glob("*.csv"),
    )
    return [dict(zip(part[0], line)) for part in parts for line in part[1:]]


def read_all_files(root: Path) -> dict[str, bytes]:
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }
