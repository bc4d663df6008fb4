"""Parse pre-allocation recaps, the trade details that a broker emails before a trade is allocated."""

from pyspark.sql import DataFrame

from afterfill.functions.amounts import MONEY_TYPE, parse_amount
from afterfill.functions.sql import literal
from afterfill.operators.relational.frames import project
from afterfill.operators.relational.ordering import running_window
from afterfill.sources.delimited import (
    cell_by_name,
    explode_text_lines,
    parse_text_tables,
)

ATTACHMENT_KEY = ("message_id", "attachment_no")
DEFAULT_FUND = "FND_DEFAULT"


def classify_recaps(
    attachments: DataFrame, default_fund: str = DEFAULT_FUND
) -> DataFrame:
    """Parse recap lines, defaulting blank funds. A recap is classified as a recall if its first commission is negative."""
    recaps = attachments.filter(
        "contains(file_name, 'Preallocation') AND endswith(file_name, '.csv')"
    )
    lines = explode_text_lines(
        parse_text_tables(recaps.select(*ATTACHMENT_KEY, "content"), content="content")
    )
    commission = cell_by_name("'Commission Charge'")
    parsed = project(
        lines.filter("array_max(cells) IS NOT NULL"),
        *ATTACHMENT_KEY,
        "line_no",
        fund=f"""coalesce({cell_by_name("'SLE'")}, {literal(default_fund)})""",
        ticker=cell_by_name("'Ticker'"),
        side=cell_by_name("'Side'"),
        quantity=parse_amount(cell_by_name("'Quantity'"), MONEY_TYPE),
        commission=parse_amount(commission, MONEY_TYPE),
        is_rebate=f"{parse_amount(commission)} < 0",
    )
    is_recall = f"first(is_rebate) OVER {running_window(ATTACHMENT_KEY, 'line_no')}"
    return parsed.selectExpr(
        *ATTACHMENT_KEY,
        "line_no",
        f"IF({is_recall}, 'recall', 'market trade') AS recap_type",
        "fund",
        "ticker",
        "side",
        "quantity",
        "commission",
    )
