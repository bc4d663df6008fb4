"""Clean manually entered trade tickets."""

from pyspark.sql import DataFrame

from afterfill.functions.dates import parse_date_parts, split_date_text
from afterfill.functions.sql import without_codegen
from afterfill.operators.relational.frames import with_columns, project


def clean_dates(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Parse free-text dates in ``input_col``, day-first into ``output_col`` and month-first into ``<output_col>_us``.

    ``rejected`` flags non-blank values that cannot be parsed as a day-first date.
    """
    parsed = with_columns(
        with_columns(df, _pieces=split_date_text(input_col)),
        **{
            output_col: without_codegen(parse_date_parts("_pieces")),
            f"{output_col}_us": parse_date_parts("_pieces", month_first=True),
        },
    )
    return with_columns(
        parsed, rejected=f"(trim({input_col}) <> '' AND {output_col} IS NULL) IS TRUE"
    ).drop("_pieces")


def clean_manual_tickets(tickets: DataFrame) -> DataFrame:
    """Strip padding and line breaks from tickets and rename their columns to match allocated trades."""
    cleaned = with_columns(
        clean_dates(tickets, "settle_text", "settle_date"),
        **{
            name: rf"trim(replace({name}, '\r\n'))"
            for name, dtype in tickets.dtypes
            if dtype == "string"
        },
    )
    sector = "substring_index(bb_code, ' ', -1)"
    ticker_prefix = f"left(bb_code, length(bb_code) - length({sector}))"
    capitalized_sector = f"upper(left({sector}, 1)) || lower(substring({sector}, 2))"
    return project(
        cleaned,
        "ticket_id",
        "trade_date",
        fund="portfolio",
        ticker=f"IF(contains(bb_code, ' '), {ticker_prefix} || {capitalized_sector}, bb_code)",
        name="long_desc",
        side="trade_action",
        swap="cfd",
        quantity="quantity",
        price="price",
        exec_broker="broker",
        prime="prime_broker",
        settle_date="settle_date",
        short_notes="short_notes",
        entry_type="ticket_type",
        trader="request_ip",
        entered_at="entered_at",
    )
