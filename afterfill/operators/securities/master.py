"""Current and point-in-time views of the security master."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from afterfill.functions.identifiers import generic_ticker
from afterfill.functions.text import null_if_missing
from afterfill.operators.relational.asof import explode_matching_dates
from afterfill.operators.relational.frames import with_columns, project
from afterfill.operators.relational.lookups import top_row_per_group

# The ticker and SEDOL columns of each line a security trades under, in priority order.
ALIAS_COLUMN_PAIRS = (
    ("bb_code", "sedol_hist_0"),
    ("bb_code_long", "sedol_long"),
    ("bb_code_short", "sedol_short"),
    ("bb_code_long_alt", "sedol_long_alt"),
    ("bb_code_short_alt", "sedol_short_alt"),
)
# Indian shares are shorted through futures, which have no SEDOL of their own and use the primary listing's.
INDIA_FUTURE_PRIORITY = len(ALIAS_COLUMN_PAIRS) + 1


def clean_master(master_df: DataFrame) -> DataFrame:
    """Replace missing-value placeholders with null in all rows, both current and historical."""
    return with_columns(
        master_df,
        **{
            name: null_if_missing(name)
            for name, dtype in master_df.dtypes
            if dtype == "string"
        },
    )


def get_current_master(master_df: DataFrame) -> DataFrame:
    """Return the current rows, deduplicated by ticker and by SEDOL."""
    return _deduplicate_securities(
        clean_master(master_df).filter("change_date IS NULL"), []
    )


def get_master_asof(master_df: DataFrame, dates_df: DataFrame) -> DataFrame:
    """Return the security master as of each date in the single-column ``dates_df``.

    A change row holds the values from before its ``change_date``, so the earliest change after a date gives
    the values in effect on that date and takes precedence over later rows with the same ticker or SEDOL.
    """
    as_of_col = dates_df.columns[0]
    cleaned_df = clean_master(master_df)
    historical_df = _deduplicate_securities(
        explode_matching_dates(
            cleaned_df.filter("change_date IS NOT NULL"),
            dates_df,
            f"{as_of_col} < change_date",
        ),
        [as_of_col],
    )
    return _deduplicate_securities(
        historical_df.unionByName(
            explode_matching_dates(cleaned_df.filter("change_date IS NULL"), dates_df)
        ),
        [as_of_col],
    )


def build_security_aliases(current_master_df: DataFrame) -> DataFrame:
    """Unpivot ``get_current_master`` output to one row per tradable line. Lookups prefer the lowest ``priority``."""
    is_indian_future = "country_exchange = 'IN' AND bb_code_short IS NOT NULL"
    india_future_pair = tuple(
        f"IF({is_indian_future}, {column}, NULL)"
        for column in ("bb_code_short", "sedol_hist_0")
    )
    stack_rows = [
        f"{priority}, replace({ticker}, ' Equity'), {sedol}"
        for priority, (ticker, sedol) in enumerate(
            (*ALIAS_COLUMN_PAIRS, india_future_pair), 1
        )
    ]
    lines_df = current_master_df.selectExpr(
        "master_id",
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (priority, line_ticker, line_sedol)",
        "isin",
        "fs_id_r",
        "sedol_hist_0",
        "replace(bb_code, ' Equity') AS primary_ticker",
    )
    return project(
        lines_df.filter("line_ticker IS NOT NULL OR line_sedol IS NOT NULL"),
        "master_id",
        "priority",
        bb_code="line_ticker",
        sedol="line_sedol",
        isin="isin",
        fs_id_r="fs_id_r",
        z_sedol="sedol_hist_0",
        z_bb_code=generic_ticker(
            f"IF(priority = {INDIA_FUTURE_PRIORITY}, line_ticker, primary_ticker)"
        ),
    )


def _deduplicate_securities(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Keep the first row per ticker, then the first per SEDOL. Null keys are not treated as duplicates."""
    for key in ("bb_code", "sedol"):
        df = top_row_per_group(
            df,
            [*partition_cols, key, f"IF({key} IS NULL, master_id, NULL)"],
            "change_date NULLS LAST, master_id",
        )
    return df
