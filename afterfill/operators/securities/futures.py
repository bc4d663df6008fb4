"""Single-stock futures: contract codes and point-in-time multipliers."""

from pyspark.sql import DataFrame

from afterfill.operators.relational.asof import explode_matching_dates
from afterfill.operators.relational.frames import (
    with_columns,
    project,
    union_by_name,
    aggregate_by,
)
from afterfill.operators.relational.lookups import build_lookup, look_up
from afterfill.operators.securities.lines import get_current_futures, get_listings


def extract_futures_contracts(history_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Extract the front and next contracts from the daily history, with the last date each multiplier was seen."""
    unpivoted_df = history_df.filter("bb_fut_prefix <> ''").selectExpr(
        "map_date",
        "ticker",
        "bb_fut_prefix",
        "ticker || ' IS Equity' AS underlying",
        "stack(2, future_suffix, multiplier, future_suffix_next, multiplier_next) AS (suffix, contract_size)",
    )
    ric_roots_df = build_lookup(
        get_listings(lines_df).filter("endswith(ric, '.NS')"),
        {"underlying": "bb_code_traded"},
        "line_id",
        ric_root="left(ric, length(ric) - 3)",
    )
    contracts_df = project(
        look_up(unpivoted_df.filter("suffix IS NOT NULL"), ric_roots_df, "underlying"),
        "map_date",
        bb_code="concat(bb_fut_prefix, '=', suffix, ' IS')",
        multiplier="contract_size",
        ric="concat(ric_root, suffix, ':NS')",
        z_bb_code="ticker || ' IN'",
    )
    return aggregate_by(
        contracts_df,
        ["bb_code", "multiplier", "ric", "z_bb_code"],
        last_date="max(map_date)",
    )


def get_multipliers_asof(
    contracts_df: DataFrame, lines_df: DataFrame, dates_df: DataFrame
) -> DataFrame:
    """Return every contract's multiplier as of each date in the single-column ``dates_df``.

    A multiplier is valid through the date it was last seen, so this is a forward as-of lookup. Current
    contracts get an open-ended last date, and a contract's final multiplier stays valid indefinitely.
    """
    as_of_col = dates_df.columns[0]
    current_df = project(
        get_current_futures(lines_df),
        "multiplier",
        bb_code="ticker",
        last_date="DATE '9999-12-31'",
    )
    multipliers_df = union_by_name([contracts_df, current_df]).filter(
        "bb_code IS NOT NULL AND multiplier IS NOT NULL"
    )
    over_clause = "OVER (PARTITION BY bb_code ORDER BY last_date)"
    periods_df = with_columns(
        aggregate_by(
            multipliers_df, ["bb_code", "last_date"], multiplier="min(multiplier)"
        ),
        seen_before=f"lag(last_date) {over_clause}",
        is_final=f"lead(last_date) {over_clause} IS NULL",
    )
    is_effective = f"(seen_before IS NULL OR {as_of_col} > seen_before) AND (is_final OR {as_of_col} <= last_date)"
    return explode_matching_dates(periods_df, dates_df, is_effective).select(
        "bb_code", as_of_col, "multiplier"
    )
