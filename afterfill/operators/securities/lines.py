"""Tradable lines, and the cross-reference from external identifiers to the book's tickers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from afterfill.functions.identifiers import strip_equity_suffix, normalise_thai_ric
from afterfill.operators.reference import filter_reference_data
from afterfill.operators.relational.frames import (
    with_columns,
    project,
    union_by_name,
    aggregate_by,
)
from afterfill.operators.relational.lookups import look_up

ID_TYPES = ("RIC", "ISIN", "SEDOL", "OVERRIDE")


def get_listings(lines_df: DataFrame) -> DataFrame:
    """Return exchange listings with their ``ticker`` and the ``broker_ric`` used in broker reports."""
    listings_df = with_columns(
        lines_df.filter("line_kind = 'listing'"),
        ticker=strip_equity_suffix("bb_code_traded"),
    )
    return with_columns(listings_df, broker_ric=normalise_thai_ric("ric", "ticker"))


def get_current_futures(lines_df: DataFrame) -> DataFrame:
    """Return current futures contracts with their ``ticker``."""
    return with_columns(
        lines_df.filter("line_kind = 'future'"),
        ticker=strip_equity_suffix("bb_code_traded"),
    )


def build_ticker_candidates(lines_df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Return all candidate identifier-to-ticker mappings from listings and manual overrides."""
    listing_ids_df = (
        get_listings(lines_df)
        .filter("ticker IS NOT NULL")
        .selectExpr(
            "stack(3, 'RIC', broker_ric, 'ISIN', isin, 'SEDOL', sedol_traded) AS (id_type, security_id)",
            "ticker",
            "line_id AS offer_no",
        )
    )
    overrides_df = project(
        filter_reference_data(reference_df, "id_override").filter(
            "bb_code IS NOT NULL"
        ),
        id_type="'OVERRIDE'",
        security_id="match_text",
        ticker="bb_code",
        offer_no="ref_id",
    )
    return union_by_name([listing_ids_df, overrides_df]).filter(
        "security_id IS NOT NULL"
    )


def build_cross_reference(candidates_df: DataFrame) -> DataFrame:
    """Return the first candidate ticker and the number of distinct candidates for each identifier."""
    return aggregate_by(
        candidates_df,
        ["id_type", "security_id"],
        ticker="min_by(ticker, offer_no)",
        candidates="count(DISTINCT ticker)",
    )


def attach_tickers(
    df: DataFrame,
    candidates_df: DataFrame,
    key: str,
    id_types: Sequence[str] = ID_TYPES,
) -> DataFrame:
    """Add ``by_ric``, ``by_isin`` and so on: the ticker that column ``key`` maps to under each identifier type.

    A single join covers all types. The caller sets their precedence with ``coalesce``.
    """
    aggregates = {
        f"by_{id_type.lower()}": f"min_by(ticker, offer_no) FILTER (WHERE id_type = '{id_type}')"
        for id_type in id_types
    }
    return look_up(
        df, aggregate_by(candidates_df, ["security_id"], **aggregates), security_id=key
    )


def unmapped_securities(**dfs_by_origin: DataFrame) -> DataFrame:
    """Return the identifiers with no ``ticker`` in each origin, with counts of the affected lines and funds."""
    unmapped_df = union_by_name(
        project(
            df.filter("ticker IS NULL"),
            "security_id",
            "fund",
            origin=f"'{origin}'",
            name="name" if "name" in df.columns else "CAST(NULL AS string)",
        )
        for origin, df in dfs_by_origin.items()
    )
    return aggregate_by(
        unmapped_df,
        ["origin", "security_id"],
        name="min(name)",
        line_count="count(*)",
        fund_count="count(DISTINCT fund)",
    )
