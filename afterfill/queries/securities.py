"""Queries over securities and their identifiers."""

from pyspark.sql import DataFrame, SparkSession

from afterfill.functions.identifiers import admin_id_to_ric
from afterfill.operators.relational.frames import (
    with_columns,
    union_by_name,
    aggregate_by,
)
from afterfill.operators.securities import (
    futures,
    lineage,
    lines,
    master,
    resolution,
    suggestions,
)
from afterfill.operators.valuation.administrator import SWAP_PRODUCT
from afterfill.plans.base import Plan
from afterfill.plans.cash import CashPlan
from afterfill.plans.month_end import MonthEndPlan
from afterfill.sources.inputs import Inputs
from afterfill.sources.reports import filter_data_rows

_ORDER_IDENTIFIERS = ("emsx_ticker", "emsx_sedol", "emsx_isin")


def security_master_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Return a point-in-time snapshot of the security master for each holding date."""
    inputs = Inputs(spark, folder)
    dates_df = inputs.table("book_holdings").selectExpr("holding_date AS as_of")
    return master.get_master_asof(inputs.table("security_master"), dates_df).select(
        "as_of",
        "master_id",
        "change_date",
        "sedol",
        "bb_code",
        "isin",
        "fs_id_r",
        "sec_name",
        "country_exchange",
        "currency",
        "sedol_hist_0",
    )


def security_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Combine the security master's primary, long, short and alternate listings into a prioritised alias table."""
    return master.build_security_aliases(
        master.get_current_master(Inputs(spark, folder).table("security_master"))
    )


def lookup_ticker(spark: SparkSession, folder: str) -> DataFrame:
    """Map each RIC, ISIN, SEDOL and manual override to its book ticker."""
    return lines.build_cross_reference(Plan(Inputs(spark, folder)).offers)


def clean_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Normalise each distinct combination of order identifiers to the security master's format."""
    identifiers_df = aggregate_by(
        Inputs(spark, folder).table("blotter_snapshots"),
        _ORDER_IDENTIFIERS,
        row_count="count(*)",
    )
    cleaned_df = resolution.clean_identifiers(identifiers_df, *_ORDER_IDENTIFIERS)
    return cleaned_df.select(
        *_ORDER_IDENTIFIERS, "bb_code", "generic_code", "sedol", "isin", "row_count"
    )


def complete_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the output of ``clean_identifiers`` with missing identifiers filled from the security master."""
    filled_df = resolution.fill_missing_identifiers(
        clean_identifiers(spark, folder), Plan(Inputs(spark, folder)).master
    )
    return filled_df.select(*_ORDER_IDENTIFIERS, *resolution.FILL_TARGETS, "z_sedol")


def clean_rics(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each of the administrator's swap identifiers to a RIC and look up the matching ticker."""
    plan = MonthEndPlan(Inputs(spark, folder))
    swaps_df = filter_data_rows(plan.valuation_lines).filter(
        f"product = '{SWAP_PRODUCT}' AND security_id IS NOT NULL"
    )
    rics_df = aggregate_by(
        swaps_df,
        ["security_id"],
        ric=admin_id_to_ric("security_id"),
        line_count="count(*)",
    )
    with_tickers_df = lines.attach_tickers(rics_df, plan.offers, "ric", ["RIC"])
    return with_tickers_df.selectExpr(
        "security_id", "ric", "by_ric AS ticker", "line_count"
    )


def complete_sedols(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct SEDOL from orders, the security master and tradable listings, with its check digit."""
    inputs = Inputs(spark, folder)
    traded_lines_df = with_columns(inputs.table("traded_lines"), sedol="sedol_traded")
    source_dfs = (
        clean_identifiers(spark, folder),
        master.clean_master(inputs.table("security_master")),
        traded_lines_df,
    )
    sedols_df = (
        union_by_name(df.select("sedol") for df in source_dfs)
        .filter("sedol IS NOT NULL")
        .distinct()
    )
    return resolution.add_sedol_check_digit(sedols_df)


def futures_contracts(spark: SparkSession, folder: str) -> DataFrame:
    """Return front and next futures contracts, with the last date each multiplier was seen."""
    inputs = Inputs(spark, folder)
    return futures.extract_futures_contracts(
        inputs.table("futures_history"), inputs.table("traded_lines")
    )


def futures_multiplier_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Return each futures contract's multiplier as of every date in the futures history."""
    inputs = Inputs(spark, folder)
    dates_df = inputs.table("futures_history").selectExpr("map_date AS as_of")
    return futures.get_multipliers_asof(
        futures_contracts(spark, folder), inputs.table("traded_lines"), dates_df
    )


def security_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Group tickers, SEDOLs and ISINs that are linked by a rename or by appearing in the same row."""
    inputs = Inputs(spark, folder)
    listings_df = with_columns(
        lines.get_listings(inputs.table("traded_lines")),
        bb_code="bb_code_traded",
        sedol="sedol_traded",
    )
    source_dfs = (
        master.clean_master(inputs.table("security_master")),
        listings_df,
        clean_identifiers(spark, folder),
    )
    return lineage.build_security_lineage(
        union_by_name(df.select("bb_code", "sedol", "isin") for df in source_dfs)
    )


def unmapped_securities(spark: SparkSession, folder: str) -> DataFrame:
    """Return broker and administrator identifiers that do not resolve to a ticker and need a manual mapping."""
    inputs = Inputs(spark, folder)
    cash_plan = CashPlan(inputs).sharing("report_lines")
    valuations_df = MonthEndPlan(inputs).valuations
    return lines.unmapped_securities(
        UNWIND=cash_plan.broker_unwinds,
        DIVIDEND=cash_plan.broker_dividends,
        VALUATION=valuations_df,
    )


def suggest_ticker_mappings(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest up to three tickers for each of the ``unmapped_securities``, based on name similarity."""
    return suggestions.suggest_tickers(
        unmapped_securities(spark, folder), Inputs(spark, folder).table("traded_lines")
    )
