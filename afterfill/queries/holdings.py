"""Queries over broker positions and financing spreads."""

from pyspark.sql import DataFrame, SparkSession

from afterfill.jobs import holdings as jobs
from afterfill.operators.holdings import consolidated, positions, spreads
from afterfill.operators.relational.frames import rejected
from afterfill.plans.base import Plan
from afterfill.plans.holdings import (
    POSITION_KINDS,
    SWAP_KINDS,
    HoldingsPlan,
    SpreadPlan,
)
from afterfill.sources.inputs import Inputs
from afterfill.sources.reports import filter_data_rows, read_reports
from afterfill.workspace import new_scratch_folder, materialize

_LINE_KEY = ("src_file", "line_no")
_POSITION_COLUMNS = (
    *_LINE_KEY,
    "fund",
    "report_date",
    "src",
    "prime",
    "side",
    "on_swap",
    "quantity",
)
_VALUE_COLUMNS = "net_price_local net_price_usd net_notional_local net_notional_usd"
_SWAP_TERM_COLUMNS = "ref_spread ref_index ref_rate accrued_interest_usd accrued_div_usd div_pct curr_swap curr_underlying src_ref"


def _build_plan(spark: SparkSession, folder: str, *prefixes: str) -> HoldingsPlan:
    """Build a plan that reads only the position reports whose kind starts with one of ``prefixes``."""
    return HoldingsPlan(
        Inputs(spark, folder),
        kinds=[kind for kind in POSITION_KINDS if kind.startswith(prefixes)],
    )


def _select_positions(
    spark: SparkSession, folder: str, prefix: str, columns: str
) -> DataFrame:
    return _build_plan(spark, folder, prefix).positions.selectExpr(
        *_POSITION_COLUMNS, *columns.split()
    )


def holdings_gs(spark: SparkSession, folder: str) -> DataFrame:
    """Return all GS positions from the swap report and both custody layouts."""
    return _select_positions(
        spark,
        folder,
        "gs_",
        f"name bb_code ric sedol isin {_VALUE_COLUMNS} fx_rate {_SWAP_TERM_COLUMNS}",
    )


def holdings_gs_swaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return GS swap positions, with futures and index swaps mapped to book tickers."""
    return _select_positions(
        spark,
        folder,
        "gs_swap",
        f"name bb_code ric sedol isin {_VALUE_COLUMNS} fx_rate {_SWAP_TERM_COLUMNS}",
    )


def holdings_gs_custody(spark: SparkSession, folder: str) -> DataFrame:
    """Return shares and futures in custody at GS, from either custody layout."""
    columns = "name bb_code sedol isin net_price_local net_price_usd net_notional_local fx_rate"
    return _select_positions(spark, folder, "gs_custody", columns)


def holdings_cs(spark: SparkSession, folder: str) -> DataFrame:
    """Return CS swap and physical positions."""
    return _select_positions(
        spark,
        folder,
        "cs_",
        f"name bb_code sedol isin {_VALUE_COLUMNS} fx_rate {_SWAP_TERM_COLUMNS}",
    )


def holdings_boaml(spark: SparkSession, folder: str) -> DataFrame:
    """Return BOAML physical, swap and futures positions. See ``rejected_positions`` for rejected futures."""
    columns = f"name bb_code ric sedol isin {_VALUE_COLUMNS} fx_rate curr_swap curr_underlying src_ref maturity"
    return _select_positions(spark, folder, "boaml_", columns)


def rejected_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Return unreadable position files and futures that lack the multiplier needed to convert them to contracts."""
    validated_df = HoldingsPlan(Inputs(spark, folder)).checked_positions
    return rejected(validated_df).select(
        *_LINE_KEY, "fund", "report_date", "bb_code", "reject_reason"
    )


def holdings_ubs(spark: SparkSession, folder: str) -> DataFrame:
    """Return UBS swap and physical positions."""
    return _select_positions(
        spark, folder, "ubs_", "name bb_code sedol isin net_price_usd net_notional_usd"
    )


def holdings_jpm(spark: SparkSession, folder: str) -> DataFrame:
    """Return JPM swap and physical positions."""
    columns = f"name bb_code sedol {_VALUE_COLUMNS} ref_spread ref_rate curr_swap curr_underlying src_ref maturity"
    return _select_positions(spark, folder, "jpm_", columns)


def holdings_ms(spark: SparkSession, folder: str) -> DataFrame:
    """Return MS swap and physical positions, with prices derived from the notionals."""
    columns = f"name bb_code ric sedol isin {_VALUE_COLUMNS} fx_rate curr_swap curr_underlying maturity"
    return _select_positions(spark, folder, "ms_", columns)


def holdings_cicc(spark: SparkSession, folder: str) -> DataFrame:
    """Return CICC swap positions."""
    term_columns = "ref_spread ref_rate accrued_interest_usd curr_swap curr_underlying src_ref maturity"
    return _select_positions(
        spark,
        folder,
        "cicc_",
        f"bb_code ric sedol isin {_VALUE_COLUMNS} fx_rate {term_columns}",
    )


def holdings_bbg(spark: SparkSession, folder: str) -> DataFrame:
    """Return positions from the order system export, taking each prime broker from its section header."""
    return _select_positions(spark, folder, "bbg_", f"bb_code {_VALUE_COLUMNS} fx_rate")


def apply_security_overrides(spark: SparkSession, folder: str) -> DataFrame:
    """Return each position's identifiers after applying manual overrides."""
    return HoldingsPlan(Inputs(spark, folder)).corrected.select(
        *_LINE_KEY, "bb_code", "sedol", "isin", "changed"
    )


def resolve_primary_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each position's primary listing and its long and short tickers."""
    resolved_df = HoldingsPlan(Inputs(spark, folder)).resolved
    return resolved_df.select(
        *_LINE_KEY, "z_sedol", "z_bb_code", "z_bb_code_long", "z_bb_code_short"
    )


def assign_row_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each position a consecutive row ID within its fund."""
    position_keys_df = HoldingsPlan(Inputs(spark, folder)).positions.select(
        *_LINE_KEY, "fund", "report_date", "src"
    )
    return consolidated.assign_row_ids(materialize(position_keys_df))


def weighted_spreads(spark: SparkSession, folder: str) -> DataFrame:
    """Compute quantity-weighted financing spreads per security and side for BOAML, UBS and MS."""
    return SpreadPlan(Inputs(spark, folder)).weighted_spreads


def mean_spreads(spark: SparkSession, folder: str) -> DataFrame:
    """Compute unweighted mean financing spreads per ticker for JPM and CICC."""
    lines_df = read_reports(
        Plan(Inputs(spark, folder)).archive, ("jpm_rates", "cicc_swap")
    )
    return spreads.mean_spreads(filter_data_rows(lines_df))


def attach_spreads(spark: SparkSession, folder: str) -> DataFrame:
    """Join financing spreads to the positions of brokers that send spreads in a separate report."""
    plan = _build_plan(spark, folder, "boaml_swap", "ubs_swap", "jpm_swap", "ms_")
    plan.prepare("positions", "rates")
    with_spreads_df = spreads.attach_reference_spreads(plan.positions, plan.rates)
    return with_spreads_df.select(
        *_LINE_KEY, "fund", "report_date", "src", "side", "ref_spread"
    )


def flag_expiring(spark: SparkSession, folder: str) -> DataFrame:
    """Return swaps that mature within a week of their report date or have already matured."""
    positions_df = _build_plan(
        spark, folder, "boaml_swap", "jpm_swap", "ms_", "cicc_"
    ).positions
    expiring_df = positions.flag_expiring(positions_df).filter("is_expiring")
    return expiring_df.select(
        *_LINE_KEY,
        "fund",
        "report_date",
        "prime",
        "bb_code",
        "ric",
        "quantity",
        "maturity",
        "days_left",
    )


def financing_cost_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up swap exposure and annual spread cost by prime broker, fund and side, with subtotals."""
    plan = HoldingsPlan(Inputs(spark, folder), kinds=SWAP_KINDS).sharing("positions")
    return consolidated.financing_cost_rollup(plan.priced)


def consolidate_holdings(spark: SparkSession, folder: str) -> DataFrame:
    """Load the full archive into a new holdings table and return it."""
    return jobs.load_holdings(
        Inputs(spark, folder), new_scratch_folder(spark, "holdings")
    )


def spread_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build and return the table of daily weighted financing spreads."""
    return jobs.load_spread_history(
        Inputs(spark, folder), new_scratch_folder(spark, "spread_history")
    )


def reconcile_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile broker quantities against the book per prime broker and primary listing."""
    return jobs.reconcile_positions(
        Inputs(spark, folder), new_scratch_folder(spark, "positions")
    )


def estimate_missing_spreads(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate a spread for each swap on the latest report date, using earlier reports as training data."""
    return jobs.estimate_missing_spreads(
        Inputs(spark, folder), new_scratch_folder(spark, "spread_estimates")
    )
