"""Normalise report rows from every position layout to a common schema."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from afterfill.functions.sql import case_by_key, without_codegen
from afterfill.operators.holdings.rules import POSITION_RULES
from afterfill.operators.reference import filter_reference_data, flag_own_accounts
from afterfill.operators.relational.frames import with_columns, project, aggregate_by
from afterfill.operators.relational.lookups import build_lookup, look_up
from afterfill.operators.securities.lines import get_current_futures
from afterfill.operators.securities.master import clean_master
from afterfill.sources.layouts import get_layouts_for_kinds

_STRING_COLUMNS = """src prime side on_swap name bb_code ric sedol isin cusip internal_id ref_index curr_swap curr_underlying
    src_ref"""
_NUMERIC_COLUMNS = """quantity net_price_local net_price_usd net_notional_local net_notional_usd fx_rate ref_spread ref_rate
    accrued_interest_usd accrued_div_usd div_pct"""
POSITION_TYPES = {
    **dict.fromkeys(_STRING_COLUMNS.split(), "string"),
    **dict.fromkeys(_NUMERIC_COLUMNS.split(), "double"),
    "maturity": "date",
    "reject_reason": "string",
}
# Swaps are flagged this many calendar days before they mature.
EXPIRY_WARNING_DAYS = 7


def normalise_positions(
    rows: DataFrame,
    kinds: Collection[str],
    accounts: DataFrame,
    security_lines: DataFrame,
    master: DataFrame,
) -> DataFrame:
    """Return one row per position in the report lines of ``kinds``, identified by ``src_file`` and ``line_no``.

    All layouts share a single projection, so one pass covers any number of sources.
    Futures that cannot be converted to contracts get a ``reject_reason``. Each file with a ``problem`` also
    produces a rejected row.
    """
    if "account" in rows.columns:
        rows = flag_own_accounts(rows, accounts)
    if "gs_swap" in kinds or "boaml_swap" in kinds:
        rows = look_up(
            rows, aggregate_by(accounts, ["fund"], swap_ff="bool_or(swap_ff)"), "fund"
        )
    if "gs_swap" in kinds:
        rows = _attach_gs_ticker(rows, security_lines, master)
    if "boaml_futures" in kinds:
        multipliers = build_lookup(
            get_current_futures(security_lines),
            {"future_ticker": "ticker"},
            "line_id",
            multiplier="multiplier",
        )
        rows = look_up(
            with_columns(rows, future_ticker="replace(bb_code, ' EQUITY')"),
            multipliers,
            "future_ticker",
        )
    if "ubs_physical" in kinds:
        physical_accounts = accounts.filter(
            "broker = 'UBS' AND account_role = 'physical'"
        )
        physical_accounts = aggregate_by(
            physical_accounts, ["fund", "account"], in_physical_account="true"
        )
        rows = look_up(rows, physical_accounts, "fund", account="account_id")

    rules = {
        layout.name: POSITION_RULES[layout.name]
        for layout in get_layouts_for_kinds(kinds)
    }
    columns = {
        name: case_by_key(
            "layout",
            {
                layout: rule.columns[name]
                for layout, rule in rules.items()
                if name in rule.columns
            },
            name if name in rows.columns else f"CAST(NULL AS {column_type})",
        )
        for name, column_type in POSITION_TYPES.items()
    }
    columns["reject_reason"] = f"coalesce(problem, {columns['reject_reason']})"
    is_position = case_by_key(
        "layout", {layout: f"({rule.keep})" for layout, rule in rules.items()}, "false"
    )
    filtered = rows.filter(f"IF(line_no IS NULL, problem IS NOT NULL, {is_position})")
    return project(
        filtered,
        "file_path AS src_file",
        "fund",
        "report_date",
        line_no=without_codegen("line_no"),
        **columns,
    )


def apply_security_overrides(
    positions: DataFrame, ref_data: DataFrame, current_master: DataFrame
) -> DataFrame:
    """Correct identifiers that brokers are known to misreport, and flag the affected rows as ``changed``.

    Overrides apply in order: a name override sets the ticker and SEDOL, an index swap's ticker sets its internal
    SEDOL, and a blocked ISIN is set to null.
    """
    name_overrides = filter_reference_data(ref_data, "name_override")
    name_overrides = build_lookup(
        name_overrides, {"name": "match_text"}, "ref_id", named="struct(bb_code, sedol)"
    )
    index_swaps = current_master.filter("contains(sedol, '_SWAP_')")
    index_swaps = build_lookup(
        index_swaps,
        {"new_ticker": "replace(bb_code, ' Index')"},
        "master_id",
        swap_sedol="sedol",
    )
    blocked_isins = aggregate_by(
        filter_reference_data(ref_data, "blocked_isin"),
        ["match_text"],
        is_blocked="true",
    )

    rows = with_columns(
        look_up(positions, name_overrides, "name"),
        new_ticker="IF(named IS NULL, bb_code, named.bb_code)",
    )
    rows = with_columns(
        look_up(
            look_up(rows, index_swaps, "new_ticker"), blocked_isins, match_text="isin"
        ),
        new_sedol="coalesce(swap_sedol, IF(named IS NULL, sedol, named.sedol))",
        new_isin="IF(is_blocked, NULL, isin)",
    )
    is_changed = (
        "NOT (new_ticker <=> bb_code AND new_sedol <=> sedol AND new_isin <=> isin)"
    )
    corrected = with_columns(
        rows,
        bb_code="new_ticker",
        sedol="new_sedol",
        isin="new_isin",
        changed=is_changed,
    )
    return corrected.select(*positions.columns, "changed")


def flag_expiring(
    positions: DataFrame, warning_days: int = EXPIRY_WARNING_DAYS
) -> DataFrame:
    """Add ``days_left`` to maturity and ``is_expiring``, which is also true for swaps that have already matured."""
    days_left = "datediff(maturity, report_date)"
    return with_columns(
        positions,
        days_left=days_left,
        is_expiring=f"({days_left} <= {warning_days}) IS TRUE",
    )


def _attach_gs_ticker(
    rows: DataFrame, security_lines: DataFrame, master: DataFrame
) -> DataFrame:
    """Add ``gs_ticker``. GS identifies Indian futures by RIC only, and index swaps by index, not the book's ticker."""
    contracts = build_lookup(
        get_current_futures(security_lines),
        {"ric": "ric"},
        "line_id",
        contract="ticker",
    )
    index_swaps = clean_master(master).filter(
        "change_date IS NULL AND startswith(sedol, '_SWAP')"
    )
    index_lookup = build_lookup(
        index_swaps,
        {"index_code": "bb_code"},
        "master_id",
        index_line="struct(replace(bb_code_long, ' Equity') AS code)",
    )
    reported_ticker = "IF(contains(ric, ':NS'), coalesce(contract, ric), bb_code)"
    rows = with_columns(
        look_up(rows, contracts, "ric"),
        gs_ticker=reported_ticker,
        index_code=f"{reported_ticker} || ' Index'",
    )
    return with_columns(
        look_up(rows, index_lookup, "index_code"),
        gs_ticker="IF(index_line IS NULL, gs_ticker, index_line.code)",
    )
