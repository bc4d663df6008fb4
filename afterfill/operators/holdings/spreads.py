"""Average financing spreads from the brokers' lot-level rate reports and join them to positions.

All spreads are annual rates expressed as fractions. The rate ``rows`` are report rows tagged with ``is_own``.
"""

from pyspark.sql import DataFrame

from afterfill.functions.sql import case_by_key, is_in
from afterfill.operators.fallbacks import BOAML_RATE_KINDS
from afterfill.operators.relational.frames import (
    with_columns,
    project,
    union_by_name,
    aggregate_by,
)
from afterfill.operators.relational.lookups import build_lookup, look_up, anti_join

SPREAD_KEY = ("fund", "report_date", "src", "security_id", "side")
# Matches positions whose spread comes from rate reports.
RATED_POSITION_FILTER = (
    "(src IN ('BOAML', 'UBS', 'JPM') AND on_swap <> 'PHYSICAL' OR src = 'MS')"
)

_SIDE_FROM_SIGN = "IF(quantity < 0, 'S', 'L')"
_JPM_SPREAD_MISSING = "side = 'S' AND ref_spread = 0"
# Rate lookups per broker in priority order, as (rate basis, position column used as the join key).
_RATE_LOOKUP_ORDER = {
    "BOAML": (("weighted", "sedol"), ("weighted", "ric"), ("weighted", "internal_id")),
    "UBS": (("weighted", "sedol"),),
    "JPM": (("mean", "bb_code"),),
    "MS": (("loan", "cusip"), ("weighted", "ric")),
}
# Final spread per broker, from the first matching rate (``spread``) and the position's own (``ref_spread``).
_FINAL_SPREAD_EXPRS = {
    "BOAML": "coalesce(spread, ref_spread, 0)",
    "UBS": "spread",
    "JPM": f"IF({_JPM_SPREAD_MISSING}, spread, ref_spread)",
    "MS": "spread",
}


def extract_boaml_lots(rows: DataFrame, rate_files: DataFrame) -> DataFrame:
    """Extract BOAML's lots for each run date that ``select_boaml_rate_files`` assigned to their file."""
    security_id = "coalesce(sedol, ric, internal_id)"
    own_rows = rows.filter(
        f"{is_in('kind', BOAML_RATE_KINDS)} AND (is_own OR kind = 'boaml_rates')"
    )
    return project(
        own_rows.join(rate_files.select("file_path", "run_date"), "file_path"),
        "fund",
        "line_no",
        "ric",
        report_date="run_date",
        src="'BOAML'",
        security_id=f"IF(length({security_id}) = 7, left({security_id}, 6), {security_id})",
        side=_SIDE_FROM_SIGN,
        spread="(long_spread - short_spread) / 100",
        weight="abs(quantity)",
    )


def extract_ubs_lots(rows: DataFrame) -> DataFrame:
    return project(
        rows.filter("kind = 'ubs_rates' AND is_own"),
        "fund",
        "report_date",
        src="'UBS'",
        security_id="left(sedol, 6)",
        side=_SIDE_FROM_SIGN,
        spread="(spread - borrow) / 100",
        weight="abs(quantity)",
    )


def extract_ms_lots(rows: DataFrame, whole_history: bool = False) -> DataFrame:
    """Extract MS's deduplicated opening and fixing events, using the trade date as ``report_date``.

    Each file repeats earlier days. By default only events on the file's report date are included and short
    spreads are negated; with ``whole_history`` all dates are included and spreads are absolute values.
    """
    events = rows.filter(
        "kind = 'ms_rates' AND is_own AND event IN ('O', 'FIX') AND spread <> 0"
    )
    is_long = "contains(basket, 'Long')"
    return project(
        events.filter(
            "trade_date IS NOT NULL" if whole_history else "trade_date = report_date"
        ),
        "fund",
        "ric",
        report_date="trade_date",
        src="'MS'",
        security_id="ric",
        side=f"IF({is_long}, 'L', 'S')",
        spread=(
            "abs(spread) / 10000"
            if whole_history
            else f"IF({is_long}, spread, -spread) / 10000"
        ),
        weight="quantity",
    ).distinct()


def weighted_spreads(lots: DataFrame, **extra_aggs: str) -> DataFrame:
    """Compute the weighted mean spread per security and side, dropping groups whose total weight is zero."""
    return aggregate_by(
        lots.filter(
            "security_id IS NOT NULL AND spread IS NOT NULL AND weight IS NOT NULL"
        ),
        SPREAD_KEY,
        **extra_aggs,
        spread="try_divide(sum(spread * weight), sum(weight))",
        total_weight="sum(weight)",
    ).filter("total_weight <> 0")


def mean_spreads(rows: DataFrame) -> DataFrame:
    """Compute the unweighted mean spread per ticker for JPM shorts and CICC swaps, across all accounts."""
    is_jpm = "kind = 'jpm_rates'"
    lots = project(
        rows.filter(
            f"({is_jpm} AND flag = 'S' OR kind = 'cicc_swap') AND bb_code IS NOT NULL AND spread IS NOT NULL"
        ),
        "fund",
        "report_date",
        src=f"IF({is_jpm}, 'JPM', 'CICC')",
        bb_code=f"IF({is_jpm}, bb_code, replace(bb_code, ' Equity'))",
        spread=f"IF({is_jpm}, -spread / 100, spread / 10000)",
    )
    return aggregate_by(
        lots,
        ["fund", "report_date", "src", "bb_code"],
        spread="avg(spread)",
        lot_count="count(*)",
    )


def build_rate_lookup(
    weighted_rates: DataFrame, mean_rates: DataFrame, loans: DataFrame
) -> DataFrame:
    """Union all candidate rates into one lookup table keyed by ``basis`` and ``SPREAD_KEY``.

    ``loans`` are the lines of MS's stock-loan reports, including status lines. On a day with such a report, shorts
    use its rates and all of MS's weighted spreads are excluded.
    """
    loans = with_columns(loans, src="'MS'", side="'S'", security_id="cusip")
    loan_rates = build_lookup(
        loans.filter("is_own"),
        {key: key for key in SPREAD_KEY},
        "struct(file_path, member_name, line_no)",
        spread="rate / 100",
    )
    rates_by_basis = {
        "weighted": anti_join(weighted_rates, loans, ["fund", "report_date", "src"]),
        "mean": with_columns(mean_rates, security_id="bb_code", side="'S'"),
        "loan": loan_rates,
    }
    return union_by_name(
        project(rates, *SPREAD_KEY, "spread", basis=f"'{basis}'")
        for basis, rates in rates_by_basis.items()
    )


def attach_spreads(positions: DataFrame, rates: DataFrame) -> DataFrame:
    """Return all positions with their final ``ref_spread``. Only rated ones are shuffled; stage ``positions`` first."""
    return attach_reference_spreads(positions, rates).unionByName(
        positions.filter(f"{RATED_POSITION_FILTER} IS NOT TRUE")
    )


def attach_reference_spreads(positions: DataFrame, rates: DataFrame) -> DataFrame:
    """Return positions matching ``RATED_POSITION_FILTER``, with ``ref_spread`` resolved from ``build_rate_lookup``.

    The rate table grows with the positions, so each lookup needs a shuffle. All candidate keys are therefore
    exploded and matched in a single key-only join, and the highest-priority match is kept.
    """
    lookups_by_source = {
        src: "array("
        + ", ".join(
            f"struct('{basis}' AS basis, {key} AS id)" for basis, key in lookup_order
        )
        + ")"
        for src, lookup_order in _RATE_LOOKUP_ORDER.items()
    }
    explode_expr = (
        f"posexplode({case_by_key('src', lookups_by_source)}) AS (link_no, link)"
    )
    rated_positions = positions.filter(RATED_POSITION_FILTER)
    row_key = ("src_file", "line_no")
    candidates = with_columns(
        rated_positions.selectExpr("*", explode_expr),
        basis="link.basis",
        security_id="link.id",
    )
    joined = look_up(
        candidates.select(*row_key, "link_no", "basis", *SPREAD_KEY),
        rates,
        "basis",
        *SPREAD_KEY,
    )
    best_matches = aggregate_by(
        joined.filter("spread IS NOT NULL"), row_key, spread="min_by(spread, link_no)"
    )
    return with_columns(
        look_up(rated_positions, best_matches, *row_key),
        ref_spread=case_by_key("src", _FINAL_SPREAD_EXPRS),
    ).select(*positions.columns)
