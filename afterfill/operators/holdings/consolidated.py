"""Row ID assignment, reconciliation and cost rollups for the consolidated holdings table."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from afterfill.functions.amounts import MONEY_TYPE
from afterfill.functions.sql import array_literal, first_matching_label
from afterfill.operators.holdings.positions import flag_expiring
from afterfill.operators.holdings.rules import SOURCES
from afterfill.operators.relational.compare import (
    break_status,
    compare_sides,
    difference,
    side_money_sum,
)
from afterfill.operators.relational.frames import (
    filter_accepted,
    with_columns,
    flag_rejects,
    project,
    aggregate_by,
)
from afterfill.operators.relational.lookups import look_up, semi_join
from afterfill.operators.relational.ordering import add_row_number_by_block
from afterfill.operators.securities.resolution import resolve_primary_listing

HOLDINGS_COLUMNS = """
    src_file line_no fund report_date src prime side on_swap quantity h_ref z_sedol z_bb_code z_bb_code_short sedol
    ric bb_code isin name net_price_local net_price_usd net_notional_local net_notional_usd fx_rate ref_spread
    ref_index ref_rate accrued_interest_usd curr_swap curr_underlying accrued_div_usd div_pct src_ref is_expiring
    """.split()
# The order system's export duplicates positions that the brokers already report.
IS_BROKER_SOURCE = "src <> 'BBG'"
IS_FINANCED_SWAP = (
    f"{IS_BROKER_SOURCE} AND on_swap IN ('SWAP', 'SWAP_FF') AND side IN ('L', 'S')"
)


def holdings_rows(positions: DataFrame) -> DataFrame:
    """Project resolved positions to the holdings schema, without the ``h_ref`` row ID."""
    return flag_expiring(positions).select(
        *(name for name in HOLDINGS_COLUMNS if name != "h_ref")
    )


def assign_row_ids(
    positions: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Add ``h_ref``, a gapless sequence per fund that continues from the fund's maximum in ``existing``."""
    file_sort_key = (
        f"struct(report_date, array_position({array_literal(SOURCES)}, src), src_file)"
    )
    numbered = add_row_number_by_block(
        positions, ["fund"], file_sort_key, "line_no", "h_ref"
    )
    if existing is None:
        return numbered
    max_ids = aggregate_by(existing, ["fund"], last_ref="max(h_ref)")
    return with_columns(
        look_up(numbered, max_ids, "fund"), h_ref="h_ref + coalesce(last_ref, 0)"
    ).drop("last_ref")


def book_positions(
    lots: DataFrame, holdings: DataFrame, current_master: DataFrame
) -> DataFrame:
    """Sum book quantities per ticker and add ``z_sedol``, for the funds, dates and primes that brokers reported."""
    keys = ["fund", "report_date", "prime"]
    dated_lots = lots.withColumnRenamed("holding_date", "report_date")
    totals = aggregate_by(dated_lots, [*keys, "bb_code"], quantity="sum(quantity_adj)")
    reported = semi_join(totals, holdings.filter(IS_BROKER_SOURCE), keys)
    return resolve_primary_listing(
        with_columns(reported, sedol="string(NULL)", isin="string(NULL)"),
        current_master,
    )


def validate_positions(positions: DataFrame) -> DataFrame:
    """Set ``reject_reason`` on rows with no primary listing or with a quantity that overflows ``MONEY_TYPE``."""
    reject_rules = {
        "no primary listing": "z_sedol IS NULL",
        "quantity out of range": f"quantity IS NOT NULL AND try_cast(quantity AS {MONEY_TYPE}) IS NULL",
    }
    return flag_rejects(positions, first_matching_label(reject_rules))


def reconcile_positions(holdings: DataFrame, book: DataFrame) -> DataFrame:
    """Compare broker and book positions that pass ``validate_positions``, per prime and primary listing."""
    keys = ["fund", "report_date", "prime", "z_sedol"]
    sides = {
        name: project(
            filter_accepted(validate_positions(df)),
            *keys,
            quantity="CAST(quantity AS decimal(28,10))",
        )
        for name, df in {
            "broker": holdings.filter(IS_BROKER_SOURCE),
            "book": book,
        }.items()
    }
    totals = compare_sides(
        sides,
        keys,
        broker_quantity=side_money_sum("broker", "quantity"),
        book_quantity=side_money_sum("book", "quantity"),
    )
    return with_columns(
        with_columns(totals, diff=difference("broker_quantity", "book_quantity")),
        status=break_status(
            "book_quantity", "broker_quantity", "BROKER", tolerance=Decimal(0)
        ),
    )


def financing_cost_rollup(holdings: DataFrame) -> DataFrame:
    """Roll up gross swap exposure and annual spread cost per date, with subtotals by prime, fund and side."""
    priced_swaps = holdings.filter(
        f"{IS_FINANCED_SWAP} AND ref_spread IS NOT NULL AND net_notional_usd IS NOT NULL"
    )
    levels = ["report_date", "prime", "fund", "side"]
    measures = {
        "position_count": "count(*)",
        "gross_usd": "sum(abs(net_notional_usd))",
        "yearly_cost_usd": "sum(abs(net_notional_usd * ref_spread))",
    }
    subtotals = (
        aggregate_by(priced_swaps, levels, **measures)
        .groupingSets([levels[: depth + 1] for depth in range(len(levels))], *levels)
        .agg(
            expr(
                "CAST(3 - grouping(prime) - grouping(fund) - grouping(side) AS int) AS depth"
            ),
            *(expr(f"sum({name}) AS {name}") for name in measures),
        )
    )
    return project(
        subtotals,
        "report_date",
        "depth",
        *levels[1:],
        *measures,
        mean_spread="try_divide(yearly_cost_usd, gross_usd)",
    )
