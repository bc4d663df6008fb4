"""Value the book's open lots. FX rates are in local currency per US dollar; a zero rate yields a null value."""

from pyspark.sql import DataFrame

from afterfill.functions.amounts import to_money
from afterfill.operators.relational.frames import with_columns, aggregate_by

USD_CLOSE = "try_divide(price_local_now, fx_rate_now)"
USD_COST = "try_divide(price_local_adj, fx_rate_adj)"
PHYSICAL_SECURITY_FILTER = "on_swap = 'PHYSICAL' AND NOT contains(bb_code, 'CASH')"
USD_VALUE = "try_divide(quantity_adj * price_local_now, fx_rate_now)"

_TOTAL_QUANTITY = to_money("sum(quantity_adj)")
_UNREALISED_PNL = f"sum(quantity_adj * ({USD_CLOSE} - {USD_COST}))"


def swap_unrealised_pnl(lots: DataFrame) -> DataFrame:
    """Aggregate swap quantity and unrealised USD P&L per security."""
    return aggregate_by(
        _add_pricing_columns(lots.filter("on_swap = 'SWAP'")),
        [
            "fund",
            "holding_date",
            "ticker",
            "sec_name",
            "curr_underlying",
            "price",
            "fx_rate",
        ],
        quantity=_TOTAL_QUANTITY,
        pnl_usd=_UNREALISED_PNL,
    )


def physical_market_value(lots: DataFrame) -> DataFrame:
    """Aggregate quantity and USD market value per physically held security. Short positions are negative."""
    return aggregate_by(
        _add_pricing_columns(lots.filter(PHYSICAL_SECURITY_FILTER)),
        ["fund", "holding_date", "ticker", "price", "fx_rate"],
        quantity=_TOTAL_QUANTITY,
        value_usd=f"sum({USD_VALUE})",
    )


def aggregate_swap_positions(lots: DataFrame) -> DataFrame:
    """Aggregate swap positions and mark-to-market per prime broker, weighting the opening price by signed quantity."""
    return aggregate_by(
        with_columns(
            lots.filter("on_swap = 'SWAP'"), ticker="bb_code", close_price=USD_CLOSE
        ),
        ["fund", "holding_date", "prime", "ticker", "sec_name", "close_price"],
        quantity=_TOTAL_QUANTITY,
        open_price=f"try_divide(sum({USD_COST} * quantity_adj), sum(quantity_adj))",
        mtm=_UNREALISED_PNL,
    )


def _add_pricing_columns(lots: DataFrame) -> DataFrame:
    return with_columns(
        lots, ticker="bb_code", price="price_local_now", fx_rate="fx_rate_now"
    )
