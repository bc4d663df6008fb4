"""Calculate commissions and fees using the rate card in effect on the trade date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from afterfill.functions.sql import case_by_key
from afterfill.operators.reference import filter_reference_data
from afterfill.operators.relational.asof import attach_effective_date
from afterfill.operators.relational.frames import with_columns
from afterfill.operators.relational.lookups import build_lookup, look_up
from afterfill.operators.trades.orders import SIDES

BUYING_SIDES = ("B", "C")


def attach_charge_rates(
    trades: DataFrame, ref_data: DataFrame, broker: str
) -> DataFrame:
    """Add ``commission_rate``, ``fees_buy`` and ``fees_sell`` by market and the SQL expression ``broker``.

    A new rate card fully replaces the previous one, so any rate it omits is null.
    """
    rate_cards = filter_reference_data(ref_data, "rate_card")
    join_keys = {"card_date": "ref_date", "market": "market", "rated_broker": "broker"}
    rates = build_lookup(
        rate_cards.filter("account = 'DEFAULT' AND product = 'stock'"),
        join_keys,
        "ref_id",
        commission_rate="commission",
        fees_buy="fees_buy",
        fees_sell="fees_sell",
    )
    with_card_date = attach_effective_date(
        trades, "trade_date", rate_cards.selectExpr("ref_date AS card_date")
    )
    return look_up(
        with_columns(with_card_date, rated_broker=broker), rates, *join_keys
    ).drop("card_date", "rated_broker")


def trade_charges(
    trades: DataFrame,
    ref_data: DataFrame,
    broker: str = "card_broker",
    buying: Sequence[str] = BUYING_SIDES,
) -> DataFrame:
    """Add ``commission`` and ``fee`` on ``principal``, and the ``net_amount`` a buyer pays or a seller receives."""

    def case_by_side(buy_expr: str, sell_expr: str) -> str:
        return case_by_key(
            "side",
            {
                side: buy_expr if side in buying else sell_expr
                for side in SIDES.values()
            },
        )

    with_charges = with_columns(
        attach_charge_rates(trades, ref_data, broker),
        commission="principal * commission_rate",
        fee=f"principal * {case_by_side('fees_buy', 'fees_sell')}",
    ).drop("commission_rate", "fees_buy", "fees_sell")
    return with_columns(
        with_charges,
        net_amount=case_by_side(
            "principal + commission + fee", "principal - commission - fee"
        ),
    )
