"""Build the rows of each outbound trade feed. The file formats are defined in ``feed_files.py``.

``fills`` are allocated trades with a positive filled quantity; ``card_broker`` is their prime broker's canonical name.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from afterfill.functions.dates import format_compact_date
from afterfill.functions.identifiers import is_future
from afterfill.functions.sql import (
    array_literal,
    first_matching_label,
    literal,
    map_codes,
)
from afterfill.functions.text import null_if_missing
from afterfill.operators.reference import attach_account, attach_fx
from afterfill.operators.relational.frames import (
    filter_accepted,
    with_columns,
    flag_rejects,
    project,
    union_by_name,
)
from afterfill.operators.relational.lookups import build_lookup, look_up, semi_join
from afterfill.operators.relational.ordering import add_row_number_by_block
from afterfill.operators.securities.lines import get_listings
from afterfill.operators.trades.allocation import LEG_KEY
from afterfill.operators.trades.charges import attach_charge_rates, trade_charges
from afterfill.operators.trades.markets import OTHER_LEVIES, TRADE_TAXES
from afterfill.operators.trades.order_numbers import assign_order_refs
from afterfill.operators.trades.settlement import (
    attach_settlement_dates,
    attach_confirmed_settle_date,
)

FILL_KEY = ("trade_date", "origin", "origin_id", "leg_no")
INTRADAY_VARIANTS = ("filled", "ordered")

# Each recipient's side codes for buy, sell, sell short and cover.
BOAML_SIDES = {"B": "BY", "S": "SL", "H": "SS", "C": "CS"}
GS_SIDES = {"B": "B", "S": "S", "H": "SS", "C": "BC"}
PLATFORM_SIDES = {"B": "B", "S": "SS", "H": "SS", "C": "BC"}
INTRADAY_SIDES = {"B": "Buy", "S": "Sell", "H": "SellShort", "C": "BuyToCover"}

# Number rows in blocks of 2^16 consecutive IDs to spread a skewed group across many tasks.
_BLOCK_BITS = 16


def fund_fills_feed(
    fills: DataFrame, tickets: DataFrame, accounts: DataFrame, ref_data: DataFrame
) -> DataFrame:
    """Combine fills and manual tickets for the funds in ``accounts``.

    Currency tickets have a null ticker and use their quantity as the net amount.
    """
    order_fills = with_columns(
        attach_settlement_dates(_normalize_order_fills(fills), ref_data),
        settle_date="counted_date",
        entry_type="'OA'",
        net_amount="principal",
    )
    is_currency = "contains(ticker, ' Curncy')"
    ticket_fills = with_columns(
        _normalize_ticket_fills(tickets),
        ticker=f"IF({is_currency}, NULL, ticker)",
        net_amount=f"IF({is_currency}, double(quantity), principal)",
        basket="'ticket'",
        notes="'ticket-ts' || left(string(entered_at), 19)",
        allocation="fund || ':' || string(quantity DIV 1)",
    )
    return project(
        semi_join(union_by_name([order_fills, ticket_fills]), accounts, ["fund"]),
        *FILL_KEY,
        "fund",
        "swap",
        "replace(ticker, ' Equity') AS ticker",
        "name",
        "side",
        "quantity",
        "price",
        "exec_broker",
        "prime",
        "settle_date",
        "entry_type",
        "net_amount",
        "principal AS settle_total",
        "basket",
        "trader",
        "notes",
        "allocation",
        "short_notes",
    )


def order_import_feed(fills: DataFrame, accounts: DataFrame) -> DataFrame:
    """Format fills as importable market orders for the funds in ``accounts``.

    GS holds physical shares under its GSI entity.
    """
    return project(
        semi_join(fills, accounts, ["fund"]),
        *LEG_KEY,
        "fund",
        "ticker",
        "exec_broker",
        "side",
        quantity="filled",
        price="price",
        prime=f"IF(prime = 'GS' AND swap = 'N' AND NOT {is_future('ticker')}, 'GSI', prime)",
        strategy="replace(prime, 'GSI', 'GS')",
        swap="swap",
        order_type="'MKT'",
        notes="notes",
        tif="'DAY'",
    )


def boaml_fills(fills: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return physical fills cleared by BOAML, with the fund's ``account`` or a ``reject_reason``."""
    cleared_fills = fills.filter("card_broker = 'BOAML' AND startswith(swap, 'N')")
    return _flag_missing_account(
        attach_account(cleared_fills, accounts, "'physical'", "BOAML")
    )


def boaml_feed(cleared_fills: DataFrame, ref_data: DataFrame) -> DataFrame:
    """Build the BOAML feed from the accepted rows of ``boaml_fills``, adding charges and the settlement date."""
    with_settle_date = attach_confirmed_settle_date(
        attach_settlement_dates(filter_accepted(cleared_fills), ref_data), ref_data
    )
    return trade_charges(with_settle_date, ref_data).selectExpr(
        *LEG_KEY,
        "fund",
        "account",
        f"{map_codes('side', BOAML_SIDES)} AS transaction_type",
        "emsx_sedol AS product_id",
        "substring_index(ticker, ' ', 1) AS description",
        "exec_broker",
        "string(emsx_date) AS order_date",
        f"{format_compact_date('settle_date')} AS settle_date",
        "filled AS quantity",
        "price",
        "currency",
        "commission",
        "fee",
        "net_amount",
    )


def gs_fills(fills: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return fills cleared by GS outside India, with the fund's swap or physical ``account`` or a ``reject_reason``."""
    cleared_fills = fills.filter("card_broker = 'GS' AND market <> 'IN'")
    return _flag_missing_account(
        attach_account(
            cleared_fills,
            accounts,
            map_codes("swap", {"Y": "swap", "N": "physical"}),
            "GS",
        )
    )


def gs_feed(cleared_fills: DataFrame, ref_data: DataFrame) -> DataFrame:
    """Build the GS feed from the accepted rows of ``gs_fills``.

    Adds order numbers, levies and the executing broker's commission. Charges are zero for swaps.
    """
    with_settle_date = attach_confirmed_settle_date(
        attach_settlement_dates(
            assign_order_refs(filter_accepted(cleared_fills)), ref_data
        ),
        ref_data,
    )
    charge_rates = {
        "commission": "commission_rate",
        "trade_tax": map_codes("market", TRADE_TAXES),
        "misc_money": map_codes("market", OTHER_LEVIES),
    }
    return project(
        attach_charge_rates(with_settle_date, ref_data, "exec_broker"),
        *LEG_KEY,
        "fund",
        "order_number",
        "account",
        security_id=f"coalesce({null_if_missing('trim(emsx_sedol)')}, ticker)",
        exec_broker="exec_broker",
        prime="prime",
        transaction_type=map_codes("side", GS_SIDES),
        settle_currency="IF(swap = 'Y', 'USD', currency)",
        settle_date="settle_date",
        quantity="filled",
        price="price",
        **{
            name: f"IF(swap = 'Y', 0, filled * price * {rate})"
            for name, rate in charge_rates.items()
        },
        swap="swap",
        order_date="emsx_date",
    )


def platform_feed(
    fills: DataFrame,
    tickets: DataFrame,
    accounts: DataFrame,
    lines: DataFrame,
    ref_data: DataFrame,
) -> DataFrame:
    """Combine fills and tickets for the funds in ``accounts``, adding security type, FX and GS rate card charges."""
    listing_lookup = build_lookup(
        get_listings(lines),
        {"ticker": "bb_code_traded"},
        "line_id",
        currency="currency",
        market="country_exchange",
    )
    numbered_tickets = add_row_number_by_block(
        tickets,
        ["fund", "trade_date"],
        f"shiftright(ticket_id, {_BLOCK_BITS})",
        "ticket_id",
        "place",
    )
    ticket_fills = with_columns(
        look_up(_normalize_ticket_fills(numbered_tickets), listing_lookup, "ticker"),
        market="coalesce(market, 'HK')",
        order_id=f"{format_compact_date('trade_date')} || format_string('%03d', place - 1)",
    )
    order_fills = with_columns(
        _normalize_order_fills(fills).drop("fx"), order_id="string(emsx_sequence)"
    )
    known_fund_fills = semi_join(
        union_by_name([order_fills, ticket_fills]), accounts, ["fund"]
    )
    enriched = attach_fx(attach_settlement_dates(known_fund_fills, ref_data), ref_data)
    security_type_rules = {
        "FWDFX": "contains(short_notes, 'FWD')",
        "FUT": is_future("ticker"),
        "EQSWAP": "swap = 'Y'",
        "CS": "true",
    }
    return trade_charges(enriched, ref_data, broker="'GS'", buying=("B",)).selectExpr(
        *FILL_KEY,
        "fund",
        "order_id",
        f"{first_matching_label(security_type_rules)} AS security_type",
        "currency",
        f"{map_codes('side', PLATFORM_SIDES)} AS side_code",
        "ticker",
        "quantity",
        "price",
        "rolled_date AS settle_date",
        "fx",
        "commission",
        "fee",
        "IF(swap = 'Y' OR currency IS NULL, 'USD', currency) AS settle_currency",
        "name",
        "exec_broker",
        "prime",
    )


def build_intraday_feed(
    trades: DataFrame,
    accounts: DataFrame,
    variants: Sequence[str] = INTRADAY_VARIANTS,
    settle_currency: str = "USD",
) -> DataFrame:
    """Return orders entered on their trade date for funds with an intraday account, repeated once per variant.

    The ``filled`` variant reports the quantity filled so far and settles in ``settle_currency``. The ``ordered``
    variant reports the order size and includes the order number for swaps.
    """
    if not variants or not set(variants) <= set(INTRADAY_VARIANTS):
        raise ValueError(f"variants must be among {INTRADAY_VARIANTS}")
    same_day_trades = trades.filter(
        "emsx_date = year(trade_date) * 10000 + month(trade_date) * 100 + day(trade_date)"
    )
    with_account = attach_account(same_day_trades, accounts, "'intraday'").filter(
        "account IS NOT NULL"
    )
    is_filled_variant = "feed_variant = 'filled'"
    return project(
        with_columns(with_account, feed_variant=f"explode({array_literal(variants)})"),
        "feed_variant",
        *LEG_KEY,
        "market",
        "fund",
        "account",
        date_text="date_format(trade_date, 'MM/dd/yy')",
        transaction_type=map_codes("side", INTRADAY_SIDES),
        ticker="ticker",
        quantity=f"IF({is_filled_variant}, filled, shares)",
        currency="currency",
        price="price",
        settle_currency=f"IF({is_filled_variant}, {literal(settle_currency)}, IF(swap = 'Y', 'USD', currency))",
        trs_id=f"IF(NOT {is_filled_variant} AND swap = 'Y', emsx_ts_ordnum, NULL)",
    )


def _normalize_order_fills(fills: DataFrame) -> DataFrame:
    return with_columns(
        fills, origin="'ORDER'", origin_id="emsx_sequence", quantity="filled"
    )


def _normalize_ticket_fills(tickets: DataFrame) -> DataFrame:
    return with_columns(
        tickets,
        origin="'TICKET'",
        origin_id="ticket_id",
        leg_no="1",
        principal="quantity * price",
    )


def _flag_missing_account(trades: DataFrame) -> DataFrame:
    return flag_rejects(
        trades, "IF(account IS NULL, 'no account with ' || card_broker, NULL)"
    )
