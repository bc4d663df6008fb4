"""Parse free-text order notes and enrich orders with instrument data."""

from pyspark.sql import DataFrame

from afterfill.functions.sql import is_in, map_codes
from afterfill.operators.reference import attach_broker
from afterfill.operators.relational.frames import with_columns, project, aggregate_by
from afterfill.operators.relational.lookups import look_up

# Maps trader-entered sides to the codes for buy, sell, sell short and cover.
SIDES = {"BUY": "B", "SELL": "S", "SHRT": "H", "SHORT": "H", "COVR": "C", "COVER": "C"}
TRADE_COLUMNS = """
    trade_date emsx_sequence leg_no fund shares filled allocation market prime exec_broker side trader ticker z_bb_code
    z_sedol name currency multiplier fx price swap basket notes emsx_date principal
    """.split()


def decode_orders(orders: DataFrame, ref_data: DataFrame) -> DataFrame:
    """Drop cancelled orders and add ``account``, ``prime``, ``exec_broker``, ``side`` and ``trader``.

    Note 2 holds either ``prime|executing broker|side|trader``, or just the prime broker, with the side and executing
    broker in notes 3 and 4. Values missing from the notes fall back to the order's own fields.
    """
    is_pipe_delimited = "contains(emsx_custom_note2, '|')"
    prime, exec_broker, raw_side, trader = (
        rf"get(split(emsx_custom_note2, r'\|'), {index})" for index in range(4)
    )
    fallback_side = (
        f"IF({is_in('emsx_custom_note3', SIDES)}, emsx_custom_note3, emsx_side)"
    )
    active_orders = orders.filter("emsx_status IS DISTINCT FROM 'CANCEL'")
    return with_columns(
        attach_broker(
            active_orders, ref_data, "broker_code", "emsx_broker", "coded_broker"
        ),
        account="coalesce(emsx_account, emsx_port_name)",
        prime=f"coalesce({prime}, emsx_broker)",
        exec_broker=f"IF({is_pipe_delimited}, {exec_broker}, coalesce(emsx_custom_note4, coded_broker, emsx_broker))",
        side=f"IF({is_pipe_delimited}, {map_codes(raw_side, SIDES)}, {map_codes(fallback_side, SIDES)})",
        trader=trader,
    ).drop("coded_broker")


def enrich_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``ticker`` and its primary listing, name, currency, lot size and futures multiplier.

    A future that has rolled to a contract month with no listing yet falls back to its underlying share's listing.
    """
    listing = "struct(z_bb_code, z_sedol, sec_name, currency, lot_size)"
    instruments = aggregate_by(
        lines,
        ["bb_code_traded"],
        listing=f"min_by({listing}, line_id) FILTER (WHERE line_kind = 'listing')",
        future="min_by(struct(z_bb_code, multiplier), line_id) FILTER (WHERE line_kind = 'future')",
    )
    enriched = look_up(orders, instruments, bb_code_traded="emsx_ticker")
    enriched = with_columns(
        enriched, rolled_from="IF(listing IS NULL, future.z_bb_code, NULL)"
    )
    # Give the many orders that have not rolled a distinct, non-matching join key to avoid skew on null keys.
    keyed = with_columns(
        enriched, roll_key="coalesce('#' || rolled_from, string(emsx_sequence))"
    )
    enriched = look_up(
        keyed,
        project(instruments, roll_key="'#' || bb_code_traded", underlying="listing"),
        "roll_key",
    )
    return with_columns(
        enriched,
        ticker="emsx_ticker",
        z_bb_code="coalesce(listing.z_bb_code, rolled_from)",
        name="listing.sec_name",
        multiplier="coalesce(future.multiplier, 1)",
        **{
            name: f"coalesce(listing.{name}, underlying.{name})"
            for name in ("z_sedol", "currency", "lot_size")
        },
    ).drop("listing", "future", "rolled_from", "roll_key", "underlying")


def convert_legs_to_trades(legs: DataFrame) -> DataFrame:
    """Map allocated legs to the trade table schema, excluding ``fx`` and keeping the extra columns the feeds need."""
    derived_columns = {
        "price": "emsx_day_avg_price",
        "swap": "emsx_cfd_flag",
        "basket": "emsx_basket_name",
        "notes": "emsx_notes",
        "principal": "filled * emsx_day_avg_price * multiplier",
    }
    passthrough_columns = (
        name for name in TRADE_COLUMNS if name not in (*derived_columns, "fx")
    )
    return project(
        legs,
        *passthrough_columns,
        "card_broker",
        "emsx_sedol",
        "emsx_ts_ordnum",
        "reject_reason",
        **derived_columns,
    )
