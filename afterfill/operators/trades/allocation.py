"""Allocate orders and their fills across funds.

An order's legs are parsed from a single text field and stay in the array column ``legs`` until the final step, so
allocation needs no shuffle and skips the many orders that need no adjustment. All arithmetic uses decimals and
multiplies before dividing, so no lot is lost to rounding. An order that cannot be allocated gets a
``reject_reason`` instead of failing the job.

Within ``legs``, ``shares`` and ``filled`` stay null unless they had to be computed; ``explode_legs`` fills in defaults.
"""

from enum import Enum

from pyspark.sql import DataFrame

from afterfill.functions.amounts import MONEY_TYPE, to_money
from afterfill.functions.sql import first_matching_label, literal, evaluate_once
from afterfill.operators.relational.frames import with_columns, flag_rejects
from afterfill.operators.relational.lookups import build_lookup, look_up
from afterfill.operators.trades.snapshots import ORDER_KEY

LEG_KEY = (*ORDER_KEY, "leg_no")
# Traders may omit this prefix from a fund code.
FUND_PREFIX = "FND_"

_LEG_TYPES = {
    "leg_no": "int",
    "fund": "string",
    "requested": "bigint",
    "shares": MONEY_TYPE,
    "filled": MONEY_TYPE,
}
_ALLOCATION_PATTERN = r"^(?: *+[^:;]++:[0-9]{1,15}+ *+;)++\z"
_LOT_SIZE_MISSING = "coalesce(lot_size, 0) <= 0"


class RemainderPolicy(Enum):
    """How to distribute the shares that remain after scaled requests are rounded down to whole lots."""

    FIRST = "all to the leg that lost most"
    SPREAD = "a lot each, starting with the leg that lost most"


def parse_allocations(
    orders: DataFrame, allocs: DataFrame, fund_prefix: str = FUND_PREFIX
) -> DataFrame:
    """Add ``allocation``, ``is_split`` and ``legs``: one leg per ``fund:shares`` entry, or a single leg if not split.

    For orders marked ``MULTI``, the allocation is looked up in ``allocs`` by trade date and notes.
    """
    is_multi = "contains(emsx_custom_note1, 'MULTI')"
    join_keys = {"trade_date": "alloc_date", "alloc_key": "'#' || emsx_notes"}
    # Give non-MULTI orders a distinct, non-matching join key to avoid skew on null keys.
    keyed = with_columns(
        orders,
        alloc_key=f"coalesce(IF({is_multi}, '#' || emsx_notes, NULL), string(emsx_sequence))",
    )
    with_allocation = with_columns(
        look_up(
            keyed,
            build_lookup(allocs, join_keys, "alloc_id", alloc="alloc"),
            *join_keys,
        ),
        allocation=f"IF({is_multi}, alloc, emsx_custom_note1)",
        is_split="(contains(allocation, ';') OR emsx_account = 'MULTI') IS TRUE",
    ).drop("alloc_key", "alloc")

    code = "split_part(trim(piece), ':', 1)"
    shares = "split_part(trim(piece), ':', 2)"
    prefix = literal(fund_prefix)
    fund = f"IF(contains({code}, {prefix}), '', {prefix}) || {code}"
    leg = _leg_struct(leg_no="i + 1", fund=fund, requested=shares)
    legs = f"""CASE
        WHEN NOT is_split THEN array({_leg_struct(leg_no="1", fund="account")})
        WHEN (allocation || ';') RLIKE r'{_ALLOCATION_PATTERN}' THEN transform(split(allocation, ';'), (piece, i) -> {leg})
        END"""
    reason = "IF(legs IS NULL, IF(allocation IS NULL, 'no allocation', 'malformed allocation'), NULL)"
    return flag_rejects(
        with_columns(with_allocation, legs=evaluate_once(legs)).drop("account"), reason
    )


def rescale_allocations(
    orders: DataFrame, remainder_policy: RemainderPolicy = RemainderPolicy.FIRST
) -> DataFrame:
    """Set each leg's ``shares`` by scaling ``requested`` in whole lots so that the legs sum to the order size."""
    needs_scaling = "is_split AND all_requested <> emsx_amount"
    reject_rules = {
        "no valid order size": "is_split AND (emsx_amount IS NULL OR emsx_amount < 0)",
        "nothing requested": f"{needs_scaling} AND all_requested = 0",
        "no lot size": f"{needs_scaling} AND {_LOT_SIZE_MISSING}",
    }
    validated = flag_rejects(
        with_columns(
            orders,
            all_requested=evaluate_once(_array_sum("legs.requested", "decimal(24,0)")),
        ),
        first_matching_label(reject_rules),
    )

    # A leg's target is numerator / denominator lots. Structs sort by their fields in order.
    numerator = "(CAST(leg.requested AS decimal(15,0)) * emsx_amount)"
    denominator = "(all_requested * lot_size)"
    base_shares = to_money(f"({numerator} DIV {denominator}) * lot_size")
    entry = f"struct({numerator} % {denominator} AS lost, {base_shares} AS base, -leg.leg_no AS earliness, leg)"
    queue = f"sort_array(transform(legs, leg -> {entry}), false)"
    with_queue = with_columns(
        validated, queue=f"IF({needs_scaling} AND reject_reason IS NULL, {queue}, NULL)"
    )

    extra_shares = {
        RemainderPolicy.FIRST: "IF(turn = 0, left_over, 0)",
        RemainderPolicy.SPREAD: "IF(left_over > turn * lot_size, least(lot_size, left_over - turn * lot_size), 0)",
    }[remainder_policy]
    scaled_leg = _leg_struct("entry.leg", shares=f"entry.base + {extra_shares}")
    return with_columns(
        with_columns(with_queue, left_over=f"emsx_amount - {_array_sum('queue.base')}"),
        legs=f"coalesce(transform(queue, (entry, turn) -> {scaled_leg}), legs)",
    ).drop("all_requested", "queue", "left_over")


def allocate_fills(orders: DataFrame) -> DataFrame:
    """Set each leg's ``filled`` to its share of the day's fill.

    Each leg gets its pro rata share rounded down to whole lots. The remainder is then assigned greedily, starting
    with the leg that has the largest unfilled quantity.
    """
    is_partial_fill = "is_split AND emsx_day_fill < emsx_amount"
    reject_rules = {
        "no valid fill": "is_split AND (emsx_day_fill IS NULL OR emsx_day_fill < 0)",
        "over-filled": "is_split AND emsx_day_fill > emsx_amount",
        "no lot size": f"{is_partial_fill} AND {_LOT_SIZE_MISSING}",
    }
    leg_shares = "coalesce(leg.shares, leg.requested)"
    base_fill = to_money(
        f"({_prorate_floor(leg_shares, 'emsx_day_fill', 'emsx_amount')} DIV lot_size) * lot_size"
    )
    entry = f"struct(base - {leg_shares} AS shortfall, base, leg.fund, leg)"
    queue = f"sort_array(zip_with(legs, transform(legs, leg -> {base_fill}), (leg, base) -> {entry}))"
    with_queue = with_columns(
        flag_rejects(orders, first_matching_label(reject_rules)),
        queue=f"IF({is_partial_fill} AND reject_reason IS NULL, {queue}, NULL)",
    )

    # Fill legs in queue order while the remainder covers their full shortfall; the next leg gets what is left.
    initial = f"struct(0 AS served, {to_money('emsx_day_fill - ' + _array_sum('queue.base'))} AS rest, false AS stopped)"
    merge = f"""IF(walk.stopped OR walk.rest + entry.shortfall < 0,
        struct(walk.served, walk.rest, true AS stopped),
        struct(walk.served + 1 AS served, {to_money("walk.rest + entry.shortfall")} AS rest, false AS stopped))"""
    extra_fill = "CASE WHEN turn < handout.served THEN -entry.shortfall WHEN turn = handout.served THEN handout.rest END"
    filled_leg = _leg_struct(
        "entry.leg", filled=f"entry.base + coalesce({extra_fill}, 0)"
    )
    return with_columns(
        with_columns(
            with_queue, handout=f"aggregate(queue, {initial}, (walk, entry) -> {merge})"
        ),
        legs=f"coalesce(transform(queue, (entry, turn) -> {filled_leg}), legs)",
    ).drop("queue", "handout")


def explode_legs(orders: DataFrame) -> DataFrame:
    """Return one row per leg.

    An unsplit order's leg inherits the order's size and fill. A rejected order keeps one row with no leg.
    """
    return with_columns(
        orders.selectExpr(
            "* EXCEPT (legs)", "inline_outer(IF(reject_reason IS NULL, legs, NULL))"
        ),
        requested=to_money("coalesce(requested, emsx_amount)"),
        shares=to_money("coalesce(shares, requested, emsx_amount)"),
        filled=to_money("coalesce(filled, shares, requested, emsx_day_fill)"),
    )


def _prorate_floor(quantity: str, part: str, total: str) -> str:
    """Return SQL for the exact floor of ``quantity * part / total``, for any decimal(20,4) values with part <= total.

    With the operands scaled to integers the product can reach 40 digits, so the integer and fractional components
    of ``part`` are multiplied separately to avoid overflow.
    """
    quantity, part, total = (
        f"CAST({operand} * 10000 AS decimal(20,0))"
        for operand in (quantity, part, total)
    )
    integer_product = f"({quantity} * CAST({part} DIV 10000 AS decimal(16,0)))"
    remainder = f"({integer_product} % {total}) * 10000 + {quantity} * CAST({part} % 10000 AS decimal(4,0))"
    return f"({integer_product} DIV {total} + ({remainder}) DIV ({total} * 10000))"


def _array_sum(array_expr: str, data_type: str = "decimal(28,4)") -> str:
    return f"aggregate({array_expr}, CAST(0 AS {data_type}), (total, part) -> CAST(total + part AS {data_type}))"


def _leg_struct(base_leg: str | None = None, **overrides: str) -> str:
    """Return SQL for a leg struct. Fields not in ``overrides`` are copied from ``base_leg`` if given, else null."""
    values = {
        name: overrides.get(name, f"{base_leg}.{name}" if base_leg else "NULL")
        for name in _LEG_TYPES
    }
    return f"struct({', '.join(f'CAST({values[name]} AS {dtype}) AS {name}' for name, dtype in _LEG_TYPES.items())})"
