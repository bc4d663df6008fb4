"""Test order allocation across funds against worked examples and an exact-arithmetic reference implementation."""

from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from afterfill.operators.trades.allocation import (
    RemainderPolicy,
    allocate_fills,
    explode_legs,
    parse_allocations,
    rescale_allocations,
)
from tests.builders import table
from tests.comparing import collect_sorted_rows

ORDER_SCHEMA = "emsx_sequence bigint, emsx_custom_note1 string, size string, fill string, lot_size bigint"


def run_allocation(spark, cases, allocs=(), remainder=RemainderPolicy.FIRST):
    """Allocate orders given as (note, size, fill, lot size) tuples and return their legs."""
    orders = spark.createDataFrame(
        [(sequence, *case) for sequence, case in enumerate(cases)], ORDER_SCHEMA
    ).selectExpr(
        "* EXCEPT (size, fill)",
        "CAST(size AS decimal(20,4)) AS emsx_amount",
        "CAST(fill AS decimal(20,4)) AS emsx_day_fill",
        "DATE '2024-10-21' AS trade_date",
        "'note ' || emsx_sequence AS emsx_notes",
        "IF(emsx_custom_note1 = 'MULTI', 'MULTI', 'FND_OWN') AS emsx_account",
        "emsx_account AS account",
    )
    parsed_df = parse_allocations(orders, table(spark, "blotter_allocs", allocs))
    return explode_legs(allocate_fills(rescale_allocations(parsed_df, remainder)))


def compute_expected_allocation(funds, requests, size, fill, lot_size):
    targets = [Fraction(request) * size / sum(requests) for request in requests]
    shares = (
        list(requests)
        if sum(requests) == size
        else [target // lot_size * lot_size for target in targets]
    )
    legs = range(len(shares))
    shares[
        max(legs, key=lambda leg: (targets[leg] - shares[leg], shares[leg]))
    ] += size - sum(shares)
    filled = (
        list(shares)
        if fill == size
        else [share * fill / size // lot_size * lot_size for share in shares]
    )
    for leg in sorted(
        legs,
        key=lambda leg: (
            filled[leg] - shares[leg],
            filled[leg],
            -shares[leg],
            funds[leg],
        ),
    ):
        filled[leg] += min(shares[leg] - filled[leg], fill - sum(filled))
    return zip(shares, filled)


def test_worked_example(spark):
    legs = run_allocation(spark, [("A:2000; FND_B:1000;A:3000", 7000, 5250, 100)])
    expected = [
        (1, "FND_A", 2300, 1700),
        (2, "FND_B", 1200, 900),
        (3, "FND_A", 3500, 2650),
    ]
    assert collect_sorted_rows(legs, "leg_no", "fund", "shares", "filled") == expected


def test_remainder_policy_assigns_to_one_leg_or_spreads_by_lot(spark):
    for remainder, expected in {
        RemainderPolicy.FIRST: [350, 100, 100],
        RemainderPolicy.SPREAD: [200, 200, 150],
    }.items():
        legs = run_allocation(
            spark, [("A:100;B:100;C:100", 550, 550, 100)], remainder=remainder
        )
        assert [
            shares for _, shares in collect_sorted_rows(legs, "leg_no", "shares")
        ] == expected


def test_multi_order_uses_first_allocation_for_trade_date(spark):
    dated_allocs = [("10-18", "OLD:9"), ("10-21", "A:9"), ("10-21", "LATER:9")]
    allocs = [
        {"alloc_date": date, "emsx_notes": "note 0", "alloc": alloc}
        for date, alloc in dated_allocs
    ]
    assert collect_sorted_rows(
        run_allocation(spark, [("MULTI", 9, 9, None)], allocs), "fund", "filled"
    ) == [("FND_A", 9)]


def test_invalid_orders_are_rejected_individually(spark):
    reasons = {
        ("MULTI", 200, 200, 100): "no allocation",
        ("A:100;", 200, 200, 100): "malformed allocation",
        ("A:100; :100", 200, 200, 100): "malformed allocation",
        ("A:1;B:1234567890123456", 200, 200, 100): "malformed allocation",
        ("A:100;B:100", None, 200, 100): "no valid order size",
        ("A:0;B:0", 200, 200, 100): "nothing requested",
        ("A:100;B:100", 300, 300, 0): "no lot size",
        ("A:100;B:100", 200, 100, None): "no lot size",
        ("A:100;B:100", 200, -1, 100): "no valid fill",
        ("A:100;B:100", 200, 400, 100): "over-filled",
        ("not split", 200, 400, None): None,
    }
    assert collect_sorted_rows(
        run_allocation(spark, reasons), "emsx_sequence", "reject_reason"
    ) == list(enumerate(reasons.values()))


def test_max_decimal_order_size_is_allocated_exactly(spark):
    size = "9999999999999999.9999"
    fill = "7777777777777777.7777"
    requests = [10**15 - 1, 123456789012345]
    legs = run_allocation(spark, [("A:{};B:{}".format(*requests), size, fill, 3)])
    expected = compute_expected_allocation(
        "AB", requests, Fraction(size), Fraction(fill), 3
    )
    assert [
        leg[1:] for leg in collect_sorted_rows(legs, "leg_no", "shares", "filled")
    ] == list(expected)


@st.composite
def split_orders(draw):
    magnitude = draw(st.sampled_from([5, 10**4, 10**13, 10**16 - 1]))
    requests = draw(
        st.lists(
            st.integers(0, min(magnitude, 10**15 - 1)), min_size=2, max_size=6
        ).filter(sum)
    )
    size = draw(
        st.one_of(
            st.just(Decimal(sum(requests))),
            st.decimals(0, magnitude, places=draw(st.sampled_from([0, 4]))),
        )
    )
    fill = draw(
        st.one_of(
            st.just(size),
            st.decimals(0, size, places=4),
            st.decimals(0, size, places=0),
        )
    )
    return (
        [draw(st.sampled_from("ABC")) for _ in requests],
        requests,
        size,
        fill,
        draw(st.sampled_from([1, 3, 100])),
    )


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=["large_base_example"],
)
@given(orders=st.lists(split_orders(), min_size=60, max_size=60))
def test_allocation_matches_exact_arithmetic_reference(spark, orders):
    cases, expected = [], []
    for sequence, (funds, requests, size, fill, lot_size) in enumerate(orders):
        cases.append(
            (
                ";".join(map("{}:{}".format, funds, requests)),
                str(size),
                str(fill),
                lot_size,
            )
        )
        legs = compute_expected_allocation(
            funds, requests, Fraction(size), Fraction(fill), lot_size
        )
        expected += [(sequence, leg_no, *leg) for leg_no, leg in enumerate(legs, 1)]
    assert (
        collect_sorted_rows(
            run_allocation(spark, cases), "emsx_sequence", "leg_no", "shares", "filled"
        )
        == expected
    )
