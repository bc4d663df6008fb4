"""Unit tests for scalar SQL expressions, using hand-picked values."""

from datetime import date, timedelta
from itertools import product
from string import ascii_lowercase

import pytest

from afterfill.functions import amounts, dates, identifiers, text
from afterfill.functions.sql import literal, map_literal, is_in
from afterfill.operators.securities.resolution import clean_identifiers
from afterfill.operators.trades.tickets import clean_dates
from tests.bruteforce.basics import add_weekdays
from tests.builders import day


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates a SQL expression over column ``x`` and maps each input to its result."""

    def evaluate_expression(expression, values, transform=lambda df: df):
        df = transform(
            spark.createDataFrame([(value,) for value in values], "x string")
        )
        return dict(map(tuple, df.selectExpr("x", expression).collect()))

    return evaluate_expression


def test_parses_accounting_format_amounts(evaluate):
    valid = {
        "(1,234.50)": -1234.5,
        "-": 0,
        "+7": 7,
        ".5": 0.5,
        "5.": 5,
        "1e3": 1000,
        "(12": -12,
        "1,2,3": 123,
    }
    expected = valid | dict.fromkeys(
        ["tba", "(-5)", "5)", "1 000", "NaN", "Infinity", "1d", "７", "7\n", "", None]
    )
    assert evaluate(amounts.parse_amount("x"), expected) == expected


def test_decimal_amounts_round_half_up_and_overflow_to_null(evaluate):
    expected = {
        "0.00005": "0.0001",
        "(0.00005)": "-0.0001",
        "1e2": "100.0000",
        "1e30": None,
    }
    assert (
        evaluate(f"string({amounts.parse_amount('x', amounts.MONEY_TYPE)})", expected)
        == expected
    )


def test_formats_numbers_without_scientific_notation(evaluate):
    expected = {
        "12345678901.5": "12345678901.5",
        "0.000077": "0.000077",
        "100": "100",
        None: None,
    }
    assert evaluate(amounts.format_plain_number("double(x)"), expected) == expected


def test_weekday_offsets_match_python_reference(evaluate):
    counts = range(-11, 12)
    start_dates = [day("03-04") + timedelta(offset) for offset in range(7)]
    expected = {
        str(start): [add_weekdays(start, count) for count in counts]
        for start in start_dates
    }
    offset_exprs = ", ".join(dates.add_weekdays("date(x)", count) for count in counts)
    assert evaluate(f"array({offset_exprs})", expected) == expected
    assert {
        str(start): [dates.shift_weekdays(start, count) for count in counts]
        for start in start_dates
    } == expected


def test_trading_date_rolls_overnight_and_weekend_back_to_previous_weekday(evaluate):
    friday, monday = day("11-01"), day("11-04")
    expected = {
        "2024-11-04 06:25:00": friday,
        "2024-11-04 06:25:00.000001": monday,
        "2024-11-03 12:00:00": friday,
    }
    assert (
        evaluate(dates.trading_date("CAST(x AS timestamp_ntz)"), expected) == expected
    )


def test_month_end_uses_calendar_day_unless_last_weekday_is_set(evaluate):
    expected = {
        "2024-11-29": [False, True],
        "2024-11-30": [True, False],
        "2024-10-31": [True, True],
    }
    flags_expr = f"array({dates.is_month_end('date(x)')}, {dates.is_month_end('date(x)', last_weekday=True)})"
    assert evaluate(flags_expr, expected) == expected


def test_parses_manually_entered_dates(evaluate):
    equivalent = [
        "20241007",
        "45572",
        "07-OCT-24",
        "7/oct/2024",
        " 2024-10-07 09:30",
        "2024\\10\\7",
    ]
    invalid = [
        "19751231",
        "20241332",
        "456789",
        "31/02/24",
        "7/10-2024",
        "7/10/024",
        "7-Okt-24",
        "1/2/3/4",
        "T+2",
    ]
    expected = {
        **dict.fromkeys(equivalent, (day("10-07"), day("10-07"), False)),
        **dict.fromkeys(invalid, (None, None, True)),
        **dict.fromkeys(["  ", None], (None, None, False)),
        "7/10/2024": (day("10-07"), day("07-10"), False),
        "01/02/69": (date(1969, 2, 1), date(1969, 1, 2), False),
        "10/31/68": (None, date(2068, 10, 31), True),
    }
    assert (
        evaluate(
            "struct(d, d_us, rejected)", expected, lambda df: clean_dates(df, "x", "d")
        )
        == expected
    )


def test_normalises_order_tickers_to_security_master_format(evaluate):
    expected = {
        " 1234  jt EQUITY ": ("1234 JP", "1234 JP"),
        "ABC=Z4 IS Equity": ("ABC=Z4 IS", "ABC= IS"),
        "XS123 Corp": ("XS123 Corp", "XS123 Corp"),
        "ABC Equity": ("ABC", "ABC"),
        "Equity": ("Equity", "Equity"),
        " nan": (None, None),
    }
    cleaned = evaluate(
        "struct(bb_code, generic_code)",
        expected,
        lambda df: clean_identifiers(df, "x", "x", "x"),
    )
    assert cleaned == expected


def test_appends_sedol_check_digit(evaluate):
    expected = {"026349": "0263494", "B0YBKJ": "B0YBKJ7", "_CASH_X": "_CASH_X"}
    expected |= dict.fromkeys(["B0YAKJ", "b0ybkj", "B0YBK", "B0YBKJ7", ""])
    assert evaluate(identifiers.append_sedol_check_digit("x"), expected) == expected


def test_normalises_thai_listing_and_admin_rics_to_same_format(evaluate):
    listing_rics = {"ABC/F TB": "ABC_f.BK", "ABC-R TB": "ABC_n.BK", "ABC TB": "ABC.BK"}
    admin_rics = {
        "ABCF.BK.USDDEC30": "ABC_f.BK",
        "ABCN.BK.USDDEC30": "ABC_n.BK",
        "ABC_N.BK": "ABC_n.BK",
    }
    assert (
        evaluate(identifiers.normalise_thai_ric("'ABC.BK'", "x"), listing_rics)
        == listing_rics
    )
    assert evaluate(identifiers.admin_id_to_ric("x"), admin_rics) == admin_rics


def test_converts_numbers_to_letters(evaluate):
    labels = (
        "".join(letters)
        for length in (1, 2, 3)
        for letters in product(ascii_lowercase, repeat=length)
    )
    expected = dict(zip(map(str, range(1, 800)), labels))
    assert evaluate(text.number_to_letters("bigint(x)"), expected) == expected


def test_lowercases_only_ascii_letters(evaluate):
    assert evaluate(text.ascii_lower("x"), ["CAFÉ Ltd", "ABC"]) == {
        "CAFÉ Ltd": "cafÉ ltd",
        "ABC": "abc",
    }


@pytest.mark.parametrize(
    "value", ["it's", "back\\slash", "${spark.app.name}", 'a "quote"\n']
)
def test_sql_literals_round_trip_special_characters(spark, value):
    actual = (
        spark.range(1)
        .selectExpr(
            literal(value), f"{map_literal({'key': value})}['key']", is_in("id", [])
        )
        .first()
    )
    assert tuple(actual) == (value, value, False)
