"""Tests for the security master and identifier resolution, using a small set of securities."""

import random

from afterfill.operators.securities.futures import (
    extract_futures_contracts,
    get_multipliers_asof,
)
from afterfill.operators.securities.master import get_current_master, get_master_asof
from afterfill.operators.securities.resolution import (
    clean_identifiers,
    fill_missing_identifiers,
    resolve_primary_listing,
)
from afterfill.operators.securities.suggestions import suggest_tickers
from tests.builders import day, listing, table
from tests.comparing import collect_sorted_rows

INDIAN_SHARE = {
    "sedol": "NEW001",
    "sedol_hist_0": "OLD001",
    "bb_code": "XYZ IN Equity",
    "isin": "IN01",
    "fs_id_r": "V1",
    "country_exchange": "IN",
    "sedol_long": "NEW001",
    "bb_code_long": "XYZ IS Equity",
    "sedol_short": "nan",
    "bb_code_short": "XY=1 IS Equity",
}


def test_master_asof_excludes_later_changes(spark):
    master_rows = [
        {"sedol": "S1", "bb_code": "THIRD"},
        {"sedol": "S1", "bb_code": "SECOND", "change_date": "03-01"},
        {"sedol": "S1", "bb_code": "FIRST", "change_date": "02-01"},
        {"sedol": "nan", "bb_code": ""},
        {"sedol": "nan", "bb_code": ""},
    ]
    dates_df = spark.createDataFrame(
        zip(map(day, ("01-31", "02-01", "03-01"))), ["as_of"]
    )
    result_df = get_master_asof(table(spark, "security_master", master_rows), dates_df)
    assert collect_sorted_rows(
        result_df.filter("sedol = 'S1'"), "month(as_of)", "bb_code"
    ) == [(1, "FIRST"), (2, "SECOND"), (3, "THIRD")]
    assert result_df.filter("sedol IS NULL").count() == 6


def test_fills_missing_identifiers_from_known_ones(spark):
    input_df = spark.createDataFrame(
        [(1, None, None, "IN01"), (2, "XY=Z4 IS", None, None), (3, "Q", "UNKNOWN", "")],
        list("ntsi"),
    )
    master_df = get_current_master(table(spark, "security_master", [INDIAN_SHARE]))
    filled_df = fill_missing_identifiers(
        clean_identifiers(input_df, "t", "s", "i"), master_df
    )
    assert collect_sorted_rows(
        filled_df, "n", "bb_code", "sedol", "isin", "fs_id_r", "z_sedol"
    ) == [
        (1, "XYZ IN", "OLD001", "IN01", "V1", "OLD001"),
        (2, "XY=Z4 IS", "OLD001", "IN01", "V1", "OLD001"),
        (3, "Q", "UNKNOW", None, "UNKNOW", "UNKNOW"),
    ]


def test_primary_listing_resolves_by_sedol_then_ticker_then_isin(spark):
    input_rows = [
        (1, None, "NEW0017", None),
        (2, "XYZ IB", None, None),
        (3, "XYZ IN", "OTHER1", None),
        (4, None, None, "IN01"),
    ]
    master_df = get_current_master(table(spark, "security_master", [INDIAN_SHARE]))
    resolved_df = resolve_primary_listing(
        spark.createDataFrame(input_rows, ["n", "bb_code", "sedol", "isin"]), master_df
    )
    assert collect_sorted_rows(
        resolved_df, "n", "z_sedol", "z_bb_code", "z_bb_code_short"
    ) == [
        (1, "OLD001", "XYZ IN", "XYZ IS"),
        (2, "OLD001", "XYZ IN", "XYZ IN"),
        (3, "OTHER1", "XYZ IN", "XYZ IN"),
        (4, "OLD001", "XYZ IN", "XY= IS"),
    ]


def test_multiplier_is_effective_until_its_last_observed_date(spark):
    observations = [
        ("01-02", 500.0),
        ("01-31", 500.0),
        ("02-29", 250.0),
        ("03-01", None),
    ]
    history = [
        {
            "map_date": map_date,
            "bb_fut_prefix": "XY",
            "future_suffix": "H4",
            "multiplier": multiplier,
        }
        for map_date, multiplier in observations
    ]
    listings_df = table(spark, "traded_lines", [])
    dates_df = spark.createDataFrame(
        zip(map(day, ("01-15", "02-10", "03-05"))), ["as_of"]
    )
    result_df = get_multipliers_asof(
        extract_futures_contracts(
            table(spark, "futures_history", history), listings_df
        ),
        listings_df,
        dates_df,
    )
    assert [
        (code, multiplier) for code, _, multiplier in collect_sorted_rows(result_df)
    ] == [
        ("XY=H4 IS", 500),
        ("XY=H4 IS", 250),
        ("XY=H4 IS", 250),
    ]


def test_ticker_suggestions_match_brute_force_jaccard_similarity(spark):
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(12)]
    names = [["LTD", *rng.sample(vocabulary, rng.randrange(6))] for _ in range(260)]
    candidates = [(f"T{i % 150:03d}", tokens) for i, tokens in enumerate(names[60:])]
    expected = []
    for i, tokens in enumerate(names[:60]):
        best_scores = dict(
            sorted(
                (ticker, len({*tokens} & {*other}) / len({*tokens, *other}))
                for ticker, other in candidates
            )
        )
        ranked = sorted(
            (ticker for ticker in best_scores if best_scores[ticker] >= 0.5),
            key=lambda ticker: -best_scores[ticker],
        )
        expected += [
            ("X", f"{i:02d}", rank, ticker, best_scores[ticker])
            for rank, ticker in enumerate(ranked[:3], 1)
        ]
    unmapped_rows = [
        ("X", f"{i:02d}", ", é".join(tokens).lower())
        for i, tokens in enumerate(names[:60])
    ]
    unmapped_df = spark.createDataFrame(
        [*unmapped_rows, ("X", "no words", "電子"), ("X", "no name", None)],
        ["origin", "security_id", "name"],
    )
    listings_df = table(
        spark,
        "traded_lines",
        [listing(ticker, sec_name=" ".join(tokens)) for ticker, tokens in candidates],
    )
    assert collect_sorted_rows(suggest_tickers(unmapped_df, listings_df)) == expected
