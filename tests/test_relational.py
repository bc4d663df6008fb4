"""Tests for the relational operators, including code paths only reached by large or skewed input."""

import random

import pytest

from afterfill.operators.relational.asof import (
    attach_effective_date,
    collect_distinct_dates,
    explode_matching_dates,
)
from afterfill.operators.relational.components import connected_components
from afterfill.operators.relational.containment import join_on_substring
from afterfill.operators.relational.lookups import (
    build_lookup,
    look_up,
    semi_join,
    anti_join,
)
from afterfill.operators.relational.ordering import (
    cumulative_share,
    add_row_number_by_block,
)
from tests.builders import day
from tests.comparing import collect_sorted_rows


def days(spark, column_name, *date_strings):
    return spark.createDataFrame(
        [(text and day(text),) for text in date_strings], f"{column_name} date"
    )


def test_lookup_uses_first_row_even_if_value_is_null(spark):
    reference_df = spark.createDataFrame(
        [(2, "a", "late"), (1, "a", None), (3, "b", "only"), (4, None, "x")],
        ["id", "k", "v"],
    )
    df = spark.createDataFrame([("a",), ("b",), ("b",), ("c",), (None,)], ["k"])
    result_df = look_up(df, build_lookup(reference_df, {"k": "k"}, "id", v="v"), "k")
    assert collect_sorted_rows(result_df) == [
        (None, None),
        ("a", None),
        ("b", "only"),
        ("b", "only"),
        ("c", None),
    ]
    assert collect_sorted_rows(semi_join(df, reference_df, ["k"])) == [
        ("a",),
        ("b",),
        ("b",),
    ]
    assert collect_sorted_rows(anti_join(df, reference_df, ["k"])) == [(None,), ("c",)]


def test_effective_date_is_latest_on_or_before_row_date(spark):
    df = days(spark, "d", None, "01-01", "01-10", "01-19", "01-20", "12-31")
    fixings_df = days(spark, "fixed", "01-20", "01-10", "01-10", None)
    expected = [None, None, day("01-10"), day("01-10"), day("01-20"), day("01-20")]
    assert [
        fixing_date
        for _, fixing_date in collect_sorted_rows(
            attach_effective_date(df, "d", fixings_df)
        )
    ] == expected
    assert (
        collect_sorted_rows(
            attach_effective_date(df, "d", fixings_df.filter("false")), "fixed"
        )
        == [(None,)] * 6
    )
    assert collect_distinct_dates(fixings_df, "fixed") == [
        None,
        day("01-10"),
        day("01-20"),
    ]


def test_explode_emits_one_row_per_distinct_matching_date(spark):
    exploded_df = explode_matching_dates(
        days(spark, "d", "01-15", None),
        days(spark, "t", "01-10", "01-20", "01-20"),
        "t > d",
    )
    assert collect_sorted_rows(exploded_df) == [(day("01-15"), day("01-20"))]


@pytest.mark.usefixtures("uncoalesced")
def test_row_numbers_have_no_gaps_in_skewed_group(spark):
    df = spark.range(-500, 2500).selectExpr(
        "id * 7 AS id", "IF(id % 3 = 0, NULL, pmod(id, 50)) AS g"
    )
    numbered_df = add_row_number_by_block(df, ["g"], "shiftright(id, 8)", "id", "n")
    assert collect_sorted_rows(numbered_df) == collect_sorted_rows(
        df, "id", "g", "row_number() OVER (PARTITION BY g ORDER BY id)"
    )


def test_cumulative_share_peaks_at_one(spark):
    values = {"long": (1, 3, 6), "mixed": (6, 2, -4), "flat": (0, -1)}
    df = spark.createDataFrame(
        [(g, str(v), float(v)) for g in values for v in values[g]], ["g", "name", "v"]
    )
    shares = collect_sorted_rows(
        cumulative_share(df, ["g"], "v", "name"), "g", "rank_no", "cumulative_share"
    )
    assert [share for *_, share in shares] == [
        None,
        None,
        0.6,
        0.9,
        1.0,
        0.75,
        1.0,
        0.5,
    ]


@pytest.mark.usefixtures("uncoalesced")
@pytest.mark.parametrize("nodes_per_merge", [2, 1000])
def test_connected_components_handles_long_chain_star_and_isolated_node(
    spark, nodes_per_merge
):
    chain = random.Random(7).sample([f"c{i:03d}" for i in range(200)], 200)
    spokes = [f"s{i:03d}" for i in range(100)]
    edges = [
        *zip(chain, chain[1:]),
        *((spoke, "zhub") for spoke in spokes * 2),
        ("alone", "alone"),
    ]
    expected = {
        **dict.fromkeys(chain, "c000"),
        **dict.fromkeys([*spokes, "zhub"], "s000"),
        "alone": "alone",
    }
    components_df = connected_components(
        spark.createDataFrame(edges, ["a", "b"]), nodes_per_merge
    )
    assert collect_sorted_rows(components_df) == sorted(expected.items())


@pytest.mark.parametrize("max_shared", [0, 1000])
def test_substring_join_matches_brute_force_for_small_and_large_phrase_lists(
    spark, max_shared
):
    rng = random.Random(3)
    texts = [
        None,
        "",
        *("".join(rng.choices("ab成 ", k=rng.randrange(30))) for _ in range(40)),
    ]
    phrases = [
        None,
        "",
        "a",
        "a",
        *("".join(rng.choices("ab成 ", k=rng.randrange(2, 7))) for _ in range(40)),
    ]
    texts_df = spark.createDataFrame(enumerate(texts), "id int, text string")
    phrases_df = spark.createDataFrame(enumerate(phrases), "rule int, phrase string")
    expected = [
        (row_id, rule_id)
        for row_id, text in enumerate(texts)
        for rule_id, phrase in enumerate(phrases)
        if None not in (text, phrase) and phrase in text
    ]
    assert (
        collect_sorted_rows(
            join_on_substring(texts_df, "id", "text", phrases_df, max_shared),
            "id",
            "explode(hits.rule)",
        )
        == expected
    )


@pytest.mark.parametrize(
    "join",
    [
        lambda df, lookup_df: look_up(df, lookup_df, "k"),
        lambda df, lookup_df: semi_join(df, lookup_df, ["k"]),
        lambda df, lookup_df: anti_join(df, lookup_df, ["k"]),
    ],
)
def test_uses_skew_join_when_lookup_table_is_too_large_to_broadcast(spark, join):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10kb"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10kb")
    skewed_df = session.range(60_000, numPartitions=8).selectExpr(
        "id", "IF(id % 2 = 0, 0, id) AS k"
    )
    joined_df = join(
        skewed_df, build_lookup(session.range(2000), {"k": "id % 1000"}, "id", v="id")
    )
    joined_df.toArrow()
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()
