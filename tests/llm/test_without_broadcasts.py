"""Check that results are unchanged when key tables are too large to broadcast and shuffle joins are used."""

import pytest

from afterfill.llm import corpus, queries
from tests.comparing import assert_same_rows


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_rules,
        queries.toxicity_scores,
        queries.repeated_passages,
        queries.minhash_near_duplicates,
    ],
)
def test_shuffle_joins_match_broadcast_joins(spark, folder, monkeypatch, query):
    expected = query(spark, folder).toArrow().to_pylist()
    monkeypatch.setattr(corpus, "BROADCAST_ROWS", 10)
    assert_same_rows(query(spark, folder), expected)
