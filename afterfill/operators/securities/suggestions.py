"""Ticker suggestions for unmapped securities, based on name similarity.

The search is exact. It uses prefix filtering (Bayardo et al., "Scaling Up All Pairs Similarity Search",
WWW 2007): with tokens ordered from rare to common, two sufficiently similar names must share a token in their
prefixes, and a tighter prefix applies to the shorter name. The join therefore runs on rare tokens, and two names
are not paired merely because both end in LTD.
"""

from pyspark.sql import DataFrame

from afterfill.functions.sql import literal
from afterfill.operators.relational.frames import (
    with_columns,
    project,
    union_by_name,
    aggregate_by,
)
from afterfill.operators.relational.lookups import look_up
from afterfill.operators.relational.ordering import add_row_number
from afterfill.operators.securities.lines import get_listings
from afterfill.workspace import materialize


def suggest_tickers(
    unmapped_df: DataFrame,
    lines_df: DataFrame,
    min_similarity: float = 0.5,
    top_n: int = 3,
) -> DataFrame:
    """Return the ``top_n`` tickers for each ``unmapped_securities`` row, by Jaccard similarity of name tokens."""
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    queries_df = materialize(
        project(
            unmapped_df.filter("security_id IS NOT NULL"),
            "origin",
            "security_id",
            words=_tokenize("name"),
        )
    )
    listings_df = project(
        get_listings(lines_df).filter("ticker IS NOT NULL"),
        "ticker",
        words=_tokenize("sec_name"),
    ).distinct()
    # Tickers with identical tokens tie, and ties are broken by ticker, so only the first top_n can be suggested.
    listings_df = add_row_number(listings_df, ["words"], "ticker").filter(
        f"rank_no <= {top_n}"
    )
    listings_df = aggregate_by(listings_df, ["words"], tickers="collect_list(ticker)")

    prefix_tokens_df = materialize(
        _select_prefix_tokens(
            union_by_name([listings_df, queries_df.select("words").distinct()]),
            min_similarity,
        )
    )
    # A shared token must be in the tighter prefix (``is_leading``) of the query name, the listing name, or both.
    matching_flags = "explode(IF(is_leading, array(true, false), array(true)))"
    listing_tokens_df = project(
        prefix_tokens_df.filter("tickers IS NOT NULL"),
        "word",
        "tickers",
        listed_words="words",
        is_leading=matching_flags,
    )
    similar_pairs_df = with_columns(
        prefix_tokens_df.filter("tickers IS NULL")
        .drop("tickers")
        .join(listing_tokens_df, ["word", "is_leading"]),
        similarity="size(array_intersect(words, listed_words)) / size(array_union(words, listed_words))",
    ).filter(f"similarity >= {literal(min_similarity)}")
    candidates_df = project(
        similar_pairs_df, "words", "similarity", ticker="explode(tickers)"
    )
    best_scores_df = aggregate_by(
        candidates_df, ["words", "ticker"], similarity="max(similarity)"
    )
    ranked_df = add_row_number(
        best_scores_df, ["words"], "similarity DESC, ticker"
    ).filter(f"rank_no <= {top_n}")
    return queries_df.join(ranked_df, "words").select(
        "origin", "security_id", "rank_no", "ticker", "similarity"
    )


def _tokenize(name_col: str) -> str:
    tokens = f"regexp_extract_all({name_col}, '[A-Za-z0-9]+', 0)"
    return f"sort_array(array_distinct(transform({tokens}, word -> upper(word))))"


def _select_prefix_tokens(names_df: DataFrame, min_similarity: float) -> DataFrame:
    """Return each name's prefix tokens, at least one of which any similar name must share.

    ``is_leading`` marks the tighter prefix that applies when the other name has at least as many tokens.
    """
    tokens_df = with_columns(names_df, word="explode(words)")
    with_frequency_df = look_up(
        tokens_df, aggregate_by(tokens_df, ["word"], uses="count(*)"), "word"
    )
    ranked_df = add_row_number(with_frequency_df, ["words", "tickers"], "uses, word")

    def is_in_prefix(min_overlap_ratio: float) -> str:
        return f"rank_no <= size(words) - ceil(size(words) * {literal(min_overlap_ratio)} - 1e-9) + 1"

    is_leading = is_in_prefix(2 * min_similarity / (1 + min_similarity))
    return project(
        ranked_df.filter(is_in_prefix(min_similarity)),
        "word",
        "words",
        "tickers",
        is_leading=is_leading,
    )
