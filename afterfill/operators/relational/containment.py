"""Substring matching of texts against many phrases, without a nested-loop join."""

from pyspark.sql import DataFrame

from afterfill.functions.sql import evaluate_once
from afterfill.operators.relational.frames import with_columns, project, aggregate_by

# Maximum number of phrases to broadcast as a single array.
MAX_BROADCAST_PHRASES = 1000

_ANCHOR_LENGTH = 4


def join_on_substring(
    df: DataFrame,
    key: str,
    text_expr: str,
    phrases_df: DataFrame,
    max_broadcast_phrases: int = MAX_BROADCAST_PHRASES,
) -> DataFrame:
    """Keep rows whose ``text_expr`` contains a ``phrase``, and add ``hits``: the matching phrase rows, as structs.

    ``key`` uniquely identifies a row. A short phrase list is broadcast and matched without a shuffle. A long one
    is joined on each phrase's prefix (its anchor), and only the key and text of ``df`` take part in that join.
    """
    phrase_structs_df = phrases_df.filter("phrase IS NOT NULL").selectExpr(
        "struct(*) AS hit"
    )
    df = with_columns(df, _text=evaluate_once(text_expr))
    if phrase_structs_df.count() <= max_broadcast_phrases:
        with_phrases_df = df.withColumn(
            "hits",
            aggregate_by(phrase_structs_df, [], hits="collect_list(hit)").scalar(),
        )
        with_hits_df = with_columns(
            with_phrases_df,
            hits=evaluate_once("filter(hits, hit -> contains(_text, hit.phrase))"),
        )
        return with_hits_df.filter("size(hits) > 0").drop("_text")

    anchors_df = with_columns(
        phrase_structs_df, anchor=f"left(hit.phrase, {_ANCHOR_LENGTH})"
    )
    # Only generate n-grams for the anchor lengths in use: the shortest occur in every text and would skew the join.
    [anchor_lengths] = aggregate_by(
        anchors_df, [], lengths="collect_set(length(anchor))"
    ).first()
    ngram_exprs = (
        f"transform(sequence(1, length(_text) + 1), i -> substring(_text, i, {length}))"
        for length in anchor_lengths
    )
    ngrams_df = project(
        df,
        key,
        "_text",
        anchor=f"explode(array_distinct(concat({', '.join(ngram_exprs)})))",
    )
    matches_df = ngrams_df.join(anchors_df, "anchor").filter(
        "contains(_text, hit.phrase)"
    )
    return df.drop("_text").join(
        aggregate_by(matches_df, [key], hits="collect_list(hit)"), key
    )
