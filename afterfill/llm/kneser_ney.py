"""Interpolated Kneser-Ney bigram models (Chen and Goodman, 1999), one per class, stored as a table of additive terms.

The conditional log-probability of a word is the unknown-word log-probability plus three terms: a unigram term, a
backoff term for the previous word, and a bigram term. Terms missing from the table are 0. A text's log-likelihood can
therefore be summed across partitions of the table.

All classes share their backoff counts: each uses its own discounted counts plus the mass discounted from the pooled
counts. A word or bigram with equal counts in two classes therefore has an identical term in both.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from afterfill.llm.corpus import broadcast_if_small
from afterfill.operators.relational.frames import (
    with_columns,
    project,
    union_by_name,
    aggregate_by,
)

DISCOUNT = 0.75
TERMS_PER_WORD = 3
# Width of a word hash. A bigram id packs its first word into the high bits and its second word into the low bits.
WORD_BITS = 31
WORD_MASK = 2**WORD_BITS - 1
# A bigram's term id is its bigram id. Unigram and backoff term ids are negative: the word hash plus these offsets.
_WORD_TERM = -(2**WORD_BITS)
_BACKOFF_TERM = -(2 ** (WORD_BITS + 1))

_discounted_count = f"greatest({{}} - {DISCOUNT}D, 0)".format


def estimate_kneser_ney(
    words: DataFrame, bigrams: DataFrame, classes: Sequence[str]
) -> tuple[DataFrame, list[float]]:
    """Return the term table (``term``, ``occurrences``, a column per class) and per-class unknown-word log-probabilities.

    ``bigrams`` has bigram, occurrences and a count per class; a bigram is dropped unless both words are in ``words``.
    ``words`` has word, occurrences, a continuation count per class (the number of distinct preceding words) and the
    ``shared`` continuation count over all classes. Occurrences of a word that do not start a bigram in ``bigrams``
    contribute their full mass to its backoff weight.
    """
    count_exprs = ["shared", *map(_discounted_count, ["shared", *classes])]
    n_shared, pooled_total, *class_totals = words.selectExpr(
        *(f"coalesce(double(sum({expr})), 0D)" for expr in count_exprs)
    ).first()
    reserved_mass = max(n_shared - pooled_total, DISCOUNT)
    pseudocount = reserved_mass / (n_shared + 1)
    masses = {name: total + reserved_mass for name, total in zip(classes, class_totals)}
    smoothed_counts = {
        f"{name}_unigram": f"{_discounted_count(name)} + shared * {pseudocount!r}D"
        for name in classes
    }
    unigrams = broadcast_if_small(
        project(words, "word", "occurrences", **smoothed_counts)
    )

    bigrams = with_columns(
        bigrams,
        context=f"shiftright(bigram, {WORD_BITS})",
        word=f"bigram & {WORD_MASK}",
    )
    bigrams = bigrams.join(unigrams.drop("occurrences"), "word")
    contexts = _compute_context_weights(
        bigrams, unigrams, classes, pooled_total + reserved_mass
    )

    unigram_exprs = {name: f"ln({name}_unigram / {pseudocount!r}D)" for name in classes}
    backoff_exprs = {
        name: f"-log1p({name}_kept / (backoff * {mass!r}D))"
        for name, mass in masses.items()
    }
    bigram_exprs = {
        name: f"log1p({_discounted_count(name)} / (backoff * {name}_unigram))"
        for name in classes
    }
    terms = [
        project(unigrams, "occurrences", term=f"word + {_WORD_TERM}L", **unigram_exprs),
        project(
            contexts, "occurrences", term=f"context + {_BACKOFF_TERM}L", **backoff_exprs
        ),
        project(
            bigrams.join(contexts.drop("occurrences"), "context"),
            "occurrences",
            term="bigram",
            **bigram_exprs,
        ),
    ]
    return union_by_name(terms), [
        math.log(pseudocount / mass) for mass in masses.values()
    ]


def get_bigram_terms(
    vocabulary: np.ndarray, first_indices: np.ndarray, second_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the term ids for bigrams given as ``vocabulary`` indices, and the indices of each bigram's three terms."""
    bigrams = vocabulary[first_indices] << WORD_BITS | vocabulary[second_indices]
    terms = np.concatenate(
        [vocabulary + _WORD_TERM, vocabulary + _BACKOFF_TERM, bigrams]
    )
    return terms, np.column_stack(
        [
            second_indices,
            len(vocabulary) + first_indices,
            np.arange(2 * len(vocabulary), len(terms)),
        ]
    )


def _compute_context_weights(
    bigrams: DataFrame, unigrams: DataFrame, classes: Sequence[str], pooled_mass: float
) -> DataFrame:
    """Return each context word's discounted bigram totals (``<class>_kept``) and unigram ``backoff`` weight."""
    context_totals = aggregate_by(
        bigrams,
        ["context"],
        listed="sum(occurrences)",
        discounted=f"count(*) * {DISCOUNT}D",
        **{f"{name}_kept": f"sum({_discounted_count(name)})" for name in classes},
    )
    known_contexts = context_totals.join(
        project(unigrams, "occurrences", context="word"), "context"
    )
    weighted = with_columns(
        known_contexts,
        backoff=f"(discounted + greatest(occurrences - listed, 0)) / {pooled_mass!r}D",
    )
    return broadcast_if_small(weighted.drop("listed", "discounted"))
