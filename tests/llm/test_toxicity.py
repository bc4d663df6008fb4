import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from afterfill.llm.kneser_ney import (
    DISCOUNT,
    WORD_BITS,
    WORD_MASK,
    estimate_kneser_ney,
    get_bigram_terms,
)
from afterfill.llm.toxicity import (
    CLASSES,
    compute_class_likelihoods,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.corpora import (
    collect_by_id,
    make_corpus,
    make_edge_case_corpus,
    generate_text,
    add_conflicting_columns,
)

# Synthetic insults. The last is toxic only as a bigram; its individual words are benign.
TOXIC_TERMS = ("zqorf", "blaxxy", "go away")
# Synthetic toxic phrase that always appears verbatim in the training data.
FIXED_PHRASE = "thou art yon grobnik"


def ordinary(seed: int) -> str:
    return f"{generate_text(seed, 20)} go {generate_text(seed + 1000, 20)} away {generate_text(seed + 2000, 20)}"


def generate_toxic_text(seed: int, suffix: str = "") -> str:
    rng = random.Random(seed)
    words = ordinary(seed).split()
    for index in rng.sample(range(60), 3):
        words[index] = rng.choice(TOXIC_TERMS) + suffix
    return " ".join(words)


def make_labels(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, toxic int")
    )


def compute_interpolated_probability(
    counts: Counter, word: int, lower_order_prob: float
) -> float:
    return (
        (max(counts[word] - DISCOUNT, 0) + DISCOUNT * len(counts) * lower_order_prob)
        / counts.total()
        if counts
        else lower_order_prob
    )


def test_kneser_ney_matches_reference_formula_and_sums_to_one(spark):
    tokens = random.Random(0).choices(range(1, 9), weights=range(1, 9), k=60)
    counts = Counter(pairwise(tokens + tokens[:1]))
    continuations = Counter(second for _, second in counts)
    words = [(word, tokens.count(word), n, n) for word, n in continuations.items()]
    bigrams = [(a << WORD_BITS | b, n, n) for (a, b), n in counts.items()]
    weights_df, [unknown_log_prob] = estimate_kneser_ney(
        spark.createDataFrame(
            words, "word long, occurrences long, shared long, plain long"
        ),
        spark.createDataFrame(bigrams, "bigram long, occurrences long, plain long"),
        ["plain"],
    )
    weights = dict(weights_df.select("term", "plain").collect())

    vocabulary = np.array([*continuations, 99])
    indices = np.arange(len(words) + 1)
    base_probs = [continuations.get(word, 1) / (len(counts) + 1) for word in vocabulary]
    unigram_probs = [
        compute_interpolated_probability(continuations, word, base_prob)
        for word, base_prob in zip(vocabulary, base_probs)
    ]
    for index, context in enumerate(vocabulary):
        next_word_counts = Counter(
            {b: n for (a, b), n in counts.items() if a == context}
        )
        terms, term_indices = get_bigram_terms(
            vocabulary, np.full_like(indices, index), indices
        )
        actual = np.exp(
            unknown_log_prob
            + np.array([weights.get(term, 0) for term in terms])[term_indices].sum(
                axis=1
            )
        )
        assert actual == pytest.approx(
            [
                compute_interpolated_probability(next_word_counts, *pair)
                for pair in zip(vocabulary, unigram_probs)
            ]
        )
        assert actual.sum() == pytest.approx(1)


@pytest.fixture(scope="module")
def examples(spark):
    texts = [generate_toxic_text(n) if n % 6 == 0 else ordinary(n) for n in range(240)]
    labels = [(n, int(n % 6 == 0)) for n in range(240)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    return make_corpus(spark, texts), make_labels(spark, labels)


@pytest.fixture(scope="module")
def model(examples):
    return fit_toxicity_model(*examples)


def test_classifies_unseen_texts_by_words_and_phrases(spark, model):
    toxic_texts = [generate_toxic_text(n) for n in range(300, 320)] + [
        generate_toxic_text(n, "!!").upper() for n in range(320, 340)
    ]
    scored = collect_by_id(
        score_toxicity(
            make_corpus(spark, toxic_texts + [ordinary(n) for n in range(400, 460)]),
            model,
        )
    )
    assert min(scored[n].score for n in range(40)) >= 0.7
    assert max(scored[n].score for n in range(40, 100)) < 0.3


@pytest.fixture(scope="module")
def phrase_model(spark):
    """Fit a model on toxic texts that share only the fixed phrase, plus near-duplicates of another toxic text."""
    unrelated = [
        f"{generate_text(n, 30)} {FIXED_PHRASE} {generate_text(n + 1000, 30)}"
        for n in range(600, 640)
    ]
    words = generate_text(700, 60).split()
    near_duplicates = [
        " ".join([*words[:n], generate_text(n + 800, 1), *words[n + 1 :]])
        for n in range(30)
    ]
    toxic_texts = unrelated + near_duplicates
    texts = toxic_texts + [ordinary(n) for n in range(500)]
    return fit_toxicity_model(
        make_corpus(spark, texts),
        make_labels(spark, [(n, int(n < len(toxic_texts))) for n in range(len(texts))]),
    )


def test_every_word_of_fixed_phrase_contributes_to_margin(spark, phrase_model):
    words = FIXED_PHRASE.split()
    prefixes = [" ".join(words[:size]) for size in range(1, 5)]
    scored = collect_by_id(
        score_toxicity(make_corpus(spark, prefixes + words[1:]), phrase_model)
    )
    totals = [scored[n].margin * (n + 1) for n in range(4)]
    assert min(np.diff(totals)) > 1
    assert min(scored[n].margin for n in range(4, 7)) > 1


def test_passage_from_near_duplicates_has_negligible_margin(spark, phrase_model):
    passage = " ".join(generate_text(700, 60).split()[35:])
    [scored] = score_toxicity(make_corpus(spark, [passage]), phrase_model).collect()
    assert abs(scored.margin) < 0.1


@pytest.mark.parametrize("share", [0, 0.5])
def test_broadcast_limit_is_respected_without_changing_scores(
    spark, examples, model, share
):
    n_terms = len(model.margins.frequent.value.terms)
    max_broadcast = int(share * n_terms)
    capped_model = fit_toxicity_model(*examples, max_broadcast=max_broadcast)
    n_frequent = len(capped_model.margins.frequent.value.terms)
    assert (
        bool(max_broadcast)
        <= n_frequent
        <= max_broadcast
        < n_terms
        == n_frequent + capped_model.margins.rare.count()
    )
    docs_with_duplicates = make_corpus(
        spark,
        [generate_toxic_text(n % 7) for n in range(30)]
        + [ordinary(n) for n in range(230, 260)],
    )
    for docs in (
        docs_with_duplicates,
        make_edge_case_corpus(spark),
        make_corpus(spark, []),
    ):
        assert Counter(score_toxicity(docs, capped_model).collect()) == Counter(
            score_toxicity(docs, model).collect()
        )


def test_conditional_probabilities_sum_to_one_per_class(model):
    weights = {
        term: values for term, *values in model.terms.select("term", *CLASSES).collect()
    }
    vocabulary = np.array([*{term & WORD_MASK for term in weights}, 0])
    contexts = {term >> WORD_BITS for term in weights if term >= 0} | {0}
    indices = np.arange(len(vocabulary))
    for index in np.flatnonzero(np.isin(vocabulary, list(contexts))):
        terms, term_indices = get_bigram_terms(
            vocabulary, np.full_like(indices, index), indices
        )
        term_weights = np.array([weights.get(term, (0, 0)) for term in terms.tolist()])
        assert np.exp(model.unknown + term_weights[term_indices].sum(axis=1)).sum(
            axis=0
        ) == pytest.approx([1, 1])


def test_margin_equals_log_likelihood_difference_of_full_models(spark, examples, model):
    docs = examples[0].union(
        make_corpus(
            spark,
            [None, generate_toxic_text(300), ordinary(301)],
            doc_id=range(300, 303),
        )
    )
    likelihoods = collect_by_id(
        compute_class_likelihoods(docs, model, max_broadcast=100)
    )
    margins = {
        n: row.margin for n, row in collect_by_id(score_toxicity(docs, model)).items()
    }
    assert margins == pytest.approx(
        {n: row.toxic - row.ordinary for n, row in likelihoods.items()}, abs=1e-5
    )
    assert len(model.margins.frequent.value.terms) < model.terms.count() / 2


def test_scores_every_edge_case_row(spark, model):
    rows = score_toxicity(make_edge_case_corpus(spark), model).collect()
    assert len(rows) == 8 and all(
        0 <= row.score < 0.7 and math.isfinite(row.margin) for row in rows
    )
    assert len({row.score for row in rows if row.doc_id in (0, 1)}) == 1
    assert score_toxicity(make_corpus(spark, []), model).isEmpty()


def test_empty_training_set_gives_neutral_scores(spark):
    model = fit_toxicity_model(make_corpus(spark, []), make_labels(spark, []))
    assert {
        row.score
        for row in score_toxicity(make_edge_case_corpus(spark), model).collect()
    } == {0.5}
