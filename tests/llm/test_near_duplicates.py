import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from afterfill.llm.corpus import DOCUMENT_COLUMNS
from afterfill.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from afterfill.llm.probminhash import Bags
from tests.llm.corpora import (
    collect_by_id,
    make_corpus,
    make_edge_case_corpus,
    generate_text,
)


def shingle_counts(text: str, size: int = 5) -> Counter:
    words = text.lower().split()
    return Counter(
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, 1))
    )


def probability_jaccard(x: Counter, y: Counter) -> float:
    weights = Counter((x[key], y[key]) for key in x.keys() | y.keys())
    return sum(
        n / sum(m * max(c / a, d / b) for (c, d), m in weights.items())
        for (a, b), n in weights.items()
        if a and b
    )


def brute_force_clusters(texts: list[str]) -> list[int]:
    bags, labels = list(map(shingle_counts, texts)), list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if (
            labels[i] != labels[j]
            and probability_jaccard(bags[i], bags[j]) >= 0.8 - 1e-9
        ):
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
    return labels


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = str(rng.random())
    return " ".join(words)


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from("abC"), max_size=25).map(" ".join),
        min_size=2,
        max_size=4,
    )
)
def test_similarity_matches_probability_jaccard_and_respects_upper_bound(texts):
    bags = Bags.of(pa.array(texts), 2)
    for i, j in combinations(range(len(texts)), 2):
        expected = probability_jaccard(
            shingle_counts(texts[i], 2), shingle_counts(texts[j], 2)
        )
        assert bags.similarity(i, j) == pytest.approx(expected)
        assert bags.similarity_ceilings(step=3)[i, j] >= expected - 1e-9


def test_sketches_estimate_weighted_similarity_regardless_of_batching():
    texts = [
        "a " * 30 + "b c d",
        "a b c d e",
        generate_text(0, 400),
        generate_text(0, 300),
        "a",
    ]
    bags = Bags.of(pa.array(texts), 1)
    sketches = bags.sketches(4096)
    for i, j in combinations(range(len(texts)), 2):
        assert np.mean(sketches[i] == sketches[j]) == pytest.approx(
            bags.similarity(i, j), abs=0.03
        )
    assert (Bags.of(pa.array(texts[1:2]), 1).sketches(4096) == sketches[1]).all()


@pytest.mark.parametrize("block_texts", [256, 4])
def test_clusters_match_brute_force(spark, block_texts):
    rng = random.Random(0)
    edit_chain = [generate_text(1, 150)]
    for _ in range(12):
        edit_chain.append(apply_random_edits(edit_chain[-1], 2, rng))
    variants = [
        apply_random_edits(generate_text(2, 150), rng.randint(1, 3), rng)
        for _ in range(50)
    ]
    borderline = [
        generate_text(3, 104),
        generate_text(3, 84),
        generate_text(4, 104),
        generate_text(4, 83),
    ]
    texts = (
        edit_chain
        + variants
        + borderline
        + [
            generate_text(5, 40),
            generate_text(5, 40).upper(),
            "a b",
            "a  b",
            "a c",
            *variants[:5],
        ]
    )
    rng.shuffle(texts)
    rows = collect_by_id(
        cluster_near_duplicates(
            make_corpus(spark, texts), SimilarityConfig(block_texts=block_texts)
        )
    )
    expected = brute_force_clusters(texts)
    assert [tuple(rows[n])[1:] for n in range(len(texts))] == [
        (label, expected.count(label), label == n) for n, label in enumerate(expected)
    ]


def test_finds_pairs_in_lsh_bucket_skewed_by_boilerplate(spark):
    texts = [
        f"{generate_text(0, 200)} {generate_text(n % 90 + 1, 60 - n // 90)}"
        for n in range(120)
    ]
    coarse_lsh_config = SimilarityConfig(n_bands=6, band_rows=1, block_texts=4)
    rows = collect_by_id(
        cluster_near_duplicates(make_corpus(spark, texts), coarse_lsh_config)
    )
    assert [rows[n].class_id for n in range(120)] == [n % 90 for n in range(120)]


def test_keeps_one_row_per_cluster_with_edge_case_rows(spark):
    extra_df = make_corpus(
        spark,
        [
            generate_text(3, 59_000),
            generate_text(5, 79),
            generate_text(7, 80),
            generate_text(7, 79),
        ],
        doc_id=[9, 10, None, None],
    )
    deduplicated_df = drop_near_duplicates(make_edge_case_corpus(spark).union(extra_df))
    assert dict(deduplicated_df.dtypes) == DOCUMENT_COLUMNS
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == {
        0: 1,
        3: 1,
        4: 1,
        6: 1,
        10: 1,
        None: 1,
    }


def test_empty_corpus_returns_empty_result(spark):
    assert drop_near_duplicates(make_corpus(spark, [])).isEmpty()
