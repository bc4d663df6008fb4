from collections import Counter

import pytest

from afterfill.llm.mixing import CorpusMix, MixConfig, permute_index
from tests.llm.corpora import make_corpus, make_edge_case_corpus


def make_numbered_text(doc_id: int, n_words: int) -> str:
    return " ".join(f"{doc_id}.{position}" for position in range(n_words))


def compute_expected_targets(
    sizes: dict, weights: dict, volume: float, max_epochs: int
) -> dict:
    capped = {}
    while len(capped) < len(sizes):
        remaining_budget = volume * sum(sizes.values()) - sum(capped.values())
        uncapped_weights = {
            source: weights[source] for source in sizes if source not in capped
        }
        shares = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in shares
            if shares[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped
    return capped


@pytest.fixture(scope="module")
def mix(spark):
    sources = ["b"] * 60 + ["a"] * 4 + ["Z"] * 25 + ["é"] * 12 + [None] * 30
    texts = [
        make_numbered_text(doc_id, 1 + doc_id * 7 % 45)
        for doc_id in range(len(sources))
    ]
    return CorpusMix(
        make_corpus(spark, texts, source=sources),
        MixConfig((3, 1, 2), 1.5, 2, block_words=16, shard_blocks=20),
    )


def test_sampled_word_counts_match_redistributed_source_targets(mix):
    sizes = Counter()
    sampled_words = Counter()
    targets = {}
    for row in mix.usage().collect():
        assert 0 <= row.taken <= 2 * row.size
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
        targets[row.source] = row.target
    assert targets == pytest.approx(
        compute_expected_targets(
            sizes, {"Z": 3, "a": 1, "b": 2, "é": 3, None: 1}, 1.5, 2
        )
    )
    assert targets["a"] == 2 * sizes["a"]
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )


def test_blocks_and_documents_contain_exactly_the_sampled_words(mix):
    blocks = mix.blocks().collect()
    block_word_counts = Counter(word for block in blocks for word in block.text.split())
    assert block_word_counts == Counter(
        word for row in mix.documents().collect() for word in row.text.split()
    )
    assert max(block_word_counts.values()) == 2
    words_per_document = Counter(
        int(word.split(".")[0]) for word in block_word_counts.elements()
    )
    assert words_per_document == {
        row.doc_id: row.taken for row in mix.usage().collect() if row.taken
    }

    assert all(len(block.text.split()) == block.n_words <= 16 for block in blocks)
    assert (
        max(Counter(block.source for block in blocks if block.n_words < 16).values())
        <= 2
    )
    assert sorted((block.shard, block.position) for block in blocks) == [
        divmod(n, 20) for n in range(len(blocks))
    ]
    assert len({block.source for block in blocks if block.shard == 0}) > 2


def test_permute_index_is_a_keyed_permutation(spark):
    indices_df = spark.range(1, 40).selectExpr(
        "id AS n", "explode(sequence(0, id - 1)) AS i"
    )
    rows = indices_df.selectExpr(
        "n", *(f"{permute_index('i', 'n', key)} AS by_{key}" for key in "12")
    ).collect()
    for size in range(1, 40):
        assert sorted(row.by_1 for row in rows if row.n == size) == list(range(size))
    assert sum(row.by_1 == row.by_2 for row in rows) < len(rows) / 5


def test_applies_named_weights_regardless_of_partitioning(spark):
    docs_df = make_corpus(
        spark,
        [make_numbered_text(n, 10) for n in range(60)],
        source=["a", "b", "unlisted"] * 20,
    )
    config = MixConfig({"a": 1, "b": 3}, volume=0.4, block_words=8)
    usage, repartitioned_usage = (
        sorted(CorpusMix(df, config).usage().collect())
        for df in (docs_df, docs_df.repartition(5))
    )
    assert usage == repartitioned_usage
    assert [
        sum(row.taken for row in usage if row.source == name)
        for name in ("a", "b", "unlisted")
    ] == [60, 180, 0]


def test_treats_edge_case_rows_as_separate_documents(spark):
    mix = CorpusMix(
        make_edge_case_corpus(spark), MixConfig([1], volume=5, max_epochs=2)
    )
    usage = mix.usage().collect()
    assert sorted(row.size for row in usage) == [0, 0, 0, 80, 80, 80, 80, 60_000]
    assert all(row.taken == 2 * row.size for row in usage)
    assert Counter(row.doc_id for row in mix.documents().collect()) == {
        3: 2,
        4: 4,
        None: 2,
        6: 2,
    }


def test_empty_corpus_returns_empty_mix(spark):
    mix = CorpusMix(make_corpus(spark, []), MixConfig([1]))
    assert mix.usage().isEmpty() and mix.documents().isEmpty()
