import numpy as np
import pyarrow as pa
import pytest

from afterfill.llm.embedding_duplicates import (
    SearchConfig,
    link_embeddings,
    measure_recall,
)
from afterfill.llm.multi_index import MultiIndex, normalise_rows
from tests.llm.corpora import collect_by_id, add_conflicting_columns


def make_embeddings(spark, vectors, ids=None):
    ids = pa.array(range(len(vectors)) if ids is None else ids, pa.int64())
    table = pa.table(
        {"vec_id": ids, "embedding": pa.array(list(vectors), pa.list_(pa.float64()))}
    )
    return add_conflicting_columns(spark.createDataFrame(table))


def build_adjacency_matrix(vectors: np.ndarray) -> np.ndarray:
    return (normalise_rows(vectors) @ normalise_rows(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )


def label_connected_components(adjacency: np.ndarray) -> list[int]:
    labels = np.arange(len(adjacency))
    for _ in adjacency:
        labels = np.minimum(
            labels, np.where(adjacency, labels, len(adjacency)).min(axis=1)
        )
    return labels.tolist()


def test_nearest_cells_are_ordered_by_distance():
    vectors = normalise_rows(np.random.default_rng(0).normal(size=(200, 9)))
    index = MultiIndex.fit(vectors, 5)
    centroids = np.array(
        [[*front, *back] for front in index.front for back in index.back]
    )
    distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert (index.nearest_cells(vectors, 25) == distances.argsort(axis=1)).all()


def test_meets_target_recall_at_threshold_without_false_positives(spark):
    rng = np.random.default_rng(1)
    originals = normalise_rows(rng.normal(size=(1500, 48)))
    noise = rng.normal(size=(1500, 48))
    orthogonal = normalise_rows(
        noise - originals * (noise * originals).sum(axis=1, keepdims=True)
    )
    cosines = np.repeat([0.9001, 0.8999], [1000, 500])[:, None]
    vectors = np.vstack(
        [originals, cosines * originals + np.sqrt(1 - cosines**2) * orthogonal]
    )
    linked_df = link_embeddings(
        make_embeddings(spark, vectors), SearchConfig(cell_size=32, sample_size=1000)
    )
    rows = collect_by_id(linked_df)
    actual_links = np.array([rows[n].n_links for n in range(3000)])
    expected_links = build_adjacency_matrix(vectors).sum(axis=1)
    assert (
        actual_links <= expected_links
    ).all() and actual_links.sum() >= 0.95 * expected_links.sum() > 0
    assert (
        measure_recall(make_embeddings(spark, vectors), linked_df, every=2)
        == actual_links[::2].sum() / expected_links[::2].sum()
    )


@pytest.mark.parametrize("cell_size", [1000, 16], ids=["in blocks", "as crowds"])
def test_splits_oversized_cells_without_missing_or_duplicate_links(spark, cell_size):
    rng = np.random.default_rng(2)
    dense_cluster = 1 + np.linspace(0.05, 0.6, 150)[:, None] * rng.normal(
        size=(150, 16)
    )
    dense_cluster[::2, :4] += 1
    arc = np.pad(
        [[np.cos(angle), np.sin(angle)] for angle in np.arange(10) * 0.25],
        ((0, 0), (0, 14)),
    )
    vectors = rng.permutation(
        np.vstack(
            [
                dense_cluster,
                dense_cluster[:20],
                3 * dense_cluster[:5],
                arc,
                rng.normal(size=(100, 16)),
            ]
        )
    )
    config = SearchConfig(target_recall=1.0, cell_size=cell_size, block_size=8)
    rows = collect_by_id(link_embeddings(make_embeddings(spark, vectors), config))
    adjacency = build_adjacency_matrix(vectors)
    assert [rows[n].n_links for n in range(len(vectors))] == adjacency.sum(
        axis=1
    ).tolist()
    assert [
        rows[n].component_id for n in range(len(vectors))
    ] == label_connected_components(adjacency)
    assert all(row.kept == (row.vec_id == row.component_id) for row in rows.values())


def test_links_large_near_duplicate_cluster_without_pairwise_comparison(spark):
    embedding_expr = "transform(sequence(1, 8), i -> IF(id % 50 = 0, 0, 20) + pmod(hash(id, i), 2001) / 1000 - 1)"
    embeddings_df = spark.range(100_000).selectExpr(
        "id AS vec_id", f"{embedding_expr} AS embedding"
    )
    cluster_df = link_embeddings(embeddings_df).filter("vec_id % 50 > 0")
    min_links, n_components = cluster_df.selectExpr(
        "min(n_links)", "count(DISTINCT component_id)"
    ).first()
    assert 97_999 <= min_links < 98_020 and n_components == 1


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    valid_vectors = [
        [1.0, 1.0],
        [1e300, 1e300],
        [1e-300, 1e-300],
        [1.0, 1.0, 0.0],
        [-1.0, 5.0],
        [-1.0, 5.0],
        [2.0, 2.1],
    ]
    ids = [*range(12), 20, 21, 22, 23, 24, 24, None]
    rows = link_embeddings(
        make_embeddings(spark, invalid_vectors + valid_vectors, ids)
    ).collect()
    expected = (
        [(n, 0, n, True) for n in (*range(12), 23)]
        + [(20, 3, 20, True)]
        + [(24, 1, 24, True)] * 2
    )
    assert sorted(map(tuple, rows), key=str) == sorted(
        expected + [(n, 3, 20, False) for n in (21, 22, None)], key=str
    )


def test_empty_input_returns_empty_result(spark):
    assert link_embeddings(make_embeddings(spark, [])).isEmpty()
