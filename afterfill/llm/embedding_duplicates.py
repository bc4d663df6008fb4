"""Link near-duplicate embeddings using an inverted multi-index, verifying each link by exact cosine similarity.

Identical vectors are counted and deduplicated first. Each distinct vector is indexed in its nearest (home) cell and, as
a query, probes as many cells as the target recall requires. A cell's indexed and query vectors are split into blocks,
so a skewed cell is spread over many tasks. Each task multiplies two blocks and returns a link count and one partner per
vector instead of all matching pairs.

A very large cluster of near duplicates would still take quadratic time, so each dense cluster gets a dedicated cell
outside the grid. Its members are known to match each other and are compared only with nearby non-members.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from afterfill.llm.batches import sizes_to_offsets
from afterfill.llm.classes import find_component_roots, with_cluster_ids
from afterfill.llm.corpus import broadcast_if_small, share, select_and_cast
from afterfill.llm.multi_index import (
    Crowds,
    MultiIndex,
    to_scaled_matrix,
    normalise_rows,
)
from afterfill.operators.relational.frames import with_columns, project, aggregate_by
from afterfill.workspace import materialize

# Maximum codewords for each of the two subspaces, which caps the grid at about a million cells.
MAX_CODEWORDS = 1024

_IS_VALID_EMBEDDING = (
    "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x <> 0)"
)
_FINGERPRINT = "concat_ws(':', hex(xxhash64(embedding)), hex(xxhash64(size(embedding), embedding)))"
_CHUNK_ROWS = 512
_MIN_DENSE_CLUSTER_SAMPLES = 8


@dataclass(frozen=True)
class SearchConfig:
    """Settings for linking vectors with cosine similarity >= ``threshold``, aiming for ``target_recall`` at that value.

    The codebooks are fitted on a hash-based sample of at most ``sample_size`` distinct vectors and sized for about
    ``cell_size`` vectors per cell; a larger group of near duplicates is treated as a dense cluster. Each task compares
    about ``block_size`` indexed vectors with four times as many query vectors.
    """

    threshold: float = 0.9
    target_recall: float = 0.95
    sample_size: int = 20_000
    cell_size: int = 256
    block_size: int = 1024


def link_embeddings(
    vectors: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return vec_id, ``n_links``, ``component_id`` and ``kept`` for each row of ``vectors`` (vec_id, embedding).

    ``n_links`` is the number of other rows linked directly, ``component_id`` is the minimum id in the connected
    component, and ``kept`` flags the rows with that id. Vectors that are null, empty or all zero, or contain a null or
    non-finite value, are never linked, nor are vectors of different dimensions. Duplicate rows link to each other.
    If all ids in a component are null, its ``component_id`` is null.
    """
    fingerprinted = _with_fingerprint(vectors)
    distinct_vectors = materialize(
        aggregate_by(
            fingerprinted.filter(_IS_VALID_EMBEDDING),
            ["fingerprint", "embedding"],
            copies="count(*)",
        )
    )

    indexed = materialize(_assign_cells(distinct_vectors, config))
    queries = with_columns(indexed, cell="explode(cells)").filter(
        "cell >= 0 OR cell <> home"
    )
    block_pairs = _build_block_pairs(
        with_columns(indexed, cell="home"), queries, config.block_size
    )
    matches = materialize(
        _verify_candidates(block_pairs, config.threshold).unionByName(
            _dense_cluster_links(indexed)
        )
    )
    roots = find_component_roots(
        matches.filter("fingerprint <> partner").select("fingerprint", "partner")
    )
    degrees = broadcast_if_small(
        aggregate_by(matches, ["fingerprint"], n_links="sum(n_linked) - 1").filter(
            "n_links > 0"
        )
    )
    return project(
        with_cluster_ids(fingerprinted.drop("embedding"), roots, "vec_id").join(
            degrees, "fingerprint", "left"
        ),
        "vec_id",
        n_links="coalesce(n_links, 0)",
        component_id="class_id",
        kept="vec_id <=> class_id",
    )


def measure_recall(
    vectors: DataFrame,
    linked: DataFrame,
    config: SearchConfig = SearchConfig(),
    every: int = 50,
) -> float:
    """Return the fraction of true links found in ``linked``, the output of ``link_embeddings``, or 1 if there are none.

    Ground truth comes from a blocked brute-force comparison of all rows with those whose id is divisible by ``every``.
    """
    valid_vectors = _with_fingerprint(vectors).filter(_IS_VALID_EMBEDDING)
    is_query = f"vec_id % {every} = 0"
    single_cell_df = with_columns(
        valid_vectors, copies="1L", cells="array(0)", home="0", cell="0"
    )
    queries = single_cell_df.filter(is_query)
    ground_truth = _verify_candidates(
        _build_block_pairs(single_cell_df, queries, config.block_size), config.threshold
    )
    n_true_links = (
        ground_truth.selectExpr("coalesce(sum(n_linked), 0)").first()[0]
        - queries.count()
    )
    return (
        linked.filter(is_query).selectExpr("sum(n_links)").first()[0] / n_true_links
        if n_true_links
        else 1.0
    )


def _with_fingerprint(vectors: DataFrame) -> DataFrame:
    embedding_type = (
        "array<float>"
        if ("embedding", "array<float>") in vectors.dtypes
        else "array<double>"
    )
    typed_df = select_and_cast(
        vectors, {"vec_id": "bigint", "embedding": embedding_type}
    )
    return with_columns(
        typed_df, fingerprint=f"IF({_IS_VALID_EMBEDDING}, {_FINGERPRINT}, NULL)"
    )


def _fit_index(
    distinct_vectors: DataFrame, config: SearchConfig
) -> tuple[MultiIndex, int, Crowds]:
    """Return the fitted index, the number of cells to probe per vector, and the dense clusters excluded from it."""
    n_vectors = max(distinct_vectors.count(), 1)
    sampled_df = distinct_vectors.filter(
        f"pmod(xxhash64(fingerprint), {n_vectors}) < {config.sample_size}"
    )
    embeddings = (
        sampled_df.orderBy("fingerprint")
        .limit(config.sample_size)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    embeddings = embeddings if len(embeddings) else pa.array([[1.0]])
    most_common_dim = int(np.bincount(embeddings.value_lengths()).argmax())
    sample = normalise_rows(
        to_scaled_matrix(pc.list_slice(embeddings, 0, most_common_dim)),
        max(most_common_dim, 2),
    )

    min_members = max(
        config.cell_size * len(sample) / n_vectors, _MIN_DENSE_CLUSTER_SAMPLES
    )
    dense_clusters = Crowds.find(sample, config.threshold, min_members)
    sample = np.vstack(
        [sample[~dense_clusters.locate(sample)[0].any(axis=1)], dense_clusters.centres]
    )
    index = MultiIndex.fit(
        sample,
        min(max(math.isqrt(n_vectors // config.cell_size) + 1, 4), MAX_CODEWORDS),
    )
    return (
        index,
        index.cells_for_recall(sample, config.threshold, config.target_recall),
        dense_clusters,
    )


def _assign_cells(distinct_vectors: DataFrame, config: SearchConfig) -> DataFrame:
    """Add the ``cells`` each vector probes, with its ``home`` cell first. Dense clusters use cell ids -1, -2, etc."""
    broadcast_index = share(
        distinct_vectors.sparkSession, _fit_index(distinct_vectors, config)
    )

    def find_cells(embeddings: pa.Array) -> pa.Array:
        index, n_probes, dense_clusters = broadcast_index.value
        unit_vectors = normalise_rows(to_scaled_matrix(embeddings), index.width)
        is_member, is_close = dense_clusters.locate(
            unit_vectors
            * (embeddings.value_lengths().to_numpy() == index.width)[:, None]
        )
        grid_cells = index.nearest_cells(unit_vectors, n_probes)
        cluster_cells = np.broadcast_to(
            -1 - np.arange(len(dense_clusters.centres)), is_member.shape
        )
        cell_mask = np.hstack(
            [
                is_member,
                np.broadcast_to(~is_member.any(axis=1)[:, None], grid_cells.shape),
                is_close,
            ]
        )
        cells = np.hstack([cluster_cells, grid_cells, cluster_cells])[cell_mask]
        return pa.ListArray.from_arrays(
            sizes_to_offsets(cell_mask.sum(axis=1)), cells.astype(np.int32)
        )

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _CHUNK_ROWS):
                chunk = batch.slice(start, _CHUNK_ROWS)
                yield chunk.append_column("cells", find_cells(chunk["embedding"]))

    assigned = distinct_vectors.mapInArrow(
        assign_partition,
        ", ".join([*map(" ".join, distinct_vectors.dtypes), "cells array<int>"]),
    )
    return with_columns(assigned, home="cells[0]")


def _dense_cluster_links(indexed: DataFrame) -> DataFrame:
    """Return the links ``_verify_candidates`` would find within each dense cluster, without comparing its members."""
    members = indexed.filter("home < 0").select("home", "fingerprint", "copies")
    clusters = aggregate_by(
        members, ["home"], n_linked="sum(copies)", partner="min(fingerprint)"
    )
    return members.join(broadcast_if_small(clusters), "home").select(
        "fingerprint", "n_linked", "partner"
    )


def _build_block_pairs(
    indexed: DataFrame, queries: DataFrame, block_size: int
) -> DataFrame:
    """Pair every indexed block with every query block in the same cell. ``cells`` is null for query rows."""
    indexed_blocks = aggregate_by(
        indexed, ["cell"], n_resident_blocks=f"ceil(count(*) / {block_size})"
    )
    query_blocks = aggregate_by(
        queries, ["cell"], n_visitor_blocks=f"ceil(count(*) / {4 * block_size})"
    )
    block_counts = broadcast_if_small(indexed_blocks.join(query_blocks, "cell"))
    hash_block = "pmod(xxhash64(fingerprint), n_{}_blocks)".format
    all_blocks = "explode(sequence(0L, n_{}_blocks - 1))".format
    indexed = with_columns(
        indexed.join(block_counts, "cell"),
        resident_block=hash_block("resident"),
        visitor_block=all_blocks("visitor"),
    )
    queries = with_columns(
        queries.join(block_counts, "cell"),
        resident_block=all_blocks("resident"),
        visitor_block=hash_block("visitor"),
    )
    queries = queries.drop("cells")
    return indexed.unionByName(queries, allowMissingColumns=True).drop(
        "n_resident_blocks", "n_visitor_blocks"
    )


def _verify_candidates(block_pairs: DataFrame, threshold: float) -> DataFrame:
    """Return each matched vector's linked row count (including its own rows) and one ``partner``, per block pair."""

    def verify_block_pair(block_pair: pa.Table) -> pa.Table:
        is_indexed = block_pair["cells"].is_valid()
        indexed = block_pair.filter(is_indexed)
        queries = block_pair.filter(pc.invert(is_indexed))
        matches = _match_matrix(queries, indexed, threshold)
        query_has_match = matches.any(axis=1)
        queries = queries.filter(query_has_match)
        matches = matches[query_has_match]

        # Avoid double counting: a query counts all its matches, an indexed vector only those its own probes will miss.
        query_counts = np.zeros(len(queries), np.int64)
        indexed_counts = np.zeros(len(indexed), np.int64)
        labels = np.arange(len(indexed))
        copies = indexed["copies"].to_numpy()
        partners = np.zeros(len(queries), np.int64)
        probes = indexed["cells"].combine_chunks()
        probe_cells = probes.flatten().to_numpy()
        probe_rows = pc.list_parent_indices(probes).to_numpy()
        for row, (home_cell, n_copies) in enumerate(
            zip(queries["home"].to_pylist(), queries["copies"].to_pylist())
        ):
            neighbours = np.flatnonzero(matches[row])
            query_counts[row], partners[row] = copies[neighbours].sum(), neighbours[0]
            indexed_counts[
                neighbours[~np.isin(neighbours, probe_rows[probe_cells == home_cell])]
            ] += n_copies
            if (labels[neighbours] != labels[neighbours[0]]).any():
                labels[np.isin(labels, labels[neighbours])] = labels[neighbours[0]]
        indexed_has_match = matches.any(axis=0)
        return pa.table(
            {
                "fingerprint": pa.concat_tables(
                    [queries, indexed.filter(indexed_has_match)]
                )["fingerprint"],
                "n_linked": np.concatenate(
                    [query_counts, indexed_counts[indexed_has_match]]
                ),
                "partner": indexed["fingerprint"].take(
                    np.concatenate([partners, labels[indexed_has_match]])
                ),
            }
        )

    grouped = block_pairs.groupBy("cell", "resident_block", "visitor_block")
    return grouped.applyInArrow(
        verify_block_pair, "fingerprint string, n_linked long, partner string"
    )


def _match_matrix(queries: pa.Table, indexed: pa.Table, threshold: float) -> np.ndarray:
    """Return a boolean matrix of the (query, indexed) pairs that meet ``threshold``. A vector always matches itself."""
    embeddings = pa.concat_tables([queries, indexed])["embedding"].combine_chunks()
    vectors = to_scaled_matrix(embeddings)
    dims = embeddings.value_lengths().to_numpy()
    n_queries = len(queries)
    norms = np.linalg.norm(vectors, axis=1)
    matches = np.zeros((len(queries), len(indexed)), bool)
    for start in range(0, n_queries, _CHUNK_ROWS):
        rows = slice(start, min(start + _CHUNK_ROWS, n_queries))
        similarities = (
            vectors[rows]
            @ vectors[n_queries:].T
            / np.outer(norms[rows], norms[n_queries:])
        )
        matches[rows] = (similarities >= threshold) & (
            dims[rows, None] == dims[n_queries:]
        )
    self_indices = pc.index_in(
        queries["fingerprint"], indexed["fingerprint"].combine_chunks()
    )
    matches[
        np.flatnonzero(self_indices.is_valid()), self_indices.drop_null().to_numpy()
    ] = True
    return matches
