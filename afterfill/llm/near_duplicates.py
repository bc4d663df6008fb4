"""Cluster near-duplicate texts using ProbMinHash, LSH banding and exact verification.

1. Sketches are computed without a shuffle, and texts that share a sketch band fall into the same bucket.
2. Buckets with the same minimum member (the leader) are merged into one candidate group, so a set of duplicates is
   shuffled a few times rather than once per band.
3. Each group is split into blocks of bounded size, each of which includes the leader. A task verifies one block and
   returns only the links that merge two of its clusters.
4. A multi-block group may still contain several clusters. Its outliers (texts outside the largest cluster) are then
   verified against all of its texts, one block pair at a time. If there are many outliers, as when boilerplate fills
   a bucket, texts with too many unique shingles to match anything are pruned first.

Any two texts that share a bucket are therefore either connected or shown to be dissimilar. Candidate pairs are never
materialised, and a very large cluster of near duplicates takes time linear in its size.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from afterfill.llm.batches import offsets_to_segment_ids, slice_batches
from afterfill.llm.classes import (
    find_component_roots,
    with_cluster_ids,
    with_component_roots,
)
from afterfill.llm.corpus import (
    DOCUMENT_COLUMNS,
    documents,
    prefiltered_join,
    broadcast_if_small,
)
from afterfill.llm.probminhash import Bags
from afterfill.operators.relational.frames import with_columns, project, aggregate_by
from afterfill.operators.relational.lookups import top_row_per_group, anti_join
from afterfill.workspace import materialize

_FINGERPRINT = "left(sha2(coalesce(text, ''), 256), 32)"
_EPSILON = 1e-9
# Above this many outlier blocks in a group, counting shingles is cheaper than comparing the texts.
_OUTLIER_BLOCKS_THRESHOLD = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Configuration for near-duplicate detection.

    Two texts are linked if the probability Jaccard similarity of their shingle counts is at least ``threshold``. A
    pair with similarity s shares no bucket with probability (1 - s ** band_rows) ** n_bands: by default 5 in 100,000
    at 0.8, and 2 in 10 billion at 0.9. Blocks are limited to roughly ``block_bytes`` of text or ``block_texts`` texts.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 25
    band_rows: int = 5
    block_bytes: int = 4 << 20
    block_texts: int = 256


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return doc_id, ``class_id``, ``class_size`` and ``kept`` for each row of ``docs`` (doc_id, text).

    A cluster is a connected component of linked texts. Its ``class_id`` is its minimum doc_id, and rows with that id
    are marked ``kept``. Case and whitespace are ignored, null and blank texts are duplicates of each other, and a text
    shorter than one shingle only matches texts with the same words. Duplicate rows get identical results. A cluster
    whose ids are all null has a null id.
    """
    clusters = _assign_clusters(documents(docs), config)
    return project(
        clusters, "doc_id", "class_id", "class_size", kept="doc_id <=> class_id"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate the corpus to exactly one row per cluster, keeping the lowest id and breaking ties by content."""
    docs = with_columns(documents(docs), fingerprint=_FINGERPRINT)
    duplicates = _assign_clusters(docs, config).filter("class_size > 1")
    cluster_lookup = aggregate_by(
        duplicates, ["fingerprint"], root="min(root)", class_id="min(class_id)"
    )
    joined = docs.join(broadcast_if_small(cluster_lookup), "fingerprint", "left")
    representatives = top_row_per_group(
        joined.filter("root IS NOT NULL AND doc_id <=> class_id"),
        ["root"],
        "fingerprint, lang, source",
    )
    return (
        joined.filter("root IS NULL")
        .unionByName(representatives)
        .select(*DOCUMENT_COLUMNS)
    )


def _assign_clusters(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    # The short hash is only used to find candidates; links are decided by the texts and their full fingerprints.
    docs = with_columns(
        project(docs, "doc_id", "text", fingerprint=_FINGERPRINT),
        member="xxhash64(text)",
    )
    sketches = materialize(_compute_sketches(docs, config))
    members = materialize(_get_candidate_groups(sketches, config))
    groups = aggregate_by(
        members, ["leader"], n_blocks=f"ceil(sum(load) / {config.block_bytes})"
    )
    large_groups = broadcast_if_small(groups.filter("n_blocks > 1"))
    roots = find_component_roots(
        _verify_links(_assign_blocks(members, large_groups), docs, config)
    )
    unresolved = materialize(
        _filter_unresolved_groups(
            with_component_roots(members.join(large_groups, "leader"), roots), config
        )
    )
    outlier_heavy = unresolved.filter(f"n_stray_blocks > {_OUTLIER_BLOCKS_THRESHOLD}")
    if not outlier_heavy.isEmpty():
        isolated = _find_isolated_texts(_fetch_texts(outlier_heavy, docs), config)
        remaining = unresolved.filter(f"n_stray_blocks <= {_OUTLIER_BLOCKS_THRESHOLD}")
        remaining = remaining.unionByName(
            anti_join(outlier_heavy, isolated, ["member"])
        )
        unresolved = materialize(
            _filter_unresolved_groups(materialize(remaining), config)
        )
    if not unresolved.isEmpty():
        roots = find_component_roots(
            roots.union(
                _verify_links(_build_outlier_block_pairs(unresolved), docs, config)
            )
        )
    return with_cluster_ids(sketches.select("doc_id", "fingerprint"), roots, "doc_id")


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    def compute_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            band_keys = Bags.of(batch["text"], config.shingle_words).band_keys(
                config.n_bands, config.band_rows
            )
            buckets = pa.FixedSizeListArray.from_arrays(
                band_keys.ravel(), config.n_bands
            ).cast(pa.list_(pa.int64()))
            yield batch.drop_columns("text").append_column("buckets", buckets)

    texts = project(
        docs,
        "doc_id",
        "fingerprint",
        "member",
        "text",
        n_bytes="coalesce(octet_length(text), 0)",
    )
    return texts.mapInArrow(
        compute_buckets,
        "doc_id long, fingerprint string, member long, n_bytes int, buckets array<long>",
    )


def _get_candidate_groups(sketches: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each distinct text with the ``leader`` of every bucket it shares, and its ``load`` for block sizing."""
    load_sql = f"greatest(n_bytes, {config.block_bytes // config.block_texts})"
    entries = project(
        sketches, "fingerprint", "member", load=load_sql, bucket="explode(buckets)"
    )
    buckets = aggregate_by(
        entries, ["bucket"], leader="min(member)", last="max(member)"
    ).filter("leader <> last")
    return (
        entries.join(broadcast_if_small(buckets.drop("last")), "bucket")
        .drop("bucket")
        .distinct()
    )


def _assign_blocks(members: DataFrame, large_groups: DataFrame) -> DataFrame:
    with_block_counts = with_columns(
        members.join(large_groups, "leader", "left"), n_blocks="coalesce(n_blocks, 1)"
    )
    blocks_sql = "IF(member = leader, sequence(0L, n_blocks - 1), array(pmod(xxhash64(member, leader), n_blocks)))"
    return with_columns(
        with_block_counts,
        root="fingerprint",
        block=f"explode({blocks_sql})",
        other_block="0L",
    )


def _filter_unresolved_groups(
    members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the members of groups that have outliers, i.e. texts outside the group's largest cluster."""
    members = members.select("leader", "member", "fingerprint", "root", "load")
    groups = aggregate_by(
        aggregate_by(members, ["leader", "root"], load="sum(load)"),
        ["leader"],
        main_root="max(struct(load, root)).root",
        n_blocks=f"ceil(sum(load) / {config.block_bytes})",
        n_stray_blocks=f"ceil((sum(load) - max(load)) / {config.block_bytes})",
    )
    return members.join(
        broadcast_if_small(groups.filter("n_stray_blocks > 0")), "leader"
    )


def _build_outlier_block_pairs(members: DataFrame) -> DataFrame:
    """Pair each block of a group's outliers with each block of the full group."""
    hash_block = "pmod(xxhash64(member), {})".format
    all_blocks = "explode(sequence(0L, {} - 1))".format
    outliers = with_columns(
        members.filter("root <> main_root"),
        block=hash_block("n_stray_blocks"),
        other_block=all_blocks("n_blocks"),
    )
    return outliers.unionByName(
        with_columns(
            members,
            block=all_blocks("n_stray_blocks"),
            other_block=hash_block("n_blocks"),
        )
    )


def _fetch_texts(members: DataFrame, docs: DataFrame) -> DataFrame:
    member_docs = prefiltered_join(
        docs, members.select("member").distinct(), ["member"]
    )
    return member_docs.select("member", "fingerprint", "text").distinct()


def _find_isolated_texts(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the texts that cannot match any other because too much of their weight is in unique shingles."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            bags = Bags.of(batch["text"], config.shingle_words)
            members = batch["member"].take(offsets_to_segment_ids(bags.bounds))
            yield pa.record_batch(
                {
                    "member": members,
                    "shingle": bags.shingles.view(np.int64),
                    "share": bags.shares(),
                }
            )

    shingles = texts.mapInArrow(
        explode_shingles, "member long, shingle long, share double"
    )
    shingle_stats = aggregate_by(
        shingles,
        ["shingle"],
        member="min(member)",
        share="min(share)",
        n_texts="count(*)",
    )
    unique_weights = aggregate_by(
        shingle_stats.filter("n_texts = 1"), ["member"], share="sum(share)"
    )
    return unique_weights.filter(f"share > {1 - config.threshold + 2 * _EPSILON}")


def _verify_links(
    block_pairs: DataFrame, docs: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return a spanning forest of each block pair's verified links, skipping pairs that already share a ``root``."""
    min_similarity = config.threshold - _EPSILON

    def verify_block_pair(table: pa.Table) -> pa.Table:
        bags = Bags.of(table["text"].combine_chunks(), config.shingle_words)
        cluster_ids = (
            table["root"].combine_chunks().dictionary_encode().indices.to_numpy().copy()
        )
        is_candidate = np.triu(bags.similarity_ceilings() >= min_similarity, 1)
        links = []
        for i in range(len(bags)):
            for j in np.flatnonzero(
                is_candidate[i] & (cluster_ids != cluster_ids[i])
            ).tolist():
                if (
                    cluster_ids[j] != cluster_ids[i]
                    and bags.similarity(i, j) >= min_similarity
                ):
                    cluster_ids[cluster_ids == cluster_ids[j]] = cluster_ids[i]
                    links.append((i, j))
        endpoints = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table(
            [table["fingerprint"].take(indices) for indices in endpoints],
            ["fingerprint", "partner"],
        )

    texts = _fetch_texts(block_pairs, docs).drop("member")
    block_texts = block_pairs.select(
        "leader", "block", "other_block", "fingerprint", "root"
    ).join(texts, "fingerprint")
    return block_texts.groupBy("leader", "block", "other_block").applyInArrow(
        verify_block_pair, "fingerprint string, partner string"
    )
