"""Exact substring deduplication using a distributed, longest common prefix (LCP) aware merge sort of suffixes.

1. Each task extracts the anchored suffixes of its texts (see ``anchors``), resolves local duplicates, and sorts
   the distinct suffixes into one front-coded run per bucket.
2. The runs are shuffled. Suffixes are partitioned by their leading bytes, so those sharing a long prefix are colocated.
3. An LCP loser tree merges each bucket's runs into its part of the suffix array, producing the LCP array as it goes.
4. Adjacent suffixes with a long common prefix are extended backwards to find the exact duplicate windows.
"""

import struct
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc
from xxhash import xxh3_64_intdigest

from afterfill.llm.anchors import MIN_WINDOW_BYTES, AnchorSelector
from afterfill.llm.batches import slice_batches, flatten_text_bytes
from afterfill.llm.corpus import documents, sql_let, broadcast_if_small
from afterfill.llm.shared_passages import find_shared_word_spans
from afterfill.llm.string_merge import (
    MAX_STRING_BYTES,
    Entry,
    common_prefix_length,
    decode_run,
    encode_run,
    merge_runs,
)
from afterfill.operators.relational.frames import with_columns, project, aggregate_by

# Sample one in N texts to detect hot cores, and cap how many are split. These settings only affect load balancing.
HOT_CORE_SAMPLE_INTERVAL = 16
MAX_HOT_CORES = 10_000

# Texts are keyed by id and content hash to distinguish rows with null or duplicate ids.
_TEXT_KEY = {"owner": "coalesce(doc_id, xxhash64(text))", "checksum": "hash(text)"}
# A suffix's payload is its text key and position in that text, followed by the preceding bytes.
_OCCURRENCE_FORMAT = "<qii"
_SPAN_DTYPE = np.dtype(
    [("owner", "<i8"), ("checksum", "<i4"), ("start", "<i4"), ("stop", "<i4")]
)
_SORTED_RUN_SCHEMA = pa.schema(
    {"bucket": pa.int32(), "run": pa.binary(), "settled": pa.binary()}
)

SuffixOccurrences = dict[tuple[bytes, bytes], list[tuple[int, int, int]]]


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 400,
    bucket_bytes: int = 8 << 20,
    max_crowd: int = 10_000,
    min_shared_words: int | None = None,
) -> DataFrame:
    """Return doc_id, ``n_bytes``, the ``removed`` spans (start, stop) and the ``kept`` bytes for each row of ``docs``.

    Texts are processed as UTF-8 bytes. A byte is removed if it lies in a substring of ``min_bytes`` bytes that also
    occurs at another position, in the same text or another. All occurrences are removed, and a span boundary may split
    a multibyte character. Spans are maximal and sorted. Nothing is removed from null texts or those shorter than
    ``min_bytes``. Duplicate rows count as copies of each other, and null ids are passed through.

    A duplicate passage with short words or different spacing may not reach ``min_bytes``. If ``min_shared_words`` is
    set, the ``shared`` column lists the maximal spans, as zero-based word offsets, covered by sequences of that many
    words that also occur in another row. These spans are informational and do not affect what is removed.

    Each run and each bucket corresponds to about ``bucket_bytes`` of text. Suffixes whose prefix is shared by more than
    ``max_crowd`` distinct suffixes are spread across buckets to reduce skew. Neither setting affects the result.
    """
    if not MIN_WINDOW_BYTES <= min_bytes <= MAX_STRING_BYTES:
        raise ValueError(
            f"min_bytes must be from {MIN_WINDOW_BYTES} to {MAX_STRING_BYTES}"
        )
    docs = project(documents(docs), "doc_id", "text", **_TEXT_KEY)
    extra_columns = {}
    texts = docs.drop("doc_id").filter(f"octet_length(text) >= {min_bytes}")
    if min_shared_words is not None:
        docs = _with_spans(
            docs,
            find_shared_word_spans(docs, list(_TEXT_KEY), min_shared_words),
            "shared",
        )
        extra_columns = {"shared": "coalesce(shared, array())"}
    n_buckets = (
        texts.selectExpr("sum(octet_length(text))").first()[0] or 0
    ) // bucket_bytes + 1
    selector = _fit_anchor_selector(texts, min_bytes, max_crowd)

    def emit_sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, bucket_bytes):
            yield pa.RecordBatch.from_pylist(
                _build_sorted_runs(
                    _find_suffix_occurrences(batch, selector), selector, n_buckets
                ),
                _SORTED_RUN_SCHEMA,
            )

    def merge_bucket(bucket_runs: pa.Table) -> pa.Table:
        suffix_array = merge_runs(
            [decode_run(run) for run in bucket_runs["run"].to_pylist()]
        )
        local_spans = np.frombuffer(
            b"".join(bucket_runs["settled"].to_pylist()), _SPAN_DTYPE
        )
        spans = np.concatenate(
            [local_spans, _find_duplicate_spans(suffix_array, selector)]
        )
        return pa.table({name: spans[name].copy() for name in _SPAN_DTYPE.names})

    # Sort the input so a retried task produces identical runs, since some of them may already have been merged.
    sorted_runs = texts.sortWithinPartitions(*_TEXT_KEY).mapInArrow(
        emit_sorted_runs, "bucket int, run binary, settled binary"
    )
    buckets = sorted_runs.repartitionById(n_buckets, "bucket").groupBy("bucket")
    spans = buckets.applyInArrow(
        merge_bucket, "owner long, checksum int, start int, stop int"
    )
    docs_with_spans = _with_spans(docs, spans, "removed")
    segment_start = "coalesce(get(removed, gap - 1).stop, 0)"
    segment = f"string(substring(content, {segment_start} + 1, coalesce(get(removed, gap).start, length(content)) - {segment_start}))"
    retained_segments = f"transform(sequence(0, size(removed)), gap -> {segment})"
    return project(
        with_columns(
            docs_with_spans,
            text="coalesce(text, '')",
            removed="coalesce(removed, array())",
        ),
        "doc_id",
        n_bytes="bigint(octet_length(text))",
        removed="removed",
        kept=sql_let(
            f"binary(array_join({retained_segments}, ''))", content="binary(text)"
        ),
        **extra_columns,
    )


def _fit_anchor_selector(
    texts: DataFrame, window_bytes: int, max_suffixes_per_core: int
) -> AnchorSelector:
    """Detect hot cores, those shared by too many distinct suffixes, and repeat on the cores they are split into."""
    sample = texts.filter(f"pmod(checksum, {HOT_CORE_SAMPLE_INTERVAL}) = 0")
    selector = AnchorSelector(window_bytes)
    for _ in selector.reaches[1:]:
        core_counts = aggregate_by(
            _extract_cores(sample, selector),
            ["core"],
            crowd=f"count(DISTINCT context) * {HOT_CORE_SAMPLE_INTERVAL}",
        )
        hot_cores = (
            core_counts.filter(f"crowd > {max_suffixes_per_core}")
            .orderBy(desc("crowd"))
            .take(MAX_HOT_CORES)
        )
        if not hot_cores:
            break
        selector = AnchorSelector(
            window_bytes, selector.crowded | {row.core for row in hot_cores}
        )
    return selector


def _extract_cores(texts: DataFrame, selector: AnchorSelector) -> DataFrame:
    def emit_core_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            hashes = [
                (core, xxh3_64_intdigest(left_context + suffix) >> 1)
                for context in _find_suffix_occurrences(batch, selector)
                for core, suffix, left_context, _ in selector.routes(*context, 0)
            ]
            yield pa.record_batch(
                list(np.array(hashes, np.int64).reshape(-1, 2).T), ["core", "context"]
            )

    return texts.mapInArrow(emit_core_hashes, "core long, context long")


def _find_suffix_occurrences(
    batch: pa.RecordBatch, selector: AnchorSelector
) -> SuffixOccurrences:
    """Map each distinct (suffix, preceding bytes) pair to its occurrences in the batch."""
    keys = list(zip(batch["owner"].to_pylist(), batch["checksum"].to_pylist()))
    occurrences = defaultdict(list)
    for row, position, suffix, left_context in selector.suffixes(
        *flatten_text_bytes(batch["text"])
    ):
        occurrences[suffix, left_context].append((*keys[row], position))
    return occurrences


def _build_sorted_runs(
    occurrences: SuffixOccurrences, selector: AnchorSelector, n_buckets: int
) -> list[dict]:
    """Build one sorted run per bucket. A repeated suffix is emitted once, and its spans are resolved locally."""
    runs, spans = defaultdict(list), []
    while occurrences:
        (suffix, left_context), locations = occurrences.popitem()
        if len(locations) > 1:
            spans += (
                (*key, position - len(left_context), position + len(suffix))
                for *key, position in locations
            )
        text_id, checksum, position = locations[0]
        for core, routed_suffix, routed_context, routed_position in selector.routes(
            suffix, left_context, position
        ):
            runs[core % n_buckets].append(
                (
                    routed_suffix,
                    struct.pack(_OCCURRENCE_FORMAT, text_id, checksum, routed_position)
                    + routed_context,
                )
            )
    span_chunks = np.array_split(np.array(spans, _SPAN_DTYPE), max(len(runs), 1))
    return [
        {"bucket": bucket, "run": encode_run(run), "settled": chunk.tobytes()}
        for (bucket, run), chunk in zip(runs.items(), span_chunks)
    ]


def _find_duplicate_spans(
    suffix_array: Iterable[Entry], selector: AnchorSelector
) -> np.ndarray:
    """Return, for each suffix, the span covered by the windows it shares with another suffix.

    Two suffixes share the window starting ``offset`` bytes earlier if that many preceding bytes match and their common
    prefix covers the rest of the window. Each condition splits a sorted order into equivalence classes, which avoids
    pairwise comparisons.
    """
    entries = list(_filter_by_neighbour_lcp(suffix_array, selector.core_bytes))
    forward_lcp = np.array([lcp for lcp, _, _ in entries], np.int64)
    reversed_contexts = [
        payload[struct.calcsize(_OCCURRENCE_FORMAT) :][::-1]
        for _, _, payload in entries
    ]
    order = sorted(range(len(entries)), key=reversed_contexts.__getitem__)
    backward_lcp = np.array(
        [
            common_prefix_length(
                reversed_contexts[current], reversed_contexts[previous]
            )
            for current, previous in zip(order, [0, *order])
        ]
    )
    ranks = np.argsort(order)

    min_offsets = np.full(len(entries), selector.length)
    max_offsets = np.full(len(entries), -1)
    for offset in range(selector.reaches[0]):
        class_ids = (
            np.cumsum(forward_lcp < selector.length - offset) << 32
            | np.cumsum(backward_lcp < offset)[ranks]
        )
        class_order = np.argsort(class_ids, kind="stable")
        adjacent_matches = np.flatnonzero(np.diff(class_ids[class_order]) == 0)
        duplicates = class_order[
            np.concatenate([adjacent_matches, adjacent_matches + 1])
        ]
        min_offsets[duplicates], max_offsets[duplicates] = (
            np.minimum(min_offsets[duplicates], offset),
            offset,
        )
    locations = (
        struct.unpack_from(_OCCURRENCE_FORMAT, payload) for _, _, payload in entries
    )
    spans = [
        (
            text_id,
            checksum,
            position - max_offset,
            position - min_offset + selector.length,
        )
        for (text_id, checksum, position), min_offset, max_offset in zip(
            locations, min_offsets.tolist(), max_offsets.tolist()
        )
        if max_offset >= 0
    ]
    return np.array(spans, _SPAN_DTYPE)


def _filter_by_neighbour_lcp(entries: Iterable[Entry], min_lcp: int) -> Iterator[Entry]:
    pending: list[Entry] = []
    for entry in entries:
        if entry[0] < min_lcp:
            pending = [entry]
        else:
            yield from (*pending, entry)
            pending = []


def _with_spans(docs: DataFrame, spans: DataFrame, output_col: str) -> DataFrame:
    return docs.join(
        broadcast_if_small(_merge_spans(spans, output_col), f"size({output_col})"),
        list(_TEXT_KEY),
        "left",
    )


def _merge_spans(spans: DataFrame, output_col: str) -> DataFrame:
    """Merge adjacent or overlapping spans and collect them into one sorted array per text."""
    window_prefix = f"PARTITION BY {', '.join(_TEXT_KEY)} ORDER BY start RANGE BETWEEN UNBOUNDED PRECEDING AND"
    island_starts = with_columns(
        spans,
        opens=f"IF(start <= max(stop) OVER ({window_prefix} 1 PRECEDING), NULL, start)",
    )
    islands = with_columns(
        island_starts, first=f"max(opens) OVER ({window_prefix} CURRENT ROW)"
    )
    merged = aggregate_by(islands, [*_TEXT_KEY, "first"], stop="max(stop)")
    return aggregate_by(
        merged,
        list(_TEXT_KEY),
        **{output_col: "sort_array(collect_list(struct(first AS start, stop)))"},
    )
