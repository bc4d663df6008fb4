"""Find long word sequences that occur in more than one text, regardless of their length in bytes.

A window is a word n-gram of the minimum passage length. Its core is its minimizer, the shorter n-gram within it that
has the smallest hash, so identical windows have identical cores. Consecutive windows with the same core form a stretch.

1. Stretches are grouped by core. Most cores occur in only one text, so all of their windows can be pruned.
2. If a core occurs in several texts and its stretches are identical, all of their windows are shared.
3. Only the remaining stretches, at passage boundaries, are compared window by window. No shared window is missed.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from afterfill.llm.batches import (
    sizes_to_offsets,
    dictionary_encode_words,
    hash_words,
    offsets_to_segment_ids,
    concat_ranges,
    splitmix64,
    slice_batches,
)
from afterfill.llm.corpus import prefiltered_join, broadcast_if_small
from afterfill.operators.relational.frames import (
    with_columns,
    project,
    union_by_name,
    aggregate_by,
)
from afterfill.workspace import materialize

# The window-to-core length ratio, and the stretch count above which a core is a hot key. Neither affects the result.
CORES_PER_WINDOW = 4
MAX_CORE_STRETCHES = 1000

_IN_MULTIPLE_TEXTS = "min(holder) != max(holder)"


def find_shared_word_spans(
    texts: DataFrame, keys: Sequence[str], min_words: int
) -> DataFrame:
    """Return the shared spans of each text as its ``keys`` with zero-based ``start`` and ``stop`` word offsets.

    Spans may overlap. Together they cover every sequence of ``min_words`` words that also occurs in another row of
    ``texts``. Words are case-sensitive and delimited by any ASCII whitespace. Sequences are compared by 64-bit hash.
    """
    if min_words < CORES_PER_WINDOW:
        raise ValueError(
            f"a shared passage must have at least {CORES_PER_WINDOW} words"
        )
    stretches = _stretches(texts, keys, min_words)
    cores = aggregate_by(
        with_columns(stretches, wording="xxhash64(windows)"),
        ["core"],
        is_shared=_IN_MULTIPLE_TEXTS,
        alike="min(wording) = max(wording)",
        crowded=f"count(*) > {MAX_CORE_STRETCHES}",
    )
    cores = materialize(cores.filter("is_shared"))
    stretch_spans = project(
        stretches,
        *keys,
        "core",
        "start",
        stop=f"start + size(windows) + {min_words - 1}",
    )
    span_dfs = [
        prefiltered_join(stretch_spans, cores.filter("alike").select("core"), ["core"])
    ]
    candidates = materialize(
        prefiltered_join(
            stretches, cores.filter("NOT alike").select("core", "crowded"), ["core"]
        )
    )
    for windows in (
        _find_shared_by_core(candidates.filter("NOT crowded")),
        _find_shared_by_window(candidates.filter("crowded")),
    ):
        # Windows that start in the same block overlap, so they can be merged into a single span.
        blocks = with_columns(windows, block=f"place div {min_words}")
        span_dfs.append(
            aggregate_by(
                blocks,
                [*keys, "core", "block"],
                start="min(place)",
                stop=f"max(place) + {min_words}",
            )
        )
    return union_by_name(df.select(*keys, "start", "stop") for df in span_dfs)


def _find_shared_by_core(stretches: DataFrame) -> DataFrame:
    """Return windows that occur in multiple texts. Repartitions by core before exploding to keep the shuffle small."""
    over_clause = "OVER (PARTITION BY core, wording)"
    windows = _explode_windows(stretches.repartition("core"))
    return with_columns(
        windows, is_shared=f"min(holder) {over_clause} != max(holder) {over_clause}"
    ).filter("is_shared")


def _find_shared_by_window(stretches: DataFrame) -> DataFrame:
    """Return the shared windows of hot cores. Map-side aggregation avoids sending an entire core to one task."""
    windows = _explode_windows(stretches)
    shared_hashes = (
        aggregate_by(windows, ["wording"], is_shared=_IN_MULTIPLE_TEXTS)
        .filter("is_shared")
        .select("wording")
    )
    return windows.join(broadcast_if_small(shared_hashes), "wording", "left_semi")


def _explode_windows(stretches: DataFrame) -> DataFrame:
    windows = stretches.selectExpr(
        "* EXCEPT (windows)", "posexplode(windows) AS (step, wording)"
    )
    return with_columns(windows, place="start + step")


def _stretches(texts: DataFrame, keys: Sequence[str], min_words: int) -> DataFrame:
    """Return each stretch's text keys, core, start offset and window hashes. ``holder`` is unique per input row."""
    texts_with_id = project(
        texts, *keys, "text", holder="monotonically_increasing_id()"
    )
    schema = f"{texts_with_id.drop('text').schema.toDDL()}, core long, start int, windows array<long>"

    def split_into_stretches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            window_hashes, core_hashes, offsets = _hash_windows(
                batch["text"], min_words
            )
            row_ids = offsets_to_segment_ids(offsets)
            first_indices = np.flatnonzero(
                (np.diff(row_ids, prepend=-1) != 0)
                | (np.diff(core_hashes, prepend=0) != 0)
            )
            window_lists = pa.ListArray.from_arrays(
                np.append(first_indices, len(window_hashes)).astype(np.int32),
                window_hashes,
            )
            key_batch = batch.drop_columns("text").take(row_ids[first_indices])
            starts = first_indices - offsets[row_ids[first_indices]]
            columns = [
                *key_batch.columns,
                core_hashes[first_indices],
                starts.astype(np.int32),
                window_lists,
            ]
            yield pa.record_batch(
                columns, [*key_batch.column_names, "core", "start", "windows"]
            )

    return texts_with_id.mapInArrow(split_into_stretches, schema)


def _hash_windows(
    texts: pa.Array, min_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the window hashes, their core hashes, and the per-text offsets into both arrays."""
    vocabulary, codes, word_offsets = dictionary_encode_words(texts)
    core_words = min_words // CORES_PER_WINDOW
    ngram_hashes = _sliding_reduce(
        hash_words(vocabulary).take(codes), core_words, _combine_hashes
    )
    ngrams_per_window = min_words - core_words + 1
    window_counts = np.maximum(np.diff(word_offsets) - min_words + 1, 0)
    positions = concat_ranges(word_offsets[:-1], window_counts)
    window_hashes, core_hashes = (
        _sliding_reduce(ngram_hashes, ngrams_per_window, combine)[positions].view(
            np.int64
        )
        for combine in (_combine_hashes, np.minimum)
    )
    return window_hashes, core_hashes, sizes_to_offsets(window_counts)


def _sliding_reduce(
    values: np.ndarray,
    length: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``length`` values by repeatedly combining two subwindows, which may overlap."""
    width = 1
    while width < length:
        step = min(width, length - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _combine_hashes(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    return splitmix64(earlier * np.uint64(0x9E3779B97F4A7C15) + later)
