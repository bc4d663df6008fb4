"""Nearest-centroid language identification, with several centroids per language.

Each text is represented as an L2-normalised TF-IDF vector over hashed byte n-grams of its lower-cased letters. Each
language's examples are clustered with spherical k-means, so that different registers and scripts get separate
centroids. A text is assigned the language of the centroid with the highest cosine similarity, and is rejected if that
similarity is below a threshold learned from the language's training examples.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from afterfill.llm.batches import (
    eight_byte_windows,
    lower_and_pad,
    slice_batches,
    flatten_text_bytes,
)
from afterfill.llm.corpus import documents, broadcast_if_small, share
from afterfill.operators.relational.frames import with_columns, project, aggregate_by
from afterfill.workspace import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

# Maps each n-gram length in bytes to the odd multiplier used to hash it.
_NGRAM_HASHES = {2: 0x9E3779B1, 3: 0x85EBCA77, 4: 0xC2B2AE3D}
_LETTER_BYTES = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else 0 for byte in range(256)], np.uint8
)
_CHUNK_BYTES = 1 << 20
_HAS_LETTER = r"text RLIKE r'\p{L}'"


@dataclass(frozen=True)
class LanguageModel:
    """Per-feature IDF weights, and the centroids with their languages and minimum accepted cosine similarities."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    min_cosines: np.ndarray


def fit_language_model(
    docs: DataFrame,
    feature_bits: int = 13,
    n_centroids: int = 4,
    max_examples: int = 1000,
    outlier_fraction: float = 0.01,
) -> LanguageModel:
    """Fit a model on the text and lang columns of ``docs``, skipping rows with a null lang or no letters.

    Document frequencies are computed over all remaining rows. Each language's centroids are fitted on at most
    ``max_examples`` distinct texts, sampled by hash, and its rejection threshold is the ``outlier_fraction`` quantile
    of their cosine similarities. Model size depends on the number of languages, not the number of documents.
    """
    labelled = documents(docs).filter(f"lang IS NOT NULL AND {_HAS_LETTER}")
    labelled = project(labelled, "lang", "text", luck="xxhash64(text)")
    idf = _compute_idf(labelled.select("text"), 1 << feature_bits)

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, counts in _count_ngrams(batches, len(idf)):
            vectors = [vector.tobytes() for vector in _tf_idf(counts, idf)]
            yield batch.drop_columns("text").append_column(
                "vector", pa.array(vectors, pa.binary())
            )

    def fit_centroids(examples: pa.Table) -> pa.Table:
        vectors = _bytes_to_matrix(
            examples.sort_by("luck")["vector"].to_pylist(), len(idf)
        )
        centroids = _spherical_k_means(vectors, n_centroids)
        min_cosine = float(
            np.quantile((vectors @ centroids.T).max(axis=1), outlier_fraction)
        )
        lang = examples["lang"][0].as_py()
        return pa.Table.from_pylist(
            [
                {"lang": lang, "vector": centroid.tobytes(), "least": min_cosine}
                for centroid in centroids
            ]
        )

    vectors = _sample_examples(labelled, max_examples).mapInArrow(
        vectorise, "lang string, luck long, vector binary"
    )
    rows = sorted(
        vectors.groupBy("lang")
        .applyInArrow(fit_centroids, "lang string, vector binary, least double")
        .collect()
    )
    centroids = _bytes_to_matrix([row.vector for row in rows], len(idf))
    return LanguageModel(
        idf,
        centroids,
        [row.lang for row in rows],
        np.array([row.least for row in rows]),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return doc_id, the predicted language ``lang_pred``, its cosine ``score`` and ``rejected`` for each row.

    Predictions depend only on the text. A null text, a text with no letters, or a model with no languages yields a
    rejected ``und`` prediction with score 0. Ties are broken by language name. Duplicate rows and null ids are
    preserved.
    """
    broadcast_model = share(docs.sparkSession, model)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = broadcast_model.value
        labels = pa.array([*local_model.languages, UNDETERMINED])
        min_cosines = np.append(local_model.min_cosines, np.inf)
        centroids = np.vstack([local_model.centroids, np.zeros_like(local_model.idf)])
        for batch, counts in _count_ngrams(batches, len(local_model.idf)):
            vectors = _tf_idf(counts, local_model.idf)
            nearest = np.where(
                batch["text"].is_valid(),
                (vectors @ centroids.T).argmax(axis=1),
                len(local_model.languages),
            )
            # Recompute the sum in double precision so that scores do not depend on the batch shape.
            scores = (vectors * centroids[nearest]).sum(axis=1, dtype=float).clip(0, 1)
            predictions = {"lang_pred": labels.take(nearest), "score": scores}
            rejected = scores + 1e-5 < min_cosines[nearest]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **predictions, "rejected": rejected}
            )

    texts = project(documents(docs), "doc_id", text=f"IF({_HAS_LETTER}, text, NULL)")
    return texts.mapInArrow(
        classify, "doc_id long, lang_pred string, score double, rejected boolean"
    )


def _compute_idf(texts: DataFrame, n_features: int) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(n_features, np.int64)
        for _, counts in _count_ngrams(batches, n_features):
            doc_freqs += (counts > 0).sum(axis=0)
        yield pa.record_batch({"feature": np.arange(n_features), "holders": doc_freqs})

    totals = aggregate_by(
        texts.mapInArrow(count_doc_freqs, "feature long, holders long"),
        ["feature"],
        holders="sum(holders)",
    )
    doc_freqs = np.zeros(n_features)
    for feature, doc_freq in totals.collect():
        doc_freqs[feature] = doc_freq
    # Feature 0 is the all-blank n-gram. Every padded text contains it, so it gives the document count but no signal.
    idf = 1 + np.log((1 + doc_freqs[0]) / (1 + doc_freqs))
    idf[0] = 0
    return idf.astype(np.float32)


def _sample_examples(labelled: DataFrame, max_examples: int) -> DataFrame:
    """Sample each language's lowest-hash distinct texts. Only about twice ``max_examples`` hashes each are ranked."""
    hashes = materialize(labelled.drop("text"))
    lang_counts = broadcast_if_small(
        aggregate_by(hashes, ["lang"], n_texts="approx_count_distinct(luck)")
    )
    if lang_counts.count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
    candidates = hashes.join(lang_counts, "lang").filter(
        f"(luck / {2.0**64}D + 0.5) * n_texts <= {2 * max_examples + 20}"
    )
    ranked = with_columns(
        candidates.distinct(),
        place="row_number() OVER (PARTITION BY lang ORDER BY luck)",
    )
    cutoffs = aggregate_by(
        ranked.filter(f"place <= {max_examples}"), ["lang"], last_luck="max(luck)"
    )
    sampled = labelled.join(broadcast(cutoffs), "lang").filter("luck <= last_luck")
    return sampled.select("lang", "luck", "text").distinct()


def _count_ngrams(
    batches: Iterable[pa.RecordBatch], n_features: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batch slices with one row of hashed n-gram counts per text. Padding stops n-grams from spanning texts."""
    for batch in slice_batches(batches, row_bytes=n_features // 4):
        text_bytes, offsets = flatten_text_bytes(
            lower_and_pad(batch["text"], "   ", "   ")
        )
        chunk_counts = (
            _count_chunk_ngrams(
                text_bytes[start : start + _CHUNK_BYTES + 3],
                (offsets - start).clip(0, _CHUNK_BYTES),
                n_features,
            )
            for start in range(0, len(text_bytes), _CHUNK_BYTES)
        )
        yield batch, reduce(np.add, chunk_counts)


def _count_chunk_ngrams(
    text_bytes: np.ndarray, offsets: np.ndarray, n_features: int
) -> np.ndarray:
    n_texts = len(offsets) - 1
    shift = np.uint32(33 - n_features.bit_length())
    windows = eight_byte_windows(_LETTER_BYTES.take(text_bytes))[: offsets[-1]].astype(
        np.uint32
    )
    row_offsets = np.repeat(
        np.arange(n_texts, dtype=np.uint32) * np.uint32(n_features), np.diff(offsets)
    )
    flat_indices = [
        row_offsets
        + ((windows & np.uint32(256**size - 1)) * np.uint32(multiplier) >> shift)
        for size, multiplier in _NGRAM_HASHES.items()
    ]
    return np.bincount(
        np.concatenate(flat_indices), minlength=n_texts * n_features
    ).reshape(n_texts, n_features)


def _tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return L2-normalised TF-IDF vectors. Square-root scaling keeps a single frequent word from dominating."""
    return _l2_normalise(np.sqrt(counts.astype(np.float32)) * idf)


def _spherical_k_means(
    vectors: np.ndarray, n_centroids: int, n_iterations: int = 15
) -> np.ndarray:
    centroids = vectors[:n_centroids]
    for _ in range(n_iterations):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        centroids = _l2_normalise(
            (np.unique(nearest)[:, None] == nearest).astype(np.float32) @ vectors
        )
    return centroids


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return (
        vectors
        / np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-9)[:, None]
    )


def _bytes_to_matrix(rows: list[bytes], width: int) -> np.ndarray:
    return np.frombuffer(b"".join(rows), np.float32).reshape(-1, width)
