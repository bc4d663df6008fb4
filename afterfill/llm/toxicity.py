"""Score toxicity by comparing two class-conditional Kneser-Ney models of word bigrams.

A text's margin is its mean log-likelihood per word under the toxic model minus that under the ordinary model.

Toxic examples are scarce and consist mostly of ordinary language. Trained on their counts alone, the toxic model would
give every rare n-gram a low probability and be biased towards the language of its examples. An n-gram therefore gets
class-specific counts only if the examples show it to be distinctive of toxic texts. For all other n-grams, especially
rare ones, both models use the same pooled counts, which are also their final backoff. These shared terms cancel in the
margin, so scoring only needs the small subset of terms on which the models differ.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from afterfill.llm.batches import (
    dictionary_encode_words,
    hash_words,
    offsets_to_segment_ids,
    splitmix64,
    slice_batches,
)
from afterfill.llm.corpus import (
    documents,
    prefiltered_join,
    broadcast_if_small,
    select_and_cast,
)
from afterfill.llm.kneser_ney import (
    TERMS_PER_WORD,
    WORD_BITS,
    WORD_MASK,
    estimate_kneser_ney,
    get_bigram_terms,
)
from afterfill.llm.term_tables import TermTable
from afterfill.operators.relational.frames import with_columns, project, aggregate_by
from afterfill.workspace import new_scratch_folder

CLASSES = ("ordinary", "toxic")
MAX_BROADCAST_TERMS = 1_000_000
SLICE_BYTES = 1 << 20
# An n-gram is distinctive if a G-test at the 1% level shows it to be this many times as frequent in toxic texts.
DISTINCTIVE_RATIO = 3
G_TEST_CRITICAL_VALUE = 6.63
# It must also occur in about this many distinct contexts, which excludes passages shared by near-duplicates. Contexts
# are either different preceding words or, as for the later words of a fixed phrase, unrelated texts.
MIN_CONTEXTS = 5

# Contexts are hashed into a bitmap with four fields: one for the preceding word and three for MinHashes of the text.
_FIELD_BITS = 16
_MINHASH_SHIFTS = range(_FIELD_BITS, 64, _FIELD_BITS)

# Linear around 0 and logarithmic beyond 0.1 nats, so that outliers do not dominate the calibration.
_CALIBRATION_FEATURE = "asinh(10 * margin)"


@dataclass(frozen=True)
class ToxicityModel:
    """Both class models from ``estimate_kneser_ney``, their per-term difference, and the calibration parameters."""

    terms: DataFrame
    unknown: Sequence[float]
    margins: TermTable
    slope: float = 0.0
    intercept: float = 0.0


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_broadcast: int = MAX_BROADCAST_TERMS
) -> ToxicityModel:
    """Fit the model on the texts in ``docs`` that have a 0 or 1 label in ``labels`` (doc_id, toxic).

    Texts are deduplicated and each bigram counts once per text, so a single repetitive text cannot inflate the counts.
    The model is a table in the shared folder with every word and bigram seen at least twice, so it grows with the
    corpus. At most ``max_broadcast`` of its terms are collected and broadcast; this limit does not affect scores.
    Null labels and ids are ignored, duplicate rows with the same id each count, and conflicting labels resolve to
    toxic.
    """
    spark = docs.sparkSession
    examples = _get_labelled_examples(documents(docs), labels)
    counts = _count_ngrams(examples)
    folder = new_scratch_folder(spark, "counts")
    counts.write.parquet(folder)
    terms, unknown_weights = estimate_kneser_ney(
        *_compute_class_counts(spark.read.schema(counts.schema).parquet(folder)),
        CLASSES,
    )
    margin_terms = with_columns(terms, margin="toxic - ordinary").filter("margin <> 0")
    model = ToxicityModel(
        terms, unknown_weights, TermTable.of(margin_terms, ["margin"], max_broadcast)
    )

    margins = project(
        _compute_margins(examples, model),
        "toxic",
        evidence=f"round({_CALIBRATION_FEATURE}, 2)",
    )
    histogram = sorted(margins.groupBy("evidence", "toxic").count().collect())
    slope, intercept = _fit_platt_scaling(*np.array(histogram, float).reshape(-1, 3).T)
    return replace(model, slope=slope, intercept=intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return doc_id, ``margin`` and a toxicity ``score`` from 0 to 1 for each row of ``docs``.

    The score depends only on the text; words are its lower-cased runs of letters and digits. A null text or one with
    no words counts as one empty word. A model fitted on no examples scores 0.5. Duplicate rows and null ids are kept.
    """
    margins = _compute_margins(documents(docs).select("doc_id", "text"), model)
    return with_columns(
        margins,
        score=f"1 / (1 + exp(-({model.slope!r}D * {_CALIBRATION_FEATURE} + {model.intercept!r}D)))",
    )


def compute_class_likelihoods(
    docs: DataFrame, model: ToxicityModel, max_broadcast: int = MAX_BROADCAST_TERMS
) -> DataFrame:
    """Return each row's doc_id and mean log-likelihood per word under the ``ordinary`` and ``toxic`` models.

    Edge cases are handled as in ``score_toxicity``. This costs more, as it needs the terms that cancel in the margin.
    """
    table = TermTable.of(model.terms, CLASSES, max_broadcast)
    return _mean_weights_per_word(
        documents(docs).select("doc_id", "text"), table, model.unknown
    )


def _get_labelled_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the labelled texts, deduplicated by content hash to avoid shuffling the text itself."""
    valid_labels = select_and_cast(labels, {"doc_id": "bigint", "toxic": "int"}).filter(
        "toxic IN (0, 1)"
    )
    hashed = project(docs, "doc_id", "text", content="xxhash64(text)")
    deduplicated = aggregate_by(
        hashed.join(valid_labels, "doc_id"),
        ["content"],
        doc_id="min(doc_id)",
        toxic="max(toxic)",
    )
    return prefiltered_join(hashed, deduplicated, ["doc_id", "content"]).select(
        "toxic", "text"
    )


def _extract_bigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each batch slice with its vocabulary, the two vocabulary indices of every bigram, and per-text offsets."""
    for batch in slice_batches(batches, SLICE_BYTES):
        normalised = pc.replace_substring_regex(
            pc.utf8_lower(batch["text"]), r"[^\pL\pM\pN ]+", " "
        )
        words, second_indices, offsets = dictionary_encode_words(normalised)
        first_indices = np.roll(second_indices, 1)
        first_indices[offsets[:-1]] = len(words)
        start_of_text = 0
        yield batch, np.append(
            hash_words(words).view(np.int64) & WORD_MASK, start_of_text
        ), first_indices, second_indices, offsets


def _compute_minhash_bits(
    bigrams: np.ndarray, preceding_words: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return a bitmap per text with one bit set per MinHash of its trigrams. Near-duplicates usually share bits."""
    trigrams = splitmix64(bigrams.view(np.uint64)) ^ preceding_words.view(np.uint64)
    bitmaps = np.zeros(len(offsets) - 1, np.int64)
    for shift in _MINHASH_SHIFTS:
        trigrams = splitmix64(trigrams)
        bitmaps |= 1 << (
            shift
            + np.minimum.reduceat(trigrams, offsets[:-1]).view(np.int64) % _FIELD_BITS
        )
    return bitmaps


def _count_ngrams(examples: DataFrame) -> DataFrame:
    """Return per-class counts and continuation counts for each word and bigram seen at least twice.

    ``n_settings`` estimates the number of distinct preceding words in toxic texts, and ``n_unrelated`` the number of
    those texts that are not near-duplicates. Both saturate at 16, as they are only compared with a small threshold.
    """

    def emit_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (
            batch,
            vocabulary,
            first_indices,
            second_indices,
            offsets,
        ) in _extract_bigrams(batches):
            row_indices = offsets_to_segment_ids(offsets)
            _, unique_indices = np.unique(
                (row_indices * len(vocabulary) + first_indices) * len(vocabulary)
                + second_indices,
                return_index=True,
            )
            toxic = (
                batch["toxic"].to_numpy().astype(np.int64)[row_indices[unique_indices]]
            )
            preceding_words = vocabulary[
                first_indices[
                    np.maximum(np.arange(len(first_indices)) - 1, offsets[row_indices])
                ]
            ]
            bigrams = (
                vocabulary[first_indices] << WORD_BITS | vocabulary[second_indices]
            )
            context_bits = (
                1 << (preceding_words[unique_indices] % _FIELD_BITS)
                | _compute_minhash_bits(bigrams, preceding_words, offsets)[
                    row_indices[unique_indices]
                ]
            )
            yield pa.record_batch(
                {
                    "bigram": bigrams[unique_indices],
                    "toxic": toxic,
                    "setting": toxic * context_bits,
                }
            )

    bit_count_expr = (
        f"bit_count(shiftright(bit_or(settings), {{}}) & {2**_FIELD_BITS - 1})".format
    )
    occurrences = examples.mapInArrow(
        emit_bigrams, "bigram long, toxic long, setting long"
    )
    bigrams = aggregate_by(
        occurrences,
        ["bigram"],
        ordinary="sum(1 - toxic)",
        toxic="sum(toxic)",
        settings="bit_or(setting)",
    )
    # Each bigram contributes a row for its second word and, unless it was seen only once, a row for itself.
    exploded = with_columns(
        bigrams,
        is_word="explode(IF(ordinary + toxic > 1, array(true, false), array(true)))",
    )
    return aggregate_by(
        with_columns(exploded, key=f"IF(is_word, bigram & {WORD_MASK}, bigram)"),
        ["is_word", "key"],
        ordinary="sum(ordinary)",
        toxic="sum(toxic)",
        n_settings=bit_count_expr(0),
        n_unrelated=f"least({', '.join(map(bit_count_expr, _MINHASH_SHIFTS))})",
        ordinary_contexts="count_if(ordinary > 0)",
        toxic_contexts="count_if(toxic > 0)",
        contexts="count(*)",
    ).filter("ordinary + toxic > 1")


def _compute_class_counts(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return word and bigram counts for estimation, with class-specific counts rescaled to match the pooled ones."""
    counts = with_columns(counts, occurrences="ordinary + toxic")
    totals = (
        counts.filter("is_word")
        .selectExpr(*(f"coalesce(sum({name}), 0) + 1" for name in CLASSES))
        .first()
    )
    class_shares = [total / sum(totals) for total in totals]

    context_test = _is_class_distinctive(
        "ordinary_contexts", "toxic_contexts", class_shares
    )
    count_test = _is_class_distinctive(*CLASSES, class_shares)
    is_distinctive_word = (
        f"({context_test}) OR (n_unrelated >= {MIN_CONTEXTS} AND {count_test})"
    )
    words = with_columns(
        counts.filter("is_word"), word="key", typical=is_distinctive_word
    )
    distinctive_words = broadcast_if_small(
        project(words.filter("typical"), "word", ends_typically="typical")
    )
    bigrams = with_columns(
        counts.filter("NOT is_word"), word=f"key & {WORD_MASK}"
    ).join(distinctive_words, "word", "left")
    is_distinctive_bigram = (
        f"greatest(n_settings, n_unrelated) >= {MIN_CONTEXTS} AND {count_test}"
    )
    bigrams = with_columns(
        bigrams, typical=f"ends_typically IS TRUE OR ({is_distinctive_bigram})"
    )

    def build_count_exprs(suffix: str, pooled_col: str) -> dict[str, str]:
        return {
            name: f"IF(typical, {name}{suffix} / {share!r}D, {pooled_col})"
            for name, share in zip(CLASSES, class_shares)
        }

    return (
        project(
            words,
            "word",
            "occurrences",
            shared="contexts",
            **build_count_exprs("_contexts", "contexts"),
        ),
        project(
            bigrams, "occurrences", bigram="key", **build_count_exprs("", "occurrences")
        ),
    )


def _is_class_distinctive(
    ordinary_col: str, toxic_col: str, class_shares: Sequence[float]
) -> str:
    """Build a SQL predicate for the G-test of two count columns, given each class's share of all words."""
    odds = {
        ordinary_col: class_shares[0],
        toxic_col: class_shares[1] * DISTINCTIVE_RATIO,
    }
    expected = {
        column: f"(({ordinary_col} + {toxic_col}) * {weight / sum(odds.values())!r}D)"
        for column, weight in odds.items()
    }
    log_likelihood_ratio = " + ".join(
        f"{column} * ln(greatest({column}, 1) / {expected[column]})" for column in odds
    )
    return f"{toxic_col} > {expected[toxic_col]} AND 2 * ({log_likelihood_ratio}) > {G_TEST_CRITICAL_VALUE}D"


def _extract_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch, *bigrams, offsets in _extract_bigrams(batches):
        terms, term_indices = get_bigram_terms(*bigrams)
        yield batch, terms, term_indices.ravel(), offsets * TERMS_PER_WORD


def _compute_margins(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    ordinary, toxic = model.unknown
    return _mean_weights_per_word(texts, model.margins, [toxic - ordinary])


def _mean_weights_per_word(
    texts: DataFrame, table: TermTable, unknown_weights: Sequence[float]
) -> DataFrame:
    """Replace the ``text`` column with the per-word mean of each weight column plus its unknown-word baseline."""
    means = {
        name: f"{name} * {TERMS_PER_WORD} / n_terms + {baseline!r}D"
        for name, baseline in zip(table.columns, unknown_weights)
    }
    return with_columns(table.totals(texts, _extract_terms), **means).drop("n_terms")


def _fit_platt_scaling(
    feature: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit a slope and intercept by Platt scaling. Smoothed targets keep them finite if the classes are separable."""
    n_toxic = counts @ labels
    n_ordinary = counts @ (1 - labels)
    targets = np.where(labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_ordinary + 2))
    design_matrix = np.column_stack([feature, np.ones_like(feature)])
    coefficients = np.zeros(2)
    for _ in range(500):
        probabilities = (1 + np.tanh(design_matrix @ coefficients / 2)) / 2
        hessian = (
            design_matrix.T * counts * probabilities * (1 - probabilities)
        ) @ design_matrix + 1e-6 * np.eye(2)
        step = np.linalg.solve(
            hessian, design_matrix.T @ (counts * (targets - probabilities))
        )
        coefficients += step / max(1, np.abs(step).max())
    return max(float(coefficients[0]), 0.0), float(coefficients[1])
