"""Queries that run each corpus operator on a folder of tables with production settings."""

import os
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from afterfill.llm.corpus import documents, select_and_cast
from afterfill.llm.embedding_duplicates import link_embeddings
from afterfill.llm.language import fit_language_model, identify_languages
from afterfill.llm.licence_templates import NAME_TEMPLATES, NOTICE_TEMPLATES
from afterfill.llm.licences import scan_licences
from afterfill.llm.mixing import CorpusMix, MixConfig
from afterfill.llm.near_duplicates import cluster_near_duplicates
from afterfill.llm.packing import pack_pieces
from afterfill.llm.quality import evaluate_documents
from afterfill.llm.repeats import remove_duplicate_substrings
from afterfill.llm.secrets import BASE_DETECTORS, DETECTORS, scan_secrets
from afterfill.llm.tokens import tokenize_into_pieces
from afterfill.llm.toxicity import fit_toxicity_model, score_toxicity
from afterfill.operators.relational.frames import with_columns, project, spread

MIX_CONFIG = MixConfig(weights=(3, 1, 2), volume=1.5, max_epochs=2)
TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
TOXICITY_THRESHOLD = 0.7
MIN_SHARED_WORDS = 51

# Holdout predicates: matching documents are excluded from training so they can be used to evaluate each classifier.
TOXICITY_HELD_OUT = "crc32(string(doc_id)) % 3 <=> 1"
LANGUAGE_HELD_OUT = "crc32(string(doc_id)) % 4 <=> 2"


def read_table(
    spark: SparkSession, folder: str, table_name: str = "documents"
) -> DataFrame:
    df = spark.read.parquet(f"{folder}/{table_name}.parquet")
    return spread(df, "doc_id") if table_name == "documents" else df


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return CorpusMix(read_table(spark, folder), MIX_CONFIG).usage()


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Detect each document's licences. The base columns cover licence names only; labels and score include notices."""
    scanned = scan_licences(
        read_table(spark, folder), NAME_TEMPLATES + NOTICE_TEMPLATES
    )
    format_labels = "array_join(array_sort(array_distinct({}.label)), ',')".format
    return project(
        with_columns(
            scanned,
            names=f"filter(matches, one -> one.template < {len(NAME_TEMPLATES)})",
        ),
        "doc_id",
        "n_words",
        n_base="aggregate(names.n_places, 0L, (total, places) -> total + places)",
        first_word="array_min(names.first_word)",
        last_word="array_max(names.last_word)",
        base_labels=format_labels("names"),
        labels=format_labels("matches"),
        score="coalesce(array_max(matches.score), 0D)",
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it is kept after per-host boilerplate removal."""
    evaluated = evaluate_documents(read_table(spark, folder))
    return with_columns(evaluated, n_removed_lines="bigint(size(removed_lines))").drop(
        "depleted", "removed_lines"
    )


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sequence and offset assigned to each document piece."""
    return packing_layout(read_table(spark, folder))


def packing_layout(
    docs: DataFrame, tokenizer_dir: str | None = None, with_ids: bool = False
) -> DataFrame:
    """Tokenize and pack ``docs``, returning each piece's placement and, optionally, its token ``ids``.

    The tokenizer is loaded from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_into_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID, with_ids=with_ids
    )
    return pack_pieces(pieces, SEQUENCE_TOKENS)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels of two thirds of the ids."""
    docs = read_table(spark, folder)
    labels = select_and_cast(
        read_table(spark, folder, "labels"), {"doc_id": "bigint", "toxic": "int"}
    )
    scored = score_toxicity(
        docs, fit_toxicity_model(docs, labels.filter(f"NOT ({TOXICITY_HELD_OUT})"))
    )
    return project(
        scored,
        "doc_id",
        held_out=TOXICITY_HELD_OUT,
        score="score",
        predicted=f"int(score >= {TOXICITY_THRESHOLD})",
    )


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's links at a cosine similarity of at least 0.9, and its connected component."""
    return link_embeddings(read_table(spark, folder, "embeddings"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return how much of each document is covered by duplicate 400-byte substrings, and a digest of the remainder.

    ``n_duplicate_words`` counts words in passages of over 50 words shared with another document, removed or not.
    """
    return project(
        remove_duplicate_substrings(
            read_table(spark, folder), min_shared_words=MIN_SHARED_WORDS
        ),
        "doc_id",
        "n_bytes",
        n_removed="aggregate(removed, 0L, (total, span) -> total + span.stop - span.start)",
        n_spans="bigint(size(removed))",
        kept_sha256="sha2(kept, 256)",
        n_duplicate_words="aggregate(shared, 0L, (total, span) -> total + span.stop - span.start)",
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the secrets in each document. The counts and digest cover only unencoded findings of the base kinds.

    Spans of the base kinds cover the whole match, so an assignment extends from its name to the end of its value.
    """
    base_kinds = [detector.kind for detector in BASE_DETECTORS]
    detectors = [
        replace(detector, whole_match=detector.kind in base_kinds)
        for detector in DETECTORS
    ]
    is_base = f"size(one.layers) = 0 AND one.kind IN {tuple(base_kinds)}"
    format_spans = "array_join(transform({}, one -> concat_ws(':', one.kind, one.start, one.end)), ',')".format
    return project(
        with_columns(
            scan_secrets(read_table(spark, folder), detectors),
            base=f"filter(findings, one -> {is_base})",
        ),
        "doc_id",
        **{
            f"n_{kind}": f"bigint(size(filter(base, one -> one.kind = '{kind}')))"
            for kind in base_kinds
        },
        base_sha256=f"sha2({format_spans('base')}, 256)",
        spans=format_spans("findings"),
    )


def minhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using five-word shingles and a similarity of at least 0.8."""
    return cluster_near_duplicates(read_table(spark, folder)).drop("class_size")


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the ids."""
    docs = documents(read_table(spark, folder))
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(f"NOT ({LANGUAGE_HELD_OUT})"))
    )
    return predictions.selectExpr(
        "doc_id", f"{LANGUAGE_HELD_OUT} AS held_out", "lang_pred", "score", "rejected"
    )
