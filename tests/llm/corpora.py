"""Builders for small synthetic corpora."""

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = ("ka", "ro", "mi", "ten", "su", "la", "ve", "nor", "di", "pa", "un", "es")

# Intermediate and output column names used by the operators, added to test inputs to expose name collisions.
CONFLICTING_COLUMN_NAMES = (
    "row_key size start lane kept score words lines host content fingerprint root member owner checksum removed "
    "findings redacted luck half toxic length turn copy cells matches n_words held_out TEXT"
).split()


def generate_text(seed: int, n_words: int, syllables: Sequence[str] = SYLLABLES) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def make_corpus(
    spark: SparkSession, texts: Sequence[str | None], **columns: Sequence
) -> DataFrame:
    """Build a corpus with IDs starting at 0 and a single source and language, unless overridden by ``columns``."""
    defaults = {
        "doc_id": range(len(texts)),
        "lang": ["en"] * len(texts),
        "source": ["web"] * len(texts),
    }
    char_counts = [None if text is None else len(text) for text in texts]
    table = pa.table(
        {**defaults, "text": texts, "n_chars": char_counts, **columns}, schema=SCHEMA
    )
    return add_conflicting_columns(spark.createDataFrame(table))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        *(
            f"'noise' AS {name}"
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ),
    )


def make_edge_case_corpus(spark: SparkSession) -> DataFrame:
    """Build a corpus with null, empty, blank and very long texts (IDs 0-3), a duplicate row (4) and null metadata."""
    return make_corpus(
        spark,
        [
            None,
            "",
            " \t\n",
            generate_text(3, 60_000),
            generate_text(4, 80),
            generate_text(4, 80),
            generate_text(5, 80),
            generate_text(6, 80),
        ],
        doc_id=[0, 1, 2, 3, 4, 4, None, 6],
        lang=["en"] * 7 + [None],
        source=["web"] * 7 + [None],
        n_chars=[None] * 8,
    )


def collect_by_id(df: DataFrame) -> dict[int | None, Row]:
    return {row[0]: row for row in df.collect()}
