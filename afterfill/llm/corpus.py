"""The corpus schema and DataFrame helpers shared by several operators."""

import json
import pickle
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, from_json, inline, lit

from afterfill.operators.relational.frames import with_columns, project, aggregate_by
from afterfill.operators.relational.lookups import BROADCAST_ROWS
from afterfill.workspace import materialize

DOCUMENT_COLUMNS = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}

# Surrogate key that distinguishes rows with null or duplicate ids. Never null, and equal only for duplicate rows.
ROW_KEY = (
    "concat_ws(':', doc_id, xxhash64(text, isnull(text), lang, isnull(lang), source))"
)


def select_and_cast(rows: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Select and cast the given columns. Duplicate names resolve to the first match; missing columns become null."""
    columns = rows.columns
    positional_df = rows.toDF(*(f"c{index}" for index in range(len(columns))))
    source_exprs = {
        name: f"c{columns.index(name)}" if name in columns else "NULL"
        for name in column_types
    }
    return project(
        positional_df,
        **{
            name: f"CAST({source_exprs[name]} AS {dtype})"
            for name, dtype in column_types.items()
        },
    )


def documents(rows: DataFrame) -> DataFrame:
    return select_and_cast(rows, DOCUMENT_COLUMNS)


def documents_with_row_key(rows: DataFrame) -> DataFrame:
    return with_columns(documents(rows), row_key=ROW_KEY)


def replace_text(docs: DataFrame, text: str) -> DataFrame:
    """Return the document columns with the text replaced by the expression ``text`` and ``n_chars`` recomputed."""
    return with_columns(
        with_columns(docs, text=text), n_chars="bigint(length(text))"
    ).select(*DOCUMENT_COLUMNS)


def sql_let(body: str, /, **bindings: str) -> str:
    """Build a SQL expression that evaluates each binding once, in order, and then evaluates ``body``.

    A column alias is not enough: the optimizer may inline it into a lambda, where it is re-evaluated per element.
    """
    for name, expr in reversed(bindings.items()):
        body = f"transform(array({expr}), {name} -> {body})[0]"
    return body


def literal_table(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame from a literal in the query plan, so reading it does not start a Python worker."""
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(json.dumps(rows)), f"array<struct<{schema}>>"))
    )


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size model with its class definitions, so executors do not need the package installed."""
    return spark.sparkContext.broadcast(_PickledPayload(cloudpickle.dumps(model)))


@dataclass(frozen=True)
class _PickledPayload:
    content: bytes

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.content,)


def broadcast_if_small(rows: DataFrame, weight: str = "1") -> DataFrame:
    """Materialize a narrow DataFrame for a join, and add a broadcast hint if its row count is small enough.

    Otherwise both sides of the join are plain shuffles, the plan shape that AQE needs to split skewed partitions.
    Each row counts as ``weight`` rows, to account for array columns.
    """
    materialized = materialize(rows)
    weighted_count = materialized.selectExpr(f"coalesce(sum({weight}), 0)").first()[0]
    return broadcast(materialized) if weighted_count <= BROADCAST_ROWS else materialized


def prefiltered_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join wide ``rows`` to a narrow, distinct ``lookup``, shuffling as few wide rows as possible.

    If ``lookup`` is too large to broadcast, a fixed-size Bloom filter is broadcast instead to drop most non-matching
    rows before the shuffle. Its false positive rate grows as it fills, but it never drops a matching row.
    """
    lookup = materialize(lookup)
    keys_sql = ", ".join(keys)
    if lookup.count() <= BROADCAST_ROWS:
        return rows.join(broadcast(lookup), list(keys))
    word_index = f"pmod(xxhash64({keys_sql}), {BROADCAST_ROWS})"
    bitmask = " | ".join(
        f"shiftleft(1L, hash({seed}, {keys_sql}))" for seed in range(3)
    )
    bloom_filter = aggregate_by(
        with_columns(lookup, sieve_word=word_index),
        ["sieve_word"],
        sieve_bits=f"bit_or({bitmask})",
    )
    candidates = (
        with_columns(rows, sieve_word=word_index)
        .join(broadcast(bloom_filter), "sieve_word")
        .filter(f"(~sieve_bits & ({bitmask})) = 0")
    )
    return candidates.drop("sieve_word", "sieve_bits").join(lookup, list(keys))


def with_running_total(
    rows: DataFrame, keys: Sequence[str], lane: str, order: str, amount: str, name: str
) -> DataFrame:
    """Add column ``name``: the exclusive running total of ``amount`` per ``keys``, ordered by ``lane``, then ``order``.

    ``lane`` splits each key into buckets that are sorted independently. Only the bucket totals are combined, so no
    single task has to process a whole key. ``keys`` and ``lane`` must not be null.
    """
    rows = with_columns(rows, lane=lane)
    bucket_keys = [*keys, "lane"]
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    bucket_offsets = project(
        aggregate_by(rows, bucket_keys, total=f"sum({amount})"),
        *bucket_keys,
        lane_start=f"sum(total) OVER ({partition_clause} ORDER BY lane ROWS UNBOUNDED PRECEDING) - total",
    )
    bucket_cumsum = f"sum({amount}) OVER (PARTITION BY {', '.join(bucket_keys)} ORDER BY {order} ROWS UNBOUNDED PRECEDING)"
    # Force a sort-merge join: the window needs this shuffle anyway, and Spark underestimates the size of exploded
    # rows and may otherwise broadcast them.
    joined = rows.join(bucket_offsets.hint("merge"), bucket_keys)
    return with_columns(
        joined, **{name: f"lane_start + {bucket_cumsum} - {amount}"}
    ).drop("lane", "lane_start")
