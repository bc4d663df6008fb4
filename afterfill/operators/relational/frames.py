"""DataFrame helpers for projecting and aggregating with SQL expressions, and for rejecting invalid rows."""

from collections.abc import Iterable, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from afterfill.workspace import file_size

# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 << 20
_MAX_SMALL_BYTES = 32 << 20


def with_columns(df: DataFrame, /, **columns: str) -> DataFrame:
    """Append columns, replacing any with the same name. Expressions see the original values of replaced columns."""
    replaced_cols = ", ".join(f"`{name}`" for name in df.columns if name in columns)
    return project(
        df, f"* EXCEPT ({replaced_cols})" if replaced_cols else "*", **columns
    )


def project(df: DataFrame, /, *kept: str, **columns: str) -> DataFrame:
    """Select the ``kept`` columns, followed by the named expressions."""
    return df.selectExpr(
        *kept, *(f"{expression} AS `{name}`" for name, expression in columns.items())
    )


def aggregate_by(df: DataFrame, keys: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group by ``keys`` and compute the named aggregates."""
    return df.groupBy(*keys).agg(
        *(expr(f"{aggregate} AS `{name}`") for name, aggregate in aggregates.items())
    )


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def full_outer_join(tables: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Full outer join the tables on ``keys``, which must be unique within each table."""
    return reduce(lambda left, right: left.join(right, list(keys), "full"), tables)


def has_small_input(df: DataFrame) -> bool:
    """Return whether the input files of ``df`` are too few and too small to give every core a split."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    input_files = df.inputFiles()
    max_bytes = min(num_cores * _MIN_SPLIT_BYTES, _MAX_SMALL_BYTES)
    return (
        0 < len(input_files) < num_cores
        and sum(file_size(df.sparkSession, unquote(path)) for path in input_files)
        < max_bytes
    )


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small input by ``key`` to parallelise expensive per-row work.

    A large input already has enough splits and is not shuffled.
    """
    return (
        df.repartition(df.sparkSession.sparkContext.defaultParallelism, key)
        if has_small_input(df)
        else df
    )


def flag_rejects(df: DataFrame, reason: str) -> DataFrame:
    """Set ``reject_reason`` on invalid rows, preserving any reason set by an earlier step."""
    if "reject_reason" in df.columns:
        reason = f"coalesce(reject_reason, {reason})"
    return with_columns(df, reject_reason=reason)


def filter_accepted(df: DataFrame) -> DataFrame:
    return df.filter("reject_reason IS NULL").drop("reject_reason")


def rejected(df: DataFrame) -> DataFrame:
    return df.filter("reject_reason IS NOT NULL")
