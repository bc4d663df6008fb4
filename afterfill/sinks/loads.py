"""Load strategies beyond append and overwrite: key-validated loads, incremental loads and dated snapshots."""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterfill.functions.sql import literal, is_in
from afterfill.operators.relational.frames import with_columns, aggregate_by
from afterfill.sinks.tables import Table


@dataclass(frozen=True)
class KeyedLoadResult:
    """The result of ``create_keyed_table``."""

    input_rows: int
    null_key_rows: int
    repeated_keys: int
    created: bool
    stored_rows: int


def create_keyed_table(
    rows: DataFrame, table: Table, keys: Sequence[str]
) -> KeyedLoadResult:
    """Create or replace ``table`` if ``keys`` are unique and non-null; otherwise leave it unchanged."""
    has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
    with _persist_if_shuffled(rows):
        key_stats = aggregate_by(
            aggregate_by(rows, keys, _copies="count(*)"),
            [],
            input_rows="coalesce(sum(_copies), 0)",
            null_key_rows=f"coalesce(sum(_copies) FILTER (WHERE {has_null_key}), 0)",
            repeated_keys=f"count_if(_copies > 1 AND NOT ({has_null_key}))",
        ).first()
        is_valid = key_stats.null_key_rows == 0 and key_stats.repeated_keys == 0
        return KeyedLoadResult(
            **key_stats.asDict(),
            created=is_valid,
            stored_rows=table.overwrite(rows) if is_valid else 0,
        )


@contextmanager
def _persist_if_shuffled(rows: DataFrame) -> Iterator[None]:
    """Persist ``rows`` to disk for the duration of the block if each action would otherwise repeat a shuffle.

    A plain scan is cheaper to repeat than to persist, and a DataFrame that the caller has cached is left unchanged.
    """
    plan = rows._jdf.queryExecution().executedPlan().toString()
    if rows.storageLevel != StorageLevel.NONE or not re.search(
        r"^\W*Exchange ", plan, re.MULTILINE
    ):
        yield
        return
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield
    finally:
        rows.unpersist()


def append_new_dates(source_df: DataFrame, table: Table) -> int:
    """Append the rows for dates that are not yet in the table. Each date is loaded atomically."""
    date_column = table.date_column
    return table.append(
        source_df.filter(
            f"{date_column} IS NOT NULL AND NOT {is_in(date_column, table.dates)}"
        )
    )


def snapshot_table(
    source_df: DataFrame, date_column: str, archive: Table, keep: int = 5
) -> date | None:
    """Snapshot ``source_df`` into ``archive`` under its latest date, and return that date.

    Only the latest ``keep`` snapshots are retained.
    """
    if keep < 1:
        raise ValueError("an archive keeps at least one copy")
    snapshot_date = source_df.agg(F.max(date_column)).first()[0]
    snapshot_df = with_columns(
        source_df, **{archive.date_column: f"date({literal(snapshot_date)})"}
    )
    archive.replace_dates(snapshot_df.filter(f"{archive.date_column} IS NOT NULL"))
    archive.expire(archive.dates[:-keep])
    return snapshot_date
