"""Batch and streaming access to the input tables of a run."""

import re

from pyspark.sql import DataFrame, SparkSession

from afterfill.scope import Scope
from afterfill.sources.schemas import SCHEMAS

# The fund, broker and date columns used to filter each ledger table.
LEDGER_KEYS = {
    "cash_tickets": {"fund": "fund", "broker": "prime", "day": "date_settle"},
    "book_holdings": {"fund": "fund", "broker": "prime", "day": "holding_date"},
    "manual_tickets": {
        "fund": "portfolio",
        "broker": "prime_broker",
        "day": "trade_date",
    },
}


class Inputs:
    """The input tables, read from ``<folder>/<table>.parquet``.

    Any table can be overridden with a DataFrame, for example one read from a catalog, over JDBC, or from a
    directory tree of reports.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **tables: DataFrame
    ):
        unknown_tables = tables.keys() - SCHEMAS.keys()
        if unknown_tables:
            raise ValueError(f"unknown tables: {sorted(unknown_tables)}")
        self.spark = spark
        self._folder = folder
        self._tables = tables

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self.spark.read.schema(SCHEMAS[name]).parquet(
                self._path(name)
            )
        return self._tables[name]

    def replacing(self, **tables: DataFrame) -> "Inputs":
        """Return a copy of these inputs with the given tables overridden."""
        return Inputs(self.spark, self._folder, **{**self._tables, **tables})

    def scan_ledger(self, name: str, scope: Scope) -> DataFrame:
        """Read a ledger table, filtered to the funds, prime brokers and dates in ``scope``."""
        return scope.restrict(self.table(name), **LEDGER_KEYS[name])

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream of incoming Parquet files."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # Streaming from a plain path requires a directory; a glob can match a directory or a single file.
        path_glob = re.sub(r"\.parquet$", ".{parquet}", self._path(name))
        return reader.parquet(path_glob)

    def _path(self, name: str) -> str:
        if self._folder is None:
            raise LookupError(
                f"table {name} was not given and there is no folder to read it from"
            )
        return f"{self._folder}/{name}.parquet"
