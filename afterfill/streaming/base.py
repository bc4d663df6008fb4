"""Base class and helpers for ``foreachBatch`` streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from afterfill.operators.relational.frames import union_by_name
from afterfill.sinks.tables import Table
from afterfill.sources.inputs import Inputs


class StreamJob(ABC):
    """Streams the ``source`` table while the other inputs stay static. Stores state and results under ``output``."""

    source: str

    def __init__(self, inputs: Inputs, output: str):
        self.inputs = inputs
        self.output = output

    @abstractmethod
    def update(self, batch_df: DataFrame) -> None:
        """Apply one micro-batch to the state and result tables."""

    @property
    @abstractmethod
    def result(self) -> Table:
        """The result table that the job maintains."""

    def start(
        self, files_per_batch: int | None = None, **trigger: str | bool
    ) -> StreamingQuery:
        """Start or resume the stream; ``trigger`` is passed to Spark, for example ``processingTime="1 minute"``."""
        writer = self.inputs.stream(self.source, files_per_batch).writeStream
        writer = writer.foreachBatch(lambda batch_df, _: self.update(batch_df))
        writer = writer.option(
            "checkpointLocation", f"{self.output}/progress/{self.source}"
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, files_per_batch: int | None = None) -> DataFrame:
        """Process all available input, stop the stream, and return the result."""
        self.start(files_per_batch, availableNow=True).awaitTermination()
        if not self.result.exists:
            self.update(self.inputs.table(self.source).limit(0))
        return self.result.read()

    def _table(self, name: str, date_column: str) -> Table:
        return Table(self.inputs.spark, f"{self.output}/tables/{name}", date_column)


def union_with_stored(
    new_df: DataFrame, table: Table, dates: list | None = None
) -> DataFrame:
    """Union ``new_df`` with the table's existing rows for ``dates``, keeping only the columns of ``new_df``."""
    return (
        union_by_name([table.read(dates).select(*new_df.columns), new_df])
        if table.exists
        else new_df
    )
