"""Unpack container formats that Spark cannot read natively: zip archives, workbooks and MIME messages."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Flush output to the JVM after this many input bytes, since a container can be many times larger once decompressed.
_BYTES_PER_BATCH = 2 << 20


def explode_binary(
    df: DataFrame,
    column: str,
    unpack_fn: Callable[[bytes], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Explode the binary ``column`` into one row per part returned by ``unpack_fn``, keeping the other columns."""
    part_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(part_schema)

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parent_indices, parts, bytes_read = [], [], 0
            for index, value in enumerate(batch[column]):
                content = value.as_py()
                for part in unpack_fn(content):
                    parent_indices.append(index)
                    parts.append(part)
                bytes_read += len(content or b"")
                if parts and (
                    bytes_read >= _BYTES_PER_BATCH or index == batch.num_rows - 1
                ):
                    parent_batch = batch.drop_columns([column]).take(parent_indices)
                    part_batch = pa.RecordBatch.from_pylist(parts, arrow_schema)
                    yield pa.RecordBatch.from_arrays(
                        parent_batch.columns + part_batch.columns,
                        parent_batch.column_names + part_batch.column_names,
                    )
                    parent_indices, parts, bytes_read = [], [], 0

    passthrough_fields = [field for field in df.schema if field.name != column]
    return df.mapInArrow(
        unpack_batches, StructType(passthrough_fields + part_schema.fields)
    )
