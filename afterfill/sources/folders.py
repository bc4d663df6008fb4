"""Read folder trees as DataFrames.

Spark's ``binaryFile`` source skips empty files, which matter here: an empty report supersedes a non-empty one. It
also collects the whole listing on the driver, whereas this listing is distributed across tasks.
"""

from collections.abc import Iterator
from datetime import UTC
from functools import partial
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from afterfill.scope import FULL_SCOPE, Scope
from afterfill.workspace import open_filesystem, qualify_path, read_bytes, materialize

_ENTRY_COLUMNS = "file_path string, modified_at timestamp_ntz, file_size bigint"
_ENTRY_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "modified_at": pa.timestamp("us"),
        "file_size": pa.int64(),
    }
)
# Folders down to this depth are repartitioned across tasks, which then list their subtrees recursively.
_DRIVER_LISTING_DEPTH = 2
# Maximum number of whole files that a task holds in memory at once.
_FILES_PER_BATCH = 16


def list_files(spark: SparkSession, root: str, path_filter: str = "true") -> DataFrame:
    """List every file under ``root`` with its relative ``file_path``, ``modified_at`` in UTC, and ``file_size``.

    Entries two levels down are listed or traversed only if their ``file_path`` matches the predicate ``path_filter``.
    """
    expand_folders = partial(_expand_folders, qualify_path(spark, root))
    entries_df = spark.range(1, numPartitions=1).selectExpr(
        "'' AS file_path",
        "CAST(NULL AS timestamp_ntz) AS modified_at",
        "bigint(NULL) AS file_size",
    )
    for _ in range(_DRIVER_LISTING_DEPTH):
        entries_df = entries_df.mapInArrow(
            partial(expand_folders, False), _ENTRY_COLUMNS
        )
        entries_df = entries_df.repartition(
            spark.sparkContext.defaultParallelism, "file_path"
        )
    return (
        entries_df.filter(path_filter)
        .mapInArrow(partial(expand_folders, True), _ENTRY_COLUMNS)
        .filter("file_size IS NOT NULL")
    )


def read_folder_tree(
    spark: SparkSession, root: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Read a folder tree into the ``report_files`` schema, pruning fund and date folders outside ``scope``.

    Contents are loaded lazily: a file is opened only if it passes the filters on its path, such as fund, date and
    kind, and the query uses ``file_bytes``.
    """
    root = qualify_path(spark, root)

    @arrow_udf("binary")
    def read_files(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for paths in batches:
            for path_batch in batched(paths.to_pylist(), _FILES_PER_BATCH):
                yield pa.array(
                    [read_bytes(f"{root}/{path}") for path in path_batch], pa.binary()
                )

    fund, day = (f"split_part(file_path, '/', {level})" for level in (1, 2))
    path_filter = scope.covers(
        fund=fund,
        day=f"try_to_date(regexp_extract({day}, '^[0-9]{{8}}$', 0), 'yyyyMMdd')",
    )
    return materialize(list_files(spark, root, path_filter)).withColumn(
        "file_bytes", read_files("file_path")
    )


def _expand_folders(
    root: str, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each folder entry (one with a null ``file_size``) with its contents."""
    filesystem, base_path = open_filesystem(root)
    for batch in batches:
        yield batch.filter(batch["file_size"].is_valid()).cast(_ENTRY_SCHEMA)
        for folder in batch.filter(batch["file_size"].is_null())[
            "file_path"
        ].to_pylist():
            entries = [
                {
                    "file_path": file_info.path.removeprefix(base_path).lstrip("/"),
                    "modified_at": file_info.mtime
                    and file_info.mtime.astimezone(UTC).replace(tzinfo=None),
                    "file_size": file_info.size if file_info.is_file else None,
                }
                for file_info in filesystem.get_file_info(
                    FileSelector(f"{base_path}/{folder}", recursive=recursive)
                )
            ]
            yield pa.RecordBatch.from_pylist(entries, _ENTRY_SCHEMA)
