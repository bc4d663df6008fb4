"""Sinks for files that downstream consumers fetch by name: feeds, reports and attachments.

Spark's writers generate their own file names and have no binary format, so Spark only partitions and sorts the
records, and the tasks write the files directly.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from afterfill.functions.dates import format_compact_date
from afterfill.functions.sql import literal, is_in
from afterfill.operators.relational.frames import project, union_by_name, aggregate_by
from afterfill.operators.relational.lookups import semi_join, anti_join
from afterfill.scope import FULL_SCOPE, Scope
from afterfill.sinks.file_tasks import (
    FILE_COLUMNS,
    WRITE_RESULT_SCHEMA,
    RecordWriter,
    land_partition,
)
from afterfill.sinks.formats import SORT_KEY_COLUMNS, FileFormat, sanitize_path
from afterfill.sinks.logs import write_log
from afterfill.sinks.tables import RowCountError
from afterfill.sources.folders import list_files
from afterfill.workspace import file_exists, passing_folder, qualify_path, materialize

# Up to this total record count, each file is written by a single task.
RECORDS_PER_TASK = 500_000

_WRITE_RESULT_SPARK_SCHEMA = from_arrow_schema(WRITE_RESULT_SCHEMA)


def write_files(
    df: DataFrame,
    file_format: FileFormat,
    root: str,
    scope: Scope = FULL_SCOPE,
    days: DataFrame | None = None,
    only: DataFrame | None = None,
) -> None:
    """Render and publish ``df`` in one format. It is evaluated more than once, so materialize it if it is expensive."""
    publish_files(file_format.render(df), [file_format], root, scope, days, only)


def publish_files(
    records_df: DataFrame,
    formats: Sequence[FileFormat],
    root: str,
    scope: Scope = FULL_SCOPE,
    days: DataFrame | None = None,
    only: DataFrame | None = None,
) -> None:
    """Write the rendered records of a run over ``scope`` to their files, overwriting those of earlier runs.

    A stale file (one that the run covers but has no records for) is rewritten with no data records, so that consumers
    cannot load a cancelled trade from it, and is logged under ``emptied_files``. Unless ``scope`` has both a start and
    an end date, the run covers ``days`` (a single column) if given, or else the dates in ``records_df``. ``only``
    restricts this cleanup to files whose path values match its columns.
    """
    spark, root = records_df.sparkSession, qualify_path(records_df.sparkSession, root)
    existing_folders = {
        fmt.folder for fmt in formats if file_exists(f"{root}/{fmt.folder}")
    }
    write_records(records_df, formats, root)
    if not existing_folders:
        return
    path_filter = "true"
    if scope.days and all(
        "{day}" in "".join(fmt.path.split("/")[1:3]) for fmt in formats
    ):
        path_filter = (
            f"file_path RLIKE '{'|'.join(f'{day:%Y%m%d}' for day in scope.days)}'"
        )
    listings = {
        folder: list_files(spark, f"{root}/{folder}", path_filter)
        for folder in existing_folders
    }
    listing_dfs = (
        project(df, file_path=f"{literal(f'{name}/')} || file_path")
        for name, df in listings.items()
    )
    stale_df = _find_stale_files(
        materialize(union_by_name(listing_dfs)), records_df, formats, scope, days
    )
    stale_df = stale_df if only is None else semi_join(stale_df, only, only.columns)
    empty_files_df = project(
        stale_df, *FILE_COLUMNS, pieces="CAST(array() AS array<string>)", records="0L"
    )
    results_df = empty_files_df.mapInArrow(
        _build_writer(formats, root).join_pieces, _WRITE_RESULT_SPARK_SCHEMA
    )
    write_log(root, "delivery", emptied_files=results_df.select("path"))


def write_records(
    records_df: DataFrame,
    formats: Sequence[FileFormat],
    root: str,
    per_task: int = RECORDS_PER_TASK,
) -> None:
    """Write rendered records to their files and verify the written record count."""
    spark = records_df.sparkSession
    writer = _build_writer(formats, qualify_path(spark, root))
    expected_count = records_df.count()
    if expected_count <= per_task:
        results_df = _write_whole_files(
            records_df.repartition(spark.sparkContext.defaultParallelism, "path"),
            writer,
        )
    else:
        results_df = _write_part_files(records_df, writer)
    written_count = results_df.selectExpr("coalesce(sum(records), 0)").first()[0]
    if written_count != expected_count:
        raise RowCountError(
            f"{root}: {written_count} of {expected_count} records were written"
        )


def write_binary_files(
    files_df: DataFrame, root: str, keep_existing: str = "false"
) -> int:
    """Write each row's ``content`` to its sanitized ``path`` under ``root`` and return the number of files written.

    Existing files are not overwritten for rows that match the SQL predicate ``keep_existing``.
    """
    write_partition = partial(land_partition, qualify_path(files_df.sparkSession, root))
    counts_df = project(
        files_df, "content", path=sanitize_path("path"), keep=keep_existing
    ).mapInArrow(write_partition, "files bigint")
    return counts_df.selectExpr("coalesce(sum(files), 0)").first()[0]


def _build_writer(formats: Sequence[FileFormat], root: str) -> RecordWriter:
    return RecordWriter(
        {file_format.name: file_format for file_format in formats}, root
    )


def _write_whole_files(records_df: DataFrame, writer: RecordWriter) -> DataFrame:
    sorted_df = records_df.sortWithinPartitions("path", *SORT_KEY_COLUMNS, "record")
    return project(sorted_df, *FILE_COLUMNS, record="binary(record)").mapInArrow(
        writer.write_partition, _WRITE_RESULT_SPARK_SCHEMA
    )


def _write_part_files(records_df: DataFrame, writer: RecordWriter) -> DataFrame:
    """Range-partition the records to write large files in parallel. Merging the part files is a plain byte copy."""
    with passing_folder(records_df.sparkSession, "pieces") as parts_root:
        results_df = materialize(
            _write_whole_files(
                records_df.repartitionByRange("path", *SORT_KEY_COLUMNS),
                replace(writer, piece_root=parts_root),
            )
        )
        unmerged_df = aggregate_by(
            results_df.where("piece IS NOT NULL"),
            FILE_COLUMNS,
            pieces="sort_array(collect_list(struct(piece_no, piece))).piece",
            records="sum(records)",
        ).repartition(records_df.sparkSession.sparkContext.defaultParallelism, "path")
        merged_df = materialize(
            unmerged_df.mapInArrow(writer.join_pieces, _WRITE_RESULT_SPARK_SCHEMA)
        )
    return results_df.where("piece IS NULL").unionByName(merged_df)


def _find_stale_files(
    listing_df: DataFrame,
    records_df: DataFrame,
    formats: Sequence[FileFormat],
    scope: Scope,
    days: DataFrame | None,
) -> DataFrame:
    existing_df = union_by_name(
        file_format.recognise(listing_df, scope) for file_format in formats
    )
    if scope.days:
        in_scope_df = existing_df.where(
            is_in("file_day", (f"{day:%Y%m%d}" for day in scope.days))
        )
    else:
        dates_df = (
            records_df
            if days is None
            else project(days, file_day=format_compact_date(days.columns[0]))
        )
        in_scope_df = semi_join(existing_df, dates_df, ["file_day"])
    return anti_join(in_scope_df, records_df, ["path"])
