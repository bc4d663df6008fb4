"""Versioned Parquet tables with atomic commits, so a failed job cannot corrupt them.

Spark's overwrite modes delete old files before the new ones are in place, and cannot empty a date partition. Here
each load is written to a new folder and committed to the table's manifest only after its row count is verified::

    <table>/loads/<load id>/_day=2024-10-31/part-*.parquet
    <table>/versions/00000007.json

Readers never see a partial load, and data from earlier runs is never deleted. Each table supports only one writer
at a time.
"""

import json
import uuid
from collections.abc import Iterable, Sequence
from datetime import date

from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from afterfill.operators.relational.asof import collect_distinct_dates
from afterfill.workspace import (
    atomic_file,
    file_exists,
    open_filesystem,
    qualify_path,
    read_bytes,
)

_NULL_DATE_PARTITION = "none"
PartitionFolders = dict[str, list[str]]


class RowCountError(RuntimeError):
    """Raised when the stored row count differs from the input row count."""


class Table:
    """A table at ``path``, optionally partitioned by ``date_column`` and sorted by ``sort_by`` within files."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        date_column: str | None = None,
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = qualify_path(spark, path)
        self.date_column = date_column
        self._sort_by = sort_by
        self._filesystem, self._root = open_filesystem(self.path)
        self._written: set[str] = set()
        self.version = max(
            (
                int(name[:-5])
                for name in self._list("versions")
                if name.endswith(".json")
            ),
            default=0,
        )
        self._folders: PartitionFolders = {}
        self._schema: StructType | None = None
        if self.exists:
            manifest = json.loads(read_bytes(self._version_file(self.version)))
            self.date_column = manifest["date_column"]
            self._folders = manifest["folders"]
            self._schema = StructType.fromJson(manifest["schema"])

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def schema(self) -> StructType:
        if self._schema is None:
            raise FileNotFoundError(f"no table at {self.path}")
        return self._schema

    @property
    def dates(self) -> list[date]:
        """The dates of the non-empty partitions, in ascending order."""
        return sorted(
            date.fromisoformat(day)
            for day in self._folders
            if day != _NULL_DATE_PARTITION
        )

    def read(self, dates: Iterable[date | None] | None = None) -> DataFrame:
        """Read the current version of the table. If ``dates`` is given, only those partitions are scanned."""
        partitions = (
            self._folders
            if dates is None
            else {_format_partition_name(day) for day in dates}
        )
        paths = [
            f"{self.path}/{folder}"
            for day in partitions
            for folder in self._folders.get(day, ())
        ]
        if not paths:
            return conform_to_schema(self.spark.range(0).select(), self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def overwrite(self, df: DataFrame) -> int:
        """Create or replace the table with the rows and schema of ``df``, and return the stored row count."""
        folders, count = self._load(df)
        self._publish(folders, df.schema)
        return count

    def append(self, df: DataFrame) -> int:
        """Append ``df``, matching columns to the table schema by name, and return the appended row count."""
        if not self.exists:
            return self.overwrite(df)
        new_folders, count = self._load(conform_to_schema(df, self.schema))
        partitions = self._folders.keys() | new_folders.keys()
        self._publish(
            {
                day: self._folders.get(day, []) + new_folders.get(day, [])
                for day in partitions
            },
            self.schema,
        )
        return count

    def replace_dates(self, df: DataFrame, dates: Iterable[date | None] = ()) -> None:
        """Overwrite the date partitions present in ``df``, and clear any other partitions listed in ``dates``."""
        if not self.exists:
            self.overwrite(df)
            return
        new_folders, _ = self._load(conform_to_schema(df, self.schema))
        cleared_partitions = {_format_partition_name(day) for day in dates}
        self._publish(
            {
                day: folders
                for day, folders in self._folders.items()
                if day not in cleared_partitions
            }
            | new_folders,
            self.schema,
        )

    def replace(
        self, df: DataFrame, keys: Sequence[str], covering: DataFrame | None = None
    ) -> None:
        """Replace each (date, ``keys``) group present in ``df``. Only the affected partitions are rewritten.

        ``covering`` can list the groups explicitly: every group in ``df``, plus any to delete. It is evaluated
        twice, so it should be cheaper to compute than ``df``.
        """
        if not self.exists:
            self.overwrite(df)
            return
        join_keys = [self.date_column, *keys]
        groups_df = (df if covering is None else covering).select(*join_keys)
        dates = collect_distinct_dates(groups_df, self.date_column)
        join_condition = " AND ".join(
            f"stored.{name} <=> replaced.{name}" for name in join_keys
        )
        retained_df = (
            self.read(dates)
            .alias("stored")
            .join(groups_df.distinct().alias("replaced"), expr(join_condition), "anti")
        )
        if dates:
            self.replace_dates(
                retained_df.unionByName(conform_to_schema(df, self.schema)), dates
            )

    def expire(self, dates: Iterable[date]) -> None:
        """Drop the given date partitions. Their files are deleted only if this instance wrote them."""
        partitions = {
            _format_partition_name(day) for day in dates
        } & self._folders.keys()
        owned_folders = [
            folder
            for day in partitions
            for folder in self._folders[day]
            if folder in self._written
        ]
        if partitions:
            self._publish(
                {
                    day: folders
                    for day, folders in self._folders.items()
                    if day not in partitions
                },
                self.schema,
            )
        for folder in owned_folders:
            self._filesystem.delete_dir(f"{self._root}/{folder}")

    def unused_folders(self) -> list[str]:
        """List the folders of replaced, expired or uncommitted loads, for cleanup by the storage retention policy."""
        active_folders = {
            folder for folders in self._folders.values() for folder in folders
        }
        all_folders = (
            folder
            for load_id in self._list("loads")
            for [folder] in self._folders_of(f"loads/{load_id}").values()
        )
        return sorted(
            f"{self.path}/{folder}"
            for folder in all_folders
            if folder not in active_folders
        )

    def _load(self, df: DataFrame) -> tuple[PartitionFolders, int]:
        load_folder = f"loads/{uuid.uuid4().hex}"
        partition_expr = f"coalesce(CAST({self.date_column or 'NULL'} AS string), '{_NULL_DATE_PARTITION}')"
        output_df = df.selectExpr("*", f"{partition_expr} AS _day")
        if self.date_column:
            # Rebalancing coalesces small partitions into few files and splits large ones across many tasks.
            output_df = output_df.hint("rebalance", "_day")
        observation = Observation()
        observed_df = output_df.observe(observation, expr("count(*) AS rows"))
        observed_df.sortWithinPartitions("_day", *self._sort_by).write.partitionBy(
            "_day"
        ).parquet(f"{self.path}/{load_folder}")
        folders = self._folders_of(load_folder)
        stored_count = (
            self.spark.read.schema(df.schema)
            .parquet(f"{self.path}/{load_folder}")
            .count()
            if folders
            else 0
        )
        expected_count = observation.get["rows"]
        if stored_count != expected_count:
            raise RowCountError(
                f"{self.path}: {expected_count} rows were written but {stored_count} are stored"
            )
        self._written.update(folder for [folder] in folders.values())
        return folders, stored_count

    def _publish(self, folders: PartitionFolders, schema: StructType) -> None:
        manifest_path = self._version_file(self.version + 1)
        if file_exists(manifest_path):
            raise FileExistsError(f"{self.path} was changed by another writer")
        manifest = {
            "date_column": self.date_column,
            "schema": schema.jsonValue(),
            "folders": folders,
        }
        with atomic_file(manifest_path) as stream:
            stream.write(json.dumps(manifest).encode())
        self.version, self._folders, self._schema = self.version + 1, folders, schema

    def _folders_of(self, load_folder: str) -> PartitionFolders:
        return {
            name.removeprefix("_day="): [f"{load_folder}/{name}"]
            for name in self._list(load_folder)
            if name.startswith("_day=")
        }

    def _list(self, folder: str) -> list[str]:
        entries = self._filesystem.get_file_info(
            FileSelector(f"{self._root}/{folder}", allow_not_found=True)
        )
        return [entry.base_name for entry in entries]

    def _version_file(self, version: int) -> str:
        return f"{self.path}/versions/{version:08d}.json"


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``df`` to ``schema``, filling missing columns with null and dropping extra columns."""
    input_columns = set(df.columns)
    field_exprs = {
        field: f"`{field.name}`" if field.name in input_columns else "NULL"
        for field in schema
    }
    return df.selectExpr(
        *(
            f"CAST({v} AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f, v in field_exprs.items()
        )
    )


def _format_partition_name(day: date | None) -> str:
    return day.isoformat() if day else _NULL_DATE_PARTITION
