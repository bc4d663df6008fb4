"""Tests for the table and file sinks."""

from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark import StorageLevel, TaskContext
from pyspark.errors import PySparkException
from pyspark.sql.functions import udf

from afterfill.sinks.files import write_binary_files, write_files, write_records
from afterfill.sinks.formats import FileFormat
from afterfill.sinks.loads import (
    KeyedLoadResult,
    append_new_dates,
    create_keyed_table,
    snapshot_table,
)
from afterfill.sinks.tables import Table
from tests.builders import day, read_all_files, read_csv
from tests.comparing import collect_sorted_rows

ONE = day("01-01")
TWO = day("01-02")
THREE = day("01-03")


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(values, "d date, fund string, v int")


@pytest.fixture
def open_table(spark, tmp_path):
    """Return a factory that opens the same table on each call, simulating separate job runs."""
    return lambda date_column="d": Table(spark, str(tmp_path / "a table"), date_column)


def test_append_resolves_columns_by_name(spark, rows, open_table):
    open_table().overwrite(rows((ONE, "A", 1)))
    assert (
        open_table().append(
            spark.createDataFrame([("x", 2), ("x", 2)], "extra string, v bigint")
        )
        == 2
    )
    assert collect_sorted_rows(open_table().read()) == [
        (None, None, 2),
        (None, None, 2),
        (ONE, "A", 1),
    ]
    assert open_table().read().dtypes == rows().dtypes


def test_replace_overwrites_only_groups_present_in_batch(rows, open_table):
    open_table().overwrite(
        rows((ONE, "A", 1), (TWO, "A", 2), (TWO, "B", 3), (None, None, 4))
    )
    batch_df = rows((TWO, "A", 5), (TWO, "A", 5), (None, None, 6))
    for updates_df in (batch_df, batch_df, rows()):
        open_table().replace(updates_df, ["fund"])
        assert collect_sorted_rows(open_table().read(), "v") == [
            (1,),
            (3,),
            (5,),
            (5,),
            (6,),
        ]


def test_replace_dates_with_empty_batch_drops_partition(rows, open_table):
    open_table().overwrite(rows((ONE, "A", 1), (TWO, "A", 2)))
    open_table().replace_dates(rows(), [TWO])
    assert open_table().dates == [ONE]
    assert collect_sorted_rows(open_table().read([TWO])) == []


def test_failed_load_leaves_table_unchanged(rows, open_table):
    open_table().overwrite(rows((ONE, "A", 1)))
    with pytest.raises(PySparkException):
        open_table().replace_dates(
            rows((ONE, "A", 0)).selectExpr("d", "fund", "int(1 / v) AS v")
        )
    assert collect_sorted_rows(open_table().read()) == [(ONE, "A", 1)]


def test_rejects_concurrent_writer(rows, open_table):
    first_writer = open_table()
    second_writer = open_table()
    first_writer.overwrite(rows((ONE, "A", 1)))
    with pytest.raises(FileExistsError):
        second_writer.overwrite(rows((ONE, "A", 2)))


def test_table_supports_arbitrary_column_names(spark, open_table):
    open_table("day").overwrite(
        spark.createDataFrame([(ONE, 1)], "day date, `net amount` int")
    )
    assert collect_sorted_rows(open_table().read()) == [(ONE, 1)]


def test_invalid_keys_leave_existing_table_unchanged(rows, open_table):
    assert create_keyed_table(
        rows((ONE, "A", 1)), open_table(), ["d", "fund"]
    ) == KeyedLoadResult(1, 0, 0, True, 1)
    invalid_df = rows(
        (ONE, "B", 2), (ONE, "B", 2), (ONE, None, 3), (ONE, None, 3), (TWO, "B", 4)
    )
    assert create_keyed_table(
        invalid_df, open_table(), ["d", "fund"]
    ) == KeyedLoadResult(5, 2, 1, False, 0)
    assert collect_sorted_rows(open_table().read()) == [(ONE, "A", 1)]


def test_shuffled_input_is_computed_once_for_key_validation_and_load(spark, open_table):
    udf_calls = spark.sparkContext.accumulator(0)

    @udf("bigint")
    def last_digit(number):
        udf_calls.add(1)
        return number % 10

    digits_df = spark.range(30).select(last_digit("id").alias("digit")).distinct()
    assert create_keyed_table(
        digits_df, open_table(None), ["digit"]
    ) == KeyedLoadResult(10, 0, 0, True, 10)
    assert udf_calls.value == 30
    assert digits_df.storageLevel == StorageLevel.NONE
    assert collect_sorted_rows(open_table().read()) == [(digit,) for digit in range(10)]


def test_keyed_load_handles_shuffled_input_with_invalid_keys_or_no_rows(
    rows, open_table
):
    open_table().overwrite(rows((ONE, "A", 1)))
    invalid_df = rows(
        (ONE, "B", 2),
        (ONE, "B", 2),
        (TWO, "B", 3),
        (TWO, "B", 4),
        (ONE, None, 5),
        (None, None, None),
    )
    invalid_df = invalid_df.repartition("v")
    assert create_keyed_table(
        invalid_df, open_table(), ["d", "fund"]
    ) == KeyedLoadResult(6, 2, 2, False, 0)
    assert invalid_df.storageLevel == StorageLevel.NONE
    assert collect_sorted_rows(open_table().read()) == [(ONE, "A", 1)]
    assert create_keyed_table(
        rows().distinct(), open_table(), ["d", "fund"]
    ) == KeyedLoadResult(0, 0, 0, True, 0)
    assert collect_sorted_rows(open_table().read()) == []


def test_failed_keyed_load_unpersists_input(rows, open_table):
    stale_table = open_table()
    batch_df = rows((ONE, "A", 2)).distinct()
    open_table().overwrite(rows((ONE, "A", 1)))
    with pytest.raises(FileExistsError):
        create_keyed_table(batch_df, stale_table, ["d"])
    assert batch_df.storageLevel == StorageLevel.NONE


def test_keyed_load_preserves_caller_cache(rows, open_table):
    batch_df = rows((ONE, "A", 1)).distinct().persist(StorageLevel.MEMORY_ONLY)
    assert create_keyed_table(batch_df, open_table(), ["d"]).created
    assert batch_df.storageLevel == StorageLevel.MEMORY_ONLY
    batch_df.unpersist()


def test_keyed_load_does_not_persist_unshuffled_input(rows, open_table):
    batch_df = rows((ONE, "A", 1)).withColumnRenamed("fund", "Exchange")
    with patch.object(type(batch_df), "persist") as mock_persist:
        assert create_keyed_table(batch_df, open_table(), ["d"]).created
    mock_persist.assert_not_called()


def test_appends_only_new_dates(rows, open_table):
    open_table().overwrite(rows((ONE, "A", 1)))
    source_df = rows((ONE, "B", 2), (TWO, "A", 3), (None, "A", 4))
    assert [append_new_dates(source_df, open_table()) for _ in range(2)] == [1, 0]
    assert collect_sorted_rows(open_table().read(), "v") == [(1,), (3,)]


def test_expired_snapshots_are_deleted_only_by_the_run_that_wrote_them(
    rows, open_table
):
    snapshot_table(rows((ONE, "A", 1)), "d", open_table("taken_on"), keep=1)
    archive = open_table("taken_on")
    for source_df in (
        rows((TWO, "A", 2)),
        rows((TWO, "A", 2), (THREE, "A", 3)),
        rows(),
    ):
        snapshot_table(source_df, "d", archive, keep=1)
    assert collect_sorted_rows(archive.read(), "taken_on", "v") == [
        (THREE, 2),
        (THREE, 3),
    ]
    assert [folder[-10:] for folder in archive.unused_folders()] == [str(ONE)]


@pytest.mark.parametrize("quote_text", [False, True])
def test_csv_round_trips_special_characters(spark, tmp_path, quote_text):
    notes = ["a,b", 'say "hi"', "two\r\nlines", " padded ", "成交|x", "", None]
    fields = {"note": "note", "size": "id * 1e8"}
    file_format = FileFormat(
        "notes", "notes.csv", "NULL", ("id",), fields, quote_text=quote_text
    )
    write_files(
        spark.createDataFrame(enumerate(notes), "id int, note string"),
        file_format,
        str(tmp_path),
    )
    expected = [[note or "", str(i * 10**8)] for i, note in enumerate(notes)]
    assert read_csv(tmp_path / "notes.csv") == [["note", "size"], *expected]


def test_multipart_write_matches_single_part_write(spark, tmp_path, uncoalesced):
    file_format = FileFormat(
        "n",
        "{name}",
        "DATE '2024-01-02'",
        ("id",),
        {"id": "id"},
        header="H{day}",
        trailer="T{count}",
    )
    records_df = file_format.render(
        spark.range(90_000).selectExpr(
            "id", "IF(id % 3 = 0, '5hot', string(id % 100)) AS name"
        )
    )
    write_records(records_df, [file_format], str(tmp_path / "whole"))
    write_records(records_df, [file_format], str(tmp_path / "pieces"), per_task=100)
    assert read_all_files(tmp_path / "pieces") == read_all_files(tmp_path / "whole")
    skewed_file_lines = (tmp_path / "pieces" / "5hot").read_text().splitlines()
    assert skewed_file_lines == [
        "H20240102",
        "id",
        *map(str, range(0, 90_000, 3)),
        "T30000",
    ]


def test_task_retries_leave_no_partial_or_duplicate_output(spark, tmp_path, open_table):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    numbers_df = spark.range(25_000, numPartitions=2).mapInArrow(
        fail_on_first_attempt, "id bigint"
    )
    assert open_table(None).overwrite(numbers_df) == 25_000
    files_df = numbers_df.selectExpr(
        "string(id % 7) AS path", "binary(string(id % 7)) AS content"
    )
    write_binary_files(files_df, str(tmp_path / "landed"), keep_existing="true")
    visible_files = {
        name: content
        for name, content in read_all_files(tmp_path / "landed").items()
        if not name.startswith(".")
    }
    assert visible_files == {str(i): str(i).encode() for i in range(7)}


def test_prevents_path_traversal_from_column_values(spark, tmp_path):
    # Synthetic malicious fund names.
    names = ["..", "../up", "/etc", "", None, "a\0b", "é" * 300, "é" * 301]
    file_format = FileFormat("n", "{name}/f.csv", "NULL", (), {"one": "1"})
    write_files(
        spark.createDataFrame(zip(names), "name string"),
        file_format,
        str(tmp_path / "out"),
    )
    written_paths = [Path(path).parts for path in read_all_files(tmp_path)]
    assert len(written_paths) == len(names) - 1
    assert {(parts[0], len(parts)) for parts in written_paths} == {("out", 3)}


def test_binary_write_skips_existing_files_matching_predicate(spark, tmp_path):
    def make_files_df(content):
        return spark.createDataFrame(
            [("a/kept.gz", content), ("a/replaced", content)],
            "path string, content binary",
        )

    assert write_binary_files(make_files_df(b"\x00first"), str(tmp_path)) == 2
    assert (
        write_binary_files(
            make_files_df(b"second"), str(tmp_path), keep_existing="path LIKE '%kept%'"
        )
        == 1
    )
    assert read_all_files(tmp_path) == {
        "a/kept.gz": b"\x00first",
        "a/replaced": b"second",
    }
