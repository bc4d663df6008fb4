"""Executor-side file writers.

Files are written atomically, so a retried task simply rewrites the same file.
"""

import shutil
import uuid
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import chain, groupby, pairwise
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext

from afterfill.sinks.formats import FileFormat
from afterfill.workspace import atomic_file, file_exists, open_filesystem

FILE_COLUMNS = ("path", "format_name", "file_day")
WRITE_RESULT_SCHEMA = pa.schema(
    {
        **dict.fromkeys((*FILE_COLUMNS, "piece"), pa.string()),
        "piece_no": pa.int32(),
        "records": pa.int64(),
    }
)


class _FileChunk(NamedTuple):
    """Consecutive records of one file within a batch. ``ends_file`` is true if another chunk follows in the batch."""

    file: dict[str, str]
    records: list[bytes]
    ends_file: bool


@dataclass(frozen=True)
class RecordWriter:
    """Writes files in the given ``formats`` under ``root`` and emits one ``WRITE_RESULT_SCHEMA`` row per file.

    If ``piece_root`` is set, a file that may span adjacent partitions is written there as a part file, without a
    header or trailer.
    """

    formats: Mapping[str, FileFormat]
    root: str
    piece_root: str | None = None

    def write_partition(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Write the records of one partition, which must be sorted by file."""
        results = []
        for index, (file, chunks) in enumerate(
            groupby(_iter_file_chunks(batches), lambda chunk: chunk.file)
        ):
            first_chunk = next(chunks)
            is_complete = self.piece_root is None or (
                index > 0 and first_chunk.ends_file
            )
            write = self._write_file if is_complete else self._write_piece
            results.append(file | write(file, chain([first_chunk], chunks)))
        yield pa.RecordBatch.from_pylist(results, WRITE_RESULT_SCHEMA)

    def join_pieces(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Concatenate each file's ordered part files (``pieces``). ``records`` is their total record count."""
        for batch in batches:
            files = batch.to_pylist()
            for file in files:
                file_format = self.formats[file["format_name"]]
                with atomic_file(f"{self.root}/{file['path']}") as stream:
                    stream.write(file_format.opening(file["file_day"]))
                    for filesystem, part_path in map(open_filesystem, file["pieces"]):
                        with filesystem.open_input_stream(
                            part_path, compression=None
                        ) as source:
                            shutil.copyfileobj(source, stream)
                    stream.write(file_format.closing(file["file_day"], file["records"]))
            yield pa.RecordBatch.from_pylist(files, WRITE_RESULT_SCHEMA)

    def _write_file(self, file: dict[str, str], chunks: Iterable[_FileChunk]) -> dict:
        file_format = self.formats[file["format_name"]]
        with atomic_file(f"{self.root}/{file['path']}") as stream:
            stream.write(file_format.opening(file["file_day"]))
            count = _write_chunks(chunks, stream)
            stream.write(file_format.closing(file["file_day"], count))
        return {"records": count}

    def _write_piece(self, file: dict[str, str], chunks: Iterable[_FileChunk]) -> dict:
        part_path = f"{self.piece_root}/{file['format_name']}-{uuid.uuid4().hex}"
        with atomic_file(part_path) as stream:
            return {
                "piece": part_path,
                "piece_no": TaskContext.get().partitionId(),
                "records": _write_chunks(chunks, stream),
            }


def land_partition(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each row's ``content`` to its ``path``, skipping existing files where ``keep`` is true."""
    count = 0
    for batch in batches:
        for file in batch.to_pylist():
            target_path = f"{root}/{file['path']}"
            if not (file["keep"] and file_exists(target_path)):
                with atomic_file(target_path) as stream:
                    stream.write(file["content"])
                count += 1
    yield pa.record_batch({"files": pa.array([count], pa.int64())})


def _iter_file_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[_FileChunk]:
    for batch in batches:
        end_offsets = pc.run_end_encode(batch["path"]).run_ends.to_pylist()
        files = (
            batch.select(FILE_COLUMNS)
            .take([end - 1 for end in end_offsets])
            .to_pylist()
        )
        records = batch["record"].to_numpy(zero_copy_only=False).tolist()
        for file, (start, end) in zip(files, pairwise([0, *end_offsets])):
            yield _FileChunk(file, records[start:end], end < batch.num_rows)


def _write_chunks(chunks: Iterable[_FileChunk], stream: pa.NativeFile) -> int:
    count = 0
    for chunk in chunks:
        stream.write(b"".join(chunk.records))
        count += len(chunk.records)
    return count
