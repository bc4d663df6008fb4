"""Shared storage utilities: the cluster's checkpoint directory, and file I/O that also works on executors."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from posixpath import dirname

from pyarrow import NativeFile
from pyarrow.fs import FileSystem, FileType
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_URI_PATTERN = re.compile(r"(\w+):(?://([^/]*))?(/.*)", re.DOTALL)
_filesystem_cache: dict[str, tuple[FileSystem, str]] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``; only a local session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and not (current_dir or "").startswith(
        qualify_path(spark, configured_dir)
    ):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        temp_dir = tempfile.mkdtemp(prefix="afterfill-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, name: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def passing_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """Yield a temporary directory path under the checkpoint directory, and delete it if the block succeeds."""
    temp_dir = new_scratch_folder(spark, name)
    yield temp_dir
    filesystem, path = _resolve_hadoop_path(spark, temp_dir)
    filesystem.delete(path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, so it can be reused even after executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` qualified with the scheme Spark would use, so it resolves the same way on every node."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def file_size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file on any filesystem that Spark can read."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.getFileStatus(hadoop_path).getLen()


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def open_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified URI to a PyArrow filesystem and the path within it."""
    scheme, authority, path = _URI_PATTERN.fullmatch(uri).groups("")
    root_uri = f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    if root_uri not in _filesystem_cache:
        _filesystem_cache[root_uri] = FileSystem.from_uri(root_uri)
    filesystem, base_path = _filesystem_cache[root_uri]
    return filesystem, base_path.rstrip("/") + path


def file_exists(uri: str) -> bool:
    filesystem, path = open_filesystem(uri)
    return filesystem.get_file_info(path).type != FileType.NotFound


def read_bytes(uri: str) -> bytes:
    filesystem, path = open_filesystem(uri)
    with filesystem.open_input_stream(path, compression=None) as stream:
        return stream.readall()


@contextmanager
def atomic_file(uri: str) -> Iterator[NativeFile]:
    """Write to a hidden temp file and rename it on success, so a failed or retried task leaves no partial output."""
    filesystem, path = open_filesystem(uri)
    filesystem.create_dir(dirname(path))
    temp_path = f"{dirname(path)}/.{uuid.uuid4().hex}.draft"
    stream = filesystem.open_output_stream(temp_path, compression=None)
    try:
        with stream:
            yield stream
    except Exception:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, path)
