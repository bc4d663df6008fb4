"""Per-run logs of rejected rows, unmapped securities and notices, for manual review."""

import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from afterfill.workspace import run_concurrently


def write_log(output: str, job: str, /, **lists: DataFrame) -> None:
    """Write each named DataFrame as CSV to ``<output>/logs/<job>/<run>/<name>``."""
    run_folder = f"{output}/logs/{job}/{datetime.now(UTC):%Y%m%dT%H%M%S%fZ}-{uuid.uuid4().hex[:8]}"
    writes = (
        partial(df.write.csv, f"{run_folder}/{name}", header=True, escape='"')
        for name, df in lists.items()
    )
    run_concurrently(next(iter(lists.values())).sparkSession, *writes)


@contextmanager
def run_log(output: str, job: str, /, **lists: DataFrame) -> Iterator[None]:
    """Run ``write_log`` in a background thread while the ``with`` block executes."""
    inherit_job_group = inheritable_thread_target(
        next(iter(lists.values())).sparkSession
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inherit_job_group(write_log), output, job, **lists)
        yield
        future.result()
