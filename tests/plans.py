"""Helpers for inspecting physical plans, including those lost when a checkpoint truncates lineage."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql.classic.dataframe import DataFrame


def get_query_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def find_plan_nodes(plan: str, name: str) -> list[str]:
    """Return the detail section of each plan node whose name starts with ``name``."""
    return [
        node
        for node in plan.split("\n\n")
        if node.strip().partition(") ")[2].startswith(name)
    ]


@contextmanager
def watching_checkpoints(inspect: Callable[[str], None]) -> Iterator[None]:
    """Call ``inspect`` with the plan of every DataFrame checkpointed within this context."""
    original_checkpoint = DataFrame.checkpoint

    def inspect_and_checkpoint(df: DataFrame) -> DataFrame:
        inspect(get_query_plan(df))
        return original_checkpoint(df)

    with patch.object(DataFrame, "checkpoint", inspect_and_checkpoint):
        yield
