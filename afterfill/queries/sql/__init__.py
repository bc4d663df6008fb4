"""DuckDB reference SQL for the queries that read plain tables, written independently to validate the Spark code.

Each file is named after the result it computes and may reference other files by name.
"""

import re
from graphlib import TopologicalSorter
from importlib.resources import files


def _load_sql_files() -> dict[str, str]:
    sql_files = (
        entry for entry in files(__name__).iterdir() if entry.name.endswith(".sql")
    )
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in sql_files
    }


def build_statement(name: str) -> str:
    """Build a single statement over the input tables from the SQL file ``name``, including its dependencies as CTEs."""
    sql_by_name = _load_sql_files()
    dependencies = {}
    pending = [name]
    while pending:
        current = pending.pop()
        dependencies[current] = sorted(
            sql_by_name.keys()
            & set(re.findall(r"(?:FROM|JOIN) (\w+)", sql_by_name[current]))
        )
        pending += [
            dependency
            for dependency in dependencies[current]
            if dependency not in dependencies
        ]
    ctes = (
        f"{cte_name} AS MATERIALIZED (\n{sql_by_name[cte_name]})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {', '.join(ctes)}\nSELECT * FROM {name}"
