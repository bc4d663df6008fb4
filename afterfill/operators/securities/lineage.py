"""Identifier lineage: groups every identifier a security has had, including reused codes that link securities."""

from pyspark.sql import DataFrame

from afterfill.functions.identifiers import strip_equity_suffix
from afterfill.functions.text import null_if_missing
from afterfill.operators.relational.components import connected_components
from afterfill.operators.relational.frames import project, aggregate_by
from afterfill.operators.relational.lookups import look_up


def build_security_lineage(df: DataFrame) -> DataFrame:
    """Group ``bb_code``, ``sedol`` and ``isin`` values that are directly or transitively linked by sharing a row."""
    id_exprs = {
        "TICKER": strip_equity_suffix("bb_code"),
        "SEDOL": "sedol",
        "ISIN": "isin",
    }
    node_exprs = ", ".join(
        f"'{id_type}:' || {null_if_missing(expression)}"
        for id_type, expression in id_exprs.items()
    )
    edges_df = project(df, nodes=f"array({node_exprs})").selectExpr(
        "explode(nodes) AS node", "array_min(nodes)"
    )
    components_df = connected_components(edges_df.filter("node IS NOT NULL"))
    return project(
        look_up(
            components_df,
            aggregate_by(components_df, ["root"], group_size="count(*)"),
            "root",
        ),
        id_type="substring_index(node, ':', 1)",
        security_id="substring(node, instr(node, ':') + 1)",
        group_id="root",
        group_size="group_size",
    )
