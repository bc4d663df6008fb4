"""Build duplicate clusters from edges between content fingerprints."""

from pyspark.sql import DataFrame

from afterfill.llm.corpus import broadcast_if_small
from afterfill.operators.relational.components import connected_components
from afterfill.operators.relational.frames import with_columns, aggregate_by
from afterfill.workspace import materialize

# Merging more edges locally in each task reduces the number of iterations; this many fit comfortably in task memory.
LINKS_PER_TASK = 250_000


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return a lookup table from each ``fingerprint`` in ``edges`` to the ``root`` of its connected component."""
    edges = materialize(edges)
    components = connected_components(
        edges.coalesce(edges.count() // LINKS_PER_TASK + 1), 2 * LINKS_PER_TASK
    )
    return broadcast_if_small(components.toDF("fingerprint", "root"))


def with_component_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Add a ``root`` column. A fingerprint with no edges is its own root."""
    return with_columns(
        df.join(roots, "fingerprint", "left"), root="coalesce(root, fingerprint)"
    )


def with_cluster_ids(df: DataFrame, roots: DataFrame, id_column: str) -> DataFrame:
    """Add ``class_id`` (the minimum id per root) and ``class_size``. Rows with a null fingerprint are singletons."""
    with_roots = with_component_roots(df, roots)
    clusters = aggregate_by(
        with_roots.filter("root IS NOT NULL"),
        ["root"],
        least=f"min({id_column})",
        n_rows="count(*)",
    )
    return with_columns(
        with_roots.join(
            broadcast_if_small(clusters.filter("n_rows > 1")), "root", "left"
        ),
        class_id=f"coalesce(least, {id_column})",
        class_size="coalesce(n_rows, 1)",
    ).drop("least", "n_rows")
