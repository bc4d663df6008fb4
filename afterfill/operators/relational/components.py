"""Connected components by alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of iterations
is logarithmic in a component's size, whatever its shape, and no step collects a node's neighbours in one
place. Before each iteration, a local union-find also merges the edges within each partition.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from afterfill.operators.relational.frames import project, aggregate_by
from afterfill.operators.relational.lookups import look_up
from afterfill.workspace import materialize

# Each task flushes its union-find state once it holds this many nodes, which bounds memory use.
NODES_PER_MERGE = 1_000_000


def connected_components(
    edges_df: DataFrame, nodes_per_merge: int = NODES_PER_MERGE
) -> DataFrame:
    """Label each node in ``edges_df`` (two string columns) with the minimum node in its component.

    Returns ``node`` and ``root``. Add a self-loop to include an isolated node.
    """
    edges_df = edges_df.toDF("node", "root")
    while True:
        edges_df = materialize(
            _merge_within_partitions(edges_df.distinct(), nodes_per_merge)
        )
        labels_df = _aggregate_root_bounds(edges_df)
        if labels_df.filter("root <> other_root").isEmpty():
            return labels_df.select("node", "root")
        edges_df = _small_star(_large_star(edges_df))


def _aggregate_root_bounds(edges_df: DataFrame) -> DataFrame:
    """Return each node's min and max candidate root. They match for all nodes if and only if the edges form stars."""
    candidate_roots_df = edges_df.selectExpr(
        "explode(array(node, root)) AS node", "root"
    )
    return aggregate_by(
        candidate_roots_df, ["node"], root="min(root)", other_root="max(root)"
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbour_df = aggregate_by(edges_df, ["node"], least="min(root)").toDF(
        "root", "least"
    )
    return project(
        look_up(edges_df, min_neighbour_df, "root"),
        "node",
        root="coalesce(least, root)",
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbour_df = aggregate_by(edges_df, ["node"], least="min(root)")
    return project(
        look_up(edges_df, min_neighbour_df, "node"),
        node="IF(root = least, node, root)",
        root="least",
    )


def _merge_within_partitions(edges_df: DataFrame, nodes_per_merge: int) -> DataFrame:
    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents: dict[str, str] = {}

        def find_root(node: str) -> str:
            while (parent := parents.setdefault(node, node)) != node:
                parents[node] = node = parents[parent]
            return node

        def flush() -> pa.RecordBatch:
            nodes = list(parents)
            roots = [find_root(node) for node in nodes]
            parents.clear()
            return pa.record_batch(
                {
                    "node": pa.array(nodes, pa.string()),
                    "root": pa.array(roots, pa.string()),
                }
            )

        for batch in batches:
            for edge in zip(batch["node"].to_pylist(), batch["root"].to_pylist()):
                min_root, max_root = sorted(map(find_root, edge))
                parents[max_root] = min_root
                if len(parents) >= nodes_per_merge:
                    yield flush()
        yield flush()

    return edges_df.mapInArrow(union_find, "node string, root string")
