"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node is merged into the node with the smallest hash among itself and its neighbours. This
shrinks any graph by a constant factor in expectation, so even a long chain takes O(log n) iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.joins import lookup_join
from quayside.operators.pinning import MaterializedFrame, pin


def _relabel(df: DataFrame, column: str, mapping: MaterializedFrame) -> DataFrame:
    """Replace each node in ``column`` with its representative in ``mapping``, leaving unmapped nodes unchanged."""
    joined_df = lookup_join(
        df.withColumn("_node", F.col(column)), mapping, "_node", "left"
    )
    return joined_df.withColumn(column, F.coalesce("_into", column)).select(*df.columns)


def _canonicalise_edges(edges: DataFrame) -> MaterializedFrame:
    return pin(
        edges.where("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def label_components(
    nodes_df: DataFrame, edges_df: DataFrame, node_col: str
) -> DataFrame:
    """Add ``component``, the representative node of each connected component of the two-column ``edges_df``."""
    edges = _canonicalise_edges(edges_df.toDF("a", "b"))
    mappings = []
    while edges.max_rows:
        min_sql = f"least(struct(xxhash64({len(mappings)}, a), a AS node), struct(xxhash64({len(mappings)}, b), b AS node))"
        candidates_df = edges.rows.selectExpr(
            "explode(array(a, b)) AS _node", f"{min_sql} AS offer"
        )
        mapping = pin(
            candidates_df.groupBy("_node").agg(
                F.min("offer").getField("node").alias("_into")
            )
        )
        mappings.append(mapping)
        edges = _canonicalise_edges(
            _relabel(_relabel(edges.rows, "a", mapping), "b", mapping)
        )

    labelled_df = nodes_df.withColumn("component", F.col(node_col))
    if not mappings:
        return labelled_df
    # Compose the mappings in reverse, starting with the smallest, to keep the total work linear in the graph size.
    composed_mapping = mappings.pop()
    while mappings:
        previous_df = mappings.pop().rows.toDF("member", "label")
        composed_mapping = pin(
            _relabel(previous_df, "label", composed_mapping).toDF("_node", "_into")
        )
    return _relabel(labelled_df, "component", composed_mapping)
