"""Connected components of a graph with 64-bit node ids, computed by partition-wise edge contraction.

Each iteration splits the edges into partitions of bounded size, so even a node with a third of all edges causes no
skew. Each task contracts the components within its partition. Nodes that appear in several partitions connect the
local roots, forming the smaller graph of the next iteration. Roots are chosen at random, so chains of any shape
converge in few iterations.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.frames import map_batches
from quayside.llm.texts import mix_hash
from quayside.operators.joins import lookup_join
from quayside.operators.pinning import MaterializedFrame, checkpoint, pin

EDGES_PER_TASK = 1_000_000


def contract_edges(
    src: np.ndarray, dst: np.ndarray, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Run union-find on the edges from ``src`` to ``dst`` and return the nodes and each node's component root."""
    endpoints = np.concatenate([src, dst])
    priorities = mix_hash(
        mix_hash(endpoints.view(np.uint64)) + mix_hash(np.array([seed], np.uint64))
    )
    _, first_indices, node_indices = np.unique(
        priorities, return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    parents = np.arange(len(first_indices))
    left = node_indices[: len(src)]
    right = node_indices[len(src) :]
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        roots_differ = parents[left] != parents[right]
        left = parents[left[roots_differ]]
        right = parents[right[roots_differ]]
    return nodes, nodes[parents]


def _contract_block(
    seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if partition_batches := list(batches):
        edges = pa.Table.from_batches(partition_batches)
        nodes, roots = contract_edges(
            edges["a"].to_numpy(), edges["b"].to_numpy(), seed
        )
        yield pa.record_batch({"node": nodes, "root": roots})


def find_component_roots(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK, iteration: int = 0
) -> MaterializedFrame:
    """Return each ``node`` in the edge list (columns ``a`` and ``b``) with the ``root`` of its connected component."""
    edges = pin(edges)
    contract_partitions = partial(
        map_batches,
        compute=partial(_contract_block, iteration),
        returns="node bigint, root bigint",
    )
    if edges.max_rows <= links_per_task:
        return pin(contract_partitions(edges.rows.coalesce(1)))

    symmetric_edges = edges.rows.selectExpr("stack(2, a, b, b, a) AS (a, b)")
    partitioned_edges = symmetric_edges.repartitionByRange(
        2 * edges.max_rows // links_per_task + 1, "a", "b"
    )
    local_roots = checkpoint(
        contract_partitions(partitioned_edges)
        .groupBy("node")
        .agg(F.collect_set("root").alias("roots"))
    )
    root_edges = (
        local_roots.selectExpr("explode(roots) AS a", "array_min(roots) AS b")
        .where("a <> b")
        .distinct()
    )
    global_roots = find_component_roots(root_edges, links_per_task, iteration + 1)
    members = lookup_join(
        local_roots.selectExpr("node AS member", "array_min(roots) AS node"),
        global_roots,
        "node",
        "left",
    )
    return pin(members.selectExpr("member AS node", "coalesce(root, node) AS root"))
