"""Connected components of a graph of any diameter.

Implements the alternating star algorithm of Kiveris et al. (2014), which needs a logarithmic number of iterations. The
small-star step is extended to a union-find over all edges in a partition, which eliminates most of those iterations.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, least, lit, stack, when

from scholarloom.operators.partitioning import with_group_aggregates
from scholarloom.sources.workspace import (
    release_materialised,
    materialise,
    materialise_and_measure,
)

EDGES_PER_UNION = 2_000_000
_EDGE_SCHEMA = "node bigint, parent bigint"


def find_component_roots(
    edges: DataFrame, edges_per_union: int = EDGES_PER_UNION
) -> DataFrame:
    """Map each ``node`` to the ``root`` (minimum node id) of its connected component.

    ``edges`` has the bigint endpoint columns ``a`` and ``b``. Roots have no row of their own in the result.
    """

    def contract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _contract_to_stars(batches, edges_per_union)

    parent_edges = (
        edges.filter(col("a") != col("b"))
        .select(greatest("a", "b"), least("a", "b"))
        .toDF("node", "parent")
    )
    reparented = parent_edges
    while True:
        # Union-find before the shuffle reduces each node to one edge per task. The input is sorted so that a retried
        # task emits identical edges: mixing partial output from attempts that differ would give incorrect results.
        contracted = parent_edges.sortWithinPartitions("node", "parent").mapInArrow(
            contract_partition, _EDGE_SCHEMA
        )
        forest = materialise(
            contracted.repartition("node")
            .sortWithinPartitions("node")
            .mapInArrow(contract_partition, _EDGE_SCHEMA)
        )
        release_materialised(reparented)
        reparented, metrics = materialise_and_measure(
            _large_star(forest), unsettled=count_if("unsettled")
        )
        release_materialised(forest)
        parent_edges = reparented.dropna(subset="node").select("node", "parent")
        if not metrics["unsettled"]:
            return parent_edges.withColumnRenamed("parent", "root")


def _large_star(forest: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours.

    An edge is flagged ``unsettled`` (not converged) if its previous parent has a parent of its own. A node with
    multiple parents is also unsettled, which is reported through rows with a null ``node``.
    """
    hub = col("hub")
    neighbour = col("neighbour")
    parent_count = col("parents")
    adjacency = forest.select(
        stack(lit(2), "node", "parent", "parent", "node").alias("hub", "neighbour")
    )
    aggregates = {"lowest": F.min(neighbour), "parents": count_if(neighbour < hub)}
    return (
        with_group_aggregates(adjacency, ["hub"], salt_by=["neighbour"], **aggregates)
        .filter((neighbour > hub) | (parent_count > 1))
        .select(
            when(neighbour > hub, neighbour).alias("node"),
            least(hub, "lowest").alias("parent"),
            (parent_count > 0).alias("unsettled"),
        )
    )


def _contract_to_stars(
    batches: Iterable[pa.RecordBatch], edges_per_union: int
) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges into stars with the same connectivity, a bounded number of edges at a time."""
    pending = []
    for batch in batches:
        pending.append(np.column_stack([batch["node"], batch["parent"]]))
        if sum(map(len, pending)) >= edges_per_union:
            # The last node's edges may continue in the next batch, so carry its star edge over.
            last_node = pending[-1][-1, 0]
            star_edges = _union_find(np.vstack(pending))
            carry_over = star_edges[:, 0] == last_node
            pending = [star_edges[carry_over]]
            yield pa.record_batch(list(star_edges[~carry_over].T), ["node", "parent"])
    if pending:
        yield pa.record_batch(
            list(_union_find(np.vstack(pending)).T), ["node", "parent"]
        )


def _union_find(edges: np.ndarray) -> np.ndarray:
    """Return a (node, root) pair for each non-root node, where the root is the minimum node of its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    root = np.arange(len(nodes))
    while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
        np.minimum.at(root, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(root, compressed := root[root]):
            root = compressed
        endpoints = root[endpoints]
    return np.column_stack([nodes, nodes[root]])[nodes != nodes[root]]
