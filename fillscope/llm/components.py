"""Distributed connected components for graphs too large for a single machine.

Iterations alternate the small-star and large-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The small-star step is generalised to a union-find over each block of
edges, so an iteration compresses whole paths instead of single hops.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fillscope.functions.expressions import aliased_columns
from fillscope.plans.lookup import LookupTable
from fillscope.plans.scratch import checkpoint

EDGES_PER_BLOCK = 1_000_000


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` (its smallest reachable id) for a two-column edge list.

    The root of each component is omitted. Self-loops, duplicate edges and edges with a null
    endpoint are ignored. Every iteration is checkpointed, so losing an executor only recomputes
    its partitions of the current iteration.
    """
    edges = _contract_edges(input_edges.toDF("node", "parent").where("node != parent"))
    while True:
        # Contraction leaves one edge per node per block, so high-degree nodes do not cause skew.
        edges = checkpoint(
            _contract_edges(edges.repartition("node").sortWithinPartitions("node"))
        )
        min_parents = edges.groupBy("node").min("parent").toDF("parent", "grandparent")
        grandparent_lookup = LookupTable(min_parents, "parent")
        joined_edges = grandparent_lookup.attach(edges)
        edge_count, unresolved_count = joined_edges.selectExpr(
            "count(*)", "count(grandparent)"
        ).first()
        if edge_count == grandparent_lookup.rows and not unresolved_count:
            return edges.withColumnRenamed("parent", "component")
        edges = joined_edges.select(
            "node", *aliased_columns(parent="coalesce(grandparent, parent)")
        )


def local_connected_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted nodes and their smallest reachable ids for edges ``(left[i], right[i])``."""
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[roots]


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Replace each block of edges with star graphs that preserve its connectivity."""

    def contract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _iter_edge_blocks(batches):
            nodes, roots = local_connected_components(
                block["node"].to_numpy(), block["parent"].to_numpy()
            )
            is_child = nodes != roots
            yield pa.record_batch({"node": nodes[is_child], "parent": roots[is_child]})

    bigint_edges = edges.select(
        *aliased_columns(node="bigint(node)", parent="bigint(parent)")
    )
    return bigint_edges.mapInArrow(contract_partition, "node bigint, parent bigint")


def _iter_edge_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += batch.num_rows
        if num_rows >= EDGES_PER_BLOCK:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)
