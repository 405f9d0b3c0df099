"""Graph algorithms implemented with joins and aggregations: link traversal and connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    struct,
    to_json,
)

from entloom.frames import skew_aware_join
from entloom.runtime import materialize, materialize_with_metrics, ship_library

_DOUBLINGS_PER_PASS = 3
_MAX_EDGES_IN_MEMORY = 2_000_000


def follow_links(
    start_nodes: DataFrame, links: DataFrame, max_broadcast_bytes: int = 32 << 20
) -> DataFrame:
    """Traverse ``links`` (``node``, ``next``; at most one per node) from each ``start``.

    Returns ``start``, ``node`` and a 1-based ``step`` for every node reached. Traversal stops at a node
    with no outgoing link, or before revisiting a node. Link tables of up to ``max_broadcast_bytes`` are
    broadcast; larger ones are traversed with iterative joins.
    """
    links, size_bytes = materialize_with_metrics(
        links, F.sum(octet_length(to_json(struct("*"))))
    )
    if (size_bytes or 0) > max_broadcast_bytes:
        return _follow_by_pointer_jumping(start_nodes, links)
    return _follow_broadcast(start_nodes, links)


def _follow_broadcast(start_nodes: DataFrame, links: DataFrame) -> DataFrame:
    broadcast_links = start_nodes.sparkSession.sparkContext.broadcast(
        dict(links.collect())
    )

    def traverse_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for start in (start for batch in batches for start in batch["start"]):
            visited, node = {}, start.as_py()
            while node is not None and node not in visited:
                visited[node] = len(visited) + 1
                node = broadcast_links.value.get(node)
            nodes = pa.array(list(visited), start.type)
            steps = pa.array(visited.values(), pa.int32())
            yield pa.record_batch(
                {"start": pa.repeat(start, len(nodes)), "node": nodes, "step": steps}
            )

    node_type = start_nodes.schema["start"].dataType.simpleString()
    return start_nodes.mapInArrow(
        traverse_links, f"start {node_type}, node {node_type}, step int"
    )


def _follow_by_pointer_jumping(start_nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Traverse links by pointer jumping, doubling the known path length with each join.

    A path of n nodes takes O(log n) joins and never has to fit in a single task.
    """
    reached = start_nodes.select(
        "start", col("start").alias("node"), lit(1).alias("step")
    )
    jumps, stride = links, 1
    while True:
        for _ in range(_DOUBLINGS_PER_PASS):
            target = struct(
                col("next").alias("node"), (col("step") + stride).alias("step")
            )
            current_and_target = inline(array(struct("node", "step"), target))
            reached = (
                reached.join(jumps, "node", "left")
                .select("start", current_and_target)
                .dropna(subset="node")
            )
            jumps = (
                jumps.toDF("node", "via")
                .join(jumps.toDF("via", "next"), "via")
                .drop("via")
            )
            stride *= 2
        first_visits = reached.groupBy("start", "node").agg(F.min("step").alias("step"))
        reached, max_step = materialize_with_metrics(first_visits, F.max("step"))
        if max_step is None or max_step < stride:
            return reached
        jumps = materialize(jumps)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of an undirected two-column edge list with the smallest node of its ``component``.

    Represent an isolated node as a self-loop. Large-star and small-star steps (Kiveris et al., 2014)
    alternate until every component is a star. They aggregate only a minimum per node, so the edges of
    a high-degree node are never collected in one task. Before each pair of steps, edges are contracted
    locally within each partition.
    """
    ship_library(edges.sparkSession)
    src_col, dst_col = edges.columns
    links = edges.select(
        greatest(src_col, dst_col).alias("node"),
        least(src_col, dst_col).alias("component"),
    )
    while True:
        links = materialize(links.distinct().mapInArrow(_contract_edges, links.schema))
        if _is_star_forest(links):
            return links.distinct()
        links = _small_star(materialize(_large_star(links)))


def _large_star(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours, and the node itself, to its smallest neighbour."""
    min_neighbours = (
        links.groupBy("node").agg(F.min("component")).toDF("component", "smallest")
    )
    return (
        skew_aware_join(links, min_neighbours, ["component"])
        .select("node", col("smallest").alias("component"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link every node's smaller neighbours, and the node itself, to its smallest neighbour."""
    min_neighbours = links.groupBy("node").agg(F.min("component").alias("smallest"))
    endpoints = explode(array("node", "component")).alias("node")
    return skew_aware_join(links, min_neighbours, ["node"]).select(
        endpoints, col("smallest").alias("component")
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Check that every node has exactly one component label and every root is labelled with itself."""
    node_labels = links.select(
        explode(array("node", "component")).alias("node"), "component"
    )
    conflict_flags = node_labels.groupBy("node").agg(
        (F.min("component") != F.max("component")).alias("disputed")
    )
    return conflict_flags.where("disputed").isEmpty()


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges into stars, in bounded chunks, preserving connectivity."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows >= _MAX_EDGES_IN_MEMORY:
            yield from _to_star_edges(pa.Table.from_batches(buffer))
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield from _to_star_edges(pa.Table.from_batches(buffer))


def _to_star_edges(edges: pa.Table) -> list[pa.RecordBatch]:
    nodes = (
        pa.chunked_array(edges.column(0).chunks + edges.column(1).chunks)
        .unique()
        .sort()
    )
    left, right = (
        pc.index_in(endpoints, nodes).to_numpy() for endpoints in edges.columns
    )
    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root[root] != root).any():
            root = root[root]
    return pa.table([nodes, nodes.take(root)], schema=edges.schema).to_batches()
