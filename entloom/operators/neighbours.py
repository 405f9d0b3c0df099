"""An exact k-nearest-neighbour self-join for low-dimensional vectors.

A k-d tree partitions the space into cells with roughly equal point counts. Each point's own cell gives an upper
bound on the distance to its nearest neighbours; the point is then replicated to only the cells within that bound.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    posexplode,
    sort_array,
    sqrt,
    struct,
)

from entloom.frames import skew_aware_join
from entloom.operators.ordering import top_k_per_group
from entloom.runtime import materialize_with_metrics, ship_library

# The sample used to choose the splits has at most about _SAMPLES_PER_CELL * 2 ** _MAX_DEPTH rows.
_SAMPLES_PER_CELL = 64
_MAX_DEPTH = 15
_CELLS_PER_CORE = 8
_LEAF_POINTS = 256
_QUERIES_PER_BATCH = 4096


@dataclass(frozen=True)
class _KdTreeCells:
    """The leaf cells of a complete k-d tree, with split axes and thresholds stored in heap order."""

    depth: int
    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, depth: int) -> _KdTreeCells:
        axes = np.zeros(2**depth - 1, int)
        thresholds = np.zeros(2**depth - 1)
        points_by_node = {0: points}
        for node in range(len(thresholds)):
            node_points = points_by_node.pop(node)
            if len(node_points):
                axes[node] = node_points.var(axis=0).argmax()
                values = node_points[:, axes[node]]
                below_max = values[values < values.max()]
                thresholds[node] = (
                    min(np.median(values), below_max.max())
                    if len(below_max)
                    else values[0]
                )
            is_above = node_points[:, axes[node]] > thresholds[node]
            points_by_node[2 * node + 1], points_by_node[2 * node + 2] = (
                node_points[~is_above],
                node_points[is_above],
            )
        return cls(depth, axes, thresholds)

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the cell that contains each point."""
        return self.within(points, np.full(len(points), -1.0))[1]

    def within(
        self, points: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (point indexes, cells), pairing each point with its own cell and all within its squared distance bound."""
        rows = np.arange(len(points))
        nodes = np.zeros(len(points), int)
        axis_distances = np.zeros_like(points)
        for _ in range(self.depth):
            split_offsets = points[rows, self.axes[nodes]] - self.cuts[nodes]
            far_axis_distances = axis_distances.copy()
            far_axis_distances[np.arange(len(rows)), self.axes[nodes]] = (
                split_offsets**2
            )
            far_in_range = far_axis_distances.sum(axis=1) <= bounds[rows]
            near_child = 2 * nodes + 1 + (split_offsets > 0)
            far_child = 2 * nodes + 2 - (split_offsets > 0)
            rows = np.concatenate([rows, rows[far_in_range]])
            nodes = np.concatenate([near_child, far_child[far_in_range]])
            axis_distances = np.concatenate(
                [axis_distances, far_axis_distances[far_in_range]]
            )
        return rows, nodes


def nearest_neighbours(
    vectors_df: DataFrame, key: str, k: int = 5, cell_points: int = 250_000
) -> DataFrame:
    """Find the ``k`` nearest other rows by ``vector`` for each integer ``key``, breaking ties by the smaller key."""
    spark = vectors_df.sparkSession
    ship_library(spark)
    # Duplicate vectors are queried once, and only their k + 1 smallest keys can be returned as neighbours.
    num_candidates = k + 1
    keyed_df = vectors_df.select(col(key).cast("bigint").alias("id"), "vector")
    capped_df = top_k_per_group(keyed_df, ["vector"], ["id"], num_candidates)
    points_df, count = materialize_with_metrics(capped_df, F.count("*"))

    cells_for_parallelism = min(
        _CELLS_PER_CORE * spark.sparkContext.defaultParallelism,
        count / _QUERIES_PER_BATCH,
    )
    cell_count = max(count / cell_points, cells_for_parallelism)
    tree = spark.sparkContext.broadcast(
        _fit_cells_to_sample(points_df, count, min(_tree_depth(cell_count), _MAX_DEPTH))
    )

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch.append_column("cell", pa.array(tree.value.home(_to_matrix(batch))))
            for batch in batches
        )

    def route_queries(point_table: pa.Table) -> pa.Table:
        query_table = point_table.filter(point_table["position"].to_numpy() == 1)
        bounds = _knn_distance_bounds(
            _to_matrix(query_table), _to_matrix(point_table), num_candidates
        )
        rows, target_cells = tree.value.within(_to_matrix(query_table), bounds)
        return pa.table(
            {
                "target": target_cells,
                "vector": query_table["vector"].take(rows),
                "bound": bounds[rows],
            }
        )

    def search_cell(query_table: pa.Table, point_table: pa.Table) -> pa.Table:
        return _search_neighbours(
            query_table, point_table.sort_by("id"), num_candidates
        )

    cell_groups = points_df.mapInArrow(
        assign_cells, "id bigint, vector array<double>, position int, cell bigint"
    ).groupBy("cell")
    query_groups = cell_groups.applyInArrow(
        route_queries, "target bigint, vector array<double>, bound double"
    ).groupBy("target")
    candidates_df = query_groups.cogroup(cell_groups).applyInArrow(
        search_cell, "vector array<double>, squared double, id bigint"
    )
    nearest = F.slice(
        sort_array(collect_list(struct("squared", "id"))), 1, num_candidates
    )
    neighbours = F.slice(
        F.filter("best", lambda neighbour: neighbour["id"] != col(key)), 1, k
    )
    return (
        skew_aware_join(
            vectors_df,
            candidates_df.groupBy("vector").agg(nearest.alias("best")),
            ["vector"],
            "inner",
        )
        .select(key, posexplode(neighbours))
        .select(
            key,
            (col("pos") + 1).alias("position"),
            col("col.id").alias("neighbour_id"),
            sqrt("col.squared").alias("distance"),
        )
    )


def _fit_cells_to_sample(points_df: DataFrame, count: int, depth: int) -> _KdTreeCells:
    """Fit the k-d tree to a sample. The sample only affects cell balance; the join is exact regardless."""
    if not depth:
        return _KdTreeCells.fit(np.empty((0, 1)), 0)
    sample_df = points_df.select("vector").sample(
        min(1.0, _SAMPLES_PER_CELL * 2**depth / count), seed=1
    )
    return _KdTreeCells.fit(_to_matrix(sample_df.toArrow()), depth)


def _tree_depth(cell_count: float) -> int:
    return math.ceil(math.log2(max(cell_count, 1)))


def _to_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    values = np.asarray(pc.list_flatten(table["vector"]), float)
    return values.reshape(table.num_rows, -1 if table.num_rows else 1)


def _group_by_label(labels: np.ndarray, values: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(labels, kind="stable")
    unique_labels, starts = np.unique(labels[order], return_index=True)
    return dict(zip(unique_labels, np.split(values[order], starts[1:]), strict=False))


def _split_into_leaves(
    points: np.ndarray,
) -> tuple[_KdTreeCells, dict[int, np.ndarray]]:
    """Index one task's points with a local k-d tree, so that distances are only computed between small blocks."""
    tree = _KdTreeCells.fit(points, _tree_depth(len(points) / _LEAF_POINTS))
    return tree, _group_by_label(tree.home(points), np.arange(len(points)))


def _squared_distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    sq_distances = np.zeros((len(queries), len(points)))
    for axis in range(queries.shape[1]):
        sq_distances += np.square(queries[:, axis, None] - points[:, axis])
    return sq_distances


def _knn_distance_bounds(queries: np.ndarray, points: np.ndarray, k: int) -> np.ndarray:
    """Return an upper bound on the squared distance from each query to its ``k``-th nearest point."""
    bounds = np.full(len(queries), np.inf)
    if len(queries) and len(points) >= k:
        tree, indexes_by_leaf = _split_into_leaves(points)
        for leaf, rows in _group_by_label(
            tree.home(queries), np.arange(len(queries))
        ).items():
            candidates = (
                points[indexes_by_leaf[leaf]]
                if len(indexes_by_leaf[leaf]) >= k
                else points
            )
            bounds[rows] = np.partition(
                _squared_distances(queries[rows], candidates), k - 1
            )[:, k - 1]
    return bounds


def _search_neighbours(
    query_table: pa.Table, point_table: pa.Table, k: int
) -> pa.Table:
    """Find each query's ``k`` nearest points within its bound. ``point_table`` must be sorted by id."""
    queries = _to_matrix(query_table)
    bounds = query_table["bound"].to_numpy()
    points = _to_matrix(point_table)
    results = [(np.empty(0, int), np.empty(0), np.empty(0, int))]
    if len(queries) and len(points):
        tree, indexes_by_leaf = _split_into_leaves(points)
        for chunk in np.array_split(
            np.argsort(tree.home(queries)), math.ceil(len(queries) / _QUERIES_PER_BATCH)
        ):
            chunk_rows, target_leaves = tree.within(queries[chunk], bounds[chunk])
            matches = results[:1]
            for leaf, rows in _group_by_label(target_leaves, chunk[chunk_rows]).items():
                if leaf in indexes_by_leaf:
                    sq_distances = _squared_distances(
                        queries[rows], points[indexes_by_leaf[leaf]]
                    )
                    row, column = np.nonzero(sq_distances <= bounds[rows, None])
                    matches.append(
                        (
                            rows[row],
                            sq_distances[row, column],
                            indexes_by_leaf[leaf][column],
                        )
                    )
            results.append(
                _top_k_per_query(*map(np.concatenate, zip(*matches, strict=True)), k)
            )
    query_idx, sq_distances, point_idx = map(np.concatenate, zip(*results, strict=True))
    return pa.table(
        {
            "vector": query_table["vector"].take(query_idx),
            "squared": sq_distances,
            "id": point_table["id"].take(point_idx),
        }
    )


def _top_k_per_query(
    query_idx: np.ndarray, sq_distances: np.ndarray, point_idx: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    order = np.lexsort((point_idx, sq_distances, query_idx))
    rank = np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
    top_idx = order[rank < k]
    return query_idx[top_idx], sq_distances[top_idx], point_idx[top_idx]
