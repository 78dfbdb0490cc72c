"""Connected components by iterative graph contraction, without collecting any component into a single partition."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import first, row_number

from stallwise.session import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` and its component's ``root``, given edges as the long columns ``node`` and ``other``.

    Each batch of edges is contracted to its local component roots. A node that appears in several batches connects
    their roots, and those edges form the smaller graph for the next iteration. A node has at most one row per batch,
    regardless of its degree. Roots are the first nodes in a fixed pseudo-random order, so even a path graph converges
    in a logarithmic number of iterations.
    """
    levels = []
    while not levels or not edges_df.isEmpty():
        local_roots_df = edges_df.select("node", "other").mapInArrow(
            _contract_batches, "node long, root long, draw long"
        )
        node_window = Window.partitionBy("node").orderBy("draw")
        ranked_df = local_roots_df.withColumns(
            {
                "best": first("root").over(node_window),
                "place": row_number().over(node_window),
            }
        )
        level_df = materialize(
            ranked_df.filter("place = 1 OR root <> best").select("node", "root", "best")
        )
        levels.append(level_df.filter("root = best").select("node", "root"))
        edges_df = (
            level_df.filter("root <> best")
            .selectExpr("root AS node", "best AS other")
            .distinct()
        )
    return reduce(_propagate_roots, reversed(levels))


def find_local_roots(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an in-memory edge list and the root of each node's component."""
    endpoints = np.concatenate([src, dst])
    _, first_indices, edges = np.unique(
        splitmix64(endpoints).view(np.int64), return_index=True, return_inverse=True
    )
    parent = np.arange(len(first_indices))
    edges = edges.reshape(2, -1)
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    return endpoints[first_indices], endpoints[first_indices[parent]]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser, for sharding and pseudo-random ordering."""
    mixed = values.astype(np.uint64)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, roots = find_local_roots(
            batch["node"].to_numpy(), batch["other"].to_numpy()
        )
        yield pa.record_batch(
            [nodes, roots, splitmix64(roots).view(np.int64)], ["node", "root", "draw"]
        )


def _propagate_roots(upper: DataFrame, lower: DataFrame) -> DataFrame:
    root_mapping_df = upper.selectExpr("node AS root", "root AS final")
    return lower.join(root_mapping_df, "root", "left").selectExpr(
        "node", "coalesce(final, root) AS root"
    )
