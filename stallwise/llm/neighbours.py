"""Approximate nearest neighbour search by inner product, over shards that each hold a robust-pruned graph.

Rows are partitioned into cells of similar direction, and an oversized cell is hash-partitioned into several shards. A
query probes the shards of its nearest cells, and the candidates are scored exactly and ranked. The number of cells to
probe depends on the data, so it is calibrated on a sample of the queries. Clustered vectors need only a few probes at
any scale, and the cost grows with the row count. Uniformly distributed vectors need most cells probed to keep recall.

A vector is ignored if it is null, empty or zero, if it has a null or non-finite component, or if its id is null.
Only vectors of the same dimension are compared. Duplicate rows count once, but an id with several different vectors
is a candidate for each of them, and may be ranked more than once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql.functions import col, desc, row_number, size

from stallwise.llm.batches import lengths_to_offsets, segment_positions, slice_by_size
from stallwise.llm.pruned_graph import build_graph, search_graph
from stallwise.llm.routing import Cells, as_matrix, nearest_cells, draw, fit_cells
from stallwise.operators.components import splitmix64
from stallwise.operators.frames import derive, summarize
from stallwise.session import materialize

_INDEX_SCHEMA = (
    "dimension int, cell int, part long, parts long, "
    "node int, vec_ids array<long>, vector array<double>, edges array<int>, centre array<float>"
)
_RESULT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "probe": pa.int32(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
    }
)
_CELL_KEYS = ["dimension", "cell"]
_MAX_VALUES_PER_CHUNK = 1 << 22
_MAX_PARTITIONS = 1 << 17


def build_index(
    vectors: DataFrame,
    shard_size: int = 8_000,
    degree: int = 32,
    beam: int = 64,
    alpha: float = 1.2,
    sample_values: int = 1 << 23,
) -> DataFrame:
    """Index every valid row (``vec_id``, ``embedding``). The result can be saved like any table.

    The index has one row per graph node; identical vectors in a shard share a node. ``beam`` is the beam width of the
    candidate searches, ``degree`` the number of neighbours kept by pruning, and ``alpha`` the pruning relaxation
    factor. Cells are fitted on a sample of at most ``sample_values`` components, and the first node of each shard
    stores its cell's centroid.
    """
    if degree < 2:
        raise ValueError("degree must be at least 2")
    valid_vectors = _filter_valid_vectors(vectors)
    cells = fit_cells(valid_vectors, shard_size, sample_values)

    def build_shard(rows: pa.Table) -> pa.Table:
        unique_vectors, node_indices = np.unique(
            as_matrix(rows["vector"]), axis=0, return_inverse=True
        )
        node_indices, ids = np.unique(
            np.column_stack([node_indices.ravel(), rows["id"].to_numpy()]), axis=0
        ).T
        members = _to_list_array(np.bincount(node_indices), ids)
        order = np.argsort(
            splitmix64(ids[members.offsets.to_numpy()[:-1]]), kind="stable"
        )
        edges = build_graph(unique_vectors[order], degree, beam, alpha).astype(np.int32)
        centroids = [None] * len(order)
        if unique_vectors.shape[1] in cells:
            centroids[0] = cells[unique_vectors.shape[1]].centres[
                rows["cell"][0].as_py()
            ]
        shard_columns = {
            name: rows[name][: len(order)] for name in (*_CELL_KEYS, "part", "parts")
        }
        node_columns = {
            "node": np.arange(len(order), dtype=np.int32),
            "vec_ids": members.take(order),
            "vector": _to_list_array(
                np.full(len(order), unique_vectors.shape[1]),
                unique_vectors[order].ravel(),
            ),
            "edges": _to_list_array(
                (edges < len(order)).sum(axis=1), edges[edges < len(order)]
            ),
            "centre": pa.array(centroids, pa.list_(pa.float32())),
        }
        return pa.table(shard_columns | node_columns)

    assigned = materialize(
        valid_vectors.distinct().withColumn("cell", nearest_cells(cells)[0])
    )
    shard_counts = materialize(
        summarize(
            assigned,
            *_CELL_KEYS,
            parts=f"greatest(1, bigint(round(count(*) / {shard_size:d})))",
        )
    )
    sharded = derive(
        assigned.join(shard_counts, _CELL_KEYS),
        part="pmod(xxhash64(id, vector), parts)",
    )
    return materialize(
        _repartition_and_group(
            sharded, _collect_sum(shard_counts, "parts"), *_CELL_KEYS, "part"
        ).applyInArrow(build_shard, _INDEX_SCHEMA)
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    beam: int = 160,
    block_size: int = 4_000,
    coverage: float = 0.99,
    trial_queries: int = 256,
) -> DataFrame:
    """Find ``k`` approximate nearest neighbours per valid query (``vec_id``, ``embedding``), excluding its own id.

    Returns ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``, the inner product in double precision. Ties are
    broken by the smaller id. A wider ``beam`` raises recall; shards no larger than it are searched exhaustively.

    A sample of at most ``trial_queries`` first searches all shards. Every query then probes as many of its nearest
    cells as were needed to find the fraction ``coverage`` of the sample's neighbours, or more if those cells have too
    few rows. A coverage of 1 searches all cells.
    """
    if not 0 < coverage <= 1:
        raise ValueError("coverage must be above 0 and at most 1")

    def run_beam_search(
        nodes: pa.Table, vectors: np.ndarray, query_vectors: np.ndarray
    ) -> np.ndarray:
        adjacency_lists = nodes["edges"].combine_chunks()
        degrees = adjacency_lists.value_lengths().to_numpy()
        edges = np.full((len(nodes), degrees.max()), len(nodes), np.int32)
        edges[np.repeat(np.arange(len(nodes)), degrees), segment_positions(degrees)] = (
            adjacency_lists.flatten().to_numpy()
        )
        return search_graph(vectors, edges, query_vectors, max(beam, k + 1))

    search = _ShardedSearch(index, k, block_size, run_beam_search)
    valid_queries = materialize(_filter_valid_vectors(queries).distinct())
    if search.cells and coverage < 1:
        sample_results = search.nearest(
            search.routed(
                draw(valid_queries, valid_queries.count(), trial_queries),
                search.most_cells,
            )
        )
        max_probe = sample_results.selectExpr(
            f"percentile_disc({coverage:f}) WITHIN GROUP (ORDER BY probe)"
        ).first()[0]
        if max_probe is not None:
            return search.nearest(
                search.routed(valid_queries, int(max_probe) + 1)
            ).drop("probe")
    return search.nearest(search.everywhere(valid_queries)).drop("probe")


def brute_force_search(
    index: DataFrame, queries: DataFrame, k: int = 20, block_size: int = 500
) -> DataFrame:
    """Compute the exact result that ``search_index`` approximates, comparing each query block with every vector."""

    def select_all_nodes(
        _: pa.Table, vectors: np.ndarray, query_vectors: np.ndarray
    ) -> np.ndarray:
        return np.broadcast_to(
            np.arange(len(vectors)), (len(query_vectors), len(vectors))
        )

    search = _ShardedSearch(index, k, block_size, select_all_nodes)
    return search.nearest(
        search.everywhere(materialize(_filter_valid_vectors(queries).distinct()))
    ).drop("probe")


def recall(found: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of the exact neighbours that were found, or 1 if there are none."""
    with_hits = exact.join(
        found.selectExpr("query_id", "vec_id", "1.0D AS hit"),
        ["query_id", "vec_id"],
        "left",
    )
    return with_hits.selectExpr("coalesce(avg(coalesce(hit, 0)), 1)").first()[0]


@dataclass(frozen=True)
class _ShardedSearch:
    """A top-k search over a sharded index, where ``propose`` selects each query's candidate nodes within a shard.

    A *routed query* is a query with a ``cell`` to search and that cell's 0-based rank for the query, the ``probe``.
    """

    index: DataFrame
    k: int
    block_size: int
    propose: Callable[[pa.Table, np.ndarray, np.ndarray], np.ndarray]

    @cached_property
    def summary(self) -> DataFrame:
        aggregations = {
            "parts": "max(parts)",
            "size": "sum(size(vec_ids))",
            "centre": "first(centre, true)",
        }
        return materialize(summarize(self.index, *_CELL_KEYS, **aggregations))

    @cached_property
    def cells(self) -> dict[int, Cells]:
        """The cells that have centroids, by dimension. Their number is bounded by the ``build_index`` sample size."""
        cells_by_dimension = defaultdict(list)
        for row in sorted(self.summary.filter("centre IS NOT NULL").collect()):
            cells_by_dimension[row.dimension].append((row.cell, row.centre, row.size))
        dtypes = (np.int32, np.float32, np.int64)
        return {
            dimension: Cells(*map(np.array, zip(*rows), dtypes))
            for dimension, rows in cells_by_dimension.items()
        }

    @property
    def most_cells(self) -> int:
        return max(len(cells.numbers) for cells in self.cells.values())

    def routed(self, queries: DataFrame, probes: int) -> DataFrame:
        """Route each query to its nearest cells. They must hold ``k + 1`` rows, as one may be the query itself."""
        routes = materialize(
            queries.withColumn("cells", nearest_cells(self.cells, probes, self.k + 1))
        )
        return routes.selectExpr(*queries.columns, "posexplode(cells) AS (probe, cell)")

    def everywhere(self, queries: DataFrame) -> DataFrame:
        return derive(
            queries.join(self.summary.select(*_CELL_KEYS), "dimension"), probe="0"
        )

    def meetings(self, routed_queries: DataFrame) -> tuple[DataFrame, DataFrame, int]:
        """Return the nodes and the queries replicated for every (shard, query block) pair, and the number of pairs."""
        block_counts = summarize(
            routed_queries, *_CELL_KEYS, blocks=f"ceil(count(*) / {self.block_size:d})"
        )
        block_counts = materialize(
            block_counts.join(self.summary.select(*_CELL_KEYS, "parts"), _CELL_KEYS)
        )
        nodes = self.index.join(block_counts.drop("parts"), _CELL_KEYS).selectExpr(
            *_CELL_KEYS,
            "part",
            "explode(sequence(0L, blocks - 1)) AS block",
            "node",
            "vec_ids",
            "vector",
            "edges",
        )
        queries = derive(
            routed_queries.join(block_counts, _CELL_KEYS),
            block="pmod(xxhash64(id, vector), blocks)",
        ).selectExpr(
            *_CELL_KEYS,
            "explode(sequence(0L, parts - 1)) AS part",
            "block",
            "id",
            "probe",
            "vector",
        )
        return nodes, queries, _collect_sum(block_counts, "parts * blocks")

    def nearest(self, routed_queries: DataFrame) -> DataFrame:
        """Return each query's top ``k`` rows across its probed cells, with the ``probe`` that found them."""
        k, find_candidates = self.k, self.propose

        def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
            if not len(shard) or not len(block):
                return _RESULT_SCHEMA.empty_table()
            shard = shard.sort_by("node")
            vectors = as_matrix(shard["vector"])
            members = shard["vec_ids"].combine_chunks()
            candidates = find_candidates(shard, vectors, as_matrix(block["vector"]))
            values_per_query = np.full(
                len(block), candidates.shape[1] * vectors.shape[1]
            )
            return pa.concat_tables(
                _select_top_k(block[chunk], candidates[chunk], vectors, members, k)
                for chunk in slice_by_size(values_per_query, _MAX_VALUES_PER_CHUNK)
            )

        nodes, queries, num_groups = self.meetings(routed_queries)
        cogrouped = _repartition_and_group(
            nodes, num_groups, *_CELL_KEYS, "part", "block"
        ).cogroup(
            _repartition_and_group(queries, num_groups, *_CELL_KEYS, "part", "block")
        )
        shard_results = cogrouped.applyInArrow(
            search_shard, "query_id long, probe int, vec_id long, score double"
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return shard_results.select(
            "query_id", rank.alias("rank"), "vec_id", "score", "probe"
        ).filter(col("rank") <= k)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return (
        vectors.selectExpr(
            "CAST(vec_id AS long) AS id", "CAST(embedding AS array<double>) AS vector"
        )
        .filter(
            "id IS NOT NULL AND exists(vector, x -> x <> 0) AND forall(vector, x -> abs(x) < double('inf'))"
        )
        .withColumn("dimension", size("vector"))
    )


def _collect_sum(rows: DataFrame, value: str) -> int:
    return rows.selectExpr(f"coalesce(sum({value}), 0)").first()[0]


def _repartition_and_group(rows: DataFrame, num_groups: int, *keys: str) -> GroupedData:
    """Group by ``keys`` with an explicit partition count.

    Groups take far longer to process than their size in bytes suggests, so Spark must not coalesce their partitions.
    """
    return rows.repartition(min(1 + 2 * num_groups, _MAX_PARTITIONS), *keys).groupBy(
        *keys
    )


def _select_top_k(
    queries: pa.Table,
    candidates: np.ndarray,
    vectors: np.ndarray,
    members: pa.ListArray,
    k: int,
) -> pa.Table:
    """Return each query's top ``k`` rows among its candidates. Products are summed in order, so equal vectors tie."""
    query_ids = queries["id"].to_numpy()
    probes = queries["probe"].to_numpy()
    scores = np.cumsum(
        vectors[candidates] * as_matrix(queries["vector"])[:, None], axis=2
    )[:, :, -1]
    cutoff = np.sort(scores, axis=1)[:, -min(k + 1, scores.shape[1])]
    rows, columns = np.nonzero(~(scores < cutoff[:, None]))
    # A node's ids are sorted ascending, so only the first k + 1 can rank (one may be the query's own id).
    counts = np.minimum(
        members.value_lengths().to_numpy()[candidates[rows, columns]], k + 1
    )
    rows = np.repeat(rows, counts)
    columns = np.repeat(columns, counts)
    ids = members.values.to_numpy()[
        members.offsets.to_numpy()[candidates[rows, columns]]
        + segment_positions(counts)
    ]
    order = np.lexsort([ids, -scores[rows, columns], rows])
    order = order[ids[order] != query_ids[rows[order]]]
    order = order[segment_positions(np.bincount(rows[order])) < k]
    rows, columns = rows[order], columns[order]
    return pa.table(
        [query_ids[rows], probes[rows], ids[order], scores[rows, columns]],
        schema=_RESULT_SCHEMA,
    )


def _to_list_array(lengths: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), pa.array(values)
    )
