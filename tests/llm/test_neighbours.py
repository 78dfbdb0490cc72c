"""Test graph-based approximate nearest neighbour search against brute-force search."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stallwise.llm import neighbours
from stallwise.llm.neighbours import (
    build_index,
    recall,
    brute_force_search,
    search_index,
)
from stallwise.llm.pruned_graph import build_graph, robust_prune
from stallwise.llm.queries import find_neighbours
from stallwise.llm.routing import Cells
from tests.helpers import values


def create_vectors_df(spark, rows):
    records = [
        {"vec_id": vec_id, "embedding": vector, "vector": "extra", "part": "extra"}
        for vec_id, vector in rows
    ]
    column_types = {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float64()),
        "vector": pa.string(),
        "part": pa.string(),
    }
    return spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(column_types)))


def knn_brute_force(points: np.ndarray, k: int = 20) -> list[tuple]:
    rows = []
    for query_id in range(0, len(points), 20):
        scores = np.cumsum(points * points[query_id], axis=1)[:, -1]
        nearest = [
            int(vec_id)
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(nearest, 1)
        ]
    return rows


def generate_points(
    distribution: str, size: int = 5_000, dimension: int = 48
) -> np.ndarray:
    rng = np.random.default_rng(8)
    points = rng.normal(size=(size, dimension))
    if distribution == "clusters":
        points = (
            rng.normal(size=(25, dimension))[rng.integers(25, size=size)] + 0.2 * points
        )
    if distribution == "crowds":
        points[::3], points[1::3] = points[0], points[1] + 0.05 * points[1::3]
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    return (
        points * rng.lognormal(0, 0.5, (size, 1))
        if distribution == "unequal_norms"
        else points
    )


@pytest.mark.parametrize("shape", ["uniform", "clusters", "crowds", "unequal_norms"])
def test_recall_across_multiple_shards_and_blocks(spark, shape):
    points = generate_points(shape)
    vectors_df = create_vectors_df(spark, enumerate(points.tolist()))
    index_df = build_index(vectors_df, shard_size=2_500)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    exact_df = brute_force_search(index_df, queries_df)

    assert sorted(
        vec_id for vec_ids in values(index_df, "vec_ids") for vec_id in vec_ids
    ) == list(range(len(points)))
    assert sorted(values(exact_df)) == knn_brute_force(points)
    assert recall(search_index(index_df, queries_df, block_size=100), exact_df) >= 0.97


def test_shuffled_rows_scale_linearly_for_clustered_vectors(spark, monkeypatch):
    shuffled_rows = {}
    original_meetings = neighbours._ShardedSearch.meetings

    def spy_meetings(search, visits_df):
        nodes_df, queries_df, count = original_meetings(search, visits_df)
        shuffled_rows[size] = (
            shuffled_rows.get(size, 0) + nodes_df.count() + queries_df.count()
        )
        return nodes_df, queries_df, count

    monkeypatch.setattr(neighbours._ShardedSearch, "meetings", spy_meetings)
    monkeypatch.setattr(neighbours, "_MAX_PARTITIONS", 8)
    for size in (3_000, 6_000, 12_000):
        rng = np.random.default_rng(size)
        points = rng.normal(size=(size // 50, 24))[
            np.arange(size) // 50
        ] + 0.15 * rng.normal(size=(size, 24))
        points /= np.linalg.norm(points, axis=1, keepdims=True)
        vectors_df = create_vectors_df(spark, enumerate(points.tolist()))
        index_df = build_index(vectors_df, shard_size=100, degree=8, beam=16)
        actual = values(
            search_index(
                index_df,
                vectors_df.filter("vec_id % 20 = 0"),
                beam=40,
                trial_queries=50,
            )
        )
        expected = knn_brute_force(points)
        assert sorted(row[:2] for row in actual) == [row[:2] for row in expected]
        assert len(
            {row[::2] for row in actual} & {row[::2] for row in expected}
        ) >= 0.95 * len(expected)

    # Sending every query to all 30, 60 and 120 shards would shuffle 2.5, 4 and 7 rows per input row.
    assert all(
        row_count <= 3 * size for size, row_count in shuffled_rows.items()
    ), shuffled_rows
    assert shuffled_rows[12_000] <= 4.5 * shuffled_rows[3_000]


def test_query_probes_extra_cells_until_min_rows_is_reached():
    cells = Cells(
        np.array([3, 5, 8]),
        np.array([[1, 0], [0, 1], [-1, 0]], np.float32),
        np.array([2, 30, 30]),
    )
    points = np.array([[1, 0.1], [-0.1, 1]], np.float32)
    assert [
        cell_ids.tolist() for cell_ids in cells.ranked(points, probes=1, rows=21)
    ] == [[3, 5], [5]]
    assert [
        cell_ids.tolist() for cell_ids in cells.ranked(points, probes=2, rows=33)
    ] == [[3, 5, 8], [5, 8]]


def test_saved_index_routes_mixed_dimensions_and_splits_oversized_cell(spark, tmp_path):
    points = generate_points("clusters", 900, 8)
    points[::3] = points[0]
    vectors_df = create_vectors_df(
        spark, [*enumerate(points.tolist()), (1000, [1.0, 0.0]), (1001, [3.0, 1.0])]
    )
    build_index(vectors_df, shard_size=100).write.parquet(str(tmp_path / "index"))
    index_df = spark.read.parquet(str(tmp_path / "index"))
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    expected = [*knn_brute_force(points), (1000, 1, 1001, 3.0)]

    vectors_by_shard = index_df.selectExpr(
        "dimension", "cell", "part", "explode(vec_ids)"
    ).groupBy("dimension", "cell", "part")
    assert (
        max(values(vectors_by_shard.count(), "count")) <= 170
        and max(values(index_df, "parts")) >= 3
    )
    actual = values(search_index(index_df, queries_df))
    assert (
        len(actual) == len(expected)
        and len(set(actual) & set(expected)) >= 0.97 * len(expected)
        and expected[-1] in actual
    )
    assert (
        sorted(values(search_index(index_df, queries_df, beam=200, coverage=1)))
        == expected
    )
    assert values(search_index(index_df, queries_df.limit(0))) == []


def test_robust_prune_prefers_diverse_neighbours_and_higher_alpha_keeps_more():
    points = np.array([[0, 0], [1, 0], [1.1, 0], [10, 0], [0, 3]], np.float32)
    candidates = np.array([[3, 2, 1, 4, 5]])
    assert robust_prune(points, np.array([0]), candidates, 4, alpha=1.0).tolist() == [
        [1, 4, 5, 5]
    ]
    assert robust_prune(points, np.array([0]), candidates, 4, alpha=1.2).tolist() == [
        [1, 4, 3, 5]
    ]


def test_graph_has_bounded_degree_and_no_duplicate_edges():
    edges = build_graph(generate_points("clusters", 800), degree=8, beam=20, alpha=1.2)
    for node, row in enumerate(edges.tolist()):
        neighbour_ids = [
            neighbour_id for neighbour_id in row if neighbour_id < len(edges)
        ]
        assert (
            0 < len(set(neighbour_ids)) == len(neighbour_ids) <= 13
            and node not in neighbour_ids
        )


def test_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, -5.0]),
        (2, [2.0, -5.0]),
        (1, [-1.0, 0.0]),
        (4, [1.0, 0.0]),
    ]
    vectors_df = create_vectors_df(
        spark,
        [
            *valid_rows,
            (None, [9.0, 9.0]),
            (5, [9.0, 9.0, 9.0]),
            *enumerate(invalid_vectors, 10),
        ],
    )
    result_df = search_index(
        build_index(vectors_df, shard_size=2),
        vectors_df.filter("vec_id = 0 OR vec_id > 4"),
    )
    assert sorted(values(result_df)) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 4, 1.0),
        (0, 4, 1, -1.0),
    ]


def test_empty_index_or_queries_return_no_neighbours(spark):
    empty_df = create_vectors_df(spark, [])
    vectors_df = create_vectors_df(spark, [(1, [1.0]), (2, [2.0])])
    assert (
        values(search_index(build_index(empty_df), vectors_df))
        == values(search_index(build_index(vectors_df), empty_df))
        == []
    )


def test_report_finds_neighbours_of_every_twentieth_embedding(spark, sample):
    table = pq.read_table(f"{sample}/embeddings.parquet").sort_by("vec_id")
    points = np.array(table["embedding"].to_pylist())
    expected = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in knn_brute_force(points)
    }
    actual = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in values(find_neighbours(spark, sample))
    }
    assert len(actual) == len(expected) and len(
        actual.items() & expected.items()
    ) >= 0.99 * len(expected)
