"""Compare the distributed operators with sequential reference implementations, with and without hot-key splitting."""

from __future__ import annotations

import random
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal, localcontext
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stallwise.functions.money import rounded_ratio
from stallwise.operators import allocation
from stallwise.operators.allocation import find_rejected_requests
from stallwise.operators.changes import fill_defaults, update_from_feed, update_where
from stallwise.operators.components import connected_components
from stallwise.operators.curves import add_hilbert_index
from stallwise.operators.frames import diff_rows
from stallwise.operators.ranking import add_row_number, rank_rows
from stallwise.operators.timeline import (
    SLICE_COLUMN,
    Timeline,
    as_of_join,
    earliest,
    last_non_null,
    total,
)
from stallwise.schema import TABLES
from tests.expectations import group_rows
from tests.helpers import assert_returns, records, values

few_examples = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def create_long_df(spark, rows: list[dict]):
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, pa.schema([(name, pa.int64()) for name in rows[0]]))
    )


def generate_skewed_rows(count: int, seed: int) -> list[dict]:
    """Generate random rows in which 1, 2 and null are the only hot keys."""
    rng = random.Random(seed)
    return [
        {
            "key": rng.choice([1, 1, 2, None, rng.randrange(40)]),
            "seq": 3 * seq - 100,
            "value": rng.choice([None, rng.randint(-9, 8)]),
        }
        for seq in range(count)
    ]


def test_scan_matches_reference_and_splits_hot_keys_across_slices(slicing_spark):
    rows = generate_skewed_rows(600, seed=1)
    expected = []
    for group in group_rows(rows, "key").values():
        seen = []
        for row in group:
            expected.append(
                row
                | {
                    "summed": sum(seen),
                    "last": seen[-1] if seen else None,
                    "first": seen[0] if seen else None,
                }
            )
            seen += [row["value"]] if row["value"] is not None else []

    timeline = Timeline.of(create_long_df(slicing_spark, rows).repartition(5), ["key"])
    assert_returns(
        timeline.scan(
            summed=total("value"), last=last_non_null("value"), first=earliest("value")
        ).rows,
        expected,
    )
    assert max(Counter(values(timeline.sliced, "key", SLICE_COLUMN)).values()) <= 12


def test_as_of_join_matches_only_strictly_earlier_events(slicing_spark):
    events = [{"key": 1, "seq": seq, "value": 10 * seq} for seq in range(0, 100, 2)]
    probes = [{"key": key, "seq": seq} for key in (1, 2) for seq in range(100)]
    expected = [
        p
        | {
            "found": (
                10 * ((p["seq"] - 1) // 2 * 2) if p["key"] == 1 and p["seq"] else None
            )
        }
        for p in probes
    ]
    assert_returns(
        as_of_join(
            create_long_df(slicing_spark, probes),
            create_long_df(slicing_spark, events),
            ["key"],
            found=last_non_null("value"),
        ),
        expected,
    )


@pytest.mark.parametrize("count", [3, 203])
def test_rank_and_ntile_match_window_functions_with_many_ties(slicing_spark, count):
    df = slicing_spark.range(count).selectExpr(
        "id", "IF(id % 3 = 0, 5, id * 7 % 11) AS value"
    )
    expected_df = df.selectExpr(
        "*",
        "rank() OVER (ORDER BY value DESC) AS rank",
        "ntile(4) OVER (ORDER BY value DESC, id) AS tile",
    )
    assert_returns(rank_rows(df, "value", "id", tiles=4), records(expected_df))


def test_row_numbers_do_not_depend_on_sampling_or_partitioning(spark):
    df = spark.range(20_000).selectExpr("id * 5 AS seq").repartition(7)
    assert add_row_number(df, ["seq"]).filter("position <> seq / 5 + 1").isEmpty()


def assert_allocation_matches_reference(
    spark, supplies: list[int], requests: list[dict[int, int]]
):
    remaining, rejected = list(supplies), []
    for seq, request in enumerate(requests):
        if all(
            quantity <= remaining[resource] for resource, quantity in request.items()
        ):
            remaining = [
                units - request.get(resource, 0)
                for resource, units in enumerate(remaining)
            ]
        else:
            rejected.append(seq)
    claims = [
        {
            "seq": seq,
            "resource": resource,
            "wanted": quantity,
            "supply": supplies[resource],
        }
        for seq, request in enumerate(requests)
        for resource, quantity in request.items()
    ]
    assert (
        sorted(values(find_rejected_requests(create_long_df(spark, claims)), "seq"))
        == rejected
    )


@few_examples
@given(
    supplies=st.lists(st.integers(0, 25), min_size=5, max_size=5),
    requests=st.lists(
        st.dictionaries(st.integers(0, 4), st.integers(1, 5), min_size=1, max_size=3),
        min_size=20,
        max_size=40,
    ),
)
def test_allocation_matches_sequential_reference(slicing_spark, supplies, requests):
    assert_allocation_matches_reference(slicing_spark, supplies, requests)


def test_allocation_resolves_dependency_chain_after_oversized_request(slicing_spark):
    oversized = dict.fromkeys(range(40, 55), 1)
    assert_allocation_matches_reference(
        slicing_spark,
        [1] * 55,
        [oversized, *({n: 1, n + 1: 1} for n in range(36)), oversized],
    )


@pytest.fixture
def busy_tasks(monkeypatch):
    """Record the number of non-empty partitions in each sequential allocation pass, using slices of 100 claims."""
    original = allocation._serve_in_order
    task_counts = []

    def spy(claims_df, **kwargs):
        decisions_df = original(claims_df, **kwargs)
        task_counts.append(
            decisions_df.selectExpr("spark_partition_id()").distinct().count()
        )
        return decisions_df

    monkeypatch.setattr(allocation, "_serve_in_order", spy)
    monkeypatch.setattr(allocation, "slice_rows", lambda _: 100)
    return task_counts


def test_large_contention_group_is_split_across_tasks(slicing_spark, busy_tasks):
    # Every request contends with the next, and the first slice's results propagate to the second and third slices.
    chain = [{resource: 1, resource + 1: 1} for resource in range(400)]
    supplies = [2 if resource in (1, 130) else 1 for resource in range(401)]
    assert_allocation_matches_reference(
        slicing_spark, supplies, [*chain, {1: 1, 130: 1}]
    )
    assert busy_tasks[0] >= 4 and 1 < len(busy_tasks) < 8


def test_independent_chains_are_allocated_in_parallel(slicing_spark, busy_tasks):
    chains = [
        {50 * chain + offset: 1, 50 * chain + offset + 1: 1}
        for offset in range(45)
        for chain in range(10)
    ]
    assert_allocation_matches_reference(slicing_spark, [1] * 500, chains)
    assert len(busy_tasks) == 1 and busy_tasks[0] >= 4


def test_hilbert_index_preserves_locality(spark):
    grid_df = spark.range(64 * 64).selectExpr(
        "id DIV 64 AS x", "id % 64 AS y", "pow(3, id % 64) AS stretched"
    )
    path = values(
        add_hilbert_index(grid_df, "x", "stretched", "place").orderBy("place"), "x", "y"
    )
    assert sum(
        abs(x - next_x) + abs(y - next_y) for (x, y), (next_x, next_y) in pairwise(path)
    ) < 1.3 * len(path)
    assert (
        max(
            abs(x - next_x) + abs(y - next_y)
            for (x, y), (next_x, next_y) in pairwise(path)
        )
        <= 4
    )


def test_connected_components_handles_chain_and_star_graphs_across_small_arrow_batches(
    spark,
):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "40")
    edges = [
        *pairwise(range(300)),
        *((1000, leaf) for leaf in range(1001, 1300)),
        (-1, -2),
        (-2, -1),
        (-5, -5),
    ]
    labeled_nodes = records(
        connected_components(
            session.createDataFrame(edges, "node long, other long").repartition(5)
        )
    )
    components = sorted(
        sorted(row["node"] for row in rows)
        for rows in group_rows(labeled_nodes, "root").values()
    )
    assert components == [[-5], [-2, -1], list(range(300)), list(range(1000, 1300))]


def test_ratios_round_half_away_from_zero_without_double_rounding(spark):
    cases = [
        ("100.00", 20_001),
        ("0.05", 2),
        ("-0.05", 2),
        ("0.00", 7),
        ("4999999999999999999.99", 10**21),
        ("1e27", 3),
    ]
    actual_df = spark.range(1).selectExpr(
        *(
            rounded_ratio(f"{Decimal(numerator):f}BD", str(denominator), 38)
            for numerator, denominator in cases
        ),
        rounded_ratio("1", "0", 5),
    )
    with localcontext(prec=60):
        expected = [
            (Decimal(numerator) / denominator).quantize(Decimal("0.01"), ROUND_HALF_UP)
            for numerator, denominator in cases
        ]
    assert list(actual_df.first()) == [*expected, None]


def test_update_where_uses_old_values_and_skips_rows_with_null_condition(spark):
    df = create_long_df(
        spark, [{"a": 1, "b": 2}, {"a": None, "b": 3}, {"a": 5, "b": 4}]
    )
    assert values(update_where(df, "a < b", a="b", b="a")) == [
        (2, 1),
        (None, 3),
        (5, 4),
    ]


def test_update_from_feed_applies_latest_non_null_value_per_column(spark):
    target_df = create_long_df(
        spark, [{"id": 1, "a": 0, "b": 0}, {"id": 2, "a": 0, "b": None}]
    )
    updates_df = create_long_df(
        spark,
        [
            dict(zip(("id", "seq", "x", "y"), row))
            for row in [(1, 2, 7, None), (1, 1, 5, 6), (9, 3, 1, 1)]
        ],
    )
    assert sorted(
        values(update_from_feed(target_df, updates_df, "id", a="x", b="y"))
    ) == [(1, 7, 6), (2, 0, None)]


def test_defaults_fill_omitted_columns_but_not_explicit_nulls(spark):
    assert values(
        fill_defaults(create_long_df(spark, [{"seller_id": 1}]), TABLES["seller"]),
        "rating",
    ) == [0]
    assert values(
        fill_defaults(
            create_long_df(spark, [{"seller_id": 1, "rating": None}]), TABLES["seller"]
        ),
        "rating",
    ) == [None]


def test_diff_rows_counts_duplicates_and_is_null_safe(spark):
    df = create_long_df(spark, [{"a": None}, {"a": 1}, {"a": 1}])
    assert diff_rows(df, df.orderBy("a", ascending=False)).isEmpty()
    assert values(diff_rows(df, df.distinct())) == [(1,)]
