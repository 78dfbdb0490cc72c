"""Tests for data skipping with ID spans: full ID coverage, a bounded span count and row group pruning."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stallwise import Store
from stallwise.operators.skipping import MAX_SPANS, IdSpans
from stallwise.streaming.scope import KeyScope, unhandled
from tests.helpers import values

ROWS, ROW_GROUP = 200_000, 5_000


def ids(spark, id_values, column="id"):
    return spark.createDataFrame(pa.table({column: pa.array(id_values, pa.int64())}))


def write_sequential_parquet(directory, column: str) -> str:
    pq.write_table(
        pa.table({column: range(ROWS)}),
        directory / "rows.parquet",
        row_group_size=ROW_GROUP,
    )
    return str(directory / "rows.parquet")


def count_scanned_rows(plan) -> int:
    """Return the total number of rows read by the Parquet scans in an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_scanned_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_scanned_rows(plan.plan())
    if plan.nodeName().startswith("Scan parquet"):
        return plan.metrics().apply("numOutputRows").value()
    return sum(
        count_scanned_rows(plan.children().apply(index))
        for index in range(plan.children().size())
    )


def collect_with_scan_count(df, column: str) -> tuple[list, int]:
    """Return a column's values in ascending order and the number of rows scanned to collect them."""
    sorted_values = sorted(row[column] for row in df.collect())
    return sorted_values, count_scanned_rows(df._jdf.queryExecution().executedPlan())


@pytest.mark.parametrize(
    "numbers, spans",
    [
        ([], []),
        ([None], []),
        ([4_000, 4_200, 4_200, 90_000, None], [(4_000, 4_200), (90_000, 90_000)]),
        (
            [-(2**63), -1, 0, 2**63 - 1],
            [(-(2**63), -(2**63)), (-1, 0), (2**63 - 1, 2**63 - 1)],
        ),
    ],
)
def test_spans_exclude_wide_gaps_and_keep_nulls_duplicates_and_boundary_values(
    spark, numbers, spans
):
    id_spans = IdSpans.of(ids(spark, numbers), "id")
    assert (id_spans.count, id_spans.spans) == (len(numbers), spans)
    assert values(id_spans.filter(ids(spark, [*numbers, 50_000])), "id") == numbers


def test_sparse_ids_are_covered_by_bounded_number_of_spans(spark):
    rng = random.Random(0)
    sparse_ids_df = ids(spark, [rng.randrange(-(2**63), 2**63) for _ in range(6_000)])
    id_spans = IdSpans.of(sparse_ids_df, "id")
    assert (
        id_spans.count,
        len(id_spans.spans),
        id_spans.filter(sparse_ids_df).count(),
    ) == (6_000, MAX_SPANS, 6_000)


def test_batch_with_oldest_and_newest_orders_scans_two_row_groups(
    spark, empty_shop, tmp_path
):
    store = Store.open(spark, empty_shop).reading(
        "shop_order", write_sequential_parquet(tmp_path, "order_id")
    )
    scope = KeyScope.of(store, ids(spark, [0, ROWS - 1, None], "order_id"))
    order_ids, rows_scanned = collect_with_scan_count(
        scope.narrow(store)["shop_order"], "order_id"
    )
    assert order_ids == [0, ROWS - 1] and 2 < rows_scanned < 3 * ROW_GROUP


def test_late_request_does_not_scan_all_later_outcomes(spark, empty_shop, tmp_path):
    store = Store.open(spark, empty_shop).reading(
        "request_outcome", write_sequential_parquet(tmp_path, "seq")
    )
    seqs, rows_scanned = collect_with_scan_count(
        unhandled(store, ids(spark, [7, ROWS - 1, ROWS, ROWS], "seq")), "seq"
    )
    assert seqs == [ROWS] and 2 <= rows_scanned < 3 * ROW_GROUP
