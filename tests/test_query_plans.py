"""Tests for physical query plans, with automatic broadcast joins disabled to simulate large tables."""

from __future__ import annotations

import re

import pytest

from stallwise import Store
from stallwise.cli import COMMANDS
from stallwise.plain_sql import load_statements
from stallwise.sources.install import run_sql
from stallwise.sources.layout import bucket_by_order, write_clustered
from tests.helpers import assert_matches_sql, get_query_plan

# These reports use unpartitioned windows only on bounded input: one row per day or per enumerated value.
BOUNDED_SIZE_REPORTS = {
    "daily_sales",
    "order_status_mix",
    "payment_method_mix",
    "rating_distribution",
}


@pytest.fixture(autouse=True)
def large_tables(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_filters_and_projections_are_pushed_down(spark, corner_shop):
    low_stock_plan = get_query_plan(
        COMMANDS["low_stock"](spark, corner_shop), "formatted"
    )
    assert (
        "LessThan(stock_quantity,25)" in low_stock_plan
        and "description" not in low_stock_plan
    )
    assert "GreaterThanOrEqual(order_date," in get_query_plan(
        COMMANDS["recent_orders"](spark, corner_shop), "formatted"
    )
    single_order_plan = get_query_plan(
        COMMANDS["order_total_reconciliation"](spark, corner_shop, order_id=3),
        "formatted",
    )
    assert single_order_plan.count("EqualTo(order_id,3)") == 2


def test_date_filtered_reports_prune_month_partitions(spark, crowded_shop, tmp_path):
    write_clustered(spark, crowded_shop, str(tmp_path))
    # Corrupt the files in earlier month partitions so the test fails if they are read.
    assert [
        file.write_bytes(b"not parquet")
        for file in tmp_path.glob("shop_order/order_month=2024-0[45]/*.parquet")
    ]
    for name in ("recent_orders", "stock_cover"):
        report_df = COMMANDS[name](spark, str(tmp_path))
        assert re.search(
            r"PartitionFilters: \[.*order_month#\d+ >= 2024-06",
            get_query_plan(report_df, "formatted"),
        )
        assert_matches_sql(report_df, load_statements()[name], crowded_shop)


def test_bucketed_orders_join_without_a_shuffle(spark, crowded_shop, tmp_path):
    report_df = COMMANDS["fulfilment_status"](
        spark, bucket_by_order(Store.open(spark, crowded_shop), str(tmp_path), 4)
    )
    assert "Exchange" not in get_query_plan(report_df)
    assert_matches_sql(report_df, load_statements()["fulfilment_status"], crowded_shop)


def test_sql_function_on_column_is_decorrelated_into_join(spark, corner_shop):
    plan = get_query_plan(
        run_sql(
            spark, corner_shop, "SELECT calculate_order_total(order_id) FROM shop_order"
        )
    )
    assert "SortMergeJoin" in plan and "Subquery" not in plan
