"""Sales reports by category, product and period. Cancelled orders are excluded unless stated otherwise."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stallwise.functions.conditions import IS_REVENUE_ORDER, IS_ACTIVE_ORDER
from stallwise.functions.money import (
    LINE_TOTAL,
    rounded_ratio,
    totals_mismatch,
    cast_amount,
    cast_amount_or_zero,
)
from stallwise.functions.times import (
    DEFAULT_AS_OF,
    days_before,
    timestamp_literal,
    month_label,
    utc_date,
    utc_month,
)
from stallwise.operators.frames import derive, summarize
from stallwise.reports.measures import (
    filter_order_lines,
    non_cancelled_orders,
    order_totals,
)
from stallwise.session import materialize
from stallwise.sources.store import Source, Store


def sales_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Return order count, units sold and revenue per category. An order spanning categories is counted in each.

    Orders are joined last so that the distinct order count reuses the join's partitioning.
    """
    store = Store.open(spark, source)
    category_sales_df = summarize(
        store["order_item"]
        .join(store["product"], "product_id")
        .join(non_cancelled_orders(store), "order_id"),
        "category_id",
        total_orders="count(DISTINCT order_id)",
        total_units_sold="sum(quantity)",
        total_revenue=cast_amount(f"sum({LINE_TOTAL})"),
    )
    return (
        category_sales_df.join(store["category"], "category_id")
        .select("category_name", "total_orders", "total_units_sold", "total_revenue")
        .orderBy(["total_revenue", "category_name"], ascending=[False, True])
    )


def best_sellers(spark: SparkSession, source: Source, top: int = 5) -> DataFrame:
    """Return the ``top`` products by units sold, breaking ties by lowest product id."""
    store = Store.open(spark, source)
    product_sales_df = summarize(
        filter_order_lines(store, IS_ACTIVE_ORDER),
        "product_id",
        total_quantity_sold="sum(quantity)",
        number_of_orders="count(DISTINCT order_id)",
    )
    return (
        product_sales_df.join(store["product"], "product_id")
        .select("product_id", "product_name", "total_quantity_sold", "number_of_orders")
        .orderBy(["total_quantity_sold", "product_id"], ascending=[False, True])
        .limit(top)
    )


def category_sales_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Rank product names by units sold within each category. Products with the same name are aggregated together.

    Ranks are computed from a histogram of unit counts instead of sorting every name. A category with n units sold
    has at most sqrt(2n) distinct counts, so window partitions stay small regardless of the number of names.
    """
    store = Store.open(spark, source)
    product_sales_df = summarize(
        filter_order_lines(store, IS_ACTIVE_ORDER),
        "product_id",
        units="sum(quantity)",
        revenue=f"sum({LINE_TOTAL})",
    )
    sales_by_name_df = materialize(
        summarize(
            product_sales_df.join(store["product"], "product_id"),
            "category_id",
            "product_name",
            total_units_sold="sum(units)",
            total_revenue=cast_amount("sum(revenue)"),
        )
    )
    ranks_df = summarize(
        sales_by_name_df, "category_id", "total_units_sold", names="count(*)"
    ).selectExpr(
        "category_id",
        "total_units_sold",
        "sum(names) OVER (PARTITION BY category_id ORDER BY total_units_sold DESC) - names AS names_ahead",
        "sum(names) OVER (PARTITION BY category_id) - 1 AS other_names",
    )
    return (
        sales_by_name_df.join(ranks_df, ["category_id", "total_units_sold"])
        .join(store["category"], "category_id")
        .selectExpr(
            "category_name",
            "product_name",
            "total_units_sold",
            "total_revenue",
            "names_ahead + 1 AS sales_rank_in_category",
            f"coalesce({rounded_ratio('names_ahead', 'other_names', precision=3)}, 0.00) AS percentile_rank",
        )
        .orderBy("category_name", "sales_rank_in_category", "product_name")
    )


def daily_totals(orders_df: DataFrame) -> DataFrame:
    """Return order count and revenue per UTC date. Accepts a batch or streaming DataFrame."""
    return summarize(
        derive(orders_df.filter(IS_ACTIVE_ORDER), sale_date=utc_date("order_date")),
        "sale_date",
        daily_orders="count(*)",
        daily_revenue=cast_amount("sum(total_amount)"),
    )


def daily_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily totals with cumulative revenue and a moving average over the last seven days with sales.

    The unpartitioned windows process at most one row per calendar day, regardless of order volume.
    """
    moving_avg_window = "OVER (ORDER BY sale_date ROWS 6 PRECEDING)"
    return derive(
        daily_totals(Store.open(spark, source)["shop_order"]),
        cumulative_revenue="sum(daily_revenue) OVER (ORDER BY sale_date)",
        moving_avg_7day=rounded_ratio(
            f"sum(daily_revenue) {moving_avg_window}",
            f"count(*) {moving_avg_window}",
            precision=38,
        ),
    ).orderBy("sale_date")


def monthly_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return order count, revenue, average order value and exact distinct customers per UTC month, latest first."""
    monthly_stats_df = summarize(
        derive(
            non_cancelled_orders(Store.open(spark, source)),
            month=utc_month("order_date"),
        ),
        "month",
        total_orders="count(*)",
        monthly_revenue=cast_amount("sum(total_amount)"),
        avg_order_value=rounded_ratio("sum(total_amount)", "count(*)", precision=10),
        unique_customers="count(DISTINCT user_id)",
    )
    return derive(monthly_stats_df, month=month_label("month")).orderBy(
        "month", ascending=False
    )


def recent_orders(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    days_back: Sequence[int] = (1, 2, 3, 5),
) -> DataFrame:
    """Return order count and revenue per lookback window ending at ``as_of`` (exclusive), using one filtered scan."""

    def window_start(days: int) -> str:
        return timestamp_literal(days_before(as_of, days))

    window_structs = ", ".join(
        f"""struct({days:d} AS days_back, {window_start(days)} AS window_start,
                   count_if(order_date >= {window_start(days)}) AS order_count,
                   {cast_amount_or_zero(f"sum(total_amount) FILTER (WHERE order_date >= {window_start(days)})")} AS revenue)"""
        for days in sorted(set(days_back))
    )
    return (
        Store.open(spark, source)
        .orders_between(days_before(as_of, max(days_back)), as_of)
        .filter(IS_ACTIVE_ORDER)
        .selectExpr(f"array({window_structs}) AS windows")
        .selectExpr("inline(windows)")
    )


def revenue_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the four revenue definitions used by the other reports, per UTC month.

    Three sum line totals: over all orders, over non-cancelled ("live") orders, and over orders that are neither
    cancelled nor pending ("earned"). The fourth sums the stored ``total_amount`` of non-cancelled orders.
    """
    store = Store.open(spark, source)
    orders_df = derive(
        store["shop_order"].join(order_totals(store), "order_id", "left"),
        month=utc_month("order_date"),
        order_total="coalesce(order_total, 0)",
    )

    def sum_if(amount_column: str, condition: str) -> str:
        return cast_amount_or_zero(f"sum({amount_column}) FILTER (WHERE {condition})")

    monthly_revenue_df = summarize(
        orders_df,
        "month",
        all_line_revenue=cast_amount("sum(order_total)"),
        live_line_revenue=sum_if("order_total", IS_ACTIVE_ORDER),
        earned_line_revenue=sum_if("order_total", IS_REVENUE_ORDER),
        live_order_revenue=sum_if("total_amount", IS_ACTIVE_ORDER),
        total_gap=f"{sum_if('total_amount', IS_ACTIVE_ORDER)} - {sum_if('order_total', IS_ACTIVE_ORDER)}",
        mismatched_orders=f"count_if({IS_ACTIVE_ORDER} AND {totals_mismatch('total_amount', 'order_total')})",
    )
    return derive(monthly_revenue_df, month=month_label("month"))
