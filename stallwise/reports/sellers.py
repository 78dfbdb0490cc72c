"""Seller reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stallwise.functions.conditions import IS_REVENUE_ORDER, IS_ACTIVE_ORDER
from stallwise.functions.money import (
    LINE_TOTAL,
    mean_rating,
    cast_amount,
    cast_amount_or_zero,
)
from stallwise.operators.frames import filter_by_values, summarize
from stallwise.operators.ranking import rank_rows
from stallwise.reports.measures import LOW_STOCK_THRESHOLD, filter_order_lines
from stallwise.sources.store import Source, Store


def seller_performance(
    spark: SparkSession, source: Source, exclude_cancelled: bool = False
) -> DataFrame:
    """Return product count, distinct order count and gross revenue per seller, highest revenue first.

    Cancelled orders are included unless ``exclude_cancelled`` is set.
    """
    store = Store.open(spark, source)
    product_counts_df = summarize(store["product"], "seller_id", products="count(*)")
    seller_sales_df = summarize(
        filter_order_lines(store, IS_ACTIVE_ORDER if exclude_cancelled else None).join(
            store["product"], "product_id"
        ),
        "seller_id",
        orders="count(DISTINCT order_id)",
        revenue=f"sum({LINE_TOTAL})",
    )
    return (
        store["seller"]
        .join(product_counts_df, "seller_id", "left")
        .join(seller_sales_df, "seller_id", "left")
        .selectExpr(
            "seller_id",
            "seller_name",
            "rating AS seller_rating",
            "coalesce(products, 0) AS total_products",
            "coalesce(orders, 0) AS total_orders",
            f"{cast_amount_or_zero('revenue')} AS total_revenue",
        )
        .orderBy(["total_revenue", "seller_id"], ascending=[False, True])
    )


def seller_orders(
    spark: SparkSession, source: Source, seller_id: int | None = None
) -> DataFrame:
    """Return each seller's orders of any status, newest first, with customer details and the seller's revenue.

    Lines are aggregated after the join to orders so that the aggregation reuses the join's partitioning.
    """
    store = Store.open(spark, source)
    customers_df = store["shop_user"].selectExpr(
        "user_id", "name AS customer_name", "email AS customer_email"
    )
    order_lines_df = store["order_item"].join(
        filter_by_values(store["product"], seller_id=seller_id), "product_id"
    )
    seller_orders_df = summarize(
        order_lines_df.join(
            store["shop_order"].join(customers_df, "user_id"), "order_id"
        ),
        "seller_id",
        "order_id",
        "order_date",
        "customer_name",
        "customer_email",
        "order_status",
        seller_revenue=cast_amount(f"sum({LINE_TOTAL})"),
    )
    return seller_orders_df.orderBy(
        ["seller_id", "order_date", "order_id"], ascending=[True, False, True]
    )


def seller_scorecard(
    spark: SparkSession, source: Source, threshold: int = LOW_STOCK_THRESHOLD
) -> DataFrame:
    """Return inventory metrics, revenue net of cancellations and ratings per seller, ranked by ``earned_revenue``."""
    store = Store.open(spark, source)
    product_sales_df = summarize(
        store["order_item"].join(store["shop_order"], "order_id", "left"),
        "product_id",
        lines="count(*)",
        live=f"sum({LINE_TOTAL}) FILTER (WHERE {IS_ACTIVE_ORDER})",
        earned=f"sum({LINE_TOTAL}) FILTER (WHERE {IS_REVENUE_ORDER})",
    )
    review_totals_df = summarize(
        store["review"], "product_id", reviews="count(*)", stars="sum(rating)"
    )
    seller_stats_df = summarize(
        store["product"]
        .join(product_sales_df, "product_id", "left")
        .join(review_totals_df, "product_id", "left"),
        "seller_id",
        products="count(*)",
        low=f"count_if(stock_quantity < {threshold:d})",
        unsold="count_if(lines IS NULL)",
        live="sum(live)",
        earned="sum(earned)",
        reviews="sum(reviews)",
        stars="sum(stars)",
    )
    scorecard_df = (
        store["seller"]
        .join(seller_stats_df, "seller_id", "left")
        .selectExpr(
            "seller_id",
            "seller_name",
            "coalesce(products, 0) AS total_products",
            "coalesce(low, 0) AS low_stock_products",
            "coalesce(unsold, 0) AS unsold_products",
            f"{cast_amount_or_zero('live')} AS live_revenue",
            f"{cast_amount_or_zero('earned')} AS earned_revenue",
            "coalesce(reviews, 0) AS review_count",
            f"{mean_rating('stars', 'reviews')} AS average_rating",
        )
    )
    return rank_rows(scorecard_df, "earned_revenue", "seller_id").withColumnRenamed(
        "rank", "revenue_rank"
    )
