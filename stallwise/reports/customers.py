"""Customer reports. Spend is the sum of ``total_amount`` over non-cancelled orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stallwise.functions.money import (
    percentage,
    rounded_ratio,
    cast_amount,
    cast_amount_or_zero,
)
from stallwise.functions.times import month_label, utc_month
from stallwise.operators.frames import derive, filter_by_values, summarize
from stallwise.operators.ranking import rank_rows
from stallwise.reports.measures import (
    cart_stats,
    customer_spend,
    non_cancelled_orders,
    all_customer_spend,
)
from stallwise.sources.store import Source, Store

# (segment name, minimum order count) pairs, highest threshold first.
SEGMENTS = (
    ("VIP Customer", 5),
    ("Regular Customer", 3),
    ("Occasional Customer", 1),
    ("New Customer", 0),
)


def users_without_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return customers who have never placed an order. Cancelled orders count as placed."""
    store = Store.open(spark, source)
    buyer_ids_df = store["shop_order"].select("user_id").distinct()
    return (
        store["shop_user"]
        .join(buyer_ids_df, "user_id", "left_anti")
        .select("user_id", "name", "email", "phone")
    )


def above_average_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Return customers whose average order value exceeds the overall average, compared before rounding."""
    store = Store.open(spark, source)
    overall_totals_df = non_cancelled_orders(store).selectExpr(
        "struct(sum(total_amount) AS revenue, count(*) AS orders)"
    )
    return (
        customer_spend(store)
        .withColumn("shop", overall_totals_df.scalar())
        .filter("lifetime_value * shop.orders > shop.revenue * total_orders")
        .join(store["shop_user"], "user_id")
        .selectExpr(
            "user_id",
            "name",
            "email",
            "total_orders",
            f"{rounded_ratio('lifetime_value', 'total_orders', precision=10)} AS avg_order_value",
            f"{rounded_ratio('shop.revenue', 'shop.orders', precision=10)} AS overall_avg",
        )
        .orderBy(["avg_order_value", "user_id"], ascending=[False, True])
    )


def customer_lifetime_value(spark: SparkSession, source: Source) -> DataFrame:
    """Rank buyers by spend and assign exact quartiles. Quartile 1 has the highest spend."""
    store = Store.open(spark, source)
    buyers_df = (
        store["shop_user"]
        .select("user_id", "name", "email")
        .join(customer_spend(store), "user_id")
    )
    return (
        rank_rows(buyers_df, "lifetime_value", "user_id", tiles=4)
        .selectExpr(
            "user_id",
            "name",
            "email",
            "total_orders",
            f"{cast_amount('lifetime_value')} AS lifetime_value",
            "rank AS customer_rank",
            "tile AS customer_quartile",
        )
        .orderBy("customer_rank", "user_id")
    )


def customer_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Segment all customers by order count and return each segment's size, average spend and average order count."""
    when_clauses = " ".join(
        f"WHEN total_orders >= {min_orders} THEN '{segment}'"
        for segment, min_orders in SEGMENTS
    )
    segment_stats_df = summarize(
        derive(
            all_customer_spend(Store.open(spark, source)),
            customer_segment=f"CASE {when_clauses} END",
        ),
        "customer_segment",
        customer_count="count(*)",
        avg_lifetime_value=rounded_ratio(
            "sum(lifetime_value)", "count(*)", precision=38
        ),
        avg_orders_per_customer=rounded_ratio(
            "sum(total_orders)", "count(*)", precision=20, places=1
        ),
    )
    return segment_stats_df.orderBy("avg_orders_per_customer", ascending=False)


def customer_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly retention for customer cohorts defined by the UTC month of their first purchase.

    Orders are deduplicated by customer and month first, so each window partition has at most one row per month.
    """
    activity_df = non_cancelled_orders(Store.open(spark, source)).selectExpr(
        "user_id", f"{utc_month('order_date')} AS month"
    )
    cohort_activity_df = derive(
        activity_df.distinct(), first_month="min(month) OVER (PARTITION BY user_id)"
    )
    retention_expr = percentage(
        "customers", "max(customers) OVER (PARTITION BY first_month)"
    )
    return (
        summarize(cohort_activity_df, "first_month", "month", customers="count(*)")
        .selectExpr(
            f"{month_label('first_month')} AS cohort",
            "int(months_between(month, first_month)) AS months_later",
            "customers",
            f"{retention_expr} AS percentage",
        )
        .orderBy("cohort", "months_later")
    )


def customer_dashboard(
    spark: SparkSession, source: Source, user_id: int | None = None
) -> DataFrame:
    """Return each customer's order count, latest order with a payment and shipment, cart totals and review count."""
    store = Store.open(spark, source)
    order_detail_columns = (
        "total_amount, order_status, payment_status, shipment_status, delivery_date"
    )
    order_stats_df = summarize(
        store["shop_order"].join(
            store["payment"].join(store["shipment"], "order_id"), "order_id", "left"
        ),
        "user_id",
        orders="count(*)",
        newest=f"max(struct(order_date, order_id, {order_detail_columns})) FILTER (WHERE payment_status IS NOT NULL)",
    )
    review_counts_df = summarize(store["review"], "user_id", reviews="count(*)")
    return (
        filter_by_values(store["shop_user"], user_id=user_id)
        .join(order_stats_df, "user_id", "left")
        .join(store["cart"].join(cart_stats(store), "cart_id"), "user_id", "left")
        .join(review_counts_df, "user_id", "left")
        .selectExpr(
            "user_id",
            "name",
            "email",
            "coalesce(orders, 0) AS total_orders",
            "newest.order_id AS latest_order_id",
            "newest.total_amount",
            "newest.order_status",
            "newest.payment_status",
            "newest.shipment_status",
            "newest.delivery_date",
            "coalesce(line_count, 0) AS cart_lines",
            f"{cast_amount_or_zero('cart_value')} AS cart_value",
            "coalesce(reviews, 0) AS review_count",
        )
    )
