"""Per-key aggregates shared by reports and jobs.

Each pre-aggregates a large table to one row per key ahead of downstream joins, so a skewed product,
customer or order key is partially aggregated map-side instead of having all its rows shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from stallwise.functions.conditions import IS_REVENUE_ORDER, IS_ACTIVE_ORDER
from stallwise.functions.money import LINE_TOTAL, mean_rating, cast_amount
from stallwise.operators.frames import derive, summarize
from stallwise.sources.store import Store

LOW_STOCK_THRESHOLD = 25


def non_cancelled_orders(store: Store) -> DataFrame:
    return store["shop_order"].filter(IS_ACTIVE_ORDER)


def filter_order_lines(store: Store, condition: str | None) -> DataFrame:
    """Return the lines of orders matching ``condition``. If it is None, skip the join and return all lines."""
    if condition is None:
        return store["order_item"]
    return store["order_item"].join(
        store["shop_order"].filter(condition), "order_id", "left_semi"
    )


def order_totals(store: Store) -> DataFrame:
    """Return ``order_total`` for each order with at least one line."""
    return summarize(store["order_item"], "order_id", order_total=f"sum({LINE_TOTAL})")


def product_review_stats(store: Store) -> DataFrame:
    """Return ``review_count`` and ``average_rating`` per reviewed product."""
    review_totals_df = summarize(
        store["review"], "product_id", review_count="count(*)", stars="sum(rating)"
    )
    return derive(
        review_totals_df, average_rating=mean_rating("stars", "review_count")
    ).drop("stars")


def stock_levels(store: Store) -> DataFrame:
    return store["product"].select("product_id", "stock_quantity")


def seller_earnings(store: Store) -> DataFrame:
    """Return ``revenue`` per seller, excluding cancelled and pending orders."""
    product_revenue_df = summarize(
        filter_order_lines(store, IS_REVENUE_ORDER),
        "product_id",
        revenue=f"sum({LINE_TOTAL})",
    )
    return summarize(
        product_revenue_df.join(store["product"], "product_id"),
        "seller_id",
        revenue=cast_amount("sum(revenue)"),
    )


def user_order_stats(store: Store) -> DataFrame:
    """Return ``order_count`` and ``last_order_date`` per customer, across all order statuses."""
    return summarize(
        store["shop_order"],
        "user_id",
        order_count="count(*)",
        last_order_date="max(order_date)",
    )


def customer_spend(store: Store) -> DataFrame:
    """Return ``total_orders`` and ``lifetime_value`` per customer, excluding cancelled orders."""
    return summarize(
        non_cancelled_orders(store),
        "user_id",
        total_orders="count(*)",
        lifetime_value="sum(total_amount)",
    )


def all_customer_spend(store: Store) -> DataFrame:
    """Return ``customer_spend`` for all customers, with zeros for those without a non-cancelled order."""
    all_customers_df = (
        store["shop_user"]
        .select("user_id")
        .join(customer_spend(store), "user_id", "left")
    )
    return derive(
        all_customers_df,
        total_orders="coalesce(total_orders, 0)",
        lifetime_value="coalesce(lifetime_value, 0)",
    )


def cart_stats(store: Store) -> DataFrame:
    """Return ``line_count``, ``total_units``, ``cart_value`` (current prices) and ``last_added_at`` per non-empty cart."""
    return summarize(
        store["cart_item"].join(store["product"], "product_id"),
        "cart_id",
        line_count="count(*)",
        total_units="sum(quantity)",
        cart_value="sum(quantity * price)",
        last_added_at="max(added_at)",
    )


def fulfilled_orders(store: Store) -> DataFrame:
    """Inner join orders to their payment and shipment, dropping orders that are missing either."""
    return (
        store["shop_order"]
        .join(store["payment"], "order_id")
        .join(store["shipment"], "order_id")
    )
