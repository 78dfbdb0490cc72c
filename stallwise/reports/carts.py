"""Cart reports. Cart items are valued at current product prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stallwise.functions.money import cast_amount
from stallwise.functions.times import EPOCH, timestamp_literal
from stallwise.operators.frames import filter_by_values, summarize
from stallwise.reports.measures import cart_stats, user_order_stats
from stallwise.sources.store import Source, Store


def user_carts(
    spark: SparkSession, source: Source, user_id: int | None = None
) -> DataFrame:
    """Return each customer's cart with its creation and last update timestamps."""
    store = Store.open(spark, source)
    return (
        filter_by_values(store["shop_user"], user_id=user_id)
        .join(store["cart"], "user_id")
        .select("user_id", "name", "email", "cart_id", "created_date", "updated_at")
    )


def cart_lines(
    spark: SparkSession, source: Source, cart_id: int | None = None
) -> DataFrame:
    """Return each cart line with its product name, price and line total."""
    store = Store.open(spark, source)
    return (
        filter_by_values(store["cart_item"], cart_id=cart_id)
        .join(store["product"], "product_id")
        .selectExpr(
            "cart_item_id",
            "cart_id",
            "product_name",
            "quantity",
            "price",
            f"{cast_amount('quantity * price')} AS line_total",
        )
    )


def cart_totals(
    spark: SparkSession, source: Source, cart_id: int | None = None
) -> DataFrame:
    """Return the line count, unit count and total value of each non-empty cart."""
    store = Store.open(spark, source)
    return (
        filter_by_values(store["cart"], cart_id=cart_id)
        .join(cart_stats(store), "cart_id")
        .selectExpr(
            "cart_id",
            "updated_at AS cart_updated_after",
            "line_count AS distinct_cart_rows",
            "total_units",
            f"{cast_amount('cart_value')} AS cart_total",
        )
    )


def cart_item_counts(
    spark: SparkSession, source: Source, cart_id: int | None = None
) -> DataFrame:
    """Return the number of lines in each cart, including empty carts."""
    store = Store.open(spark, source)
    return (
        filter_by_values(store["cart"], cart_id=cart_id)
        .join(
            summarize(store["cart_item"], "cart_id", lines="count(*)"),
            "cart_id",
            "left",
        )
        .selectExpr("cart_id", "coalesce(lines, 0) AS remaining_cart_items")
    )


def cart_shortfalls(
    spark: SparkSession, source: Source, user_id: int | None = None
) -> DataFrame:
    """Return cart products whose quantity exceeds available stock, so customers can be warned before checkout."""
    store = Store.open(spark, source)
    return (
        summarize(store["cart_item"], "cart_id", "product_id", wanted="sum(quantity)")
        .join(store["product"], "product_id")
        .filter("wanted > stock_quantity")
        .join(filter_by_values(store["cart"], user_id=user_id), "cart_id")
        .select(
            "user_id",
            "cart_id",
            "product_id",
            "product_name",
            "wanted",
            "stock_quantity",
        )
    )


def cart_abandonment(
    spark: SparkSession, source: Source, once_per_order: bool = True
) -> DataFrame:
    """Return customers with non-empty carts and their latest order date, sorted by cart value descending.

    To match existing reporting, the default counts a cart once per order the customer has placed, which
    weights it toward repeat customers. Pass ``once_per_order=False`` for the unweighted count and value.
    """
    store = Store.open(spark, source)
    weight_expr = "coalesce(order_count, 1)" if once_per_order else "1"
    return (
        cart_stats(store)
        .join(store["cart"], "cart_id")
        .join(store["shop_user"], "user_id")
        .join(user_order_stats(store), "user_id", "left")
        .selectExpr(
            "user_id",
            "name",
            "email",
            f"{weight_expr} * line_count AS items_in_cart",
            f"{cast_amount(f'{weight_expr} * cart_value')} AS cart_value",
            "last_added_at AS last_cart_update",
            f"coalesce(last_order_date, {timestamp_literal(EPOCH)}) AS last_order_date",
        )
        .orderBy(["cart_value", "user_id"], ascending=[False, True])
    )
