"""Reports on orders, order lines, payments and shipments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stallwise.functions.money import (
    LINE_TOTAL,
    percentage,
    rounded_ratio,
    percent_of_total,
    totals_mismatch,
    cast_amount,
    cast_amount_or_zero,
)
from stallwise.functions.times import MICROS_PER_DAY, micros_between
from stallwise.operators.frames import derive, filter_by_values, summarize
from stallwise.reports.measures import (
    fulfilled_orders,
    non_cancelled_orders,
    order_totals,
)
from stallwise.sources.store import Source, Store

_PRICED_LINE_COLUMNS = (
    "product_name",
    "quantity",
    "price_at_purchase",
    f"{cast_amount(LINE_TOTAL)} AS line_total",
)


def user_order_history(
    spark: SparkSession, source: Source, user_id: int | None = None
) -> DataFrame:
    """Return each customer's orders that have both a payment and a shipment, newest first."""
    return (
        filter_by_values(fulfilled_orders(Store.open(spark, source)), user_id=user_id)
        .selectExpr(
            "user_id",
            "order_id",
            "order_date",
            "total_amount",
            "order_status",
            "payment_method",
            "payment_status",
            "courier_name",
            "tracking_number",
            "shipment_status",
        )
        .orderBy(["user_id", "order_date", "order_id"], ascending=[True, False, True])
    )


def fulfilment_status(
    spark: SparkSession, source: Source, order_id: int | None = None
) -> DataFrame:
    """Return the payment and shipment status of each order. Inconsistent statuses are not reconciled."""
    return filter_by_values(
        fulfilled_orders(Store.open(spark, source)), order_id=order_id
    ).selectExpr(
        "order_id",
        "order_status",
        "payment_method",
        "payment_status",
        "payment_date",
        "courier_name",
        "tracking_number",
        "shipment_status",
        "delivery_date",
    )


def latest_order_status(
    spark: SparkSession, source: Source, user_id: int | None = None
) -> DataFrame:
    """Return the statuses of each customer's latest order with a payment, breaking ties by highest order id."""
    store = Store.open(spark, source)
    order_payments_df = filter_by_values(store["shop_order"], user_id=user_id).join(
        store["payment"], "order_id"
    )
    latest_orders_df = summarize(
        order_payments_df,
        "user_id",
        newest="max(struct(order_date, order_id, order_status, payment_status))",
    )
    return latest_orders_df.select(
        "user_id", "newest.order_id", "newest.order_status", "newest.payment_status"
    )


def order_lines(
    spark: SparkSession, source: Source, order_id: int | None = None
) -> DataFrame:
    """Return each order line with its product name and line total at the purchase price."""
    return _join_lines_to_products(Store.open(spark, source), order_id).selectExpr(
        "order_id", "order_item_id", *_PRICED_LINE_COLUMNS
    )


def price_drift(
    spark: SparkSession, source: Source, order_id: int | None = None
) -> DataFrame:
    """Return each order line with its purchase price and the product's current price."""
    return (
        _join_lines_to_products(Store.open(spark, source), order_id)
        .selectExpr(
            "order_item_id",
            "order_id",
            *_PRICED_LINE_COLUMNS,
            "price AS current_product_price",
        )
        .orderBy("order_item_id")
    )


def order_total_reconciliation(
    spark: SparkSession, source: Source, order_id: int | None = None
) -> DataFrame:
    """Compare each order's stored total with the sum of its lines, flagging differences of more than one cent."""
    store = Store.open(spark, source)
    return (
        filter_by_values(store["shop_order"], order_id=order_id)
        .join(order_totals(store), "order_id", "left")
        .selectExpr(
            "order_id",
            "total_amount AS stored_total_amount",
            f"{cast_amount_or_zero('order_total')} AS calculated_total_from_order_items",
            f"{totals_mismatch('total_amount', 'coalesce(order_total, 0)')} AS mismatch",
        )
    )


def order_status_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count and percentage of orders per status, most common first."""
    status_counts_df = summarize(
        Store.open(spark, source)["shop_order"], "order_status", order_count="count(*)"
    )
    distribution_df = derive(
        status_counts_df, percentage=percent_of_total("order_count")
    )
    return distribution_df.orderBy(
        ["order_count", "order_status"], ascending=[False, True]
    )


def payment_method_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Return usage and total transaction value per payment method, excluding cancelled orders."""
    store = Store.open(spark, source)
    method_stats_df = summarize(
        store["payment"].join(non_cancelled_orders(store), "order_id"),
        "payment_method",
        usage_count="count(*)",
        total_transaction_value=cast_amount("sum(total_amount)"),
    )
    return method_stats_df.selectExpr(
        "payment_method",
        "usage_count",
        f"{percent_of_total('usage_count')} AS percentage",
        "total_transaction_value",
    ).orderBy(["usage_count", "payment_method"], ascending=[False, True])


def courier_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Return each courier's success rate and average order-to-delivery days, for shipments with a delivery date."""
    store = Store.open(spark, source)
    shipments_df = (
        store["shipment"]
        .filter("delivery_date IS NOT NULL")
        .join(store["shop_order"], "order_id")
    )
    courier_stats_df = summarize(
        shipments_df,
        "courier_name",
        total_shipments="count(*)",
        delivered_count="count_if(shipment_status = 'delivered')",
        micros=f"sum(CAST({micros_between('order_date', 'delivery_date')} AS DECIMAL(20,0)))",
    )
    return (
        derive(
            courier_stats_df,
            delivery_success_rate=percentage("delivered_count", "total_shipments"),
            avg_delivery_days=rounded_ratio(
                "micros",
                f"total_shipments * {MICROS_PER_DAY}BD",
                precision=10,
                places=1,
            ),
        )
        .drop("micros")
        .orderBy(["delivery_success_rate", "courier_name"], ascending=[False, True])
    )


def _join_lines_to_products(store: Store, order_id: int | None) -> DataFrame:
    return filter_by_values(store["order_item"], order_id=order_id).join(
        store["product"], "product_id"
    )
