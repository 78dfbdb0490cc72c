"""Run the customer lifecycle from sign-up to review for many customers in one batch job."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stallwise.functions.conditions import IS_SUCCESS
from stallwise.functions.money import cast_amount_or_zero
from stallwise.functions.times import DEFAULT_RUN_TIME, timestamp_literal
from stallwise.operators.frames import derive, flag_existing_keys, summarize
from stallwise.plans.carts import change_carts
from stallwise.plans.checkout import check_out
from stallwise.plans.dispatch import dispatch
from stallwise.plans.job import Applied, run_step
from stallwise.plans.records import insert_reviews, insert_users
from stallwise.plans.statuses import as_payment_changes, date_payments, set_statuses
from stallwise.session import materialize
from stallwise.sources.store import Source, Store

_ORDER_TABLES = ("shop_order", "payment", "shipment")


def order_lifecycle(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Run sign-up, cart additions, checkout, payment, dispatch, delivery and reviews as sequential stages.

    Every new order is paid and delivered at ``run_time``; dispatch also includes existing pending shipments.
    All stages are committed together. The result has one row per customer in the updated store.
    """
    updated_store, users_df = run_step(
        run_journeys, spark, source, target, run_time=run_time
    )
    line_counts_df = summarize(
        updated_store["cart_item"], "cart_id", lines="count(*)"
    ).join(updated_store["cart"], "cart_id")
    for metrics_df in (
        summarize(updated_store["shop_order"], "user_id", orders="count(*)"),
        line_counts_df.select("user_id", "lines"),
        summarize(updated_store["review"], "user_id", reviews="count(*)"),
    ):
        users_df = users_df.join(metrics_df, "user_id", "left")
    return users_df.selectExpr(
        "user_id",
        "NOT was_stored AS is_new",
        "coalesce(orders, 0) AS total_orders",
        "coalesce(placed, 0) AS new_orders",
        f"{cast_amount_or_zero('spent')} AS new_order_value",
        "coalesce(lines, 0) AS cart_lines",
        "coalesce(reviews, 0) AS review_count",
        "coalesce(notices, 0) AS notification_count",
    )


def run_journeys(before: Store, run_time: datetime) -> Applied:
    """Run all lifecycle stages.

    ``details`` contains each customer with ``was_stored`` and this run's ``placed``, ``spent`` and ``notices``.
    """
    store = insert_users(before).store
    store = change_carts(store, kinds=("cart_add",)).store
    store, checkouts_df = check_out(store)
    orders_df = materialize(
        checkouts_df.filter(IS_SUCCESS).selectExpr(
            "seq",
            f"{timestamp_literal(run_time)} AS ts",
            "order_id",
            "user_id",
            "total_amount",
        )
    )
    payments_df = as_payment_changes(orders_df)
    deliveries_df = derive(payments_df, kind="'set_shipment'", status="'delivered'")
    min_order_id = orders_df.selectExpr("min(order_id)").first()[0]
    new_orders_condition = (
        "false" if min_order_id is None else f"order_id >= {min_order_id}L"
    )

    def apply_payments(scoped_store: Store) -> Store:
        return date_payments(
            set_statuses(scoped_store, payments_df, ("set_payment",)).store, payments_df
        )

    def apply_deliveries(scoped_store: Store) -> Store:
        return set_statuses(scoped_store, deliveries_df, ("set_shipment",)).store

    store = store.confined(_ORDER_TABLES, new_orders_condition, apply_payments)
    store = dispatch(store, run_time).store
    store = store.confined(_ORDER_TABLES, new_orders_condition, apply_deliveries)

    new_notifications_df = store.appended_since(before, "notification")
    users_df = (
        flag_existing_keys(
            store["shop_user"].select("user_id"),
            before["shop_user"],
            "user_id",
            "was_stored",
        )
        .join(
            summarize(
                orders_df, "user_id", placed="count(*)", spent="sum(total_amount)"
            ),
            "user_id",
            "left",
        )
        .join(
            summarize(new_notifications_df, "user_id", notices="count(*)"),
            "user_id",
            "left",
        )
    )
    return Applied(insert_reviews(store).store, users_df)
