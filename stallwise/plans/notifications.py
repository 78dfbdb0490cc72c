"""Create, reconcile and purge customer order notifications."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stallwise.functions.messages import (
    MESSAGE_TEMPLATES,
    ORDER_PLACED_NOTIFICATION,
    extract_order_numbers,
)
from stallwise.functions.times import DEFAULT_RUN_TIME, timestamp_literal
from stallwise.operators.frames import (
    derive,
    lookup_join,
    flag_matched_rows,
    summarize,
    union_all,
)
from stallwise.plans.job import Applied, run_step
from stallwise.session import materialize
from stallwise.sources.store import Source, Store

# The condition under which each notification type is expected for an order.
_EVENT_CONDITIONS = {
    "order_placed": "true",
    "payment_received": "payment_status = 'completed'",
    "shipment_dispatched": "shipment_status <> 'pending'",
    "order_delivered": "shipment_status = 'delivered'",
}


def notify_order_placed(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Create an ``order_placed`` notification for every order no job has created one for, e.g. after installation.

    Notifications loaded from the source files are ignored; ``reconcile_notifications`` takes those into account too.
    """
    new_notifications_df = run_step(announce_orders, spark, source, target).details
    return new_notifications_df.selectExpr(
        "order_id",
        "user_id",
        "event_type",
        "message",
        "notified_at",
        "is_read",
        "notification_id",
    )


def purge_notifications(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Delete notifications for orders with a delete request. Return every notification with a ``deleted`` flag."""
    return run_step(purge_withdrawn, spark, source, target).details


def reconcile_notifications(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Backfill missing order, payment and shipment notifications.

    Return one row per order and expected event. ``stored_count`` exposes duplicates: it counts the existing
    notifications of that type that were sent to the order's customer and reference the order. ``message`` and
    ``notification_id`` are set only for backfilled notifications.
    """
    events_df = run_step(
        add_missing_notifications, spark, source, target, run_time=run_time
    ).details
    return events_df.select(
        "order_id",
        "event_type",
        "user_id",
        "stored_count",
        "message",
        "notification_id",
    )


def add_missing_notifications(store: Store, run_time: datetime) -> Applied:
    """Append missing notifications. ``details`` contains all expected events."""
    stack_args = ", ".join(
        f"'{event}', {condition}, {MESSAGE_TEMPLATES[event]}"
        for event, condition in _EVENT_CONDITIONS.items()
    )
    expected_df = (
        store["shop_order"]
        .join(store["payment"], "order_id", "left")
        .join(store["shipment"], "order_id", "left")
        .selectExpr(
            "order_id",
            "user_id",
            f"stack({len(_EVENT_CONDITIONS)}, {stack_args}) AS (event_type, is_due, message)",
        )
        .filter("is_due")
    )
    order_refs_df = derive(
        store["notification"],
        order_number=f"explode(array_distinct({extract_order_numbers('message')}))",
    )
    join_keys = ("order_number", "user_id", "event_type")
    event_counts_df = derive(expected_df, order_number="string(order_id)").join(
        summarize(order_refs_df, *join_keys, stored_count="count(*)"),
        list(join_keys),
        "left",
    )
    events_df = materialize(
        derive(
            event_counts_df,
            stored_count="coalesce(stored_count, 0)",
            message="nvl2(stored_count, NULL, message)",
        )
    )
    missing_df = derive(
        events_df.filter("stored_count = 0"), notified_at=timestamp_literal(run_time)
    )
    missing_df = derive(
        missing_df, stage=f"array_position(array{tuple(_EVENT_CONDITIONS)}, event_type)"
    )
    updated_store, added_df = notify(store, missing_df, order=["order_id", "stage"])
    return Applied(
        updated_store, union_all([events_df.filter("stored_count > 0"), added_df])
    )


def announce_orders(store: Store) -> Applied:
    """Append ``order_placed`` notifications that no job has created yet. ``details`` contains the new rows."""
    notifications_df = store["shop_order"].selectExpr(*ORDER_PLACED_NOTIFICATION)
    if store.has("notification"):
        existing_df = store["notification"].filter("event_type = 'order_placed'")
        if store.origin:
            last_source_id = Store.of_files(store.spark, store.origin).last_id(
                "notification"
            )
            existing_df = existing_df.filter(col("notification_id") > last_source_id)
        notifications_df = notifications_df.join(existing_df, "message", "left_anti")
    return notify(store, notifications_df, order=["order_id"])


def purge_withdrawn(store: Store) -> Applied:
    """Delete notifications for orders with a delete request.

    ``details`` contains all notifications from before the purge, with a ``deleted`` flag.
    """
    flagged_df = flag_withdrawn_notifications(
        store["notification"], store["request_log"]
    )
    return Applied(
        store.remove("notification", flagged_df.filter("deleted"), "notification_id"),
        flagged_df,
    )


def notify(
    store: Store, notifications_df: DataFrame, order: Sequence[str] = ("seq",)
) -> Applied:
    """Append unread notifications built from ``user_id``, ``event_type``, ``message`` and ``notified_at``."""
    with_ids_df = store.with_new_ids("notification", notifications_df, order)
    return Applied(
        store.append("notification", derive(with_ids_df, timestamp="notified_at")),
        with_ids_df,
    )


def flag_withdrawn_notifications(
    notifications_df: DataFrame, request_log_df: DataFrame
) -> DataFrame:
    """Add a ``deleted`` flag that is true if the message references an order with a delete_order request.

    Notifications reference their order only in the message text. Extracting complete numbers from it replaces a
    pattern match per order with a single join, and prevents order 12 from matching order 123.
    """
    deleted_orders_df = (
        request_log_df.filter("kind = 'delete_order'")
        .selectExpr("string(order_id) AS order_number")
        .distinct()
    )
    order_refs_df = notifications_df.selectExpr(
        "message", f"explode({extract_order_numbers('message')}) AS order_number"
    )
    flagged_df = flag_matched_rows(
        notifications_df,
        lookup_join(order_refs_df, deleted_orders_df, "order_number", "left_semi"),
        ["message"],
        "deleted",
    )
    return flagged_df.select(*notifications_df.columns, "deleted")
