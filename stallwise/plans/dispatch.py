"""Dispatch pending shipments."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stallwise.functions.conditions import first_match
from stallwise.functions.messages import notification_columns
from stallwise.functions.times import DEFAULT_RUN_TIME, timestamp_literal
from stallwise.operators.changes import update_where
from stallwise.operators.frames import flag_existing_keys
from stallwise.plans.job import Applied, run_step
from stallwise.plans.notifications import notify
from stallwise.session import materialize
from stallwise.sources.store import Source, Store

log = logging.getLogger(__name__)

_PENDING_CONDITION = "shipment_status = 'pending'"


def dispatch_shipments(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Mark pending shipments as in transit and notify their customers. Return one row per dispatched shipment.

    Order and payment statuses are neither checked nor updated. A shipment whose customer cannot be
    notified stays pending and is recorded in the store's ``skipped_shipment`` table.
    """
    return run_step(
        dispatch, spark, source, target, run_time=run_time
    ).details.selectExpr(
        "shipment_id",
        "order_id",
        "'in_transit' AS shipment_status",
        "user_id",
        "event_type",
        "message",
        "notified_at",
    )


def dispatch(store: Store, run_time: datetime) -> Applied:
    """Dispatch pending shipments. ``details`` contains one notification per dispatched shipment."""
    skip_reason = first_match(
        unknown_order="user_id IS NULL", missing_value="tracking_number IS NULL"
    )
    pending_df = materialize(
        store["shipment"]
        .filter(_PENDING_CONDITION)
        .join(store["shop_order"], "order_id", "left")
        .selectExpr(
            "shipment_id",
            "order_id",
            "user_id",
            *notification_columns("shipment_dispatched"),
            f"{timestamp_literal(run_time)} AS notified_at",
            f"{skip_reason} AS reason",
        )
    )
    counts = pending_df.selectExpr("count(*) - count(reason)", "count(reason)").first()
    log.info("Dispatching %d shipments and skipping %d", *counts)

    dispatched_df = pending_df.filter("reason IS NULL")
    skipped_df = pending_df.filter("reason IS NOT NULL")
    flagged_df = flag_existing_keys(
        store["shipment"], skipped_df, "shipment_id", "is_skipped"
    )
    shipments_df = update_where(
        flagged_df,
        f"{_PENDING_CONDITION} AND NOT is_skipped",
        shipment_status="'in_transit'",
    )
    updated_store = store.replace(
        "shipment", shipments_df, only=dispatched_df.select("shipment_id")
    )
    updated_store = updated_store.replace("skipped_shipment", skipped_df)
    return Applied(
        notify(updated_store, dispatched_df, order=["shipment_id"]).store, dispatched_df
    )
