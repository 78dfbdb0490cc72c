"""Run batch jobs against a live store while SQL readers and an order stream stay connected."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from stallwise.operators.frames import union_all
from stallwise.plans.checkout import place_orders
from stallwise.plans.job import open_working_store
from stallwise.plans.prices import apply_product_updates
from stallwise.plans.records import submit_reviews
from stallwise.plans.statuses import confirm_on_payment, deliver_on_shipment
from stallwise.session import scratch_space
from stallwise.sources.install import attach
from stallwise.sources.readings import (
    as_measures,
    diff_snapshots_by_stage,
    get_or_create_snapshot,
)
from stallwise.sources.store import Source
from stallwise.streaming.orders import order_notifications, start_order_notifications
from stallwise.streaming.runner import Feed

Job = Callable[[SparkSession, Source, str], object]

DAILY_JOBS = (
    apply_product_updates,
    place_orders,
    confirm_on_payment,
    deliver_on_shipment,
    submit_reviews,
)

# Plain SQL queries that the store's readers run. Each returns an id column followed by its measures.
MONITORED_QUERIES = (
    "SELECT product_id, price, stock_quantity FROM product_catalog",
    "SELECT order_id, order_status, payment_status, shipment_status FROM order_summary",
    """SELECT product_id, get_product_avg_rating(product_id) AS get_product_avg_rating,
              check_product_availability(product_id, 10) AS check_product_availability FROM product""",
    "SELECT seller_id, get_seller_revenue(seller_id) AS get_seller_revenue FROM seller",
    "SELECT user_id, get_user_order_count(user_id) AS get_user_order_count FROM shop_user",
    "SELECT order_id, calculate_order_total(order_id) AS calculate_order_total FROM shop_order",
)


def run_live_store(
    spark: SparkSession, source: Source, target: str | None = None, label: str = "day"
) -> DataFrame:
    """Run the daily jobs on a live store and report how each one changed the monitored query results.

    Product updates, checkouts, payments, deliveries and reviews are applied in order to the store at ``target``, which
    is initialized from ``source`` if it does not exist yet. An interrupted run resumes where it stopped; each new day
    needs a new ``label``. See ``run_and_monitor_jobs`` for the result.
    """
    return run_and_monitor_jobs(
        spark,
        open_working_store(spark, source, target, "live_store").folder,
        DAILY_JOBS,
        label,
    )


def run_and_monitor_jobs(
    spark: SparkSession,
    store_dir: str,
    jobs: Sequence[Job],
    label: str,
    queries: Sequence[str] = MONITORED_QUERIES,
) -> DataFrame:
    """Run jobs on a store sequentially, snapshotting the results of ``queries`` before the first job and after each.

    Views and functions are registered once, and a single stream emits order notifications throughout; these are
    captured too, as ``message``. Returns ``stage_no``, ``measure``, ``row_id``, ``old_value`` and ``new_value`` for
    every value that differs from the previous snapshot. Snapshots are saved under ``label`` in the store's directory.
    """
    stream_dir = f"{store_dir}/_order_stream"
    attach(spark, store_dir)
    notification_query = start_order_notifications(
        spark, store_dir, stream_dir, Feed(interval="200 milliseconds")
    )

    def take_snapshot(stage: int) -> DataFrame:
        notification_query.processAllAvailable()
        results = (
            *map(spark.sql, queries),
            order_notifications(spark, stream_dir).select("order_id", "message"),
        )
        return get_or_create_snapshot(
            union_all(map(as_measures, results)),
            f"{store_dir}/_readings/{label}/stage={stage}",
        )

    try:
        snapshots = [take_snapshot(0)]
        for job in jobs:
            with scratch_space(spark):
                job(spark, store_dir, store_dir)
            snapshots.append(take_snapshot(len(snapshots)))
    finally:
        notification_query.stop()
    return diff_snapshots_by_stage(snapshots)
