"""Streams over inserted orders. They do not depend on arrival order, so Spark's built-in operators suffice.

By default they read from a store: first a snapshot of its orders at their first start, then the orders that jobs
insert. Jobs write those to an append-only table, so an update to an existing order is never mistaken for an insert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stallwise.functions.messages import ORDER_PLACED_NOTIFICATION
from stallwise.operators.frames import union_all
from stallwise.reports.sales import daily_totals
from stallwise.schema import INSERTED_ORDERS_TABLE
from stallwise.session import new_work_dir
from stallwise.sources.store import Source, Store, empty_table
from stallwise.streaming.history import History
from stallwise.streaming.runner import Feed, await_and_stop, get_initial_snapshot


def stream_order_notifications(
    spark: SparkSession, source: Source, target: str | None = None, feed: Feed = Feed()
) -> DataFrame:
    """Append exactly one notification per incoming order to ``target/notifications``, and return them all."""
    target = target or new_work_dir(spark, "order_notifications")
    await_and_stop(start_order_notifications(spark, source, target, feed))
    return order_notifications(spark, target)


def start_order_notifications(
    spark: SparkSession, source: Source, target: str, feed: Feed
) -> StreamingQuery:
    """Start the ``stream_order_notifications`` query without blocking."""
    notifications = _read_order_stream(spark, source, target, feed).selectExpr(
        *ORDER_PLACED_NOTIFICATION
    )
    return feed.start(
        notifications.writeStream.format("parquet").option(
            "path", f"{target}/notifications"
        ),
        target,
    )


def order_notifications(spark: SparkSession, target: str) -> DataFrame:
    """Read the notifications that the stream at ``target`` has appended so far."""
    schema = (
        empty_table(spark, "shop_order").selectExpr(*ORDER_PLACED_NOTIFICATION).schema
    )
    return spark.read.schema(schema).parquet(f"{target}/notifications")


def stream_daily_sales(
    spark: SparkSession, source: Source, target: str | None = None, feed: Feed = Feed()
) -> DataFrame:
    """Maintain order counts and revenue per UTC date in ``target/daily_totals``.

    There is no watermark, because a backdated order must be counted however late it is. The state is one row per day.
    """
    target = target or new_work_dir(spark, "daily_sales")
    table = History(spark, f"{target}/daily_totals", ["sale_date"])
    totals = daily_totals(_read_order_stream(spark, source, target, feed))
    await_and_stop(
        feed.start(
            totals.writeStream.outputMode("update").foreachBatch(table.append), target
        )
    )
    current_totals = table.read()
    return (
        daily_totals(empty_table(spark, "shop_order"))
        if current_totals is None
        else current_totals
    )


def _read_order_stream(
    spark: SparkSession, source: Source, target: str, feed: Feed
) -> DataFrame:
    if feed.path:
        return feed.read(spark, "shop_order")
    snapshot = get_initial_snapshot(spark, source, target, ["shop_order"])
    inserted_orders = feed.watch(
        spark,
        INSERTED_ORDERS_TABLE,
        f"{Store.open(spark, source).folder}/{INSERTED_ORDERS_TABLE}",
    )
    new_orders = inserted_orders.filter(
        f"run_no > {snapshot.note['source_run']:d}"
    ).drop("run_no")
    return union_all(
        [feed.read(spark, "shop_order", snapshot.paths_of("shop_order")), new_orders]
    )
