"""Incrementally maintain stock levels, the price audit, order statuses and carts from the request stream.

Each stream reuses its batch rule and appends to two tables under its target: ``ledger``, with every request
and its outcome, and ``state``, with one row per key. Late requests are applied, and neither batch boundaries nor
restarts change the final result. A stream always works from a snapshot of the store taken at its first start,
and skips the requests that a job had already processed by then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stallwise.functions.conditions import IS_SUCCESS
from stallwise.operators.frames import lookup_join, summarize
from stallwise.plans.carts import decide_cart_changes, with_cart_lines
from stallwise.plans.prices import decide_prices, price_changes, with_price
from stallwise.plans.statuses import (
    PROGRESS,
    STATUS_KINDS,
    decide_statuses,
    status_notices,
    with_progress,
)
from stallwise.plans.stock import decide_stock, with_stock
from stallwise.reports.measures import LOW_STOCK_THRESHOLD
from stallwise.session import new_work_dir
from stallwise.sources.store import Source
from stallwise.streaming.revising import KeyedRule, ledger_table, run_keyed_rule
from stallwise.streaming.runner import Feed

_STOCK_RULE = KeyedRule(
    kinds=("stock_delta",),
    keys=("product_id",),
    tables=("product",),
    attach=with_stock,
    decide=decide_stock,
    carried={"stock_quantity": ("stock_before", "stock_after")},
    tracked="outcome IN ('applied', 'insufficient_stock', 'stock_overflow')",
    tallies={"applied_count": IS_SUCCESS, "refused_count": f"NOT {IS_SUCCESS}"},
    marks={"is_low": f"stock_after < {LOW_STOCK_THRESHOLD}"},
)

_PRICE_RULE = KeyedRule(
    kinds=("set_price",),
    keys=("product_id",),
    tables=("product",),
    attach=with_price,
    decide=decide_prices,
    carried={"price": ("old_price", "new_price")},
)

_STATUS_RULE = KeyedRule(
    kinds=STATUS_KINDS,
    keys=("order_id",),
    tables=("shop_order", "payment", "shipment"),
    attach=with_progress,
    decide=decide_statuses,
    carried={name: (f"{name}_before", f"{name}_after") for name in PROGRESS},
    tallies={
        "payment_notices": "event_type = 'payment_received'",
        "delivery_notices": "event_type = 'order_delivered'",
    },
)

_CART_RULE = KeyedRule(
    kinds=("cart_add",),
    keys=("user_id", "product_id"),
    tables=("cart", "cart_item", "product"),
    attach=with_cart_lines,
    decide=decide_cart_changes,
    carried={"smallest": ("level_before", "level_after")},
    marks={
        "cart_id": "cart_id",
        "quantity": "coalesce(held_units + held_lines * (level_after - held_smallest), level_after)",
        "added_at": "IF(level_before = 0, ts, held_since)",
        "changed_seq": "seq",
        "changed_at": "ts",
    },
)


def stream_stock_levels(
    spark: SparkSession, source: Source, target: str | None = None, feed: Feed = Feed()
) -> DataFrame:
    """Maintain stock levels and the low-stock flag. Returns one row per product with a valid stock movement."""
    return run_keyed_rule(
        _STOCK_RULE, spark, source, target or new_work_dir(spark, "stock_levels"), feed
    )


def stream_price_audit(
    spark: SparkSession, source: Source, target: str | None = None, feed: Feed = Feed()
) -> DataFrame:
    """Write the price audit as updates arrive. Returns one row per actual price change."""
    target = target or new_work_dir(spark, "price_audit")
    run_keyed_rule(_PRICE_RULE, spark, source, target, feed)
    return read_streamed_price_changes(spark, target)


def stream_order_status(
    spark: SparkSession, source: Source, target: str | None = None, feed: Feed = Feed()
) -> DataFrame:
    """Maintain order, payment and shipment statuses and notify customers. Returns one row per changed order."""
    return run_keyed_rule(
        _STATUS_RULE, spark, source, target or new_work_dir(spark, "order_status"), feed
    )


def stream_cart_merge(
    spark: SparkSession, source: Source, target: str | None = None, feed: Feed = Feed()
) -> DataFrame:
    """Merge cart additions as they arrive. Returns one row per changed cart and product, with the cart's update time."""
    cart_lines = run_keyed_rule(
        _CART_RULE, spark, source, target or new_work_dir(spark, "cart_merge"), feed
    )
    last_updated = summarize(
        cart_lines, "cart_id", cart_updated_at="max_by(changed_at, changed_seq)"
    )
    return lookup_join(cart_lines, last_updated, "cart_id").select(
        "cart_id", "product_id", "quantity", "added_at", "cart_updated_at"
    )


def read_streamed_price_changes(spark: SparkSession, target: str) -> DataFrame:
    """Read the audit rows that ``stream_price_audit`` has written to ``target`` so far."""
    return price_changes(ledger_table(spark, target).read())


def read_streamed_notifications(spark: SparkSession, target: str) -> DataFrame:
    """Read the notifications that ``stream_order_status`` has written to ``target`` so far, keyed by ``seq``."""
    return status_notices(ledger_table(spark, target).read())
