"""Streaming checkout.

Checkouts conflict only through a shared cart or a product with too little stock for all of them. A late-arriving
checkout rolls back the later checkouts it conflicts with: their lines are returned to the carts and their units to
stock, and they are reprocessed with the batch logic.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from stallwise.functions.money import LINE_TOTAL, cast_amount
from stallwise.operators.allocation import (
    filter_contested_claims,
    assign_conflict_groups,
)
from stallwise.operators.frames import derive, lookup_join, summarize, union_all
from stallwise.plans.carts import with_cart_id
from stallwise.plans.checkout import decide_checkouts
from stallwise.plans.stock import with_stock
from stallwise.session import materialize, run_concurrently, new_work_dir
from stallwise.sources.store import Source, Store
from stallwise.streaming.history import History
from stallwise.streaming.revising import (
    REQUEST_TABLES,
    find_later_decisions,
    filter_from_min_seq,
    ledger_table,
    run_request_stream,
    deduplicate_requests,
)
from stallwise.streaming.runner import Feed, get_initial_snapshot
from stallwise.streaming.scope import KeyScope, unhandled

_INPUT_TABLES = ("cart", "cart_item", "product", *REQUEST_TABLES)


class _RollbackState(NamedTuple):
    """The store after rolling back some checkouts, the lines returned to carts, and the remaining sales."""

    store: Store
    returned: DataFrame
    standing: DataFrame


def stream_checkout(
    spark: SparkSession, source: Source, target: str | None = None, feed: Feed = Feed()
) -> DataFrame:
    """Check out carts as requests arrive. Returns one row per product sold, with its sales and remaining stock."""
    target = target or new_work_dir(spark, "checkout")
    store = get_initial_snapshot(spark, source, target, _INPUT_TABLES)
    run_request_stream(
        partial(_process_checkout_batch, store, target),
        ["checkout"],
        store,
        target,
        feed,
    )
    return _inventory_table(spark, target).read().filter("order_count > 0")


def read_checked_out_lines(spark: SparkSession, target: str) -> DataFrame:
    """Return the lines of the checkouts accepted so far, each with its checkout's ``seq``."""
    return _sold_lines_table(spark, target).read().filter("seq IS NOT NULL")


def remaining_cart_items(spark: SparkSession, source: Source, target: str) -> DataFrame:
    """Return the cart lines that the stream at ``target`` has not checked out yet."""
    cart_items_df = get_initial_snapshot(spark, source, target, _INPUT_TABLES)[
        "cart_item"
    ]
    return cart_items_df.join(
        read_checked_out_lines(spark, target), "cart_item_id", "left_anti"
    )


def _sold_lines_table(spark: SparkSession, target: str) -> History:
    """Return the changelog of sold cart lines. ``seq`` is null for a line that was returned to its cart."""
    return History(spark, f"{target}/lines", ["cart_id", "cart_item_id"])


def _inventory_table(spark: SparkSession, target: str) -> History:
    return History(spark, f"{target}/inventory", ["product_id"])


def _process_checkout_batch(
    store: Store, target: str, batch: DataFrame, batch_id: int
) -> None:
    spark = store.spark
    ledger = ledger_table(spark, target)
    sold_lines = _sold_lines_table(spark, target)
    inventory = _inventory_table(spark, target)
    previous_df = ledger.read(batch_id)
    new_df = deduplicate_requests(previous_df, unhandled(store, batch))

    if previous_df is None:
        decisions_df, sold_df = _decide_checkouts(store, new_df)
        changed_lines_df = sold_df
        sales_df = _aggregate_sales(sold_df)
    else:
        replay_df = materialize(
            filter_from_min_seq(previous_df, new_df).select(*new_df.columns)
        )
        scope = KeyScope.of(store, union_all([new_df, replay_df]))
        store = scope.narrow(store)
        checked_out_df = scope.filter(sold_lines.read(batch_id)).filter(
            "seq IS NOT NULL"
        )
        roll_back = partial(
            _rewind, store, checked_out_df, scope.filter(inventory.read(batch_id))
        )
        if not replay_df.isEmpty():
            replay_df = materialize(
                _find_affected_checkouts(roll_back(replay_df).store, replay_df, new_df)
            )
        rolled_back_store, returned_df, net_sales_df = roll_back(replay_df)
        decisions_df, sold_df = _decide_checkouts(
            rolled_back_store, union_all([new_df, replay_df])
        )
        changed_lines_df = union_all(
            [
                sold_df,
                returned_df.join(sold_df, "cart_item_id", "left_anti").drop(
                    "seq", "ts"
                ),
            ]
        )
        changed_products_df = changed_lines_df.select("product_id").distinct()
        sales_df = _merge_sales(
            net_sales_df.join(changed_products_df, "product_id", "left_semi"),
            _aggregate_sales(sold_df),
        )

    stock_df = derive(
        with_stock(store, sales_df), stock_quantity="stock_quantity - units_sold"
    )
    writes = (
        (ledger, decisions_df),
        (sold_lines, changed_lines_df),
        (inventory, stock_df),
    )
    run_concurrently(
        spark, (partial(table.append, df, batch_id) for table, df in writes)
    )


def _rewind(
    store: Store, taken: DataFrame, sales: DataFrame, undone: DataFrame
) -> _RollbackState:
    returned_df = materialize(lookup_join(taken, undone, "seq", "left_semi"))
    net_sales_df = _merge_sales(sales, _aggregate_sales(returned_df, sign=-1))
    still_sold_df = taken.join(returned_df, "cart_item_id", "left_anti")
    return _RollbackState(
        _apply_sales(store, net_sales_df, still_sold_df), returned_df, net_sales_df
    )


def _find_affected_checkouts(
    store: Store, later_df: DataFrame, new_df: DataFrame
) -> DataFrame:
    """Return the later checkouts whose outcome a new one can change. Neither set may be applied to ``store`` yet."""
    requests_df = materialize(
        with_cart_id(
            store,
            union_all(
                [derive(later_df, is_new="false"), derive(new_df, is_new="true")]
            ),
        )
    )
    lines_df = lookup_join(
        store["cart_item"],
        requests_df.select("cart_id").distinct(),
        "cart_id",
        "left_semi",
    )
    claims_df = with_stock(
        store, summarize(lines_df, "cart_id", "product_id", wanted="sum(quantity)")
    ).selectExpr(
        "cart_id", "product_id AS resource", "wanted", "stock_quantity AS supply"
    )
    groups_df = (
        assign_conflict_groups(
            materialize(filter_contested_claims(claims_df, "cart_id")), "cart_id"
        )
        .select("cart_id", "group")
        .distinct()
    )
    requests_df = derive(
        lookup_join(requests_df, groups_df, "cart_id"), group="coalesce(group, cart_id)"
    )
    return find_later_decisions(
        requests_df.filter("NOT is_new"), requests_df.filter("is_new"), ["group"]
    ).select(*later_df.columns)


def _decide_checkouts(
    store: Store, requests_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    decisions_df, sold_df = decide_checkouts(store, requests_df)
    return decisions_df, materialize(
        sold_df.withColumnRenamed("line_key", "cart_item_id")
    )


def _apply_sales(store: Store, sales: DataFrame, sold_lines_df: DataFrame) -> Store:
    products_df = store["product"].join(
        sales.select("product_id", "units_sold"), "product_id", "left"
    )
    products_df = derive(
        products_df, stock_quantity="stock_quantity - coalesce(units_sold, 0)"
    )
    return store.replace("product", products_df).remove(
        "cart_item", sold_lines_df, "cart_item_id"
    )


def _aggregate_sales(lines_df: DataFrame, sign: int = 1) -> DataFrame:
    return summarize(
        lines_df,
        "product_id",
        order_count=f"{sign} * count(DISTINCT seq)",
        units_sold=f"{sign} * sum(quantity)",
        revenue=cast_amount(f"{sign} * sum({LINE_TOTAL})"),
    )


def _merge_sales(*sales: DataFrame) -> DataFrame:
    return summarize(
        union_all(sales),
        "product_id",
        **{name: f"sum({name})" for name in ("order_count", "units_sold", "revenue")},
    )
