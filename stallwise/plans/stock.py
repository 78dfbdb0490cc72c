"""Apply stock movements and counts. Every applied request sets ``updated_at``, even if the stock is unchanged."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stallwise.functions.conditions import IS_SUCCESS, first_match
from stallwise.functions.times import DEFAULT_RUN_TIME, timestamp_literal
from stallwise.operators.changes import update_where
from stallwise.operators.frames import derive, flag_matched_rows, summarize
from stallwise.operators.levels import fold_levels
from stallwise.operators.timeline import Timeline, last_non_null
from stallwise.plans.job import Applied, run_step
from stallwise.reports.measures import stock_levels
from stallwise.schema import MAX_QUANTITY
from stallwise.session import materialize
from stallwise.sources.store import Source, Store

_STOCK_REPORT_COLUMNS = (
    "seq",
    "product_id",
    "quantity",
    "outcome",
    "stock_before",
    "stock_after",
)
_INVALID_REQUEST_CONDITIONS = {
    "unknown_product": "stock_quantity IS NULL",
    "missing_value": "quantity IS NULL",
}

# set_stock overwrites the stock level; any other request adds to it. The result must fit the column's range.
STOCK_STEP = {
    "amount": "IF(kind = 'set_stock' AND quantity < 0, NULL, quantity)",
    "resets": "kind = 'set_stock'",
    "at_least": "IF(kind = 'set_stock', NULL, -bigint(quantity))",
    "at_most": f"IF(kind = 'set_stock', NULL, {MAX_QUANTITY}L - quantity)",
}
STOCK_OUTCOME = first_match(
    applied="applied",
    **_INVALID_REQUEST_CONDITIONS,
    negative_stock="kind = 'set_stock'",
    stock_overflow="quantity > 0",
    otherwise="insufficient_stock",
)


def adjust_stock(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Apply stock movements in order, rejecting any that would go below zero or overflow. Return a row per request."""
    return run_step(move_stock, spark, source, target).details.selectExpr(
        *_STOCK_REPORT_COLUMNS
    )


def restock_with_cap(
    spark: SparkSession, source: Source, target: str | None = None, cap: int = 200
) -> DataFrame:
    """Like ``adjust_stock``, but also reject restocks that would exceed ``cap``. Return one row per product."""
    store, outcomes_df = run_step(move_stock, spark, source, target, cap=cap)
    product_stats_df = summarize(
        outcomes_df,
        "product_id",
        opening="min_by(stock_before, seq)",
        applied="count_if(outcome = 'applied')",
        over_cap="count_if(outcome = 'over_cap')",
        below_zero="count_if(outcome = 'insufficient_stock')",
    )
    return (
        store["product"]
        .join(product_stats_df, "product_id", "left")
        .selectExpr(
            "product_id",
            "coalesce(opening, stock_quantity) AS stock_before",
            "bigint(stock_quantity) AS stock_after",
            "coalesce(applied, 0) AS applied_count",
            "coalesce(over_cap, 0) AS over_cap_count",
            "coalesce(below_zero, 0) AS below_zero_count",
            "updated_at",
        )
    )


def guard_stock(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Overwrite stock levels with inventory counts, rejecting negative counts. Return one row per request."""
    return run_step(count_stock, spark, source, target).details.selectExpr(
        *_STOCK_REPORT_COLUMNS
    )


def raise_stock_to_floor(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    floor: int = 20,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Raise the stock of every product with a cart_add request to at least ``floor``. Return one row per product."""
    products_df = run_step(
        top_up_stock, spark, source, target, floor=floor, run_time=run_time
    ).details
    return products_df.selectExpr(
        "product_id",
        "matched",
        "stock_before",
        "stock_quantity AS stock_after",
        "updated_at",
    )


def move_stock(store: Store, cap: int | None = None) -> Applied:
    """Process stock_delta requests. ``details`` contains the outcome of each request."""
    outcomes_df = materialize(
        decide_stock(with_stock(store, store.requests("stock_delta")), cap)
    )
    return Applied(apply_stock(store, outcomes_df).record(outcomes_df), outcomes_df)


def count_stock(store: Store) -> Applied:
    """Process set_stock requests.

    Their outcomes do not depend on the current stock level, so a window function can replace the sequential fold.
    """
    requests_df = store.requests("set_stock").join(
        stock_levels(store), "product_id", "left"
    )
    validated_df = derive(
        requests_df,
        outcome=first_match(
            **_INVALID_REQUEST_CONDITIONS,
            negative_stock="quantity < 0",
            otherwise="applied",
        ),
    )
    outcomes_df = (
        Timeline.of(validated_df, ["product_id"])
        .scan(counted=last_non_null(f"IF({IS_SUCCESS}, quantity, NULL)"))
        .derive(stock_before="coalesce(counted, stock_quantity)")
        .derive(stock_after=f"IF({IS_SUCCESS}, quantity, stock_before)")
        .rows
    )
    return Applied(apply_stock(store, outcomes_df).record(outcomes_df), outcomes_df)


def top_up_stock(store: Store, floor: int, run_time: datetime) -> Applied:
    """Raise the stock of products with a cart_add request to at least ``floor``.

    ``details`` contains all products after the update, with ``matched`` and ``stock_before``.
    """
    cart_adds_df = store["request_log"].filter("kind = 'cart_add'")
    products_df = update_where(
        derive(
            flag_matched_rows(
                store["product"], cart_adds_df, ["product_id"], "matched"
            ),
            stock_before="stock_quantity",
        ),
        "matched",
        stock_quantity=f"greatest(stock_quantity, {floor:d})",
        updated_at=timestamp_literal(run_time),
    )
    return Applied(
        store.replace("product", products_df, only=cart_adds_df.select("product_id")),
        products_df,
    )


def with_stock(store: Store, requests: DataFrame) -> DataFrame:
    """Add the current ``stock_quantity``, cast to bigint to avoid overflow. It is null for unknown products."""
    stock_df = store["product"].selectExpr(
        "product_id", "bigint(stock_quantity) AS stock_quantity"
    )
    return requests.join(stock_df, "product_id", "left")


def decide_stock(requests: DataFrame, cap: int | None = None) -> DataFrame:
    """Add ``outcome``, ``stock_before`` and ``stock_after`` to stock_delta and set_stock requests.

    Each product's initial level is the ``stock_quantity`` on its requests. Rejected requests do not affect later ones.
    """
    step_exprs = STOCK_STEP
    outcome_expr = STOCK_OUTCOME
    if cap is not None and cap <= MAX_QUANTITY:
        step_exprs = step_exprs | {
            "at_most": f"IF(kind = 'stock_delta' AND quantity > 0, {cap:d}L - quantity, NULL)"
        }
        outcome_expr = f"replace({outcome_expr}, 'stock_overflow', 'over_cap')"
    levels_df = fold_levels(
        requests, ["product_id"], opening="stock_quantity", **step_exprs
    )
    return levels_df.selectExpr(
        *requests.columns,
        f"{outcome_expr} AS outcome",
        "level_before AS stock_before",
        "level_after AS stock_after",
    )


def apply_stock(store: Store, outcomes_df: DataFrame) -> Store:
    """Update each product's stock and ``updated_at`` from its last applied request."""
    applied_df = outcomes_df.filter(IS_SUCCESS)
    return store.update(
        "product",
        applied_df,
        "product_id",
        stock_quantity="stock_after",
        updated_at="ts",
    )
