"""Process requests that add, update and remove cart lines.

A request applies to all of a cart's lines for its product, and must leave each quantity above zero. Its outcome
therefore depends on one value: the minimum quantity across those lines, or 0 if there are none. The maximum, which
must not overflow, stays a fixed ``spread`` above the minimum until a request sets or removes the lines.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stallwise.functions.conditions import IS_SUCCESS, first_match
from stallwise.operators.frames import (
    derive,
    lookup_join,
    flag_existing_keys,
    summarize,
    union_all,
)
from stallwise.operators.levels import fold_levels
from stallwise.operators.ranking import add_row_number
from stallwise.plans.job import Applied, run_step
from stallwise.schema import MAX_QUANTITY
from stallwise.session import materialize, run_concurrently
from stallwise.sources.store import Source, Store

CART_KINDS = ("cart_add", "cart_set", "cart_remove")
LINE_KEY = ("cart_id", "product_id")

# How a request changes the minimum quantity. Set and remove requests require an existing line.
CART_STEP = {
    "amount": "CASE WHEN kind = 'cart_remove' THEN 0 WHEN kind = 'cart_add' OR quantity > 0 THEN quantity END",
    "resets": "kind <> 'cart_add'",
    "at_least": "IF(kind = 'cart_add', 1L - quantity, 1)",
    "at_most": f"IF(kind = 'cart_add', {MAX_QUANTITY}L - spread - quantity, NULL)",
}
RESETS_LINES_CONDITION = "kind = 'cart_remove' OR kind = 'cart_set' AND quantity > 0"
CART_OUTCOME = first_match(
    applied="applied",
    no_cart="NOT has_cart",
    unknown_product="NOT has_product",
    no_line="kind <> 'cart_add' AND level_before = 0",
    missing_value="quantity IS NULL",
    quantity_overflow="quantity > 0",
    otherwise="out_of_range",
)


def merge_cart_items(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Upsert cart additions, incrementing a product's lines or inserting one. Return one row per resulting line."""
    return run_step(_merge_additions, spark, source, target).details.selectExpr(
        *LINE_KEY,
        "int(coalesce(position, 1)) AS line_no",
        "cart_item_id",
        "quantity",
        "added_at",
        "is_new",
    )


def apply_cart_changes(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Apply additions, quantity changes and removals in a single sequence. Return one summary row per cart."""
    store = run_step(change_carts, spark, source, target).store
    return (
        store["cart"]
        .join(
            summarize(
                store["cart_item"], "cart_id", lines="count(*)", units="sum(quantity)"
            ),
            "cart_id",
            "left",
        )
        .selectExpr(
            "cart_id",
            "user_id",
            "coalesce(lines, 0) AS line_count",
            "coalesce(units, 0) AS total_units",
            "updated_at",
        )
    )


def change_carts(store: Store, kinds: tuple[str, ...] = CART_KINDS) -> Applied:
    """Process the cart requests of the given kinds. The details are all resulting cart lines."""
    requests = with_cart_lines(store, store.requests(*kinds))
    decisions = materialize(
        decide_cart_changes(
            requests if set(kinds) == {"cart_add"} else reset_spreads(requests)
        )
    )
    return apply_to_carts(store.record(decisions), decisions.filter(IS_SUCCESS))


def with_cart_id(store: Store, requests: DataFrame) -> DataFrame:
    """Add the ``cart_id`` of each request's customer, or null if they have no cart."""
    return requests.join(store["cart"].select("user_id", "cart_id"), "user_id", "left")


def sum_cart_quantities(cart_items: DataFrame) -> DataFrame:
    """Aggregate cart lines to one row per cart and product."""
    return summarize(
        cart_items,
        *LINE_KEY,
        held_lines="count(*)",
        held_units="sum(quantity)",
        held_smallest="bigint(min(quantity))",
        held_spread="bigint(max(quantity)) - min(quantity)",
        held_since="min(added_at)",
    )


def with_cart_lines(store: Store, requests: DataFrame) -> DataFrame:
    """Add the user's ``cart_id``, its quantities of the product, and ``smallest`` (null for an unknown cart or product)."""
    return with_cart_quantities(store, with_cart_id(store, requests))


def with_cart_quantities(store: Store, requests: DataFrame) -> DataFrame:
    """Like ``with_cart_lines``, for requests that already have a ``cart_id``."""
    flagged_requests = flag_existing_keys(
        requests, store["product"], "product_id", "has_product"
    )
    return derive(
        lookup_join(
            flagged_requests, sum_cart_quantities(store["cart_item"]), LINE_KEY
        ),
        has_cart="cart_id IS NOT NULL",
        smallest="IF(cart_id IS NOT NULL AND has_product, coalesce(held_smallest, 0), NULL)",
        spread="coalesce(held_spread, 0)",
    )


def reset_spreads(requests: DataFrame) -> DataFrame:
    """Set ``spread`` to 0 for requests that follow a set or remove request on the same lines."""
    first_resets = summarize(
        requests.filter(f"spread > 0 AND ({RESETS_LINES_CONDITION})"),
        *LINE_KEY,
        levelled_at="min(seq)",
    )
    return derive(
        lookup_join(requests, first_resets, LINE_KEY),
        spread="IF(seq > levelled_at, 0, spread)",
    ).drop("levelled_at")


def decide_cart_changes(requests: DataFrame) -> DataFrame:
    """Add each request's ``outcome``, and the minimum quantity as ``level_before`` and ``level_after``."""
    return derive(
        fold_levels(requests, LINE_KEY, opening="smallest", **CART_STEP),
        outcome=CART_OUTCOME,
    )


def apply_to_carts(store: Store, applied_requests: DataFrame) -> Applied:
    """Rewrite the cart lines and update the cart timestamps. The details are all resulting lines, with ``is_new``.

    A new line takes the ``cart_item_id`` of its request, or the table's next id if the requests have no such column.
    """
    inherited_cols = [
        name
        for name in ("seq", "ts", "cart_item_id", "added_at")
        if name in applied_requests.columns
    ]
    net_changes = materialize(
        summarize(
            applied_requests,
            *LINE_KEY,
            level="max_by(level_after, seq)",
            added="sum(level_after - level_before)",
            was_set="any(kind = 'cart_set')",
            was_removed="any(kind = 'cart_remove')",
            **{
                name: f"max_by({name}, seq) FILTER (WHERE level_before = 0)"
                for name in inherited_cols
            },
        )
    )
    retained_lines = derive(
        lookup_join(
            store["cart_item"], net_changes.drop(*inherited_cols), LINE_KEY
        ).filter("was_removed IS NOT TRUE"),
        quantity="IF(was_set, level, quantity + coalesce(added, 0))",
        is_new="false",
    )
    new_lines = net_changes.filter("seq IS NOT NULL AND level > 0")
    if "cart_item_id" not in inherited_cols:
        new_lines = derive(store.with_new_ids("cart_item", new_lines), added_at="ts")
    inserted_lines = derive(new_lines, quantity="level", is_new="true")
    lines = union_all([retained_lines, inserted_lines]).select(
        *store["cart_item"].columns, "is_new"
    )
    updated_store = store.replace(
        "cart_item", retained_lines, only=net_changes.select(*LINE_KEY)
    ).append("cart_item", inserted_lines)
    return Applied(update_cart_timestamps(updated_store, applied_requests), lines)


def update_cart_timestamps(store: Store, requests: DataFrame) -> Store:
    """Set each cart's ``updated_at`` to the time of the last request that changed its lines."""
    return store.update("cart", requests, "cart_id", updated_at="ts")


def _merge_additions(store: Store) -> Applied:
    merge_task = partial(change_carts, store, ("cart_add",))
    numbering_task = partial(_number_duplicate_lines, store["cart_item"])
    (updated_store, lines), line_numbers = run_concurrently(
        store.spark, [merge_task, numbering_task]
    )
    return Applied(updated_store, lines.join(line_numbers, "cart_item_id", "left"))


def _number_duplicate_lines(cart_items: DataFrame) -> DataFrame:
    """Return the ``position`` of each line with a duplicate cart and product. Additions never create such duplicates."""
    duplicate_keys = summarize(cart_items, *LINE_KEY, lines="count(*)").filter(
        "lines > 1"
    )
    duplicate_lines = lookup_join(
        cart_items.select(*LINE_KEY, "cart_item_id"),
        duplicate_keys,
        LINE_KEY,
        "left_semi",
    )
    return add_row_number(duplicate_lines, ["cart_item_id"], LINE_KEY).select(
        "cart_item_id", "position"
    )
