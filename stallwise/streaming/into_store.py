"""Incrementally update the store's tables from the request stream.

The store's rows serve as the streaming state. Each micro-batch evaluates its requests with the batch rules, appends the
decisions to a ledger, and commits their effects like any job, rewriting only the affected folders. A late request
triggers reprocessing of the later decisions for its order, product or cart: those record their prior values, so they
can be re-evaluated after it. Retries are idempotent, because a replayed batch finds its requests already processed.

Once another job has modified the store, the stream's earlier decisions are final, as that job may have relied on them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from stallwise.functions.conditions import IS_SUCCESS, in_constants
from stallwise.operators.frames import derive, lookup_join, summarize, union_all
from stallwise.plans import carts, prices, statuses, stock
from stallwise.plans.job import Applied, open_working_store
from stallwise.schema import TABLES, get_request_columns
from stallwise.session import materialize, run_concurrently
from stallwise.sources.readings import (
    as_measures,
    diff_snapshots,
    get_or_create_snapshot,
)
from stallwise.sources.store import Source, Store, sole_writer
from stallwise.streaming.revising import (
    ledger_table,
    prepare_reprocessing,
    run_request_stream,
)
from stallwise.streaming.runner import Feed
from stallwise.streaming.scope import KeyScope, unhandled

_MIN_LONG_SQL = f"{-(1 << 63)}L"


class _RequestHandler(NamedTuple):
    """Handler for a group of request kinds whose requests affect each other only if they share the same ``key``.

    ``decide`` takes requests and ``apply`` takes the decisions; both also receive any superseded earlier decisions.
    """

    key: str
    kinds: tuple[str, ...]
    decide: Callable[[Store, DataFrame, DataFrame | None], DataFrame]
    apply: Callable[[Store, DataFrame, DataFrame | None], Applied]


def stream_into_store(
    spark: SparkSession, source: Source, target: str | None = None, feed: Feed = Feed()
) -> DataFrame:
    """Apply payment, shipment, price, stock and cart changes to the store at ``target`` as they arrive.

    ``target`` may be ``source``; if it holds no store yet, it is initialized from ``source``. Returns every status,
    price, stock level, cart size and log count that changed since the stream first started, for rows that existed then.
    """
    target = open_working_store(spark, source, target, "live_store").folder
    with sole_writer(spark, target) as store:
        baseline = get_or_create_snapshot(
            _snapshot_measures(store), f"{target}/_stream/opening"
        )
    kinds = [kind for handler in _REQUEST_HANDLERS for kind in handler.kinds]
    run_request_stream(
        partial(_apply_batch, spark, target), kinds, store, f"{target}/_stream", feed
    )
    return diff_snapshots(
        baseline, _snapshot_measures(Store.open(spark, target))
    ).dropna()


def _snapshot_measures(store: Store) -> DataFrame:
    def select_measures(table: str, *columns: str) -> DataFrame:
        return derive(
            as_measures(store[table].select(TABLES[table].key, *columns)),
            table_name=f"'{table}'",
        )

    def aggregate_child_rows(
        table: str, child_table: str, **aggregations: str
    ) -> DataFrame:
        key = TABLES[table].key
        totals = (
            store[table]
            .select(key)
            .join(summarize(store[child_table], key, **aggregations), key, "left")
            .fillna(0)
        )
        return derive(as_measures(totals), table_name=f"'{table}'")

    measures = [
        select_measures("shop_order", "order_status"),
        select_measures("payment", "payment_status"),
        select_measures("shipment", "shipment_status"),
        select_measures("product", "price", "stock_quantity"),
        aggregate_child_rows("product", "product_price_audit", audit_count="count(*)"),
        aggregate_child_rows("cart", "cart_item", total_units="sum(quantity)"),
        aggregate_child_rows(
            "shop_user", "notification", notification_count="count(*)"
        ),
    ]
    return union_all(measures).select("table_name", "row_id", "measure", "value")


def _apply_batch(spark: SparkSession, target: str, batch: DataFrame, _: int) -> None:
    """Apply one micro-batch. Ledgers are partitioned by the store's run number, so uncommitted batches are ignored."""
    with sole_writer(spark, target) as store:
        new_requests = materialize(unhandled(store, batch))
        batch_kinds = _get_distinct_kinds(new_requests)
        run_no = store.version + 1
        start_run_no = store.note.get("streaming_since", run_no)
        handlers = [
            handler
            for handler in _REQUEST_HANDLERS
            if set(handler.kinds) & set(batch_kinds)
        ]
        ledgers = {
            handler.key: ledger_table(spark, f"{target}/_stream/by_{handler.key}")
            for handler in handlers
        }

        def decide(handler: _RequestHandler) -> tuple[DataFrame, DataFrame | None]:
            matching = new_requests.filter(in_constants("kind", handler.kinds)).select(
                *get_request_columns(*handler.kinds)
            )
            requests, undone = prepare_reprocessing(
                ledgers[handler.key].read(run_no, start_run_no), matching, [handler.key]
            )
            undone = None if undone is None or undone.isEmpty() else undone
            return (
                materialize(
                    handler.decide(
                        KeyScope.of(store, requests).narrow(store), requests, undone
                    )
                ),
                undone,
            )

        results = run_concurrently(
            spark, (partial(decide, handler) for handler in handlers)
        )
        updated_store, ledger_writes = store, []
        for handler, (decisions, undone) in zip(handlers, results):
            updated_store, ledger_rows = handler.apply(updated_store, decisions, undone)
            if undone is not None:
                updated_store = updated_store.remove(
                    "request_outcome", undone, "seq"
                ).remove("rejected_request", undone, "seq")
            updated_store = updated_store.record(decisions)
            ledger_writes.append(
                partial(ledgers[handler.key].append, ledger_rows, run_no)
            )
        if handlers:
            run_concurrently(spark, ledger_writes)
            updated_store.save(target, streaming_since=start_run_no)


def _decide_statuses(
    store: Store, requests: DataFrame, undone: DataFrame | None
) -> DataFrame:
    def restore_columns(
        df: DataFrame, kinds: Sequence[str], *columns: str
    ) -> DataFrame:
        return _restore_prior_values(
            df,
            undone,
            ["order_id"],
            kinds,
            **{name: f"{name}_before" for name in columns},
        )

    enriched = statuses.with_progress(store, requests, _get_distinct_kinds(requests))
    enriched = restore_columns(enriched, statuses.STATUS_KINDS, "order_status")
    enriched = restore_columns(enriched, ["set_payment"], "payment_status")
    return statuses.decide_statuses(
        restore_columns(enriched, ["set_shipment"], "shipment_status", "delivery_date")
    )


def _apply_statuses(
    store: Store, decisions: DataFrame, undone: DataFrame | None
) -> Applied:
    """Apply status decisions. They overwrite whatever undone decisions set, so only notifications need rolling back."""
    updated_store = statuses.apply_statuses(
        store, decisions, _get_distinct_kinds(decisions)
    )
    return _reconcile_log(
        updated_store, "notification", _build_notifications, decisions, undone
    )


def _build_notifications(decisions: DataFrame) -> DataFrame:
    return statuses.status_notices(decisions).withColumnRenamed(
        "notified_at", "timestamp"
    )


def _decide_products(
    store: Store, requests: DataFrame, undone: DataFrame | None
) -> DataFrame:
    price_requests = prices.with_price(store, requests.filter("kind = 'set_price'"))
    price_requests = _restore_prior_values(
        price_requests, undone, ["product_id"], ["set_price"], price="old_price"
    )
    stock_requests = stock.with_stock(store, requests.filter("kind <> 'set_price'"))
    stock_requests = _restore_prior_values(
        stock_requests,
        undone,
        ["product_id"],
        ["set_stock", "stock_delta"],
        stock_quantity="stock_before",
    )
    tasks = partial(prices.decide_prices, price_requests), partial(
        stock.decide_stock, stock_requests
    )
    return union_all(run_concurrently(store.spark, tasks))


def _apply_products(
    store: Store, decisions: DataFrame, undone: DataFrame | None
) -> Applied:
    updated_store = prices.apply_prices_and_stock(store, decisions.filter(IS_SUCCESS))
    return _reconcile_log(
        updated_store, "product_price_audit", prices.price_changes, decisions, undone
    )


def _decide_carts(
    store: Store, requests: DataFrame, undone: DataFrame | None
) -> DataFrame:
    enriched = carts.with_cart_lines(store, requests)
    prior_columns = {"smallest": "level_before", "spread": "spread"}
    enriched = _restore_prior_values(
        enriched, undone, carts.LINE_KEY, carts.CART_KINDS, **prior_columns
    )
    return carts.decide_cart_changes(carts.reset_spreads(enriched))


def _apply_carts(
    store: Store, decisions: DataFrame, undone: DataFrame | None
) -> Applied:
    """Apply cart decisions. Additions are deltas, so one compensating change first reverses the undone ones' net effect."""
    applied = decisions.filter(IS_SUCCESS)
    if undone is None:
        return Applied(carts.apply_to_carts(store, applied).store, decisions)
    reversal = summarize(
        undone.filter(IS_SUCCESS),
        *carts.LINE_KEY,
        kind="IF(min_by(level_before, seq) = 0, 'cart_remove', 'cart_add')",
        closing="max_by(level_after, seq)",
        opening="min_by(level_before, seq)",
    )
    changes = union_all(
        [
            derive(
                reversal,
                seq=_MIN_LONG_SQL,
                level_before="closing",
                level_after="opening",
            ),
            applied,
        ]
    )
    affected_keys = (
        applied.join(undone, "seq", "left_anti").select(*carts.LINE_KEY).distinct()
    )
    updated_store = carts.apply_to_carts(
        store, lookup_join(changes, affected_keys, carts.LINE_KEY, "left_semi")
    ).store
    return Applied(carts.update_cart_timestamps(updated_store, applied), decisions)


_REQUEST_HANDLERS = (
    _RequestHandler(
        "order_id", statuses.STATUS_KINDS, _decide_statuses, _apply_statuses
    ),
    _RequestHandler(
        "product_id",
        ("set_price", "set_stock", "stock_delta"),
        _decide_products,
        _apply_products,
    ),
    _RequestHandler("user_id", carts.CART_KINDS, _decide_carts, _apply_carts),
)


def _get_distinct_kinds(requests: DataFrame) -> tuple[str, ...]:
    return tuple(row.kind for row in requests.select("kind").distinct().collect())


def _restore_prior_values(
    enriched: DataFrame,
    undone: DataFrame | None,
    keys: Sequence[str],
    kinds: Sequence[str],
    **columns: str,
) -> DataFrame:
    """Replace stored values with those from before each key's earliest undone decision of the given kinds."""
    if undone is None:
        return enriched
    struct_fields = ", ".join(f"{before} AS {name}" for name, before in columns.items())
    prior_values = summarize(
        undone.filter(in_constants("kind", kinds)),
        *keys,
        _opening=f"min_by(struct({struct_fields}), seq)",
    )
    restore_exprs = {
        name: f"nvl2(_opening, _opening.{name}, {name})" for name in columns
    }
    return derive(lookup_join(enriched, prior_values, keys), **restore_exprs).select(
        *enriched.columns
    )


def _reconcile_log(
    store: Store,
    table: str,
    build_entries: Callable[[DataFrame], DataFrame],
    decisions: DataFrame,
    undone: DataFrame | None,
) -> Applied:
    """Sync a log table with the decisions' entries. Entries from undone decisions are retained if still correct.

    The result's details are the decisions, each with the id of its log entry, if any.
    """
    key = TABLES[table].key
    entries = build_entries(decisions)
    retained = []
    if undone is not None:
        previous_entries = build_entries(undone).join(undone.select("seq", key), "seq")
        retained = [previous_entries.join(entries, entries.columns, "left_semi")]
        stale_entries = materialize(
            previous_entries.join(entries, entries.columns, "left_anti")
        )
        store = (
            store
            if stale_entries.isEmpty()
            else store.remove(table, stale_entries, key)
        )
        entries = entries.join(previous_entries, entries.columns, "left_anti")
    new_entries = materialize(store.with_new_ids(table, entries))
    entry_ids = union_all([new_entries, *retained]).select("seq", key)
    return Applied(
        store if new_entries.isEmpty() else store.append(table, new_entries),
        decisions.join(entry_ids, "seq", "left"),
    )
