"""Prune the stored tables to the rows that one micro-batch can affect.

A rule joins its requests to entire tables, which would shuffle the whole store for every small batch. Instead,
the batch's ids are broadcast and the tables are filtered at the scan, skipping row groups that contain none of them.
Id sets that are too large to broadcast are not used for pruning, which leaves the filtering to the rule's own joins.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from stallwise.operators.skipping import IdSpans
from stallwise.session import materialize
from stallwise.sources.store import Store

MAX_BROADCAST_IDS = 500_000

_SCOPED_TABLES = ("product", "cart", "cart_item", "shop_order", "payment", "shipment")


@dataclass(frozen=True)
class KeyScope:
    """For each id column, the relevant values (verified small enough to broadcast) and the ranges that cover them."""

    ids: Mapping[str, tuple[DataFrame, IdSpans]]

    @classmethod
    def of(cls, store: Store, requests: DataFrame) -> KeyScope:
        """Build a scope from the requests' ids, their customers' carts and, for checkouts, the products in those carts."""
        scope = cls({})
        for column in ("order_id", "product_id", "user_id"):
            if column in requests.columns:
                scope = scope._with(requests, column)
        if "user_id" in scope.ids:
            scope = scope._with(scope.filter(store["cart"]), "cart_id")
            if "product_id" not in requests.columns:
                scope = scope._with(scope.filter(store["cart_item"]), "product_id")
        return scope

    def filter(self, df: DataFrame) -> DataFrame:
        for column, (distinct_ids, id_ranges) in self.ids.items():
            if column in df.columns:
                df = id_ranges.filter(df).join(
                    broadcast(distinct_ids), column, "left_semi"
                )
        return df

    def narrow(self, store: Store) -> Store:
        for table in _SCOPED_TABLES:
            store = store.replace(table, self.filter(store[table]))
        return store

    def _with(self, df: DataFrame, column: str) -> KeyScope:
        distinct_ids = materialize(df.select(column).distinct())
        id_ranges = IdSpans.of(distinct_ids, column)
        return (
            KeyScope({**self.ids, column: (distinct_ids, id_ranges)})
            if id_ranges.count <= MAX_BROADCAST_IDS
            else self
        )


def unhandled(store: Store, batch: DataFrame) -> DataFrame:
    """Return the batch's deduplicated requests that have no outcome yet. Only outcomes in its ``seq`` ranges are read."""
    if store.has("request_outcome"):
        store = store.replace(
            "request_outcome", IdSpans.of(batch, "seq").filter(store["request_outcome"])
        )
    return store.unhandled(batch)
