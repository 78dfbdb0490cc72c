"""Resolve which customers, sellers, categories and products exist at each point in the log.

An id can be deleted and reused, so a row version is identified by its id and ``born``: the seq that inserted
it, or ``STORED``. *Deletions* are rows with ``kind``, ``target_id``, ``born`` and ``seq`` columns.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame

from stallwise.functions.conditions import IS_SUCCESS, first_match
from stallwise.operators.frames import (
    derive,
    diff_rows,
    lookup_join,
    flag_existing_keys,
    summarize,
    union_all,
)
from stallwise.operators.timeline import (
    RunningAggregate,
    as_of_join,
    last_non_null,
    total,
)
from stallwise.schema import (
    DELETE_TABLE_BY_KIND,
    INSERT_TABLE_BY_KIND,
    PAYLOAD_FIELDS,
    TABLES,
)
from stallwise.session import materialize, run_concurrently
from stallwise.sources.store import Store

USER_KEY = ("user_id", "user_born")
PRODUCT_KEY = ("product_id", "product_born")

DELETE_KIND_BY_TABLE = {table: kind for kind, table in DELETE_TABLE_BY_KIND.items()}

# Columns of each table that other requests depend on.
_TRACKED_COLUMNS = {
    "shop_user": ("email", "has_cart"),
    "seller": ("contact_email",),
    "category": (),
    "product": ("price", "stock_quantity"),
}


def version_column(table_name: str) -> str:
    """Return the name of the column that identifies a resolved id's row version, such as ``user_born``."""
    return TABLES[table_name].key.replace("_id", "_born")


def _as_of_join_by_column(
    requests_df: DataFrame,
    events_df: DataFrame,
    join_key: str,
    order_by: str,
    max_rows_per_key: int | None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Run ``as_of_join`` on a single key. Requests with a null key match nothing and are salted to avoid skew."""
    salted_requests_df = derive(requests_df, _apart=f"nvl2({join_key}, 0L, seq)")
    events_df = derive(events_df.filter(f"{join_key} IS NOT NULL"), _apart="0L")
    return as_of_join(
        salted_requests_df,
        events_df,
        [join_key, "_apart"],
        order_by,
        max_rows_per_key,
        **aggregates,
    ).drop("_apart")
