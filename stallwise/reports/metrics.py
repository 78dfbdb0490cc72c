"""Five per-key metrics, available as DataFrames covering all keys and as SQL UDFs.

Calling a metric also registers the SQL UDF of the same name. The UDFs reference tables by name, so they reflect
later changes, and Spark plans ``SELECT get_seller_revenue(seller_id) FROM seller`` as one aggregate and a join instead
of a query per row.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from stallwise.functions.conditions import IS_REVENUE_ORDER
from stallwise.functions.money import LINE_TOTAL, mean_rating, cast_amount_or_zero
from stallwise.reports.measures import (
    order_totals,
    product_review_stats,
    seller_earnings,
    stock_levels,
    user_order_stats,
)
from stallwise.schema import TABLES
from stallwise.sources.catalog import register_session_tables
from stallwise.sources.store import Source, Store


class SqlFunction(NamedTuple):
    """Definition of a SQL UDF that looks up a metric by key.

    ``per_key`` is a query template returning (id, value) rows, with ``{table}`` placeholders for table names.
    ``body`` is the return expression, where ``{found}`` is the value for the requested id.
    """

    name: str
    returns: str
    per_key: str
    parameters: str = "wanted_id BIGINT"
    body: str = "coalesce({found}, 0)"

    def define(
        self,
        spark: SparkSession,
        table_names: Mapping[str, str],
        database: str | None = None,
    ) -> None:
        """Create or replace the UDF over ``table_names``, in ``database`` if given or else as a temporary function."""
        function_clause = (
            f"FUNCTION `{database}`.{self.name}"
            if database
            else f"TEMPORARY FUNCTION {self.name}"
        )
        lookup_subquery = f"(SELECT max(value) FROM ({self.per_key.format(**table_names)}) AS per_key(id, value) WHERE id = wanted_id)"
        spark.sql(f"""
            CREATE OR REPLACE {function_clause}({self.parameters}) RETURNS {self.returns}
            RETURN {self.body.format(found=lookup_subquery)}
        """)


_FUNCTIONS = (
    SqlFunction(
        "calculate_order_total",
        "DECIMAL(38,2)",
        f"SELECT order_id, sum({LINE_TOTAL}) FROM {{order_item}} GROUP BY order_id",
    ),
    SqlFunction(
        "get_product_avg_rating",
        "DECIMAL(3,2)",
        f"SELECT product_id, {mean_rating('sum(rating)', 'count(*)')} FROM {{review}} GROUP BY product_id",
    ),
    SqlFunction(
        "get_seller_revenue",
        "DECIMAL(38,2)",
        f"""SELECT seller_id, sum(revenue) FROM {{product}} JOIN (
                SELECT product_id, sum({LINE_TOTAL}) AS revenue
                FROM {{order_item}} LEFT SEMI JOIN (SELECT * FROM {{shop_order}} WHERE {IS_REVENUE_ORDER}) USING (order_id)
                GROUP BY product_id
            ) USING (product_id) GROUP BY seller_id""",
    ),
    SqlFunction(
        "get_user_order_count",
        "BIGINT",
        "SELECT user_id, count(*) FROM {shop_order} GROUP BY user_id",
    ),
    SqlFunction(
        "check_product_availability",
        "BOOLEAN",
        "SELECT product_id, stock_quantity FROM {product}",
        parameters="wanted_id BIGINT, wanted_quantity BIGINT",
        body="{found} IS NOT NULL AND {found} >= wanted_quantity",
    ),
)
SQL_FUNCTIONS = {function.name: function for function in _FUNCTIONS}


def calculate_order_total(spark: SparkSession, source: Source) -> DataFrame:
    """Return the sum of line totals for each stored or requested order, or 0 if it has no lines."""
    store = _open_store_with_function(spark, source, "calculate_order_total")
    totals_df = order_totals(store)
    return (
        _get_stored_and_requested_ids(store, "shop_order")
        .join(totals_df, "order_id", "left")
        .selectExpr("order_id", f"{cast_amount_or_zero('order_total')} AS order_total")
    )


def get_product_avg_rating(spark: SparkSession, source: Source) -> DataFrame:
    """Return the average rating of each stored or requested product, or 0 if it has no reviews."""
    store = _open_store_with_function(spark, source, "get_product_avg_rating")
    review_stats_df = product_review_stats(store)
    return (
        _get_stored_and_requested_ids(store, "product")
        .join(review_stats_df, "product_id", "left")
        .selectExpr("product_id", "coalesce(average_rating, 0.00) AS avg_rating")
    )


def get_seller_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue per seller in descending order, excluding cancelled and pending orders."""
    store = _open_store_with_function(spark, source, "get_seller_revenue")
    earnings_df = seller_earnings(store)
    return (
        _get_stored_and_requested_ids(store, "seller")
        .join(store["seller"], "seller_id", "left")
        .join(earnings_df, "seller_id", "left")
        .selectExpr(
            "seller_id", "seller_name", f"{cast_amount_or_zero('revenue')} AS revenue"
        )
        .orderBy(["revenue", "seller_id"], ascending=[False, True])
    )


def get_user_order_count(spark: SparkSession, source: Source) -> DataFrame:
    """Return the order count for each stored or requested customer, across all order statuses."""
    store = _open_store_with_function(spark, source, "get_user_order_count")
    order_stats_df = user_order_stats(store)
    return (
        _get_stored_and_requested_ids(store, "shop_user")
        .join(order_stats_df, "user_id", "left")
        .selectExpr("user_id", "coalesce(order_count, 0) AS order_count")
    )


def check_product_availability(spark: SparkSession, source: Source) -> DataFrame:
    """Return availability per ``check_stock`` request: false for an unknown product, else null if quantity is null."""
    store = _open_store_with_function(spark, source, "check_product_availability")
    stock_df = stock_levels(store)
    return (
        store.requests("check_stock")
        .join(stock_df, "product_id", "left")
        .selectExpr(
            "seq",
            "product_id",
            "quantity",
            "nvl2(stock_quantity, stock_quantity >= quantity, false) AS available",
        )
    )


def _get_stored_and_requested_ids(store: Store, table: str) -> DataFrame:
    key = TABLES[table].key
    return (
        store[table]
        .select(key)
        .union(store["request_log"].select(key).filter(f"{key} IS NOT NULL"))
        .distinct()
    )


def _open_store_with_function(
    spark: SparkSession, source: Source, function_name: str
) -> Store:
    """Open the store and register the named SQL UDF over its tables."""
    store = Store.open(spark, source)
    function = SQL_FUNCTIONS[function_name]
    function.define(
        store.spark,
        register_session_tables(store, re.findall(r"{(\w+)}", function.per_key)),
    )
    return store
