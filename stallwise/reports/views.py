"""The two denormalized reporting views. Each view function also registers a SQL view of the same name that stays up to date."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stallwise.operators.salting import heavy_hitters, salted_join
from stallwise.schema import TABLES
from stallwise.sources.catalog import register_session_tables
from stallwise.sources.store import Source, Store


@dataclass(frozen=True)
class View:
    """An inner join of ``table`` with each table in ``joined``, which maps table names to join keys."""

    name: str
    comment: str
    table: str
    joined: Mapping[str, str]
    columns: tuple[str, ...]

    def rows(
        self, tables: Store | Mapping[str, DataFrame], salted: bool = False
    ) -> DataFrame:
        """Build the view as a DataFrame. Use ``salted`` for counts, whose joins carry only keys that may be skewed."""
        table_def = TABLES[self.table]
        df = tables[self.table].alias(self.table)
        for table_name, join_key in self.joined.items():
            hot_keys = (
                heavy_hitters(tables[self.table], join_key)
                if salted and join_key != table_def.key
                else {}
            )
            df = salted_join(
                df, tables[table_name], join_key, "inner", table_def.key, hot_keys
            )
        return df.selectExpr(*self.columns)

    def define(
        self,
        spark: SparkSession,
        sql_names: Mapping[str, str],
        database: str | None = None,
    ) -> None:
        """Create the SQL view over the tables in ``sql_names``, in ``database`` if given or else as a temporary view."""
        view_clause = (
            f"VIEW `{database}`.{self.name}"
            if database
            else f"TEMPORARY VIEW {self.name}"
        )
        join_clauses = " ".join(
            f"JOIN {sql_names[table_name]} USING ({join_key})"
            for table_name, join_key in self.joined.items()
        )
        spark.sql(f"""
            CREATE OR REPLACE {view_clause} COMMENT '{self.comment}' AS
            SELECT {", ".join(self.columns)} FROM {sql_names[self.table]} AS {self.table} {join_clauses}
        """)


ORDER_SUMMARY = View(
    "order_summary",
    "Orders beside their customer, payment and shipment",
    "shop_order",
    {"payment": "order_id", "shipment": "order_id", "shop_user": "user_id"},
    (
        "order_id",
        "user_id",
        "name AS customer_name",
        "email AS customer_email",
        "order_date",
        "total_amount",
        "order_status",
        "payment_method",
        "payment_status",
        "courier_name",
        "tracking_number",
        "shipment_status",
        "delivery_date",
    ),
)

PRODUCT_CATALOG = View(
    "product_catalog",
    "Products beside their seller and category",
    "product",
    {"seller": "seller_id", "category": "category_id"},
    (
        "product_id",
        "product_name",
        "product.description",
        "price",
        "stock_quantity",
        "image_url",
        "seller_id",
        "seller_name",
        "rating AS seller_rating",
        "category_id",
        "category_name",
    ),
)

VIEWS = (ORDER_SUMMARY, PRODUCT_CATALOG)


def order_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders inner-joined with their payment, shipment and customer."""
    return _query_view(ORDER_SUMMARY, Store.open(spark, source))


def product_catalog(spark: SparkSession, source: Source) -> DataFrame:
    """Return products inner-joined with their seller and category."""
    return _query_view(PRODUCT_CATALOG, Store.open(spark, source))


def _query_view(view: View, store: Store) -> DataFrame:
    view.define(store.spark, register_session_tables(store, (view.table, *view.joined)))
    return view.rows(store)
