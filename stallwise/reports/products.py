"""Product catalogue and inventory reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_last

from stallwise.functions.conditions import IS_ACTIVE_ORDER
from stallwise.functions.money import LINE_TOTAL, rounded_ratio, cast_amount
from stallwise.functions.times import DEFAULT_AS_OF, days_before
from stallwise.operators.frames import filter_by_values, summarize
from stallwise.reports.measures import LOW_STOCK_THRESHOLD, filter_order_lines
from stallwise.reports.views import PRODUCT_CATALOG
from stallwise.sources.store import Source, Store


def product_listing(spark: SparkSession, source: Source) -> DataFrame:
    """Return each product with its seller and category names."""
    return (
        PRODUCT_CATALOG.rows(Store.open(spark, source))
        .selectExpr(
            "product_id",
            "product_name",
            "description",
            "price",
            "stock_quantity",
            "seller_name",
            "category_name",
            "image_url",
        )
        .orderBy("product_id")
    )


def low_stock(
    spark: SparkSession, source: Source, threshold: int = LOW_STOCK_THRESHOLD
) -> DataFrame:
    """Return products with stock below ``threshold`` and their seller's contact details, lowest stock first."""
    store = Store.open(spark, source)
    return (
        store["product"]
        .filter(f"stock_quantity < {threshold:d}")
        .join(store["seller"], "seller_id")
        .select(
            "product_id",
            "product_name",
            "stock_quantity",
            "seller_name",
            "contact_email",
        )
        .orderBy("stock_quantity", "product_id")
    )


def stock_cover(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF, days: int = 30
) -> DataFrame:
    """Return days of stock cover per product at the sales rate of the ``days`` before ``as_of``, lowest first.

    A fixed low-stock threshold flags slow-moving products and misses fast-moving ones. Products with no sales
    in the period are excluded.
    """
    store = Store.open(spark, source)
    recent_orders_df = store.orders_between(days_before(as_of, days), as_of).filter(
        IS_ACTIVE_ORDER
    )
    order_lines_df = store["order_item"].join(recent_orders_df, "order_id", "left_semi")
    units_sold_df = summarize(order_lines_df, "product_id", units_sold="sum(quantity)")
    days_of_cover_expr = rounded_ratio(
        f"{days:d}L * stock_quantity", "units_sold", precision=20, places=1
    )
    return (
        units_sold_df.join(store["product"], "product_id")
        .selectExpr(
            "product_id",
            "product_name",
            "stock_quantity",
            "units_sold",
            f"{days_of_cover_expr} AS days_of_cover",
        )
        .orderBy("days_of_cover", "product_id")
    )


def products_never_ordered(spark: SparkSession, source: Source) -> DataFrame:
    """Return products that do not appear in any order, including cancelled orders."""
    store = Store.open(spark, source)
    return (
        store["product"]
        .join(
            store["order_item"].select("product_id").distinct(),
            "product_id",
            "left_anti",
        )
        .join(store["seller"], "seller_id")
        .select("product_id", "product_name", "price", "stock_quantity", "seller_name")
        .orderBy("product_id")
    )


def product_profitability(
    spark: SparkSession, source: Source, exclude_cancelled: bool = False
) -> DataFrame:
    """Return gross sales, average line price and current price per product. Unsold products sort last.

    Lines from cancelled orders are included unless ``exclude_cancelled`` is set.
    """
    store = Store.open(spark, source)
    product_sales_df = summarize(
        filter_order_lines(store, IS_ACTIVE_ORDER if exclude_cancelled else None),
        "product_id",
        orders="count(DISTINCT order_id)",
        total_units_sold="sum(quantity)",
        total_revenue=cast_amount(f"sum({LINE_TOTAL})"),
        avg_selling_price=rounded_ratio(
            "sum(price_at_purchase)", "count(*)", precision=10
        ),
    )
    return (
        store["product"]
        .join(product_sales_df, "product_id", "left")
        .join(store["category"], "category_id")
        .selectExpr(
            "product_id",
            "product_name",
            "category_name",
            "coalesce(orders, 0) AS times_ordered",
            "total_units_sold",
            "total_revenue",
            "avg_selling_price",
            "price AS current_price",
        )
        .orderBy(desc_nulls_last("total_revenue"), "product_id")
    )


def find_product_by_name(
    spark: SparkSession, source: Source, product_name: str | None = None
) -> DataFrame:
    """Return the match count and lowest product id for each exact product name."""
    products_df = filter_by_values(
        Store.open(spark, source)["product"], product_name=product_name
    )
    return summarize(
        products_df,
        "product_name",
        match_count="count(*)",
        product_id="min(product_id)",
    )
