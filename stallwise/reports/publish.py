"""The standard pack of reports, written out together."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stallwise.reports import (
    carts,
    customers,
    orders,
    products,
    reviews,
    sales,
    sellers,
)
from stallwise.reports.overview import get_dataframe_shapes
from stallwise.session import run_concurrently, new_work_dir
from stallwise.sources.store import Source, steady

PUBLISHED_REPORTS = (
    products.product_listing,
    orders.user_order_history,
    orders.order_lines,
    sales.sales_by_category,
    reviews.product_ratings,
    sellers.seller_performance,
    customers.users_without_orders,
    products.low_stock,
    customers.above_average_customers,
    sales.best_sellers,
    sales.category_sales_rank,
    sales.daily_sales,
    customers.customer_lifetime_value,
    sellers.seller_orders,
    products.products_never_ordered,
    sales.monthly_sales,
    orders.order_status_mix,
    orders.payment_method_mix,
    orders.courier_performance,
    reviews.rating_distribution,
    carts.cart_abandonment,
    products.product_profitability,
    customers.customer_segments,
)


def publish_reports(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write every report of the pack to ``target/<name>`` and return their sizes as read back.

    All reports see one state of the store. A rerun replaces the folders.
    """
    target = target or new_work_dir(spark, "reports")

    def publish(
        report: Callable[[SparkSession, Source], DataFrame],
    ) -> tuple[str, DataFrame]:
        rows = report(spark, store)
        folder = f"{target}/{report.__name__}"
        rows.write.parquet(folder, mode="overwrite")
        return report.__name__, spark.read.schema(rows.schema).parquet(folder)

    with steady(spark, source) as store:
        written = run_concurrently(
            spark, (partial(publish, report) for report in PUBLISHED_REPORTS)
        )
    return get_dataframe_shapes(dict(written), "report_name")
