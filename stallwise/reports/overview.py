"""Shop-wide KPIs and table row counts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from stallwise.functions.conditions import IS_ACTIVE_ORDER
from stallwise.operators.frames import union_all
from stallwise.schema import STORED_TABLES
from stallwise.sources.store import Source, Store

CURRENCY_SIGN = "₹"


def table_row_counts(
    spark: SparkSession, source: Source, expected_from: str | None = None
) -> DataFrame:
    """Return the row count of each stored table, for validating a load.

    If ``expected_from`` is given, add the row counts from that directory as an ``expected`` column.
    """
    store = Store.open(spark, source)
    counts_df = get_dataframe_shapes(
        {name: store[name] for name in STORED_TABLES}, "table_name"
    ).drop("column_count")
    if expected_from is None:
        return counts_df
    return counts_df.join(
        table_row_counts(spark, expected_from).withColumnRenamed(
            "row_count", "expected"
        ),
        "table_name",
    )


def kpi_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return product, order and customer counts and non-cancelled order revenue as (metric, value) strings."""
    store = Store.open(spark, source)
    revenue_expr = (
        f"concat('{CURRENCY_SIGN}', sum(total_amount) FILTER (WHERE {IS_ACTIVE_ORDER}))"
    )
    kpis_df = union_all(
        [
            store["product"].selectExpr(
                "map('Total Products', string(count(*))) AS figures"
            ),
            store["shop_order"].selectExpr(
                f"map('Total Orders', string(count(*)), 'Total Revenue', {revenue_expr}) AS figures"
            ),
            store["shop_user"].selectExpr(
                "map('Total Customers', string(count(*))) AS figures"
            ),
        ]
    )
    return kpis_df.selectExpr("explode(figures) AS (metric, value)")


def get_dataframe_shapes(
    dataframes: Mapping[str, DataFrame], name_column: str
) -> DataFrame:
    """Return the ``row_count`` and ``column_count`` of each named DataFrame in a single query plan."""
    return union_all(
        df.selectExpr(
            f"'{name}' AS {name_column}",
            "count(*) AS row_count",
            f"{len(df.columns)} AS column_count",
        )
        for name, df in dataframes.items()
    )
