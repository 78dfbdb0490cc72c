"""Sketch-based approximations of reports that need a large shuffle or a full sort to compute exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stallwise.functions.money import cast_amount
from stallwise.functions.times import month_label, utc_month
from stallwise.models.delivery import get_shipment_durations
from stallwise.operators.frames import derive, summarize
from stallwise.reports.measures import customer_spend, non_cancelled_orders
from stallwise.session import materialize
from stallwise.sources.store import Source, Store

# 2^16 HyperLogLog registers give a standard error of 0.4%; quantile rank error is at most 1/10,000 of the rows.
HLL_REGISTER_BITS = 16
QUANTILE_ACCURACY = 10_000


def approx_monthly_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct buyers per UTC month and cumulatively. Only one small sketch per month is shuffled."""
    monthly_df = summarize(
        derive(
            non_cancelled_orders(Store.open(spark, source)),
            first_day=utc_month("order_date"),
        ),
        "first_day",
        total_orders="count(*)",
        buyers=f"hll_sketch_agg(user_id, {HLL_REGISTER_BITS})",
    )
    return monthly_df.selectExpr(
        f"{month_label('first_day')} AS month",
        "total_orders",
        "hll_sketch_estimate(buyers) AS unique_customers",
        "hll_sketch_estimate(hll_union_agg(buyers) OVER (ORDER BY first_day)) AS customers_to_date",
    )


def approx_customer_quartiles(spark: SparkSession, source: Source) -> DataFrame:
    """Assign buyers to spend quartiles (1 is highest) using approximate cut points. Ties get the same quartile."""
    spend_df = materialize(
        customer_spend(Store.open(spark, source)).select("user_id", "lifetime_value")
    )
    cut_points_df = spend_df.selectExpr(
        f"approx_percentile(double(lifetime_value), array(0.25, 0.5, 0.75), {QUANTILE_ACCURACY})"
    )
    num_cuts_above_expr = " + ".join(
        f"int(cuts[{index}] > double(lifetime_value))" for index in range(3)
    )
    return spend_df.withColumn("cuts", cut_points_df.scalar()).selectExpr(
        "user_id",
        f"{cast_amount('lifetime_value')} AS lifetime_value",
        f"1 + {num_cuts_above_expr} AS customer_quartile",
    )


def approx_delivery_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of delivery days per courier."""
    courier_stats_df = summarize(
        get_shipment_durations(Store.open(spark, source)).filter(
            "shipment_status = 'delivered' AND delivery_date IS NOT NULL"
        ),
        "courier_name",
        delivered_count="count(*)",
        days=f"approx_percentile(actual_days, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})",
    )
    return courier_stats_df.selectExpr(
        "courier_name",
        "delivered_count",
        "days[0] AS p50_days",
        "days[1] AS p90_days",
        "days[2] AS p99_days",
    )
