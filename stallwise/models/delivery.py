"""Order delivery time prediction."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from stallwise.functions.times import days_between, timestamp_literal, utc_date
from stallwise.operators.frames import derive, summarize
from stallwise.session import materialize
from stallwise.sources.store import Source, Store

DEFAULT_CUTOFF = datetime(2024, 4, 1, tzinfo=timezone.utc)

# Features available at order time. Courier names are normalised to merge case and whitespace variants.
FEATURES = {
    "courier": "lower(trim(courier_name))",
    "weekday": f"weekday({utc_date('order_date')})",
}

# Shrinkage strength: the effect of a group with this many deliveries is halved.
PRIOR_DELIVERIES = 2


def predict_delivery_days(
    spark: SparkSession, source: Source, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Train on deliveries ordered before ``cutoff`` and predict delivery days for all later shipments.

    The prediction is the global median plus one effect per feature, each fitted as the median residual after
    the preceding features. Medians minimise absolute error and are robust to mistyped dates. The courier
    effect is zero for unseen couriers.
    """
    shipments_df = derive(get_shipment_durations(Store.open(spark, source)), **FEATURES)
    before_cutoff = f"order_date < {timestamp_literal(cutoff)}"
    train_df = materialize(
        shipments_df.filter(f"{before_cutoff} AND actual_days IS NOT NULL").select(
            "actual_days", *FEATURES
        )
    )
    median_days = train_df.selectExpr(
        "coalesce(approx_percentile(actual_days, 0.5), 0)"
    ).first()[0]

    train_df, scoring_df = (
        derive(df, estimate=f"{median_days!r}D")
        for df in (train_df, shipments_df.filter(f"NOT {before_cutoff}"))
    )
    for feature in FEATURES:
        effect_expr = f"approx_percentile(actual_days - estimate, 0.5) * count(*) / (count(*) + {PRIOR_DELIVERIES})"
        effects_df = materialize(summarize(train_df, feature, effect=effect_expr))
        train_df, scoring_df = (
            derive(
                df.join(effects_df, feature, "left"),
                estimate="estimate + coalesce(effect, 0)",
            ).drop("effect")
            for df in (train_df, scoring_df)
        )
    return scoring_df.selectExpr(
        "shipment_id",
        "courier_name",
        "actual_days",
        "greatest(estimate, 0) AS predicted_days",
    )


def get_shipment_durations(store: Store) -> DataFrame:
    """Return shipments with ``order_date`` and ``actual_days``, which is null if undelivered or missing a date."""
    shipments_df = store["shipment"].join(
        store["shop_order"].select("order_id", "order_date"), "order_id"
    )
    return derive(
        shipments_df,
        actual_days=f"IF(shipment_status = 'delivered', {days_between('order_date', 'delivery_date')}, NULL)",
    )
