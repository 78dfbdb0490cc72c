"""Customer segmentation by order count and spend."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from stallwise.functions.money import cast_amount
from stallwise.operators.frames import derive, summarize
from stallwise.reports.measures import all_customer_spend
from stallwise.session import materialize, run_concurrently
from stallwise.sources.store import Source, Store

_FEATURES = {"frequency": "log1p(total_orders)", "spend": "log1p(lifetime_value)"}

# K-means stops when no centroid moves further than this many standard deviations.
CONVERGENCE_TOLERANCE = 0.01

# A single run can place a centroid on an outlier or leave a cluster empty, so keep the best of several.
NUM_RESTARTS = 4


def cluster_customers(
    spark: SparkSession, source: Source, num_segments: int = 4
) -> DataFrame:
    """Assign each customer to one of ``num_segments`` k-means segments, numbered by descending mean spend.

    Both features are log-transformed and standardised. K-means is fitted on the distinct points, weighted by
    customer count, and each customer is then assigned to the nearest centroid.
    """
    customers_df = _standardise_features(
        materialize(derive(all_customer_spend(Store.open(spark, source)), **_FEATURES))
    )
    distances_sql = ", ".join(
        f"struct(hypot(frequency - {frequency!r}D, spend - {spend!r}D) AS distance, {index} AS cluster)"
        for index, (frequency, spend) in enumerate(
            _fit_centroids(customers_df, num_segments)
        )
    )
    assigned_df = derive(
        customers_df, cluster=f"array_min(array({distances_sql})).cluster"
    )
    cluster_means = summarize(
        assigned_df, "cluster", mean_value="avg(lifetime_value)"
    ).collect()
    ranking_sql = ", ".join(
        str(row.cluster)
        for row in sorted(cluster_means, key=lambda row: (-row.mean_value, row.cluster))
    )
    return assigned_df.selectExpr(
        "user_id",
        "total_orders",
        f"{cast_amount('lifetime_value')} AS lifetime_value",
        f"int(array_position(array({ranking_sql or 0}), cluster)) AS segment",
    )


def _standardise_features(customers_df: DataFrame) -> DataFrame:
    stats = customers_df.selectExpr(
        *(
            f"struct(avg({feature}), stddev_pop({feature}), min({feature}) < max({feature}))"
            for feature in _FEATURES
        )
    ).first()
    scaled_exprs = {
        feature: f"({feature} - {mean!r}D) / {stddev!r}D" if has_variance else "0D"
        for feature, (mean, stddev, has_variance) in zip(_FEATURES, stats)
    }
    return derive(customers_df, **scaled_exprs)


def _fit_centroids(customers_df: DataFrame, k: int) -> list[tuple[float, float]]:
    """Fit k-means several times and return the centroids of the best run.

    Using one initialisation step per centroid finds ``k`` distinct initial centroids even when points nearly coincide.
    """
    # Sort so that seeded initialisation is deterministic.
    points_df = materialize(
        summarize(customers_df, *_FEATURES, weight="count(*)").orderBy(*_FEATURES)
    )
    k = min(k, points_df.count())
    if k < 2:
        return [(0.0, 0.0)]
    features_df = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(points_df)
    estimators = (
        KMeans(
            k=k, weightCol="weight", initSteps=k, tol=CONVERGENCE_TOLERANCE, seed=seed
        )
        for seed in range(NUM_RESTARTS)
    )
    models = run_concurrently(
        customers_df.sparkSession,
        (partial(estimator.fit, features_df) for estimator in estimators),
    )
    best_model = min(
        models,
        key=lambda model: (
            -sum(map(bool, model.summary.clusterSizes)),
            model.summary.trainingCost,
        ),
    )
    return sorted(
        (float(frequency), float(spend))
        for frequency, spend in best_model.clusterCenters()
    )
