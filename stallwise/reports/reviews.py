"""Product review and rating reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stallwise.functions.money import percent_of_total
from stallwise.operators.frames import derive, lookup_join, filter_by_values, summarize
from stallwise.reports.measures import product_review_stats
from stallwise.sources.store import Source, Store


def product_ratings(spark: SparkSession, source: Source) -> DataFrame:
    """Return the review count and average rating of each reviewed product, highest rated first."""
    return _get_rated_products(Store.open(spark, source)).orderBy(
        ["average_rating", "product_id"], ascending=[False, True]
    )


def product_review_summary(
    spark: SparkSession, source: Source, product_id: int | None = None
) -> DataFrame:
    """Return the average rating and review count of each product. Both are 0 for products without reviews."""
    store = Store.open(spark, source)
    return (
        filter_by_values(store["product"], product_id=product_id)
        .join(product_review_stats(store), "product_id", "left")
        .selectExpr(
            "product_id",
            "product_name",
            "coalesce(average_rating, 0.00) AS product_avg_rating",
            "coalesce(review_count, 0) AS review_count",
        )
    )


def rating_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count and percentage of reviews for each rating present in the data, highest rating first."""
    rating_counts_df = summarize(
        Store.open(spark, source)["review"], "rating", review_count="count(*)"
    )
    return derive(
        rating_counts_df, percentage=percent_of_total("review_count")
    ).orderBy("rating", ascending=False)


def user_reviews(
    spark: SparkSession, source: Source, user_id: int | None = None
) -> DataFrame:
    """Return each customer's reviews with the product's average rating across all customers."""
    store = Store.open(spark, source)
    return (
        lookup_join(
            filter_by_values(store["review"], user_id=user_id),
            _get_rated_products(store),
            "product_id",
            "inner",
        )
        .selectExpr(
            "user_id",
            "review_id",
            "product_name",
            "rating",
            "comment",
            "average_rating AS current_product_avg_rating",
        )
        .orderBy("user_id", "review_id")
    )


def _get_rated_products(store: Store) -> DataFrame:
    return (
        store["product"]
        .select("product_id", "product_name")
        .join(product_review_stats(store), "product_id")
    )
