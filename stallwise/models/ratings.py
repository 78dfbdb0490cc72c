"""Product rating prediction from customer and product biases."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from stallwise.functions.times import timestamp_literal
from stallwise.operators.frames import summarize
from stallwise.session import materialize
from stallwise.sources.store import Source, Store

DEFAULT_CUTOFF = datetime(2024, 5, 1, tzinfo=timezone.utc)
NEUTRAL_RATING = 3.0

# Shrinkage strength: the bias of a product or customer with this many reviews is halved.
PRIOR_REVIEWS = 2


def predict_review_ratings(
    spark: SparkSession,
    source: Source,
    cutoff: datetime = DEFAULT_CUTOFF,
    num_iterations: int = 2,
) -> DataFrame:
    """Train on reviews written before ``cutoff`` and predict the ratings of all later reviews.

    A rating is modelled as the global mean plus a product bias and a customer bias, fitted by alternating
    ridge regression. Most customers write too few reviews for latent factors to help. Unseen products and
    customers have zero bias.
    """
    reviews_df = Store.open(spark, source)["review"]
    before_cutoff = f"review_date < {timestamp_literal(cutoff)}"
    train_df = reviews_df.filter(before_cutoff)
    global_mean = train_df.selectExpr(
        f"coalesce(avg(rating), {NEUTRAL_RATING}D)"
    ).first()[0]

    def fit_bias(
        df: DataFrame, key: str, output_col: str, other_bias: str
    ) -> DataFrame:
        bias_expr = f"sum(rating - {global_mean!r}D - {other_bias}) / (count(*) + {PRIOR_REVIEWS})"
        return materialize(summarize(df, key, **{output_col: bias_expr}))

    product_bias_df = fit_bias(train_df, "product_id", "quality", other_bias="0")
    user_bias_df = fit_bias(
        train_df.join(product_bias_df, "product_id"),
        "user_id",
        "generosity",
        other_bias="quality",
    )
    for _ in range(num_iterations - 1):
        product_bias_df = fit_bias(
            train_df.join(user_bias_df, "user_id"),
            "product_id",
            "quality",
            other_bias="generosity",
        )
        user_bias_df = fit_bias(
            train_df.join(product_bias_df, "product_id"),
            "user_id",
            "generosity",
            other_bias="quality",
        )

    prediction_expr = (
        f"{global_mean!r}D + coalesce(quality, 0) + coalesce(generosity, 0)"
    )
    scoring_df = (
        reviews_df.filter(f"NOT {before_cutoff}")
        .join(product_bias_df, "product_id", "left")
        .join(user_bias_df, "user_id", "left")
    )
    return scoring_df.selectExpr(
        "review_id",
        "product_id",
        "user_id",
        "rating",
        f"least(greatest({prediction_expr}, 1), 5) AS predicted_rating",
    )
