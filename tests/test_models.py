"""Tests that approximations stay within their error bounds and models beat a constant baseline on held-out data."""

from __future__ import annotations

import math
from statistics import fmean, median

import numpy as np
import pytest

from stallwise.models import delivery, ratings
from stallwise.models.estimates import (
    approx_customer_quartiles,
    approx_delivery_percentiles,
    approx_monthly_customers,
)
from stallwise.models.segments import cluster_customers
from tests import shops
from tests.expectations import group_rows
from tests.helpers import records, values


def read_non_cancelled_orders(store_dir):
    return [
        order
        for order in shops.read(store_dir)["shop_order"]
        if order["order_status"] != "cancelled"
    ]


def read_deliveries(store_dir):
    tables = shops.read(store_dir)
    order_dates = {
        order["order_id"]: order["order_date"] for order in tables["shop_order"]
    }
    return [
        row
        | {
            "order_date": order_dates[row["order_id"]],
            "days": (
                row["delivery_date"] - order_dates[row["order_id"]]
            ).total_seconds()
            / 86400,
        }
        for row in tables["shipment"]
        if row["shipment_status"] == "delivered" and row["delivery_date"]
    ]


def test_monthly_customers_are_within_five_percent(spark, sample):
    orders_by_month = group_rows(
        (
            order | {"month": f"{order['order_date']:%Y-%m}"}
            for order in read_non_cancelled_orders(sample)
        ),
        "month",
    )
    estimates = sorted(values(approx_monthly_customers(spark, sample)))
    seen_customers = set()
    assert [row[:2] for row in estimates] == sorted(
        (month, len(orders)) for month, orders in orders_by_month.items()
    )
    for month, _, monthly_count, cumulative_count in estimates:
        customers = {order["user_id"] for order in orders_by_month[month]}
        seen_customers |= customers
        assert (monthly_count, cumulative_count) == pytest.approx(
            (len(customers), len(seen_customers)), rel=0.05, abs=2
        )


@pytest.mark.parametrize("shop", ["sample", "crowded_shop"])
def test_quartiles_are_within_one_percent_rank_error(spark, request, shop):
    store_dir = request.getfixturevalue(shop)
    spend_by_user = {
        user_id: sum(order["total_amount"] for order in orders)
        for user_id, orders in group_rows(
            read_non_cancelled_orders(store_dir), "user_id"
        ).items()
    }
    sorted_spend = sorted(spend_by_user.values(), reverse=True)
    tolerance = 0.01 * len(spend_by_user) + 2
    rows = values(approx_customer_quartiles(spark, store_dir))

    assert {user_id: spend for user_id, spend, _ in rows} == spend_by_user
    assert len({(spend, quartile) for _, spend, quartile in rows}) == len(
        set(sorted_spend)
    )
    for _, spend, quartile in rows:
        min_rank = (quartile - 1) * len(sorted_spend) / 4 - tolerance
        max_rank = quartile * len(sorted_spend) / 4 + tolerance
        assert (
            spend
            in sorted_spend[max(math.ceil(min_rank) - 1, 0) : math.floor(max_rank)]
        )


def test_delivery_percentiles_are_within_one_percent_rank_error(spark, sample):
    by_courier = group_rows(read_deliveries(sample), "courier_name")
    rows = values(approx_delivery_percentiles(spark, sample))
    assert {row[:2] for row in rows} == {
        (courier, len(group)) for courier, group in by_courier.items()
    }
    for courier, count, *estimates in rows:
        days = sorted(row["days"] for row in by_courier[courier])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.01) * count), 1)
            max_rank = min(math.ceil((quantile + 0.01) * count) + 1, count)
            assert days[min_rank - 1] - 1e-4 <= estimate <= days[max_rank - 1] + 1e-4


def test_predicted_ratings_beat_mean_baseline_without_label_leakage(
    spark, sample, tmp_path
):
    reviews = shops.read(sample)["review"]
    baseline = fmean(
        review["rating"]
        for review in reviews
        if review["review_date"] < ratings.DEFAULT_CUTOFF
    )
    rows = sorted(
        values(
            ratings.predict_review_ratings(spark, sample),
            "review_id",
            "rating",
            "predicted_rating",
        )
    )
    _, actual, predicted = np.array(rows).T
    assert len(rows) >= 250 and 1 <= predicted.min() and predicted.max() <= 5
    assert np.linalg.norm(actual - predicted) <= 0.95 * np.linalg.norm(
        actual - baseline
    )

    masked_reviews = [
        (
            review
            if review["review_date"] < ratings.DEFAULT_CUTOFF
            else review | {"rating": 1}
        )
        for review in reviews
    ]
    rerun_df = ratings.predict_review_ratings(
        spark, shops.write({"review": masked_reviews}, tmp_path)
    )
    assert values(rerun_df.orderBy("review_id"), "predicted_rating") == pytest.approx(
        predicted
    )


def test_predicted_delivery_days_beat_median_baseline(spark, sample):
    baseline = median(
        row["days"]
        for row in read_deliveries(sample)
        if row["order_date"] < delivery.DEFAULT_CUTOFF
    )
    rows = values(
        delivery.predict_delivery_days(spark, sample), "actual_days", "predicted_days"
    )
    actual, predicted = np.array([row for row in rows if row[0] is not None]).T
    assert len(actual) >= 250 and all(0 <= days < math.inf for _, days in rows)
    assert np.abs(actual - predicted).mean() <= 0.75 * np.abs(actual - baseline).mean()


def test_models_predict_defaults_without_training_data(spark, corner_shop):
    assert (
        values(ratings.predict_review_ratings(spark, corner_shop), "predicted_rating")
        == [3] * 5
    )
    assert (
        values(delivery.predict_delivery_days(spark, corner_shop), "predicted_days")
        == [0] * 6
    )


def test_segments_have_low_within_cluster_variance_and_are_ordered_by_spend(
    spark, sample
):
    rows = records(cluster_customers(spark, sample))
    raw_features = np.array(
        [(row["total_orders"], float(row["lifetime_value"])) for row in rows]
    )
    features, segments = np.log1p(raw_features), np.array(
        [row["segment"] for row in rows]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segment_masks = [segments == segment for segment in (1, 2, 3, 4)]

    assert len(rows) == len(shops.read(sample)["shop_user"]) and set(segments) == {
        1,
        2,
        3,
        4,
    }
    assert np.all(np.diff([raw_features[mask, 1].mean() for mask in segment_masks]) < 0)
    assert (
        sum(
            ((features[mask] - features[mask].mean(axis=0)) ** 2).sum()
            for mask in segment_masks
        )
        <= 0.1 * (features**2).sum()
    )


@pytest.mark.parametrize(
    ("totals", "expected"),
    [
        ([], [1] * 6),
        ([7, 7], [1, 1, 2, 2, 2, 2]),
        ([9002, 9001, 9000], [1, 2, 3, 4, 4, 4]),
    ],
)
def test_small_input_gets_one_segment_per_distinct_feature_vector(
    spark, tmp_path, totals, expected
):
    tables = shops.corner_shop()
    tables["shop_order"] = [
        order | {"total_amount": total, "order_status": "pending"}
        for order, total in zip(tables["shop_order"], totals)
    ]
    assert (
        values(
            cluster_customers(spark, shops.write(tables, tmp_path)).orderBy("user_id"),
            "segment",
        )
        == expected
    )
