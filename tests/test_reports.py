"""Tests for reports and their options, using a small dataset with hand-computed results."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

import pytest

from stallwise.plain_sql import load_statements
from stallwise.reports import (
    carts,
    customers,
    orders,
    overview,
    products,
    reviews,
    sales,
    sellers,
)
from stallwise.reports.publish import PUBLISHED_REPORTS, publish_reports
from tests import shops
from tests.helpers import assert_matches_sql, values

EXPECTED_REPORT_RESULTS = [
    (
        sales.sales_by_category,
        ("total_orders", "total_revenue"),
        [(3, 2810), (2, 448), (4, 370)],
    ),
    (sales.best_sellers, ("product_id",), [1, 7, 8, 6, 3]),
    (sales.category_sales_rank, ("percentile_rank",), [0, 0.5, 1, 0, 0.5, 0.5, 0, 1]),
    (sales.daily_sales, ("cumulative_revenue",), [2160, 2520, 3088, 3618]),
    (sales.daily_sales, ("moving_avg_7day",), [2160, 1260, Decimal("1029.33"), 904.5]),
    (
        sales.monthly_sales,
        (),
        [("2024-06", 3, 1098, 366, 3), ("2024-05", 2, 2520, 1260, 2)],
    ),
    (
        reviews.product_ratings,
        ("product_id", "average_rating"),
        [(2, 4), (3, 4), (1, 3.5), (5, 3)],
    ),
    (
        reviews.rating_distribution,
        ("rating", "percentage"),
        [(5, 20), (4, 40), (3, 20), (2, 20)],
    ),
    (
        sellers.seller_performance,
        ("seller_id", "total_products"),
        [(1, 3), (4, 2), (3, 2), (2, 2)],
    ),
    (products.low_stock, ("product_id",), [9, 2, 6]),
    (products.products_never_ordered, ("product_id",), [4]),
    (products.product_profitability, ("product_id",), [2, 7, 9, 5, 1, 8, 3, 6, 4]),
    (
        products.stock_cover,
        ("product_id", "units_sold"),
        [(9, 1), (1, 10), (6, 4), (7, 7), (8, 6)],
    ),
    (products.stock_cover, ("days_of_cover",), [60, 132, 135, Decimal("235.7"), 450]),
    (
        customers.above_average_customers,
        ("user_id", "avg_order_value", "overall_avg"),
        [(1, 1154, Decimal("723.6"))],
    ),
    (
        customers.customer_lifetime_value,
        ("user_id", "lifetime_value"),
        [(1, 2308), (5, 530), (4, 420), (2, 360)],
    ),
    (customers.customer_lifetime_value, ("customer_quartile",), [1, 2, 3, 4]),
    (
        customers.customer_segments,
        ("customer_count", "avg_lifetime_value"),
        [(4, 904.5), (2, 0)],
    ),
    (
        customers.customer_retention,
        (),
        [("2024-05", 0, 2, 100), ("2024-05", 1, 1, 50), ("2024-06", 0, 2, 100)],
    ),
    (customers.users_without_orders, ("user_id",), [6]),
    (
        orders.order_status_mix,
        ("percentage",),
        [Decimal("33.33"), *[Decimal("16.67")] * 4],
    ),
    (orders.courier_performance, (), [("Van", 1, 1, 100, 4)]),
    (
        carts.cart_abandonment,
        ("user_id", "cart_value"),
        [(5, 1330), (2, 660), (1, 212)],
    ),
    (carts.cart_shortfalls, (), [(5, 3, 9, "Ware 9", 3, 2)]),
]


@pytest.mark.parametrize(
    ("report", "columns", "expected"),
    EXPECTED_REPORT_RESULTS,
    ids=[case[0].__name__ for case in EXPECTED_REPORT_RESULTS],
)
def test_report_matches_expected_result(spark, corner_shop, report, columns, expected):
    assert values(report(spark, corner_shop), *columns) == expected


def test_reports_filter_by_key(spark, corner_shop):
    assert values(
        orders.user_order_history(spark, corner_shop, user_id=1), "order_id"
    ) == [4, 1]
    assert sorted(
        values(orders.order_lines(spark, corner_shop, order_id=1), "line_total")
    ) == [70, 2100]
    assert values(
        sellers.seller_orders(spark, corner_shop, seller_id=3),
        "order_id",
        "seller_revenue",
    ) == [(4, 28), (2, 300)]
    assert values(
        products.find_product_by_name(spark, corner_shop, product_name="Ware 7")
    ) == [("Ware 7", 1, 7)]


def test_user_reviews_include_average_rating_across_all_users(spark, corner_shop):
    reviews_df = reviews.user_reviews(spark, corner_shop, user_id=2)
    assert sorted(values(reviews_df, "rating", "current_product_avg_rating")) == [
        (3, 3),
        (5, 3.5),
    ]


def test_gross_revenue_reports_optionally_exclude_cancelled_orders(spark, corner_shop):
    for exclude_cancelled, seller_revenue, product_revenue in (
        (False, 2880, 600),
        (True, 2700, 420),
    ):
        assert (
            dict(
                values(
                    sellers.seller_performance(spark, corner_shop, exclude_cancelled),
                    "seller_id",
                    "total_revenue",
                )
            )[1]
            == seller_revenue
        )
        assert (
            dict(
                values(
                    products.product_profitability(
                        spark, corner_shop, exclude_cancelled
                    ),
                    "product_id",
                    "total_revenue",
                )
            )[7]
            == product_revenue
        )


def test_cart_abandonment_optionally_counts_items_once_per_order(spark, corner_shop):
    for once_per_order, expected in ((True, (4, 212)), (False, (2, 106))):
        result_df = carts.cart_abandonment(spark, corner_shop, once_per_order).filter(
            "user_id = 1"
        )
        assert values(result_df, "items_in_cart", "cart_value") == [expected]


def test_recent_orders_window_includes_start_and_excludes_end(spark, corner_shop):
    result_df = sales.recent_orders(
        spark, corner_shop, as_of=shops.NOON, days_back=[3, 20]
    )
    assert values(result_df) == [
        (3, shops.NOON - timedelta(days=3), 2, 568),
        (20, shops.NOON - timedelta(days=20), 3, 928),
    ]


def test_negative_delivery_times_round_away_from_zero(spark, tmp_path):
    tables = shops.corner_shop()
    tables["shipment"][0]["delivery_date"] = tables["shop_order"][0][
        "order_date"
    ] - timedelta(hours=6)
    assert values(
        orders.courier_performance(spark, shops.write(tables, tmp_path)),
        "avg_delivery_days",
    ) == [Decimal("-0.3")]


def test_table_row_counts_include_expected_counts(spark, corner_shop):
    rows = values(
        overview.table_row_counts(spark, corner_shop, expected_from=corner_shop)
    )
    assert ("product", 9, 9) in rows


def test_republishing_overwrites_existing_reports(
    spark, crowded_shop, corner_shop, tmp_path
):
    publish_reports(spark, corner_shop, str(tmp_path))
    shapes = {
        name: shape
        for name, *shape in values(publish_reports(spark, crowded_shop, str(tmp_path)))
    }

    assert len(shapes) == len(PUBLISHED_REPORTS) == 23
    for name, shape in shapes.items():
        report_df = spark.read.parquet(str(tmp_path / name))
        assert shape == [report_df.count(), len(report_df.columns)]
        assert_matches_sql(
            report_df, load_statements()[name], crowded_shop, ordered=False
        )
