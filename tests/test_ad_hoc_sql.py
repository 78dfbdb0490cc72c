"""Test that ad hoc SQL queries against an attached store return the same results as DuckDB."""

from __future__ import annotations

import pytest

from stallwise.sources.install import attach, run_sql
from tests.helpers import assert_returns, run_in_duckdb, values

AD_HOC_QUERIES = {
    "names_by_pattern": """
        SELECT product_id, product_name LIKE 'J%' AS is_jug, price >= 10 AS is_dear FROM product
        WHERE product_name LIKE '%' || 'ug' OR (stock_quantity IN (0, 3) AND updated_at IS NOT NULL)
    """,
    "customers_without_a_cart": "SELECT user_id FROM shop_user WHERE user_id NOT IN (SELECT user_id FROM cart)",
    "orders_without_lines": """
        SELECT order_id FROM shop_order o WHERE NOT EXISTS (SELECT * FROM order_item l WHERE l.order_id = o.order_id)
    """,
    "failed_payments_beside_all_orders": """
        SELECT o.order_id, coalesce(payment_method, 'none') AS method
        FROM shop_order o LEFT JOIN payment p ON p.order_id = o.order_id AND payment_status = 'failed'
    """,
    "reviews_by_buyers": """
        SELECT DISTINCT review_id
        FROM order_item JOIN shop_order USING (order_id) JOIN review USING (product_id, user_id)
    """,
    "distance_from_the_dearest_line": """
        SELECT product_id, abs(price - (SELECT max(price_at_purchase) FROM order_item)) AS gap, floor(price) AS whole,
               round(price * 1.5, 1) AS marked_up, lpad(greatest(stock_quantity, 20)::STRING, 4, '0') AS shelf
        FROM product
    """,
    "most_urgent_orders": """
        SELECT order_id FROM shop_order
        ORDER BY CASE order_status WHEN 'pending' THEN 1 WHEN 'confirmed' THEN 2 END NULLS LAST, order_id LIMIT 12
    """,
    "products_by_mentions": """
        WITH mentions AS (SELECT product_id FROM cart_item UNION ALL SELECT product_id FROM review)
        SELECT product_id, rank() OVER (ORDER BY count(*) DESC) AS place,
               percent_rank() OVER (ORDER BY count(*)) AS share, ntile(4) OVER (ORDER BY product_id) AS quarter
        FROM mentions GROUP BY product_id HAVING count(*) > 1
    """,
}


@pytest.fixture(scope="module")
def attached(spark, crowded_shop):
    attach(spark, crowded_shop)
    return spark


@pytest.mark.parametrize("question", AD_HOC_QUERIES)
def test_query_matches_duckdb(attached, crowded_shop, question):
    expected = run_in_duckdb(AD_HOC_QUERIES[question], crowded_shop).to_pylist()
    assert expected
    assert_returns(attached.sql(AD_HOC_QUERIES[question]), expected)


def test_run_sql_attaches_store_and_executes_query(spark, crowded_shop):
    assert values(
        run_sql(spark, crowded_shop, "SELECT count(*) AS listed FROM product_catalog")
    ) == [(16,)]
