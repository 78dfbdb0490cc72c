"""Compare each batch job's report, outcomes and output tables with the serial reference implementation."""

from __future__ import annotations

import shutil

import pytest

from stallwise import Store
from tests.helpers import values


def test_scoped_update_applies_to_stored_and_appended_rows_matching_predicate(
    spark, corner_shop
):
    store = Store.open(spark, corner_shop).append(
        "payment", spark.sql("SELECT 7L AS payment_id, 7L AS order_id")
    )
    updates_df = spark.range(1, 8).selectExpr("id AS seq", "id AS order_id")
    updated_store = store.confined(
        ["payment"],
        "order_id >= 6",
        lambda subset: subset.update(
            "payment", updates_df, "order_id", payment_status="'failed'"
        ),
    )
    actual = values(
        updated_store["payment"].selectExpr("order_id", "payment_status = 'failed'")
    )
    assert sorted(actual) == [(order_id, order_id >= 6) for order_id in range(1, 8)]
