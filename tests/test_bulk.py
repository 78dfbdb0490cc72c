"""Tests that bulk inserts, updates and deletes enforce constraints and trigger business rules."""

from __future__ import annotations

import json
import os
from decimal import Decimal

import pytest

from stallwise import Store
from stallwise.functions.times import DEFAULT_RUN_TIME
from stallwise.plans.bulk import (
    RuleViolation,
    bulk_delete,
    bulk_insert,
    bulk_update,
    insert_rows,
)
from stallwise.schema import TABLES
from tests import shops
from tests.helpers import read_saved_rows, values


def saved(spark, store_dir, table, *columns):
    return sorted(
        tuple(row[name] for name in columns)
        for row in read_saved_rows(Store.open(spark, str(store_dir)), table)
    )


def test_csv_insert_casts_types_fills_defaults_and_generates_ids(
    spark, corner_shop, tmp_path
):
    (tmp_path / "new.csv").write_text(
        "seller_id,category_id,product_name,price\n1,2,Kite,12.345\n4,3,Yarn,3\n"
    )
    bulk_insert(
        spark, corner_shop, "product", str(tmp_path / "new.csv"), str(tmp_path), "csv"
    )
    assert saved(
        spark,
        tmp_path,
        "product",
        "product_id",
        "price",
        "stock_quantity",
        "created_at",
    )[-2:] == [
        (10, Decimal("12.35"), 0, DEFAULT_RUN_TIME),
        (11, 3, 0, DEFAULT_RUN_TIME),
    ]


@pytest.mark.parametrize("line", ["1,2,Kite,cheap", "999,2,Kite,3"])
def test_invalid_row_aborts_strict_load(spark, corner_shop, tmp_path, line):
    (tmp_path / "new.csv").write_text(
        f"seller_id,category_id,product_name,price\n4,3,Yarn,3\n{line}\n"
    )
    with pytest.raises(RuleViolation, match="Kite"):
        bulk_insert(
            spark,
            corner_shop,
            "product",
            str(tmp_path / "new.csv"),
            str(tmp_path / "store"),
            "csv",
        )
    assert not (tmp_path / "store").exists()


def load(spark, corner_shop, tmp_path, path, file_format):
    """Load products into a store shared across calls. Return (product name or corrupt record, outcome) pairs."""
    store_dir = tmp_path / "shop"
    source = str(store_dir) if store_dir.exists() else corner_shop
    result_df = bulk_insert(
        spark, source, "product", str(path), str(store_dir), file_format, strict=False
    )
    assert result_df.columns == [
        *TABLES["product"].columns,
        "outcome",
        "reason",
        "file_path",
        "corrupt_record",
    ]
    return sorted(
        values(
            result_df.selectExpr(
                "coalesce(corrupt_record, product_name) AS shown", "outcome"
            )
        )
    )


def test_malformed_json_lines_are_quarantined_and_loaded_after_fix(
    spark, corner_shop, tmp_path
):
    # Synthetic input; three of the lines are intentionally malformed.
    kite, yarn, wool = (
        f'{{"seller_id": 1, "category_id": 2, "product_name": "{n}", "price": 12.345}}'
        for n in "KYW"
    )
    yarn = yarn.replace("}", ', "stock_quantity": 4}')
    malformed = [wool[:30], "[1]", '{"colour": "red"}']
    path = tmp_path / "new.json"
    path.write_text("\n".join([kite, malformed[0], "", yarn, *malformed[1:]]))
    with pytest.raises(RuleViolation, match="cannot be parsed"):
        bulk_insert(spark, corner_shop, "product", str(path), file_format="json")

    outcomes = [
        ("K", "inserted"),
        ("Y", "inserted"),
        *((line, "rejected") for line in malformed),
    ]
    assert load(spark, corner_shop, tmp_path, path, "json") == sorted(outcomes)
    quarantined = saved(spark, tmp_path / "shop", "rejected_row", "reason", "content")
    assert sorted(
        (reason, json.loads(content)["corrupt_record"])
        for reason, content in quarantined
    ) == sorted(("cannot be parsed", line) for line in malformed)

    path.write_text("\n".join([kite, wool, yarn]))
    assert load(spark, corner_shop, tmp_path, path, "json") == [("W", "inserted")]
    assert saved(
        spark,
        tmp_path / "shop",
        "product",
        "product_id",
        "product_name",
        "price",
        "stock_quantity",
    )[-3:] == [
        (product_id, name, Decimal("12.35"), stock)
        for product_id, name, stock in ((10, "K", 0), (11, "Y", 4), (12, "W", 0))
    ]


def test_incremental_load_ingests_new_data_exactly_once(spark, corner_shop, tmp_path):
    input_dir = tmp_path / "in box"
    input_dir.mkdir()

    def write_and_load(filename, *lines):
        (input_dir / filename).write_text(
            "\n".join(["seller_id,category_id,product_name,price", *lines])
        )
        return load(spark, corner_shop, tmp_path, input_dir, "csv")

    assert write_and_load("a[1].csv", "1,2,Kite,3", "1,2") == [
        ("1,2", "rejected"),
        ("Kite", "inserted"),
    ]
    assert load(spark, corner_shop, tmp_path, input_dir, "csv") == []
    os.utime(input_dir / "a[1].csv", (1, 1))
    assert load(spark, corner_shop, tmp_path, input_dir, "csv") == [("1,2", "rejected")]
    assert write_and_load("b.csv", "1,2,Kite,3", "1,2,Yarn,3") == [
        ("Kite", "inserted"),
        ("Yarn", "inserted"),
    ]
    assert write_and_load("b.csv", "1,2,Kite,3", "1,2,Yarn,3", "1,2,Kite,3") == [
        ("Kite", "inserted")
    ]
    assert write_and_load("b.csv", "1,2,Kite,3", "1,2,Wool,3") == [
        ("Kite", "inserted"),
        ("Wool", "inserted"),
    ]
    assert len(saved(spark, tmp_path / "shop", "product", "product_id")) == 9 + 6


def test_parquet_insert_preserves_explicit_ids(spark, corner_shop, tmp_path):
    path = tmp_path / "new.parquet"
    product = shops.corner_shop()["product"][0]
    shops.write_table(
        "product",
        [
            product | {"product_id": key, "product_name": f"No. {key}"}
            for key in (9, 20)
        ],
        path,
    )
    assert load(spark, corner_shop, tmp_path, path, "parquet") == [
        ("No. 20", "inserted"),
        ("No. 9", "rejected"),
    ]


def test_order_update_sets_updated_at_and_rerun_returns_same_schema(
    spark, corner_shop, tmp_path
):
    first_df, rerun_df = (
        bulk_update(
            spark,
            source,
            "shop_order",
            "order_id = 5",
            ["order_status = 'cancelled'"],
            str(tmp_path),
        )
        for source in (corner_shop, str(tmp_path))
    )
    assert first_df.dtypes == rerun_df.dtypes and rerun_df.isEmpty()
    assert saved(spark, tmp_path, "shop_order", "order_id", "updated_at")[4:] == [
        (5, DEFAULT_RUN_TIME),
        (6, None),
    ]


def insert(spark, source, target, table, schema, *rows):
    input_df = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)], f"line int, {schema}"
    )
    updated_store, details_df = insert_rows(
        Store.open(spark, source), table, input_df, "line"
    )
    updated_store.save(str(target))
    return details_df.orderBy("line")


def test_rejected_order_consumes_id_and_inserted_order_creates_notification(
    spark, corner_shop, tmp_path
):
    input_rows = [(9, 5), (6, 5), (6, -5)]
    orders_df = insert(
        spark,
        corner_shop,
        tmp_path,
        "shop_order",
        "user_id int, total_amount int",
        *input_rows,
    )
    assert values(orders_df, "order_id", "outcome") == [
        (7, "rejected"),
        (8, "inserted"),
        (9, "rejected"),
    ]
    assert saved(
        spark, tmp_path, "notification", "user_id", "message", "timestamp", "is_read"
    ) == [(6, "Your order #8 has been placed successfully.", DEFAULT_RUN_TIME, False)]
    assert saved(spark, tmp_path, "rejected_row", "reason", "content") == [
        ("total_amount is missing or not allowed", '{"user_id":6,"total_amount":-5}'),
        ("user_id is unknown", '{"user_id":9,"total_amount":5}'),
    ]


def test_cart_item_insert_merges_duplicates_and_sets_cart_updated_at(
    spark, corner_shop, tmp_path
):
    input_rows = [
        (1, 1, 4),
        (1, 4, 0),
        (1, 4, 2),
        (1, 4, 5),
        (2, 5, 2**31 - 4),
        (None, 1, 1),
    ]
    items_df = insert(
        spark,
        corner_shop,
        tmp_path,
        "cart_item",
        "cart_id int, product_id int, quantity int",
        *input_rows,
    )
    assert values(items_df, "outcome") == [
        "merged",
        "rejected",
        "inserted",
        "merged",
        "rejected",
        "rejected",
    ]
    quantities = dict(saved(spark, tmp_path, "cart_item", "cart_item_id", "quantity"))
    assert quantities == {1: 7, 2: 2, 3: 4, 4: 1, 5: 5, 6: 3, 9: 7}
    assert saved(spark, tmp_path, "cart", "cart_id", "updated_at") == [
        (1, DEFAULT_RUN_TIME),
        (2, None),
        (3, None),
    ]


def test_unique_constraint_keeps_first_valid_row(spark, corner_shop, tmp_path):
    input_rows = [
        (1, "N", "a"),
        (7, "N", "buyer1@shop.test"),
        (7, None, "a"),
        (7, "N", "a"),
        (8, "N", "a"),
        (8, "N", "b"),
    ]
    users_df = insert(
        spark,
        corner_shop,
        tmp_path,
        "shop_user",
        "user_id int, name string, email string",
        *input_rows,
    )
    assert values(users_df.filter("outcome = 'inserted'"), "line") == [3, 5]


def test_rerun_with_same_run_time_is_idempotent(spark, corner_shop, tmp_path):
    (tmp_path / "new.csv").write_text("cart_id,product_id,quantity\n1,1,10\n")
    for source in (corner_shop, str(tmp_path)):
        bulk_insert(
            spark, source, "cart_item", str(tmp_path / "new.csv"), str(tmp_path), "csv"
        )
        bulk_update(
            spark,
            str(tmp_path),
            "cart_item",
            "true",
            ["quantity = quantity * 2"],
            str(tmp_path),
        )
    assert saved(spark, tmp_path, "cart_item", "cart_item_id", "quantity")[0] == (1, 26)


def test_rejected_update_reports_violations_and_rolls_back(
    spark, corner_shop, tmp_path
):
    assignments = ["stock_quantity = (stock_quantity - 10L) * 30000000"]
    result_df = bulk_update(
        spark,
        corner_shop,
        "product",
        "product_id <= 3",
        assignments,
        str(tmp_path),
        strict=False,
    )
    assert sorted(values(result_df, "product_id", "outcome")) == [
        (1, "undone"),
        (2, "violation"),
        (3, "violation"),
    ]
    assert saved(spark, tmp_path, "product", "product_id", "stock_quantity")[:3] == [
        (1, 44),
        (2, 9),
        (3, 120),
    ]
    assert saved(spark, tmp_path, "rejected_row", "row_id", "reason") == [
        (2, "stock_quantity is missing or not allowed"),
        (3, "stock_quantity does not fit its type"),
    ]


def test_delete_reports_restricted_or_deleted_rows(spark, corner_shop, tmp_path):
    restricted_df = bulk_delete(
        spark, corner_shop, "shop_user", "user_id >= 5", str(tmp_path), strict=False
    )
    assert values(restricted_df) == [
        ("shop_user", 5, "restricted", "needed by a shop_order")
    ]
    assert len(saved(spark, tmp_path, "shop_user", "user_id")) == 6
    insert(spark, str(tmp_path), tmp_path, "cart", "user_id int", (6,))
    deleted_df = bulk_delete(
        spark, str(tmp_path), "shop_user", "user_id >= 5", without=["shop_order"]
    )
    assert values(deleted_df.drop("reason")) == [
        ("shop_user", 6, "deleted"),
        ("cart", 4, "cascaded"),
    ]


def test_product_update_sets_updated_at_and_audits_only_changed_prices(
    spark, corner_shop, tmp_path
):
    assignments = ["price = least(price, 1000)"]
    updated_df = bulk_update(
        spark,
        corner_shop,
        "product",
        "seller_id = 1",
        assignments,
        str(tmp_path),
        actor="sale",
    )
    assert sorted(values(updated_df, "price", "updated_at")) == [
        (price, DEFAULT_RUN_TIME) for price in (12, 60, 1000)
    ]
    audit_rows = saved(
        spark,
        tmp_path,
        "product_price_audit",
        "product_id",
        "old_price",
        "changed_by",
        "changed_at",
    )
    assert audit_rows == [(2, 2100, "sale", DEFAULT_RUN_TIME)]


def test_completing_payments_confirms_their_orders(spark, corner_shop, tmp_path):
    bulk_update(
        spark,
        corner_shop,
        "payment",
        "order_id IN (4, 5)",
        ["payment_status = 'completed'"],
        str(tmp_path),
    )
    assert saved(spark, tmp_path, "payment", "order_id", "payment_status")[4:] == [
        (5, "completed"),
        (6, "pending"),
    ]
    assert saved(spark, tmp_path, "shop_order", "order_id", "order_status")[4:] == [
        (5, "confirmed"),
        (6, "pending"),
    ]
    assert saved(spark, tmp_path, "notification", "message") == [
        ("Payment received for order #5",)
    ]


@pytest.mark.parametrize(
    ("table", "assignment"),
    [
        ("product", "stock_quantity = stock_quantity - 25"),
        ("shop_order", "total_amount = 530"),
        ("cart", "user_id = 6"),
    ],
)
def test_invalid_update_raises_rule_violation(spark, corner_shop, table, assignment):
    with pytest.raises(RuleViolation):
        bulk_update(spark, corner_shop, table, "true", [assignment])


def test_delete_cascades_sets_cart_updated_at_and_enforces_restrict(
    spark, corner_shop, tmp_path
):
    with pytest.raises(RuleViolation, match="needed by a product"):
        bulk_delete(spark, corner_shop, "seller", "seller_id = 1")
    bulk_delete(spark, corner_shop, "cart", "user_id > 1", str(tmp_path))
    bulk_delete(
        spark,
        str(tmp_path),
        "cart_item",
        "quantity = 3 OR added_at > now()",
        str(tmp_path),
    )
    assert saved(spark, tmp_path, "cart_item", "cart_item_id") == [(2,)]
    assert saved(spark, tmp_path, "cart", "cart_id", "updated_at") == [
        (1, DEFAULT_RUN_TIME)
    ]
