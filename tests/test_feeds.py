"""Tests for keyed update feeds and CSV/JSON parsing. All feeds are synthetic; some are intentionally malformed."""

from __future__ import annotations

from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stallwise import Store
from stallwise.functions.times import DEFAULT_RUN_TIME
from stallwise.plans.bulk import bulk_correct, bulk_insert, update_from_rows
from stallwise.sources.deliveries import CORRUPT_RECORD_COLUMN, read_new_files
from tests import shops
from tests.helpers import records, read_saved_rows, values


def feed(*columns: str, rows: list[tuple]) -> pa.Table:
    return pa.table(list(map(pa.array, zip(*rows))), list(columns))


def test_feed_applies_latest_non_null_value_per_column_and_is_idempotent(
    spark, corner_shop, tmp_path
):
    rows = [
        (3, 1, "7.50", None),
        (1, 1, "cheap", 3),
        (4, 2, None, 5),
        (4, 2, None, 6),
        (4, 2, None, 6),
    ]
    rows += [(5, 999, "1", None), (6, None, "1", None)]
    feed_path = str(tmp_path / "feed.parquet")
    store_dir = str(tmp_path / "shop")
    pq.write_table(
        feed("seq", "product_id", "price", "stock_quantity", rows=rows), feed_path
    )
    initial_tables = shops.read(corner_shop)
    expected = {row["product_id"]: row for row in initial_tables["product"]}
    expected[1] = expected[1] | {
        "price": Decimal("7.50"),
        "stock_quantity": 3,
        "updated_at": DEFAULT_RUN_TIME,
    }
    expected[2] = expected[2] | {"stock_quantity": 6, "updated_at": DEFAULT_RUN_TIME}

    for source in (corner_shop, store_dir):
        outcomes = values(
            bulk_correct(spark, source, "product", feed_path, store_dir),
            "product_id",
            "outcome",
        )
        assert len(outcomes) == 4
        assert dict(outcomes) == {
            1: "applied",
            2: "applied",
            999: "not_found",
            None: "not_found",
        }
        store = Store.open(spark, store_dir)
        assert {row["product_id"]: row for row in records(store["product"])} == expected
        assert (
            len(read_saved_rows(store, "product_price_audit"))
            == len(initial_tables["product_price_audit"]) + 1
        )


def test_feed_allows_swapping_unique_values_but_rolls_back_on_conflict(
    spark, corner_shop
):
    store = Store.open(spark, corner_shop)
    emails = {
        row["user_id"]: row["email"] for row in shops.read(corner_shop)["shop_user"]
    }

    def apply_updates(*rows):
        updates_df = spark.createDataFrame(feed("seq", "user_id", "email", rows=rows))
        details_df = update_from_rows(store, "shop_user", updates_df, "seq").details
        return sorted(values(details_df, "user_id", "email", "outcome"))

    assert apply_updates((1, 1, emails[2]), (2, 2, emails[1])) == [
        (1, emails[2], "applied"),
        (2, emails[1], "applied"),
    ]
    rejected = apply_updates((1, 1, emails[3]), (2, 2, "new@shop.test"))
    assert rejected == [(1, emails[1], "violation"), (2, emails[2], "undone")]


@pytest.mark.parametrize("columns", [(), ("1 AS colour",)])
def test_feed_with_missing_or_unknown_update_columns_raises(
    spark, corner_shop, columns
):
    updates_df = spark.range(1).selectExpr("id AS seq", "id AS product_id", *columns)
    with pytest.raises(ValueError):
        update_from_rows(Store.open(spark, corner_shop), "product", updates_df, "seq")


def test_json_line_with_trailing_content_is_corrupt(spark, corner_shop, tmp_path):
    record = '{"category_name": "Kites ]},"}'
    malformed = [
        record + record,
        f"{record},{record}",
        f"{record} and more",
        f"{record}]",
    ]
    (tmp_path / "new.json").write_text("\n".join([f" {record} ", *malformed]))
    batch = read_new_files(
        Store.open(spark, corner_shop), "category", str(tmp_path / "new.json"), "json"
    )
    assert sorted(values(batch.records, "place", CORRUPT_RECORD_COLUMN)) == list(
        enumerate([None, *malformed], 1)
    )


def test_csv_values_can_contain_delimiters_quotes_and_newlines(
    spark, corner_shop, tmp_path
):
    (tmp_path / "new.csv").write_text(
        'product_id;changed_by\n1;"desk;\n""night"" shift"\n2;clerk\n'
    )
    path = str(tmp_path / "new.csv")
    options = ["sep=;", "multiLine=true", 'escape="']
    loaded_df = bulk_insert(
        spark,
        corner_shop,
        "product_price_audit",
        path,
        file_format="csv",
        options=options,
    )
    assert sorted(values(loaded_df, "product_id", "changed_by")) == [
        (1, 'desk;\n"night" shift'),
        (2, "clerk"),
    ]
