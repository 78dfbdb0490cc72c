"""Tests for store installation, data quality audits, clustering, and the SQL and CLI interfaces."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stallwise import Store, cli
from stallwise.quality.audit import verify_store
from stallwise.schema import STORED_TABLES, TABLES
from stallwise.sources.install import attach, install_store
from stallwise.sources.layout import write_clustered
from stallwise.sources.store import SchemaMismatch
from stallwise.sources.tables import LAYOUTS
from tests import shops
from tests.expectations import group_rows
from tests.helpers import assert_returns, assert_same_rows, records, values


def test_install_fails_on_schema_mismatch(spark, tmp_path):
    source = shops.write(shops.corner_shop(), tmp_path / "source")
    pq.write_table(pa.table({"cart_id": ["1"]}), f"{source}/cart.parquet")
    with pytest.raises(SchemaMismatch, match="cart"):
        install_store(spark, source, str(tmp_path / "store"))
    assert not (tmp_path / "store").exists()


def test_install_does_not_drop_managed_table(spark, corner_shop):
    spark.sql("CREATE DATABASE occupied")
    spark.range(3).write.saveAsTable("occupied.product")
    with pytest.raises(ValueError, match="not an external table"):
        install_store(spark, corner_shop, database="occupied")
    assert spark.table("occupied.product").count() == 3


def test_attach_registers_sql_views_and_functions(spark, corner_shop):
    attach(spark, corner_shop)
    query = """
        SELECT calculate_order_total(1), calculate_order_total(99),
               get_product_avg_rating(2), get_product_avg_rating(4),
               get_user_order_count(1), get_user_order_count(NULL),
               check_product_availability(1, 44), check_product_availability(1, 45),
               check_product_availability(1, NULL), check_product_availability(99, NULL)
    """
    assert tuple(spark.sql(query).first()) == (
        2170,
        0,
        4,
        0,
        2,
        0,
        True,
        False,
        None,
        False,
    )
    revenue_df = spark.sql(
        "SELECT get_seller_revenue(seller_id) AS revenue FROM seller ORDER BY seller_id"
    )
    assert values(revenue_df, "revenue") == [2280, 70, 328, 0]
    assert spark.sql(
        "SELECT (SELECT count(*) FROM order_summary), (SELECT count(*) FROM product_catalog)"
    ).first() == (6, 9)


def test_audit_detects_all_injected_violations(spark, tmp_path):
    # Inject synthetic data quality violations.
    tables = shops.corner_shop()
    tables["category"].append(tables["category"][0] | {"category_name": "Aisle 6"})
    tables["shop_user"][0]["email"] = tables["shop_user"][1]["email"]
    tables["shop_user"][2].update(phone="1" * 21, name=None)
    tables["product"][3]["seller_id"] = 999
    tables["product"][7]["price"] = -5
    tables["cart_item"].append(tables["cart_item"][0] | {"cart_item_id": 7})
    tables["payment"][5]["payment_status"] = "completed"
    tables["payment"][4]["payment_method"] = "UPI"
    tables["shipment"][1]["shipment_status"] = "delivered"
    tables["review"].append(tables["review"][0] | {"review_id": 6})
    expected_violations = {
        "category.constraints": [1, 1],
        "shop_user.constraints": [1, 2, 3],
        "product.constraints": [4, 8],
        "payment.constraints": [5],
        "review.constraints": [1, 6],
        "shop_order.total": [1],
        "cart_item.repeat": [7],
        "payment.unconfirmed": [6],
        "shipment.order_open": [2],
        "shipment.undated": [2],
    }

    summary = values(
        verify_store(
            spark, shops.write(tables, tmp_path / "shop"), str(tmp_path / "audit")
        )
    )
    assert len(summary) == 16
    for check, rows_checked, violations in summary:
        assert (rows_checked, violations) == (
            len(tables[check.partition(".")[0]]),
            len(expected_violations.get(check, [])),
        )
    actual_violations = values(
        spark.read.parquet(str(tmp_path / "audit")), "check_name", "row_key"
    )
    assert sorted(actual_violations) == sorted(
        (check, key) for check, keys in expected_violations.items() for key in keys
    )


def test_clustered_tables_are_complete_sorted_and_support_partition_pruning(
    spark, corner_shop, crowded_shop, tmp_path
):
    write_clustered(spark, corner_shop, str(tmp_path))
    summary_df = write_clustered(spark, crowded_shop, str(tmp_path))

    source, expected = shops.read(crowded_shop), []
    for name, layout in LAYOUTS.items():
        assert_same_rows(
            records(spark.read.parquet(str(tmp_path / name))),
            source[name],
            TABLES[name].columns,
        )
        for file in Path(tmp_path / name).rglob("*.parquet"):
            arrow_table = pq.ParquetFile(file).read(list(layout.sort))
            sort_keys = [
                (column, "descending" if column in layout.descending else "ascending")
                for column in layout.sort
            ]
            assert arrow_table.equals(
                arrow_table.sort_by(sort_keys, null_placement="at_start")
            )
        for row in source[name]:
            row["folder"] = (
                f"{row[layout.month_of]:%Y-%m}"
                if layout.month_of
                else row.get(layout.folder, "all")
            )
        for partition, rows in group_rows(source[name], "folder").items():
            ids = [row[TABLES[name].key] for row in rows]
            expected.append(
                dict(
                    zip(
                        summary_df.columns,
                        (name, partition, len(ids), min(ids), max(ids)),
                    )
                )
            )
    assert_returns(
        summary_df,
        (
            partition
            for partition in expected
            if partition["table_name"] in STORED_TABLES
        ),
    )

    clustered_store = Store.open(spark, str(tmp_path))
    clustered_store.check_schema("shop_order")
    appended_store = clustered_store.append(
        "shop_order", clustered_store["shop_order"]
    ).save(str(tmp_path / "grown"))
    assert_returns(appended_store["shop_order"], source["shop_order"] * 2)
    with pytest.raises(ValueError, match="cannot be replaced"):
        write_clustered(spark, clustered_store, str(tmp_path))

    # Corrupt the other months' files to verify that partition pruning never opens them.
    june_df = spark.read.parquet(str(tmp_path / "shop_order")).filter(
        "order_month = '2024-06'"
    )
    for file in (tmp_path / "shop_order").glob("order_month=2024-0[45]/*.parquet"):
        file.write_bytes(b"not parquet")
    assert june_df.count() == sum(
        row["folder"] == "2024-06" for row in source["shop_order"]
    )


def test_cli_passes_options_and_writes_output(
    spark, corner_shop, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(
        [
            "low_stock",
            corner_shop,
            "--threshold",
            "31",
            "--output",
            str(tmp_path / "low"),
        ]
    )
    assert sorted(pq.read_table(tmp_path / "low")["product_id"].to_pylist()) == [
        2,
        4,
        6,
        9,
    ]
