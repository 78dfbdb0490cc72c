"""Tests that views, SQL functions and running streams reflect store updates without being recreated."""

from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor, wait
from decimal import Decimal

import pytest

from stallwise import Store
from stallwise.plans.job import open_working_store
from stallwise.plans.stock import adjust_stock
from stallwise.reports.metrics import check_product_availability
from stallwise.reports.views import product_catalog
from stallwise.sources import catalog
from stallwise.sources.install import attach, refresh_store_tables, install_store
from stallwise.sources.readings import diff_snapshots, diff_snapshots_by_stage
from stallwise.sources.store import ConcurrentChange, steady
from stallwise.streaming.into_store import stream_into_store
from stallwise.streaming.live import run_live_store
from stallwise.streaming.orders import stream_order_notifications
from tests import shops
from tests.helpers import (
    assert_returns,
    assert_same_tables,
    list_data_files,
    get_changed_partitions,
    values,
)
from tests.serial_shop import SerialShop, round_to_cents

SALE_REQUEST = ("stock_delta", {"product_id": 1, "quantity": -40})
PAYMENT_REQUEST = ("set_payment", {"order_id": 5, "status": "completed"})
STOCK_QUERY = "SELECT stock_quantity, {0}check_product_availability(1, 10) FROM {0}product_catalog WHERE product_id = 1"


def write_shop_with_requests(store_dir, *requests) -> str:
    return shops.write(
        shops.corner_shop() | {"request_log": shops.requests(*requests)}, store_dir
    )


def test_streamed_update_is_visible_in_sql_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    session = spark.newSession()
    store_dir = str(tmp_path / "shop")
    session.conf.set("spark.stallwise.rangeIds", "2")
    install_store(
        session,
        write_shop_with_requests(tmp_path / "source", SALE_REQUEST, PAYMENT_REQUEST),
        store_dir,
        database="live",
    )
    assert (
        values(session.sql(STOCK_QUERY.format("")))
        == values(session.sql(STOCK_QUERY.format("live.")))
        == [(44, True)]
    )

    files_before = list_data_files(store_dir)
    stream_into_store(spark, store_dir, store_dir)
    for reader, prefix in (
        (session, ""),
        (session, "live."),
        (spark.newSession(), "live."),
    ):
        assert values(reader.sql(STOCK_QUERY.format(prefix))) == [(4, False)]
    assert values(
        session.sql("SELECT stock_quantity FROM live.product WHERE product_id = 1")
    ) == [(4,)]
    assert values(
        session.sql(
            "SELECT order_status, get_seller_revenue(1) FROM order_summary WHERE order_id = 5"
        )
    ) == [("confirmed", 2700)]
    updated_partitions = {
        "product/id_range=0",
        "payment/id_range=2",
        "shop_order/id_range=2",
    }
    assert get_changed_partitions(store_dir, files_before) == {
        *updated_partitions,
        "notification/id_range=0",
        "request_outcome/run=2",
    }


def test_registered_view_or_function_reflects_only_its_own_store(spark, tmp_path):
    session, (store_dir, other_dir) = spark.newSession(), (
        write_shop_with_requests(tmp_path / name, SALE_REQUEST)
        for name in ("shop", "other")
    )
    product_catalog(session, store_dir)
    check_product_availability(session, other_dir)
    adjust_stock(spark, store_dir, store_dir)
    assert values(session.sql(STOCK_QUERY.format(""))) == [(4, True)]


def test_refresh_picks_up_writes_from_another_application(spark, tmp_path, monkeypatch):
    session = spark.newSession()
    store_dir = write_shop_with_requests(tmp_path, SALE_REQUEST)
    attach(session, store_dir)
    with monkeypatch.context() as patch:
        patch.setattr(catalog, "refresh", lambda *_: None)
        adjust_stock(spark, store_dir, store_dir)
    refresh_store_tables(session, store_dir)
    assert values(session.sql(STOCK_QUERY.format(""))) == [(4, False)]
    assert values(session.sql("SELECT outcome FROM request_outcome")) == [("applied",)]


def test_consistent_read_blocks_writers_or_detects_concurrent_change(spark, tmp_path):
    store_dir = write_shop_with_requests(tmp_path)
    with ThreadPoolExecutor(1) as pool:
        with steady(spark, store_dir) as store:
            write_future = pool.submit(store.save, store_dir)
            assert not wait([write_future], timeout=1).done
        assert write_future.result().version == 1
    with pytest.raises(ConcurrentChange), steady(spark, store_dir) as store:
        store.save(store_dir)


def test_copied_store_does_not_duplicate_order_notifications(spark, tmp_path):
    store_dir = write_shop_with_requests(tmp_path / "shop")
    store = Store.open(spark, store_dir).save(store_dir)
    store = (
        store.append("shop_order", spark.range(7, 8).toDF("order_id"))
        .save(store_dir)
        .save(str(tmp_path / "copy"))
    )
    assert sorted(values(stream_order_notifications(spark, store), "order_id")) == list(
        range(1, 8)
    )


def test_existing_working_store_reads_only_request_log_from_source(
    spark, corner_shop, tmp_path
):
    open_working_store(spark, corner_shop, str(tmp_path / "shop"), "first")
    new_source = shops.write(
        {"request_log": shops.requests(SALE_REQUEST)}, tmp_path / "later"
    )
    store = open_working_store(spark, new_source, str(tmp_path / "shop"), "second")
    assert (
        values(store["request_log"], "kind") == ["stock_delta"]
        and store["product"].count() == 9
    )


def read_metrics(shop: SerialShop) -> dict[tuple[str, int], str]:
    def sum_line_totals(items) -> Decimal:
        return round_to_cents(
            sum(
                (item["quantity"] * item["price_at_purchase"] for item in items),
                Decimal(0),
            )
        )

    metrics = {}
    orders = shop.rows["shop_order"]
    products = shop.rows["product"]
    excluded_order_ids = {
        key
        for key, order in orders.items()
        if order["order_status"] in ("cancelled", "pending")
    }
    revenue_items = [
        item
        for item in shop.find("order_item")
        if item["order_id"] not in excluded_order_ids
    ]
    for key, product in products.items():
        ratings = [review["rating"] for review in shop.find("review", product_id=key)]
        metrics["price", key], metrics["stock_quantity", key] = (
            round_to_cents(product["price"]),
            product["stock_quantity"],
        )
        metrics["get_product_avg_rating", key] = round_to_cents(
            Decimal(sum(ratings)) / max(1, len(ratings))
        )
        metrics["check_product_availability", key] = str(
            product["stock_quantity"] >= 10
        ).lower()
    for key in shop.rows["seller"]:
        metrics["get_seller_revenue", key] = sum_line_totals(
            item
            for item in revenue_items
            if products[item["product_id"]]["seller_id"] == key
        )
    for key in shop.rows["shop_user"]:
        metrics["get_user_order_count", key] = len(shop.find("shop_order", user_id=key))
    for key, order in orders.items():
        metrics["calculate_order_total", key] = sum_line_totals(
            shop.find("order_item", order_id=key)
        )
        metrics["message", key] = f"Your order #{key} has been placed successfully."
        if (payment := shop.one("payment", order_id=key)) and (
            shipment := shop.one("shipment", order_id=key)
        ):
            for name in ("order_status", "payment_status", "shipment_status"):
                metrics[name, key] = (order | payment | shipment)[name]
    return {metric_key: str(value) for metric_key, value in metrics.items()}


def test_live_run_matches_serial_reference_and_is_idempotent(
    spark, crowded_shop, tmp_path
):
    reference, expected = SerialShop(crowded_shop), []
    stages = (
        "set_price set_stock stock_delta",
        "checkout",
        "set_payment",
        "set_shipment",
        "new_review",
    )
    for stage, kinds in enumerate(map(str.split, stages), 1):
        before, _, after = (
            read_metrics(reference),
            reference.run(*kinds),
            read_metrics(reference),
        )
        expected += [
            {
                "stage_no": stage,
                "measure": name,
                "row_id": key,
                "old_value": before.get((name, key)),
                "new_value": value,
            }
            for (name, key), value in after.items()
            if before.get((name, key)) != value
        ]

    for _ in range(2):
        assert_returns(
            run_live_store(spark.newSession(), crowded_shop, str(tmp_path)), expected
        )
        assert_same_tables(Store.open(spark, str(tmp_path)), reference)


@pytest.mark.parametrize("ids", [800, 3200])
def test_snapshot_diff_partition_size_stays_bounded_as_input_grows(slicing_spark, ids):
    def build_snapshot(stage):
        value_expr = f"IF(id % 7 = {stage}, NULL, string(id + IF(id % 3 = 0, 0, {stage}))) AS value"
        return slicing_spark.range(stage, ids + stage, 1, 1).selectExpr(
            "'price' AS measure", "id AS row_id", value_expr
        )

    snapshots = [build_snapshot(stage) for stage in range(3)]
    expected = [
        (stage, *row)
        for stage in (1, 2)
        for row in values(diff_snapshots(*snapshots[stage - 1 : stage + 1]))
    ]
    actual = values(
        diff_snapshots_by_stage(snapshots).selectExpr("*", "spark_partition_id()")
    )
    assert Counter(row[:-1] for row in actual) == Counter(expected)
    assert max(Counter(row[-1] for row in actual).values()) <= 240
