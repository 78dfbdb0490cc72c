"""Tests for streaming jobs against the sequential reference model.

Covers out-of-order and duplicate events, multiple micro-batches and restarts.
"""

from __future__ import annotations

import os
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from stallwise import Store
from stallwise.plans.carts import CART_KINDS
from stallwise.reports.products import low_stock
from stallwise.reports.sales import daily_sales
from stallwise.schema import REQUEST_KINDS, SUCCESS_OUTCOMES, TABLES
from stallwise.streaming import rules
from stallwise.streaming.checkout import (
    read_checked_out_lines,
    remaining_cart_items,
    stream_checkout,
)
from stallwise.streaming.history import History
from stallwise.streaming.intake import stream_request_intake
from stallwise.streaming.into_store import stream_into_store
from stallwise.streaming.orders import stream_daily_sales, stream_order_notifications
from stallwise.streaming.revising import ledger_table, read_skipped_requests
from stallwise.streaming.rules import (
    stream_order_status,
    stream_stock_levels,
    read_streamed_notifications,
)
from stallwise.streaming.runner import Feed
from tests import shops
from tests.expectations import (
    REPROCESSING_STREAMS,
    expect_order_notifications,
    group_rows,
)
from tests.helpers import (
    assert_outcomes_recorded,
    assert_returns,
    assert_same_rows,
    assert_same_tables,
    records,
    values,
)
from tests.serial_shop import SerialShop
from tests.shops import checkout


class StreamInputDirectory:
    """A streaming source directory to which tests write one Parquet file per micro-batch."""

    def __init__(self, folder: Path, table: str = "request_log") -> None:
        self.folder = folder / "inbox"
        self.table = table
        self.delivered = 0
        self.folder.mkdir(parents=True)
        self.arguments = {
            "target": str(folder / "stream"),
            "feed": Feed(str(self.folder), files_per_batch=1),
        }

    def deliver(self, *batches: list[dict]) -> dict:
        for rows in batches:
            self.delivered += 1
            shops.write_table(
                self.table, rows, self.folder / f"{self.delivered}.parquet"
            )
        return self.arguments


def assert_stream_matches_reference(spark, stream, source, folder):
    processed, expected = REPROCESSING_STREAMS[stream](SerialShop(source))
    requests = shops.read(source)["request_log"]
    late = requests[:60]
    on_time = sorted(requests[60:], key=lambda request: request["seq"])

    input_dir = StreamInputDirectory(folder)
    stream(spark, source, **input_dir.deliver(on_time[:300]))
    result_df = stream(spark, source, **input_dir.deliver(on_time[280:], late))

    assert_returns(result_df, expected)
    skipped = [
        r | {"reason": r["outcome"]}
        for r in processed
        if r["outcome"] not in SUCCESS_OUTCOMES
    ]
    assert_returns(
        read_skipped_requests(spark, input_dir.arguments["target"]).select(
            "seq", "reason"
        ),
        skipped,
    )


@pytest.fixture(scope="module")
def checks(side_by_side, spark, crowded_shop, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("streams")
    return side_by_side(
        "stream",
        lambda stream: assert_stream_matches_reference(
            spark, stream, crowded_shop, base_dir / stream.__name__
        ),
    )


@pytest.mark.parametrize(
    "stream", REPROCESSING_STREAMS, ids=lambda stream: stream.__name__
)
def test_stream_matches_reference_after_late_requests_and_restart(checks, stream):
    checks[stream].result()


def test_late_checkout_reallocates_stock_from_accepted_checkout(spark, tmp_path):
    tables = shops.corner_shop()
    tables["cart_item"][2].update(product_id=1, quantity=42)
    source = shops.write(tables, tmp_path / "shop")
    first, second = shops.requests(checkout(1), checkout(2))
    input_dir = StreamInputDirectory(tmp_path)

    assert sorted(
        values(
            stream_checkout(spark, source, **input_dir.deliver([second])),
            "product_id",
            "stock_quantity",
        )
    ) == [(1, 2), (7, 54)]
    assert sorted(
        values(
            stream_checkout(spark, source, **input_dir.deliver([first])),
            "product_id",
            "stock_quantity",
        )
    ) == [(1, 41), (3, 118)]
    assert values(
        read_checked_out_lines(spark, input_dir.arguments["target"]), "seq"
    ) == [1, 1]
    assert sorted(
        values(
            remaining_cart_items(spark, source, input_dir.arguments["target"]),
            "cart_id",
        )
    ) == [2, 2, 3, 3]


def test_late_checkout_reprocesses_only_dependent_checkouts(spark, tmp_path):
    tables = shops.corner_shop()
    # Product 1 lacks the stock for both users 1 and 2. Users 1 and 5 share only product 3, which has enough.
    tables["cart_item"][2].update(product_id=1, quantity=42)
    tables["cart_item"][5].update(product_id=3)
    source = shops.write(tables, tmp_path / "shop")
    input_dir = StreamInputDirectory(tmp_path)
    late, *on_time = shops.requests(*map(checkout, (1, 5, 2, 5, 6, 1)))
    stream_checkout(spark, source, **input_dir.deliver(on_time))
    inventory_df = stream_checkout(spark, source, **input_dir.deliver([late]))

    assert sorted(values(inventory_df, "product_id", "stock_quantity")) == [
        (1, 41),
        (3, 115),
        (8, 85),
    ]
    second_batch_df = spark.read.parquet(
        f"{input_dir.arguments['target']}/ledger/batch=1"
    )
    assert dict(values(second_batch_df, "seq", "outcome")) == {
        1: "accepted",
        3: "insufficient_stock",
        6: "empty_cart",
    }


def test_late_requests_correct_stored_logs_and_cart_items(spark, tmp_path):
    def cart_request(kind, product_id, quantity=None):
        return f"cart_{kind}", {
            "user_id": 1,
            "product_id": product_id,
            "quantity": quantity,
        }

    late = [
        ("set_payment", {"order_id": order_id, "status": status})
        for order_id, status in ((5, "completed"), (6, "failed"))
    ]
    late += [
        ("set_price", {"product_id": 1, "amount": 9}),
        cart_request("remove", 1),
        cart_request("add", 2, 4),
        cart_request("add", 3, 5),
    ]
    on_time = [
        ("set_payment", {"order_id": order_id, "status": "completed"})
        for order_id in (5, 6)
    ]
    on_time += [("set_price", {"product_id": 1, "amount": amount}) for amount in (9, 8)]
    on_time += [
        cart_request("set", 1, 7),
        cart_request("add", 2, 1),
        cart_request("add", 3, -4),
        cart_request("add", 4, 1),
    ]
    log = shops.requests(*late, *on_time)
    source = shops.write(
        shops.corner_shop() | {"request_log": log}, tmp_path / "source"
    )
    input_dir = StreamInputDirectory(tmp_path)
    stream_into_store(spark, source, **input_dir.deliver(log[len(late) :]))
    stream_into_store(spark, source, **input_dir.deliver(log[: len(late)]))

    model = SerialShop(source)
    store = Store.open(spark, input_dir.arguments["target"])
    assert_outcomes_recorded(store, model.run(*{request["kind"] for request in log}))
    assert_same_tables(store, model, free_ids=("notification", "product_price_audit"))
    # Rows that are still valid after the late requests keep their IDs.
    assert (2, "Payment received for order #6") in values(
        store["notification"], "notification_id", "message"
    )
    assert (2, 9, 8) in values(
        store["product_price_audit"], "audit_id", "old_price", "new_price"
    )
    assert (8, 4) in values(store["cart_item"], "cart_item_id", "product_id")


def test_late_payment_update_retracts_and_emits_notifications(
    spark, corner_shop, tmp_path
):
    updates = shops.requests(
        *(
            ("set_payment", {"order_id": 5, "status": s})
            for s in ("completed", "failed", "completed")
        )
    )
    input_dir = StreamInputDirectory(tmp_path)
    for update, expected_seqs in (
        (updates[2], [3]),
        (updates[0], [1]),
        (updates[1], [1, 3]),
    ):
        status_df = stream_order_status(
            spark, corner_shop, **input_dir.deliver([update])
        )
        assert values(status_df, "order_status", "payment_notices") == [
            ("confirmed", len(expected_seqs))
        ]
        assert (
            sorted(
                values(
                    read_streamed_notifications(spark, input_dir.arguments["target"]),
                    "seq",
                )
            )
            == expected_seqs
        )


def test_batch_failing_after_write_is_applied_exactly_once(
    spark, corner_shop, tmp_path, monkeypatch
):
    stock_deltas = shops.requests(
        *(
            ("stock_delta", {"product_id": 6, "quantity": quantity})
            for quantity in (-15, -10, 4)
        )
    )
    input_dir = StreamInputDirectory(tmp_path)
    stream_stock_levels(spark, corner_shop, **input_dir.deliver(stock_deltas[1:]))
    original_append = History.append

    def write_then_fail(table, df, batch_id):
        original_append(table, df, batch_id)
        raise OSError("stopped before the batch was committed")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(History, "append", write_then_fail)
        stream_stock_levels(spark, corner_shop, **input_dir.deliver(stock_deltas[:1]))

    assert values(
        stream_stock_levels(spark, corner_shop, **input_dir.deliver(stock_deltas))
    ) == [(6, 7, 2, 1, True)]


def test_resumed_stream_ignores_later_store_changes(spark, tmp_path):
    store_path = shops.write(shops.corner_shop(), tmp_path / "shop")
    first, second = shops.requests(
        *(
            ("stock_delta", {"product_id": product_id, "quantity": -1})
            for product_id in (1, 2)
        )
    )
    input_dir = StreamInputDirectory(tmp_path)
    stream_stock_levels(spark, store_path, **input_dir.deliver([first]))
    store = Store.open(spark, store_path)
    store.replace("product", store["product"].limit(0)).save(store_path)
    assert sorted(
        values(
            stream_stock_levels(spark, store_path, **input_dir.deliver([second])),
            "stock_quantity",
        )
    ) == [8, 43]


def test_feed_accepts_relative_file_path_and_rejects_missing_path(spark, corner_shop):
    orders_path = os.path.relpath(f"{corner_shop}/shop_order.parquet")
    assert (
        stream_order_notifications(spark, corner_shop, feed=Feed(orders_path)).count()
        == 6
    )
    with pytest.raises(FileNotFoundError):
        stream_order_notifications(spark, corner_shop, feed=Feed("no_such_inbox"))


def test_streams_without_files_return_no_rows(spark, corner_shop, tmp_path):
    feed = StreamInputDirectory(tmp_path).arguments["feed"]
    for stream in (
        stream_stock_levels,
        stream_daily_sales,
        stream_order_notifications,
        stream_request_intake,
    ):
        assert stream(spark, corner_shop, feed=feed).isEmpty()


def test_intake_deduplicates_requests_and_preserves_values(
    spark, crowded_shop, tmp_path
):
    requests = shops.read(crowded_shop)["request_log"]
    input_dir = StreamInputDirectory(tmp_path)
    stream_request_intake(spark, crowded_shop, **input_dir.deliver(requests[:900]))
    summary_df = stream_request_intake(
        spark, crowded_shop, **input_dir.deliver(requests[800:])
    )

    routed = [
        r
        | {
            "route": r["kind"] if r["kind"] in REQUEST_KINDS else "quarantine",
            "request_date": r["ts"].date(),
        }
        for r in SerialShop(crowded_shop).log
    ]
    assert_returns(
        summary_df,
        (
            group[0]
            | {
                "request_count": len(group),
                "first_seq": group[0]["seq"],
                "last_seq": group[-1]["seq"],
            }
            for group in group_rows(routed, "route", "request_date").values()
        ),
    )
    ingested_df = spark.read.parquet(f"{input_dir.arguments['target']}/requests")
    assert_same_rows(
        records(ingested_df), routed, [*TABLES["request_log"].columns, "route"]
    )


def test_order_notifications_are_emitted_exactly_once_across_restart(
    spark, crowded_shop, tmp_path
):
    orders = shops.read(crowded_shop)["shop_order"]
    input_dir = StreamInputDirectory(tmp_path, "shop_order")
    stream_order_notifications(spark, crowded_shop, **input_dir.deliver(orders[:10]))
    result_df = stream_order_notifications(
        spark, crowded_shop, **input_dir.deliver(orders[10:20], orders[20:])
    )
    assert_returns(result_df, expect_order_notifications(SerialShop(crowded_shop))[1])


def test_backdated_orders_are_aggregated_by_order_date(spark, crowded_shop, tmp_path):
    orders = sorted(
        shops.read(crowded_shop)["shop_order"],
        key=lambda order: order["order_date"],
        reverse=True,
    )
    input_dir = StreamInputDirectory(tmp_path, "shop_order")
    stream_daily_sales(spark, crowded_shop, **input_dir.deliver(orders[::2]))
    result_df = stream_daily_sales(
        spark, crowded_shop, **input_dir.deliver(orders[1::2])
    )
    assert_returns(result_df, records(daily_sales(spark, crowded_shop)))


def test_changelog_is_append_only_and_reads_latest_row_per_key(spark, tmp_path):
    table = History(spark, str(tmp_path), ["id"])
    snapshots = [{}]
    written_files = set()
    for batch_id in range(7):
        table.append(
            spark.range(batch_id, batch_id + 2).selectExpr(
                "id", f"{batch_id} AS value"
            ),
            batch_id,
        )
        snapshots.append(snapshots[-1] | {batch_id: batch_id, batch_id + 1: batch_id})
        assert written_files < (written_files := set(tmp_path.rglob("*.parquet")))

    assert table.read(before=0) is None
    for before in (1, 3, 4, 6, 7):
        assert Counter(values(table.read(before))) == Counter(snapshots[before].items())
    assert sorted(values(table.read(since=5))) == [(5, 5), (6, 6), (7, 6)]
    assert spark.read.parquet(str(tmp_path)).count() == 14

    (tmp_path / "batch=7").mkdir()
    assert Counter(values(table.read())) == Counter(snapshots[7].items())
