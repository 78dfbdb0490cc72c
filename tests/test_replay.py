"""Tests for full request log replay against the sequential reference model."""

from __future__ import annotations

import json
import random

import pytest
from stallwise.operators.timeline import Timeline, total
from tests import shops
from tests.helpers import values
from tests.serial_shop import SerialShop
from tests.shops import checkout


def cart(kind, user_id, product_id, quantity=None):
    return kind, {"user_id": user_id, "product_id": product_id, "quantity": quantity}


def build_scripted_shop(tables: shops.Tables, script: list[tuple]) -> shops.Tables:
    """Return the tables with a request log in which each request has its hand-computed expected outcome."""
    request_specs = (
        (kind, fields | {"outcome": outcome}) for (kind, fields), outcome in script
    )
    return tables | {"request_log": shops.requests(*request_specs)}


def tangled_shop() -> shops.Tables:
    """Build a shop with synthetic requests that reuse deleted IDs and emails and have cross-kind dependencies."""

    def new_user_request(user_id, email):
        return "new_user", {
            "user_id": user_id,
            "payload": json.dumps({"name": "N", "email": email}),
        }

    def new_product_request(stock):
        payload = json.dumps(
            {"product_name": "Kite", "price": "7", "stock_quantity": str(stock)}
        )
        return "new_product", {
            "product_id": 4,
            "seller_id": 1,
            "category_id": 1,
            "payload": payload,
        }

    script = [
        (new_user_request(9, "x@shop.test"), "accepted"),
        (new_user_request(8, "x@shop.test"), "duplicate_email"),
        (cart("cart_add", 9, 4, 2), "applied"),
        (("new_review", {"user_id": 1, "product_id": 4, "rating": 2}), "accepted"),
        (("delete_product", {"product_id": 4}), "restricted"),
        (("delete_user", {"user_id": 9}), "deleted"),
        (new_product_request(3), "duplicate_key"),
        (("delete_product", {"product_id": 4}), "deleted"),
        (new_user_request(9, "x@shop.test"), "accepted"),
        (cart("cart_add", 9, 4, 2), "unknown_product"),
        (new_product_request(3), "accepted"),
        (("new_review", {"user_id": 1, "product_id": 4, "rating": 5}), "accepted"),
        (cart("cart_add", 9, 4, 2), "applied"),
        (cart("cart_add", 1, 4, 2), "applied"),
        (cart("cart_add", 1, 1, -1), "applied"),
        (checkout(9), "accepted"),
        (checkout(1), "insufficient_stock"),
        (("stock_delta", {"product_id": 4, "quantity": 1}), "applied"),
        (("set_price", {"product_id": 4, "amount": 8}), "applied"),
        (checkout(1), "accepted"),
        (("stock_delta", {"product_id": 4, "quantity": -1}), "insufficient_stock"),
        (cart("cart_remove", 1, 1), "no_line"),
        (cart("cart_add", 1, 1, 1), "applied"),
        (("delete_user", {"user_id": 9}), "restricted"),
        *[
            (("set_payment", {"order_id": 1, "status": "pending"}), "applied"),
            (("settle_payment", {"user_id": 1}), "settled"),
        ]
        * 7,
        (("settle_payment", {"user_id": 1}), "nothing_pending"),
    ]
    tables = shops.corner_shop()
    tables["cart_item"].append(
        tables["cart_item"][0] | {"cart_item_id": 7, "quantity": 5}
    )
    return build_scripted_shop(tables, script)


def journey_shop() -> shops.Tables:
    """Build a shop whose requests reference orders created by the same log, before, during and after their lifetime."""

    def order_request(order_id, kind, **fields):
        return kind, {"order_id": order_id, **fields}

    script = [
        (("import_order", {"user_id": 6, "amount": 1}), "accepted"),
        (
            (
                "import_line",
                {"parent_seq": 1, "product_id": 4, "quantity": 2, "amount": 5},
            ),
            "accepted",
        ),
        (order_request(2**63 - 1, "delete_order"), "not_found"),
        (order_request(8, "set_payment", status="completed"), "no_payment"),
        (order_request(8, "set_total", amount=106), "unknown_order"),
        (order_request(8, "delete_order"), "not_found"),
        (checkout(1), "accepted"),
        (order_request(8, "set_payment", status="completed"), "applied"),
        (("settle_payment", {"user_id": 1}), "nothing_pending"),
        (order_request(8, "set_shipment", status="delivered"), "applied"),
        (order_request(8, "delete_order"), "restricted"),
        (order_request(7, "set_total", amount=10), "applied"),
        (order_request(7, "set_shipment", status="delivered"), "no_shipment"),
        (("delete_user", {"user_id": 6}), "restricted"),
        (("delete_product", {"product_id": 4}), "restricted"),
        (order_request(7, "delete_order"), "deleted"),
        (order_request(7, "delete_order"), "not_found"),
        (order_request(7, "set_total", amount=10), "unknown_order"),
        (("delete_user", {"user_id": 6}), "deleted"),
        (("delete_product", {"product_id": 4}), "deleted"),
        (cart("cart_add", 2, 2, 50_000), "applied"),
        (checkout(2), "total_overflow"),
        (("set_price", {"product_id": 2, "amount": 1}), "applied"),
        (checkout(2), "insufficient_stock"),
        (cart("cart_add", 2, 2, 2**31 - 1), "quantity_overflow"),
        (("stock_delta", {"product_id": 2, "quantity": 2**31 - 1}), "stock_overflow"),
    ]
    return build_scripted_shop(shops.corner_shop(), script)


def build_shop_with_follow_ups() -> shops.Tables:
    """Build a variant of ``journey_shop`` in which follow-ups reference new orders by ``parent_seq``.

    Some parent requests are rejected, of another kind or missing.
    """
    tables = journey_shop()
    parent_seq_by_order_id = {7: 1, 8: 7}
    log = tables["request_log"]
    new_order_requests = [
        request for request in log if request.get("order_id") in parent_seq_by_order_id
    ]
    followups = [
        request
        | {"parent_seq": parent_seq_by_order_id[request["order_id"]], "order_id": 5}
        for request in new_order_requests
    ]
    edge_case_references = [
        {"parent_seq": 22},
        {"parent_seq": 2},
        {"parent_seq": 999},
        {"order_id": 8},
        {},
    ]
    refund = {"ts": shops.NOON, "kind": "set_payment", "status": "refunded"}
    followups += [
        refund | {"seq": seq} | reference
        for seq, reference in enumerate(edge_case_references, 100)
    ]
    remaining_requests = [
        request for request in log if request not in new_order_requests
    ]
    return tables | {
        "request_log": remaining_requests,
        "followup_log": [*followups, *followups[:4]],
    }


def build_shop_with_checkout_retries(size: int, num_events: int = 0) -> shops.Tables:
    """Build a shop where user 5 adds ``size`` products to the cart and attempts checkout ``size`` times.

    Product 9 starts with insufficient stock. Up to ``num_events`` stock and price changes are interleaved
    with the attempts.
    """
    tables = shops.corner_shop()
    rng = random.Random(size)
    tables["product"] += [
        tables["product"][0] | {"product_id": 100 + n} for n in range(size)
    ]
    attempts = [checkout(5, rng.choice(["upi"] * 9 + ["cheque"])) for _ in range(size)]
    events = [
        [
            ("set_stock", {"product_id": 100, "quantity": 1}),
            cart("cart_add", 1, 100, 1),
            checkout(1),
        ],
        [("set_price", {"product_id": 8, "amount": 30_000_000})],
        [("stock_delta", {"product_id": 9, "quantity": 1})],
        [("set_price", {"product_id": 8, "amount": 21})],
        [
            ("stock_delta", {"product_id": 100, "quantity": 1}),
            cart("cart_add", 2, 100, 1),
            checkout(2),
        ],
        [("stock_delta", {"product_id": 100, "quantity": 1})],
    ]
    for position, event in reversed(list(enumerate(events[:num_events], 1))):
        attempts[position * size // 7 : position * size // 7] = event
    return tables | {
        "request_log": shops.requests(
            *(cart("cart_add", 5, 100 + n, 1) for n in range(size)), *attempts
        )
    }


@pytest.mark.parametrize("size, row_count", [(12, None), (100, 100)])
def test_skips_hot_key_detection_only_when_size_bound_fits_one_slice(
    slicing_spark, size, row_count
):
    timeline = Timeline.of(
        slicing_spark.range(size).selectExpr("1 AS key", "id AS seq"),
        ["key"],
        longest=size,
    )
    assert (timeline.row_count, timeline.is_cut) == (row_count, row_count is not None)
    assert sorted(values(timeline.scan(ahead=total("1")).rows, "ahead")) == list(
        range(size)
    )


@pytest.mark.parametrize("shop", [tangled_shop, journey_shop])
def test_reference_model_matches_expected_outcomes(tmp_path, shop):
    tables = shop()
    processed = SerialShop(shops.write(tables, tmp_path)).replay()
    assert [request["outcome"] for request in processed] == [
        request["outcome"] for request in tables["request_log"]
    ]
