"""Expected results for each batch job and stream, computed with the ``SerialShop`` reference model.

Each function updates the model to the job's expected final state and returns the processed requests
and the expected output rows.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from copy import deepcopy
from decimal import Decimal

from stallwise.functions.times import DEFAULT_RUN_TIME
from stallwise.plans import (
    carts,
    dispatch,
)
from stallwise.schema import DELETE_TABLE_BY_KIND, TABLES
from stallwise.streaming import rules
from stallwise.streaming.checkout import stream_checkout
from tests.serial_shop import SerialShop, round_to_cents

Expected = tuple[list[dict], Iterable[dict]]


def group_rows(rows: Iterable[dict], *columns: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[
            (
                row[columns[0]]
                if len(columns) == 1
                else tuple(row[name] for name in columns)
            )
        ].append(row)
    return groups


def expect_per_request(*kinds: str) -> Callable[[SerialShop], Expected]:
    def expect(shop: SerialShop) -> Expected:
        processed = shop.run(*kinds)
        return processed, processed

    return expect


def expect_new_ratings(shop: SerialShop) -> Expected:
    processed = shop.run("new_review")
    reviews = group_rows(shop.find("review"), "product_id")
    for request in processed:
        if request["outcome"] == "accepted":
            ratings = [review["rating"] for review in reviews[request["product_id"]]]
            request.update(
                review_count=len(ratings),
                average_rating=round_to_cents(Decimal(sum(ratings)) / len(ratings)),
            )
    return processed, processed


def expect_delete_outcomes(shop: SerialShop) -> Expected:
    processed = deepcopy(shop).run(*DELETE_TABLE_BY_KIND)
    rejected = [request for request in processed if request["outcome"] != "deleted"]
    return rejected, [
        r | {"target_id": r[TABLES[DELETE_TABLE_BY_KIND[r["kind"]]].key]}
        for r in processed
    ]


def expect_removed_rows(shop: SerialShop) -> Expected:
    processed = shop.run(*DELETE_TABLE_BY_KIND)
    return processed, [
        dict(zip(("table_name", "row_id", "seq"), row))
        for row in shop.removed
        if row[0] != "notification"
    ]


def expect_merged_lines(shop: SerialShop) -> Expected:
    processed = shop.run("cart_add")
    lines = group_rows(
        sorted(shop.find("cart_item"), key=lambda line: line["cart_item_id"]),
        "cart_id",
        "product_id",
    )
    return processed, [
        line
        | {
            "line_no": line_no,
            "is_new": line["cart_item_id"] not in shop.stored_ids["cart_item"],
        }
        for group in lines.values()
        for line_no, line in enumerate(group, 1)
    ]


def expect_changed_carts(shop: SerialShop) -> Expected:
    processed = shop.run(*carts.CART_KINDS)
    lines = group_rows(shop.find("cart_item"), "cart_id")
    return processed, [
        cart
        | {
            "line_count": len(lines[cart_id]),
            "total_units": sum(line["quantity"] for line in lines[cart_id]),
        }
        for cart_id, cart in shop.rows["cart"].items()
    ]


def expect_capped_stock(shop: SerialShop) -> Expected:
    shop.cap = 200
    stock_before = {
        key: product["stock_quantity"] for key, product in shop.rows["product"].items()
    }
    processed = shop.run("stock_delta")
    outcome_counts = Counter((r["product_id"], r["outcome"]) for r in processed)
    outcome_by_column = {
        "applied_count": "applied",
        "over_cap_count": "over_cap",
        "below_zero_count": "insufficient_stock",
    }
    return processed, [
        product
        | {"stock_before": stock_before[key], "stock_after": product["stock_quantity"]}
        | {
            column: outcome_counts[key, outcome]
            for column, outcome in outcome_by_column.items()
        }
        for key, product in shop.rows["product"].items()
    ]


def expect_stock_raised_to_floor(shop: SerialShop) -> Expected:
    requested_ids = {
        request["product_id"] for request in shop.log if request["kind"] == "cart_add"
    }
    rows = []
    for key, product in shop.rows["product"].items():
        stock_before = product["stock_quantity"]
        if key in requested_ids:
            product.update(
                stock_quantity=max(stock_before, 20), updated_at=DEFAULT_RUN_TIME
            )
        rows.append(
            product
            | {
                "matched": key in requested_ids,
                "stock_before": stock_before,
                "stock_after": product["stock_quantity"],
            }
        )
    return [], rows


def expect_updated_products(shop: SerialShop) -> Expected:
    processed = shop.run("set_price", "set_stock", "stock_delta")
    applied_counts = Counter(
        r["product_id"] for r in processed if r["outcome"] == "applied"
    )
    return processed, [
        product | {"applied_count": applied_counts[key]}
        for key, product in shop.rows["product"].items()
    ]


def price_changes(shop: SerialShop) -> Expected:
    processed = shop.run("set_price")
    return processed, [request for request in processed if "audit_id" in request]


def expect_repriced_products(shop: SerialShop) -> Expected:
    category_ids = {
        category["category_id"]
        for category in shop.find("category", category_name="Smart Devices")
    }
    rows = []
    for key, product in sorted(shop.rows["product"].items()):
        if product["category_id"] in category_ids:
            old_price = product["price"]
            new_price = round_to_cents(product["price"] * Decimal("1.10"))
            shop.set_price(
                {
                    "product_id": key,
                    "amount": new_price,
                    "actor": None,
                    "ts": DEFAULT_RUN_TIME,
                }
            )
            rows.append(
                product
                | {
                    "old_price": old_price,
                    "new_price": new_price,
                    "audited": old_price != new_price,
                }
            )
    return [], rows


def expect_order_notifications(shop: SerialShop) -> Expected:
    rows = []
    for key, order in sorted(shop.rows["shop_order"].items()):
        shop.notify(
            order,
            order["order_date"],
            "order_placed",
            f"Your order #{key} has been placed successfully.",
        )
        rows.append(
            shop.rows["notification"][shop.last_id["notification"]]
            | {
                "order_id": key,
                "notified_at": order["order_date"],
            }
        )
    return [], rows


def expect_order_lifecycle(shop: SerialShop) -> Expected:
    processed = shop.run("new_user") + shop.run("cart_add") + shop.run("checkout")
    placed_orders = [
        r for r in processed if r["kind"] == "checkout" and r["outcome"] == "accepted"
    ]
    for order in placed_orders:
        shop.set_payment(
            {
                "order_id": order["order_id"],
                "status": "completed",
                "ts": DEFAULT_RUN_TIME,
            }
        )
        shop.one("payment", order_id=order["order_id"])["payment_date"] = (
            DEFAULT_RUN_TIME
        )
    shop.dispatch(DEFAULT_RUN_TIME)
    for order in placed_orders:
        shop.set_shipment(
            {
                "order_id": order["order_id"],
                "status": "delivered",
                "ts": DEFAULT_RUN_TIME,
            }
        )
    processed += shop.run("new_review")

    rows_by_metric = {
        "total_orders": shop.find("shop_order"),
        "new_orders": placed_orders,
        "cart_lines": [
            shop.rows["cart"][line["cart_id"]] for line in shop.find("cart_item")
        ],
        "review_count": shop.find("review"),
        "notification_count": [
            row
            for key, row in shop.rows["notification"].items()
            if key not in shop.stored_ids["notification"]
        ],
    }
    by_user = {
        column: group_rows(rows, "user_id") for column, rows in rows_by_metric.items()
    }
    return processed, [
        {"user_id": key, "is_new": key not in shop.stored_ids["shop_user"]}
        | {
            "new_order_value": sum(
                order["total_amount"] for order in by_user["new_orders"][key]
            )
        }
        | {column: len(groups[key]) for column, groups in by_user.items()}
        for key in shop.rows["shop_user"]
    ]


def stock_levels(shop: SerialShop) -> Expected:
    processed = shop.run("stock_delta")
    outcome_counts = Counter((r["product_id"], r["outcome"]) for r in processed)
    rows = [
        product
        | {"applied_count": outcome_counts[key, "applied"]}
        | {
            "refused_count": outcome_counts[key, "insufficient_stock"]
            + outcome_counts[key, "stock_overflow"]
        }
        for key, product in shop.rows["product"].items()
    ]
    return processed, [
        row | {"is_low": row["stock_quantity"] < 25}
        for row in rows
        if row["applied_count"] + row["refused_count"]
    ]


def order_progress(shop: SerialShop) -> Expected:
    processed = shop.run("set_payment", "set_shipment")
    notification_counts = Counter(
        (r["order_id"], r["kind"]) for r in processed if "message" in r
    )
    return processed, [
        shop.rows["shop_order"][key]
        | (shop.one("payment", order_id=key) or {})
        | (shop.one("shipment", order_id=key) or {})
        | {
            "payment_notices": notification_counts[key, "set_payment"],
            "delivery_notices": notification_counts[key, "set_shipment"],
        }
        for key in {r["order_id"] for r in processed if r["outcome"] == "applied"}
    ]


def touched_lines(shop: SerialShop) -> Expected:
    processed = shop.run("cart_add")
    lines = group_rows(shop.find("cart_item"), "cart_id", "product_id")
    return processed, [
        lines[key][0]
        | {"quantity": sum(line["quantity"] for line in lines[key])}
        | {
            "added_at": min(
                (line["added_at"] for line in lines[key] if line["added_at"]),
                default=None,
            )
        }
        | {"cart_updated_at": shop.rows["cart"][key[0]]["updated_at"]}
        for key in {
            (r["cart_id"], r["product_id"])
            for r in processed
            if r["outcome"] == "applied"
        }
    ]


def sold_products(shop: SerialShop) -> Expected:
    processed = shop.run("checkout")
    new_lines_by_product = group_rows(
        (
            line
            for key, line in shop.rows["order_item"].items()
            if key not in shop.stored_ids["order_item"]
        ),
        "product_id",
    )
    return processed, [
        shop.rows["product"][key]
        | {
            "order_count": len({line["order_id"] for line in lines}),
            "units_sold": sum(line["quantity"] for line in lines),
        }
        | {
            "revenue": sum(
                line["quantity"] * line["price_at_purchase"] for line in lines
            )
        }
        for key, lines in new_lines_by_product.items()
    ]


REPROCESSING_STREAMS = {
    rules.stream_stock_levels: stock_levels,
    rules.stream_price_audit: price_changes,
    rules.stream_order_status: order_progress,
    rules.stream_cart_merge: touched_lines,
    stream_checkout: sold_products,
}
