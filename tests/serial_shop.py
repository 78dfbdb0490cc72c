"""Reference implementation of the business rules that processes requests sequentially against in-memory dicts.

The distributed jobs must produce the same outcomes and final table state.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from stallwise import schema
from stallwise.schema import LOG_TABLES, STORED_TABLES, TABLES
from tests import shops

CENT = Decimal("0.01")


class RequestRejected(Exception):
    pass


def require(condition: object, reason: str) -> None:
    if not condition:
        raise RequestRejected(reason)


def round_to_cents(amount: Decimal) -> Decimal:
    return amount.quantize(CENT, ROUND_HALF_UP)


class SerialShop:
    """In-memory shop with one handler per request kind.

    Handlers raise ``RequestRejected`` before modifying any table and add result fields to the request in place.
    """

    def __init__(self, folder: str) -> None:
        tables = shops.read(folder)
        self.rows = {
            name: {row[TABLES[name].key]: row for row in tables[name]}
            for name in (*STORED_TABLES, *LOG_TABLES)
        }
        self.stored_ids = {name: set(rows) for name, rows in self.rows.items()}
        self.last_id = {name: max(rows, default=0) for name, rows in self.rows.items()}
        self.log = sorted(
            {request["seq"]: request for request in tables["request_log"]}.values(),
            key=lambda r: r["seq"],
        )
        self.removed: list[tuple[str, int, int]] = []
        self.cap: int | None = None

    def run(self, *kinds: str) -> list[dict]:
        """Process requests of the given kinds and return them with their ``outcome``."""
        processed = [dict(request) for request in self.log if request["kind"] in kinds]
        for request in processed:
            try:
                request["outcome"] = getattr(self, request["kind"])(request)
            except RequestRejected as reason:
                request["outcome"] = str(reason)
        return processed

    def replay(self) -> list[dict]:
        processed = {
            request["seq"]: request
            for request in self.run(*set(schema.REQUEST_KINDS) - {"import_line"})
        }
        header_outcomes = {
            seq: request["outcome"]
            for seq, request in processed.items()
            if request["kind"] == "import_order"
        }
        return [
            processed.get(request["seq"])
            or request
            | {
                "outcome": (
                    header_outcomes.get(request["parent_seq"], "no_header")
                    if request["kind"] == "import_line"
                    else "unknown_kind"
                )
            }
            for request in self.log
        ]

    def find(self, table: str, **wanted: object) -> list[dict]:
        matches = self.rows[table].values()
        for column, value in wanted.items():
            matches = [row for row in matches if row[column] == value]
        return list(matches)

    def one(self, table: str, **wanted: object) -> dict | None:
        return next(iter(self.find(table, **wanted)), None)

    def insert(self, table: str, ts: datetime, **values: object) -> dict:
        key = TABLES[table].key
        if key not in values:
            values[key] = self.last_id[table] = self.last_id[table] + 1
        defaults = {
            f.name: ts if f.type == "timestamp" and f.name != "delivery_date" else None
            for f in TABLES[table].fields
        }
        self.rows[table][values[key]] = defaults | values
        return self.rows[table][values[key]]

    def notify(self, order: dict, ts: datetime, event_type: str, message: str) -> str:
        self.insert(
            "notification",
            ts,
            user_id=order["user_id"],
            event_type=event_type,
            message=message,
            is_read=False,
        )
        return message

    def new_user(self, request: dict) -> str:
        form = _parse_form(request, name=255, email=255, phone=20)
        user = {"user_id": request["user_id"]} | {
            name: form.get(name) for name in ("name", "email", "phone", "address")
        }
        require(
            None not in (request["user_id"], user["name"], user["email"]),
            "missing_value",
        )
        require(request["user_id"] not in self.rows["shop_user"], "duplicate_key")
        require(not self.find("shop_user", email=user["email"]), "duplicate_email")
        request |= self.insert("shop_user", request["ts"], **user) | self.insert(
            "cart", request["ts"], user_id=request["user_id"]
        )
        return "accepted"

    def new_seller(self, request: dict) -> str:
        form = _parse_form(request, seller_name=255, contact_email=255)
        rating = _parse_decimal(form.get("rating", "0"), below=10)
        seller = {"seller_id": request["seller_id"]} | {
            name: form.get(name) for name in ("seller_name", "contact_email")
        }
        require(None not in seller.values(), "missing_value")
        require(rating is None or 0 <= rating <= 5, "out_of_range")
        require(request["seller_id"] not in self.rows["seller"], "duplicate_key")
        require(
            not self.find("seller", contact_email=seller["contact_email"]),
            "duplicate_email",
        )
        request |= self.insert("seller", request["ts"], rating=rating, **seller)
        return "accepted"

    def new_product(self, request: dict) -> str:
        form = _parse_form(request, product_name=255, image_url=500)
        product = {
            name: request[name] for name in ("product_id", "seller_id", "category_id")
        } | {
            "product_name": form.get("product_name"),
            "price": _parse_decimal(form.get("price"), below=10**8),
            "stock_quantity": _parse_int(form.get("stock_quantity", "0")),
        }
        require(None not in product.values(), "missing_value")
        require(product["price"] > 0 and product["stock_quantity"] >= 0, "out_of_range")
        require(request["product_id"] not in self.rows["product"], "duplicate_key")
        require(
            request["seller_id"] in self.rows["seller"]
            and request["category_id"] in self.rows["category"],
            "unknown_parent",
        )
        request |= self.insert(
            "product",
            request["ts"],
            description=form.get("description"),
            image_url=form.get("image_url"),
            **product,
        )
        return "accepted"

    def new_review(self, request: dict) -> str:
        require(
            None not in (request["product_id"], request["user_id"], request["rating"]),
            "missing_value",
        )
        require(1 <= request["rating"] <= 5, "out_of_range")
        require(
            not self.find(
                "review", user_id=request["user_id"], product_id=request["product_id"]
            ),
            "duplicate_review",
        )
        require(
            request["product_id"] in self.rows["product"]
            and request["user_id"] in self.rows["shop_user"],
            "unknown_parent",
        )
        self.insert(
            "review",
            request["ts"],
            **{
                name: request[name]
                for name in ("product_id", "user_id", "rating", "comment")
            },
        )
        return "accepted"

    def cart_add(self, request: dict) -> str:
        cart, lines = self._cart_lines(request)
        require(request["quantity"] is not None, "missing_value")
        require(
            min((line["quantity"] for line in lines), default=0) + request["quantity"]
            > 0,
            "out_of_range",
        )
        require(
            all(line["quantity"] + request["quantity"] < 2**31 for line in lines),
            "quantity_overflow",
        )
        for line in lines:
            line["quantity"] += request["quantity"]
        if not lines:
            self.insert(
                "cart_item",
                request["ts"],
                cart_id=cart["cart_id"],
                product_id=request["product_id"],
                quantity=request["quantity"],
            )
        return self._touch(cart, request)

    def cart_set(self, request: dict) -> str:
        cart, lines = self._cart_lines(request)
        require(lines, "no_line")
        require(request["quantity"] is not None, "missing_value")
        require(request["quantity"] > 0, "out_of_range")
        for line in lines:
            line["quantity"] = request["quantity"]
        return self._touch(cart, request)

    def cart_remove(self, request: dict) -> str:
        cart, lines = self._cart_lines(request)
        require(lines, "no_line")
        self._remove("cart_item", lines, request)
        return self._touch(cart, request)

    def check_stock(self, request: dict) -> str:
        product = self.rows["product"].get(request["product_id"])
        is_available = (
            product
            and request["quantity"] is not None
            and product["stock_quantity"] >= request["quantity"]
        )
        return "available" if is_available else "unavailable"

    def checkout(self, request: dict) -> str:
        cart = self.one("cart", user_id=request["user_id"])
        require(cart, "no_cart")
        cart_items = self.find("cart_item", cart_id=cart["cart_id"])
        require(cart_items, "empty_cart")
        lines = [
            line | {"amount": self.rows["product"][line["product_id"]]["price"]}
            for line in cart_items
        ]
        total = sum(line["quantity"] * line["amount"] for line in lines)
        require(total < 10**8, "total_overflow")
        require(self._in_stock(lines), "insufficient_stock")
        require(request["payment_method"] in schema.PAYMENT_METHODS, "invalid_request")
        require(
            request["courier_name"] is not None and len(request["courier_name"]) <= 255,
            "invalid_request",
        )
        self._remove("cart_item", cart_items, request)
        self._touch(cart, request)
        return self._place(request, lines, total, "pending")

    def import_order(self, request: dict) -> str:
        lines = [
            line
            for line in self.log
            if line["parent_seq"] == request["seq"] and line["kind"] == "import_line"
        ]
        request["line_count"] = len(lines)
        require(
            request["user_id"] in self.rows["shop_user"]
            and request["amount"] is not None
            and request["amount"] >= 0,
            "invalid_header",
        )
        require(request["status"] in (None, *schema.ORDER_STATUSES), "invalid_header")
        require(
            request["payment_method"] in (None, *schema.PAYMENT_METHODS),
            "invalid_header",
        )
        require(len(request["courier_name"] or "") <= 255, "invalid_header")
        for line in lines:
            require(line["product_id"] in self.rows["product"], "invalid_line")
            require(
                (line["quantity"] or 0) > 0 and (line["amount"] or 0) > 0,
                "invalid_line",
            )
        require(self._in_stock(lines), "insufficient_stock")
        request["lines_total"] = sum(
            line["quantity"] * line["amount"] for line in lines
        )
        return self._place(
            request, lines, request["amount"], request["status"] or "pending"
        )

    def set_payment(self, request: dict) -> str:
        payment = self.one("payment", order_id=request["order_id"])
        require(payment, "no_payment")
        require(request["status"] in schema.PAYMENT_STATUSES, "invalid_status")
        order = self.rows["shop_order"][request["order_id"]]
        old_status = payment["payment_status"]
        payment["payment_status"] = request["status"]
        if request["status"] == "completed" != old_status:
            if order["order_status"] == "pending":
                order.update(order_status="confirmed", updated_at=request["ts"])
            request["message"] = self.notify(
                order,
                request["ts"],
                "payment_received",
                f"Payment received for order #{request['order_id']}",
            )
        request.update(
            old_status=old_status,
            new_status=request["status"],
            order_status=order["order_status"],
        )
        return "applied"

    def set_shipment(self, request: dict) -> str:
        shipment = self.one("shipment", order_id=request["order_id"])
        require(shipment, "no_shipment")
        require(request["status"] in schema.SHIPMENT_STATUSES, "invalid_status")
        order = self.rows["shop_order"][request["order_id"]]
        old_status = shipment["shipment_status"]
        shipment["shipment_status"] = request["status"]
        if request["status"] == "delivered" != old_status:
            order.update(order_status="delivered", updated_at=request["ts"])
            shipment["delivery_date"] = shipment["delivery_date"] or request["ts"]
            request["message"] = self.notify(
                order,
                request["ts"],
                "order_delivered",
                f"Your order #{request['order_id']} has been delivered.",
            )
        request.update(
            old_status=old_status,
            new_status=request["status"],
            order_status=order["order_status"],
        )
        request["delivery_date"] = shipment["delivery_date"]
        return "applied"

    def settle_payment(self, request: dict) -> str:
        pending_payments = {
            payment["order_id"]: payment
            for payment in self.find("payment", payment_status="pending")
        }
        orders = [
            order
            for order in self.find("shop_order", user_id=request["user_id"])
            if order["order_id"] in pending_payments
        ]
        require(orders, "nothing_pending")
        _, order_id = max((order["order_date"], order["order_id"]) for order in orders)
        request.update(
            order_id=order_id, status="completed", payment_date=request["ts"]
        )
        pending_payments[order_id]["payment_date"] = request["ts"]
        self.set_payment(request)
        return "settled"

    def set_total(self, request: dict) -> str:
        order = self.rows["shop_order"].get(request["order_id"])
        require(order, "unknown_order")
        lines = self.find("order_item", order_id=request["order_id"])
        request["calculated_total"] = sum(
            line["quantity"] * line["price_at_purchase"] for line in lines
        )
        request["total_after"] = order["total_amount"]
        require(request["amount"] is not None, "missing_value")
        require(
            abs(request["amount"] - request["calculated_total"]) <= CENT,
            "total_mismatch",
        )
        require(request["amount"] >= 0, "out_of_range")
        request["total_after"] = order["total_amount"] = request["amount"]
        return "applied"

    def stock_delta(self, request: dict) -> str:
        product = self._stocked_product(request)
        new_stock = product["stock_quantity"] + request["quantity"]
        require(new_stock >= 0, "insufficient_stock")
        require(
            self.cap is None or request["quantity"] <= 0 or new_stock <= self.cap,
            "over_cap",
        )
        require(new_stock < 2**31, "stock_overflow")
        request["stock_after"] = product["stock_quantity"] = new_stock
        return self._touch(product, request)

    def set_stock(self, request: dict) -> str:
        product = self._stocked_product(request)
        require(request["quantity"] >= 0, "negative_stock")
        request["stock_after"] = product["stock_quantity"] = request["quantity"]
        return self._touch(product, request)

    def set_price(self, request: dict) -> str:
        product = self.rows["product"].get(request["product_id"])
        require(product, "unknown_product")
        require(request["amount"] is not None, "missing_value")
        require(request["amount"] > 0, "out_of_range")
        if product["price"] != request["amount"]:
            change = {"old_price": product["price"], "new_price": request["amount"]}
            actor = "batch" if request["actor"] is None else request["actor"]
            request |= self.insert(
                "product_price_audit",
                request["ts"],
                product_id=request["product_id"],
                changed_by=actor,
                **change,
            )
        product["price"] = request["amount"]
        return self._touch(product, request)

    def delete_user(self, request: dict) -> str:
        carts = self.find("cart", user_id=request["user_id"])
        outcome = self._delete(
            request,
            "shop_user",
            blockers=["shop_order"],
            dependants=["cart", "review", "notification"],
        )
        for cart in carts:
            self._remove(
                "cart_item", self.find("cart_item", cart_id=cart["cart_id"]), request
            )
        return outcome

    def delete_seller(self, request: dict) -> str:
        return self._delete(request, "seller", blockers=["product"], dependants=[])

    def delete_category(self, request: dict) -> str:
        return self._delete(request, "category", blockers=["product"], dependants=[])

    def delete_product(self, request: dict) -> str:
        return self._delete(
            request,
            "product",
            blockers=["cart_item", "order_item"],
            dependants=["review"],
        )

    def delete_order(self, request: dict) -> str:
        return self._delete(
            request,
            "shop_order",
            blockers=["payment", "shipment"],
            dependants=["order_item"],
        )

    def dispatch(self, now: datetime) -> list[dict]:
        dispatched = []
        for shipment in sorted(
            self.find("shipment", shipment_status="pending"),
            key=lambda row: row["shipment_id"],
        ):
            order = self.rows["shop_order"][shipment["order_id"]]
            shipment["shipment_status"] = "in_transit"
            message = f"Your order #{order['order_id']} has been dispatched. Tracking: {shipment['tracking_number']}"
            self.notify(order, now, "shipment_dispatched", message)
            dispatched.append(
                order
                | shipment
                | {
                    "event_type": "shipment_dispatched",
                    "message": message,
                    "notified_at": now,
                }
            )
        return dispatched

    def _touch(self, row: dict, request: dict) -> str:
        row["updated_at"] = request["ts"]
        return "applied"

    def _cart_lines(self, request: dict) -> tuple[dict, list[dict]]:
        cart = self.one("cart", user_id=request["user_id"])
        require(cart, "no_cart")
        require(request["product_id"] in self.rows["product"], "unknown_product")
        request["cart_id"] = cart["cart_id"]
        return cart, self.find(
            "cart_item", cart_id=cart["cart_id"], product_id=request["product_id"]
        )

    def _stocked_product(self, request: dict) -> dict:
        product = self.rows["product"].get(request["product_id"])
        require(product, "unknown_product")
        request["stock_before"] = request["stock_after"] = product["stock_quantity"]
        require(request["quantity"] is not None, "missing_value")
        return product

    def _in_stock(self, lines: list[dict]) -> bool:
        demand = Counter()
        for line in lines:
            demand[line["product_id"]] += line["quantity"]
        return all(
            units <= self.rows["product"][product_id]["stock_quantity"]
            for product_id, units in demand.items()
        )

    def _place(
        self, request: dict, lines: list[dict], total: Decimal, status: str
    ) -> str:
        ts = request["ts"]
        order = self.insert(
            "shop_order",
            ts,
            user_id=request["user_id"],
            total_amount=total,
            order_status=status,
        )
        order_id = order["order_id"]
        for line in lines:
            item = {
                "product_id": line["product_id"],
                "quantity": line["quantity"],
                "price_at_purchase": line["amount"],
            }
            self.insert("order_item", ts, order_id=order_id, **item)
            self.rows["product"][line["product_id"]]["stock_quantity"] -= line[
                "quantity"
            ]
            self._touch(self.rows["product"][line["product_id"]], request)
        if request["payment_method"] is not None:
            self.insert(
                "payment",
                ts,
                order_id=order_id,
                payment_method=request["payment_method"],
                payment_status="pending",
            )
        if request["courier_name"] is not None:
            shipment = {
                "courier_name": request["courier_name"],
                "tracking_number": f"TRK{order_id}0000",
            }
            request |= self.insert(
                "shipment", ts, order_id=order_id, shipment_status="pending", **shipment
            )
        self.notify(
            order,
            ts,
            "order_placed",
            f"Your order #{order_id} has been placed successfully.",
        )
        request |= order | {"line_count": len(lines), "new_order_id": order_id}
        return "accepted"

    def _delete(
        self, request: dict, table: str, blockers: list[str], dependants: list[str]
    ) -> str:
        key = TABLES[table].key
        require(request[key] in self.rows[table], "not_found")
        require(
            not any(
                self.find(child_table, **{key: request[key]})
                for child_table in blockers
            ),
            "restricted",
        )
        for name in (table, *dependants):
            self._remove(name, self.find(name, **{key: request[key]}), request)
        return "deleted"

    def _remove(self, table: str, rows: list[dict], request: dict) -> None:
        for row in rows:
            del self.rows[table][row[TABLES[table].key]]
            self.removed.append((table, row[TABLES[table].key], request["seq"]))


def _parse_form(request: dict, **max_lengths: int) -> dict:
    try:
        form = json.loads(
            request["payload"], parse_constant=lambda _: require(False, "malformed")
        )
    except (TypeError, ValueError):
        form = None
    require(isinstance(form, dict), "malformed")
    require(
        all(len(form.get(name) or "") <= limit for name, limit in max_lengths.items()),
        "bad_type",
    )
    return form


def _parse_decimal(text: str | None, below: int) -> Decimal | None:
    if text is None:
        return None
    require(
        re.fullmatch(r" *[+-]?[0-9]*\.?[0-9]* *", text) and re.search("[0-9]", text),
        "bad_type",
    )
    require(abs(Decimal(text)) < below - CENT / 2, "bad_type")
    return round_to_cents(Decimal(text))


def _parse_int(text: str | None) -> int | None:
    if text is None:
        return None
    require(
        re.fullmatch(r" *[+-]?[0-9]+ *", text) and -(2**31) <= int(text) < 2**31,
        "bad_type",
    )
    return int(text)
