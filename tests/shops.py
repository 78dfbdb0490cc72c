"""Small shop datasets for tests. All names, emails and malformed payloads are synthetic."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from stallwise import schema
from stallwise.schema import LOG_TABLES, REQUEST_KINDS, STORED_TABLES, TABLES

Tables = dict[str, list[dict]]

NOON = datetime(2024, 6, 15, 12, tzinfo=timezone.utc)
SOURCE_TABLES = (*STORED_TABLES, *LOG_TABLES, "request_log")

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    schema.MONEY: pa.decimal128(10, 2),
    schema.RATING: pa.decimal128(3, 2),
}


def write_table(name: str, rows: list[dict], path: Path) -> None:
    arrow_schema = pa.schema(
        [(field.name, _ARROW_TYPES[field.type]) for field in TABLES[name].fields]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, arrow_schema), path)


def write(tables: Tables, folder: Path) -> str:
    """Write the tables to a source folder as Parquet. Omitted source tables are empty, and omitted columns are null."""
    for name in {*SOURCE_TABLES, *tables}:
        write_table(name, tables.get(name, []), folder / f"{name}.parquet")
    return str(folder)


def read(folder: str) -> Tables:
    paths = {name: Path(folder) / f"{name}.parquet" for name in TABLES}
    return {
        name: pq.read_table(path).to_pylist() if path.exists() else []
        for name, path in paths.items()
    }


def requests(*entries: tuple[str, dict]) -> list[dict]:
    """Build a request log with sequence numbers starting at 1 and timestamps one minute apart."""
    return [
        {"seq": seq, "ts": NOON + timedelta(minutes=seq), "kind": kind, **fields}
        for seq, (kind, fields) in enumerate(entries, 1)
    ]


def checkout(user_id: int, method: str = "upi") -> tuple[str, dict]:
    return "checkout", {
        "user_id": user_id,
        "payment_method": method,
        "courier_name": "Van",
    }


def corner_shop() -> Tables:
    """Build a dataset small enough to compute expected results by hand.

    Every seller has products in multiple categories. User 1 has two orders, user 3 has a cancelled order and user 6
    has none. The total of order 1 is understated by 10, product 4 is in no order or cart, and the quantity of
    product 9 in cart 3 exceeds its stock.
    """

    def build_table(
        name: str, columns: str, *rows: tuple, **constants: object
    ) -> list[dict]:
        key = TABLES[name].key
        return [
            {key: row_id, **dict(zip(columns.split(), row)), **constants}
            for row_id, row in enumerate(rows, 1)
        ]

    # Products are (seller_id, category_id, price, stock_quantity); order items are (order_id, product_id, quantity).
    products = [
        (1, 1, 12, 44),
        (1, 2, 2100, 9),
        (2, 1, 35, 120),
        (2, 3, 80, 26),
        (3, 2, 150, 31),
        (3, 3, 7, 18),
        (1, 3, 60, 55),
        (4, 1, 20, 90),
        (4, 2, 410, 2),
    ]
    order_items = [(1, 2, 1), (1, 3, 2), (2, 5, 2), (2, 1, 5), (3, 7, 3)]
    order_items += [(4, 1, 10), (4, 6, 4), (5, 7, 7), (6, 8, 6), (6, 9, 1)]
    dates = [NOON - timedelta(days=days) for days in (40, 20, 6, 3, 3, 0)]
    order_statuses = (
        "delivered",
        "shipped",
        "cancelled",
        "confirmed",
        "pending",
        "pending",
    )
    methods = ("upi", "credit_card", "upi", "net_banking", "cash_on_delivery", "upi")
    payment_statuses = (
        "completed",
        "completed",
        "refunded",
        "completed",
        "pending",
        "pending",
    )
    seller_ratings = (Decimal("3.9"), None, Decimal("4.6"), Decimal("2.5"))
    cart_items = [(1, 1, 3), (1, 3, 2), (2, 5, 4), (2, 7, 1), (3, 8, 5), (3, 9, 3)]
    reviews = [(1, 2, 4), (1, 1, 2), (2, 1, 5), (2, 5, 3), (1, 3, 4)]
    return {
        "shop_user": build_table(
            "shop_user",
            "name email",
            *((f"Buyer {n}", f"buyer{n}@shop.test") for n in range(1, 7)),
        ),
        "seller": build_table(
            "seller",
            "seller_name contact_email rating",
            *(
                (f"Stall {n}", f"stall{n}@shop.test", rating)
                for n, rating in enumerate(seller_ratings, 1)
            ),
        ),
        "category": build_table(
            "category", "category_name", *((f"Aisle {n}",) for n in (1, 2, 3))
        ),
        "product": build_table(
            "product",
            "product_name seller_id category_id price stock_quantity",
            *((f"Ware {n}", *product) for n, product in enumerate(products, 1)),
        ),
        "cart": build_table("cart", "user_id", (1,), (2,), (5,), created_date=dates[0]),
        "cart_item": build_table(
            "cart_item", "cart_id product_id quantity", *cart_items
        ),
        "shop_order": build_table(
            "shop_order",
            "user_id order_date total_amount order_status",
            *zip(
                (1, 2, 3, 1, 4, 5),
                dates,
                (2160, 360, 180, 148, 420, 530),
                order_statuses,
            ),
        ),
        "order_item": build_table(
            "order_item",
            "order_id product_id quantity price_at_purchase",
            *((*line, products[line[1] - 1][2]) for line in order_items),
        ),
        "payment": build_table(
            "payment",
            "order_id payment_method payment_status payment_date",
            *zip(range(1, 7), methods, payment_statuses, dates),
        ),
        "shipment": build_table(
            "shipment",
            "order_id courier_name tracking_number shipment_status delivery_date",
            (1, "Van", "PARCEL1", "delivered", dates[0] + timedelta(days=4)),
            (2, "Bike", "PARCEL2", "in_transit", None),
            (3, "Bike", "PARCEL3", "returned", None),
            *((n, "Barge", f"PARCEL{n}", "pending", None) for n in (4, 5, 6)),
        ),
        "review": build_table(
            "review", "user_id product_id rating", *reviews, review_date=NOON
        ),
    }


def crowded_shop(seed: int, request_count: int = 1500) -> Tables:
    """Generate small tables and a large, dirty request log in which nearly all requests contend for the same rows.

    The tables satisfy their constraints but include edge cases: IDs beyond 32 bits, tied timestamps, duplicate cart
    lines and orders without lines. Keys are skewed: the lowest ID of each entity gets about a third of the requests.
    """
    rng = _RandomDataGenerator(seed)
    tables = _generate_dense_tables(rng)
    log = []
    while len(log) < request_count:
        kind = rng.choice(_WEIGHTED_REQUEST_KINDS)
        log.append(_generate_request(rng, kind, len(log)))
        header_seq = log[-1]["seq"]
        for _ in range(rng.randrange(4) if kind == "import_order" else 0):
            log.append(
                _generate_request(rng, "import_line", len(log))
                | {"parent_seq": rng.mostly(header_seq, None, 3)}
            )
    log += rng.sample(log, len(log) // 20)
    rng.shuffle(log)
    return tables | {"request_log": log}


_LARGE_ID_OFFSET = 2**32
_ID_RANGES = {
    "user_id": 26,
    "seller_id": 10,
    "category_id": 8,
    "product_id": 22,
    "order_id": 32,
}
_WEIGHTED_REQUEST_KINDS = [
    *REQUEST_KINDS,
    *["cart_add"] * 5,
    *["checkout", "stock_delta"] * 3,
    *[
        "set_payment",
        "set_shipment",
        "set_price",
        "new_product",
        "new_user",
        "cart_remove",
        "CHECKOUT",
    ],
]


class _RandomDataGenerator(random.Random):
    def mostly(self, default: object, *edge_cases: object) -> object:
        return default if self.random() > 0.08 else self.choice(edge_cases)

    def id(self, id_count: int) -> int:
        return _LARGE_ID_OFFSET + (
            0 if self.random() < 0.3 else self.randrange(id_count)
        )

    def time(self) -> datetime:
        return NOON + timedelta(
            days=self.randrange(-60, 16, 5),
            hours=self.choice([0, 11]),
            microseconds=self.randrange(2),
        )

    def price(self) -> Decimal:
        return Decimal(self.choice(["0.01", "5.00", "5.01", "10.00", "19.95"]))

    def email(self) -> str:
        return f"{self.choice('aaA')}{self.randrange(24)}@shop.test"


def _generate_dense_tables(rng: _RandomDataGenerator) -> Tables:
    def build_table(name: str, rows: list[dict]) -> list[dict]:
        timestamp_fields = [
            field for field in TABLES[name].fields if field.type == "timestamp"
        ]
        return [
            {TABLES[name].key: _LARGE_ID_OFFSET + index}
            | {
                field.name: rng.time() if field.required or rng.random() < 0.6 else None
                for field in timestamp_fields
            }
            | row
            for index, row in enumerate(rows)
        ]

    def make_product(index: int) -> dict:
        price = Decimal("30000000.00") if index == 5 else rng.price()
        stock = rng.choice([0, 3, 8, 30, 195, 230])
        names = {"product_name": rng.choice(["Jug", "jug", "Jug ", "Rug", "Mug"])}
        return {
            "seller_id": rng.id(6),
            "category_id": rng.id(6),
            "price": price,
            "stock_quantity": stock,
            **names,
        }

    def make_order() -> dict:
        return {
            "user_id": rng.id(9),
            "total_amount": rng.price(),
            "order_status": rng.choice(("pending", *schema.ORDER_STATUSES)),
        }

    def make_line_item() -> dict:
        return {
            "product_id": rng.id(9),
            "quantity": rng.randint(1, 4),
            "price_at_purchase": rng.price(),
        }

    def make_payment() -> dict:
        status = rng.choice(("pending", "pending", *schema.PAYMENT_STATUSES))
        return {
            "payment_method": rng.choice(schema.PAYMENT_METHODS),
            "payment_status": status,
        }

    def make_shipment(index: int) -> dict:
        status = rng.choice(schema.SHIPMENT_STATUSES)
        return {
            "courier_name": rng.choice(["Van", "van", "Bike"]),
            "tracking_number": f"P{index}",
            "shipment_status": status,
        }

    review_keys = sorted({(rng.id(16), rng.id(18)) for _ in range(50)})
    rows_by_table = {
        "category": [
            {"category_name": name}
            for name in (
                "Smart Devices",
                "smart devices",
                "Pots",
                "Pots ",
                "Rugs",
                "Tea",
                "Oil",
            )
        ],
        "seller": [
            {
                "seller_name": "Stall",
                "contact_email": f"a{n}@shop.test",
                "rating": rng.choice([None, 4]),
            }
            for n in range(7)
        ],
        "shop_user": [
            {"name": rng.choice(["Ann", " Ann", "安"]), "email": f"a{n}@shop.test"}
            for n in range(18)
        ],
        "product": [make_product(index) for index in range(16)],
        "cart": [{"user_id": _LARGE_ID_OFFSET + index} for index in range(15)],
        "cart_item": [{"cart_id": rng.id(15), **make_line_item()} for _ in range(30)],
        "shop_order": [make_order() for _ in range(30)],
        "order_item": [{"order_id": rng.id(30), **make_line_item()} for _ in range(40)],
        "payment": [
            {"order_id": _LARGE_ID_OFFSET + index, **make_payment()}
            for index in range(20)
        ],
        "shipment": [
            {"order_id": _LARGE_ID_OFFSET + index, **make_shipment(index)}
            for index in (0, *range(3, 22))
        ],
        "review": [
            {"product_id": product_id, "user_id": user_id, "rating": rng.randint(1, 5)}
            for product_id, user_id in review_keys
        ],
        "notification": [
            {
                "user_id": _LARGE_ID_OFFSET + n % 18 * (n < 24),
                "event_type": "order_delivered",
                "message": "Earlier news",
            }
            | {"is_read": (True, False, None)[n % 3]}
            for n in range(60)
        ],
        "product_price_audit": [
            {
                "product_id": rng.id(12),
                "old_price": rng.mostly(rng.price(), None),
                "new_price": rng.price(),
            }
            for _ in range(50)
        ],
    }
    return {name: build_table(name, rows) for name, rows in rows_by_table.items()}


def _generate_request(rng: _RandomDataGenerator, kind: str, index: int) -> dict:
    statuses = {
        "set_payment": schema.PAYMENT_STATUSES,
        "set_shipment": schema.SHIPMENT_STATUSES,
    }
    quantity_ranges = {
        "stock_delta": (-12, 14),
        "set_stock": (-2, 20),
        "cart_add": (-2, 4),
        "check_stock": (-1, 12),
    }
    values = {
        name: rng.mostly(rng.id(id_count), None, rng.id(id_count))
        for name, id_count in _ID_RANGES.items()
    } | {
        "actor": rng.choice(["web", None]),
        "quantity": rng.mostly(
            rng.randint(*quantity_ranges.get(kind, (1, 4))),
            None,
            0,
            -3,
            -100_000,
            2,
            900,
        ),
        "amount": rng.mostly(
            rng.price(), None, Decimal(0), Decimal("-0.01"), Decimal("40000000.00")
        ),
        "status": rng.mostly(
            rng.choice(statuses.get(kind, schema.ORDER_STATUSES)), None, "Pending", ""
        ),
        "payment_method": rng.mostly("upi", None, "UPI"),
        "courier_name": rng.mostly("Van", None, "v" * 256),
        "rating": rng.mostly(rng.randint(1, 5), None, 0, 6),
        "comment": rng.choice([None, "", "Fine\n🙂"]),
        "payload": _generate_payload(rng),
    }
    columns = ("actor", *REQUEST_KINDS.get(kind, ("user_id",)))
    return {"seq": 7 * index + 1, "ts": rng.time(), "kind": kind} | {
        name: values.get(name) for name in columns
    }


def _generate_payload(rng: _RandomDataGenerator) -> str | None:
    def make_name() -> object:
        return rng.mostly("Zoë", None, "", "🌿" * 255, "🌿" * 256)

    form = {
        "name": make_name(),
        "seller_name": make_name(),
        "product_name": make_name(),
        "email": rng.mostly(rng.email(), None),
        "contact_email": rng.mostly(rng.email(), None),
        "phone": rng.mostly("1" * 20, None, "1" * 21),
        "rating": rng.choice(
            [
                "4.5",
                " 4.995 ",
                "+3",
                ".5",
                "-0.004",
                "5.",
                None,
                "5.005",
                "9.995",
                "4,5",
            ]
        ),
        "price": rng.mostly(
            rng.choice(["5", "0.005"]), None, "0.004", "1e3", "99999999.995", "5\n", "."
        ),
        "stock_quantity": rng.mostly(
            rng.choice(["6", " +20 "]), None, "-1", "2.0", "2147483648", "٣"
        ),
    }
    payload = json.dumps(
        {key: value for key, value in form.items() if rng.random() > 0.04}
    )
    return rng.mostly(
        payload, None, payload[:-3], f"{payload} and more", f"[{payload}]", "null", ""
    )
