"""The shop's data model: table schemas, constraints, enum values and request kinds.

Readers, loaders, quality checks and deletes are all driven by these declarations.
"""

from __future__ import annotations

from dataclasses import dataclass

MONEY = "decimal(10,2)"
RATING = "decimal(3,2)"

# Upper bound for stock levels and line item quantities.
MAX_QUANTITY = 2**31 - 1

# Default for timestamp columns: the timestamp of the request that inserts the row.
REQUEST_TIME = "ts"

# Allowed values for the status, payment method and event type columns.
ORDER_STATUSES = ("pending", "confirmed", "shipped", "delivered", "cancelled")
PAYMENT_METHODS = (
    "credit_card",
    "debit_card",
    "upi",
    "net_banking",
    "cash_on_delivery",
)
PAYMENT_STATUSES = ("pending", "completed", "failed", "refunded")
SHIPMENT_STATUSES = (
    "pending",
    "in_transit",
    "out_for_delivery",
    "delivered",
    "returned",
)
EVENT_TYPES = (
    "order_placed",
    "payment_received",
    "shipment_dispatched",
    "order_delivered",
)


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints. ``bounds`` and ``default`` are SQL fragments."""

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    bounds: str | None = None
    values: tuple[str, ...] = ()
    default: str | None = None
    parent: str | None = None
    cascades: bool = False


@dataclass(frozen=True)
class Table:
    """A table definition. The first field is the primary key, and ``unique`` lists additional unique constraints."""

    name: str
    comment: str
    fields: tuple[Field, ...]
    unique: tuple[tuple[str, ...], ...] = ()

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def __getitem__(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


def _primary_key_field(name: str) -> Field:
    return Field(name, "bigint", required=True)


def _foreign_key_field(name: str, parent_table: str, cascades: bool = False) -> Field:
    """Build a foreign key field: ON DELETE CASCADE if ``cascades`` is set, otherwise ON DELETE RESTRICT."""
    return Field(name, "bigint", required=True, parent=parent_table, cascades=cascades)


def _name_field(name: str) -> Field:
    return Field(name, "string", required=True, max_length=255)


def _enum_field(
    name: str, allowed_values: tuple[str, ...], default: str | None = None
) -> Field:
    return Field(
        name,
        "string",
        required=True,
        max_length=50,
        values=allowed_values,
        default=default,
    )


def _timestamp_field(name: str, required: bool = False) -> Field:
    return Field(name, "timestamp", required=required, default=REQUEST_TIME)


_STORED_TABLE_DEFS = (
    Table(
        "category",
        "Product classes",
        (
            _primary_key_field("category_id"),
            _name_field("category_name"),
            Field("description", "string"),
            _timestamp_field("created_at"),
        ),
        unique=(("category_name",),),
    ),
    Table(
        "seller",
        "Vendors and their ratings",
        (
            _primary_key_field("seller_id"),
            _name_field("seller_name"),
            _name_field("contact_email"),
            Field("rating", RATING, bounds="BETWEEN 0 AND 5", default="0"),
            _timestamp_field("created_at"),
        ),
        unique=(("contact_email",),),
    ),
    Table(
        "shop_user",
        "Customers",
        (
            _primary_key_field("user_id"),
            _name_field("name"),
            _name_field("email"),
            Field("phone", "string", max_length=20),
            Field("address", "string"),
            _timestamp_field("created_at"),
        ),
        unique=(("email",),),
    ),
    Table(
        "product",
        "Listings with their current price and stock",
        (
            _primary_key_field("product_id"),
            _foreign_key_field("seller_id", "seller"),
            _foreign_key_field("category_id", "category"),
            _name_field("product_name"),
            Field("description", "string"),
            Field("price", MONEY, required=True, bounds="> 0"),
            Field("stock_quantity", "int", required=True, bounds=">= 0", default="0"),
            Field("image_url", "string", max_length=500),
            _timestamp_field("created_at"),
            _timestamp_field("updated_at"),
        ),
    ),
    Table(
        "cart",
        "Carts, at most one per customer",
        (
            _primary_key_field("cart_id"),
            _foreign_key_field("user_id", "shop_user", cascades=True),
            _timestamp_field("created_date", required=True),
            _timestamp_field("updated_at"),
        ),
        unique=(("user_id",),),
    ),
    Table(
        "cart_item",
        "Cart lines",
        (
            _primary_key_field("cart_item_id"),
            _foreign_key_field("cart_id", "cart", cascades=True),
            _foreign_key_field("product_id", "product"),
            Field("quantity", "int", required=True, bounds="> 0"),
            _timestamp_field("added_at"),
        ),
    ),
    Table(
        "shop_order",
        "Orders with their total as entered",
        (
            _primary_key_field("order_id"),
            _foreign_key_field("user_id", "shop_user"),
            _timestamp_field("order_date", required=True),
            Field("total_amount", MONEY, required=True, bounds=">= 0"),
            _enum_field("order_status", ORDER_STATUSES, default="'pending'"),
            _timestamp_field("updated_at"),
        ),
    ),
    Table(
        "order_item",
        "Order lines at the price paid",
        (
            _primary_key_field("order_item_id"),
            _foreign_key_field("order_id", "shop_order", cascades=True),
            _foreign_key_field("product_id", "product"),
            Field("quantity", "int", required=True, bounds="> 0"),
            Field("price_at_purchase", MONEY, required=True, bounds="> 0"),
        ),
    ),
    Table(
        "payment",
        "Payments, at most one per order",
        (
            _primary_key_field("payment_id"),
            _foreign_key_field("order_id", "shop_order"),
            _enum_field("payment_method", PAYMENT_METHODS),
            _enum_field("payment_status", PAYMENT_STATUSES, default="'pending'"),
            _timestamp_field("payment_date", required=True),
        ),
        unique=(("order_id",),),
    ),
    Table(
        "shipment",
        "Shipments, at most one per order",
        (
            _primary_key_field("shipment_id"),
            _foreign_key_field("order_id", "shop_order"),
            _name_field("courier_name"),
            _name_field("tracking_number"),
            _enum_field("shipment_status", SHIPMENT_STATUSES, default="'pending'"),
            Field("delivery_date", "timestamp"),
            _timestamp_field("created_at"),
        ),
        unique=(("order_id",), ("tracking_number",)),
    ),
    Table(
        "review",
        "Star ratings, at most one per product and customer",
        (
            _primary_key_field("review_id"),
            _foreign_key_field("product_id", "product", cascades=True),
            _foreign_key_field("user_id", "shop_user", cascades=True),
            Field("rating", "int", required=True, bounds="BETWEEN 1 AND 5"),
            Field("comment", "string"),
            _timestamp_field("review_date", required=True),
        ),
        unique=(("product_id", "user_id"),),
    ),
)

_LOG_TABLE_DEFS = (
    Table(
        "notification",
        "Messages to customers about their orders",
        (
            _primary_key_field("notification_id"),
            _foreign_key_field("user_id", "shop_user", cascades=True),
            _enum_field("event_type", EVENT_TYPES),
            Field("message", "string", required=True),
            _timestamp_field("timestamp", required=True),
            Field("is_read", "boolean", default="false"),
        ),
    ),
    Table(
        "product_price_audit",
        "Price changes; rows outlive their product",
        (
            _primary_key_field("audit_id"),
            Field("product_id", "bigint", required=True),
            Field("old_price", MONEY),
            Field("new_price", MONEY),
            Field("changed_by", "string", max_length=255),
            _timestamp_field("changed_at"),
        ),
    ),
)

REQUEST_LOG = Table(
    "request_log",
    "Unchecked requests; rows with one seq are copies of one request",
    (
        _primary_key_field("seq"),
        Field("ts", "timestamp", required=True),
        Field("kind", "string", required=True),
        Field("actor", "string"),
        Field("user_id", "bigint"),
        Field("seller_id", "bigint"),
        Field("category_id", "bigint"),
        Field("product_id", "bigint"),
        Field("order_id", "bigint"),
        Field("parent_seq", "bigint"),
        Field("quantity", "int"),
        Field("amount", MONEY),
        Field("status", "string"),
        Field("payment_method", "string"),
        Field("courier_name", "string"),
        Field("rating", "int"),
        Field("comment", "string"),
        Field("payload", "string"),
    ),
)

FOLLOWUP_LOG = Table(
    "followup_log",
    "Unchecked requests about new orders; parent_seq names the checkout or import that asked for the order",
    tuple(
        REQUEST_LOG[name]
        for name in (
            "seq",
            "ts",
            "kind",
            "actor",
            "order_id",
            "parent_seq",
            "amount",
            "status",
        )
    ),
)

INSERTED_ORDERS_TABLE = "inserted_order"

_METADATA_TABLE_DEFS = (
    Table(
        "request_outcome",
        "What became of every request that a job has handled",
        (
            _primary_key_field("seq"),
            Field("kind", "string"),
            Field("outcome", "string"),
        ),
    ),
    Table(
        "rejected_request",
        "Requests that had no effect, as sent, with the reason",
        (*REQUEST_LOG.fields, Field("reason", "string")),
    ),
    Table(
        INSERTED_ORDERS_TABLE,
        "Every order that a job has inserted, as it was then, with the number of that run",
        (
            *next(
                table for table in _STORED_TABLE_DEFS if table.name == "shop_order"
            ).fields,
            Field("run_no", "bigint"),
        ),
    ),
    Table(
        "loaded_file",
        "Every state in which a file was loaded; states that only add to each other share a delivery number",
        (
            *(Field(name, "string") for name in ("file_path", "table_name")),
            *(Field(name, "bigint") for name in ("delivery", "file_size")),
            Field("file_modification_time", "timestamp"),
            _timestamp_field("loaded_at"),
        ),
    ),
    Table(
        "loaded_record",
        "A digest of every record taken in from a file, numbered where the file repeats it",
        (
            *(Field(name, "string") for name in ("file_path", "table_name")),
            *(Field(name, "bigint") for name in ("delivery", "digest", "occurrence")),
        ),
    ),
    Table(
        "rejected_row",
        "Rows that a bulk change could not insert, update or delete, as JSON, with the rule in the way",
        (
            Field("row_id", "bigint"),
            *(
                Field(name, "string")
                for name in ("table_name", "change", "reason", "content")
            ),
            _timestamp_field("rejected_at"),
        ),
    ),
    Table(
        "skipped_shipment",
        "Pending shipments that the latest dispatch had to leave",
        (
            _primary_key_field("shipment_id"),
            Field("order_id", "bigint"),
            Field("reason", "string"),
        ),
    ),
)

TABLES = {
    table.name: table
    for table in (
        *_STORED_TABLE_DEFS,
        *_LOG_TABLE_DEFS,
        REQUEST_LOG,
        FOLLOWUP_LOG,
        *_METADATA_TABLE_DEFS,
    )
}

# In dependency order: parent tables precede their children.
STORED_TABLES = tuple(table.name for table in _STORED_TABLE_DEFS)
LOG_TABLES = tuple(table.name for table in _LOG_TABLE_DEFS)

# Request log columns used by each request kind.
REQUEST_KINDS = {
    "new_user": ("user_id", "payload"),
    "new_seller": ("seller_id", "payload"),
    "new_product": ("product_id", "seller_id", "category_id", "payload"),
    "new_review": ("product_id", "user_id", "rating", "comment"),
    "cart_add": ("user_id", "product_id", "quantity"),
    "cart_set": ("user_id", "product_id", "quantity"),
    "cart_remove": ("user_id", "product_id"),
    "check_stock": ("product_id", "quantity"),
    "checkout": ("user_id", "payment_method", "courier_name"),
    "import_order": ("user_id", "amount", "status", "payment_method", "courier_name"),
    "import_line": ("parent_seq", "product_id", "quantity", "amount"),
    "set_payment": ("order_id", "status"),
    "set_shipment": ("order_id", "status"),
    "settle_payment": ("user_id",),
    "set_total": ("order_id", "amount"),
    "stock_delta": ("product_id", "quantity"),
    "set_stock": ("product_id", "quantity"),
    "set_price": ("product_id", "amount"),
    "delete_user": ("user_id",),
    "delete_seller": ("seller_id",),
    "delete_category": ("category_id",),
    "delete_product": ("product_id",),
    "delete_order": ("order_id",),
}

# Target table for each insert or delete request kind.
INSERT_TABLE_BY_KIND = {
    "new_user": "shop_user",
    "new_seller": "seller",
    "new_product": "product",
    "new_review": "review",
}
DELETE_TABLE_BY_KIND = {
    "delete_user": "shop_user",
    "delete_seller": "seller",
    "delete_category": "category",
    "delete_product": "product",
    "delete_order": "shop_order",
}

# Columns that arrive as strings in the JSON payload.
PAYLOAD_FIELDS = {
    "new_user": ("name", "email", "phone", "address"),
    "new_seller": ("seller_name", "contact_email", "rating"),
    "new_product": (
        "product_name",
        "description",
        "price",
        "stock_quantity",
        "image_url",
    ),
}

# Any other outcome is a rejection reason, meaning the request had no effect.
SUCCESS_OUTCOMES = (
    "accepted",
    "applied",
    "settled",
    "deleted",
    "available",
    "unavailable",
)


def get_request_columns(*kinds: str) -> list[str]:
    """Return the request log columns needed to process the given request kinds, in schema order."""
    required_columns = {"seq", "ts", "kind", "actor"}.union(
        *(REQUEST_KINDS[kind] for kind in kinds)
    )
    return [name for name in REQUEST_LOG.columns if name in required_columns]
