"""Validate incoming requests, one constraint type at a time.

A load reports only a request's first violation. Each check here evaluates one constraint type independently,
so the sender can be given a complete list of errors. The constraints are those declared in the schema.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from stallwise.functions.conditions import (
    first_match,
    violates_allowed_values,
    in_constants,
    out_of_range,
    exceeds_max_length,
)
from stallwise.functions.payload import (
    PARSED_PAYLOAD,
    raw_field_value,
    typed_field_value,
    field_type_error,
)
from stallwise.operators.frames import derive, lookup_join, summarize, union_all
from stallwise.schema import INSERT_TABLE_BY_KIND, PAYLOAD_FIELDS, TABLES, Field
from stallwise.sources.store import Source, Store


def _get_field(qualified_name: str, required: bool = False) -> Field:
    table, name = qualified_name.split(".")
    return replace(TABLES[table][name], required=required)


# Maps each log column to the field whose constraints it must satisfy, by request kind. The cart_add quantity
# is a delta rather than an absolute value, so it has no range constraint.
_LOG_COLUMNS = {
    "new_product": {
        "seller_id": _get_field("product.seller_id", required=True),
        "category_id": _get_field("product.category_id", required=True),
    },
    "new_review": {
        "product_id": _get_field("review.product_id", required=True),
        "user_id": _get_field("review.user_id", required=True),
        "rating": _get_field("review.rating", required=True),
    },
    "cart_add": {
        "user_id": _get_field("cart.user_id", required=True),
        "product_id": _get_field("cart_item.product_id", required=True),
        "quantity": Field("quantity", "int", required=True),
    },
    "cart_set": {"quantity": _get_field("cart_item.quantity")},
    "checkout": {
        "user_id": Field("user_id", "bigint", required=True),
        "payment_method": _get_field("payment.payment_method", required=True),
        "courier_name": _get_field("shipment.courier_name", required=True),
    },
    "import_order": {
        "user_id": _get_field("shop_order.user_id", required=True),
        "amount": _get_field("shop_order.total_amount", required=True),
        "status": _get_field("shop_order.order_status"),
        "payment_method": _get_field("payment.payment_method"),
        "courier_name": _get_field("shipment.courier_name"),
    },
    "import_line": {
        "parent_seq": Field(
            "parent_seq", "bigint", required=True, parent="request_log"
        ),
        "product_id": _get_field("order_item.product_id", required=True),
        "quantity": _get_field("order_item.quantity", required=True),
        "amount": _get_field("order_item.price_at_purchase", required=True),
    },
    "set_payment": {"status": _get_field("payment.payment_status")},
    "set_shipment": {"status": _get_field("shipment.shipment_status")},
    "set_total": {"amount": _get_field("shop_order.total_amount")},
    "set_stock": {"quantity": _get_field("product.stock_quantity")},
    "set_price": {"amount": _get_field("product.price")},
}

_UNIQUE_RULES = {
    "new_user": "shop_user.email",
    "new_seller": "seller.contact_email",
    "new_review": "review.product_user",
}


@dataclass(frozen=True)
class _RequestInput:
    """An input field of one request kind, read from a log column or from the payload."""

    kind: str
    name: str
    rules: Field
    in_payload: bool

    @property
    def value(self) -> str:
        return typed_field_value(self.rules) if self.in_payload else self.name


def check_not_null(spark: SparkSession, source: Source) -> DataFrame:
    """Find required values that are null or omitted. A malformed payload is reported instead of its fields."""

    def build_missing_expr(field: _RequestInput) -> str | None:
        if not field.rules.required:
            return None
        if field.in_payload:
            return f"IF(form IS NOT NULL AND {raw_field_value(field.rules)} IS NULL, true, NULL)"
        return f"nvl2({'form' if field.name == 'payload' else field.name}, NULL, true)"

    return _collect_violations(
        Store.open(spark, source), "is_missing", build_missing_expr
    ).drop("is_missing")


def check_ranges(spark: SparkSession, source: Source) -> DataFrame:
    """Find out-of-range prices, quantities, totals and ratings. Nulls and unparseable numbers pass."""

    def build_bad_value_expr(field: _RequestInput) -> str | None:
        violation_expr = f"IF({out_of_range(field.rules, field.value)}, CAST({field.value} AS DECIMAL(12,2)), NULL)"
        return violation_expr if field.rules.bounds else None

    return _collect_violations(
        Store.open(spark, source), "bad_value", build_bad_value_expr
    )


def check_domains(spark: SparkSession, source: Source) -> DataFrame:
    """Find statuses and payment methods that do not exactly match an allowed value. Nulls pass."""

    def build_bad_value_expr(field: _RequestInput) -> str | None:
        return (
            f"IF({violates_allowed_values(field.rules, field.value)}, {field.value}, NULL)"
            if field.rules.values
            else None
        )

    return _collect_violations(
        Store.open(spark, source), "bad_value", build_bad_value_expr
    )


def check_type_bounds(spark: SparkSession, source: Source) -> DataFrame:
    """Find free text that exceeds its column's max length, and payload numbers that are unparseable or overflow."""

    def build_error_expr(field: _RequestInput) -> str | None:
        if field.in_payload:
            return field_type_error(field.rules)
        is_free_text = field.rules.max_length and not field.rules.values
        return (
            first_match(too_long=exceeds_max_length(field.rules, field.value))
            if is_free_text
            else None
        )

    return _collect_violations(Store.open(spark, source), "problem", build_error_expr)


def check_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find foreign keys with no stored parent row, and order lines with no header in the log. Nulls pass."""
    store = Store.open(spark, source)

    def get_parent_keys(field_name: str, parent_table: str) -> DataFrame:
        parent_df = store[parent_table]
        if parent_table == "request_log":
            parent_df = (
                parent_df.filter("kind = 'import_order'").select("seq").distinct()
            )
        return parent_df.selectExpr(
            f"'{field_name}' AS field_name", f"{TABLES[parent_table].key} AS missing_id"
        )

    parent_by_field = {
        field.name: field.rules.parent
        for field in _iter_request_inputs()
        if field.rules.parent
    }
    parent_keys_df = union_all(
        get_parent_keys(name, parent) for name, parent in parent_by_field.items()
    )
    references_df = _validate_inputs(
        store, "missing_id", lambda field: field.value if field.rules.parent else None
    )
    orphans_df = references_df.join(
        parent_keys_df, ["field_name", "missing_id"], "left_anti"
    )
    return store.unhandled(orphans_df.select("seq", "kind", "field_name", "missing_id"))


def check_primary_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find new customers, sellers and products whose id is null, already stored, or used by an earlier request."""
    store = Store.open(spark, source)
    tables = {kind: TABLES[INSERT_TABLE_BY_KIND[kind]] for kind in PAYLOAD_FIELDS}
    incoming_df = (
        store["request_log"]
        .filter(in_constants("kind", tables))
        .selectExpr(
            "seq",
            f"{_case_by_kind_sql({kind: repr(table.name) for kind, table in tables.items()})} AS table_name",
            f"{_case_by_kind_sql({kind: table.key for kind, table in tables.items()})} AS key_value",
        )
    )
    existing_df = union_all(
        store[table.name].selectExpr(
            f"'{table.name}' AS table_name", f"{table.key} AS key_value"
        )
        for table in tables.values()
    )
    validated_df = derive(
        _flag_key_conflicts(incoming_df, existing_df),
        problem="nvl2(key_value, problem, 'null_key')",
    )
    return store.unhandled(
        validated_df.filter("problem IS NOT NULL").select(
            "seq", "table_name", "key_value", "problem"
        )
    )


def check_unique(spark: SparkSession, source: Source) -> DataFrame:
    """Find emails and reviews that duplicate a stored row or an earlier request."""
    store = Store.open(spark, source)
    tables = {kind: TABLES[INSERT_TABLE_BY_KIND[kind]] for kind in _UNIQUE_RULES}

    def build_unique_key_expr(kind: str, from_payload: bool) -> str:
        (columns,) = tables[kind].unique
        parts = (
            raw_field_value(tables[kind][name]) if from_payload else f"string({name})"
            for name in columns
        )
        return " || '/' || ".join(parts)

    incoming_df = derive(
        store["request_log"].filter(in_constants("kind", tables)), form=PARSED_PAYLOAD
    ).selectExpr(
        "seq",
        f"{_case_by_kind_sql({kind: repr(rule) for kind, rule in _UNIQUE_RULES.items()})} AS rule_name",
        f"{_case_by_kind_sql({kind: build_unique_key_expr(kind, kind in PAYLOAD_FIELDS) for kind in tables})} AS value",
    )
    existing_df = union_all(
        store[tables[kind].name].selectExpr(
            f"'{rule}' AS rule_name", f"{build_unique_key_expr(kind, False)} AS value"
        )
        for kind, rule in _UNIQUE_RULES.items()
    )
    return store.unhandled(
        _flag_key_conflicts(incoming_df, existing_df)
        .filter("problem IS NOT NULL")
        .select("seq", "rule_name", "problem")
    )


def _iter_request_inputs() -> Iterator[_RequestInput]:
    for kind, columns in _LOG_COLUMNS.items():
        for name, rules in columns.items():
            yield _RequestInput(kind, name, rules, in_payload=False)
    for kind, field_names in PAYLOAD_FIELDS.items():
        yield _RequestInput(
            kind, "payload", Field("payload", "string", required=True), in_payload=False
        )
        for name in field_names:
            yield _RequestInput(
                kind, name, TABLES[INSERT_TABLE_BY_KIND[kind]][name], in_payload=True
            )


def _collect_violations(
    store: Store, output_column: str, build_expr: Callable[[_RequestInput], str | None]
) -> DataFrame:
    """Return violations for unprocessed requests. Deduplicate after validation so only violations are shuffled."""
    return store.unhandled(_validate_inputs(store, output_column, build_expr))


def _validate_inputs(
    store: Store, output_column: str, build_expr: Callable[[_RequestInput], str | None]
) -> DataFrame:
    """Return one row per input whose ``build_expr`` expression is not null, in a single scan of the log."""
    field_exprs = [
        (field, expr) for field in _iter_request_inputs() if (expr := build_expr(field))
    ]
    structs_by_kind = {
        kind: ", ".join(
            f"struct('{field.name}' AS field_name, {expr} AS {output_column})"
            for field, expr in field_exprs
            if field.kind == kind
        )
        for kind in dict.fromkeys(field.kind for field, _ in field_exprs)
    }
    return (
        derive(
            store["request_log"].filter(in_constants("kind", structs_by_kind)),
            form=PARSED_PAYLOAD,
        )
        .selectExpr(
            "seq",
            "kind",
            f"inline({_case_by_kind_sql({kind: f'array({structs})' for kind, structs in structs_by_kind.items()})})",
        )
        .filter(f"{output_column} IS NOT NULL")
    )


def _case_by_kind_sql(exprs_by_kind: dict[str, str]) -> str:
    branches = " ".join(
        f"WHEN '{kind}' THEN {expr}" for kind, expr in exprs_by_kind.items()
    )
    return f"CASE kind {branches} END"


def _flag_key_conflicts(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Add ``problem`` for conflicts on ``existing_df``'s columns. Stored rows have priority, then lowest ``seq``."""
    key_stats_df = summarize(
        union_all([incoming_df, existing_df]),
        *existing_df.columns,
        is_stored="any(seq IS NULL)",
        first_seq="min(seq)",
    )
    return derive(
        lookup_join(incoming_df, key_stats_df, existing_df.columns),
        problem=first_match(stored_clash="is_stored", batch_clash="seq > first_seq"),
    )
