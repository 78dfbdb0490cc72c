"""SQL expression builders for predicates and CASE expressions."""

from __future__ import annotations

from collections.abc import Iterable

from stallwise.schema import SUCCESS_OUTCOMES, Field


def in_constants(expr: str, constants: Iterable[str]) -> str:
    """Build ``expr IN (...)`` for the library's own constants. Values are not escaped."""
    literals = ", ".join(f"'{constant}'" for constant in constants)
    return f"{expr} IN ({literals})"


def in_strings(expr: str, values: Iterable[str]) -> str:
    """Build ``expr IN (...)`` for arbitrary strings, or ``false`` if ``values`` is empty."""
    literals = ", ".join(f"string(X'{value.encode().hex()}')" for value in values)
    return f"({expr} IN ({literals}))" if literals else "false"


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with OR. The result is true or false, never null."""
    disjunction = " OR ".join(f"({condition})" for condition in conditions)
    return f"coalesce({disjunction or 'false'}, false)"


def first_match(*, otherwise: str | None = None, **conditions: str) -> str:
    """Build a CASE expression that returns the keyword of the first true condition, else ``otherwise``."""
    branches = " ".join(
        f"WHEN {condition} THEN '{label}'" for label, condition in conditions.items()
    )
    fallback = f"ELSE '{otherwise}' " if otherwise else ""
    return f"CASE {branches} {fallback}END"


def out_of_range(field: Field, expr: str) -> str:
    return f"NOT ({expr} {field.bounds})" if field.bounds else "false"


def violates_allowed_values(field: Field, expr: str) -> str:
    return f"NOT ({in_constants(expr, field.values)})" if field.values else "false"


def exceeds_max_length(field: Field, expr: str) -> str:
    return f"length({expr}) > {field.max_length}" if field.max_length else "false"


def violates_constraints(field: Field, expr: str, optional: bool = False) -> str:
    """Build a predicate that is true if ``expr`` violates any row-level constraint of ``field``."""
    is_missing = f"{expr} IS NULL" if field.required and not optional else "false"
    return any_of(
        [
            is_missing,
            out_of_range(field, expr),
            violates_allowed_values(field, expr),
            exceeds_max_length(field, expr),
        ]
    )


IS_SUCCESS = in_constants("outcome", SUCCESS_OUTCOMES)

# An active order is still expected to generate revenue; a revenue order has also been paid for or shipped.
IS_ACTIVE_ORDER = "order_status <> 'cancelled'"
IS_REVENUE_ORDER = "order_status NOT IN ('cancelled', 'pending')"
