"""SQL expression builders for exact decimal arithmetic. Monetary values are never cast to double."""

from __future__ import annotations

LINE_TOTAL = "quantity * price_at_purchase"

# Maximum allowed difference between an order's total and the sum of its line items.
TOTAL_TOLERANCE = "0.01"


def cast_amount(amount: str) -> str:
    """Cast an amount to the decimal type used for reported totals."""
    return f"CAST({amount} AS DECIMAL(38,2))"


def cast_amount_or_zero(amount: str) -> str:
    return cast_amount(f"coalesce({amount}, 0)")


def totals_mismatch(recorded_total: str, calculated_total: str) -> str:
    return f"abs({recorded_total} - {calculated_total}) > {TOTAL_TOLERANCE}"


def rounded_ratio(
    numerator: str, denominator: str, precision: int, places: int = 2
) -> str:
    """Divide an amount by an integer and round the exact quotient once, half away from zero.

    Spark's decimal division already rounds, and double rounding can be off by a cent. To avoid this, the
    quotient is first truncated one digit past ``places``. Division by zero returns null.
    """
    scale_factor = 10 ** (places + 1)
    dividend = f"(CAST({numerator} AS DECIMAL(32,2)) * {scale_factor})"
    divisor = f"CAST(nullif({denominator}, 0) AS DECIMAL(30,0))"
    truncated = f"({dividend} - {dividend} % {divisor}) / {divisor} / {scale_factor}"
    return f"CAST(round({truncated}, {places}) AS DECIMAL({precision},{places}))"


def percentage(part: str, total: str) -> str:
    return rounded_ratio(f"100 * {part}", total, precision=5)


def percent_of_total(count: str) -> str:
    """Compute each row's percentage of the sum over all rows.

    The window is unpartitioned, so use this only on small results with one row per enumerated value.
    """
    return percentage(count, f"sum({count}) OVER ()")


def mean_rating(rating_sum: str, review_count: str) -> str:
    """Compute the average rating to two decimal places, or 0 if there are no reviews."""
    return f"coalesce({rounded_ratio(rating_sum, review_count, precision=3)}, 0.00)"
