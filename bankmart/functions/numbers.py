"""Numeric column expressions. Amounts use decimals because doubles round ties unreliably."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from bankmart.functions.text import matches

MONEY_TYPE = "decimal(12,2)"
WIDE_MONEY_TYPE = "decimal(18,2)"
_MONEY_INTEGER_DIGITS = 10


def is_number(text: Column) -> Column:
    """Check whether a string is ASCII digits with an optional sign and at most one decimal point."""
    return matches(text, r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)")


def parse_amount(text: Column, scale: int = 2) -> Column:
    """Parse an amount such as ``12,345.60``, rounding half away from zero to ``scale`` places.

    Return null if the value is not a plain number or overflows the money type.
    """
    cleaned = F.replace(F.trim(text), F.lit(","))
    rounded = cleaned.try_cast(f"decimal({_MONEY_INTEGER_DIGITS + scale},{scale})")
    return F.when(is_number(cleaned), rounded).cast(MONEY_TYPE)


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row. Return null if any condition is null."""
    return sum(condition.cast("int") for condition in conditions)


def rounded_quotient(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide and round once, half away from zero. Return null if ``denominator`` is not positive.

    Decimal division would round to its own scale first, which can cause double-rounding errors.
    """
    scale_factor = 10**scale
    adjusted_numerator = F.abs(numerator) * (2 * scale_factor) + denominator
    scaled_quotient = F.call_function(
        "div", adjusted_numerator, F.when(denominator > 0, denominator * 2)
    )
    return (
        F.when(numerator < 0, -scaled_quotient)
        .otherwise(scaled_quotient)
        .cast("decimal(20,0)")
        / scale_factor
    )


def percentage(count: Column, total: Column) -> Column:
    """Return ``count`` as a percentage of ``total``, rounded to one decimal place."""
    return rounded_quotient(count * 100, total, 1).cast("decimal(4,1)")
