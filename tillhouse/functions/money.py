"""Derive sale amounts from price and quantity, and round them to decimals."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide

TAX_PERCENT = 5

# Sums of rounded amounts are exact and independent of row order.
MONEY_SUM_TYPE = "decimal(28,4)"


def derive_amounts(unit_price: Column, quantity: Column) -> dict[str, Column]:
    """Return the derived amounts as doubles, keyed by mart column name.

    The order of floating-point operations affects the last bit, and therefore how ties are rounded later.
    """
    cogs = unit_price * quantity
    tax = cogs / 100 * TAX_PERCENT
    total = cogs + tax
    return {
        "tax": tax,
        "total": total,
        "cogs": cogs,
        "gross_margine_percentage": try_divide(total - cogs, total) * 100,
        "gross_income": tax,
    }


def is_finite(value: Column) -> Column:
    """Return false for infinities and for NaN, which Spark orders above all other values."""
    return F.abs(value) < float("inf")


def to_decimal(value: Column, decimal_type: str) -> Column:
    """Round a double's shortest decimal form half away from zero; return null if it is non-finite or overflows."""
    return value.try_cast(decimal_type)


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of amounts or subtotals, or null if there are no values."""
    return F.sum(amount).cast(MONEY_SUM_TYPE)


def growth_rate(amount: Column, previous_amount: Column) -> Column:
    """Return the change from `previous_amount` relative to its absolute value, or null if it is null or 0."""
    return try_divide(
        (amount - previous_amount).cast("double"), F.abs(previous_amount).cast("double")
    )
