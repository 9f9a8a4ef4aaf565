"""Monetary and ratio expressions. Amounts use exact decimals; only means and rates use doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    floor,
    lit,
    nanvl,
    product,
    try_divide,
    when,
)

from coverhouse.functions import ColumnOrName, as_column

MONEY_TOTAL_TYPE = "decimal(38,2)"


def money_sum(amount: ColumnOrName) -> Column:
    """Return a group's exact decimal sum, or null if it has no non-null amounts."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def money_or_zero(amount: ColumnOrName) -> Column:
    return coalesce(amount, lit(0)).cast(MONEY_TOTAL_TYPE)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient as a double, or null if the denominator is zero."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    return ratio(numerator, denominator) * 100


def integer_divide(amount: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return call_function("div", as_column(amount), as_column(divisor))


def truncate(amount: ColumnOrName) -> Column:
    return integer_divide(amount, lit(1))


def growth_factor(rate_percent: ColumnOrName) -> Column:
    """Convert a percentage rate to a growth factor, e.g. 1.50 becomes 1.015."""
    return (as_column(rate_percent) + 100).cast("double") / 100


def zero_if_total_loss(growth_product: Column) -> Column:
    """Replace NaN with zero to handle an overflow (infinity) multiplied by a total loss (zero)."""
    return nanvl(growth_product, lit(0.0))


def compound_growth(rate_percent: ColumnOrName) -> Column:
    """Compound a group's percentage rates into a single growth factor."""
    return zero_if_total_loss(product(growth_factor(rate_percent)))


def parse_integer(value: ColumnOrName, data_type: str = "bigint") -> Column:
    """Parse a float-formatted integer ID: '123.0' and '1.23E2' become 123; '1.5' becomes null."""
    decimal_value = as_column(value).try_cast("decimal(38,10)")
    return when(
        decimal_value == floor(decimal_value), decimal_value.try_cast(data_type)
    )
