"""Arithmetic on monetary amounts and quantities.

Amounts stay decimal for as long as possible, so totals do not depend on how the input is
partitioned. They are cast to double only in ratios and in final results.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from provender.functions.columns import ColumnOrName, as_column

ONE_CENT = Decimal("0.01")

# Source amounts have four decimal places, so this factor scales them to integers.
_INTEGER_SCALE_FACTOR = Decimal(10_000)
# Extra digits kept beyond the target precision. Smaller differences are floating-point noise.
_GUARD_DIGITS = 7


def zero_if_null(amount: ColumnOrName) -> Column:
    """Replace a null amount with 0."""
    return F.coalesce(as_column(amount), F.lit(0))


def total(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Aggregate: sum the rows matching ``where``, returning 0 instead of null."""
    amount = as_column(amount)
    return zero_if_null(F.sum(amount if where is None else F.when(where, amount)))


def deterministic_sum(amount: ColumnOrName) -> Column:
    """Aggregate: sum doubles as decimals, so the result does not depend on row order."""
    return total(as_column(amount).cast("decimal(38,12)"))


def safe_divide(
    numerator: ColumnOrName, denominator: ColumnOrName, times: int = 1
) -> Column:
    """Return ``times * numerator / denominator`` as a double, or null if the denominator is 0.

    Both operands are scaled to integers first, leaving the division as the only inexact step.
    Equal fractions then tie exactly, and a rate that lies on a threshold compares equal to it.
    """
    scaled_numerator = (
        as_column(numerator) * F.lit(_INTEGER_SCALE_FACTOR * times)
    ).cast("double")
    scaled_denominator = (as_column(denominator) * F.lit(_INTEGER_SCALE_FACTOR)).cast(
        "double"
    )
    return F.try_divide(scaled_numerator, scaled_denominator)


def exact_product(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Multiply two amounts, each scaled by 10,000, to compare fractions without rounding."""
    scaled_left, scaled_right = (
        as_column(amount) * F.lit(_INTEGER_SCALE_FACTOR) for amount in (left, right)
    )
    return scaled_left.cast("decimal(38,0)") * scaled_right.cast("decimal(38,0)")


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient if the denominator is positive, otherwise null."""
    return F.when(as_column(denominator) > 0, safe_divide(numerator, denominator))


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient as a percentage if the denominator is positive, otherwise null."""
    return F.when(as_column(denominator) > 0, signed_percent(numerator, denominator))


def signed_percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient as a percentage for a denominator of either sign, or null if it is 0."""
    return safe_divide(numerator, denominator, times=100)


def round_half_up(value: ColumnOrName, digits: int) -> Column:
    """Round half away from zero, even if floating-point error left the value just short of half."""
    return F.round(F.round(value, digits + _GUARD_DIGITS), digits)


def cents(amount: ColumnOrName) -> Column:
    """Round the amount to two decimal places."""
    return round_half_up(amount, 2)


def within_a_cent(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return whether two amounts differ by less than 0.01."""
    return F.round(F.abs(as_column(left) - as_column(right)), _GUARD_DIGITS) < F.lit(
        ONE_CENT
    )


def clamp(value: ColumnOrName, low: Column | float, high: Column | float) -> Column:
    """Clamp the value to the range ``[low, high]``, preserving nulls."""
    value = as_column(value)
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def decimals_to_doubles(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double, the type used in final results."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns(
        {name: F.col(name).cast("double") for name in decimal_columns}
    )
