"""Exact decimal arithmetic on token amounts.

Amounts use Spark's maximum decimal precision of 38 digits. Plain `+` and `*` silently reduce the
scale to avoid overflow, so use these functions to combine amounts instead.
"""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(38,10)"
USD_TYPE = "decimal(38,2)"


def or_zero(value: Column | str) -> Column:
    """Replace null with zero, preserving the value's type."""
    return F.coalesce(value, F.lit(0))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning zero if it has no non-null values."""
    return or_zero(F.sum(value))


def add(*amounts: Column) -> Column:
    """Add amounts to ten decimal places; return null on overflow or if any operand is null."""
    operand_type = f"decimal({39 - len(amounts)},10)"
    direct_sum = reduce(
        operator.add, (amount.try_cast(operand_type) for amount in amounts)
    )
    # Operands too large to leave precision for carry digits are added as unscaled integers.
    unscaled = [
        F.concat(amount, F.lit("E10")).try_cast("decimal(38,0)") for amount in amounts
    ]
    return F.coalesce(
        direct_sum,
        F.concat(reduce(F.try_add, unscaled), F.lit("E-10")).try_cast(AMOUNT_TYPE),
    )


def array_sum(amounts: Column) -> Column:
    """Sum an array's non-null amounts, returning null if there are none."""
    non_null_amounts = F.array_compact(amounts)
    total = F.aggregate(
        non_null_amounts,
        F.lit(0).cast(AMOUNT_TYPE),
        lambda acc, amount: add(acc, amount),
    )
    return F.when(F.array_size(non_null_amounts) > 0, total)


def usd_value(amount: Column, price: Column) -> Column:
    """Multiply an amount by a decimal(18,4) price, rounding once to cents, half away from zero."""
    direct_product = amount.try_cast("decimal(19,10)") * price
    # For a billion tokens or more, price the integer and fractional parts separately. They have
    # the same sign, so truncating the fractional part's value to four decimal places cannot
    # affect rounding to cents.
    fractional_part = (amount % 1).cast("decimal(10,10)")
    integer_part = F.when(amount < 0, F.ceil(amount, 0)).otherwise(F.floor(amount, 0))
    fractional_usd = fractional_part * price
    truncated_usd = F.when(fractional_usd < 0, F.ceil(fractional_usd, 4)).otherwise(
        F.floor(fractional_usd, 4)
    )
    split_product = F.try_add(F.try_multiply(integer_part, price), truncated_usd)
    return F.coalesce(direct_product.cast(USD_TYPE), split_product.cast(USD_TYPE))
