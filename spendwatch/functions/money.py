"""Exact money arithmetic. Uses decimals because ``0.35 >= 5 * 0.07`` is false with doubles."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide

from spendwatch.schema import FACTOR_TYPE, MONEY_TYPE, TOTAL_TYPE

Number = int | float | Decimal


def decimal_literal(value: Number) -> Column:
    """Return a decimal literal. A float literal would promote the whole expression to double."""
    return lit(Decimal(str(value)))


def to_money(amount: Column) -> Column:
    """Round to cents, half away from zero. Return null if non-finite or out of range."""
    return amount.try_cast(MONEY_TYPE)


def to_cents(amount: Column) -> Column:
    """Convert an amount to integer cents."""
    return (amount * 100).cast("bigint")


def to_money_total(amount: Column) -> Column:
    """Cast an amount to the type used for reported totals, replacing null with zero."""
    return coalesce(amount, lit(0)).cast(TOTAL_TYPE)


def total(amount: Column | str) -> Column:
    """Sum the amounts, treating nulls and empty input as zero."""
    return to_money_total(F.sum(amount))


def increase_factor(amount: Column, previous: Column) -> Column:
    """Round ``amount / previous`` to two places, half away from zero; null on division by zero."""
    return F.round(try_divide(amount, previous), 2).cast(FACTOR_TYPE)
