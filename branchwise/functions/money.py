"""Exact decimal helpers.

Spark's decimal cast rounds half away from zero, the rounding the warehouse
uses.  ``fits`` tells whether a value fits a column without raising, so that
loads can reject a batch instead of failing the job.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def try_decimal(value: Column, precision: int, scale: int) -> Column:
    """Round to ``scale`` places; NULL when the value does not fit."""
    return value.try_cast(T.DecimalType(precision, scale))


def overflows(value: Column, precision: int, scale: int) -> Column:
    """True when a non-NULL value does not fit ``decimal(precision, scale)``."""
    return value.isNotNull() & try_decimal(value, precision, scale).isNull()


def rounded_ratio(numerator: Column, denominator: Column, precision: int, scale: int) -> Column:
    """The quotient of two decimals, rounded once, half away from zero; NULL for a zero denominator.

    Decimal division rounds by itself, and rounding its result again can land
    on the wrong side.  Here the quotient is counted in whole last places.
    """
    top = F.abs(numerator) * F.lit(Decimal(2 * 10**scale))
    bottom = F.nullif(F.abs(denominator), F.lit(0))
    places = F.call_function("div", top + bottom, bottom * F.lit(Decimal(2)))
    sign = F.when((numerator < 0) != (denominator < 0), -1).otherwise(1)
    return ((places * sign).cast(T.DecimalType(20, 0)) * F.lit(Decimal(1).scaleb(-scale))).cast(T.DecimalType(precision, scale))


def margin(profit: Column, net_revenue: Column) -> Column:
    """Aggregate margin: profit over the net revenue of costed lines only.

    Lines without a cost (NULL profit) are left out of the denominator; NULL
    when that net revenue is 0.
    """
    costed_net = F.sum(F.when(profit.isNotNull(), net_revenue))
    return F.try_divide(F.sum(profit).cast("double"), costed_net.cast("double"))
