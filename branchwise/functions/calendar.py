"""Calendar functions of the date dimension.

``week`` is the ISO-8601 week number while ``year`` stays the calendar year,
as the warehouse stores them: 2024-12-30 is (2024, week 1).  Reports that need
whole weeks use ``iso_year`` instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(day: Column | str) -> Column:
    """The integer yyyymmdd of a date."""
    d = _col(day)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_text(day: Column | str) -> Column:
    """The text YYYY-MM-DD of a date."""
    return F.date_format(_col(day), "yyyy-MM-dd")


def iso_weekday(day: Column | str) -> Column:
    """1 = Monday .. 7 = Sunday."""
    return (F.weekday(_col(day)) + 1).cast("int")


def iso_year(day: Column | str) -> Column:
    """The ISO-8601 week-based year."""
    return F.extract(F.lit("YEAROFWEEK"), _col(day)).cast("int")


def week_start(day: Column | str) -> Column:
    """The Monday of a date's ISO week."""
    d = _col(day)
    return F.date_sub(d, F.weekday(d))


def month_start(day: Column | str) -> Column:
    return F.trunc(_col(day), "month")


def calendar_columns(day: Column | str) -> list[Column]:
    """date_key, year, month, day, week (ISO), quarter of a date column."""
    d = _col(day)
    return [
        date_key(d).alias("date_key"),
        F.year(d).cast("int").alias("year"),
        F.month(d).cast("int").alias("month"),
        F.dayofmonth(d).cast("int").alias("day"),
        F.weekofyear(d).cast("int").alias("week"),
        F.quarter(d).cast("int").alias("quarter"),
    ]


def day_spine(spark: SparkSession, start: dt.date, end: dt.date, name: str = "day") -> DataFrame:
    """Every day of an inclusive range, one row each (generated on executors)."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias(name)
    )


def month_index(day: Column | str, origin: dt.date) -> Column:
    """Whole calendar months from ``origin``'s month to ``day``'s month."""
    d = _col(day)
    return ((F.year(d) - origin.year) * 12 + (F.month(d) - origin.month)).cast("int")
