"""Late exports: rows that missed the nightly load of their business day.

A row is late when it was exported more than ``LATE_AFTER_HOURS`` hours after
the end (midnight UTC) of its business day: the cart's date for carts and
their lines, the purchase date for purchases.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchwise import config
from branchwise.sources.exports import Exports


HOUR = 3_600_000_000
DAY = 24 * HOUR


def delay_micros(exported_at: Column, day: Column) -> Column:
    """Microseconds from midnight UTC at the end of the day, whatever the session's time zone."""
    return F.unix_micros(exported_at) - (F.unix_date(day) + 1).cast("long") * DAY


def is_late(exported_at: Column, day: Column, hours: int = config.LATE_AFTER_HOURS) -> Column:
    return day.isNotNull() & (delay_micros(exported_at, day) > hours * HOUR)


def line_business_days(exports: Exports) -> DataFrame:
    """Every cart_lines export row with the cart_date of its branch's current cart."""
    carts = exports.current("carts").select("branch", "cart_no", "cart_date")
    return exports.raw("cart_lines").join(carts, ["branch", "cart_no"], "left")


def late_arrivals(exports: Exports, hours: int = config.LATE_AFTER_HOURS) -> DataFrame:
    """Share of each branch's exports that arrived late, per table, and the longest delay."""
    tables = [
        ("carts", exports.raw("carts").select("branch", "exported_at", F.col("cart_date").alias("_day"))),
        ("cart_lines", line_business_days(exports).select("branch", "exported_at", F.col("cart_date").alias("_day"))),
        ("purchases", exports.raw("purchases").select("branch", "exported_at", F.col("purchase_date").alias("_day"))),
    ]
    parts = []
    for name, rows in tables:
        late = is_late(F.col("exported_at"), F.col("_day"), hours)
        delay_days = F.floor(delay_micros(F.col("exported_at"), F.col("_day")) / DAY)
        parts.append(
            rows.groupBy("branch").agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(late).alias("late_rows"),
                F.max(F.when(late, delay_days)).cast("bigint").alias("max_delay_days"),
            ).select(F.lit(name).alias("table_name"), "branch", "rows", "late_rows", "max_delay_days")
        )
    return reduce(DataFrame.unionByName, parts)


def restatement_days(
    exports: Exports,
    start: dt.date = config.LOAD_START,
    end: dt.date = config.LOAD_END,
    hours: int = config.LATE_AFTER_HOURS,
) -> DataFrame:
    """Branch-days whose carts or lines received late exports and must be reloaded."""
    carts = exports.raw("carts").select(
        "branch", "cart_date", "exported_at", F.lit(1).alias("_cart"), F.lit(0).alias("_line")
    )
    lines = line_business_days(exports).select(
        "branch", "cart_date", "exported_at", F.lit(0).alias("_cart"), F.lit(1).alias("_line")
    )
    late = (
        carts.unionByName(lines)
        .where(F.col("cart_date").between(F.lit(start), F.lit(end)))
        .where(is_late(F.col("exported_at"), F.col("cart_date"), hours))
    )
    return late.groupBy("branch", "cart_date").agg(
        F.sum("_cart").cast("bigint").alias("late_cart_rows"),
        F.sum("_line").cast("bigint").alias("late_line_rows"),
        F.max("exported_at").alias("last_export"),
    )
