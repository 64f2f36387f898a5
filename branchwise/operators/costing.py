"""As-of purchase costing.

A sale is costed at the unweighted mean unit price of its commodity's
purchases dated on or before the sale day, within the sale's branch.

The work never orders raw rows by commodity: one commodity may carry a large
share of all purchases and sales.  Purchases are first summed per (branch,
commodity, day); running totals are taken over those day rows, whose number
per commodity is bounded by the calendar, not by the data volume.  Sales find
their cost through an equi-join on (branch, commodity, day).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from branchwise.functions.money import rounded_ratio

COMMODITY = ["branch", "commodity_no"]


def purchase_days(purchases: DataFrame) -> DataFrame:
    """Per (branch, commodity, purchase_date): counts, price total, last dealer.

    ``last_dealer_no`` is the dealer of the day's highest transaction number.
    Purchases without a commodity or a date are left out.
    """
    return (
        purchases.where(F.col("commodity_no").isNotNull() & F.col("purchase_date").isNotNull())
        .groupBy(*COMMODITY, "purchase_date")
        .agg(
            F.count(F.lit(1)).alias("day_purchases"),
            F.count("unit_price").alias("day_priced"),
            F.sum("unit_price").alias("day_price_total"),
            F.max_by("dealer_no", "transaction_no").alias("last_dealer_no"),
        )
    )


def cost_steps(purchases: DataFrame) -> DataFrame:
    """Running cost of every commodity at each of its purchase days.

    Columns: branch, commodity_no, purchase_date, purchases_to_date,
    priced_to_date, avg_cost decimal(14,6) (NULL while nothing is priced) and
    last_dealer_no (dealer of the latest purchase so far).
    """
    days = purchase_days(purchases)
    to_date = (
        Window.partitionBy(*COMMODITY)
        .orderBy("purchase_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    price_total = F.sum("day_price_total").over(to_date)
    priced = F.sum("day_priced").over(to_date)
    return days.select(
        *COMMODITY,
        "purchase_date",
        F.sum("day_purchases").over(to_date).alias("purchases_to_date"),
        priced.alias("priced_to_date"),
        rounded_ratio(price_total.cast(T.DecimalType(24, 2)), priced.cast(T.DecimalType(12, 0)), 14, 6).alias("avg_cost"),
        "last_dealer_no",
    )


def as_of(
    keys: DataFrame,
    steps: DataFrame,
    by: list[str],
    key_day: str,
    step_day: str,
    values: list[str],
) -> DataFrame:
    """For each distinct key row, the ``values`` of the latest step on or before its day.

    ``keys`` holds ``by`` + ``key_day``; ``steps`` holds ``by`` + ``step_day``
    + ``values``.  Both are day-grain tables, so the window per ``by`` group
    holds at most one row per step day and key day.  A step on the same day as
    a key counts.  Values are NULL when no step precedes the key.
    """
    carried = F.struct(*[F.col(v) for v in values])
    carried_type = steps.select(carried.alias("v")).schema["v"].dataType
    key_rows = keys.select(
        *by,
        F.col(key_day).alias("_day"),
        F.lit(1).alias("_side"),
        F.lit(None).cast(carried_type).alias("_carried"),
    )
    step_rows = steps.select(
        *by, F.col(step_day).alias("_day"), F.lit(0).alias("_side"), carried.alias("_carried")
    )
    upto = (
        Window.partitionBy(*by)
        .orderBy("_day", "_side")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        key_rows.unionByName(step_rows)
        .withColumn("_carried", F.last("_carried", ignorenulls=True).over(upto))
        .where(F.col("_side") == 1)
        .select(*by, F.col("_day").alias(key_day), *[F.col(f"_carried.{v}").alias(v) for v in values])
    )


def daily_cost(sale_days: DataFrame, purchases: DataFrame) -> DataFrame:
    """As-of cost of each (branch, commodity_no, cart_date) in ``sale_days``.

    Columns: branch, commodity_no, cart_date, purchases_to_date (NULL when
    none), priced_to_date, avg_cost, last_dealer_no.
    """
    return as_of(
        sale_days.select(*COMMODITY, "cart_date").distinct(),
        cost_steps(purchases),
        COMMODITY,
        "cart_date",
        "purchase_date",
        ["purchases_to_date", "priced_to_date", "avg_cost", "last_dealer_no"],
    )


def dealer_supply(purchases: DataFrame, dealers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Who supplies each commodity, counting only purchases with a known dealer.

    Purchases are summed per (branch, commodity, dealer) before they meet the
    dealer list, so the join is bounded by distinct supply pairs.

    Returns ``(supply_counts, supply_dealers)``:
    supply_counts: branch, commodity_no, supply_purchases (purchases of any
    date whose dealer exists in the branch's dealers), known_dealers (how many
    such dealers there are);
    supply_dealers: branch, commodity_no, dealer_no, first_name, last_name.
    """
    pairs = (
        purchases.where(F.col("commodity_no").isNotNull() & F.col("dealer_no").isNotNull())
        .groupBy(*COMMODITY, "dealer_no")
        .agg(F.count(F.lit(1)).alias("pair_purchases"))
    )
    known = pairs.join(
        dealers.select("branch", "dealer_no", "first_name", "last_name"), ["branch", "dealer_no"]
    )
    counts = known.groupBy(*COMMODITY).agg(
        F.sum("pair_purchases").alias("supply_purchases"), F.count(F.lit(1)).alias("known_dealers")
    )
    supply = known.select(*COMMODITY, "dealer_no", "first_name", "last_name")
    return counts, supply


def positive(col: Column) -> Column:
    return F.coalesce(col, F.lit(0)) > 0
