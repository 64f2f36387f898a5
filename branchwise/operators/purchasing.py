"""Supplier and price analyses over current purchases and sales.

Statistics per commodity are grouped aggregates (combined map-side, so one hot
commodity is pre-reduced in every task); exact medians use Spark's
``percentile``, whose partial state is a value -> count map per group.
Sequential comparisons (price changes) run per (branch, commodity, day) and
stitch day boundaries together through a day-level window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from branchwise import config
from branchwise.functions.calendar import month_start
from branchwise.functions.names import name_key
from branchwise.functions.scans import number_block, previous_value
from branchwise.operators.costing import COMMODITY, cost_steps
from branchwise.operators.extract import lines_in_range
from branchwise.sources.exports import Exports

SPEND = T.DecimalType(28, 2)


def running_average_cost(exports: Exports) -> DataFrame:
    """The as-of average purchase cost at every purchase day of every commodity."""
    return cost_steps(exports.current("purchases")).select(
        *COMMODITY, "purchase_date", "purchases_to_date", "priced_to_date", "avg_cost"
    )


def dealer_performance(exports: Exports) -> DataFrame:
    """What each branch buys from each dealer, with its share of the branch's spend."""
    purchases = exports.current("purchases").where(F.col("dealer_no").isNotNull())
    spend = F.coalesce(F.sum(F.col("quantity") * F.col("unit_price")), F.lit(0)).cast(SPEND)
    per_dealer = purchases.groupBy("branch", "dealer_no").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
        spend.alias("spend"),
        F.count_distinct("commodity_no").alias("commodities"),
        F.min("purchase_date").alias("first_purchase"),
        F.max("purchase_date").alias("last_purchase"),
    )
    known = exports.current("dealers").select("branch", "dealer_no", F.lit(True).alias("_known"))
    branch_totals = per_dealer.groupBy("branch").agg(F.sum("spend").alias("_branch_spend"))
    branch_total = F.col("_branch_spend")
    return per_dealer.join(known, ["branch", "dealer_no"], "left").join(branch_totals, "branch").select(
        "branch",
        "dealer_no",
        "purchases",
        "units",
        "spend",
        "commodities",
        "first_purchase",
        "last_purchase",
        F.try_divide(F.col("spend").cast("double"), branch_total.cast("double")).alias("spend_share"),
        F.coalesce(F.col("_known"), F.lit(False)).alias("known"),
    )


def dealer_price_comparison(exports: Exports) -> DataFrame:
    """Each dealer's mean price for a commodity against the branch's mean price for it."""
    priced = exports.current("purchases").where(
        F.col("commodity_no").isNotNull() & F.col("unit_price").isNotNull()
    )
    per_commodity = priced.groupBy(*COMMODITY).agg(F.avg(F.col("unit_price").cast("double")).alias("commodity_avg"))
    per_dealer = (
        priced.where(F.col("dealer_no").isNotNull())
        .groupBy(*COMMODITY, "dealer_no")
        .agg(F.count(F.lit(1)).alias("purchases"), F.avg(F.col("unit_price").cast("double")).alias("avg_price"))
    )
    return per_dealer.join(per_commodity, COMMODITY).select(
        *COMMODITY,
        "dealer_no",
        "purchases",
        "avg_price",
        "commodity_avg",
        F.try_divide(F.col("avg_price"), F.col("commodity_avg")).alias("price_index"),
    )


def single_source_commodities(exports: Exports) -> DataFrame:
    """Commodities a branch buys from exactly one dealer."""
    return (
        exports.current("purchases")
        .where(F.col("commodity_no").isNotNull() & F.col("dealer_no").isNotNull())
        .groupBy(*COMMODITY)
        .agg(
            F.count_distinct("dealer_no").alias("_dealers"),
            F.min("dealer_no").alias("dealer_no"),
            F.count(F.lit(1)).alias("purchases"),
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
        )
        .where(F.col("_dealers") == 1)
        .drop("_dealers")
    )


def purchase_price_trend(exports: Exports) -> DataFrame:
    """Monthly plain and quantity-weighted purchase prices per commodity."""
    rows = exports.current("purchases").where(
        F.col("commodity_no").isNotNull() & F.col("purchase_date").isNotNull()
    )
    both = F.col("quantity").isNotNull() & F.col("unit_price").isNotNull()
    weighted_units = F.sum(F.when(both, F.col("quantity")))
    weighted_value = F.sum(F.when(both, F.col("quantity") * F.col("unit_price")))
    return rows.groupBy(*COMMODITY, month_start("purchase_date").alias("month")).agg(
        F.count(F.lit(1)).alias("purchases"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
        F.avg(F.col("unit_price").cast("double")).alias("avg_price"),
        F.try_divide(weighted_value.cast("double"), weighted_units.cast("double")).alias("weighted_price"),
        F.min("unit_price").alias("min_price"),
        F.max("unit_price").alias("max_price"),
    )


def approx_price_quantiles(exports: Exports, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile purchase price per commodity."""
    priced = exports.current("purchases").where(
        F.col("commodity_no").isNotNull() & F.col("unit_price").isNotNull()
    )
    return priced.groupBy(*COMMODITY).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("unit_price", 0.5, accuracy).alias("p50"),
        F.percentile_approx("unit_price", 0.9, accuracy).alias("p90"),
    )


def price_outliers(exports: Exports, threshold: float = 5.0, min_prices: int = 5) -> DataFrame:
    """Purchases whose price is far from the commodity's median by a robust z-score."""
    priced = exports.current("purchases").where(
        F.col("commodity_no").isNotNull() & F.col("unit_price").isNotNull()
    )
    six = T.DecimalType(14, 6)
    medians = (
        priced.groupBy(*COMMODITY)
        .agg(F.count(F.lit(1)).alias("_n"), F.median("unit_price").alias("_m"))
        .where(F.col("_n") >= min_prices)
        .select(*COMMODITY, F.col("_m").cast(six).alias("median_price"))
    )
    deviations = priced.join(medians, COMMODITY).withColumn(
        "_dev", F.abs(F.col("unit_price") - F.col("median_price"))
    )
    mads = deviations.groupBy(*COMMODITY).agg(F.median("_dev").cast(six).alias("mad"))
    z = (F.col("unit_price") - F.col("median_price")).cast("double") / (F.lit(1.4826) * F.col("mad").cast("double"))
    return (
        deviations.join(mads.where(F.col("mad") > 0), COMMODITY)
        .withColumn("robust_z", z)
        .where(F.abs(F.col("robust_z")) > threshold)
        .select("branch", "transaction_no", "commodity_no", "unit_price", "median_price", "mad", "robust_z")
    )


def dated_lines(exports: Exports) -> DataFrame:
    """Current lines joined to their branch's current cart, when that cart has a date."""
    carts = exports.current("carts").where(F.col("cart_date").isNotNull()).select("branch", "cart_no", "cart_date")
    return exports.current("cart_lines").join(carts, ["branch", "cart_no"])


def price_change_history(exports: Exports) -> DataFrame:
    """Every change of a commodity's selling price, in (cart_date, cart_no, sales_no) order.

    The previous line is found inside the same day by a blocked scan over
    (branch, commodity, day); the first line of a day compares with the last
    price of the commodity's previous selling day, found by a window over day
    rows.
    """
    lines = dated_lines(exports).where(F.col("commodity_no").isNotNull() & F.col("sales_price").isNotNull())
    day = [*COMMODITY, "cart_date"]
    in_day = previous_value(
        lines, day, number_block("cart_no"), ["cart_no", "sales_no"], "sales_price", "_prev_in_day"
    )
    day_last = lines.groupBy(*day).agg(F.max_by("sales_price", F.struct("cart_no", "sales_no")).alias("_last"))
    previous_day = day_last.select(
        *day, F.lag("_last").over(Window.partitionBy(*COMMODITY).orderBy("cart_date")).alias("_prev_day")
    )
    old = F.coalesce(F.col("_prev_in_day"), F.col("_prev_day"))
    return (
        in_day.join(previous_day, day)
        .withColumn("old_price", old)
        .where(F.col("old_price").isNotNull() & (F.col("old_price") != F.col("sales_price")))
        .select(
            *COMMODITY,
            "sales_no",
            F.col("cart_date").alias("changed_on"),
            "old_price",
            F.col("sales_price").alias("new_price"),
        )
    )


def cross_branch_price_gap(
    exports: Exports, start: dt.date = config.LOAD_START, end: dt.date = config.LOAD_END
) -> DataFrame:
    """Spread of average selling price across branches for items sold under one name."""
    names = (
        exports.current("commodities")
        .where(F.col("commodity_name").isNotNull())
        .select(*COMMODITY, name_key("commodity_name").alias("name_key"))
    )
    per_branch = (
        lines_in_range(exports, start, end)
        .where(F.col("sales_price").isNotNull())
        .join(names, COMMODITY)
        .groupBy("name_key", "branch")
        .agg(F.avg(F.col("sales_price").cast("double")).alias("avg_price"))
    )
    spread = per_branch.groupBy("name_key").agg(
        F.count(F.lit(1)).alias("branches"),
        F.min("avg_price").alias("min_avg_price"),
        F.max("avg_price").alias("max_avg_price"),
    )
    return spread.where(F.col("branches") >= 2).select(
        "name_key",
        "branches",
        "min_avg_price",
        "max_avg_price",
        F.when(F.col("min_avg_price") != 0, F.col("max_avg_price") / F.col("min_avg_price") - 1).alias("gap"),
    )


def commodity_lifecycle(exports: Exports) -> DataFrame:
    """First and last purchase and sale of each commodity in each branch."""
    bought = (
        exports.current("purchases")
        .where(F.col("commodity_no").isNotNull() & F.col("purchase_date").isNotNull())
        .groupBy(*COMMODITY)
        .agg(F.min("purchase_date").alias("first_purchase"), F.max("purchase_date").alias("last_purchase"))
    )
    sold = (
        dated_lines(exports)
        .where(F.col("commodity_no").isNotNull())
        .groupBy(*COMMODITY)
        .agg(
            F.min("cart_date").alias("first_sale"),
            F.max("cart_date").alias("last_sale"),
            F.count_distinct("cart_date").alias("sale_days"),
            F.sum("quantity").alias("_units"),
        )
    )
    return bought.join(sold, COMMODITY, "full").select(
        *COMMODITY,
        "first_purchase",
        "last_purchase",
        "first_sale",
        "last_sale",
        F.coalesce(F.col("sale_days"), F.lit(0)).cast("bigint").alias("sale_days"),
        F.coalesce(F.col("_units"), F.lit(0)).cast("bigint").alias("units_sold"),
    )
