"""Basket analyses over current carts and lines of the load range.

Pair mining is Apriori-style: only commodities that are themselves frequent
enough can be part of a frequent pair, so baskets are first reduced to their
distinct frequent items and pairs are formed inside each cart before
counting.  A branch has at most (average basket size / minimum support)
frequent items, so the pairs of any cart, however large, are bounded by the
square of that number rather than by the cart's size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from branchwise import config
from branchwise.functions.calendar import month_start
from branchwise.operators.extract import lines_in_range
from branchwise.session import stored
from branchwise.sources.exports import Exports


def carts_in_range(exports: Exports, start: dt.date, end: dt.date) -> DataFrame:
    return exports.current("carts").where(F.col("cart_date").between(F.lit(start), F.lit(end)))


def basket_size_distribution(
    exports: Exports, start: dt.date = config.LOAD_START, end: dt.date = config.LOAD_END
) -> DataFrame:
    """How many carts of each size (number of lines) each branch sees."""
    sizes = lines_in_range(exports, start, end).groupBy("branch", "cart_no").agg(F.count(F.lit(1)).alias("_lines"))
    per_cart = carts_in_range(exports, start, end).select("branch", "cart_no").join(sizes, ["branch", "cart_no"], "left")
    counts = per_cart.groupBy("branch", F.coalesce(F.col("_lines"), F.lit(0)).cast("int").alias("size")).agg(
        F.count(F.lit(1)).alias("carts")
    )
    return counts.withColumn(
        "share", F.col("carts").cast("double") / F.sum("carts").over(Window.partitionBy("branch")).cast("double")
    )


def frequent_item_pairs(
    exports: Exports,
    start: dt.date = config.LOAD_START,
    end: dt.date = config.LOAD_END,
    min_support: float = 0.005,
    min_carts: int = 2,
) -> DataFrame:
    """Commodity pairs bought together, with support, confidence and lift, per branch."""
    # One row per cart, stored once: baskets are counted without comparing
    # cart numbers, and a task holds the items of a few carts at a time.
    carts = stored(
        lines_in_range(exports, start, end)
        .where(F.col("commodity_no").isNotNull())
        .groupBy("branch", "cart_no")
        .agg(F.collect_set("commodity_no").alias("items")),
        "baskets",
    )
    baskets = carts.select("branch", "cart_no", F.explode("items").alias("commodity_no"))
    n_baskets = carts.groupBy("branch").agg(F.count(F.lit(1)).alias("n"))
    items = baskets.groupBy("branch", "commodity_no").agg(F.count(F.lit(1)).alias("n_item"))
    needed = F.greatest(F.lit(min_carts), F.ceil(F.col("n") * F.lit(min_support - 1e-12)))
    frequent = items.join(n_baskets, "branch").where(F.col("n_item") >= needed).select("branch", "commodity_no", "n_item")
    # Bounded as said above; a join by commodity would send a best-seller's baskets to one task.
    kept = baskets.join(F.broadcast(frequent.select("branch", "commodity_no")), ["branch", "commodity_no"])
    left = kept.select("branch", "cart_no", F.col("commodity_no").alias("item_a"))
    right = kept.select("branch", "cart_no", F.col("commodity_no").alias("item_b"))
    pairs = (
        left.join(right, ["branch", "cart_no"])
        .where(F.col("item_a") < F.col("item_b"))
        .groupBy("branch", "item_a", "item_b")
        .agg(F.count(F.lit(1)).alias("carts"))
    )
    a = frequent.select("branch", F.col("commodity_no").alias("item_a"), F.col("n_item").alias("n_a"))
    b = frequent.select("branch", F.col("commodity_no").alias("item_b"), F.col("n_item").alias("n_b"))
    scored = pairs.join(n_baskets, "branch").join(a, ["branch", "item_a"]).join(b, ["branch", "item_b"])
    support = F.col("carts") / F.col("n")
    return scored.where((F.col("carts") >= min_carts) & (support >= min_support)).select(
        "branch",
        "item_a",
        "item_b",
        "carts",
        support.alias("support"),
        (F.col("carts") / F.col("n_a")).alias("confidence_ab"),
        (F.col("carts") / F.col("n_b")).alias("confidence_ba"),
        (support / ((F.col("n_a") / F.col("n")) * (F.col("n_b") / F.col("n")))).alias("lift"),
    )


def approx_distinct_commodities(
    exports: Exports, start: dt.date = config.LOAD_START, end: dt.date = config.LOAD_END, rsd: float = 0.01
) -> DataFrame:
    """HyperLogLog estimate of distinct commodities sold per branch and month."""
    return (
        lines_in_range(exports, start, end)
        .where(F.col("commodity_no").isNotNull())
        .groupBy("branch", month_start("cart_date").alias("month"))
        .agg(F.approx_count_distinct("commodity_no", rsd).alias("distinct_commodities"))
    )


def approx_top_commodities(
    exports: Exports, start: dt.date = config.LOAD_START, end: dt.date = config.LOAD_END, top: int = 20
) -> DataFrame:
    """The ``top`` commodities by units sold in each branch.

    Units are summed exactly (a grouped aggregate is as cheap as a sketch
    here); the per-branch top-k is a ranked window that Spark limits per task
    before the shuffle.
    """
    units = (
        lines_in_range(exports, start, end)
        .where(F.col("commodity_no").isNotNull() & F.col("quantity").isNotNull())
        .groupBy("branch", "commodity_no")
        .agg(F.sum("quantity").cast("bigint").alias("units"))
    )
    order = Window.partitionBy("branch").orderBy(F.col("units").desc(), F.col("commodity_no"))
    return (
        units.withColumn("_rank", F.row_number().over(order))
        .where(F.col("_rank") <= top)
        .select("branch", "commodity_no", "units")
    )
