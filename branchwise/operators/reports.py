"""Business reports over the reconciled sales fact.

Every report takes the reconciled lines (one row per sold line of a cart in
the load range, carrying cart_date, cart_time and discount) and reduces them
with grouped aggregates, which Spark combines map-side before shuffling; the
few windows run over already-aggregated rows (a branch's months or days).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from branchwise import config
from branchwise.functions.calendar import iso_weekday, iso_year, month_index, month_start, week_start
from branchwise.functions.money import margin
from branchwise.functions.names import name_key
from branchwise.functions.scans import running_total
from branchwise.session import stored

TOTAL = T.DecimalType(28, 2)


def _units() -> Column:
    return F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units")


def _net() -> Column:
    return F.sum("net_revenue").cast(TOTAL).alias("net_revenue")


def _profit() -> Column:
    return F.sum("line_profit").cast(TOTAL).alias("profit")


def _margin() -> Column:
    return margin(F.col("line_profit"), F.col("net_revenue")).alias("margin")


def _share(part: Column, whole: Column) -> Column:
    return F.try_divide(part.cast("double"), whole.cast("double"))


def sales_trend(lines: DataFrame) -> DataFrame:
    """Units, net revenue and profit by year, quarter and month with subtotals."""
    dated = lines.select(
        F.year("cart_date").cast("int").alias("year"),
        F.quarter("cart_date").cast("int").alias("quarter"),
        F.month("cart_date").cast("int").alias("month"),
        "quantity",
        "net_revenue",
        "line_profit",
    )
    grouped = dated.rollup("year", "quarter", "month").agg(
        F.grouping_id().alias("_gid"), _units(), _net(), _profit()
    )
    level = (
        F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).when(F.col("_gid") == 3, 2).otherwise(3)
    )
    return grouped.select(
        level.cast("int").alias("level"), "year", "quarter", "month", "units", "net_revenue", "profit"
    )


def sales_pattern(lines: DataFrame) -> DataFrame:
    """Carts, units and net revenue per cart by branch and ISO weekday."""
    per_day = lines.groupBy("branch", iso_weekday("cart_date").alias("weekday")).agg(
        F.count_distinct("cart_no").alias("carts"), _units(), _net()
    )
    return per_day.select(
        "branch",
        "weekday",
        "carts",
        "units",
        "net_revenue",
        _share(F.col("units"), F.col("carts")).alias("units_per_cart"),
        _share(F.col("net_revenue"), F.col("carts")).alias("revenue_per_cart"),
    )


def monthly_net(lines: DataFrame) -> DataFrame:
    """Net revenue per branch and calendar month (first day)."""
    return lines.groupBy("branch", month_start("cart_date").alias("month")).agg(_net())


def sales_forecast(lines: DataFrame, origin: dt.date = config.LOAD_START, horizon: int = 16) -> DataFrame:
    """Least-squares line through each branch's monthly net revenue.

    x counts months from ``origin``; the forecast is the line at ``horizon``.
    """
    points = monthly_net(lines).select(
        "branch",
        month_index("month", origin).cast("double").alias("x"),
        F.col("net_revenue").cast("double").alias("y"),
    )
    fit = points.groupBy("branch").agg(
        F.count(F.lit(1)).cast("int").alias("months"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
    )
    enough = F.col("months") >= 2
    return fit.select(
        "branch",
        "months",
        F.when(enough, F.col("slope")).alias("slope"),
        F.when(enough, F.col("intercept")).alias("intercept"),
        F.when(enough, F.col("intercept") + F.col("slope") * horizon).alias("forecast"),
    )


def discount_band(discount: Column) -> Column:
    return (
        F.when(discount.isNull() | (discount <= 0), F.lit("none"))
        .when(discount <= 10, F.lit("up_to_10"))
        .when(discount <= 25, F.lit("up_to_25"))
        .otherwise(F.lit("above_25"))
    )


def discount_impact(lines: DataFrame) -> DataFrame:
    """Carts, revenue, discount and margin by cart discount band."""
    return lines.groupBy(discount_band(F.col("discount")).alias("band")).agg(
        F.count_distinct("branch", "cart_no").alias("carts"),
        F.sum("gross_revenue").cast(TOTAL).alias("gross_revenue"),
        F.sum("line_discount").cast(TOTAL).alias("line_discount"),
        _net(),
        _profit(),
        _margin(),
    )


def matched_discount_effect(lines: DataFrame) -> DataFrame:
    """What a discount does to a cart's value, among carts of the same branch, month and weekday.

    Level 0 compares discounted and plain carts within each such stratum that
    has both; level 1 averages a branch's strata, weighted by their discounted
    carts, so busy months don't pass for an effect of discounts.
    """
    stratum = ["branch", month_start("cart_date").alias("month"), iso_weekday("cart_date").alias("weekday")]
    carts = lines.groupBy("branch", "cart_no", "cart_date").agg(
        F.coalesce(F.max("discount") > 0, F.lit(False)).alias("discounted"),
        *[F.coalesce(F.sum(f"{name}_revenue"), F.lit(0)).cast("double").alias(name) for name in ("gross", "net")],
    )

    def effect(name: str) -> Column:
        return (F.avg(F.when(F.col("discounted"), F.col(name))) - F.avg(F.when(~F.col("discounted"), F.col(name)))).alias(f"{name}_effect")

    strata = (
        carts.groupBy(*stratum)
        .agg(F.count_if("discounted").alias("discounted_carts"), F.count_if(~F.col("discounted")).alias("plain_carts"), effect("gross"), effect("net"))
        .where("discounted_carts > 0 and plain_carts > 0")
    )

    def weighted(name: str) -> Column:
        return (F.sum(F.col(name) * F.col("discounted_carts")) / F.sum("discounted_carts")).alias(name)

    branches = strata.groupBy("branch").agg(
        F.sum("discounted_carts").alias("discounted_carts"), F.sum("plain_carts").alias("plain_carts"), weighted("gross_effect"), weighted("net_effect")
    )
    return strata.withColumn("level", F.lit(0)).unionByName(branches.withColumn("level", F.lit(1)), allowMissingColumns=True).select("level", *strata.columns)


def branch_performance(lines: DataFrame) -> DataFrame:
    """Net revenue, profit, share of the year's total and rank per branch and year."""
    yearly = lines.groupBy("branch", F.year("cart_date").cast("int").alias("year")).agg(_net(), _profit())
    year = Window.partitionBy("year")
    return yearly.select(
        "branch",
        "year",
        "net_revenue",
        "profit",
        _share(F.col("net_revenue"), F.sum("net_revenue").over(year)).alias("share"),
        F.rank().over(year.orderBy(F.col("net_revenue").desc_nulls_last())).cast("int").alias("rank"),
    )


def commodity_totals(lines: DataFrame) -> DataFrame:
    """Units, net revenue, profit and margin per branch and source commodity."""
    return (
        lines.where(F.col("source_commodity_no").isNotNull())
        .groupBy("branch", F.col("source_commodity_no").alias("commodity_no"))
        .agg(_units(), _net(), _profit(), _margin())
    )


def product_performance(lines: DataFrame, top: int = 10) -> DataFrame:
    """Each branch's ``top`` most profitable commodities (costed lines only)."""
    ranked = commodity_totals(lines).where(F.col("profit").isNotNull())
    order = Window.partitionBy("branch").orderBy(F.col("profit").desc(), F.col("commodity_no"))
    return (
        ranked.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= top)
        .select("branch", "rank", "commodity_no", "units", "net_revenue", "profit", "margin")
    )


def monthly_branch_kpis(lines: DataFrame) -> DataFrame:
    """The monthly scorecard of each branch."""
    return lines.groupBy("branch", month_start("cart_date").alias("month")).agg(
        F.count_distinct("cart_no").alias("carts"),
        F.count(F.lit(1)).alias("lines"),
        _units(),
        F.sum("gross_revenue").cast(TOTAL).alias("gross_revenue"),
        F.sum("line_discount").cast(TOTAL).alias("line_discount"),
        _net(),
        F.sum("line_cost").cast(TOTAL).alias("line_cost"),
        _profit(),
        _margin(),
    )


def year_over_year_growth(lines: DataFrame) -> DataFrame:
    """Monthly net revenue against the same month a year earlier."""
    # The window reaches back within the monthly rows, so the lines are read and costed once.
    year_before = Window.partitionBy("branch").orderBy(month_index("month", config.LOAD_START)).rangeBetween(-12, -12)
    compared = monthly_net(lines).select(
        "*", F.first("net_revenue").over(year_before).alias("prior_net_revenue"), F.count("month").over(year_before).alias("_earlier")
    )
    return compared.where("_earlier > 0").select(
        "branch",
        "month",
        "net_revenue",
        "prior_net_revenue",
        F.try_divide(
            (F.col("net_revenue") - F.col("prior_net_revenue")).cast("double"),
            F.col("prior_net_revenue").cast("double"),
        ).alias("growth"),
    )


def commodity_margin_trend(lines: DataFrame) -> DataFrame:
    """Monthly units, net revenue, profit and margin per branch and commodity."""
    return (
        lines.where(F.col("source_commodity_no").isNotNull())
        .groupBy("branch", F.col("source_commodity_no").alias("commodity_no"), month_start("cart_date").alias("month"))
        .agg(_units(), _net(), _profit(), _margin())
    )


def margin_by_origin(lines: DataFrame, commodities: DataFrame) -> DataFrame:
    """Net revenue, profit and margin by the commodities' place of production.

    The place is normalised once per catalogue row (case, accents, trailing
    spaces), then joined to the lines by (branch, commodity_no).
    """
    origins = commodities.select(
        "branch",
        F.col("commodity_no").alias("source_commodity_no"),
        name_key("place_of_production").alias("origin"),
    )
    return (
        lines.join(origins, ["branch", "source_commodity_no"], "left")
        .groupBy("origin")
        .agg(F.count(F.lit(1)).alias("lines"), _net(), _profit(), _margin())
    )


def dealer_sales_contribution(lines: DataFrame) -> DataFrame:
    """Lines, units, net revenue, profit and margin per branch and attributed dealer."""
    return (
        lines.where(F.col("dealer_id").isNotNull())
        .groupBy("branch", "dealer_id")
        .agg(F.count(F.lit(1)).alias("lines"), _units(), _net(), _profit(), _margin())
    )


def weekly_branch_sales(lines: DataFrame) -> DataFrame:
    """Carts and net revenue per branch and ISO week (week-based year)."""
    return lines.groupBy(
        "branch",
        week_start("cart_date").alias("week_start"),
        iso_year("cart_date").alias("iso_year"),
        F.weekofyear("cart_date").cast("int").alias("iso_week"),
    ).agg(
        F.count_distinct("cart_date").cast("int").alias("days"),
        F.count_distinct("cart_no").alias("carts"),
        _net(),
    )


def cart_values(lines: DataFrame) -> DataFrame:
    return lines.groupBy("branch", "cart_no").agg(F.sum("net_revenue").alias("value"))


def approx_cart_value_quantiles(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 95th percentile of cart net value per branch.

    ``percentile_approx`` keeps a bounded sketch per group, so a branch of any
    size is summarised without sorting its carts; rank error is 1/accuracy.
    """
    probs = [0.25, 0.5, 0.75, 0.95]
    summary = (
        cart_values(lines)
        .where(F.col("value").isNotNull())
        .groupBy("branch")
        .agg(F.count(F.lit(1)).alias("carts"), F.percentile_approx("value", probs, accuracy).alias("_q"))
    )
    return summary.select(
        "branch",
        "carts",
        *[F.col("_q")[i].cast(TOTAL).alias(name) for i, name in enumerate(["p25", "p50", "p75", "p95"])],
    )


_TIME = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"


def cart_hour(time_text: Column) -> Column:
    """Hour of an HH:MM:SS clock time; NULL when absent or unreadable."""
    return F.when(time_text.rlike(_TIME), F.substring(time_text, 1, 2).cast("int"))


def hourly_sales_profile(lines: DataFrame) -> DataFrame:
    """Carts, lines and net revenue by hour of day per branch."""
    return lines.groupBy("branch", cart_hour(F.col("cart_time")).alias("hour")).agg(
        F.count_distinct("cart_no").alias("carts"), F.count(F.lit(1)).alias("lines"), _net()
    )


def rolling_revenue(
    lines: DataFrame, start: dt.date = config.LOAD_START, end: dt.date = config.LOAD_END
) -> DataFrame:
    """Daily net revenue with trailing 7- and 28-day totals, every day of the range.

    Each branch's calendar is generated from its own row, so the dense grid is
    branches x days without a join, and the trailing windows run over one row
    per day.
    """
    daily = lines.groupBy("branch", F.col("cart_date").alias("day")).agg(_net())
    grid = (
        daily.select("branch")
        .distinct()
        .select("branch", F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("day"))
    )
    dense = grid.join(daily, ["branch", "day"], "left").withColumn(
        "net_revenue", F.coalesce(F.col("net_revenue"), F.lit(0)).cast(TOTAL)
    )
    by_day = Window.partitionBy("branch").orderBy("day")
    return dense.select(
        "branch",
        "day",
        "net_revenue",
        F.sum("net_revenue").over(by_day.rowsBetween(-6, 0)).cast(TOTAL).alias("trailing_7d"),
        F.sum("net_revenue").over(by_day.rowsBetween(-27, 0)).cast(TOTAL).alias("trailing_28d"),
    )


def commodity_abc_classification(lines: DataFrame) -> DataFrame:
    """Pareto classes per branch: A makes the first 80% of net revenue, B the next 15%.

    The running revenue share is a distributed prefix sum: commodities are
    range-partitioned in ranking order, each range partition is a block, and
    block offsets come from a window over the (few) block totals, so no task
    holds a whole branch's catalogue.
    """
    per_item = (
        lines.where(F.col("source_commodity_no").isNotNull())
        .groupBy("branch", F.col("source_commodity_no").alias("commodity_no"))
        .agg(_net())
    )
    ranking = [F.col("net_revenue").desc_nulls_last(), F.col("commodity_no")]
    # Each row's range partition is its block; the assignment is stored once,
    # so every use of it sees the same blocks and the lines are summed once.
    ranged = stored(
        per_item.repartitionByRange(F.col("branch"), *ranking).withColumn("_range", F.spark_partition_id()), "ranking"
    )
    scanned = running_total(ranged, ["branch"], F.col("_range"), ranking, F.col("net_revenue"), "_through")
    totals = ranged.groupBy("branch").agg(F.sum("net_revenue").alias("_total"))
    with_totals = scanned.join(totals, "branch").withColumn(
        "_before", F.col("_through") - F.coalesce(F.col("net_revenue"), F.lit(0))
    )
    total = F.nullif(F.col("_total").cast("double"), F.lit(0.0))
    before_share = F.col("_before").cast("double") / total
    positive_total = F.col("_total") > 0
    return with_totals.select(
        "branch",
        "commodity_no",
        "net_revenue",
        (before_share + F.col("net_revenue").cast("double") / total).alias("cum_share"),
        F.when(positive_total, F.when(before_share < 0.8, "A").when(before_share < 0.95, "B").otherwise("C")).alias(
            "class"
        ),
    )


def negative_margin_lines(lines: DataFrame) -> DataFrame:
    """Lines sold below their as-of cost after discount."""
    return lines.where(F.col("line_profit") < 0).select(
        "branch",
        "sales_no",
        "cart_no",
        "date_key",
        F.col("source_commodity_no").alias("commodity_no"),
        "quantity",
        "net_revenue",
        "line_cost",
        "line_profit",
    )


def parity_reconciliation(parity: DataFrame, lines: DataFrame) -> DataFrame:
    """Per branch and day, legacy profit totals next to the reconciled profit.

    ``parity`` holds the extract's lines once each, with the number of dealers
    that the extract repeats them for.
    """
    revenue = (F.col("profit") * F.col("quantity")).cast(TOTAL)
    legacy = parity.groupBy("branch", "cart_date").agg(
        F.sum("known_dealers").alias("parity_rows"),
        F.sum((revenue * F.col("known_dealers").cast("decimal(9,0)")).cast(TOTAL)).alias("_legacy"),
    )
    recon = lines.groupBy("branch", "cart_date").agg(
        F.count(F.lit(1)).alias("reconciled_lines"), F.sum("line_profit").alias("_recon")
    )
    legacy_total = F.coalesce(F.col("_legacy"), F.lit(0)).cast(TOTAL)
    recon_total = F.coalesce(F.col("_recon"), F.lit(0)).cast(TOTAL)
    return legacy.join(recon, ["branch", "cart_date"], "full").select(
        "branch",
        "cart_date",
        F.coalesce(F.col("parity_rows"), F.lit(0)).cast("bigint").alias("parity_rows"),
        legacy_total.alias("parity_total_revenue"),
        F.coalesce(F.col("reconciled_lines"), F.lit(0)).cast("bigint").alias("reconciled_lines"),
        recon_total.alias("reconciled_profit"),
        (legacy_total - recon_total).cast(TOTAL).alias("difference"),
    )
