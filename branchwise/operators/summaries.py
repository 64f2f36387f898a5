"""Daily sales summaries that merge into any period.

A day's summary holds its number of carts and two sketches, one of the items
sold and one of the carts' values.  Periods are answered by merging the
sketches of their days, without reading sales again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchwise import config

#: Size of the sketches: distinct items are off by about 1 %, ranks of cart values by less.
ITEM_SKETCH_BITS = 14
VALUE_SKETCH_SIZE = 800
MONEY = "decimal(28,2)"


def daily_summaries(lines: DataFrame) -> DataFrame:
    """One summary per branch and day of reconciled lines."""
    day = ["branch", "cart_date"]
    value = (F.coalesce(F.sum("net_revenue"), F.lit(0)) * 100).cast("long").alias("cents")
    carts = lines.groupBy(*day, "cart_no").agg(value).groupBy(*day)
    values = carts.agg(F.count("*").alias("carts"), F.kll_sketch_agg_bigint("cents", F.lit(VALUE_SKETCH_SIZE)).alias("cart_values"))
    items = lines.groupBy(*day).agg(F.hll_sketch_agg("source_commodity_no", F.lit(ITEM_SKETCH_BITS)).alias("items"))
    return values.join(items, day)


def period_sales_summary(summaries: DataFrame, start: dt.date = config.LOAD_START) -> DataFrame:
    """Carts, distinct items and typical cart values of every month, quarter, year and of the whole range."""
    starts = {name: F.trunc("cart_date", name) for name in ("month", "quarter", "year")} | {"all": F.lit(start)}
    periods = F.array(*[F.struct(F.lit(name).alias("period"), first.alias("period_start")) for name, first in starts.items()])
    merged = (
        summaries.select("*", F.explode(periods).alias("of"))
        .groupBy("branch", "of.period", "of.period_start")
        .agg(
            F.sum("carts").alias("carts"),
            F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("items")), F.lit(0)).alias("commodities"),
            F.kll_merge_agg_bigint("cart_values").alias("cart_values"),
        )
    )

    def quantile(share: float, name: str) -> Column:
        return (F.kll_sketch_get_quantile_bigint("cart_values", F.lit(share)).cast("decimal(26,0)") / 100).cast(MONEY).alias(name)

    return merged.select("branch", "period", "period_start", "carts", "commodities", quantile(0.5, "p50"), quantile(0.95, "p95"))
