"""How fast dealers restock a commodity that ran out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from branchwise.operators.costing import COMMODITY
from branchwise.operators.stock import DAY, stock_on_hand
from branchwise.sources.exports import Exports


def restocks(exports: Exports) -> DataFrame:
    """For each stock-out and dealer, the dealer's next purchase of the commodity after that day.

    A stock-out is a day that closes without stock after one that closed with
    some.  Stock-outs are numbered in order; a dealer's purchase answers those
    numbered after its purchase before, so no purchase meets stock-outs that
    it doesn't answer.
    """
    by_day = Window.partitionBy(*COMMODITY).orderBy("day")
    moves = stock_on_hand(exports)
    ran_out = (F.col("closing_stock") <= 0) & (F.lag("closing_stock").over(by_day) > 0)
    days = moves.select(*DAY, F.coalesce(ran_out, F.lit(False)).alias("ran_out"))
    numbered = days.select(
        *DAY, "ran_out", F.coalesce(F.count_if("ran_out").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).cast("int").alias("outs_before")
    )
    # At most one entry for each day of the calendar.
    outs = numbered.where("ran_out").groupBy(*COMMODITY).agg(F.array_sort(F.collect_list("day")).alias("out_days"))
    bought = exports.current("purchases").where("dealer_no is not null and commodity_no is not null and purchase_date is not null and quantity > 0")
    visits = bought.select(*COMMODITY, "dealer_no", F.col("purchase_date").alias("day")).distinct().join(numbered.drop("ran_out"), DAY)
    answered = F.coalesce(F.lag("outs_before").over(Window.partitionBy(*COMMODITY, "dealer_no").orderBy("day")), F.lit(0))
    new = visits.withColumn("answered", answered).where("outs_before > answered")
    own = F.slice("out_days", F.col("answered") + 1, F.col("outs_before") - F.col("answered"))
    found = new.join(outs, COMMODITY).select(*COMMODITY, "dealer_no", F.explode(own).alias("out_day"), F.col("day").alias("restock_day"))
    return found.withColumn("days", F.date_diff("restock_day", "out_day").cast("long"))


def supplier_lead_time(restocked: DataFrame) -> DataFrame:
    """Rank each branch's dealers by the mean days from a stock-out to their next purchase."""
    per_dealer = restocked.groupBy("branch", "dealer_no").agg(
        F.count("*").alias("restocks"), F.avg("days").alias("avg_days"), F.min("days").alias("min_days"), F.max("days").alias("max_days")
    )
    return per_dealer.withColumn("speed_rank", F.rank().over(Window.partitionBy("branch").orderBy("avg_days")).cast("long"))
