"""What each branch should reorder, how much of it and from which dealer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchwise import config
from branchwise.operators.costing import COMMODITY
from branchwise.operators.stock import stock_on_hand
from branchwise.sources.exports import Exports


def cheapest_dealers(exports: Exports, day: dt.date) -> DataFrame:
    """Per commodity and branch the dealer with the lowest price on a day, ties to the lowest number.

    A dealer's price is that of its latest priced purchase up to the day; only
    dealers that the branch still lists count.
    """
    priced = exports.current("purchases").where(F.col("purchase_date") <= F.lit(day)).where("unit_price is not null and dealer_no is not null")
    latest = priced.groupBy(*COMMODITY, "dealer_no").agg(F.max_by("unit_price", F.struct("purchase_date", "transaction_no")).alias("unit_price"))
    listed = latest.join(exports.current("dealers").select("branch", "dealer_no"), ["branch", "dealer_no"], "left_semi")
    offers = listed.groupBy(*COMMODITY).agg(F.min(F.struct("unit_price", "dealer_no")).alias("offer"))
    return offers.select(*COMMODITY, "offer.dealer_no", "offer.unit_price")


def replenishment_plan(exports: Exports, day: dt.date = config.LOAD_END, cover_days: int = 28) -> DataFrame:
    """Orders that bring each commodity's stock up to the units sold in the ``cover_days`` up to the planning day.

    Stock below zero in the books counts as none.  A commodity that no listed
    dealer has a price for keeps its row, without dealer, price and value.
    """
    recent = F.col("day") > F.lit(day - dt.timedelta(days=cover_days))
    needs = (
        stock_on_hand(exports)
        .where(F.col("day") <= F.lit(day))
        .groupBy(*COMMODITY)
        .agg(F.max_by("closing_stock", "day").alias("stock"), F.sum(F.when(recent, F.col("sold")).otherwise(0)).alias("demand"))
        .withColumn("order_units", F.col("demand") - F.greatest("stock", F.lit(0)))
        .where("order_units > 0")
    )
    value = (F.col("order_units") * F.col("unit_price")).cast("decimal(28,2)")
    return needs.join(cheapest_dealers(exports, day), COMMODITY, "left").withColumn("order_value", value)
