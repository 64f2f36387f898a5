"""Values at the edges: money rounded once, late exports, histories and imports in any order."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from branchwise.functions.money import rounded_ratio
from branchwise.operators import costing, history, lateness
from branchwise.operators.reconciled import allocate_discount
from branchwise.plans.stores import HistoryStore
from branchwise.session import new_work_dir
from tests.fixtures import exports_of, golden_rows


def test_quotients_are_rounded_once(spark):
    rows = [("1.00", "3.00"), ("-0.05", "10.00"), ("0.05", "-10.00"), ("0.0499999", "10.00"), ("1.00", "0.00"), (None, "1.00")]
    frame = spark.createDataFrame([(a and Decimal(a), Decimal(b)) for a, b in rows], "a decimal(20,7), b decimal(10,2)")
    found = [row[0] for row in frame.select(rounded_ratio(F.col("a"), F.col("b"), 18, 2)).collect()]
    assert found == [Decimal("0.33"), Decimal("-0.01"), Decimal("-0.01"), Decimal("0.00"), None, None]


def test_discount_and_average_cost_are_rounded_once(spark):
    lines = spark.createDataFrame(
        [("North", 1, n, 1, Decimal(price), Decimal("9.97")) for n, price in ((1, "66298.90"), (2, "133701.11"))],
        "branch string, cart_no long, sales_no long, quantity int, sales_price decimal(10,2), discount decimal(5,2)",
    )
    shares = {row.sales_no: row.line_discount for row in allocate_discount(lines).collect()}
    assert shares == {1: Decimal("3.30"), 2: Decimal("6.67")}
    purchases = spark.range(20001).select(
        F.lit("North").alias("branch"),
        F.lit(1).cast("long").alias("commodity_no"),
        F.col("id").alias("transaction_no"),
        F.lit(1).cast("long").alias("dealer_no"),
        F.when(F.col("id") == 0, Decimal("5.01")).otherwise(Decimal("5.00")).cast("decimal(10,2)").alias("unit_price"),
        F.lit(dt.date(2025, 1, 1)).alias("purchase_date"),
    )
    assert costing.cost_steps(purchases).first().avg_cost == Decimal("5.000000")


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_an_export_is_late_from_the_first_microsecond_after_two_days(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        limit = int(dt.datetime(2025, 1, 4, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
        at = spark.createDataFrame([(limit,), (limit + 1,)], "micros long").withColumn("at", F.timestamp_micros("micros"))
        late = at.orderBy("micros").select(lateness.is_late(F.col("at"), F.lit(dt.date(2025, 1, 1))))
        assert [row[0] for row in late.collect()] == [False, True]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_a_history_is_exact_when_the_middle_export_arrives_last(spark):
    rows = golden_rows()
    rows["dealers"] = [(1, "Ada", "Stone", phone, "North", dt.datetime(2025, 1, day)) for day, phone in ((1, "1"), (2, "2"), (3, "1"))]
    exports = exports_of(spark, rows)
    store = HistoryStore(spark, new_work_dir(spark, "history"))
    for batch_id, day in enumerate((1, 3, 2, 2)):
        store.merge("dealers", exports.raw("dealers").where(F.dayofmonth("exported_at") == day), batch_id)
    assert store.read("dealers").count() == 3
    assert sorted(map(tuple, store.read("dealers").drop("valid_to").collect())) == sorted(
        map(tuple, history.history(exports, "dealers").drop("valid_to").collect())
    )
