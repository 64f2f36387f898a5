"""Closed months, change feeds, forecasts, restocks and suggestions on small exports made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from branchwise.operators import  reconciled, replenishment, reports, summaries, suppliers
from branchwise.operators.matching import commodity_match_suggestions, near_spellings
from branchwise.plans import stores
from branchwise.session import new_work_dir
from branchwise.sources.exports import Exports
from tests.fixtures import d, exports_of, golden_rows, money

NIGHT = dt.datetime(2024, 10, 3)
LATE = dt.datetime(2024, 11, 20)


def lines_of(spark, rows):
    return spark.createDataFrame(
        rows, "branch string, cart_no long, cart_date date, net_revenue decimal(18,2), gross_revenue decimal(18,2), discount decimal(5,2), source_commodity_no long"
    )


def test_a_planted_discount_effect_is_found(spark):
    rows = []
    for cart in range(400):
        day = dt.date(2024, 10, 1) + dt.timedelta(days=cart % 56)
        # Mondays have dearer carts and more discounts; a discounted cart is worth 5 more than its like.
        discounted = cart % 3 == 0 or (day.weekday() == 0 and cart % 4 != 0)
        value = Decimal(100 + 50 * (day.weekday() == 0) + 5 * discounted)
        rows.append(("North", cart, day, value, value, Decimal(discounted), 1))
    found = reports.matched_discount_effect(lines_of(spark, rows)).collect()
    assert len(found) > 10 and all(row.net_effect == pytest.approx(5) for row in found)
    assert [row.month for row in found if row.level == 1] == [None]


def test_restocks_answer_the_stock_outs_before_them(spark):
    rows = golden_rows()
    bought = [("2024-10-01", 1, 5), ("2024-10-04", 1, 5), ("2024-10-04", 2, 5), ("2024-10-20", 2, 1), ("2024-10-20", 2, 3)]
    rows["purchases"] = [(t, 1, dealer, n, money("1.00"), d(day), None, "North", NIGHT) for t, (day, dealer, n) in enumerate(bought)]
    sold = [("2024-10-02", 5), ("2024-10-03", 1), ("2024-10-05", 9), ("2024-10-21", 9)]
    rows["carts"] = [(n, d(day), None, None, "North", NIGHT) for n, (day, _) in enumerate(sold)]
    rows["cart_lines"] = [(n, 1, n, units, money("1.00"), "North", NIGHT) for n, (_, units) in enumerate(sold)]
    restocked = suppliers.restocks(exports_of(spark, rows))
    assert sorted((row.dealer_no, str(row.out_day), str(row.restock_day), row.days) for row in restocked.collect()) == [
        (1, "2024-10-02", "2024-10-04", 2),
        (2, "2024-10-02", "2024-10-04", 2),
        (2, "2024-10-05", "2024-10-20", 15),
    ]
    assert [(row.dealer_no, row.avg_days, row.speed_rank) for row in suppliers.supplier_lead_time(restocked).orderBy("dealer_no").collect()] == [(1, 2.0, 1), (2, 8.5, 2)]


def test_orders_cover_recent_sales_from_the_cheapest_listed_dealer(spark):
    rows = golden_rows()
    bought = [("2024-09-01", 1, 1, 5, "4.00"), ("2024-10-01", 1, 1, 5, "3.00"), ("2024-10-02", 1, 2, 1, "3.00"), ("2024-10-02", 1, 9, 1, "1.00")]
    bought += [("2024-12-01", 1, 2, 50, "0.50"), ("2024-10-01", 2, 9, 1, "2.00"), ("2024-10-01", 3, 1, 99, None)]
    rows["purchases"] = [(t, item, dealer, n, money(price), d(day), None, "North", NIGHT) for t, (day, item, dealer, n, price) in enumerate(bought)]
    sold = [("2024-10-02", 1, 5), ("2024-10-03", 1, 6), ("2024-10-30", 1, 3), ("2024-10-30", 2, 4), ("2024-10-30", 3, 4), ("2024-12-02", 1, 70)]
    rows["carts"] = [(n, d(day), None, None, "North", NIGHT) for n, (day, _, _) in enumerate(sold)]
    rows["cart_lines"] = [(n, item, n, units, money("1.00"), "North", NIGHT) for n, (_, item, units) in enumerate(sold)]
    found = replenishment.replenishment_plan(exports_of(spark, rows), d("2024-10-30"), 28).orderBy("commodity_no").collect()
    assert [tuple(row) for row in found] == [
        # 12 bought and 14 sold; the sale on the first day is older than 28 days.
        ("North", 1, -2, 9, 9, 1, money("3.00"), money("27.00")),
        ("North", 2, -3, 4, 4, None, None, None),
    ]


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:at] + b[at + 1 :] == a for at in range(len(b)))


def test_near_spellings_equal_brute_force(spark):
    names = ["", "a", "b", "ab", "ba", "abc", "abd", "acb", "aabc", "شاي", "شا", "شاو", "rice", "rise", "price", "rices", "ices", "aaaa", "aaa"]
    frame = spark.createDataFrame([(name,) for name in names], "name string")
    found = near_spellings(frame, frame.withColumnRenamed("name", "other")).collect()
    assert {tuple(row) for row in found} == {(a, b) for a in names for b in names if one_apart(a, b)}
    assert len(found) == len({tuple(row) for row in found})


def test_suggestions_for_unmatched_items(spark):
    rows = golden_rows()
    later = NIGHT + dt.timedelta(days=200)
    rows["commodities"] = [
        (1, "Rice", None, "North", NIGHT),
        (2, "Olive oil", None, "North", NIGHT),
        (3, None, None, "North", NIGHT),
        (1, "RICÉS ", None, "South", NIGHT),
        (2, "Olive oil", None, "South", NIGHT),
        (2, "Oil of olives", None, "South", later),
        (2, "Oil of olives", None, "South", later),
        (3, "Soap", None, "South", NIGHT),
    ]
    found = commodity_match_suggestions(exports_of(spark, rows), ("North", "South")).collect()
    assert sorted((row.commodity_no, row.commodity_name, row.commodity_id, row.suggested_name, row.reason) for row in found) == [
        (1, "RICÉS ", 1, "Rice", "spelling"),
        (2, "Oil of olives", 2, "Olive oil", "former_name"),
        (3, "Soap", None, None, None),
    ]


def test_merged_summaries_stay_within_their_bounds(spark, medium_dir):
    lines = reconciled.reconciled_lines(Exports.load(spark, medium_dir))
    target = new_work_dir(spark, "summaries")
    stores.write_summaries(lines, target)
    # One day is loaded again; the others keep their summaries.
    stored = stores.write_summaries(lines.where(F.col("cart_date") == dt.date(2025, 3, 3)), target)
    values, items = defaultdict(lambda: defaultdict(Decimal)), defaultdict(set)
    for row in lines.select("branch", "cart_no", "cart_date", "net_revenue", "source_commodity_no").collect():
        first = row.cart_date.replace(day=1)
        quarter = first.replace(month=(first.month - 1) // 3 * 3 + 1)
        for period in (("month", first), ("quarter", quarter), ("year", first.replace(month=1)), ("all", dt.date(2024, 10, 1))):
            values[row.branch, *period][row.cart_no] += row.net_revenue or 0
            items[row.branch, *period] |= {row.source_commodity_no} - {None}
    found = summaries.period_sales_summary(stored).collect()
    assert {(row.branch, row.period, row.period_start) for row in found} == set(values)
    for row in found:
        carts = sorted(values[row.branch, row.period, row.period_start].values())
        exact = len(items[row.branch, row.period, row.period_start])
        assert row.carts == len(carts)
        assert abs(row.commodities - exact) <= max(1, 0.05 * exact)
        for share, value in ((0.5, row.p50), (0.95, row.p95)):
            places = [place for place, other in enumerate(carts, 1) if other == value]
            assert min(abs(place - math.ceil(share * len(carts))) for place in places) <= 0.02 * len(carts) + 1
