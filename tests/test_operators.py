"""Operators against brute-force Python versions on small made-up exports."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from branchwise.functions.names import fold_name
from branchwise.operators import baskets, history, reconciled
from branchwise.sources.exports import SCHEMAS, merge_current
from tests.fixtures import EXPORTED, exports_of, golden_rows

DAY0 = dt.date(2024, 9, 25)


def random_branch(seed: int, n_lines: int = 60, n_lots: int = 25) -> dict[str, list[tuple]]:
    """A made-up branch with random purchases and sales of three commodities."""
    rnd = random.Random(seed)
    rows = {"carts": [], "cart_lines": [], "purchases": [], "commodities": [], "dealers": [], "branches": []}
    for c in (1, 2, 3):
        rows["commodities"].append((c, f"Item {c}", "Here", "North", EXPORTED))
    rows["dealers"].append((1, "Ada", "Stone", None, "North", EXPORTED))
    for t in range(1, n_lots + 1):
        rows["purchases"].append((
            t, rnd.choice([1, 2, 3]), 1, rnd.choice([0, 1, 2, 5, 8]),
            Decimal(rnd.randint(100, 900)) / 100, DAY0 + dt.timedelta(days=rnd.randint(0, 40)), None, "North", EXPORTED,
        ))
    for cart in range(1, n_lines // 3 + 1):
        rows["carts"].append((cart, DAY0 + dt.timedelta(days=rnd.randint(0, 45)), None, Decimal("1.00"), "North", EXPORTED))
    for s in range(1, n_lines + 1):
        rows["cart_lines"].append((
            s, rnd.choice([1, 2, 3]), rnd.randint(1, n_lines // 3), rnd.choice([-1, 1, 2, 3, 4]),
            Decimal(rnd.randint(100, 2000)) / 100, "North", EXPORTED,
        ))
    return rows


def brute_fifo(rows):
    carts = {c[0]: c[1] for c in rows["carts"]}
    lots = defaultdict(list)
    for t, c, _, q, price, day, *_ in sorted(rows["purchases"], key=lambda r: (r[5], r[0])):
        if q and q > 0 and price is not None and day is not None:
            lots[c].append([day, q, price])
    out = {}
    lines = [(carts[l[2]], l[2], l[0], l[1], l[3]) for l in rows["cart_lines"] if l[2] in carts and l[3] > 0]
    for day, cart, sale, c, q in sorted(lines):
        covered, cost = 0, Decimal("0")
        for lot in lots[c]:
            if lot[0] > day or covered == q:
                continue
            take = min(lot[1], q - covered)
            lot[1] -= take
            covered += take
            cost += take * lot[2]
        out[sale] = (covered, q - covered, cost)
    return out


def test_discount_shares_add_up_to_the_cart_discount(spark):
    rows = random_branch(5)
    fact = reconciled.fact_sales_reconciled(exports_of(spark, rows), DAY0, DAY0 + dt.timedelta(days=60), ("North",))
    per_cart = fact.groupBy("cart_no").agg(F.sum("line_discount").alias("d"), F.sum("gross_revenue").alias("g")).collect()
    for row in per_cart:
        assert row.d == (Decimal("1.00") if row.g > 0 else Decimal("0.00"))


def test_merge_current_ignores_arrival_order(spark):
    older = ("North", dt.datetime(2025, 1, 1))
    newer = ("North", dt.datetime(2025, 1, 2))
    a = [(1, dt.date(2025, 1, 1), None, Decimal("0.00"), *newer)]
    b = [(1, dt.date(2024, 12, 31), None, Decimal("5.00"), *older), (2, dt.date(2025, 1, 1), None, None, *older)]
    def frame(values):
        return spark.createDataFrame(values, SCHEMAS["carts"])

    one = merge_current(merge_current(None, frame(a), "carts"), frame(b), "carts")
    two = merge_current(merge_current(None, frame(b), "carts"), frame(a), "carts")
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, two.collect()))
    assert {r.cart_no: r.discount for r in one.collect()} == {1: Decimal("0.00"), 2: None}


def test_history_versions(spark):
    t = [dt.datetime(2025, 1, d) for d in range(1, 6)]
    rows = golden_rows()
    rows["dealers"] = [
        (1, "Ada", "Stone", "1", "North", t[0]),
        (1, "Ada", "Stone", "1", "North", t[1]),
        (1, "Ada", "Stone", None, "North", t[2]),
        (1, "Ada", "Stone", None, "North", t[2]),
        (1, "Ada", "Stone", "1", "North", t[4]),
    ]
    got = history.history(exports_of(spark, rows), "dealers").orderBy("valid_from").collect()
    assert [(r.valid_from, r.valid_to, r.phone, r.is_current) for r in got] == [
        (t[0], t[2], "1", False),
        (t[2], t[4], None, False),
        (t[4], None, "1", True),
    ]


def test_name_keys():
    # Made-up names in Latin and Arabic script.
    assert fold_name("Café  Noir ") == fold_name("CAFE  NOIR") == "cafe  noir"
    assert fold_name("مُحَمَّد") == fold_name("محمد")
    assert fold_name("Straße") == fold_name("STRASSE")
    assert fold_name(" x") != fold_name("x")


def test_frequent_pairs_match_brute_force(spark):
    rows = random_branch(6, n_lines=90)
    start, end = DAY0, DAY0 + dt.timedelta(days=60)
    carts = {c[0] for c in rows["carts"]}
    basket = defaultdict(set)
    for line in rows["cart_lines"]:
        if line[2] in carts:
            basket[line[2]].add(line[1])
    n = len(basket)
    counts = defaultdict(int)
    for items in basket.values():
        for a, b in itertools.combinations(sorted(items), 2):
            counts[(a, b)] += 1
    want = {k: v for k, v in counts.items() if v >= 2 and v / n >= 0.005}
    got = baskets.frequent_item_pairs(exports_of(spark, rows), start, end).collect()
    assert {(r.item_a, r.item_b): r.carts for r in got} == want


def test_calendar_functions(spark):
    from branchwise.functions.calendar import calendar_columns, date_text, iso_weekday, iso_year

    row = spark.createDataFrame([(dt.date(2024, 12, 30),)], "d date").select(
        *calendar_columns("d"), date_text("d").alias("text"), iso_weekday("d").alias("wd"), iso_year("d").alias("iy")
    ).first()
    assert tuple(row) == (20241230, 2024, 12, 30, 1, 4, "2024-12-30", 1, 2025)
