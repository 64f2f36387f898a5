"""Approximate and model-based jobs against exact brute-force values at sf0.01."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from branchwise import config
from branchwise.operators import baskets, purchasing, reconciled, reports
from branchwise.operators.extract import lines_in_range
from branchwise.sources.exports import Exports


@pytest.fixture(scope="module")
def exports(spark, medium_dir):
    return Exports.load(spark, medium_dir)


def within_rank(values: list, got, q: float) -> bool:
    """``got`` is one of the values whose 1-based rank r has |r - ceil(q*n)| <= 0.01*n + 1."""
    n = len(values)
    target = math.ceil(q * n)
    allowed = {values[r - 1] for r in range(1, n + 1) if abs(r - target) <= 0.01 * n + 1}
    return got in allowed


def test_cart_value_quantiles(exports):
    lines = reconciled.reconciled_lines(exports)
    got = {r.branch: r for r in reports.approx_cart_value_quantiles(lines).collect()}
    values = defaultdict(list)
    for row in reports.cart_values(lines).where(F.col("value").isNotNull()).collect():
        values[row.branch].append(row.value)
    assert set(got) == set(values)
    for branch, vals in values.items():
        vals.sort()
        assert got[branch].carts == len(vals)
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.95, "p95")):
            assert within_rank(vals, getattr(got[branch], name), q)


def test_price_quantiles(exports):
    got = {(r.branch, r.commodity_no): r for r in purchasing.approx_price_quantiles(exports).collect()}
    prices = defaultdict(list)
    for row in exports.current("purchases").where("commodity_no IS NOT NULL AND unit_price IS NOT NULL").collect():
        prices[(row.branch, row.commodity_no)].append(row.unit_price)
    assert set(got) == set(prices)
    for key, vals in prices.items():
        vals.sort()
        assert got[key].n == len(vals)
        assert within_rank(vals, got[key].p50, 0.5) and within_rank(vals, got[key].p90, 0.9)


def test_distinct_commodities_within_five_percent(exports):
    got = {(r.branch, r.month): r.distinct_commodities for r in baskets.approx_distinct_commodities(exports).collect()}
    exact = (
        lines_in_range(exports, config.LOAD_START, config.LOAD_END)
        .where("commodity_no IS NOT NULL")
        .groupBy("branch", F.trunc("cart_date", "month").alias("month"))
        .agg(F.count_distinct("commodity_no").alias("n"))
        .collect()
    )
    assert set(got) == {(r.branch, r.month) for r in exact}
    for row in exact:
        assert abs(got[(row.branch, row.month)] - row.n) <= 0.05 * row.n


def test_top_commodities(exports):
    got = baskets.approx_top_commodities(exports).collect()
    units = defaultdict(dict)
    lines = lines_in_range(exports, config.LOAD_START, config.LOAD_END)
    for row in (
        lines.where("commodity_no IS NOT NULL AND quantity IS NOT NULL")
        .groupBy("branch", "commodity_no")
        .agg(F.sum("quantity").alias("u"))
        .collect()
    ):
        units[row.branch][row.commodity_no] = row.u
    for branch, per_item in units.items():
        returned = [r for r in got if r.branch == branch]
        assert len(returned) == min(20, len(per_item))
        total = sum(per_item.values())
        twentieth = sorted(per_item.values(), reverse=True)[min(20, len(per_item)) - 1]
        for r in returned:
            assert per_item[r.commodity_no] >= twentieth - 0.001 * total
            assert abs(r.units - per_item[r.commodity_no]) <= 0.001 * total
