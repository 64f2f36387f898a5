"""Both facts on the hand-worked example, value by value, and its variations."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from branchwise.operators import extract, reconciled
from tests.fixtures import EXPORTED, d, exports_of, golden_rows, money

START, END = dt.date(2024, 10, 1), dt.date(2024, 12, 31)
ORDER = ("North", "South")


def test_parity_extract_values(spark):
    got = extract.sales_extract(exports_of(spark, golden_rows()), START, END).orderBy("sales_no", "dealer_no").collect()
    assert [(r.sales_no, r.dealer_no) for r in got] == [(1, 1), (1, 2), (2, 2), (4, 1), (4, 2), (5, 2), (6, 2), (7, 2)]
    by_sale = {r.sales_no: r for r in got}
    assert by_sale[1].total_cart_sales_price == Decimal("160.00")
    assert by_sale[1].purchase_price == Decimal("5.000000")
    assert by_sale[1].profit == Decimal("4.500000")
    assert by_sale[2].profit == Decimal("7.000000")
    assert by_sale[4].purchase_price == Decimal("7.000000")
    assert by_sale[4].total_cart_sales_price == Decimal("30.00")
    assert by_sale[5].total_cart_sales_price == Decimal("135.00")
    assert by_sale[5].profit == Decimal("2.888889")


def test_reconciled_values(spark):
    got = reconciled.fact_sales_reconciled(exports_of(spark, golden_rows()), START, END, ORDER).orderBy("sales_no").collect()
    expected = [
        (1, 1, "20.00", "2.00", "18.00", "10.00", "8.00"),
        (2, 2, "20.00", "2.00", "18.00", "12.00", "6.00"),
        (3, None, "40.00", "4.00", "36.00", "None", "None"),
        (4, 2, "30.00", "0.00", "30.00", "21.00", "9.00"),
        (5, 2, "135.00", "0.33", "134.67", "108.00", "26.67"),
        (6, 2, "135.00", "0.34", "134.66", "108.00", "26.66"),
        (7, 2, "135.00", "0.33", "134.67", "108.00", "26.67"),
    ]
    assert [
        (r.sales_no, r.dealer_id, str(r.gross_revenue), str(r.line_discount), str(r.net_revenue),
         str(r.line_cost), str(r.line_profit))
        for r in got
    ] == expected
    assert {r.branch_id for r in got} == {1}


def _with_south(change) -> dict[str, list[tuple]]:
    rows = golden_rows()
    south = golden_rows("South")
    south["branches"] = []
    change(south)
    for table, values in south.items():
        rows[table] = rows[table] + values
    rows["branches"] = rows["branches"] + [(2, "South", "South Town")]
    return rows


def test_unpriced_purchases_keep_line_with_null_cost(spark):
    rows = golden_rows()
    rows["purchases"][3] = (4, 2, 2, 5, None, d("2024-09-15"), None, "North", EXPORTED)
    got = extract.sales_extract(exports_of(spark, rows), START, END).where(F.col("commodity_no") == 2).collect()
    assert got and all(r.purchase_price is None and r.profit is None for r in got)


@pytest.mark.parametrize("reexport", [True, False])
def test_newest_export_wins(spark, reexport):
    rows = golden_rows()
    later = EXPORTED + dt.timedelta(days=3)
    if reexport:
        rows["carts"].append((3, d("2024-12-30"), "18:30:00", money("0.00"), "North", later))
    rows["carts"].append(rows["carts"][0])
    got = reconciled.fact_sales_reconciled(exports_of(spark, rows), START, END, ORDER)
    cart3 = got.where(F.col("cart_no") == 3).agg(F.sum("line_discount")).first()[0]
    assert cart3 == (Decimal("0.00") if reexport else Decimal("1.00"))
    assert got.count() == 7
