"""Plan shape of the heavy jobs: no pair-producing joins, Python only over dimensions."""

from __future__ import annotations

import pytest

from branchwise import config
from branchwise.operators import extract
from branchwise.plans import catalog
from branchwise.sources.exports import Exports


def physical_plan(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def test_name_keys_only_touch_dimension_rows(spark, small_dir):
    plan = physical_plan(catalog.fact_sales_reconciled(spark, small_dir))
    for block in plan.split("ArrowEvalPython")[1:]:
        scanned = block.split("FileScan parquet")[1] if "FileScan parquet" in block else ""
        assert "cart_lines" not in scanned.split("\n")[0]


def test_column_pruning_reaches_the_scan(spark, small_dir):
    plan = physical_plan(catalog.stock_on_hand(spark, small_dir))
    purchase_scans = [line for line in plan.splitlines() if "FileScan" in line and "purchases.parquet" in line]
    assert purchase_scans
    assert all("unit_price" not in line.split("ReadSchema:")[1] for line in purchase_scans)


def scans(plan: str, table: str) -> int:
    return sum("FileScan" in line and f"{table}.parquet" in line for line in plan.splitlines())


def test_only_repeated_keys_are_copied_per_distinct_count(spark, small_dir):
    plan = physical_plan(catalog.primary_key_check(spark, small_dir))
    copied = plan.split("Expand")[1:]
    assert copied
    assert all("Window" in block.split("FileScan")[0] for block in copied)


def test_item_pairs_read_the_lines_once(spark, small_dir):
    assert scans(physical_plan(catalog.frequent_item_pairs(spark, small_dir)), "cart_lines") == 0


def test_year_over_year_growth_reads_the_lines_once(spark, small_dir):
    once = scans(physical_plan(catalog.fact_sales_reconciled(spark, small_dir)), "cart_lines")
    assert scans(physical_plan(catalog.year_over_year_growth(spark, small_dir)), "cart_lines") <= once


def test_classes_are_shared_out_from_stored_item_totals(spark, small_dir):
    assert scans(physical_plan(catalog.commodity_abc_classification(spark, small_dir)), "cart_lines") == 0


def test_sale_days_shuffle_the_lines_once(spark, small_dir):
    keys = extract.sale_day_keys(Exports.load(spark, small_dir), config.LOAD_START, config.LOAD_END)
    # The lines by cart, the carts by number, and the distinct days.
    assert physical_plan(keys).count("Exchange hashpartitioning") <= 3
