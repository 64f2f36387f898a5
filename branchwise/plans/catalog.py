"""Runnable jobs: one function per query, each taking (spark, source_dir).

``source_dir`` is the folder holding the branch exports (carts, cart_lines,
purchases, commodities, dealers) and the configured branch rows (branches),
one Parquet table each.  Every function reads whole tables and returns a lazy
DataFrame; the few jobs that store tables write below the session's shared
checkpoint folder and return what they stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise import config
from branchwise.functions.calendar import calendar_columns, day_spine, iso_weekday
from branchwise.operators import (
    baskets,
    changes,
    checks,
    dimensions,
    extract,
    forecasting,
    history,
    lateness,
    matching,
    purchasing,
    reconciled,
    replenishment,
    reports,
    restatement,
    stock,
    summaries,
    suppliers,
)
from branchwise.plans import star, stores, warehouse
from branchwise.session import new_work_dir, stored
from branchwise.sources.exports import Exports


def _exports(spark: SparkSession, source_dir: str) -> Exports:
    return Exports.load(spark, source_dir)


def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return reconciled.reconciled_lines(_exports(spark, source_dir))


# Current tables -------------------------------------------------------------

def carts_current(spark: SparkSession, source_dir: str) -> DataFrame:
    return _exports(spark, source_dir).current("carts")


def cart_lines_current(spark: SparkSession, source_dir: str) -> DataFrame:
    return _exports(spark, source_dir).current("cart_lines")


def purchases_current(spark: SparkSession, source_dir: str) -> DataFrame:
    return _exports(spark, source_dir).current("purchases")


def commodities_current(spark: SparkSession, source_dir: str) -> DataFrame:
    return _exports(spark, source_dir).current("commodities")


def dealers_current(spark: SparkSession, source_dir: str) -> DataFrame:
    return _exports(spark, source_dir).current("dealers")


# Dimensions and key resolution ----------------------------------------------

def dim_branch_seed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seeds a fresh warehouse and returns its stored branch dimension."""
    target = new_work_dir(spark, "warehouse")
    warehouse.create_tables(spark, target)
    return warehouse.seed_dim_branch(spark, _exports(spark, source_dir).current("branches"), target)


def dim_dealer_sync(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.dim_dealer_sync(_exports(spark, source_dir))


def dim_commodity_sync(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.dim_commodity_sync(_exports(spark, source_dir))


def dim_date_sync(spark: SparkSession, source_dir: str) -> DataFrame:
    lines, _ = warehouse.resolved_lines(_exports(spark, source_dir), config.LOAD_START, config.LOAD_END)
    return warehouse.dim_date_rows(warehouse.judge_days(warehouse.branch_days(lines)))


def calendar_spine(spark: SparkSession, source_dir: str) -> DataFrame:
    days = day_spine(spark, config.LOAD_START, config.LOAD_END, "full_date")
    cart_days = (
        _exports(spark, source_dir)
        .current("carts")
        .where(F.col("cart_date").between(F.lit(config.LOAD_START), F.lit(config.LOAD_END)))
        .select(F.col("cart_date").alias("full_date"))
        .distinct()
        .withColumn("has_carts", F.lit(True))
    )
    return days.join(cart_days, "full_date", "left").select(
        "full_date",
        *calendar_columns("full_date"),
        iso_weekday("full_date").alias("weekday"),
        F.coalesce(F.col("has_carts"), F.lit(False)).alias("has_carts"),
    )


def branch_key_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.branch_key_resolution(spark, _exports(spark, source_dir).current("branches"))


def commodity_name_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.commodity_name_resolution(_exports(spark, source_dir))


def dealer_name_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.dealer_name_resolution(_exports(spark, source_dir))


def commodity_key_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.commodity_key_conflicts(_exports(spark, source_dir))


def dealer_key_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.dealer_key_conflicts(_exports(spark, source_dir))


def dealer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.history(_exports(spark, source_dir), "dealers")


def commodity_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.history(_exports(spark, source_dir), "commodities")


# Facts and loads -------------------------------------------------------------

def sales_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    return extract.sales_extract(_exports(spark, source_dir))


def fact_sales_reconciled(spark: SparkSession, source_dir: str) -> DataFrame:
    return reconciled.fact_sales_reconciled(_exports(spark, source_dir))


def fact_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loads the default day into a fresh warehouse and returns the stored day."""
    return warehouse.load_day(spark, _exports(spark, source_dir), new_work_dir(spark, "warehouse"))


def warehouse_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs the whole batch job into a fresh warehouse and returns the stored fact."""
    return warehouse.warehouse_backfill(spark, source_dir, new_work_dir(spark, "warehouse"))


def load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    lines, _ = warehouse.resolved_lines(_exports(spark, source_dir), config.LOAD_START, config.LOAD_END)
    days = stored(warehouse.branch_days(lines), "branch_days")
    return warehouse.audit(spark, days, config.LOAD_START, config.LOAD_END)


def cart_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return extract.cart_totals(_exports(spark, source_dir))


def flat_discount_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    return extract.flat_discount_profit(_exports(spark, source_dir))


def sales_without_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    return extract.sales_without_cost(_exports(spark, source_dir))


def parity_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    exports = _exports(spark, source_dir)
    return reports.parity_reconciliation(extract.parity_lines(exports), reconciled.reconciled_lines(exports))


# Integrity -------------------------------------------------------------------

def export_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.export_quarantine(_exports(spark, source_dir))


def primary_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.primary_key_check(_exports(spark, source_dir))


def foreign_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.foreign_key_check(_exports(spark, source_dir))


def column_domain_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.column_domain_check(_exports(spark, source_dir))


def late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    return lateness.late_arrivals(_exports(spark, source_dir))


def restatement_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return lateness.restatement_days(_exports(spark, source_dir))


# Reports on the reconciled fact ---------------------------------------------

def star_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.star_query(spark, _exports(spark, source_dir))


def sales_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_trend(_lines(spark, source_dir))


def sales_pattern(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_pattern(_lines(spark, source_dir))


def sales_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_forecast(_lines(spark, source_dir))


def discount_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.discount_impact(_lines(spark, source_dir))


def branch_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.branch_performance(_lines(spark, source_dir))


def product_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.product_performance(_lines(spark, source_dir))


def monthly_branch_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_branch_kpis(_lines(spark, source_dir))


def year_over_year_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.year_over_year_growth(_lines(spark, source_dir))


def commodity_margin_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.commodity_margin_trend(_lines(spark, source_dir))


def margin_by_origin(spark: SparkSession, source_dir: str) -> DataFrame:
    exports = _exports(spark, source_dir)
    return reports.margin_by_origin(reconciled.reconciled_lines(exports), exports.current("commodities"))


def dealer_sales_contribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.dealer_sales_contribution(_lines(spark, source_dir))


def weekly_branch_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.weekly_branch_sales(_lines(spark, source_dir))


def approx_cart_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.approx_cart_value_quantiles(_lines(spark, source_dir))


def hourly_sales_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.hourly_sales_profile(_lines(spark, source_dir))


def rolling_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.rolling_revenue(_lines(spark, source_dir))


def commodity_abc_classification(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.commodity_abc_classification(_lines(spark, source_dir))


def negative_margin_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.negative_margin_lines(_lines(spark, source_dir))


def stock_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    exports = _exports(spark, source_dir)
    return stock.stock_impact(exports, reconciled.reconciled_lines(exports))


def demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecasting.demand_forecast(_lines(spark, source_dir))


def revenue_smoothing_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecasting.revenue_smoothing_forecast(_lines(spark, source_dir))


def forecast_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecasting.forecast_backtest(_lines(spark, source_dir))


def discount_elasticity(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecasting.discount_elasticity(_lines(spark, source_dir))


def commodity_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecasting.commodity_segments(_lines(spark, source_dir))


# Purchasing, prices and stock -----------------------------------------------

def running_average_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    return purchasing.running_average_cost(_exports(spark, source_dir))


def dealer_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return purchasing.dealer_performance(_exports(spark, source_dir))


def dealer_price_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    return purchasing.dealer_price_comparison(_exports(spark, source_dir))


def single_source_commodities(spark: SparkSession, source_dir: str) -> DataFrame:
    return purchasing.single_source_commodities(_exports(spark, source_dir))


def purchase_price_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return purchasing.purchase_price_trend(_exports(spark, source_dir))


def approx_price_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return purchasing.approx_price_quantiles(_exports(spark, source_dir))


def price_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return purchasing.price_outliers(_exports(spark, source_dir))


def price_change_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return purchasing.price_change_history(_exports(spark, source_dir))


def cross_branch_price_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    return purchasing.cross_branch_price_gap(_exports(spark, source_dir))


def commodity_lifecycle(spark: SparkSession, source_dir: str) -> DataFrame:
    return purchasing.commodity_lifecycle(_exports(spark, source_dir))


def stock_on_hand(spark: SparkSession, source_dir: str) -> DataFrame:
    return stock.stock_on_hand(_exports(spark, source_dir))


def stockout_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return stock.stockout_sales(_exports(spark, source_dir))


def inventory_turnover(spark: SparkSession, source_dir: str) -> DataFrame:
    return stock.inventory_turnover(_exports(spark, source_dir))


def fifo_cost_of_goods(spark: SparkSession, source_dir: str) -> DataFrame:
    return stock.fifo_cost_of_goods(_exports(spark, source_dir))


# Baskets ---------------------------------------------------------------------

def basket_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return baskets.basket_size_distribution(_exports(spark, source_dir))


def frequent_item_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return baskets.frequent_item_pairs(_exports(spark, source_dir))


def approx_distinct_commodities(spark: SparkSession, source_dir: str) -> DataFrame:
    return baskets.approx_distinct_commodities(_exports(spark, source_dir))


def approx_top_commodities(spark: SparkSession, source_dir: str) -> DataFrame:
    return baskets.approx_top_commodities(_exports(spark, source_dir))


def month_close_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    return restatement.month_close_restatement(_exports(spark, source_dir))


def fifo_inventory_valuation(spark: SparkSession, source_dir: str) -> DataFrame:
    return stock.fifo_inventory_valuation(_exports(spark, source_dir))


def supplier_lead_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores the restock of every stock-out and dealer, and ranks the dealers by them."""
    return suppliers.supplier_lead_time(stored(suppliers.restocks(_exports(spark, source_dir)), "restocks"))


def replenishment_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    return replenishment.replenishment_plan(_exports(spark, source_dir))


def commodity_match_suggestions(spark: SparkSession, source_dir: str) -> DataFrame:
    return matching.commodity_match_suggestions(_exports(spark, source_dir))


def matched_discount_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.matched_discount_effect(_lines(spark, source_dir))


def period_sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores the daily summaries and answers every period from them alone."""
    return summaries.period_sales_summary(stores.write_summaries(_lines(spark, source_dir), new_work_dir(spark, "summaries")))


def fact_change_feed(
    spark: SparkSession, source_dir: str, since: dt.datetime = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)
) -> DataFrame:
    """Stores and returns what the load of today's exports changes in the fact as it was loaded at a past moment."""
    exports = _exports(spark, source_dir)
    old, new = (reconciled.fact_sales_reconciled(state) for state in (exports.before(since), exports))
    return stored(changes.change_feed(old, new), "changes")
