"""Ad hoc SQL over the reconciled fact and its dimensions (a star schema).

The fact and the four dimensions are registered as temporary views, so an
analyst's SQL is planned by Catalyst like any other query: filters on the
dimensions reach the fact through the join keys, and the small dimensions
are broadcast when the optimizer sees they are small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise import config
from branchwise.functions.calendar import calendar_columns, day_spine
from branchwise.operators import dimensions, reconciled
from branchwise.sources.exports import Exports

# Net revenue, profit and margin by city, quarter and place of production.
REVENUE_BY_CITY_QUARTER_ORIGIN = """
SELECT b.city,
       d.year,
       d.quarter,
       c.place_of_production,
       COUNT(*) AS lines,
       SUM(f.net_revenue) AS net_revenue,
       SUM(f.line_profit) AS profit,
       SUM(f.line_profit) / NULLIF(SUM(CASE WHEN f.line_profit IS NOT NULL THEN f.net_revenue END), 0) AS margin
FROM fact_sales_reconciled f
LEFT JOIN dim_branch b ON f.branch_id = b.branch_id
LEFT JOIN dim_date d ON f.date_key = d.date_key
LEFT JOIN dim_commodity c ON f.commodity_id = c.commodity_id
GROUP BY b.city, d.year, d.quarter, c.place_of_production
"""


def register_star(
    spark: SparkSession,
    exports: Exports,
    start: dt.date = config.LOAD_START,
    end: dt.date = config.LOAD_END,
) -> dict[str, DataFrame]:
    """Register the reconciled star schema as temporary views and return them."""
    views = {
        "fact_sales_reconciled": reconciled.fact_sales_reconciled(exports, start, end),
        "dim_branch": dimensions.dim_branch_seed(exports.current("branches")),
        "dim_commodity": dimensions.dim_commodity_sync(exports),
        "dim_dealer": dimensions.dim_dealer_sync(exports),
        "dim_date": day_spine(spark, start, end, "full_date").select(*calendar_columns(F.col("full_date"))),
    }
    for name, frame in views.items():
        frame.createOrReplaceTempView(name)
    return views


def star_query(
    spark: SparkSession, exports: Exports, sql: str = REVENUE_BY_CITY_QUARTER_ORIGIN
) -> DataFrame:
    """Run an analyst's SQL against the registered star schema."""
    register_star(spark, exports)
    return spark.sql(sql)
