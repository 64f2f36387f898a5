"""The reconciled sales fact: one additive row per sold line.

Unlike the parity fact, every measure here can be summed:

* gross_revenue = quantity * sales_price;
* the cart discount D is split over the cart's lines by gross, exactly to the
  cent: with lines ordered by sales_no and G_i the running gross, a line gets
  round(D*G_i/G) - round(D*G_(i-1)/G), so shares always add up to D;
* net_revenue = gross - line_discount;
* unit_cost is the as-of mean purchase price (NULL before the first priced
  purchase), line_cost = unit_cost * quantity, line_profit = net - line_cost;
* dealer_id is the supplier of the latest purchase on or before the sale day.

Per-cart work is one window over (branch, cart_no); the exports promise
carts of at most about a hundred and twenty lines, so no window partition
grows with the data.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from branchwise import config
from branchwise.functions.calendar import date_key
from branchwise.functions.money import rounded_ratio
from branchwise.operators.costing import COMMODITY, daily_cost
from branchwise.operators.dimensions import commodity_name_resolution, data_branch_ids
from branchwise.operators.extract import CART, lines_in_range, sale_day_keys
from branchwise.sources.exports import Exports

MONEY = T.DecimalType(18, 2)
CART_MONEY = T.DecimalType(20, 2)

COLUMNS = [
    "branch",
    "branch_id",
    "sales_no",
    "cart_no",
    "date_key",
    "commodity_id",
    "dealer_id",
    "source_commodity_no",
    "quantity",
    "sales_price",
    "unit_cost",
    "gross_revenue",
    "line_discount",
    "net_revenue",
    "line_cost",
    "line_profit",
]


def allocate_discount(lines: DataFrame, cart: Sequence[str] = CART) -> DataFrame:
    """Add gross_revenue and line_discount to lines carrying their cart's discount; ``cart`` are a cart's key columns.

    A cart holds a bounded number of lines (the exports promise at most about
    a hundred and twenty), so the running gross is a window per cart; the
    cart total shares the same partitioning and order, hence one sort.
    """
    gross = (F.col("quantity") * F.col("sales_price")).cast(MONEY)
    counted = F.coalesce(F.col("gross_revenue"), F.lit(0))
    by_sale = Window.partitionBy(*cart).orderBy("sales_no")
    running = by_sale.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = by_sale.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    with_gross = lines.withColumn("gross_revenue", gross)
    upto = F.sum(counted).over(running).cast(CART_MONEY)
    cart_gross = F.sum(counted).over(whole).cast(CART_MONEY)
    before = (upto - counted).cast(CART_MONEY)
    discount = F.coalesce(F.col("discount"), F.lit(0))

    def cumulative_share(g):
        return rounded_ratio(discount * g, cart_gross, MONEY.precision, MONEY.scale)

    share = F.when(
        cart_gross > 0, (cumulative_share(upto) - cumulative_share(before)).cast(MONEY)
    ).otherwise(F.lit(0).cast(MONEY))
    return with_gross.withColumn("line_discount", share)


def reconciled_lines(
    exports: Exports,
    start: dt.date = config.LOAD_START,
    end: dt.date = config.LOAD_END,
    order: Sequence[str] = config.SOURCE_BRANCHES,
    commodity_ids: DataFrame | None = None,
) -> DataFrame:
    lines = lines_in_range(exports, start, end)
    cost = daily_cost(sale_day_keys(exports, start, end), exports.current("purchases"))
    if commodity_ids is None:
        commodity_ids = commodity_name_resolution(exports, order)

    # Commodity ids join the small per-(commodity, day) cost table, so the
    # sales-sized lines meet the commodity side in one join.
    per_day = cost.join(commodity_ids.select(*COMMODITY, "commodity_id"), COMMODITY, "left")
    allocated = allocate_discount(lines)
    net = (F.col("gross_revenue") - F.col("line_discount")).cast(MONEY)
    line_cost = (F.col("avg_cost") * F.col("quantity")).cast(MONEY)
    return (
        allocated.join(per_day, [*COMMODITY, "cart_date"], "left")
        .join(data_branch_ids(exports).select("branch", "branch_id"), "branch", "left")
        .select(
            "branch",
            "branch_id",
            "sales_no",
            "cart_no",
            date_key("cart_date").alias("date_key"),
            "commodity_id",
            F.col("last_dealer_no").alias("dealer_id"),
            F.col("commodity_no").alias("source_commodity_no"),
            "quantity",
            "sales_price",
            F.col("avg_cost").alias("unit_cost"),
            "gross_revenue",
            "line_discount",
            net.alias("net_revenue"),
            line_cost.alias("line_cost"),
            (net - line_cost).cast(MONEY).alias("line_profit"),
            "cart_date",
            "cart_time",
            "discount",
        )
    )


def fact_sales_reconciled(
    exports: Exports,
    start: dt.date = config.LOAD_START,
    end: dt.date = config.LOAD_END,
    order: Sequence[str] = config.SOURCE_BRANCHES,
) -> DataFrame:
    """The stored columns of the reconciled fact (reports use ``reconciled_lines``,
    which also carries the cart's date, time and discount)."""
    return reconciled_lines(exports, start, end, order).select(*COLUMNS)
