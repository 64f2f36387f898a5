"""The parity extract: costed, discounted cart lines as the legacy job computes them.

For a cart dated d with discount D and a line selling commodity c:

* cost(c, d) is the unweighted mean unit price of c's purchases dated on or
  before d;
* n(c) counts c's purchases, of any date, whose dealer is in the dealer list;
* the line is kept when c is in the catalogue, n(c) > 0 and c was bought on or
  before d;
* T sums the unit prices of all the cart's lines, kept or not, and K sums n(c)
  over the kept lines;
* the legacy cart total is K*T, and a line's unit profit is
  price - price*D/(K*T) - cost;
* a kept line is repeated once per distinct known dealer who ever supplied c.

The legacy job produced this by joining every line to every other line of its
cart and to every purchase of its commodity, then de-duplicating.  Here T and
K are window sums per cart and n(c) comes from a pre-aggregated supply
table, so no fan-out beyond the final one row per dealer is ever materialised.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from branchwise import config
from branchwise.functions.joins import spread_join
from branchwise.operators.costing import COMMODITY, daily_cost, dealer_supply, positive
from branchwise.sources.exports import Exports

CART = ["branch", "cart_no"]


def lines_in_range(exports: Exports, start: dt.date, end: dt.date) -> DataFrame:
    """Current lines whose current cart is dated in [start, end], with cart fields."""
    carts = exports.current("carts").where(F.col("cart_date").between(F.lit(start), F.lit(end)))
    return exports.current("cart_lines").join(
        carts.select(*CART, "cart_date", "cart_time", "discount"), CART
    )


def cart_commodities(exports: Exports) -> DataFrame:
    """``commodities``: what any line export of a cart names, as one array per (branch, cart_no)."""
    lines = exports.raw("cart_lines").where(F.col("commodity_no").isNotNull())
    return lines.groupBy(*CART).agg(F.collect_set("commodity_no").alias("commodities"))


def sale_day_keys(exports: Exports, start: dt.date, end: dt.date) -> DataFrame:
    """(branch, commodity_no, cart_date) of every commodity sold on a day in range.

    Taken from the commodities of each cart in all line exports, a grouped
    aggregate combined map-side, joined to the current carts: a superset of the
    keys the current lines need, found without re-deriving the current lines.
    Grouping by cart is also how the join needs the rows, so they are shuffled
    once.
    """
    carts = exports.current("carts").where(F.col("cart_date").between(F.lit(start), F.lit(end)))
    dated = cart_commodities(exports).join(carts.select(*CART, "cart_date"), CART)
    return dated.select("branch", F.explode("commodities").alias("commodity_no"), "cart_date").distinct()


def commodity_days(
    keys: DataFrame, exports: Exports, supply_counts: DataFrame | None = None
) -> DataFrame:
    """Everything the parity rules need per (branch, commodity, sale day).

    The as-of cost of each distinct day the commodity sold on, with its
    catalogue name, whether it is listed and its supply count folded in.  This
    table is bounded by commodities x sale days, so the per-commodity joins run
    here and the sales-sized line table meets it in a single join.
    ``supply_counts`` may carry further columns per commodity.
    """
    purchases = exports.current("purchases")
    if supply_counts is None:
        supply_counts, _ = dealer_supply(purchases, exports.current("dealers"))
    catalogue = (
        exports.current("commodities")
        .select(*COMMODITY, "commodity_name", F.lit(True).alias("listed"))
        .join(supply_counts, COMMODITY, "left")
    )
    cost = daily_cost(keys, purchases)
    return cost.join(catalogue, COMMODITY, "left")


def annotated_lines(
    exports: Exports,
    start: dt.date = config.LOAD_START,
    end: dt.date = config.LOAD_END,
    supply_counts: DataFrame | None = None,
) -> DataFrame:
    """Lines in range with their as-of cost, supply count, kept flag, T and K."""
    lines = lines_in_range(exports, start, end)
    per_day = commodity_days(sale_day_keys(exports, start, end), exports, supply_counts)
    annotated = lines.join(per_day, [*COMMODITY, "cart_date"], "left")
    kept = (
        F.coalesce(F.col("listed"), F.lit(False))
        & positive(F.col("supply_purchases"))
        & positive(F.col("purchases_to_date"))
    )
    # Carts are bounded (about a hundred and twenty lines at most), so T and K
    # are window sums per cart.
    whole_cart = Window.partitionBy(*CART)
    return annotated.withColumn("kept", kept).select(
        "*",
        F.sum("sales_price").over(whole_cart).alias("price_sum"),
        F.sum(F.when(F.col("kept"), F.col("supply_purchases"))).over(whole_cart).alias("k_factor"),
    )


def _parity_total():
    return (F.col("k_factor") * F.col("price_sum")).cast(T.DecimalType(20, 2))


def parity_lines(
    exports: Exports,
    start: dt.date = config.LOAD_START,
    end: dt.date = config.LOAD_END,
    supply_counts: DataFrame | None = None,
) -> DataFrame:
    """The kept lines with the legacy cart total and their unit profit, one row each.

    The extract repeats a line ``known_dealers`` times; sums over the extract
    are taken here, without repeating anything.
    """
    total = _parity_total()
    share = F.try_divide(F.col("sales_price") * F.col("discount"), total)
    profit = F.col("sales_price") - share - F.col("avg_cost")
    return annotated_lines(exports, start, end, supply_counts).where("kept").select(
        "*",
        total.alias("total_cart_sales_price"),
        F.col("avg_cost").alias("purchase_price"),
        profit.cast(T.DecimalType(18, 6)).alias("profit"),
    )


def sales_extract(
    exports: Exports, start: dt.date = config.LOAD_START, end: dt.date = config.LOAD_END
) -> DataFrame:
    """One row per kept line and distinct known dealer of its commodity."""
    supply_counts, supply_dealers = dealer_supply(exports.current("purchases"), exports.current("dealers"))
    kept = parity_lines(exports, start, end, supply_counts)
    return spread_join(kept, supply_dealers, COMMODITY, by="sales_no").select(
        "sales_no",
        "commodity_no",
        "commodity_name",
        "cart_no",
        "quantity",
        "sales_price",
        "cart_date",
        "discount",
        "branch",
        "dealer_no",
        "first_name",
        "last_name",
        "total_cart_sales_price",
        "purchase_price",
        "profit",
    )


def cart_totals(
    exports: Exports, start: dt.date = config.LOAD_START, end: dt.date = config.LOAD_END
) -> DataFrame:
    """Per cart in range: the legacy inflated total K*T next to the true gross."""
    gross = F.col("quantity") * F.col("sales_price")
    per_cart = (
        annotated_lines(exports, start, end)
        .groupBy(*CART)
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("sales_price").alias("price_sum"),
            F.sum(F.when(F.col("kept"), F.col("supply_purchases"))).alias("k_factor"),
            F.sum(gross).alias("gross"),
        )
    )
    carts = exports.current("carts").where(F.col("cart_date").between(F.lit(start), F.lit(end)))
    joined = carts.select(*CART, "cart_date", "discount").join(per_cart, CART, "left")
    price_sum = F.coalesce(F.col("price_sum"), F.lit(0)).cast(T.DecimalType(20, 2))
    k_factor = F.coalesce(F.col("k_factor"), F.lit(0)).cast("bigint")
    return joined.select(
        "branch",
        "cart_no",
        "cart_date",
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
        price_sum.alias("price_sum"),
        k_factor.alias("k_factor"),
        (k_factor * price_sum).cast(T.DecimalType(30, 2)).alias("parity_total"),
        F.coalesce(F.col("gross"), F.lit(0)).cast(T.DecimalType(20, 2)).alias("gross"),
        "discount",
    )


def flat_discount_profit(
    exports: Exports, start: dt.date = config.LOAD_START, end: dt.date = config.LOAD_END
) -> DataFrame:
    """The documented simple profit: price less the whole cart discount less cost."""
    kept = annotated_lines(exports, start, end).where("kept")
    flat = F.col("sales_price") - F.col("discount") - F.col("avg_cost")
    return kept.select(
        "branch",
        "sales_no",
        "cart_date",
        "sales_price",
        "discount",
        F.col("avg_cost").alias("cost"),
        flat.cast(T.DecimalType(18, 6)).alias("flat_profit"),
    )


def sales_without_cost(
    exports: Exports, start: dt.date = config.LOAD_START, end: dt.date = config.LOAD_END
) -> DataFrame:
    """Lines whose commodity had no purchase on or before the sale day."""
    lines = lines_in_range(exports, start, end).where(F.col("commodity_no").isNotNull())
    purchases = exports.current("purchases")
    cost = daily_cost(sale_day_keys(exports, start, end), purchases)
    first_bought = (
        purchases.where(F.col("commodity_no").isNotNull())
        .groupBy(*COMMODITY)
        .agg(F.min("purchase_date").alias("first_purchase_date"))
    )
    return (
        lines.join(cost, [*COMMODITY, "cart_date"], "left")
        .where(~positive(F.col("purchases_to_date")))
        .join(first_bought, COMMODITY, "left")
        .select("branch", "sales_no", "commodity_no", "cart_date", "first_purchase_date")
    )
