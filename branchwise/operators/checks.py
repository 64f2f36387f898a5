"""Integrity checks on the branch exports.

The branch databases declared primary keys, foreign keys and column sizes;
the exports arrive without any of them enforced.  Each check returns the
offending rows, so a load can quarantine them and report them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from branchwise import config
from branchwise.sources.exports import EXPORT_TABLES, NUMBER_COLUMN, SCHEMAS, Exports

# Foreign keys of the branch schema: (child table, column, parent table, parent column).
FOREIGN_KEYS = (
    ("cart_lines", "cart_no", "carts", "cart_no"),
    ("cart_lines", "commodity_no", "commodities", "commodity_no"),
    ("purchases", "commodity_no", "commodities", "commodity_no"),
    ("purchases", "dealer_no", "dealers", "dealer_no"),
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def primary_key_check(exports: Exports) -> DataFrame:
    """Source keys exported more than once: repeats, re-exports and changed versions."""
    checks = []
    for table in EXPORT_TABLES:
        number = NUMBER_COLUMN[table]
        content = [c for c in SCHEMAS[table].fieldNames() if c != "exported_at"]
        # Counting distinct values copies every row per count, so the keys that occur once are dropped before.
        repeated = (
            exports.raw(table)
            .withColumn("_rows", F.count(F.lit(1)).over(Window.partitionBy("branch", number)))
            .where(F.col("_rows") >= 2)
        )
        grouped = (
            repeated.groupBy("branch", number)
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_distinct("exported_at").alias("exports"),
                F.count_distinct(F.struct(*content)).alias("versions"),
            )
        )
        checks.append(
            grouped.select(
                F.lit(table).alias("table_name"),
                "branch",
                F.col(number).alias("row_no"),
                "rows",
                "exports",
                "versions",
            )
        )
    return _union(checks)


def foreign_key_check(exports: Exports) -> DataFrame:
    """Current rows whose non-NULL reference has no current parent in the same branch."""
    checks = []
    for child, column, parent, parent_column in FOREIGN_KEYS:
        parents = exports.current(parent).select("branch", F.col(parent_column).alias(column))
        orphans = (
            exports.current(child)
            .where(F.col(column).isNotNull())
            .join(parents, ["branch", column], "left_anti")
        )
        checks.append(
            orphans.select(
                F.lit(child).alias("child_table"),
                F.lit(column).alias("fk_column"),
                "branch",
                F.col(NUMBER_COLUMN[child]).alias("row_no"),
                F.col(column).alias("missing_no"),
            )
        )
    return _union(checks)


def column_domain_check(exports: Exports) -> DataFrame:
    """Current text values longer than the warehouse columns allow (in code points)."""
    checks = []
    for table, column, limit in config.TEXT_LIMITS:
        rows = exports.current(table).where(F.char_length(column) > limit)
        checks.append(
            rows.select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                "branch",
                F.col(NUMBER_COLUMN[table]).alias("row_no"),
                F.char_length(column).cast("int").alias("value_length"),
                F.lit(limit).cast("int").alias("max_length"),
            )
        )
    return _union(checks)


def export_quarantine(exports: Exports) -> DataFrame:
    """Every current export row that breaks a rule, with the reason."""

    def flagged(table: str, rows: DataFrame, reason: str) -> DataFrame:
        return rows.select(
            F.lit(table).alias("table_name"),
            "branch",
            F.col(NUMBER_COLUMN[table]).alias("row_no"),
            F.lit(reason).alias("reason"),
        )

    reasons = {
        ("cart_lines", "cart_no"): "orphan_cart",
        ("cart_lines", "commodity_no"): "orphan_commodity",
        ("purchases", "commodity_no"): "orphan_commodity",
        ("purchases", "dealer_no"): "orphan_dealer",
    }
    parts = []
    for child, column, parent, parent_column in FOREIGN_KEYS:
        parents = exports.current(parent).select("branch", F.col(parent_column).alias(column))
        orphans = exports.current(child).where(F.col(column).isNotNull()).join(parents, ["branch", column], "left_anti")
        parts.append(flagged(child, orphans, reasons[(child, column)]))
    for table in ("commodities", "dealers"):
        limits = [(column, limit) for t, column, limit in config.TEXT_LIMITS if t == table]
        too_long = reduce(lambda a, b: a | b, [F.char_length(c) > n for c, n in limits])
        parts.append(flagged(table, exports.current(table).where(too_long), "too_long"))
    parts.append(flagged("carts", exports.current("carts").where(F.col("cart_date").isNull()), "no_date"))
    parts.append(
        flagged("purchases", exports.current("purchases").where(F.col("purchase_date").isNull()), "no_date")
    )
    return _union(parts).distinct()


def passing_rows(exports: Exports, table: str, quarantine: DataFrame) -> DataFrame:
    """The current rows of ``table`` that no quarantine reason names."""
    number = NUMBER_COLUMN[table]
    bad = quarantine.where(F.col("table_name") == table).select("branch", F.col("row_no").alias(number)).distinct()
    return exports.current(table).join(bad, ["branch", number], "left_anti")
