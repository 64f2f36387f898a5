"""Warehouse dimensions and the resolution of branch keys into them.

Dimension ids are the branches' own commodity and dealer numbers.  When
branches disagree about a number, the first writer wins: the row of the branch
earliest in configuration order.  A stored dimension is never updated; later
syncs only add numbers it lacks.

The fact load looks keys up by *name* (ignoring case, accents and trailing
spaces), so a name that exists under two ids is ambiguous and a name another
branch's row displaced is missing.  The resolution tables below make both
outcomes explicit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from branchwise import config
from branchwise.functions.names import name_key
from branchwise.sources.exports import Exports

DIM_BRANCH = T.StructType([
    T.StructField("branch_id", T.IntegerType()),
    T.StructField("branch_name", T.StringType()),
    T.StructField("city", T.StringType()),
])
DIM_COMMODITY = T.StructType([
    T.StructField("commodity_id", T.LongType()),
    T.StructField("commodity_name", T.StringType()),
    T.StructField("place_of_production", T.StringType()),
])
DIM_DEALER = T.StructType([
    T.StructField("dealer_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("phone", T.StringType()),
])
DIM_DATE = T.StructType([
    T.StructField("date_key", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("week", T.IntegerType()),
    T.StructField("quarter", T.IntegerType()),
])


def branch_rank(branch: Column, order: Sequence[str] = config.SOURCE_BRANCHES) -> Column:
    """Position of a branch in configuration order (1-based); unknown branches last."""
    position = F.array_position(F.array(*[F.lit(b) for b in order]), branch)
    return F.when(position > 0, position).otherwise(F.lit(len(order) + 1)).cast("int")


def _first_writer(rows: DataFrame, number: str, values: list[str], order: Sequence[str]) -> DataFrame:
    """One row per number, taken from the earliest branch in configuration order."""
    priority = F.struct(branch_rank(F.col("branch"), order).alias("rank"), F.col("branch"))
    return (
        rows.groupBy(number)
        .agg(F.min_by(F.struct(*values), priority).alias("_row"))
        .select(number, "_row.*")
    )


def _add_absent(stored: DataFrame | None, fresh: DataFrame, key: str) -> DataFrame:
    """Stored rows win; only keys absent from the stored dimension are added."""
    if stored is None:
        return fresh
    return stored.select(*fresh.columns).unionByName(fresh.join(stored.select(key), key, "left_anti"))


def dim_commodity_sync(
    exports: Exports,
    order: Sequence[str] = config.SOURCE_BRANCHES,
    stored: DataFrame | None = None,
) -> DataFrame:
    fresh = _first_writer(
        exports.current("commodities"), "commodity_no", ["commodity_name", "place_of_production"], order
    ).withColumnRenamed("commodity_no", "commodity_id")
    return _add_absent(stored, fresh, "commodity_id")


def dim_dealer_sync(
    exports: Exports,
    order: Sequence[str] = config.SOURCE_BRANCHES,
    stored: DataFrame | None = None,
) -> DataFrame:
    fresh = _first_writer(
        exports.current("dealers"), "dealer_no", ["first_name", "last_name", "phone"], order
    ).withColumnRenamed("dealer_no", "dealer_id")
    return _add_absent(stored, fresh, "dealer_id")


def dim_branch_seed(branches: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """The configured branch rows, unless a branch dimension already exists."""
    if stored is not None:
        return stored.select("branch_id", "branch_name", "city")
    return branches.select("branch_id", "branch_name", "city")


def branch_ids(branches: DataFrame, branch_names: DataFrame) -> DataFrame:
    """Map source branch names to warehouse ids: the lowest id whose name matches.

    ``branch_names`` holds a ``branch`` column of source names.  Returns branch,
    branch_id (NULL when none matches) and matches.
    """
    keyed = branches.where(F.col("branch_name").isNotNull()).select(
        "branch_id", name_key("branch_name").alias("_key")
    )
    per_key = keyed.groupBy("_key").agg(
        F.min("branch_id").alias("branch_id"), F.count(F.lit(1)).alias("matches")
    )
    sources = branch_names.select("branch").distinct().withColumn("_key", name_key("branch"))
    return sources.join(per_key, "_key", "left").select(
        "branch",
        F.col("branch_id").cast("int").alias("branch_id"),
        F.coalesce(F.col("matches"), F.lit(0)).cast("bigint").alias("matches"),
    )


def branch_key_resolution(
    spark: SparkSession, branches: DataFrame, order: Sequence[str] = config.SOURCE_BRANCHES
) -> DataFrame:
    """Resolution of every configured source branch."""
    sources = spark.createDataFrame([(b,) for b in order], "branch string")
    return branch_ids(branches, sources)


def data_branch_ids(exports: Exports) -> DataFrame:
    """Branch id of every branch that exported carts (a handful of rows)."""
    return F.broadcast(branch_ids(exports.current("branches"), exports.raw("carts").select("branch")))


def _status(matches: Column) -> Column:
    return (
        F.when(matches == 1, F.lit("resolved"))
        .when(matches == 0, F.lit("missing"))
        .otherwise(F.lit("ambiguous"))
    )


def commodity_name_resolution(
    exports: Exports, order: Sequence[str] = config.SOURCE_BRANCHES, dim: DataFrame | None = None
) -> DataFrame:
    """Each current catalogue row resolved to a dimension id by its name."""
    dim = dim if dim is not None else dim_commodity_sync(exports, order)
    per_key = (
        dim.where(F.col("commodity_name").isNotNull())
        .select("commodity_id", name_key("commodity_name").alias("_key"))
        .groupBy("_key")
        .agg(F.count(F.lit(1)).alias("_matches"), F.min("commodity_id").alias("_only_id"))
    )
    rows = exports.current("commodities").select(
        "branch", "commodity_no", "commodity_name", name_key("commodity_name").alias("_key")
    )
    matches = F.coalesce(F.col("_matches"), F.lit(0)).cast("bigint")
    return rows.join(per_key, "_key", "left").select(
        "branch",
        "commodity_no",
        "commodity_name",
        F.when(matches == 1, F.col("_only_id")).cast("bigint").alias("commodity_id"),
        matches.alias("matches"),
        _status(matches).alias("status"),
    )


def dealer_name_resolution(
    exports: Exports, order: Sequence[str] = config.SOURCE_BRANCHES, dim: DataFrame | None = None
) -> DataFrame:
    """Each current dealer row resolved to a dimension id by first and last name."""
    dim = dim if dim is not None else dim_dealer_sync(exports, order)
    per_key = (
        dim.where(F.col("first_name").isNotNull() & F.col("last_name").isNotNull())
        .select(
            "dealer_id",
            name_key("first_name").alias("_first"),
            name_key("last_name").alias("_last"),
        )
        .groupBy("_first", "_last")
        .agg(F.count(F.lit(1)).alias("_matches"), F.min("dealer_id").alias("_only_id"))
    )
    rows = exports.current("dealers").select(
        "branch",
        "dealer_no",
        "first_name",
        "last_name",
        name_key("first_name").alias("_first"),
        name_key("last_name").alias("_last"),
    )
    matches = F.coalesce(F.col("_matches"), F.lit(0)).cast("bigint")
    return rows.join(per_key, ["_first", "_last"], "left").select(
        "branch",
        "dealer_no",
        "first_name",
        "last_name",
        F.when(matches == 1, F.col("_only_id")).cast("bigint").alias("dealer_id"),
        matches.alias("matches"),
        _status(matches).alias("status"),
    )


def commodity_key_conflicts(exports: Exports, order: Sequence[str] = config.SOURCE_BRANCHES) -> DataFrame:
    """Commodity numbers naming different items in different branches."""
    rows = exports.current("commodities").select(
        "commodity_no",
        "branch",
        "commodity_name",
        name_key("commodity_name").alias("_key"),
        branch_rank(F.col("branch"), order).alias("_rank"),
    )
    per_number = rows.groupBy("commodity_no").agg(
        F.count_distinct("_key").alias("distinct_names"),
        F.min(F.struct("_rank", "branch")).alias("_first"),
    )
    return (
        rows.join(per_number.where(F.col("distinct_names") >= 2), "commodity_no")
        .select(
            "commodity_no",
            "branch",
            "commodity_name",
            "distinct_names",
            (F.col("branch") == F.col("_first.branch")).alias("kept"),
        )
    )


def dealer_key_conflicts(exports: Exports, order: Sequence[str] = config.SOURCE_BRANCHES) -> DataFrame:
    """Dealer numbers standing for different people in different branches."""
    rows = exports.current("dealers").select(
        "dealer_no",
        "branch",
        "first_name",
        "last_name",
        F.struct(name_key("first_name").alias("f"), name_key("last_name").alias("l")).alias("_key"),
        branch_rank(F.col("branch"), order).alias("_rank"),
    )
    per_number = rows.groupBy("dealer_no").agg(
        F.count_distinct("_key").alias("distinct_names"),
        F.min(F.struct("_rank", "branch")).alias("_first"),
    )
    return (
        rows.join(per_number.where(F.col("distinct_names") >= 2), "dealer_no")
        .select(
            "dealer_no",
            "branch",
            "first_name",
            "last_name",
            "distinct_names",
            (F.col("branch") == F.col("_first.branch")).alias("kept"),
        )
    )
