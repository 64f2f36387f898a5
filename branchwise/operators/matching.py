"""Suggestions for catalogue names that match no warehouse name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchwise import config
from branchwise.functions.names import name_key
from branchwise.operators.dimensions import commodity_name_resolution, dim_commodity_sync
from branchwise.session import stored
from branchwise.sources.exports import Exports


def shortened(name: Column) -> Column:
    """A name and all that it becomes without one of its characters.

    Two names that differ by one inserted, deleted or replaced character have
    one of these in common, so an equi-join finds them.
    """
    without = F.transform(F.sequence(F.lit(1), F.length(name)), lambda at: F.concat(F.substr(name, F.lit(1), at - 1), F.substr(name, at + 1)))
    return F.when(F.length(name) == 0, F.array(name)).otherwise(F.array_distinct(F.concat(F.array(name), without)))


def near_spellings(names: DataFrame, others: DataFrame) -> DataFrame:
    """Pairs (name, other) of distinct names that differ by exactly one character."""
    left = names.select("name", F.explode(shortened(F.col("name"))).alias("short"))
    right = others.select("other", F.explode(shortened(F.col("other"))).alias("short"))
    return left.join(right, "short").where(F.levenshtein("name", "other") == 1).select("name", "other").distinct()


def commodity_match_suggestions(exports: Exports, order: Sequence[str] = config.SOURCE_BRANCHES) -> DataFrame:
    """Warehouse ids that an unmatched catalogue row may stand for, for someone to confirm.

    An id is suggested when an older export of the same number carried its name
    (``former_name``), or when the names differ by one character
    (``spelling``).  A row without any suggestion is returned with NULLs.
    """
    item = ["branch", "commodity_no"]
    unmatched = commodity_name_resolution(exports, order).where("status = 'missing' and commodity_name is not null")
    missing = stored(unmatched.select(*item, "commodity_name", name_key("commodity_name").alias("name")), "unmatched")
    known = dim_commodity_sync(exports, order).where("commodity_name is not null")
    ids = stored(known.select("commodity_id", F.col("commodity_name").alias("suggested_name"), name_key("commodity_name").alias("other")), "known")

    exported = exports.raw("commodities").where("commodity_name is not null").select(*item, F.col("commodity_name").alias("former")).distinct()
    former = exported.join(missing, item, "left_semi").select(*item, name_key("former").alias("other"), F.lit("former_name").alias("reason"))
    pairs = near_spellings(missing.select("name").distinct(), ids.select("other").distinct())
    spelt = missing.join(pairs, "name").select(*item, "other", F.lit("spelling").alias("reason"))
    suggested = former.union(spelt).join(ids, "other").select(*item, "commodity_id", "suggested_name", "reason").distinct()
    return missing.drop("name").join(suggested, item, "left").select(*item, "commodity_name", "commodity_id", "suggested_name", "reason")
