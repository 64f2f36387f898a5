"""Joins on keys of which one may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tasks that share the rows of one key.
SHARES = 16


def spread_join(rows: DataFrame, details: DataFrame, on: list[str], by: str, how: str = "inner", shares: int = SHARES) -> DataFrame:
    """Join ``rows`` to a far smaller table of details, dealing each key's rows to several tasks.

    The rows of a key are dealt by a hash of the column ``by``, and every
    detail is repeated once per share, so the result is that of the plain
    join.  ``how`` is "inner", "left" or "left_semi".
    """
    dealt = rows.withColumn("_share", F.pmod(F.hash(by), F.lit(shares)))
    repeated = details.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
    return dealt.join(repeated, [*on, "_share"], how).drop("_share")
