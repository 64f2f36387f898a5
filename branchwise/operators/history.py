"""Versioned (type 2) histories of the branch catalogues and supplier lists.

A new version starts at the first export of a number and at every export whose
tracked fields differ from the export before it (exact text, NULL equal to
NULL); identical re-exports start nothing.  Versions are closed by the next
version's start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from branchwise.sources.exports import NUMBER_COLUMN, Exports

TRACKED = {
    "dealers": ["first_name", "last_name", "phone"],
    "commodities": ["commodity_name", "place_of_production"],
}


def versions(rows: DataFrame, table: str) -> DataFrame:
    """Collapse export rows (or a stored history plus new exports) into versions.

    Rows may repeat; ordering is by ``exported_at`` within (branch, number),
    so a partition holds one number's exports only.
    """
    number = NUMBER_COLUMN[table]
    fields = TRACKED[table]
    exports = rows.select("branch", number, "exported_at", *fields).dropDuplicates(["branch", number, "exported_at"])
    by_time = Window.partitionBy("branch", number).orderBy("exported_at")
    content = F.struct(*fields)
    changed = exports.withColumn("_prev", F.lag(content).over(by_time)).where(
        F.col("_prev").isNull() | ~content.eqNullSafe(F.col("_prev"))
    )
    return changed.select(
        "branch",
        number,
        F.col("exported_at").alias("valid_from"),
        F.lead("exported_at").over(by_time).alias("valid_to"),
        *fields,
    ).withColumn("is_current", F.col("valid_to").isNull())


def history(exports: Exports, table: str) -> DataFrame:
    return versions(exports.raw(table), table)

