"""Branch export tables: declared schemas, readers and current versions.

Every branch exports its tables nightly; a row is identified within its
branch by its number column and ``exported_at``.  Numbers are local to a
branch, so every key below starts with ``branch``.  The newest export of a
number is its current state.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BRANCH = T.StructField("branch", T.StringType())
EXPORTED_AT = T.StructField("exported_at", T.TimestampType())

SCHEMAS: dict[str, T.StructType] = {
    "carts": T.StructType([
        T.StructField("cart_no", T.LongType()),
        T.StructField("cart_date", T.DateType()),
        T.StructField("cart_time", T.StringType()),
        T.StructField("discount", T.DecimalType(5, 2)),
        BRANCH,
        EXPORTED_AT,
    ]),
    "cart_lines": T.StructType([
        T.StructField("sales_no", T.LongType()),
        T.StructField("commodity_no", T.LongType()),
        T.StructField("cart_no", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("sales_price", T.DecimalType(10, 2)),
        BRANCH,
        EXPORTED_AT,
    ]),
    "purchases": T.StructType([
        T.StructField("transaction_no", T.LongType()),
        T.StructField("commodity_no", T.LongType()),
        T.StructField("dealer_no", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DecimalType(10, 2)),
        T.StructField("purchase_date", T.DateType()),
        T.StructField("purchase_time", T.StringType()),
        BRANCH,
        EXPORTED_AT,
    ]),
    "commodities": T.StructType([
        T.StructField("commodity_no", T.LongType()),
        T.StructField("commodity_name", T.StringType()),
        T.StructField("place_of_production", T.StringType()),
        BRANCH,
        EXPORTED_AT,
    ]),
    "dealers": T.StructType([
        T.StructField("dealer_no", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("phone", T.StringType()),
        BRANCH,
        EXPORTED_AT,
    ]),
    "branches": T.StructType([
        T.StructField("branch_id", T.IntegerType()),
        T.StructField("branch_name", T.StringType()),
        T.StructField("city", T.StringType()),
    ]),
}

# The number column that identifies a row of each export table within a branch.
NUMBER_COLUMN: dict[str, str] = {
    "carts": "cart_no",
    "cart_lines": "sales_no",
    "purchases": "transaction_no",
    "commodities": "commodity_no",
    "dealers": "dealer_no",
}

EXPORT_TABLES = tuple(NUMBER_COLUMN)


def table_path(source_dir: str, table: str) -> str:
    """Location of one exported table under a source folder."""
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read one export table with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(source_dir, table))


def latest_versions(rows: DataFrame, table: str) -> DataFrame:
    """Keep the newest export of every (branch, number).

    Rows equal in branch, number and ``exported_at`` are copies, so a
    newest-first ``row_number`` leaves exactly one row and the result does not
    depend on arrival order.  Spark plans the ``row_number = 1`` filter as a
    group limit in two steps: every scan task first keeps only its newest row
    per key, then the single shuffle by (branch, number) brings at most one
    row per key and task together.  A number copied or re-exported very many
    times is therefore reduced before it is shuffled; columns a job does not
    use are pruned from the scan; and the output stays partitioned by
    (branch, number) for the joins that follow.
    """
    number = NUMBER_COLUMN[table]
    newest_first = Window.partitionBy("branch", number).orderBy(F.col("exported_at").desc())
    return (
        rows.withColumn("_version", F.row_number().over(newest_first))
        .where(F.col("_version") == 1)
        .drop("_version")
    )


def merge_current(stored: DataFrame | None, batch: DataFrame, table: str) -> DataFrame:
    """Upsert an export batch into a stored current table.

    A batch row replaces the stored row of its (branch, number) only when it
    is newer; older exports never win, whatever order batches arrive in.
    """
    columns = SCHEMAS[table].fieldNames()
    merged = batch.select(*columns)
    if stored is not None:
        merged = stored.select(*columns).unionByName(merged)
    return latest_versions(merged, table)


@dataclass
class Exports:
    """The branch export tables of one source location, read lazily.

    ``raw(table)`` is every export row; ``current(table)`` the newest version
    of each (branch, number).  Frames are built once per instance, so one job
    plan reuses the same scan and Spark can reuse the exchange.
    """

    spark: SparkSession
    tables: dict[str, DataFrame] = field(default_factory=dict)
    source_dir: str | None = None
    _current: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    @classmethod
    def load(cls, spark: SparkSession, source_dir: str) -> "Exports":
        return cls(spark=spark, source_dir=source_dir)

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame], current: Collection[str] = ()) -> "Exports":
        """Exports of the given frames; those of the tables named in ``current`` hold one row per number already."""
        return cls(spark=spark, tables=dict(frames), _current={table: frames[table] for table in current})

    def raw(self, table: str) -> DataFrame:
        if table not in self.tables:
            if self.source_dir is None:
                self.tables[table] = self.spark.createDataFrame([], SCHEMAS[table])
            else:
                self.tables[table] = read_table(self.spark, self.source_dir, table)
        return self.tables[table]

    def before(self, moment: dt.datetime) -> "Exports":
        """The exports as they stood at a past moment; the configured branch rows stay as they are."""
        tables = {table: self.raw(table).where(F.col("exported_at") < F.lit(moment)) for table in EXPORT_TABLES}
        return Exports.from_frames(self.spark, tables | {"branches": self.raw("branches")})

    def current(self, table: str) -> DataFrame:
        if table == "branches":
            return self.raw(table)
        if table not in self._current:
            self._current[table] = latest_versions(self.raw(table), table)
        return self._current[table]
