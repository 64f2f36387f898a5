"""Stored tables kept up to date batch by batch.

* ``CurrentStore`` keeps the current version of each export table.  An
  upsert appends only the batch rows that are newer than the stored version
  of their (branch, number); older exports are ignored.  Reading takes the
  newest stored row per key, so the result never depends on the order in
  which batches arrive.
* ``HistoryStore`` keeps every distinct export of catalogue and supplier rows
  and collapses them into versions when it is read, so an export that arrives
  late still starts or splits the versions that it should.

Each batch writes under its own batch id with dynamic partition overwrite, so
re-running a batch replaces its earlier output instead of adding to it.

``write_reconciled`` and ``write_quarantine`` store the reconciled fact
(partitioned by day) and the quarantine with the passing rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from branchwise import config
from branchwise.operators import checks, history, reconciled, summaries
from branchwise.session import checkpointed
from branchwise.sources.exports import EXPORT_TABLES, NUMBER_COLUMN, SCHEMAS, Exports, latest_versions


def _write_batch(frame: DataFrame, path: str, batch_id: int) -> None:
    (
        frame.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def _read(
    spark: SparkSession, path: str, schema: T.StructType, before: int | None, keep_batch: bool = False
) -> DataFrame:
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    try:
        frame = spark.read.schema(full).parquet(path)
    except AnalysisException:
        frame = spark.createDataFrame([], full)
    if before is not None:
        frame = frame.where(F.col("batch_id") < before)
    return frame if keep_batch else frame.drop("batch_id")


class CurrentStore:
    """The current version of each export table, maintained by upserts."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}_current"

    def current(self, table: str, before: int | None = None) -> DataFrame:
        """Newest stored row per key (only batches below ``before`` when given)."""
        return latest_versions(_read(self.spark, self.path(table), SCHEMAS[table], before), table)

    def upsert(self, table: str, batch: DataFrame, batch_id: int) -> None:
        """Store the batch rows that are newer than the stored version of their key."""
        number = NUMBER_COLUMN[table]
        newest = latest_versions(batch.select(*SCHEMAS[table].fieldNames()), table)
        stored = self.current(table, before=batch_id).select(
            "branch", number, F.col("exported_at").alias("_stored_at")
        )
        winners = newest.join(stored, ["branch", number], "left").where(
            F.col("_stored_at").isNull() | (F.col("exported_at") > F.col("_stored_at"))
        )
        _write_batch(winners.select(*SCHEMAS[table].fieldNames()), self.path(table), batch_id)

    def upsert_all(self, batches: dict[str, DataFrame], batch_id: int) -> None:
        for table, rows in batches.items():
            if table in EXPORT_TABLES:
                self.upsert(table, rows, batch_id)


class HistoryStore:
    """Versioned histories of numbers, exact whatever order their exports arrive in."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}_exports"

    def read(self, table: str) -> DataFrame:
        return history.versions(_read(self.spark, self.path(table), SCHEMAS[table], None), table)

    def merge(self, table: str, batch: DataFrame, batch_id: int) -> None:
        """Store the batch's export rows that no earlier batch brought."""
        key = ["branch", NUMBER_COLUMN[table], "exported_at"]
        known = _read(self.spark, self.path(table), SCHEMAS[table], batch_id).select(*key)
        new = batch.select(*SCHEMAS[table].fieldNames()).dropDuplicates(key).join(known, key, "left_anti")
        _write_batch(new.select(*SCHEMAS[table].fieldNames()), self.path(table), batch_id)


def write_reconciled(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    start: dt.date = config.LOAD_START,
    end: dt.date = config.LOAD_END,
    order: Sequence[str] = config.SOURCE_BRANCHES,
) -> DataFrame:
    """Store the reconciled fact partitioned by day (days of the range are replaced)."""
    fact = reconciled.fact_sales_reconciled(Exports.load(spark, source_dir), start, end, order)
    # One or two days per write task (see ``warehouse.write_days``).
    (
        fact.repartitionByRange("date_key", "branch", "sales_no")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date_key")
        .parquet(f"{target_dir.rstrip('/')}/fact_sales_reconciled")
    )
    return spark.read.parquet(f"{target_dir.rstrip('/')}/fact_sales_reconciled").select(*reconciled.COLUMNS)


def write_summaries(lines: DataFrame, target_dir: str) -> DataFrame:
    """Store one summary per branch and day of reconciled lines; only the days of ``lines`` are replaced."""
    path = f"{target_dir.rstrip('/')}/daily_summaries"
    found = summaries.daily_summaries(lines).repartitionByRange("cart_date", "branch")
    found.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("cart_date").parquet(path)
    return lines.sparkSession.read.parquet(path)


def write_quarantine(spark: SparkSession, source_dir: str, target_dir: str) -> DataFrame:
    """Store quarantined rows with their reasons, and the passing current rows per table."""
    exports = Exports.load(spark, source_dir)
    quarantine = checkpointed(checks.export_quarantine(exports))
    target = target_dir.rstrip("/")
    quarantine.write.mode("overwrite").partitionBy("table_name").parquet(f"{target}/quarantine")
    for table in EXPORT_TABLES:
        checks.passing_rows(exports, table, quarantine).write.mode("overwrite").parquet(f"{target}/{table}_passed")
    return quarantine
