"""Streaming ingestion of the cart line exports.

A delivery is identified by (branch, sales_no, exported_at).  Both jobs append
each delivery once to a log that is partitioned by the day of its export and
by batch.  A repeat carries the same export time, so a batch is compared only
with the stored deliveries of its own export days: no state is kept between
batches, however long the stream runs.  A batch that is replayed after a
failure replaces its own partitions.

* ``line_dedup`` keeps the deliveries as they are.
* ``late_quarantine`` also judges how long after its cart's business day a
  line was exported; the log is then split into late lines and the rest.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from branchwise import config
from branchwise.operators.lateness import DAY, HOUR, delay_micros
from branchwise.sources.exports import SCHEMAS
from branchwise.streaming.recompute import arrivals

DELIVERY = ["branch", "sales_no", "exported_at"]
LINE_COLUMNS = SCHEMAS["cart_lines"].fieldNames()

JUDGED_SCHEMA = T.StructType([
    *SCHEMAS["cart_lines"].fields,
    T.StructField("cart_date", T.DateType()),
    T.StructField("delay_hours", T.LongType()),
    T.StructField("late", T.BooleanType()),
])
LATE_COLUMNS = ["branch", "sales_no", "exported_at", "cart_date", "delay_hours"]


def export_day() -> Column:
    """The UTC day of the export, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros("exported_at") / DAY).cast("int"))


def fresh_deliveries(batch: DataFrame, log: DataFrame | None, batch_id: int) -> DataFrame:
    """The distinct deliveries of a batch that no earlier batch stored, with their export_day.

    Reads only the log's partitions of the days in the batch, whose number is
    bounded by the calendar.
    """
    rows = batch.withColumn("export_day", export_day())
    distinct = rows.dropDuplicates(DELIVERY)
    if log is None:
        return distinct
    days = [row.export_day for row in rows.select("export_day").distinct().collect()]
    earlier = log.where(F.col("export_day").isin(days) & (F.col("batch_id") < batch_id))
    return distinct.join(earlier.select(*DELIVERY), DELIVERY, "left_anti")


def _ingest(
    spark: SparkSession,
    arrivals_dir: str,
    log_dir: str,
    checkpoint_dir: str,
    name: str,
    judged: Callable[[DataFrame], DataFrame],
    schema: T.StructType,
    files_per_batch: int | None,
    once: bool,
) -> StreamingQuery:
    """Append each delivery once to the log, with the columns that ``judged`` adds."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = judged(fresh_deliveries(batch, _read_log(spark, log_dir, schema), batch_id))
        (
            fresh.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .repartitionByRange("export_day", "sales_no")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("export_day", "batch_id")
            .parquet(log_dir)
        )

    writer = (
        arrivals(spark, arrivals_dir, "cart_lines", files_per_batch)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{checkpoint_dir.rstrip('/')}/{name}")
        .queryName(name)
    )
    return (writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")).start()


def _read_log(spark: SparkSession, log_dir: str, schema: T.StructType) -> DataFrame | None:
    """The stored deliveries, or None before the first batch."""
    partitions = [T.StructField("export_day", T.DateType()), T.StructField("batch_id", T.LongType())]
    try:
        return spark.read.schema(T.StructType([*schema.fields, *partitions])).parquet(log_dir)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def line_dedup(
    spark: SparkSession,
    arrivals_dir: str,
    log_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    once: bool = True,
) -> StreamingQuery:
    """Append each distinct line delivery to the Parquet log at ``log_dir``."""
    return _ingest(
        spark, arrivals_dir, log_dir, checkpoint_dir, "line_dedup", lambda fresh: fresh, SCHEMAS["cart_lines"], files_per_batch, once
    )


def read_line_log(spark: SparkSession, log_dir: str) -> DataFrame:
    return spark.read.schema(SCHEMAS["cart_lines"]).parquet(log_dir).select(*LINE_COLUMNS)


def classify_lines(lines: DataFrame, carts: DataFrame, hours: int = config.LATE_AFTER_HOURS) -> DataFrame:
    """Lines with their cart's business day, delay in whole hours and a late flag.

    ``carts`` are current carts; lines without a cart or a cart date are
    never late.
    """
    dated = carts.where(F.col("cart_date").isNotNull()).select("branch", "cart_no", "cart_date")
    delay = delay_micros(F.col("exported_at"), F.col("cart_date"))
    return lines.join(dated, ["branch", "cart_no"], "left").select(
        *lines.columns,
        "cart_date",
        F.floor(delay / HOUR).cast("bigint").alias("delay_hours"),
        (F.col("cart_date").isNotNull() & (delay > hours * HOUR)).alias("late"),
    )


def late_quarantine(
    spark: SparkSession,
    arrivals_dir: str,
    current_carts: DataFrame,
    log_dir: str,
    checkpoint_dir: str,
    hours: int = config.LATE_AFTER_HOURS,
    files_per_batch: int | None = None,
    once: bool = True,
) -> StreamingQuery:
    """Append each distinct delivery to the log at ``log_dir``, marked late or not in the same pass."""
    return _ingest(
        spark,
        arrivals_dir,
        log_dir,
        checkpoint_dir,
        "late_quarantine",
        lambda fresh: classify_lines(fresh, current_carts, hours),
        JUDGED_SCHEMA,
        files_per_batch,
        once,
    )


def read_quarantine(spark: SparkSession, log_dir: str) -> DataFrame:
    """The late lines with their delay."""
    return spark.read.schema(JUDGED_SCHEMA).parquet(log_dir).where("late").select(*LATE_COLUMNS)


def read_passed(spark: SparkSession, log_dir: str) -> DataFrame:
    """The lines that were not late, as they were exported."""
    return spark.read.schema(JUDGED_SCHEMA).parquet(log_dir).where("not late").select(*LINE_COLUMNS)
