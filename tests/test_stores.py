"""Stored tables kept batch by batch equal the one-shot jobs, in any batch order."""

from __future__ import annotations

from pyspark.sql import functions as F

from branchwise.operators import checks, history, reconciled
from branchwise.plans.stores import CurrentStore, HistoryStore, write_quarantine, write_reconciled
from branchwise.session import new_work_dir
from branchwise.sources.exports import Exports


def rows(frame):
    return sorted((tuple(r) for r in frame.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def thirds(frame):
    """The export rows split into three slices of export time."""
    bounds = frame.approxQuantile("exported_at_s", [1 / 3, 2 / 3], 0.0)
    cut = F.col("exported_at_s")
    return [
        frame.where(cut <= bounds[0]),
        frame.where((cut > bounds[0]) & (cut <= bounds[1])),
        frame.where(cut > bounds[1]),
    ]


def slices(exports, table):
    raw = exports.raw(table).withColumn("exported_at_s", F.unix_micros("exported_at").cast("double"))
    return [part.drop("exported_at_s") for part in thirds(raw)]


def test_current_store_upserts_in_any_order(spark, small_dir):
    exports = Exports.load(spark, small_dir)
    store = CurrentStore(spark, new_work_dir(spark, "current"))
    first, second, third = slices(exports, "carts")
    store.upsert("carts", third, 0)
    store.upsert("carts", first, 1)
    store.upsert("carts", second, 2)
    store.upsert("carts", first, 1)
    assert rows(store.current("carts")) == rows(exports.current("carts"))


def test_history_store_matches_full_history(spark, small_dir):
    exports = Exports.load(spark, small_dir)
    store = HistoryStore(spark, new_work_dir(spark, "history"))
    for batch_id, part in enumerate(slices(exports, "dealers")):
        store.merge("dealers", part, batch_id)
    assert rows(store.read("dealers")) == rows(history.history(exports, "dealers"))


def test_written_reconciled_fact_reads_back(spark, small_dir):
    stored = write_reconciled(spark, small_dir, new_work_dir(spark, "facts"))
    assert rows(stored) == rows(reconciled.fact_sales_reconciled(Exports.load(spark, small_dir)))


def test_quarantine_and_passing_rows_cover_every_current_row(spark, small_dir):
    target = new_work_dir(spark, "quarantine")
    quarantine = write_quarantine(spark, small_dir, target)
    exports = Exports.load(spark, small_dir)
    assert quarantine.count() == checks.export_quarantine(exports).count()
    passed = spark.read.parquet(f"{target}/cart_lines_passed").count()
    flagged = quarantine.where(F.col("table_name") == "cart_lines").select("branch", "row_no").distinct().count()
    assert passed + flagged == exports.current("cart_lines").count()
