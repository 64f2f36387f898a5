"""Every stream, stopped and restarted between two deliveries, ends at the result of its batch job."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from branchwise import config
from branchwise.session import new_work_dir
from branchwise.sources.exports import Exports
from branchwise.streaming import lines

STOPPED = dt.datetime(2025, 6, 1)


@pytest.fixture(scope="module")
def exports(spark, small_dir):
    return Exports.load(spark, small_dir)


def streamed_twice(spark, exports, start):
    """Run ``start(arrivals, checkpoints)`` on the exports before a day, then again once the later ones have arrived too."""
    arrivals, checkpoints = new_work_dir(spark, "arrivals"), new_work_dir(spark, "stream")
    for later in (False, True):
        for table in ("carts", "cart_lines"):
            rows = exports.raw(table).where((F.col("exported_at") >= F.lit(STOPPED)) == F.lit(later))
            rows.repartition(2).write.mode("append").parquet(f"{arrivals}/{table}")
        query = start(arrivals, checkpoints)
        query.awaitTermination()
        assert query.exception() is None


def assert_equal(found, expected):
    assert found.count() == expected.count() > 0
    assert found.exceptAll(expected.select(found.columns)).isEmpty()


def test_line_log_holds_each_delivery_once(spark, exports):
    log = new_work_dir(spark, "log")
    streamed_twice(spark, exports, lambda arrivals, at: lines.line_dedup(spark, arrivals, log, at, files_per_batch=1))
    assert_equal(lines.read_line_log(spark, log), exports.raw("cart_lines").dropDuplicates(lines.DELIVERY))


def test_late_lines_are_diverted(spark, exports):
    log, carts = new_work_dir(spark, "log"), exports.current("carts")
    streamed_twice(spark, exports, lambda arrivals, at: lines.late_quarantine(spark, arrivals, carts, log, at, files_per_batch=1))
    judged = lines.classify_lines(exports.raw("cart_lines").dropDuplicates(lines.DELIVERY), carts)
    assert_equal(lines.read_quarantine(spark, log), judged.where("late"))
    assert_equal(lines.read_passed(spark, log), judged.where("not late"))


def test_rows_that_a_batch_picked_out_are_not_compared_again(spark, exports):
    carts = exports.current("carts")
    batch = Exports.from_frames(spark, {"carts": carts, "cart_lines": exports.raw("cart_lines")}, current=["carts"])
    assert batch.current("carts") is carts
    assert batch.current("cart_lines") is not batch.raw("cart_lines")
