"""Small hand-built branch exports for tests.

The rows are made up for the tests: one branch, 'North', selling rice, oil
and tea from two dealers over three carts; values are chosen so every
expected figure can be worked out by hand.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from branchwise.sources.exports import SCHEMAS, Exports

EXPORTED = dt.datetime(2025, 1, 5, 1, 0, 0)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def money(text: str | None) -> Decimal | None:
    return None if text is None else Decimal(text)


def golden_rows(branch: str = "North") -> dict[str, list[tuple]]:
    return {
        "commodities": [
            (1, "Rice", "Delta", branch, EXPORTED),
            (2, "Oil", "Coast", branch, EXPORTED),
            (3, "Tea", "Hills", branch, EXPORTED),
        ],
        "dealers": [
            (1, "Ada", "Stone", "0500000001", branch, EXPORTED),
            (2, "Ben", "Reed", "0500000002", branch, EXPORTED),
        ],
        "purchases": [
            (1, 1, 1, 10, money("4.00"), d("2024-09-01"), None, branch, EXPORTED),
            (2, 1, 1, 30, money("6.00"), d("2024-10-01"), None, branch, EXPORTED),
            (3, 1, 2, 10, money("11.00"), d("2024-10-02"), None, branch, EXPORTED),
            (4, 2, 2, 5, money("12.00"), d("2024-09-15"), None, branch, EXPORTED),
            (5, 3, 1, 8, money("3.00"), d("2024-11-01"), None, branch, EXPORTED),
        ],
        "carts": [
            (1, d("2024-10-01"), "09:15:00", money("8.00"), branch, EXPORTED),
            (2, d("2024-10-02"), "12:00:00", money("0.00"), branch, EXPORTED),
            (3, d("2024-12-30"), "18:30:00", money("1.00"), branch, EXPORTED),
        ],
        "cart_lines": [
            (1, 1, 1, 2, money("10.00"), branch, EXPORTED),
            (2, 2, 1, 1, money("20.00"), branch, EXPORTED),
            (3, 3, 1, 4, money("10.00"), branch, EXPORTED),
            (4, 1, 2, 3, money("10.00"), branch, EXPORTED),
            (5, 2, 3, 9, money("15.00"), branch, EXPORTED),
            (6, 2, 3, 9, money("15.00"), branch, EXPORTED),
            (7, 2, 3, 9, money("15.00"), branch, EXPORTED),
        ],
        "branches": [(1, "North", "North City")],
    }


def frames(spark: SparkSession, rows: dict[str, list[tuple]]) -> dict[str, DataFrame]:
    return {table: spark.createDataFrame(values, SCHEMAS[table]) for table, values in rows.items()}


def exports_of(spark: SparkSession, rows: dict[str, list[tuple]]) -> Exports:
    return Exports.from_frames(spark, frames(spark, rows))
