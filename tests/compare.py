"""Helpers to compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pandas as pd

TABLES = ("carts", "cart_lines", "purchases", "commodities", "dealers", "branches")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{source_dir}/{table}.parquet')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if value is pd.NaT:
        return None
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if hasattr(value, "item"):
        return value.item()
    return value


def rows(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    records = [tuple(_norm(v) for v in row) for row in frame[columns].itertuples(index=False, name=None)]
    return sorted(records, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df, columns: list[str]) -> list[tuple]:
    return rows(pd.DataFrame(df.select(*columns).collect(), columns=columns), columns)


def assert_same(spark_df, con, sql: str, columns: list[str] | None = None, tolerance: float = 0.0) -> None:
    columns = columns or spark_df.columns
    relation = con.sql(sql)
    expected = rows(pd.DataFrame(relation.fetchall(), columns=relation.columns), columns)
    actual = spark_rows(spark_df, columns)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    mismatches = []
    for got, want in zip(actual, expected):
        for name, g, w in zip(columns, got, want):
            if isinstance(g, float) and isinstance(w, float):
                if abs(g - w) > tolerance + 1e-9 * max(1.0, abs(w)):
                    mismatches.append((name, got, want))
                    break
            elif g != w:
                mismatches.append((name, got, want))
                break
    assert not mismatches, f"{len(mismatches)} differing rows, first: {mismatches[:3]}"
