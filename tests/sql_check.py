"""Compare a Spark result with the same query stated in DuckDB SQL, as bags of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = [
    "listing_snapshots",
    "event_counters",
    "subscriptions",
    "products",
    "vehicle_catalog",
    "vehicles",
    "prediction_store",
]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cursor = con.execute(sql)
    columns = [d[0] for d in cursor.description]
    return columns, cursor.fetchall()


def _rounded(value: float) -> float:
    """Six decimals; the small shift keeps sums that differ in their last bit on one side of a half."""
    return round(value + 1e-9, 6)


def _norm(value):
    if value is None:
        return ("null",)
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("num", _rounded(value))
    if isinstance(value, decimal.Decimal):
        return ("num", _rounded(float(value)))
    if isinstance(value, int):
        return ("num", _rounded(float(value)))
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value)
    if isinstance(value, dt.date):
        return ("date", value)
    return ("str", str(value))


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_bag(spark_df, data_dir: str, sql: str, ordered: bool = False) -> int:
    """Assert the Spark DataFrame and the SQL give the same columns and the same rows."""
    columns, expected = duckdb_rows(data_dir, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in columns], (spark_df.columns, columns)
    got = spark_df.collect()
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == [tuple(_norm(v) for v in r) for r in expected]
    got_bag, want_bag = bag(got), bag(expected)
    if got_bag != want_bag:
        missing = list((want_bag - got_bag).items())[:5]
        extra = list((got_bag - want_bag).items())[:5]
        raise AssertionError(
            f"rows differ: spark {len(got)} vs sql {len(expected)}; missing {missing}; extra {extra}"
        )
    return len(got)
