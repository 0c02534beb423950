"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of_spark(df, digits: int = 4):
    return [tuple(_norm(x, digits) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str, digits: int = 4):
    return [tuple(_norm(x, digits) for x in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(spark_rows, duck_rows, label: str = ""):
    a, b = Counter(spark_rows), Counter(duck_rows)
    if a != b:
        only_a = list((a - b).elements())[:5]
        only_b = list((b - a).elements())[:5]
        raise AssertionError(
            f"{label}: {len(spark_rows)} spark rows vs {len(duck_rows)} reference rows\n"
            f"only in spark: {only_a}\nonly in reference: {only_b}")
