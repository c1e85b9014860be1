"""Comparing a Spark result with rows from DuckDB as multisets."""

from __future__ import annotations

import datetime
import math
from collections import Counter


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item"):
        return v.item()
    return v


def normalised(rows, digits=6):
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql, columns):
    cur = con.execute(f"SELECT {', '.join(columns)} FROM ({sql})")
    return [tuple(r) for r in cur.fetchall()]


def assert_same(df, con, sql, digits=6):
    cols = df.columns
    got = normalised(spark_rows(df), digits)
    want = normalised(duck_rows(con, sql, cols), digits)
    if got != want:
        extra = got - want
        missing = want - got
        raise AssertionError(
            f"{sum(extra.values())} unexpected rows, {sum(missing.values())} missing rows\n"
            f"unexpected: {list(extra.items())[:5]}\nmissing: {list(missing.items())[:5]}")
