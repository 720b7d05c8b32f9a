"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ["stock_feed", "shipping_feed", "landing_lines", "supplier_lead_times", "delivery_times"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (Decimal, float, int)):
        if isinstance(v, float) and math.isnan(v):
            return ("nan",)
        if isinstance(v, int) and abs(v) >= 2 ** 53:
            return ("int", v)
        # Exact decimals and doubles computed in another order agree to 12 significant digits.
        return ("num", float(f"{float(v):.12g}"))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    return v


def _key(row):
    return tuple(repr(x) for x in row)


def rows_of_spark(df, columns=None):
    cols = columns or df.columns
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()), key=_key)


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()), key=_key)


def assert_same(spark_rows, duck_rows, label=""):
    assert len(spark_rows) == len(duck_rows), f"{label}: {len(spark_rows)} rows vs {len(duck_rows)} expected"
    for a, b in zip(spark_rows, duck_rows):
        assert a == b, f"{label}: first difference\n spark: {a}\n duck:  {b}"
