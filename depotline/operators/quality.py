"""Data-quality checks returned as data: null rates, declared tests, freshness, quarantine."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotline.functions.dates import hours_between, utc_timestamp


def null_counts(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """One aggregate: total rows and NULL count of each present column, unpivoted to one row per column.

    Absent columns are skipped.  The empty string is not NULL.
    """
    present = [c for c in cols if c in df.columns]
    agg = df.groupBy(*by).agg(F.count(F.lit(1)).alias("total_rows"),
                              *[F.count_if(F.col(c).isNull()).alias(f"_n_{c}") for c in present])
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n_{c}").alias("null_count"))
                                  for c in present])).alias("_c")
    return agg.select(*by, "total_rows", stacked).select(*by, "_c.column_name", "total_rows", "_c.null_count")


def with_null_rate(counts: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Add ``null_rate`` and a ``warn`` flag when the rate is strictly above ``threshold``."""
    rate = F.when(F.col("total_rows") > 0, F.col("null_count") / F.col("total_rows"))
    return counts.withColumn("null_rate", rate).withColumn("warn", F.coalesce(rate > threshold, F.lit(False)))


def not_null_failures(col: str) -> Column:
    return F.count_if(F.col(col).isNull())


def accepted_values_failures(col: str, values: Sequence[str]) -> Column:
    """Rows whose non-NULL value is outside ``values`` (case-sensitive)."""
    return F.count_if(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))


def run_tests(df: DataFrame, table: str, not_null: Sequence[str] = (),
              accepted: dict[str, Sequence[str]] | None = None) -> DataFrame:
    """Declared tests of one table in a single aggregate; one row per test."""
    accepted = accepted or {}
    tests = [("not_null", c, not_null_failures(c)) for c in not_null]
    tests += [("accepted_values", c, accepted_values_failures(c, v)) for c, v in accepted.items()]
    agg = df.agg(*[expr.alias(f"_t{i}") for i, (_, _, expr) in enumerate(tests)])
    rows = F.explode(F.array(*[F.struct(F.lit(name).alias("test_name"), F.lit(col).alias("column_name"),
                                        F.col(f"_t{i}").alias("failures"))
                               for i, (name, col, _) in enumerate(tests)])).alias("_t")
    out = agg.select(rows).select(F.lit(table).alias("table_name"), "_t.test_name", "_t.column_name",
                                  "_t.failures")
    return out.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


def freshness(df: DataFrame, table: str, col: str, now: dt.datetime, warn_hours: float = 14,
              error_hours: float = 26) -> DataFrame:
    """Grade the age of the newest ``col``: pass, warn after ``warn_hours``, error after ``error_hours``."""
    agg = df.agg(F.max(col).alias("max_loaded_at"))
    age = hours_between(utc_timestamp(now), F.col("max_loaded_at"))
    status = (F.when(F.col("max_loaded_at").isNull(), "error").when(age > error_hours, "error")
              .when(age > warn_hours, "warn").otherwise("pass"))
    return agg.select(F.lit(table).alias("table_name"), "max_loaded_at", age.alias("age_hours"),
                      status.alias("status"))


def quarantine(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Rows missing a required field, with ``reasons`` (``null_<column>`` in the listed order)."""
    reasons = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(f"null_{c}")) for c in required]),
                       lambda x: x.isNotNull())
    invalid = None
    for c in required:
        invalid = F.col(c).isNull() if invalid is None else invalid | F.col(c).isNull()
    return df.filter(invalid).withColumn("reasons", reasons)
