"""Null-rate warnings, declared tests, freshness and quarantine."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from depotline.operators import quality


def test_null_rate_threshold_is_strict(spark):
    five = spark.range(100).withColumn("c", F.when(F.col("id") < 5, None).otherwise(F.lit("x")))
    six = spark.range(100).withColumn("c", F.when(F.col("id") < 6, None).otherwise(F.lit("x")))
    assert not quality.with_null_rate(quality.null_counts(five, ["c", "absent"])).first()["warn"]
    assert quality.with_null_rate(quality.null_counts(six, ["c"])).first()["warn"]


def test_freshness_grades(spark):
    now = dt.datetime(2026, 11, 1, 2, 30)
    for hours, status in [(13, "pass"), (15, "warn"), (27, "error")]:
        df = spark.createDataFrame([(now - dt.timedelta(hours=hours),)], "t timestamp")
        assert quality.freshness(df, "t", "t", now).first()["status"] == status
    empty = spark.createDataFrame([], "t timestamp")
    row = quality.freshness(empty, "t", "t", now).first()
    assert row["status"] == "error" and row["max_loaded_at"] is None


def test_declared_tests_count_failures(spark):
    df = spark.createDataFrame([("CRITICAL", 1), ("OK", None), (None, 2)], "alert_tier string, n long")
    rows = {(r.test_name, r.column_name): (r.failures, r.status)
            for r in quality.run_tests(df, "t", ["n", "alert_tier"], {"alert_tier": ["CRITICAL"]}).collect()}
    assert rows[("not_null", "n")] == (1, "fail")
    assert rows[("not_null", "alert_tier")] == (1, "fail")
    assert rows[("accepted_values", "alert_tier")] == (1, "fail")


def test_quarantine_reasons_in_order(spark):
    df = spark.createDataFrame([(None, None, "x"), ("a", "", None), ("a", "b", "c")], "a string, b string, c string")
    got = [r.reasons for r in quality.quarantine(df, ["a", "b", "c"]).collect()]
    assert got == [["null_a", "null_b"], ["null_c"]]
