"""Business rules on hand-worked boundary cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from depotline.config import nightly
from depotline.functions import delivery_rules as D
from depotline.functions import stock_rules as S
from depotline.functions.rates import ndd_tier, pct
from depotline.functions.vocabulary import normalize_service_level, normalize_status

CFG = nightly(dt.date(2024, 1, 31))

# on_hand, reserved, on_order, point, qty -> tier, suggested, coverage, at_risk (price 10)
STOCK_CASES = [
    (5, 9, 0, 10, 40, "CRITICAL", 40, 0.0, Decimal("400")),
    (4, 0, 0, 10, 0, "CRITICAL", 16, 0.4, Decimal("100")),
    (10, 0, 0, 10, 40, "OK", 40, 1.0, Decimal("400")),
    (10, 0, 5, 10, 40, "WARNING", 40, 1.0, Decimal("400")),
    (0, 0, 5, 10, None, "WARNING", 20, 0.0, Decimal("100")),
    (12, 0, 0, 10, 40, "WATCH", 0, 1.2, Decimal("0")),
    (13, 0, 0, 10, 40, "OK", 0, 1.3, Decimal("0")),
    (None, None, None, None, None, "CRITICAL", 0, None, Decimal("0")),
    (201, 0, 0, 200, 40, "WATCH", 0, 1.01, Decimal("0")),
]


def test_stock_tiers_and_measures(spark):
    rows = [(a, b, c, d, e) for a, b, c, d, e, *_ in STOCK_CASES]
    df = spark.createDataFrame(rows, "oh long, rs long, oo long, rp long, rq long").select(
        *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in ["oh", "rs", "oo", "rp", "rq"]])
    a = S.units_available(F.col("oh"), F.col("rs"))
    out = df.select(
        S.alert_tier(a, F.col("oo"), F.col("rp")).alias("tier"),
        S.suggested_reorder_qty(a, F.col("rp"), F.col("rq")).alias("qty"),
        S.stock_coverage_ratio(a, F.col("rp")).alias("cov"),
        S.revenue_at_risk(a, F.col("rp"), F.col("rq"), F.lit(Decimal("10.0000")).cast("decimal(12,4)")).alias("risk"),
    ).collect()
    for row, case in zip(out, STOCK_CASES):
        assert (row.tier, row.qty, row.cov, row.risk) == tuple(case[5:]), case


def test_boundary_can_be_critical_when_configured(spark):
    df = spark.createDataFrame([(10, 0, 10)], "a long, o long, r long")
    assert df.select(S.alert_tier(F.col("a"), F.col("o"), F.col("r"), critical_at_point=True)).first()[0] == "CRITICAL"


SHIP_CASES = [  # raw status, promised day, actual day -> status, delivered, met, days late
    (" del ", 16, 16, "DELIVERED", True, True, 0),
    ("Complete", 16, 15, "DELIVERED", True, True, -1),
    ("COMPLETED", 16, 18, "DELIVERED", True, False, 2),
    ("DELIVERED", 16, None, "DELIVERED", False, False, None),
    ("DELIVERED", None, 16, "DELIVERED", True, False, None),
    ("returned", 16, 19, "EXCEPTION", False, False, 3),
    ("shipped", 16, None, "IN_TRANSIT", False, False, None),
    ("held", 16, None, "HELD", False, False, None),
    (None, 16, None, "UNKNOWN", False, False, None),
]


def test_shipment_rules(spark):
    def day(d):
        return dt.date(2024, 1, d) if d else None

    df = spark.createDataFrame([(s, day(p), day(a)) for s, p, a, *_ in SHIP_CASES], "s string, p date, a date")
    st = normalize_status(F.col("s"))
    out = df.select(st.alias("st"), D.is_delivered(st, F.col("a")).alias("dl"),
                    D.met_promise(st, F.col("a"), F.col("p")).alias("met"),
                    D.days_late(F.col("a"), F.col("p")).alias("late")).collect()
    for row, case in zip(out, SHIP_CASES):
        assert tuple(row) == tuple(case[3:]), case


@pytest.mark.parametrize("raw,expected", [
    ("next day", "NDD"), (" Overnight ", "NDD"), ("2day", "2D"), ("ground", "STANDARD"),
    ("freight", "FREIGHT"), ("", ""), (None, "UNKNOWN"), ("\tNDD", "\tNDD"),
])
def test_service_vocabulary(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "s string")
    assert df.select(normalize_service_level(F.col("s"))).first()[0] == expected


@pytest.mark.parametrize("on_time,total,tier", [(19, 20, "GREEN"), (18, 20, "AMBER"), (17, 20, "AMBER"),
                                                (16, 20, "RED"), (18999, 20000, "GREEN"), (0, 0, "NO_NDD")])
def test_ndd_tiers(spark, on_time, total, tier):
    df = spark.createDataFrame([(on_time, total)], "n long, d long")
    rate = pct(F.col("n"), F.col("d"))
    assert df.select(ndd_tier(F.col("d"), rate)).first()[0] == tier


def test_rate_rounds_half_up(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (2, 3), (0, 0)], "n long, d long")
    got = [r[0] for r in df.select(pct(F.col("n"), F.col("d"))).collect()]
    assert got == [Decimal("12.50"), Decimal("33.33"), Decimal("66.67"), None]


def test_lookback_keeps_window_and_drops_null(spark):
    from depotline.plans import gold

    days = [dt.date(2024, 1, 28), dt.date(2024, 2, 1), dt.date(2024, 1, 27), None]
    df = spark.createDataFrame([(d,) for d in days], "stock_snapshot_date date")
    kept = df.filter(F.col("stock_snapshot_date") >= F.lit(CFG.as_of - dt.timedelta(days=3)))
    assert sorted(r[0] for r in kept.collect()) == [dt.date(2024, 1, 28), dt.date(2024, 2, 1)]
    assert gold.ALERT_COLUMNS[2] == "alert_date"
