"""Reports without stated SQL, checked against brute-force computations on collected rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from depotline import catalog
from depotline.plans import delivery_reports, stock_reports
from tests.conftest import data_dir

FOLDER = "sf0.001"


def test_stockout_streaks_brute_force(spark):
    slv, _ = catalog.stock_silver(spark, data_dir(FOLDER))
    rows = slv.select("warehouse_id", "sku_id", "stock_snapshot_date", "units_available").collect()
    by_key = defaultdict(dict)
    for r in rows:
        if r.stock_snapshot_date is not None:
            by_key[(r.warehouse_id, r.sku_id)][r.stock_snapshot_date] = r.units_available
    expected = set()
    for key, days in by_key.items():
        latest = max(days)
        for d in sorted(days):
            if days[d] == 0 and days.get(d - dt.timedelta(days=1)) != 0:
                end = d
                while days.get(end + dt.timedelta(days=1)) == 0:
                    end += dt.timedelta(days=1)
                expected.add((*key, d, end, (end - d).days + 1, end == latest))
    got = {tuple(r) for r in stock_reports.stockout_streaks(slv).collect()}
    assert got == expected and expected


def test_attribute_history_brute_force(spark):
    slv, _ = catalog.stock_silver(spark, data_dir(FOLDER))
    rows = sorted(slv.select("warehouse_id", "sku_id", "stock_snapshot_date", "category", "supplier_id")
                  .filter("stock_snapshot_date is not null").collect(), key=lambda r: (repr(r[0]), repr(r[1]), r[2]))
    expected, current = set(), None
    by_key = defaultdict(list)
    for r in rows:
        by_key[(r[0], r[1])].append(r)
    for key, rs in by_key.items():
        runs = []
        for r in rs:
            if runs and (runs[-1][0], runs[-1][1]) == (r.category, r.supplier_id):
                runs[-1][3] = r.stock_snapshot_date
            else:
                runs.append([r.category, r.supplier_id, r.stock_snapshot_date, r.stock_snapshot_date])
        for i, (c, s, a, b) in enumerate(runs):
            expected.add((*key, c, s, a, b, i == len(runs) - 1))
    del current
    got = {tuple(r) for r in stock_reports.sku_attribute_history(slv).collect()}
    assert got == expected


def test_demand_smoothing_recurrence(spark):
    slv, cfg = catalog.shipping_silver(spark, data_dir(FOLDER))
    first, last = cfg.full_refresh_start, cfg.as_of - dt.timedelta(days=1)
    got = {(r.warehouse_id, r.sku_id, r.day): (r.units, r.smoothed)
           for r in delivery_reports.demand_smoothing(slv, first, last).collect()}
    units = defaultdict(int)
    for r in slv.collect():
        if r.ship_date and first <= r.ship_date <= last and r.warehouse_id and r.sku_id:
            units[(r.warehouse_id, r.sku_id, r.ship_date)] += r.units_shipped
    keys = {(w, s) for w, s, _ in units}
    expected = {}
    for w, s in keys:
        d = min(day for ww, ss, day in units if (ww, ss) == (w, s))
        level = None
        while d <= last:
            x = units.get((w, s, d), 0)
            level = x if level is None else 0.3 * x + 0.7 * level
            expected[(w, s, d)] = (x, level)
            d += dt.timedelta(days=1)
    assert got.keys() == expected.keys()
    for k, (x, level) in expected.items():
        assert got[k][0] == x and abs(got[k][1] - level) <= 1e-9 * max(1.0, abs(level)), k


def test_rolling_trend_window(spark):
    slv, _ = catalog.shipping_silver(spark, data_dir(FOLDER))
    trend = delivery_reports.rolling_ndd_trend(slv).collect()
    daily = {(r.warehouse_id, r.carrier_id, r.ship_date): (r.day_total, r.day_on_time) for r in trend}
    for r in trend:
        window = [daily.get((r.warehouse_id, r.carrier_id, r.ship_date - dt.timedelta(days=i)), (0, 0))
                  for i in range(7)]
        assert (r.window_total, r.window_on_time) == (sum(a for a, _ in window), sum(b for _, b in window))


def test_approximate_distinct_within_bound(spark):
    from depotline.plans import approx_reports
    from pyspark.sql import functions as F
    from depotline.functions.dates import week_start

    slv, _ = catalog.shipping_silver(spark, data_dir("sf0.01"))
    est = approx_reports.approx_distinct_customers_by_region(slv)
    exact = (slv.filter("ship_date is not null and customer_id is not null")
             .withColumn("week_start", week_start(F.col("ship_date"))).groupBy("region", "week_start")
             .agg(F.count_distinct("customer_id").alias("exact")))
    for r in est.join(exact, ["region", "week_start"]).collect():
        assert abs(r.customers_estimate - r.exact) <= max(0.05 * r.exact, 5 if r.exact <= 100 else 0)


def test_binned_auc_matches_pairwise_count(spark):
    import random

    from depotline.plans.risk_model import binned_auc
    from pyspark.sql import functions as F

    rnd = random.Random(7)
    rows = [(round(rnd.random(), 3), float(rnd.random() < 0.3)) for _ in range(400)]
    df = spark.createDataFrame(rows, "s double, label double")
    pos = [s for s, y in rows if y == 1.0]
    neg = [s for s, y in rows if y == 0.0]
    exact = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert abs(binned_auc(df, F.col("s")) - exact) < 0.01
