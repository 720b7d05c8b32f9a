"""The demand forecast and the late-delivery risk model."""

from __future__ import annotations

import datetime as dt

from depotline import catalog
from depotline.plans import delivery_reports, forecast, risk_model
from tests.conftest import data_dir


def test_level_equals_the_smoothed_series(spark):
    slv, cfg = catalog.shipping_silver(spark, data_dir("sf0.001"))
    last = cfg.as_of - dt.timedelta(days=1)
    smoothed = delivery_reports.demand_smoothing(slv, dt.date(2020, 1, 1), last).filter(f"day = '{last}'")
    expected = {(r.warehouse_id, r.sku_id): r.smoothed for r in smoothed.collect()}
    got = {(r.warehouse_id, r.sku_id): r.level for r in forecast.fit_demand(forecast.daily_demand(slv), last).collect()}
    assert got.keys() == expected.keys() and all(abs(got[k] - expected[k]) < 1e-6 for k in got)


def test_weekday_factors_count_days_without_demand(spark):
    first, last = dt.date(2026, 10, 7), dt.date(2026, 10, 27)  # three weeks from a Wednesday
    rows = [("W", "S", first + dt.timedelta(days=n), 7) for n in (0, 7, 14)]
    daily = spark.createDataFrame(rows, "warehouse_id string, sku_id string, ship_date date, units long")
    fitted = forecast.fit_demand(daily, last, shrink=2.0).first()
    assert fitted["mean"] == 1.0
    assert fitted.weekday_factors == [(21 + 2) / 5 if day == 4 else 2 / 5 for day in range(1, 8)]


def test_forecast_totals_and_errors(spark):
    rows = catalog.sku_demand_forecast(spark, data_dir("sf0.001")).collect()
    totals = {}
    for r in rows:
        totals[r.warehouse_id, r.sku_id] = totals.get((r.warehouse_id, r.sku_id), 0) + r.forecast_units
    assert rows and all(abs(totals[r.warehouse_id, r.sku_id] - r.forecast_horizon_units) < 1e-6 for r in rows)
    assert rows[0].forecast_error > 0 and rows[0].average_error > 0


def test_overdue_shipments_are_late_and_others_scored(spark):
    folder = data_dir("sf0.01")
    _, cfg = catalog.shipping_silver(spark, folder)
    rows = catalog.late_delivery_risk_model(spark, folder).collect()
    assert rows
    for r in rows:
        assert (r.risk_band == "OVERDUE") == (r.promised_delivery < cfg.as_of)
        assert r.late_risk == 1.0 if r.risk_band == "OVERDUE" else 0 < r.late_risk < 1
    print("AUC", rows[0].holdout_auc)
    assert rows[0].holdout_auc > 0.5


def test_blank_codes_are_scored_as_missing_ones(spark):
    day = dt.date(2026, 9, 1)
    codes = ["N1", "", None]
    rows = [(f"D{n}", "C1", "W1", codes[n % 3], "STD", day + dt.timedelta(days=n), day + dt.timedelta(days=n + 2), "DELIVERED", True, n % 4 > 0)
            for n in range(24)]
    rows += [(f"O{n}", "C1", "W1", code, "STD", dt.date(2026, 10, 1), dt.date(2026, 10, 9), "IN_TRANSIT", False, None) for n, code in enumerate(codes)]
    silver = spark.createDataFrame(rows, "shipment_id string, carrier_id string, warehouse_id string, region string, service_level_normalized string, "
                                   "ship_date date, promised_delivery date, shipment_status_normalized string, is_delivered boolean, "
                                   "delivery_met_promise boolean")
    known = risk_model.risk_rows(silver, dt.date(2026, 10, 2)).cache()
    scored = {r.shipment_id: r for r in risk_model.late_delivery_risk(known, dt.date(2026, 10, 1)).collect()}
    assert [scored[f"O{n}"].region for n in range(3)] == ["N1", "(none)", "(none)"]
    assert scored["O1"].late_risk == scored["O2"].late_risk
