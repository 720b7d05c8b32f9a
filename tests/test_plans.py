"""Physical plans stay inside the JVM, prune the scan, and never form a cartesian product."""

from __future__ import annotations

from depotline import catalog
from depotline.plans import delivery_reports, gold, stock_reports
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_alert_window_reaches_the_scan(spark):
    slv, cfg = catalog.stock_silver(spark, data_dir("sf0.001"))
    plan = _plan(gold.low_stock_alerts(slv, cfg))
    assert "GreaterThanOrEqual(stock_snapshot_date" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_dedup_combines_before_the_shuffle(spark):
    slv, _ = catalog.shipping_silver(spark, data_dir("sf0.001"))
    plan = _plan(slv)
    assert "partial_max" in plan


def test_reports_have_no_cartesian_product_or_python(spark):
    folder = data_dir("sf0.001")
    stock, cfg = catalog.stock_silver(spark, folder)
    ship, _ = catalog.shipping_silver(spark, folder)
    alerts = gold.low_stock_alerts(stock, cfg)
    frames = [
        gold.ndd_success_rates(ship, cfg), stock_reports.days_of_cover(stock, ship, cfg.as_of),
        stock_reports.stockout_streaks(stock), stock_reports.top_alerts_per_warehouse(alerts, cfg.as_of),
        delivery_reports.rolling_ndd_trend(ship), delivery_reports.demand_smoothing(ship, cfg.full_refresh_start,
                                                                                   cfg.as_of),
        delivery_reports.multi_order_shipments(catalog.shipping_raw(spark, folder), ship),
    ]
    for df in frames:
        plan = _plan(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_top_alerts_keeps_a_partial_top_k_per_task(spark):
    stock, cfg = catalog.stock_silver(spark, data_dir("sf0.001"))
    plan = _plan(stock_reports.top_alerts_per_warehouse(gold.low_stock_alerts(stock, cfg), cfg.as_of))
    assert "WindowGroupLimit" in plan
