"""The project's declared data tests of the raw and gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from depotline.operators.quality import run_tests

ALERT_TIERS_ACCEPTED = ["CRITICAL", "WARNING", "WATCH"]
SERVICE_LEVELS_ACCEPTED = ["NDD", "2D", "STANDARD", "UNKNOWN"]
PERFORMANCE_TIERS_ACCEPTED = ["GREEN", "AMBER", "RED", "NO_NDD"]
RAW_STOCK_TESTED = ["warehouse_id", "sku_id", "stock_snapshot_date"]
RAW_SHIPPING_TESTED = ["shipment_id", "order_id", "event_timestamp"]


def declared_tests(raw_stock: DataFrame, raw_shipping: DataFrame, alerts: DataFrame,
                   scorecard: DataFrame) -> DataFrame:
    """Twenty tests, one aggregate per table; a failing test reports its failing row count."""
    parts = [
        run_tests(raw_stock, "raw_warehouse_stock", RAW_STOCK_TESTED),
        run_tests(raw_shipping, "raw_shipping_events", RAW_SHIPPING_TESTED),
        run_tests(alerts, "gld_low_stock_alerts",
                  ["warehouse_id", "sku_id", "alert_date", "alert_tier", "units_available", "suggested_reorder_qty"],
                  {"alert_tier": ALERT_TIERS_ACCEPTED}),
        run_tests(scorecard, "gld_ndd_success_rates",
                  ["ship_date", "warehouse_id", "carrier_id", "service_level_normalized", "total_shipments"],
                  {"service_level_normalized": SERVICE_LEVELS_ACCEPTED,
                   "ndd_performance_tier": PERFORMANCE_TIERS_ACCEPTED}),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
