"""Daily incremental refreshes, stopped and resumed, end equal to a full refresh of the same landings."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from depotline import catalog
from depotline.plans import gold, incremental, raw, replay, silver
from depotline.schemas import SHIPPING, STOCK
from tests.compare import assert_same, rows_of_spark
from tests.conftest import data_dir

DAYS = 10


def _first_days(feed):
    days = replay.landing_dates(feed)[:DAYS]
    return feed.filter(F.col("landing_date").isin(days)), days[-1]


def test_stock_refresh_resumes_and_equals_full(spark, store):
    feed, last = _first_days(catalog.stock_feed(spark, data_dir("sf0.001")))
    cfg = catalog.run_config(feed)
    incremental.incremental_stock_refresh(store, feed, cfg, max_runs=4)
    got = incremental.incremental_stock_refresh(store, feed, cfg)
    full = gold.low_stock_alerts(silver.silver_stock(raw.stamp_batches(feed, STOCK), None), cfg.for_day(last),
                                 all_dates=True)
    assert_same(rows_of_spark(got), rows_of_spark(full, got.columns), "alerts")


def test_newer_stock_load_is_merged_without_raw_history(spark, store, monkeypatch):
    feed, last = _first_days(catalog.stock_feed(spark, data_dir("sf0.001")))
    cfg = catalog.run_config(feed)
    incremental.incremental_stock_refresh(store, feed, cfg, max_runs=5)

    def stopped(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(incremental, "refresh_stock_dates", stopped)
        incremental.incremental_stock_refresh(store, feed, cfg, max_runs=3)
    # A merge that was stopped before its alerts were written is made good from the raw rows.
    with monkeypatch.context() as patch:
        patch.setattr(incremental, "refresh_alerts", stopped)
        with pytest.raises(RuntimeError):
            incremental.incremental_stock_refresh(store, feed, cfg)
    assert store.noted(raw.STALE_STOCK)
    incremental.incremental_stock_refresh(store, feed, cfg)
    assert not store.noted(raw.STALE_STOCK)
    clean = silver.silver_stock(raw.stamp_batches(feed, STOCK), None)
    alerts = gold.low_stock_alerts(clean, cfg.for_day(last), all_dates=True)
    for name, table, stamp in ((incremental.SILVER_STOCK, clean, "slv_updated_at"), (incremental.GOLD_ALERTS, alerts, "gld_updated_at")):
        expected = table.drop(stamp)
        assert_same(rows_of_spark(store.read(name).select(*expected.columns)), rows_of_spark(expected), name)


def test_stock_load_stored_anew_leaves_no_old_rows(spark, store):
    feed, last = _first_days(catalog.stock_feed(spark, data_dir("sf0.001")))
    cfg = catalog.run_config(feed)
    incremental.incremental_stock_refresh(store, feed, cfg)
    # The last load comes again with half of its rows.
    halved = feed.where((F.col("landing_date") < F.lit(last)) | (F.crc32("sku_id") % 2 == 0))
    again = raw.store_loads(store, STOCK, raw.stamp_batches(halved.where(F.col("landing_date") == F.lit(last)), STOCK), [last])
    incremental.refresh_stock_load(store, again, last, cfg)
    expected = silver.silver_stock(raw.stamp_batches(halved, STOCK), None).where(F.col("stock_snapshot_date") == F.lit(last)).drop("slv_updated_at")
    stored = store.read(incremental.SILVER_STOCK).where(F.col("stock_snapshot_date") == F.lit(last)).select(*expected.columns)
    assert_same(rows_of_spark(stored), rows_of_spark(expected), "silver")


def test_delivery_refresh_resumes_and_equals_full(spark, store):
    feed, last = _first_days(catalog.shipping_feed(spark, data_dir("sf0.001")))
    cfg = catalog.run_config(feed)
    incremental.incremental_delivery_refresh(store, feed, cfg, max_runs=3)
    got = incremental.incremental_delivery_refresh(store, feed, cfg)
    run = cfg.for_day(last)
    full = gold.ndd_success_rates(silver.silver_shipping(raw.stamp_batches(feed, SHIPPING), None), run)
    assert_same(rows_of_spark(got), rows_of_spark(full, got.columns), "scorecard")


def test_refresh_stopped_before_the_scorecard_removes_the_old_group(spark, store, monkeypatch):
    # Made-up scans: a shipment's ship date is corrected from 1 to 18 September by a later scan.
    def scan(ship_date, at, landed):
        values = {"shipment_id": "S1", "order_id": "O1", "warehouse_id": "WH-1", "carrier_id": "CAR-01", "region": "N",
                  "service_level": "NDD", "shipment_status": "SHIPPED", "units_shipped": 1, "ship_date": ship_date,
                  "promised_delivery": dt.date(2026, 9, 20), "event_timestamp": at, "landing_date": landed}
        return tuple(values.get(name) for name in schema.fieldNames())

    schema = catalog.shipping_feed(spark, data_dir("sf0.001")).schema
    first, second = dt.date(2026, 9, 2), dt.date(2026, 9, 19)
    feed = spark.createDataFrame([scan(dt.date(2026, 9, 1), dt.datetime(2026, 9, 1, 8), first),
                                  scan(dt.date(2026, 9, 18), dt.datetime(2026, 9, 18, 8), second)], schema)
    cfg = catalog.run_config(feed)
    incremental.incremental_delivery_refresh(store, feed, cfg, max_runs=1)

    def stopped(*args, **kwargs):
        raise RuntimeError("stopped before the scorecard")

    with monkeypatch.context() as patch:
        patch.setattr(gold, "ndd_success_rates", stopped)
        with pytest.raises(RuntimeError):
            incremental.incremental_delivery_refresh(store, feed, cfg)
    incremental.incremental_delivery_refresh(store, feed, cfg)
    scored = store.read(incremental.GOLD_SCORECARD).select("ship_date").collect()
    assert [r.ship_date for r in scored] == [dt.date(2026, 9, 18)]
