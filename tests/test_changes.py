"""Change feed, keyed layout of shipments, and withdrawal of stock loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from depotline import catalog
from depotline.plans import gold, incremental, raw, shipment_changes, silver, withdrawal
from depotline.schemas import SHIPPING, STOCK
from tests.compare import assert_same, rows_of_spark
from tests.conftest import data_dir

IMAGE = shipment_changes.IMAGE


def _first_days(feed, n: int):
    days = incremental.landing_dates(feed)[:n]
    return feed.filter(F.col("landing_date").isin(days)), days


def test_daily_changes_equal_the_feed_of_the_whole_history(spark, store):
    feed, days = _first_days(catalog.shipping_feed(spark, data_dir("odd")), 6)
    cfg = catalog.run_config(feed)
    incremental.run_incremental(store, feed, SHIPPING, cfg)
    expected = shipment_changes.change_history(raw.stamp_batches(feed, SHIPPING))
    stored = store.read(shipment_changes.SHIPMENT_CHANGES).select(*expected.columns)
    assert_same(rows_of_spark(stored), rows_of_spark(expected), "changes")
    # Applied in order to an empty table, the changes give the clean table.
    latest = {}
    for r in stored.orderBy("landing_date", "change").collect():
        image = tuple(r[c] for c in IMAGE)
        if r.change == "update_before":
            continue
        latest[r.shipment_id] = image
    clean = silver.silver_shipping(raw.stamp_batches(feed, SHIPPING)).select(*IMAGE).collect()
    assert sorted(map(str, latest.values())) == sorted(str(tuple(r)) for r in clean)
    # Loading the last day again leaves its changes as they are.
    incremental.refresh_delivery_load(store, raw.loads_of(store, SHIPPING, days[-1:]), days[-1], cfg)
    assert_same(rows_of_spark(store.read(shipment_changes.SHIPMENT_CHANGES).select(*expected.columns)), rows_of_spark(expected), "repeated")


def _scans(spark):
    """Landed scans of two days, made up for the test: one shipment moves on, one repeats, and two rows name none."""
    rows = [("S1", "O1", "PENDING", 1, 1), (" s1", "O1", "DELIVERED", 2, 2), ("S2", "O2", "PENDING", 1, 1), ("S2", "O2", "PENDING", 1, 2),
            (None, "O3", "PENDING", 1, 1), (None, "O4", "PENDING", 2, 1)]
    known = spark.createDataFrame([(ship, order, status, dt.datetime(2026, 10, scan), dt.date(2026, 10, 1), dt.date(2026, 10, landed))
                                   for ship, order, status, scan, landed in rows],
                                  "shipment_id string, order_id string, shipment_status string, event_timestamp timestamp, ship_date date, landing_date date")
    absent = [F.lit(None).cast(f.dataType).alias(f.name) for f in SHIPPING.schema if f.name not in known.columns]
    return known.select("*", *absent)


def test_the_change_history_shuffles_scans_once(spark):
    stamped = raw.stamp_batches(_scans(spark), SHIPPING)
    history = shipment_changes.change_history(stamped)
    plan = history._jdf.queryExecution().executedPlan().toString()
    assert sorted((str(r.shipment_id), r.landing_date.day, r.change, r.shipment_status_normalized) for r in history.collect()) == [
        ("None", 1, "insert", "PENDING"), ("S1", 1, "insert", "PENDING"), ("S1", 2, "update_after", "DELIVERED"),
        ("S1", 2, "update_before", "PENDING"), ("S2", 1, "insert", "PENDING")]
    by = [line.split("hashpartitioning(")[1] for line in plan.splitlines() if "Exchange hashpartitioning(" in line]
    # Scans without a shipment are few, and reduced to one a day before they join the others.
    assert len([b for b in by if not b.startswith("_ingestion_date")]) == 1


def test_values_of_current_scans_need_no_other_columns(spark, store):
    feed = _scans(spark)
    raw.store_loads(store, SHIPPING, raw.stamp_batches(feed, SHIPPING), incremental.landing_dates(feed))
    columns = ["shipment_id", "order_id", "event_timestamp"]
    values = raw.stored_values(store, SHIPPING, columns)
    assert_same(rows_of_spark(values), rows_of_spark(raw.stored_rows(store, SHIPPING).select(*columns)), "values")
    assert "carrier_id" not in values._jdf.queryExecution().executedPlan().toString()


def test_the_changes_of_a_load_are_stored_without_a_shuffle_of_their_own(spark, store):
    feed = _scans(spark)
    dealt, replace = {}, store.replace_partitions

    def noted(name, *rest, balance=True, **options):
        dealt[name] = balance
        replace(name, *rest, balance=balance, **options)

    store.replace_partitions = noted
    incremental.run_incremental(store, feed, SHIPPING, catalog.run_config(feed))
    assert dealt[shipment_changes.SHIPMENT_CHANGES] is False
    assert store.read(shipment_changes.SHIPMENT_CHANGES).count() > 0


def test_a_small_load_searches_only_its_buckets(spark, store):
    feed = catalog.shipping_feed(spark, data_dir("sf0.001"))
    stamped = raw.stamp_batches(feed, SHIPPING)
    old = spark.conf.get("parquet.block.size", None)
    spark.conf.set("parquet.block.size", "4096")
    try:
        table = shipment_changes.rebuild(store, stamped.withColumn("ship_date", F.lit(None).cast("date")), None)
    finally:
        spark.conf.unset("parquet.block.size") if old is None else spark.conf.set("parquet.block.size", old)
    load = stamped.where(F.col("shipment_id") == stamped.select(F.min("shipment_id")).first()[0])
    places = shipment_changes.places_of(load, table)
    found = places.collect()
    plan = places._jdf.queryExecution().executedPlan()
    text = plan.toString()
    bucket = shipment_changes.in_buckets(silver.silver_shipping(load)).first()[shipment_changes.BUCKET]
    assert f"EqualTo(_bucket,{bucket})" in text or f"In(_bucket, [{bucket}])" in text
    assert "ReadSchema: struct<shipment_id:string,event_timestamp:timestamp,_ingested_at:timestamp,_bucket:int>" in text
    assert 0 < len(found) < table.count() / 20


def test_withdrawn_load_leaves_no_trace(spark, store):
    feed, days = _first_days(catalog.stock_feed(spark, data_dir("sf0.001")), 8)
    cfg, gone = catalog.run_config(feed), days[4]
    incremental.rebuild_stock(store, feed, cfg)
    before = {tuple(r[k] for k in STOCK.key): r for r in raw.stored_rows(store, STOCK).collect()}
    report = withdrawal.withdraw_stock_load(store, gone, cfg).collect()

    rest = feed.where(F.col("landing_date") != F.lit(gone))
    expected = raw.raw_from_feed(rest, STOCK)
    after = {tuple(r[k] for k in STOCK.key): r for r in raw.stored_rows(store, STOCK).collect()}
    assert_same(rows_of_spark(raw.stored_rows(store, STOCK)), rows_of_spark(expected), "raw")
    taken = {key for key, r in before.items() if r["_ingestion_date"] == gone}
    assert {tuple(r[k] for k in STOCK.key) for r in report} == taken and len(report) == len(taken) > 0
    for r in report:
        key = tuple(r[k] for k in STOCK.key)
        now = after.get(key)
        assert r.action == ("restored" if now else "removed") and r.withdrawn_units_on_hand == before[key].units_on_hand
        assert (r.restored_units_on_hand, r.restored_ingestion_date) == ((now.units_on_hand, now["_ingestion_date"]) if now else (None, None))

    clean = silver.silver_stock(raw.stamp_batches(rest, STOCK), cfg.now)
    alerts = gold.low_stock_alerts(clean, cfg, all_dates=True)
    for name, table in ((incremental.SILVER_STOCK, clean), (incremental.GOLD_ALERTS, alerts)):
        assert_same(rows_of_spark(store.read(name).select(*table.columns)), rows_of_spark(table), name)
    assert withdrawal.withdraw_stock_load(store, gone, cfg).count() == 0
    assert_same(rows_of_spark(raw.stored_rows(store, STOCK)), rows_of_spark(expected), "raw, withdrawn twice")
