"""Wrong stock exports are held back; ordinary days are not."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from depotline import catalog
from depotline.plans import raw, stock_audit
from depotline.schemas import STOCK, STOCK_FEED_SCHEMA
from tests.conftest import data_dir

FIRST = dt.date(2026, 8, 3)
# Made up for the test: faults of exports by day, in a warehouse that otherwise sells a few units a day.
FAULTS = {15: "emptied", 20: "missing", 25: "moved"}


def _rows():
    chance = random.Random(5)
    for warehouse in ("WH-A", "WH-B"):
        stock = {k: chance.randrange(50, 500) for k in range(40)}
        for day in range(32):
            fault = FAULTS.get(day) if warehouse == "WH-A" else None
            for sku, units in stock.items():
                stock[sku] = units - chance.randrange(8) if units > 20 else 400
                shown = {"emptied": 0, "moved": stock[sku] * 100}.get(fault, stock[sku])
                if fault != "missing" or sku < 10:
                    yield warehouse, f"SKU-{sku}", shown, FIRST + dt.timedelta(days=day)
    yield None, "SKU-1", 5, FIRST
    yield "WH-C", "SKU-1", None, FIRST


def test_wrong_exports_are_held(spark):
    columns = STOCK_FEED_SCHEMA.fieldNames()
    filled = [dict(warehouse_id=w, sku_id=s, units_on_hand=u, stock_snapshot_date=d) for w, s, u, d in _rows()]
    feed = spark.createDataFrame([tuple(r.get(c) for c in columns) for r in filled], STOCK_FEED_SCHEMA)
    stamped = raw.stamp_batches(feed.withColumn("landing_date", feed.stock_snapshot_date), STOCK)
    screened = stock_audit.screen_batches(stamped)
    held = {((r.landing_date - FIRST).days, r.warehouse_id): r.reasons for r in screened.filter("held").collect()}
    assert {key: FAULTS[key[0]] in reasons for key, reasons in held.items()} == {(day, "WH-A"): True for day in FAULTS}
    kept, gone = (stock_audit.split_held(stamped, screened, held=h).count() for h in (False, True))
    assert (kept, gone) == (len(filled) - 90, 90)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ordinary_history_is_released(spark, scale):
    screened = catalog.hold_suspect_batches(spark, data_dir(scale))
    assert screened.count() > 90 and screened.filter("held").count() == 0
