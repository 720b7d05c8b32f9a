"""Landing folders: fallback to the base folder, failed days, line numbers and the exit status."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from depotline.schemas import SHIPPING, STOCK, STOCK_COLUMNS
from depotline.sources import feeds

FIRST, LAST = dt.date(2026, 10, 1), dt.date(2026, 10, 6)
HEADER = ",".join(STOCK_COLUMNS)


def _stock(sku: str, units: str = "5") -> str:
    return f"WH-1,{sku},x,c,s,{units},1,0,10,40,1.0,2.0,A,2026-09-30 01:00:00,2026-09-30"


@pytest.fixture
def landing(tmp_path):
    """Made-up landed files: good, drifted, unreadable, empty and missing days of stock, one day of scans."""
    files = {
        "warehouse_stock/2026-10-01/a.csv": [HEADER, _stock("A"), _stock("A"), _stock("B", "")],
        "warehouse_stock/2026-10-02/a.csv": [HEADER.replace("sku_id", "sku"), _stock("C")],
        "warehouse_stock/2026-10-03/notes/a.csv": [HEADER, _stock("NEVER-READ")],
        "warehouse_stock/2026-10-05/a.csv": [HEADER],
        "warehouse_stock/2026-10-06/a.csv": [HEADER, _stock("A", "7")],
        "warehouse_stock/base.csv": [HEADER, _stock("BASE")],
        "shipping_events/2026-10-01/b.json": ['{"shipment_id": "S1", "order_id": "O1", "event_timestamp": "2026-09-30 02:00:00"}'],
    }
    for name, lines in files.items():
        path = tmp_path / "landing" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(lines) + "\n")
    broken = tmp_path / "landing/warehouse_stock/2026-10-04/a.csv.gz"
    broken.parent.mkdir()
    broken.write_bytes(b"\x1f\x8b\x08\x00 deliberately not a gzip stream")
    return str(tmp_path / "landing")


def test_readers_type_landed_files(spark, landing):
    rows, fallback = feeds.read_landing(spark, f"{landing}/{STOCK.name}", STOCK.schema, "csv", FIRST)
    assert not fallback and [r.units_on_hand for r in rows.orderBy("sku_id").collect()] == [5, 5, None]
    rows, fallback = feeds.read_landing(spark, f"{landing}/{STOCK.name}", STOCK.schema, "csv", dt.date(2026, 11, 1))
    assert fallback and [r.sku_id for r in rows.collect()] == ["BASE"]
    rows, _ = feeds.read_landing(spark, f"{landing}/{SHIPPING.name}", SHIPPING.schema, "json", FIRST)
    assert rows.first().event_timestamp is not None
    with pytest.raises(ValueError):
        feeds.read_landing(spark, landing, STOCK.schema, "xml", FIRST)
