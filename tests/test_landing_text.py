"""Parsing landed CSV and JSON lines by the declared rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from depotline.schemas import SHIPPING_COLUMNS, STOCK_COLUMNS
from depotline.sources import landing_text

HEADER = ",".join(STOCK_COLUMNS)
LINES = "source_file string, line_no long, landing_date date, feed string, line string"
DAY = dt.date(2026, 11, 1)


def _lines(spark, feed, path, lines):
    return spark.createDataFrame([(path, i + 1, DAY, feed, line) for i, line in enumerate(lines)], LINES)


def test_stock_csv_rules(spark):
    # Made-up stock lines exercising quoting, bad numbers, an impossible month and short or long rows.
    lines = [HEADER,
             'WH-1,SKU-1,"Valve 4mm, pack of ""20""",CAT,SUP-1,5,1,0,10,40,1.5000,2.2500, A ,2026-10-31 03:22:39,2026-10-31',
             "WH-1,SKU-2,x,,SUP-1,n/a,12.0,+7,-3,0,1.23456,999999999.5,B,2026-10-31T03:22:39Z,2026-13-01",
             "", "WH-1,SKU-3,short",
             "WH-1,SKU-4,x,c,s,1,2,3,4,5,6,7,Z,2026-10-30 00:00:00,2026-10-30,extra"]
    got = {r.sku_id: r for r in landing_text.parse_stock_csv(_lines(spark, "warehouse_stock", "a.csv", lines)).collect()}
    assert set(got) == {"SKU-1", "SKU-2", "SKU-3", "SKU-4"}
    one = got["SKU-1"]
    assert one.product_name == 'Valve 4mm, pack of "20"' and one.warehouse_zone == " A "
    assert one.last_counted_at == dt.datetime(2026, 10, 31, 3, 22, 39) and one.unit_price == Decimal("2.2500")
    two = got["SKU-2"]
    assert (two.category, two.units_on_hand, two.units_reserved, two.units_on_order, two.reorder_point) == \
        (None, None, None, None, -3)
    assert (two.unit_cost, two.unit_price, two.last_counted_at, two.stock_snapshot_date) == (None, None, None, None)
    assert got["SKU-3"].category is None and got["SKU-4"].stock_snapshot_date == dt.date(2026, 10, 30)


def test_drifted_header_rejects_file(spark):
    swapped = HEADER.replace("units_on_hand,units_reserved", "units_reserved,units_on_hand")
    lines = _lines(spark, "warehouse_stock", "b.csv", [swapped, "WH,SKU,x,c,s,1,2,3,4,5,6,7,Z,,2026-10-30"])
    assert landing_text.parse_stock_csv(lines).count() == 0
    head = landing_text.stock_headers(lines).first()
    assert (head.columns_found, head.mismatched_positions, head.header_ok) == (15, [6, 7], False)


def test_shipping_json_rules(spark):
    # Made-up scan lines: a clean one, a drifting one and a truncated one.
    good = ('{"shipment_id": " SHP1 ", "order_id": "O1", "units_shipped": 3, "shipping_cost": 12.5, '
            '"event_timestamp": "2026-10-31 01:02:03", "ship_date": "2026-10-30", "tracking_ref": "x"}')
    drift = '{"shipment_id": "SHP2", "units_shipped": "3", "shipping_cost": "1.5", "event_timestamp": "2026-10-31T01:02:03Z"}'
    lines = _lines(spark, "shipping_events", "c.json", [good, drift, '{"shipment_id": "SHP3", "ord', "  "])
    rows = landing_text.parse_shipping_json(lines).orderBy("line_no").collect()
    assert len(rows) == 3
    assert rows[0].shipment_id == " SHP1 " and rows[0].units_shipped == 3 and not rows[0].corrupt
    assert rows[0].shipping_cost == Decimal("12.5000") and rows[0].ship_date == dt.date(2026, 10, 30)
    assert (rows[1].units_shipped, rows[1].shipping_cost, rows[1].event_timestamp) == (None, None, None)
    assert rows[2].corrupt and all(rows[2][c] is None for c in SHIPPING_COLUMNS)
    problems = {r.line_no: r.problems for r in landing_text.malformed_json_lines(lines).collect()}
    assert problems[1] == ["unknown_key", "missing_key"]
    assert problems[2] == ["missing_key", "bad_value:units_shipped", "bad_value:shipping_cost",
                           "bad_value:event_timestamp"]
    assert problems[3] == ["not_json"]


def test_only_one_complete_object_per_line_is_json(spark):
    # Made-up lines with text after a complete object.
    lines = ['{"shipment_id":"A"}', '{"shipment_id":"B"} garbage', '{"shipment_id":"C"} {"shipment_id":"D"}', '{"shipment_id":"E"}}',
             '{"shipment_id":"F"}, {"shipment_id":"G"}', '{"shipment_id":"H"}] x', '  {"shipment_id":"I"}  ', '["J"]']
    table = _lines(spark, "shipping_events", "d.json", lines)
    rows = landing_text.parse_shipping_json(table).orderBy("line_no").collect()
    assert [r.shipment_id for r in rows] == ["A", None, None, None, None, None, "I", None]
    assert [r.corrupt for r in rows] == [r.shipment_id is None for r in rows]
    assert {r.line_no for r in landing_text.malformed_json_lines(table).collect() if r.problems == ["not_json"]} == {2, 3, 4, 5, 6, 8}
