"""Nightly ingestion: feeds load independently and the run report says what happened."""

from __future__ import annotations

import datetime as dt

from depotline.config import nightly
from depotline.plans import ingest, raw
from depotline.schemas import SHIPPING, STOCK, STOCK_COLUMNS

DAY = dt.date(2026, 11, 1)
LINES = "source_file string, line_no long, landing_date date, feed string, line string"


def _landing(spark):
    # Made-up landed lines: one stock file with a repeated row, and a shipping file with one broken line.
    stock = [",".join(STOCK_COLUMNS),
             "WH-1,SKU-1,x,c,s,5,1,0,10,40,1.0,2.0,A,2026-10-31 01:00:00,2026-10-31",
             "WH-1,SKU-1,x,c,s,5,1,0,10,40,1.0,2.0,A,2026-10-31 01:00:00,2026-10-31"]
    ship = ['{"shipment_id": "S1", "order_id": "O1", "warehouse_id": "WH-1", "sku_id": "SKU-1", '
            '"event_timestamp": "2026-10-31 02:00:00"}', '{"shipment_id": "S2", "ord']
    rows = [("landing/warehouse_stock/2026-11-01/a.csv", i + 1, DAY, STOCK.name, line) for i, line in enumerate(stock)]
    rows += [("landing/shipping_events/2026-11-01/b.json", i + 1, DAY, SHIPPING.name, line)
             for i, line in enumerate(ship)]
    return spark.createDataFrame(rows, LINES)


def test_report_counts_and_success(spark, store):
    report = {r.feed: r for r in ingest.ingest_daily_feeds(spark, store, _landing(spark), nightly(DAY)).collect()}
    stock, ship = report[STOCK.name], report[SHIPPING.name]
    assert (stock.rows_read, stock.duplicates_removed, stock.rows_ingested, stock.rejected_files) == (2, 1, 1, 0)
    assert (ship.rows_read, ship.rows_ingested) == (2, 2)
    assert ship.null_rate_issues == 4  # the broken line is a row of NULLs: 1 of 2 is above 5% for all four columns
    assert {r.status for r in report.values()} == {"SUCCESS"} and stock.overall_status == "SUCCESS"
    assert store.read(STOCK.raw_table).count() == 1


def test_failed_feed_is_isolated(spark, store):
    def broken(store, lines, cfg):
        raise RuntimeError("stock landing folder unreadable")

    loaders = [(STOCK.name, broken), (SHIPPING.name, ingest.ingest_shipping_lines)]
    report = {r.feed: r for r in ingest.ingest_daily_feeds(spark, store, _landing(spark), nightly(DAY),
                                                            loaders).collect()}
    assert report[STOCK.name].status == "FAILED" and report[SHIPPING.name].status == "SUCCESS"
    assert {r.overall_status for r in report.values()} == {"PARTIAL_FAILURE"}
    assert store.read(SHIPPING.raw_table).count() == 2


def test_rejected_files_and_warnings_are_reported(spark, store):
    lines = spark.createDataFrame([("landing/warehouse_stock/2026-11-01/a.csv", 1, DAY, STOCK.name, "sku_id,warehouse_id"),
                                   ("landing/warehouse_stock/2026-11-01/a.csv", 2, DAY, STOCK.name, "SKU-1,WH-1")], LINES)
    report = {r.feed: r for r in ingest.ingest_daily_feeds(spark, store, lines, nightly(DAY)).collect()}
    stock = report[STOCK.name]
    assert (stock.status, stock.rows_read, stock.rejected_files, stock.null_rate_issues) == ("SUCCESS", 0, 1, 1)
    assert any("a.csv" in issue for issue in stock.issues) and "empty batch" in stock.issues
    assert raw.stored_rows(store, STOCK).count() == 0


def test_job_fails_unless_both_feeds_load(spark, store, tmp_path):
    # Made-up landing folder that lacks the stock feed at first.
    ship = tmp_path / SHIPPING.name / DAY.isoformat()
    ship.mkdir(parents=True)
    (ship / "a.json").write_text('{"shipment_id": "S1", "order_id": "O1"}\n')
    report = {r.feed: r for r in ingest.ingest_folder(spark, store, str(tmp_path), nightly(DAY)).collect()}
    assert report[STOCK.name].status == "FAILED" and "no file" in report[STOCK.name].error and report[SHIPPING.name].status == "SUCCESS"
    stock = tmp_path / STOCK.name / DAY.isoformat()
    stock.mkdir(parents=True)
    (stock / "a.csv").write_text(",".join(STOCK.columns) + "\n")
    report = ingest.ingest_folder(spark, store, str(tmp_path), nightly(DAY))
    assert {r.overall_status for r in report.collect()} == {"SUCCESS"} and ingest.exit_status(report) == 0
