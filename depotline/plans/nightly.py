"""The whole nightly run: ingest the landed files, refresh the six models, test, grade freshness, publish.

Steps, for process date ``D``:

1. bring the raw tables and models up to the landed history (a no-op when
   they are current; a fresh store is built from all of it at once);
2. ingest both feeds' files landed on ``D``, each feed isolated;
3. refresh bronze, silver and gold for what those files can change;
4. run the declared data tests and the freshness check;
5. report one row per step and table.

Gold is published only when ingestion succeeded for the feed behind it;
test failures are reported, as they do not block publication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from depotline.config import RunConfig
from depotline.operators import quality
from depotline.plans import data_tests, incremental, ingest, raw
from depotline.schemas import SHIPPING, STOCK
from depotline.sources.tables import TableStore

SUMMARY_SCHEMA = "step string, table_name string, rows bigint, status string, detail string"


BRONZE = {STOCK.name: "brz_warehouse_stock", SHIPPING.name: "brz_shipping_events"}


def run_nightly(spark: SparkSession, store: TableStore, stock_feed: DataFrame, shipping_feed: DataFrame,
                lines: DataFrame, cfg: RunConfig) -> DataFrame:
    summary = []
    incremental.bring_up_to_date(store, stock_feed, STOCK, cfg)
    incremental.bring_up_to_date(store, shipping_feed, SHIPPING, cfg)
    report = ingest.ingest_daily_feeds(spark, store, lines, cfg)
    status = {r["feed"]: r["status"] for r in report.collect()}
    for r in report.collect():
        summary.append(("ingest", r["feed"], r["rows_ingested"], r["status"],
                        f"read {r['rows_read']}, duplicates {r['duplicates_removed']}, "
                        f"null-rate issues {r['null_rate_issues']}, rejected files {r['rejected_files']}"))
    if status.get(STOCK.name) == "SUCCESS":
        incremental.refresh_stock_load(store, raw.loads_of(store, STOCK, [cfg.as_of]), cfg.as_of, cfg)
    if status.get(SHIPPING.name) == "SUCCESS":
        incremental.refresh_delivery_load(store, raw.loads_of(store, SHIPPING, [cfg.as_of]), cfg.as_of, cfg)
    for spec, stored in ((STOCK, (incremental.SILVER_STOCK, incremental.GOLD_ALERTS)),
                         (SHIPPING, (incremental.SILVER_SHIPPING, incremental.GOLD_SCORECARD))):
        loaded = status.get(spec.name) == "SUCCESS"
        counts = [(BRONZE[spec.name], raw.stored_rows(store, spec).count()), *[(name, store.read(name).count()) for name in stored]]
        for name, count in counts:
            summary.append(("refresh", name, count, "SUCCESS" if loaded else "SKIPPED",
                            f"as of {cfg.as_of}" if loaded else f"{spec.name} was not loaded on {cfg.as_of}"))
    tests = data_tests.declared_tests(raw.stored_values(store, STOCK, data_tests.RAW_STOCK_TESTED),
                                      raw.stored_values(store, SHIPPING, data_tests.RAW_SHIPPING_TESTED),
                                      store.read(incremental.GOLD_ALERTS), store.read(incremental.GOLD_SCORECARD))
    for r in tests.collect():
        summary.append(("test", r["table_name"], r["failures"], r["status"], f"{r['test_name']} {r['column_name']}"))
    for spec in (STOCK, SHIPPING):
        fresh = quality.freshness(store.read(spec.raw_table), spec.raw_table, "_ingested_at", cfg.now,
                                  cfg.freshness_warn_hours, cfg.freshness_error_hours).first()
        summary.append(("freshness", spec.raw_table, None, fresh["status"], f"age {fresh['age_hours']} h"))
    return spark.createDataFrame(summary, SUMMARY_SCHEMA)
