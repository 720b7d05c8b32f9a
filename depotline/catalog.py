"""Named jobs over a folder of landed tables.

Each function takes a session and the folder holding the landed tables
(``stock_feed``, ``shipping_feed`` and ``landing_lines`` as Parquet) and
returns the job's result as a DataFrame.  The run date is the day after the
newest landing in the feed -- the night the pending files are processed --
and models run at 02:30 UTC that day.  Jobs that publish a table write it
under a new run folder in the shared checkpoint folder and return it read
back.
"""

from __future__ import annotations

import datetime as dt
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotline.config import RunConfig, nightly
from depotline.operators import quality
from depotline.plans import (approx_reports, bronze, delivery_actions, delivery_reports, feed_reports, gold, ingest, raw,
                             replay, replenishment, settling, shipment_changes, silver, stock_audit, stock_reports, data_tests, incremental,
                             withdrawal)
from depotline.schemas import SHIPPING, STOCK
from depotline.session import run_folder
from depotline.sources import landing_paths, landing_text
from depotline.sources.feeds import landed_table
from depotline.sources.tables import TableStore


def stock_feed(spark: SparkSession, folder: str) -> DataFrame:
    return landed_table(spark, folder, "stock_feed")


def shipping_feed(spark: SparkSession, folder: str) -> DataFrame:
    return landed_table(spark, folder, "shipping_feed")


def landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    return landed_table(spark, folder, "landing_lines")


def process_date(feed: DataFrame) -> dt.date:
    """The night after the newest landing date of a feed (a one-row aggregate)."""
    newest = feed.agg(F.max("landing_date")).first()[0]
    return newest + dt.timedelta(days=1)


@lru_cache(maxsize=32)
def _config_for(day: dt.date) -> RunConfig:
    return nightly(day)


def run_config(feed: DataFrame) -> RunConfig:
    return _config_for(process_date(feed))


def store(spark: SparkSession, name: str = "nightly") -> TableStore:
    return TableStore(spark, run_folder(spark, name))


# -- models ----------------------------------------------------------------------------------

def stock_raw(spark: SparkSession, folder: str) -> DataFrame:
    """The raw stock table that ingesting every landed batch in order leaves behind."""
    return raw.raw_from_feed(stock_feed(spark, folder), STOCK)


def shipping_raw(spark: SparkSession, folder: str) -> DataFrame:
    return raw.raw_from_feed(shipping_feed(spark, folder), SHIPPING)


def stock_silver(spark: SparkSession, folder: str) -> tuple[DataFrame, RunConfig]:
    feed = stock_feed(spark, folder)
    cfg = run_config(feed)
    return silver.silver_stock(raw.stamp_batches(feed, STOCK), cfg.now), cfg


def shipping_silver(spark: SparkSession, folder: str) -> tuple[DataFrame, RunConfig]:
    feed = shipping_feed(spark, folder)
    cfg = run_config(feed)
    return silver.silver_shipping(raw.stamp_batches(feed, SHIPPING), cfg.now), cfg


def bronze_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze stock table: raw rows with their version rank, written as ``brz_warehouse_stock``."""
    return store(spark).write(bronze.bronze_stock(stock_raw(spark, folder)), "brz_warehouse_stock")


def bronze_shipping(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze shipping table: raw order rows ranked within their shipment, as ``brz_shipping_events``."""
    return store(spark).write(bronze.bronze_shipping(shipping_raw(spark, folder)), "brz_shipping_events")


def silver_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Silver stock, written as ``slv_warehouse_stock`` partitioned by snapshot date."""
    df, _ = stock_silver(spark, folder)
    return store(spark).write(df, "slv_warehouse_stock", "stock_snapshot_date")


def silver_shipping(spark: SparkSession, folder: str) -> DataFrame:
    """Silver shipping, written as ``slv_shipping_events`` partitioned by ship date."""
    df, _ = shipping_silver(spark, folder)
    return store(spark).write(df, "slv_shipping_events", "ship_date")


def low_stock_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Gold alerts, full refresh over the last 90 days, most urgent first."""
    slv, cfg = stock_silver(spark, folder)
    table = store(spark).write(gold.low_stock_alerts(slv, cfg), "gld_low_stock_alerts", "alert_date")
    return gold.prioritize_alerts(table)


def ndd_success_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Gold carrier scorecard, full refresh over the last 90 days, newest day and worst rate first."""
    slv, cfg = shipping_silver(spark, folder)
    table = store(spark).write(gold.ndd_success_rates(slv, cfg), "gld_ndd_success_rates", "ship_date")
    return gold.order_scorecard(table)


# -- stock reports ---------------------------------------------------------------------------

def _alerts(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, RunConfig]:
    slv, cfg = stock_silver(spark, folder)
    return gold.low_stock_alerts(slv, cfg), slv, cfg


def _newest_day(cfg: RunConfig) -> dt.date:
    """The newest ingested business date: the day before the run date."""
    return cfg.as_of - dt.timedelta(days=1)


def working_capital_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory value at cost per snapshot date, warehouse and category."""
    slv, _ = stock_silver(spark, folder)
    return stock_reports.working_capital_daily(slv)


def revenue_at_risk_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue at risk and reorder spend per alert date and supplier."""
    alerts, _, _ = _alerts(spark, folder)
    return stock_reports.revenue_at_risk_exposure(alerts)


def days_of_cover(spark: SparkSession, folder: str) -> DataFrame:
    """Days of cover of each position on the newest snapshot date, from 28 days of shipments."""
    stock, cfg = stock_silver(spark, folder)
    ship, _ = shipping_silver(spark, folder)
    return stock_reports.days_of_cover(stock, ship, _newest_day(cfg))


def stockout_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive days with nothing available, per position."""
    slv, _ = stock_silver(spark, folder)
    return stock_reports.stockout_streaks(slv)


def alert_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Day-over-day alert tier changes per position."""
    slv, cfg = stock_silver(spark, folder)
    return stock_reports.alert_transitions(slv, cfg)


def top_alerts_per_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Procurement worklist: ten most valuable CRITICAL or WARNING alerts per warehouse, newest day."""
    alerts, _, cfg = _alerts(spark, folder)
    return stock_reports.top_alerts_per_warehouse(alerts, _newest_day(cfg))


def supplier_low_stock_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per supplier: alert rows by tier, positions alerted and revenue at risk over 90 days."""
    alerts, _, _ = _alerts(spark, folder)
    return stock_reports.supplier_low_stock_scorecard(alerts)


def warehouse_stock_health(spark: SparkSession, folder: str) -> DataFrame:
    """Positions by tier and out-of-stock share per warehouse and day."""
    slv, cfg = stock_silver(spark, folder)
    return stock_reports.warehouse_stock_health(slv, cfg)


def sku_attribute_history(spark: SparkSession, folder: str) -> DataFrame:
    """Category and supplier history of each position, one row per unbroken run."""
    slv, _ = stock_silver(spark, folder)
    return stock_reports.sku_attribute_history(slv)


# Point-in-time reports answer "what did we know on this day?" for a fixed audit day.
STOCK_AUDIT_DAY = dt.date(2026, 9, 15)
SHIPPING_AUDIT_DAY = dt.date(2026, 10, 15)


def stock_position_as_of(spark: SparkSession, folder: str, day: dt.date = STOCK_AUDIT_DAY) -> DataFrame:
    """Each position's latest known stock on ``day``, from rows landed by then."""
    feed = stock_feed(spark, folder)
    known = feed.filter(F.col("landing_date") <= F.lit(day))
    slv = silver.silver_stock(raw.stamp_batches(known, STOCK), None)
    return stock_reports.stock_position_as_of(slv, day)


def daily_alert_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Morning health query: alerts and revenue at risk per tier on the newest snapshot date."""
    alerts, _, cfg = _alerts(spark, folder)
    return stock_reports.daily_alert_summary(alerts, _newest_day(cfg))


# -- delivery reports ------------------------------------------------------------------------

def carrier_period_review(spark: SparkSession, folder: str) -> DataFrame:
    """Quarterly carrier review with rates recomputed from counts."""
    slv, cfg = shipping_silver(spark, folder)
    return delivery_reports.carrier_period_review(slv, cfg.green_threshold, cfg.amber_threshold)


def regional_delivery_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly delivery performance per region."""
    slv, _ = shipping_silver(spark, folder)
    return delivery_reports.regional_delivery_performance(slv)


def rolling_ndd_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing seven-day NDD success per warehouse and carrier."""
    slv, cfg = shipping_silver(spark, folder)
    return delivery_reports.rolling_ndd_trend(slv, 7, cfg.green_threshold, cfg.amber_threshold)


def worst_ndd_lanes(spark: SparkSession, folder: str) -> DataFrame:
    """Ten lanes with the lowest NDD success over the last 28 ship dates."""
    slv, cfg = shipping_silver(spark, folder)
    return delivery_reports.worst_ndd_lanes(slv, _newest_day(cfg))


def sku_shipping_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """Units shipped per SKU and day with a trailing seven-day total."""
    slv, _ = shipping_silver(spark, folder)
    return delivery_reports.sku_shipping_velocity(slv)


def carrier_transit_time(spark: SparkSession, folder: str) -> DataFrame:
    """Ship-to-delivery days per carrier and service level."""
    slv, _ = shipping_silver(spark, folder)
    return delivery_reports.carrier_transit_time(slv)


def customer_delivery_experience(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery experience per trade customer."""
    slv, _ = shipping_silver(spark, folder)
    return delivery_reports.customer_delivery_experience(slv)


def exception_report(spark: SparkSession, folder: str) -> DataFrame:
    """Daily exceptions per carrier and region with the raw codes behind them."""
    feed = shipping_feed(spark, folder)
    return delivery_reports.exception_report(silver.shipping_current_rows(raw.stamp_batches(feed, SHIPPING)))


def carrier_cost_report(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly cost per carrier and service level."""
    slv, _ = shipping_silver(spark, folder)
    return delivery_reports.carrier_cost_report(slv)


def unscorable_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Shipments the scorecard cannot score, per grain, over all of silver."""
    slv, _ = shipping_silver(spark, folder)
    return delivery_reports.unscorable_shipments(slv)


def stale_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Open shipments without a scan for 72 hours."""
    slv, cfg = shipping_silver(spark, folder)
    return delivery_reports.stale_shipments(slv, cfg.now)


def carrier_sla_breaches(spark: SparkSession, folder: str) -> DataFrame:
    """Broken delivery promises per carrier and day; the shipments behind them are written as ``sla_breach_evidence``."""
    slv, cfg = shipping_silver(spark, folder)
    tables = store(spark)
    outcomes = tables.write(delivery_reports.promise_outcomes(slv, shipping_feed(spark, folder), cfg.as_of), "promise_outcomes")
    tables.write(outcomes.filter(F.col("outcome") != "kept"), "sla_breach_evidence")
    return delivery_reports.carrier_sla_breaches(outcomes)


def service_level_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly service-level mix per warehouse."""
    slv, _ = shipping_silver(spark, folder)
    return delivery_reports.service_level_mix(slv)


def shipment_status_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct scan of every shipment in time order."""
    return delivery_reports.shipment_status_timeline(shipping_feed(spark, folder))


def shipment_state_as_of(spark: SparkSession, folder: str, day: dt.date = SHIPPING_AUDIT_DAY) -> DataFrame:
    """Each shipment's state as known at the end of landing date ``day``."""
    known = shipping_feed(spark, folder).filter(F.col("landing_date") <= F.lit(day))
    slv = silver.silver_shipping(raw.stamp_batches(known, SHIPPING), None)
    return slv.select("shipment_id", "shipment_status_normalized", "event_timestamp", "ship_date",
                      "promised_delivery", "actual_delivery", "carrier_id", "is_delivered", "delivery_met_promise")


def multi_order_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Shipments carrying several orders and the units silver leaves out."""
    feed = shipping_feed(spark, folder)
    stamped = raw.stamp_batches(feed, SHIPPING)
    return delivery_reports.multi_order_shipments(raw.raw_table(stamped, SHIPPING),
                                                  silver.silver_shipping(stamped, None))


def order_delivery_status(spark: SparkSession, folder: str) -> DataFrame:
    """Current delivery state of every customer order."""
    return delivery_reports.order_delivery_status(shipping_raw(spark, folder))


def demand_smoothing(spark: SparkSession, folder: str) -> DataFrame:
    """Exponentially smoothed daily demand per warehouse and SKU over the 90-day window."""
    slv, cfg = shipping_silver(spark, folder)
    return delivery_reports.demand_smoothing(slv, cfg.full_refresh_start, _newest_day(cfg))


def approx_distinct_customers_by_region(spark: SparkSession, folder: str) -> DataFrame:
    slv, _ = shipping_silver(spark, folder)
    return approx_reports.approx_distinct_customers_by_region(slv)


def approx_days_late_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    slv, _ = shipping_silver(spark, folder)
    return approx_reports.approx_days_late_quantiles(slv)


def approx_top_skus_shipped(spark: SparkSession, folder: str) -> DataFrame:
    slv, _ = shipping_silver(spark, folder)
    return approx_reports.approx_top_skus_shipped(slv)


def ndd_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Morning health query: NDD rate and tier per carrier and warehouse for yesterday's ship date.

    Yesterday is counted from the newest ingested day; rows are worst rate first.
    """
    slv, cfg = shipping_silver(spark, folder)
    day = _newest_day(cfg) - dt.timedelta(days=1)
    rates = gold.ndd_success_rates(slv, cfg)
    return (rates.filter((F.col("ship_date") == F.lit(day)) & (F.col("service_level_normalized") == "NDD"))
            .select("carrier_id", "warehouse_id", "ndd_success_rate_pct", "ndd_performance_tier")
            .orderBy(F.col("ndd_success_rate_pct").asc_nulls_first()))


# -- feed quality ----------------------------------------------------------------------------

def _feeds(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {STOCK.name: stock_feed(spark, folder), SHIPPING.name: shipping_feed(spark, folder)}


def vocabulary_mapping_report(spark: SparkSession, folder: str) -> DataFrame:
    return feed_reports.vocabulary_mapping_report(shipping_feed(spark, folder))


def key_variant_report(spark: SparkSession, folder: str) -> DataFrame:
    return feed_reports.key_variant_report(_feeds(spark, folder))


def late_arriving_rows(spark: SparkSession, folder: str) -> DataFrame:
    return feed_reports.late_arriving_rows(stock_feed(spark, folder), shipping_feed(spark, folder))


def duplicate_line_report(spark: SparkSession, folder: str) -> DataFrame:
    return feed_reports.duplicate_line_report(_feeds(spark, folder))


def null_rate_history(spark: SparkSession, folder: str) -> DataFrame:
    return feed_reports.null_rate_history(_feeds(spark, folder))


def batch_count_history(spark: SparkSession, folder: str) -> DataFrame:
    return feed_reports.batch_count_history(_feeds(spark, folder))


def quarantine_invalid_stock_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Stock rows missing a required field, written to their own table."""
    bad = quality.quarantine(stock_feed(spark, folder), STOCK.required_columns)
    return store(spark).write(bad, "quarantine_warehouse_stock")


def quarantine_invalid_shipping_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Shipping rows missing a required field, written to their own table."""
    bad = quality.quarantine(shipping_feed(spark, folder), SHIPPING.required_columns)
    return store(spark).write(bad, "quarantine_shipping_events")


def source_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Freshness grade of both raw tables at the run's clock."""
    stock, ship = stock_raw(spark, folder), shipping_raw(spark, folder)
    cfg = run_config(stock_feed(spark, folder))
    return quality.freshness(stock, STOCK.raw_table, "_ingested_at", cfg.now, cfg.freshness_warn_hours,
                             cfg.freshness_error_hours).unionByName(
        quality.freshness(ship, SHIPPING.raw_table, "_ingested_at", cfg.now, cfg.freshness_warn_hours,
                          cfg.freshness_error_hours))


def declared_data_tests(spark: SparkSession, folder: str) -> DataFrame:
    """The declared tests of the raw and gold tables, one row per test."""
    alerts, _, _ = _alerts(spark, folder)
    slv, cfg = shipping_silver(spark, folder)
    rates = gold.ndd_success_rates(slv, cfg)
    return data_tests.declared_tests(stock_raw(spark, folder), shipping_raw(spark, folder), alerts, rates)


# -- landed text -----------------------------------------------------------------------------

def read_stock_csv(spark: SparkSession, folder: str) -> DataFrame:
    return landing_text.parse_stock_csv(landing_lines(spark, folder))


def read_shipping_json(spark: SparkSession, folder: str) -> DataFrame:
    return landing_text.parse_shipping_json(landing_lines(spark, folder))


def csv_header_drift_check(spark: SparkSession, folder: str) -> DataFrame:
    return landing_text.stock_headers(landing_lines(spark, folder))


def malformed_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Broken or drifting shipping lines; the lines and their text are quarantined in their own table."""
    bad = store(spark).write(landing_text.malformed_json_lines(landing_lines(spark, folder)),
                             "quarantine_shipping_lines")
    return bad.select("source_file", "line_no", "problems")


def resolve_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files each daily load reads, over the landed history."""
    files = (stock_feed(spark, folder).select(F.lit(STOCK.name).alias("feed"), "source_file", "landing_date")
             .unionByName(shipping_feed(spark, folder).select(F.lit(SHIPPING.name).alias("feed"), "source_file",
                                                              "landing_date")))
    first, last = files.agg(F.min("landing_date"), F.max("landing_date")).first()
    return landing_paths.resolve_landing_files(files.select("feed", "source_file").distinct(), first, last)


def _landing_config(lines: DataFrame) -> RunConfig:
    day = lines.agg(F.max("landing_date")).first()[0]
    return _config_for(day)


def ingest_stock_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Load the pending stock files into an empty raw table and return it."""
    lines = landing_lines(spark, folder)
    tables = store(spark)
    ingest.ingest_stock_lines(tables, lines, _landing_config(lines))
    return raw.stored_rows(tables, STOCK)


def ingest_shipping_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Load the pending shipping files into an empty raw table and return it."""
    lines = landing_lines(spark, folder)
    tables = store(spark)
    ingest.ingest_shipping_lines(tables, lines, _landing_config(lines))
    return raw.stored_rows(tables, SHIPPING)


def ingest_daily_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """The nightly ingestion: both pending feeds, one report row per feed."""
    lines = landing_lines(spark, folder)
    return ingest.ingest_daily_feeds(spark, store(spark), lines, _landing_config(lines)).drop("issues", "error")


def replay_stock_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the raw stock table from every landed batch, in landing-date order."""
    return replay.replay_history(store(spark), stock_feed(spark, folder), STOCK)


def replay_shipping_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the raw shipping table from every landed batch, in landing-date order."""
    return replay.replay_history(store(spark), shipping_feed(spark, folder), SHIPPING)


def withdraw_stock_batch(spark: SparkSession, folder: str, day: dt.date = dt.date(2026, 10, 15)) -> DataFrame:
    """Take one stock load back out of the stored tables; one row per position whose current row came from it."""
    feed, tables = stock_feed(spark, folder), store(spark)
    cfg = run_config(feed)
    incremental.rebuild_stock(tables, feed, cfg)
    return withdrawal.withdraw_stock_load(tables, day, cfg)


def shipment_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Old and new image of every shipment that a landing changed, stored by landing date."""
    changes = shipment_changes.change_history(raw.stamp_batches(shipping_feed(spark, folder), SHIPPING))
    return store(spark).write(changes, shipment_changes.SHIPMENT_CHANGES, "landing_date")


def compact_table(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the raw stock table day by day, then rewrite its current rows into few files."""
    tables = store(spark)
    replay.replay_history(tables, stock_feed(spark, folder), STOCK)
    return tables.compact(STOCK.raw_table, "_ingestion_date", current=lambda loads: raw.raw_table(loads, STOCK))


def incremental_stock_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh bronze, silver and gold stock after each landing; ends equal to a full refresh."""
    feed = stock_feed(spark, folder)
    return incremental.incremental_stock_refresh(store(spark), feed, run_config(feed))


def incremental_delivery_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh bronze, silver and gold shipping after each landing; ends equal to a full refresh."""
    feed = shipping_feed(spark, folder)
    return incremental.incremental_delivery_refresh(store(spark), feed, run_config(feed))


def nightly_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """The whole nightly run for the pending landed files; one summary row per step and table."""
    from depotline.plans import nightly

    lines = landing_lines(spark, folder)
    return nightly.run_nightly(spark, store(spark), stock_feed(spark, folder), shipping_feed(spark, folder),
                               lines, _landing_config(lines))


def late_delivery_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Risk of a late delivery for every open shipment, from a model learned on delivered ones."""
    from depotline.plans import risk_model

    slv, cfg = shipping_silver(spark, folder)
    rows = store(spark).write(risk_model.risk_rows(slv, cfg.as_of), "delivery_risk_rows")
    return risk_model.late_delivery_risk(rows, _newest_day(cfg))


def sku_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Fourteen-day demand forecast per warehouse and SKU, with the order that would cover it."""
    from depotline.plans import forecast

    ship, cfg = shipping_silver(spark, folder)
    stock, _ = stock_silver(spark, folder)
    daily = store(spark).write(forecast.daily_demand(ship), "daily_demand")
    return forecast.demand_forecast(daily, stock, _newest_day(cfg))


def reorder_plan(spark: SparkSession, folder: str) -> DataFrame:
    """What to order per position to cover demand over the supplier's lead time."""
    ship, cfg = shipping_silver(spark, folder)
    stock, _ = stock_silver(spark, folder)
    lead_times = landed_table(spark, folder, "supplier_lead_times")
    return replenishment.reorder_plan(stock, ship, lead_times, cfg.full_refresh_start, _newest_day(cfg))


def warehouse_transfer_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Moves between warehouses that cover critical shortages before anything is bought."""
    stock, cfg = stock_silver(spark, folder)
    return replenishment.warehouse_transfer_plan(stock, cfg, _newest_day(cfg))


def scorecard_settling(spark: SparkSession, folder: str) -> DataFrame:
    """How far each carrier's NDD rate still moves in the week after a ship date."""
    feed = shipping_feed(spark, folder)
    cfg = run_config(feed)
    last = _newest_day(cfg) - dt.timedelta(days=7)
    return settling.scorecard_settling(raw.stamp_batches(feed, SHIPPING), cfg.full_refresh_start, last)


def reorder_point_review(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each configured reorder point would have lasted through every lead time of the last 90 days."""
    ship, cfg = shipping_silver(spark, folder)
    stock, _ = stock_silver(spark, folder)
    lead_times = landed_table(spark, folder, "supplier_lead_times")
    return replenishment.reorder_point_review(stock, ship, lead_times, cfg.full_refresh_start, _newest_day(cfg))


def carrier_reallocation_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Per lane, the cheapest carrier that is punctual enough, and what moving all volume there saves."""
    slv, cfg = shipping_silver(spark, folder)
    return delivery_actions.carrier_reallocation_plan(slv, cfg.as_of)


def customer_outreach_list(spark: SparkSession, folder: str) -> DataFrame:
    """Customers to warn: their open shipments are on lanes that fail next-day promises."""
    slv, cfg = shipping_silver(spark, folder)
    columns = ["customer_id", "carrier_id", "region", "service_level_normalized", "shipment_status_normalized", "units_shipped",
               "ship_date", "promised_delivery", "delivery_met_promise"]
    return delivery_actions.customer_outreach_list(store(spark).write(slv.select(*columns), "shipment_promises"), cfg.as_of, cfg.amber_threshold)


def same_day_cutoff_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries on the promised day but after the promised time, per carrier and cut-off."""
    slv, cfg = shipping_silver(spark, folder)
    return delivery_actions.same_day_cutoff_scorecard(slv, landed_table(spark, folder, "delivery_times"), cfg.as_of)


def stock_shrinkage(spark: SparkSession, folder: str) -> DataFrame:
    """Stock that went missing or turned up, per position, valued at cost."""
    ship, _ = shipping_silver(spark, folder)
    return stock_audit.stock_shrinkage(raw.stamp_batches(stock_feed(spark, folder), STOCK), ship)


def hold_suspect_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Screen of every landed stock batch per warehouse; rows of held ones are written as ``held_stock_batches``."""
    rows, tables = raw.stamp_batches(stock_feed(spark, folder), STOCK), store(spark)
    screened = tables.write(stock_audit.screen_batches(rows), "screened_stock_batches")
    tables.write(stock_audit.split_held(rows, screened, held=True), "held_stock_batches")
    return screened
