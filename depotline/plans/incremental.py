"""Incremental refresh of the stored tables after each landing: one run per landing date.

A run stores the landed load and recomputes only what it can change, and
replaces what it recomputes whole:

* stock: the newest load wins, so its rows replace those of their positions in
  the silver dates it touched, and the alerts of these dates are recomputed
  whole -- a position corrected to healthy stock disappears from gold.  After a
  stopped run, or when an earlier load was stored anew, silver is recomputed from
  the raw rows of these dates and of the lookback (3 days for silver, 1 for gold);
* shipping: a load is merged into the stored shipments, which yields the
  changes it made (:mod:`depotline.plans.shipment_changes`).  The scorecard
  recomputes every ship date that a changed shipment left or entered, plus the
  7-day lookback, from all shipments of that date, so late scans never leave
  partial counts and groups that lost their shipments disappear.

Bronze needs no storage of its own: it ranks the stored raw rows when read
(:func:`bronze_rows`).

Every step can be repeated, and the last completed landing date is recorded
after each run, so a stopped refresh resumes at the next landing date with the
same result.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from depotline.config import RunConfig
from depotline.functions.text import norm
from depotline.plans import bronze, gold, shipment_changes, silver
from depotline.plans.raw import STALE_STOCK, loads_of, refreshed_loads, stamp_batches, store_loads, stored_rows
from depotline.plans.replay import landing_dates
from depotline.plans.shipment_changes import SILVER_SHIPPING
from depotline.schemas import RAW_PARTITION_COLUMN, SHIPPING, STOCK, FeedSpec
from depotline.sources.tables import TableStore, null_safe_match

SILVER_STOCK, GOLD_ALERTS = "slv_warehouse_stock", "gld_low_stock_alerts"
GOLD_SCORECARD = "gld_ndd_success_rates"
RESCORE = "ship_dates_to_score"
JOBS = {STOCK.name: "incremental_stock", SHIPPING.name: "incremental_delivery"}


def bronze_rows(store: TableStore, spec: FeedSpec) -> DataFrame:
    """The bronze model over the stored raw table."""
    return (bronze.bronze_stock if spec is STOCK else bronze.bronze_shipping)(stored_rows(store, spec))


def _in(col: str, values) -> F.Column:
    values = list(values)
    non_null = [v for v in values if v is not None]
    cond = F.col(col).isin(non_null) if non_null else F.lit(False)
    return cond | F.col(col).isNull() if None in values else cond


def _days_back(day: dt.date, n: int) -> set[dt.date]:
    return {day - dt.timedelta(days=i) for i in range(n + 1)}


def refresh_stock_rows(store: TableStore, rows: DataFrame, day: dt.date, cfg: RunConfig) -> None:
    """Add landed stock rows, perhaps of several dates or part of a date, and refresh silver and gold as of ``day``."""
    refresh_stock_load(store, store_loads(store, STOCK, stamp_batches(rows, STOCK), landing_dates(rows), whole=False), day, cfg)


def refresh_stock_load(store: TableStore, load: DataFrame, day: dt.date, cfg: RunConfig) -> None:
    """Refresh silver and gold for a load that the raw table already holds."""
    run = cfg.for_day(day)
    held = load.agg(F.collect_set(F.struct(F.col("stock_snapshot_date").alias("d"))).alias("dates"),
                    F.min(RAW_PARTITION_COLUMN).alias("first"), F.max(RAW_PARTITION_COLUMN).alias("last")).first()
    dates = {r["d"] for r in held["dates"]}
    stale, newest = store.noted(STALE_STOCK), store.last_done(refreshed_loads(STOCK))
    if stale or not dates or newest is None or held["first"] <= newest:
        refresh_stock_dates(store, dates | (stale and {*stale, None}), run)
    else:
        # A run stopped from here on may leave some dates without their rows; the next one takes them from the raw table.
        store.note(STALE_STOCK, dates - {None} | {run.as_of})
        merge_stock_load(store, load, dates, run)
    if dates:
        store.mark_done(refreshed_loads(STOCK), held["last"])
    if stale or dates:
        store.settle(STALE_STOCK)


def merge_stock_load(store: TableStore, load: DataFrame, dates: set[dt.date | None], run: RunConfig) -> None:
    """Put a load that is newer than all of silver in place of the rows it corrects, and recompute the alerts of its dates."""
    fresh = silver.silver_stock(load, run.now, len(dates))
    held = {d for d in dates if store.holds(SILVER_STOCK, "stock_snapshot_date", d)}
    if dates - held:
        # Nothing is merged into dates that silver does not know yet, which hold most of a load.
        added = fresh.filter(_in("stock_snapshot_date", dates - held))
        store.replace_partitions(SILVER_STOCK, added, "stock_snapshot_date", list(dates - held), balance=False)
    if held:
        corrections = load.filter(_in("stock_snapshot_date", held))
        keys = corrections.select(norm("warehouse_id").alias("_n_warehouse_id"), norm("sku_id").alias("_n_sku_id"),
                                  F.col("stock_snapshot_date").alias("_n_stock_snapshot_date"))
        stored = store.read_whole_partitions(SILVER_STOCK, fresh.schema, "stock_snapshot_date", sorted(held, key=_order))
        # Written keys have a known size, so Spark sends few of them to every task instead of shuffling the stored rows.
        with store.kept(keys, f"{SILVER_STOCK}-corrected") as ours:
            rows = stored.join(ours, null_safe_match(stored, ours, silver.STOCK_KEY, "_n_"), "left_anti").unionByName(
                silver.silver_stock(corrections, run.now, len(held)))
            # Spark swaps the files only when all rows are written, so they can come from the table itself.
            store.replace_partitions(SILVER_STOCK, rows, "stock_snapshot_date", list(held), balance=False)
    refresh_alerts(store, dates, fresh.schema, run)


def refresh_alerts(store: TableStore, dates: set[dt.date | None], schema: T.StructType, run: RunConfig) -> None:
    """Replace the alerts of some dates whole, from all silver rows of these dates."""
    alert_dates = sorted(dates - {None})
    slv = store.read_partitions(SILVER_STOCK, schema, "stock_snapshot_date", alert_dates)
    store.replace_partitions(GOLD_ALERTS, gold.low_stock_alerts(slv, run, all_dates=True), "alert_date", alert_dates, balance=False)


def refresh_stock_dates(store: TableStore, dates: Iterable[dt.date | None], run: RunConfig) -> None:
    """Recompute silver and gold for snapshot dates whose raw rows changed, and for the lookback."""
    dates = set(dates)
    silver_dates = sorted(dates | _days_back(run.as_of, run.silver_lookback_days), key=_order)
    raw_rows = store.read(STOCK.raw_table, STOCK.raw_schema).filter(F.col("_ingestion_date") <= F.lit(run.as_of))
    rows = silver.silver_stock(raw_rows.filter(_in("stock_snapshot_date", silver_dates)), run.now, len(silver_dates))
    store.replace_partitions(SILVER_STOCK, rows, "stock_snapshot_date", silver_dates, balance=False)
    refresh_alerts(store, dates | _days_back(run.as_of, run.alert_lookback_days), rows.schema, run)


def refresh_delivery_rows(store: TableStore, rows: DataFrame, day: dt.date, cfg: RunConfig) -> None:
    """Add landed scans, perhaps of several dates or part of a date, and refresh silver and the scorecard as of ``day``."""
    refresh_delivery_load(store, store_loads(store, SHIPPING, stamp_batches(rows, SHIPPING), landing_dates(rows), whole=False), day, cfg)


def refresh_delivery_load(store: TableStore, load: DataFrame, day: dt.date, cfg: RunConfig) -> None:
    """Refresh silver and the scorecard for a load that the raw table already holds."""
    run = cfg.for_day(day)
    changed = shipment_changes.apply_load(store, load, day, run.now, RESCORE)
    ship_dates = sorted(changed | _days_back(day, run.scorecard_lookback_days))
    slv = store.read_partitions(SILVER_SHIPPING, shipment_changes.stored_schema(store.spark), "ship_date", ship_dates)
    store.replace_partitions(GOLD_SCORECARD, gold.ndd_success_rates(slv, run, since=ship_dates[0]), "ship_date", ship_dates)
    store.settle(RESCORE)


def rebuild_stock(store: TableStore, feed: DataFrame, cfg: RunConfig) -> None:
    """Full refresh of the stock tables from all landed rows."""
    days = landing_dates(feed)
    store_loads(store, STOCK, stamp_batches(feed, STOCK), days)
    dates = store.read(STOCK.raw_table, STOCK.raw_schema).select("stock_snapshot_date").distinct().collect()
    refresh_stock_dates(store, {r[0] for r in dates}, cfg)
    if days:
        store.mark_done(refreshed_loads(STOCK), min(days[-1], cfg.as_of))
        store.settle(STALE_STOCK)


def rebuild_delivery(store: TableStore, feed: DataFrame, cfg: RunConfig) -> None:
    """Full refresh of the shipping tables, change feed included, from all landed scans."""
    store_loads(store, SHIPPING, stamp_batches(feed, SHIPPING), landing_dates(feed))
    raw_rows = store.read(SHIPPING.raw_table, SHIPPING.raw_schema)
    slv = shipment_changes.rebuild(store, raw_rows, cfg.now)
    store.write(gold.ndd_success_rates(slv, cfg), GOLD_SCORECARD, "ship_date")


def _order(v):
    return (v is not None, v)


def run_incremental(store: TableStore, feed: DataFrame, spec: FeedSpec, cfg: RunConfig, max_runs: int | None = None) -> dt.date:
    """Store the pending loads, then refresh the models landing date by landing date; return the last date done.

    Progress is recorded after each date; ``max_runs`` stops early.
    """
    job, refresh = JOBS[spec.name], refresh_stock_load if spec is STOCK else refresh_delivery_load
    done = store.last_done(job)
    pending = [d for d in landing_dates(feed) if done is None or d > done][:max_runs]
    if pending:
        landed = feed.filter(F.col("landing_date").between(F.lit(pending[0]), F.lit(pending[-1])))
        store_loads(store, spec, stamp_batches(landed, spec), pending)
    for day in pending:
        refresh(store, loads_of(store, spec, [day]), day, cfg)
        store.mark_done(job, day)
    return pending[-1] if pending else done


def bring_up_to_date(store: TableStore, feed: DataFrame, spec: FeedSpec, cfg: RunConfig) -> None:
    """Refresh pending landing dates one by one; a store without any history is built from all of it at once."""
    if store.last_done(JOBS[spec.name]) is None:
        newest = landing_dates(feed)[-1]
        (rebuild_stock if spec is STOCK else rebuild_delivery)(store, feed, cfg.for_day(newest))
        store.mark_done(JOBS[spec.name], newest)
    else:
        run_incremental(store, feed, spec, cfg)


def incremental_stock_refresh(store: TableStore, feed: DataFrame, cfg: RunConfig, max_runs: int | None = None) -> DataFrame:
    """Refresh the stock tables landing by landing; return the alert table (without its run stamp)."""
    run_incremental(store, feed, STOCK, cfg, max_runs)
    return store.read(GOLD_ALERTS).select(*[c for c in gold.ALERT_COLUMNS if c != "gld_updated_at"])


def incremental_delivery_refresh(store: TableStore, feed: DataFrame, cfg: RunConfig, max_runs: int | None = None) -> DataFrame:
    """Refresh the shipping tables landing by landing; return the scorecard within the final window."""
    last = run_incremental(store, feed, SHIPPING, cfg, max_runs)
    start = cfg.for_day(last).full_refresh_start
    cols = [c for c in gold.SCORECARD_COLUMNS if c != "gld_updated_at"]
    return store.read(GOLD_SCORECARD).filter(F.col("ship_date") >= F.lit(start)).select(*cols)
