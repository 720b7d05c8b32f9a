"""Gold models: ranked low-stock alerts and the next-day-delivery carrier scorecard."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from depotline.config import RunConfig
from depotline.functions import stock_rules as S
from depotline.functions.dates import utc_timestamp
from depotline.functions.rates import ndd_tier, pct
from depotline.schemas import SCORECARD_GRAIN

ALERT_COLUMNS = [
    "warehouse_id", "sku_id", "alert_date", "product_name", "category", "supplier_id", "warehouse_zone",
    "region", "units_on_hand", "units_reserved", "units_available", "units_on_order", "reorder_point",
    "reorder_quantity", "unit_cost", "unit_price", "total_inventory_value", "alert_tier",
    "suggested_reorder_qty", "stock_coverage_ratio", "revenue_at_risk", "dq_flag_null_units_on_hand",
    "dq_flag_missing_cost", "dq_flag_missing_reorder_point", "gld_updated_at",
]
SCORECARD_COLUMNS = [
    *SCORECARD_GRAIN, "total_shipments", "total_units_shipped", "total_shipping_cost", "delivered_count",
    "in_transit_count", "exception_count", "pending_count", "on_time_delivered_count", "ndd_total",
    "ndd_on_time_count", "ndd_late_count", "ndd_exception_count", "avg_days_late", "max_days_late",
    "avg_shipping_cost", "ndd_success_rate_pct", "on_time_rate_pct", "exception_rate_pct", "delivery_rate_pct",
    "ndd_performance_tier", "gld_updated_at", "dq_excluded_shipment_count",
]
STOCK_FLAGS = ["dq_flag_null_units_on_hand", "dq_flag_missing_cost", "dq_flag_missing_reorder_point"]


def _stamp(now: dt.datetime | None) -> Column:
    return utc_timestamp(now) if now else F.current_timestamp()


def tier_of(cfg: RunConfig) -> Column:
    """The alert tier of a silver stock row under the run's thresholds."""
    return S.alert_tier(F.col("units_available"), F.col("units_on_order"), F.col("reorder_point"),
                        cfg.watch_factor, cfg.critical_at_reorder_point)


def with_alert_measures(silver: DataFrame, cfg: RunConfig) -> DataFrame:
    """Every silver stock row with its tier, reorder suggestion, coverage and revenue at risk."""
    a, r, q = F.col("units_available"), F.col("reorder_point"), F.col("reorder_quantity")
    return silver.withColumns({
        "alert_tier": tier_of(cfg),
        "suggested_reorder_qty": S.suggested_reorder_qty(a, r, q),
        "stock_coverage_ratio": S.stock_coverage_ratio(a, r),
        "revenue_at_risk": S.revenue_at_risk(a, r, q, F.col("unit_price")),
    })


def actionable(df: DataFrame) -> DataFrame:
    """Rows with an alert tier, or any stock data-quality flag."""
    flagged = F.col(STOCK_FLAGS[0]) | F.col(STOCK_FLAGS[1]) | F.col(STOCK_FLAGS[2])
    return df.filter(F.col("alert_tier").isin(S.ALERT_TIERS) | flagged)


def low_stock_alerts(silver: DataFrame, cfg: RunConfig, since: dt.date | None = None,
                     all_dates: bool = False) -> DataFrame:
    """Gold alerts for snapshot dates from ``since`` (default: the full-refresh window).

    The stock feed carries no region, so ``region`` is NULL unless the input
    supplies one.  ``all_dates`` keeps every non-NULL snapshot date.
    """
    d = F.col("stock_snapshot_date")
    rows = silver.filter(d.isNotNull() if all_dates else d >= F.lit(since or cfg.full_refresh_start))
    region = F.col("region") if "region" in silver.columns else F.lit(None).cast(T.StringType())
    scored = actionable(with_alert_measures(rows, cfg))
    return scored.select(
        *[c for c in ["warehouse_id", "sku_id"]],
        d.alias("alert_date"),
        "product_name", "category", "supplier_id", "warehouse_zone",
        region.alias("region"),
        "units_on_hand", "units_reserved", "units_available", "units_on_order", "reorder_point",
        "reorder_quantity", "unit_cost", "unit_price", "total_inventory_value", "alert_tier",
        "suggested_reorder_qty", "stock_coverage_ratio", "revenue_at_risk", *STOCK_FLAGS,
        _stamp(cfg.now).alias("gld_updated_at"),
    )


def prioritize_alerts(alerts: DataFrame) -> DataFrame:
    """CRITICAL, WARNING, WATCH, then the rest; most revenue at risk first within a tier."""
    t = F.col("alert_tier")
    rank = F.when(t == "CRITICAL", 1).when(t == "WARNING", 2).when(t == "WATCH", 3).otherwise(4)
    return alerts.orderBy(rank, F.col("revenue_at_risk").desc_nulls_last())


def _count(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def scorecard_counts(rows: DataFrame) -> DataFrame:
    """One pass over silver shipping rows: the scorecard counts of valid rows and the excluded count.

    A row is valid when it has a promised delivery date.  Groups without a
    valid row are dropped.  Excluded rows are counted in the same
    aggregate and kept only for grains without a NULL part, which equals
    a plain equi-join of a separate excluded-count table.
    """
    valid = F.col("promised_delivery").isNotNull()
    status = F.col("shipment_status_normalized")
    ndd = F.col("service_level_normalized") == "NDD"
    met, delivered, late = F.col("delivery_met_promise"), F.col("is_delivered"), F.col("days_late")
    agg = rows.groupBy(*SCORECARD_GRAIN).agg(
        _count(valid).alias("total_shipments"),
        F.sum(F.when(valid, F.col("units_shipped"))).alias("total_units_shipped"),
        F.sum(F.when(valid, F.col("shipping_cost"))).alias("total_shipping_cost"),
        _count(valid & delivered).alias("delivered_count"),
        _count(valid & (status == "IN_TRANSIT")).alias("in_transit_count"),
        _count(valid & (status == "EXCEPTION")).alias("exception_count"),
        _count(valid & (status == "PENDING")).alias("pending_count"),
        _count(valid & met).alias("on_time_delivered_count"),
        _count(valid & ndd).alias("ndd_total"),
        _count(valid & ndd & met).alias("ndd_on_time_count"),
        _count(valid & ndd & delivered & ~met).alias("ndd_late_count"),
        _count(valid & ndd & (status == "EXCEPTION")).alias("ndd_exception_count"),
        F.avg(F.when(valid & (late > 0), late)).alias("avg_days_late"),
        F.max(F.when(valid, late)).alias("max_days_late"),
        _count(~valid).alias("_excluded"),
    )
    grain_known = F.lit(True)
    for c in SCORECARD_GRAIN:
        grain_known = grain_known & F.col(c).isNotNull()
    return (agg.filter(F.col("total_shipments") > 0)
            .withColumn("dq_excluded_shipment_count",
                        F.when(grain_known, F.col("_excluded")).otherwise(F.lit(0).cast("long")))
            .drop("_excluded"))


def scorecard_rates(counts: DataFrame, cfg: RunConfig) -> DataFrame:
    """Rates, mean cost and tier from scorecard counts, in the published column order."""
    total = F.col("total_shipments")
    ndd_rate = pct(F.col("ndd_on_time_count"), F.col("ndd_total"))
    return counts.select(
        *SCORECARD_GRAIN,
        "total_shipments", "total_units_shipped",
        F.col("total_shipping_cost").cast("decimal(22,4)").alias("total_shipping_cost"),
        "delivered_count", "in_transit_count", "exception_count", "pending_count",
        "on_time_delivered_count", "ndd_total", "ndd_on_time_count", "ndd_late_count",
        "ndd_exception_count", "avg_days_late", "max_days_late",
        (F.col("total_shipping_cost") / total).cast("decimal(38,20)").alias("avg_shipping_cost"),
        ndd_rate.alias("ndd_success_rate_pct"),
        pct(F.col("on_time_delivered_count"), total).alias("on_time_rate_pct"),
        pct(F.col("exception_count"), total).alias("exception_rate_pct"),
        pct(F.col("delivered_count"), total).alias("delivery_rate_pct"),
        ndd_tier(F.col("ndd_total"), ndd_rate, cfg.green_threshold, cfg.amber_threshold)
        .alias("ndd_performance_tier"),
        _stamp(cfg.now).alias("gld_updated_at"),
        "dq_excluded_shipment_count",
    )


def ndd_success_rates(silver: DataFrame, cfg: RunConfig, since: dt.date | None = None) -> DataFrame:
    """Gold scorecard over ship dates from ``since`` (default: the full-refresh window)."""
    rows = silver.filter(F.col("ship_date") >= F.lit(since or cfg.full_refresh_start))
    return scorecard_rates(scorecard_counts(rows), cfg)


def order_scorecard(df: DataFrame) -> DataFrame:
    """Newest ship date first, then the lowest NDD rate, NULL rates first."""
    return df.orderBy(F.col("ship_date").desc_nulls_last(), F.col("ndd_success_rate_pct").asc_nulls_first())


