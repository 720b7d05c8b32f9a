"""Stock reports built on silver stock and the gold alert table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from depotline.config import RunConfig
from depotline.functions import stock_rules as S
from depotline.functions.rates import pct
from depotline.plans import gold

MONEY_38_4 = T.DecimalType(38, 4)
POSITION = ["warehouse_id", "sku_id"]


def _null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]):
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond


def working_capital_daily(silver: DataFrame) -> DataFrame:
    """Inventory value at cost per snapshot date, warehouse and category."""
    return silver.groupBy("stock_snapshot_date", "warehouse_id", "category").agg(
        F.sum("total_inventory_value").cast(MONEY_38_4).alias("inventory_value"),
        F.sum("units_on_hand").alias("units_on_hand"),
        F.count(F.lit(1)).alias("positions"),
        F.count_if(F.col("units_on_hand") < 0).alias("negative_positions"),
        F.count_if(F.col("dq_flag_missing_cost")).alias("missing_cost_positions"),
    )


def revenue_at_risk_exposure(alerts: DataFrame) -> DataFrame:
    """Revenue at risk and reorder spend per alert date and supplier."""
    tier = F.col("alert_tier")
    spend = F.col("suggested_reorder_qty") * F.col("unit_cost")
    return alerts.groupBy("alert_date", "supplier_id").agg(
        F.count_if(tier == "CRITICAL").alias("critical_count"),
        F.count_if(tier == "WARNING").alias("warning_count"),
        F.count_if(tier == "WATCH").alias("watch_count"),
        F.sum("revenue_at_risk").cast(MONEY_38_4).alias("revenue_at_risk_total"),
        F.sum(spend).cast(MONEY_38_4).alias("reorder_spend"),
    )


def days_of_cover(stock: DataFrame, shipping: DataFrame, day: dt.date, window_days: int = 28) -> DataFrame:
    """Days of cover of each position on ``day`` from the units shipped over the trailing window.

    Shipments are summed per position before the join, so the join sees
    at most one shipping row per stock row; NULL codes match nothing.
    """
    first = day - dt.timedelta(days=window_days - 1)
    shipped = (shipping.filter(F.col("ship_date").between(F.lit(first), F.lit(day)))
               .groupBy(*POSITION).agg(F.sum("units_shipped").alias("_shipped")))
    today = stock.filter(F.col("stock_snapshot_date") == F.lit(day))
    units = F.coalesce(F.col("_shipped"), F.lit(0).cast("long"))
    avg = units / F.lit(float(window_days))
    return (today.join(shipped, POSITION, "left").select(
        *POSITION, "units_available",
        units.alias("units_shipped_28d"),
        avg.alias("avg_daily_units"),
        F.when(avg != 0, F.col("units_available") / avg).alias("days_of_cover"),
        (F.col("units_available") <= F.col("reorder_point")).alias("below_reorder"),
    ))


def stockout_streaks(silver: DataFrame) -> DataFrame:
    """Every maximal run of consecutive days with zero units available, per position."""
    dated = silver.filter(F.col("stock_snapshot_date").isNotNull())
    zero = dated.filter(F.col("units_available") == 0).select(*POSITION, "stock_snapshot_date")
    w = Window.partitionBy(*POSITION).orderBy("stock_snapshot_date")
    islands = zero.withColumn("_island", F.date_sub("stock_snapshot_date", F.row_number().over(w)))
    runs = islands.groupBy(*POSITION, "_island").agg(
        F.min("stock_snapshot_date").alias("start_date"), F.max("stock_snapshot_date").alias("end_date"))
    latest = dated.groupBy(*POSITION).agg(F.max("stock_snapshot_date").alias("_latest"))
    joined = runs.join(latest, _null_safe_on(runs, latest, POSITION))
    return joined.select(
        runs["warehouse_id"], runs["sku_id"], "start_date", "end_date",
        (F.datediff("end_date", "start_date") + 1).cast("int").alias("days"),
        (F.col("end_date") == F.col("_latest")).alias("ongoing"),
    )


def alert_transitions(silver: DataFrame, cfg: RunConfig) -> DataFrame:
    """Day-over-day tier changes per position: new, escalated, de-escalated or resolved."""
    rows = (silver.filter(F.col("stock_snapshot_date").isNotNull())
            .select(*POSITION, F.col("stock_snapshot_date").alias("snapshot_date"),
                    gold.tier_of(cfg).alias("alert_tier")))
    w = Window.partitionBy(*POSITION).orderBy("snapshot_date")
    prev = (rows.withColumn("previous_date", F.lag("snapshot_date").over(w))
            .withColumn("previous_tier", F.lag("alert_tier").over(w))
            .filter(F.col("previous_date").isNotNull() & (F.col("alert_tier") != F.col("previous_tier"))))
    now_s, was_s = S.severity(F.col("alert_tier")), S.severity(F.col("previous_tier"))
    change = (F.when(F.col("previous_tier") == "OK", "new").when(F.col("alert_tier") == "OK", "resolved")
              .when(now_s > was_s, "escalated").otherwise("deescalated"))
    return prev.select(*POSITION, "snapshot_date", "previous_date", "previous_tier", "alert_tier",
                       change.alias("change"))


def top_alerts_per_warehouse(alerts: DataFrame, day: dt.date, n: int = 10) -> DataFrame:
    """The ``n`` CRITICAL or WARNING alerts with most revenue at risk per warehouse on ``day``.

    The rank filter right after the window lets Spark keep a partial top
    ``n`` per warehouse in every task before the shuffle, so a warehouse
    stocking every SKU never sends all its rows to one task.
    """
    rows = alerts.filter((F.col("alert_date") == F.lit(day)) & F.col("alert_tier").isin("CRITICAL", "WARNING"))
    w = Window.partitionBy("warehouse_id").orderBy(F.col("revenue_at_risk").desc_nulls_last(),
                                                   F.col("sku_id").asc_nulls_last())
    return (rows.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= n)
            .select("warehouse_id", F.col("position").cast("int"), "sku_id", "alert_tier",
                    "revenue_at_risk", "suggested_reorder_qty", "units_available"))


def supplier_low_stock_scorecard(alerts: DataFrame) -> DataFrame:
    """Per supplier: alert rows by tier, positions alerted and revenue at risk."""
    tier = F.col("alert_tier")
    alerted = F.when(tier.isin(S.ALERT_TIERS), F.struct(*POSITION))
    return alerts.groupBy("supplier_id").agg(
        F.count_if(tier == "CRITICAL").alias("critical_rows"),
        F.count_if(tier == "WARNING").alias("warning_rows"),
        F.count_if(tier == "WATCH").alias("watch_rows"),
        F.count_distinct(alerted).alias("positions_alerted"),
        F.count_if((tier == "CRITICAL") & (F.col("units_on_order") == 0)).alias("critical_without_order"),
        F.sum("revenue_at_risk").cast(MONEY_38_4).alias("revenue_at_risk_total"),
    )


def warehouse_stock_health(silver: DataFrame, cfg: RunConfig) -> DataFrame:
    """Positions by tier, out-of-stock share and flagged rows per warehouse and day."""
    tier = gold.tier_of(cfg)
    flagged = F.col("dq_flag_null_units_on_hand") | F.col("dq_flag_missing_cost") | F.col("dq_flag_missing_reorder_point")
    agg = silver.withColumn("_tier", tier).groupBy("warehouse_id", "stock_snapshot_date").agg(
        F.count(F.lit(1)).alias("positions"),
        F.count_if(F.col("_tier") == "CRITICAL").alias("critical"),
        F.count_if(F.col("_tier") == "WARNING").alias("warning"),
        F.count_if(F.col("_tier") == "WATCH").alias("watch"),
        F.count_if(F.col("_tier") == "OK").alias("ok"),
        F.count_if(F.col("units_available") == 0).alias("_out"),
        F.count_if(flagged).alias("flagged"),
    )
    return agg.select("warehouse_id", "stock_snapshot_date", "positions", "critical", "warning", "watch", "ok",
                      pct(F.col("_out"), F.col("positions")).alias("stockout_pct"), "flagged")


def sku_attribute_history(silver: DataFrame) -> DataFrame:
    """Slowly changing history of category and supplier: one row per unbroken run of equal values."""
    rows = silver.filter(F.col("stock_snapshot_date").isNotNull()).select(
        *POSITION, "category", "supplier_id", "stock_snapshot_date")
    w = Window.partitionBy(*POSITION).orderBy("stock_snapshot_date")
    same = (F.lag("category").over(w).eqNullSafe(F.col("category"))
            & F.lag("supplier_id").over(w).eqNullSafe(F.col("supplier_id")))
    starts = F.when(F.row_number().over(w) == 1, 1).when(same, 0).otherwise(1)
    runs = (rows.withColumn("_start", starts)
            .withColumn("_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    latest = F.max("stock_snapshot_date").over(Window.partitionBy(*POSITION))
    grouped = runs.withColumn("_latest", latest).groupBy(*POSITION, "_run", "category", "supplier_id").agg(
        F.min("stock_snapshot_date").alias("valid_from"), F.max("stock_snapshot_date").alias("valid_to"),
        F.max("_latest").alias("_latest"))
    return grouped.select(*POSITION, "category", "supplier_id", "valid_from", "valid_to",
                          (F.col("valid_to") == F.col("_latest")).alias("is_current"))


def stock_position_as_of(silver_known: DataFrame, day: dt.date) -> DataFrame:
    """Latest known position of each warehouse and SKU on ``day``.

    ``silver_known`` must be silver built only from rows landed by ``day``.
    """
    from depotline.operators.dedup import latest_per_key

    cols = ["warehouse_id", "sku_id", "stock_snapshot_date", "units_on_hand", "units_reserved",
            "units_available", "units_on_order", "reorder_point"]
    known = silver_known.filter(F.col("stock_snapshot_date") <= F.lit(day)).select(*cols)
    latest = latest_per_key(known, POSITION, ["stock_snapshot_date"], cols)
    return latest.withColumn("days_since_snapshot",
                             F.datediff(F.lit(day), F.col("stock_snapshot_date")).cast("int"))


def daily_alert_summary(alerts: DataFrame, day: dt.date) -> DataFrame:
    """Alert count and revenue at risk per tier for one alert date, tiers in code-point order."""
    return (alerts.filter(F.col("alert_date") == F.lit(day)).groupBy("alert_tier")
            .agg(F.count(F.lit(1)).alias("alert_count"),
                 F.sum("revenue_at_risk").cast(MONEY_38_4).alias("revenue_at_risk_total"))
            .orderBy("alert_tier"))
