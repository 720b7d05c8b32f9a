"""Purchase and transfer plans for stock positions, built on silver stock."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotline.config import RunConfig
from depotline.functions.text import norm
from depotline.operators.dedup import latest_per_key
from depotline.plans import gold

POSITION = ["warehouse_id", "sku_id"]


def forecast_from(shipping: DataFrame, first_day: dt.date, last_day: dt.date, alpha: float = 0.3) -> DataFrame:
    """Smoothed daily demand per position on ``last_day`` only.

    Equals the last value of the exponential smoothing of daily units: each
    day weighs ``alpha * (1 - alpha)^age``, the position's first day
    ``(1 - alpha)^age``.  One aggregate gives it, without a calendar.
    """
    daily = (shipping.filter(F.col("ship_date").between(F.lit(first_day), F.lit(last_day))
                             & F.col("warehouse_id").isNotNull() & F.col("sku_id").isNotNull())
             .groupBy(*POSITION, "ship_date").agg(F.sum("units_shipped").alias("units")))
    weighted = F.col("units") * F.pow(F.lit(1 - alpha), F.datediff(F.lit(last_day), "ship_date"))
    first = F.min_by(weighted, "ship_date")
    return daily.groupBy(*POSITION).agg((alpha * F.sum(weighted) + (1 - alpha) * first).alias("forecast_daily_units"))


def with_lead_times(stock: DataFrame, lead_times: DataFrame, last_day: dt.date, columns: list[str]) -> DataFrame:
    """The newest stock row of each position with the longest lead time that its supplier quotes, NULL without a quote."""
    known = F.col("warehouse_id").isNotNull() & F.col("sku_id").isNotNull()
    current = latest_per_key(stock.filter(known & (F.col("stock_snapshot_date") <= F.lit(last_day))), POSITION,
                             ["stock_snapshot_date"], [*POSITION, "supplier_id", *columns])
    quotes = (lead_times.filter("lead_days >= 0").groupBy(norm("supplier_id").alias("supplier_id"), norm("sku_id").alias("sku_id"))
              .agg(F.max("lead_days").alias("lead_days")))
    return current.join(quotes, ["supplier_id", "sku_id"], "left")


def reorder_plan(stock: DataFrame, shipping: DataFrame, lead_times: DataFrame, first_day: dt.date,
                 last_day: dt.date) -> DataFrame:
    """The order that covers forecast demand over the supplier's lead time, beside the configured lot.

    Uses the newest stock row of each position and the longest lead time its
    supplier quotes; positions without a quote stay, with NULL quantities.
    """
    current = with_lead_times(stock, lead_times, last_day, ["reorder_quantity", "units_available", "units_on_order"])
    daily = F.coalesce("forecast_daily_units", F.lit(0.0))
    order, lot = F.col("order_quantity"), F.col("configured_lot")
    short = order - F.col("units_available") - F.col("units_on_order")
    return (current.join(forecast_from(shipping, first_day, last_day), POSITION, "left")
            .withColumn("forecast_daily_units", daily)
            .withColumn("order_quantity", F.ceil(F.round(F.col("forecast_daily_units") * F.col("lead_days"), 2)))
            .withColumn("configured_lot", F.nullif("reorder_quantity", F.lit(0)))
            .select(*POSITION, "supplier_id", "lead_days", "forecast_daily_units", "order_quantity", "configured_lot",
                    (order - lot).alias("lot_gap"),
                    F.when(short < 0, 0).otherwise(short).alias("net_requirement")))


def reorder_point_review(stock: DataFrame, shipping: DataFrame, lead_times: DataFrame, first_day: dt.date,
                         last_day: dt.date) -> DataFrame:
    """Per position: would its reorder point have lasted through every lead time of the period, and which one would have?

    A window is any run of as many days as the supplier takes to deliver, or
    the whole period if that is shorter.  ``peak_demand`` is the greatest demand of
    a window and ``windows_short`` counts those that exceed the reorder point.
    Positions without a quoted lead time stay, with NULLs.
    """
    days = (last_day - first_day).days + 1
    daily = (shipping.filter(F.col("ship_date").between(F.lit(first_day), F.lit(last_day))
                             & F.col("warehouse_id").isNotNull() & F.col("sku_id").isNotNull())
             .groupBy(*POSITION, F.datediff("ship_date", F.lit(first_day)).alias("day")).agg(F.sum("units_shipped").alias("units")))
    # At most one entry per day of the period.
    demand = daily.groupBy(*POSITION).agg(F.map_from_entries(F.collect_list(F.struct("day", "units"))).alias("demand"))
    until = F.aggregate(F.sequence(F.lit(0), F.lit(days - 1)), F.array(F.lit(0).cast("long")), lambda sums, day: F.concat(
        sums, F.array(F.element_at(sums, -1) + F.coalesce(F.try_element_at("demand", day), F.lit(0).cast("long")))))
    length = F.least("lead_days", F.lit(days)).cast("int")
    windows = F.when(F.col("lead_days") > 0, F.transform(
        F.sequence(F.lit(0), days - length), lambda first: F.get(F.col("until"), first + length) - F.get(F.col("until"), first)))
    peak = F.when(F.col("lead_days") == 0, F.lit(0).cast("long")).otherwise(F.array_max("windows"))
    short = F.size(F.filter("windows", lambda units: units > F.col("reorder_point"))).cast("long")
    excess = F.greatest(F.col("peak_demand") - F.col("reorder_point"), F.lit(0).cast("long")).cast("decimal(20,0)")
    quoted = F.col("lead_days").isNotNull()
    return (with_lead_times(stock, lead_times, last_day, ["reorder_point", "unit_cost"]).join(demand, POSITION, "left")
            .withColumn("until", until).withColumn("windows", windows).withColumn("peak_demand", peak)
            .select(*POSITION, "lead_days", "reorder_point", "peak_demand",
                    F.when(F.col("lead_days") == 0, F.lit(0).cast("long")).when(quoted, short).alias("windows_short"),
                    (F.col("reorder_point") - F.col("peak_demand")).alias("point_gap"),
                    F.when(quoted, (F.col("unit_cost") * excess).cast("decimal(33,4)")).alias("extra_stock_value")))


def warehouse_transfer_plan(stock: DataFrame, cfg: RunConfig, day: dt.date) -> DataFrame:
    """Moves of spare stock that cover critical shortages of the same SKU in other warehouses.

    Receivers, most revenue at risk first, draw on donors, most spare units
    first.  Laid end to end, the needs and the spare units of a SKU are two
    rows of intervals, and each overlap is one move.  A SKU has at most one
    position per warehouse, which bounds the windows and the join.
    """
    usable = ((F.col("stock_snapshot_date") == F.lit(day)) & F.col("warehouse_id").isNotNull() & F.col("sku_id").isNotNull()
              & (F.col("reorder_point") > 0) & ~F.col("dq_flag_null_units_on_hand"))
    safe = F.floor(F.col("reorder_point") * F.lit(cfg.watch_factor)).cast("long") + 1
    positions = gold.with_alert_measures(stock.filter(usable), cfg).withColumn("surplus", F.col("units_available") - safe)

    def laid_out(rows: DataFrame, units: str, prefix: str, first) -> DataFrame:
        before = Window.partitionBy("sku_id").orderBy(first, "warehouse_id").rowsBetween(Window.unboundedPreceding, 0)
        end = F.sum(units).over(before)
        return rows.select("sku_id", F.col("warehouse_id").alias(f"{prefix}_warehouse_id"), units,
                           (end - F.col(units)).alias(f"{prefix}_start"), end.alias(f"{prefix}_end"))

    needs = laid_out(positions.filter("alert_tier = 'CRITICAL'").withColumn("units_needed", -F.col("surplus")),
                     "units_needed", "to", F.desc("revenue_at_risk"))
    spare = laid_out(positions.filter("surplus > 0").withColumn("units_spare", F.col("surplus")),
                     "units_spare", "from", F.desc("units_spare"))
    units = F.least("from_end", "to_end") - F.greatest("from_start", "to_start")
    return (needs.join(spare, "sku_id").withColumn("units", units).filter("units > 0")
            .select("sku_id", "from_warehouse_id", "to_warehouse_id", "units", "units_needed", "units_spare"))
