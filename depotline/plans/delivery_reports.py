"""Delivery reports built on silver shipping.

Roll-ups recompute their rates from summed counts; a rate is never an
average of daily rates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotline.functions.dates import days_between, hours_between, utc_timestamp, week_start
from depotline.functions.rates import ndd_tier, pct, performance_tier
from depotline.functions.text import norm
from depotline.functions.vocabulary import normalize_status
from depotline.operators.dedup import latest_per_key
from depotline.schemas import SCORECARD_GRAIN, SHIPPING



def _status() -> Column:
    return F.col("shipment_status_normalized")


def _ndd() -> Column:
    return F.col("service_level_normalized") == "NDD"


def _met() -> Column:
    return F.col("delivery_met_promise")


def _delivered() -> Column:
    return F.col("is_delivered")


def scorable(silver: DataFrame) -> DataFrame:
    """Rows the scorecard can score: a ship date and a promised delivery date."""
    return silver.filter(F.col("ship_date").isNotNull() & F.col("promised_delivery").isNotNull())


def _delivery_counts() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total_shipments"),
        F.count_if(_delivered()).alias("delivered_count"),
        F.count_if(_met()).alias("on_time_delivered_count"),
        F.count_if(_status() == "EXCEPTION").alias("exception_count"),
        F.count_if(_ndd()).alias("ndd_total"),
        F.count_if(_ndd() & _met()).alias("ndd_on_time_count"),
    ]


def carrier_period_review(silver: DataFrame, green: float = 95, amber: float = 85) -> DataFrame:
    """Per carrier, calendar quarter and service level: counts and rates recomputed from counts."""
    rows = scorable(silver).withColumn("quarter_start", F.trunc("ship_date", "quarter"))
    agg = rows.groupBy("carrier_id", "quarter_start", "service_level_normalized").agg(*_delivery_counts())
    rate = pct(F.col("ndd_on_time_count"), F.col("ndd_total"))
    return agg.select(
        "carrier_id", "quarter_start", "service_level_normalized", "total_shipments", "delivered_count",
        "on_time_delivered_count", "exception_count", "ndd_total", "ndd_on_time_count",
        rate.alias("ndd_success_rate_pct"),
        pct(F.col("on_time_delivered_count"), F.col("total_shipments")).alias("on_time_rate_pct"),
        pct(F.col("exception_count"), F.col("total_shipments")).alias("exception_rate_pct"),
        ndd_tier(F.col("ndd_total"), rate, green, amber).alias("ndd_performance_tier"),
    )


def regional_delivery_performance(silver: DataFrame) -> DataFrame:
    """Weekly delivery performance per destination region."""
    late = F.col("days_late")
    rows = scorable(silver).withColumn("week_start", week_start(F.col("ship_date")))
    agg = rows.groupBy("region", "week_start").agg(
        *_delivery_counts(), F.avg(F.when(late > 0, late)).alias("avg_days_late"))
    total = F.col("total_shipments")
    return agg.select(
        "region", "week_start", "total_shipments", "delivered_count", "on_time_delivered_count",
        "exception_count", "ndd_total", "ndd_on_time_count",
        pct(F.col("on_time_delivered_count"), total).alias("on_time_rate_pct"),
        pct(F.col("delivered_count"), total).alias("delivery_rate_pct"),
        pct(F.col("ndd_on_time_count"), F.col("ndd_total")).alias("ndd_success_rate_pct"),
        "avg_days_late",
    )


def rolling_ndd_trend(silver: DataFrame, days: int = 7, green: float = 95, amber: float = 85) -> DataFrame:
    """Trailing ``days``-day NDD success per warehouse and carrier for each ship date.

    Rows are first reduced to one per lane and day, so the window only
    ever sees as many rows per lane as there are ship dates.
    """
    daily = (scorable(silver).filter(_ndd()).groupBy("warehouse_id", "carrier_id", "ship_date")
             .agg(F.count(F.lit(1)).alias("day_total"), F.count_if(_met()).alias("day_on_time")))
    w = (Window.partitionBy("warehouse_id", "carrier_id").orderBy(F.unix_date("ship_date"))
         .rangeBetween(-(days - 1), 0))
    rolled = (daily.withColumn("window_total", F.sum("day_total").over(w))
              .withColumn("window_on_time", F.sum("day_on_time").over(w)))
    rate = pct(F.col("window_on_time"), F.col("window_total"))
    return rolled.select("warehouse_id", "carrier_id", "ship_date", "day_total", "day_on_time", "window_total",
                         "window_on_time", rate.alias("rolling_rate_pct"),
                         performance_tier(rate, green, amber).alias("rolling_tier"))


def worst_ndd_lanes(silver: DataFrame, last_day: dt.date, days: int = 28, min_volume: int = 20,
                    n: int = 10) -> DataFrame:
    """The ``n`` warehouse, carrier and region lanes with the lowest NDD success over ``days`` ship dates."""
    first = last_day - dt.timedelta(days=days - 1)
    lanes = (scorable(silver).filter(_ndd() & F.col("ship_date").between(F.lit(first), F.lit(last_day)))
             .groupBy("warehouse_id", "carrier_id", "region")
             .agg(F.count(F.lit(1)).alias("ndd_total"), F.count_if(_met()).alias("ndd_on_time"))
             .filter(F.col("ndd_total") >= min_volume)
             .withColumn("rate_pct", pct(F.col("ndd_on_time"), F.col("ndd_total"))))
    order = [F.col("rate_pct").asc(), F.col("ndd_total").desc(), F.col("warehouse_id").asc_nulls_last(),
             F.col("carrier_id").asc_nulls_last(), F.col("region").asc_nulls_last()]
    top = lanes.orderBy(*order).limit(n)
    # ``top`` holds at most n rows, so numbering it in one partition is cheap.
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "position", "warehouse_id", "carrier_id", "region", "ndd_total", "ndd_on_time", "rate_pct")


def sku_shipping_velocity(silver: DataFrame, days: int = 7) -> DataFrame:
    """Units shipped per SKU and ship date with a trailing ``days``-day total."""
    daily = (silver.filter(F.col("ship_date").isNotNull()).groupBy("sku_id", "ship_date")
             .agg(F.count(F.lit(1)).alias("shipments"), F.sum("units_shipped").alias("units")))
    w = Window.partitionBy("sku_id").orderBy(F.unix_date("ship_date")).rangeBetween(-(days - 1), 0)
    return (daily.withColumn("units_7d", F.sum("units").over(w))
            .withColumn("avg_daily_units_7d", F.col("units_7d") / F.lit(float(days))))


def carrier_transit_time(silver: DataFrame) -> DataFrame:
    """Ship-to-delivery days of delivered shipments per carrier and service level."""
    rows = silver.filter(_delivered() & F.col("ship_date").isNotNull()).withColumn(
        "_transit", days_between(F.col("actual_delivery"), F.col("ship_date")))
    return rows.groupBy("carrier_id", "service_level_normalized").agg(
        F.count(F.lit(1)).alias("delivered"),
        F.min("_transit").cast("int").alias("min_transit_days"),
        F.max("_transit").cast("int").alias("max_transit_days"),
        F.avg("_transit").alias("avg_transit_days"),
        F.count_if(F.col("days_late") > 0).alias("late_deliveries"),
    )


def customer_delivery_experience(silver: DataFrame) -> DataFrame:
    """Per trade customer: volume, on-time rate, late deliveries, exceptions and regions served."""
    agg = scorable(silver).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_shipments"),
        F.count_if(_delivered()).alias("delivered_count"),
        F.count_if(_met()).alias("on_time_delivered_count"),
        F.count_if(_delivered() & ~_met()).alias("late_delivered_count"),
        F.count_if(_status() == "EXCEPTION").alias("exception_count"),
        F.array_sort(F.collect_set("region")).alias("regions"),
    )
    return agg.withColumn("on_time_rate_pct", pct(F.col("on_time_delivered_count"), F.col("total_shipments")))


def exception_report(kept_raw: DataFrame) -> DataFrame:
    """Daily exceptions per carrier and region, with the raw status codes behind them.

    ``kept_raw`` holds the raw row silver keeps for each shipment, so the
    raw status text can be reported exactly as landed.
    """
    status = normalize_status("shipment_status")
    rows = kept_raw.filter(F.col("ship_date").isNotNull()).select(
        "ship_date", norm("carrier_id").alias("carrier_id"), norm("region").alias("region"),
        (status == "EXCEPTION").alias("_exc"), F.col("shipment_status").alias("_raw"))
    agg = rows.groupBy("ship_date", "carrier_id", "region").agg(
        F.count(F.lit(1)).alias("shipments"), F.count_if("_exc").alias("exceptions"),
        F.array_sort(F.collect_set(F.when(F.col("_exc"), F.col("_raw")))).alias("raw_codes"))
    return (agg.filter(F.col("exceptions") > 0)
            .select("ship_date", "carrier_id", "region", "shipments", "exceptions",
                    pct(F.col("exceptions"), F.col("shipments")).alias("exception_rate_pct"), "raw_codes"))


def carrier_cost_report(silver: DataFrame) -> DataFrame:
    """Monthly cost per carrier and service level: totals, cost per unit and per shipment."""
    rows = silver.filter(F.col("ship_date").isNotNull()).withColumn("month_start", F.trunc("ship_date", "month"))
    agg = rows.groupBy("carrier_id", "service_level_normalized", "month_start").agg(
        F.count(F.lit(1)).alias("shipments"), F.sum("units_shipped").alias("units"),
        F.sum("shipping_cost").cast("decimal(22,4)").alias("total_cost"))
    cost = F.col("total_cost").cast("double")
    return agg.select("carrier_id", "service_level_normalized", "month_start", "shipments", "units", "total_cost",
                      F.when(F.col("units") != 0, cost / F.col("units")).alias("cost_per_unit"),
                      (cost / F.col("shipments")).alias("cost_per_shipment"))


def unscorable_shipments(silver: DataFrame) -> DataFrame:
    """Shipments the scorecard cannot score, per grain, over all of silver."""
    no_ship, no_promise = F.col("ship_date").isNull(), F.col("promised_delivery").isNull()
    agg = silver.groupBy(*SCORECARD_GRAIN).agg(
        F.count_if(no_ship | no_promise).alias("dq_excluded_count"),
        F.count_if(no_ship).alias("missing_ship_date_count"),
        F.count_if(no_promise).alias("missing_promise_count"))
    return agg.filter(F.col("dq_excluded_count") > 0)


def stale_shipments(silver: DataFrame, now: dt.datetime, threshold_hours: float = 72) -> DataFrame:
    """Open shipments whose latest scan is at least ``threshold_hours`` old."""
    clock = utc_timestamp(now)
    age = hours_between(clock, F.col("event_timestamp"))
    open_ = ~_status().isin("DELIVERED", "EXCEPTION")
    rows = silver.filter(open_ & F.col("event_timestamp").isNotNull() & (age >= threshold_hours))
    return rows.select("shipment_id", "shipment_status_normalized", "carrier_id", "warehouse_id",
                       F.col("event_timestamp").alias("last_event_at"), age.alias("hours_since_last_event"),
                       "promised_delivery",
                       days_between(F.lit(now.date()), F.col("promised_delivery")).cast("int")
                       .alias("days_past_promise"))


def promise_outcomes(silver: DataFrame, scans: DataFrame, as_of: dt.date) -> DataFrame:
    """Shipments promised before ``as_of``, each with how its promise ended.

    A promise is kept if any delivery scan of the shipment is dated on or
    before the promised day, even when a later scan says otherwise.  Else the
    outcome is ``delivered_late``, ``delivery_undated`` (delivery scans
    without a date) or ``undelivered`` (no delivery scan).
    """
    due = silver.filter(F.col("shipment_id").isNotNull() & F.col("ship_date").isNotNull()
                        & (F.col("promised_delivery") < F.lit(as_of)))
    delivered = (scans.filter(normalize_status("shipment_status") == "DELIVERED").groupBy(norm("shipment_id").alias("shipment_id"))
                 .agg(F.min("actual_delivery").alias("first_delivery"), F.count(F.lit(1)).alias("delivery_scans")))
    first = F.col("first_delivery")
    outcome = (F.when(first <= F.col("promised_delivery"), "kept").when(first.isNotNull(), "delivered_late")
               .when(F.col("delivery_scans").isNotNull(), "delivery_undated").otherwise("undelivered"))
    return due.join(delivered, "shipment_id", "left").select(
        "shipment_id", "order_id", "carrier_id", "promised_delivery", "first_delivery", "shipping_cost", outcome.alias("outcome"))


def carrier_sla_breaches(outcomes: DataFrame) -> DataFrame:
    """Broken promises per carrier and promised day, from :func:`promise_outcomes`."""
    broken = F.col("outcome") != "kept"
    kinds = ("delivered_late", "delivery_undated", "undelivered")
    return (outcomes.groupBy("carrier_id", "promised_delivery")
            .agg(F.count(F.lit(1)).alias("shipments_due"), F.count_if(broken).alias("breached"),
                 *[F.count_if(F.col("outcome") == kind).alias(kind) for kind in kinds],
                 F.sum(F.when(broken, F.col("shipping_cost"))).cast("decimal(22,4)").alias("breached_shipping_cost"))
            .filter(F.col("breached") > 0))


def service_level_mix(silver: DataFrame) -> DataFrame:
    """Weekly service-level mix per warehouse, unmapped codes counted as other."""
    lvl = F.col("service_level_normalized")
    rows = silver.filter(F.col("ship_date").isNotNull()).withColumn("week_start", week_start(F.col("ship_date")))
    agg = rows.groupBy("warehouse_id", "week_start").agg(
        F.count(F.lit(1)).alias("shipments"), F.count_if(lvl == "NDD").alias("ndd"),
        F.count_if(lvl == "2D").alias("two_day"), F.count_if(lvl == "STANDARD").alias("standard"),
        F.count_if(lvl == "UNKNOWN").alias("unknown"))
    other = F.col("shipments") - F.col("ndd") - F.col("two_day") - F.col("standard") - F.col("unknown")
    return agg.select("warehouse_id", "week_start", "shipments", "ndd", "two_day", "standard", "unknown",
                      other.alias("other"), pct(F.col("ndd"), F.col("shipments")).alias("ndd_share_pct"))


def shipment_status_timeline(feed: DataFrame) -> DataFrame:
    """Every distinct scan of every shipment in time order, status changes marked."""
    rows = feed.select(norm("shipment_id").alias("shipment_id"), "event_timestamp",
                       normalize_status("shipment_status").alias("shipment_status_normalized"), "landing_date")
    scans = (rows.filter(F.col("shipment_id").isNotNull() & F.col("event_timestamp").isNotNull())
             .groupBy("shipment_id", "event_timestamp", "shipment_status_normalized")
             .agg(F.min("landing_date").alias("first_landing_date")))
    w = Window.partitionBy("shipment_id").orderBy("event_timestamp", "shipment_status_normalized")
    prev = F.lag("shipment_status_normalized").over(w)
    return scans.select(
        "shipment_id", "event_timestamp", "shipment_status_normalized",
        F.row_number().over(w).cast("int").alias("seq"),
        (prev.isNull() | (prev != F.col("shipment_status_normalized"))).alias("status_changed"),
        "first_landing_date")


def multi_order_shipments(raw: DataFrame, silver: DataFrame) -> DataFrame:
    """Shipments carrying several orders, and the units the one-row-per-shipment silver leaves out."""
    order = ["event_timestamp", "_ingested_at", *SHIPPING.tie_break(("event_timestamp",))]
    keyed = raw.withColumn("_s", norm("shipment_id")).withColumn("_o", norm("order_id")).filter(
        F.col("_s").isNotNull() & F.col("_o").isNotNull())
    per_order = latest_per_key(keyed, ["_s", "_o"], order, ["_s", "_o", "units_shipped"])
    shipments = (per_order.groupBy("_s").agg(
        F.count(F.lit(1)).alias("order_count"), F.array_sort(F.collect_list("_o")).alias("orders"),
        F.sum(F.coalesce(F.col("units_shipped"), F.lit(0).cast("long"))).alias("total_units"))
        .filter(F.col("order_count") >= 2))
    slv = silver.select(F.col("shipment_id").alias("_s"), F.col("units_shipped").alias("silver_units"))
    return shipments.join(slv, "_s", "left").select(
        F.col("_s").alias("shipment_id"), "order_count", "orders", "total_units", "silver_units",
        (F.col("total_units") - F.col("silver_units")).alias("units_not_in_silver"))


def order_delivery_status(raw: DataFrame) -> DataFrame:
    """Current delivery state of every customer order, second orders of a shipment included."""
    from depotline.plans.silver import clean_shipping

    order = ["event_timestamp", "_ingested_at", *SHIPPING.tie_break(("event_timestamp",))]
    keyed = raw.filter(norm("order_id").isNotNull())
    latest = latest_per_key(keyed, [norm("order_id")], order, SHIPPING.raw_schema.fieldNames())
    clean = clean_shipping(latest, None)
    return clean.select("order_id", "shipment_id", "shipment_status_normalized", "ship_date",
                        "promised_delivery", "actual_delivery", "is_delivered", "delivery_met_promise",
                        F.col("event_timestamp").alias("last_event_at"))


def demand_smoothing(silver: DataFrame, first_day: dt.date, last_day: dt.date, alpha: float = 0.3) -> DataFrame:
    """Exponentially smoothed daily units shipped per warehouse and SKU.

    ``s(t) = alpha * x(t) + (1 - alpha) * s(t-1)`` with ``s = x`` on a key's
    first day and ``x = 0`` on days without shipments.  The recurrence is
    evaluated as a running sum in closed form,
    ``s(t) = b^(t-f) * (x(f) + alpha * sum_{f<i<=t} b^-(i-f) x(i))`` with
    ``b = 1 - alpha``, so it stays a window aggregate inside the JVM; the
    window sees one row per key and calendar day.
    """
    beta = 1.0 - alpha
    daily = (silver.filter(F.col("ship_date").between(F.lit(first_day), F.lit(last_day))
                           & F.col("warehouse_id").isNotNull() & F.col("sku_id").isNotNull())
             .groupBy("warehouse_id", "sku_id", "ship_date").agg(F.sum("units_shipped").alias("_x")))
    starts = daily.groupBy("warehouse_id", "sku_id").agg(F.min("ship_date").alias("_first"))
    calendar = starts.select("warehouse_id", "sku_id", "_first",
                             F.explode(F.sequence(F.col("_first"), F.lit(last_day))).alias("day"))
    dense = (calendar.join(daily.withColumnRenamed("ship_date", "day"), ["warehouse_id", "sku_id", "day"], "left")
             .withColumn("units", F.coalesce(F.col("_x"), F.lit(0).cast("long"))))
    k = F.datediff("day", "_first").cast("double")
    weight = F.when(k == 0, F.lit(1.0)).otherwise(F.lit(alpha) * F.pow(F.lit(beta), -k))
    w = (Window.partitionBy("warehouse_id", "sku_id").orderBy("day")
         .rowsBetween(Window.unboundedPreceding, 0))
    smoothed = F.pow(F.lit(beta), k) * F.sum(weight * F.col("units")).over(w)
    return dense.select("warehouse_id", "sku_id", "day", "units", smoothed.alias("smoothed"))
