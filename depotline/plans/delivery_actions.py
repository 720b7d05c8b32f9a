"""What to do about carriers: where to move volume, whom to warn, and which same-day cut-offs are missed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotline.functions.dates import at_utc_time, utc_date
from depotline.functions.rates import pct
from depotline.functions.text import norm
from depotline.operators.dedup import latest_per_key

LANE = ["warehouse_id", "region", "service_level_normalized"]


def carrier_reallocation_plan(shipping: DataFrame, as_of: dt.date, least_rows: int = 20) -> DataFrame:
    """Per lane, the cheapest carrier that is no less punctual than the lane, and what moving all volume there saves.

    Counts shipments promised before ``as_of`` that have a ship date, units
    and a cost.  A carrier needs ``least_rows`` of them on the lane.  Lanes
    without such a carrier are left out; a negative saving is what
    punctuality costs.
    """
    usable = (F.col("ship_date").isNotNull() & F.col("carrier_id").isNotNull() & (F.col("promised_delivery") < F.lit(as_of))
              & (F.col("units_shipped") > 0) & (F.col("shipping_cost") > 0))
    carriers = shipping.filter(usable).groupBy(*LANE, "carrier_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("delivery_met_promise").alias("met"),
        F.sum("units_shipped").alias("units"), F.sum("shipping_cost").alias("cost"))
    # A lane has one row per carrier here, however many shipments it has.
    lane = Window.partitionBy(*LANE)
    shares = carriers.withColumns({f"lane_{c}": F.sum(c).over(lane) for c in ("n", "met", "units", "cost")})

    def exact(c: str):
        return F.col(c).cast("decimal(19,0)")

    punctual = exact("met") * exact("lane_n") >= exact("lane_met") * exact("n")
    price = F.col("cost").cast("decimal(22,4)") / exact("units")
    best = (shares.filter((F.col("n") >= least_rows) & punctual).groupBy(*LANE)
            .agg(F.min_by(F.struct(*shares.columns), F.struct(price, F.col("carrier_id"))).alias("best")).select("best.*"))
    per_unit = F.col("cost").cast("double") / F.col("units")
    moved = F.col("lane_units") - F.col("units")
    return best.select(
        *LANE, F.col("carrier_id").alias("best_carrier_id"), per_unit.alias("best_cost_per_unit"),
        pct(F.col("met"), F.col("n")).alias("best_on_time_pct"), pct(F.col("lane_met"), F.col("lane_n")).alias("lane_on_time_pct"),
        moved.alias("moved_units"), ((F.col("lane_cost") - F.col("cost")).cast("double") - moved * per_unit).alias("saving"))


def customer_outreach_list(shipping: DataFrame, as_of: dt.date, amber: float = 85, days: int = 7) -> DataFrame:
    """Customers with open shipments on lanes that fail their next-day promises, key accounts first.

    A lane is a carrier and region.  It fails if its next-day success rate over
    promises of the last ``days`` days is below ``amber``.  ``shipping`` is read
    three times, so pass a stored table.
    """
    lane = ["carrier_id", "region"]
    on_lane = F.col("carrier_id").isNotNull() & F.col("region").isNotNull()
    recent = F.col("promised_delivery").between(F.lit(as_of - dt.timedelta(days=days)), F.lit(as_of - dt.timedelta(days=1)))
    failing = (shipping.filter(on_lane & recent & F.col("ship_date").isNotNull() & (F.col("service_level_normalized") == "NDD"))
               .groupBy(*lane).agg(pct(F.count_if("delivery_met_promise"), F.count(F.lit(1))).alias("ndd_success_rate_pct"))
               .filter(F.col("ndd_success_rate_pct") < amber))
    exposed = (on_lane & F.col("customer_id").isNotNull() & (F.col("promised_delivery") >= F.lit(as_of))
               & ~F.col("shipment_status_normalized").isin("DELIVERED", "EXCEPTION"))
    warned = (shipping.filter(exposed).groupBy("customer_id", "region", "carrier_id")
              .agg(F.count(F.lit(1)).alias("shipments"), F.sum("units_shipped").alias("units"), F.min("promised_delivery").alias("first_promised"))
              .join(failing, lane))
    accounts = shipping.groupBy("customer_id").agg(F.count(F.lit(1)).alias("customer_shipments"))
    return (warned.join(accounts, "customer_id")
            .select("customer_id", "region", "carrier_id", "ndd_success_rate_pct", "shipments", "units", "first_promised", "customer_shipments")
            .orderBy(F.desc("customer_shipments"), "customer_id", "region", "carrier_id"))


def same_day_cutoff_scorecard(shipping: DataFrame, delivery_times: DataFrame, as_of: dt.date) -> DataFrame:
    """Per carrier, service level and promised time of day: deliveries in time, late on the day, later or missing.

    Each shipment takes its latest report of delivery times; those promised
    before ``as_of`` (midnight UTC) are due.  Shipments without a report do not count.
    """
    reports = latest_per_key(delivery_times.withColumn("shipment_id", norm("shipment_id")), ["shipment_id"],
                             ["landing_date", "delivered_at", "promised_by"], ["shipment_id", "promised_by", "delivered_at"])
    promised, delivered = F.col("promised_by"), F.col("delivered_at")
    due = reports.filter(promised < at_utc_time(F.lit(as_of), 0))
    micros = F.unix_micros(delivered) - F.unix_micros(promised)
    minute = F.floor(F.pmod(F.unix_micros(promised), F.lit(86_400_000_000)) / 60_000_000)
    same_day = (micros > 0) & (utc_date(delivered) == utc_date(promised))
    return (shipping.select("shipment_id", "carrier_id", "service_level_normalized").join(due, "shipment_id")
            .groupBy("carrier_id", "service_level_normalized",
                     F.format_string("%02d:%02d", F.floor(minute / 60), minute % 60).alias("cutoff_time"))
            .agg(F.count(F.lit(1)).alias("due"), F.count_if(micros <= 0).alias("met_cutoff"), F.count_if(same_day).alias("same_day_late"),
                 F.count_if(utc_date(delivered) > utc_date(promised)).alias("later_day"), F.count_if(delivered.isNull()).alias("not_delivered"),
                 F.avg(F.when(same_day, micros / 60_000_000)).alias("avg_minutes_late"))
            .select("carrier_id", "service_level_normalized", "cutoff_time", "due", "met_cutoff", "same_day_late", "later_day", "not_delivered",
                    pct(F.col("met_cutoff"), F.col("due")).alias("cutoff_rate_pct"), "avg_minutes_late"))
