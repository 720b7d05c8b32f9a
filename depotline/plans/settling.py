"""How published delivery rates move while late scans land."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotline.functions import delivery_rules as D
from depotline.functions.rates import pct
from depotline.functions.text import norm
from depotline.functions.vocabulary import normalize_service_level, normalize_status
from depotline.operators.dedup import latest_per_key
from depotline.schemas import SHIPPING


def shipment_versions(raw: DataFrame) -> DataFrame:
    """Every state a shipment had in the tables, from ``known_from`` until before ``replaced_on``.

    ``replaced_on`` is NULL for the current state.  Each landing is reduced to
    its newest row first, so the window sees one row per shipment and landing
    date, also for rows without a shipment id.
    """
    order = ["event_timestamp", "_ingested_at", *SHIPPING.tie_break(("event_timestamp",))]
    shipment = norm("shipment_id")
    landed = latest_per_key(raw, [shipment, "_ingestion_date"], order, [*order, "_ingestion_date"])
    landings = Window.partitionBy(shipment).orderBy("_ingestion_date")
    return landed.select(F.col("_ingestion_date").alias("known_from"),
                         F.lead("_ingestion_date").over(landings).alias("replaced_on"),
                         F.max(F.struct(*order)).over(landings).alias("row")).select("known_from", "replaced_on", "row.*")


def scorecard_settling(raw: DataFrame, first_day: dt.date, last_day: dt.date, days: int = 7) -> DataFrame:
    """Per ship date and carrier, the NDD success rate as known 1 to ``days`` days later, against the final rate."""
    status = normalize_status("shipment_status")
    met = D.met_promise(status, F.col("actual_delivery"), F.col("promised_delivery"))
    scored = (shipment_versions(raw)
              .filter(F.col("ship_date").between(F.lit(first_day), F.lit(last_day)) & F.col("promised_delivery").isNotNull()
                      & (normalize_service_level("service_level") == "NDD"))
              .select("ship_date", norm("carrier_id").alias("carrier_id"), met.alias("met"), "known_from", "replaced_on"))

    def known(age):
        day = F.date_add("ship_date", age)
        return (day >= F.col("known_from")) & F.coalesce(day < F.col("replaced_on"), F.lit(True))

    # Age 0 stands for the final state.
    final = F.when(F.col("replaced_on").isNull(), F.array(F.lit(0))).otherwise(F.array().cast("array<int>"))
    ages = F.concat(final, F.filter(F.sequence(F.lit(1), F.lit(days)), known))
    counts = (scored.withColumn("days_after", F.explode(ages)).groupBy("ship_date", "carrier_id", "days_after")
              .agg(F.count(F.lit(1)).alias("ndd_total"), F.count_if("met").alias("ndd_on_time_count"))
              .withColumn("ndd_success_rate_pct", pct(F.col("ndd_on_time_count"), F.col("ndd_total"))))
    group = Window.partitionBy("ship_date", "carrier_id")
    last = F.max(F.when(F.col("days_after") == 0, F.col("ndd_success_rate_pct"))).over(group)
    return (counts.withColumn("final_rate_pct", last).filter("days_after > 0")
            .withColumn("still_to_move_pct", F.col("final_rate_pct") - F.col("ndd_success_rate_pct")))
