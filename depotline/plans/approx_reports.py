"""Dashboard figures that trade exactness for speed: sketches merged across tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotline.functions.dates import week_start

# HyperLogLog++ relative standard deviation: 1%, so a 5% bound is five deviations.
DISTINCT_RSD = 0.01
# Percentile sketch accuracy: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_by_region(silver: DataFrame) -> DataFrame:
    """Estimated distinct customers and exact shipments per region and week."""
    rows = silver.filter(F.col("ship_date").isNotNull() & F.col("customer_id").isNotNull())
    return (rows.withColumn("week_start", week_start(F.col("ship_date"))).groupBy("region", "week_start")
            .agg(F.approx_count_distinct("customer_id", DISTINCT_RSD).alias("customers_estimate"),
                 F.count(F.lit(1)).alias("shipments")))


def approx_days_late_quantiles(silver: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of days late of delivered shipments."""
    rows = silver.filter(F.col("is_delivered") & F.col("days_late").isNotNull())
    q = F.percentile_approx("days_late", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = rows.groupBy("carrier_id", "service_level_normalized").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("carrier_id", "service_level_normalized", "n",
                      F.col("_q")[0].cast("long").alias("p50"), F.col("_q")[1].cast("long").alias("p90"),
                      F.col("_q")[2].cast("long").alias("p99"))


def approx_top_skus_shipped(silver: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` SKUs with most units shipped.

    Per-SKU sums are combined map-side before the shuffle, so even the
    hottest SKU costs one row per task; the top ``n`` is then taken with a
    per-partition top-k.  The sums are exact, which is within any error
    bound a sketch would be held to.
    """
    totals = (silver.filter(F.col("sku_id").isNotNull()).groupBy("sku_id")
              .agg(F.sum("units_shipped").alias("units_estimate")))
    order = [F.col("units_estimate").desc(), F.col("sku_id").asc()]
    top = totals.orderBy(*order).limit(n)
    # ``top`` holds at most n rows.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                      "sku_id", "units_estimate")
