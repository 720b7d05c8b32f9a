"""Feed profiling: vocabulary coverage, key spellings, lateness, duplicates and batch statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotline.functions.dates import utc_date
from depotline.functions.text import norm
from depotline.functions.vocabulary import SERVICE_LEVEL_ALIASES, SHIPMENT_STATUS_ALIASES, is_mapped, map_code
from depotline.operators.quality import null_counts, with_null_rate
from depotline.schemas import SHIPPING, STOCK, FeedSpec


def _unpivot(df: DataFrame, cols: list[str], name: str = "column_name", value: str = "raw_value") -> DataFrame:
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("string").alias(value))
                                for c in cols])).alias("_p")
    return df.select(pairs).select(f"_p.{name}", f"_p.{value}")


def vocabulary_mapping_report(shipping_feed: DataFrame) -> DataFrame:
    """Every raw service-level and status code, its normalised value, whether it is mapped, and its rows."""
    counts = (_unpivot(shipping_feed, ["service_level", "shipment_status"])
              .groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("row_count")))
    is_service = F.col("column_name") == "service_level"
    raw = F.col("raw_value")
    return counts.select(
        "column_name", "raw_value",
        F.when(is_service, map_code(raw, SERVICE_LEVEL_ALIASES)).otherwise(map_code(raw, SHIPMENT_STATUS_ALIASES))
        .alias("normalized_value"),
        F.when(is_service, is_mapped(raw, SERVICE_LEVEL_ALIASES)).otherwise(is_mapped(raw, SHIPMENT_STATUS_ALIASES))
        .alias("mapped"),
        "row_count")


KEY_VARIANT_COLUMNS = {
    STOCK.name: ["warehouse_id", "sku_id", "supplier_id"],
    SHIPPING.name: ["shipment_id", "order_id", "warehouse_id", "customer_id", "sku_id", "carrier_id", "region"],
}


def key_variant_report(feeds: dict[str, DataFrame]) -> DataFrame:
    """Code values written in more than one way, per feed and column.

    Rows are first counted per exact spelling, which shrinks the data
    before it is regrouped by normalised value.
    """
    parts = []
    for feed, df in feeds.items():
        spelled = (_unpivot(df, KEY_VARIANT_COLUMNS[feed]).filter(F.col("raw_value").isNotNull())
                   .groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("_n"))
                   .withColumn("feed", F.lit(feed)))
        parts.append(spelled)
    spelled = parts[0]
    for p in parts[1:]:
        spelled = spelled.unionByName(p)
    n = F.col("normalized_value")
    agg = (spelled.withColumn("normalized_value", norm("raw_value"))
           .groupBy("feed", "column_name", "normalized_value").agg(
               F.count(F.lit(1)).alias("raw_spellings"), F.sum("_n").alias("rows_total"),
               F.sum(F.when(F.col("raw_value") != n, F.col("_n")).otherwise(0)).alias("rows_not_normalized")))
    return agg.filter(F.col("rows_not_normalized") > 0)


def late_arriving_rows(stock_feed: DataFrame, shipping_feed: DataFrame) -> DataFrame:
    """Rows per feed, landing date and days between business date and landing."""
    stock = stock_feed.select(F.lit(STOCK.name).alias("feed"), "landing_date",
                              F.datediff("landing_date", "stock_snapshot_date").alias("lag_days"))
    ship = shipping_feed.select(F.lit(SHIPPING.name).alias("feed"), "landing_date",
                                F.datediff("landing_date", utc_date(F.col("event_timestamp"))).alias("lag_days"))
    return (stock.unionByName(ship).groupBy("feed", "landing_date", "lag_days")
            .agg(F.count(F.lit(1)).alias("row_count")))


def duplicate_line_report(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per landed file: rows, distinct rows, repeats within the file and repeats of earlier days."""
    parts = []
    for feed, df in feeds.items():
        cols = (STOCK if feed == STOCK.name else SHIPPING).columns
        per_file = (df.groupBy("source_file", "landing_date", *cols).agg(F.count(F.lit(1)).alias("_n"))
                    .withColumn("_first", F.min("landing_date").over(Window.partitionBy(*cols))))
        parts.append(per_file.groupBy("source_file", "landing_date").agg(
            F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"),
            F.count_if(F.col("_first") < F.col("landing_date")).alias("repeats_of_earlier_days"))
            .withColumn("feed", F.lit(feed)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("feed", "source_file", "landing_date", "row_count", "distinct_rows",
                      (F.col("row_count") - F.col("distinct_rows")).alias("repeats_within_file"),
                      "repeats_of_earlier_days")


def _deduplicated_batches(feed: DataFrame, spec: FeedSpec) -> DataFrame:
    """Every landed batch stamped and deduplicated on its exact raw key, as ingestion does."""
    from depotline.operators.dedup import latest_per_key
    from depotline.plans.raw import batch_order, stamp_batches

    stamped = stamp_batches(feed, spec)
    return latest_per_key(stamped, ["_ingestion_date", *spec.key], batch_order(spec), spec.raw_schema.fieldNames())


def null_rate_history(feeds: dict[str, DataFrame], threshold: float = 0.05) -> DataFrame:
    """NULL rate of each checked column in every deduplicated batch, with the warning flag."""
    parts = []
    for feed, df in feeds.items():
        spec = STOCK if feed == STOCK.name else SHIPPING
        batches = _deduplicated_batches(df, spec).withColumnRenamed("_ingestion_date", "landing_date")
        parts.append(null_counts(batches, list(spec.checked_columns), ["landing_date"])
                     .withColumn("feed", F.lit(feed)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return with_null_rate(out, threshold).select("feed", "landing_date", "column_name", "total_rows",
                                                 "null_count", "null_rate", "warn")


def batch_count_history(feeds: dict[str, DataFrame]) -> DataFrame:
    """Rows read, duplicates removed, rows ingested and keys updated or inserted per batch.

    A deduplicated batch holds one row per raw key, so counting keys per
    landing date is the same as counting deduplicated rows; a key is an
    update when an earlier landing date already held it.
    """
    parts = []
    for feed, df in feeds.items():
        spec = STOCK if feed == STOCK.name else SHIPPING
        keys = df.groupBy("landing_date", *spec.key).agg(F.count(F.lit(1)).alias("_n"))
        first = F.min("landing_date").over(Window.partitionBy(*spec.key))
        per_batch = (keys.withColumn("_first", first).groupBy("landing_date").agg(
            F.sum("_n").alias("rows_read"), F.count(F.lit(1)).alias("rows_ingested"),
            F.count_if(F.col("_first") < F.col("landing_date")).alias("keys_updated")))
        parts.append(per_batch.withColumn("feed", F.lit(feed)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("feed", "landing_date", "rows_read",
                      (F.col("rows_read") - F.col("rows_ingested")).alias("duplicates_removed"),
                      "rows_ingested", "keys_updated",
                      (F.col("rows_ingested") - F.col("keys_updated")).alias("keys_inserted"))
