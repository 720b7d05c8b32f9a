"""The clean shipment table and its change feed: old and new image of every shipment that a load changed.

The silver table is laid out by ship date, and within its files by a hash
bucket of the shipment.  A load looks up its shipments by three narrow columns
in their buckets alone, then reads and rewrites only the ship dates that those
shipments leave or enter.  What it changed is stored under its landing date,
so later models and other consumers read changes, not whole tables.
"""

from __future__ import annotations

import datetime as dt
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from depotline.functions.text import norm
from depotline.operators.dedup import latest_per_key
from depotline.plans import silver
from depotline.schemas import SHIPPING
from depotline.sources.tables import TableStore

SILVER_SHIPPING, SHIPMENT_CHANGES = "slv_shipping_events", "slv_shipping_changes"
KEY, LAYOUT, BUCKET = "shipment_id", "ship_date", "_bucket"
BUCKETS = 256
VERSION = ["event_timestamp", "_ingested_at"]
IMAGE = ["shipment_id", "order_id", "warehouse_id", "customer_id", "sku_id", "carrier_id", "region", "service_level_normalized",
         "shipment_status_normalized", "units_shipped", "shipping_cost", "ship_date", "promised_delivery", "actual_delivery",
         "event_timestamp", "delivery_met_promise", "is_delivered", "days_late"]


def in_buckets(rows: DataFrame) -> DataFrame:
    """Rows with the bucket of their shipment; 256 of them keep a small load's lookups small."""
    return rows.withColumn(BUCKET, F.pmod(F.xxhash64(KEY), F.lit(BUCKETS)).cast("int"))


@cache
def stored_schema(spark: SparkSession) -> T.StructType:
    return in_buckets(silver.silver_shipping(spark.createDataFrame([], SHIPPING.raw_schema))).schema


def images(pairs: DataFrame, landing_date: Column) -> DataFrame:
    """Feed rows of shipments given by their ``old`` image (or NULL) and their ``new`` one; equal images give none."""
    known = F.col("old").isNotNull()
    before = F.struct(F.lit("update_before").alias("change"), F.col("old").alias("image"))
    after = F.struct(F.when(known, "update_after").otherwise("insert").alias("change"), F.col("new").alias("image"))
    changed = pairs.where(~F.col("old").eqNullSafe(F.col("new")))
    return (changed.select(landing_date.alias("landing_date"), F.explode(F.when(known, F.array(before, after)).otherwise(F.array(after))).alias("c"))
            .select("landing_date", "c.change", "c.image.*"))


def change_history(stamped: DataFrame) -> DataFrame:
    """The change feed of a whole landed history at once, as one load after the other would leave it.

    Each load is first reduced to one row per shipment, so a shipment has one
    row a day at most when its days are put in order.  Rows are shuffled once
    for both, by shipment; those without one are reduced before, as they would
    all go to one task.
    """
    columns = SHIPPING.raw_schema.fieldNames()
    order = ["event_timestamp", "_ingested_at", *SHIPPING.tie_break(("event_timestamp",))]
    unknown = latest_per_key(stamped.where(F.col(KEY).isNull()), ["_ingestion_date"], order, columns)
    dealt = stamped.select(*columns).where(F.col(KEY).isNotNull()).unionByName(unknown).withColumn("_shipment", norm(KEY)).repartition("_shipment")
    daily = latest_per_key(dealt, ["_shipment", "_ingestion_date"], order, [*columns, "_shipment"])
    rows = silver.clean_shipping(daily, dt.datetime(2000, 1, 1), "_shipment")
    days = Window.partitionBy("_shipment").orderBy("_ingestion_date")
    so_far = days.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    best = F.max(F.struct(*VERSION, F.struct(*IMAGE).alias("image"))).over(so_far)
    states = rows.select("_shipment", "_ingestion_date", best.alias("best")).select("_shipment", "_ingestion_date", F.col("best.image").alias("new"))
    pairs = states.withColumn("old", F.lag("new").over(days))
    return images(pairs, F.col("_ingestion_date"))


def rebuild(store: TableStore, stamped: DataFrame, now: dt.datetime) -> DataFrame:
    """Write silver and the change feed anew from all raw rows; return silver."""
    store.write(change_history(stamped), SHIPMENT_CHANGES, "landing_date")
    return store.write(in_buckets(silver.silver_shipping(stamped, now)), SILVER_SHIPPING, LAYOUT, sort_by=[BUCKET])


def apply_load(store: TableStore, load: DataFrame, day: dt.date, now: dt.datetime, noted: str) -> set[dt.date]:
    """Bring the silver table up to date with a load and store what changed; return the ship dates to score.

    The dates are noted under the name ``noted`` before silver changes:
    afterwards nothing tells which dates the shipments came from.  Dates still
    open from an earlier run mean that it was stopped, perhaps while files were
    swapped; silver is then first built anew from the other loads.
    """
    stored = store.exists(SILVER_SHIPPING)
    if stored and store.noted(noted):
        _restore(store, load, now)
    fresh = in_buckets(silver.silver_shipping(load, now))
    schema = fresh.schema
    places = places_of(load, store.read(SILVER_SHIPPING, schema)) if stored else _places(store.spark.createDataFrame([], schema))
    matched = fresh.join(places, fresh[KEY].eqNullSafe(places["_key"]), "left").where(
        F.col("_version").isNull() | (F.struct(*VERSION) >= F.col("_version")))
    with store.kept(matched, f"{SILVER_SHIPPING}-newer") as newer:
        left, entered = F.when(F.col("_version").isNotNull(), F.struct(F.col("_place").alias("d"))), F.struct(F.col(LAYOUT).alias("d"))
        affected = newer.agg(F.collect_set(left).alias("left"), F.collect_set(entered).alias("entered")).first()
        partitions = list({r["d"] for r in affected["left"]} | {r["d"] for r in affected["entered"]})
        dates = store.note(noted, set(partitions) - {None})
        held = store.read_partitions(SILVER_SHIPPING, schema, LAYOUT, partitions)
        own = held.select(F.col(KEY).alias("_own"), F.struct(*IMAGE).alias("old"))
        _store_feed(store, newer.join(own, newer[KEY].eqNullSafe(own["_own"]), "left").select(KEY, "old", F.struct(*IMAGE).alias("new")), day)
        ids = newer.select(F.col(KEY).alias("_newer"))
        rows = held.join(ids, held[KEY].eqNullSafe(ids["_newer"]), "left_anti").unionByName(newer.select(*schema.fieldNames()))
        # Spark swaps the files only when all rows are written, so they can come from the table itself.
        store.replace_partitions(SILVER_SHIPPING, rows, LAYOUT, partitions, sort_by=[BUCKET])
        return dates


def places_of(load: DataFrame, silver_rows: DataFrame) -> DataFrame:
    """Where the shipments of a load may be stored: key, version and ship date, read from their buckets alone."""
    buckets = [r[0] for r in in_buckets(load.select(norm(KEY).alias(KEY))).select(BUCKET).distinct().collect()]
    return _places(silver_rows.where(F.col(BUCKET).isin(buckets)))


def _places(silver_rows: DataFrame) -> DataFrame:
    return silver_rows.select(F.col(KEY).alias("_key"), F.struct(*VERSION).alias("_version"), F.col(LAYOUT).alias("_place"))


def _restore(store: TableStore, load: DataFrame, now: dt.datetime) -> None:
    own = [r[0] for r in load.select("_ingestion_date").distinct().collect()]
    others = store.read(SHIPPING.raw_table, SHIPPING.raw_schema).where(~F.col("_ingestion_date").isin(own))
    if own:
        others = others.where(F.col("_ingestion_date") < F.lit(max(own)))
    store.write(in_buckets(silver.silver_shipping(others, now)), SILVER_SHIPPING, LAYOUT, sort_by=[BUCKET])


def _store_feed(store: TableStore, pairs: DataFrame, day: dt.date) -> None:
    """Store a load's changes; if the day has some already, each shipment's first old image and last new one count."""
    known = store.exists(SHIPMENT_CHANGES) and store.holds(SHIPMENT_CHANGES, "landing_date", day)
    if known:
        schema = images(pairs, F.lit(day)).schema
        earlier = store.read_partitions(SHIPMENT_CHANGES, schema, "landing_date", [day])
        image = F.struct(*IMAGE)
        earlier = earlier.groupBy(F.col(KEY).alias("_key")).agg(F.max(F.when(F.col("change") == "update_before", image)).alias("_old"),
                                                                F.max(F.when(F.col("change") != "update_before", image)).alias("_new"))
        joined = pairs.join(earlier, pairs[KEY].eqNullSafe(earlier["_key"]), "full")
        pairs = joined.select(F.when(F.col("_new").isNotNull(), F.col("_old")).otherwise(F.col("old")).alias("old"),
                              F.coalesce("new", "_new").alias("new"))
    # All rows are of one date, so each task writes one file and none need to be shuffled.
    store.replace_partitions(SHIPMENT_CHANGES, images(pairs, F.lit(day)), "landing_date", [day], reads_target=known, balance=False)


def _image_type(schema: T.StructType) -> T.StructType:
    return T.StructType([schema[c] for c in IMAGE])
