"""Bronze models: raw rows unchanged, plus a version rank per exact key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotline.operators.dedup import rank_within
from depotline.schemas import SHIPPING, STOCK


def bronze_stock(raw: DataFrame) -> DataFrame:
    """``_row_num`` per exact (warehouse, SKU, snapshot date): newest load first."""
    cols = STOCK.raw_schema.fieldNames()
    order = ["_ingested_at", "last_counted_at", *STOCK.tie_break(("last_counted_at",))]
    return rank_within(raw.select(*cols), list(STOCK.key), order).withColumn("_row_num", F.col("_row_num").cast("int"))


def bronze_shipping(raw: DataFrame) -> DataFrame:
    """``_row_num`` of each order row within its exact shipment: newest scan first."""
    cols = SHIPPING.raw_schema.fieldNames()
    order = ["event_timestamp", "_ingested_at", *SHIPPING.tie_break(("event_timestamp",))]
    return rank_within(raw.select(*cols), ["shipment_id"], order).withColumn("_row_num", F.col("_row_num").cast("int"))


def current_versions(bronze: DataFrame) -> DataFrame:
    """Rows ranked first."""
    return bronze.filter(F.col("_row_num") == 1)
