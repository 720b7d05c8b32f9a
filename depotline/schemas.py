"""Declared schemas, keys and column lists of the two feeds and the tables built from them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

DECIMAL_12_4 = T.DecimalType(12, 4)

# Stock snapshot columns, in the order the CSV files declare them.
STOCK_FEED_SCHEMA = T.StructType([
    T.StructField("warehouse_id", T.StringType()),
    T.StructField("sku_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("supplier_id", T.StringType()),
    T.StructField("units_on_hand", T.LongType()),
    T.StructField("units_reserved", T.LongType()),
    T.StructField("units_on_order", T.LongType()),
    T.StructField("reorder_point", T.LongType()),
    T.StructField("reorder_quantity", T.LongType()),
    T.StructField("unit_cost", DECIMAL_12_4),
    T.StructField("unit_price", DECIMAL_12_4),
    T.StructField("warehouse_zone", T.StringType()),
    T.StructField("last_counted_at", T.TimestampType()),
    T.StructField("stock_snapshot_date", T.DateType()),
])

# Shipping scan columns, in the order of the declared JSON schema.
SHIPPING_FEED_SCHEMA = T.StructType([
    T.StructField("shipment_id", T.StringType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("warehouse_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("sku_id", T.StringType()),
    T.StructField("units_shipped", T.LongType()),
    T.StructField("carrier_id", T.StringType()),
    T.StructField("service_level", T.StringType()),
    T.StructField("promised_delivery", T.DateType()),
    T.StructField("actual_delivery", T.DateType()),
    T.StructField("ship_date", T.DateType()),
    T.StructField("shipment_status", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("shipping_cost", DECIMAL_12_4),
    T.StructField("event_timestamp", T.TimestampType()),
])

AUDIT_SCHEMA = T.StructType([
    T.StructField("_ingestion_date", T.DateType()),
    T.StructField("_ingested_at", T.TimestampType()),
    T.StructField("_source_name", T.StringType()),
    T.StructField("_pipeline_run_id", T.StringType()),
])
AUDIT_COLUMNS = AUDIT_SCHEMA.fieldNames()

STOCK_COLUMNS = STOCK_FEED_SCHEMA.fieldNames()
SHIPPING_COLUMNS = SHIPPING_FEED_SCHEMA.fieldNames()

RAW_PARTITION_COLUMN = "_ingestion_date"


def with_audit(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + list(AUDIT_SCHEMA.fields))


@dataclass(frozen=True)
class FeedSpec:
    """What distinguishes one landing feed from the other.

    ``version_columns`` rank two rows of the same raw key: the greater wins,
    NULL counting lowest.  Stock lets the later load win; shipping lets the
    newer scan win, so a late older scan never undoes a newer status.
    ``batch_order`` breaks ties inside one load before the remaining feed
    columns are compared.
    """

    name: str
    schema: T.StructType
    key: tuple[str, ...]
    batch_order: tuple[str, ...]
    version_columns: tuple[str, ...]
    checked_columns: tuple[str, ...]
    required_columns: tuple[str, ...]
    raw_table: str
    file_format: str

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def raw_schema(self) -> T.StructType:
        return with_audit(self.schema)

    def tie_break(self, used: tuple[str, ...]) -> list[str]:
        """Remaining feed columns, in schema order, used to break exact ties."""
        return [c for c in self.columns if c not in used]


STOCK = FeedSpec(
    name="warehouse_stock",
    schema=STOCK_FEED_SCHEMA,
    key=("warehouse_id", "sku_id", "stock_snapshot_date"),
    batch_order=("last_counted_at",),
    version_columns=("_ingestion_date",),
    checked_columns=("warehouse_id", "sku_id", "units_on_hand", "stock_snapshot_date"),
    required_columns=("warehouse_id", "sku_id", "stock_snapshot_date"),
    raw_table="raw_warehouse_stock",
    file_format="csv",
)

SHIPPING = FeedSpec(
    name="shipping_events",
    schema=SHIPPING_FEED_SCHEMA,
    key=("shipment_id", "order_id"),
    batch_order=("event_timestamp",),
    version_columns=("event_timestamp", "_ingestion_date"),
    checked_columns=("shipment_id", "order_id", "warehouse_id", "sku_id"),
    required_columns=("shipment_id", "order_id", "warehouse_id", "sku_id", "event_timestamp"),
    raw_table="raw_shipping_events",
    file_format="json",
)

FEEDS = {STOCK.name: STOCK, SHIPPING.name: SHIPPING}

# Scorecard grain: one gold row per ship date, warehouse, carrier, region and service level.
SCORECARD_GRAIN = ["ship_date", "warehouse_id", "carrier_id", "region", "service_level_normalized"]
