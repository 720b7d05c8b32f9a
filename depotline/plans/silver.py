"""Silver models: one clean, imputed and flagged row per normalised key.

Both models accept any set of stamped raw rows -- a stored raw table, or the
stamped batches of a feed -- because the row they keep per normalised key is
the greatest under one total order, and the greatest of per-raw-key winners
is the greatest overall.  Flags look at the raw values, before NULLs are
imputed, so every output column is computed in one ``select``.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotline.functions import delivery_rules as D
from depotline.functions import stock_rules as S
from depotline.functions.dates import utc_timestamp
from depotline.functions.text import norm, norm_or_default
from depotline.functions.vocabulary import normalize_service_level, normalize_status
from depotline.operators.dedup import latest_per_key, latest_per_key_by_date
from depotline.schemas import AUDIT_COLUMNS, SHIPPING, STOCK

STOCK_KEY = ["warehouse_id", "sku_id", "stock_snapshot_date"]


def _zero(c: str, decimal: bool = False):
    return F.coalesce(F.col(c), F.lit(Decimal(0)) if decimal else F.lit(0).cast("long"))


def stock_current_rows(raw: DataFrame, dates: int | None = None) -> DataFrame:
    """The raw row kept for each normalised (warehouse, SKU, snapshot date).

    Give the number of ``dates`` when the rows are written by snapshot date next.
    """
    order = ["_ingested_at", "last_counted_at", *STOCK.tie_break(("last_counted_at",))]
    position, day, columns = [norm("warehouse_id"), norm("sku_id")], "stock_snapshot_date", STOCK.raw_schema.fieldNames()
    if dates is None:
        return latest_per_key(raw, [*position, day], order, columns)
    return latest_per_key_by_date(raw, day, position, order, columns, dates)


def clean_stock(rows: DataFrame, updated_at: dt.datetime | None) -> DataFrame:
    """Projection of kept raw stock rows into the silver columns."""
    on_hand, reserved = _zero("units_on_hand"), _zero("units_reserved")
    cost = _zero("unit_cost", decimal=True).cast("decimal(12,4)")
    stamp = utc_timestamp(updated_at) if updated_at else F.current_timestamp()
    return rows.select(
        norm("warehouse_id").alias("warehouse_id"),
        norm("sku_id").alias("sku_id"),
        "stock_snapshot_date",
        F.trim("product_name").alias("product_name"),
        norm_or_default("category", "UNCATEGORIZED").alias("category"),
        norm("supplier_id").alias("supplier_id"),
        norm_or_default("warehouse_zone", "UNKNOWN").alias("warehouse_zone"),
        on_hand.alias("units_on_hand"),
        reserved.alias("units_reserved"),
        _zero("units_on_order").alias("units_on_order"),
        _zero("reorder_point").alias("reorder_point"),
        _zero("reorder_quantity").alias("reorder_quantity"),
        cost.alias("unit_cost"),
        _zero("unit_price", decimal=True).cast("decimal(12,4)").alias("unit_price"),
        S.units_available(on_hand, reserved).alias("units_available"),
        S.inventory_value(on_hand, cost).alias("total_inventory_value"),
        "last_counted_at",
        *AUDIT_COLUMNS,
        F.col("units_on_hand").isNull().alias("dq_flag_null_units_on_hand"),
        (F.col("unit_cost").isNull() | (F.col("unit_cost") == 0)).alias("dq_flag_missing_cost"),
        (F.col("reorder_point").isNull() | (F.col("reorder_point") == 0)).alias("dq_flag_missing_reorder_point"),
        stamp.alias("slv_updated_at"),
    )


def silver_stock(raw: DataFrame, updated_at: dt.datetime | None = None, dates: int | None = None) -> DataFrame:
    """Silver stock: newest load, then newest count, per normalised warehouse, SKU and day."""
    return clean_stock(stock_current_rows(raw, dates), updated_at)


def shipping_current_rows(raw: DataFrame, key=None) -> DataFrame:
    """The raw row kept per normalised shipment: newest scan, then newest load, then the greater row."""
    order = ["event_timestamp", "_ingested_at", *SHIPPING.tie_break(("event_timestamp",))]
    return latest_per_key(raw, [key if key is not None else norm("shipment_id")], order,
                          SHIPPING.raw_schema.fieldNames())


def clean_shipping(rows: DataFrame, updated_at: dt.datetime | None, *more: str) -> DataFrame:
    """Projection of kept raw shipping rows into the silver columns, and ``more`` columns as they are."""
    status = normalize_status("shipment_status")
    stamp = utc_timestamp(updated_at) if updated_at else F.current_timestamp()
    return rows.select(
        *[norm(c).alias(c) for c in
          ["shipment_id", "order_id", "warehouse_id", "customer_id", "sku_id", "carrier_id", "region"]],
        normalize_service_level("service_level").alias("service_level_normalized"),
        status.alias("shipment_status_normalized"),
        _zero("units_shipped").alias("units_shipped"),
        _zero("shipping_cost", decimal=True).cast("decimal(12,4)").alias("shipping_cost"),
        "ship_date", "promised_delivery", "actual_delivery", "event_timestamp",
        D.met_promise(status, F.col("actual_delivery"), F.col("promised_delivery")).alias("delivery_met_promise"),
        D.is_delivered(status, F.col("actual_delivery")).alias("is_delivered"),
        D.days_late(F.col("actual_delivery"), F.col("promised_delivery")).alias("days_late"),
        *AUDIT_COLUMNS,
        F.col("promised_delivery").isNull().alias("dq_flag_missing_promised_delivery"),
        F.col("ship_date").isNull().alias("dq_flag_missing_ship_date"),
        (F.col("units_shipped").isNull() | (F.col("units_shipped") == 0)).alias("dq_flag_zero_units_shipped"),
        stamp.alias("slv_updated_at"),
        *more,
    )


def silver_shipping(raw: DataFrame, updated_at: dt.datetime | None = None) -> DataFrame:
    """Silver shipping: the latest state of each normalised shipment."""
    return clean_shipping(shipping_current_rows(raw), updated_at)
