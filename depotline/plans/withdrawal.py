"""Take a wrongly exported stock load back out of the stored tables.

The raw table keeps every load, so emptying one brings the rows that it had
replaced back into force.  Silver and gold are then recomputed for the snapshot
dates it held.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotline.config import RunConfig
from depotline.plans.incremental import refresh_stock_dates
from depotline.plans.raw import raw_table
from depotline.schemas import RAW_PARTITION_COLUMN, STOCK
from depotline.sources.tables import TableStore, in_values, null_safe_match

PENDING = "withdrawn_stock_dates"


def withdraw_stock_load(store: TableStore, day: dt.date, cfg: RunConfig) -> DataFrame:
    """Withdraw the load of ``day`` and bring silver and gold in line, as of ``cfg.as_of``.

    Returns one row per raw key whose current row came from that load: whether
    an earlier row was ``restored`` or the key ``removed``, with the units on hand
    before and after.  Keys that a later load had replaced are not affected.
    Withdrawing a load again changes nothing and returns no rows; it completes
    a withdrawal that was stopped.
    """
    loads = store.read(STOCK.raw_table, STOCK.raw_schema)
    ours = F.col(RAW_PARTITION_COLUMN) == F.lit(day)
    dates = {r[0] for r in loads.where(ours).select("stock_snapshot_date").distinct().collect()}
    # Only rows of these snapshot dates can share a key with the load.
    rivals = loads.where(in_values(F.col("stock_snapshot_date"), list(dates)))
    taken = raw_table(rivals, STOCK).where(ours).select(*STOCK.key, "units_on_hand")
    below = raw_table(rivals.where(~ours), STOCK).select(
        *[F.col(k).alias(f"_b_{k}") for k in STOCK.key], F.col("units_on_hand").alias("restored_units_on_hand"),
        F.col(RAW_PARTITION_COLUMN).alias("restored_ingestion_date"))
    report = taken.join(below, null_safe_match(taken, below, STOCK.key, "_b_"), "left").select(
        *STOCK.key, F.when(F.col("restored_ingestion_date").isNull(), "removed").otherwise("restored").alias("action"),
        F.col("units_on_hand").alias("withdrawn_units_on_hand"), "restored_units_on_hand", "restored_ingestion_date")
    report = store.write(report, f"withdrawn_{STOCK.name}_{day:%Y%m%d}")

    pending = store.note(PENDING, dates - {None})
    if store.holds(STOCK.raw_table, RAW_PARTITION_COLUMN, day):
        store.replace_partitions(STOCK.raw_table, loads.where(F.lit(False)), RAW_PARTITION_COLUMN, [day])
    if pending:
        refresh_stock_dates(store, {*pending, None}, cfg)
    store.settle(PENDING)
    return report
