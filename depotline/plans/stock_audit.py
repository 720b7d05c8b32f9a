"""Audits of stock counts: units that went missing, and landed exports that look wrong."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotline.plans.silver import clean_stock, stock_current_rows

POSITION = ["warehouse_id", "sku_id"]
BATCH = ["warehouse_id", "landing_date"]


def stock_shrinkage(raw: DataFrame, shipping: DataFrame) -> DataFrame:
    """Per position, the change in stock that neither receipts nor shipments explain, valued at the last cost.

    ``raw`` holds stamped stock rows, ``shipping`` clean shipments.  Snapshots
    without a count of units on hand or on order are passed over, and a
    position needs two.  Units that leave the open orders count as received.
    Negative unexplained units are missing stock.
    """
    counted = stock_current_rows(raw).filter("units_on_hand IS NOT NULL AND units_on_order IS NOT NULL")
    snapshots = clean_stock(counted, None).filter(
        "warehouse_id IS NOT NULL AND sku_id IS NOT NULL AND stock_snapshot_date IS NOT NULL")
    before = F.lag("units_on_order").over(Window.partitionBy(*POSITION).orderBy("stock_snapshot_date"))
    day = F.col("stock_snapshot_date")
    spans = (snapshots.select(*POSITION, "stock_snapshot_date", "units_on_hand", "unit_cost",
                              F.greatest(before - F.col("units_on_order"), F.lit(0)).alias("received"))
             .groupBy(*POSITION).agg(
                 F.min(day).alias("first_date"), F.max(day).alias("last_date"), F.min_by("units_on_hand", day).alias("opening_units"),
                 F.max_by("units_on_hand", day).alias("closing_units"), F.sum("received").alias("received_units"),
                 F.max_by("unit_cost", day).alias("unit_cost"))
             .filter("last_date > first_date"))
    shipped = shipping.filter("warehouse_id IS NOT NULL AND sku_id IS NOT NULL AND ship_date IS NOT NULL").groupBy(
        *POSITION, "ship_date").agg(F.sum("units_shipped").alias("units"))
    left = (spans.join(shipped, POSITION).filter("ship_date > first_date AND ship_date <= last_date")
            .groupBy(*POSITION).agg(F.sum("units").alias("shipped_units")))
    gone = F.coalesce("shipped_units", F.lit(0).cast("long"))
    unexplained = F.col("closing_units") - F.col("opening_units") - F.col("received_units") + gone
    return spans.join(left, POSITION, "left").select(
        *POSITION, "first_date", "last_date", "opening_units", "received_units", gone.alias("shipped_units"), "closing_units",
        unexplained.alias("unexplained_units"),
        (unexplained.cast("decimal(20,0)") * F.col("unit_cost")).cast("decimal(33,4)").alias("unexplained_value"))


def _middle(values: Column) -> Column:
    """The median of an array, the upper one of two; NULL if it is empty."""
    return F.get(F.array_sort(values), F.floor(F.size(values) / 2).cast("int"))


def screen_batches(raw: DataFrame, history: int = 28, least_history: int = 7, least_positions: int = 20,
                   spread: float = 8.0, least_shift: float = 0.25) -> DataFrame:
    """Compare every landed batch of a warehouse with that warehouse's usual batches, and hold back the odd ones.

    ``raw`` holds stamped stock rows.  Each position is compared with the
    median of its last five counts, so one wrong batch does not make the next
    one look wrong.  Three measures describe a batch: ``moved``, the median
    size of the changes (0.69 is a doubling or halving); ``emptied``, the share of
    positions that had stock and now have none; and ``missing``, the share of
    the usual number of positions that did not come.  A measure is out of line if it exceeds the
    median of the last ``history`` batches by ``spread`` times their median
    deviation, and by ``least_shift``.  A warehouse with fewer than
    ``least_positions`` usual positions or ``least_history`` earlier batches is
    never held: a few positions can all change overnight.

    Returns one row per warehouse and landing date: ``positions``, their usual
    number, the measures, ``reasons`` and ``held``.
    """
    # Corrections of older snapshots are expected to differ; the batch's newest count per position is screened.
    newest = F.max_by("units_on_hand", F.struct("stock_snapshot_date", "last_counted_at", "units_on_hand"))
    counts = (raw.select(F.upper(F.trim("warehouse_id")).alias("warehouse_id"), F.upper(F.trim("sku_id")).alias("sku_id"),
                         F.col("_ingestion_date").alias("landing_date"), "stock_snapshot_date", "last_counted_at", "units_on_hand")
              .filter("warehouse_id IS NOT NULL AND sku_id IS NOT NULL AND units_on_hand IS NOT NULL")
              .groupBy(*POSITION, "landing_date").agg(F.greatest(newest, F.lit(0)).alias("units")))
    earlier = Window.partitionBy(*POSITION).orderBy("landing_date").rowsBetween(-5, -1)
    counts = counts.withColumn("usual", _middle(F.collect_list("units").over(earlier)))
    change = F.abs(F.log((F.col("units") + 1) / (F.col("usual") + 1)))
    batches = counts.groupBy(*BATCH).agg(
        F.count(F.lit(1)).alias("positions"), F.coalesce(F.percentile(change, F.lit(0.5)), F.lit(0.0)).alias("moved"),
        F.coalesce(F.avg(F.when(F.col("usual") > 0, (F.col("units") == 0).cast("int"))), F.lit(0.0)).alias("emptied"))

    # From here on there is one row per warehouse and landing.
    past = Window.partitionBy("warehouse_id").orderBy("landing_date").rowsBetween(-history, -1)
    seen = batches.withColumns({"usual_positions": _middle(F.collect_list("positions").over(past)), "batches_before": F.count(F.lit(1)).over(past)})
    seen = seen.withColumn("missing", F.coalesce(F.greatest(1 - F.col("positions") / F.col("usual_positions"), F.lit(0.0)), F.lit(0.0)))
    measures = ["moved", "emptied", "missing"]
    seen = seen.withColumns({f"_{m}": F.collect_list(m).over(past) for m in measures})

    def out_of_line(m: str):
        usual = _middle(F.col(f"_{m}"))
        deviation = _middle(F.transform(f"_{m}", lambda v: F.abs(v - usual)))
        return F.col(m) > usual + F.greatest(spread * deviation, F.lit(least_shift))

    known = (F.col("batches_before") >= least_history) & (F.col("usual_positions") >= least_positions)
    reasons = F.array_compact(F.array(*[F.when(known & out_of_line(m), F.lit(m)) for m in measures]))
    return seen.withColumn("reasons", reasons).select(
        *BATCH, "positions", "usual_positions", *measures, "reasons", (F.size("reasons") > 0).alias("held"))


def split_held(rows: DataFrame, screened: DataFrame, held: bool) -> DataFrame:
    """Stamped rows of held batches, or of all others; rows without a warehouse are never held."""
    key = screened.filter("held").select(F.col("warehouse_id").alias("_w"), F.col("landing_date").alias("_d"))
    return rows.join(key, (F.upper(F.trim("warehouse_id")) == F.col("_w")) & (F.col("_ingestion_date") == F.col("_d")),
                     "left_semi" if held else "left_anti")
