"""Bring a raw table up to date with a landing folder whose files arrive late or are replaced.

A ledger records every version of a file that was loaded: its path, size and
change time.  A run lists the folder, reads only files that the ledger does
not know in this version, and stores their rows, as landed, with the id of
the load.  The landing dates concerned are then loaded again from these
stored rows, with each file's newest version, so unchanged files are never read
twice and an old file never undoes a newer one.

The ledger is written last.  A run that was stopped before is started again:
it reads the same files, and rows of a load that the ledger does not know do
not count.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotline.operators.dedup import latest_per_key
from depotline.plans.raw import stamp_batches, store_loads
from depotline.schemas import RAW_PARTITION_COLUMN, FeedSpec
from depotline.sources.landing_files import file_versions
from depotline.sources.tables import TableStore, within_dates

LEDGER_SCHEMA = ("run int, landing_date date, reason string, file string, size bigint, changed_at timestamp, load string, "
                 "rows_read bigint")
REPORT_SCHEMA = "run int, landing_date date, reason string, files bigint, rows_read bigint, rows_current bigint"


def ledger_name(spec: FeedSpec) -> str:
    return f"loaded_files_{spec.name}"


def ledger(store: TableStore, spec: FeedSpec) -> DataFrame:
    """Every file version that was loaded, with the run that loaded it."""
    name = ledger_name(spec)
    return store.read(name) if store.exists(name) else store.spark.createDataFrame([], LEDGER_SCHEMA)


def _newest_versions(files: DataFrame) -> DataFrame:
    return latest_per_key(files, ["file"], ["run"], ["file", "size", "changed_at", "load"])


def _pending(store: TableStore, spec: FeedSpec, landing: str) -> DataFrame:
    """Files of the folder that are not loaded in their present version, and why they are due."""
    past = ledger(store, spec)
    known = _newest_versions(past).select("file", F.col("size").alias("_size"), F.col("changed_at").alias("_changed_at"))
    newest_day = past.agg(F.max("landing_date")).first()[0]
    reason = (F.when(F.col("_size").isNotNull(), "replaced")
              .when(F.col("landing_date") < F.lit(newest_day).cast("date"), "late").otherwise("new"))
    same = (F.col("size") == F.col("_size")) & (F.col("changed_at") == F.col("_changed_at"))
    return (file_versions(store.spark, landing).where("landing_date is not null").join(known, "file", "left")
            .where(~F.coalesce(same, F.lit(False))).select("path", "file", "size", "changed_at", "landing_date", reason.alias("reason")))


def catch_up(store: TableStore, spec: FeedSpec, landing: str, read: Callable[[list[str]], DataFrame]) -> DataFrame:
    """Load the new and changed files of ``landing/<yyyy-MM-dd>/`` into the feed's raw table.

    ``read`` turns a list of paths into rows with the feed's columns.  Returns
    one row per landing date and reason with loaded files: their number, the
    rows read, and how many of the table's current rows now come from that
    date.  The reason is ``replaced`` for a file that was loaded in another
    version, ``late`` if an earlier run loaded a later date, else ``new``.  A
    run without changes returns no rows and leaves the table alone.  Files
    that were removed from the folder stay loaded.
    """
    load = uuid.uuid4().hex
    run = (ledger(store, spec).agg(F.max("run")).first()[0] or 0) + 1
    pending = store.write(_pending(store, spec, landing), f"pending_{ledger_name(spec)}")
    # Paths and dates of the files to read; Spark's readers take them from the driver.
    due = pending.select("path", "landing_date").collect()
    if not due:
        return store.spark.createDataFrame([], REPORT_SCHEMA)
    days = sorted({r.landing_date for r in due})

    landed = f"landed_{spec.name}_files"
    rows = read([r.path for r in due]).select(*spec.columns, F.col("_metadata.file_path").alias("file"))
    # A file has one landing date, so its rows need no shuffle to be written by date.
    (rows.join(pending.select("file", "landing_date"), "file").withColumn("load", F.lit(load))
     .write.mode("append").partitionBy("landing_date").parquet(store.path(landed)))
    stored = store.read(landed).where(F.col("landing_date").isin(days)) if store.holds_rows(landed) else None

    counts = (stored.where(F.col("load") == load).groupBy("file").agg(F.count(F.lit(1)).alias("rows_read")) if stored is not None
              else store.spark.createDataFrame([], "file string, rows_read bigint"))
    entries = store.write(pending.join(counts, "file", "left").select(
        F.lit(run).alias("run"), "landing_date", "reason", "file", "size", "changed_at", F.lit(load).alias("load"),
        F.coalesce("rows_read", F.lit(0).cast("long")).alias("rows_read")), f"entries_{ledger_name(spec)}")
    if stored is not None:
        versions = _newest_versions(ledger(store, spec).unionByName(entries).where(F.col("landing_date").isin(days))).select("file", "load")
        # A written list has a known size, so Spark sends a short one to every task instead of shuffling the landed rows.
        with store.kept(versions, f"{landed}-valid") as valid:
            store_loads(store, spec, stamp_batches(stored.join(valid, ["file", "load"], "left_semi"), spec), days)

    report = store.write(_report(store, spec, entries, days), f"catch_up_{spec.name}_{run}")
    entries.coalesce(1).write.mode("append").parquet(store.path(ledger_name(spec)))
    return report


def _report(store: TableStore, spec: FeedSpec, entries: DataFrame, days: list) -> DataFrame:
    """Loaded files per landing date and reason, with the current rows of each date."""
    files = entries.groupBy("run", "landing_date", "reason").agg(F.count(F.lit(1)).alias("files"), F.sum("rows_read").alias("rows_read"))
    if not store.exists(spec.raw_table):
        return files.withColumn("rows_current", F.lit(0).cast("long"))
    loads = store.read(spec.raw_table, spec.raw_schema)
    # A load holds a key once, so the version columns alone tell which load is in force.
    ours = loads.where(F.col(RAW_PARTITION_COLUMN).isin(days)).select(*spec.key)
    rivals = loads.where(within_dates(ours, spec.key))
    current = (latest_per_key(rivals, spec.key, spec.version_columns, [RAW_PARTITION_COLUMN])
               .groupBy(F.col(RAW_PARTITION_COLUMN).alias("landing_date")).agg(F.count(F.lit(1)).alias("rows_current")))
    return files.join(current, "landing_date", "left").select(
        "run", "landing_date", "reason", "files", "rows_read", F.coalesce("rows_current", F.lit(0).cast("long")).alias("rows_current"))
