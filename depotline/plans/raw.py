"""Raw tables: landed feed rows stamped with lineage, of which the newest per raw key counts.

A stored raw table keeps every load, deduplicated on the exact raw key, in
the partition of its date.  Loading a day therefore writes that day's rows
and reads nothing, loading it again replaces them, and taking a load back
brings the rows that it had replaced back into force.  The table's current
rows (:func:`stored_rows`) are the newest of each key (stock: the latest
load; shipping: the newest scan, then the latest load), whatever the order in
which the loads were stored.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotline.operators.audit import add_audit_columns
from depotline.operators.dedup import latest_per_key, latest_per_key_by_date
from depotline.schemas import RAW_PARTITION_COLUMN, FeedSpec
from depotline.sources.tables import TableStore


#: Dates of stock loads that were stored anew after silver had taken them in, and snapshot dates of a stopped refresh.
STALE_STOCK = "stock_dates_to_refresh"


def refreshed_loads(spec: FeedSpec) -> str:
    """The progress marker of the loads that silver has taken in."""
    return f"refreshed_{spec.raw_table}"


def stamp_batches(feed: DataFrame, spec: FeedSpec, landing_col: str = "landing_date") -> DataFrame:
    """Feed rows with audit columns, each landing date forming its own batch."""
    rows = feed.select(*spec.columns, F.col(landing_col).alias("_landing"))
    return add_audit_columns(rows, spec.name, F.col("_landing")).drop("_landing")


def batch_order(spec: FeedSpec) -> list[str]:
    """Ranking inside one batch: the feed's time column, then the other feed columns."""
    return [*spec.batch_order, *spec.tie_break(spec.batch_order)]


def version_order(spec: FeedSpec) -> list[str]:
    """Ranking across batches: the upsert's version, then the in-batch ranking."""
    head = list(dict.fromkeys([*spec.version_columns, *spec.batch_order]))
    return [*head, *spec.tie_break(tuple(head))]


def dedup_batch(batch: DataFrame, spec: FeedSpec) -> DataFrame:
    """One row per exact raw key of one batch (NULL equals NULL; case and spaces matter)."""
    return latest_per_key(batch, spec.key, batch_order(spec), spec.raw_schema.fieldNames())


def raw_table(stamped: DataFrame, spec: FeedSpec) -> DataFrame:
    """The current rows after loading every stamped batch in ``stamped``."""
    return latest_per_key(stamped, spec.key, version_order(spec), spec.raw_schema.fieldNames())


def raw_from_feed(feed: DataFrame, spec: FeedSpec) -> DataFrame:
    return raw_table(stamp_batches(feed, spec), spec)


def store_loads(store: TableStore, spec: FeedSpec, stamped: DataFrame, days: Sequence[dt.date], whole: bool = True) -> DataFrame:
    """Store the loads of ``days`` in the raw table and return them, one row per day and raw key.

    Each load replaces what was stored for its day.  With ``whole`` unset it
    adds to it instead: some of the day's files came earlier.
    """
    name, schema = spec.raw_table, spec.raw_schema
    stored = store.exists(name)
    refreshed = store.last_done(refreshed_loads(spec))
    if refreshed and (again := {d for d in days if d <= refreshed}):
        store.note(STALE_STOCK, again)
    if stored and not store.has_columns(name, schema.fieldNames()):
        store.sync_schema(name, schema, RAW_PARTITION_COLUMN)
    added_to = [] if whole or not stored else [d for d in days if store.holds(name, RAW_PARTITION_COLUMN, d)]
    if added_to:
        stamped = stamped.select(*schema.fieldNames()).unionByName(loads_of(store, spec, added_to))
    rows = latest_per_key_by_date(stamped, RAW_PARTITION_COLUMN, spec.key, batch_order(spec), schema.fieldNames(), len(days))
    store.replace_partitions(name, rows, RAW_PARTITION_COLUMN, list(days), reads_target=bool(added_to), balance=False)
    return loads_of(store, spec, days)


def loads_of(store: TableStore, spec: FeedSpec, days: Sequence[dt.date]) -> DataFrame:
    """What the loads of these days hold, replaced rows included."""
    return store.read_partitions(spec.raw_table, spec.raw_schema, RAW_PARTITION_COLUMN, days)


def stored_values(store: TableStore, spec: FeedSpec, columns: Sequence[str]) -> DataFrame:
    """Some feed columns of the current rows; only as much of the ranking is compared as decides them."""
    order = version_order(spec)
    depth = max((order.index(c) + 1 for c in columns if c not in spec.key), default=0)
    return latest_per_key(store.read(spec.raw_table, spec.raw_schema), spec.key, order[:depth], columns)


def stored_rows(store: TableStore, spec: FeedSpec) -> DataFrame:
    """The current rows of the stored raw table: one per exact raw key."""
    return raw_table(store.read(spec.raw_table, spec.raw_schema), spec)
