"""Replay landed history into the raw tables, as daily runs would, with safe restarts.

Loads are stored in landing-date order, one after the other.  After each the
landing date is recorded, so a stopped replay resumes after it, and loading any
day again changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotline.plans.raw import stamp_batches, store_loads, stored_rows
from depotline.schemas import FeedSpec
from depotline.sources.tables import TableStore


def landing_dates(feed: DataFrame) -> list[dt.date]:
    """Distinct landing dates, oldest first (one value per day, so the list stays small)."""
    return [r[0] for r in feed.select("landing_date").distinct().orderBy("landing_date").collect()]


def store_days(store: TableStore, feed: DataFrame, spec: FeedSpec, days: list[dt.date]) -> None:
    """Store the loads of ``days`` in the raw table."""
    store_loads(store, spec, stamp_batches(feed.filter(F.col("landing_date").isin(days)), spec), days)


def replay_history(store: TableStore, feed: DataFrame, spec: FeedSpec, until: dt.date | None = None, max_loads: int | None = None) -> DataFrame:
    """Store every pending load up to ``until`` and return the raw table's current rows.

    ``max_loads`` stops early (as a crash would); calling again resumes.
    """
    job = f"replay_{spec.raw_table}"
    done = store.last_done(job)
    days = [d for d in landing_dates(feed) if (done is None or d > done) and (until is None or d <= until)]
    if pending := days[:max_loads]:
        landed = feed.filter(F.col("landing_date").between(F.lit(pending[0]), F.lit(pending[-1])))
        # Dealt out by day once, so that no load searches the whole history for its rows.
        with store.kept(landed, f"{spec.raw_table}-landed", "landing_date") as by_day:
            for day in pending:
                store_days(store, by_day, spec, [day])
                store.mark_done(job, day)
    return stored_rows(store, spec)
