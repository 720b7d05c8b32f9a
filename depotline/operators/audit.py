"""Lineage columns stamped on every ingested row."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotline.config import INGESTION_TIME
from depotline.functions.dates import at_utc_time, utc_timestamp


def run_id(ingestion_date: Column) -> Column:
    """``run_yyyyMMdd`` of the ingestion date."""
    return F.concat(F.lit("run_"), F.date_format(ingestion_date, "yyyyMMdd"))


def add_audit_columns(df: DataFrame, source_name: str, ingestion_date: Column | dt.date,
                      ingested_at: Column | dt.datetime | None = None) -> DataFrame:
    """Append ``_ingestion_date``, ``_ingested_at``, ``_source_name`` and ``_pipeline_run_id``.

    ``ingestion_date`` may be a column (one value per landed batch, as in a
    replay of many days) or a fixed date.  ``ingested_at`` defaults to the
    ingestion slot, 01:00 UTC on the ingestion date.
    """
    d = F.lit(ingestion_date) if isinstance(ingestion_date, dt.date) else ingestion_date
    if ingested_at is None:
        seconds = INGESTION_TIME.hour * 3600 + INGESTION_TIME.minute * 60
        at = at_utc_time(d, seconds)
    elif isinstance(ingested_at, dt.datetime):
        at = utc_timestamp(ingested_at)
    else:
        at = ingested_at
    return df.withColumns({
        "_ingestion_date": d.cast("date"),
        "_ingested_at": at,
        "_source_name": F.lit(source_name),
        "_pipeline_run_id": run_id(d),
    })
