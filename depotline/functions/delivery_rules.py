"""Delivery-performance rules for one shipment."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_delivered(status: Column, actual: Column) -> Column:
    """Delivered status and an actual delivery date."""
    return F.coalesce((status == "DELIVERED") & actual.isNotNull(), F.lit(False))


def met_promise(status: Column, actual: Column, promised: Column) -> Column:
    """Delivered on or before the promised date; false when the promise is missing; never NULL."""
    return F.coalesce(is_delivered(status, actual) & (actual <= promised), F.lit(False))


def days_late(actual: Column, promised: Column) -> Column:
    """Signed days late, positive when late, whatever the status; NULL if either date is NULL."""
    return F.datediff(actual, promised).cast("long")
