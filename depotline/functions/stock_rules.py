"""Reorder rules for one stock position.

``A`` is units available, ``O`` units on order, ``R`` the reorder point and
``Q`` the configured reorder quantity, all after NULLs became 0.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from depotline.functions.rates import ratio_2dp

MONEY_33_4 = T.DecimalType(33, 4)
ALERT_TIERS = ["CRITICAL", "WARNING", "WATCH"]
TIER_SEVERITY = {"CRITICAL": 3, "WARNING": 2, "WATCH": 1, "OK": 0}


def units_available(on_hand: Column, reserved: Column) -> Column:
    """On hand less reserved, floored at 0."""
    return F.greatest(on_hand - reserved, F.lit(0).cast("long"))


def inventory_value(on_hand: Column, unit_cost: Column) -> Column:
    """On-hand units at cost; negative when on hand is negative."""
    return (on_hand * unit_cost).cast(MONEY_33_4)


def alert_tier(a: Column, o: Column, r: Column, watch_factor: Decimal = Decimal("1.20"),
               critical_at_point: bool = False) -> Column:
    """First matching tier: CRITICAL, WARNING, WATCH, else OK.

    With nothing on order, a position exactly at its reorder point matches
    no tier and is OK, though one unit less is CRITICAL.  Set
    ``critical_at_point`` to treat that boundary as CRITICAL instead.
    """
    below = (a <= r) if critical_at_point else (a < r)
    return (F.when((a == 0) & (o == 0), "CRITICAL")
            .when(below & (r > 0) & (o == 0), "CRITICAL")
            .when((a <= r) & (r > 0) & (o > 0), "WARNING")
            .when((r > 0) & (a > r) & (a <= r * F.lit(watch_factor)), "WATCH")
            .otherwise("OK"))


def needs_reorder(a: Column, r: Column) -> Column:
    return (a <= r) & (r > 0)


def suggested_reorder_qty(a: Column, r: Column, q: Column) -> Column:
    """The configured lot when set, else enough to reach twice the reorder point; 0 when not needed."""
    fallback = F.greatest(F.lit(2) * r - a, F.lit(0).cast("long"))
    return F.when(needs_reorder(a, r), F.coalesce(F.nullif(q, F.lit(0)), fallback)).otherwise(F.lit(0)).cast("long")


def stock_coverage_ratio(a: Column, r: Column) -> Column:
    """Available over reorder point, rounded half up to 2 places; NULL unless ``R > 0``."""
    return ratio_2dp(a, r)


def revenue_at_risk(a: Column, r: Column, q: Column, unit_price: Column) -> Column:
    """Price times the configured lot, else times the reorder point; 0 when not needed."""
    units = F.coalesce(F.nullif(q, F.lit(0)), r)
    return F.when(needs_reorder(a, r), unit_price * units).otherwise(F.lit(Decimal(0))).cast(MONEY_33_4)


def severity(tier: Column) -> Column:
    out = None
    for name, level in TIER_SEVERITY.items():
        out = (F.when(tier == name, level) if out is None else out.when(tier == name, level))
    return out
