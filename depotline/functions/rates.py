"""Exact percentages and ratios, rounded half up on decimals."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

PCT_TYPE = T.DecimalType(27, 2)


def _dec(c: Column) -> Column:
    return c.cast(T.DecimalType(20, 0))


def pct(numerator: Column, denominator: Column) -> Column:
    """``round(100 * n / d, 2)`` half up, as decimal(27,2); NULL when ``d`` is 0 or NULL."""
    value = F.round(F.lit(Decimal(100)) * _dec(numerator) / _dec(denominator), 2)
    return F.when(denominator != 0, value).cast(PCT_TYPE)


def ratio_2dp(numerator: Column, denominator: Column) -> Column:
    """``round(n / d, 2)`` half up on exact decimals, returned as a double; NULL unless ``d > 0``."""
    value = F.round(_dec(numerator) / _dec(denominator), 2)
    return F.when(denominator > 0, value).cast(T.DoubleType())


def performance_tier(rate: Column, green: float = 95, amber: float = 85) -> Column:
    """GREEN at or above ``green``, AMBER at or above ``amber``, else RED (NULL stays NULL)."""
    return (F.when(rate >= F.lit(Decimal(str(green))), "GREEN")
            .when(rate >= F.lit(Decimal(str(amber))), "AMBER")
            .when(rate.isNotNull(), "RED"))


def ndd_tier(ndd_total: Column, rate: Column, green: float = 95, amber: float = 85) -> Column:
    """Scorecard tier: NO_NDD without next-day rows, else by the rounded rate."""
    return F.when(ndd_total == 0, "NO_NDD").otherwise(performance_tier(rate, green, amber))
