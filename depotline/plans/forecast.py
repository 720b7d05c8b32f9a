"""Daily demand forecast per warehouse and SKU, to size reorders from demand instead of fixed lots.

The level is the exponentially smoothed daily demand on the last observed
day; a weekday factor -- the key's mean units on that weekday over its
mean daily units, shrunk toward 1 by ``shrink`` pseudo-weeks -- shapes the
next ``horizon`` days.  The 14-day total is set against the newest stock
position to suggest an order that covers forecast demand.

All of a key's history counts.  It is summed up in one aggregate: days
without shipments add nothing to any sum, so no calendar is built.  The same
fit, made ``horizon`` days earlier, is compared with what was shipped since.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYS = ["warehouse_id", "sku_id"]


def daily_demand(shipping_silver: DataFrame) -> DataFrame:
    """Units shipped per warehouse, SKU and ship date."""
    known = shipping_silver.dropna(subset=[*KEYS, "ship_date"])
    return known.groupBy(*KEYS, "ship_date").agg(F.coalesce(F.sum("units_shipped"), F.lit(0)).alias("units"))


def fit_demand(daily: DataFrame, last_day: dt.date, alpha: float = 0.3, shrink: float = 2.0) -> DataFrame:
    """Per key the smoothed ``level`` on ``last_day``, the ``mean`` units a day and seven ``weekday_factors``, Sunday first.

    The level follows ``s(t) = alpha * x(t) + (1 - alpha) * s(t-1)`` from the
    key's first day, where it equals that day's units.
    """
    beta = 1.0 - alpha
    weight = F.pow(F.lit(beta), F.datediff(F.lit(last_day), "ship_date").cast("double"))
    sums = [F.sum(F.when(F.dayofweek("ship_date") == d, F.col("units")).otherwise(0)) for d in range(1, 8)]
    totals = daily.filter(F.col("ship_date") <= F.lit(last_day)).groupBy(*KEYS).agg(
        F.min("ship_date").alias("first"), F.sum("units").alias("total"),
        (alpha * F.sum(weight * F.col("units")) + beta * F.min_by(weight * F.col("units"), "ship_date")).alias("level"),
        F.array(*sums).alias("by_weekday"))
    days = F.datediff(F.lit(last_day), "first") + 1
    mean = F.col("total") / days

    def factor(units: Column, weekday: Column) -> Column:
        seen = F.floor((days + 6 - F.pmod(weekday + 1 - F.dayofweek("first"), F.lit(7))) / 7)
        return F.when(F.col("total") > 0, (units / mean + shrink) / (seen + shrink)).otherwise(F.lit(1.0))

    return totals.select(*KEYS, "level", mean.alias("mean"), F.transform("by_weekday", factor).alias("weekday_factors"))


def project(fitted: DataFrame, last_day: dt.date, horizon: int) -> DataFrame:
    """Forecast units for each of the ``horizon`` days after ``last_day``."""
    days = F.sequence(F.lit(last_day + dt.timedelta(days=1)), F.lit(last_day + dt.timedelta(days=horizon)))
    return (fitted.withColumn("forecast_date", F.explode(days))
            .withColumn("weekday_factor", F.element_at("weekday_factors", F.dayofweek("forecast_date")))
            .withColumn("forecast_units", F.col("level") * F.col("weekday_factor")))


def past_errors(daily: DataFrame, last_day: dt.date, horizon: int, alpha: float = 0.3,
                shrink: float = 2.0) -> tuple[float | None, float | None]:
    """Absolute error over units shipped in the last ``horizon`` days: of the forecast made before them, and of a plain average."""
    cut = last_day - dt.timedelta(days=horizon)
    actual = daily.filter(F.col("ship_date").between(F.lit(cut), F.lit(last_day))).withColumnRenamed("ship_date", "forecast_date")
    made = project(fit_demand(daily, cut, alpha, shrink), cut, horizon).join(actual, [*KEYS, "forecast_date"], "left")
    units = F.coalesce("units", F.lit(0))
    error = made.agg(F.try_divide(F.sum(F.abs(F.col("forecast_units") - units)), F.sum(units)),
                     F.try_divide(F.sum(F.abs(F.col("mean") - units)), F.sum(units))).first()
    return error[0], error[1]


def demand_forecast(daily: DataFrame, stock_silver: DataFrame, last_day: dt.date,
                    horizon: int = 14, alpha: float = 0.3, shrink: float = 2.0) -> DataFrame:
    """The next days' demand of every key with a history in ``daily``, and the order that would cover it.

    ``forecast_error`` and ``average_error`` are those of :func:`past_errors`.
    ``daily`` (see :func:`daily_demand`) is read twice, so pass a written table.
    """
    forecast_error, average_error = past_errors(daily, last_day, horizon, alpha, shrink)
    stock = stock_silver.filter(F.col("stock_snapshot_date") == F.lit(last_day)).select(*KEYS, "units_available", "units_on_order")
    factors = F.transform(F.sequence(F.lit(1), F.lit(horizon)), lambda n: F.element_at(
        "weekday_factors", F.dayofweek(F.date_add(F.lit(last_day), n))))
    total = F.col("level") * F.aggregate(factors, F.lit(0.0), lambda a, b: a + b)
    order = F.ceil(F.col("forecast_horizon_units") - F.coalesce("units_available", F.lit(0)) - F.coalesce("units_on_order", F.lit(0)))
    covered = (fit_demand(daily, last_day, alpha, shrink).withColumn("forecast_horizon_units", total).join(stock, KEYS, "left")
               .withColumn("suggested_order_units", F.greatest(order, F.lit(0)).cast("long")))
    return project(covered, last_day, horizon).select(
        *KEYS, "forecast_date", "forecast_units", "level", "weekday_factor", "forecast_horizon_units",
        "units_available", "units_on_order", "suggested_order_units",
        F.lit(forecast_error).cast("double").alias("forecast_error"), F.lit(average_error).cast("double").alias("average_error"))
