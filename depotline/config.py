"""Run settings: the business date, the run clock, lookbacks and thresholds.

Operators never read the wall clock.  A run names its business date
(``as_of``) and its clock (``now``), so any past day can be replayed and
every result is reproducible.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace
from decimal import Decimal

# Nightly schedule, UTC: ingestion starts at 01:00 and the models at 02:30.
INGESTION_TIME = dt.time(1, 0)
MODEL_TIME = dt.time(2, 30)


@dataclass(frozen=True)
class RunConfig:
    as_of: dt.date
    now: dt.datetime
    bronze_lookback_days: int = 3
    silver_lookback_days: int = 3
    alert_lookback_days: int = 1
    scorecard_lookback_days: int = 7
    full_refresh_days: int = 90
    null_rate_threshold: float = 0.05
    freshness_warn_hours: float = 14
    freshness_error_hours: float = 26
    watch_factor: Decimal = Decimal("1.20")
    green_threshold: float = 95
    amber_threshold: float = 85
    critical_at_reorder_point: bool = False
    extra: dict = field(default_factory=dict)

    @property
    def full_refresh_start(self) -> dt.date:
        return self.as_of - dt.timedelta(days=self.full_refresh_days)

    def for_day(self, day: dt.date) -> "RunConfig":
        """The same settings for another business date, run at that day's model time."""
        return replace(self, as_of=day, now=dt.datetime.combine(day, MODEL_TIME))


def nightly(process_date: dt.date, **overrides) -> RunConfig:
    """Settings of the nightly run for ``process_date``: models run at 02:30 UTC that day."""
    return RunConfig(as_of=process_date, now=dt.datetime.combine(process_date, MODEL_TIME), **overrides)


def ingestion_time(landing_date: dt.date) -> dt.datetime:
    return dt.datetime.combine(landing_date, INGESTION_TIME)
