"""Bounded, repeatable samples of labelled rows for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DRAWS = 1 << 30


def sample_per_label(rows: DataFrame, label: str, key: Column, most: int, seed: int = 5) -> DataFrame:
    """About ``most`` rows of each label value, or all where there are fewer.

    Rows are drawn by a hash of ``key``, so the same rows come back in every
    run.  Rows without a label are left out.
    """
    counts = {r[0]: r[1] for r in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    if not counts:
        return rows.limit(0)
    chances = F.create_map(*[F.lit(x) for value, n in counts.items() for x in (value, min(1.0, most / n))])
    return rows.where(F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(DRAWS)) / F.lit(DRAWS) < F.element_at(chances, F.col(label)))
