"""Keep the newest row per key.

The newest row is chosen with one grouped ``max`` over a struct of the
ordering columns followed by the row itself.  Struct comparison is
field by field with NULL lowest, which is exactly "newest first, NULL
last, then the greater remaining columns" -- a total order, so the winner
does not depend on input order or partitioning.  Unlike a window, the
aggregate is combined map-side before the shuffle, so a key that holds a
large share of all rows (a hot SKU, or the group of NULL keys) is reduced
in every task before it reaches a single reducer.

Rows that are then written by date are shuffled once for both purposes
(:func:`latest_per_key_by_date`).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def latest_per_key(df: DataFrame, keys: Sequence[Column | str], order: Sequence[Column | str],
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys`` (NULLs form one group): the row greatest in ``order``.

    ``order`` lists the ranking columns, most significant first, each
    compared descending with NULL last.  ``columns`` selects the output
    columns (default: all of ``df``).
    """
    columns = list(columns or df.columns)
    plain = {k: f"_k{i}" for i, k in enumerate(keys) if isinstance(k, str) and k in columns}
    key_cols = [_as_col(k).alias(f"_k{i}") for i, k in enumerate(keys)]
    # Each column travels once: ranking columns are read back from the ranking, and key columns are equal within a group.
    ranked = [o for o in order if not (isinstance(o, str) and o in plain)]
    ranking = [_as_col(o).alias(f"_o{i}") for i, o in enumerate(ranked)]
    source = {c: f"_best._row.{c}" for c in columns} | {o: f"_best._o{i}" for i, o in enumerate(ranked) if isinstance(o, str)} | plain
    carried = [F.col(c) for c in columns if source[c] == f"_best._row.{c}"]
    row = [F.struct(*carried).alias("_row")] if carried else []
    best = F.max(F.struct(*ranking, *row)).alias("_best") if ranking or row else F.lit(None).alias("_best")
    # Plain key columns come from the grouping key, so filters on them are pushed below the aggregate.
    return df.groupBy(*key_cols).agg(best).select(*[F.col(source[c]).alias(c) for c in columns])


def latest_per_key_by_date(df: DataFrame, date: str, keys: Sequence[Column | str], order: Sequence[Column | str],
                           columns: Sequence[str], dates: int) -> DataFrame:
    """:func:`latest_per_key` within each ``date``, dealt to tasks as a write partitioned by ``date`` needs it.

    The rows of each of about ``dates`` dates go to a few tasks by their key, so
    the write needs no shuffle of its own.  Rows of one key are not combined
    before this shuffle; they are those of a single date.
    """
    shares = math.ceil(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) / max(1, dates))
    share = F.pmod(F.xxhash64(*[_as_col(k) for k in keys]), F.lit(shares))
    dealt = df.withColumn("_share", share).repartition(date, "_share")
    return latest_per_key(dealt, [date, "_share", *keys], order, columns)


def rank_within(df: DataFrame, partition: Sequence[Column | str], order: Sequence[Column | str],
                name: str = "_row_num") -> DataFrame:
    """Add a 1-based ``row_number`` per partition, each ordering column descending with NULL last."""
    from pyspark.sql import Window

    w = Window.partitionBy(*[_as_col(p) for p in partition]).orderBy(
        *[_as_col(o).desc_nulls_last() for o in order])
    return df.withColumn(name, F.row_number().over(w))
