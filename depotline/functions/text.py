"""Code normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def norm(col: Column | str) -> Column:
    """Trim leading and trailing spaces (U+0020 only) and upper-case; NULL stays NULL.

    Spark's ``trim`` removes only the space character, so tabs and
    non-breaking spaces survive, which is the intended behaviour.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(c))


def norm_or_default(col: Column | str, default: str) -> Column:
    """``norm(coalesce(col, default))``: a label that is never NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return norm(F.coalesce(c, F.lit(default)))
