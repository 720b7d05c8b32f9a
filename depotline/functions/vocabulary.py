"""Carrier code vocabularies.

Matching compares the trimmed, upper-cased raw code.  NULL maps to
``UNKNOWN``; any other unmatched code, the empty string included, passes
through in its normalised form so that new carrier codes stay visible.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from depotline.functions.text import norm

# Service-level aliases: normalised value -> raw codes that mean it.
SERVICE_LEVEL_ALIASES = {
    "NDD": ["NDD", "NEXT_DAY", "NEXT DAY", "1D", "NEXTDAY", "OVERNIGHT"],
    "2D": ["2D", "TWO_DAY", "TWO DAY", "2DAY"],
    "STANDARD": ["STD", "STANDARD", "GROUND", "ECONOMY"],
}

# Shipment-status aliases: normalised value -> raw codes that mean it.
SHIPMENT_STATUS_ALIASES = {
    "DELIVERED": ["DELIVERED", "DEL", "COMPLETE", "COMPLETED"],
    "IN_TRANSIT": ["IN_TRANSIT", "INTRANSIT", "IN TRANSIT", "SHIPPED"],
    "PENDING": ["PENDING", "PROCESSING", "LABEL_CREATED"],
    "EXCEPTION": ["FAILED", "EXCEPTION", "RETURNED", "LOST"],
}

UNKNOWN = "UNKNOWN"


def map_code(col: Column | str, aliases: dict[str, list[str]]) -> Column:
    """Map a raw code through an alias table (see module docstring)."""
    c = F.col(col) if isinstance(col, str) else col
    n = norm(c)
    out = F.when(c.isNull(), F.lit(UNKNOWN))
    for value, codes in aliases.items():
        out = out.when(n.isin(codes), F.lit(value))
    return out.otherwise(n)


def is_mapped(col: Column | str, aliases: dict[str, list[str]]) -> Column:
    """True when the raw code is one of the listed aliases."""
    c = F.col(col) if isinstance(col, str) else col
    codes = [code for group in aliases.values() for code in group]
    return F.coalesce(norm(c).isin(codes), F.lit(False))


def normalize_service_level(col: Column | str) -> Column:
    return map_code(col, SERVICE_LEVEL_ALIASES)


def normalize_status(col: Column | str) -> Column:
    return map_code(col, SHIPMENT_STATUS_ALIASES)
