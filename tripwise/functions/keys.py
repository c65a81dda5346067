"""Composite keys that keep null components distinct."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_safe_hash(*cols: str) -> Column:
    """64-bit hash of a tuple in which a null component differs from every value.

    Hashing the raw columns would skip nulls, making (null, 5) and (5, null) equal.
    """
    parts = []
    for c in cols:
        parts += [F.col(c).isNull(), F.coalesce(F.col(c), F.lit(0))]
    return F.xxhash64(*parts)
