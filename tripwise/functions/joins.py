"""Join helpers for dimension tables."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.session import output_root

# Largest dimension broadcast to every task; beyond it the join shuffles.
BROADCAST_ROW_LIMIT = 2_000_000


_CHECKED = "_tripwise_broadcast_checked"


def bounded_broadcast(dim: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only after proving the side has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows of the dimension (never the
    fact table). A larger side is returned unhinted, so Spark plans a shuffled
    join for it instead of shipping it to every task. The returned DataFrame is
    marked, so passing it again costs no second check; projections of it keep
    the hint.
    """
    if getattr(dim, _CHECKED, None) is not None:
        return dim
    small = dim.limit(max_rows + 1).count() <= max_rows
    out = F.broadcast(dim) if small else dim
    setattr(out, _CHECKED, small)
    return out


def broadcast_subset(checked: DataFrame, subset: DataFrame) -> DataFrame:
    """Broadcast ``subset`` (a projection, filter or distinct of ``checked``) when ``checked``
    was proven small by :func:`bounded_broadcast`; a subset is never larger than its source."""
    small = getattr(checked, _CHECKED, None)
    if small is None:
        return bounded_broadcast(subset)
    out = F.broadcast(subset) if small else subset
    setattr(out, _CHECKED, small)
    return out


def checked_small_result(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Compute a small derived table once, then size-check and broadcast it.

    For small results of expensive plans (fitted coefficients, candidate keys):
    the size check and the join would otherwise each run the whole plan. Each call
    writes a table of its own, so a later run in the same session never meets the
    result of older input files, as it could with a cache.
    """
    path = f"{output_root(df.sparkSession)}/derived/{uuid4().hex}"
    df.write.parquet(path)
    return bounded_broadcast(df.sparkSession.read.schema(df.schema).parquet(path), max_rows)
