"""Size-checked broadcast.

A side is broadcast only after counting it: dimension-like tables (the event
registry, the fair-play account set) are usually tiny, but nothing promises
that, so above the limit the join stays a shuffle join and adaptive execution
handles skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a narrow side (a few short strings) that fit comfortably in every
# executor; about tens of MB.
DEFAULT_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` if it has at most ``max_rows`` rows, else ``df``."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def spread_if_underpartitioned(df: DataFrame) -> DataFrame:
    """Round-robin the rows over the cluster when the scan yields fewer
    partitions than the default parallelism (a few large files with one row
    group each), so that per-row work such as JSON parsing runs in parallel.
    A scan that is already split is returned unchanged."""
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
