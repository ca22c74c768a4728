"""Train/test splits of the complete-case dataset.

* ``pooled_split`` - exact stratified split: ``ceil(n * test_size)`` test rows
  shared among labels by largest remainder; within a label the test rows are
  those with the smallest seeded row hash.  The hash depends only on the row
  and the seed, so any partitioning gives the same parts.  Ranking never
  needs a window over a whole label: rows are counted per (label, 16-bit hash
  bucket), the bucket that crosses each label's quota is found in that small
  table, and only rows of those boundary buckets are ranked.
* ``approx_pooled_split`` - one seeded Bernoulli draw per row, no counting.
* ``temporal_split`` - the latest events (label text order) are the test set.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HASH_BUCKET_BITS = 16


class SplitError(ValueError):
    """A split cannot be formed from the given rows."""


def complete_cases(rows: DataFrame, features: list[str], label: str = "label") -> DataFrame:
    """Rows whose label and every feature are present (not null, not NaN)."""
    cond = F.col(label).isNotNull()
    types = dict(rows.dtypes)
    for c in features:
        ok = F.col(c).isNotNull()
        if types.get(c) in ("double", "float"):
            ok = ok & ~F.isnan(F.col(c))
        cond = cond & ok
    return rows.filter(cond)


def row_hash(df: DataFrame, seed: int) -> Column:
    """A seeded 64-bit hash of the whole row."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])


def pooled_name(test_size: float) -> str:
    return f"pooled_{round(100 * (1 - test_size))}-{round(100 * test_size)}"


def label_quotas(counts: dict[str, int], test_size: float) -> dict[str, int]:
    """Test rows per label: proportional shares rounded by largest remainder
    so that they sum to ceil(n * test_size)."""
    n = sum(counts.values())
    total = min(n, math.ceil(n * test_size - 1e-9))
    exact = {k: v * test_size for k, v in counts.items()}
    quota = {k: min(counts[k], math.floor(x)) for k, x in exact.items()}
    rest = total - sum(quota.values())
    order = sorted(exact, key=lambda k: (-(exact[k] - math.floor(exact[k])), k))
    i = 0
    while rest > 0 and order:
        k = order[i % len(order)]
        if quota[k] < counts[k]:
            quota[k] += 1
            rest -= 1
        i += 1
    return quota


def _lookup(label: Column, values: dict[str, int], default: int) -> Column:
    expr = None
    for k, v in values.items():
        expr = (F.when(label == k, F.lit(v)) if expr is None
                else expr.when(label == k, F.lit(v)))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def pooled_split(rows: DataFrame, test_size: float = 0.25, seed: int = 42,
                 label: str = "label") -> DataFrame:
    """Exact stratified split; adds ``split`` and ``part`` (train/test)."""
    if not 0.0 < test_size < 1.0:
        raise SplitError("test_size must lie strictly between 0 and 1")
    cols = rows.columns
    h = row_hash(rows, seed)
    hashed = rows.withColumn("_h", h).withColumn(
        "_b", F.shiftrightunsigned(F.col("_h"), 64 - HASH_BUCKET_BITS))

    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    quotas = label_quotas(counts, test_size)

    buckets = hashed.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_n"))
    upto = Window.partitionBy(label).orderBy("_b").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    q = _lookup(F.col(label), quotas, 0)
    crossing = buckets.withColumn("_cum", F.sum("_n").over(upto)).filter(
        (F.col("_cum") - F.col("_n") < q) & (F.col("_cum") >= q)
    ).select(label, "_b", (q - (F.col("_cum") - F.col("_n"))).alias("_need")).collect()
    boundary = {r[0]: int(r[1]) for r in crossing}
    need = {r[0]: int(r[2]) for r in crossing}

    b_star = _lookup(F.col(label), boundary, -1)
    inside = hashed.filter(F.col("_b") != b_star).withColumn(
        "part", F.when(F.col("_b") < b_star, F.lit("test")).otherwise(F.lit("train")))
    edge = hashed.filter(F.col("_b") == b_star)
    rank = F.row_number().over(
        Window.partitionBy(label, "_b").orderBy("_h", *[F.col(c) for c in cols]))
    edge = edge.withColumn("part", F.when(rank <= _lookup(F.col(label), need, 0),
                                          F.lit("test")).otherwise(F.lit("train")))
    return inside.unionByName(edge).select(
        *cols, F.lit(pooled_name(test_size)).alias("split"), "part")


def approx_pooled_split(rows: DataFrame, test_size: float = 0.25, seed: int = 42) -> DataFrame:
    """Seeded Bernoulli split; test shares per label are close to
    ``test_size`` (binomial error) and no count or rank is needed."""
    u = F.shiftrightunsigned(row_hash(rows, seed), 11).cast("double") / float(1 << 53)
    return rows.select("*", F.lit(pooled_name(test_size)).alias("split"),
                       F.when(u < test_size, F.lit("test")).otherwise(F.lit("train"))
                       .alias("part"))


def temporal_name(test_events: list[str]) -> str:
    return "temporal_holdout__test_" + ",".join(sorted(test_events))


def temporal_test_events(rows: DataFrame, n_test_events: int = 1) -> list[str]:
    """The last ``n_test_events`` distinct events in text order, with n
    clamped to 1..events-1; fewer than two events raise."""
    events = sorted(r[0] for r in rows.select("event").distinct().collect())
    if len(events) < 2:
        raise SplitError("a temporal split needs at least two events")
    n = max(1, min(n_test_events, len(events) - 1))
    return events[-n:]


def temporal_split(rows: DataFrame, n_test_events: int = 1) -> DataFrame:
    """The last ``n_test_events`` events in text order are the test set."""
    test = temporal_test_events(rows, n_test_events)
    return rows.select("*", F.lit(temporal_name(test)).alias("split"),
                       F.when(F.col("event").isin(*test), F.lit("test"))
                       .otherwise(F.lit("train")).alias("part"))


@dataclass(frozen=True)
class SplitSet:
    """The evaluated splits, one DataFrame each, and their union."""

    splits: dict[str, DataFrame]

    @property
    def names(self) -> list[str]:
        return list(self.splits)

    def union(self) -> DataFrame:
        frames = list(self.splits.values())
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out


def default_splits(dataset: DataFrame, features: list[str], test_size: float = 0.25,
                   seed: int = 42, n_test_events: int = 1,
                   cleaned: DataFrame | None = None) -> SplitSet:
    """Pooled split always; temporal holdout when the dataset has two or more
    events.  ``cleaned`` may pass already computed complete cases."""
    cc = cleaned if cleaned is not None else complete_cases(dataset, features)
    pooled = pooled_split(cc, test_size, seed)
    splits = {pooled_name(test_size): pooled}
    n_events = dataset.select("event").distinct().limit(2).count()
    if n_events >= 2:
        test = temporal_test_events(cc, n_test_events)
        splits[temporal_name(test)] = cc.select(
            "*", F.lit(temporal_name(test)).alias("split"),
            F.when(F.col("event").isin(*test), F.lit("test"))
            .otherwise(F.lit("train")).alias("part"))
    return SplitSet(splits)
