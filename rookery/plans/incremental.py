"""Incremental ingest of stored documents and feed rows, batch by batch.

State folder layout (all under one shared folder):

    docs/batch=<id>/slug=<slug>/   api_docs rows of each batch, by tournament
    feed/batch=<id>/slug=<slug>/   game_feed rows of each batch
    games/                         the games table, partitioned by event
    progress/batch=<id>/           one row, written last: the batch is committed

A document's URL names its tournament, so a batch tells which events it touches. Only
these are ingested again, from everything that has arrived for them, and only their part
of the games table and that of events sharing a game with them is rewritten. A document
that came before its parent is used once the parent is there. A stopped batch can be
applied again; a committed one is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.functions.urls import DEFAULT_API_BASE, tournament_url
from rookery.operators.sizing import broadcast_if_small
from rookery.operators.upsert import kept_games, replace_games
from rookery.plans.ingest import games_table, ingest
from rookery.sources.event_tables import read_table
from rookery.sources.tables import API_DOCS_SCHEMA, GAME_FEED_SCHEMA, RawTables


class IncrementalIngest:
    def __init__(self, spark: SparkSession, state_dir: str, registry: DataFrame, notices: DataFrame, api_base: str = DEFAULT_API_BASE):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.registry = registry
        self.notices = notices
        self.api_base = api_base

    def _path(self, name: str) -> str:
        return f"{self.state_dir}/{name}"

    def committed(self) -> set[int]:
        done = read_table(self.spark, self._path("progress"))
        return set() if done is None else {int(r[0]) for r in done.select("batch").collect()}

    def latest(self) -> DataFrame | None:
        """The games of all committed batches."""
        return kept_games(self.spark, self._path("games"))

    def _store(self, name: str, batch_id: int, rows: DataFrame, schema: str) -> DataFrame:
        """Keep the batch's rows (column slug included); returns their slugs."""
        path = self._path(f"{name}/batch={batch_id}")
        rows.hint("rebalance", "slug").write.mode("overwrite").partitionBy("slug").parquet(path)
        return self.spark.read.schema(f"{schema}, slug STRING").parquet(path).select("slug").distinct()

    def _arrived(self, name: str, slugs: DataFrame, schema: str) -> DataFrame:
        """Everything that has arrived for some tournaments; other folders aren't read."""
        rows = self.spark.read.schema(f"{schema}, batch INT, slug STRING").parquet(self._path(name))
        return rows.join(slugs, "slug", "left_semi").drop("batch", "slug")

    def apply(self, batch_id: int, docs: DataFrame, feed: DataFrame) -> bool:
        """Apply one batch; returns False when it was already committed."""
        if batch_id in self.committed():
            return False
        prefix = tournament_url(F.lit(""), self.api_base)
        slug = F.split(F.substring("url", F.length(prefix) + 1, F.length("url")), "/")[0]
        events = self.registry.select("slug", F.col("label").alias("event"))
        named = docs.filter(F.startswith("url", prefix)).withColumn("slug", slug)
        touched = self._store("docs", batch_id, named, API_DOCS_SCHEMA).union(
            self._store("feed", batch_id, feed.join(broadcast_if_small(events), "event").select(*feed.columns, "slug"), GAME_FEED_SCHEMA))
        touched = events.join(touched.distinct(), "slug").checkpoint()
        slugs = broadcast_if_small(touched.select("slug"))
        tables = RawTables(
            registry=self.registry, notices=self.notices,
            api_docs=self._arrived("docs", slugs, API_DOCS_SCHEMA), game_feed=self._arrived("feed", slugs, GAME_FEED_SCHEMA))
        delivered = games_table(ingest(tables, self.api_base, strict=False, only_events=touched).deliveries)
        replace_games(self.spark, self._path("games"), delivered, touched, ["seq"])
        self.spark.createDataFrame([(batch_id,)], "batch INT").write.mode("overwrite") \
            .parquet(self._path(f"progress/batch={batch_id}"))
        return True


def arrival_batches(rows: DataFrame, column: str, n_batches: int) -> list[DataFrame]:
    """Cut ``rows`` into ``n_batches`` consecutive ranges of ``column``
    (approximate quantiles); every row falls in exactly one batch."""
    qs = [i / n_batches for i in range(1, n_batches)]
    value = F.col(column)
    if dict(rows.dtypes)[column].startswith("timestamp"):
        value = F.unix_micros(value)
    cuts = rows.agg(F.percentile_approx(value, qs, 10000).alias("c")).first()["c"] or []
    bounds = [None, *cuts, None]
    out = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (value >= F.lit(lo))
        if hi is not None:
            cond = cond & (value < F.lit(hi))
        out.append(rows.filter(cond))
    return out
