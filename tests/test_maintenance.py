from __future__ import annotations

from pyspark.sql import functions as F
from rookery.plans.incremental import IncrementalIngest, arrival_batches
from rookery.plans.ingest import games_table, ingest
from rookery.sources.feed import GAME_COLUMNS
from rookery.sources.tables import load_tables


def _same(a, b):
    a, b = a.select(*GAME_COLUMNS), b.select(*GAME_COLUMNS)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _events(merged):
    return {r.event for r in merged.collect()}


def _games(spark, *rows):
    kinds = "event string, n int, uuid string, game_url string, round_number int, group_number int"
    return spark.createDataFrame([(*row, 1, 1) for row in rows], kinds)


def test_a_batch_leaves_the_files_of_other_events_alone(spark, small_dir, tmp_path):
    """Another process, here a new object, takes up the stored state."""
    tables = load_tables(spark, small_dir)
    registry = tables.registry.orderBy("event_pos").collect()
    slug = next(r.slug for r in registry if r.source == "docs")
    own = tables.api_docs.filter(F.col("url").contains(f"/tournament/{slug}"))

    def state():
        return IncrementalIngest(spark, str(tmp_path / "state"), tables.registry, tables.notices)

    assert state().apply(0, tables.api_docs.subtract(own), tables.game_feed)
    before = {p: p.stat().st_mtime_ns for p in (tmp_path / "state" / "games").rglob("*.parquet")}
    assert state().apply(1, own, tables.game_feed.limit(0))
    assert not state().apply(1, own, tables.game_feed.limit(0))
    after = {p: p.stat().st_mtime_ns for p in (tmp_path / "state" / "games").rglob("*.parquet")}
    assert set(before.items()) & set(after.items())
    assert _same(state().latest(), games_table(ingest(tables).games))


def test_incremental_batches_equal_one_full_ingest(spark, small_dir, tmp_path):
    tables = load_tables(spark, small_dir)
    full = games_table(ingest(tables).games)
    state = IncrementalIngest(spark, str(tmp_path / "state"), tables.registry, tables.notices)
    docs = arrival_batches(tables.api_docs, "fetched_at", 3)
    feed = arrival_batches(tables.game_feed, "feed_id", 3)
    assert sum(d.count() for d in docs) == tables.api_docs.count()
    for i, (d, f) in enumerate(zip(docs, feed)):
        assert state.apply(i, d, f)
    assert not state.apply(2, docs[2], feed[2])
    assert state.committed() == {0, 1, 2}
    assert _same(state.latest(), full)
