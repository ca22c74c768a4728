"""Game order without limits, and values that must survive reading and writing."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from rookery.operators.ordering import number_games
from rookery.plans.ingest import ingest
from rookery.sources.documents import document_catalog


def test_order_has_no_limits_on_rounds_groups_and_deliveries(spark):
    rows = [(0, r, g, p) for r, g, n in [(1, 1, 2), (1, 20_000, 3), (300, 2, 200), (301, 1, 1)] for p in range(n)]
    rows += [(1, 1, 1, 0)]
    games = spark.createDataFrame(rows, "event_ord long, r long, g long, p long")
    ordered = number_games(games, "r", "g", "p").orderBy("seq").select("event_ord", "r", "g", "p").collect()
    assert [tuple(x) for x in ordered] == sorted(rows)


def test_float_ratings_are_numbers_and_repeated_keys_are_valid(spark):
    # Documents made up for this test.
    game = {"url": "g/1", "uuid": "u1", "white": {"username": "a", "rating": 0}, "black": {"username": "b", "rating": 2300}}
    body = '{"games": [], "games": [' + json.dumps(game).replace('"rating": 0', '"rating": 2245.0') + "]}"
    docs = spark.createDataFrame([("x/1/1", body, 200, None)], "url string, body string, http_status int, fetched_at timestamp")
    row = document_catalog(docs).first()
    assert row.usable and len(row.games) == 1
    from rookery.sources.documents import typed_game_columns
    typed = typed_game_columns(document_catalog(docs).select(F.explode("games").alias("game"))).first()
    assert (typed.white_rating, typed.white_rating_type, typed.white_rating_json) == (2245, "number", "2245.0")
    assert (typed.black_rating, typed.black_rating_type, typed.black_rating_json) == (2300, "integer", "2300")


@pytest.fixture
def feed_folder(spark, small_dir, tmp_path):
    """A copy of the tables whose feed is a folder of several part files."""
    for name in ("meet_registry", "fair_play_notices", "api_docs"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    spark.read.parquet(f"{small_dir}/game_feed.parquet").repartition(3).write.parquet(f"{tmp_path}/game_feed.parquet")
    return str(tmp_path)
