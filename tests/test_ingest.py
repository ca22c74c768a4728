from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute
from rookery.functions.urls import trailing_int
from rookery.plans.ingest import games_table, ingest
from rookery.sources.documents import payload_status
from rookery.sources.tables import load_tables

COLS = ["event", "round_number", "group_number", "game_url", "uuid", "rules", "time_class",
        "rated", "white_username", "black_username", "white_rating", "black_rating",
        "white_result", "black_result"]


def _rows(path, name):
    return pq.read_table(f"{path}/{name}.parquet").to_pylist()


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_ingest_matches_plain_walk(spark, request, which):
    path = request.getfixturevalue(which)
    expected = brute.ingest_games(_rows(path, "meet_registry"), _rows(path, "api_docs"),
                                  _rows(path, "game_feed"))
    got = games_table(ingest(load_tables(spark, path)).games).orderBy("seq").collect()
    assert [tuple(r[c] for c in COLS) for r in got] == \
        [tuple(g[c] for c in COLS) for g in expected]


def test_seq_is_unique_and_increasing_with_registry_order(spark, small_dir):
    ing = ingest(load_tables(spark, small_dir))
    g = ing.games.join(ing.events.select("event", "event_pos"), "event")
    rows = g.select("seq", "event_pos").orderBy("seq").collect()
    assert len({r.seq for r in rows}) == len(rows)
    positions = [r.event_pos for r in rows]
    assert positions == sorted(positions)


def test_dedup_report_accounts_for_every_delivery(spark, small_dir):
    ing = ingest(load_tables(spark, small_dir))
    assert ing.deliveries.count() == ing.games.count() + ing.dropped.count()
    assert ing.dropped.filter(F.col("dedup_key").isNull()).count() == 0


def test_trailing_int(spark):
    urls = ["a/b/12", "a/b/12/", "a/b/12//", "a/b/g3", "a/b/-4", "a/b/+5", "a/b/", "a/b/1 "]
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    got = [r[0] for r in df.select(trailing_int(F.col("u"))).collect()]
    assert got == [brute.trailing_int(u) for u in urls] == [12, 12, 12, 0, -4, 5, 0, 0]


def test_rating_coercion_follows_the_rule(spark):
    # Made-up documents holding every kind of rating value.
    values = ['2500', '2500.7', '-3.7', '"2500"', '" 2512 "', '"2500.7"', 'true', 'false',
              '[1]', 'null', '"abc"', '1e3', '{"a":1}']
    docs = [("u", f'{{"games":[{{"white":{{"rating":{v}}}}}]}}', 200) for v in values]
    from rookery.sources.documents import document_catalog, typed_game_columns
    rows = []
    for i, (_, body, status) in enumerate(docs):
        rows.append((f"https://api.arena-example.test/pub/tournament/x/1/{i}", body, status, None))
    api = spark.createDataFrame(rows, "url string, body string, http_status int, "
                                      "fetched_at timestamp")
    cat = document_catalog(api).select("url", F.explode("games").alias("game"))
    typed = typed_game_columns(cat).select("url", "white_rating").collect()
    got = {int(r.url.rsplit("/", 1)[1]): r.white_rating for r in typed}
    import json
    assert [got[i] for i in range(len(values))] == \
        [brute.coerce_rating(json.loads(v)) for v in values]


def test_payload_status_reasons(spark):
    base = "https://api.arena-example.test/pub/tournament"
    # Made-up stored fetches: good, failed, truncated, JSON null, and a copy.
    rows = [(f"{base}/s", '{"rounds":[]}', 200), (f"{base}/s/1", None, 404),
            (f"{base}/s/2", '{"groups":[', 200), (f"{base}/s/1/3/", "null", 200),
            (f"{base}/s", '{"rounds":[]}', 200)]
    api = spark.createDataFrame([r + (None,) for r in rows],
                                "url string, body string, http_status int, fetched_at timestamp")
    got = {r.url: (r.kind, r.reason, r.usable, r.copies)
           for r in payload_status(api).collect()}
    assert got == {
        f"{base}/s": ("tournament", "ok", True, 2),
        f"{base}/s/1": ("round", "http_error", False, 1),
        f"{base}/s/2": ("round", "corrupt", False, 1),
        f"{base}/s/1/3/": ("group", "json_null", False, 1),
    }
