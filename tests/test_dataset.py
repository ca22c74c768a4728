from __future__ import annotations

import pyarrow.parquet as pq
from pyspark.sql import functions as F

import brute
from conftest import games_df, make_game
from rookery.operators.filters import FUNNEL_COLUMNS
from rookery.plans.dataset import DATASET_TYPES, build_outcome_dataset
from rookery.plans.ingest import ingest
from rookery.sources.tables import load_tables


def _accounts(spark, names):
    return spark.createDataFrame([(n,) for n in names], "username string")


def test_kept_rows_and_each_drop_reason(spark):
    rows = [
        make_game(seq=1),
        make_game(seq=2, white_result="agreed", black_result="agreed"),
        make_game(seq=3, time_class="rapid"),
        make_game(seq=4, rated=False),
        make_game(seq=5, rules="chess960"),
        make_game(seq=6, white_result="win", black_result="win"),
        make_game(seq=7, rules=None),
        make_game(seq=8, rated=None),
        make_game(seq=9, white_username="Cheater"),
        make_game(seq=10, white_result="win", black_result=None),
    ]
    ds = build_outcome_dataset(games_df(spark, rows), _accounts(spark, ["cheater"]))
    reasons = {r.seq: r.reason for r in ds.reasons.select("seq", "reason").collect()}
    assert reasons == {g["seq"]: brute.drop_reason(g, {"cheater"}) for g in rows}
    funnel = ds.funnel.first().asDict()
    assert funnel == {"total": 10, "dropped_wrong_rules": 2, "dropped_not_blitz": 1,
                      "dropped_unrated": 2, "dropped_fair_play": 1,
                      "dropped_unlabelable": 1, "kept": 3}
    assert sorted(r.label for r in ds.rows.collect()) == ["draw", "win", "win"]


def test_empty_input_keeps_the_declared_columns(spark):
    ds = build_outcome_dataset(games_df(spark, []), _accounts(spark, []))
    assert ds.rows.columns == list(DATASET_TYPES)
    assert dict(ds.rows.dtypes) == DATASET_TYPES
    assert ds.rows.count() == 0
    assert ds.funnel.collect()[0].asDict() == {c: 0 for c in FUNNEL_COLUMNS}


def test_no_result_name_or_order_column_leaks(spark):
    rows = [make_game(seq=i, round_number=r) for i, r in enumerate([1, 2, 3], start=1)]
    ds = build_outcome_dataset(games_df(spark, rows), _accounts(spark, []))
    cols = set(ds.rows.columns)
    assert not cols & {"white_result", "black_result", "white_username", "rules", "seq",
                       "reason", "white_outcome"}
    assert len(ds.features) == 16


def test_fair_play_set_is_global_and_case_blind(spark):
    rows = [make_game(seq=1, event="E1", white_username="Mallory"),
            make_game(seq=2, event="E2", black_username="MALLORY"),
            make_game(seq=3, event="E2")]
    ds = build_outcome_dataset(games_df(spark, rows), _accounts(spark, ["mallory"]))
    reasons = {r.seq: r.reason for r in ds.reasons.collect()}
    assert reasons == {1: "fair_play", 2: "fair_play", 3: "kept"}


def test_funnel_matches_plain_rules_on_stored_tables(spark, small_dir):
    ing = ingest(load_tables(spark, small_dir))
    accounts = {r.username for r in ing.accounts.collect()}
    games = [r.asDict() for r in ing.games.collect()]
    expected = {}
    for g in games:
        reason = brute.drop_reason(g, accounts)
        expected[reason] = expected.get(reason, 0) + 1
    ds = build_outcome_dataset(ing.games, ing.accounts)
    f = ds.funnel.first().asDict()
    assert f["total"] == len(games)
    assert f["kept"] == expected.get("kept", 0)
    for reason in ("wrong_rules", "not_blitz", "unrated", "fair_play", "unlabelable"):
        assert f[f"dropped_{reason}"] == expected.get(reason, 0)
    assert sum(v for k, v in f.items() if k != "total") == f["total"]


def test_accounts_come_from_removals_and_notices(spark, small_dir):
    ing = ingest(load_tables(spark, small_dir))
    notices = {r["username"].lower() for r in
               pq.read_table(f"{small_dir}/fair_play_notices.parquet").to_pylist()
               if r["username"] is not None}
    got = {r.username for r in ing.accounts.collect()}
    assert notices <= got
    assert all(n == n.lower() for n in got)
    assert ing.accounts.filter(F.col("username").isNull()).count() == 0
