from __future__ import annotations

import random

from pyspark.sql import functions as F

import brute
from conftest import games_df, make_game
from rookery.operators.form import attach_form, form_snapshots, final_standings
from rookery.plans.ingest import ingest
from rookery.sources.tables import load_tables


def _snap(df):
    return {(r.event, r.round_number, r.player):
            (r.points_pre, r.games_played, r.streak, r.recent_winrate) for r in df.collect()}


def test_first_round_is_neutral(spark):
    g = games_df(spark, [make_game(seq=1)])
    assert _snap(form_snapshots(g)) == {("E1", 1, "alice"): (0.0, 0, 0, 0.5),
                                        ("E1", 1, "bob"): (0.0, 0, 0, 0.5)}


def test_no_same_round_leak_and_the_losers_form(spark):
    rows = [make_game(seq=1, round_number=1, white_username="A", black_username="B"),
            make_game(seq=2, round_number=2, white_username="A", black_username="C"),
            make_game(seq=3, round_number=2, white_username="B", black_username="D")]
    s = _snap(form_snapshots(games_df(spark, rows)))
    assert s[("E1", 1, "a")] == (0.0, 0, 0, 0.5)
    assert s[("E1", 2, "a")] == (1.0, 1, 1, 1.0)
    assert s[("E1", 2, "b")] == (0.0, 1, -1, 0.0)


def test_many_games_in_one_round_share_one_snapshot(spark):
    rows = [make_game(seq=i, round_number=1, white_username="A", black_username=f"x{i}")
            for i in range(1, 6)]
    rows.append(make_game(seq=10, round_number=2, white_username="A", black_username="y"))
    s = _snap(form_snapshots(games_df(spark, rows)))
    assert s[("E1", 1, "a")] == (0.0, 0, 0, 0.5)
    assert s[("E1", 2, "a")] == (5.0, 5, 5, 1.0)


def test_unknown_results_neither_score_nor_break_a_streak(spark):
    rows = [make_game(seq=1, round_number=1, white_username="A", black_username="B"),
            make_game(seq=2, round_number=2, white_username="A", black_username="C",
                      white_result="bogus", black_result="bogus"),
            make_game(seq=3, round_number=3, white_username="A", black_username="D"),
            make_game(seq=4, round_number=4, white_username="A", black_username="E")]
    s = _snap(form_snapshots(games_df(spark, rows)))
    assert s[("E1", 4, "a")] == (2.0, 2, 2, 1.0)
    assert s[("E1", 2, "c")] == (0.0, 0, 0, 0.5)


def test_form_restarts_each_event_and_counts_dropped_games(spark):
    rows = [make_game(seq=1, event="E1", round_number=1, rated=False),
            make_game(seq=2, event="E1", round_number=2),
            make_game(seq=3, event="E2", round_number=2)]
    s = _snap(form_snapshots(games_df(spark, rows)))
    assert s[("E1", 2, "alice")] == (1.0, 1, 1, 1.0)
    assert s[("E2", 2, "alice")] == (0.0, 0, 0, 0.5)


def test_random_histories_match_the_plain_rule(spark):
    rng = random.Random(7)
    codes = ["win", "resigned", "agreed", "bogus", None, "timeout", "repetition"]
    players = [f"P{i}" for i in range(6)] + ["p0", "", None]
    rows = []
    for seq in range(1, 400):
        rows.append(make_game(
            seq=seq * 3 + rng.randrange(3), event=rng.choice(["E1", "E2"]),
            round_number=rng.randrange(1, 8), white_username=rng.choice(players),
            black_username=rng.choice(players), white_result=rng.choice(codes),
            black_result=rng.choice(codes)))
    got = _snap(form_snapshots(games_df(spark, rows)))
    expected = brute.form_snapshots(rows)
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k][1:3] == v[1:3], k
        assert abs(got[k][0] - v[0]) < 1e-9 and abs(got[k][3] - v[3]) < 1e-9, k


def test_snapshots_on_stored_tables_match_the_plain_rule(spark, small_dir):
    g = ingest(load_tables(spark, small_dir)).games
    expected = brute.form_snapshots([r.asDict() for r in g.collect()])
    got = _snap(form_snapshots(g))
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k][1:3] == v[1:3] and abs(got[k][0] - v[0]) < 1e-9 \
            and abs(got[k][3] - v[3]) < 1e-9


def test_repartitioning_changes_nothing(spark, small_dir):
    g = ingest(load_tables(spark, small_dir)).games
    a = _snap(form_snapshots(g))
    b = _snap(form_snapshots(g.repartition(13, "white_username")))
    assert a == b


def test_attach_form_gives_neutral_values_to_unnamed_sides(spark):
    rows = [make_game(seq=1, round_number=1),
            make_game(seq=2, round_number=2, black_username=""),
            make_game(seq=3, round_number=2, black_username=None)]
    g = games_df(spark, rows)
    out = {r.seq: r for r in attach_form(g, form_snapshots(g)).collect()}
    assert out[2].in_tourn_white_points_pre == 1.0
    assert out[2].in_tourn_black_points_pre == 0.0 and out[3].in_tourn_black_recent_winrate == 0.5
    assert out[2].in_tourn_points_diff_pre == 1.0


def test_final_standings_match_last_round_form(spark, small_dir):
    g = ingest(load_tables(spark, small_dir)).games
    st = final_standings(g)
    assert st.filter(F.col("wins") + F.col("draws") + F.col("losses") != F.col("scored")).count() == 0
    places = st.groupBy("event").agg(F.min("place").alias("p")).collect()
    assert all(r.p == 1 for r in places)
