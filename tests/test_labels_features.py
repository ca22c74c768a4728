from __future__ import annotations

import math

from pyspark.sql import functions as F

import brute
from conftest import games_df, make_game
from rookery.functions.outcomes import DRAW_CODES, LOSS_CODES, WIN_CODES, side_outcome, white_label
from rookery.functions.ratings import elo_expectation, rating_columns


def test_every_code_maps_and_unknown_codes_do_not(spark):
    codes = list(WIN_CODES + LOSS_CODES + DRAW_CODES) + ["", "Win", "win ", "bogus", None]
    df = spark.createDataFrame([(c,) for c in codes], "c string")
    got = [r[0] for r in df.select(side_outcome(F.col("c"))).collect()]
    assert got == [brute.outcome(c) for c in codes]
    assert got[:15].count("loss") == 8 and got[:15].count("draw") == 6


def test_label_from_whites_side(spark):
    pairs = [("win", "checkmated"), ("resigned", "win"), ("agreed", "agreed"),
             ("win", "win"), (None, "win"), ("win", None), ("win", "bogus"),
             ("timeout", "timeout"), ("agreed", "win"), ("50move", "repetition")]
    df = spark.createDataFrame(pairs, "w string, b string")
    got = [r[0] for r in df.select(
        white_label(side_outcome(F.col("w")), side_outcome(F.col("b")))).collect()]
    assert got == [brute.label(w, b) for w, b in pairs]
    assert got[:5] == ["win", "loss", "draw", None, None]


def test_elo_laws(spark):
    df = spark.createDataFrame([(2500, 2500), (2800, 2400), (2400, 2800), (None, 2500)],
                               "w bigint, b bigint")
    got = [r[0] for r in df.select(elo_expectation(F.col("w"), F.col("b"))).collect()]
    assert got[0] == 0.5
    assert math.isclose(got[1], 10 / 11, rel_tol=1e-12)
    assert math.isclose(got[1] + got[2], 1.0, rel_tol=1e-12)
    assert got[3] is None


def test_rating_columns(spark):
    df = spark.createDataFrame([(2600, 2500), (2400, 2500), (None, 2500)], "w bigint, b bigint")
    rows = df.select(*rating_columns(F.col("w"), F.col("b"))).collect()
    assert tuple(rows[0]) == (2600, 2500, 100, 100, 2550.0)
    assert tuple(rows[1])[2:4] == (-100, 100)
    assert tuple(rows[2]) == (None, 2500, None, None, None)


def test_round_number_is_a_feature(spark):
    from rookery.plans.dataset import build_outcome_dataset
    g = games_df(spark, [make_game(round_number=7, seq=7)])
    accounts = spark.createDataFrame([], "username string")
    ds = build_outcome_dataset(g, accounts)
    assert "round_number" in ds.features
    assert ds.rows.first().round_number == 7
