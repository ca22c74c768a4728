"""Whole jobs over three small made-up events, with results worked out by hand.

Each event has the same four games: two wins, a draw and a loss for White. The last
event has one more win, whose White has no rating.
"""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer

from rookery.jobs import dataset_jobs, model_jobs
from rookery.jobs.common import Workspace
from rookery.operators.models import ModelSpec
from rookery.plans import experiments
from rookery.sources.tables import SCHEMAS

GAMES = [("Ann", 2000, "win", "Bo", 1900, "resigned"), ("Cy", 1800, "timeout", "ANN", 2000, "win"),
         ("Bo", 1900, "agreed", "Cy", 1800, "agreed"), ("Di", 1700, "win", "Ann", 2000, "checkmated")]
POOLED, TEMPORAL = "pooled_75-25", "temporal_holdout__test_e3"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("made-up")
    start = datetime(2024, 1, 1)
    feed = []
    for e in (1, 2, 3):
        for board, (white, wr, wc, black, br, bc) in enumerate(GAMES + [("Ed", None, "win", "Bo", 1900, "resigned")] * (e == 3), 1):
            ended = start + timedelta(days=e, minutes=board)
            game = (f"g/{e}/{board}", f"u{e}{board}", "chess", "blitz", "180", True, ended, None, None, (white, wr, wc), (black, br, bc))
            feed.append((10 * e + board, f"e{e}", board, 1, 1, ended, game))
    rows = {"meet_registry": [(e, f"e{e}", f"s{e}", start + timedelta(days=e), "swiss", "feed", 5) for e in (1, 2, 3)],
            "game_feed": feed, "api_docs": [], "fair_play_notices": []}
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows[name], schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_split_profile(spark, tables):
    rows = {r.split: tuple(r)[1:] for r in model_jobs.split_profile(spark, tables).collect()}
    assert rows == {POOLED: (13, 7, 3, 3, 9, 3), TEMPORAL: (13, 7, 3, 3, 8, 4)}


def test_fit_evaluate(spark, tables):
    """Half of the training games are wins; the others are shared equally."""
    value = {r.metric: r.value for r in model_jobs.fit_evaluate(spark, tables, "prior").collect()}
    assert value["accuracy"] == 0.5 and value["recall_win"] == 1.0 and value["recall_draw"] == 0.0
    assert value["log_loss"] == pytest.approx((2 * math.log(2) + 2 * math.log(4)) / 4)
    assert [value[f"confusion_{label}_win"] for label in ("win", "draw", "loss")] == [2, 1, 1]


def test_feature_scaling(spark, tables):
    rows = {r.feature: r for r in model_jobs.feature_scaling(spark, tables).collect()}
    assert len(rows) == 16
    assert (rows["white_rating"].mean, rows["white_rating"].std) == pytest.approx((1850, math.sqrt(12500)))
    assert (rows["rating_diff"].mean, rows["rating_diff"].scale) == pytest.approx((-75, math.sqrt(31875)))


def test_custom_feature_blocks(spark, tables):
    rows = dataset_jobs.custom_feature_blocks(spark, tables)
    assert rows.columns[20:] == ["rating_band", "white_prior_events", "black_prior_events"]
    got = {r.game_url: tuple(r)[20:] for r in rows.collect()}
    assert got["g/1/1"] == (1900, 0, 0) and got["g/3/4"] == (1800, 2, 2) and got["g/3/5"] == (None, 0, 2)


def test_a_users_own_model_takes_part_in_the_comparison(spark, tables):
    """It calls every game a draw."""
    def train(rows, features):
        assert features == ["rating_diff"] and rows.count() in (8, 9)
        return PipelineModel([SQLTransformer(statement="SELECT *, 0D AS proba_win, 1D AS proba_draw, 0D AS proba_loss FROM __THIS__")])

    ws = Workspace(spark, tables)
    runs = experiments.run_grid([ModelSpec("drawish", "Always a draw", ("rating_diff",), train)], ws.splits.union(), ws.splits.names)
    rows = {r.split: r for r in experiments.evaluate_runs(runs).collect()}
    assert set(rows) == {POOLED, TEMPORAL}
    assert rows[TEMPORAL].accuracy == 0.25 and rows[TEMPORAL].recall_draw == 1.0


def test_estimates_are_exact_on_few_rows(spark, tables):
    players = {r.event: r.players for r in dataset_jobs.approx_distinct_players(spark, tables).collect()}
    assert players == {"e1": 4, "e2": 4, "e3": 5}
    gaps = [r.value for r in dataset_jobs.approx_rating_gap_quantiles(spark, tables).orderBy("q").collect()]
    assert gaps == [-300, -300, -200, -200, -200, 100, 100, 100, 100]
