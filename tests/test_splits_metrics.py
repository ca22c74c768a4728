from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from rookery.operators import metrics as M
from rookery.operators.splits import (SplitError, approx_pooled_split, complete_cases,
                                      label_quotas, pooled_split, temporal_split)


def _frame(spark, n=301, seed=1):
    rng = random.Random(seed)
    labels = ["win"] * 5 + ["loss"] * 4 + ["draw"]
    rows = [(f"E{rng.randrange(3)}", rng.randrange(1, 12), i, rng.choice(labels),
             rng.random()) for i in range(n)]
    rows += rows[:7]  # exact duplicate rows stay in the data
    return spark.createDataFrame(rows, "event string, round_number int, game int, "
                                       "label string, x double")


def test_pooled_split_is_exact_stratified_and_complete(spark):
    df = _frame(spark)
    out = pooled_split(df, 0.25, 42)
    n = df.count()
    counts = {r.label: r["count"] for r in df.groupBy("label").count().collect()}
    test = {r.label: r["count"] for r in
            out.filter(F.col("part") == "test").groupBy("label").count().collect()}
    assert sum(test.values()) == math.ceil(n * 0.25)
    for lab, m in counts.items():
        assert abs(test.get(lab, 0) - m * 0.25) < 1
    assert out.count() == n
    assert out.select("split").distinct().collect()[0][0] == "pooled_75-25"
    assert df.exceptAll(out.drop("split", "part")).count() == 0


def test_pooled_split_ignores_partitioning_and_depends_on_seed(spark):
    df = _frame(spark)
    a = pooled_split(df, 0.25, 42).filter("part = 'test'").drop("split", "part")
    b = pooled_split(df.repartition(7), 0.25, 42).filter("part = 'test'").drop("split", "part")
    c = pooled_split(df, 0.25, 7).filter("part = 'test'").drop("split", "part")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.exceptAll(c).count() > 0


def test_quotas_round_by_largest_remainder():
    q = label_quotas({"win": 5, "loss": 3, "draw": 1}, 0.25)
    assert q == {"win": 1, "loss": 1, "draw": 1}
    assert label_quotas({"a": 10}, 0.29) == {"a": 3}


def test_approx_split_is_near_the_target(spark):
    df = _frame(spark, n=4000)
    out = approx_pooled_split(df, 0.25, 42)
    for r in out.groupBy("label").agg(F.count(F.lit(1)).alias("m"),
                                      F.count_if(F.col("part") == "test").alias("t")).collect():
        assert abs(r.t - 0.25 * r.m) <= 4 * math.sqrt(r.m) + 1


def test_temporal_split_holds_out_the_latest_events(spark):
    df = spark.createDataFrame([("2026-02-01", 1), ("2026-03-01", 2), ("2026-04-01", 3)],
                               "event string, x int")
    out = {r.event: r.part for r in temporal_split(df).collect()}
    assert out == {"2026-02-01": "train", "2026-03-01": "train", "2026-04-01": "test"}
    two = temporal_split(df, 5).select("split").first()[0]
    assert two == "temporal_holdout__test_2026-03-01,2026-04-01"
    with pytest.raises(SplitError):
        temporal_split(df.filter("x = 1"))


def test_complete_cases_drop_null_and_nan(spark):
    df = spark.createDataFrame([("win", 1.0), ("win", None), ("win", float("nan")), (None, 1.0)],
                               "label string, f double")
    assert complete_cases(df, ["f"]).count() == 1


def _brute_metrics(rows):
    labels = ["win", "draw", "loss"]
    n = len(rows)
    out = {"accuracy": sum(t == p for t, p, *_ in rows) / n if n else 0.0}
    f1s, recalls_present, support = {}, [], {}
    for lab in labels:
        tp = sum(t == lab and p == lab for t, p, *_ in rows)
        pred = sum(p == lab for _, p, *_ in rows)
        sup = sum(t == lab for t, *_ in rows)
        prec = tp / pred if pred else 0.0
        rec = tp / sup if sup else 0.0
        f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
        out.update({f"precision_{lab}": prec, f"recall_{lab}": rec, f"f1_{lab}": f1})
        f1s[lab], support[lab] = f1, sup
        if sup:
            recalls_present.append(rec)
    out["balanced_accuracy"] = sum(recalls_present) / len(recalls_present)
    out["macro_f1"] = sum(f1s.values()) / 3
    out["weighted_f1"] = sum(f1s[k] * support[k] for k in labels) / sum(support.values())
    losses = []
    for t, _, pw, pd, pl in rows:
        p = {"win": pw, "draw": pd, "loss": pl}
        clipped = {k: min(max(v, 1e-15), 1.0) for k, v in p.items()}
        losses.append(-math.log(clipped[t] / sum(clipped.values())))
    out["log_loss"] = sum(losses) / n
    return out


def test_metrics_match_the_definitions(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(200):
        t = rng.choice(["win", "win", "loss", "loss"])  # draw never true
        p = rng.choice(["win", "loss", "draw"])
        a, b = rng.random(), rng.random()
        probs = sorted([0.0, a, 1.0])  # some rows put probability 0 on the truth
        rows.append((t, p, probs[1] - probs[0], probs[2] - probs[1], 1.0 - (probs[2] - probs[0])))
    df = spark.createDataFrame(rows, "y_true string, y_pred string, proba_win double, "
                                     "proba_draw double, proba_loss double") \
        .withColumn("model", F.lit("m"))
    got = M.evaluation_report(df, ["model"]).first().asDict()
    expected = _brute_metrics(rows)
    for k, v in expected.items():
        assert abs(got[k] - v) < 1e-9, k


def test_confusion_matrix_is_zero_filled(spark):
    df = spark.createDataFrame([("win", "win"), ("win", "loss"), ("loss", "loss")],
                               "y_true string, y_pred string").withColumn("model", F.lit("m"))
    rows = M.confusion_matrix(df, ["model"]).orderBy("row_pos").collect()
    assert [(r.true_label, r.pred_win, r.pred_draw, r.pred_loss) for r in rows] == \
        [("win", 1, 0, 1), ("draw", 0, 0, 0), ("loss", 0, 0, 1)]
    per = {r.label: r for r in M.per_class_metrics(df, ["model"]).collect()}
    assert per["draw"].precision == 0.0 and per["draw"].support == 0
