from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from rookery.functions.outcomes import SORTED_LABELS
from rookery.operators.models import (balanced_weights, logistic_trainer,
                                      predict, train_majority, train_prior)


def _rows(n=300, seed=3):
    rng = np.random.default_rng(seed)
    x1 = rng.normal(size=n) * 50 + 10
    x2 = rng.normal(size=n)
    z = 0.03 * x1 + 0.8 * x2 + rng.normal(size=n)
    lab = np.where(z > 0.9, "win", np.where(z < -0.2, "loss", "draw"))
    return [(float(a), float(b), str(c)) for a, b, c in zip(x1, x2, lab)]


@pytest.fixture(scope="module")
def train(spark):
    return spark.createDataFrame(_rows(), "x1 double, x2 double, label string").cache()


def _objective_gradient(model, rows, weights, C=1.0):
    """Gradient of sum_i w_i * -ln p(y_i) + |W|^2 / (2C) with respect to the
    standardised-feature weights and intercepts, at the fitted model."""
    lr = model.stages[-1]
    W = lr.coefficientMatrix.toArray()
    b = lr.interceptVector.toArray()
    X = np.array([[r[0], r[1]] for r in rows])
    X = (X - X.mean(axis=0)) / X.std(axis=0)
    y = np.array([SORTED_LABELS.index(r[2]) for r in rows])
    w = np.array([weights[r[2]] if weights else 1.0 for r in rows])
    logits = X @ W.T + b
    p = np.exp(logits - logits.max(axis=1, keepdims=True))
    p /= p.sum(axis=1, keepdims=True)
    onehot = np.eye(3)[y]
    gW = ((p - onehot) * w[:, None]).T @ X + W / C
    gb = ((p - onehot) * w[:, None]).sum(axis=0)
    return np.abs(gW).max(), np.abs(gb).max()


@pytest.mark.parametrize("balanced", [False, True])
def test_logistic_reaches_the_stated_optimum(spark, train, balanced):
    rows = _rows()
    model = logistic_trainer(balanced=balanced)(train, ["x1", "x2"])
    counts = {}
    for r in rows:
        counts[r[2]] = counts.get(r[2], 0) + 1
    gw, gb = _objective_gradient(model, rows, balanced_weights(counts) if balanced else None)
    assert gw < 1e-3 and gb < 1e-3


def test_dependent_features_need_few_passes(spark):
    # The third feature is the difference of the others, and the fourth nearly one of them.
    rows = [(a, b, a - b, a + 3 * b * b, y) for a, b, y in _rows(5000)]
    names = ["x1", "x2", "x3", "x4"]
    data = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in names) + ", label string")
    model = logistic_trainer()(data, names)
    assert model.stages[-1].summary.totalIterations < 40
    p = np.array([[r[f"proba_{label}"] for label in SORTED_LABELS] for r in predict(model, data).collect()])
    x = np.array([r[:4] for r in rows])
    x = (x - x.mean(0)) / x.std(0)
    left = (np.eye(3)[[SORTED_LABELS.index(r[4]) for r in rows]] - p).T @ x
    # At the optimum these are the weights, and with them come the same probabilities.
    logits = x @ left.T
    gaps = np.log(p) - logits
    gaps -= gaps.mean(1, keepdims=True)
    assert np.abs(gaps - gaps.mean(0)).max() < 1e-3


def test_balanced_weights_sum_to_n():
    counts = {"win": 50, "loss": 40, "draw": 10}
    w = balanced_weights(counts)
    assert abs(sum(counts[k] * w[k] for k in counts) - 100) < 1e-9
    assert abs(w["draw"] - 100 / 30) < 1e-12


def test_baselines(spark, train):
    maj = predict(train_majority(train, []), train).select(
        "y_pred", "proba_win", "proba_draw", "proba_loss").distinct().collect()
    counts = {r.label: r["count"] for r in train.groupBy("label").count().collect()}
    top = sorted(counts, key=lambda k: (-counts[k], k))[0]
    assert len(maj) == 1 and maj[0].y_pred == top and maj[0][f"proba_{top}"] == 1.0
    pri = predict(train_prior(train, []), train).first()
    n = sum(counts.values())
    for lab in ("win", "draw", "loss"):
        assert abs(pri[f"proba_{lab}"] - counts.get(lab, 0) / n) < 1e-12


def test_majority_tie_goes_to_the_alphabetically_first(spark):
    df = spark.createDataFrame([("win",), ("loss",)], "label string")
    assert predict(train_majority(df, []), df).first().y_pred == "loss"


def test_probabilities_sum_to_one_and_reload_predicts_the_same(spark, train, tmp_path):
    model = logistic_trainer()(train, ["x1", "x2"])
    before = predict(model, train).orderBy("x1").collect()
    assert all(abs(r.proba_win + r.proba_draw + r.proba_loss - 1) < 1e-9 for r in before)
    model.write().overwrite().save(str(tmp_path / "m"))
    after = predict(PipelineModel.load(str(tmp_path / "m")), train).orderBy("x1").collect()
    assert [r.y_pred for r in before] == [r.y_pred for r in after]
    assert max(abs(a.proba_draw - b.proba_draw) for a, b in zip(before, after)) < 1e-12
