"""Calibration, model choice and the two-stage model on made-up rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from rookery.operators.models import predict, two_stage_trainer

LABELS = np.array(["draw", "loss", "win"])


@pytest.fixture(scope="module")
def scored(spark):
    draw = np.random.default_rng(2)
    p = np.round(draw.dirichlet([1, 2, 2], 400), 2)
    label = LABELS[(p.cumsum(1) < draw.random((400, 1)) ** 1.5).sum(1).clip(max=2)]
    rows = [(str(y), *map(float, v)) for y, v in zip(label, p)]
    return spark.createDataFrame(rows, "label string, proba_draw double, proba_loss double, proba_win double")


def pooled(x, y):
    """Non-decreasing means by pooling neighbours, the plain way."""
    blocks = [[v, (y[x == v]).sum(), (x == v).sum()] for v in np.unique(x)]
    merged = []
    for _, total, n in blocks:
        merged.append([total, n, 1])
        while len(merged) > 1 and merged[-2][0] / merged[-2][1] >= merged[-1][0] / merged[-1][1]:
            total, n, width = merged.pop()
            merged[-1] = [merged[-1][0] + total, merged[-1][1] + n, merged[-1][2] + width]
    return dict(zip(np.unique(x), np.repeat([t / n for t, n, _ in merged], [w for _, _, w in merged])))


def test_two_stages_meet_their_gradient_conditions(spark, tmp_path):
    draw = np.random.default_rng(3)
    x = draw.normal(size=(300, 2))
    label = np.where(np.abs(x[:, 0]) + draw.normal(size=300) < 0.4, "draw", np.where(x[:, 1] + draw.normal(size=300) > 0, "win", "loss"))
    rows = spark.createDataFrame([(str(y), *map(float, v)) for y, v in zip(label, x)], "label string, a double, b double")
    model = two_stage_trainer()(rows, ["a", "b"])
    model.write().save(str(tmp_path / "m"))
    got = predict(PipelineModel.load(str(tmp_path / "m")), rows).toPandas()
    assert np.allclose(got.proba_draw + got.proba_win + got.proba_loss, 1)
    z = (got[["a", "b"]].to_numpy() - x.mean(0)) / x.std(0)
    for fit, part, outcome in zip([s for s in model.stages if isinstance(s, LogisticRegressionModel)], [got.label != "", got.label != "draw"], ["draw", "win"]):
        weights = fit.coefficients.toArray()
        left = 1 / (1 + np.exp(-(z[part] @ weights + fit.intercept))) - (got.label[part] == outcome)
        assert abs(left.sum()) < 1e-2 and np.abs(left.to_numpy() @ z[part] + weights).max() < 1e-2
    undrawn = rows.filter("label = 'win'")
    sure = predict(two_stage_trainer()(undrawn, ["a", "b"]), rows)
    assert sure.filter("proba_win != 1 or y_pred != 'win'").count() == 0
