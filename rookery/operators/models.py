"""Outcome classifiers as MLlib pipelines.

Every fitted model is a ``PipelineModel`` of persistable stages, so all of them are
saved, loaded and applied alike:

* ``majority`` / ``prior`` - one ``SQLTransformer`` with the learned constants.
* ``elo`` / ``logistic`` / ``logistic_balanced`` - a ``SQLTransformer`` that
  standardises with training mean and population deviation (1 for a constant
  column), a ``VectorAssembler`` and a multinomial ``LogisticRegression``.
  The objective ``sum_i w_i * loss_i + |W|^2 / (2C)`` is MLlib's averaged form
  with ``regParam = 1 / (C * sum_i w_i)``; intercepts are not penalised.
  Features that nearly depend on each other are turned to their principal axes
  first: the objective stays, and the fit takes tens of passes instead of hundreds.
* ``boosted`` - softmax-boosted trees (``rookery.operators.boosting``), one stage
  that holds all trees.

``predict`` turns any of them into ``proba_win/draw/loss`` and ``y_pred``
(the most probable label, ties to the alphabetically first).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import PCA, SQLTransformer, VectorAssembler, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.functions.outcomes import LABELS, SORTED_LABELS
from rookery.operators.boosting import Boosting, fit_boosted


class ModelError(ValueError):
    """A model cannot be fitted on the given rows."""


#: Features depend on each other if their least axis has less than this part of the variance
#: of the greatest, and an axis with less than ``_CONSTANT`` of all variance is rounding.
_DEPENDENT, _CONSTANT = 1e-2, 1e-12

Trainer = Callable[[DataFrame, list[str]], PipelineModel]


@dataclass(frozen=True)
class ModelSpec:
    """A named model: how to fit it and on which feature columns."""

    name: str
    description: str
    features: tuple[str, ...]
    trainer: Trainer
    params: dict[str, Any] = field(default_factory=dict)

    def fit(self, train: DataFrame) -> PipelineModel:
        return self.trainer(train, list(self.features))


def label_counts(train: DataFrame, label: str = "label") -> dict[str, int]:
    """Training rows per label (a handful of rows reach the driver)."""
    counts = {r[0]: int(r[1]) for r in train.groupBy(label).count().collect()
              if r[0] is not None}
    if not counts:
        raise ModelError("no labelled training rows")
    return counts


def majority_label(counts: dict[str, int]) -> str:
    return sorted(counts, key=lambda k: (-counts[k], k))[0]


def balanced_weights(counts: dict[str, int]) -> dict[str, float]:
    """n / (k * n_label) over the k labels present."""
    n, k = sum(counts.values()), len(counts)
    return {lab: n / (k * m) for lab, m in counts.items()}


def _constant_model(probas: dict[str, float], y_pred: str) -> PipelineModel:
    cols = ", ".join(f"CAST({float(probas.get(lab, 0.0))!r} AS DOUBLE) AS proba_{lab}"
                     for lab in LABELS)
    sql = f"SELECT *, {cols}, '{y_pred}' AS y_pred FROM __THIS__"
    return PipelineModel(stages=[SQLTransformer(statement=sql)])


def train_majority(train: DataFrame, _features: list[str]) -> PipelineModel:
    counts = label_counts(train)
    top = majority_label(counts)
    return _constant_model({top: 1.0}, top)


def train_prior(train: DataFrame, _features: list[str]) -> PipelineModel:
    counts = label_counts(train)
    n = sum(counts.values())
    return _constant_model({k: v / n for k, v in counts.items()}, majority_label(counts))


def scaling_stats(train: DataFrame, features: list[str]) -> dict[str, tuple[float, float]]:
    """Training mean and population deviation (1 if 0) of each feature."""
    row = train.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}")
                      for i, c in enumerate(features)],
                    *[F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}")
                      for i, c in enumerate(features)]).first()
    stats = {}
    for i, c in enumerate(features):
        mean = row[f"m{i}"] if row[f"m{i}"] is not None else 0.0
        std = row[f"s{i}"] if row[f"s{i}"] is not None else 0.0
        stats[c] = (float(mean), float(std))
    return stats


def scaler_stage(stats: dict[str, tuple[float, float]]) -> SQLTransformer:
    parts = []
    for i, (c, (mean, std)) in enumerate(stats.items()):
        scale = std if std != 0.0 else 1.0
        parts.append(f"(CAST(`{c}` AS DOUBLE) - ({mean!r})) / ({scale!r}) AS `_z{i}`")
    return SQLTransformer(statement=f"SELECT *, {', '.join(parts)} FROM __THIS__")


def _indexed(train: DataFrame, weights: dict[str, float] | None) -> DataFrame:
    ix = F.lit(None).cast("double")
    for i, lab in enumerate(SORTED_LABELS):
        ix = F.when(F.col("label") == lab, F.lit(float(i))).otherwise(ix)
    out = train.withColumn("_label_ix", ix).withMetadata(
        "_label_ix", {"ml_attr": {"type": "nominal", "num_vals": len(SORTED_LABELS),
                                  "name": "_label_ix"}})
    if weights is not None:
        w = F.lit(None).cast("double")
        for lab, v in weights.items():
            w = F.when(F.col("label") == lab, F.lit(float(v))).otherwise(w)
        out = out.withColumn("_w", w)
    return out


def _principal_axes(data: DataFrame, width: int, strength: float) -> tuple[list[Transformer], str]:
    """Stages that turn ``_features`` to uncorrelated axes, and the column to fit on.

    A turn keeps the length of weights, so it changes no L2 penalty. Axes along which
    the rows don't differ are left out: their weights would be 0. Features stay as they
    are if they are nearly independent, or if the rows, by C times their number
    (``strength``), are too few to outweigh the penalty along every axis: then a turn
    would slow the fit down."""
    axes = PCA(k=width, inputCol="_features", outputCol="_axes").fit(data)
    share = axes.explainedVariance.toArray()
    kept = [i for i, s in enumerate(share.tolist()) if s > _CONSTANT]
    if not kept or share.min() >= _DEPENDENT * share.max() or strength * width * share[kept].min() < 1:
        return [], "_features"
    return [axes, VectorSlicer(inputCol="_axes", outputCol="_varying", indices=kept)], "_varying"


def logistic_trainer(C: float = 1.0, balanced: bool = False, max_iter: int = 1000,
                     tol: float = 1e-10) -> Trainer:
    """Standardised multinomial L2 logistic regression."""

    def train(rows: DataFrame, features: list[str]) -> PipelineModel:
        counts = label_counts(rows)
        n = sum(counts.values())
        weights = balanced_weights(counts) if balanced else None
        stats = scaling_stats(rows, features)
        scaler = scaler_stage(stats)
        assembler = VectorAssembler(inputCols=[f"_z{i}" for i in range(len(features))],
                                    outputCol="_features")
        data = assembler.transform(scaler.transform(_indexed(rows, weights)))
        turned, column = _principal_axes(data, len(features), C * n) if len(features) > 1 and n > 1 else ([], "_features")
        for stage in turned:
            data = stage.transform(data)
        lr = LogisticRegression(
            featuresCol=column, labelCol="_label_ix", family="multinomial",
            regParam=1.0 / (C * n), elasticNetParam=0.0, standardization=False,
            fitIntercept=True, maxIter=max_iter, tol=tol,
            probabilityCol="_probability", rawPredictionCol="_raw",
            predictionCol="_prediction")
        if weights is not None:
            lr = lr.setWeightCol("_w")
        return PipelineModel(stages=[scaler, assembler, *turned, lr.fit(data)])

    return train


def two_stage_trainer(C: float = 1.0, max_iter: int = 1000, tol: float = 1e-12) -> Trainer:
    """Two logistic models in a row: draw or decisive, then who won the decisive games."""

    def train(rows: DataFrame, features: list[str]) -> PipelineModel:
        scaler = scaler_stage(scaling_stats(rows, features))
        assembler = VectorAssembler(inputCols=[f"_z{i}" for i in range(len(features))], outputCol="_features")
        data = assembler.transform(scaler.transform(rows))

        def stage(part: DataFrame, outcome: str) -> LogisticRegressionModel:
            n = sum(label_counts(part).values())
            # A stage that saw one outcome only is certain of it: MLlib's intercept is then infinite.
            return LogisticRegression(
                featuresCol="_features", labelCol="_is", family="binomial", regParam=1.0 / (C * n), standardization=False,
                maxIter=max_iter, tol=tol, probabilityCol=f"_{outcome}", rawPredictionCol=f"_{outcome}_raw", predictionCol=f"_{outcome}_pred",
            ).fit(part.withColumn("_is", (F.col("label") == outcome).cast("double")))

        return PipelineModel(stages=[scaler, assembler, stage(data, "draw"), stage(data.filter("label != 'draw'"), "win")])

    return train


def boosted_trainer(settings: Boosting = Boosting()) -> Trainer:
    """Softmax-boosted trees on the unscaled features."""

    def train(rows: DataFrame, features: list[str]) -> PipelineModel:
        return PipelineModel(stages=[fit_boosted(rows, features, settings)])

    return train


def _argmax_label() -> F.Column:
    pw, pd, pl = F.col("proba_win"), F.col("proba_draw"), F.col("proba_loss")
    return (F.when((pd >= pl) & (pd >= pw), F.lit("draw"))
            .when(pl >= pw, F.lit("loss")).otherwise(F.lit("win")))


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Score ``rows``: adds proba_win, proba_draw, proba_loss and y_pred."""
    base = rows.columns
    out = model.transform(rows)
    cols = set(out.columns)
    if "_probability" in cols:
        arr = vector_to_array(F.col("_probability"))
        probas = {lab: F.when(F.size(arr) > i, arr[i]).otherwise(F.lit(0.0))
                  for i, lab in enumerate(SORTED_LABELS)}
    elif {"_draw", "_win"} <= cols:
        draw, won = (vector_to_array(F.col(c))[1] for c in ("_draw", "_win"))
        probas = {"draw": draw, "win": (1 - draw) * won, "loss": (1 - draw) * (1 - won)}
    elif all(f"proba_{lab}" in cols for lab in LABELS):
        probas = {lab: F.col(f"proba_{lab}") for lab in LABELS}
    else:
        raise ModelError("model output has no class probabilities")
    scored = out.select(*base, *[probas[lab].cast("double").alias(f"proba_{lab}")
                                 for lab in LABELS])
    return scored.withColumn("y_pred", _argmax_label())


def default_model_specs(features: list[str]) -> list[ModelSpec]:
    """The six compared models."""
    feats = tuple(features)
    return [
        ModelSpec("majority", "Most frequent training label, with certainty", feats,
                  train_majority, {"strategy": "most_frequent"}),
        ModelSpec("prior", "Training class shares as probabilities", feats,
                  train_prior, {"strategy": "prior"}),
        ModelSpec("elo", "Multinomial logistic on the standardised Elo expectation",
                  ("elo_expected_white",), logistic_trainer(),
                  {"C": 1.0, "max_iter": 1000}),
        ModelSpec("logistic", "Standardised multinomial L2 logistic regression", feats,
                  logistic_trainer(), {"C": 1.0, "max_iter": 1000}),
        ModelSpec("logistic_balanced", "Logistic regression with balanced class weights",
                  feats, logistic_trainer(balanced=True),
                  {"C": 1.0, "max_iter": 1000, "class_weight": "balanced"}),
        ModelSpec("boosted", "Softmax-boosted trees", feats, boosted_trainer(), asdict(Boosting())),
    ]
