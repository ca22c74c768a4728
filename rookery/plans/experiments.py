"""Fit, score, evaluate and record model runs.

A run is one model fitted on one split's training part and scored on its test
part.  Fits are submitted concurrently (each is a series of distributed
jobs); only coefficients and trees reach the driver.  Predictions of all runs
are written once and evaluated together in one grouped aggregation.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rookery.operators.metrics import (METRIC_NAMES, confusion_matrix, evaluate,
                                      metrics_long)
from rookery.operators.models import ModelSpec, predict

PREDICTION_IDS = ["event", "round_number", "group_number", "game_url"]
PREDICTION_COLUMNS = (["split"] + PREDICTION_IDS
                      + ["y_true", "y_pred", "proba_win", "proba_draw", "proba_loss"])

COMPARE_COLUMNS = ["run_id", "model", "split", "accuracy", "balanced_accuracy", "macro_f1",
                   "weighted_f1", "recall_draw", "log_loss"]


@dataclass(frozen=True)
class Run:
    model_name: str
    split: str
    model: PipelineModel
    predictions: DataFrame   # PREDICTION_COLUMNS + model
    n_train: int
    n_test: int


def split_parts(split_rows: DataFrame, split: str) -> tuple[DataFrame, DataFrame]:
    rows = split_rows.filter(F.col("split") == split)
    return rows.filter(F.col("part") == "train"), rows.filter(F.col("part") == "test")


def score(model: PipelineModel, test: DataFrame, split: str, model_name: str) -> DataFrame:
    scored = predict(model, test)
    return scored.select(
        F.lit(split).alias("split"), *PREDICTION_IDS,
        F.col("label").alias("y_true"), "y_pred", "proba_win", "proba_draw",
        "proba_loss").withColumn("model", F.lit(model_name))


def fit_run(spec: ModelSpec, split_rows: DataFrame, split: str) -> Run:
    train, test = split_parts(split_rows, split)
    model = spec.fit(train)
    preds = score(model, test, split, spec.name)
    return Run(spec.name, split, model, preds, train.count(), test.count())


def run_grid(specs: list[ModelSpec], split_rows: DataFrame, splits: list[str],
             parallelism: int = 12) -> list[Run]:
    """Fit every (model, split) pair, up to ``parallelism`` at a time."""
    tasks = [(s, sp) for sp in splits for s in specs]
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(tasks)))) as pool:
        return list(pool.map(lambda t: fit_run(t[0], split_rows, t[1]), tasks))


def union_predictions(runs: list[Run]) -> DataFrame:
    out = runs[0].predictions
    for r in runs[1:]:
        out = out.unionByName(r.predictions)
    return out


def run_name(model: str, split: str) -> str:
    return f"{model}__{split}"


def comparison(report: DataFrame, experiment: str) -> DataFrame:
    """Headline metrics per (model, split)."""
    return report.select(
        F.concat_ws(":", F.lit(experiment), F.col("model"), F.col("split")).alias("run_id"),
        "model", "split", "accuracy", "balanced_accuracy", "macro_f1", "weighted_f1",
        F.col("recall_draw"), "log_loss")


def leaderboard(compare: DataFrame) -> DataFrame:
    """Models ranked by ascending log loss within each split (ties by name)."""
    w = Window.partitionBy("split").orderBy(F.col("log_loss").asc_nulls_last(), "model")
    return compare.select("split", "model", "log_loss", "accuracy",
                          F.row_number().over(w).cast("int").alias("rank"))


def write_predictions(spark: SparkSession, runs: list[Run], root: str, experiment: str) -> DataFrame:
    """Write the predictions table and return its rows.  Evaluation reads them
    instead of scoring the test rows again."""
    path = f"{root}/predictions"
    preds = union_predictions(runs)
    preds.select(F.lit(experiment).alias("experiment"), "*").write.mode("overwrite") \
        .partitionBy("experiment", "split", "model").parquet(path)
    # The declared types: partition names alone could be taken for numbers.
    return spark.read.schema(preds.schema.add("experiment", "string")).parquet(path).select(*preds.columns)


def write_run_log(spark: SparkSession, runs: list[Run], preds: DataFrame, report: DataFrame,
                  root: str, experiment: str, dataset_meta: dict,
                  params: dict[str, dict] | None = None) -> dict[str, str]:
    """Write runs, metrics and confusion tables beside the predictions ``preds``,
    partitioned by experiment, split and model, and save every fitted model.
    Returns the table paths."""
    paths = {name: f"{root}/{name}" for name in ("runs", "metrics", "confusion",
                                                 "predictions", "models")}
    run_rows = []
    for r in runs:
        run_rows.append((experiment, run_name(r.model_name, r.split), r.model_name, r.split,
                         json.dumps({**(params or {}).get(r.model_name, {}),
                                     **dataset_meta, "n_train": r.n_train,
                                     "n_test": r.n_test}, sort_keys=True, default=str),
                         f"{paths['models']}/{run_name(r.model_name, r.split)}"))
    runs_df = spark.createDataFrame(
        run_rows, "experiment string, run_name string, model string, split string, "
                  "params string, model_path string")
    runs_df.write.mode("overwrite").partitionBy("experiment", "split", "model") \
        .parquet(paths["runs"])
    long = metrics_long(report, ["model", "split"])
    tagged = F.lit(experiment).alias("experiment")
    long.select(tagged, F.concat_ws("__", "model", "split").alias("run_name"),
                "model", "split", "metric", "value") \
        .write.mode("overwrite").partitionBy("experiment", "split", "model") \
        .parquet(paths["metrics"])
    confusion_matrix(preds, ["model", "split"]).select(tagged, "*") \
        .write.mode("overwrite").partitionBy("experiment", "split", "model") \
        .parquet(paths["confusion"])
    for r in runs:
        r.model.write().overwrite().save(f"{paths['models']}/{run_name(r.model_name, r.split)}")
    return paths


def model_params(spec: ModelSpec) -> dict:
    return {f"hp_{k}": v for k, v in spec.params.items()} | {
        "features": list(spec.features), "description": spec.description}


def evaluate_runs(runs: list[Run]) -> DataFrame:
    return evaluate(union_predictions(runs), ["model", "split"])


__all__ = ["Run", "fit_run", "run_grid", "evaluate_runs", "comparison", "leaderboard",
           "write_predictions", "write_run_log", "score", "split_parts", "model_params", "METRIC_NAMES",
           "COMPARE_COLUMNS", "PREDICTION_COLUMNS"]
