"""Split, model, evaluation and experiment jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rookery.jobs.common import Workspace
from rookery.operators import metrics as M
from rookery.operators import splits as S
from rookery.operators.models import (ModelSpec, default_model_specs, predict, train_majority,
                                      train_prior)
from rookery.plans import experiments as X
from rookery.plans.dataset import DATASET_TYPES
from rookery.session import work_path
from rookery.sources.files import load_dataset, write_dataset
from rookery.sources.tables import tables_version

EXPERIMENT = "outcome-models"


# --- splits -----------------------------------------------------------------

def pooled_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact stratified 75/25 split of the complete cases (seed 42)."""
    return S.pooled_split(Workspace(spark, tables_dir).modeling, 0.25, 42)


def approx_pooled_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded Bernoulli 75/25 split of the complete cases."""
    rows = Workspace(spark, tables_dir).modeling
    return S.approx_pooled_split(rows, 0.25, 42).select(
        "event", "round_number", "group_number", "game_url", "label", "split", "part")


def temporal_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on earlier events, test on the latest event."""
    return Workspace(spark, tables_dir).temporal[1]


def default_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pooled split, then the temporal holdout when there are two or
    more events."""
    return Workspace(spark, tables_dir).splits.union()


def split_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dataset size and classes before cleaning, and each split's sizes."""
    ws = Workspace(spark, tables_dir)
    lab = F.col("label")
    before = ws.dataset.rows.agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(lab == "win").alias("n_win"),
        F.count_if(lab == "draw").alias("n_draw"), F.count_if(lab == "loss").alias("n_loss")
    ).first()
    parts = ws.splits.union().groupBy("split").agg(
        F.count_if(F.col("part") == "train").alias("n_train"),
        F.count_if(F.col("part") == "test").alias("n_test"))
    return parts.select(
        "split", *[F.lit(before[c]).cast("bigint").alias(c)
                   for c in ("n_rows", "n_win", "n_draw", "n_loss")],
        "n_train", "n_test")


# --- training statistics ------------------------------------------------------

def _temporal_train(ws: Workspace) -> DataFrame:
    return ws.temporal[1].filter(F.col("part") == "train")


def feature_scaling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, population deviation and scale of every feature over the
    temporal split's training rows."""
    ws = Workspace(spark, tables_dir)
    feats = ws.dataset.features
    train = _temporal_train(ws)
    stats = train.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(feats)],
                      *[F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}")
                        for i, c in enumerate(feats)])
    rows = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"m{i}").alias("mean"),
                              F.col(f"s{i}").alias("std")) for i, c in enumerate(feats)])
    out = stats.select(F.inline(rows))
    return out.withColumn("scale", F.when(F.col("std") == 0, F.lit(1.0)).otherwise(F.col("std")))


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balanced weights n / (k * n_label) over the temporal training labels."""
    train = _temporal_train(Workspace(spark, tables_dir))
    counts = train.groupBy("label").agg(F.count(F.lit(1)).alias("n_label"))
    # At most three rows: the global window spans labels, not games.
    every = Window.partitionBy()
    return counts.select(
        "label", "n_label",
        (F.sum("n_label").over(every) / (F.count(F.lit(1)).over(every) * F.col("n_label")))
        .alias("weight"))


# --- single models on the temporal holdout -----------------------------------------

def _spec(ws: Workspace, name: str) -> ModelSpec:
    return {s.name: s for s in default_model_specs(ws.dataset.features)}[name]


def temporal_predictions(ws: Workspace, spec: ModelSpec) -> DataFrame:
    name, rows = ws.temporal
    run = X.fit_run(spec, rows, name)
    return run.predictions.select(*X.PREDICTION_COLUMNS)


def model_majority(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = Workspace(spark, tables_dir)
    return temporal_predictions(ws, _spec(ws, "majority"))


def model_prior(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = Workspace(spark, tables_dir)
    return temporal_predictions(ws, _spec(ws, "prior"))


def model_elo(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = Workspace(spark, tables_dir)
    return temporal_predictions(ws, _spec(ws, "elo"))


def model_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = Workspace(spark, tables_dir)
    return temporal_predictions(ws, _spec(ws, "logistic"))


def model_logistic_balanced(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = Workspace(spark, tables_dir)
    return temporal_predictions(ws, _spec(ws, "logistic_balanced"))


def model_boosted(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = Workspace(spark, tables_dir)
    return temporal_predictions(ws, _spec(ws, "boosted"))


# --- metrics of the two baselines ------------------------------------------------

def baseline_predictions(ws: Workspace) -> DataFrame:
    name, rows = ws.temporal
    train, test = X.split_parts(rows, name)
    out = None
    for label, trainer in (("majority", train_majority), ("prior", train_prior)):
        p = X.score(trainer(train, []), test, name, label)
        out = p if out is None else out.unionByName(p)
    return out


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.confusion_matrix(baseline_predictions(Workspace(spark, tables_dir)), ["model"])


def evaluation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.evaluation_report(baseline_predictions(Workspace(spark, tables_dir)), ["model"])


def _one_metric(name: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return evaluation_report(spark, tables_dir).select("model", name)
    job.__name__ = name
    job.__doc__ = f"{name} of the majority and prior baselines on the temporal test rows."
    return job


accuracy = _one_metric("accuracy")
balanced_accuracy = _one_metric("balanced_accuracy")
macro_f1 = _one_metric("macro_f1")
weighted_f1 = _one_metric("weighted_f1")
log_loss = _one_metric("log_loss")


def per_class_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.per_class_metrics(baseline_predictions(Workspace(spark, tables_dir)), ["model"])


# --- experiments ----------------------------------------------------------------

def run_experiment(ws: Workspace, specs: list[ModelSpec], root: str,
                   experiment: str = EXPERIMENT) -> tuple[DataFrame, list[X.Run], dict]:
    """Fit all specs on all default splits, evaluate, write the split rows and the
    run log and save the models.  Returns (comparison, runs, table paths)."""
    # Every fit reads its rows several times: written, they are split only once.
    ws.splits.union().write.mode("overwrite").parquet(f"{root}/splits")
    runs = X.run_grid(specs, ws.spark.read.parquet(f"{root}/splits"), ws.splits.names)
    preds = X.write_predictions(ws.spark, runs, root, experiment)
    report = M.evaluate(preds, ["model", "split"]).persist()
    lab = F.col("label")
    meta_row = ws.dataset.rows.agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(lab == "win").alias("n_win"),
        F.count_if(lab == "draw").alias("n_draw"), F.count_if(lab == "loss").alias("n_loss")
    ).first()
    meta = {f"dataset_{k}": v for k, v in meta_row.asDict().items()}
    params = {s.name: X.model_params(s) for s in specs}
    paths = X.write_run_log(ws.spark, runs, preds, report, root, experiment, meta, params)
    compare = X.comparison(report, experiment)
    compare.write.mode("overwrite").parquet(f"{root}/comparison")
    X.leaderboard(compare).write.mode("overwrite").parquet(f"{root}/leaderboard")
    report.unpersist()
    return ws.spark.read.parquet(f"{root}/comparison"), runs, paths


@dataclass(frozen=True)
class FinishedExperiment:
    """Written results of one experiment: run-log tables, comparison,
    leaderboard, the split rows and the saved models."""

    root: str
    paths: dict

    def table(self, name: str) -> str:
        return self.paths.get(name, f"{self.root}/{name}")


# Experiments finished in this application, by the version of the tables.  Later
# jobs over unchanged tables read the written results instead of fitting the same
# grid again; changed tables are fitted anew.
_FINISHED: dict[tuple, FinishedExperiment] = {}


def default_experiment(spark: SparkSession, tables_dir: str) -> FinishedExperiment:
    """The six default models on the default splits, run once per session."""
    key = (spark.sparkContext.applicationId, EXPERIMENT, *tables_version(
        spark, tables_dir, ["meet_registry", "api_docs", "game_feed", "fair_play_notices"]))
    done = _FINISHED.get(key)
    if done is None:
        ws = Workspace(spark, tables_dir)
        root = work_path(spark, "experiment")
        _, _, paths = run_experiment(ws, default_model_specs(ws.dataset.features), root)
        done = FinishedExperiment(root, paths)
        _FINISHED[key] = done
    return done


def train_compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six models on the pooled and temporal splits: headline test metrics.
    Writes the run log, saves every model and ranks them per split."""
    done = default_experiment(spark, tables_dir)
    return spark.read.parquet(done.table("comparison")).select(*X.COMPARE_COLUMNS)


def leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Models ranked by ascending log loss within each split."""
    done = default_experiment(spark, tables_dir)
    return spark.read.parquet(done.table("leaderboard")).select(
        "split", "model", "log_loss", "accuracy", "rank")


def run_log_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The metrics table of the run log: one row per run and metric."""
    done = default_experiment(spark, tables_dir)
    return spark.read.parquet(done.table("metrics")).filter(
        ~F.col("metric").startswith("confusion_")).select(
        "experiment", "run_name", "model", "split", "metric", "value")


def fit_evaluate(spark: SparkSession, tables_dir: str, model: str = "logistic",
                 split: str | None = None) -> DataFrame:
    """One model fitted on one split: metric rows and confusion counts."""
    ws = Workspace(spark, tables_dir)
    name = split or ws.temporal[0]
    spec = _spec(ws, model)
    run = X.fit_run(spec, ws.splits.union(), name)
    report = M.evaluate(run.predictions, ["model", "split"])
    return M.metrics_long(report, ["model", "split"])


def score_saved_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reload every model the experiment saved and score its split's test
    rows with the reloaded model."""
    done = default_experiment(spark, tables_dir)
    split_rows = spark.read.parquet(done.table("splits"))
    runs = spark.read.parquet(done.table("runs")).select("model", "split", "model_path") \
        .orderBy("split", "model").collect()
    out = None
    for r in runs:
        _, test = X.split_parts(split_rows, r.split)
        scored = predict(PipelineModel.load(r.model_path), test).select(
            F.lit(r.model).alias("model"), F.lit(r.split).alias("split"), "event",
            "game_url", F.col("label").alias("y_true"), "y_pred", "proba_win",
            "proba_draw", "proba_loss")
        out = scored if out is None else out.unionByName(scored)
    return out


def custom_model_specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The comparison grid with user-defined models and feature subsets:
    ratings-only and form-only logistic models beside the prior baseline."""
    from rookery.operators.models import logistic_trainer
    ws = Workspace(spark, tables_dir)
    specs = [
        ModelSpec("prior", "Training class shares", tuple(ws.dataset.features),
                  train_prior, {"strategy": "prior"}),
        ModelSpec("ratings_logistic", "Logistic regression on rating columns only",
                  ("white_rating", "black_rating", "rating_diff", "abs_rating_diff",
                   "mean_rating", "elo_expected_white"), logistic_trainer(),
                  {"C": 1.0, "subset": "ratings"}),
        ModelSpec("form_logistic", "Logistic regression on in-tournament form only",
                  ("round_number", "in_tourn_white_points_pre", "in_tourn_black_points_pre",
                   "in_tourn_points_diff_pre", "in_tourn_white_streak",
                   "in_tourn_black_streak", "in_tourn_white_recent_winrate",
                   "in_tourn_black_recent_winrate"), logistic_trainer(C=0.5),
                  {"C": 0.5, "subset": "form"}),
    ]
    compare, _, _ = run_experiment(ws, specs, work_path(spark, "custom-experiment"),
                                   experiment="custom-models")
    return compare.select(*X.COMPARE_COLUMNS)


def export_dataset_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the dataset as Parquet and as CSV (chosen by suffix) and load the
    CSV copy back with the declared types."""
    ws = Workspace(spark, tables_dir)
    root = work_path(spark, "export")
    rows = ws.dataset.rows
    write_dataset(rows, f"{root}/dataset.parquet")
    back = load_dataset(spark, f"{root}/dataset.parquet")
    csv_path = write_dataset(back, f"{root}/dataset.CSV")
    schema = ", ".join(f"`{c}` {DATASET_TYPES[c]}" for c in rows.columns)
    return load_dataset(spark, csv_path, schema)
