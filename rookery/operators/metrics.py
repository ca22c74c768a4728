"""Evaluation of outcome predictions.

All count-based metrics derive from one grouped aggregation of nine
conditional counts per (model, split) - the confusion matrix - and log loss
from one average over rows, so evaluating any number of runs is a single pass
over their predictions.  Zero denominators give 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookery.functions.outcomes import LABELS

PROBA_CLIP = 1e-15

METRIC_NAMES = (["accuracy", "balanced_accuracy", "macro_f1", "weighted_f1", "log_loss"]
                + [f"{m}_{lab}" for lab in LABELS for m in ("precision", "recall", "f1")])


def _div(a: Column, b: Column) -> Column:
    return F.when(b != 0, a.cast("double") / b.cast("double")).otherwise(F.lit(0.0))


def row_log_loss(y_true: Column | None = None) -> Column:
    """-ln of the clipped, renormalised probability of the true label."""
    y_true = F.col("y_true") if y_true is None else y_true
    clipped = {lab: F.least(F.greatest(F.col(f"proba_{lab}"), F.lit(PROBA_CLIP)), F.lit(1.0))
               for lab in LABELS}
    total = clipped["win"] + clipped["draw"] + clipped["loss"]
    p_true = (F.when(y_true == "win", clipped["win"])
              .when(y_true == "draw", clipped["draw"])
              .when(y_true == "loss", clipped["loss"]))
    return -F.log(p_true / total)


def confusion_counts(predictions: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key group: c_<true>_<pred> counts, n and log_loss."""
    counts = [F.count_if((F.col("y_true") == t) & (F.col("y_pred") == p)).alias(f"c_{t}_{p}")
              for t in LABELS for p in LABELS]
    has_proba = all(f"proba_{lab}" in predictions.columns for lab in LABELS)
    loss = F.avg(row_log_loss()) if has_proba else F.lit(None).cast("double")
    return predictions.groupBy(*keys).agg(
        *counts, F.count(F.lit(1)).alias("n"), loss.alias("log_loss"))


def metrics_from_counts(counts: DataFrame, keys: list[str]) -> DataFrame:
    """The fourteen metrics (plus supports) from ``confusion_counts``."""
    c = {(t, p): F.col(f"c_{t}_{p}") for t in LABELS for p in LABELS}
    out = []
    support, precision, recall, f1 = {}, {}, {}, {}
    for lab in LABELS:
        tp = c[(lab, lab)]
        predicted = c[("win", lab)] + c[("draw", lab)] + c[("loss", lab)]
        support[lab] = c[(lab, "win")] + c[(lab, "draw")] + c[(lab, "loss")]
        precision[lab] = _div(tp, predicted)
        recall[lab] = _div(tp, support[lab])
        f1[lab] = _div(2 * precision[lab] * recall[lab], precision[lab] + recall[lab])
    correct = c[("win", "win")] + c[("draw", "draw")] + c[("loss", "loss")]
    present = sum((F.when(support[lab] > 0, F.lit(1)).otherwise(F.lit(0)) for lab in LABELS),
                  F.lit(0))
    recall_present = sum((F.when(support[lab] > 0, recall[lab]).otherwise(F.lit(0.0))
                          for lab in LABELS), F.lit(0.0))
    total_support = support["win"] + support["draw"] + support["loss"]
    out += [
        _div(correct, F.col("n")).alias("accuracy"),
        _div(recall_present, present).alias("balanced_accuracy"),
        ((f1["win"] + f1["draw"] + f1["loss"]) / F.lit(3.0)).alias("macro_f1"),
        _div(sum((f1[lab] * support[lab] for lab in LABELS), F.lit(0.0)),
             total_support).alias("weighted_f1"),
        F.col("log_loss"),
    ]
    for lab in LABELS:
        out += [precision[lab].alias(f"precision_{lab}"), recall[lab].alias(f"recall_{lab}"),
                f1[lab].alias(f"f1_{lab}")]
    out += [support[lab].alias(f"support_{lab}") for lab in LABELS]
    out += [c[(t, p)].alias(f"c_{t}_{p}") for t in LABELS for p in LABELS]
    return counts.select(*keys, *out)


def evaluate(predictions: DataFrame, keys: list[str]) -> DataFrame:
    """Metrics, supports and confusion counts, one row per key group."""
    return metrics_from_counts(confusion_counts(predictions, keys), keys)


def evaluation_report(predictions: DataFrame, keys: list[str]) -> DataFrame:
    return evaluate(predictions, keys).select(*keys, *METRIC_NAMES)


def confusion_matrix(predictions: DataFrame, keys: list[str]) -> DataFrame:
    """Zero-filled 3x3 counts: one row per key group and true label, in
    display order (row_pos 1..3), with pred_win, pred_draw, pred_loss."""
    ev = evaluate(predictions, keys)
    rows = F.array(*[
        F.struct(F.lit(t).alias("true_label"), F.lit(i + 1).alias("row_pos"),
                 *[F.col(f"c_{t}_{p}").cast("bigint").alias(f"pred_{p}") for p in LABELS])
        for i, t in enumerate(LABELS)])
    return ev.select(*keys, F.inline(rows))


def per_class_metrics(predictions: DataFrame, keys: list[str]) -> DataFrame:
    """precision, recall, f1 and support of each label per key group."""
    ev = evaluate(predictions, keys)
    rows = F.array(*[
        F.struct(F.lit(lab).alias("label"), F.col(f"precision_{lab}").alias("precision"),
                 F.col(f"recall_{lab}").alias("recall"), F.col(f"f1_{lab}").alias("f1"),
                 F.col(f"support_{lab}").cast("bigint").alias("support"))
        for lab in LABELS])
    return ev.select(*keys, F.inline(rows))


def metrics_long(report: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key group and metric name (metric, value), plus nine
    ``confusion_<true>_<pred>`` rows holding counts."""
    items = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
             for m in METRIC_NAMES]
    if all(f"c_{t}_{p}" in report.columns for t in LABELS for p in LABELS):
        items += [F.struct(F.lit(f"confusion_{t}_{p}").alias("metric"),
                           F.col(f"c_{t}_{p}").cast("double").alias("value"))
                  for t in LABELS for p in LABELS]
    return report.select(*keys, F.inline(F.array(*items)))
