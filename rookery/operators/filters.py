"""Dataset filters: labels, fair-play flags, drop reasons and the funnel.

A game is dropped at the first failing test, in this order: rules not
exactly ``chess``; time class not exactly ``blitz``; not rated; either
player's lower-cased name in the fair-play set; no label.  One ``reason``
column drives both the dataset and the funnel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.functions.outcomes import side_outcome, white_label

REQUIRED_RULES = "chess"
REQUIRED_TIME_CLASS = "blitz"

REASONS = ("wrong_rules", "not_blitz", "unrated", "fair_play", "unlabelable")
KEPT = "kept"

FUNNEL_COLUMNS = ["total"] + [f"dropped_{r}" for r in REASONS] + ["kept"]


def with_outcomes(games: DataFrame) -> DataFrame:
    """Add white_outcome, black_outcome and label."""
    return games.withColumn("white_outcome", side_outcome(F.col("white_result"))) \
        .withColumn("black_outcome", side_outcome(F.col("black_result"))) \
        .withColumn("label", white_label(F.col("white_outcome"), F.col("black_outcome")))


def with_fair_play_flags(games: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add white_flagged / black_flagged: is the lower-cased name in the set.

    Plain left joins: adaptive execution measures the account set at run time
    and broadcasts it when it is small; otherwise the join stays a shuffle
    join with skewed player keys split.
    """
    acc = accounts.select(F.col("username").alias("_acc")).distinct()
    out = games
    for side in ("white", "black"):
        key = f"_{side}_lc"
        a = acc.select(F.col("_acc").alias(f"_{side}_acc"))
        out = out.withColumn(key, F.lower(F.col(f"{side}_username")))
        out = out.join(a, out[key] == a[f"_{side}_acc"], "left") \
            .withColumn(f"{side}_flagged", F.col(f"_{side}_acc").isNotNull()) \
            .drop(key, f"_{side}_acc")
    return out


def with_drop_reason(games: DataFrame, accounts: DataFrame,
                     rules: str = REQUIRED_RULES,
                     time_class: str = REQUIRED_TIME_CLASS) -> DataFrame:
    """Add outcomes, label, fair-play flags and ``reason``."""
    g = with_fair_play_flags(with_outcomes(games), accounts)
    reason = (F.when(~F.col("rules").eqNullSafe(rules), F.lit("wrong_rules"))
              .when(~F.col("time_class").eqNullSafe(time_class), F.lit("not_blitz"))
              .when(~F.coalesce(F.col("rated"), F.lit(False)), F.lit("unrated"))
              .when(F.col("white_flagged") | F.col("black_flagged"), F.lit("fair_play"))
              .when(F.col("label").isNull(), F.lit("unlabelable"))
              .otherwise(F.lit(KEPT)))
    return g.withColumn("reason", reason)


def funnel(reasons: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Counts of games by first failing reason; one row (per ``by`` group).
    The six counts after ``total`` sum to it; all are 0 on empty input."""
    aggs = [F.count(F.lit(1)).alias("total")] + [
        F.count_if(F.col("reason") == r).alias(f"dropped_{r}") for r in REASONS
    ] + [F.count_if(F.col("reason") == KEPT).alias("kept")]
    if by:
        return reasons.groupBy(*by).agg(*aggs)
    return reasons.agg(*aggs)
