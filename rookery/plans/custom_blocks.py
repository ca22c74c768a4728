"""Example user feature blocks, registered after the default ones.

* ``rating_band`` (per game): the mean rating rounded down to a 100-point
  band.
* ``experience`` (with a pass over all games): for each side, the number of
  earlier events, in label text order, in which that player had a game.  Only
  earlier events count, so nothing of the game's own event leaks in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rookery.plans.features import FeatureBlock


def _rating_band(games: DataFrame, _state) -> DataFrame:
    mean = (F.col("white_rating") + F.col("black_rating")).cast("double") / 2.0
    return games.withColumn("rating_band", (F.floor(mean / 100.0) * 100).cast("bigint"))


def _prior_events(all_games: DataFrame) -> DataFrame:
    """(player, event, prior_events): one row per player and event played.

    The window runs over one player's events (bounded by the number of
    events), never over games.
    """
    names = all_games.select("event", F.explode(F.array(
        F.lower(F.col("white_username")), F.lower(F.col("black_username")))).alias("player"))
    played = names.filter(F.col("player").isNotNull() & (F.col("player") != "")).distinct()
    w = Window.partitionBy("player").orderBy("event")
    return played.withColumn("prior_events", (F.row_number().over(w) - 1).cast("bigint"))


def _experience(games: DataFrame, table: DataFrame) -> DataFrame:
    out = games
    for side in ("white", "black"):
        t = table.select(F.col("player").alias(f"_{side}_p"), F.col("event").alias(f"_{side}_e"),
                         F.col("prior_events").alias(f"{side}_prior_events"))
        out = out.join(t, (F.lower(out[f"{side}_username"]) == t[f"_{side}_p"])
                       & (out["event"] == t[f"_{side}_e"]), "left") \
            .drop(f"_{side}_p", f"_{side}_e") \
            .withColumn(f"{side}_prior_events",
                        F.coalesce(F.col(f"{side}_prior_events"), F.lit(0)).cast("bigint"))
    return out


RATING_BAND_BLOCK = FeatureBlock("rating_band", ("rating_band",), _rating_band)
EXPERIENCE_BLOCK = FeatureBlock("experience", ("white_prior_events", "black_prior_events"),
                                _experience, prepare=_prior_events)
