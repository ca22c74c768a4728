"""First-copy-wins deduplication of games.

The key is the non-empty uuid, else the non-empty url; games with neither are
all kept.  The winner of a key is its smallest ``seq``.  The winners come from
a partial aggregation (one small row per key leaves each map task), and the
games are matched back on (key, seq), so even a key shared by a huge number of
copies spreads over many tasks instead of landing in one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dedup_key(uuid: Column, url: Column) -> Column:
    return F.coalesce(F.nullif(uuid, F.lit("")), F.nullif(url, F.lit("")))


def key_kind(uuid: Column, url: Column) -> Column:
    return (F.when(F.nullif(uuid, F.lit("")).isNotNull(), F.lit("uuid"))
            .when(F.nullif(url, F.lit("")).isNotNull(), F.lit("url")))


@dataclass(frozen=True)
class Deduplicated:
    kept: DataFrame      # the input columns, winners and keyless games
    dropped: DataFrame   # event, round_number, group_number, dedup_key,
                         # key_kind, kept_event, kept_round, seq


def first_copy_wins(games: DataFrame, uuid: str = "uuid", url: str = "game_url",
                    seq: str = "seq") -> Deduplicated:
    """Keep the first game (smallest ``seq``) of every dedup key.

    ``seq`` names the order column; any orderable type works (a struct of
    several order fields included)."""
    keyed = games.withColumn("_key", dedup_key(F.col(uuid), F.col(url)))
    with_key = keyed.filter(F.col("_key").isNotNull())
    winners = with_key.groupBy("_key").agg(
        F.min(F.struct(F.col(seq).alias("seq"), F.col("event").alias("event"),
                       F.col("round_number").alias("round_number"))).alias("_w"))
    winner_keys = winners.select("_key", F.col("_w.seq").alias(seq))
    kept = with_key.join(winner_keys, ["_key", seq], "left_semi") \
        .unionByName(keyed.filter(F.col("_key").isNull())).drop("_key")
    losers = with_key.join(winner_keys, ["_key", seq], "left_anti")
    dropped = losers.join(winners, "_key").select(
        "event", "round_number", "group_number",
        F.col("_key").alias("dedup_key"),
        key_kind(F.col(uuid), F.col(url)).alias("key_kind"),
        F.col("_w.event").alias("kept_event"),
        F.col("_w.round_number").alias("kept_round"),
        F.col(seq))
    return Deduplicated(kept, dropped)
