"""The game order key ``seq``.

All games form one order: events in registry order, then docs games by
(round position, group position, game position) and feed games by
(round, group, board, feed id).  ``seq`` numbers an event's games along that
order, and its upper bits hold the event's ordinal, so no global sort or window
over games is ever needed.  Rounds, groups, boards and redeliveries have no
fixed ranges: a group's first number is the count of games in the event's
earlier groups.

``seq >> BLOCK_SHIFT`` names a block of at most 4096 neighbouring games, used to
pre-aggregate ordered form summaries in bounded pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EVENT_SHIFT = 32
BLOCK_SHIFT = 12


def number_games(games: DataFrame, round_key: str, group_key: str, place: str) -> DataFrame:
    """``games`` with ``seq``, from ``event_ord``, the keys that order rounds and
    groups of an event, and the 0-based ``place`` in the group.

    Only one small row per group is windowed; games meet it in a plain join."""
    keys = ["event_ord", round_key, group_key]
    earlier = Window.partitionBy("event_ord").orderBy(round_key, group_key) \
        .rowsBetween(Window.unboundedPreceding, -1)
    groups = games.groupBy(*keys).agg((F.max(place) + 1).alias("_size"))
    first = groups.select(*keys, F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_first"))
    seq = F.shiftleft(F.col("event_ord").cast("bigint"), EVENT_SHIFT) + F.col("_first") + F.col(place)
    return games.join(first, keys).withColumn("seq", seq.cast("bigint")).drop("_first")


def place_in_group(*order: str) -> Column:
    """The 0-based place of a feed game among the deliveries of its group."""
    group = Window.partitionBy("event_ord", "round_number", "group_number").orderBy(*order)
    return (F.row_number().over(group) - 1).cast("bigint")


def block_of(seq: Column) -> Column:
    return F.shiftright(seq, BLOCK_SHIFT)
