"""Games of feed events, from the ``game_feed`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.operators.ordering import place_in_group

# The columns every games table carries, whatever the source.
GAME_COLUMNS = [
    "event", "round_number", "group_number", "seq", "game_url", "uuid",
    "rules", "time_class", "rated", "white_username", "black_username",
    "white_rating", "black_rating", "white_result", "black_result",
]

# Extra columns kept on the wide internal table.
EXTRA_COLUMNS = [
    "source", "event_ord", "time_control", "end_time", "feed_id", "board",
    "ingested_at", "white_present", "black_present", "white_rating_type",
    "black_rating_type", "white_rating_json", "black_rating_json", "eco",
]


def _side_columns(game: str, side: str) -> list:
    node = F.col(f"{game}.{side}")
    return [
        node.isNotNull().alias(f"{side}_present"),
        node.getField("username").alias(f"{side}_username"),
        node.getField("rating").cast("bigint").alias(f"{side}_rating"),
        node.getField("result").alias(f"{side}_result"),
        F.when(node.getField("rating").isNotNull(), F.lit("integer"))
        .alias(f"{side}_rating_type"),
        node.getField("rating").cast("string").alias(f"{side}_rating_json"),
    ]


def flat_feed(game_feed: DataFrame, texts: tuple[str, ...] = ()) -> DataFrame:
    """The used fields of feed rows, flattened straight after the scan so
    that Parquet reads only those nested columns (the PGN text only if it is
    among the text fields ``texts``)."""
    return game_feed.select(
        "feed_id", "event", "round_number", "group_number", "board", "ingested_at",
        F.col("game.url").alias("game_url"),
        F.col("game.uuid").alias("uuid"),
        F.col("game.rules").alias("rules"),
        F.col("game.time_class").alias("time_class"),
        F.col("game.rated").alias("rated"),
        F.col("game.time_control").alias("time_control"),
        F.col("game.end_time").alias("end_time"),
        F.col("game.eco").alias("eco"),
        *[F.col(f"game.{name}").alias(name) for name in texts],
        *_side_columns("game", "white"),
        *_side_columns("game", "black"),
    )


def feed_deliveries(game_feed: DataFrame, events: DataFrame, texts: tuple[str, ...] = ()) -> DataFrame:
    """Feed rows of registry events with source ``feed``, flattened to the
    wide games schema, each with its round, group and place in the game order
    (``round_key``, ``group_key``, ``place``).

    ``events`` is the output of ``event_order`` (already size-checked for
    broadcast by the caller).  Within a group, boards come in order and repeated
    deliveries of a board by ``feed_id``.
    """
    feed_events = events.filter(F.col("source") == "feed").select(
        F.col("event"), "event_ord")
    rows = flat_feed(game_feed, texts).join(feed_events, "event")
    return rows.select(
        "event", "round_number", "group_number",
        F.col("round_number").cast("bigint").alias("round_key"),
        F.col("group_number").cast("bigint").alias("group_key"),
        place_in_group("board", "feed_id").alias("place"),
        "game_url", "uuid", "rules", "time_class", "rated",
        *[f"{s}_{f}" for s in ("white", "black")
          for f in ("present", "username", "rating", "result", "rating_type", "rating_json")],
        F.lit("feed").alias("source"), "event_ord", "time_control", "end_time",
        "feed_id", "board", "ingested_at", "eco", *texts,
    )
