"""Walk tournament -> round -> group documents of the docs events.

Each level is an equi-join of the links listed by usable parents with the
document catalog, followed by a ``posexplode`` that keeps the array position.
Positions (not the numbers in the URLs) give the order of the games.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rookery.functions.urls import DEFAULT_API_BASE, trailing_int, tournament_url

ABSENT = "absent"


class MissingTournamentError(RuntimeError):
    """A docs event has no usable tournament document."""


def event_order(registry: DataFrame) -> DataFrame:
    """Registry events with a dense 0-based ordinal in configured order.

    The registry is a dimension table (one row per configured event), so the
    single ordered window here runs over events, never over games.
    """
    w = Window.orderBy("event_pos", "label")
    return registry.select(
        F.col("label").alias("event"), "event_pos", "slug", "source",
        "event_format", "n_rounds",
        (F.row_number().over(w) - 1).cast("bigint").alias("event_ord"))


@dataclass(frozen=True)
class Traversal:
    """Lazy results of one walk over the stored documents."""

    tournaments: DataFrame   # event, event_ord, url, usable, reason
    round_links: DataFrame   # event, event_ord, parent, round_pos, url, round_number
    group_links: DataFrame   # ... + group_pos, group_number (usable rounds only)
    games: DataFrame         # one row per listed game, before dedup
    removals: DataFrame      # event, username (raw) of usable group documents
    missing: DataFrame       # level, parent, url, reason, event


def traverse(events: DataFrame, catalog: DataFrame,
             api_base: str = DEFAULT_API_BASE) -> Traversal:
    """Traverse the docs events through ``catalog``.

    ``events`` is the output of ``event_order`` over the registry.
    """
    events = events.filter(F.col("source") == "docs")
    status = catalog.select("url", "usable", "reason")

    tournaments = events.select(
        "event", "event_ord", tournament_url(F.col("slug"), api_base).alias("url")
    ).join(status, "url", "left").select(
        "event", "event_ord", "url",
        F.coalesce("usable", F.lit(False)).alias("usable"),
        F.coalesce("reason", F.lit(ABSENT)).alias("reason"))

    usable = catalog.filter("usable")

    t_docs = tournaments.filter("usable").join(
        usable.select("url", "rounds"), "url")
    round_links = t_docs.select(
        "event", "event_ord", F.col("url").alias("parent"),
        F.posexplode("rounds").alias("round_pos", "url")
    ).select(
        "event", "event_ord", "parent",
        (F.col("round_pos") + 1).cast("int").alias("round_pos"), "url",
        trailing_int(F.col("url")).alias("round_number"))

    r_docs = round_links.join(usable.select("url", "groups"), "url")
    group_links = r_docs.select(
        "event", "event_ord", "round_pos", "round_number",
        F.col("url").alias("parent"),
        F.posexplode("groups").alias("group_pos", "url")
    ).select(
        "event", "event_ord", "round_pos", "round_number", "parent",
        (F.col("group_pos") + 1).cast("int").alias("group_pos"), "url",
        trailing_int(F.col("url")).alias("group_number"))

    g_docs = group_links.join(usable.select("url", "games", "removals"), "url")
    games = g_docs.select(
        "event", "event_ord", "round_pos", "group_pos", "round_number",
        "group_number", F.col("url").alias("group_url"),
        F.posexplode("games").alias("game_pos", "game")
    ).select(
        "event", "event_ord", "round_pos", "group_pos",
        (F.col("game_pos") + 1).cast("int").alias("game_pos"),
        "round_number", "group_number", "group_url", "game")

    removals = g_docs.select(
        "event", F.explode("removals").alias("username"))

    def _missing(links: DataFrame, level: str) -> DataFrame:
        listed = links.select("event", "parent", "url").dropDuplicates(
            ["event", "parent", "url"])
        return listed.join(status, "url", "left").filter(
            ~F.coalesce("usable", F.lit(False))
        ).select(
            F.lit(level).alias("level"), "parent", "url",
            F.coalesce("reason", F.lit(ABSENT)).alias("reason"), "event")

    missing_t = tournaments.filter(~F.col("usable")).select(
        F.lit("tournament").alias("level"), F.col("event").alias("parent"),
        "url", "reason", "event")
    missing = missing_t.unionByName(_missing(round_links, "round")) \
        .unionByName(_missing(group_links, "group"))

    return Traversal(tournaments, round_links, group_links, games, removals, missing)


def require_tournaments(traversal: Traversal) -> None:
    """Raise when a docs event has no usable tournament document."""
    bad = traversal.tournaments.filter(~F.col("usable")).select("event", "url") \
        .limit(5).collect()
    if bad:
        names = ", ".join(f"{r.event} ({r.url})" for r in bad)
        raise MissingTournamentError(f"no usable tournament document for: {names}")


def tournament_games(traversal: Traversal) -> DataFrame:
    """Listed games in traversal order with their position columns
    (event, round_pos, group_pos, game_pos, round_number, group_number,
    game_url, uuid)."""
    return traversal.games.select(
        "event", "round_pos", "group_pos", "game_pos", "round_number",
        "group_number", F.col("game.url").alias("game_url"),
        F.col("game.uuid").alias("uuid"))


def round_group_numbers(traversal: Traversal) -> DataFrame:
    """Each distinct listed round and group URL with its trailing number."""
    rounds = traversal.round_links.select(
        F.lit("round").alias("level"), "url", F.col("round_number").alias("number"))
    groups = traversal.group_links.select(
        F.lit("group").alias("level"), "url", F.col("group_number").alias("number"))
    return rounds.unionByName(groups).dropDuplicates(["level", "url"])
