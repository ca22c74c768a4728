"""Ingest: raw documents and feed rows -> one deduplicated games table.

Plan: document catalog (parse once, collapse copies by url) -> traversal
(three link joins) -> docs games; feed rows -> feed games; union in the one
game order (``seq``) -> first-copy-wins dedup.  The fair-play account set is
collected on the way.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookery.operators.dedup import Deduplicated, first_copy_wins
from rookery.operators.ordering import number_games
from rookery.operators.sizing import (DEFAULT_BROADCAST_ROWS, broadcast_if_small,
                                     spread_if_underpartitioned)
from rookery.sources.documents import document_catalog, typed_game_columns
from rookery.session import written
from rookery.sources.feed import EXTRA_COLUMNS, GAME_COLUMNS, feed_deliveries
from rookery.sources.tables import RawTables
from rookery.sources.traverse import (Traversal, event_order, require_tournaments,
                                      traverse)
from rookery.functions.urls import DEFAULT_API_BASE


def docs_games(traversal: Traversal, texts: tuple[str, ...] = ()) -> DataFrame:
    """Listed games of docs events in the wide games schema."""
    g = typed_game_columns(traversal.games)
    sides = [f"{s}_{f}" for s in ("white", "black")
             for f in ("present", "username", "rating", "result", "rating_type", "rating_json")]
    return g.select(
        "event", "round_number", "group_number",
        F.col("round_pos").cast("bigint").alias("round_key"),
        F.col("group_pos").cast("bigint").alias("group_key"),
        (F.col("game_pos") - 1).cast("bigint").alias("place"),
        F.col("game.url").alias("game_url"),
        F.col("game.uuid").alias("uuid"),
        F.col("game.rules").alias("rules"),
        F.col("game.time_class").alias("time_class"),
        F.col("game.rated").alias("rated"),
        *sides,
        F.lit("docs").alias("source"), "event_ord",
        F.col("game.time_control").alias("time_control"),
        "end_time",
        F.lit(None).cast("bigint").alias("feed_id"),
        F.lit(None).cast("int").alias("board"),
        F.lit(None).cast("timestamp").alias("ingested_at"),
        F.col("game.eco").alias("eco"),
        *[F.col(f"game.{name}").alias(name) for name in texts],
    )


def fair_play_accounts(removals: DataFrame, notices: DataFrame) -> DataFrame:
    """Distinct lower-cased names removed for fair play (global set)."""
    names = removals.select(F.lower("username").alias("username")).unionByName(
        notices.select(F.lower("username").alias("username")))
    return names.filter(F.col("username").isNotNull()).distinct()


def fair_play_ties(removals: DataFrame, notices: DataFrame) -> DataFrame:
    """(username, event) pairs telling which event raised each flag; the
    event is null for notices tied to no event."""
    return removals.select(F.lower("username").alias("username"), "event") \
        .unionByName(notices.select(F.lower("username").alias("username"), "event")) \
        .filter(F.col("username").isNotNull()).distinct()


@dataclass(frozen=True)
class Ingest:
    events: DataFrame        # registry with event_ord
    catalog: DataFrame       # one row per stored url
    traversal: Traversal
    placed: DataFrame        # all games before dedup, with their place in the order
    accounts: DataFrame      # fair-play account set (lower-cased)
    account_ties: DataFrame  # (username, event) of each flag
    texts: tuple[str, ...] = ()  # further text fields that games carry

    def with_parts(self, **parts: Column) -> Ingest:
        """The same ingest with columns computed from the text fields in their place, so
        that games carry these ``parts`` instead of whole texts."""
        return replace(self, placed=self.placed.withColumns(parts).drop(*self.texts), texts=tuple(parts))

    @cached_property
    def deliveries(self) -> DataFrame:
        """All games before dedup, wide schema.  The walk over documents and feed
        is written once to the shared folder: numbering and dedup read it
        several times."""
        numbered = number_games(written(self.placed, "placed"), "round_key", "group_key", "place")
        return numbered.select(*GAME_COLUMNS, *EXTRA_COLUMNS, *self.texts)

    @cached_property
    def _deduplicated(self) -> Deduplicated:
        return first_copy_wins(self.deliveries)

    @property
    def games(self) -> DataFrame:
        """Deduplicated games, wide schema."""
        return self._deduplicated.kept

    @property
    def dropped(self) -> DataFrame:
        """Games removed as duplicates."""
        return self._deduplicated.dropped


def ingest(tables: RawTables, api_base: str = DEFAULT_API_BASE,
           strict: bool = True,
           broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
           only_events: DataFrame | list[str] | None = None,
           catalog: DataFrame | None = None,
           texts: tuple[str, ...] = ()) -> Ingest:
    """Build the lazy ingest plan over the raw tables.

    With ``strict`` (the default) a docs event without a usable tournament
    document raises ``MissingTournamentError``.  ``only_events`` restricts
    ingest to some registry events (names, or a DataFrame with a column event) while keeping their place in the full
    registry order (so ``seq`` values match a full ingest).  ``catalog``
    passes an already built (for instance written) document catalog.  ``texts``
    names further text fields that the games carry, such as ``pgn``; a passed
    catalog must have them.
    """
    ordered = event_order(tables.registry)
    if isinstance(only_events, DataFrame):
        ordered = ordered.join(only_events, "event", "left_semi")
    elif only_events is not None:
        ordered = ordered.filter(F.col("event").isin(*only_events))
    events = broadcast_if_small(ordered, broadcast_rows)
    if catalog is None:
        catalog = document_catalog(spread_if_underpartitioned(tables.api_docs), api_base, texts)
    traversal = traverse(events, catalog, api_base)
    if strict:
        require_tournaments(traversal)
    order = ["round_key", "group_key", "place"]
    wide = [c for c in GAME_COLUMNS + EXTRA_COLUMNS if c != "seq"] + order + list(texts)
    deliveries = docs_games(traversal, texts).select(*wide).unionByName(
        feed_deliveries(spread_if_underpartitioned(tables.game_feed), events, texts).select(*wide))
    return Ingest(
        events=events, catalog=catalog, traversal=traversal,
        placed=deliveries,
        accounts=fair_play_accounts(traversal.removals, tables.notices),
        account_ties=fair_play_ties(traversal.removals, tables.notices),
        texts=texts,
    )


def games_table(games: DataFrame) -> DataFrame:
    """The published games columns of a wide games DataFrame."""
    return games.select(*GAME_COLUMNS)
