"""Feature blocks and their ordered registry.

A feature block declares the columns it produces and adds them to a games
DataFrame.  A block may first ``prepare`` state from all games (before any
filter) - in-tournament form does - and then ``extract`` per game from that
state.  Blocks apply in registration order; a later block with the same name
replaces an earlier one, and only declared columns reach a dataset.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.functions.ratings import elo_expectation, rating_columns
from rookery.operators.form import FORM_FEATURES, attach_form, form_snapshots
from rookery.operators.records import RECORD_COLUMNS, player_records, with_records

Extract = Callable[[DataFrame, Any], DataFrame]
Prepare = Callable[[DataFrame], Any]


@dataclass(frozen=True)
class FeatureBlock:
    """A named group of feature columns.

    ``extract(games, state)`` returns ``games`` with the declared ``columns``
    added; ``state`` is what ``prepare(all_games)`` returned, or None.
    """

    name: str
    columns: tuple[str, ...]
    extract: Extract
    prepare: Prepare | None = None


@dataclass
class FeatureRegistry:
    """Ordered feature blocks."""

    blocks: list[FeatureBlock] = field(default_factory=list)

    def register(self, block: FeatureBlock) -> "FeatureRegistry":
        self.blocks = [b for b in self.blocks if b.name != block.name] + [block]
        return self

    @property
    def feature_columns(self) -> list[str]:
        seen: list[str] = []
        for block in self.blocks:
            seen.extend(c for c in block.columns if c not in seen)
        return seen

    def prepare_all(self, all_games: DataFrame) -> dict[str, Any]:
        return {b.name: b.prepare(all_games) if b.prepare else None for b in self.blocks}

    def extract_all(self, games: DataFrame, states: dict[str, Any]) -> DataFrame:
        for block in self.blocks:
            games = block.extract(games, states.get(block.name))
        return games


def _ratings(games: DataFrame, _state: Any) -> DataFrame:
    cols = rating_columns(F.col("white_rating"), F.col("black_rating"))
    keep = [c for c in games.columns if c not in
            ("white_rating", "black_rating", "rating_diff", "abs_rating_diff", "mean_rating")]
    return games.select(*keep, *cols)


def _elo(games: DataFrame, _state: Any) -> DataFrame:
    return games.withColumn("elo_expected_white",
                            elo_expectation(F.col("white_rating"), F.col("black_rating")))


def _round(games: DataFrame, _state: Any) -> DataFrame:
    return games


def _form(games: DataFrame, snapshots: DataFrame) -> DataFrame:
    return attach_form(games, snapshots)


RATING_BLOCK = FeatureBlock(
    "ratings", ("white_rating", "black_rating", "rating_diff", "abs_rating_diff",
                "mean_rating"), _ratings)
ELO_BLOCK = FeatureBlock("elo", ("elo_expected_white",), _elo)
ROUND_BLOCK = FeatureBlock("round", ("round_number",), _round)
FORM_BLOCK = FeatureBlock("form", tuple(FORM_FEATURES), _form, prepare=form_snapshots)


def default_registry() -> FeatureRegistry:
    """Ratings, Elo expectation, round and in-tournament form, in that order."""
    reg = FeatureRegistry()
    for block in (RATING_BLOCK, ELO_BLOCK, ROUND_BLOCK, FORM_BLOCK):
        reg.register(block)
    return reg


def record_block(starts: DataFrame) -> FeatureBlock:
    """What each side's games before the event show; ``starts`` has (event, starts_at)."""
    return FeatureBlock("records", RECORD_COLUMNS, lambda games, state: with_records(games, *state),
                        lambda games: player_records(games, starts))
