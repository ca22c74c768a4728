"""Result codes, side outcomes, labels and scores as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Result codes of one side, case-sensitive, grouped by the outcome they mean.
WIN_CODES = ("win",)
LOSS_CODES = ("checkmated", "timeout", "resigned", "lose", "abandoned",
              "kingofthehill", "threecheck", "bughousepartnerlose")
DRAW_CODES = ("agreed", "repetition", "stalemate", "insufficient", "50move",
              "timevsinsufficient")

# Labels in display order, and in the sorted order estimators index them.
LABELS = ("win", "draw", "loss")
SORTED_LABELS = ("draw", "loss", "win")

SCORES = {"win": 1.0, "draw": 0.5, "loss": 0.0}


def side_outcome(result: Column) -> Column:
    """win / loss / draw for one side's result code; null for anything else."""
    return (F.when(result.isin(*WIN_CODES), F.lit("win"))
            .when(result.isin(*LOSS_CODES), F.lit("loss"))
            .when(result.isin(*DRAW_CODES), F.lit("draw")))


def opposite(outcome: Column) -> Column:
    """The outcome the other side must have for a consistent result."""
    return (F.when(outcome == "win", F.lit("loss"))
            .when(outcome == "loss", F.lit("win"))
            .when(outcome == "draw", F.lit("draw")))


def white_label(white_outcome: Column, black_outcome: Column) -> Column:
    """White's outcome, unless Black's is known and contradicts it."""
    consistent = black_outcome.isNull() | (black_outcome == opposite(white_outcome))
    return F.when(white_outcome.isNotNull() & consistent, white_outcome)


def outcome_score(outcome: Column) -> Column:
    """1.0 for a win, 0.5 for a draw, 0.0 for a loss, null otherwise."""
    return (F.when(outcome == "win", F.lit(1.0))
            .when(outcome == "draw", F.lit(0.5))
            .when(outcome == "loss", F.lit(0.0)))
