"""The outcome dataset: one row per kept game with pre-game features.

Order of work (it matters for leakage and for the form values):

1. in-tournament form is prepared from *all* ingested games, dropped ones
   included;
2. each game gets its first failing filter (``reason``);
3. kept games get their label and the registered feature columns.

Only the declared columns leave: ids, label and features, so no result,
name or order column can leak into a model.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.operators.filters import KEPT, funnel, with_drop_reason
from rookery.plans.features import FeatureRegistry, default_registry

ID_COLUMNS = ["event", "round_number", "group_number", "game_url"]
LABEL = "label"

DATASET_TYPES = {
    "event": "string", "round_number": "int", "group_number": "int",
    "game_url": "string", "label": "string", "white_rating": "bigint",
    "black_rating": "bigint", "rating_diff": "bigint", "abs_rating_diff": "bigint",
    "mean_rating": "double", "elo_expected_white": "double",
    "in_tourn_white_points_pre": "double", "in_tourn_black_points_pre": "double",
    "in_tourn_points_diff_pre": "double", "in_tourn_white_streak": "bigint",
    "in_tourn_black_streak": "bigint", "in_tourn_white_games_played": "bigint",
    "in_tourn_black_games_played": "bigint",
    "in_tourn_white_recent_winrate": "double",
    "in_tourn_black_recent_winrate": "double",
}


def dataset_columns(registry: FeatureRegistry) -> list[str]:
    ids = ID_COLUMNS + [LABEL]
    return ids + [c for c in registry.feature_columns if c not in ids]


def model_features(registry: FeatureRegistry | None = None) -> list[str]:
    """Feature columns a model may use: every registered feature, in order,
    the round included."""
    registry = registry or default_registry()
    return [c for c in dataset_columns(registry)
            if c not in ("event", "group_number", "game_url", LABEL)]


@dataclass(frozen=True)
class OutcomeDataset:
    rows: DataFrame      # the dataset
    reasons: DataFrame   # every game with its reason (plus seq)
    funnel: DataFrame    # one-row drop funnel
    features: list[str]


def build_outcome_dataset(games: DataFrame, accounts: DataFrame,
                          registry: FeatureRegistry | None = None) -> OutcomeDataset:
    """Compose form, filters, labels and features into one lazy plan."""
    registry = registry or default_registry()
    states = registry.prepare_all(games)
    reasons = with_drop_reason(games, accounts)
    kept = reasons.filter(F.col("reason") == KEPT)
    rows = registry.extract_all(kept, states)
    cols = dataset_columns(registry)
    typed = [F.col(c).cast(DATASET_TYPES[c]).alias(c) if c in DATASET_TYPES else F.col(c)
             for c in cols]
    return OutcomeDataset(
        rows=rows.select(*typed),
        reasons=reasons,
        funnel=funnel(reasons),
        features=model_features(registry),
    )
