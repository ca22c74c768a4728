"""DuckDB SQL that states the result of some queries exactly.

Each statement runs over the raw tables registered as views under their
names (meet_registry, api_docs, game_feed, fair_play_notices).  The SQL text
lives beside the job it checks; this module only collects it by query name.
"""

from __future__ import annotations

from rookery.jobs import dataset_jobs as D


def oracle_queries() -> dict[str, str]:
    return {
        "side_outcomes": D.SIDE_OUTCOMES_SQL,
        "game_labels": D.GAME_LABELS_SQL,
        "elo_expectation": D.ELO_EXPECTATION_SQL,
        "rating_features": D.RATING_FEATURES_SQL,
        "drop_reasons": D.DROP_REASONS_SQL,
        "dataset_funnel": D.DATASET_FUNNEL_SQL,
        "unlabelable_games": D.UNLABELABLE_GAMES_SQL,
        "fair_play_dropped_games": D.FAIR_PLAY_DROPPED_GAMES_SQL,
        "label_distribution": D.LABEL_DISTRIBUTION_SQL,
        "rating_gap_calibration": D.RATING_GAP_CALIBRATION_SQL,
        "event_outcome_summary": D.EVENT_OUTCOME_SUMMARY_SQL,
        "player_games": D.PLAYER_GAMES_SQL,
        "player_round_load": D.PLAYER_ROUND_LOAD_SQL,
        "final_standings": D.FINAL_STANDINGS_SQL,
        "form_snapshots": D.FORM_SNAPSHOTS_SQL,
        "form_features": D.FORM_FEATURES_SQL,
        "build_outcome_dataset": D.OUTCOME_DATASET_SQL,
        "complete_cases": D.COMPLETE_CASES_SQL,
    }
