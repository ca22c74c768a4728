"""Dataset jobs: labels, features, filters, form and the outcome dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rookery.functions.ratings import elo_expectation, rating_columns
from rookery.jobs.common import Workspace
from rookery.jobs.ingest_jobs import INGESTED_GAMES_SQL
from rookery.operators import form as form_ops
from rookery.operators.filters import KEPT, with_outcomes
from rookery.operators.repair import repair_games
from rookery.plans.dataset import build_outcome_dataset as plan_outcome_dataset
from rookery.plans.features import FeatureBlock, default_registry, record_block
from rookery.plans.reports import leakage_audit
from rookery.sources.files import load_dataset, write_dataset
from rookery.session import work_path


def side_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """win / draw / loss of each side's result code."""
    g = with_outcomes(Workspace(spark, tables_dir).games)
    return g.select("seq", "white_outcome", "black_outcome")


def game_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """White's label of every ingested game, null when unlabelable."""
    return with_outcomes(Workspace(spark, tables_dir).games).select("seq", "label")


def elo_expectation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """White's expected score from the pre-game ratings of every game."""
    g = Workspace(spark, tables_dir).games
    return g.select("seq", elo_expectation(F.col("white_rating"), F.col("black_rating"))
                    .alias("elo_expected_white"))


def rating_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both ratings, their difference, absolute difference and mean."""
    g = Workspace(spark, tables_dir).games
    return g.select("seq", *rating_columns(F.col("white_rating"), F.col("black_rating")))


def drop_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first dataset filter each game fails, or kept."""
    return Workspace(spark, tables_dir).dataset.reasons.select("seq", "event", "reason")


def fair_play_dropped_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games dropped for fair play: which side is flagged and whether the
    flag comes only from other events."""
    ws = Workspace(spark, tables_dir)
    dropped = ws.dataset.reasons.filter(F.col("reason") == "fair_play")
    ties = ws.ingest.account_ties.filter(F.col("event").isNotNull()) \
        .select("username", "event").distinct()
    out = dropped
    for side in ("white", "black"):
        t = ties.select(F.col("username").alias(f"_{side}_u"), F.col("event").alias(f"_{side}_e"),
                        F.lit(True).alias(f"{side}_tied"))
        out = out.join(t, (F.lower(out[f"{side}_username"]) == t[f"_{side}_u"])
                       & (out["event"] == t[f"_{side}_e"]), "left")
    tied = ((F.col("white_flagged") & F.coalesce(F.col("white_tied"), F.lit(False)))
            | (F.col("black_flagged") & F.coalesce(F.col("black_tied"), F.lit(False))))
    side = (F.when(F.col("white_flagged") & F.col("black_flagged"), F.lit("both"))
            .when(F.col("white_flagged"), F.lit("white")).otherwise(F.lit("black")))
    return out.select("seq", "event", side.alias("flagged_side"),
                      (~tied).alias("other_event_only"))


def unlabelable_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games dropped only for lacking a label, with the cause."""
    r = Workspace(spark, tables_dir).dataset.reasons.filter(F.col("reason") == "unlabelable")
    cause = F.when(F.col("white_outcome").isNull(), F.lit("white_unknown")) \
        .otherwise(F.lit("contradiction"))
    return r.select("seq", cause.alias("cause"), "white_result", "black_result")


def player_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per named side of every game, with the player's score."""
    return form_ops.player_games(Workspace(spark, tables_dir).games)


def form_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's form before each round they play."""
    return form_ops.form_snapshots(Workspace(spark, tables_dir).games)


def form_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both players' pre-round form attached to every game."""
    g = Workspace(spark, tables_dir).games
    snaps = form_ops.form_snapshots(g)
    out = form_ops.attach_form(g.select("seq", "event", "round_number", "white_username",
                                        "black_username"), snaps)
    return out.select("seq", *form_ops.FORM_FEATURES)


def final_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals and place of every player over each event."""
    return form_ops.final_standings(Workspace(spark, tables_dir).games)


def player_round_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games, scored games and points of each player in each round."""
    return form_ops.player_round_load(Workspace(spark, tables_dir).games)


def form_leakage_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every cut round, form up to it must not change when results of
    that round and later ones are altered."""
    return leakage_audit(Workspace(spark, tables_dir).games, cuts=range(1, 12))


def build_outcome_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20-column outcome dataset.  Writes the dataset (Parquet) and the
    drop funnel to the shared folder and returns the written dataset."""
    ws = Workspace(spark, tables_dir)
    root = work_path(spark, "dataset")
    path = write_dataset(ws.dataset.rows, f"{root}/dataset.parquet")
    ws.dataset.funnel.write.mode("overwrite").parquet(f"{root}/funnel")
    return spark.read.parquet(path)


def build_history_dataset(spark: SparkSession, tables_dir: str, name: str = "history.parquet") -> DataFrame:
    """The outcome dataset with each player's record before the event. It is written to
    the shared folder, as Parquet or CSV by the suffix of ``name``, and read back."""
    ws = Workspace(spark, tables_dir)
    starts = ws.tables.registry.select(F.col("label").alias("event"), "starts_at")
    rows = plan_outcome_dataset(ws.games, ws.ingest.accounts, default_registry().register(record_block(starts))).rows
    path = write_dataset(rows, f"{work_path(spark, 'dataset')}/{name}")
    return load_dataset(spark, path, ", ".join(f"`{c}` {kind}" for c, kind in rows.dtypes))


def repair_outcome_dataset(spark: SparkSession, tables_dir: str, name: str = "repaired.parquet") -> DataFrame:
    """The outcome dataset after filling missing names, ratings and results from PGN
    headers, and whether a game was repaired. It is written to the shared folder, as
    Parquet or CSV by the suffix of ``name``, beside the number of filled values by
    event and field, and read back."""
    ws = Workspace(spark, tables_dir, texts=("pgn",))
    root = work_path(spark, "dataset")
    repair_games(ws.games).drop("pgn").write.parquet(f"{root}/games")
    games = spark.read.parquet(f"{root}/games")
    games.select("event", F.explode("filled").alias("field")).groupBy("event", "field").count().write.parquet(f"{root}/filled")
    repaired = FeatureBlock("repaired", ("repaired",), lambda kept, _: kept.withColumn("repaired", F.size("filled") > 0))
    rows = plan_outcome_dataset(games, ws.ingest.accounts, default_registry().register(repaired)).rows
    path = write_dataset(rows, f"{root}/{name}")
    return load_dataset(spark, path, ", ".join(f"`{c}` {kind}" for c, kind in rows.dtypes))


def dataset_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games at each stage of the dataset filters."""
    return Workspace(spark, tables_dir).dataset.funnel


def complete_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dataset rows with a label and every feature present."""
    from rookery.operators.splits import complete_cases as _cc
    ds = Workspace(spark, tables_dir).dataset
    return _cc(ds.rows, ds.features)


def label_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, share and rank of each label of the dataset."""
    rows = Workspace(spark, tables_dir).dataset.rows
    counts = rows.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    # One row per label (at most three): a global window is over labels only.
    every = Window.partitionBy()
    order = Window.orderBy(F.desc("n"), "label")
    return counts.select(
        "label", "n", (F.col("n") / F.sum("n").over(every)).alias("share"),
        F.row_number().over(order).cast("int").alias("rank"))


def rating_gap_calibration(spark: SparkSession, tables_dir: str, width: int = 100) -> DataFrame:
    """White's actual mean score against the mean Elo expectation per
    rating-gap bucket."""
    rows = Workspace(spark, tables_dir).dataset.rows.filter(F.col("rating_diff").isNotNull())
    score = (F.when(F.col("label") == "win", F.lit(1.0))
             .when(F.col("label") == "draw", F.lit(0.5)).otherwise(F.lit(0.0)))
    bucket = (F.floor(F.col("rating_diff") / F.lit(width)) * F.lit(width)).cast("bigint")
    out = rows.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("games"), F.avg(score).alias("white_score"),
        F.avg("elo_expected_white").alias("expected"))
    return out.withColumn("gap", F.col("white_score") - F.col("expected"))


def event_outcome_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event of the dataset: games, label counts, White's mean score,
    mean Elo expectation and distinct players."""
    ws = Workspace(spark, tables_dir)
    kept = ws.dataset.reasons.filter(F.col("reason") == KEPT)
    elo = elo_expectation(F.col("white_rating"), F.col("black_rating"))
    lab = F.col("label")
    per_event = kept.groupBy("event").agg(
        F.count(F.lit(1)).alias("games"), F.count_if(lab == "win").alias("wins"),
        F.count_if(lab == "draw").alias("draws"), F.count_if(lab == "loss").alias("losses"),
        F.avg(elo).alias("mean_expected"))
    names = kept.select("event", F.explode(F.array(
        F.lower(F.col("white_username")), F.lower(F.col("black_username")))).alias("p")) \
        .filter(F.col("p").isNotNull() & (F.col("p") != ""))
    players = names.distinct().groupBy("event").agg(F.count(F.lit(1)).alias("players"))
    out = per_event.join(players, "event", "left")
    return out.select(
        "event", "games", "wins", "draws", "losses",
        ((F.col("wins") + F.lit(0.5) * F.col("draws")) / F.col("games")).alias("white_score"),
        "mean_expected", F.coalesce("players", F.lit(0)).cast("bigint").alias("players"))


def approx_distinct_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct players per event."""
    entries = form_ops.player_games(Workspace(spark, tables_dir).games)
    return entries.groupBy("event").agg(
        F.approx_count_distinct("player", 0.01).cast("bigint").alias("players"))


def approx_rating_gap_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate deciles of the rating difference over the dataset."""
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    rows = Workspace(spark, tables_dir).dataset.rows.filter(F.col("rating_diff").isNotNull())
    est = rows.agg(F.percentile_approx("rating_diff", qs, 10000).alias("v"))
    return est.select(F.inline(F.arrays_zip(
        F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("value")))) \
        .select(F.col("q").cast("double"), F.col("value").cast("bigint"))


def custom_feature_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The outcome dataset with two user-registered blocks after the
    defaults: a per-game rating band and, from a pass over all games, how
    many earlier events (text order) each player had played."""
    from rookery.plans.custom_blocks import EXPERIENCE_BLOCK, RATING_BAND_BLOCK
    from rookery.plans.dataset import build_outcome_dataset as _build
    from rookery.plans.features import default_registry
    ws = Workspace(spark, tables_dir)
    registry = default_registry().register(RATING_BAND_BLOCK).register(EXPERIENCE_BLOCK)
    return _build(ws.games, ws.ingest.accounts, registry).rows


# DuckDB statements of the dataset queries, over the raw tables registered as
# views.  They extend the ingested-games statement with the fair-play set,
# outcomes, labels, drop reasons and form, each stated the plain way: form is
# the fold of every earlier-round entry of the player, in order.
GAME_REASONS_SQL = INGESTED_GAMES_SQL + r"""
, removals AS (
  SELECT unnest(json_extract_string(u.j, '$.fair_play_removals[*]')) AS username, g.event
  FROM g JOIN usable u ON u.url = g.g_url
), accounts AS (
  SELECT DISTINCT lower(username) AS username
  FROM (SELECT username FROM removals UNION ALL SELECT username FROM fair_play_notices)
  WHERE username IS NOT NULL
), outcomes AS (
  SELECT *,
    CASE WHEN white_result = 'win' THEN 'win'
         WHEN white_result IN ('checkmated', 'timeout', 'resigned', 'lose', 'abandoned',
                               'kingofthehill', 'threecheck', 'bughousepartnerlose') THEN 'loss'
         WHEN white_result IN ('agreed', 'repetition', 'stalemate', 'insufficient', '50move',
                               'timevsinsufficient') THEN 'draw' END AS white_outcome,
    CASE WHEN black_result = 'win' THEN 'win'
         WHEN black_result IN ('checkmated', 'timeout', 'resigned', 'lose', 'abandoned',
                               'kingofthehill', 'threecheck', 'bughousepartnerlose') THEN 'loss'
         WHEN black_result IN ('agreed', 'repetition', 'stalemate', 'insufficient', '50move',
                               'timevsinsufficient') THEN 'draw' END AS black_outcome
  FROM games
), labeled AS (
  SELECT *,
    CASE WHEN white_outcome IS NOT NULL
          AND (black_outcome IS NULL
               OR black_outcome = CASE white_outcome WHEN 'win' THEN 'loss'
                                                      WHEN 'loss' THEN 'win' ELSE 'draw' END)
         THEN white_outcome END AS label
  FROM outcomes
), flagged AS (
  SELECT *,
    coalesce(lower(white_username) IN (SELECT username FROM accounts), false) AS white_flagged,
    coalesce(lower(black_username) IN (SELECT username FROM accounts), false) AS black_flagged
  FROM labeled
), reasons AS (
  SELECT *,
    CASE WHEN rules IS DISTINCT FROM 'chess' THEN 'wrong_rules'
         WHEN time_class IS DISTINCT FROM 'blitz' THEN 'not_blitz'
         WHEN NOT coalesce(rated, false) THEN 'unrated'
         WHEN white_flagged OR black_flagged THEN 'fair_play'
         WHEN label IS NULL THEN 'unlabelable'
         ELSE 'kept' END AS reason
  FROM flagged
)
"""

FORM_SQL = GAME_REASONS_SQL + r"""
, entries AS (
  SELECT seq, 'white' AS side, 0 AS side_ix, event, round_number,
         lower(white_username) AS player,
         CASE white_outcome WHEN 'win' THEN 1.0::DOUBLE WHEN 'draw' THEN 0.5::DOUBLE
                            WHEN 'loss' THEN 0.0::DOUBLE END AS score
  FROM outcomes WHERE white_username IS NOT NULL AND white_username <> ''
  UNION ALL
  SELECT seq, 'black', 1, event, round_number, lower(black_username),
         CASE black_outcome WHEN 'win' THEN 1.0::DOUBLE WHEN 'draw' THEN 0.5::DOUBLE
                            WHEN 'loss' THEN 0.0::DOUBLE END
  FROM outcomes WHERE black_username IS NOT NULL AND black_username <> ''
), snap_keys AS (
  SELECT DISTINCT event, round_number, player FROM entries
), hist AS (
  SELECT k.event, k.round_number, k.player,
         list(e.score ORDER BY e.round_number, e.seq, e.side_ix)
           FILTER (WHERE e.score IS NOT NULL) AS h
  FROM snap_keys k LEFT JOIN entries e
    ON e.event = k.event AND e.player = k.player AND e.round_number < k.round_number
  GROUP BY k.event, k.round_number, k.player
), snapshots AS (
  SELECT event, round_number, player,
    coalesce(list_sum(h), 0.0)::DOUBLE AS points_pre,
    coalesce(len(h), 0)::BIGINT AS games_played,
    coalesce(list_reduce(list_prepend(0.0::DOUBLE, h), lambda acc, x:
      CASE WHEN x = 0.5 THEN 0.0::DOUBLE
           WHEN x = 1.0 THEN CASE WHEN acc > 0 THEN acc + 1 ELSE 1.0::DOUBLE END
           ELSE CASE WHEN acc < 0 THEN acc - 1 ELSE -1.0::DOUBLE END END), 0)::BIGINT AS streak,
    coalesce(list_avg(list_slice(h, greatest(len(h) - 2, 1), len(h))), 0.5)::DOUBLE
      AS recent_winrate
  FROM hist
), with_form AS (
  SELECT r.*,
    coalesce(ws.points_pre, 0.0)::DOUBLE AS in_tourn_white_points_pre,
    coalesce(bs.points_pre, 0.0)::DOUBLE AS in_tourn_black_points_pre,
    (coalesce(ws.points_pre, 0.0) - coalesce(bs.points_pre, 0.0))::DOUBLE
      AS in_tourn_points_diff_pre,
    coalesce(ws.streak, 0)::BIGINT AS in_tourn_white_streak,
    coalesce(bs.streak, 0)::BIGINT AS in_tourn_black_streak,
    coalesce(ws.games_played, 0)::BIGINT AS in_tourn_white_games_played,
    coalesce(bs.games_played, 0)::BIGINT AS in_tourn_black_games_played,
    coalesce(ws.recent_winrate, 0.5)::DOUBLE AS in_tourn_white_recent_winrate,
    coalesce(bs.recent_winrate, 0.5)::DOUBLE AS in_tourn_black_recent_winrate
  FROM reasons r
  LEFT JOIN snapshots ws ON ws.event = r.event AND ws.round_number = r.round_number
                        AND ws.player = lower(nullif(r.white_username, ''))
  LEFT JOIN snapshots bs ON bs.event = r.event AND bs.round_number = r.round_number
                        AND bs.player = lower(nullif(r.black_username, ''))
), dataset AS (
  SELECT event, round_number, group_number, game_url, label, white_rating, black_rating,
    white_rating - black_rating AS rating_diff, abs(white_rating - black_rating) AS abs_rating_diff,
    (white_rating + black_rating) / 2.0::DOUBLE AS mean_rating,
    1.0::DOUBLE / (1.0::DOUBLE + pow(10.0::DOUBLE, -(white_rating - black_rating) / 400.0::DOUBLE))
      AS elo_expected_white,
    in_tourn_white_points_pre, in_tourn_black_points_pre, in_tourn_points_diff_pre,
    in_tourn_white_streak, in_tourn_black_streak, in_tourn_white_games_played,
    in_tourn_black_games_played, in_tourn_white_recent_winrate, in_tourn_black_recent_winrate
  FROM with_form WHERE reason = 'kept'
)
"""

SIDE_OUTCOMES_SQL = GAME_REASONS_SQL + "SELECT seq, white_outcome, black_outcome FROM outcomes"

GAME_LABELS_SQL = GAME_REASONS_SQL + "SELECT seq, label FROM labeled"

ELO_EXPECTATION_SQL = INGESTED_GAMES_SQL + r"""
SELECT seq, 1.0::DOUBLE / (1.0::DOUBLE + pow(10.0::DOUBLE,
         -(white_rating - black_rating) / 400.0::DOUBLE)) AS elo_expected_white
FROM games
"""

RATING_FEATURES_SQL = INGESTED_GAMES_SQL + r"""
SELECT seq, white_rating, black_rating, white_rating - black_rating AS rating_diff,
       abs(white_rating - black_rating) AS abs_rating_diff,
       (white_rating + black_rating) / 2.0::DOUBLE AS mean_rating
FROM games
"""

DROP_REASONS_SQL = GAME_REASONS_SQL + "SELECT seq, event, reason FROM reasons"

DATASET_FUNNEL_SQL = GAME_REASONS_SQL + r"""
SELECT count(*) AS total,
       count(*) FILTER (WHERE reason = 'wrong_rules') AS dropped_wrong_rules,
       count(*) FILTER (WHERE reason = 'not_blitz') AS dropped_not_blitz,
       count(*) FILTER (WHERE reason = 'unrated') AS dropped_unrated,
       count(*) FILTER (WHERE reason = 'fair_play') AS dropped_fair_play,
       count(*) FILTER (WHERE reason = 'unlabelable') AS dropped_unlabelable,
       count(*) FILTER (WHERE reason = 'kept') AS kept
FROM reasons
"""

UNLABELABLE_GAMES_SQL = GAME_REASONS_SQL + r"""
SELECT seq, CASE WHEN white_outcome IS NULL THEN 'white_unknown' ELSE 'contradiction' END AS cause,
       white_result, black_result
FROM reasons WHERE reason = 'unlabelable'
"""

LABEL_DISTRIBUTION_SQL = GAME_REASONS_SQL + r"""
, counts AS (SELECT label, count(*) AS n FROM reasons WHERE reason = 'kept' GROUP BY label)
SELECT label, n, n / sum(n) OVER () AS share,
       CAST(row_number() OVER (ORDER BY n DESC, label) AS INTEGER) AS rank
FROM counts
"""

PLAYER_GAMES_SQL = FORM_SQL + "SELECT seq, side, event, round_number, player, score FROM entries"

PLAYER_ROUND_LOAD_SQL = FORM_SQL + r"""
SELECT event, round_number, player, count(*) AS games, count(score) AS scored,
       coalesce(sum(score), 0.0)::DOUBLE AS points
FROM entries GROUP BY event, round_number, player
"""

FINAL_STANDINGS_SQL = FORM_SQL + r"""
, totals AS (
  SELECT event, player, count(*) AS games, count(score) AS scored,
         coalesce(sum(score), 0.0)::DOUBLE AS points,
         count(*) FILTER (WHERE score = 1.0) AS wins, count(*) FILTER (WHERE score = 0.5) AS draws,
         count(*) FILTER (WHERE score = 0.0) AS losses
  FROM entries GROUP BY event, player
)
SELECT t.*, (1 + (SELECT count(*) FROM totals o WHERE o.event = t.event
                  AND o.points > t.points))::BIGINT AS place
FROM totals t
"""

FORM_SNAPSHOTS_SQL = FORM_SQL + r"""
SELECT event, round_number, player, points_pre, games_played, streak, recent_winrate
FROM snapshots
"""

FORM_FEATURES_SQL = FORM_SQL + r"""
SELECT seq, in_tourn_white_points_pre, in_tourn_black_points_pre, in_tourn_points_diff_pre,
       in_tourn_white_streak, in_tourn_black_streak, in_tourn_white_games_played,
       in_tourn_black_games_played, in_tourn_white_recent_winrate, in_tourn_black_recent_winrate
FROM with_form
"""

OUTCOME_DATASET_SQL = FORM_SQL + "SELECT * FROM dataset"

COMPLETE_CASES_SQL = FORM_SQL + r"""
SELECT * FROM dataset
WHERE label IS NOT NULL AND round_number IS NOT NULL AND white_rating IS NOT NULL
  AND black_rating IS NOT NULL AND rating_diff IS NOT NULL AND abs_rating_diff IS NOT NULL
  AND mean_rating IS NOT NULL AND NOT isnan(mean_rating)
  AND elo_expected_white IS NOT NULL AND NOT isnan(elo_expected_white)
"""

RATING_GAP_CALIBRATION_SQL = FORM_SQL + r"""
SELECT CAST(floor(rating_diff / 100.0) * 100 AS BIGINT) AS bucket, count(*) AS games,
       avg(CASE label WHEN 'win' THEN 1.0 WHEN 'draw' THEN 0.5 ELSE 0.0 END)::DOUBLE AS white_score,
       avg(elo_expected_white) AS expected,
       (avg(CASE label WHEN 'win' THEN 1.0 WHEN 'draw' THEN 0.5 ELSE 0.0 END)
        - avg(elo_expected_white))::DOUBLE AS gap
FROM dataset WHERE rating_diff IS NOT NULL GROUP BY 1
"""

EVENT_OUTCOME_SUMMARY_SQL = GAME_REASONS_SQL + r"""
, kept AS (SELECT * FROM reasons WHERE reason = 'kept'),
names AS (
  SELECT event, lower(white_username) AS p FROM kept
  UNION SELECT event, lower(black_username) FROM kept
)
SELECT k.event, count(*) AS games, count(*) FILTER (WHERE label = 'win') AS wins,
       count(*) FILTER (WHERE label = 'draw') AS draws,
       count(*) FILTER (WHERE label = 'loss') AS losses,
       ((count(*) FILTER (WHERE label = 'win')) + 0.5 * (count(*) FILTER (WHERE label = 'draw')))
         / count(*)::DOUBLE AS white_score,
       avg(1.0::DOUBLE / (1.0::DOUBLE + pow(10.0::DOUBLE,
           -(white_rating - black_rating) / 400.0::DOUBLE))) AS mean_expected,
       (SELECT count(*) FROM names n WHERE n.event = k.event AND n.p IS NOT NULL AND n.p <> '')
         AS players
FROM kept k GROUP BY k.event
"""

FAIR_PLAY_DROPPED_GAMES_SQL = GAME_REASONS_SQL + r"""
, ties AS (
  SELECT DISTINCT lower(username) AS username, event FROM removals WHERE username IS NOT NULL
  UNION
  SELECT DISTINCT lower(username), event FROM fair_play_notices
  WHERE username IS NOT NULL AND event IS NOT NULL
)
SELECT seq, event,
  CASE WHEN white_flagged AND black_flagged THEN 'both'
       WHEN white_flagged THEN 'white' ELSE 'black' END AS flagged_side,
  NOT ((white_flagged AND EXISTS (SELECT 1 FROM ties t WHERE t.username = lower(white_username)
                                  AND t.event = reasons.event))
       OR (black_flagged AND EXISTS (SELECT 1 FROM ties t WHERE t.username = lower(black_username)
                                     AND t.event = reasons.event))) AS other_event_only
FROM reasons WHERE reason = 'fair_play'
"""
