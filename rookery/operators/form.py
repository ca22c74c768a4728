"""In-tournament form: each player's record before each round they play.

For (event, round r, player) the history is that player's scored games of the
same event in rounds before r, ordered by (round, seq, White before Black).
From it: points, games played, the signed streak of trailing wins or losses
(0 after a draw or with no history) and the mean score of the last three
games (0.5 with none).  Unknown results neither score nor break a streak.

Plan, built so that no unbounded group reaches one task even when one player
plays a large share of all games:

1. ``player_games``: one entry per named side of every game.
2. Summaries of ordered entries form a monoid (counts, points, trailing run,
   last three scores), so they are folded in two bounded levels: entries of
   one block of at most 128 neighbouring groups, then the blocks of one round.
   Each level is a partial aggregation followed by an ordered ``aggregate``.
3. One row per (event, player, round) remains; a window over the player's
   rounds of one event (bounded by the number of rounds) folds the rounds
   strictly before each round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rookery.functions.outcomes import outcome_score, side_outcome
from rookery.operators.ordering import block_of

RECENT_GAMES = 3

SUMMARY_TYPE = ("struct<n:bigint,pts:double,nw:bigint,nl:bigint,"
                "trail:bigint,last:array<double>>")


def player_games(games: DataFrame) -> DataFrame:
    """One row per side with a non-empty name: seq, side, event,
    round_number, player (lower-cased) and score (null when unknown)."""
    sides = F.array(
        F.struct(F.lit("white").alias("side"), F.col("white_username").alias("name"),
                 F.col("white_result").alias("result")),
        F.struct(F.lit("black").alias("side"), F.col("black_username").alias("name"),
                 F.col("black_result").alias("result")),
    )
    entries = games.select("seq", "event", "round_number",
                           F.inline(sides))
    return entries.filter(F.col("name").isNotNull() & (F.col("name") != "")) \
        .select("seq", "side", "event", "round_number",
                F.lower("name").alias("player"),
                outcome_score(side_outcome(F.col("result"))).alias("score"))


def _leaf(score: Column, recent: int) -> Column:
    """Summary of a single entry."""
    known = score.isNotNull()
    return F.struct(
        F.when(known, F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("n"),
        F.coalesce(score, F.lit(0.0)).cast("double").alias("pts"),
        F.when(score == 1.0, F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("nw"),
        F.when(score == 0.0, F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("nl"),
        F.when(score == 1.0, F.lit(1)).when(score == 0.0, F.lit(-1))
        .otherwise(F.lit(0)).cast("bigint").alias("trail"),
        F.when(known, F.array(score.cast("double")))
        .otherwise(F.array().cast("array<double>")).alias("last"),
    ).cast(SUMMARY_TYPE)


def _zero() -> Column:
    return F.struct(
        F.lit(0).cast("bigint").alias("n"), F.lit(0.0).alias("pts"),
        F.lit(0).cast("bigint").alias("nw"), F.lit(0).cast("bigint").alias("nl"),
        F.lit(0).cast("bigint").alias("trail"),
        F.array().cast("array<double>").alias("last"),
    ).cast(SUMMARY_TYPE)


def _combine(a: Column, b: Column, recent: int) -> Column:
    """Summary of sequence ``a`` followed by sequence ``b``."""
    a_trail, b_n = a["trail"], b["n"]
    trail = (F.when(b_n == 0, a_trail)
             .when(b["nw"] == b_n, F.when(a_trail > 0, a_trail + b_n).otherwise(b_n))
             .when(b["nl"] == b_n, F.when(a_trail < 0, a_trail - b_n).otherwise(-b_n))
             .otherwise(b["trail"]))
    joined = F.concat(a["last"], b["last"])
    last = F.slice(joined, F.greatest(F.size(joined) - (recent - 1), F.lit(1)), recent)
    return F.struct(
        (a["n"] + b_n).alias("n"), (a["pts"] + b["pts"]).alias("pts"),
        (a["nw"] + b["nw"]).alias("nw"), (a["nl"] + b["nl"]).alias("nl"),
        trail.alias("trail"), last.alias("last"),
    ).cast(SUMMARY_TYPE)


def _fold(items: Column, recent: int) -> Column:
    """Fold an array of struct<k..., s: summary> after sorting by its keys."""
    return F.aggregate(F.array_sort(items), _zero(),
                       lambda acc, x: _combine(acc, x["s"], recent))


def round_summaries(entries: DataFrame, recent: int = RECENT_GAMES) -> DataFrame:
    """One row per (event, player, round_number): the ordered summary of that
    round's entries (``s``) and its entry count (``games``)."""
    side_ix = F.when(F.col("side") == "white", F.lit(0)).otherwise(F.lit(1))
    blocks = entries.groupBy(
        "event", "player", "round_number", block_of(F.col("seq")).alias("block")
    ).agg(
        F.count(F.lit(1)).alias("games"),
        F.collect_list(F.struct(F.col("seq").alias("seq"), side_ix.alias("side_ix"),
                                _leaf(F.col("score"), recent).alias("s"))).alias("items"),
    ).select("event", "player", "round_number", "block", "games",
             _fold(F.col("items"), recent).alias("s"))
    return blocks.groupBy("event", "player", "round_number").agg(
        F.sum("games").alias("games"),
        F.collect_list(F.struct("block", "s")).alias("items"),
    ).select("event", "player", "round_number", "games",
             _fold(F.col("items"), recent).alias("s"))


def snapshots_from_rounds(rounds: DataFrame, recent: int = RECENT_GAMES,
                          by: tuple[str, ...] = (), keep: tuple[str, ...] = ()) -> DataFrame:
    """Form before each round from per-round summaries.  Rounds that differ in the
    columns ``by`` don't mix; these and the columns ``keep`` come along."""
    earlier = Window.partitionBy("event", "player", *by).orderBy("round_number") \
        .rowsBetween(Window.unboundedPreceding, -1)
    before = _fold(F.collect_list(F.struct("round_number", "s")).over(earlier), recent)
    snap = rounds.select("event", "round_number", "player", *by, *keep, before.alias("h"))
    return snap.select(
        "event", "round_number", "player", *by, *keep,
        F.col("h.pts").alias("points_pre"),
        F.col("h.n").alias("games_played"),
        F.col("h.trail").alias("streak"),
        F.when(F.size("h.last") > 0,
               F.aggregate("h.last", F.lit(0.0), lambda acc, x: acc + x)
               / F.size("h.last")).otherwise(F.lit(0.5)).alias("recent_winrate"),
    )


def form_snapshots(games: DataFrame, recent: int = RECENT_GAMES) -> DataFrame:
    """event, round_number, player, points_pre, games_played, streak,
    recent_winrate for every (event, round, player) among the entries."""
    return snapshots_from_rounds(round_summaries(player_games(games), recent), recent)


NEUTRAL_FORM = {"points_pre": 0.0, "games_played": 0, "streak": 0,
                "recent_winrate": 0.5}

FORM_FEATURES = [
    "in_tourn_white_points_pre", "in_tourn_black_points_pre",
    "in_tourn_points_diff_pre", "in_tourn_white_streak", "in_tourn_black_streak",
    "in_tourn_white_games_played", "in_tourn_black_games_played",
    "in_tourn_white_recent_winrate", "in_tourn_black_recent_winrate",
]


def attach_form(games: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add the nine form columns of both players to every game.

    Two left equi-joins on (event, round, player); a side without a name or
    without a snapshot gets neutral form.  A player with very many games in
    one round makes a hot join key, which adaptive skew-join splitting
    handles (the snapshot side has one row per key).
    """
    def side(df: DataFrame, name: str) -> DataFrame:
        s = snapshots.select(
            F.col("event").alias(f"_{name}_e"), F.col("round_number").alias(f"_{name}_r"),
            F.col("player").alias(f"_{name}_p"),
            *[F.col(c).alias(f"_{name}_{c}") for c in NEUTRAL_FORM])
        key = F.lower(F.nullif(F.col(f"{name}_username"), F.lit("")))
        df = df.withColumn(f"_{name}_key", key)
        cond = ((df["event"] == s[f"_{name}_e"]) & (df["round_number"] == s[f"_{name}_r"])
                & (df[f"_{name}_key"] == s[f"_{name}_p"]))
        return df.join(s, cond, "left").drop(f"_{name}_e", f"_{name}_r", f"_{name}_p",
                                              f"_{name}_key")

    out = side(side(games, "white"), "black")
    w = {c: F.coalesce(F.col(f"_white_{c}"), F.lit(v)) for c, v in NEUTRAL_FORM.items()}
    b = {c: F.coalesce(F.col(f"_black_{c}"), F.lit(v)) for c, v in NEUTRAL_FORM.items()}
    out = out.select(
        "*",
        w["points_pre"].cast("double").alias("in_tourn_white_points_pre"),
        b["points_pre"].cast("double").alias("in_tourn_black_points_pre"),
        (w["points_pre"] - b["points_pre"]).cast("double").alias("in_tourn_points_diff_pre"),
        w["streak"].cast("bigint").alias("in_tourn_white_streak"),
        b["streak"].cast("bigint").alias("in_tourn_black_streak"),
        w["games_played"].cast("bigint").alias("in_tourn_white_games_played"),
        b["games_played"].cast("bigint").alias("in_tourn_black_games_played"),
        w["recent_winrate"].cast("double").alias("in_tourn_white_recent_winrate"),
        b["recent_winrate"].cast("double").alias("in_tourn_black_recent_winrate"),
    )
    return out.drop(*[f"_{s}_{c}" for s in ("white", "black") for c in NEUTRAL_FORM])


def player_round_load(games: DataFrame) -> DataFrame:
    """Games, scored games and points of each player in each round."""
    return player_games(games).groupBy("event", "round_number", "player").agg(
        F.count(F.lit(1)).alias("games"),
        F.count("score").alias("scored"),
        F.coalesce(F.sum("score"), F.lit(0.0)).alias("points"),
    )


def final_standings(games: DataFrame) -> DataFrame:
    """Totals of each player over a whole event, with the shared place."""
    totals = player_games(games).groupBy("event", "player").agg(
        F.count(F.lit(1)).alias("games"),
        F.count("score").alias("scored"),
        F.coalesce(F.sum("score"), F.lit(0.0)).alias("points"),
        F.count_if(F.col("score") == 1.0).alias("wins"),
        F.count_if(F.col("score") == 0.5).alias("draws"),
        F.count_if(F.col("score") == 0.0).alias("losses"),
    )
    # place = 1 + players of the event with more points.  Players are counted
    # per distinct point total (a short list per event: points move in half
    # steps), so no window ever spans all players of a large event.
    levels = totals.groupBy("event", "points").agg(F.count(F.lit(1)).alias("_n"))
    above = Window.partitionBy("event").orderBy(F.desc("points")) \
        .rowsBetween(Window.unboundedPreceding, -1)
    levels = levels.select(
        "event", "points",
        (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1).cast("bigint").alias("place"))
    return totals.join(levels, ["event", "points"]).select(
        "event", "player", "games", "scored", "points", "wins", "draws", "losses",
        "place")
