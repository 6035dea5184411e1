"""Cricket rules on staged rows: ball flags, match outcomes, player-match totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions.columns import ratio_half_up

INT_DELIVERY_COLUMNS = [
    "delivery_id", "match_id", "innings_number", "over_number", "ball_number", "is_super_over",
    "batter", "bowler", "is_four", "is_six", "is_wicket", "bowler_wickets", "bowler_runs_conceded",
    "is_ball_faced", "is_illegal_delivery",
]


def ball_flags(stg_deliveries: DataFrame) -> DataFrame:
    """Staged balls plus boundary, wicket, runs-conceded, faced and illegal flags.

    A boundary needs 4 or 6 off the bat without ``non_boundary``. ``is_wicket``
    is the team wicket count (a ball can carry two). Byes, leg-byes and
    penalties are not charged to the bowler. A wide is not a ball faced; a
    wide or a no-ball is illegal.
    """
    b = F.col
    return stg_deliveries.select(
        "*",
        F.when((b("batter_runs") == 4) & ~b("is_non_boundary"), 1).otherwise(0).alias("is_four"),
        F.when((b("batter_runs") == 6) & ~b("is_non_boundary"), 1).otherwise(0).alias("is_six"),
        b("team_wickets").alias("is_wicket"),
        (b("total_runs") - b("byes") - b("leg_byes") - b("penalty_runs")).alias("bowler_runs_conceded"),
        F.when(b("wides") == 0, 1).otherwise(0).alias("is_ball_faced"),
        F.when((b("wides") > 0) | (b("no_balls") > 0), 1).otherwise(0).alias("is_illegal_delivery"),
    )


def int_match_deliveries(balls: DataFrame) -> DataFrame:
    """The ball-flag view in its published column order."""
    return balls.select(*INT_DELIVERY_COLUMNS)


INT_RESULT_COLUMNS = [
    "match_id", "season", "event_stage", "match_date", "venue", "team_1", "team_2", "toss_winner",
    "toss_decision", "winner", "eliminator", "result_type", "result_method", "win_by_runs",
    "win_by_wickets", "match_winner", "winner_side",
]


def match_results(stg_matches: DataFrame) -> DataFrame:
    """Staged matches with derived result type, match winner and winner side.

    ``match_winner`` is the winner, else the super-over eliminator; the side is
    set only when that name is one of the two teams.
    """
    mw = F.coalesce("winner", "eliminator")
    return stg_matches.select(
        *[c for c in stg_matches.columns if c not in ("result_type",)],
        F.coalesce(
            F.col("result_type"), F.when(F.col("winner").isNotNull(), F.lit("win")), F.lit("unknown")
        ).alias("result_type"),
        mw.alias("match_winner"),
        F.when((mw == F.col("team_1")) | (mw == F.col("team_2")), mw).alias("winner_side"),
    )


def int_match_results(results: DataFrame) -> DataFrame:
    return results.select(*INT_RESULT_COLUMNS)


PERFORMANCE_COLUMNS = [
    "match_id", "player_name", "runs_scored", "balls_faced", "fours", "sixes", "wickets",
    "runs_conceded", "balls_bowled", "strike_rate", "bowling_average",
]


def player_match_performance(balls: DataFrame) -> DataFrame:
    """Batting and bowling totals per match and player, super overs excluded.

    Each ball yields a batting and a bowling contribution in one pass
    (``inline`` of two structs), and a single aggregate merges both sides
    per (match, player) with map-side partial sums.
    """
    regular = balls.where(~F.col("is_super_over"))
    zero = F.lit(0).cast("bigint")
    bat = F.struct(
        F.col("batter").alias("player_name"),
        F.col("batter_runs").alias("runs_scored"),
        F.col("is_ball_faced").cast("bigint").alias("balls_faced"),
        F.col("is_four").cast("bigint").alias("fours"),
        F.col("is_six").cast("bigint").alias("sixes"),
        zero.alias("wickets"),
        zero.alias("runs_conceded"),
        zero.alias("balls_bowled"),
    )
    bowl = F.struct(
        F.col("bowler").alias("player_name"),
        zero.alias("runs_scored"),
        zero.alias("balls_faced"),
        zero.alias("fours"),
        zero.alias("sixes"),
        F.col("bowler_wickets").alias("wickets"),
        F.col("bowler_runs_conceded").alias("runs_conceded"),
        (1 - F.col("is_illegal_delivery")).cast("bigint").alias("balls_bowled"),
    )
    parts = regular.select("match_id", F.inline(F.array(bat, bowl)))
    sums = ["runs_scored", "balls_faced", "fours", "sixes", "wickets", "runs_conceded", "balls_bowled"]
    totals = parts.groupBy("match_id", "player_name").agg(*[F.sum(c).alias(c) for c in sums])
    return totals.select(
        *["match_id", "player_name"], *sums,
        F.coalesce(ratio_half_up(F.col("runs_scored") * 100, "balls_faced", 2), F.lit(0.0)).alias("strike_rate"),
        ratio_half_up("runs_conceded", "wickets", 2).alias("bowling_average"),
    )
