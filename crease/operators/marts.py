"""Star schema: dimensions, facts and bridges.

Keys are hashed from natural columns (:func:`surrogate_key`) rather than looked
up, so no mart needs a join to a dimension to get its keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions.columns import blank_null, std_team, surrogate_key as sk, whole_number
from crease.functions.ranking import keep_first


def dim_season(stg_matches: DataFrame) -> DataFrame:
    seasons = stg_matches.where(F.col("season").isNotNull()).select("season").distinct()
    return seasons.select(
        sk("season").alias("season_key"), "season", whole_number("season").alias("season_number")
    )


def dim_venue(stg_matches: DataFrame) -> DataFrame:
    venues = stg_matches.where(F.col("venue").isNotNull()).select("venue").distinct()
    return venues.select(sk("venue").alias("venue_key"), "venue", F.col("venue").alias("standardized_venue"))


def dim_team(stg_teams: DataFrame, stg_matches: DataFrame) -> DataFrame:
    """One row per standardized team name from the feed and the match slots.

    A feed name takes its latest feed row (ties: smallest file hash, then
    team id); a name seen only in matches gets its key as ``team_id``.
    """
    feed = keep_first(
        stg_teams.where(F.col("team_name").isNotNull()),
        ["team_name"],
        [F.col("loaded_at").desc_nulls_last(), F.col("file_hash").asc_nulls_last(),
         F.col("team_id").asc_nulls_last()],
    ).select("team_name", "team_id", "short_name", "source_file", "loaded_at")
    slots = stg_matches.select(F.explode(F.array("team_1", "team_2")).alias("team_name"))
    names = slots.where(F.col("team_name").isNotNull()).unionByName(
        stg_teams.select("team_name").where(F.col("team_name").isNotNull())
    ).distinct()
    joined = names.join(feed, "team_name", "left")
    return joined.select(
        sk("team_name").alias("team_key"),
        F.coalesce("team_id", sk("team_name")).alias("team_id"),
        "team_name", "short_name", "source_file", "loaded_at",
    )


def dim_player(stg_players: DataFrame) -> DataFrame:
    return stg_players.select(
        sk("player_name").alias("player_key"),
        "player_id", "player_name", "playing_role", "nationality", "source_file", "loaded_at",
    )


def match_keys() -> list:
    """Keys of a match row, hashed from its natural columns."""
    return [
        sk("match_id").alias("match_key"),
        sk("season").alias("season_key"),
        sk("venue").alias("venue_key"),
        sk("team_1").alias("team_1_key"),
        sk("team_2").alias("team_2_key"),
    ]


DIM_MATCH_COLUMNS = [
    "match_key", "match_id", "season_key", "venue_key", "team_1_key", "team_2_key", "match_date",
    "season", "venue", "team_1", "team_2", "toss_winner", "toss_decision", "winner", "eliminator",
    "match_winner", "result_type", "result_method", "win_by_runs", "win_by_wickets", "source_file",
    "loaded_at",
]


def dim_match(results: DataFrame) -> DataFrame:
    """Match context with hashed season, venue and team keys (a null venue still gets a key)."""
    return results.select(*match_keys(), *[c for c in DIM_MATCH_COLUMNS if not c.endswith("_key")]).select(
        *DIM_MATCH_COLUMNS
    )


FACT_MATCH_COLUMNS = [
    "match_key", "season_key", "venue_key", "team_1_key", "team_2_key", "winner_key", "match_id",
    "match_date", "season", "venue", "team_1", "team_2", "winner", "eliminator", "match_winner",
    "toss_winner", "toss_decision", "result_type", "result_method", "win_by_runs", "win_by_wickets",
    "source_file", "loaded_at", "winner_is_null",
]

FACT_MATCH_PUBLISHED = [
    "match_key", "winner_key", "match_id", "season", "venue", "team_1", "team_2", "match_winner",
    "result_type", "result_method", "win_by_runs", "win_by_wickets", "toss_winner", "toss_decision",
    "winner_is_null",
]


def fact_matches(results: DataFrame) -> DataFrame:
    """Match outcomes with all keys; ``winner_key`` is null when nobody won."""
    wk = F.when(F.col("match_winner").isNotNull(), sk("match_winner"))
    return results.select(
        *match_keys(),
        wk.alias("winner_key"),
        *[c for c in FACT_MATCH_COLUMNS if not c.endswith("_key") and c != "winner_is_null"],
        wk.isNull().alias("winner_is_null"),
    ).select(*FACT_MATCH_COLUMNS)


FACT_DELIVERY_COLUMNS = [
    "delivery_key", "match_key", "batter_key", "bowler_key", "batting_team_key", "delivery_id",
    "match_id", "innings_number", "over_number", "ball_number", "batting_team", "is_super_over",
    "batter", "bowler", "batter_runs", "total_runs", "is_four", "is_six", "is_wicket",
    "bowler_wickets", "bowler_runs_conceded", "is_ball_faced", "is_illegal_delivery",
]

# What the table keeps besides, for the ball-by-ball page of a match.
BALL_DETAIL_COLUMNS = ["non_striker", "extra_runs", "player_out", "dismissal_kind"]


def fact_deliveries(balls: DataFrame) -> DataFrame:
    """Every staged ball, super overs included, with its five keys."""
    return balls.select(
        sk("delivery_id").alias("delivery_key"),
        sk("match_id").alias("match_key"),
        sk("batter").alias("batter_key"),
        sk("bowler").alias("bowler_key"),
        sk("batting_team").alias("batting_team_key"),
        *FACT_DELIVERY_COLUMNS[5:],
        *BALL_DETAIL_COLUMNS,
    )


def fact_player_performance(performance: DataFrame) -> DataFrame:
    return performance.select(
        sk("match_id", "player_name").alias("performance_key"),
        sk("match_id").alias("match_key"),
        sk("player_name").alias("player_key"),
        *performance.columns,
    )


def fact_season_results(results: DataFrame, seasons: DataFrame) -> DataFrame:
    """Champion per season: the match winner of its single final.

    No final, two or more finals, or a final without a match winner give a
    null champion.
    """
    finals = (
        results.where(F.col("event_stage") == "final")
        .groupBy("season")
        .agg(
            F.count(F.lit(1)).alias("finals"),
            F.max("match_winner").alias("final_winner"),
            F.max("match_id").alias("final_id"),
        )
    )
    one = (F.col("finals") == 1) & F.col("final_winner").isNotNull()
    return seasons.join(finals, "season", "left").select(
        "season_key", "season",
        F.when(one, F.col("final_winner")).alias("champion"),
        F.when(one, F.col("final_id")).alias("final_match_id"),
    )


def match_sides(matches: DataFrame) -> DataFrame:
    """Every match twice, once per side: its columns, ``team_name``, ``opponent`` and ``is_win``."""
    sides = matches.select(
        "*",
        F.inline(F.array(
            F.struct(F.col("team_1").alias("team_name"), F.col("team_2").alias("opponent")),
            F.struct(F.col("team_2").alias("team_name"), F.col("team_1").alias("opponent")),
        )),
    )
    return sides.withColumn("is_win", F.when(F.col("team_name") == F.col("match_winner"), 1).otherwise(0))


def bridge_match_team(results: DataFrame) -> DataFrame:
    """Two rows per match, one per side, with the opponent and a win flag."""
    return match_sides(results).select(
        sk("match_id", "team_name").alias("match_team_key"),
        sk("match_id").alias("match_key"),
        sk("team_name").alias("team_key"),
        "match_id", "team_name", "opponent", "is_win",
    )


def bridge_player_match_team(rosters: DataFrame) -> DataFrame:
    """Distinct (match, player, team) over the current revisions' rosters."""
    teams = rosters.select("match_id", F.explode("players").alias("team_key", "names"))
    entries = teams.select(
        "match_id",
        std_team("team_key").alias("team_name"),
        F.explode("names").alias("entry"),
    )
    roster = entries.select("match_id", blank_null("entry").alias("player_name"), "team_name").where(
        F.col("player_name").isNotNull()
    ).distinct()
    return roster.select(
        sk("match_id", "player_name").alias("player_match_key"),
        sk("match_id").alias("match_key"),
        sk("player_name").alias("player_key"),
        sk("team_name").alias("team_key"),
        "match_id", "player_name", "team_name",
    )
