"""Dashboard pages: home, team, player, match and season analysis.

Every function takes a :class:`Warehouse` and :class:`Filters` and returns a
lazy DataFrame. Rankings always carry a tie-breaker so results are total
orders; headline (KPI) queries return no row when their page is empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.columns import ratio_half_up, season_year
from crease.plans.filters import NO_FILTERS, Filters, filtered_matches, filtered_performances, filtered_sides, regular_match_totals
from crease.plans.warehouse import Warehouse


def _top_name(name: str, value: str):
    """Name with the largest value, ties to the smallest name."""
    return F.min_by(F.col(name), F.struct(-F.col(value), F.col(name)))


def filter_options(w: Warehouse) -> DataFrame:
    """Sorted distinct option values for the season, team, player and venue filters."""
    parts = [
        w.dim_season.select(F.lit("season").alias("dimension"), F.col("season").alias("value")),
        w.dim_team.select(F.lit("team").alias("dimension"), F.col("team_name").alias("value")),
        w.dim_player.select(F.lit("player").alias("dimension"), F.col("player_name").alias("value")),
        w.dim_venue.select(F.lit("venue").alias("dimension"), F.col("venue").alias("value")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("value").isNotNull()).distinct().orderBy("dimension", "value")


def overview_counts(w: Warehouse) -> DataFrame:
    """Matches, seasons, players and teams of the whole warehouse (one row)."""
    return (
        w.fact_matches.agg(F.count_distinct("match_id").alias("matches"))
        .crossJoin(w.dim_season.agg(F.count(F.lit(1)).alias("seasons")))
        .crossJoin(w.dim_player.agg(F.count(F.lit(1)).alias("players")))
        .crossJoin(w.dim_team.agg(F.count(F.lit(1)).alias("teams")))
    )


def team_standings(w: Warehouse, f: Filters = NO_FILTERS) -> DataFrame:
    """Matches played, wins and win percentage (1 place) per team, most wins first."""
    agg = filtered_sides(w, f).groupBy("team_name").agg(
        F.count_distinct("match_id").alias("matches_played"),
        F.sum("is_win").cast("bigint").alias("wins"),
    )
    return agg.select(
        "team_name", "matches_played", "wins",
        ratio_half_up(F.col("wins") * 100, "matches_played", 1).alias("win_percentage"),
    ).orderBy(F.col("wins").desc(), F.col("team_name").asc_nulls_last())


def team_kpis(w: Warehouse, f: Filters = NO_FILTERS) -> DataFrame:
    """Leading team, its wins and the best win percentage; no row for an empty page."""
    s = team_standings(w, f)
    return s.agg(
        _top_name("team_name", "wins").alias("leading_team"),
        F.max("wins").alias("leading_wins"),
        F.max("win_percentage").alias("best_win_percentage"),
        F.count(F.lit(1)).alias("_n"),
    ).where(F.col("_n") > 0).drop("_n")


def leading_team(w: Warehouse, f: Filters = NO_FILTERS) -> DataFrame:
    """One-row frame with the leading team's name, for drill-downs that need a team."""
    return team_kpis(w, f).select(F.col("leading_team").alias("team_name"))


def head_to_head(w: Warehouse, f: Filters = NO_FILTERS, team: str | DataFrame | None = None) -> DataFrame:
    """One team's matches and wins against each opponent over the filtered matches.

    ``team`` is a standardized team name, or a one-column frame of names
    (e.g. :func:`leading_team`) that is semi-joined instead of collected.
    """
    sides = filtered_sides(w, f)
    if team is None:
        # A global aggregate has exactly one row, so broadcasting it is safe and
        # keeps the team's rows from being shuffled onto one task.
        team = F.broadcast(leading_team(w, f))
    if isinstance(team, str):
        sides = sides.where(F.col("team_name") == team)
    else:
        sides = sides.join(team.select("team_name"), "team_name", "left_semi")
    return sides.groupBy("opponent").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum("is_win").cast("bigint").alias("team_wins"),
    ).orderBy(F.col("team_wins").desc(), F.col("opponent").asc_nulls_last())


def match_results(w: Warehouse, f: Filters = NO_FILTERS) -> DataFrame:
    """Filtered matches, newest first."""
    return filtered_matches(w, f).select(
        "match_id", "match_date", "season", "venue", "team_1", "team_2",
        F.col("match_winner").alias("winner"),
        "toss_winner", "toss_decision", "win_by_runs", "win_by_wickets",
    ).orderBy(F.col("match_date").desc_nulls_last(), F.col("match_id").asc())


def match_kpis(w: Warehouse, f: Filters = NO_FILTERS) -> DataFrame:
    """Matches in view, distinct venues and the highest run margin; no row when empty."""
    return filtered_matches(w, f).agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_distinct("venue").alias("venues"),
        F.coalesce(F.max("win_by_runs"), F.lit(0).cast("bigint")).alias("highest_run_margin"),
    ).where(F.col("matches") > 0)


def matches_by_venue(w: Warehouse, f: Filters = NO_FILTERS, n: int = 12) -> DataFrame:
    """The ``n`` venues with most filtered matches, ties to the smallest venue."""
    return (
        filtered_matches(w, f).where(F.col("venue").isNotNull())
        .groupBy("venue").agg(F.count(F.lit(1)).alias("matches"))
        .orderBy(F.col("matches").desc(), F.col("venue").asc())
        .limit(n)
    )


def toss_decisions(w: Warehouse, f: Filters = NO_FILTERS) -> DataFrame:
    """Filtered matches per toss decision."""
    return (
        filtered_matches(w, f).where(F.col("toss_decision").isNotNull())
        .groupBy("toss_decision").agg(F.count(F.lit(1)).alias("matches"))
        .orderBy("toss_decision")
    )


def top_scoring_matches(w: Warehouse, f: Filters = NO_FILTERS, n: int = 10) -> DataFrame:
    """The ``n`` filtered matches with most regular-innings runs, ties to the smallest id."""
    totals = regular_match_totals(w)
    m = filtered_matches(w, f).select("match_id", "match_date", "team_1", "team_2", "venue")
    return (
        m.join(totals, "match_id")
        .select("match_id", "match_date", "team_1", "team_2", "venue", F.col("match_runs").alias("total_runs"))
        .orderBy(F.col("total_runs").desc(), F.col("match_id").asc())
        .limit(n)
    )


def player_stats(w: Warehouse, f: Filters = NO_FILTERS) -> DataFrame:
    """Per-player sums and rates (2 places, null on zero balls), most runs first."""
    p = filtered_performances(w, f)
    agg = p.groupBy("player_name").agg(
        F.sum("runs_scored").alias("runs"),
        F.sum("wickets").alias("wickets"),
        F.sum("balls_faced").alias("balls_faced"),
        F.sum("runs_conceded").alias("runs_conceded"),
        F.sum("balls_bowled").alias("balls_bowled"),
    )
    return agg.select(
        "*",
        ratio_half_up(F.col("runs") * 100, "balls_faced", 2).alias("strike_rate"),
        ratio_half_up(F.col("runs_conceded") * 6, "balls_bowled", 2).alias("economy_rate"),
    ).orderBy(F.col("runs").desc(), F.col("player_name").asc())


def player_leaderboard(w: Warehouse, f: Filters = NO_FILTERS, metric: str = "runs", n: int = 10) -> DataFrame:
    """Top ``n`` players by runs or wickets, ranked 1..n, ties to the smallest name."""
    if metric not in ("runs", "wickets"):
        raise ValueError("metric must be 'runs' or 'wickets'")
    top = (
        player_stats(w, f)
        .select("player_name", F.col(metric).alias("value"))
        .orderBy(F.col("value").desc(), F.col("player_name").asc())
        .limit(n)
    )
    rank = F.row_number().over(Window.orderBy(F.col("value").desc(), F.col("player_name").asc()))
    return top.select(rank.cast("int").alias("rank"), "player_name", "value").orderBy("rank")


def player_kpis(w: Warehouse, f: Filters = NO_FILTERS) -> DataFrame:
    """Top scorer, top wicket taker and players in view; no row when empty."""
    s = player_stats(w, f)
    return s.agg(
        _top_name("player_name", "runs").alias("top_scorer"),
        F.max("runs").alias("top_runs"),
        _top_name("player_name", "wickets").alias("top_wicket_taker"),
        F.max("wickets").alias("top_wickets"),
        F.count(F.lit(1)).alias("players"),
    ).where(F.col("players") > 0)


def season_trends(w: Warehouse, f: Filters = NO_FILTERS) -> DataFrame:
    """Per season: filtered matches and both sides' regular-innings runs and wickets."""
    m = filtered_matches(w, f).select("match_id", "season")
    joined = m.join(regular_match_totals(w), "match_id", "left")
    return joined.groupBy("season").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum("match_runs").alias("runs"),
        F.sum("match_wickets").alias("wickets"),
    ).orderBy(season_year("season").asc_nulls_last(), F.col("season").asc_nulls_last())


def season_champions(w: Warehouse, f: Filters = NO_FILTERS) -> DataFrame:
    """Champions of seasons that have a filtered match; filters never change the champion."""
    # Distinct first: the semi join then sees one row per season, not per match.
    seasons = filtered_matches(w, f).select("season").distinct()
    return (
        w.fact_season_results.join(seasons, "season", "left_semi")
        .select("season", "champion", "final_match_id")
        .orderBy(F.col("season").desc())
    )


def season_performers(w: Warehouse, f: Filters = NO_FILTERS) -> DataFrame:
    """Runs and wickets per player over performances passing both the match and player filters."""
    p = filtered_performances(w, f).join(filtered_matches(w, f).select("match_id"), "match_id", "left_semi")
    return p.groupBy("player_name").agg(
        F.sum("runs_scored").alias("runs"),
        F.sum("wickets").alias("wickets"),
    )


def season_kpis(w: Warehouse, f: Filters = NO_FILTERS) -> DataFrame:
    """Champion of the selected season, top scorer and wicket taker; no row when empty."""
    na = F.lit("Not available")
    page = filtered_matches(w, f).agg(F.count(F.lit(1)).alias("_matches"))
    perf = season_performers(w, f).agg(
        F.coalesce(_top_name("player_name", "runs"), na).alias("top_scorer"),
        F.coalesce(_top_name("player_name", "wickets"), na).alias("top_wicket_taker"),
    )
    if f.season is None:
        champ = page.select(F.lit("Select one season").alias("champion"))
    else:
        champ = w.fact_season_results.where(F.col("season") == f.season).agg(
            F.coalesce(F.max("champion"), na).alias("champion")
        )
    return (
        page.where(F.col("_matches") > 0)
        .crossJoin(champ)
        .crossJoin(perf)
        .select("champion", "top_scorer", "top_wicket_taker")
    )
