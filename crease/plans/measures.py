"""Report measures: season, team and player figures behind the report pages.

Ratios here are unrounded fractions (rounding is a display concern of the
report), and an empty denominator gives 0 where the report shows a number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.columns import safe_ratio, season_year
from crease.plans.dashboard import team_standings
from crease.plans.filters import NO_FILTERS, Filters, filtered_matches, filtered_performances, filtered_sides, regular_match_totals
from crease.plans.warehouse import Warehouse


def _zero_ratio(num, den):
    return F.coalesce(safe_ratio(num, den), F.lit(0.0))


def _season_order(df: DataFrame) -> DataFrame:
    return df.orderBy(season_year("season").asc_nulls_last(), F.col("season").asc_nulls_last())


SEASON = ("season",)


def _in_order(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Seasons by year; other axes by their values."""
    order = [c for name in by for c in ([season_year(name).asc_nulls_last()] if name == "season" else []) + [F.col(name).asc_nulls_last()]]
    return df.orderBy(*order) if order else df


def _matches(w: Warehouse, f: Filters, by: Sequence[str]) -> DataFrame:
    """The filtered matches, once per side where ``by`` has a team."""
    return filtered_sides(w, f) if {"team_name", "opponent"} & set(by) else filtered_matches(w, f)


def scoring_measures(w: Warehouse, f: Filters = NO_FILTERS, by: Sequence[str] = SEASON) -> DataFrame:
    """Matches, regular-innings runs, wickets and balls, runs per match and per ball.

    ``by`` names the columns of ``fact_matches`` to group on, or ``team_name`` for the
    matches that a team played in; an empty ``by`` gives one row for all matches.
    """
    m = _matches(w, f, by).select("match_id", *by).join(regular_match_totals(w), "match_id", "left")
    agg = m.groupBy(*by).agg(
        F.count(F.lit(1)).alias("matches"),
        F.coalesce(F.sum("match_runs"), F.lit(0)).cast("bigint").alias("total_runs"),
        F.coalesce(F.sum("match_wickets"), F.lit(0)).cast("bigint").alias("total_wickets"),
        F.coalesce(F.sum("match_balls"), F.lit(0)).cast("bigint").alias("deliveries"),
    )
    return _in_order(agg.select(
        "*",
        _zero_ratio("total_runs", "matches").alias("runs_per_match"),
        _zero_ratio("total_runs", "deliveries").alias("runs_per_delivery"),
    ), by)


def _performances(w: Warehouse, f: Filters, by: Sequence[str]) -> DataFrame:
    """Filtered player-matches with the columns of ``by``: of the match, or the player's own ``team_name``."""
    perf = filtered_performances(w, f)
    if "team_name" in by:
        perf = perf.join(w.bridge_player_match_team.select("match_id", "player_name", "team_name"), ["match_id", "player_name"])
    of_match = [name for name in by if name != "team_name"]
    return perf.join(w.fact_matches.select("match_id", *of_match), "match_id") if of_match else perf


def _same(by: Sequence[str]) -> list[Column]:
    """Null-safe equality of the columns ``by`` with their copies named ``_<column>``."""
    return [F.col(name).eqNullSafe(F.col("_" + name)) for name in by]


def _copies(by: Sequence[str]) -> list[Column]:
    return [F.col(name).alias("_" + name) for name in by]


def _tied_leaders(totals: DataFrame, by: Sequence[str], value: str, top: str, names: str) -> DataFrame:
    """Per group the maximum of ``value`` and every player reaching it, names joined by ', '.

    The maximum is a grouped aggregate joined back, so no group's players
    are ever gathered into one window partition.
    """
    best = totals.groupBy(*_copies(by)).agg(F.max(value).alias(top))
    hit = totals.join(best, [*_same(by), F.col(value) == F.col(top)]).select(*by, top, "player_name")
    return hit.groupBy(*by, top).agg(
        F.array_join(F.array_sort(F.collect_list("player_name")), ", ").alias(names)
    )


def tied_leaders(performances: DataFrame, by: Sequence[str]) -> DataFrame:
    """Most runs and most wickets of a player in each group, with everyone who has them."""
    totals = performances.groupBy(*by, "player_name").agg(F.sum("runs_scored").alias("runs"), F.sum("wickets").alias("wickets"))
    runs = _tied_leaders(totals, by, "runs", "top_runs", "run_leaders")
    wkts = _tied_leaders(totals, by, "wickets", "top_wickets", "wicket_leaders")
    wkts = wkts.select(*_copies(by), "top_wickets", "wicket_leaders")
    both = runs.join(wkts, _same(by)) if by else runs.crossJoin(wkts)  # one row each
    return both.select(*by, "top_runs", "run_leaders", "top_wickets", "wicket_leaders")


def leaders(w: Warehouse, f: Filters = NO_FILTERS, by: Sequence[str] = SEASON) -> DataFrame:
    """Highest run scorer(s) and wicket taker(s) per group; ties are listed together.

    ``by`` works as in :func:`scoring_measures`; a player counts for the own team only.
    """
    return _in_order(tied_leaders(_performances(w, f, by), by), by)


def team_measures(w: Warehouse, f: Filters = NO_FILTERS, by: Sequence[str] = ("team_name", "season")) -> DataFrame:
    """Team matches, wins and unrounded win fraction; add ``opponent`` to ``by`` for head-to-head wins.

    Without ``team_name`` in ``by``, a match still counts once and its win once.
    """
    agg = filtered_sides(w, f).groupBy(*by).agg(
        F.count_distinct("match_id").alias("team_matches"),
        F.sum("is_win").cast("bigint").alias("team_wins"),
    )
    return agg.select("*", _zero_ratio("team_wins", "team_matches").alias("team_win_fraction"))


PLAYER_MEASURE_SUMS = [
    ("runs_scored", "runs_scored"), ("wickets_taken", "wickets"), ("balls_faced", "balls_faced"),
    ("runs_conceded", "runs_conceded"), ("balls_bowled", "balls_bowled"), ("fours", "fours"),
    ("sixes", "sixes"),
]


def _player_measures(perf: DataFrame, w: Warehouse, by: Sequence[str] = ("player_name",)) -> DataFrame:
    rostered = w.bridge_player_match_team.select(F.col("player_match_key").alias("performance_key"))
    p = perf.join(rostered, "performance_key", "left_semi")
    agg = p.groupBy(*by).agg(*[F.sum(src).alias(out) for out, src in PLAYER_MEASURE_SUMS])
    return agg.select(
        "*",
        _zero_ratio(F.col("runs_scored") * 100, "balls_faced").alias("strike_rate"),
        _zero_ratio(F.col("runs_conceded") * 6, "balls_bowled").alias("economy_rate"),
    )


def player_measures(w: Warehouse, f: Filters = NO_FILTERS, by: Sequence[str] = ("player_name",)) -> DataFrame:
    """Player sums and unrounded rates over rostered, filtered player-matches, most runs first.

    ``by`` may also name columns of ``fact_matches`` and the player's own ``team_name``.
    """
    perf = _performances(w, f, [name for name in by if name != "player_name"])
    return _player_measures(perf, w, by).orderBy(F.col("runs_scored").desc(), *by)


def average_margins(w: Warehouse, f: Filters = NO_FILTERS, by: Sequence[str] = SEASON) -> DataFrame:
    """Mean winning margin in runs and in wickets (nulls skipped); ``by`` as in :func:`scoring_measures`."""
    agg = _matches(w, f, by).groupBy(*by).agg(
        F.avg("win_by_runs").alias("avg_win_by_runs"),
        F.avg("win_by_wickets").alias("avg_win_by_wickets"),
    )
    return _in_order(agg, by)


def toss_advantage(w: Warehouse, f: Filters = NO_FILTERS, by: Sequence[str] = SEASON) -> DataFrame:
    """Matches, matches won by the toss winner, and that share; ``by`` as in :func:`scoring_measures`."""
    agg = _matches(w, f, by).groupBy(*by).agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("toss_winner") == F.col("match_winner")).alias("toss_wins_by_winner"),
    )
    return _in_order(agg.select("*", _zero_ratio("toss_wins_by_winner", "matches").alias("toss_advantage")), by)


def high_scoring_matches(w: Warehouse, f: Filters = NO_FILTERS, threshold: int = 350) -> DataFrame:
    """How many filtered matches reach ``threshold`` regular-innings runs (one row)."""
    m = filtered_matches(w, f).select("match_id").join(regular_match_totals(w), "match_id")
    return m.agg(F.count_if(F.col("match_runs") >= threshold).alias("high_scoring_matches")).select(
        F.lit(threshold).cast("bigint").alias("threshold"), "high_scoring_matches"
    )


def data_coverage(w: Warehouse) -> DataFrame:
    """Earliest and latest season (by leading year) and the newest current-match load."""
    y = season_year("season")
    seasons = w.dim_season.agg(
        F.min_by("season", F.struct(F.coalesce(y, F.lit(10**6)), F.col("season"))).alias("earliest_season"),
        F.max_by("season", F.struct(F.coalesce(y, F.lit(-1)), F.col("season"))).alias("latest_season"),
    )
    refresh = w.fact_matches.agg(F.max("loaded_at").alias("last_refresh"))
    return seasons.crossJoin(refresh)


def season_comparison(w: Warehouse, f: Filters = NO_FILTERS) -> DataFrame:
    """Per season: matches, average runs per match, highest match total, leading batter and bowler."""
    s = scoring_measures(w, f).select("season", "matches", F.col("runs_per_match").alias("avg_runs_per_match"))
    m = filtered_matches(w, f).select("match_id", "season").join(regular_match_totals(w), "match_id")
    high = m.groupBy(F.col("season").alias("_s1")).agg(F.max("match_runs").alias("highest_match_total"))
    lead = leaders(w, f).select(
        F.col("season").alias("_s2"),
        F.col("run_leaders").alias("leading_batter"), F.col("wicket_leaders").alias("leading_bowler"),
    )
    out = (
        s.join(high, F.col("season").eqNullSafe(F.col("_s1")), "left")
        .join(lead, F.col("season").eqNullSafe(F.col("_s2")), "left")
    )
    return _season_order(out.select(
        "season", "matches", "avg_runs_per_match", "highest_match_total", "leading_batter", "leading_bowler"
    ))


def margin_histogram(w: Warehouse, f: Filters = NO_FILTERS, run_bin: int = 10, wicket_bin: int = 1) -> DataFrame:
    """Counts of winning margins per bin, in runs and in wickets; empty bins are absent."""
    m = filtered_matches(w, f)
    runs = m.where(F.col("win_by_runs").isNotNull()).select(
        F.lit("runs").alias("margin_type"),
        (F.floor(F.col("win_by_runs") / run_bin) * run_bin).cast("bigint").alias("bin_start"),
    )
    wkts = m.where(F.col("win_by_wickets").isNotNull()).select(
        F.lit("wickets").alias("margin_type"),
        (F.floor(F.col("win_by_wickets") / wicket_bin) * wicket_bin).cast("bigint").alias("bin_start"),
    )
    return (
        runs.unionByName(wkts).groupBy("margin_type", "bin_start").agg(F.count(F.lit(1)).alias("matches"))
        .orderBy("margin_type", "bin_start")
    )


def top_teams(w: Warehouse, f: Filters = NO_FILTERS, n: int = 5) -> DataFrame:
    """The ``n`` teams with most wins, ties to the smallest name."""
    return (
        team_standings(w, f).select("team_name", "wins", "matches_played")
        .orderBy(F.col("wins").desc(), F.col("team_name").asc_nulls_last())
        .limit(n)
    )


def team_wins_by_season(w: Warehouse, f: Filters = NO_FILTERS) -> DataFrame:
    """Wins per team and season for every team-season with a filtered match."""
    return filtered_sides(w, f).groupBy("team_name", "season").agg(F.sum("is_win").cast("bigint").alias("wins"))


def head_to_head_matrix(w: Warehouse, f: Filters = NO_FILTERS) -> DataFrame:
    """Matches, wins and unrounded win fraction for every ordered pair of teams that met."""
    agg = (
        filtered_sides(w, f)
        .groupBy("team_name", "opponent")
        .agg(F.count(F.lit(1)).alias("matches"), F.sum("is_win").cast("bigint").alias("wins"))
    )
    return agg.select("*", safe_ratio("wins", "matches").alias("win_fraction"))


def team_matches(w: Warehouse, f: Filters = NO_FILTERS) -> DataFrame:
    """Every team's matches: ``season``, whether ``won`` or ``lost`` (1 or 0), and ``own_runs`` in regular innings."""
    own = (
        w.fact_deliveries.where(~F.col("is_super_over"))
        .groupBy("match_id", F.col("batting_team").alias("team_name"))
        .agg(F.sum("total_runs").alias("own_runs"))
    )
    lost = F.col("match_winner").isNotNull() & (F.col("match_winner") != F.col("team_name"))
    sides = filtered_sides(w, f).groupBy("team_name", "match_id").agg(
        F.max("is_win").alias("won"), F.max(F.when(lost, 1).otherwise(0)).alias("lost"), F.first("season").alias("season")
    )
    return sides.join(own, ["match_id", "team_name"], "left")


def team_profile(w: Warehouse, f: Filters = NO_FILTERS) -> DataFrame:
    """Per team: matches, wins, losses, own regular-innings runs per match, latest season."""
    agg = team_matches(w, f).groupBy("team_name").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum("won").cast("bigint").alias("wins"),
        F.sum("lost").cast("bigint").alias("losses"),
        F.coalesce(F.sum("own_runs"), F.lit(0)).alias("own_runs"),
        F.max_by("season", F.struct(season_year("season"), F.col("season"))).alias("latest_season"),
    )
    return agg.select(
        "team_name", "matches", "wins", "losses",
        safe_ratio("own_runs", "matches").alias("runs_per_match"),
        "latest_season",
    ).orderBy(F.col("wins").desc(), F.col("team_name").asc_nulls_last())


def toss_share_by_season(w: Warehouse, f: Filters = NO_FILTERS) -> DataFrame:
    """Share of each toss decision within each season; shares of a season add to 1."""
    counts = (
        filtered_matches(w, f).where(F.col("toss_decision").isNotNull())
        .groupBy("season", "toss_decision").agg(F.count(F.lit(1)).alias("matches"))
    )
    # One row per (season, decision) after aggregation, so this window is tiny.
    total = F.sum("matches").over(Window.partitionBy("season"))
    return _season_order(counts.select("season", "toss_decision", "matches", (F.col("matches") / total).alias("share")))


MATCH_DETAIL_COLUMNS = [
    "innings_number", "over_number", "ball_number", "batting_team", "is_super_over", "batter",
    "non_striker", "bowler", "batter_runs", "extra_runs", "total_runs", "is_wicket", "player_out",
    "dismissal_kind",
]


def match_detail(w: Warehouse, match: str | DataFrame) -> DataFrame:
    """All balls of one match in order, super overs included.

    ``match`` is a match id or a frame of ``match_id`` values (for example the
    top row of :func:`crease.plans.dashboard.top_scoring_matches`).
    """
    balls = w.fact_deliveries
    if isinstance(match, str):
        balls = balls.where(F.col("match_id") == match)
    else:
        balls = balls.join(match.select("match_id"), "match_id", "left_semi")
    return balls.select(*MATCH_DETAIL_COLUMNS).orderBy("innings_number", "over_number", "ball_number")


def player_comparison(
    w: Warehouse, f: Filters = NO_FILTERS, min_balls_faced: int = 0, min_balls_bowled: int = 0
) -> DataFrame:
    """Player measures over the filtered matches; ball minimums apply after aggregation."""
    return player_measures(w, f).where(
        (F.col("balls_faced") >= min_balls_faced) & (F.col("balls_bowled") >= min_balls_bowled)
    )
