"""Reference SQL (DuckDB dialect) for the dashboard pages and report measures.

Written for the unfiltered view, which is what the ready-made jobs return;
the filtered variants are covered by the Spark tests on hand-built
warehouses. Each statement restates its query from the raw tables.
"""

from __future__ import annotations

from crease.operators.staging_sql import half_up, with_tables

YEAR = "TRY_CAST(regexp_extract(season, '^(\\d{4})', 1) AS INTEGER)"


EXTRA = {
    "regular_match_totals": """
SELECT match_id, CAST(sum(total_runs) AS BIGINT) AS match_runs, CAST(sum(is_wicket) AS BIGINT) AS match_wickets,
  count(*) AS match_balls
FROM fact_deliveries WHERE NOT is_super_over GROUP BY match_id""",
    "team_standings": f"""
SELECT team_name, matches_played, wins, {half_up('100 * wins', 'matches_played', 1)} AS win_percentage
FROM (SELECT team_name, count(DISTINCT match_id) AS matches_played, CAST(sum(is_win) AS BIGINT) AS wins
      FROM bridge_match_team GROUP BY team_name)""",
    "player_stats": f"""
SELECT player_name, runs, wickets, balls_faced, runs_conceded, balls_bowled,
  {half_up('100 * runs', 'balls_faced', 2)} AS strike_rate,
  {half_up('6 * runs_conceded', 'balls_bowled', 2)} AS economy_rate
FROM (SELECT player_name, CAST(sum(runs_scored) AS BIGINT) AS runs, CAST(sum(wickets) AS BIGINT) AS wickets,
        CAST(sum(balls_faced) AS BIGINT) AS balls_faced, CAST(sum(runs_conceded) AS BIGINT) AS runs_conceded,
        CAST(sum(balls_bowled) AS BIGINT) AS balls_bowled
      FROM fact_player_performance GROUP BY player_name)""",
    "season_player_totals": """
SELECT m.season, p.player_name, CAST(sum(p.runs_scored) AS BIGINT) AS runs, CAST(sum(p.wickets) AS BIGINT) AS wickets
FROM fact_player_performance p JOIN fact_matches m USING (match_id)
GROUP BY m.season, p.player_name""",
    "leaders": """
SELECT r.season, r.top_runs, r.run_leaders, w.top_wickets, w.wicket_leaders
FROM (
  SELECT t.season, b.top AS top_runs, string_agg(t.player_name, ', ' ORDER BY t.player_name) AS run_leaders
  FROM season_player_totals t
  JOIN (SELECT season, max(runs) AS top FROM season_player_totals GROUP BY season) b
    ON t.season IS NOT DISTINCT FROM b.season AND t.runs = b.top
  GROUP BY t.season, b.top
) r JOIN (
  SELECT t.season, b.top AS top_wickets, string_agg(t.player_name, ', ' ORDER BY t.player_name) AS wicket_leaders
  FROM season_player_totals t
  JOIN (SELECT season, max(wickets) AS top FROM season_player_totals GROUP BY season) b
    ON t.season IS NOT DISTINCT FROM b.season AND t.wickets = b.top
  GROUP BY t.season, b.top
) w ON r.season IS NOT DISTINCT FROM w.season""",
    "scoring_measures": """
SELECT m.season, count(*) AS matches,
  CAST(coalesce(sum(t.match_runs), 0) AS BIGINT) AS total_runs,
  CAST(coalesce(sum(t.match_wickets), 0) AS BIGINT) AS total_wickets,
  CAST(coalesce(sum(t.match_balls), 0) AS BIGINT) AS deliveries,
  coalesce(coalesce(sum(t.match_runs), 0) / count(*), 0.0) AS runs_per_match,
  CASE WHEN coalesce(sum(t.match_balls), 0) = 0 THEN 0.0 ELSE sum(t.match_runs) / sum(t.match_balls) END AS runs_per_delivery
FROM fact_matches m LEFT JOIN regular_match_totals t USING (match_id)
GROUP BY m.season""",
    "player_measures": """
SELECT player_name, runs_scored, wickets_taken, balls_faced, runs_conceded, balls_bowled, fours, sixes,
  CASE WHEN balls_faced = 0 THEN 0.0 ELSE 100 * runs_scored / balls_faced END AS strike_rate,
  CASE WHEN balls_bowled = 0 THEN 0.0 ELSE 6 * runs_conceded / balls_bowled END AS economy_rate
FROM (
  SELECT player_name, CAST(sum(runs_scored) AS BIGINT) AS runs_scored, CAST(sum(wickets) AS BIGINT) AS wickets_taken,
    CAST(sum(balls_faced) AS BIGINT) AS balls_faced, CAST(sum(runs_conceded) AS BIGINT) AS runs_conceded,
    CAST(sum(balls_bowled) AS BIGINT) AS balls_bowled, CAST(sum(fours) AS BIGINT) AS fours,
    CAST(sum(sixes) AS BIGINT) AS sixes
  FROM fact_player_performance
  WHERE performance_key IN (SELECT player_match_key FROM bridge_player_match_team)
  GROUP BY player_name
)""",
}

EXTRA_DEPENDS = {
    "regular_match_totals": ["fact_deliveries"],
    "team_standings": ["bridge_match_team"],
    "player_stats": ["fact_player_performance"],
    "season_player_totals": ["fact_player_performance", "fact_matches"],
    "leaders": ["season_player_totals"],
    "scoring_measures": ["fact_matches", "regular_match_totals"],
    "player_measures": ["fact_player_performance", "bridge_player_match_team"],
}


def q(final: str, *needs: str) -> str:
    return with_tables(final, *needs, ctes=EXTRA, depends=EXTRA_DEPENDS)


FILTER_OPTIONS_SQL = q("""
SELECT DISTINCT dimension, value FROM (
  SELECT 'season' AS dimension, season AS value FROM dim_season
  UNION ALL SELECT 'team', team_name FROM dim_team
  UNION ALL SELECT 'player', player_name FROM dim_player
  UNION ALL SELECT 'venue', venue FROM dim_venue
) WHERE value IS NOT NULL""", "dim_season", "dim_team", "dim_player", "dim_venue")

OVERVIEW_COUNTS_SQL = q("""
SELECT (SELECT count(DISTINCT match_id) FROM fact_matches) AS matches,
  (SELECT count(*) FROM dim_season) AS seasons,
  (SELECT count(*) FROM dim_player) AS players,
  (SELECT count(*) FROM dim_team) AS teams""", "fact_matches", "dim_season", "dim_player", "dim_team")

DIM_TEAM_SQL = q("SELECT * FROM dim_team", "dim_team")
DIM_PLAYER_SQL = q("SELECT * FROM dim_player", "dim_player")
STG_PLAYERS_SQL = q("SELECT * FROM stg_players", "stg_players")
STG_TEAMS_SQL = q("SELECT * FROM stg_teams", "stg_teams")

TEAM_STANDINGS_SQL = q("SELECT * FROM team_standings", "team_standings")

TEAM_KPIS_SQL = q("""
SELECT l.team_name AS leading_team, l.wins AS leading_wins, b.best AS best_win_percentage
FROM (SELECT team_name, wins FROM team_standings ORDER BY wins DESC, team_name LIMIT 1) l
CROSS JOIN (SELECT max(win_percentage) AS best FROM team_standings) b""", "team_standings")

HEAD_TO_HEAD_SQL = q("""
SELECT opponent, count(*) AS matches, CAST(sum(is_win) AS BIGINT) AS team_wins
FROM bridge_match_team
WHERE team_name = (SELECT team_name FROM team_standings ORDER BY wins DESC, team_name LIMIT 1)
GROUP BY opponent""", "bridge_match_team", "team_standings")

MATCH_RESULTS_SQL = q("""
SELECT match_id, match_date, season, venue, team_1, team_2, match_winner AS winner, toss_winner,
  toss_decision, win_by_runs, win_by_wickets
FROM fact_matches""", "fact_matches")

MATCH_KPIS_SQL = q("""
SELECT count(*) AS matches, count(DISTINCT venue) AS venues,
  coalesce(max(win_by_runs), 0) AS highest_run_margin
FROM fact_matches HAVING count(*) > 0""", "fact_matches")

MATCHES_BY_VENUE_SQL = q("""
SELECT venue, count(*) AS matches FROM fact_matches WHERE venue IS NOT NULL
GROUP BY venue ORDER BY matches DESC, venue LIMIT 12""", "fact_matches")

TOSS_DECISIONS_SQL = q("""
SELECT toss_decision, count(*) AS matches FROM fact_matches WHERE toss_decision IS NOT NULL
GROUP BY toss_decision""", "fact_matches")

TOP_SCORING_MATCHES_SQL = q("""
SELECT m.match_id, m.match_date, m.team_1, m.team_2, m.venue, t.match_runs AS total_runs
FROM fact_matches m JOIN regular_match_totals t USING (match_id)
ORDER BY total_runs DESC, m.match_id LIMIT 10""", "fact_matches", "regular_match_totals")

PLAYER_STATS_SQL = q("SELECT * FROM player_stats", "player_stats")

PLAYER_LEADERBOARD_SQL = q("""
SELECT CAST(row_number() OVER (ORDER BY runs DESC, player_name) AS INTEGER) AS rank, player_name, runs AS value
FROM player_stats ORDER BY runs DESC, player_name LIMIT 10""", "player_stats")

PLAYER_KPIS_SQL = q("""
SELECT s.player_name AS top_scorer, s.runs AS top_runs, w.player_name AS top_wicket_taker,
  w.wickets AS top_wickets, n.players
FROM (SELECT player_name, runs FROM player_stats ORDER BY runs DESC, player_name LIMIT 1) s
CROSS JOIN (SELECT player_name, wickets FROM player_stats ORDER BY wickets DESC, player_name LIMIT 1) w
CROSS JOIN (SELECT count(*) AS players FROM player_stats) n""", "player_stats")

SEASON_TRENDS_SQL = q("""
SELECT m.season, count(*) AS matches, CAST(sum(t.match_runs) AS BIGINT) AS runs,
  CAST(sum(t.match_wickets) AS BIGINT) AS wickets
FROM fact_matches m LEFT JOIN regular_match_totals t USING (match_id)
GROUP BY m.season""", "fact_matches", "regular_match_totals")

SEASON_CHAMPIONS_SQL = q("""
SELECT season, champion, final_match_id FROM fact_season_results
WHERE season IN (SELECT season FROM fact_matches)""", "fact_season_results", "fact_matches")

SEASON_PERFORMERS_SQL = q("""
SELECT player_name, CAST(sum(runs_scored) AS BIGINT) AS runs, CAST(sum(wickets) AS BIGINT) AS wickets
FROM fact_player_performance GROUP BY player_name""", "fact_player_performance")

SEASON_KPIS_SQL = q("""
SELECT 'Select one season' AS champion,
  coalesce((SELECT player_name FROM fact_player_performance GROUP BY player_name
            ORDER BY sum(runs_scored) DESC, player_name LIMIT 1), 'Not available') AS top_scorer,
  coalesce((SELECT player_name FROM fact_player_performance GROUP BY player_name
            ORDER BY sum(wickets) DESC, player_name LIMIT 1), 'Not available') AS top_wicket_taker
WHERE EXISTS (SELECT 1 FROM fact_matches)""", "fact_player_performance", "fact_matches")

SCORING_MEASURES_SQL = q("SELECT * FROM scoring_measures", "scoring_measures")

LEADERS_SQL = q("SELECT * FROM leaders", "leaders")

TEAM_MEASURES_SQL = q("""
SELECT b.team_name, m.season, count(DISTINCT b.match_id) AS team_matches, CAST(sum(b.is_win) AS BIGINT) AS team_wins,
  sum(b.is_win) / count(DISTINCT b.match_id) AS team_win_fraction
FROM bridge_match_team b JOIN fact_matches m USING (match_id)
GROUP BY b.team_name, m.season""", "bridge_match_team", "fact_matches")

PLAYER_MEASURES_SQL = q("SELECT * FROM player_measures", "player_measures")

PLAYER_COMPARISON_SQL = PLAYER_MEASURES_SQL

AVERAGE_MARGINS_SQL = q("""
SELECT season, avg(win_by_runs) AS avg_win_by_runs, avg(win_by_wickets) AS avg_win_by_wickets
FROM fact_matches GROUP BY season""", "fact_matches")

TOSS_ADVANTAGE_SQL = q("""
SELECT season, count(*) AS matches, count(*) FILTER (WHERE toss_winner = match_winner) AS toss_wins_by_winner,
  count(*) FILTER (WHERE toss_winner = match_winner) / count(*) AS toss_advantage
FROM fact_matches GROUP BY season""", "fact_matches")

HIGH_SCORING_MATCHES_SQL = q("""
SELECT CAST(350 AS BIGINT) AS threshold, count(*) FILTER (WHERE t.match_runs >= 350) AS high_scoring_matches
FROM fact_matches m JOIN regular_match_totals t USING (match_id)""", "fact_matches", "regular_match_totals")

DATA_COVERAGE_SQL = q(f"""
SELECT (SELECT season FROM dim_season ORDER BY coalesce({YEAR}, 1000000), season LIMIT 1) AS earliest_season,
  (SELECT season FROM dim_season ORDER BY coalesce({YEAR}, -1) DESC, season DESC LIMIT 1) AS latest_season,
  (SELECT max(loaded_at) FROM fact_matches) AS last_refresh""", "dim_season", "fact_matches")

SEASON_COMPARISON_SQL = q("""
SELECT s.season, s.matches, s.runs_per_match AS avg_runs_per_match, h.highest_match_total,
  l.run_leaders AS leading_batter, l.wicket_leaders AS leading_bowler
FROM scoring_measures s
LEFT JOIN (SELECT m.season, max(t.match_runs) AS highest_match_total
           FROM fact_matches m JOIN regular_match_totals t USING (match_id) GROUP BY m.season) h
  ON h.season IS NOT DISTINCT FROM s.season
LEFT JOIN leaders l ON l.season IS NOT DISTINCT FROM s.season""",
    "scoring_measures", "fact_matches", "regular_match_totals", "leaders")

MARGIN_HISTOGRAM_SQL = q("""
SELECT margin_type, bin_start, count(*) AS matches FROM (
  SELECT 'runs' AS margin_type, CAST(floor(win_by_runs / 10) * 10 AS BIGINT) AS bin_start
  FROM fact_matches WHERE win_by_runs IS NOT NULL
  UNION ALL
  SELECT 'wickets', CAST(floor(win_by_wickets / 1) * 1 AS BIGINT) FROM fact_matches WHERE win_by_wickets IS NOT NULL
) GROUP BY margin_type, bin_start""", "fact_matches")

TOP_TEAMS_SQL = q("""
SELECT team_name, wins, matches_played FROM team_standings ORDER BY wins DESC, team_name LIMIT 5""",
                  "team_standings")

TEAM_WINS_BY_SEASON_SQL = q("""
SELECT b.team_name, m.season, CAST(sum(b.is_win) AS BIGINT) AS wins
FROM bridge_match_team b JOIN fact_matches m USING (match_id) GROUP BY b.team_name, m.season""",
                            "bridge_match_team", "fact_matches")

HEAD_TO_HEAD_MATRIX_SQL = q("""
SELECT team_name, opponent, count(*) AS matches, CAST(sum(is_win) AS BIGINT) AS wins,
  sum(is_win) / count(*) AS win_fraction
FROM bridge_match_team GROUP BY team_name, opponent""", "bridge_match_team")

TEAM_PROFILE_SQL = q(f"""
SELECT p.team_name, count(*) AS matches, CAST(sum(p.won) AS BIGINT) AS wins, CAST(sum(p.lost) AS BIGINT) AS losses,
  coalesce(sum(o.own_runs), 0) / count(*) AS runs_per_match,
  arg_max(p.season, (coalesce({YEAR.replace('season', 'p.season')}, -1), p.season)) AS latest_season
FROM (
  SELECT b.team_name, b.match_id, max(b.is_win) AS won,
    max(CASE WHEN m.match_winner IS NOT NULL AND m.match_winner <> b.team_name THEN 1 ELSE 0 END) AS lost,
    any_value(m.season) AS season
  FROM bridge_match_team b JOIN fact_matches m USING (match_id)
  GROUP BY b.team_name, b.match_id
) p
LEFT JOIN (
  SELECT match_id, batting_team, sum(total_runs) AS own_runs FROM fact_deliveries WHERE NOT is_super_over
  GROUP BY match_id, batting_team
) o ON o.match_id = p.match_id AND o.batting_team = p.team_name
GROUP BY p.team_name""", "bridge_match_team", "fact_matches", "fact_deliveries")

TOSS_SHARE_BY_SEASON_SQL = q("""
SELECT season, toss_decision, matches, matches / sum(matches) OVER (PARTITION BY season) AS share
FROM (SELECT season, toss_decision, count(*) AS matches FROM fact_matches
      WHERE toss_decision IS NOT NULL GROUP BY season, toss_decision)""", "fact_matches")

MATCH_DETAIL_SQL = q("""
SELECT innings_number, over_number, ball_number, batting_team, is_super_over, batter, non_striker, bowler,
  batter_runs, extra_runs, total_runs, is_wicket, player_out, dismissal_kind
FROM int_match_deliveries
WHERE match_id = (SELECT m.match_id FROM fact_matches m JOIN regular_match_totals t USING (match_id)
                  ORDER BY t.match_runs DESC, m.match_id LIMIT 1)""",
                     "int_match_deliveries", "fact_matches", "regular_match_totals")
