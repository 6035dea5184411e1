"""Reference SQL (DuckDB dialect) for whole pages and innings analysis.

Pages are stated by definition: each selection is joined with every match that passes it.
"""

from __future__ import annotations

from crease.operators.staging_sql import half_up, with_tables
from crease.plans.pages_sql import EXTRA, EXTRA_DEPENDS, YEAR

TABLES = {
    "games": """
SELECT m.*, t.match_runs, t.match_wickets, t.match_balls, coalesce(r.roster, []) AS roster
FROM fact_matches m LEFT JOIN regular_match_totals t USING (match_id)
LEFT JOIN (SELECT match_id, list(DISTINCT player_name) AS roster FROM bridge_player_match_team GROUP BY match_id) r USING (match_id)""",
    "selections": """
SELECT DISTINCT unnest([season, 'All']) AS season, team, player, venue
FROM (SELECT season, team, player, unnest([venue, 'All']) AS venue
      FROM (SELECT season, venue, team, unnest(list_append(roster, 'All')) AS player
            FROM (SELECT season, venue, roster, unnest([team_1, team_2, 'All']) AS team FROM games)))""",
    "passing": """
SELECT s.*, g.match_id, g.win_by_runs, g.match_runs, g.match_wickets, g.toss_winner, g.match_winner
FROM selections s JOIN games g ON (s.season = 'All' OR s.season = g.season) AND (s.venue = 'All' OR s.venue = g.venue)
  AND (s.team = 'All' OR s.team = g.team_1 OR s.team = g.team_2) AND (s.player = 'All' OR list_contains(g.roster, s.player))""",
    "performances": """
SELECT p.*, g.season, g.venue, coalesce(t.teams, []) AS teams FROM fact_player_performance p JOIN fact_matches g USING (match_id)
LEFT JOIN (SELECT match_id, player_name, list(DISTINCT team_name) AS teams FROM bridge_player_match_team GROUP BY ALL) t USING (match_id, player_name)""",
    "own_innings": """
SELECT match_id, batting_team AS team_name, CAST(sum(total_runs) AS BIGINT) AS own_runs, CAST(sum(is_wicket) AS BIGINT) AS own_wickets, count(*) AS own_balls
FROM fact_deliveries WHERE NOT is_super_over GROUP BY match_id, batting_team""",
    "team_games": f"""
SELECT b.*, o.own_runs, o.own_wickets, o.own_balls, {YEAR} AS year FROM (
  SELECT b.team_name, b.match_id, any_value(m.season) AS season, max(b.is_win) AS won,
    max(CASE WHEN m.match_winner <> b.team_name THEN 1 ELSE 0 END) AS lost
  FROM bridge_match_team b JOIN fact_matches m USING (match_id) GROUP BY b.team_name, b.match_id
) b LEFT JOIN own_innings o USING (match_id, team_name)""",
    "overs": """
SELECT match_id, innings_number, over_number, any_value(batting_team) AS batting_team, any_value(is_super_over) AS is_super_over,
  CAST(sum(total_runs) AS BIGINT) AS runs, CAST(sum(is_wicket) AS BIGINT) AS wickets, count(*) FILTER (WHERE is_illegal_delivery = 0) AS legal_balls
FROM fact_deliveries GROUP BY match_id, innings_number, over_number""",
    "on_axis": """
SELECT 'overall' AS axis, 'All' AS axis_value, match_id, match_runs AS runs, match_wickets AS wickets, match_balls AS balls FROM games
UNION ALL SELECT 'season', season, match_id, match_runs, match_wickets, match_balls FROM games
UNION ALL SELECT 'venue', venue, match_id, match_runs, match_wickets, match_balls FROM games
UNION ALL SELECT 'team', team_name, match_id, own_runs, own_wickets, own_balls FROM team_games WHERE team_name IS NOT NULL""",
    "player_on_axis": """
SELECT a.axis, a.axis_value, p.player_name, CAST(sum(p.runs_scored) AS BIGINT) AS runs, CAST(sum(p.wickets) AS BIGINT) AS wickets
FROM on_axis a JOIN performances p ON p.match_id = a.match_id AND (a.axis <> 'team' OR list_contains(p.teams, a.axis_value))
GROUP BY ALL""",
}
NEEDS = {
    "games": ["fact_matches", "regular_match_totals", "bridge_player_match_team"],
    "selections": ["games"],
    "passing": ["selections", "games"],
    "performances": ["fact_player_performance", "fact_matches", "bridge_player_match_team"],
    "own_innings": ["fact_deliveries"],
    "team_games": ["bridge_match_team", "fact_matches", "own_innings"],
    "overs": ["fact_deliveries"],
    "on_axis": ["games", "team_games"],
    "player_on_axis": ["on_axis", "performances"],
}


def q(final: str, *needs: str) -> str:
    return with_tables(final, *needs, ctes=EXTRA | TABLES, depends=EXTRA_DEPENDS | NEEDS)


SLICERS = ("season", "venue", "winner", "toss_decision", "result_type")

MATCH_PAGE_SLICERS_SQL = q(f"""
SELECT {", ".join(f"CASE WHEN GROUPING({s}) = 1 THEN 'All' ELSE {s} END AS {s}" for s in SLICERS)},
  count(*) AS matches, count(DISTINCT venue_name) AS venues,
  coalesce(max(win_by_runs), 0) AS highest_run_margin,
  max(match_runs) AS highest_total_runs,
  first(match_id ORDER BY match_runs DESC, match_id) FILTER (WHERE match_runs IS NOT NULL) AS highest_match_id
FROM (SELECT season, venue, venue AS venue_name, match_winner AS winner, toss_decision, result_type, match_id, win_by_runs, t.match_runs
      FROM fact_matches LEFT JOIN regular_match_totals t USING (match_id))
GROUP BY CUBE ({", ".join(SLICERS)})
HAVING {" AND ".join(f"(GROUPING({s}) = 1 OR {s} <> 'All')" for s in SLICERS)}""", "fact_matches", "regular_match_totals")

FILTERED_DASHBOARD_PAGES_SQL = q("""
SELECT g.season, g.team, g.player, g.venue, matches, highest_run_margin, leading_team, leading_wins, total_runs, total_wickets,
  toss_wins_by_winner, coalesce(players, 0) AS players, top_scorer, top_runs, top_wicket_taker, top_wickets
FROM (
  SELECT season, team, player, venue, count(*) AS matches, coalesce(max(win_by_runs), 0) AS highest_run_margin,
    CAST(coalesce(sum(match_runs), 0) AS BIGINT) AS total_runs, CAST(coalesce(sum(match_wickets), 0) AS BIGINT) AS total_wickets,
    count(*) FILTER (WHERE toss_winner = match_winner) AS toss_wins_by_winner
  FROM passing GROUP BY ALL
) g
JOIN (
  SELECT season, team, player, venue, first(side ORDER BY wins DESC, side) AS leading_team, max(wins) AS leading_wins
  FROM (SELECT season, team, player, venue, b.team_name AS side, CAST(sum(b.is_win) AS BIGINT) AS wins
        FROM passing JOIN bridge_match_team b USING (match_id) GROUP BY ALL)
  GROUP BY ALL
) l USING (season, team, player, venue)
LEFT JOIN (
  SELECT season, team, player, venue, count(*) AS players,
    first(player_name ORDER BY runs DESC, player_name) AS top_scorer, max(runs) AS top_runs,
    first(player_name ORDER BY wickets DESC, player_name) AS top_wicket_taker, max(wickets) AS top_wickets
  FROM (
    SELECT s.season, s.team, s.player, s.venue, p.player_name, CAST(sum(runs_scored) AS BIGINT) AS runs, CAST(sum(wickets) AS BIGINT) AS wickets
    FROM performances p JOIN selections s
      ON (s.player = 'All' OR s.player = p.player_name) AND (s.season = 'All' OR s.season = p.season)
      AND (s.venue = 'All' OR s.venue = p.venue) AND (s.team = 'All' OR list_contains(p.teams, s.team))
    GROUP BY ALL
  ) GROUP BY ALL
) k USING (season, team, player, venue)""", "passing", "performances", "selections", "bridge_match_team")

TEAM_PAGE_SEASON_RANGES_SQL = q(f"""
SELECT f.year AS from_year, t.year AS to_year, team_name, count(*) AS matches, CAST(sum(won) AS BIGINT) AS wins, CAST(sum(lost) AS BIGINT) AS losses,
  {half_up('100 * CAST(sum(won) AS BIGINT)', 'count(*)', 1)} AS win_percentage,
  coalesce(sum(own_runs), 0) / count(*) AS runs_per_match,
  arg_max(season, (p.year, season)) AS latest_season
FROM team_games p
JOIN (SELECT DISTINCT {YEAR} AS year FROM fact_matches) f ON f.year <= p.year
JOIN (SELECT DISTINCT {YEAR} AS year FROM fact_matches) t ON t.year >= p.year
WHERE team_name IS NOT NULL
GROUP BY f.year, t.year, team_name""", "team_games", "fact_matches")

INNINGS_PROGRESSION_SQL = q("""
SELECT a.match_id, a.innings_number, a.over_number, any_value(a.batting_team) AS batting_team, any_value(a.is_super_over) AS is_super_over,
  any_value(a.runs) AS runs, any_value(a.wickets) AS wickets, any_value(a.legal_balls) AS legal_balls,
  CAST(sum(b.runs) AS BIGINT) AS runs_so_far, CAST(sum(b.wickets) AS BIGINT) AS wickets_so_far, CAST(sum(b.legal_balls) AS BIGINT) AS legal_balls_so_far,
  CASE WHEN sum(b.legal_balls) > 0 THEN 6 * sum(b.runs) / sum(b.legal_balls) END AS run_rate
FROM overs a JOIN overs b ON a.match_id = b.match_id AND a.innings_number = b.innings_number AND b.over_number <= a.over_number
GROUP BY a.match_id, a.innings_number, a.over_number""", "overs")

BATTER_BOWLER_MATCHUPS_SQL = q(f"""
SELECT batter, bowler, matches, balls_faced, runs, fours, sixes, dismissals, coalesce({half_up('100 * runs', 'balls_faced', 2)}, 0.0) AS strike_rate
FROM (
  SELECT batter, bowler, count(DISTINCT match_id) AS matches, CAST(sum(is_ball_faced) AS BIGINT) AS balls_faced, CAST(sum(batter_runs) AS BIGINT) AS runs,
    CAST(sum(is_four) AS BIGINT) AS fours, CAST(sum(is_six) AS BIGINT) AS sixes, CAST(sum(bowler_wickets) AS BIGINT) AS dismissals
  FROM fact_deliveries WHERE NOT is_super_over GROUP BY batter, bowler
)""", "fact_deliveries")

REPORT_MEASURES_BY_AXIS_SQL = q("""
SELECT m.*, top_runs, run_leaders, top_wickets, wicket_leaders
FROM (
  SELECT axis, axis_value, count(*) AS matches, CAST(coalesce(sum(runs), 0) AS BIGINT) AS total_runs, CAST(coalesce(sum(wickets), 0) AS BIGINT) AS total_wickets,
    CAST(coalesce(sum(balls), 0) AS BIGINT) AS deliveries, coalesce(sum(runs), 0) / count(*) AS runs_per_match,
    CASE WHEN coalesce(sum(balls), 0) = 0 THEN 0.0 ELSE sum(runs) / sum(balls) END AS runs_per_delivery,
    avg(win_by_runs) AS avg_win_by_runs, avg(win_by_wickets) AS avg_win_by_wickets,
    count(*) FILTER (WHERE toss_winner = match_winner) / count(*) AS toss_advantage
  FROM on_axis JOIN fact_matches USING (match_id) GROUP BY axis, axis_value
) m LEFT JOIN (
  SELECT axis, axis_value, max(runs) AS top_runs, max(wickets) AS top_wickets,
    array_to_string(list(player_name ORDER BY player_name) FILTER (WHERE runs = most_runs), ', ') AS run_leaders,
    array_to_string(list(player_name ORDER BY player_name) FILTER (WHERE wickets = most_wickets), ', ') AS wicket_leaders
  FROM (SELECT *, max(runs) OVER (PARTITION BY axis, axis_value) AS most_runs, max(wickets) OVER (PARTITION BY axis, axis_value) AS most_wickets FROM player_on_axis)
  GROUP BY axis, axis_value
) l ON l.axis = m.axis AND l.axis_value IS NOT DISTINCT FROM m.axis_value""", "on_axis", "player_on_axis", "fact_matches")

LOAD_AUDIT_SQL = """
WITH raw AS (
  SELECT 'matches' AS dataset_name, file_hash, loaded_at FROM raw_matches
  UNION ALL SELECT 'players', file_hash, loaded_at FROM raw_players
  UNION ALL SELECT 'teams', file_hash, loaded_at FROM raw_teams
  UNION ALL SELECT 'deliveries', file_hash, loaded_at FROM raw_deliveries
), landed AS (
  SELECT dataset_name, file_hash, count(DISTINCT loaded_at) AS load_attempts, count(*) FILTER (WHERE loaded_at = latest) AS raw_rows
  FROM (SELECT *, max(loaded_at) OVER (PARTITION BY dataset_name, file_hash) AS latest FROM raw) GROUP BY dataset_name, file_hash
), finished AS (
  SELECT dataset_name, file_hash, record_count AS ledger_records FROM ingestion_metadata WHERE load_status = 'LOADED'
)
SELECT k.dataset_name, k.file_hash, ledger_records, coalesce(load_attempts, 0) AS load_attempts, coalesce(raw_rows, 0) AS raw_rows,
  CASE WHEN f.file_hash IS NULL THEN 'unfinished'
    WHEN ledger_records > 0 AND coalesce(raw_rows, 0) = 0 THEN 'missing'
    WHEN ledger_records IS DISTINCT FROM coalesce(raw_rows, 0) THEN 'mismatch' ELSE 'complete' END AS status
FROM (SELECT dataset_name, file_hash FROM ingestion_metadata UNION SELECT dataset_name, file_hash FROM raw) k
LEFT JOIN landed l USING (dataset_name, file_hash)
LEFT JOIN finished f USING (dataset_name, file_hash)"""
