"""Reference SQL (DuckDB dialect) for the declared data checks.

The declarations themselves (which columns must be non-null, unique, in a
set, or point at a parent) are shared with the Spark checks; the SQL below
evaluates them independently, one statement per check.
"""

from __future__ import annotations

from crease.operators.quality import ACCEPTED_VALUES, NOT_NULL, RELATIONSHIPS, ROW_RULES, UNIQUE
from crease.operators.staging_sql import with_tables

# Checked table name -> the table that holds its full rows.
_SOURCE = {"int_match_deliveries": "int_match_deliveries", "int_match_results": "int_match_results"}


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


def _tables(names) -> list[str]:
    return sorted(set(names))


NOT_NULL_VIOLATIONS_SQL = with_tables(
    "SELECT * FROM (\n" + _union([
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM {t}"
        for t, cols in NOT_NULL.items() for c in cols
    ]) + "\n) WHERE null_rows > 0",
    *_tables(NOT_NULL),
)

UNIQUE_VIOLATIONS_SQL = with_tables(
    "SELECT * FROM (\n" + _union([
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS repeated_values, "
        f"CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS excess_rows "
        f"FROM (SELECT {c}, count(*) AS n FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)"
        for t, cols in UNIQUE.items() for c in cols
    ]) + "\n) WHERE repeated_values > 0",
    *_tables(UNIQUE),
)

ACCEPTED_VALUE_VIOLATIONS_SQL = with_tables(
    _union([
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS rows "
        f"FROM {t} WHERE {c} IS NOT NULL AND CAST({c} AS VARCHAR) NOT IN ({', '.join(repr(v) for v in vals)}) "
        f"GROUP BY CAST({c} AS VARCHAR)"
        for (t, c), vals in ACCEPTED_VALUES.items()
    ]),
    *_tables(t for t, _ in ACCEPTED_VALUES),
)

ORPHAN_KEY_VIOLATIONS_SQL = with_tables(
    "SELECT table_name, column_name, sum(n) AS orphan_rows FROM (\n" + _union([
        f"SELECT '{ct}' AS table_name, '{cc}' AS column_name, count(*) AS n FROM {ct} c "
        f"WHERE c.{cc} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {pt} p WHERE CAST(p.{pc} AS VARCHAR) = CAST(c.{cc} AS VARCHAR))"
        for ct, cc, pt, pc in RELATIONSHIPS
    ]) + "\n) GROUP BY table_name, column_name HAVING sum(n) > 0",
    *_tables([r[0] for r in RELATIONSHIPS] + [r[2] for r in RELATIONSHIPS]),
)

EXPRESSION_VIOLATIONS_SQL = with_tables(
    "SELECT * FROM (\n" + _union([
        f"SELECT '{t}' AS table_name, '{r}' AS rule, count(*) FILTER (WHERE NOT ({r})) AS rows FROM {t}"
        for t, r in ROW_RULES
    ]) + "\n) WHERE rows > 0",
    *_tables(t for t, _ in ROW_RULES),
)

DELIVERY_MATCH_EXISTS_SQL = with_tables("""
SELECT delivery_id, match_id FROM stg_deliveries d
WHERE NOT EXISTS (SELECT 1 FROM dim_match m WHERE m.match_id = d.match_id)""", "stg_deliveries", "dim_match")

MATCH_SEASON_EXISTS_SQL = with_tables("""
SELECT match_id, season FROM dim_match m
WHERE NOT EXISTS (SELECT 1 FROM dim_season s WHERE s.season = m.season)""", "dim_match", "dim_season")

MATCH_TEAM_VALUES_SQL = with_tables("""
SELECT match_id, team_1, team_2 FROM stg_matches
WHERE team_1 IS NULL OR team_2 IS NULL OR team_1 = team_2""", "stg_matches")

TEAM_REFERENCES_EXIST_SQL = with_tables("""
SELECT match_id, column_name, team_name FROM (
  SELECT match_id, 'team_1' AS column_name, team_1 AS team_name FROM stg_matches
  UNION ALL SELECT match_id, 'team_2', team_2 FROM stg_matches
  UNION ALL SELECT match_id, 'winner', winner FROM stg_matches
) r
WHERE team_name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_team t WHERE t.team_name = r.team_name)""",
    "stg_matches", "dim_team")

MATCH_OUTCOME_INTEGRITY_SQL = with_tables("""
SELECT match_id, team_1, team_2, toss_winner, winner, eliminator, result_type, win_by_runs, win_by_wickets
FROM int_match_results
WHERE (result_type = 'win' AND winner IS NULL)
   OR (result_type = 'win' AND win_by_runs IS NULL AND win_by_wickets IS NULL)
   OR (win_by_runs IS NOT NULL AND win_by_wickets IS NOT NULL)
   OR (result_type = 'tie' AND winner IS NOT NULL)
   OR (winner IS NOT NULL AND winner NOT IN (team_1, team_2))
   OR (eliminator IS NOT NULL AND eliminator NOT IN (team_1, team_2))
   OR (toss_winner IS NOT NULL AND toss_winner NOT IN (team_1, team_2))""", "int_match_results")

PARTICIPATION_INTEGRITY_SQL = with_tables("""
SELECT m.match_id, 'team_rows' AS "check"
FROM fact_matches m
LEFT JOIN (SELECT match_id, count(*) AS n, sum(is_win) AS w FROM bridge_match_team GROUP BY match_id) b USING (match_id)
WHERE coalesce(b.n, 0) <> 2 OR coalesce(b.w, 0) <> CASE WHEN m.match_winner IS NOT NULL THEN 1 ELSE 0 END
UNION ALL
SELECT r.match_id, 'roster_team' FROM bridge_player_match_team r
WHERE NOT EXISTS (SELECT 1 FROM bridge_match_team b WHERE b.match_id = r.match_id AND b.team_name = r.team_name)
UNION ALL
SELECT p.match_id, 'not_rostered' FROM fact_player_performance p
WHERE NOT EXISTS (SELECT 1 FROM bridge_player_match_team r
                  WHERE r.match_id = p.match_id AND r.player_name = p.player_name)""",
    "fact_matches", "bridge_match_team", "bridge_player_match_team", "fact_player_performance")

PERFORMANCE_RECONCILIATION_SQL = with_tables("""
SELECT coalesce(b.match_id, p.match_id) AS match_id,
  b.ball_runs, p.player_runs, b.ball_balls_faced, p.player_balls_faced, b.ball_wickets, p.player_wickets,
  b.ball_runs_conceded, p.player_runs_conceded, b.ball_balls_bowled, p.player_balls_bowled
FROM (
  SELECT match_id, CAST(sum(batter_runs) AS BIGINT) AS ball_runs, CAST(sum(is_ball_faced) AS BIGINT) AS ball_balls_faced,
    CAST(sum(bowler_wickets) AS BIGINT) AS ball_wickets, CAST(sum(bowler_runs_conceded) AS BIGINT) AS ball_runs_conceded,
    count(*) FILTER (WHERE is_illegal_delivery = 0) AS ball_balls_bowled
  FROM fact_deliveries WHERE NOT is_super_over GROUP BY match_id
) b FULL OUTER JOIN (
  SELECT match_id, CAST(sum(runs_scored) AS BIGINT) AS player_runs, CAST(sum(balls_faced) AS BIGINT) AS player_balls_faced,
    CAST(sum(wickets) AS BIGINT) AS player_wickets, CAST(sum(runs_conceded) AS BIGINT) AS player_runs_conceded,
    CAST(sum(balls_bowled) AS BIGINT) AS player_balls_bowled
  FROM fact_player_performance GROUP BY match_id
) p ON p.match_id = b.match_id
WHERE b.match_id IS NULL OR p.match_id IS NULL
   OR b.ball_runs IS DISTINCT FROM p.player_runs OR b.ball_balls_faced IS DISTINCT FROM p.player_balls_faced
   OR b.ball_wickets IS DISTINCT FROM p.player_wickets OR b.ball_runs_conceded IS DISTINCT FROM p.player_runs_conceded
   OR b.ball_balls_bowled IS DISTINCT FROM p.player_balls_bowled""", "fact_deliveries", "fact_player_performance")

PERFORMANCE_VALUES_SQL = with_tables("""
SELECT match_id, player_name, runs_scored, wickets, strike_rate FROM fact_player_performance
WHERE runs_scored < 0 OR wickets < 0 OR strike_rate < 0""", "fact_player_performance")
