"""Reference SQL (DuckDB dialect) for the staged, intermediate and mart tables.

An independent restatement of what each table holds, written against the
raw tables registered as views under their own names. The tests run each
statement in DuckDB and compare it with the Spark job. Statements are
composed from common table expressions so every table is defined once.
"""

from __future__ import annotations

from crease.functions.columns import BOWLER_DISMISSALS, KEY_NULL, NOT_A_TEAM_WICKET, TEAM_RENAMES


def std(x: str) -> str:
    """SQL for the standard team name of expression ``x``."""
    t = f"trim({x})"
    whens = " ".join(f"WHEN upper({t}) = '{old}' THEN '{new}'" for old, new in TEAM_RENAMES.items())
    initcap = f"array_to_string(list_transform(string_split(lower({t}), ' '), lambda w: upper(w[1]) || w[2:]), ' ')"
    return f"(CASE WHEN {x} IS NULL THEN NULL {whens} ELSE {initcap} END)"


def whole(x: str) -> str:
    """SQL for a JSON number or numeric text as a whole number, half-up."""
    return f"TRY_CAST(round(TRY_CAST(trim({x}) AS DECIMAL(38,6))) AS BIGINT)"


def blank(x: str) -> str:
    return f"NULLIF(trim({x}), '')"


def sk(*cols: str) -> str:
    """SQL for the surrogate key of the given columns."""
    parts = ", ".join(f"coalesce(CAST({c} AS VARCHAR), '{KEY_NULL}')" for c in cols)
    return f"md5(concat_ws('-', {parts}))"


def half_up(num: str, den: str, scale: int) -> str:
    """SQL for num / den rounded half-up to ``scale`` places with whole-number arithmetic (num >= 0)."""
    p = 10 ** scale
    return f"(CASE WHEN ({den}) > 0 THEN ((2 * {p} * ({num}) + ({den})) // (2 * ({den}))) / {float(p)} END)"


def j(path: str, doc: str = "raw_payload") -> str:
    return f"json_extract_string({doc}, '{path}')"


_DISMISSALS = ", ".join(f"'{k}'" for k in BOWLER_DISMISSALS)

CTE: dict[str, str] = {}

CTE["latest_match_revisions"] = f"""
SELECT record_id, source_file, file_hash, loaded_at, source_revision, raw_payload
FROM (
  SELECT r.*, row_number() OVER (
    PARTITION BY record_id ORDER BY source_revision DESC NULLS LAST, loaded_at DESC, file_hash ASC,
      md5(raw_payload) ASC) AS rn
  FROM (SELECT *, {whole(j('$.meta.revision'))} AS source_revision FROM raw_matches) r
) WHERE rn = 1"""

CTE["stg_matches"] = f"""
SELECT record_id AS match_id, source_revision,
  {blank(j('$.info.season'))} AS season,
  lower({blank(j('$.info.event.stage'))}) AS event_stage,
  CAST(try_strptime(trim({j('$.info.dates[0]')}), '%Y-%m-%d') AS DATE) AS match_date,
  {blank(j('$.info.venue'))} AS venue,
  {std(j('$.info.teams[0]'))} AS team_1,
  {std(j('$.info.teams[1]'))} AS team_2,
  lower({blank(j('$.info.toss.decision'))}) AS toss_decision,
  {std(j('$.info.toss.winner'))} AS toss_winner,
  {std(j('$.info.outcome.winner'))} AS winner,
  {std(j('$.info.outcome.eliminator'))} AS eliminator,
  {blank(j('$.info.outcome.result'))} AS result_type,
  {blank(j('$.info.outcome.method'))} AS result_method,
  {whole(j('$.info.outcome.by.runs'))} AS win_by_runs,
  {whole(j('$.info.outcome.by.wickets'))} AS win_by_wickets,
  source_file, file_hash, loaded_at
FROM latest_match_revisions"""

CTE["innings_json"] = """
SELECT l.record_id AS match_id, l.source_file, l.file_hash, l.loaded_at, i.i AS innings_number,
  json_extract(l.raw_payload, '$.innings[' || i.i || ']') AS inn
FROM latest_match_revisions l
CROSS JOIN LATERAL (SELECT unnest(range(CAST(coalesce(json_array_length(l.raw_payload, '$.innings'), 0) AS BIGINT))) AS i) i"""

CTE["overs_json"] = """
SELECT n.*, json_extract(n.inn, '$.overs[' || o.o || ']') AS ov
FROM innings_json n
CROSS JOIN LATERAL (SELECT unnest(range(CAST(coalesce(json_array_length(n.inn, '$.overs'), 0) AS BIGINT))) AS o) o"""

CTE["balls_json"] = f"""
SELECT v.match_id, v.source_file, v.file_hash, v.loaded_at, v.innings_number,
  CAST({whole(j('$.over', 'v.ov'))} AS INTEGER) AS over_number, b.b AS ball_number,
  {std(j('$.team', 'v.inn'))} AS batting_team,
  coalesce(lower(trim({j('$.super_over', 'v.inn')})) IN ('true', '1', '1.0'), false) AS is_super_over,
  json_extract(v.ov, '$.deliveries[' || b.b || ']') AS d
FROM overs_json v
CROSS JOIN LATERAL (SELECT unnest(range(CAST(coalesce(json_array_length(v.ov, '$.deliveries'), 0) AS BIGINT))) AS b) b"""


def _count(path: str) -> str:
    return f"coalesce({whole(j(path, 'd'))}, 0)"


CTE["stg_deliveries"] = f"""
SELECT match_id || '-' || innings_number || '-' || over_number || '-' || ball_number AS delivery_id,
  match_id, CAST(innings_number AS INTEGER) AS innings_number, over_number,
  CAST(ball_number AS INTEGER) AS ball_number, batting_team, is_super_over,
  {blank(j('$.batter', 'd'))} AS batter, {blank(j('$.bowler', 'd'))} AS bowler,
  {blank(j('$.non_striker', 'd'))} AS non_striker,
  {_count('$.runs.batter')} AS batter_runs, {_count('$.runs.extras')} AS extra_runs,
  {_count('$.runs.total')} AS total_runs, {_count('$.extras.wides')} AS wides,
  {_count('$.extras.noballs')} AS no_balls, {_count('$.extras.byes')} AS byes,
  {_count('$.extras.legbyes')} AS leg_byes, {_count('$.extras.penalty')} AS penalty_runs,
  coalesce(lower(trim({j('$.runs.non_boundary', 'd')})) IN ('true', '1', '1.0'), false) AS is_non_boundary,
  CAST(coalesce(len(list_filter({j('$.wickets[*].kind', 'd')}, lambda k: k IS NOT NULL AND k <> '{NOT_A_TEAM_WICKET}')), 0) AS BIGINT) AS team_wickets,
  CAST(coalesce(len(list_filter({j('$.wickets[*].kind', 'd')}, lambda k: k IN ({_DISMISSALS}))), 0) AS BIGINT) AS bowler_wickets,
  {blank(j('$.wickets[0].player_out', 'd'))} AS player_out,
  {blank(j('$.wickets[0].kind', 'd'))} AS dismissal_kind,
  source_file, file_hash, loaded_at
FROM balls_json
WHERE over_number IS NOT NULL AND {blank(j('$.batter', 'd'))} IS NOT NULL AND {blank(j('$.bowler', 'd'))} IS NOT NULL"""

CTE["int_match_deliveries"] = """
SELECT *,
  CASE WHEN batter_runs = 4 AND NOT is_non_boundary THEN 1 ELSE 0 END AS is_four,
  CASE WHEN batter_runs = 6 AND NOT is_non_boundary THEN 1 ELSE 0 END AS is_six,
  team_wickets AS is_wicket,
  total_runs - byes - leg_byes - penalty_runs AS bowler_runs_conceded,
  CASE WHEN wides = 0 THEN 1 ELSE 0 END AS is_ball_faced,
  CASE WHEN wides > 0 OR no_balls > 0 THEN 1 ELSE 0 END AS is_illegal_delivery
FROM stg_deliveries"""

CTE["int_match_results"] = """
SELECT match_id, season, event_stage, match_date, venue, team_1, team_2, toss_winner, toss_decision,
  winner, eliminator,
  coalesce(result_type, CASE WHEN winner IS NOT NULL THEN 'win' END, 'unknown') AS result_type,
  result_method, win_by_runs, win_by_wickets,
  coalesce(winner, eliminator) AS match_winner,
  CASE WHEN coalesce(winner, eliminator) = team_1 OR coalesce(winner, eliminator) = team_2
       THEN coalesce(winner, eliminator) END AS winner_side,
  source_file, loaded_at
FROM stg_matches"""

CTE["player_match_performance"] = f"""
SELECT match_id, player_name, runs_scored, balls_faced, fours, sixes, wickets, runs_conceded, balls_bowled,
  coalesce({half_up('100 * runs_scored', 'balls_faced', 2)}, 0.0) AS strike_rate,
  {half_up('runs_conceded', 'wickets', 2)} AS bowling_average
FROM (
  SELECT match_id, player_name,
    CAST(sum(r) AS BIGINT) AS runs_scored, CAST(sum(f) AS BIGINT) AS balls_faced,
    CAST(sum(x4) AS BIGINT) AS fours, CAST(sum(x6) AS BIGINT) AS sixes,
    CAST(sum(wk) AS BIGINT) AS wickets, CAST(sum(rc) AS BIGINT) AS runs_conceded,
    CAST(sum(bb) AS BIGINT) AS balls_bowled
  FROM (
    SELECT match_id, batter AS player_name, batter_runs AS r, is_ball_faced AS f, is_four AS x4, is_six AS x6,
      0 AS wk, 0 AS rc, 0 AS bb
    FROM int_match_deliveries WHERE NOT is_super_over
    UNION ALL
    SELECT match_id, bowler, 0, 0, 0, 0, bowler_wickets, bowler_runs_conceded, 1 - is_illegal_delivery
    FROM int_match_deliveries WHERE NOT is_super_over
  ) GROUP BY match_id, player_name
)"""

CTE["dim_season"] = f"""
SELECT {sk('season')} AS season_key, season, {whole('season')} AS season_number
FROM (SELECT DISTINCT season FROM stg_matches WHERE season IS NOT NULL)"""

CTE["dim_venue"] = f"""
SELECT {sk('venue')} AS venue_key, venue, venue AS standardized_venue
FROM (SELECT DISTINCT venue FROM stg_matches WHERE venue IS NOT NULL)"""

CTE["dim_match"] = f"""
SELECT {sk('match_id')} AS match_key, match_id, {sk('season')} AS season_key, {sk('venue')} AS venue_key,
  {sk('team_1')} AS team_1_key, {sk('team_2')} AS team_2_key, match_date, season, venue, team_1, team_2,
  toss_winner, toss_decision, winner, eliminator, match_winner, result_type, result_method,
  win_by_runs, win_by_wickets, source_file, loaded_at
FROM int_match_results"""

CTE["fact_matches"] = f"""
SELECT {sk('match_id')} AS match_key, {sk('season')} AS season_key, {sk('venue')} AS venue_key,
  {sk('team_1')} AS team_1_key, {sk('team_2')} AS team_2_key,
  CASE WHEN match_winner IS NOT NULL THEN {sk('match_winner')} END AS winner_key,
  match_id, match_date, season, venue, team_1, team_2, winner, eliminator, match_winner, toss_winner,
  toss_decision, result_type, result_method, win_by_runs, win_by_wickets, source_file, loaded_at,
  match_winner IS NULL AS winner_is_null
FROM int_match_results"""

CTE["fact_deliveries"] = f"""
SELECT {sk('delivery_id')} AS delivery_key, {sk('match_id')} AS match_key, {sk('batter')} AS batter_key,
  {sk('bowler')} AS bowler_key, {sk('batting_team')} AS batting_team_key, delivery_id, match_id,
  innings_number, over_number, ball_number, batting_team, is_super_over, batter, bowler, batter_runs,
  total_runs, is_four, is_six, is_wicket, bowler_wickets, bowler_runs_conceded, is_ball_faced,
  is_illegal_delivery
FROM int_match_deliveries"""

CTE["fact_player_performance"] = f"""
SELECT {sk('match_id', 'player_name')} AS performance_key, {sk('match_id')} AS match_key,
  {sk('player_name')} AS player_key, *
FROM player_match_performance"""

CTE["fact_season_results"] = """
SELECT s.season_key, s.season,
  CASE WHEN f.finals = 1 AND f.final_winner IS NOT NULL THEN f.final_winner END AS champion,
  CASE WHEN f.finals = 1 AND f.final_winner IS NOT NULL THEN f.final_id END AS final_match_id
FROM dim_season s
LEFT JOIN (
  SELECT season, count(*) AS finals, max(match_winner) AS final_winner, max(match_id) AS final_id
  FROM int_match_results WHERE event_stage = 'final' GROUP BY season
) f ON f.season = s.season"""

CTE["bridge_match_team"] = f"""
SELECT {sk('match_id', 'team_name')} AS match_team_key, {sk('match_id')} AS match_key,
  {sk('team_name')} AS team_key, match_id, team_name, opponent,
  CASE WHEN team_name = match_winner THEN 1 ELSE 0 END AS is_win
FROM (
  SELECT match_id, team_1 AS team_name, team_2 AS opponent, match_winner FROM int_match_results
  UNION ALL
  SELECT match_id, team_2, team_1, match_winner FROM int_match_results
)"""

CTE["roster_entries"] = """
SELECT match_id, e.key AS team_key, unnest(e.value) AS entry
FROM (
  SELECT l.record_id AS match_id,
    unnest(map_entries(CAST(json_extract(l.raw_payload, '$.info.players') AS MAP(VARCHAR, VARCHAR[])))) AS e
  FROM latest_match_revisions l
)"""

CTE["bridge_player_match_team"] = f"""
SELECT {sk('match_id', 'player_name')} AS player_match_key, {sk('match_id')} AS match_key,
  {sk('player_name')} AS player_key, {sk('team_name')} AS team_key, match_id, player_name, team_name
FROM (
  SELECT DISTINCT match_id, {blank('entry')} AS player_name, {std('team_key')} AS team_name
  FROM roster_entries WHERE {blank('entry')} IS NOT NULL
)"""

# Dependencies of each table, so a statement includes exactly what it needs.
DEPENDS = {
    "latest_match_revisions": [],
    "stg_matches": ["latest_match_revisions"],
    "innings_json": ["latest_match_revisions"],
    "overs_json": ["innings_json"],
    "balls_json": ["overs_json"],
    "stg_deliveries": ["balls_json"],
    "int_match_deliveries": ["stg_deliveries"],
    "int_match_results": ["stg_matches"],
    "player_match_performance": ["int_match_deliveries"],
    "dim_season": ["stg_matches"],
    "dim_venue": ["stg_matches"],
    "dim_match": ["int_match_results"],
    "fact_matches": ["int_match_results"],
    "fact_deliveries": ["int_match_deliveries"],
    "fact_player_performance": ["player_match_performance"],
    "fact_season_results": ["dim_season", "int_match_results"],
    "bridge_match_team": ["int_match_results"],
    "roster_entries": ["latest_match_revisions"],
    "bridge_player_match_team": ["roster_entries"],
}


def _clean(x: str) -> str:
    return f"NULLIF(NULLIF(trim({x}), ''), 'NaN')"


def _feed(x: str, doc: str = "payload") -> str:
    return f"json_extract_string({doc}, '{x}')"


# Feed payloads may carry the non-standard NaN token for empty CSV cells;
# it is read as null before the JSON functions see it.
_NAN_FREE = "regexp_replace(raw_payload, ':\\s*NaN(\\s*[,}])', ': null\\1', 'g')"

CTE["raw_players_clean"] = f"SELECT *, {_NAN_FREE} AS payload FROM raw_players"

CTE["raw_teams_clean"] = f"SELECT *, {_NAN_FREE} AS payload FROM raw_teams"

CTE["stg_players"] = f"""
SELECT player_id, player_name, playing_role, nationality, source_file, file_hash, loaded_at
FROM (
  SELECT c.*, row_number() OVER (
    PARTITION BY player_name ORDER BY priority, loaded_at DESC, file_hash, player_id) AS rn
  FROM (
    SELECT coalesce({_clean(_feed('$.id'))}, record_id) AS player_id,
      coalesce({_clean(_feed('$.name'))}, {_clean(_feed('$.player_name'))}) AS player_name,
      {_clean(_feed('$.role'))} AS playing_role, {_clean(_feed('$.nationality'))} AS nationality,
      source_file, file_hash, loaded_at, 0 AS priority
    FROM raw_players_clean
    UNION ALL
    SELECT md5(entry), {blank('entry')}, NULL, NULL, source_file, file_hash, loaded_at, 1
    FROM (
      SELECT source_file, file_hash, loaded_at, unnest(e.value) AS entry
      FROM (
        SELECT source_file, file_hash, loaded_at,
          unnest(map_entries(CAST(json_extract(raw_payload, '$.info.players') AS MAP(VARCHAR, VARCHAR[])))) AS e
        FROM raw_matches
      )
    )
  ) c
  WHERE player_name IS NOT NULL AND player_id IS NOT NULL
) WHERE rn = 1"""

CTE["stg_teams"] = f"""
SELECT DISTINCT coalesce({_clean(_feed('$.id'))}, record_id) AS team_id,
  coalesce({std(_feed('$.name'))}, {std(_feed('$.team_name'))}, record_id) AS team_name,
  {_clean(_feed('$.short_name'))} AS short_name, source_file, file_hash, loaded_at
FROM raw_teams_clean"""

CTE["dim_player"] = f"""
SELECT {sk('player_name')} AS player_key, player_id, player_name, playing_role, nationality, source_file, loaded_at
FROM stg_players"""

CTE["dim_team"] = f"""
SELECT {sk('n.team_name')} AS team_key, coalesce(f.team_id, {sk('n.team_name')}) AS team_id, n.team_name,
  f.short_name, f.source_file, f.loaded_at
FROM (
  SELECT team_1 AS team_name FROM stg_matches WHERE team_1 IS NOT NULL
  UNION SELECT team_2 FROM stg_matches WHERE team_2 IS NOT NULL
  UNION SELECT team_name FROM stg_teams WHERE team_name IS NOT NULL
) n
LEFT JOIN (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY team_name ORDER BY loaded_at DESC, file_hash, team_id) AS rn
    FROM stg_teams WHERE team_name IS NOT NULL
  ) WHERE rn = 1
) f ON f.team_name = n.team_name"""

DEPENDS.update({
    "raw_players_clean": [],
    "raw_teams_clean": [],
    "stg_players": ["raw_players_clean"],
    "stg_teams": ["raw_teams_clean"],
    "dim_player": ["stg_players"],
    "dim_team": ["stg_teams", "stg_matches"],
})


def with_tables(final: str, *needs: str, ctes: dict[str, str] | None = None, depends: dict | None = None) -> str:
    """``WITH`` clause holding ``needs`` and everything they depend on, then ``final``."""
    ctes = {**CTE, **(ctes or {})}
    depends = {**DEPENDS, **(depends or {})}
    order: list[str] = []

    def visit(n: str) -> None:
        for d in depends.get(n, []):
            visit(d)
        if n not in order:
            order.append(n)

    for n in needs:
        visit(n)
    body = ",\n".join(f"{n} AS ({ctes[n]}\n)" for n in order)
    return f"WITH {body}\n{final}"


LATEST_MATCH_REVISIONS_SQL = with_tables(
    "SELECT record_id, source_file, file_hash, loaded_at, source_revision, raw_payload FROM latest_match_revisions",
    "latest_match_revisions",
)
STG_MATCHES_SQL = with_tables("SELECT * FROM stg_matches", "stg_matches")
STG_DELIVERIES_SQL = with_tables("SELECT * FROM stg_deliveries", "stg_deliveries")
INT_MATCH_DELIVERIES_SQL = with_tables(
    "SELECT delivery_id, match_id, innings_number, over_number, ball_number, is_super_over, batter, bowler, "
    "is_four, is_six, is_wicket, bowler_wickets, bowler_runs_conceded, is_ball_faced, is_illegal_delivery "
    "FROM int_match_deliveries",
    "int_match_deliveries",
)
INT_MATCH_RESULTS_SQL = with_tables(
    "SELECT * EXCLUDE (source_file, loaded_at) FROM int_match_results", "int_match_results"
)
PLAYER_MATCH_PERFORMANCE_SQL = with_tables("SELECT * FROM player_match_performance", "player_match_performance")
DIM_SEASON_SQL = with_tables("SELECT * FROM dim_season", "dim_season")
DIM_VENUE_SQL = with_tables("SELECT * FROM dim_venue", "dim_venue")
DIM_MATCH_SQL = with_tables("SELECT * FROM dim_match", "dim_match")
FACT_MATCHES_SQL = with_tables(
    "SELECT match_key, winner_key, match_id, season, venue, team_1, team_2, match_winner, result_type, "
    "result_method, win_by_runs, win_by_wickets, toss_winner, toss_decision, winner_is_null FROM fact_matches",
    "fact_matches",
)
FACT_DELIVERIES_SQL = with_tables("SELECT * FROM fact_deliveries", "fact_deliveries")
FACT_PLAYER_PERFORMANCE_SQL = with_tables("SELECT * FROM fact_player_performance", "fact_player_performance")
FACT_SEASON_RESULTS_SQL = with_tables("SELECT * FROM fact_season_results", "fact_season_results")
BRIDGE_MATCH_TEAM_SQL = with_tables("SELECT * FROM bridge_match_team", "bridge_match_team")
BRIDGE_PLAYER_MATCH_TEAM_SQL = with_tables("SELECT * FROM bridge_player_match_team", "bridge_player_match_team")

TEAM_NAME_STANDARDIZATION_SQL = f"""
WITH spellings AS (
  SELECT unnest(json_extract_string(raw_payload, '$.info.teams[*]')) AS raw_name FROM raw_matches
  UNION ALL SELECT json_extract_string(raw_payload, '$.info.toss.winner') FROM raw_matches
  UNION ALL SELECT json_extract_string(raw_payload, '$.info.outcome.winner') FROM raw_matches
  UNION ALL SELECT json_extract_string(raw_payload, '$.info.outcome.eliminator') FROM raw_matches
  UNION ALL SELECT unnest(json_extract_string(raw_payload, '$.innings[*].team')) FROM raw_matches
  UNION ALL SELECT unnest(json_keys(raw_payload, '$.info.players')) FROM raw_matches
  UNION ALL SELECT json_extract_string({_NAN_FREE}, '$.name') FROM raw_teams
  UNION ALL SELECT json_extract_string({_NAN_FREE}, '$.team_name') FROM raw_teams
)
SELECT DISTINCT raw_name, {std('raw_name')} AS team_name FROM spellings WHERE raw_name IS NOT NULL"""


def _nz(path: str) -> str:
    return f"coalesce({whole(_feed(path))}, 0)"


RAW_DELIVERY_FEED_SQL = f"""
WITH latest AS (
  SELECT *, {_NAN_FREE} AS payload FROM (
    SELECT *, row_number() OVER (PARTITION BY record_id, file_hash ORDER BY loaded_at DESC, md5(raw_payload)) AS rn
    FROM raw_deliveries
  ) WHERE rn = 1
)
SELECT file_hash, record_id, source_file,
  CAST({whole(_feed('$.match_id'))} AS VARCHAR) AS match_id,
  CAST({whole(_feed('$.innings'))} AS INTEGER) AS innings,
  TRY_CAST(NULLIF(regexp_extract(trim({_feed('$.ball')}), '^(-?\\d+)', 1), '') AS INTEGER) AS "over",
  CASE WHEN regexp_extract(trim({_feed('$.ball')}), '^-?\\d+\\.(\\d+)', 1) <> ''
       THEN TRY_CAST(regexp_extract(trim({_feed('$.ball')}), '^-?\\d+\\.(\\d+)', 1) AS INTEGER)
       WHEN regexp_extract(trim({_feed('$.ball')}), '^(-?\\d+)', 1) <> '' THEN 0 END AS ball_in_over,
  {_clean(_feed('$.batting_team'))} AS batting_team, {_clean(_feed('$.bowling_team'))} AS bowling_team,
  {_clean(_feed('$.striker'))} AS batter, {_clean(_feed('$.non_striker'))} AS non_striker,
  {_clean(_feed('$.bowler'))} AS bowler,
  {_nz('$.runs_off_bat')} AS runs_off_bat, {_nz('$.extras')} AS extras, {_nz('$.wides')} AS wides,
  {_nz('$.noballs')} AS noballs, {_nz('$.byes')} AS byes, {_nz('$.legbyes')} AS legbyes,
  {_nz('$.penalty')} AS penalty,
  NULLIF({_feed('$.wicket_type')}, 'NaN') AS wicket_type,
  NULLIF({_feed('$.player_dismissed')}, 'NaN') AS player_dismissed
FROM latest"""
