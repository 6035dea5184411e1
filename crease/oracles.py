"""Reference SQL (DuckDB dialect) by query name.

Each statement reads the raw tables as views named after them and
restates, independently of the Spark code, what the query returns. The
statements themselves live beside the code they check.
"""

from __future__ import annotations

from crease.operators import quality_sql
from crease.operators import staging_sql as stg_sql
from crease.plans import pages_sql, selections_sql, warehouse_sql
from crease.sources import landing_sql, raw_sql
from crease.streaming import streaming_sql

ORACLE_SQL: dict[str, str] = {
    "latest_match_revisions": stg_sql.LATEST_MATCH_REVISIONS_SQL,
    "stg_matches": stg_sql.STG_MATCHES_SQL,
    "stg_deliveries": stg_sql.STG_DELIVERIES_SQL,
    "int_match_deliveries": stg_sql.INT_MATCH_DELIVERIES_SQL,
    "int_match_results": stg_sql.INT_MATCH_RESULTS_SQL,
    "player_match_performance": stg_sql.PLAYER_MATCH_PERFORMANCE_SQL,
    "dim_season": stg_sql.DIM_SEASON_SQL,
    "dim_venue": stg_sql.DIM_VENUE_SQL,
    "dim_match": stg_sql.DIM_MATCH_SQL,
    "fact_matches": stg_sql.FACT_MATCHES_SQL,
    "fact_deliveries": stg_sql.FACT_DELIVERIES_SQL,
    "fact_player_performance": stg_sql.FACT_PLAYER_PERFORMANCE_SQL,
    "fact_season_results": stg_sql.FACT_SEASON_RESULTS_SQL,
    "bridge_match_team": stg_sql.BRIDGE_MATCH_TEAM_SQL,
    "bridge_player_match_team": stg_sql.BRIDGE_PLAYER_MATCH_TEAM_SQL,
    "filter_options": pages_sql.FILTER_OPTIONS_SQL,
    "overview_counts": pages_sql.OVERVIEW_COUNTS_SQL,
    "dim_team": pages_sql.DIM_TEAM_SQL,
    "dim_player": pages_sql.DIM_PLAYER_SQL,
    "stg_players": pages_sql.STG_PLAYERS_SQL,
    "stg_teams": pages_sql.STG_TEAMS_SQL,
    "team_standings": pages_sql.TEAM_STANDINGS_SQL,
    "team_kpis": pages_sql.TEAM_KPIS_SQL,
    "head_to_head": pages_sql.HEAD_TO_HEAD_SQL,
    "match_results": pages_sql.MATCH_RESULTS_SQL,
    "match_kpis": pages_sql.MATCH_KPIS_SQL,
    "matches_by_venue": pages_sql.MATCHES_BY_VENUE_SQL,
    "toss_decisions": pages_sql.TOSS_DECISIONS_SQL,
    "top_scoring_matches": pages_sql.TOP_SCORING_MATCHES_SQL,
    "player_stats": pages_sql.PLAYER_STATS_SQL,
    "player_leaderboard": pages_sql.PLAYER_LEADERBOARD_SQL,
    "player_kpis": pages_sql.PLAYER_KPIS_SQL,
    "season_trends": pages_sql.SEASON_TRENDS_SQL,
    "season_champions": pages_sql.SEASON_CHAMPIONS_SQL,
    "season_performers": pages_sql.SEASON_PERFORMERS_SQL,
    "season_kpis": pages_sql.SEASON_KPIS_SQL,
    "scoring_measures": pages_sql.SCORING_MEASURES_SQL,
    "leaders": pages_sql.LEADERS_SQL,
    "team_measures": pages_sql.TEAM_MEASURES_SQL,
    "player_measures": pages_sql.PLAYER_MEASURES_SQL,
    "player_comparison": pages_sql.PLAYER_COMPARISON_SQL,
    "average_margins": pages_sql.AVERAGE_MARGINS_SQL,
    "toss_advantage": pages_sql.TOSS_ADVANTAGE_SQL,
    "high_scoring_matches": pages_sql.HIGH_SCORING_MATCHES_SQL,
    "data_coverage": pages_sql.DATA_COVERAGE_SQL,
    "season_comparison": pages_sql.SEASON_COMPARISON_SQL,
    "margin_histogram": pages_sql.MARGIN_HISTOGRAM_SQL,
    "top_teams": pages_sql.TOP_TEAMS_SQL,
    "team_wins_by_season": pages_sql.TEAM_WINS_BY_SEASON_SQL,
    "head_to_head_matrix": pages_sql.HEAD_TO_HEAD_MATRIX_SQL,
    "team_profile": pages_sql.TEAM_PROFILE_SQL,
    "toss_share_by_season": pages_sql.TOSS_SHARE_BY_SEASON_SQL,
    "match_detail": pages_sql.MATCH_DETAIL_SQL,
    "not_null_violations": quality_sql.NOT_NULL_VIOLATIONS_SQL,
    "unique_violations": quality_sql.UNIQUE_VIOLATIONS_SQL,
    "accepted_value_violations": quality_sql.ACCEPTED_VALUE_VIOLATIONS_SQL,
    "orphan_key_violations": quality_sql.ORPHAN_KEY_VIOLATIONS_SQL,
    "expression_violations": quality_sql.EXPRESSION_VIOLATIONS_SQL,
    "delivery_match_exists": quality_sql.DELIVERY_MATCH_EXISTS_SQL,
    "match_season_exists": quality_sql.MATCH_SEASON_EXISTS_SQL,
    "match_team_values": quality_sql.MATCH_TEAM_VALUES_SQL,
    "team_references_exist": quality_sql.TEAM_REFERENCES_EXIST_SQL,
    "match_outcome_integrity": quality_sql.MATCH_OUTCOME_INTEGRITY_SQL,
    "participation_integrity": quality_sql.PARTICIPATION_INTEGRITY_SQL,
    "performance_reconciliation": quality_sql.PERFORMANCE_RECONCILIATION_SQL,
    "performance_values": quality_sql.PERFORMANCE_VALUES_SQL,
    "match_page_slicers": selections_sql.MATCH_PAGE_SLICERS_SQL,
    "filtered_dashboard_pages": selections_sql.FILTERED_DASHBOARD_PAGES_SQL,
    "team_page_season_ranges": selections_sql.TEAM_PAGE_SEASON_RANGES_SQL,
    "report_measures_by_axis": selections_sql.REPORT_MEASURES_BY_AXIS_SQL,
    "innings_progression": selections_sql.INNINGS_PROGRESSION_SQL,
    "batter_bowler_matchups": selections_sql.BATTER_BOWLER_MATCHUPS_SQL,
    "load_audit": selections_sql.LOAD_AUDIT_SQL,
    "team_name_standardization": stg_sql.TEAM_NAME_STANDARDIZATION_SQL,
    "raw_delivery_feed": stg_sql.RAW_DELIVERY_FEED_SQL,
    "committed_raw_records": raw_sql.COMMITTED_RAW_RECORDS_SQL,
    "unloaded_files": landing_sql.UNLOADED_FILES_SQL,
    "refresh_warehouse": warehouse_sql.REFRESH_WAREHOUSE_SQL,
    "upsert_current_matches": streaming_sql.UPSERT_CURRENT_MATCHES_SQL,
    "stream_latest_matches": streaming_sql.STREAM_LATEST_MATCHES_SQL,
    "stream_season_trends": streaming_sql.STREAM_SEASON_TRENDS_SQL,
}
