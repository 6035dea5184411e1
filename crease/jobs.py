"""Ready-to-run jobs over a folder of raw tables.

Each job takes a ``SparkSession`` and the folder that holds the raw zone
(``raw_matches``, ``raw_players``, ``raw_teams``, ``raw_deliveries``,
``ingestion_metadata``, ``landing_files`` as Parquet) plus optional
parameters, and returns a lazy DataFrame with the published columns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators import intermediate as inter
from crease.operators import quality as q
from crease.operators import revisions as rev
from crease.operators import staging as stg
from crease.operators.marts import FACT_MATCH_PUBLISHED, FACT_DELIVERY_COLUMNS
from crease.plans import approx, dashboard as dash, innings, measures as ms, selections
from crease.plans.filters import Filters
from crease.plans.incremental import apply_loads
from crease.plans.quality_report import run_quality_checks
from crease.plans.scheduled import scheduled_refresh as _scheduled
from crease.plans.warehouse import Warehouse, refresh_warehouse as _refresh
from crease.session import scratch_folder
from crease.functions.schemas import LANDING
from crease.sources import audit, fields, landing
from crease.streaming import current_matches as current
from crease.streaming import ledger_intake as intake
from crease.streaming import season_trends as trends
from crease.sources.raw import RawZone, committed_raw_records as _committed


def _w(spark: SparkSession, tables: str) -> Warehouse:
    return Warehouse.from_folder(spark, tables)


def _staged(spark: SparkSession, tables: str) -> Warehouse:
    """A warehouse whose staged tables are written once, for checks that read many tables."""
    return _w(spark, tables).stage(spark, scratch_folder(spark, "staged"))


def _f(season=None, team=None, player=None, venue=None) -> Filters:
    return Filters(season=season, team=team, player=player, venue=venue)


# ---- raw zone and staging -------------------------------------------------

def latest_match_revisions(spark, tables):
    return _w(spark, tables).latest_match_revisions


def committed_raw_records(spark, tables):
    return _committed(RawZone.from_folder(spark, tables))


def team_name_standardization(spark, tables):
    raw = RawZone.from_folder(spark, tables)
    return stg.team_name_standardization(raw.matches, raw.teams)


def stg_matches(spark, tables):
    return _w(spark, tables).stg_matches


def stg_deliveries(spark, tables):
    return _w(spark, tables).stg_deliveries


def stg_deliveries_repeated_overs(spark, tables):
    return stg.deliveries_with_repeated_overs(_w(spark, tables).docs)


def stg_players(spark, tables):
    return _w(spark, tables).stg_players


def stg_teams(spark, tables):
    return _w(spark, tables).stg_teams


def int_match_deliveries(spark, tables):
    return _w(spark, tables).int_match_deliveries


def int_match_results(spark, tables):
    return _w(spark, tables).int_match_results


def player_match_performance(spark, tables):
    return _w(spark, tables).performance.select(*inter.PERFORMANCE_COLUMNS)


# ---- marts ------------------------------------------------------------------

def dim_season(spark, tables):
    return _w(spark, tables).dim_season


def dim_venue(spark, tables):
    return _w(spark, tables).dim_venue


def dim_team(spark, tables):
    return _w(spark, tables).dim_team


def dim_player(spark, tables):
    return _w(spark, tables).dim_player


def dim_match(spark, tables):
    return _w(spark, tables).dim_match


def fact_matches(spark, tables):
    return _w(spark, tables).fact_matches.select(*FACT_MATCH_PUBLISHED)


def fact_deliveries(spark, tables):
    return _w(spark, tables).fact_deliveries.select(*FACT_DELIVERY_COLUMNS)


def fact_player_performance(spark, tables):
    return _w(spark, tables).fact_player_performance


def fact_season_results(spark, tables):
    return _w(spark, tables).fact_season_results


def bridge_match_team(spark, tables):
    return _w(spark, tables).bridge_match_team


def bridge_player_match_team(spark, tables):
    return _w(spark, tables).bridge_player_match_team


def refresh_warehouse(spark, tables, out: str | None = None):
    """Rebuilds the marts under ``out`` (default: a new folder below the shared checkpoint folder)."""
    return _refresh(_w(spark, tables), spark, out or scratch_folder(spark, "warehouse"))


# ---- dashboard pages ----------------------------------------------------------

def filter_options(spark, tables):
    return dash.filter_options(_w(spark, tables))


def overview_counts(spark, tables):
    return dash.overview_counts(_w(spark, tables))


def team_standings(spark, tables, season=None, team=None, player=None, venue=None):
    return dash.team_standings(_w(spark, tables), _f(season, team, player, venue))


def team_kpis(spark, tables, season=None, team=None, player=None, venue=None):
    return dash.team_kpis(_w(spark, tables), _f(season, team, player, venue))


def head_to_head(spark, tables, team=None, season=None, team_filter=None, player=None, venue=None):
    """One team's record per opponent; without ``team``, the leading team of the filtered matches."""
    return dash.head_to_head(_w(spark, tables), _f(season, team_filter, player, venue), team)


def match_results(spark, tables, season=None, team=None, player=None, venue=None):
    return dash.match_results(_w(spark, tables), _f(season, team, player, venue))


def match_kpis(spark, tables, season=None, team=None, player=None, venue=None):
    return dash.match_kpis(_w(spark, tables), _f(season, team, player, venue))


def matches_by_venue(spark, tables, season=None, team=None, player=None, venue=None, n=12):
    return dash.matches_by_venue(_w(spark, tables), _f(season, team, player, venue), n)


def toss_decisions(spark, tables, season=None, team=None, player=None, venue=None):
    return dash.toss_decisions(_w(spark, tables), _f(season, team, player, venue))


def top_scoring_matches(spark, tables, season=None, team=None, player=None, venue=None, n=10):
    return dash.top_scoring_matches(_w(spark, tables), _f(season, team, player, venue), n)


def player_stats(spark, tables, season=None, team=None, player=None, venue=None):
    return dash.player_stats(_w(spark, tables), _f(season, team, player, venue))


def player_leaderboard(spark, tables, metric="runs", n=10, season=None, team=None, player=None, venue=None):
    return dash.player_leaderboard(_w(spark, tables), _f(season, team, player, venue), metric, n)


def player_kpis(spark, tables, season=None, team=None, player=None, venue=None):
    return dash.player_kpis(_w(spark, tables), _f(season, team, player, venue))


def season_trends(spark, tables, season=None, team=None, player=None, venue=None):
    return dash.season_trends(_w(spark, tables), _f(season, team, player, venue))


def season_champions(spark, tables, season=None, team=None, player=None, venue=None):
    return dash.season_champions(_w(spark, tables), _f(season, team, player, venue))


def season_performers(spark, tables, season=None, team=None, player=None, venue=None):
    return dash.season_performers(_w(spark, tables), _f(season, team, player, venue))


def season_kpis(spark, tables, season=None, team=None, player=None, venue=None):
    return dash.season_kpis(_w(spark, tables), _f(season, team, player, venue))


# ---- report measures ------------------------------------------------------------

def scoring_measures(spark, tables, season=None, team=None, player=None, venue=None):
    return ms.scoring_measures(_w(spark, tables), _f(season, team, player, venue))


def leaders(spark, tables, season=None, team=None, player=None, venue=None):
    return ms.leaders(_w(spark, tables), _f(season, team, player, venue))


def team_measures(spark, tables, season=None, team=None, player=None, venue=None):
    return ms.team_measures(_w(spark, tables), _f(season, team, player, venue))


def player_measures(spark, tables, season=None, team=None, player=None, venue=None):
    return ms.player_measures(_w(spark, tables), _f(season, team, player, venue))


def average_margins(spark, tables, season=None, team=None, player=None, venue=None):
    return ms.average_margins(_w(spark, tables), _f(season, team, player, venue))


def toss_advantage(spark, tables, season=None, team=None, player=None, venue=None):
    return ms.toss_advantage(_w(spark, tables), _f(season, team, player, venue))


def high_scoring_matches(spark, tables, threshold=350, season=None, team=None, player=None, venue=None):
    return ms.high_scoring_matches(_w(spark, tables), _f(season, team, player, venue), threshold)


def data_coverage(spark, tables):
    return ms.data_coverage(_w(spark, tables))


def season_comparison(spark, tables, season=None, team=None, player=None, venue=None):
    return ms.season_comparison(_w(spark, tables), _f(season, team, player, venue))


def margin_histogram(spark, tables, run_bin=10, wicket_bin=1, season=None, team=None, player=None, venue=None):
    return ms.margin_histogram(_w(spark, tables), _f(season, team, player, venue), run_bin, wicket_bin)


def top_teams(spark, tables, n=5, season=None, team=None, player=None, venue=None):
    return ms.top_teams(_w(spark, tables), _f(season, team, player, venue), n)


def team_wins_by_season(spark, tables, season=None, team=None, player=None, venue=None):
    return ms.team_wins_by_season(_w(spark, tables), _f(season, team, player, venue))


def head_to_head_matrix(spark, tables, season=None, team=None, player=None, venue=None):
    return ms.head_to_head_matrix(_w(spark, tables), _f(season, team, player, venue))


def team_profile(spark, tables, season=None, team=None, player=None, venue=None):
    return ms.team_profile(_w(spark, tables), _f(season, team, player, venue))


def toss_share_by_season(spark, tables, season=None, team=None, player=None, venue=None):
    return ms.toss_share_by_season(_w(spark, tables), _f(season, team, player, venue))


def match_detail(spark, tables, match_id=None):
    """Balls of one match; without ``match_id``, the top-scoring match (the usual drill-through)."""
    w = _w(spark, tables)
    # The top-1 frame has at most one row, so it is broadcast rather than shuffled against the balls.
    target = match_id if match_id is not None else F.broadcast(dash.top_scoring_matches(w, n=1).select("match_id"))
    return ms.match_detail(w, target)


def player_comparison(spark, tables, min_balls_faced=0, min_balls_bowled=0, **filters):
    return ms.player_comparison(_w(spark, tables), Filters(**filters), min_balls_faced, min_balls_bowled)


# ---- innings analysis and whole pages -------------------------------------------------

def innings_progression(spark, tables):
    return innings.innings_progression(_w(spark, tables))


def win_probability(spark, tables):
    return innings.win_probability(_w(spark, tables))


def batter_bowler_matchups(spark, tables):
    return innings.batter_bowler_matchups(_w(spark, tables))


def batting_partnerships(spark, tables):
    return innings.batting_partnerships(_w(spark, tables))


def match_page_slicers(spark, tables):
    return selections.match_page_slicers(_w(spark, tables))


def filtered_dashboard_pages(spark, tables, out: str | None = None):
    """Publishes the warehouse under ``out`` (default: a new folder below the shared one) and reads all pages from it."""
    built = _w(spark, tables).materialize(spark, out or scratch_folder(spark, "warehouse"))
    return selections.filtered_dashboard_pages(built)


def team_page_season_ranges(spark, tables):
    return selections.team_page_season_ranges(_w(spark, tables))


def report_measures_by_axis(spark, tables):
    return selections.report_measures_by_axis(_w(spark, tables))


# ---- data checks ----------------------------------------------------------------

def not_null_violations(spark, tables):
    return q.not_null_violations(_staged(spark, tables))


def unique_violations(spark, tables):
    return q.unique_violations(_staged(spark, tables))


def accepted_value_violations(spark, tables):
    return q.accepted_value_violations(_w(spark, tables))


def orphan_key_violations(spark, tables):
    return q.orphan_key_violations(_staged(spark, tables))


def expression_violations(spark, tables):
    return q.expression_violations(_w(spark, tables))


def source_freshness(spark, tables, now: dt.datetime | None = None):
    """Freshness at ``now`` (default: the current time)."""
    return q.source_freshness(RawZone.from_folder(spark, tables).matches, now)


def delivery_match_exists(spark, tables):
    return q.delivery_match_exists(_w(spark, tables))


def match_season_exists(spark, tables):
    return q.match_season_exists(_w(spark, tables))


def match_team_values(spark, tables):
    return q.match_team_values(_w(spark, tables))


def team_references_exist(spark, tables):
    return q.team_references_exist(_w(spark, tables))


def match_outcome_integrity(spark, tables):
    return q.match_outcome_integrity(_w(spark, tables))


def participation_integrity(spark, tables):
    return q.participation_integrity(_w(spark, tables))


def performance_reconciliation(spark, tables):
    return q.performance_reconciliation(_w(spark, tables))


def performance_values(spark, tables):
    return q.performance_values(_w(spark, tables))


def match_revisions(spark, tables):
    return rev.match_revisions(RawZone.from_folder(spark, tables).matches)


def match_version_history(spark, tables):
    return rev.match_version_history(RawZone.from_folder(spark, tables).matches)


def revision_impact(spark, tables):
    return rev.revision_impact(RawZone.from_folder(spark, tables).matches)


def quality_report(spark, tables, now: dt.datetime | None = None, store: str | None = None):
    """The check report as of ``now``; failing rows are stored under ``store`` (default: below the shared folder).

    Stored tables don't age, so ``now`` defaults to the newest completed load of the ledger.

    Returns the report without raising; call :func:`run_quality_checks` and
    ``raise_on_error`` to gate a build.
    """
    w = _w(spark, tables)
    if now is None:
        newest = w.raw.ledger.where(F.col("load_status") == "LOADED").agg(F.unix_micros(F.max("loaded_at"))).first()[0]
        now = None if newest is None else dt.datetime.fromtimestamp(newest / 1_000_000, dt.timezone.utc)
    run = run_quality_checks(w, spark, store or scratch_folder(spark, "quality"), now)
    return run.report


# ---- approximate summaries ---------------------------------------------------------

def approx_overview_counts(spark, tables):
    return approx.approx_overview_counts(_w(spark, tables))


def approx_run_quantiles(spark, tables):
    return approx.approx_run_quantiles(_w(spark, tables))


# ---- file intake ------------------------------------------------------------------

def _listing(spark, tables):
    raw = RawZone.from_folder(spark, tables)
    if raw.landing is None:
        raise FileNotFoundError(f"no landing_files table in {tables}")
    return raw


def file_catalog(spark, tables):
    return landing.file_catalog(_listing(spark, tables).landing)


def unloaded_files(spark, tables):
    raw = _listing(spark, tables)
    return landing.unloaded_files(raw.landing, raw.ledger)


def read_zip_records(spark, tables):
    return landing.read_zip_records(_listing(spark, tables).landing)


def validate_raw_zone(spark, tables):
    return landing.validate_raw_zone(_listing(spark, tables).landing)


def land_raw_files(spark, tables, zone: str | None = None, loaded_at: dt.datetime | None = None):
    """Lands the incoming folders into ``zone`` (default: a new folder below the shared folder)."""
    raw = _listing(spark, tables)
    return landing.land_raw_files(spark, raw.landing, raw.ledger, zone or scratch_folder(spark, "zone"), loaded_at)


def scheduled_refresh(spark, tables, home: str | None = None):
    """The whole scheduled run, which keeps its state in ``home`` (default: a new folder below the shared one)."""
    return _scheduled(spark, _listing(spark, tables), home or scratch_folder(spark, "scheduled"))


def incremental_refresh(spark, tables, home: str | None = None):
    """Applies the loads of raw_matches to the marts kept in ``home`` (default: a new folder below the shared one)."""
    return apply_loads(spark, RawZone.from_folder(spark, tables).matches, home or scratch_folder(spark, "marts"))


def load_audit(spark, tables):
    return audit.load_audit(RawZone.from_folder(spark, tables))


def load_health_by_day(spark, tables):
    return audit.load_health_by_day(RawZone.from_folder(spark, tables))


def raw_schema_drift(spark, tables):
    return fields.raw_schema_drift(RawZone.from_folder(spark, tables))


def delivery_feed_reconciliation(spark, tables):
    return audit.delivery_feed_reconciliation(RawZone.from_folder(spark, tables))


def raw_delivery_feed(spark, tables):
    return stg.raw_delivery_feed(RawZone.from_folder(spark, tables).deliveries)


# ---- incremental and streaming ------------------------------------------------------

def upsert_current_matches(spark, tables, store: str | None = None, files_per_batch: int = 5):
    """Merges raw_matches into a persisted current-match table, ``files_per_batch`` files at a time."""
    raw = RawZone.from_folder(spark, tables)
    return current.upsert_in_batches(spark, raw.matches, store or scratch_folder(spark, "current"), files_per_batch)


def stream_latest_matches(spark, tables, out: str | None = None):
    """Streams raw_matches through the latest-revision state; ``out`` keeps checkpoint and log."""
    stream = current.stream_table(spark, tables, "raw_matches")
    return current.stream_latest_matches(spark, stream, out or scratch_folder(spark, "latest-stream"))


def stream_season_trends(spark, tables, out: str | None = None):
    """Streams raw_matches into revision-aware season totals; ``out`` keeps checkpoint and log."""
    stream = current.stream_table(spark, tables, "raw_matches")
    return trends.stream_season_trends(spark, stream, out or scratch_folder(spark, "season-stream"))


def stream_ledger_intake(spark, tables, zone: str | None = None):
    """Streams the landing listing into a zone, landing each new content hash once."""
    raw = _listing(spark, tables)
    stream = current.stream_table(spark, tables, "landing_files", LANDING)
    zone = zone or scratch_folder(spark, "stream-zone")
    return intake.stream_ledger_intake(spark, stream, raw.ledger, zone, f"{zone.rstrip('/')}/_checkpoint")
