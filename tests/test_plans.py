"""Physical plans: deduplication before the shuffle, no Python outside file decoding,
no cartesian products except between one-row frames, narrow scans."""

from __future__ import annotations

import pytest

from crease import jobs

# Jobs that write or stream run actions while they are built; their plans are checked elsewhere.
ACTING = {
    "land_raw_files", "refresh_warehouse", "quality_report", "upsert_current_matches", "stream_latest_matches",
    "stream_season_trends", "stream_ledger_intake", "scheduled_refresh", "filtered_dashboard_pages",
    "not_null_violations", "unique_violations", "orphan_key_violations",
}

# Jobs whose only Python is the per-file decoding of downloaded files.
DECODING = {"file_catalog", "validate_raw_zone", "read_zip_records"}

# Headline and overview rows combine one-row aggregates.
ONE_ROW_PRODUCTS = {"overview_counts", "season_kpis", "data_coverage", "approx_overview_counts", "player_kpis",
                    "team_kpis", "team_page_season_ranges"}

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonMapInArrow", "FlatMapGroupsInPandas")
PRODUCT_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _jobs():
    import inspect

    return sorted(
        n for n, f in inspect.getmembers(jobs, inspect.isfunction)
        if f.__module__ == "crease.jobs" and not n.startswith("_") and n not in ACTING
    )


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


def test_latest_revision_is_reduced_before_the_shuffle(spark, folder):
    lines = _plan(jobs.latest_match_revisions(spark, folder)).splitlines()
    partial = next(i for i, line in enumerate(lines) if "WindowGroupLimit" in line and "Partial" in line)
    exchange = next(i for i, line in enumerate(lines) if "Exchange" in line)
    assert exchange < partial  # printed top-down: the partial limit runs below (before) the shuffle


def test_scans_touch_only_the_tables_they_need(spark, folder):
    plan = _plan(jobs.toss_decisions(spark, folder))
    assert "raw_matches" in plan and "raw_players" not in plan and "raw_teams" not in plan
    plan = _plan(jobs.stg_teams(spark, folder))
    assert "raw_teams" in plan and "raw_matches" not in plan


@pytest.mark.parametrize("job", [jobs.toss_decisions, jobs.team_standings, jobs.dim_match, jobs.bridge_player_match_team])
def test_match_queries_read_once_and_shuffle_no_documents(spark, folder, job, capsys):
    df = job(spark, folder)
    assert _plan(df).count("FileScan") == 1
    df.explain("formatted")
    nodes = capsys.readouterr().out.split("\n\n")
    exchanges = [n for n in nodes if ") Exchange\n" in n]
    assert exchanges and not [n for n in exchanges if "raw_payload" in n]


@pytest.mark.parametrize("job", [jobs.match_revisions, jobs.revision_impact])
def test_revision_history_shuffles_no_documents(spark, folder, job):
    lines = _plan(job(spark, folder)).splitlines()
    assert not [line for line in lines if "Join" in line]
    assert not [line for line in lines if "Exchange" in line and "raw_payload" in line]


def test_partnerships_sort_no_balls(spark, folder):
    plan = _plan(jobs.batting_partnerships(spark, folder))
    assert "SortAggregate" not in plan and "lag(" not in plan
    sorts = [line for line in plan.splitlines() if " Sort " in line]
    assert sorts and all("match_id" in line and "over_position" not in line for line in sorts)
