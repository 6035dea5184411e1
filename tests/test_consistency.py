"""Jobs without exact reference SQL, checked against batch results or brute force on the sample tables."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import math
import pathlib
import tempfile

import pytest
from pyspark.sql import functions as F

from crease import jobs
from crease.functions.schemas import ENVELOPE
from crease.plans import dashboard as dash
from crease.plans import measures as ms
from crease.plans.warehouse import MART_TABLES, Warehouse
from crease.sources.raw import RawZone
from crease.streaming import season_trends as trends

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_stream_latest_equals_batch(spark, folder):
    cols = ["record_id", "source_revision", "file_hash", "loaded_at"]
    out = tempfile.mkdtemp(prefix="latest-")
    got = jobs.stream_latest_matches(spark, folder, out)
    assert _rows(got, cols) == _rows(jobs.latest_match_revisions(spark, folder), cols)


def test_stream_restart_resumes_without_double_count(spark, folder):
    """The raw rows arrive as two files; the second run resumes from the checkpoint."""
    raw = RawZone.from_folder(spark, folder).matches
    cut = raw.agg(F.percentile_approx(F.unix_micros("loaded_at"), 0.5)).first()[0]
    src = tempfile.mkdtemp(prefix="arrivals-")
    out = tempfile.mkdtemp(prefix="season-")
    raw.where(F.unix_micros("loaded_at") <= cut).write.mode("append").parquet(src)
    trends.stream_season_trends(spark, spark.readStream.schema(ENVELOPE).parquet(src), out).collect()
    raw.where(F.unix_micros("loaded_at") > cut).write.mode("append").parquet(src)
    got = trends.stream_season_trends(spark, spark.readStream.schema(ENVELOPE).parquet(src), out)
    cols = ["season", "matches", "runs", "wickets"]
    assert _rows(got, cols) == _rows(jobs.season_trends(spark, folder), cols)
    # A third run with no new files changes nothing.
    again = trends.stream_season_trends(spark, spark.readStream.schema(ENVELOPE).parquet(src), out)
    assert _rows(again, cols) == _rows(got, cols)


def test_stream_season_trends_equals_batch(spark, folder):
    cols = ["season", "matches", "runs", "wickets"]
    got = jobs.stream_season_trends(spark, folder, tempfile.mkdtemp(prefix="season-"))
    assert _rows(got, cols) == _rows(jobs.season_trends(spark, folder), cols)


def test_stream_ledger_intake_lands_each_hash_once(spark, folder):
    zone = tempfile.mkdtemp(prefix="zone-")
    got = jobs.stream_ledger_intake(spark, folder, zone)
    hashes = [r.file_hash for r in got.collect()]
    assert len(hashes) == len(set(hashes))
    again = jobs.stream_ledger_intake(spark, folder, zone)
    assert sorted(r.file_hash for r in again.collect()) == sorted(hashes)
    ledger = RawZone.from_folder(spark, folder).ledger
    assert not set(hashes) & {r.file_hash for r in ledger.collect()}


def test_quality_report_runs_every_check_when_fresh(spark, folder):
    raw = RawZone.from_folder(spark, folder)
    newest = raw.matches.agg(F.max("loaded_at")).first()[0].replace(tzinfo=dt.timezone.utc)
    store = tempfile.mkdtemp(prefix="quality-")
    report = {r.check_name: r for r in jobs.quality_report(spark, folder, now=newest + dt.timedelta(hours=1), store=store).collect()}
    assert len(report) == 15
    assert report["source_freshness"].passed
    assert report["performance_reconciliation"].passed
    assert report["match_revisions"].severity == "warn"
    stale = jobs.quality_report(spark, folder, now=newest + dt.timedelta(days=4), store=tempfile.mkdtemp(prefix="q-"))
    assert [(r.check_name, r.severity, r.passed) for r in stale.collect()] == [("source_freshness", "error", False)]


def test_refresh_warehouse_writes_every_mart(spark, folder):
    out = tempfile.mkdtemp(prefix="marts-")
    counts = {r.table_name: r.row_count for r in jobs.refresh_warehouse(spark, folder, out).collect()}
    w = Warehouse.from_folder(spark, folder)
    assert counts == {t: w.table(t).count() for t in MART_TABLES}
    again = {r.table_name: r.row_count for r in jobs.refresh_warehouse(spark, folder, out).collect()}
    assert again == counts
    back = Warehouse.from_marts(spark, out)
    assert back.fact_matches.count() == counts["fact_matches"]
    pages = [
        dash.filter_options, dash.overview_counts, dash.team_standings, dash.head_to_head, dash.player_stats, dash.match_results,
        dash.top_scoring_matches, dash.season_trends, dash.season_champions, ms.scoring_measures, ms.leaders, ms.player_measures,
        ms.data_coverage, ms.team_profile, lambda w: ms.match_detail(w, dash.top_scoring_matches(w, n=1)),
    ]
    for page in pages:
        assert page(back).collect() == page(w).collect()


def test_approx_counts_within_five_percent(spark, folder):
    got = jobs.approx_overview_counts(spark, folder).first()
    balls = jobs.fact_deliveries(spark, folder)
    exact = {
        "matches": balls.select("match_id").distinct().count(),
        "batters": balls.select("batter").distinct().count(),
        "bowlers": balls.select("bowler").distinct().count(),
        "pairs": balls.select("batter", "bowler").distinct().count(),
        "venues": jobs.fact_matches(spark, folder).join(balls.select("match_id").distinct(), "match_id", "left_semi")
        .where("venue IS NOT NULL").select("venue").distinct().count(),
    }
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v, (k, got[k], v)


def test_approx_quantiles_rank_within_one_percent(spark, folder):
    w = Warehouse.from_folder(spark, folder)
    totals = w.fact_deliveries.where(~F.col("is_super_over")).groupBy("match_id").agg(F.sum("total_runs").alias("t"))
    per_season = {}
    for r in totals.join(w.fact_matches.select("match_id", "season"), "match_id").collect():
        per_season.setdefault(r.season, []).append(r.t)
    for r in jobs.approx_run_quantiles(spark, folder).collect():
        values = sorted(per_season[r.season])
        n = len(values)
        assert r.matches == n
        for q, v in ((0.5, r.median_total), (0.9, r.p90_total)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1, (r.season, q, v)


def _revision(doc):
    v = (doc.get("meta") or {}).get("revision")
    try:
        return int(math.floor(float(str(v).strip()) + 0.5))
    except (TypeError, ValueError):
        return None


def _regular_runs(doc):
    total = 0
    for inn in doc.get("innings") or []:
        if str(inn.get("super_over", "")).lower() in ("true", "1", "1.0"):
            continue
        for ov in inn.get("overs") or []:
            if "over" not in ov or ov["over"] is None:
                continue
            for d in ov.get("deliveries") or []:
                if not str(d.get("batter") or "").strip() or not str(d.get("bowler") or "").strip():
                    continue
                total += int((d.get("runs") or {}).get("total") or 0)
    return total


def test_revision_impact_against_brute_force(spark, folder):
    rows = RawZone.from_folder(spark, folder).matches.collect()
    by_id = {}
    for r in rows:
        by_id.setdefault(r.record_id, []).append(r)
    want = {}
    for rid, versions in by_id.items():
        docs = {json.dumps(json.loads(v.raw_payload), sort_keys=True) for v in versions}
        if len(docs) < 2:
            continue

        def rank(v):
            rev = _revision(json.loads(v.raw_payload))
            return (rev is None, -(rev or 0), -v.loaded_at.timestamp(), v.file_hash,
                    hashlib.md5(v.raw_payload.encode()).hexdigest())

        ordered = sorted(versions, key=rank)
        new, old = json.loads(ordered[0].raw_payload), json.loads(ordered[-1].raw_payload)
        want[rid] = (_revision(old), _revision(new), _regular_runs(new) - _regular_runs(old))
    got = {r.match_id: (r.old_revision, r.new_revision, r.runs_delta) for r in jobs.revision_impact(spark, folder).collect()}
    assert got == want
