"""Version history, innings analysis, whole pages and the scheduled run, with values worked out by hand."""

from __future__ import annotations

import datetime as dt
import json
import os
import subprocess
import sys

import pytest

from builders import T0, ball, empty_raw, innings, match, raw_frame, warehouse
from crease.functions.schemas import LANDING, LEDGER
from crease.operators import staging as stg
from crease.operators.revisions import match_version_history
from crease.plans import innings as inn
from crease.plans.scheduled import scheduled_refresh
from crease.sources.audit import delivery_feed_reconciliation, load_audit
from crease.sources.raw import RawZone

A, B = "Alpha Aces", "Beta Bulls"
at = lambda hours: T0 + dt.timedelta(hours=hours)


def test_history_follows_corrections_and_ignores_late_copies(spark):
    one, two = match(revision=1), match(revision=2, venue="Moved")
    spaced = json.dumps(one, indent=2, sort_keys=True)
    rows = [
        ("m", one, "h1", at(0)), ("m", spaced, "h2", at(1)),  # the same content again
        ("m", two, "h3", at(2)), ("m", one, "h4", at(3)),  # a late copy of the lower revision
        ("m", match(revision=2, venue="Back"), "h6", at(4)), ("m", two, "h5", at(4)),  # loaded together: h5 wins and changes nothing
        ("m", match(revision=2, venue="Back"), "h7", at(5)), ("m", two, "h8", at(6)),  # content that returns
        ("n", match(revision=None), "h1", at(1)), ("n", match(revision=None), "h1", at(1)),
    ]
    got = [tuple(r) for r in match_version_history(raw_frame(spark, rows)).orderBy("match_id", "version").collect()]
    naive = lambda hours: at(hours).replace(tzinfo=None)
    found = [(m, v, rev, h, start and start.replace(tzinfo=None), end and end.replace(tzinfo=None)) for m, v, rev, h, start, end in got]
    assert found == [
        ("m", 1, 1, "h1", naive(0), naive(2)),
        ("m", 2, 2, "h3", naive(2), naive(5)),
        ("m", 3, 2, "h7", naive(5), naive(6)),
        ("m", 4, 2, "h8", naive(6), None),
        ("n", 1, None, "h1", naive(1), None),
    ]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_matches_a_replay_of_the_loads(spark, data_dir, folder):
    raw = spark.read.parquet(f"{data_dir}/{folder}/raw_matches.parquet")
    latest = {r.record_id: r.file_hash for r in stg.latest_match_revisions(raw).collect()}
    rows = stg.latest_match_revisions(raw.selectExpr("concat(record_id, '|', loaded_at) record_id", "source_file", "file_hash", "raw_payload", "loaded_at")).collect()
    loads = {}
    for r in rows:
        loads.setdefault(r.record_id.split("|")[0], []).append(r)
    want = set()
    for match_id, own in loads.items():
        current, content = None, None
        for r in sorted(own, key=lambda r: r.loaded_at):
            if current is None or (r.source_revision or -1) >= (current.source_revision or -1):
                current = r
                new = json.dumps(json.loads(r.raw_payload), sort_keys=True)
                if new != content:
                    want.add((match_id, r.loaded_at, r.file_hash))
                content = new
        assert current.file_hash == latest[match_id]
    got = match_version_history(raw).collect()
    assert {(r.match_id, r.valid_from, r.file_hash) for r in got} == want
    assert sorted(r.match_id for r in got if r.valid_to is None) == sorted(loads)


@pytest.fixture(scope="module")
def innings_of(spark):
    """A made-up match: Ann and Cy bat, Ann is out, Di joins; then a repeated over number brings Ann back."""
    first = {"team": A, "overs": [
        {"over": 0, "deliveries": [ball(runs=4), ball(extras={"wides": 2}), ball(batter="Cy Mate", non_striker="Ann Bat", runs=1), ball(wickets=["bowled"])]},
        {"over": 2, "deliveries": [ball(batter="Di Late", non_striker="Cy Mate", runs=6)]},
        {"over": 2, "deliveries": [ball(batter="Cy Mate", non_striker="Ann Bat", runs=3)]},
        {"over": 3, "deliveries": []},
    ]}
    return warehouse(spark, {"m.json": match(innings_list=[first]), "n.json": match(innings_list=[innings(B, [ball(extras={"wides": 1})])])})


def test_score_after_each_over(innings_of):
    got = [tuple(r)[2:] for r in inn.innings_progression(innings_of).where("match_id = 'm.json'").orderBy("over_number").collect()]
    assert got == [(0, A, False, 7, 1, 3, 7, 1, 3, 14.0), (2, A, False, 9, 0, 2, 16, 1, 5, 19.2)]
    assert inn.innings_progression(innings_of).where("match_id = 'n.json'").first().run_rate is None


def test_partnerships_start_anew_when_a_pair_returns(innings_of):
    got = [tuple(r)[2:] for r in inn.batting_partnerships(innings_of).where("match_id = 'm.json'").orderBy("partnership_number").collect()]
    assert got == [
        (1, A, False, "Ann Bat", "Cy Mate", 7, 3, 4, 1, 0),
        (2, A, False, "Cy Mate", "Di Late", 6, 1, 0, 6, 1),
        (3, A, False, "Ann Bat", "Cy Mate", 3, 1, 0, 3, 1),
    ]


def test_duels_count_balls_faced(innings_of):
    got = {r.batter: tuple(r)[2:] for r in inn.batter_bowler_matchups(innings_of).collect()}
    # Ann: a four, two wides on different days, and bowled.
    assert got == {"Ann Bat": (2, 2, 4, 1, 0, 1, 200.0), "Cy Mate": (1, 2, 4, 0, 0, 0, 200.0), "Di Late": (1, 1, 6, 0, 1, 0, 600.0)}


def test_repeated_overs_keep_their_balls_apart(innings_of):
    rows = stg.deliveries_with_repeated_overs(innings_of.docs).orderBy("over_position", "ball_number").collect()
    assert {r.match_id for r in rows} == {"m.json"}
    assert [(r.over_position, r.over_number, r.ball_number, r.delivery_id_rows) for r in rows] == [(0, 0, k, 1) for k in range(4)] + [(1, 2, 0, 2), (2, 2, 0, 2)]


@pytest.fixture(scope="module")
def league(spark):
    """Made-up matches: Aces beat Bulls by 7 runs in 2024, Bulls beat Aces by wickets in 2025, then a washout."""
    squads = {"toss": (A, "bat"), "rosters": {A: ["Ann Bat"], B: ["Bo Bowl"]}}
    return warehouse(spark, {
        "g1": match(season="2024", venue="Lake", winner=A, by={"runs": 7}, innings_list=[innings(A, [ball(runs=6), ball(runs=2)])], **squads),
        "g2": match(season="2025", venue="Hill", winner=B, by={"wickets": 3}, innings_list=[innings(B, [ball(batter="Bo Bowl", bowler="Ann Bat", runs=5)])], **squads),
        "g3": match(season="2025", venue="All", result="no result", **squads),
    })


def _feed(spark, rows):
    """rows: (match, innings, runs off the bat, file hash, hour)."""
    payload = lambda m, i, runs: {"match_id": m, "innings": i, "ball": 0.1, "runs_off_bat": runs, "extras": 0}
    return raw_frame(spark, [(str(k), payload(m, i, runs), h, at(hour)) for k, (m, i, runs, h, hour) in enumerate(rows)])


def test_feed_is_compared_with_documents_by_innings(spark):
    docs = {"7.json": match(innings_list=[innings(A, [ball(runs=4)]), innings(B, [ball(runs=1)])]), "8.json": match(innings_list=[innings(A, [ball()])])}
    raw = warehouse(spark, docs).raw
    feed = _feed(spark, [(7, 1, 9, "old", 0), (7, 1, 4, "new", 1), (9, 1, 2, "new", 1), (None, 1, 2, "new", 1), (7, None, 2, "new", 1)])
    zone = RawZone(raw.matches, raw.players, raw.teams, feed)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in delivery_feed_reconciliation(zone).collect()}
    assert got == {("7", 1): (1, 1, 4, 4, 0, 0, True), ("7", 2): (0, 1, None, 1, None, 0, False), ("9", 1): (1, 0, 2, None, 0, None, False)}


def test_audit_tells_unfinished_short_and_missing_loads(spark):
    rows = raw_frame(spark, [("a", {}, h, at(t)) for h, t in [("whole", 0), ("whole", 0), ("again", 0), ("again", 0), ("again", 1), ("short", 0), ("died", 0)]])
    promised = [("whole", 2, "LOADED"), ("again", 1, "LOADED"), ("short", 5, "LOADED"), ("gone", 3, "LOADED"), ("empty", 0, "LOADED"), ("failed", 1, "FAILED")]
    ledger = spark.createDataFrame([(h, "matches", "f", None, n, T0, s) for h, n, s in promised], LEDGER)
    got = {r.file_hash: tuple(r)[2:] for r in load_audit(RawZone(rows, empty_raw(spark), empty_raw(spark), ledger=ledger)).collect()}
    assert got == {
        "whole": (2, 1, 2, "complete"), "again": (1, 2, 1, "complete"), "short": (5, 1, 1, "mismatch"), "died": (None, 1, 1, "unfinished"),
        "gone": (3, 0, 0, "missing"), "empty": (0, 0, 0, "complete"), "failed": (None, 0, 0, "unfinished"),
    }


def test_scheduled_run_reports_its_changes_once(spark, tmp_path):
    """The run adds a made-up match of a new season; a folder with an empty file changes nothing."""
    play = lambda runs: [innings(A, [ball(runs=runs)])]
    old = raw_frame(spark, [("a", match(season="2024", innings_list=play(1)), "h1", at(0)), ("b", match(season="2024", innings_list=play(2)), "h1", at(0))])
    listing = spark.createDataFrame([
        ("in/1/matches.json", T0, 1, json.dumps([match(season="2026", innings_list=play(4), stage="Final", winner=A, by={"runs": 1})]).encode()),
        ("in/2/matches_x.json", T0, 1, json.dumps([match(season="2030")]).encode()), ("in/2/players.csv", T0, 0, b""),
    ], LANDING)
    ledger = spark.createDataFrame([], LEDGER)
    home = str(tmp_path)
    zone = lambda files: RawZone(old, empty_raw(spark), empty_raw(spark), empty_raw(spark), ledger, files)
    got = {r.season: tuple(r)[1:] for r in scheduled_refresh(spark, zone(listing), home, required={}).collect()}
    assert got == {"2024": (2, 2, 3, 3, 0, None), "2026": (0, 1, 0, 4, 1, A)}
    again = {r.season: tuple(r)[1:] for r in scheduled_refresh(spark, zone(listing), home, required={}).collect()}
    assert again == {"2024": (2, 2, 3, 3, 0, None), "2026": (1, 1, 4, 4, 0, A)}
    assert {"warehouse", "checks", "zone"} <= set(os.listdir(home)) and not os.listdir(f"{home}/zone/_staging")


def test_a_default_session_finds_a_working_folder(tmp_path):
    """Without any Spark configuration, a local session gets a folder of its own."""
    code = "from crease.session import build_session, scratch_folder as f; s = build_session('local[1]', driver_memory='1g'); p = f(s, 'x'); s.range(3).write.parquet(p); print(s.read.parquet(p).count(), f(s, 'x') != p)"
    env = os.environ | {"SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": os.path.dirname(os.path.dirname(os.path.abspath(__file__)))}
    done = subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, timeout=300)
    assert done.stdout.split()[-2:] == ["3", "True"], done.stderr[-2000:]
