"""Cricket rules, revisions, keys and rounding on hand-built documents."""

from __future__ import annotations

import datetime as dt
from itertools import product

import pytest
from pyspark.sql import functions as F

from builders import T0, ball, innings, match, raw_frame, warehouse
from crease.functions.columns import ratio_half_up, std_team, surrogate_key
from crease.operators.quality import performance_reconciliation
from crease.operators.staging import latest_match_revisions


EXTRAS = ("wides", "noballs", "byes", "legbyes", "penalty")


def test_ball_flags_follow_the_runs_and_extras(spark):
    """Every mix of batter runs, one kind of extra and the boundary mark, in one innings."""
    cases = [(runs, kind, mark) for runs in range(8) for kind in (None, *EXTRAS) for mark in (None, True)]
    balls = [ball(runs=runs, extras={kind: 3} if kind else None, non_boundary=mark) for runs, kind, mark in cases]
    w = warehouse(spark, {"grid.json": match(innings_list=[innings("Alpha Aces", balls)])})
    rows = {r.ball_number: r for r in w.balls.collect()}
    assert len(rows) == len(cases)
    for k, (runs, kind, mark) in enumerate(cases):
        r = rows[k]
        assert r.bowler_runs_conceded == runs + (3 if kind in ("wides", "noballs") else 0), cases[k]
        assert (r.is_ball_faced, r.is_illegal_delivery) == (int(kind != "wides"), int(kind in ("wides", "noballs")))
        assert (r.is_four, r.is_six) == (int(runs == 4 and not mark), int(runs == 6 and not mark))


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_wickets_count_for_the_side_and_the_bowler(spark, ansi):
    """One ball per kind of dismissal, one with all of them and one with none."""
    bowler = ["bowled", "caught", "caught and bowled", "lbw", "stumped", "hit wicket"]
    others = ["run out", "retired out", "obstructing the field"]
    every = [*bowler, *others, "retired hurt"]
    balls = [ball(wickets=[k]) for k in every] + [ball(wickets=every), ball()]
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        w = warehouse(spark, {"outs.json": match(innings_list=[innings("Alpha Aces", balls)])})
        got = {r.ball_number: (r.team_wickets, r.bowler_wickets) for r in w.stg_deliveries.collect()}
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    wanted = [(1, 1)] * 6 + [(1, 0)] * 3 + [(0, 0), (9, 6), (0, 0)]
    assert [got[k] for k in range(len(balls))] == wanted


def test_super_over_balls_count_in_no_player_total(spark):
    chase = [ball(batter="Ida", bowler="Jon", runs=3), ball(batter="Ida", bowler="Jon", extras={"legbyes": 1})]
    decider = [ball(batter="Kit", bowler="Lou", runs=2, wickets=["caught"])]
    doc = match(innings_list=[innings("Beta Bulls", chase), innings("Beta Bulls", decider, super_over=True)])
    w = warehouse(spark, {"tied.json": doc})
    assert w.fact_deliveries.count() == 3
    totals = {r.player_name: (r.runs_scored, r.balls_faced, r.runs_conceded, r.balls_bowled) for r in w.fact_player_performance.collect()}
    assert totals == {"Ida": (3, 2, 0, 0), "Jon": (0, 0, 3, 2)}
    assert performance_reconciliation(w).count() == 0


def test_balls_dropped_without_batter_or_over_number(spark):
    inn = {"team": "Alpha Aces", "overs": [
        {"over": 0, "deliveries": [ball(), ball(batter="  "), ball(bowler=None)]},
        {"deliveries": [ball()]},
        {"over": "1", "deliveries": [ball(runs=3)]},
    ]}
    w = warehouse(spark, {"m1.json": match(innings_list=[inn])})
    rows = sorted((r.over_number, r.ball_number, r.total_runs) for r in w.stg_deliveries.collect())
    assert rows == [(0, 0, 0), (1, 0, 3)]
    ids = {r.delivery_id for r in w.stg_deliveries.collect()}
    assert ids == {"m1.json-0-0-0", "m1.json-0-1-0"}


def test_latest_revision_order(spark):
    later_low = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
    rows = [
        ("a.json", match(revision=2, venue="New"), "b" * 64, T0),          # higher revision, loaded first
        ("a.json", match(revision=1, venue="Stale"), "a" * 64, later_low),  # stale copy loaded later
        ("b.json", match(revision=None, venue="NoRev"), "c" * 64, later_low),
        ("b.json", match(revision="2", venue="TextRev"), "d" * 64, T0),     # numeric text beats null
        ("c.json", match(revision=1, venue="HashB"), "f" * 64, T0),
        ("c.json", match(revision=1, venue="HashA"), "e" * 64, T0),         # same rank: smaller hash
        ("d.json", match(revision=1.5, venue="Half"), "1" * 64, T0),        # 1.5 rounds half-up to 2
    ]
    latest = latest_match_revisions(raw_frame(spark, rows))
    got = {r.record_id: (r.source_revision, r.file_hash[:1]) for r in latest.collect()}
    assert got == {"a.json": (2, "b"), "b.json": (2, "d"), "c.json": (1, "e"), "d.json": (2, "1")}


def test_team_standardization(spark):
    df = spark.createDataFrame(
        [("granite kings xi",), ("  RIVERSIDE DAREDEVILS ",), ("Sunfield Royals",), ("harbor HAWKS",), ("  ",), (None,)],
        "x string",
    )
    got = [r[0] for r in df.select(std_team("x")).collect()]
    assert got == ["Granite Giants", "Riverside Rangers", "Sunfield Strikers", "Harbor Hawks", "", None]


def test_surrogate_key_is_null_safe_and_ordered(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), ("a", "b")], "x string, y string")
    keys = [r[0] for r in df.select(surrogate_key("x", "y")).collect()]
    assert len(set(keys)) == 3 and all(len(k) == 32 for k in keys)


def test_half_up_rounding_is_exact(spark):
    df = spark.createDataFrame([(23 * 100, 160), (100, 3), (200, 3), (5, 0), (-23 * 100, 160)], "n bigint, d bigint")
    got = [r[0] for r in df.select(ratio_half_up("n", "d", 2)).collect()]
    assert got == [14.38, 33.33, 66.67, None, -14.38]


def _result(mid, stage=None, winner=None, eliminator=None, result=None, season="2024", teams=("Alpha Aces", "Beta Bulls")):
    return mid, match(season=season, stage=stage, winner=winner, eliminator=eliminator, result=result, teams=teams,
                      by={"runs": 5} if winner else None)


def test_a_season_has_a_champion_only_with_one_decided_final(spark):
    """Seasons with every pair of finals, each decided in play, by a super over, or not at all."""
    ways = {"absent": None, "played": {"winner": "Alpha Aces"}, "super over": {"result": "tie", "eliminator": "Beta Bulls"}, "open": {"result": "no result"}}
    docs, wanted = {}, {}
    for k, (one, other) in enumerate((a, b) for a in ways for b in ways):
        season = str(2001 + k)
        docs.update([_result(f"{season}-league", season=season, winner="Beta Bulls")])
        finals = [(f"{season}-{n}", ways[way]) for n, way in enumerate((one, other)) if ways[way]]
        docs.update(_result(name, season=season, stage="Final", **how) for name, how in finals)
        won = finals[0][1].get("winner") or finals[0][1].get("eliminator") if len(finals) == 1 else None
        wanted[season] = (won, finals[0][0] if won else None)
    got = {r.season: (r.champion, r.final_match_id) for r in warehouse(spark, docs).fact_season_results.collect()}
    assert got == wanted


def test_each_side_of_a_match_wins_at_most_once(spark):
    """Made-up outcomes in every combination: who won in play, who won the super over, and what the result says."""
    sides, outsider = ("Coast Comets", "Delta Dunes"), "Estuary Eels"
    grid = list(product((None, *sides, outsider), (None, *sides), (None, "tie", "no result")))
    docs = dict(_result(f"o{k}", winner=won, eliminator=after, result=said, teams=sides) for k, (won, after, said) in enumerate(grid))
    w = warehouse(spark, docs)
    flags = {(r.match_id, r.team_name): (r.opponent, r.is_win) for r in w.bridge_match_team.collect()}
    facts = {r.match_id: r for r in w.fact_matches.collect()}
    assert len(flags) == 2 * len(grid)
    for k, (won, after, said) in enumerate(grid):
        best, one = won or after, f"o{k}"
        assert [flags[one, side] for side in sides] == [(other, int(side == best)) for side, other in zip(sides, sides[::-1])]
        assert (facts[one].winner_key is None) == facts[one].winner_is_null == (best is None)
        assert facts[one].result_type == (said or ("win" if won else "unknown"))
