"""Dashboard filters, headline rows and data checks with planted faults."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import T0, ball, innings, match, raw_frame, warehouse
from crease.operators import quality as q
from crease.plans import dashboard as dash
from crease.plans import measures as ms
from crease.plans.filters import Filters
from crease.plans.warehouse import Warehouse

A, B = "Alpha Aces", "Beta Bulls"


C, D, E = "Coast Comets", "Delta Dunes", "Estuary Eels"


@pytest.fixture(scope="module")
def w(spark):
    """A short made-up league: three decided matches in 2025, the last a final, and a washout in 2026."""
    squads = {C: ["Noor", "Oki"], D: ["Pim", "Quin"], E: ["Rui", "Sol"]}
    sides = lambda *teams: {"teams": teams, "rosters": {t: squads[t] for t in teams}, "toss": (teams[0], "bat")}
    faced = lambda batter, bowler, *runs, **more: [ball(batter=batter, bowler=bowler, non_striker=batter, runs=r, **more) for r in runs]
    return warehouse(spark, {
        "g1": match(season="2025", venue="Lake", date="2025-06-01", winner=C, by={"runs": 12}, **sides(C, D),
                    innings_list=[innings(C, faced("Noor", "Pim", 3, 2))]),
        "g2": match(season="2025", venue="Hill", date="2025-06-02", winner=E, by={"wickets": 5}, **sides(D, E),
                    innings_list=[innings(D, faced("Quin", "Rui", 1)), innings(E, faced("Rui", "Quin", 2))]),
        "g3": match(season="2025", venue="Lake", date="2025-06-09", stage="Final", winner=C, by={"runs": 4}, **sides(E, C),
                    innings_list=[innings(C, faced("Noor", "Rui", 6)), innings(E, faced("Sol", "Oki", 0, wickets=["bowled"]))]),
        "g4": match(season="2026", venue="Hill", date="2026-06-01", result="no result", **sides(C, D)),
    })


def test_standings_count_washouts_as_played(w):
    got = {r.team_name: (r.matches_played, r.wins, r.win_percentage) for r in dash.team_standings(w).collect()}
    assert got == {C: (3, 2, 66.7), D: (3, 0, 0.0), E: (2, 1, 50.0)}


def test_season_page_keeps_the_champion_under_any_filter(w):
    assert {r.season: (r.matches, r.runs, r.wickets) for r in dash.season_trends(w).collect()} == {"2025": (3, 14, 1), "2026": (1, None, None)}
    hill = Filters(season="2025", venue="Hill")
    assert [(r.matches, r.runs) for r in dash.season_trends(w, hill).collect()] == [(1, 3)]
    assert [r.champion for r in dash.season_champions(w, hill).collect()] == [C]


def test_rivalry_and_match_pages(w):
    assert {r.opponent: (r.matches, r.team_wins) for r in dash.head_to_head(w, Filters(), C).collect()} == {D: (2, 1), E: (1, 1)}
    page = dash.match_kpis(w).first()
    assert (page.matches, page.venues, page.highest_run_margin) == (4, 2, 12)
    assert {r.match_id: r.total_runs for r in dash.top_scoring_matches(w, Filters(team=E)).collect()} == {"g2": 3, "g3": 6}
    assert {r.venue: r.matches for r in dash.matches_by_venue(w).collect()} == {"Lake": 2, "Hill": 2}


def test_player_page_adds_up_matches(w):
    assert {r.player_name: r.runs for r in dash.player_stats(w, Filters(season="2025")).where("runs > 0").collect()} == {"Noor": 11, "Quin": 1, "Rui": 2}
    assert dash.player_stats(w, Filters(player="Noor", venue="Hill")).count() == 0


def test_leaders_of_a_season(w):
    best = {r.season: (r.top_runs, r.run_leaders, r.top_wickets, r.wicket_leaders) for r in ms.leaders(w).collect()}
    assert best["2025"] == (11, "Noor", 1, "Oki")


def test_measures_on_other_axes(w):
    total = ms.scoring_measures(w, by=()).first()
    assert (total.matches, total.total_runs, total.total_wickets, total.deliveries) == (4, 14, 1, 6)
    assert total.runs_per_match == 3.5
    per_team = {r.team_name: (r.matches, r.total_runs, r.runs_per_match) for r in ms.scoring_measures(w, by=["team_name"]).collect()}
    assert per_team == {C: (3, 11, 11 / 3), D: (3, 8, 8 / 3), E: (2, 9, 4.5)}
    best = ms.leaders(w, by=()).first()
    assert (best.top_runs, best.run_leaders, best.top_wickets, best.wicket_leaders) == (11, "Noor", 1, "Oki")
    assert {r.team_name: r.run_leaders for r in ms.leaders(w, by=["team_name"]).collect()} == {C: "Noor", D: "Quin", E: "Rui"}
    rivals = {(r.team_name, r.opponent): r.team_wins for r in ms.team_measures(w, by=["team_name", "opponent"]).collect()}
    assert rivals == {(C, D): 1, (D, C): 0, (D, E): 0, (E, D): 1, (E, C): 0, (C, E): 1}
    runs = {(r.player_name, r.season): r.runs_scored for r in ms.player_measures(w, by=["player_name", "season"]).collect()}
    assert runs[("Noor", "2025")] == 11
    margins = ms.average_margins(w, by=()).first()
    assert (margins.avg_win_by_runs, margins.avg_win_by_wickets) == (8.0, 5.0)
    assert {r.venue: r.toss_advantage for r in ms.toss_advantage(w, by=["venue"]).collect()} == {"Lake": 0.5, "Hill": 0.0}


@pytest.mark.parametrize("chosen, left", [
    ({"season_from": "2026"}, {"g4"}),
    ({"season_to": "2025"}, {"g1", "g2", "g3"}),
    ({"winner": C}, {"g1", "g3"}),
    ({"winner": C, "venue": "Hill"}, set()),
    ({"toss_decision": "field"}, set()),
    ({"result_type": "no result"}, {"g4"}),
])
def test_slicers(w, chosen, left):
    assert {r.match_id for r in dash.match_results(w, Filters(**chosen)).collect()} == left


def test_player_comparison_applies_minimums_to_sums(w):
    assert [r.player_name for r in ms.player_comparison(w, Filters(winner=C), min_balls_faced=3).collect()] == ["Noor"]
    assert {r.player_name for r in ms.player_comparison(w, min_balls_bowled=2).collect()} == {"Pim", "Rui"}


def _with(w: Warehouse, **tables) -> Warehouse:
    out = Warehouse(w.raw)
    for name, df in tables.items():
        out._tables[name] = df
    return out


def test_reconciliation_names_matches_with_a_lost_performance(w):
    assert q.performance_reconciliation(w).count() == 0
    lost = w.fact_player_performance.where("not (match_id = 'g2' and player_name = 'Rui')")
    assert [r.match_id for r in q.performance_reconciliation(_with(w, fact_player_performance=lost)).collect()] == ["g2"]


def test_participation_names_matches_with_a_third_side(w):
    assert q.participation_integrity(w).count() == 0
    sides = w.bridge_match_team
    third = sides.unionByName(sides.where(f"match_id = 'g3' and team_name = '{E}'").withColumn("team_name", F.lit(D)))
    assert {r.match_id for r in q.participation_integrity(_with(w, bridge_match_team=third)).collect()} == {"g3"}


def test_outcome_and_team_checks(spark):
    docs = {
        "ok": match(winner=A, by={"runs": 3}),
        "win_no_margin": match(winner=A),
        "both_margins": match(winner=A, by={"runs": 3, "wickets": 2}),
        "tie_with_winner": match(winner=A, by={"runs": 1}, result="tie"),
        "outsider": match(winner="Gamma Gulls", by={"runs": 2}),
        "same_team": match(teams=(A, "ALPHA ACES"), winner=A, by={"runs": 2}, toss=(A, "bat")),
        "no_team_2": match(teams=(A,), winner="Gamma Gulls", by={"runs": 2}, rosters={A: ["Ann Bat"]}),
    }
    w2 = warehouse(spark, docs)
    bad = {r.match_id for r in q.match_outcome_integrity(w2).collect()}
    assert bad == {"win_no_margin", "both_margins", "tie_with_winner", "outsider"}
    assert {r.match_id for r in q.match_team_values(w2).collect()} == {"same_team", "no_team_2"}
    refs = {(r.match_id, r.column_name) for r in q.team_references_exist(w2).collect()}
    # Slot teams are always in the team dimension; an outside winner is not.
    assert refs == {("outsider", "winner"), ("no_team_2", "winner")}


def test_generic_checks_report_planted_rows(spark):
    docs = {"m1": match(season=None, toss=(A, "BOWL"), winner=A, by={"runs": 1}, venue=" ")}
    w2 = warehouse(spark, docs)
    nn = {(r.table_name, r.column_name): r.null_rows for r in q.not_null_violations(w2).collect()}
    assert nn[("stg_matches", "season")] == 1
    av = {(r.table_name, r.column_name, r.value) for r in q.accepted_value_violations(w2).collect()}
    assert av == {("stg_matches", "toss_decision", "bowl")}
    orphans = {(r.table_name, r.column_name) for r in q.orphan_key_violations(w2).collect()}
    assert {("dim_match", "season_key"), ("dim_match", "venue_key"), ("fact_matches", "venue_key")} <= orphans
    assert [r.match_id for r in q.match_season_exists(w2).collect()] == ["m1"]


def test_source_freshness_boundaries(spark):
    raw = raw_frame(spark, [("m", match(), "a" * 64, T0)])
    for hours, status in ((24, "pass"), (24.001, "warn"), (72, "warn"), (72.001, "error")):
        now = T0 + dt.timedelta(hours=hours)
        r = q.source_freshness(raw, now).first()
        assert r.status == status, hours
    assert q.source_freshness(raw.limit(0), T0).first().status == "error"
    r = q.source_freshness(raw, T0 + dt.timedelta(seconds=90.7)).first()
    assert r.age_seconds == 90
