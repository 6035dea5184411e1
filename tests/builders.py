"""Small hand-built match documents and raw envelopes for tests.

All teams, players, venues and hashes here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from crease.functions.schemas import ENVELOPE
from crease.plans.warehouse import Warehouse
from crease.sources.raw import RawZone

T0 = dt.datetime(2026, 5, 1, 12, 0, 0, tzinfo=dt.timezone.utc)


def ball(batter="Ann Bat", bowler="Bo Bowl", non_striker="Cy Mate", runs=0, extras=None, wickets=None,
         non_boundary=None, batter_runs=None):
    extras = extras or {}
    extra_total = sum(extras.values())
    b = batter_runs if batter_runs is not None else runs
    d = {"batter": batter, "bowler": bowler, "non_striker": non_striker,
         "runs": {"batter": b, "extras": extra_total, "total": b + extra_total}}
    if non_boundary is not None:
        d["runs"]["non_boundary"] = non_boundary
    if extras:
        d["extras"] = extras
    if wickets:
        d["wickets"] = [{"player_out": batter, "kind": k} for k in wickets]
    return d


def innings(team, balls, super_over=None, over=0):
    inn = {"team": team, "overs": [{"over": over, "deliveries": balls}]}
    if super_over is not None:
        inn["super_over"] = super_over
    return inn


def match(season="2024", teams=("Alpha Aces", "Beta Bulls"), venue="Test Ground", date="2024-04-01",
          winner=None, by=None, result=None, eliminator=None, stage=None, toss=("Beta Bulls", "field"),
          innings_list=(), revision=1, rosters=None, method=None):
    outcome = {}
    if winner:
        outcome["winner"] = winner
    if by:
        outcome["by"] = by
    if result:
        outcome["result"] = result
    if eliminator:
        outcome["eliminator"] = eliminator
    if method:
        outcome["method"] = method
    info = {"season": season, "dates": [date], "venue": venue, "teams": list(teams),
            "toss": {"winner": toss[0], "decision": toss[1]}, "outcome": outcome,
            "players": rosters or {teams[0]: ["Ann Bat", "Cy Mate"], teams[1]: ["Bo Bowl"]}}
    event = {"name": "Test League"}
    if stage:
        event["stage"] = stage
    info["event"] = event
    doc = {"meta": {"data_version": "1.1.0"}, "info": info, "innings": list(innings_list)}
    if revision is not None:
        doc["meta"]["revision"] = revision
    return doc


def raw_frame(spark, rows):
    """rows: (record_id, doc or text, file_hash, loaded_at[, source_file])."""
    out = []
    for r in rows:
        rid, doc, fh, at = r[:4]
        src = r[4] if len(r) > 4 else "matches_test.zip"
        out.append((rid, src, fh, doc if isinstance(doc, str) else json.dumps(doc), at))
    return spark.createDataFrame(out, ENVELOPE)


def empty_raw(spark):
    return spark.createDataFrame([], ENVELOPE)


def warehouse(spark, docs, players=None, teams=None):
    """A warehouse over match documents given as {record_id: doc} (one load each)."""
    rows = [(rid, doc, f"{i:064x}", T0) for i, (rid, doc) in enumerate(docs.items())]
    return Warehouse(RawZone(
        matches=raw_frame(spark, rows),
        players=players if players is not None else empty_raw(spark),
        teams=teams if teams is not None else empty_raw(spark),
    ))
