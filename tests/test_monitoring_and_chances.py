"""Load health, the profile of raw fields, and chances in a chase, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

from pyspark.sql import functions as F

from crease import jobs
from crease.functions.schemas import ENVELOPE, LEDGER
from crease.plans.innings import win_probability
from crease.sources.audit import load_health_by_day
from crease.sources.fields import payload_fields, raw_schema_drift
from crease.sources.raw import RawZone


def _at(day, hour=0, second=0):
    return dt.datetime(2026, 3, day, hour, 0, second, tzinfo=dt.timezone.utc)


def _raw(spark, ledger=(), **tables):
    frame = lambda rows: spark.createDataFrame([(record, "f", load, payload, at) for record, load, payload, at in rows], ENVELOPE)
    zone = {name: frame(tables.get(name, [])) for name in ("matches", "players", "teams", "deliveries")}
    return RawZone(**zone, ledger=spark.createDataFrame([(h, d, "f", None, 1, at, status) for h, d, at, status in ledger], LEDGER))


def test_load_health_counts_days_attempts_and_age(spark):
    """A match file lands on the 1st, fails, lands again on the 4th; a team file comes on the 2nd."""
    matches = [
        ("a", "h1", '{"x": 1, "y": 2}', _at(1, 6)),
        ("a", "h1", '{"x": 1, "y": 2}', _at(1, 6)),
        ("a", "h1", '{"y": 2, "x": 1}', _at(4, 12)),
        ("b", "h1", '{"x": 2}', _at(4, 12)),
    ]
    teams = [("0", "h2", '{"id": NaN, "n": 1}', _at(2, 23)), ("1", "h2", '{"n": 1, "id": NaN}', _at(2, 23)), ("2", "h2", '{"id": null, "n": 1}', _at(2, 23))]
    ledger = [("h1", "matches", _at(4, 12, 3), "LOADED"), ("h2", "teams", _at(2, 23, 5), "LOADED"), ("h2", "teams", _at(2, 22), "FAILED")]
    got = {(r.dataset_name, r.day.day): tuple(r)[2:] for r in load_health_by_day(_raw(spark, ledger, matches=matches, teams=teams)).collect()}
    assert set(got) == {(name, day) for name in ("matches", "players", "teams", "deliveries") for day in (1, 2, 3, 4)}
    hour = 3600
    assert [got["matches", day] for day in (1, 2, 3, 4)] == [
        (1, 2, 1, 1, None, 18 * hour, "pass"),
        (0, 0, 0, 0, None, 42 * hour, "warn"),
        (0, 0, 0, 0, None, 66 * hour, "warn"),
        (1, 2, 1, 0, 3_000_000, 12 * hour, "pass"),
    ]
    assert got["teams", 1] == (0, 0, 0, 0, None, None, None)
    assert got["teams", 2] == (1, 3, 2, 0, 5_000_000, hour, None)
    assert got["players", 4] == (0, 0, 0, 0, None, None, None)


def test_load_health_of_empty_tables_is_empty(spark):
    assert load_health_by_day(_raw(spark)).count() == 0


def test_fields_of_one_payload():
    assert payload_fields('{"a": [1, "NaN", NaN, {"b.c": true}], "a": {}}') == [
        ("$", "object"), ("$.a", "array"), ("$.a", "object"), ("$.a[]", "null"), ("$.a[]", "number"), ("$.a[]", "object"), ("$.a[]", "string"), ("$.a[].b.c", "boolean"),
    ]
    for text in (None, "", "{", "Infinity", "[" * 100_000):
        assert payload_fields(text) == [("$", "invalid")]
    assert payload_fields("9" * 5000) == [("$", "number")]
    assert payload_fields('{"info": {"players": {"Gulls": []}}}', ("$.info.players",))[-1] == ("$.info.players.*", "array")


def test_schema_drift_counts_records_once(spark):
    players = [
        ("1", "h1", '{"id": 7}', _at(1)), ("1", "h1", '{ "id": 7 }', _at(2)), ("2", "h1", '{"id": "x"}', _at(1)),
        ("1", "h2", '{"id": 8, "role": null}', _at(3)), (None, "h2", "no json", None),
    ]
    got = {(r.path, r.value_type): (r.records, r.share, r.first_loaded_at, r.last_loaded_at, r.in_newest_load) for r in raw_schema_drift(_raw(spark, players=players)).collect()}
    at = lambda day: dt.datetime(2026, 3, day)
    assert got == {
        ("$", "object"): (3, 0.75, at(1), at(3), True),
        ("$", "invalid"): (1, 0.25, None, None, False),
        ("$.id", "number"): (2, 0.5, at(1), at(3), True),
        ("$.id", "string"): (1, 0.25, at(1), at(1), False),
        ("$.role", "null"): (1, 0.25, at(3), at(3), True),
    }


def _chases(spark, winners):
    """Matches of one over a side: the first side makes 10, the second makes 4, except in match m2, where it makes 11."""
    balls = [(m, n, 0, team, False, runs, 0, 0) for m in winners for n, team, runs in ((0, "A", 10), (1, "B", 11 if m == "m2" else 4))]
    names = "match_id string, innings_number int, over_number int, batting_team string, is_super_over boolean, total_runs int, is_wicket int, is_illegal_delivery int"
    matches = spark.createDataFrame(list(winners.items()), "match_id string, winner string")
    found = win_probability(SimpleNamespace(fact_deliveries=spark.createDataFrame(balls, names), fact_matches=matches))
    return {r.match_id: (r.runs_needed, r.won, round(r.win_probability, 9)) for r in found.collect()}


def test_a_match_never_informs_its_own_chances(spark):
    winners = {"m1": "A", "m2": "B", "m3": "B", "m4": None}
    # m1 learns from m3 (won), m3 from m1 (lost), m4 from both; m2 alone has reached its target.
    want = {"m1": (7, False, round(6 / 11, 9)), "m2": (0, True, 0.5), "m3": (7, True, round(5 / 11, 9)), "m4": (7, None, 0.5)}
    assert _chases(spark, winners) == want
    assert _chases(spark, winners | {"m1": "B"})["m1"] == (7, True, want["m1"][2])


def test_chances_beat_the_share_of_wins(spark, data_dir):
    found = jobs.win_probability(spark, f"{data_dir}/sf0.01").where("won is not null").select(F.col("won").cast("int").alias("won"), "win_probability")
    error, share = found.agg(F.avg(F.pow(F.col("win_probability") - F.col("won"), F.lit(2))), F.avg("won")).first()
    assert error <= 0.8 * share * (1 - share)
