"""File intake on a listing built in the test: catalogue, validation, dedup, landing and reruns.

All file contents here are made up for the test; the "broken" files are
deliberately corrupted.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import io
import json
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from builders import ball, innings, match
from crease.functions.schemas import LANDING, LEDGER
from crease.sources import landing
from crease.sources.raw import committed_raw_records

T = dt.datetime(2026, 12, 1, 8, 0, tzinfo=dt.timezone.utc)


def _zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()


def _doc(i):
    return json.dumps(match(innings_list=[innings("Alpha Aces", [ball(runs=i)])])).encode()


MATCH_ZIP = _zip({"100.json": _doc(1), "101.JSON": _doc(2), "README.txt": b"notes", "notes/": b""})
PLAYERS = json.dumps([{"id": "p1", "name": "Ann Bat"}, {"id": "p2", "name": "Bo Bowl"}]).encode()
PLAYERS_WRAPPED = json.dumps({"data": [{"id": "p1", "name": "Ann Bat"}]}).encode()
TEAMS = b"id,name,short_name\nT01,Alpha Aces,AA\nT02,Beta Bulls,\n"
DUP_CSV = b"id,name\n1,x\n1,x\n"
NO_NAME_CSV = b"id,team\n1,x\n"


def _listing(spark, files: dict[str, bytes], minutes=None):
    rows = []
    for i, (path, content) in enumerate(sorted(files.items())):
        at = T + dt.timedelta(minutes=(minutes or {}).get(path, i))
        rows.append((path, at, len(content), bytearray(content)))
    return spark.createDataFrame(rows, LANDING)


def _empty_ledger(spark):
    return spark.createDataFrame([], LEDGER)


@pytest.fixture(scope="module")
def clean_run(spark):
    return _listing(spark, {
        "in/r1/matches_json.zip": MATCH_ZIP,
        "in/r1/matches_copy.zip": MATCH_ZIP,
        "in/r1/players.json": PLAYERS,
        "in/r1/teams.csv": TEAMS,
        "in/r1/ingestion_metadata.json": b"{}",
    })


def test_catalog_counts_and_routes(spark, clean_run):
    got = {r.file_name: (r.dataset, r.record_count, r.size) for r in landing.file_catalog(clean_run).collect()}
    assert got == {
        "matches_json.zip": ("matches", 2, len(MATCH_ZIP)),
        "matches_copy.zip": ("matches", 2, len(MATCH_ZIP)),
        "players.json": ("players", 2, len(PLAYERS)),
        "teams.csv": ("teams", 2, len(TEAMS)),
    }
    hashes = {r.file_hash for r in landing.file_catalog(clean_run).collect()}
    assert hashlib.sha256(MATCH_ZIP).hexdigest() in hashes and all(len(h) == 64 for h in hashes)


def test_routing_names(spark):
    names = ["matches_league_json.zip", "deliveries_2024.json", "unrelated_file.csv", "Players.csv", "teamsx.csv", "teams"]
    df = spark.createDataFrame([(n,) for n in names], "stem string")
    got = [r[0] for r in df.select(landing.route_dataset(F.regexp_replace("stem", r"(?<=.)\.[^.]*$", ""))).collect()]
    assert got == ["matches", "deliveries", None, "players", None, "teams"]


def test_validation_messages(spark):
    files = {
        "in/r2/players_dupes.csv": DUP_CSV,
        "in/r2/players_noname.csv": NO_NAME_CSV,
        "in/r2/matches_empty.json": b"",
        "in/r2/matches_broken.zip": MATCH_ZIP[:40],
        "in/r2/matches_nojson.zip": _zip({"README.txt": b"x"}),
        "in/r2/matches_scalar.zip": _zip({"1.json": b"[1, 2]"}),
        "in/r2/matches_bad.json": b"{not json",
        "in/r2/players_latin1.csv": "id,name\n1,J\xf6rg\n".encode("latin-1"),
        "in/r2/players_wrapped.json": PLAYERS_WRAPPED,
        "in/r2/matches_ok.zip": MATCH_ZIP,
        "in/r2/matches_empty_obj.zip": _zip({"1.json": b"{}"}),
        "in/r2/_download.part": b"partial",
        "in/r2/players_none.json": b"[]",
    }
    errors = {}
    for r in landing.validate_raw_zone(_listing(spark, files)).collect():
        errors.setdefault(r.path.split("/")[-1], []).append(r.error)
    assert errors["players_dupes.csv"] == ["completely duplicate records found"]
    assert errors["players_noname.csv"] == ["missing required columns: ['name']"]
    assert errors["matches_empty.json"] == ["file is empty"]
    for name in ("matches_broken.zip", "matches_nojson.zip", "matches_scalar.zip", "matches_bad.json",
                 "players_latin1.csv", "_download.part"):
        assert len(errors[name]) == 1 and errors[name][0].startswith("unable to read data: "), name
    assert errors["matches_empty_obj.zip"] == ["missing required columns: ['info', 'innings', 'meta']"]
    assert errors["players_none.json"] == ["data is empty", "missing required columns: ['id', 'name']"]
    assert "players_wrapped.json" not in errors and "matches_ok.zip" not in errors


def test_unloaded_skips_known_hash_and_repeats(spark, clean_run):
    ledger = spark.createDataFrame(
        [(hashlib.sha256(TEAMS).hexdigest(), "teams", "old_teams.csv", None, 2, T, "LOADED")], LEDGER
    )
    got = sorted(r.path for r in landing.unloaded_files(clean_run, ledger).collect())
    # same bytes under two names: only the first by path; teams already in the ledger under another name
    assert got == ["in/r1/matches_copy.zip", "in/r1/players.json"]


def test_land_then_rerun_adds_nothing(spark, clean_run):
    zone = tempfile.mkdtemp(prefix="zone-")
    first = landing.land_raw_files(spark, clean_run, _empty_ledger(spark), zone, loaded_at=T)
    got = {r.source_file: (r.dataset_name, r.record_count, r.load_status) for r in first.collect()}
    assert got == {"matches_copy.zip": ("matches", 2, "LOADED"), "players.json": ("players", 2, "LOADED"),
                   "teams.csv": ("teams", 2, "LOADED")}
    again = landing.land_raw_files(spark, clean_run, _empty_ledger(spark), zone, loaded_at=T + dt.timedelta(hours=1))
    assert again.count() == 0
    raw = landing.landed_zone(spark, zone)
    assert raw.matches.count() == 2
    assert {r.record_id for r in raw.matches.collect()} == {"100.json", "101.JSON"}
    teams = [json.loads(r.raw_payload) for r in raw.teams.orderBy("record_id").collect()]
    assert teams[0] == {"id": "T01", "name": "Alpha Aces", "short_name": "AA"}
    assert teams[1]["short_name"] != teams[1]["short_name"]  # an empty CSV cell lands as NaN


def test_bad_run_lands_nothing(spark):
    zone = tempfile.mkdtemp(prefix="zone-")
    files = {"in/r3/matches_json.zip": MATCH_ZIP, "in/r3/players_dupes.csv": DUP_CSV}
    out = landing.land_raw_files(spark, _listing(spark, files), _empty_ledger(spark), zone, loaded_at=T)
    assert out.count() == 0


def test_crash_between_raw_write_and_ledger_is_repeatable(spark, clean_run):
    zone = tempfile.mkdtemp(prefix="zone-")
    files = landing.loadable_files(clean_run, _empty_ledger(spark).select("file_hash"))
    # A crashed attempt: raw rows written for the match file, no ledger row.
    crashed = spark.createDataFrame(
        [("100.json", "matches_copy.zip", files.where("dataset = 'matches'").first().file_hash, "{}", T, "matches")],
        landing.LANDED,
    )
    crashed.write.partitionBy("dataset", "file_hash").parquet(f"{zone}/raw")
    landing.land_raw_files(spark, clean_run, _empty_ledger(spark), zone, loaded_at=T + dt.timedelta(minutes=5))
    raw = landing.landed_zone(spark, zone)
    committed = committed_raw_records(raw).where("dataset = 'matches'")
    assert committed.count() == 2 and raw.matches.count() == 2


def test_read_zip_records_are_canonical(spark, clean_run):
    rows = {(r.path.split("/")[-1], r.record_id): r.payload for r in landing.read_zip_records(clean_run).collect()}
    assert set(rows) == {(f, m) for f in ("matches_json.zip", "matches_copy.zip") for m in ("100.json", "101.JSON")}
    p = rows[("matches_json.zip", "100.json")]
    assert p == json.dumps(json.loads(p), sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def test_a_damaged_member_is_an_error_of_its_file_only(spark):
    """A member whose packed bytes were overwritten for the test; the archive's directory is intact."""
    whole = _zip({"one.json": _doc(1), "two.json": _doc(2)})
    at = whole.index(b"one.json") + len("one.json")
    broken = whole[:at] + b"\xff" * 20 + whole[at + 20 :]
    listing = _listing(spark, {"in/r1/matches_a.zip": broken, "in/r2/matches_b.zip": whole})
    assert [(r.path, r.error[:19]) for r in landing.validate_raw_zone(listing).collect()] == [("in/r1/matches_a.zip", "unable to read data")]
    payloads = {(r.path[-5], r.record_id): r.payload is None for r in landing.read_zip_records(listing).collect()}
    assert payloads == {("a", "one.json"): True, ("a", "two.json"): False, ("b", "one.json"): False, ("b", "two.json"): False}


def test_bytes_landed_by_an_earlier_run_need_no_dataset(spark):
    same = b"id,name\n7,Vera\n"
    listing = _listing(spark, {"in/r1/players.csv": same, "in/r2/unknown.csv": same, "in/r2/teams.csv": b"name\nGulls\n", "in/r3/unknown.csv": b"name\nTerns\n"})
    got = landing.loadable_files(listing, _empty_ledger(spark).select("file_hash"))
    assert {r.path for r in got.collect()} == {"in/r1/players.csv", "in/r2/teams.csv"}


def test_only_a_whole_object_holds_its_records_in_a_list(spark):
    """Two made-up players that each carry a list of their own are two records, not its elements."""
    players = [{"id": k, "name": f"P{k}", "data": [1, 1]} for k in (1, 2)]
    files = {"in/r1/players.json": players, "in/r2/players.json": {"data": players}, "in/r3/players.json": {"data": [players[0]] * 2}}
    listing = _listing(spark, {path: json.dumps(value).encode() for path, value in files.items()})
    assert [(r.path, r.error) for r in landing.validate_raw_zone(listing).collect()] == [("in/r3/players.json", "completely duplicate records found")]


def test_a_run_without_an_expected_file_lands_nothing(spark, clean_run):
    known = _empty_ledger(spark).select("file_hash")
    expected = lambda *paths: spark.createDataFrame([(p,) for p in paths], "path string")
    assert landing.loadable_files(clean_run, known, expected=expected("in/r1/teams.csv")).count() == 3
    assert landing.loadable_files(clean_run, known, expected=expected("in/r1/teams.csv", "in/r1/venues.csv")).count() == 0
    found = landing.check_presence(expected("in/r1/teams.csv", "in/r1/venues.csv"), clean_run)
    assert [tuple(r) for r in found.collect()] == [("in/r1/venues.csv", "file does not exist")]
