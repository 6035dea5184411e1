"""Staging: typed rows from the raw envelopes.

A match's balls are read from its current revision only, so older copies never
reach the per-ball work. Its other facts are a small part of the document: they
are read in the scan, and only they are sorted and shuffled to find the current
revision.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.columns import (
    blank_null,
    bowler_wickets,
    clean_text,
    count_or_zero,
    flag,
    nan_null,
    std_team,
    team_wickets,
    whole_number,
)
from crease.functions.ranking import keep_first, revision_number, revision_order
from crease.functions.schemas import (
    MATCH_DOCUMENT,
    MATCH_INFO_ONLY,
    DELIVERY_RECORD,
    MATCH_INNINGS_ONLY,
    PLAYER_RECORD,
    ROSTER_ONLY,
    TEAM_RECORD,
)


def latest_match_revisions(raw_matches: DataFrame) -> DataFrame:
    """One raw row per match record: its highest revision, then latest load, then smallest hash."""
    ranked = raw_matches.withColumn("source_revision", revision_number("raw_payload"))
    return keep_first(ranked, ["record_id"], revision_order()).select(
        "record_id", "source_file", "file_hash", "loaded_at", "source_revision", "raw_payload"
    )


def parse_documents(docs: DataFrame, schema=MATCH_DOCUMENT) -> DataFrame:
    """Adds ``doc``, the payload parsed with ``schema``, to rows that carry ``raw_payload``.

    Each consumer parses only the part of the document it reads (match
    info, innings or roster), so no query builds structs it never uses.
    """
    return docs.withColumn("doc", F.from_json("raw_payload", schema))


def current_documents(raw_matches: DataFrame) -> DataFrame:
    """Current revision of every match, keyed by ``match_id``, payload still unparsed."""
    return latest_match_revisions(raw_matches).withColumnRenamed("record_id", "match_id")


def _document_parts(raw_matches: DataFrame, schema) -> DataFrame:
    """Every raw match row with ``doc``, the part of its payload that ``schema`` names."""
    return parse_documents(raw_matches, schema).select(
        F.col("record_id").alias("match_id"),
        revision_number("raw_payload").alias("source_revision"),
        "source_file",
        "file_hash",
        "loaded_at",
        F.md5("raw_payload").alias("payload_hash"),
        "doc",
    )


def _current(parts: DataFrame) -> DataFrame:
    """The row of each match's current revision, as :func:`latest_match_revisions` picks it."""
    return keep_first(parts, ["match_id"], revision_order(F.col("payload_hash"))).drop("payload_hash")


def current_rosters(raw_matches: DataFrame) -> DataFrame:
    """``players`` (names by team) of every match's current revision."""
    parts = _document_parts(raw_matches, ROSTER_ONLY).withColumn("players", F.col("doc.info.players")).drop("doc")
    return _current(parts).select("match_id", "players")


def current_innings(raw_matches: DataFrame, summary: Callable[[Column], Column]) -> DataFrame:
    """``innings`` of every match's current revision, each reduced to its ``summary`` as the document is read."""
    parts = _document_parts(raw_matches, MATCH_INNINGS_ONLY).withColumn("innings", F.transform("doc.innings", summary)).drop("doc")
    return _current(parts).select("match_id", "innings")


def innings_of(docs: DataFrame, summary: Callable[[Column], Column]) -> DataFrame:
    """The rows of :func:`current_innings` from documents that are current already."""
    return parse_documents(docs, MATCH_INNINGS_ONLY).select("match_id", F.transform("doc.innings", summary).alias("innings"))


def stg_matches(raw_matches: DataFrame) -> DataFrame:
    """One typed row per match, from its current revision."""
    return _current(_typed_matches(_document_parts(raw_matches, MATCH_INFO_ONLY)))


def matches_of(docs: DataFrame) -> DataFrame:
    """The rows of :func:`stg_matches` from documents that are current already."""
    raw = docs.withColumnRenamed("match_id", "record_id")
    return _typed_matches(_document_parts(raw, MATCH_INFO_ONLY)).drop("payload_hash")


def rosters_of(docs: DataFrame) -> DataFrame:
    """The rows of :func:`current_rosters` from documents that are current already."""
    return parse_documents(docs, ROSTER_ONLY).select("match_id", F.col("doc.info.players").alias("players"))


def _typed_matches(parts: DataFrame) -> DataFrame:
    info = F.col("doc.info")
    return parts.select(
        "match_id",
        "source_revision",
        blank_null(info["season"]).alias("season"),
        F.lower(blank_null(info["event"]["stage"])).alias("event_stage"),
        F.try_to_date(F.trim(F.get(info["dates"], 0)), "yyyy-MM-dd").alias("match_date"),
        blank_null(info["venue"]).alias("venue"),
        std_team(F.get(info["teams"], 0)).alias("team_1"),
        std_team(F.get(info["teams"], 1)).alias("team_2"),
        F.lower(blank_null(info["toss"]["decision"])).alias("toss_decision"),
        std_team(info["toss"]["winner"]).alias("toss_winner"),
        std_team(info["outcome"]["winner"]).alias("winner"),
        std_team(info["outcome"]["eliminator"]).alias("eliminator"),
        blank_null(info["outcome"]["result"]).alias("result_type"),
        blank_null(info["outcome"]["method"]).alias("result_method"),
        whole_number(info["outcome"]["by"]["runs"]).alias("win_by_runs"),
        whole_number(info["outcome"]["by"]["wickets"]).alias("win_by_wickets"),
        "source_file",
        "file_hash",
        "loaded_at",
        "payload_hash",
    )


def flatten_balls(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Innings -> overs -> deliveries of ``doc``, one row per ball.

    Innings and ball numbers are 0-based array positions; the over number is
    the document's ``over`` field, and balls of overs without one are dropped.
    Balls without batter or bowler are dropped.
    """
    # Outer generators followed by explicit filters: for inner generators the
    # optimizer infers ``size(array) > 0`` filters on the generator input and
    # pushes them below the projection, which would parse each document again.
    innings = docs.select(*keep, F.posexplode_outer("doc.innings").alias("innings_number", "inn")).where(
        F.col("inn").isNotNull()
    )
    overs = innings.select(
        *keep,
        "innings_number",
        std_team(F.col("inn.team")).alias("batting_team"),
        flag(F.col("inn.super_over")).alias("is_super_over"),
        F.posexplode_outer("inn.overs").alias("over_position", "ov"),
    ).where(whole_number(F.col("ov.over")).isNotNull())
    balls = overs.select(
        *keep,
        "innings_number",
        whole_number(F.col("ov.over")).cast("int").alias("over_number"),
        "over_position",
        "batting_team",
        "is_super_over",
        F.posexplode_outer("ov.deliveries").alias("ball_number", "d"),
    ).where(F.col("d").isNotNull())
    d = F.col("d")
    first_wicket = F.get(d["wickets"], 0)
    return balls.select(
        *keep,
        F.col("innings_number").cast("int").alias("innings_number"),
        "over_number",
        F.col("over_position").cast("int").alias("over_position"),
        F.col("ball_number").cast("int").alias("ball_number"),
        "batting_team",
        "is_super_over",
        blank_null(d["batter"]).alias("batter"),
        blank_null(d["bowler"]).alias("bowler"),
        blank_null(d["non_striker"]).alias("non_striker"),
        count_or_zero(d["runs"]["batter"]).alias("batter_runs"),
        count_or_zero(d["runs"]["extras"]).alias("extra_runs"),
        count_or_zero(d["runs"]["total"]).alias("total_runs"),
        count_or_zero(d["extras"]["wides"]).alias("wides"),
        count_or_zero(d["extras"]["noballs"]).alias("no_balls"),
        count_or_zero(d["extras"]["byes"]).alias("byes"),
        count_or_zero(d["extras"]["legbyes"]).alias("leg_byes"),
        count_or_zero(d["extras"]["penalty"]).alias("penalty_runs"),
        flag(d["runs"]["non_boundary"]).alias("is_non_boundary"),
        team_wickets(d["wickets"]).alias("team_wickets"),
        bowler_wickets(d["wickets"]).alias("bowler_wickets"),
        blank_null(first_wicket["player_out"]).alias("player_out"),
        blank_null(first_wicket["kind"]).alias("dismissal_kind"),
    ).where(F.col("batter").isNotNull() & F.col("bowler").isNotNull())


STG_DELIVERY_COLUMNS = [
    "delivery_id", "match_id", "innings_number", "over_number", "ball_number", "batting_team",
    "is_super_over", "batter", "bowler", "non_striker", "batter_runs", "extra_runs", "total_runs",
    "wides", "no_balls", "byes", "leg_byes", "penalty_runs", "is_non_boundary", "team_wickets",
    "bowler_wickets", "player_out", "dismissal_kind", "source_file", "file_hash", "loaded_at",
]


def stg_deliveries(docs: DataFrame) -> DataFrame:
    """One typed row per ball of every current match document.

    ``over_position``, the place of the ball's over in its innings, tells overs with the same number apart.
    """
    balls = flatten_balls(parse_documents(docs, MATCH_INNINGS_ONLY), ["match_id", "source_file", "file_hash", "loaded_at"])
    return balls.withColumn(
        "delivery_id",
        F.concat_ws("-", "match_id", "innings_number", "over_number", "ball_number"),
    ).select(*STG_DELIVERY_COLUMNS, "over_position")


REPEATED_OVER_COLUMNS = [
    "match_id", "innings_number", "over_position", "ball_number", "over_number", "delivery_id", "delivery_id_rows",
    "batting_team", "is_super_over", "batter", "bowler", "non_striker", "batter_runs", "extra_runs", "total_runs",
    "team_wickets", "bowler_wickets", "player_out", "dismissal_kind",
]


def deliveries_with_repeated_overs(docs: DataFrame) -> DataFrame:
    """All balls of matches in which some innings has two overs with one number.

    Their delivery ids repeat; ``delivery_id_rows`` says how often, and ``over_position``
    tells the rows apart.
    """
    numbers = lambda i: F.filter(F.transform(i["overs"], lambda o: whole_number(o["over"])), lambda n: n.isNotNull())
    repeats = F.exists("doc.innings", lambda i: F.size(F.array_distinct(numbers(i))) < F.size(numbers(i)))
    matches = parse_documents(docs, MATCH_INNINGS_ONLY).where(repeats).drop("doc")
    rows = F.count(F.lit(1)).over(Window.partitionBy("delivery_id"))
    return stg_deliveries(matches).withColumn("delivery_id_rows", rows).select(*REPEATED_OVER_COLUMNS)


def stg_players(raw_players: DataFrame, raw_matches: DataFrame) -> DataFrame:
    """One row per player name: the feed first, otherwise match rosters of every load.

    Rosters are read from all raw match rows, every revision and reload
    included. Candidates are ranked per name with a partial top-1 before the
    shuffle, so a name repeated across millions of rosters stays cheap.
    """
    p = F.from_json("raw_payload", PLAYER_RECORD)
    feed = raw_players.select(
        F.coalesce(clean_text(p["id"]), F.col("record_id")).alias("player_id"),
        F.coalesce(clean_text(p["name"]), clean_text(p["player_name"])).alias("player_name"),
        clean_text(p["role"]).alias("playing_role"),
        clean_text(p["nationality"]).alias("nationality"),
        "source_file", "file_hash", "loaded_at",
        F.lit(0).alias("priority"),
    )
    docs = raw_matches.select(
        F.from_json("raw_payload", ROSTER_ONLY).alias("doc"), "source_file", "file_hash", "loaded_at"
    )
    teams = docs.select(
        F.explode("doc.info.players").alias("team_key", "names"), "source_file", "file_hash", "loaded_at"
    )
    entries = teams.select(F.explode("names").alias("entry"), "source_file", "file_hash", "loaded_at")
    roster = entries.select(
        F.md5(F.col("entry")).alias("player_id"),
        blank_null("entry").alias("player_name"),
        F.lit(None).cast("string").alias("playing_role"),
        F.lit(None).cast("string").alias("nationality"),
        "source_file", "file_hash", "loaded_at",
        F.lit(1).alias("priority"),
    )
    candidates = feed.unionByName(roster).where(
        F.col("player_name").isNotNull() & F.col("player_id").isNotNull()
    )
    kept = keep_first(
        candidates,
        ["player_name"],
        [F.col("priority").asc(), F.col("loaded_at").desc_nulls_last(),
         F.col("file_hash").asc_nulls_last(), F.col("player_id").asc_nulls_last()],
    )
    return kept.select(
        "player_id", "player_name", "playing_role", "nationality", "source_file", "file_hash", "loaded_at"
    )


def stg_teams(raw_teams: DataFrame) -> DataFrame:
    """Distinct team feed rows with standardized names; each load of a team is its own row."""
    t = F.from_json("raw_payload", TEAM_RECORD)
    return raw_teams.select(
        F.coalesce(clean_text(t["id"]), F.col("record_id")).alias("team_id"),
        F.coalesce(std_team(t["name"]), std_team(t["team_name"]), F.col("record_id")).alias("team_name"),
        clean_text(t["short_name"]).alias("short_name"),
        "source_file", "file_hash", "loaded_at",
    ).distinct()


def team_name_standardization(raw_matches: DataFrame, raw_teams: DataFrame) -> DataFrame:
    """Every raw team spelling in match documents and the team feed, with its standard name.

    Spellings are collected from all raw match rows (every revision): the
    two team slots, toss winner, winner, eliminator, innings teams and roster
    keys, plus the feed's ``name`` / ``team_name``.
    """
    doc = F.from_json("raw_payload", MATCH_DOCUMENT)
    docs = raw_matches.select(doc.alias("doc"))
    info = F.col("doc.info")
    spellings = docs.select(
        F.explode(
            F.flatten(F.array(
                F.coalesce(info["teams"], F.array().cast("array<string>")),
                F.array(info["toss"]["winner"], info["outcome"]["winner"], info["outcome"]["eliminator"]),
                F.coalesce(F.transform(F.col("doc.innings"), lambda i: i["team"]), F.array().cast("array<string>")),
                F.coalesce(F.map_keys(info["players"]), F.array().cast("array<string>")),
            ))
        ).alias("raw_name")
    )
    t = F.from_json("raw_payload", TEAM_RECORD)
    feed = raw_teams.select(F.explode(F.array(t["name"], t["team_name"])).alias("raw_name"))
    names = spellings.unionByName(feed).where(F.col("raw_name").isNotNull()).distinct()
    return names.select("raw_name", std_team("raw_name").alias("team_name"))


def raw_delivery_feed(raw_deliveries: DataFrame) -> DataFrame:
    """Typed rows of the flat per-ball CSV feed (landed but never modelled).

    One row per (record_id, file_hash), the latest load winning. The ball
    ``o.k`` splits into over and ball-in-over; counts default to 0 and text
    fields are trimmed with blank or ``NaN`` as null.
    """
    latest = keep_first(
        raw_deliveries, ["record_id", "file_hash"],
        [F.col("loaded_at").desc_nulls_last(), F.md5("raw_payload").asc()],
    )
    p = F.from_json("raw_payload", DELIVERY_RECORD)
    ball = F.trim(p["ball"])
    over_part = F.regexp_extract(ball, r"^(-?\d+)", 1)
    ball_part = F.regexp_extract(ball, r"^-?\d+\.(\d+)", 1)
    return latest.select(
        "file_hash", "record_id", "source_file",
        whole_number(p["match_id"]).cast("string").alias("match_id"),
        whole_number(p["innings"]).cast("int").alias("innings"),
        F.when(over_part != "", over_part.cast("int")).alias("over"),
        F.when(ball_part != "", ball_part.cast("int")).otherwise(F.when(over_part != "", F.lit(0))).alias("ball_in_over"),
        clean_text(p["batting_team"]).alias("batting_team"),
        clean_text(p["bowling_team"]).alias("bowling_team"),
        clean_text(p["striker"]).alias("batter"),
        clean_text(p["non_striker"]).alias("non_striker"),
        clean_text(p["bowler"]).alias("bowler"),
        *[count_or_zero(p[c]).alias(c) for c in ("runs_off_bat", "extras", "wides", "noballs", "byes", "legbyes", "penalty")],
        nan_null(p["wicket_type"]).alias("wicket_type"),
        nan_null(p["player_dismissed"]).alias("player_dismissed"),
    )
