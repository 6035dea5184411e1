"""Declared schemas of the raw zone and of the match document.

The match document is never inferred. Every scalar leaf is read as text and
cast afterwards, because a JSON parser that meets ``"3"`` in a numeric field
would null it, while a text field keeps numbers, ``NaN`` and quoted numbers
alike.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

S = StringType()


def _struct(*names: str) -> StructType:
    return StructType([StructField(n, S) for n in names])


# The five-column landing envelope shared by all raw tables.
ENVELOPE = StructType([
    StructField("record_id", S),
    StructField("source_file", S),
    StructField("file_hash", S),
    StructField("raw_payload", S),
    StructField("loaded_at", TimestampType()),
])

# One row per completed file load.
LEDGER = StructType([
    StructField("file_hash", S),
    StructField("dataset_name", S),
    StructField("source_file", S),
    StructField("source_url", S),
    StructField("record_count", LongType()),
    StructField("loaded_at", TimestampType()),
    StructField("load_status", S),
])

# A listing of an incoming download folder.
LANDING = StructType([
    StructField("path", S),
    StructField("modified_at", TimestampType()),
    StructField("length", LongType()),
    StructField("content", BinaryType()),
])

WICKET = _struct("player_out", "kind")

DELIVERY = StructType([
    StructField("batter", S),
    StructField("bowler", S),
    StructField("non_striker", S),
    StructField("runs", _struct("batter", "extras", "total", "non_boundary")),
    StructField("extras", _struct("wides", "noballs", "byes", "legbyes", "penalty")),
    StructField("wickets", ArrayType(WICKET)),
])

OVER = StructType([
    StructField("over", S),
    StructField("deliveries", ArrayType(DELIVERY)),
])

INNINGS = StructType([
    StructField("team", S),
    StructField("super_over", S),
    StructField("overs", ArrayType(OVER)),
])

INFO = StructType([
    StructField("season", S),
    StructField("dates", ArrayType(S)),
    StructField("venue", S),
    StructField("event", _struct("name", "match_number", "stage")),
    StructField("teams", ArrayType(S)),
    StructField("players", MapType(S, ArrayType(S))),
    StructField("toss", _struct("winner", "decision")),
    StructField("outcome", StructType([
        StructField("winner", S),
        StructField("eliminator", S),
        StructField("result", S),
        StructField("method", S),
        StructField("by", _struct("runs", "wickets")),
    ])),
])

# The fields of a match document that the warehouse reads.
MATCH_DOCUMENT = StructType([
    StructField("meta", _struct("revision")),
    StructField("info", INFO),
    StructField("innings", ArrayType(INNINGS)),
])

# Only the match-level fields of a match document.
MATCH_INFO_ONLY = StructType([StructField("info", INFO)])

# Only the ball-by-ball part of a match document.
MATCH_INNINGS_ONLY = StructType([StructField("innings", ArrayType(INNINGS))])

# Only the roster of a match document.
ROSTER_ONLY = StructType([
    StructField("info", StructType([StructField("players", MapType(S, ArrayType(S)))])),
])

# Player feed record.
PLAYER_RECORD = _struct("id", "name", "player_name", "role", "nationality")

# Team feed record.
TEAM_RECORD = _struct("id", "name", "team_name", "short_name")

# Flat per-ball feed record.
DELIVERY_RECORD = _struct(
    "match_id", "season", "start_date", "venue", "innings", "ball", "batting_team", "bowling_team",
    "striker", "non_striker", "bowler", "runs_off_bat", "extras", "wides", "noballs", "byes",
    "legbyes", "penalty", "wicket_type", "player_dismissed", "other_wicket_type",
    "other_player_dismissed",
)
