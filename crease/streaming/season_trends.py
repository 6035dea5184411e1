"""Season totals maintained as raw match rows stream in.

Every raw row is summarised on arrival, inside the row, with higher-order
array functions (no explode): its season and its regular-innings runs,
team wickets and ball count, counted exactly as the staged ball table
counts them. A streaming aggregation keeps per match the summary of the
best-ranked row (:func:`crease.streaming.current_matches.rank_key`), so a
newer revision replaces the older summary and a late stale copy loses.
Season totals are the sum over the current summaries; replacing a
summary retracts its old contribution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.functions.columns import blank_null, count_or_zero, counted_balls, season_year, team_wickets
from crease.functions.ranking import revision_number
from crease.functions.schemas import MATCH_DOCUMENT
from crease.session import path_exists
from crease.streaming.current_matches import current_from_log, log_updates, rank_key


def match_summaries(raw: DataFrame) -> DataFrame:
    """Per raw row: record_id, rank columns, season, regular runs, wickets and ball count."""
    doc = F.from_json("raw_payload", MATCH_DOCUMENT)
    parsed = raw.select(
        "record_id", "file_hash", "loaded_at",
        revision_number("raw_payload").alias("source_revision"),
        F.md5("raw_payload").alias("payload_md5"),
        doc.alias("doc"),
    )
    balls = F.coalesce(counted_balls(F.col("doc")), F.array())
    zero = F.lit(0).cast("bigint")
    return parsed.select(
        "record_id", "file_hash", "loaded_at", "source_revision", "payload_md5",
        blank_null(F.col("doc.info.season")).alias("season"),
        F.aggregate(balls, zero, lambda acc, d: acc + count_or_zero(d["runs"]["total"])).alias("runs"),
        F.aggregate(balls, zero, lambda acc, d: acc + team_wickets(d["wickets"])).alias("wickets"),
        F.size(balls).cast("bigint").alias("balls"),
    )


def current_summaries_stream(raw_stream: DataFrame) -> DataFrame:
    """Streaming aggregate: per match the summary of its best-ranked row."""
    s = match_summaries(raw_stream)
    best = s.groupBy("record_id").agg(
        F.min_by(F.struct("season", "runs", "wickets", "balls"), rank_key()).alias("best")
    )
    return best.select("record_id", "best.season", "best.runs", "best.wickets", "best.balls")


def season_totals(current: DataFrame) -> DataFrame:
    """Season, matches, runs and wickets from current per-match summaries.

    Runs and wickets are null for a season whose matches have no counted balls.
    """
    agg = current.groupBy("season").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum(F.when(F.col("balls") > 0, F.col("runs"))).alias("runs"),
        F.sum(F.when(F.col("balls") > 0, F.col("wickets"))).alias("wickets"),
    )
    return agg.orderBy(season_year("season").asc_nulls_last(), F.col("season").asc_nulls_last())


def stream_season_trends(spark: SparkSession, raw_stream: DataFrame, out: str) -> DataFrame:
    """Runs the season-trend stream to the end of its input and returns the totals.

    ``out`` holds the checkpoint and the per-batch update log; a restart
    resumes from the checkpoint without counting any row twice.
    """
    out = out.rstrip("/")
    q = log_updates(current_summaries_stream(raw_stream), f"{out}/log", f"{out}/checkpoint")
    q.awaitTermination()
    if not path_exists(spark, f"{out}/log"):
        return spark.createDataFrame([], "season string, matches bigint, runs bigint, wickets bigint")
    return season_totals(current_from_log(spark, f"{out}/log"))
