"""Revision history of match documents: silent re-publications and what corrections changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.columns import blank_null, count_or_zero, counted_balls, std_team
from crease.functions.ranking import revision_number
from crease.functions.schemas import MATCH_DOCUMENT


def canonical_payload_hash(payload: str = "raw_payload"):
    """MD5 of the payload as parsed JSON re-serialized (key order and white space do not matter).

    Text that does not parse as JSON is hashed as it is.
    """
    parsed = F.to_json(F.try_parse_json(F.col(payload)))
    return F.md5(F.coalesce(parsed, F.col(payload)))


def reworded(texts: DataFrame, key: str = "record_id") -> DataFrame:
    """The keys with more than one ``payload_md5``. Only their payloads need be compared as parsed JSON, which takes far longer."""
    found = texts.groupBy(key).agg(F.min("payload_md5").alias("least"), F.max("payload_md5").alias("greatest"))
    return found.where("least <> greatest").select(key)


def match_revisions(raw_matches: DataFrame) -> DataFrame:
    """Warning check: match records landed with more than one distinct payload.

    Payloads are hashed in their canonical form as they are read, so only hashes and
    load details are shuffled, pre-aggregated per record.
    """
    rows = raw_matches.where("record_id is not null").select(
        "record_id", "loaded_at",
        canonical_payload_hash().alias("payload_hash"),
        revision_number("raw_payload").alias("revision"),
    )
    agg = rows.groupBy("record_id").agg(
        F.count_distinct("payload_hash").alias("distinct_payload_versions"),
        F.min("revision").alias("earliest_revision"),
        F.max("revision").alias("latest_revision"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("latest_loaded_at"),
    )
    return agg.where(F.col("distinct_payload_versions") > 1).select(
        F.col("record_id").alias("match_id"),
        "distinct_payload_versions", "earliest_revision", "latest_revision",
        "first_loaded_at", "latest_loaded_at",
    )


def newest_first() -> Column:
    """The order of :func:`crease.functions.ranking.revision_order` as one sortable value."""
    return F.struct(
        F.col("source_revision").isNull(), -F.col("source_revision"),
        F.col("loaded_at").isNull(), -F.unix_micros("loaded_at"),
        F.col("file_hash").isNull(), "file_hash",
        F.col("payload_md5").isNull(), "payload_md5",
    )


def revision_impact(raw_matches: DataFrame) -> DataFrame:
    """Per revised match: old and new revision, run difference, venue and winner change.

    Old is the lowest-ranked and new the highest-ranked version under the
    current-revision order, for matches with two or more distinct payloads.
    Every version is summarised as it is read (regular-innings runs, trimmed venue,
    standardized winner), so no document is shuffled and a match with very many
    versions is reduced to two per task first.
    """
    docs = raw_matches.where("record_id is not null").select(
        "record_id", "loaded_at", "file_hash",
        revision_number("raw_payload").alias("source_revision"),
        F.md5("raw_payload").alias("payload_md5"),
        canonical_payload_hash().alias("payload_hash"),
        F.from_json("raw_payload", MATCH_DOCUMENT).alias("doc"),
    )
    balls = F.coalesce(counted_balls(F.col("doc")), F.array())
    runs = F.aggregate(balls, F.lit(0).cast("bigint"), lambda total, ball: total + count_or_zero(ball["runs"]["total"]))
    versions = docs.select(
        "record_id", "payload_hash",
        newest_first().alias("place"),
        F.struct(
            "source_revision",
            runs.alias("runs"),
            blank_null("doc.info.venue").alias("venue"),
            std_team(F.col("doc.info.outcome.winner")).alias("winner"),
        ).alias("version"),
    )
    ends = versions.groupBy("record_id", "payload_hash").agg(
        F.min(F.struct("place", "version")).alias("new"), F.max(F.struct("place", "version")).alias("old")
    )
    ends = ends.groupBy("record_id").agg(
        F.count("payload_hash").alias("payloads"), F.min("new").alias("new"), F.max("old").alias("old")
    )
    new, old = F.col("new.version"), F.col("old.version")
    return ends.where(F.col("payloads") > 1).select(
        F.col("record_id").alias("match_id"),
        old["source_revision"].alias("old_revision"),
        new["source_revision"].alias("new_revision"),
        (new["runs"] - old["runs"]).alias("runs_delta"),
        (~new["venue"].eqNullSafe(old["venue"])).alias("venue_changed"),
        (~new["winner"].eqNullSafe(old["winner"])).alias("winner_changed"),
    )


def match_version_history(raw_matches: DataFrame) -> DataFrame:
    """What the warehouse showed for each match, and from when to when.

    At any time the current row is the best of those loaded so far, under the order of
    :func:`crease.functions.ranking.revision_order`. One row per unbroken period in which
    its content, the payload as parsed JSON, stays the same. The last has a null ``valid_to``.

    Rows are reduced to hashes as they are read, and to one per match and load time ahead
    of the shuffle. A later load replaces the current row unless its revision is lower, so
    a running maximum of revisions finds every row that was ever current.
    """
    rows = raw_matches.where("record_id is not null").select(
        F.col("record_id").alias("match_id"), "loaded_at", "file_hash",
        revision_number("raw_payload").alias("source_revision"),
        F.md5("raw_payload").alias("payload_md5"),
        canonical_payload_hash().alias("content"),
    )
    version = F.struct("source_revision", "file_hash", "content")
    loads = rows.groupBy("match_id", "loaded_at").agg(F.min(F.struct(newest_first().alias("place"), version.alias("version")))["version"].alias("v"))
    in_time = Window.partitionBy("match_id").orderBy("loaded_at")
    highest = F.max("v.source_revision").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    shown = loads.withColumn("highest", highest).where("highest is null or v.source_revision >= highest")
    changes = shown.withColumn("before", F.lag("v.content").over(in_time)).where("before is null or before <> v.content")
    return changes.select(
        "match_id",
        F.row_number().over(in_time).cast("bigint").alias("version"),
        "v.source_revision", "v.file_hash",
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(in_time).alias("valid_to"),
    )
