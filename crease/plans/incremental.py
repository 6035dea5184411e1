"""The match marts, kept up to date load by load instead of rebuilt.

``home`` holds one folder a run, ``run=<n>``. A run writes the buckets of matches that its
loads touched, whole, and its log last. The marts are the newest buckets of all runs that
have a log, so readers never see half a run, and one that broke off is done again.

A load is compared with one small row per match (``state``), never with older documents.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.functions.ranking import keep_first, revision_number
from crease.functions.schemas import ENVELOPE
from crease.operators import intermediate as inter
from crease.operators import marts
from crease.operators import staging as stg
from crease.operators.revisions import canonical_payload_hash, newest_first, reworded
from crease.plans.warehouse import WRITERS, Warehouse
from crease.session import list_names, path_exists, remove_own, scratch_folder

MATCH_MARTS = ["dim_match", "fact_matches", "fact_deliveries", "fact_player_performance", "bridge_match_team", "bridge_player_match_team"]
SEASON_MARTS = ["dim_season", "dim_venue", "fact_season_results"]
STATE = (
    "match_id string, loaded_at timestamp, source_revision bigint, content string, season string, venue string, "
    "event_stage string, match_winner string, balls bigint"
)
COUNTS = ["matches_added", "matches_changed", "balls_removed", "balls_added", "champions_changed", "matches_total", "balls_total"]
LOG = "loaded_at timestamp, " + ", ".join(f"{c} bigint" for c in COUNTS)

#: Buckets of matches. Published tables keep the number that they were written with, so it must not change.
BUCKETS = 64


def _bucket():
    return F.pmod(F.xxhash64("match_id"), F.lit(BUCKETS)).cast("int")


class MatchMarts:
    """The marts published below ``home``, and the log of the loads applied to them."""

    def __init__(self, spark: SparkSession, home: str) -> None:
        self.spark, self.home = spark, home.rstrip("/")
        runs = sorted(int(d[4:]) for d in list_names(spark, self.home) if re.fullmatch(r"run=\d+", d))
        self.run = max(runs, default=-1) + 1
        self._folders: dict[str, dict[str, str]] = {}
        self._logs: list[str] = []
        for run in runs:
            if path_exists(spark, f"{self.home}/run={run}/log/_SUCCESS"):
                self._logs.append(f"{self.home}/run={run}/log")
                for name in ["state", *MATCH_MARTS, *SEASON_MARTS]:
                    self._take(run, name)
        nothing = stg.current_documents(spark.createDataFrame([], ENVELOPE))
        self._empty = Warehouse(None, {"documents": nothing})

    def _take(self, run: int, name: str) -> None:
        folder = f"{self.home}/run={run}/{name}"
        parts = [""] if name in SEASON_MARTS else [d for d in list_names(self.spark, folder) if d.startswith("bucket=")]
        self._folders.setdefault(name, {}).update({p: f"{folder}/{p}" for p in parts})

    def log(self) -> DataFrame:
        """One row per applied load."""
        return self.spark.read.schema(LOG).parquet(*self._logs) if self._logs else self.spark.createDataFrame([], LOG)

    def table(self, name: str, buckets: set[int] | None = None) -> DataFrame:
        """A mart by name, or some of its buckets."""
        schema = STATE if name == "state" else self._empty.table(name).schema
        parts = self._folders.get(name, {})
        paths = [f for part, f in parts.items() if buckets is None or int(part.removeprefix("bucket=")) in buckets]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def publish(self, tables: dict[str, DataFrame], matches: DataFrame) -> None:
        """Replaces the rows of ``matches`` (``match_id``) in tables of matches by the given ones."""
        touched = {r[0] for r in matches.select(_bucket()).distinct().collect()}  # at most BUCKETS numbers

        def one(name: str) -> None:
            kept = self.table(name, touched).join(matches, "match_id", "left_anti")
            rows = kept.unionByName(tables[name]).withColumn("bucket", _bucket())
            # Rebalancing gathers a bucket's rows in few files and splits a large bucket over several tasks.
            rows.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(f"{self.home}/run={self.run}/{name}")

        with ThreadPoolExecutor(WRITERS) as pool:
            list(pool.map(one, tables))
        for name in tables:
            self._take(self.run, name)

    def finish(self, log: DataFrame) -> None:
        """Writes the tables of seasons and venues, then the log, which makes the run count."""
        state = self.table("state")
        seasons = marts.dim_season(state)
        tables = {"dim_season": seasons, "dim_venue": marts.dim_venue(state), "fact_season_results": marts.fact_season_results(state, seasons), "log": log}
        for name, rows in tables.items():
            rows.coalesce(1).write.parquet(f"{self.home}/run={self.run}/{name}")
        self._logs.append(f"{self.home}/run={self.run}/log")
        for name in SEASON_MARTS:
            self._take(self.run, name)
        self.run += 1


def shown_versions(rows: DataFrame, state: DataFrame) -> DataFrame:
    """The raw rows that became current at their load, with ``valid_to``, the load that replaced them.

    Only hashes are ranked. A later load replaces the current document unless its revision is lower.
    ``last_copy`` tells the last of a match's rows with the same text.
    """
    rows = rows.withColumns({"source_revision": revision_number("raw_payload"), "payload_md5": F.md5("raw_payload")})
    rows = rows.withColumnRenamed("record_id", "match_id")
    version = F.struct("source_revision", "file_hash", "payload_md5")
    best = rows.groupBy("match_id", "loaded_at").agg(F.min_by(version, newest_first()).alias("v"))
    best = best.select("match_id", "loaded_at", "v.*").join(state.select("match_id", F.col("source_revision").alias("earlier")), "match_id", "left")
    in_time = Window.partitionBy("match_id").orderBy("loaded_at")
    highest = F.greatest("earlier", F.max("source_revision").over(in_time.rowsBetween(Window.unboundedPreceding, -1)))
    shown = best.withColumn("highest", highest).where("highest is null or source_revision >= highest")
    last_copy = F.max("loaded_at").over(Window.partitionBy("match_id", "payload_md5")) == F.col("loaded_at")
    shown = shown.select("match_id", "loaded_at", "file_hash", "payload_md5", F.lead("loaded_at").over(in_time).alias("valid_to"), last_copy.alias("last_copy"))
    found = rows.join(shown.withColumnRenamed("file_hash", "hash"), ["match_id", "loaded_at", "payload_md5"]).where(F.col("file_hash").eqNullSafe(F.col("hash")))
    return keep_first(found, ["match_id", "loaded_at"], [F.col("source_file")]).drop("hash")


def champion_changes(versions: DataFrame) -> DataFrame:
    """``loaded_at`` and ``champions_changed``: seasons whose champion is another one after that load.

    ``versions`` are the documents that were ever current, from ``loaded_at`` until ``valid_to``.
    """
    finals = versions.where("event_stage = 'final' and season is not null").select("season", "match_winner", "loaded_at", "valid_to")
    times = finals.select("season", F.explode(F.array("loaded_at", "valid_to")).alias("at")).where("at is not null").distinct()
    held = times.join(finals, "season").where("loaded_at <= at and (valid_to is null or at < valid_to)")
    held = held.groupBy("season", "at").agg(F.count("*").alias("finals"), F.max("match_winner").alias("winner"))
    states = times.join(held, ["season", "at"], "left").withColumn("champion", F.when(F.col("finals") == 1, F.col("winner")))
    before = F.lag("champion").over(Window.partitionBy("season").orderBy("at"))
    changed = states.withColumn("changed", ~F.col("champion").eqNullSafe(before)).where("changed")
    return changed.groupBy(F.col("at").alias("loaded_at")).agg(F.count("*").alias("champions_changed"))


def apply_loads(spark: SparkSession, raw_matches: DataFrame, home: str) -> DataFrame:
    """Brings the marts below ``home`` up to date and returns the log: one row per load ever applied.

    A load is all rows with one ``loaded_at``. Loads later than the last applied one are applied
    together, but each has its own row in the log: matches new to the marts, matches whose current
    document has other content, their balls before and after, seasons with another champion, and
    the sizes of the marts after it. An identical copy may renew where a match comes from; it is no
    change. Rows without a record id or a load time take no part. Read the marts by :class:`MatchMarts`.

    ``raw_matches`` keeps its earlier loads: a document whose text differs from the published one's is
    compared with that as parsed JSON. Documents with the same text are parsed once.
    """
    published = MatchMarts(spark, home)
    state, log = published.table("state"), published.log()
    last, matches, balls = log.agg(F.unix_micros(F.max("loaded_at")), F.max_by("matches_total", "loaded_at"), F.max_by("balls_total", "loaded_at")).first()
    is_new = F.col("loaded_at").isNotNull() if last is None else F.col("loaded_at") > F.timestamp_micros(F.lit(last))
    rows = raw_matches.where(is_new & F.col("record_id").isNotNull())
    if rows.isEmpty():
        return log

    own = scratch_folder(spark, "loads")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{own}/{name}")
        return spark.read.schema(df.schema).parquet(f"{own}/{name}")

    version = ["match_id", "loaded_at"]
    text = ["match_id", "payload_md5"]
    shown = written(shown_versions(rows, state), "versions")
    every_ball = written(inter.ball_flags(stg.stg_deliveries(shown.where("last_copy"))), "balls")
    results = written(inter.match_results(stg.matches_of(shown)), "results")

    known = state.select("match_id", F.col("content").alias("payload_md5"))
    several = written(reworded(shown.select(*text).unionByName(known), "match_id"), "reworded")
    texts = shown.where("last_copy").select(*text, "raw_payload")
    if last is not None:
        published_texts = raw_matches.where(~is_new).withColumnRenamed("record_id", "match_id").join(state.join(several, "match_id").select(*version), version, "left_semi")
        texts = texts.unionByName(published_texts.select("match_id", F.md5("raw_payload").alias("payload_md5"), "raw_payload"))
    contents = texts.join(several, "match_id", "left_semi").select(*text, canonical_payload_hash().alias("parsed"))
    contents = written(contents.groupBy(*text).agg(F.max("parsed").alias("parsed")), "contents")
    # The hash of the text stands for the content of a match that has only one text.
    with_content = lambda df: df.join(contents, text, "left").withColumn("content", F.coalesce("parsed", "payload_md5")).drop("parsed", "payload_md5")

    balls_of = every_ball.groupBy(*version).agg(F.count("*").alias("balls")).join(shown.select(*version, "payload_md5"), version).drop("loaded_at")
    facts = results.select(*version, "source_revision", "season", "venue", "event_stage", "match_winner")
    facts = facts.join(shown.select(*version, "payload_md5", "valid_to"), version).join(balls_of, text, "left").fillna(0, ["balls"])
    facts = written(with_content(facts), "facts")
    state = with_content(state.withColumnRenamed("content", "payload_md5"))

    replaced = facts.groupBy("match_id").agg(F.min("loaded_at").alias("valid_to"))
    versions = facts.unionByName(state.join(replaced, "match_id", "left"))
    before = F.lag(F.struct("content", "balls")).over(Window.partitionBy("match_id").orderBy("loaded_at"))
    changes = facts.unionByName(state.join(replaced, "match_id")).withColumn("before", before)
    changes = changes.where(is_new & (F.col("before").isNull() | ~F.col("before.content").eqNullSafe(F.col("content"))))
    changes = changes.groupBy("loaded_at").agg(
        F.count_if(F.col("before").isNull()).alias("matches_added"), F.count_if(F.col("before").isNotNull()).alias("matches_changed"),
        F.sum(F.coalesce("before.balls", F.lit(0))).alias("balls_removed"), F.sum("balls").alias("balls_added"),
    )
    loads = rows.select("loaded_at").distinct().join(changes, "loaded_at", "left").join(champion_changes(versions), "loaded_at", "left").fillna(0)
    so_far = Window.orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, 0)  # one row a load
    loads = loads.withColumns({
        "matches_total": F.sum("matches_added").over(so_far) + F.lit(matches or 0),
        "balls_total": F.sum(F.col("balls_added") - F.col("balls_removed")).over(so_far) + F.lit(balls or 0),
    })
    loads = written(loads.select("loaded_at", *COUNTS), "log")

    now = facts.where("valid_to is null")
    current = lambda df: df.join(now.select(*version), version, "left_semi")
    w = Warehouse(None, {"documents": shown.where("valid_to is null"), "balls": current(every_ball), "results": current(results)})
    tables = {name: w.table(name) for name in MATCH_MARTS} | {"state": now.drop("valid_to")}
    published.publish(tables, now.select("match_id"))
    published.finish(loads)
    remove_own(spark, own)
    return published.log()
