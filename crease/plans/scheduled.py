"""The scheduled run: land new files, rebuild and publish the marts, check them, and report what changed."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.plans.filters import regular_match_totals
from crease.plans.quality_report import run_quality_checks
from crease.plans.warehouse import Warehouse
from crease.session import path_exists
from crease.sources import landing
from crease.sources.raw import RAW_TABLES, RawZone


def _with_landed(raw: RawZone, zone: RawZone, condition) -> RawZone:
    """The raw tables and the rows of a landed zone that meet ``condition``."""
    own = {d: raw.table(d) for d in RAW_TABLES if raw.table(d) is not None}
    return replace(raw, **{d: rows.unionByName(zone.table(d).where(condition)) for d, rows in own.items()})


def _newest_load(raw: RawZone, zone: RawZone | None) -> dt.datetime | None:
    tables = [t for z in (raw, zone) if z for d in RAW_TABLES if (t := z.table(d)) is not None]
    loads = [t.agg(F.unix_micros(F.max("loaded_at"))).first()[0] for t in tables]
    newest = max((n for n in loads if n is not None), default=None)
    return None if newest is None else dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(microseconds=newest)


def _per_season(w: Warehouse, name: str) -> DataFrame:
    matches = w.fact_matches.select("match_id", "season").join(regular_match_totals(w), "match_id", "left")
    return matches.groupBy(F.col("season").alias(f"_{name}")).agg(
        F.count(F.lit(1)).alias(f"matches_{name}"), F.sum("match_runs").alias(f"runs_{name}")
    )


def scheduled_refresh(spark: SparkSession, raw: RawZone, home: str, required: dict[str, list[str]] | None = None) -> DataFrame:
    """Per season: matches and regular-innings runs before and after the run, matches it brought, and the champion.

    Every folder of ``raw.landing`` is validated and then landed whole or not at all, as
    the newest loads of the raw tables, the ledger last. The marts are rebuilt from all
    rows and published in ``home/warehouse``; the declared checks run on them and leave
    failing rows in ``home/checks``. A failing check withholds nothing. Landed files stay in
    ``home/zone``, so a second run lands nothing, and one after a crash finishes the job.
    """
    home = home.rstrip("/")
    zone = f"{home}/zone"
    landed = landing.landed_zone(spark, zone) if path_exists(spark, f"{zone}/ingestion_metadata") else None
    newest = _newest_load(raw, landed)
    start = dt.datetime.now(dt.timezone.utc) if newest is None else newest + dt.timedelta(seconds=1)
    landing.land_raw_files(spark, raw.landing, raw.ledger, zone, start, required)

    landed = landing.landed_zone(spark, zone)
    of_run = F.col("loaded_at") >= F.lit(start)
    before = Warehouse(_with_landed(raw, landed, ~of_run))
    after = Warehouse(_with_landed(raw, landed, F.lit(True)))
    built = after.materialize(spark, f"{home}/warehouse")
    run_quality_checks(after, spark, f"{home}/checks", start, built)

    old, new = _per_season(before, "before"), _per_season(built, "after")
    brought = built.fact_matches.groupBy(F.col("season").alias("_run")).agg(F.count_if(of_run).alias("matches_from_run"))
    champions = built.fact_season_results.select(F.col("season").alias("_champion"), "champion")
    # A null season is a row of its own.
    both = old.join(new, F.col("_before").eqNullSafe(F.col("_after")), "full").withColumn("season", F.coalesce("_after", "_before"))
    found = both.join(brought, F.col("season").eqNullSafe(F.col("_run")), "left").join(champions, F.col("season") == F.col("_champion"), "left")
    counts = ["matches_before", "matches_after", "runs_before", "runs_after", "matches_from_run"]
    return found.select("season", *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in counts], "champion")
